"""Preparing text for the training of language models: cleaning, de-duplication,
decontamination, labelling, sharding and tokenizing of document tables."""
