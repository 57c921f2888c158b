"""One place of each repeated passage stays. Texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import passages, suffixes


def invented(seed, size):
    return "".join(random.Random(seed).choices("abcdefgh é", k=size))


def expected(texts, length):
    """Bytes left of each text if all but the first place of every string go, texts in order of their hash."""
    seen, left = set(), {}
    for text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        left[text] = bytes(b for b, g in zip(data, gone, strict=True) if not g).decode("utf-8", "ignore")
    return left


def test_one_copy_of_each_passage_stays(spark):
    shared, half = invented(1, 900), invented(2, 450)
    texts = [invented(10 + i, 300 + 50 * i) + shared[i * 20 :] + invented(50 + i, 200) for i in range(12)]
    texts += [half + invented(80, 100) + half, shared + half, invented(90, 2000), "short", "", "a" * 1000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, version string, spans string").repartition(3)
    ordered = [r.text for r in documents.where("text is not null").orderBy(F.xxhash64("text")).collect()]
    left = expected(ordered, 400)
    found = suffixes.without_repeated_passages(documents)
    assert found.columns == documents.columns
    got = {r.doc_id: r.text for r in found.collect()}
    assert got == {i: left[t] for i, t in enumerate(texts)} | {None: None}
    assert sum(shared[300:800] in t for t in got.values() if t) == 1


def test_short_strings_keep_one_place_too(spark):
    shared = invented(3, 120)
    texts = [invented(100 + i, 60) + shared[i * 7 :] + invented(200 + i, 40) for i in range(8)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordered = [r.text for r in documents.orderBy(F.xxhash64("text")).collect()]
    left = expected(ordered, 40)
    got = {r.doc_id: r.text for r in suffixes.without_repeated_passages(documents, 40).collect()}
    assert got == {i: left[t] for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) < sum(map(len, texts))


def test_windows_too_long_to_place_are_refused(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    with pytest.raises(ValueError, match="window"):
        passages.remove_repeated_words(documents, 300)
