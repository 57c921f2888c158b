"""The pipeline's stages on small made-up tables."""

import pytest

import corpus_pipeline
from test_text_operators import SCHEMA, invented, texts

ITEM = " ".join(invented(50, 30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(invented(51, 130)) + "."
    clean = [" ".join(invented(60 + i, 90)) + "." for i in range(6)]
    rows = [
        clean[0], clean[0], clean[1], clean[2] + "\n" + passage, clean[3] + "\n" + passage,
        clean[4] + "\n" + ITEM, clean[5] + "\nAll rights reserved.", "a | b | c", None,
    ]
    table = [(i, t, "xx", "s", len(t or ""), None, "own") for i, t in enumerate(rows)]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    # One copy goes, the leak goes, and so do the menu and the empty document.
    assert set(tokens) == {0, 2, 3, 4, 6} or set(tokens) == {1, 2, 3, 4, 6}
    # The long passage stays in one of its two documents.
    long = [i for i, n in tokens.items() if n >= 1.6 * min(tokens.values())]
    assert long in ([3], [4])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    rows = [(i % 5 if i % 4 else None, t, None, "s", None, None, "v") for i, t in enumerate(texts() * 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, folder)
    assert 0 < out.count() <= len(rows)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
