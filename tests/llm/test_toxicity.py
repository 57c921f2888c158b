"""The toxicity network: its gradients, what it learns from invented words, and odd input."""

import dataclasses
import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import toxicity

SMALL = toxicity.Training(examples=300, rows=1 << 10, corrections=60)
# Invented words: the stems stand for insults, which take different endings.
STEMS, ENDINGS = ["grumpf", "blarg"], ["", "en", "ish", "ol", "ed"]


def invented_text(order, toxic):
    own = ["".join(order.choices("aeioulmnrst", k=order.randint(2, 7))) for _ in range(order.randint(5, 150))]
    if toxic:
        for _ in range(1 + len(own) // 40):
            own.insert(order.randrange(len(own)), order.choice(STEMS) + order.choice(ENDINGS))
    return " ".join(own)


def test_gradients_equal_differences():
    model = toxicity.ToxicityModel(dataclasses.replace(SMALL, states=3, width=3, rows=64))
    model.values = {k: v.astype(np.float64) for k, v in model.values.items()}
    windows = toxicity._Windows.of(pa.array(["a b c d e f g", "a b", "x y z w q a b c b"]), 4, 2, 64)
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        into = model._inputs(windows) @ model.values["into"] + model.values["bias"]
        pooled = model._pool(model._read(into, windows.items, False)[0], windows.items >= 0)[2]
        scores = model.values["out"] @ pooled + model.values["base"]
        total = 0.0
        for i, label in enumerate(labels):
            own = scores[windows.text == i]
            share = np.exp(own - own.max())
            mean = (share * own).sum() / share.sum()
            total += np.log1p(np.exp(mean)) - label * mean
        return total / len(labels)

    for name, slopes in model._correct(windows, labels).items():
        at = np.unravel_index(np.argmax(np.abs(slopes)), slopes.shape)
        middle = model.values[name][at]
        model.values[name][at] = middle + 1e-3
        above = loss()
        model.values[name][at] = middle - 1e-3
        below = loss()
        model.values[name][at] = middle
        assert slopes[at] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-6), name


@pytest.fixture(scope="module")
def model(spark):
    order = random.Random(1)
    rows = [(i, invented_text(order, i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(2000, 1), (2001, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    return toxicity.fit_toxicity(documents, labels, SMALL)


def test_held_out_accuracy(spark, model):
    order = random.Random(2)
    rows = [(i, invented_text(order, i % 2 == 0)) for i in range(400)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), model).collect()
    assert len(scored) == len(rows)
    assert np.mean([(r["toxicity"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored]) >= 0.95


def test_the_end_of_a_long_text_counts(spark, model):
    order = random.Random(3)
    clean = " ".join(invented_text(order, False) for _ in range(40))
    rows = [(1, clean), (2, clean + " grumpfish blarg you blargen grumpf")]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert scores[1] < 0.5 <= scores[2]


def test_odd_rows_and_names(spark, model):
    rows = [(None, None, 1, "x"), (1, "", 2, None), (1, " \n", 3, "y"), (1, "word", 4, "z"), (1, "...", 5, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxicity int, scored_text string")
    scored = toxicity.score_toxicity(table, model)
    assert scored.columns == ["doc_id", "text", "scored_text", "toxicity"]
    got = scored.collect()
    assert [tuple(r)[:3] for r in got] == [(a, b, d) for a, b, _, d in rows]
    assert [r["toxicity"] for r in got if not (r["text"] or "").strip(" \n.")] == [0.0] * 4
    assert all(0 <= r["toxicity"] <= 1 for r in got)
    assert toxicity.score_toxicity(table.limit(0), model).collect() == []


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    for rows in ([], [(1, 0), (2, 0)]):
        fitted = toxicity.fit_toxicity(documents, spark.createDataFrame(rows, "doc_id long, toxic int"), SMALL)
        assert all(0 <= r["toxicity"] <= 1 for r in toxicity.score_toxicity(documents, fitted).collect())
