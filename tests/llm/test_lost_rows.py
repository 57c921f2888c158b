"""Leaks that are copied often, repeated ids, clashing columns, and boilerplate in long lines; texts are made up."""

import random

import pytest

from tidemark.llm import decontamination, near_duplicates, quality

SCHEMA = "doc_id long, text string, gone_id string, found_id string"


def invented(seed, size):
    order = random.Random(seed)
    return ["".join(order.choices("abcdefgh", k=order.randint(2, 6))) for _ in range(size)]


@pytest.mark.parametrize("copies", [1, 5, 300])
@pytest.mark.parametrize("alike", [True, False])
def test_edited_leaks_are_found_however_often_they_are_copied(spark, copies, alike):
    item = invented(1, 40)
    rows = [(i, " ".join(invented(100 + i, 60)), None, None) for i in range(50)]
    for i in range(copies):
        edit = f"edit{0 if alike else i}x"
        leak = [f"{edit}{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
        rows.append((1000 + i, " ".join([*invented(5000 + i, 30), *leak, *invented(9000 + i, 30)]), None, None))
    benchmark = spark.createDataFrame([("q", " ".join(item)), ("other", " ".join(invented(2, 40)))], "item_id string, text string")
    found = decontamination.find_contamination(spark.createDataFrame(rows, SCHEMA).repartition(4), benchmark).collect()
    assert {r["doc_id"] for r in found} == {1000 + i for i in range(copies)}


def test_rows_that_share_an_id_are_told_apart(spark):
    text, clean, item = (" ".join(invented(i, 60)) for i in (1, 2, 3))
    rows = [(1, text, "x", "y"), (5, text, "x", "y"), (5, clean, "x", "y"), (5, item, "x", "y"), (None, clean + " end", "x", "y"), (None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(1, text), (5, clean), (5, item), (0, "")])
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    left = decontamination.drop_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, [r for r in documents.collect() if r["text"] != item]))


def test_a_long_line_may_mention_a_phrase(spark):
    article = " ".join([*invented(1, 600), "privacy policy", *invented(2, 600)])
    rows = [(1, article, None, None), (2, "Read our privacy policy", None, None)]
    kept = {r["doc_id"]: r["kept"] for r in quality.measure_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: True, 2: False}
