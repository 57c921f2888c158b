"""Fill-in-the-middle examples against plain slicing, and back to the texts, on made-up texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.infilling import CHARACTER, LINE, WORD, Infilling, SkipList, infilling_examples, restored_text

SCHEMA = "doc_id long, text string, form string, n_units string"
UNITS = {CHARACTER: r"(?s).", WORD: r"\A\s+|\S+\s*", LINE: r"[^\n]*\n|[^\n]+"}
TEXTS = [
    "a plain text of some words", "é\U0001f600ß " * 50, "x", "two\nlines\r\n\nand more", " begins with a blank", None, "",
    "holds <S> already", "<", "<<P", "S>M>", "\n\n\n", "word " * 3000,
]


def plain_example(doc_id, text, way):
    text = text or ""
    key = hashlib.sha256(f"{way.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNITS[way.unit], text)
    assert "".join(units) == text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    head, middle, tail = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 100 - way.plain:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < way.suffix_first:
        return doc_id, len(units), "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return doc_id, len(units), "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


@pytest.mark.parametrize("unit", UNITS)
def test_examples_equal_plain_slicing(spark, unit):
    way = Infilling(unit=unit, plain=20, suffix_first=50)
    rows = [(i if i % 17 else None, TEXTS[i % len(TEXTS)], "own", "own") for i in range(120)]
    examples = infilling_examples(spark.createDataFrame(rows, SCHEMA).repartition(3), way)
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, examples.collect()), key=order) == sorted((plain_example(i, t, way) for i, t, *_ in rows), key=order)
    restored = examples.select("doc_id", restored_text(F.col("output"), F.col("form"), way))
    assert sorted(map(tuple, restored.collect()), key=order) == sorted(((i, t or "") for i, t, *_ in rows), key=order)


def test_empty_table_and_unknown_unit(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert infilling_examples(nothing).collect() == []
    with pytest.raises(ValueError):
        infilling_examples(nothing, Infilling(unit="page"))


@pytest.mark.parametrize("size", [0, 1, 7, 9, 5000])
def test_skip_list_finds_every_rank(size):
    offsets = np.append(0, np.cumsum(np.random.default_rng(size).integers(1, 30, size)))
    assert (SkipList(offsets).code_points(np.arange(size + 1)) == offsets).all()
