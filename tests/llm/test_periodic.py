"""Periodic runs against a search through every period, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import jobs, periodic
from tidemark.llm.buffers import Words

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def plain_runs(words, least=12):
    """Every maximal stretch with its smallest period, as (start, length, period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating(seed, number):
    """Texts of few different words, most of which repeat a stretch to their end."""
    order = random.Random(seed)
    for _ in range(number):
        own = [order.choice(order.choice(["ab", "abcdefgh"])) for _ in range(order.randint(0, 150))]
        if len(own) > 20:
            begin = order.randrange(len(own))
            period = 1 + (len(own) - begin) // order.randint(2, 9)
            own = [w if i < begin else own[begin + (i - begin) % period] for i, w in enumerate(own)]
        yield own


def test_runs_equal_plain_search():
    texts = [*repeating(3, 250), ["a"] * 2000, []]
    words = Words(pa.array([" ".join(t) for t in texts]))
    begins, lengths, periods = periodic.word_runs(words)
    got = {}
    for begin, length, period in zip(begins.tolist(), lengths.tolist(), periods.tolist(), strict=True):
        text = int(np.searchsorted(words.first, begin, side="right")) - 1
        got.setdefault(text, []).append((begin - int(words.first[text]), length, period))
    assert got == {i: runs for i, t in enumerate(texts) if (runs := plain_runs(t))}


def test_periods_beyond_the_longest_transform(monkeypatch):
    monkeypatch.setattr(periodic, "_LONGEST", 32)
    texts = [*repeating(4, 60), [str(i % 130) for i in range(300)]]
    for own in texts:
        found = periodic.word_runs(Words(pa.array([" ".join(own)])))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == plain_runs(own)


def test_jobs_rows_and_odd_input(spark):
    song = ["la", "di", "da"] * 9
    texts = ["one two  three\n", " ".join(["x", *song, "y"]), None, "", " \t", " ".join(song), "é " * 40]
    rows = [(i % 6, t, "own", "own") for i, t in enumerate(texts)]
    found = periodic.find_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(2))
    want = []
    for i, text, *_ in rows:
        own = (text or "").split()
        want.append((i, plain_runs(own), collapsed(own, plain_runs(own))))
    assert sorted((r[0], [tuple(x) for x in r[1]], r[2]) for r in found.collect()) == sorted(want)
    summary = {r["doc_id"]: r for r in jobs.periodic_runs(spark.createDataFrame(rows[:6], SCHEMA)).collect()}
    assert tuple(summary[1])[1:6] == (1, 1, 27, 3, 9000)
    assert tuple(summary[2])[1:6] == (0, None, None, None, None)
    assert jobs.periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_runs_are_refused(spark):
    with pytest.raises(ValueError):
        periodic.find_periodic_runs(spark.createDataFrame([], SCHEMA), least=5)
