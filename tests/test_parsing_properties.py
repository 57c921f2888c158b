"""The Spark parsers agree with a plain-Python reading of the same grammar."""

import datetime as dt
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_bigint, parse_timestamp

GRAMMAR = re.compile(
    r"\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\s*",
    re.ASCII,
)


def python_timestamp(text):
    if text is None:
        return None
    m = GRAMMAR.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        local -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local


def python_bigint(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?\d+)\s*", text, re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def _digits(lo, hi):
    return st.integers(lo, hi).map(str)


# Made-up timestamp texts: mostly near the grammar, with bent fields and noise.
near = st.builds(
    lambda pad, y, mo, d, sep, h, mi, s, frac, zone, tail: (
        f"{pad}{y}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}{tail}"
    ),
    st.sampled_from(["", " ", "\t"]),
    _digits(1, 9999).map(lambda v: v.zfill(4)),
    st.one_of(_digits(0, 13), _digits(1, 12).map(lambda v: v.zfill(2))),
    st.one_of(_digits(0, 32), _digits(1, 31).map(lambda v: v.zfill(2))),
    st.sampled_from(["T", " ", "  ", "t"]),
    _digits(0, 25),
    _digits(0, 61),
    st.one_of(st.just(""), _digits(0, 61).map(lambda v: ":" + v.zfill(2))),
    st.one_of(st.just(""), st.integers(0, 9999999).map(lambda v: "." + str(v))),
    st.sampled_from(["", "Z", "+05:30", "-02:00", "+14:00", "+1:00", "z"]),
    st.sampled_from(["", " ", "x"]),
)
date_only = st.builds(lambda y, mo, d: f"{y}-{mo}-{d}", _digits(1000, 9999), _digits(0, 13), _digits(0, 32))
texts = st.one_of(near, date_only, st.text(max_size=25), st.none())
numbers = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.integers(-(2**64), 2**64).map(lambda v: f"  {v} "),
    st.text(alphabet="0123456789+-. eE_x", max_size=22),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=60))
def test_timestamp_parser_matches_grammar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.p for r in df.withColumn("p", parse_timestamp(F.col("t"))).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_timestamp(v), v


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(numbers, min_size=1, max_size=60))
def test_integer_parser_matches_grammar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_bigint(F.col("t")).alias("p")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_bigint(v), v


def test_misplaced_separators_never_fail(spark):
    """Text as long as a timestamp with its separators anywhere is null unless it is one."""
    digits, rows = "20260301100000", []
    for seed in range(3000):
        order = random.Random(seed)
        cuts = sorted(order.sample(range(15), 5))
        text = digits
        for at, mark in sorted(zip(cuts, order.sample("--T::", 5), strict=True), reverse=True):
            text = text[:at] + mark + text[at:]
        rows.append((text,))
    rows.append(("2026-03-01T10:00:00",))
    got = spark.createDataFrame(rows, "t string").where(parse_timestamp(F.col("t")).isNotNull()).collect()
    assert {r.t for r in got} == {"2026-03-01T10:00:00"}


def test_impossible_offsets_are_null(spark):
    rows = [(f"2026-03-01T10:00:00{zone}",) for zone in ("+99:99", "-24:00", "+05:60", "+23:59")]
    got = spark.createDataFrame(rows, "t string").select(parse_timestamp(F.col("t")).isNull().alias("n")).collect()
    assert [r.n for r in got] == [True, True, True, False]
