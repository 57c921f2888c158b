import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_bigint, parse_timestamp, utc_date
from tidemark.operators.quality import validate
from tidemark.spec import PLAYS, USERS, drop_table_schema

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a)


TIMESTAMP_CASES = [
    ("2026-03-01T10:00:00", ts(2026, 3, 1, 10, 0, 0)),
    ("2026-03-01 10:00:00", ts(2026, 3, 1, 10, 0, 0)),
    ("  2026-03-01T10:00:00  ", ts(2026, 3, 1, 10, 0, 0)),
    ("2026-3-1T7:5", ts(2026, 3, 1, 7, 5)),
    ("2026-03-01", ts(2026, 3, 1)),
    ("2026-03-01T10:00:00.5", ts(2026, 3, 1, 10, 0, 0, 500000)),
    ("2026-03-01T10:00:00.123456", ts(2026, 3, 1, 10, 0, 0, 123456)),
    ("2026-03-01T10:00:00Z", ts(2026, 3, 1, 10, 0, 0)),
    ("2026-03-01T23:30:00-02:00", ts(2026, 3, 2, 1, 30)),
    ("2026-03-01T10:00:00+05:30", ts(2026, 3, 1, 4, 30)),
    ("2024-02-29T00:00:00", ts(2024, 2, 29)),
    # Values that must not parse.
    ("2026-02-30T10:00:00", None),
    ("2025-02-29T10:00:00", None),
    ("2026-13-01T10:00:00", None),
    ("2026-03-00T10:00:00", None),
    ("2026-03-01T25:00:00", None),
    ("2026-03-01T10:60:00", None),
    ("2026-03-01T10:00:60", None),
    ("2026-03-01T10:00:00.1234567", None),
    ("2026-03-0T7:00", None),
    ("03/01/2026 10:00", None),
    ("1772359200", None),
    ("2026", None),
    ("10:00:00", None),
    ("not-a-time", None),
    ("null", None),
    ("", None),
    (None, None),
    ("2026-03-01T10:00:00 +01:00", None),
    ("2026-03-01  10:00:00", None),
]


@pytest.mark.parametrize("text,expected", TIMESTAMP_CASES)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp(F.col("t"))).first()[0] == expected


def test_parse_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01T23:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(F.unix_micros(parse_timestamp(F.col("t"))).alias("u"),
                        utc_date(parse_timestamp(F.col("t"))).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.u == int(dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert row.d == dt.date(2026, 3, 1)


def test_text_before_a_line_terminator_keeps_its_offset(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00+05:30\x85",)], "t string")
    assert df.select(parse_timestamp(F.col("t"))).first()[0] == ts(2026, 3, 1, 4, 30)


@pytest.mark.parametrize("spec", [PLAYS, USERS], ids=lambda s: s.name)
def test_validation_is_short_enough_to_be_compiled(spark, capsys, spec):
    """The JVM interprets methods of more than 8,000 bytes for every row."""
    validate(spark.createDataFrame([], drop_table_schema(spec)), spec).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000


INTEGER_CASES = [
    ("180000", 180000),
    (" 385197 ", 385197),
    ("-5000", -5000),
    ("+42", 42),
    ("0", 0),
    ("007", 7),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775808", None),
    ("99999999999999999999999", None),
    ("12.5", None),
    ("1.5e3", None),
    ("NaN", None),
    ("abc", None),
    ("", None),
    ("  ", None),
    ("1 000", None),
    ("1_000", None),
    ("0x10", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", INTEGER_CASES)
def test_parse_bigint(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_bigint(F.col("t"))).first()[0] == expected
