"""Permissive JSON-lines reading into declared text columns.

A drop is a set of text files, one JSON object per line. Lines are read as
text together with their provenance, then parsed JVM-side with ``from_json``
against an all-text schema, so no schema is ever inferred:

* only declared fields are kept, matched by exact (case-sensitive) name;
* an absent field or JSON null is null; a string keeps its decoded text; a
  number, boolean, object or array keeps its compact JSON text, with every
  number in it, at any depth, spelled as the line has it;
* a blank line gives no row;
* a line that is not one JSON object gives all fields null and its text in
  ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import CORRUPT_RECORD

BLANK_LINE = r"^\s*$"
# The parser's own marker of an unreadable line; a name no drop field can take.
_UNREADABLE = "__unreadable_line"
_END = "#end#"
# Strict JSON: no single-quoted strings, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The JSON reader passes fractions through a double, which drops digits. Numbers therefore go
# through it as strings between two private characters; two others stand for escaped quotes
# and backslashes meanwhile, so that a string ends at the next quote.
_NUMBER, _NUMBER_END, _QUOTE, _BACKSLASH = "\ue000", "\ue001", "\ue002", "\ue003"
_STRING_OR_NUMBER = (
    r'("[^"]*+")|(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[ \t\r\n]*+(?:[,\]}]|$)))'
)
_HAS_NUMBER = r"[:,\[][ \t\r\n]*+-?[0-9]"
# The date folder a drop file sits in: <root>/<yyyy-MM-dd>/<file>.
DATE_FOLDER = r"/(\d{4}-\d{2}-\d{2})/[^/]*$"


def read_drop_files(spark: SparkSession, root: str, dates: Iterable[str]) -> DataFrame:
    """Lines of the drop folders ``<root>/<date>/`` with their file and drop date.

    A missing date folder raises: an expected drop that is absent is an error.
    """
    paths = [f"{root.rstrip('/')}/{d}" for d in dates]
    return (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.to_date(F.regexp_extract(F.col("_metadata.file_path"), DATE_FOLDER, 1)).alias("snapshot_date"),
            F.col("value").alias("line"),
        )
    )


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(BLANK_LINE)


def _parse(line: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    schema = T.StructType(
        [T.StructField(f, T.StringType(), True) for f in fields]
        + [T.StructField(_UNREADABLE, T.StringType(), True)]
    )
    parsed = F.from_json(
        _with_quoted_numbers(line) if fields else line,
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREADABLE, **_STRICT},
    )
    # from_json stops after the first complete value. As the first of two elements
    # of an array, a line with anything after its object makes another array.
    closed = F.from_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    is_object = (
        parsed.isNotNull()
        & parsed[_UNREADABLE].isNull()
        & F.ltrim(F.translate(line, "\t\r\n", "   ")).startswith("{")
        & (F.size(closed) == 2)
        & (F.get(closed, F.lit(1)) == _END)
    )
    return parsed, F.coalesce(is_object, F.lit(False))


def _with_quoted_numbers(line: Column) -> Column:
    """The line with each number made a marked string; other lines are left alone."""
    plain = F.replace(F.replace(line, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    marked = F.regexp_replace(plain, _STRING_OR_NUMBER, f"$1{_NUMBER}$2{_NUMBER_END}")
    # A string is followed by an empty pair of marks now.
    marked = F.replace(marked, F.lit(_NUMBER + _NUMBER_END), F.lit(""))
    marked = F.replace(F.replace(marked, F.lit(_NUMBER), F.lit('"' + _NUMBER)), F.lit(_NUMBER_END), F.lit(_NUMBER_END + '"'))
    marked = F.replace(F.replace(marked, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))
    taken = line.rlike(f"[{_NUMBER}-{_BACKSLASH}]")
    return F.when(line.rlike(_HAS_NUMBER) & ~taken, marked).otherwise(line)


def _with_plain_numbers(value: Column) -> Column:
    """Undo :func:`_with_quoted_numbers` in a value that was read."""
    inner = F.replace(F.replace(value, F.lit('"' + _NUMBER)), F.lit(_NUMBER_END + '"'))
    return F.when(value.contains(_NUMBER), F.translate(inner, _NUMBER + _NUMBER_END, "")).otherwise(value)


def is_json_object(line: Column) -> Column:
    """True when the line is exactly one JSON object (blank lines are not)."""
    _, ok = _parse(line, ())
    return ok & ~is_blank(line)


def parse_lines(lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse the ``line`` column of ``lines`` into declared text ``fields``.

    Blank lines are dropped. ``keep`` names columns of ``lines`` carried through
    (provenance such as the file and line number).
    """
    parsed, ok = _parse(F.col("line"), fields)
    return (
        lines.where(~is_blank(F.col("line")))
        .select(
            *keep,
            *[F.when(ok, _with_plain_numbers(parsed[f])).alias(f) for f in fields],
            F.when(~ok, F.col("line")).alias(CORRUPT_RECORD),
        )
    )


def top_level_keys(line: Column) -> Column:
    """Distinct top-level field names of a JSON object line."""
    return F.array_distinct(F.json_object_keys(line))
