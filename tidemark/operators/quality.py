"""Typing, validation, the valid/quarantine split and projection to Silver.

All transforms are DataFrame -> DataFrame, trigger no action and keep every
row: typing and validation add columns, the split is two complementary filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_bigint, spelled_timestamp, timestamp_from_spelled, utc_date
from tidemark.spec import PARSED_SUFFIX, PLAYS, TableSpec, event_schema

REASON = "reject_reason"
REASON_SEPARATOR = ", "


def cast_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``<field>_c`` typed values next to the raw text, null where unparseable."""
    return _typed(df, spec)


def _typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Two projections: each timestamp's text is matched once and spelled out, then
    typed values are built from that. Spark keeps the projections apart
    because each spelling is used several times, so no text is matched twice."""
    spelled = {f"__spelled_{f}": spelled_timestamp(F.col(f)) for f in spec.timestamps}
    with_spelled = df.select("*", *[c.alias(n) for n, c in spelled.items()])
    typed = [timestamp_from_spelled(F.col(f"__spelled_{f}")).alias(f + PARSED_SUFFIX) for f in spec.timestamps]
    typed += [parse_bigint(F.col(f)).alias(f + PARSED_SUFFIX) for f in spec.integers]
    return with_spelled.select(*[F.col(c) for c in df.columns], *typed)


def reject_reason(spec: TableSpec) -> Column:
    """Labels of every broken rule, in rule order, joined by ', '; '' when valid.

    ``concat_ws`` skips nulls, so the result is never null.
    """
    labels = [F.when(F.expr(r.condition), F.lit(r.label)) for r in spec.rules]
    return F.concat_ws(REASON_SEPARATOR, *labels)


def materialize_columns(df: DataFrame, extra: list[Column] = ()) -> DataFrame:
    """Compute ``df``'s columns (plus ``extra``) once before any filter on them.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, substituting their expressions; for a filter on the reject reason
    that would evaluate every parser twice (once to filter, once to output).
    Rows re-emitted through a one-element ``inline`` generator cannot have a
    filter on them pushed further down, so parsing happens exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns], *extra))))


def validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Type the raw fields and label each row with the rules it breaks."""
    return materialize_columns(cast_columns(df, spec), [reject_reason(spec).alias(REASON)])


def split_valid(labelled: DataFrame) -> DataFrame:
    """Rows that break no rule, without the reason column."""
    return labelled.where(F.col(REASON) == "").drop(REASON)


def split_quarantine(labelled: DataFrame) -> DataFrame:
    """Rows that break at least one rule, with their reason."""
    return labelled.where(F.col(REASON) != "")


def ingest_stamp(ingest_time: dt.datetime) -> Column:
    return F.lit(ingest_time).cast("timestamp")


def conform_events(valid: DataFrame, ingest_time: dt.datetime, spec: TableSpec = PLAYS) -> DataFrame:
    """Project typed events onto their declared Silver schema.

    Typed values take the raw names; ``event_date`` is the UTC date of the feed's
    event time, so a late event is dated by when it happened while it stays
    in the snapshot it arrived in.
    """
    typed = {f: F.col(f + PARSED_SUFFIX) for f in spec.timestamps + spec.integers}
    exprs = []
    for field in event_schema(spec):
        name = field.name
        if name in typed:
            c = typed[name]
        elif name == "event_date":
            c = utc_date(F.col(spec.event_time + PARSED_SUFFIX))
        elif name == "ingested_at":
            c = ingest_stamp(ingest_time)
        else:
            c = F.col(name)
        exprs.append(c.cast(field.dataType).alias(name))
    return valid.select(*exprs)


def version_timestamp(df: DataFrame) -> DataFrame:
    """``valid_from``: the source's last change time, else its creation time."""
    return df.withColumn("valid_from", F.coalesce(F.col("updated_at_c"), F.col("created_at_c")))


def quarantine_rows(rejected: DataFrame, spec: TableSpec, ingest_time: dt.datetime) -> DataFrame:
    """Shape rejected rows for storage: raw text, parsed values, reason, provenance.

    The text of an unreadable drop line is kept when the input carries it.
    """
    cols = list(spec.fields) + [f + PARSED_SUFFIX for f in spec.timestamps + spec.integers]
    if "_corrupt_record" in rejected.columns:
        cols.append("_corrupt_record")
    return rejected.select(
        *cols,
        REASON,
        ingest_stamp(ingest_time).alias("ingested_at"),
        "source_file",
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )
