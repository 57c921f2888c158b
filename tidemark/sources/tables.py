"""Reading stored tables, always with a declared schema.

Giving the schema skips inference and makes a vanished or retyped column fail
the read instead of silently turning null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import fs
from tidemark.spec import USERS_HISTORY


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Fail fast unless every declared column is present with its declared type."""
    found = {f.name: f.dataType for f in df.schema}
    missing = [f.name for f in schema if f.name not in found]
    wrong = [
        f"{f.name}: {found[f.name].simpleString()} (want {f.dataType.simpleString()})"
        for f in schema
        if f.name in found and found[f.name] != f.dataType
    ]
    if missing or wrong:
        raise SchemaMismatch(f"{what}: missing {missing}, mistyped {wrong}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and project it onto ``schema`` in declared order.

    The file's own schema is checked first (a metadata-only operation), so a
    source column that vanished fails the run.
    """
    df = spark.read.parquet(path)
    check_schema(df, schema, path)
    return df.select(*[F.col(f.name) for f in schema])


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the cluster has cores.

    A small table stored as one large row group is scanned by one task, which
    would then parse every row alone. Such an input is redistributed round-robin
    before any work; an input that already has enough splits (any large table)
    is returned unchanged, so no shuffle is added at scale. Filters on the
    result still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written partitioned by ``snapshot_date`` with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema])


def snapshot_scan(df: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Rows of one snapshot only. On a table partitioned by ``snapshot_date``
    this prunes to that single partition; a date with no drop gives no rows."""
    return df.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def snapshots_scan(df: DataFrame, dates: Iterable[dt.date | str] | None) -> DataFrame:
    if dates is None:
        return df
    return df.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates]))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType = USERS_HISTORY) -> DataFrame:
    """The stored table at ``path``, or an empty one of ``schema`` if nothing is there.

    The existence test goes through Hadoop's FileSystem, so it works for any
    scheme; only "not found" means a first run, any other failure raises.
    """
    if fs.exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)
