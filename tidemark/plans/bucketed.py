"""A user history in buckets, of which a merge rewrites only those that hold changed users.

Every user's versions lie in one bucket, chosen by the user's hash. A merge reads and writes
the buckets of the users it brings. Their new content is written beside the table first; then a
note commits the merge, and the buckets are put in place. A run that stops before the note
leaves the old history as it was. One that stops after it is finished by whoever reads or merges
next, from the content that lies ready.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.history import KEY, scd2_merge
from tidemark.plans.store import Store
from tidemark.session import RunContext, use_utc
from tidemark.sources import fs
from tidemark.spec import USERS, USERS_HISTORY

BUCKET = "bucket"
_SCHEMA = T.StructType([*USERS_HISTORY, T.StructField(BUCKET, T.IntegerType())])
_COMMITTED, _DONE = "committed-", "done-"


def _table(store: Store) -> str:
    return store.silver(f"{USERS.name}_bucketed")


def _notes(store: Store) -> str:
    return store.progress(f"{USERS.name}_bucketed")


def _staging(store: Store, run: str) -> str:
    return f"{_table(store)}.staging-{run}"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _put_in_place(rows: DataFrame, path: str) -> None:
    """Replace the buckets that have rows."""
    (
        rows.hint("rebalance", BUCKET).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    )


def start(history: DataFrame, store: Store, buckets: int = 64) -> None:
    """Store ``history`` in ``buckets`` parts, a number that later merges keep to."""
    spark = history.sparkSession
    _put_in_place(history.select(*USERS_HISTORY.names, _bucket(buckets).alias(BUCKET)), _table(store))
    fs.write_text(spark, f"{_notes(store)}/buckets", str(buckets))


def _finish(spark: SparkSession, store: Store) -> None:
    """Put buckets in place whose merge was committed but stopped on the way."""
    notes = fs.list_names(spark, _notes(store))
    for note in notes:
        run = note.removeprefix(_COMMITTED)
        if note.startswith(_COMMITTED) and _DONE + run not in notes:
            _put_in_place(spark.read.schema(_SCHEMA).parquet(_staging(store, run)), _table(store))
            fs.write_text(spark, f"{_notes(store)}/{_DONE}{run}", "")


def read(spark: SparkSession, store: Store) -> DataFrame:
    """The whole history."""
    _finish(spark, store)
    return spark.read.schema(_SCHEMA).parquet(_table(store)).select(*USERS_HISTORY.names)


def merge(spark: SparkSession, store: Store, incoming: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    """Merge versions of some users into the history and return it.

    ``incoming`` has the columns of versions before their intervals are closed. The result is
    that of merging into the whole history; buckets without any of these users stay as written.
    """
    use_utc(spark)
    ctx = ctx or RunContext()
    _finish(spark, store)
    buckets = int(fs.read_text(spark, f"{_notes(store)}/buckets"))
    # As many values as there are buckets at most.
    touched = [r[0] for r in incoming.select(_bucket(buckets)).distinct().collect()]
    if not touched:
        return read(spark, store)
    stored = spark.read.schema(_SCHEMA).parquet(_table(store)).where(F.col(BUCKET).isin(touched))
    merged = scd2_merge(stored, incoming).withColumn(BUCKET, _bucket(buckets))
    staging = _staging(store, ctx.run_id)
    merged.write.parquet(staging)
    fs.write_text(spark, f"{_notes(store)}/{_COMMITTED}{ctx.run_id}", "")
    _finish(spark, store)
    fs.delete(spark, staging)
    return read(spark, store)
