"""Erasing all data of given people from a store's tables.

A request runs in steps, each of which leaves a table behind: who is to go, how many rows of
them each table holds, and what remains of the snapshots that hold any. Only then is a table
rewritten. A request that stopped carries on where it was when it is run again under its name,
with the row counts of the first time, and every table stays readable throughout.

Who was erased is kept in the store; landing and refining leave them out from then on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import dimension
from tidemark.plans.erased import ERASED_ID, without
from tidemark.plans.store import Store
from tidemark.session import use_utc
from tidemark.sources import fs, sinks
from tidemark.sources.tables import read_partitioned, read_table, snapshots_scan
from tidemark.spec import PLAYS, USERS, USERS_HISTORY, event_schema, quarantine_schema

_DONE = "rewritten"


@dataclass(frozen=True)
class PersonalTable:
    """A stored table with rows about people, by snapshot or (the history) as a whole."""

    #: What the receipt calls the rows removed from it.
    name: str
    path: str
    schema: T.StructType
    subject: str = "user_id"
    by_snapshot: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        read = read_partitioned if self.by_snapshot else read_table
        return read(spark, self.path, self.schema)


def personal_tables(store: Store, raw_plays: T.StructType, raw_users: T.StructType) -> list[PersonalTable]:
    """The plays' and users' raw, valid and rejected rows, the history, and the extracts' copies of it."""
    corrupt = "_corrupt_record"
    return [
        PersonalTable("raw_plays", store.bronze(PLAYS.name), raw_plays),
        PersonalTable("valid_plays", store.silver(PLAYS.name), event_schema(PLAYS)),
        PersonalTable("rejected_plays", store.quarantine(PLAYS.name), quarantine_schema(PLAYS, corrupt in raw_plays.names)),
        PersonalTable("raw_users", store.bronze(USERS.name), raw_users),
        PersonalTable("rejected_users", store.quarantine(USERS.name), quarantine_schema(USERS, corrupt in raw_users.names)),
        PersonalTable("versions", dimension.history_path(store), USERS_HISTORY, by_snapshot=False),
        PersonalTable("extract_copies", dimension.extract_copies(store), dimension.COPY),
        PersonalTable("first_copies", dimension.first_copies(store), dimension.COPY, by_snapshot=False),
    ]


def erase(
    spark: SparkSession, store: Store, people: DataFrame | Iterable[str], tables: Sequence[PersonalTable], request: str
) -> DataFrame:
    """Remove every row about ``people`` from ``tables``; return a receipt.

    ``people`` is a list of ids or a DataFrame with one column of them. Ids compare exactly,
    and null is nobody. The receipt has one row per id, also if it occurs nowhere, with the
    number of rows removed from each table. ``request`` names the request: run again under the
    same name, it finishes what was begun for the same people and returns the same receipt.
    A table that does not exist has no rows to remove.
    """
    use_utc(spark)
    if not isinstance(people, DataFrame):
        people = spark.createDataFrame([(p,) for p in people], "id string")
    ids_path = f"{store.erased()}/{request}"
    if not fs.is_written(spark, ids_path):
        ids = people.select(F.col(people.columns[0]).cast("string").alias(ERASED_ID))
        ids.where(F.col(ERASED_ID).isNotNull()).distinct().write.mode("overwrite").parquet(ids_path)
    ids = spark.read.schema(f"{ERASED_ID} string").parquet(ids_path)
    folder = store.erasure(request)
    counts = []
    for table in tables:
        if not table.by_snapshot:
            sinks.recover_table(spark, table.path)
        found = _count(spark, table, ids, f"{folder}/found-{table.name}")
        if not fs.exists(spark, f"{folder}/{_DONE}-{table.name}"):
            _rewrite(spark, table, ids, found, f"{folder}/kept-{table.name}")
            fs.write_text(spark, f"{folder}/{_DONE}-{table.name}", "")
        counts.append(found.groupBy(ERASED_ID).agg(F.sum("rows").alias("rows")).withColumn("table", F.lit(table.name)))
    removed = reduce(DataFrame.unionByName, counts).groupBy(ERASED_ID).agg(
        *(F.sum(F.when(F.col("table") == t.name, F.col("rows"))).alias(t.name) for t in tables)
    )
    return ids.join(removed, ERASED_ID, "left").select(
        F.col(ERASED_ID).alias("user_id"), *(F.coalesce(t.name, F.lit(0)).cast("bigint").alias(t.name) for t in tables)
    )


def _count(spark: SparkSession, table: PersonalTable, ids: DataFrame, path: str) -> DataFrame:
    """Rows to remove per person and snapshot, counted once, before the table is rewritten."""
    schema = f"{ERASED_ID} string, snapshot_date date, rows bigint"
    if not fs.is_written(spark, path):
        if fs.list_names(spark, table.path):
            rows = table.read(spark).join(ids, F.col(table.subject) == F.col(ERASED_ID))
            found = rows.groupBy(ERASED_ID, "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
        else:
            found = spark.createDataFrame([], schema)
        found.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _rewrite(spark: SparkSession, table: PersonalTable, ids: DataFrame, found: DataFrame, kept: str) -> None:
    """Replace the snapshots that hold rows to remove, or the whole table, by what remains.

    What remains is written once and then moved into place.
    """
    if not table.by_snapshot:
        if fs.list_names(spark, table.path):
            sinks.replace_table(without(table.read(spark), ids, table.subject), table.path, table.schema)
            # The version set aside holds the erased rows still.
            for old in sinks.set_aside_copies(spark, table.path):
                table.read(spark).write.mode("overwrite").parquet(old)
        return
    dates = sorted(r[0] for r in found.select("snapshot_date").distinct().collect())
    if not dates:
        return
    before, moved = f"{kept}-before", f"{kept}-moved"
    if not fs.exists(spark, moved):
        if not fs.is_written(spark, kept):
            remaining = without(snapshots_scan(table.read(spark), dates), ids, table.subject)
            sinks.stage_snapshots(remaining, kept, table.schema)
        sinks.swap_snapshots(spark, kept, table.path, dates, table.schema, before)
        fs.write_text(spark, moved, "")
    # The snapshots set aside hold the erased rows still.
    spark.createDataFrame([], table.schema).coalesce(1).write.mode("overwrite").parquet(before)
