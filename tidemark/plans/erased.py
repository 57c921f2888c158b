"""Who has been erased from a store, so that later runs leave them out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.store import Store
from tidemark.sources import fs
from tidemark.spec import TableSpec

ERASED_ID = "erased_id"


def erased_ids(spark: SparkSession, store: Store) -> DataFrame | None:
    """The ids of every request for erasure, or None if there was none."""
    if not fs.list_names(spark, store.erased()):
        return None
    return spark.read.schema(f"{ERASED_ID} string").parquet(f"{store.erased()}/*")


def without(rows: DataFrame, ids: DataFrame, subject: str) -> DataFrame:
    """Rows about anyone but ``ids``; a null names nobody, so its rows stay."""
    return rows.join(ids, F.col(subject) == F.col(ERASED_ID), "left_anti")


def without_erased(rows: DataFrame, store: Store, spec: TableSpec) -> DataFrame:
    """``rows`` of a feed without those about people who were erased from ``store``."""
    ids = erased_ids(rows.sparkSession, store) if spec.subject in rows.columns else None
    return rows if ids is None else without(rows, ids, spec.subject)
