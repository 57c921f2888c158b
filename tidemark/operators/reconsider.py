"""Judging rejected rows again after rules were dropped."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import event_order_key
from tidemark.operators.quality import REASON, reject_reason, split_valid, validate
from tidemark.spec import PLAYS, TableSpec

REJECTED, STORED, DUPLICATE = "rejected", "stored", "duplicate"


def reconsider(
    rejected: DataFrame, raw: DataFrame, dropped: Iterable[str], spec: TableSpec = PLAYS
) -> DataFrame:
    """What would become of each quarantined row if the rules labelled ``dropped`` were gone.

    Returns one row per quarantined row with its raw fields, old reason, ``new_reject_reason`` and
    ``outcome``: ``rejected`` where a remaining rule is broken, ``stored`` where the row would be
    the one kept for its key and snapshot, else ``duplicate``. Of identical rows at most one is
    stored. Of ``raw``, only rows that share key and snapshot with a row that now passes are
    read again and judged. Rows are compared through their key's best one, found by a grouped
    minimum, so a key with very many rows needs no task of its own.
    """
    dropped = set(dropped)
    unknown = dropped - {r.label for r in spec.rules}
    if unknown:
        raise ValueError(f"{spec.name} has no rules {sorted(unknown)}")
    remaining = replace(spec, rules=tuple(r for r in spec.rules if r.label not in dropped))
    shown = [*spec.fields, "snapshot_date", "source_file", REASON]
    judged = rejected.withColumn("new_reject_reason", reject_reason(remaining))
    failing = judged.where(F.col("new_reject_reason") != "").select(
        *shown, "new_reject_reason", F.lit(REJECTED).alias("outcome")
    )

    # The whole order of survivors, then the raw values that were parsed into integers.
    place = F.struct(event_order_key(spec=spec), *(x for c in spec.integers for x in (F.col(c).isNull(), F.col(c))))
    passing = (
        judged.where(F.col("new_reject_reason") == "").select(*shown, place.alias("place"))
        .groupBy(*shown, "place").agg(F.count(F.lit(1)).alias("copies"))
    )
    group = ["snapshot_date", spec.key]
    rivals = raw.join(passing.select(*group).distinct(), group, "left_semi")
    valid = split_valid(validate(rivals, spec)).select(*group, place.alias("place"))
    best = (
        valid.unionByName(passing.select(*group, "place"))
        .groupBy(*group).agg(F.min("place").alias("best"))
        .select(*(F.col(c).alias(f"__{c}") for c in group), "best")
    )
    same_group = F.lit(True)
    for c in group:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"__{c}"))
    wins = F.col("place").eqNullSafe(F.col("best")) & (F.col("copy") == 1)
    settled = passing.join(best, same_group).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return failing.unionByName(
        settled.select(*shown, F.lit("").alias("new_reject_reason"), F.when(wins, STORED).otherwise(DUPLICATE).alias("outcome"))
    )
