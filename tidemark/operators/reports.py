"""Reports over refined plays, quarantines and raw drops.

Every report is a grouped aggregation (map-side partial aggregation first, so a
hot key is combined before the shuffle) or a small window over already
aggregated rows. None collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import days_between


def _one() -> Column:
    return F.lit(1)


def count_rows(name: str = "rows") -> Column:
    return F.count(_one()).alias(name)


def sum_bigint(col: str, name: str) -> Column:
    """A sum that cannot overflow on the way; null if the total itself exceeds 64 bits."""
    return F.sum(F.col(col).cast("decimal(19,0)")).try_cast("bigint").alias(name)


def snapshot_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date").agg(count_rows("rows"))


def daily_event_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date").agg(count_rows("plays"))


def daily_listeners(silver: DataFrame) -> DataFrame:
    """Exact distinct listeners per day (the empty string is a listener)."""
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("listeners"), count_rows("plays")
    )


def user_daily_listening(silver: DataFrame) -> DataFrame:
    return silver.groupBy("user_id", "event_date").agg(
        count_rows("plays"),
        sum_bigint("ms_played", "ms_played_total"),
        F.count_distinct("content_id").alias("distinct_content"),
    )


def with_days_late(silver: DataFrame) -> DataFrame:
    return silver.withColumn("days_late", days_between(F.col("snapshot_date"), F.col("event_date")))


def late_events(silver: DataFrame) -> DataFrame:
    """Plays that arrived in a drop later than the day they happened."""
    return (
        with_days_late(silver)
        .where(F.col("days_late") >= 1)
        .select("play_id", "user_id", "played_at", "event_date", "snapshot_date", "days_late")
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    return with_days_late(silver).groupBy("snapshot_date", "days_late").agg(
        count_rows("plays"), sum_bigint("ms_played", "ms_played_total")
    )


def resent_events(silver: DataFrame) -> DataFrame:
    """Play ids stored under two or more snapshots."""
    return (
        silver.groupBy("play_id")
        .agg(
            F.count_distinct("snapshot_date").alias("snapshots"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            sum_bigint("ms_played", "total_ms_played"),
        )
        .where(F.col("snapshots") >= 2)
    )


def top_content_daily(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played contents per day; ties by content id.

    Counts are aggregated first, so the ranking window sees one row per
    (day, content); ``row_number() <= k`` also lets Spark cut each day's
    candidates to ``k`` per partition before the window's shuffle.
    """
    per_content = (
        silver.where(F.col("content_id").isNotNull())
        .groupBy("event_date", "content_id")
        .agg(count_rows("plays"), sum_bigint("ms_played", "ms_played_total"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("plays").desc(), F.col("content_id").asc())
    return (
        per_content.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int"), "content_id", "plays", "ms_played_total")
    )


def row_reconciliation(labelled: DataFrame) -> DataFrame:
    """Per snapshot: raw, quarantined, duplicate and stored rows.

    ``labelled`` carries every raw row with its reason. De-duplication keeps
    exactly one row of each valid ``(snapshot_date, play_id)`` group, so the
    stored rows of a snapshot are its distinct valid play ids and the
    duplicates are the remaining valid rows: one aggregate pass, combined
    map-side.
    """
    rejected = F.col("reject_reason") != ""
    counts = labelled.groupBy("snapshot_date").agg(
        count_rows("raw_rows"),
        F.count(F.when(rejected, _one())).alias("quarantined_rows"),
        F.count(F.when(~rejected, _one())).alias("valid_rows"),
        F.count_distinct(F.when(~rejected, F.col("play_id"))).alias("stored_rows"),
    )
    return counts.select(
        "snapshot_date",
        "raw_rows",
        "quarantined_rows",
        (F.col("valid_rows") - F.col("stored_rows")).alias("duplicate_rows"),
        "stored_rows",
        F.col("stored_rows").alias("distinct_play_ids"),
    )


def quarantine_counts(labelled: DataFrame, feed: str) -> DataFrame:
    """Rejected raw rows per snapshot and combined reason."""
    return (
        labelled.where(F.col("reject_reason") != "")
        .groupBy("snapshot_date", "reject_reason")
        .agg(count_rows("rows"))
        .select(F.lit(feed).alias("feed"), "snapshot_date", "reject_reason", "rows")
    )


def quarantine_rate(labelled: DataFrame, feed: str) -> DataFrame:
    return (
        labelled.groupBy("snapshot_date")
        .agg(count_rows("raw_rows"), F.count(F.when(F.col("reject_reason") != "", _one())).alias("rejected_rows"))
        .select(
            F.lit(feed).alias("feed"), "snapshot_date", "raw_rows", "rejected_rows",
            (F.col("rejected_rows") / F.col("raw_rows")).cast("double").alias("rejected_share"),
        )
    )


def missing_dates(snapshots: DataFrame) -> DataFrame:
    """Calendar days between a feed's first and last drop with no drop at all.

    ``snapshots`` has ``feed`` and ``snapshot_date``, in any number of rows. They are
    combined to one row per feed and date first; each date then looks at the next one.
    """
    dates = snapshots.where(F.col("snapshot_date").isNotNull()).select("feed", "snapshot_date").distinct()
    following = F.lead("snapshot_date").over(Window.partitionBy("feed").orderBy("snapshot_date"))
    gaps = dates.withColumn("following", following).where(F.datediff("following", "snapshot_date") > 1)
    days = F.sequence(F.date_add("snapshot_date", 1), F.date_sub("following", 1))
    return gaps.select("feed", F.explode(days).alias("missing_date"))


def grouped_by_attribute(enriched: DataFrame, attribute: str) -> DataFrame:
    """Plays, listening time and listeners per day and the listener's attribute."""
    return enriched.groupBy("event_date", attribute).agg(
        count_rows("plays"),
        sum_bigint("ms_played", "ms_played_total"),
        F.count_distinct("user_id").alias("listeners"),
    )


def approx_daily_listeners(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per day."""
    return silver.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate")
    )


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of play duration per day (rank error 1/accuracy)."""
    q = F.percentile_approx("ms_played", [0.5, 0.95], accuracy)
    return silver.groupBy("event_date").agg(q.alias("q")).select(
        "event_date",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"),
    )


def heavy_contents(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contents holding at least ``min_share`` of a day's plays.

    Counted exactly: per (day, content) counts combine map-side, so the
    shuffle carries one partial count per content and partition, and the
    day totals come from the same aggregate.
    """
    per_content = silver.groupBy("event_date", "content_id").agg(count_rows("plays"))
    totals = per_content.groupBy("event_date").agg(F.sum("plays").alias("day_plays"))
    return (
        per_content.join(totals, "event_date")
        .withColumn("share", F.col("plays") / F.col("day_plays"))
        .where((F.col("share") >= min_share) & F.col("content_id").isNotNull())
        .select("event_date", "content_id", "plays", F.col("share").cast("double"))
    )
