"""What listeners do over time: plays at the same moment, and who still listens weeks later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date
from tidemark.operators.reports import count_rows

_DAY_MICROS = 24 * 60 * 60 * 1_000_000
#: Milliseconds beyond which a play counts as running on; their microseconds still fit 64 bits.
_ENDLESS_MS = 2**52


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Per listener: the most plays that ran at one moment, the first such moment, and all plays.

    A play runs from ``played_at`` until ``ms_played`` later, that end excluded. Starts and ends
    are added up day by day, so that a listener with very many plays spreads over many tasks; a
    day hands on only how many plays still run. One that lasts no time runs with no other.
    """
    start = F.unix_micros("played_at")
    end = start + F.greatest(F.least("ms_played", F.lit(_ENDLESS_MS)), F.lit(0)) * 1000
    turns = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
    )
    moments = (
        plays.select("user_id", F.inline(turns)).groupBy("user_id", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
        .withColumn("day", F.floor(F.col("at") / _DAY_MICROS))
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    started = F.col("starts") > 0
    days = moments.withColumn("running", F.sum("change").over(in_day)).groupBy("user_id", "day").agg(
        # Only a start can bring a new peak. Of equal peaks the first one counts.
        F.max(F.when(started, F.struct("running", (-F.col("at")).alias("before")))).alias("peak"),
        F.sum("change").alias("change"), F.sum("starts").alias("plays"),
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    still = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    top = F.when(F.col("peak").isNotNull(), F.struct((still + F.col("peak.running")).alias("running"), "peak.before"))
    return (
        days.select("user_id", "plays", top.alias("peak")).groupBy("user_id")
        .agg(F.max("peak").alias("peak"), F.sum("plays").alias("plays"))
        .select(
            "user_id", F.greatest("peak.running", F.lit(1)).cast("long").alias("peak_plays"),
            F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), "plays",
        )
    )


def _monday(day: Column) -> Column:
    return F.trunc(day, "week")


def listener_retention(history: DataFrame, plays: DataFrame) -> DataFrame:
    """How many of the users who joined in one week listen in that week and each later one.

    A user joins with their earliest version. Weeks are named by their Monday (UTC); a week
    without a listener has no row. Plays by unknown users and from before the join week don't count.
    """
    joined = history.groupBy("user_id").agg(_monday(utc_date(F.min("valid_from"))).alias("join_week"))
    sizes = joined.groupBy("join_week").agg(count_rows("users"))
    # One row per listener and week, combined before the shuffle.
    active = plays.select("user_id", _monday(utc_date(F.col("played_at"))).alias("listen_week")).distinct()
    return (
        active.join(joined, "user_id").where("listen_week >= join_week")
        .groupBy("join_week", "listen_week").agg(count_rows("listeners"))
        .join(sizes, "join_week")
        .select("join_week", "listen_week", "users", "listeners", (F.col("listeners") / F.col("users")).alias("share"))
    )
