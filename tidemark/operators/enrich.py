"""Attach to each play the user version valid when it was played.

This is a point-in-time (as-of) join: an equi-join on ``user_id`` plus the
interval condition ``valid_from <= played_at < valid_to``. Listener traffic is
heavily skewed (one listener may own a large share of all plays). Adaptive
execution sees the sizes of the shuffled partitions and splits a listener's plays
over as many tasks as they need, each with that listener's few versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_versions(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Left as-of join of plays to the history's versions.

    Output: the play's ``play_id, snapshot_date, user_id, event_date,
    ms_played`` and the matching version's ``country, plan_tier, valid_from``
    (null when no version covers the play time). A valid history has at most
    one covering version, so a play never gets two.
    """
    versions = history.select(
        F.col("user_id").alias("v_user"),
        F.col("valid_from").alias("v_from"),
        F.col("valid_to").alias("v_to"),
        "country",
        "plan_tier",
    )
    left = plays.select("play_id", "snapshot_date", "user_id", "event_date", "ms_played", "played_at")
    cond = (
        (F.col("user_id") == F.col("v_user"))
        & (F.col("v_from") <= F.col("played_at"))
        & (F.col("v_to").isNull() | (F.col("played_at") < F.col("v_to")))
    )
    joined = left.join(versions, cond, "left")
    return joined.select(
        "play_id", "snapshot_date", "user_id", "event_date", "ms_played",
        "country", "plan_tier", F.col("v_from").alias("valid_from"),
    )
