"""Listening sessions: runs of a listener's plays without a long pause.

A listener's plays are ordered day by day, not all at once, so that one with very many plays
spreads over as many tasks as there are days. What a day needs to know of the days before is one
row: when their last play was, and when the session began that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date
from tidemark.operators.reports import count_rows, sum_bigint

_DAY, _INNER = "__day", "__session_start"


def with_session_start(plays: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Add ``session_start``: when the session of each play began.

    A play belongs to the session of the listener's play before it if it starts at most
    ``pause_minutes`` after that one started, on whatever day; otherwise it opens a new one.
    """
    pause = F.lit(pause_minutes * 60 * 1_000_000)

    def after_pause(start, before):
        return F.unix_micros(start) - F.unix_micros(before) > pause

    in_day = Window.partitionBy("user_id", _DAY).orderBy("played_at")
    played = F.col("played_at")
    dated = plays.withColumn(_DAY, utc_date(played)).withColumn("__before", F.lag(played).over(in_day))
    opened = F.when(after_pause(played, F.col("__before")), played)
    # Null for a day's first plays, whose session the day before may have begun.
    dated = dated.withColumn(_INNER, F.last(opened, ignorenulls=True).over(in_day)).drop("__before")

    days = dated.groupBy("user_id", _DAY).agg(
        F.min(played).alias("first"), F.max(played).alias("last"), F.max(_INNER).alias("latest")
    )
    by_day = Window.partitionBy("user_id").orderBy(_DAY)
    before = F.lag("last").over(by_day)
    days = days.withColumn("own", F.when(before.isNull() | after_pause(F.col("first"), before), F.col("first")))
    carried = F.last(F.coalesce("latest", "own"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", _DAY, F.coalesce("own", carried).alias("__leading"))
    return (
        dated.join(days, ["user_id", _DAY])
        .withColumn("session_start", F.coalesce(_INNER, "__leading"))
        .select(*plays.columns, "session_start")
    )


def listening_sessions(plays: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per listener and session, with its plays, contents and total time listened.

    The total is null if it exceeds 64 bits; plays without a content count as plays only.
    """
    return with_session_start(plays, pause_minutes).groupBy("user_id", "session_start").agg(
        F.max("played_at").alias("session_end"), count_rows("plays"),
        F.count_distinct("content_id").alias("contents"), sum_bigint("ms_played", "ms_played_total"),
    )
