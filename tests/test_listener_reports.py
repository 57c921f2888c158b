"""Simultaneous plays and retention against plain counts. All plays are made up for the test."""

import datetime as dt
import random

from conftest import data_dir
from tidemark.operators.listeners import listener_retention, peak_concurrent_plays
from tidemark.plans import jobs

START = dt.datetime(2026, 3, 1, 22)
SCHEMA = "user_id string, played_at timestamp, ms_played long"


def counted(rows):
    """(peak, first moment, plays) of each listener, by looking at every start."""
    found = {}
    for user in {r[0] for r in rows}:
        own = [(a, a.timestamp() * 1000, ms) for u, a, ms in rows if u == user]
        running = {a: sum(b <= t < b + ms for _, b, ms in own) for a, t, _ in own}
        peak = max(running.values())
        found[user] = (max(peak, 1), min(a for a, n in running.items() if n == peak), len(own))
    return found


def test_peaks_equal_a_count_at_every_start(spark):
    order = random.Random(3)
    lengths = [0, 60_000, 3_600_000, 90_000_000, 2**63 - 1]
    rows = [
        (order.choice(["", "a", "b", "busy", "busy", "busy"]), START + dt.timedelta(minutes=order.randrange(6000)),
         order.choices(lengths, [1, 20, 20, 4, 1])[0])
        for _ in range(600)
    ]
    # One play begins as another ends, and one lasts no time.
    rows += [("next", START, 60_000), ("next", START + dt.timedelta(minutes=1), 60_000), ("none", START, 0)]
    got = {r.user_id: (r.peak_plays, r.peak_at, r.plays) for r in peak_concurrent_plays(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == counted(rows)
    assert got["next"] == (1, START, 2) and got["none"] == (1, START, 1)


def test_retention_by_join_week(spark):
    day = dt.datetime
    history = [("a", day(2026, 3, 2)), ("a", day(2026, 3, 20)), ("b", day(2026, 3, 8, 23)), ("c", day(2026, 3, 9))]
    plays = [
        ("a", day(2026, 3, 8)), ("a", day(2026, 3, 9)), ("b", day(2026, 3, 15, 23, 59)), ("b", day(2026, 3, 10)),
        ("c", day(2026, 3, 8)), ("stranger", day(2026, 3, 9)), ("a", day(2026, 3, 23)),
    ]
    found = listener_retention(
        spark.createDataFrame(history, "user_id string, valid_from timestamp"),
        spark.createDataFrame(plays, "user_id string, played_at timestamp"),
    )
    first, second, fourth = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 23)
    assert sorted(map(tuple, found.collect())) == [(first, first, 2, 1, 0.5), (first, second, 2, 2, 1.0), (first, fourth, 2, 1, 0.5)]


def test_reports_over_delivered_tables(spark):
    plays = jobs.dedup_events_global(spark, data_dir("sf0.001"))
    rows = [(r.user_id, r.played_at, r.ms_played) for r in plays.collect()]
    peaks = jobs.peak_concurrent_plays(spark, data_dir("sf0.001"))
    assert {r.user_id: (r.peak_plays, r.peak_at, r.plays) for r in peaks.collect()} == counted(rows)
    retention = jobs.listener_retention(spark, data_dir("sf0.001")).collect()
    assert retention and all(0 < r.share <= 1 and r.listen_week >= r.join_week and r.join_week.weekday() == 0 for r in retention)
