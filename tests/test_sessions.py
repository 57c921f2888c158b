"""Listening sessions against a walk through each listener's plays."""

import datetime as dt
import random

import pytest

from conftest import data_dir
from tidemark.operators.sessions import listening_sessions
from tidemark.plans import jobs

SCHEMA = "user_id string, content_id string, played_at timestamp, ms_played long"
START = dt.datetime(2026, 3, 1, 22)


def walk(rows, pause=30):
    """(listener, start, end, plays, contents, total) of every session."""
    found = []
    for user in {r[0] for r in rows}:
        own, last = [], None
        for r in sorted((r for r in rows if r[0] == user), key=lambda r: r[2]):
            if last is None or r[2] - last > dt.timedelta(minutes=pause):
                own.append([])
            own[-1].append(r)
            last = r[2]
        for s in own:
            total = sum(r[3] for r in s)
            found.append((user, s[0][2], s[-1][2], len(s), len({r[1] for r in s} - {None}), total if total < 2**63 else None))
    return sorted(found, key=str)


def got(df):
    return sorted(((r[0], r[1], r[2], r[3], r[4], r[5]) for r in df.select(
        "user_id", "session_start", "session_end", "plays", "contents", "ms_played_total").collect()), key=str)


def test_sessions_across_days_of_heavy_and_light_listeners(spark):
    order = random.Random(2)
    rows, at = [], START
    for _ in range(4000):  # one listener for weeks, at times for days without a pause
        at += dt.timedelta(minutes=order.choice([1, 3, 29, 30]) if order.random() < 0.995 else order.choice([31, 3000]))
        rows.append(("heavy", order.choice(["a", "b", None]), at, 1000))
    for i in range(300):
        rows.append((f"u{i % 40}", "a", START + dt.timedelta(minutes=order.randrange(5000)), 1))
    rows += [("", "a", START, 2**62), ("", "a", START, 2**62), ("", None, START + dt.timedelta(microseconds=1), 5)]
    rows += [("edge", "a", START + dt.timedelta(minutes=m), 1) for m in (0, 30, 60)] + [("edge", "a", START + dt.timedelta(minutes=90, microseconds=1), 1)]
    order.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert got(listening_sessions(df)) == walk(rows)
    assert got(listening_sessions(df, 5)) == walk(rows, 5)
    assert got(listening_sessions(df.limit(0))) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_job(spark, scale):
    folder = data_dir(scale)
    plays = jobs.dedup_events_global(spark, folder).select("user_id", "content_id", "played_at", "ms_played").collect()
    assert got(jobs.listening_sessions(spark, folder)) == walk([tuple(r) for r in plays])
