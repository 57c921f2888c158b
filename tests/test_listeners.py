"""Streamed listener totals against totals over the plays de-duplicated at once."""

import datetime as dt

from tidemark.operators.dedup import dedup_events
from tidemark.operators.quality import split_valid, validate
from tidemark.plans.store import Store
from tidemark.spec import PLAYS, drop_table_schema
from tidemark.streaming.listeners import keep_survivors, listener_totals

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def play(pid, user, created, ms="10", day=D1, at="2026-03-01T10:00:00"):
    return (pid, user, "c", "d", at, f"2026-03-01T{created}", None, ms, day, "f")


#: Three arrivals: the second takes a play from one listener and gives it to another.
ARRIVALS = [
    [play("1", "a", "12:00:00", at="2026-03-01T08:00:00"), play("2", "a", "12:00:00"), play("3", "b", "12:00:00"), play("4", None, "12:00:00")],
    [play("1", "c", "11:00:00", "7"), play("2", "a", "13:00:00", "99", D2), play("3", "", "11:00:00"), play("5", "a", "09:00:00", str(2**62))],
    [play("6", "a", "09:00:00", str(2**62), D2), play("7", "a", "09:00:00", str(2**62)), play("1", "x", "11:00:00", "junk"), play("3", "", "11:00:00")],
]


def test_better_copies_replace_earlier_ones(spark, scratch):
    for name, order in (("in-order", (0, 1, 2)), ("reversed", (2, 1, 0))):
        store, arrivals = Store(f"{scratch}/{name}"), f"{scratch}/{name}/arrivals"
        for i in order:  # the stream stops and starts again between arrivals
            spark.createDataFrame(ARRIVALS[i], drop_table_schema(PLAYS)).coalesce(1).write.mode("append").parquet(arrivals)
            stream = spark.readStream.schema(drop_table_schema(PLAYS)).parquet(arrivals)
            keep_survivors(stream, store, f"{scratch}/{name}/checkpoint").awaitTermination()
            totals = {r.user_id: tuple(r)[1:] for r in listener_totals(spark, store).collect()}
            if order[0] == i == 0:
                assert totals["b"][0] == 1 and totals["a"][:2] == (2, 20)
        at = lambda hour: dt.datetime(2026, 3, 1, hour)
        assert totals == {
            "a": (4, None, at(10), at(10)), "c": (1, 7, at(10), at(10)), "": (1, 10, at(10), at(10)),
        }
    whole = spark.createDataFrame([r for part in ARRIVALS for r in part], drop_table_schema(PLAYS))
    kept = dedup_events(split_valid(validate(whole, PLAYS)), per_snapshot=False)
    assert {r.user_id: r["count"] for r in kept.groupBy("user_id").count().collect()} == {u: t[0] for u, t in totals.items()}


def test_memory_does_not_grow_with_the_plays_so_far(spark, scratch):
    spark.createDataFrame(ARRIVALS[0], drop_table_schema(PLAYS)).write.parquet(f"{scratch}/arrivals")
    stream = spark.readStream.schema(drop_table_schema(PLAYS)).parquet(f"{scratch}/arrivals")
    query = keep_survivors(stream, Store(scratch), f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 4 and not query.lastProgress["stateOperators"]
