import collections
import os

from tidemark.plans.landing import land
from tidemark.plans.store import Store
from tidemark.spec import PLAYS
from tidemark.streaming.events import land_stream, read_landed, read_lines_stream

# Made-up drop lines for the test, one good, one unreadable, one blank.
DROPS = {
    "2026-03-01": ['{"play_id":"p1","user_id":"u1","ms_played":"1000"}', "not json", ""],
    "2026-03-02": ['{"play_id":"p2","user_id":"u2","played_at":"2026-03-02T10:00:00"}'],
}


def _write_drop(root, day, lines):
    os.makedirs(os.path.join(root, day), exist_ok=True)
    with open(os.path.join(root, day, "part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")


def _rows(df):
    return collections.Counter(tuple(r) for r in df.drop("ingested_at").collect())


def test_streamed_landing_equals_batch_landing_across_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    stream_store = Store(os.path.join(scratch, "streamed"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for day, lines in DROPS.items():
        _write_drop(landing, day, lines)
        land_stream(read_lines_stream(spark, landing), stream_store, checkpoint).awaitTermination()
    streamed = read_landed(spark, stream_store)
    batch = land(spark, PLAYS, landing, list(DROPS), Store(os.path.join(scratch, "batch")))
    assert _rows(streamed) == _rows(batch)
    assert streamed.count() == 3
    assert streamed.where("_corrupt_record = 'not json'").count() == 1
