"""Event de-duplication agrees with a brute-force choice of survivor."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.dedup import dedup_events
from tidemark.operators.quality import split_valid, validate
from tidemark.spec import PLAYS, drop_table_schema

SNAPS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
ORDER = ["created_at_c", "ms_played_c", "user_id", "content_id", "device_id",
         "played_at", "created_at", "updated_at", "source_file"]

# Made-up raw rows with few distinct values, so that ties are common.
rows = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3"]),
        st.sampled_from(["u1", "u2", "", None]),
        st.sampled_from(["c1", "c2", None]),
        st.sampled_from(["d1", "d2", None]),
        st.just("2026-03-01T10:00:00"),
        st.sampled_from(["2026-03-01T10:00:00", "2026-03-01T09:00:00", "junk", None]),
        st.sampled_from([None, "2026-03-02T00:00:00"]),
        st.sampled_from(["100", "200", " 100 ", "5"]),
        st.sampled_from(SNAPS),
        st.sampled_from(["f1", "f2"]),
    ),
    min_size=1,
    max_size=40,
)


def brute_force(labelled_rows):
    def key(r):
        return tuple((r[c] is None, r[c]) for c in ORDER)

    best = {}
    for r in labelled_rows:
        if r["reject_reason"] != "":
            continue
        g = (r["snapshot_date"], r["play_id"])
        if g not in best or key(r) < key(best[g]):
            best[g] = r
    return {g: tuple(r[c] for c in ORDER) for g, r in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.integers(1, 5), st.randoms())
def test_survivor_matches_brute_force(spark, data, parts, rnd):
    rnd.shuffle(data)
    raw = spark.createDataFrame(data, drop_table_schema(PLAYS)).repartition(parts)
    labelled = validate(raw, PLAYS)
    want = brute_force([r.asDict() for r in labelled.collect()])
    got = {(r.snapshot_date, r.play_id): tuple(r[c] for c in ORDER)
           for r in dedup_events(split_valid(labelled)).collect()}
    assert got == want
