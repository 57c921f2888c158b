import datetime as dt

from tidemark.operators.enrich import attach_versions

HOT, DAY = 4000, dt.date(2026, 3, 5)


def test_plays_of_a_heavy_listener_get_their_versions(spark):
    """Made-up plays, nearly all by one listener who moved at noon."""
    noon = dt.datetime(2026, 3, 5, 12)
    plays = [
        (f"p{i}", DAY, "heavy" if i < HOT else None if i == HOT else f"rare{i}", DAY, 1, noon + dt.timedelta(seconds=i - HOT // 2))
        for i in range(HOT + 3)
    ]
    versions = [
        ("heavy", "IS", "free", dt.datetime(2026, 1, 1), noon), ("heavy", "GL", "free", noon, None),
        (f"rare{HOT + 1}", "FO", "free", noon, None), (f"rare{HOT + 2}", "FO", "free", noon + dt.timedelta(days=1), None),
    ]
    joined = attach_versions(
        spark.createDataFrame(plays, "play_id string, snapshot_date date, user_id string, event_date date, ms_played long, played_at timestamp"),
        spark.createDataFrame(versions, "user_id string, country string, plan_tier string, valid_from timestamp, valid_to timestamp"),
    )
    counts = {r.country: r["count"] for r in joined.groupBy("country").count().collect()}
    assert counts == {"IS": HOT // 2, "GL": HOT // 2, "FO": 1, None: 2}
