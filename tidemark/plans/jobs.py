"""Ready-made jobs over a folder of delivered tables.

Each job takes a session and the folder holding the delivered Parquet tables
(``play_drops``, ``user_drops``, ``user_history``, ``drop_lines``) and returns a
DataFrame. Jobs that store tables write them under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import utc_date
from tidemark.operators import enrich, history, listeners, reconsider, reports, sessions
from tidemark.operators.dedup import dedup_events, event_order_key
from tidemark.operators.quality import (
    cast_columns,
    conform_events,
    split_quarantine,
    split_valid,
    validate,
    version_timestamp,
)
from tidemark.plans import bucketed, dimension, erasure, events
from tidemark.plans.landing import land
from tidemark.plans.store import Store
from tidemark.session import UTC, RunContext, use_utc, work_folder
from tidemark.sources import sinks
from tidemark.sources.json_lines import is_blank, is_json_object, parse_lines, top_level_keys
from tidemark.sources.tables import read_or_empty, read_table, snapshot_scan, snapshots_scan, spread
from tidemark.spec import PLAYS, USERS, USERS_HISTORY, Rule, TableSpec, drop_table_schema

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Feed names in drop_lines, keyed by the spec they carry.
FEEDS = {PLAYS.name: "plays", USERS.name: "users"}


# The devices that plays come from, as a feed of its own: the app version each device had.
CLIENTS = TableSpec(
    name="clients",
    fields=("device_id", "user_id", "app_version", "created_at"),
    timestamps=("created_at",),
    rules=(
        Rule("null device_id", "device_id IS NULL"),
        Rule("null app_version", "app_version IS NULL"),
        Rule("invalid created_at", "created_at_c IS NULL"),
    ),
    key="device_id",
    event_time="created_at",
    leading=("created_at_c",),
    tie_breakers=("app_version", "user_id", "created_at", "source_file"),
)


# ---------------------------------------------------------------- inputs


def play_drops(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, f"{tables}/play_drops.parquet", drop_table_schema(PLAYS)))


def user_drops(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, f"{tables}/user_drops.parquet", drop_table_schema(USERS)))


def stored_history(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, f"{tables}/user_history.parquet", USERS_HISTORY)


def lines(spark: SparkSession, tables: str, feed: str | None = None) -> DataFrame:
    use_utc(spark)
    df = spread(read_table(spark, f"{tables}/drop_lines.parquet", LINES_SCHEMA))
    return df if feed is None else df.where(F.col("feed") == feed)


def refined_plays(spark: SparkSession, tables: str) -> DataFrame:
    """The valid, per-snapshot de-duplicated plays (lazy, nothing stored)."""
    return events.plan_refine(play_drops(spark, tables), RunContext()).silver


def merged_history(spark: SparkSession, tables: str) -> DataFrame:
    """The stored history with every extract merged into it (lazy, nothing stored)."""
    return dimension.plan_merge(user_drops(spark, tables), stored_history(spark, tables), RunContext()).history


def labelled_plays(spark: SparkSession, tables: str) -> DataFrame:
    return validate(play_drops(spark, tables), PLAYS)


def labelled_users(spark: SparkSession, tables: str) -> DataFrame:
    return validate(user_drops(spark, tables), USERS)


# ---------------------------------------------------------------- raw plays


def json_scan(spark: SparkSession, tables: str) -> DataFrame:
    fields = list(dict.fromkeys(PLAYS.fields + USERS.fields))
    return parse_lines(lines(spark, tables), fields, keep=["feed", "snapshot_date", "source_file", "line_no"])


def provenance(spark: SparkSession, tables: str, ingest_time: dt.datetime | None = None) -> DataFrame:
    t = ingest_time or dt.datetime(2026, 4, 1, tzinfo=UTC)
    return play_drops(spark, tables).select(
        *PLAYS.fields,
        F.lit(t).cast("timestamp").alias("ingested_at"),
        "source_file",
        "snapshot_date",
    )


def snapshot_scan_job(spark: SparkSession, tables: str, snapshot_date: str = "2026-03-14") -> DataFrame:
    return snapshot_scan(play_drops(spark, tables), snapshot_date)


def cast_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return cast_columns(play_drops(spark, tables), PLAYS).drop("ms_played_c")


def cast_integers(spark: SparkSession, tables: str) -> DataFrame:
    df = play_drops(spark, tables)
    return cast_columns(df, PLAYS).select(*df.columns, "ms_played_c")


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_plays(spark, tables)


def split_valid_events(spark: SparkSession, tables: str) -> DataFrame:
    return split_valid(labelled_plays(spark, tables))


def split_quarantine_events(spark: SparkSession, tables: str) -> DataFrame:
    return split_quarantine(labelled_plays(spark, tables))


def conform_events_job(spark: SparkSession, tables: str) -> DataFrame:
    return conform_events(split_valid(labelled_plays(spark, tables)), RunContext().ingest_time)


def dedup_events_job(spark: SparkSession, tables: str) -> DataFrame:
    survivors = dedup_events(split_valid(labelled_plays(spark, tables)))
    return survivors.select(*PLAYS.fields, "snapshot_date", "source_file", "created_at_c", "ms_played_c")


def dedup_events_global(spark: SparkSession, tables: str) -> DataFrame:
    survivors = dedup_events(split_valid(labelled_plays(spark, tables)), per_snapshot=False)
    return conform_events(survivors, RunContext().ingest_time)


def dedup_loser_report(spark: SparkSession, tables: str) -> DataFrame:
    """Play ids sent more than once validly within one snapshot, with the survivor.

    One grouped aggregate, combined map-side, so a group with a huge number of
    copies never lands whole on one task; the survivor is the copy with the
    smallest de-duplication order key.
    """
    valid = split_valid(labelled_plays(spark, tables))
    raw_row = F.struct(*PLAYS.fields, "source_file")
    kept = F.min_by(F.struct("created_at_c", "ms_played_c"), event_order_key())
    return (
        valid.groupBy("snapshot_date", "play_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(raw_row).alias("distinct_copies"),
            kept.alias("kept"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "snapshot_date", "play_id", "copies", "distinct_copies",
            F.col("kept.created_at_c").alias("kept_created_at"),
            F.col("kept.ms_played_c").alias("kept_ms_played"),
        )
    )


def late_events(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_events(refined_plays(spark, tables))


def refine_events(spark: SparkSession, tables: str) -> DataFrame:
    store = Store(work_folder(spark, "refine-events"))
    return events.refine(spark, play_drops(spark, tables), store)


def backfill_events(
    spark: SparkSession, tables: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    store = Store(work_folder(spark, "backfill-events"))
    raw = events.in_range(play_drops(spark, tables), first, last)
    return events.backfill(spark, raw, store)


def replay_events(spark: SparkSession, tables: str) -> DataFrame:
    store = Store(work_folder(spark, "replay-events"))
    raw = play_drops(spark, tables)
    events.refine(spark, raw, store)
    for d in ("2026-03-05", "2026-03-20"):
        events.refine(spark, raw, store, [d])
    return events.read_silver(spark, store)


def quarantine_sink(spark: SparkSession, tables: str) -> DataFrame:
    store = Store(work_folder(spark, "quarantine-plays"))
    events.refine(spark, play_drops(spark, tables), store)
    return events.read_quarantine(spark, store)


def land_events(spark: SparkSession, tables: str) -> DataFrame:
    source = lines(spark, tables, FEEDS[PLAYS.name])
    dates = events.snapshot_dates(source)
    return land(spark, PLAYS, source, dates, Store(work_folder(spark, "land-plays")))


def ingest_events(spark: SparkSession, tables: str) -> DataFrame:
    source = lines(spark, tables, FEEDS[PLAYS.name])
    return events.ingest(spark, source, events.snapshot_dates(source), work_folder(spark, "ingest-plays"))


def ingest_declared_feed(spark: SparkSession, tables: str, feed: TableSpec = CLIENTS) -> DataFrame:
    """Land, refine and store a feed of which only the declaration is known.

    It is read from the lines of the plays drops, which carry its fields too. Raw, valid and
    rejected rows are stored by snapshot; the valid ones are returned.
    """
    source = lines(spark, tables, FEEDS[PLAYS.name])
    root = work_folder(spark, f"ingest-{feed.name}")
    return events.ingest(spark, source, events.snapshot_dates(source), root, spec=feed)


def land_added_field(
    spark: SparkSession, tables: str, field: str = "app_version", since: str = "2026-03-15"
) -> DataFrame:
    """Land the plays drops, from ``since`` on with a further field, and read all of them with it."""
    store = Store(work_folder(spark, "land-added-field"))
    source = lines(spark, tables, FEEDS[PLAYS.name])
    dates = events.snapshot_dates(source)
    first = dt.date.fromisoformat(since)
    land(spark, PLAYS, source, [d for d in dates if d < first], store)
    longer = replace(PLAYS, fields=(*PLAYS.fields, field))
    return land(spark, longer, source, [d for d in dates if d >= first], store)


def quarantine_replay(
    spark: SparkSession, tables: str, dropped: Sequence[str] = ("null user_id",)
) -> DataFrame:
    """What would become of the stored rejected plays without the rules ``dropped``; changes nothing stored."""
    store = Store(work_folder(spark, "replay-quarantine"))
    raw = play_drops(spark, tables)
    events.refine(spark, raw, store)
    return reconsider.reconsider(events.read_quarantine(spark, store), raw, dropped)


def listening_sessions(spark: SparkSession, tables: str, pause_minutes: int = 30) -> DataFrame:
    """Every listener's sessions over all plays, each play counted once."""
    return sessions.listening_sessions(dedup_events_global(spark, tables), pause_minutes)


def peak_concurrent_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Per listener, the most plays at the same time: shared and automated accounts stand out."""
    return listeners.peak_concurrent_plays(dedup_events_global(spark, tables))


def listener_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each week's new users who still listen in later weeks."""
    return listeners.listener_retention(merged_history(spark, tables), dedup_events_global(spark, tables))


# ---------------------------------------------------------------- play reports


def snapshot_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.snapshot_counts(refined_plays(spark, tables))


def daily_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_event_counts(refined_plays(spark, tables))


def daily_listeners(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_listeners(refined_plays(spark, tables))


def user_daily_listening(spark: SparkSession, tables: str) -> DataFrame:
    return reports.user_daily_listening(refined_plays(spark, tables))


def top_content_daily(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_content_daily(refined_plays(spark, tables))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_arrival_profile(refined_plays(spark, tables))


def resent_events(spark: SparkSession, tables: str) -> DataFrame:
    return reports.resent_events(refined_plays(spark, tables))


def row_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return reports.row_reconciliation(labelled_plays(spark, tables))


def approx_daily_listeners(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_daily_listeners(refined_plays(spark, tables))


def approx_play_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_duration_quantiles(refined_plays(spark, tables))


def approx_top_content(spark: SparkSession, tables: str) -> DataFrame:
    return reports.heavy_contents(refined_plays(spark, tables))


def quarantine_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.quarantine_counts(labelled_plays(spark, tables), "plays").unionByName(
        reports.quarantine_counts(labelled_users(spark, tables), "users")
    )


def quarantine_rate(spark: SparkSession, tables: str) -> DataFrame:
    return reports.quarantine_rate(labelled_plays(spark, tables), "plays").unionByName(
        reports.quarantine_rate(labelled_users(spark, tables), "users")
    )


def missing_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    partner = lines(spark, tables).where(F.col("feed").isin("plays", "users"))
    return reports.missing_dates(
        play_drops(spark, tables).select(F.lit("plays").alias("feed"), "snapshot_date")
        .unionByName(user_drops(spark, tables).select(F.lit("users").alias("feed"), "snapshot_date"))
        .unionByName(partner.select(F.concat(F.lit("partner_"), "feed").alias("feed"), "snapshot_date"))
    )


# ---------------------------------------------------------------- drop lines


def corrupt_lines(spark: SparkSession, tables: str) -> DataFrame:
    line = F.col("line")
    return lines(spark, tables).where(~is_blank(line) & ~is_json_object(line)).select(
        "feed", "snapshot_date", "source_file", "line_no", "line"
    )


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    declared = F.when(F.col("feed") == "plays", F.array(*[F.lit(f) for f in PLAYS.fields])).when(
        F.col("feed") == "users", F.array(*[F.lit(f) for f in USERS.fields])
    )
    objects = lines(spark, tables).where(is_json_object(F.col("line")))
    undeclared = F.array_except(top_level_keys(F.col("line")), declared)
    return (
        objects.select("feed", "snapshot_date", F.explode(undeclared).alias("field_name"))
        .groupBy("feed", "snapshot_date", "field_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# ---------------------------------------------------------------- users


def validate_dimension(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_users(spark, tables)


def version_timestamp_job(spark: SparkSession, tables: str) -> DataFrame:
    df = user_drops(spark, tables)
    return version_timestamp(cast_columns(df, USERS)).select(*df.columns, "valid_from")


def _dedup_users(spark: SparkSession, tables: str, latest: bool) -> DataFrame:
    kept = dimension.valid_versions(user_drops(spark, tables), latest)
    return kept.select(*USERS.fields, "valid_from", "snapshot_date", "source_file")


def dedup_dimension(spark: SparkSession, tables: str) -> DataFrame:
    return _dedup_users(spark, tables, latest=False)


def dedup_dimension_latest(spark: SparkSession, tables: str) -> DataFrame:
    return _dedup_users(spark, tables, latest=True)


def _incoming(spark: SparkSession, tables: str) -> DataFrame:
    kept = dimension.valid_versions(user_drops(spark, tables))
    return history.incoming_versions(kept, RunContext().ingest_time)


def union_versions(spark: SparkSession, tables: str) -> DataFrame:
    return history.union_versions(stored_history(spark, tables), _incoming(spark, tables))


def dedup_versions(spark: SparkSession, tables: str) -> DataFrame:
    return history.dedup_versions(union_versions(spark, tables))


def close_intervals(spark: SparkSession, tables: str) -> DataFrame:
    return history.close_intervals(stored_history(spark, tables).drop("valid_to", "is_current"))


def scd2_merge(spark: SparkSession, tables: str, snapshot_date: str = "2026-03-28") -> DataFrame:
    extract = snapshot_scan(user_drops(spark, tables), snapshot_date)
    return dimension.plan_merge(extract, stored_history(spark, tables), RunContext()).history


def scd2_tracked(spark: SparkSession, tables: str) -> DataFrame:
    return history.tracked_history(merged_history(spark, tables))


def history_ordered(spark: SparkSession, tables: str) -> DataFrame:
    from tidemark.operators.ordering import with_global_position

    ordered = with_global_position(
        merged_history(spark, tables).drop("ingested_at"), ["user_id", "valid_from"], "row_number"
    )
    return ordered.select(
        "row_number", "user_id", "email", "country", "plan_tier",
        "valid_from", "valid_to", "is_current", "source_file", "snapshot_date",
    )


def current_dimension(spark: SparkSession, tables: str) -> DataFrame:
    return history.current_rows(merged_history(spark, tables))


def users_as_of(spark: SparkSession, tables: str, instant: str = "2026-03-15T12:00:00Z") -> DataFrame:
    at = F.lit(dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))).cast("timestamp")
    return history.as_of(merged_history(spark, tables), at).select(
        "user_id", "email", "country", "plan_tier", "valid_from", "valid_to"
    )


def _seeded_store(spark: SparkSession, tables: str, name: str) -> Store:
    store = Store(work_folder(spark, name))
    dimension.seed_history(spark, store, f"{tables}/user_history.parquet")
    return store


def refine_dimension(spark: SparkSession, tables: str) -> DataFrame:
    store = _seeded_store(spark, tables, "refine-users")
    return dimension.refine(spark, user_drops(spark, tables), store)


def backfill_dimension(spark: SparkSession, tables: str) -> DataFrame:
    store = _seeded_store(spark, tables, "backfill-users")
    return dimension.backfill(spark, user_drops(spark, tables), store)


def scd2_late_change(spark: SparkSession, tables: str) -> DataFrame:
    store = _seeded_store(spark, tables, "late-users")
    return dimension.backfill(spark, user_drops(spark, tables), store, descending=True)


def replay_dimension(spark: SparkSession, tables: str) -> DataFrame:
    store = _seeded_store(spark, tables, "replay-users")
    raw = user_drops(spark, tables)
    dimension.refine(spark, raw, store)
    for d in ("2026-03-10", "2026-03-28"):
        dimension.refine(spark, raw, store, [d])
    return dimension.read_history(spark, store)


def retract_extracts(
    spark: SparkSession, tables: str, faulty: Sequence[str] = ("2026-03-12", "2026-03-28")
) -> DataFrame:
    """The user history after all extracts were merged and the ``faulty`` ones taken back out."""
    store = _seeded_store(spark, tables, "retract-extracts")
    dimension.refine(spark, user_drops(spark, tables), store, retractable=True)
    return dimension.retract(spark, store, faulty)


def merge_user_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The user history after a feed of changed users was merged into the buckets that hold them."""
    store = Store(work_folder(spark, "merge-changes"))
    bucketed.start(stored_history(spark, tables), store)
    ctx = RunContext()
    feed = history.changed_rows(dimension.valid_versions(user_drops(spark, tables)))
    return bucketed.merge(spark, store, history.incoming_versions(feed, ctx.ingest_time), ctx)


def history_delta(spark: SparkSession, tables: str) -> DataFrame:
    """The user versions that merging all extracts added to or changed in the stored history."""
    store = _seeded_store(spark, tables, "history-delta")
    after = dimension.refine(spark, user_drops(spark, tables), store)
    return dimension.publish_changes(stored_history(spark, tables), after, store)


#: A listener who asked for erasure, and for how many extracts a user must be gone to be erased as well.
ASKED_FOR_ERASURE, GONE_FOR = ("u0000000007",), 7


def erase_users(spark: SparkSession, tables: str, user_ids: Sequence[str] | None = None) -> DataFrame:
    """Erase users from the raw, valid and rejected rows of both feeds and from the history.

    By default one listener who asked for it, and all users of the history whom the latest
    extracts no longer hold. Returns the number of rows removed per user and table.
    """
    store = _seeded_store(spark, tables, "erase-users")
    plays, users = play_drops(spark, tables), user_drops(spark, tables)
    sinks.write_snapshots(plays, store.bronze(PLAYS.name), drop_table_schema(PLAYS))
    sinks.write_snapshots(users, store.bronze(USERS.name), drop_table_schema(USERS))
    events.refine(spark, plays, store)
    merged = dimension.refine(spark, users, store)
    if user_ids is None:
        latest = events.snapshot_dates(users)[-GONE_FOR:]
        gone = merged.select("user_id").join(snapshots_scan(users, latest).select("user_id"), "user_id", "left_anti")
        people = gone.unionByName(spark.createDataFrame([(u,) for u in ASKED_FOR_ERASURE], "user_id string"))
    else:
        people = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    personal = erasure.personal_tables(store, drop_table_schema(PLAYS), drop_table_schema(USERS))
    return erasure.erase(spark, store, people, personal, "request").select(
        "user_id", "raw_plays", "valid_plays", "rejected_plays", "raw_users", "rejected_users", "versions"
    )


def dimension_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    store = _seeded_store(spark, tables, "overwrite-users")
    dimension.refine(spark, user_drops(spark, tables), store)
    return read_table(spark, dimension.history_path(store), USERS_HISTORY)


def read_or_empty_job(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_or_empty(spark, f"{tables}/user_history.parquet", USERS_HISTORY)


def quarantine_dimension(spark: SparkSession, tables: str) -> DataFrame:
    store = Store(work_folder(spark, "quarantine-users"))
    dimension.refine(spark, user_drops(spark, tables), store)
    return dimension.read_quarantine(spark, store)


def land_dimension(spark: SparkSession, tables: str) -> DataFrame:
    source = lines(spark, tables, FEEDS[USERS.name])
    dates = events.snapshot_dates(source)
    return land(spark, USERS, source, dates, Store(work_folder(spark, "land-users")))


def ingest_dimension(spark: SparkSession, tables: str) -> DataFrame:
    source = lines(spark, tables, FEEDS[USERS.name])
    return dimension.ingest(spark, source, events.snapshot_dates(source), work_folder(spark, "ingest-users"))


def json_drop_sink(spark: SparkSession, tables: str) -> DataFrame:
    raw = user_drops(spark, tables)
    root = work_folder(spark, "export-users")
    sinks.export_json_drops(raw, root, list(USERS.fields))
    dates = [d.isoformat() for d in events.snapshot_dates(raw)]
    landed = land(spark, USERS, root, dates, Store(work_folder(spark, "reland-users")))
    return landed.select(*USERS.fields, "snapshot_date")


def dimension_change_log(spark: SparkSession, tables: str) -> DataFrame:
    raw = user_drops(spark, tables)
    incoming = dimension.valid_versions(raw)
    stored = stored_history(spark, tables)
    new_versions = (
        incoming.groupBy("user_id", "valid_from").agg(F.min("snapshot_date").alias("snapshot_date"))
        .join(stored.select("user_id", "valid_from"), ["user_id", "valid_from"], "left_anti")
        .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_versions"))
    )
    new_users = (
        incoming.groupBy("user_id").agg(F.min("snapshot_date").alias("snapshot_date"))
        .join(stored.select("user_id").distinct(), ["user_id"], "left_anti")
        .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_users"))
    )
    per_date = incoming.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    dates = raw.select("snapshot_date").distinct()
    return (
        dates.join(per_date, "snapshot_date", "left")
        .join(new_versions, "snapshot_date", "left")
        .join(new_users, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("new_versions", F.lit(0)).cast("bigint").alias("new_versions"),
            F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        )
    )


def dimension_arrival_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How many days user changes take to reach an extract.

    For each version new to the stored history, the first extract carrying it
    is its arrival; ``days_late`` counts days from the UTC date of its
    ``valid_from`` to that extract. One row per (snapshot_date, days_late).
    """
    incoming = dimension.valid_versions(user_drops(spark, tables))
    stored = stored_history(spark, tables).select("user_id", "valid_from")
    first_seen = (
        incoming.groupBy("user_id", "valid_from").agg(F.min("snapshot_date").alias("snapshot_date"))
        .join(stored, ["user_id", "valid_from"], "left_anti")
    )
    lag = F.datediff(F.col("snapshot_date"), utc_date(F.col("valid_from"))).cast("int")
    return first_seen.groupBy("snapshot_date", lag.alias("days_late")).agg(F.count(F.lit(1)).alias("versions"))


def vanished_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users with an open version whom the latest extract no longer holds."""
    raw = user_drops(spark, tables)
    valid = split_valid(validate(raw, USERS))
    latest = raw.agg(F.max("snapshot_date")).first()[0]
    last_seen = valid.groupBy("user_id").agg(F.max("snapshot_date").alias("last_seen"))
    current = history.current_rows(merged_history(spark, tables))
    return (
        current.join(last_seen, "user_id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(latest)))
        .select("user_id", "last_seen", F.col("valid_from").alias("current_valid_from"))
    )


def plan_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return history.tier_transitions(merged_history(spark, tables))


def scd2_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    return history.integrity_problems(merged_history(spark, tables))


# ---------------------------------------------------------------- plays with users


def plays_with_user_version(spark: SparkSession, tables: str) -> DataFrame:
    # Hot listeners are estimated on the raw feed: same skew, no parsing needed.
    return enrich.attach_versions(refined_plays(spark, tables), merged_history(spark, tables))


def daily_plays_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return reports.grouped_by_attribute(plays_with_user_version(spark, tables), "country")


def daily_plays_by_plan_tier(spark: SparkSession, tables: str) -> DataFrame:
    return reports.grouped_by_attribute(plays_with_user_version(spark, tables), "plan_tier")


def orphan_plays(spark: SparkSession, tables: str) -> DataFrame:
    per_user = refined_plays(spark, tables).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    known = merged_history(spark, tables).select("user_id").distinct()
    return per_user.join(known, "user_id", "left_anti")


def silver_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Store both Silver tables, read them back from their files (schema taken
    from the files, not imposed), and list each column's position and type."""
    plays_store = Store(work_folder(spark, "schema-plays"))
    events.refine(spark, play_drops(spark, tables), plays_store)
    users_store = _seeded_store(spark, tables, "schema-users")
    dimension.refine(spark, user_drops(spark, tables), users_store)
    stored = (
        ("plays", spark.read.parquet(plays_store.silver(PLAYS.name))),
        ("users", spark.read.parquet(dimension.history_path(users_store))),
    )
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in stored
        for i, f in enumerate(df.schema)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
