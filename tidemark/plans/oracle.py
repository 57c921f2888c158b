"""DuckDB statements of what the jobs return, for testing them.

Each constant is one self-contained DuckDB query over the delivered tables,
registered as views under their own names (``play_drops``, ``user_drops``,
``user_history``, ``drop_lines``). They restate the rules independently of the
Spark code: timestamps are matched and range-checked here, and instants are
computed by calendar arithmetic, not by a date library. Timestamps come out as
naive UTC ``TIMESTAMP`` values.

Jobs whose output carries the run time (``ingested_at``) have no statement.
"""

from __future__ import annotations

# The accepted timestamp text, as in the parser.
_TS_RE = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\s*$"
)
_INT_RE = r"^\s*([+-]?\d+)\s*$"


def _ts(col: str) -> str:
    """DuckDB expression: the UTC instant of text ``col`` or NULL."""

    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_TS_RE}', {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast(nullif({g(i)}, '') AS BIGINT), 0)"

    y, m, d = (f"try_cast({g(i)} AS BIGINT)" for i in (1, 2, 3))
    hh, mi, ss = num(4), num(5), num(6)
    frac = f"coalesce(try_cast(rpad(substr({g(7)}, 2), 6, '0') AS BIGINT), 0)"
    zone = g(8)
    off = (
        f"(CASE WHEN length({zone}) = 6 THEN (CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END)"
        f" * (try_cast({zone}[2:3] AS BIGINT) * 60 + try_cast({zone}[5:6] AS BIGINT)) ELSE 0 END)"
    )
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    days_in_month = (
        f"(CASE WHEN {m} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END)"
        f" WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    )
    # Days from 1970-01-01 to y-m-d (proleptic Gregorian calendar).
    yy = f"({y} - CASE WHEN {m} <= 2 THEN 1 ELSE 0 END)"
    era = f"(CASE WHEN {yy} >= 0 THEN {yy} ELSE {yy} - 399 END) // 400"
    yoe = f"({yy} - ({era}) * 400)"
    doy = f"((153 * ({m} + CASE WHEN {m} > 2 THEN -3 ELSE 9 END) + 2) // 5 + {d} - 1)"
    doe = f"({yoe} * 365 + {yoe} // 4 - {yoe} // 100 + {doy})"
    days = f"(({era}) * 146097 + {doe} - 719468)"
    micros = (
        f"({days} * 86400000000 + {hh} * 3600000000 + {mi} * 60000000 + {ss} * 1000000"
        f" + {frac} - {off} * 60000000)"
    )
    valid = (
        f"regexp_full_match(coalesce({col}, ''), '{_TS_RE}') AND {m} BETWEEN 1 AND 12"
        f" AND {d} BETWEEN 1 AND {days_in_month} AND {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59"
    )
    return f"(CASE WHEN {valid} THEN make_timestamp(CAST({micros} AS BIGINT)) END)"


def _int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(coalesce({col}, ''), '{_INT_RE}') THEN try_cast(regexp_extract({col}, '{_INT_RE}', 1) AS BIGINT) END)"


def _reason(rules: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{label}' END" for label, cond in rules)
    return f"concat_ws(', ', {parts})"


_PLAY_RULES = [
    ("null play_id", "play_id IS NULL"),
    ("null user_id", "user_id IS NULL"),
    ("invalid played_at", "played_at_c IS NULL"),
    ("invalid ms_played", "ms_played_c IS NULL"),
    ("ms_played <= 0", "ms_played_c <= 0"),
]
_USER_RULES = [
    ("null user_id", "user_id IS NULL"),
    ("null email", "email IS NULL"),
    ("invalid updated_at", "updated_at IS NOT NULL AND updated_at_c IS NULL"),
    ("null valid_from", "created_at_c IS NULL AND updated_at_c IS NULL"),
]

_PLAY_RAW = "play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played, snapshot_date, source_file"
_USER_RAW = "user_id, email, country, plan_tier, created_at, updated_at, snapshot_date, source_file"

# CTEs shared by the play statements: typed and labelled rows, valid rows, survivors.
_PLAYS_CTE = f"""
WITH typed AS (
  SELECT {_PLAY_RAW},
         {_ts('played_at')} AS played_at_c, {_ts('created_at')} AS created_at_c,
         {_ts('updated_at')} AS updated_at_c, {_int('ms_played')} AS ms_played_c
  FROM play_drops
), labelled AS (
  SELECT *, {_reason(_PLAY_RULES)} AS reject_reason FROM typed
), valid AS (
  SELECT * EXCLUDE (reject_reason) FROM labelled WHERE reject_reason = ''
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY snapshot_date, play_id
    ORDER BY created_at_c ASC NULLS LAST, ms_played_c ASC NULLS LAST,
             user_id ASC NULLS LAST, content_id ASC NULLS LAST, device_id ASC NULLS LAST,
             played_at ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST,
             source_file ASC NULLS LAST) AS rk
  FROM valid
), silver AS (
  SELECT play_id, user_id, content_id, device_id, played_at_c AS played_at,
         created_at_c AS created_at, updated_at_c AS updated_at, ms_played_c AS ms_played,
         CAST(played_at_c AS DATE) AS event_date, source_file, snapshot_date
  FROM ranked WHERE rk = 1
)
"""

# CTEs for the user statements: labelled rows, per-extract survivors, merged history.
_USERS_CTE = f"""
WITH utyped AS (
  SELECT {_USER_RAW}, {_ts('created_at')} AS created_at_c, {_ts('updated_at')} AS updated_at_c
  FROM user_drops
), ulabelled AS (
  SELECT *, {_reason(_USER_RULES)} AS reject_reason FROM utyped
), uvalid AS (
  SELECT *, coalesce(updated_at_c, created_at_c) AS valid_from FROM ulabelled WHERE reject_reason = ''
), ukept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, user_id
      ORDER BY valid_from ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
               plan_tier ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST,
               source_file ASC NULLS LAST) AS rk
    FROM uvalid) WHERE rk = 1
), stored AS (
  SELECT user_id, email, country, plan_tier, timezone('UTC', valid_from) AS valid_from,
         source_file, snapshot_date, 1 AS origin_rank
  FROM user_history
), versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, valid_from ORDER BY snapshot_date DESC NULLS LAST, origin_rank) AS vr
    FROM (SELECT user_id, email, country, plan_tier, valid_from, source_file, snapshot_date, 0 AS origin_rank
          FROM ukept UNION ALL SELECT * FROM stored)
  ) WHERE vr = 1
), history AS (
  SELECT user_id, email, country, plan_tier, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
         source_file, snapshot_date
  FROM versions
)
"""

CAST_INTEGERS_SQL = f"SELECT {_PLAY_RAW}, {_int('ms_played')} AS ms_played_c FROM play_drops"

CAST_TIMESTAMPS_SQL = (
    f"SELECT {_PLAY_RAW}, {_ts('played_at')} AS played_at_c, {_ts('created_at')} AS created_at_c,"
    f" {_ts('updated_at')} AS updated_at_c FROM play_drops"
)

VALIDATE_EVENTS_SQL = _PLAYS_CTE + "SELECT * FROM labelled"

SPLIT_VALID_SQL = _PLAYS_CTE + "SELECT * FROM valid"

SPLIT_QUARANTINE_SQL = _PLAYS_CTE + "SELECT * FROM labelled WHERE reject_reason <> ''"

DEDUP_EVENTS_SQL = _PLAYS_CTE + (
    "SELECT play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played,"
    " snapshot_date, source_file, created_at_c, ms_played_c FROM ranked WHERE rk = 1"
)

SNAPSHOT_COUNTS_SQL = _PLAYS_CTE + "SELECT snapshot_date, count(*) AS rows FROM silver GROUP BY 1"

DAILY_EVENT_COUNTS_SQL = _PLAYS_CTE + "SELECT event_date, count(*) AS plays FROM silver GROUP BY 1"

DAILY_LISTENERS_SQL = _PLAYS_CTE + (
    "SELECT event_date, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM silver GROUP BY 1"
)

USER_DAILY_LISTENING_SQL = _PLAYS_CTE + (
    "SELECT user_id, event_date, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total,"
    " count(DISTINCT content_id) AS distinct_content FROM silver GROUP BY 1, 2"
)

LATE_EVENTS_SQL = _PLAYS_CTE + (
    "SELECT play_id, user_id, played_at, event_date, snapshot_date,"
    " CAST(snapshot_date - event_date AS INTEGER) AS days_late FROM silver WHERE event_date < snapshot_date"
)

LATE_ARRIVAL_PROFILE_SQL = _PLAYS_CTE + (
    "SELECT snapshot_date, CAST(snapshot_date - event_date AS INTEGER) AS days_late, count(*) AS plays,"
    " CAST(sum(ms_played) AS BIGINT) AS ms_played_total FROM silver GROUP BY 1, 2"
)

RESENT_EVENTS_SQL = _PLAYS_CTE + (
    "SELECT play_id, count(DISTINCT snapshot_date) AS snapshots, min(snapshot_date) AS first_snapshot,"
    " max(snapshot_date) AS last_snapshot, CAST(sum(ms_played) AS BIGINT) AS total_ms_played"
    " FROM silver GROUP BY 1 HAVING count(DISTINCT snapshot_date) >= 2"
)

TOP_CONTENT_DAILY_SQL = _PLAYS_CTE + """
SELECT event_date, CAST(rnk AS INTEGER) AS rank, content_id, plays, ms_played_total FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, content_id ASC) AS rnk FROM (
    SELECT event_date, content_id, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total
    FROM silver WHERE content_id IS NOT NULL GROUP BY 1, 2)
) WHERE rnk <= 10
"""

ROW_RECONCILIATION_SQL = _PLAYS_CTE + """
SELECT r.snapshot_date, r.raw_rows, r.quarantined_rows,
       r.raw_rows - r.quarantined_rows - coalesce(s.stored_rows, 0) AS duplicate_rows,
       coalesce(s.stored_rows, 0) AS stored_rows, coalesce(s.distinct_play_ids, 0) AS distinct_play_ids
FROM (SELECT snapshot_date, count(*) AS raw_rows, count(*) FILTER (WHERE reject_reason <> '') AS quarantined_rows
      FROM labelled GROUP BY 1) r
LEFT JOIN (SELECT snapshot_date, count(*) AS stored_rows, count(DISTINCT play_id) AS distinct_play_ids
           FROM silver GROUP BY 1) s USING (snapshot_date)
"""

DEDUP_LOSER_REPORT_SQL = _PLAYS_CTE + """
SELECT snapshot_date, play_id, count(*) AS copies,
       count(DISTINCT (play_id, user_id, content_id, device_id, played_at, created_at, updated_at,
                       ms_played, source_file)) AS distinct_copies,
       max(created_at_c) FILTER (WHERE rk = 1) AS kept_created_at,
       max(ms_played_c) FILTER (WHERE rk = 1) AS kept_ms_played
FROM ranked GROUP BY 1, 2 HAVING count(*) >= 2
"""

_QUARANTINE_COUNTS = _PLAYS_CTE.rstrip() + "," + _USERS_CTE.strip()[len("WITH"):] + """
, both_feeds AS (
  SELECT 'plays' AS feed, snapshot_date, reject_reason FROM labelled
  UNION ALL SELECT 'users', snapshot_date, reject_reason FROM ulabelled
)
"""

QUARANTINE_REPORT_SQL = _QUARANTINE_COUNTS + (
    "SELECT feed, snapshot_date, reject_reason, count(*) AS rows FROM both_feeds"
    " WHERE reject_reason <> '' GROUP BY 1, 2, 3"
)

QUARANTINE_RATE_SQL = _QUARANTINE_COUNTS + (
    "SELECT feed, snapshot_date, count(*) AS raw_rows,"
    " count(*) FILTER (WHERE reject_reason <> '') AS rejected_rows,"
    " CAST(count(*) FILTER (WHERE reject_reason <> '') AS DOUBLE) / count(*) AS rejected_share"
    " FROM both_feeds GROUP BY 1, 2"
)

MISSING_SNAPSHOTS_SQL = """
WITH feeds AS (
  SELECT 'plays' AS feed, snapshot_date FROM play_drops
  UNION ALL SELECT 'users', snapshot_date FROM user_drops
  UNION ALL SELECT 'partner_' || feed, snapshot_date FROM drop_lines
), spans AS (
  SELECT feed, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM feeds GROUP BY 1
), calendar AS (
  SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans
)
SELECT feed, missing_date FROM calendar
WHERE (feed, missing_date) NOT IN (SELECT DISTINCT feed, snapshot_date FROM feeds)
"""

VALIDATE_DIMENSION_SQL = _USERS_CTE + "SELECT * FROM ulabelled"

VERSION_TIMESTAMP_SQL = _USERS_CTE + f"SELECT {_USER_RAW}, coalesce(updated_at_c, created_at_c) AS valid_from FROM utyped"

DEDUP_DIMENSION_SQL = _USERS_CTE + (
    "SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from, snapshot_date, source_file FROM ukept"
)

DEDUP_DIMENSION_LATEST_SQL = _USERS_CTE + """
SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from, snapshot_date, source_file FROM (
  SELECT *, row_number() OVER (
    PARTITION BY snapshot_date, user_id
    ORDER BY valid_from DESC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
             plan_tier ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST,
             source_file ASC NULLS LAST) AS rk2
  FROM uvalid) WHERE rk2 = 1
"""

USERS_AS_OF_SQL = _USERS_CTE + """
SELECT user_id, email, country, plan_tier, valid_from, valid_to FROM history
WHERE valid_from <= TIMESTAMP '2026-03-15 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-03-15 12:00:00' < valid_to)
"""

PLAN_TRANSITIONS_SQL = _USERS_CTE + """
SELECT CAST(valid_from AS DATE) AS change_date, prev_tier AS from_tier, plan_tier AS to_tier, count(*) AS users
FROM (SELECT *, lag(plan_tier) OVER (PARTITION BY user_id ORDER BY valid_from) AS prev_tier,
             row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS pos FROM history)
WHERE pos > 1 AND prev_tier IS DISTINCT FROM plan_tier
GROUP BY 1, 2, 3
"""

SCD2_TRACKED_KEYS_SQL = _USERS_CTE + """
SELECT user_id, valid_from FROM (
  SELECT *, lag(country) OVER w AS pc, lag(plan_tier) OVER w AS pt, row_number() OVER w AS pos
  FROM history WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
WHERE pos = 1 OR pc IS DISTINCT FROM country OR pt IS DISTINCT FROM plan_tier
"""

VANISHED_USERS_SQL = _USERS_CTE + """
SELECT h.user_id, s.last_seen, h.valid_from AS current_valid_from
FROM history h
LEFT JOIN (SELECT user_id, max(snapshot_date) AS last_seen FROM uvalid GROUP BY 1) s USING (user_id)
WHERE h.valid_to IS NULL
  AND h.user_id NOT IN (SELECT user_id FROM uvalid
                        WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_drops))
"""

DIMENSION_CHANGE_LOG_SQL = _USERS_CTE + """
SELECT d.snapshot_date, coalesce(r.rows, 0) AS rows, coalesce(v.n, 0) AS new_versions,
       coalesce(u.n, 0) AS new_users
FROM (SELECT DISTINCT snapshot_date FROM user_drops) d
LEFT JOIN (SELECT snapshot_date, count(*) AS rows FROM ukept GROUP BY 1) r USING (snapshot_date)
LEFT JOIN (SELECT first_seen AS snapshot_date, count(*) AS n FROM (
             SELECT user_id, valid_from, min(snapshot_date) AS first_seen FROM ukept GROUP BY 1, 2) k
           WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = k.user_id AND s.valid_from = k.valid_from)
           GROUP BY 1) v USING (snapshot_date)
LEFT JOIN (SELECT first_seen AS snapshot_date, count(*) AS n FROM (
             SELECT user_id, min(snapshot_date) AS first_seen FROM ukept GROUP BY 1) k
           WHERE k.user_id NOT IN (SELECT user_id FROM stored)
           GROUP BY 1) u USING (snapshot_date)
"""

DIMENSION_ARRIVAL_LAG_SQL = _USERS_CTE + """
SELECT first_seen AS snapshot_date, CAST(first_seen - CAST(valid_from AS DATE) AS INTEGER) AS days_late,
       count(*) AS versions
FROM (SELECT user_id, valid_from, min(snapshot_date) AS first_seen FROM ukept GROUP BY 1, 2) k
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = k.user_id AND s.valid_from = k.valid_from)
GROUP BY 1, 2
"""

_PLAYS_AND_USERS = _PLAYS_CTE.rstrip() + "," + _USERS_CTE.strip()[len("WITH"):] + """
, enriched AS (
  SELECT s.play_id, s.snapshot_date, s.user_id, s.event_date, s.ms_played,
         h.country, h.plan_tier, h.valid_from
  FROM silver s LEFT JOIN history h
    ON h.user_id = s.user_id AND h.valid_from <= s.played_at
   AND (h.valid_to IS NULL OR s.played_at < h.valid_to)
)
"""

PLAYS_WITH_USER_VERSION_SQL = _PLAYS_AND_USERS + "SELECT * FROM enriched"

DAILY_PLAYS_BY_COUNTRY_SQL = _PLAYS_AND_USERS + (
    "SELECT event_date, country, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total,"
    " count(DISTINCT user_id) AS listeners FROM enriched GROUP BY 1, 2"
)

DAILY_PLAYS_BY_PLAN_TIER_SQL = _PLAYS_AND_USERS + (
    "SELECT event_date, plan_tier, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total,"
    " count(DISTINCT user_id) AS listeners FROM enriched GROUP BY 1, 2"
)

ORPHAN_PLAYS_SQL = _PLAYS_AND_USERS + """
SELECT user_id, count(*) AS plays, min(event_date) AS first_event_date, max(event_date) AS last_event_date
FROM silver WHERE user_id NOT IN (SELECT user_id FROM history WHERE user_id IS NOT NULL)
GROUP BY 1
"""

CORRUPT_LINES_SQL = r"""
SELECT feed, snapshot_date, source_file, line_no, line FROM drop_lines
WHERE NOT regexp_full_match(line, '^\s*$')
  AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
"""

SCHEMA_DRIFT_REPORT_SQL = r"""
SELECT feed, snapshot_date, field_name, count(*) AS lines FROM (
  SELECT feed, snapshot_date, unnest(list_distinct(json_keys(line))) AS field_name
  FROM drop_lines
  WHERE NOT regexp_full_match(line, '^\s*$')
    AND (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END))
WHERE NOT ((feed = 'plays' AND field_name IN ('play_id', 'user_id', 'content_id', 'device_id',
                                               'played_at', 'created_at', 'updated_at', 'ms_played'))
        OR (feed = 'users' AND field_name IN ('user_id', 'email', 'country', 'plan_tier',
                                               'created_at', 'updated_at')))
GROUP BY 1, 2, 3
"""

SNAPSHOT_SCAN_SQL = "SELECT * FROM play_drops WHERE snapshot_date = DATE '2026-03-14'"

ORACLE_SQL: dict[str, str] = {
    "cast_integers": CAST_INTEGERS_SQL,
    "cast_timestamps": CAST_TIMESTAMPS_SQL,
    "validate_events": VALIDATE_EVENTS_SQL,
    "split_valid": SPLIT_VALID_SQL,
    "split_quarantine": SPLIT_QUARANTINE_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "snapshot_counts": SNAPSHOT_COUNTS_SQL,
    "daily_event_counts": DAILY_EVENT_COUNTS_SQL,
    "daily_listeners": DAILY_LISTENERS_SQL,
    "user_daily_listening": USER_DAILY_LISTENING_SQL,
    "late_events": LATE_EVENTS_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "resent_events": RESENT_EVENTS_SQL,
    "top_content_daily": TOP_CONTENT_DAILY_SQL,
    "row_reconciliation": ROW_RECONCILIATION_SQL,
    "dedup_loser_report": DEDUP_LOSER_REPORT_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "quarantine_rate": QUARANTINE_RATE_SQL,
    "missing_snapshots": MISSING_SNAPSHOTS_SQL,
    "validate_dimension": VALIDATE_DIMENSION_SQL,
    "version_timestamp": VERSION_TIMESTAMP_SQL,
    "dedup_dimension": DEDUP_DIMENSION_SQL,
    "dedup_dimension_latest": DEDUP_DIMENSION_LATEST_SQL,
    "users_as_of": USERS_AS_OF_SQL,
    "plan_transitions": PLAN_TRANSITIONS_SQL,
    "vanished_users": VANISHED_USERS_SQL,
    "dimension_change_log": DIMENSION_CHANGE_LOG_SQL,
    "dimension_arrival_lag": DIMENSION_ARRIVAL_LAG_SQL,
    "plays_with_user_version": PLAYS_WITH_USER_VERSION_SQL,
    "daily_plays_by_country": DAILY_PLAYS_BY_COUNTRY_SQL,
    "daily_plays_by_plan_tier": DAILY_PLAYS_BY_PLAN_TIER_SQL,
    "orphan_plays": ORPHAN_PLAYS_SQL,
    "corrupt_lines": CORRUPT_LINES_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "snapshot_scan": SNAPSHOT_SCAN_SQL,
}
