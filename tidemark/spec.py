"""Declarative table specs.

A :class:`TableSpec` says everything the generic operators need to know about one
feed: its raw text fields, which of them are parsed into timestamps or integers,
the ordered validation rules, the business key, the de-duplication order and the
time that dates an event. An event feed is landed, refined and stored from its
spec alone; :mod:`tidemark.plans.events` takes it as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PARSED_SUFFIX = "_c"


@dataclass(frozen=True)
class Rule:
    """One validation rule: ``condition`` is a Spark SQL boolean expression that is
    true when a row breaks the rule; ``label`` is what the quarantine records."""

    label: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    key: str = ""
    # Of several rows with one key the first by these columns is kept, all ascending, nulls
    # last: parsed values first, then the tie-breakers.
    leading: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = field(default_factory=tuple)
    # The timestamp field that says when an event happened.
    event_time: str = ""
    # The field that names the person a row is about, if the feed has one.
    subject: str = "user_id"


# The play event feed: append-only, one drop of new records per day.
PLAYS = TableSpec(
    name="plays",
    fields=(
        "play_id", "user_id", "content_id", "device_id",
        "played_at", "created_at", "updated_at", "ms_played",
    ),
    timestamps=("played_at", "created_at", "updated_at"),
    integers=("ms_played",),
    # Rejection labels, in the order they are reported.
    rules=(
        Rule("null play_id", "play_id IS NULL"),
        Rule("null user_id", "user_id IS NULL"),
        Rule("invalid played_at", "played_at_c IS NULL"),
        Rule("invalid ms_played", "ms_played_c IS NULL"),
        Rule("ms_played <= 0", "ms_played_c <= 0"),
    ),
    key="play_id",
    event_time="played_at",
    leading=("created_at_c", "ms_played_c"),
    tie_breakers=(
        "user_id", "content_id", "device_id",
        "played_at", "created_at", "updated_at", "source_file",
    ),
)

# The user dimension: every drop is the whole table as of that day.
USERS = TableSpec(
    name="users",
    fields=("user_id", "email", "country", "plan_tier", "created_at", "updated_at"),
    timestamps=("created_at", "updated_at"),
    # Rejection labels, in the order they are reported.
    rules=(
        Rule("null user_id", "user_id IS NULL"),
        Rule("null email", "email IS NULL"),
        Rule("invalid updated_at", "updated_at IS NOT NULL AND updated_at_c IS NULL"),
        Rule("null valid_from", "created_at_c IS NULL AND updated_at_c IS NULL"),
    ),
    key="user_id",
    tie_breakers=("email", "country", "plan_tier", "created_at", "updated_at", "source_file"),
)

# Attributes whose change opens a version in the tracked history view.
TRACKED_ATTRIBUTES = ("country", "plan_tier")

CORRUPT_RECORD = "_corrupt_record"


def _schema(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, TS, D, L, B = T.StringType(), T.TimestampType(), T.DateType(), T.LongType(), T.BooleanType()


def event_schema(spec: TableSpec) -> T.StructType:
    """Silver schema of an event feed: typed fields, the event's date, then provenance."""
    types = dict.fromkeys(spec.timestamps, TS) | dict.fromkeys(spec.integers, L)
    return _schema(
        [(f, types.get(f, S)) for f in spec.fields]
        + [("event_date", D), ("ingested_at", TS), ("source_file", S), ("snapshot_date", D)]
    )


PLAYS_SILVER = event_schema(PLAYS)

# Declared schema of the type-2 user history.
USERS_HISTORY = _schema([
    ("user_id", S), ("email", S), ("country", S), ("plan_tier", S),
    ("valid_from", TS), ("valid_to", TS), ("is_current", B),
    ("ingested_at", TS), ("source_file", S), ("snapshot_date", D),
])


def landed_schema(spec: TableSpec) -> T.StructType:
    """Bronze schema: declared text fields, the corrupt-line text, then provenance."""
    return _schema(
        [(f, S) for f in spec.fields]
        + [(CORRUPT_RECORD, S), ("ingested_at", TS), ("source_file", S), ("snapshot_date", D)]
    )


def drop_table_schema(spec: TableSpec) -> T.StructType:
    """Schema of a raw drop table as delivered: text fields, then its drop date and file."""
    return _schema([(f, S) for f in spec.fields] + [("snapshot_date", D), ("source_file", S)])


def quarantine_schema(spec: TableSpec, with_corrupt: bool = False) -> T.StructType:
    """Rejected rows: raw text fields, parsed values, the reason and provenance.

    Rows landed from JSON lines also keep the text of an unreadable line.
    """
    parsed = [(f + PARSED_SUFFIX, TS) for f in spec.timestamps]
    parsed += [(f + PARSED_SUFFIX, L) for f in spec.integers]
    corrupt = [(CORRUPT_RECORD, S)] if with_corrupt else []
    return _schema(
        [(f, S) for f in spec.fields] + parsed + corrupt
        + [("reject_reason", S), ("ingested_at", TS), ("source_file", S), ("snapshot_date", D)]
    )
