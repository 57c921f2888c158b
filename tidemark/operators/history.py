"""Type-2 slowly changing dimension history.

A history holds one row per ``(user_id, valid_from)``. A version ends where the
user's next version begins (``valid_to``); the open version is current. The
merge is a union plus windows partitioned by the user key; the history is
recomputed in full each run, so a late or back-dated change is placed by its
source time and its neighbours are re-linked.

Windows here partition by ``user_id`` only and order by ``valid_from``, so the
steps of one merge share a single shuffle and a single sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date
from tidemark.operators.quality import ingest_stamp
from tidemark.spec import TRACKED_ATTRIBUTES, USERS_HISTORY

KEY = "user_id"
ATTRIBUTES = ("email", "country", "plan_tier")
# The columns a version carries before its interval is closed.
VERSION_COLUMNS = (KEY, *ATTRIBUTES, "valid_from", "ingested_at", "source_file", "snapshot_date")
ORIGIN = "origin"
STORED, INCOMING = "stored", "incoming"


def incoming_versions(deduped: DataFrame, ingest_time: dt.datetime) -> DataFrame:
    """Versions from de-duplicated extract rows, stamped with the run time."""
    return deduped.select(
        KEY, *ATTRIBUTES, "valid_from",
        ingest_stamp(ingest_time).alias("ingested_at"),
        "source_file",
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )


def changed_rows(extract_rows: DataFrame) -> DataFrame:
    """Of each user's rows, one per extract, the first and those that differ from the one before.

    A row differs if its ``valid_from`` or an attribute does; texts compare exactly and two nulls
    are equal. An extract without the user is passed over.
    """
    values = F.struct("valid_from", *ATTRIBUTES)
    before = F.lag(values).over(Window.partitionBy(KEY).orderBy("snapshot_date"))
    compared = extract_rows.withColumn("__before", before)
    return compared.where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(values)).drop("__before")


def union_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming versions side by side, nothing removed, tagged by origin."""
    return (
        stored.select(*VERSION_COLUMNS, F.lit(STORED).alias(ORIGIN))
        .unionByName(incoming.select(*VERSION_COLUMNS, F.lit(INCOMING).alias(ORIGIN)))
    )


def _copy_precedence() -> list[Column]:
    # Latest snapshot first; on the same snapshot an incoming copy beats a stored one.
    return [
        F.col("snapshot_date").desc_nulls_last(),
        F.when(F.col(ORIGIN) == INCOMING, 0).otherwise(1),
    ]


CHUNK = "__chunk"


def timeline_chunks(versions: DataFrame, hot: list[str] | None, pieces: int = 32) -> Column:
    """A chunk number that splits each hot user's timeline into ``pieces``
    ranges of ``valid_from`` of roughly equal size; 0 for every other user.

    Chunk bounds are approximate quantiles of the hot users' version times,
    computed in one grouped aggregate; what reaches the driver is bounded by
    ``len(hot) * pieces`` values. Rows with one ``valid_from`` always share a
    chunk, so de-duplication by ``(user_id, valid_from)`` stays exact.
    """
    if not hot:
        return F.lit(0)
    micros = F.unix_micros(F.col("valid_from"))
    probs = [i / pieces for i in range(1, pieces)]
    bounds = (
        versions.where(F.col(KEY).isin(hot) & F.col("valid_from").isNotNull())
        .groupBy(KEY)
        .agg(F.percentile_approx(micros, probs, 1000).alias("b"))
        .collect()
    )
    if not bounds:
        return F.lit(0)
    table = F.create_map(*[x for r in bounds for x in (F.lit(r[KEY]), F.array(*[F.lit(int(b)) for b in sorted(set(r["b"]))]))])
    user_bounds = F.element_at(table, F.col(KEY))
    chunk = F.size(F.filter(user_bounds, lambda b: b <= micros))
    return F.when(F.col(KEY).isin([r[KEY] for r in bounds]) & F.col("valid_from").isNotNull(), chunk).otherwise(F.lit(0))


def _timeline(chunked: bool) -> list[str]:
    return [KEY, CHUNK] if chunked else [KEY]


def dedup_versions(unioned: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """One row per ``(user_id, valid_from)``: the copy seen last wins whole."""
    chunked = bool(hot)
    df = unioned.withColumn(CHUNK, timeline_chunks(unioned, hot)) if chunked else unioned
    w = Window.partitionBy(*_timeline(chunked)).orderBy(F.col("valid_from").asc_nulls_first(), *_copy_precedence())
    prev = F.lag("valid_from").over(w)
    first_of_version = (F.row_number().over(w) == 1) | ~prev.eqNullSafe(F.col("valid_from"))
    kept = df.withColumn("__first", first_of_version).where("__first")
    return kept.select(*VERSION_COLUMNS, *([CHUNK] if chunked else []))


def with_neighbours(
    versions: DataFrame,
    prev: tuple[str, ...] = (),
    nxt: tuple[str, ...] = (),
    hot: list[str] | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>``: the values of each user's previous and
    next version in ``valid_from`` order, plus ``has_prev`` and ``has_next``.

    Without ``hot`` users this is one window partitioned by ``user_id``. With
    them, ``versions`` must carry the users' timeline chunks (see
    :func:`timeline_chunks`); neighbours are found within each chunk, and a
    chunk's first and last versions take their missing neighbour from the edge
    rows of the adjacent chunks, a broadcast table of one row per hot user and
    chunk.
    """
    chunked = bool(hot)
    w = Window.partitionBy(*_timeline(chunked)).orderBy(F.col("valid_from").asc_nulls_first())
    cols = {f"prev_{c}": F.lag(c).over(w) for c in prev}
    cols.update({f"next_{c}": F.lead(c).over(w) for c in nxt})
    cols["has_prev"] = F.row_number().over(w) > 1
    cols["has_next"] = F.lead(F.lit(1)).over(w).isNotNull()
    out = versions.withColumns(cols)
    if not chunked:
        return out
    order = F.col("valid_from")
    edges = (
        versions.where(F.col(KEY).isin(hot))
        .groupBy(KEY, CHUNK)
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in dict.fromkeys((*nxt, "valid_from"))]), order).alias("__first"),
            F.max_by(F.struct(*[F.col(c) for c in dict.fromkeys((*prev, "valid_from"))]), order).alias("__last"),
        )
    )
    by_chunk = Window.partitionBy(KEY).orderBy(CHUNK)
    edges = edges.select(
        KEY, CHUNK,
        F.lag("__last").over(by_chunk).alias("__prev_edge"),
        F.lead("__first").over(by_chunk).alias("__next_edge"),
    )
    out = out.join(F.broadcast(edges), [KEY, CHUNK], "left")
    stitched = {f"prev_{c}": F.when(F.col("has_prev"), F.col(f"prev_{c}")).otherwise(F.col("__prev_edge")[c]) for c in prev}
    stitched.update({f"next_{c}": F.when(F.col("has_next"), F.col(f"next_{c}")).otherwise(F.col("__next_edge")[c]) for c in nxt})
    stitched["has_prev"] = F.col("has_prev") | F.col("__prev_edge").isNotNull()
    stitched["has_next"] = F.col("has_next") | F.col("__next_edge").isNotNull()
    return out.withColumns(stitched).drop("__prev_edge", "__next_edge")


def with_chunks(versions: DataFrame, hot: list[str] | None) -> DataFrame:
    """``versions`` with the timeline chunk column when there are hot users."""
    return versions.withColumn(CHUNK, timeline_chunks(versions, hot)) if hot else versions


def close_intervals(versions: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """``valid_to`` = the user's next ``valid_from``; current when there is none.

    When ``hot`` users are given, ``versions`` carries their timeline chunks
    and the lookup is split per chunk (see :func:`with_neighbours`).
    """
    linked = with_neighbours(versions, nxt=("valid_from",), hot=hot)
    return linked.withColumn("valid_to", F.col("next_valid_from")).withColumn(
        "is_current", F.col("valid_to").isNull()
    ).select(*[f.name for f in USERS_HISTORY])


def scd2_merge(stored: DataFrame, incoming: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """Fold incoming versions into a stored history.

    Any new ``valid_from`` opens a version, whatever changed; a re-sent version
    is absorbed, the copy from the latest snapshot winning; users missing from
    the extract keep their rows and stay current. Both windows partition by the
    user key, and the second's order is a prefix of the first's, so the plan
    has one exchange and one sort. Users named in ``hot`` have their timelines
    split into chunks so that no single task holds a whole hot user.
    """
    return close_intervals(dedup_versions(union_versions(stored, incoming), hot), hot)


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The versions of ``after`` that ``before`` lacks or holds with other values.

    ``change`` is ``added``, ``overwritten`` where an attribute differs, or ``relinked`` where
    only ``valid_to`` or ``is_current`` does. Where a version was last seen does not count.
    Texts compare exactly and two nulls are equal.
    """
    links = ("valid_to", "is_current")
    old = before.select(
        F.col(KEY).alias("__key"), F.col("valid_from").alias("__from"),
        F.struct(*ATTRIBUTES).alias("__attributes"), F.struct(*links).alias("__links"),
    )
    same_version = (F.col(KEY) == F.col("__key")) & (F.col("valid_from") == F.col("__from"))
    change = (
        F.when(F.col("__key").isNull(), "added")
        .when(~F.col("__attributes").eqNullSafe(F.struct(*ATTRIBUTES)), "overwritten")
        .when(~F.col("__links").eqNullSafe(F.struct(*links)), "relinked")
    )
    compared = after.join(old, same_version, "left").withColumn("change", change)
    return compared.where(F.col("change").isNotNull()).select(KEY, "valid_from", "change", *ATTRIBUTES, *links)


def tracked_history(
    history: DataFrame, tracked: tuple[str, ...] = TRACKED_ATTRIBUTES, hot: list[str] | None = None
) -> DataFrame:
    """The history as if only ``tracked`` attributes opened versions.

    Per user in ``valid_from`` order, keep the first version and each version
    whose tracked values differ from the previous version's (null equals null),
    then close the intervals over the kept rows. It is derived from the full
    history on read, so a late change between two equal runs still splits them.
    """
    versions = with_chunks(history.drop("valid_to", "is_current"), hot)
    linked = with_neighbours(versions, prev=tracked, hot=hot)
    same = F.lit(True)
    for a in tracked:
        same = same & F.col(f"prev_{a}").eqNullSafe(F.col(a))
    kept = linked.where(~F.col("has_prev") | ~same).select(*versions.columns)
    return close_intervals(kept, hot)


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each user valid at ``instant``."""
    return history.where(
        (F.col("valid_from") <= instant)
        & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    )


def integrity_problems(history: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """Every breach of the history's invariants, one row per (user_id, problem).

    Checked per user in ``valid_from`` order: exactly one current row, no
    repeated ``valid_from``, each ``valid_to`` equal to the next ``valid_from``
    and null on the last version, and ``is_current`` agreeing with ``valid_to``.
    Per-user totals are combined map-side.
    """
    linked = with_neighbours(with_chunks(history, hot), nxt=("valid_from",), hot=hot)
    nxt = F.col("next_valid_from")
    flagged = linked.select(
        KEY,
        F.col("is_current").eqNullSafe(True).alias("cur"),
        (F.col("has_next") & nxt.eqNullSafe(F.col("valid_from"))).alias("repeated"),
        F.when(~F.col("has_next"), F.col("valid_to").isNotNull())
        .otherwise(~F.col("valid_to").eqNullSafe(nxt)).alias("broken"),
        (~F.col("is_current").eqNullSafe(F.col("valid_to").isNull())).alias("mismatch"),
    )
    per_user = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("cur").cast("int")).alias("current"),
        F.max(F.col("repeated").cast("int")).alias("repeated"),
        F.max(F.col("broken").cast("int")).alias("broken"),
        F.max(F.col("mismatch").cast("int")).alias("mismatch"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("current") == 0, F.lit("no current version")),
        F.when(F.col("current") > 1, F.lit("several current versions")),
        F.when(F.col("repeated") == 1, F.lit("repeated version")),
        F.when(F.col("broken") == 1, F.lit("broken chain")),
        F.when(F.col("mismatch") == 1, F.lit("current flag mismatch")),
    ))
    return per_user.select(KEY, F.explode(problems).alias("problem"), F.col("rows").cast("bigint"))


def tier_transitions(history: DataFrame, hot: list[str] | None = None) -> DataFrame:
    """Consecutive versions of a user whose ``plan_tier`` differs (null differs
    from a value): the change date is the UTC date of the later version."""
    linked = with_neighbours(with_chunks(history, hot), prev=("plan_tier",), hot=hot)
    changes = linked.where(
        F.col("has_prev") & ~F.col("prev_plan_tier").eqNullSafe(F.col("plan_tier"))
    ).select(
        utc_date(F.col("valid_from")).alias("change_date"),
        F.col("prev_plan_tier").alias("from_tier"),
        F.col("plan_tier").alias("to_tier"),
    )
    return changes.groupBy("change_date", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("users"))
