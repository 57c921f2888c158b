"""Deterministic keep-one-per-group de-duplication.

One operator serves every feed: partition by the group key, order by a total
order in which every step puts nulls last, keep row one. The
``row_number() == 1`` shape lets Spark insert a partial ``WindowGroupLimit``
before the shuffle, so a group with many copies is cut down map-side and
never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import PLAYS, USERS, TableSpec

_RANK = "__rank"


def nulls_last(name: str | Column, descending: bool = False) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def keep_first(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order``; drop the rest.

    Rows are sorted by the group's columns in turn, which is faster if the first tells most apart.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def event_order(scope: Sequence[str] = (), spec: TableSpec = PLAYS) -> list[Column]:
    """Survivor order of events: the spec's leading columns (for plays the earliest record
    time, then the smallest duration), then ``scope`` columns and the spec's
    tie-breakers, all ascending with nulls last."""
    return [nulls_last(c) for c in (*spec.leading, *scope, *spec.tie_breakers)]


def event_order_key(scope: Sequence[str] = (), spec: TableSpec = PLAYS) -> Column:
    """The survivor order of :func:`event_order` as one sortable struct, for
    ``min_by`` in an aggregate: each step is preceded by its null flag, so
    nulls sort last at every step."""
    cols = [*spec.leading, *scope, *spec.tie_breakers]
    return F.struct(*[x for c in cols for x in (F.col(c).isNull(), F.col(c))])


def dedup_events(valid: DataFrame, per_snapshot: bool = True, spec: TableSpec = PLAYS) -> DataFrame:
    """One valid event per key within each snapshot (or across all of them).

    Within a snapshot the group is ``(key, snapshot_date)``, so a record
    re-sent on a later day is kept again there. Across snapshots the earlier
    snapshot breaks ties after the leading columns.
    """
    if per_snapshot:
        return keep_first(valid, [spec.key, "snapshot_date"], event_order(spec=spec))
    return keep_first(valid, [spec.key], event_order(["snapshot_date"], spec))


def dimension_order(latest: bool = False) -> list[Column]:
    """Survivor order of user rows: version time (earliest by default), then the
    attributes and raw times ascending, nulls last."""
    return [nulls_last("valid_from", descending=latest)] + [
        nulls_last(c) for c in USERS.tie_breakers
    ]


def dedup_dimension(valid: DataFrame, latest: bool = False) -> DataFrame:
    """One valid row per user within each extract.

    By default the earliest version wins, so of an old and a new version sent in
    one extract the old one is kept; ``latest=True`` reverses that.
    """
    return keep_first(valid, [USERS.key, "snapshot_date"], dimension_order(latest))
