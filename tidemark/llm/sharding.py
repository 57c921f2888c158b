"""Sharding a table of documents into parts of near equal bytes with a k-d tree.

The documents are points in a space of metadata: place in the id order, size, source
and language. A node of the tree is cut at the weighted median of its widest dimension,
the weights being bytes, until each leaf is one shard. Documents that are alike in
their metadata thus share a shard.

The medians are found by counting: bytes are summed by range of the dimension, the
range that holds the median is divided again, until what it holds no longer matters.
Only one row per node reaches the driver in each pass, rows never move, and the fitted
tree is a handful of comparisons that any later batch can be put through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_root

#: Bytes that a document takes besides its text.
OVERHEAD = 16

#: Bits of a sort key: the dimension, then the text's checksum, then the id's hash.
#: Equal texts stay together; only a group larger than a cut allows is divided by id.
DIMENSION_BITS, TEXT_BITS, ID_BITS = 16, 26, 20
KEY_BITS = DIMENSION_BITS + TEXT_BITS + ID_BITS
#: Bits of the key that one pass settles.
PASS_BITS = 14

#: Parts that the copies of one text are dealt to where they meet their group's place.
COPIES_APART = 16

#: Rows that one task numbers within a shard, about.
NUMBERED_TOGETHER = 200_000


@dataclass(frozen=True)
class Cut:
    """Rows of a node whose key in ``dimension`` is under ``key`` go left."""

    dimension: int
    key: int


#: Numbers that place a document; those of a group of equal texts are its first member's.
DIMENSIONS = ("by_id", "by_size", "by_source", "by_lang")


def _points(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))

    def code(column: str) -> Column:
        return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")).cast("double")

    return documents.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.struct(
            F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)).alias("by_id"),
            F.log2(F.octet_length(text) + OVERHEAD).alias("by_size"),
            code("source").alias("by_source"),
            code("lang").alias("by_lang"),
        ).alias("place"),
    )


def _placed_by_group(points: DataFrame) -> DataFrame:
    """The points with the place that their group of equal texts has in every dimension.

    Only texts with copies need the join. A group's copies are dealt to several parts, so
    that one text in a large share of all rows doesn't make one long task.
    """
    groups = (
        points.groupBy(F.col("text_crc32").alias("of_text"), F.col("size").alias("of_size"))
        .agg(F.min("place").alias("group"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(COPIES_APART - 1))))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPIES_APART)).cast("int")
    same = (
        (F.col("text_crc32") == F.col("of_text")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part"))
    )
    placed = points.withColumn("part", part).join(groups, same, "left")
    return placed.select("doc_id", "size", "text_crc32", F.coalesce("group", "place").alias("at")).select(
        "doc_id", "size", "text_crc32", "at.*"
    )


def _scaled(points: DataFrame) -> DataFrame:
    """The points with one sort key per dimension, in the array ``keys``.

    A dimension counts from 0 to 2^16 - 1 over its range in the table.
    """
    ranges = points.agg(
        *(f(d).alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max))
    ).first()
    text = F.pmod(F.col("text_crc32"), F.lit(2**TEXT_BITS))
    row = F.pmod(F.xxhash64("doc_id"), F.lit(2**ID_BITS))
    ties = F.shiftleft(text, ID_BITS) + row
    keys = []
    for d in DIMENSIONS:
        low, high = ranges[f"min_{d}"] or 0.0, ranges[f"max_{d}"] or 0.0
        share = (F.col(d) - low) / (high - low) if high > low else F.lit(0.0)
        place = F.floor(share * (2**DIMENSION_BITS - 1)).cast("long")
        keys.append(F.shiftleft(place, TEXT_BITS + ID_BITS) + ties)
    return points.select("doc_id", "size", "text_crc32", F.array(*keys).alias("keys"))


def _by_node(values: dict[int, int], node: Column) -> Column:
    """The value of a row's node, null where there is none."""
    pairs = values or {0: 0}
    return F.try_element_at(
        F.create_map(*(F.lit(x).cast("long") for pair in pairs.items() for x in pair)), node
    )


def _node(cuts: dict[int, Cut]) -> Column:
    """The leaf that a row reaches from node 1; the children of node n are 2n and 2n + 1."""
    keys = {n: cut.key for n, cut in cuts.items()}
    dimensions = {n: cut.dimension for n, cut in cuts.items()}
    depth = max((n.bit_length() for n in cuts), default=0)

    def step(node: Column, _: Column) -> Column:
        cut = _by_node(keys, node)
        key = F.get("keys", _by_node(dimensions, node).cast("int"))
        return F.when(cut.isNull(), node).otherwise(2 * node + (key >= cut).cast("long"))

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(1).cast("long"), step)


def fit_tree(
    points: DataFrame, shards: int, tolerance: float = 0.001, group_tolerance: float = 0.01
) -> dict[int, Cut]:
    """Cuts by node that divide the points into ``shards`` leaves of near equal bytes.

    ``tolerance`` is the share of a shard's bytes that a cut may be off. It may be off by
    ``group_tolerance`` where that keeps a group of equal texts whole.
    """
    leaves, cuts = {1: shards}, {}
    while wide := {n: k for n, k in leaves.items() if k > 1}:
        placed = points.withColumn("node", _node(cuts)).where(F.col("node").isin(list(wide)))
        spreads = placed.groupBy("node").agg(
            F.sum("size").alias("total"),
            *((F.max(F.col("keys")[i]) - F.min(F.col("keys")[i])).alias(d) for i, d in enumerate(DIMENSIONS)),
        ).collect()
        widest = {r["node"]: max(range(len(DIMENSIONS)), key=lambda i: r[DIMENSIONS[i]]) for r in spreads}
        totals = {r["node"]: r["total"] for r in spreads}
        # A node without rows is cut anywhere: its leaves stay empty.
        cuts |= {n: Cut(0, 0) for n in wide if n not in totals}
        goal = {n: totals[n] * (wide[n] // 2) / wide[n] for n in totals}
        off = {n: tolerance * totals[n] / wide[n] for n in totals}
        low, below, open_nodes, bits = dict.fromkeys(totals, 0), dict.fromkeys(totals, 0), set(totals), KEY_BITS
        while open_nodes and bits > 0:
            bits = max(0, bits - PASS_BITS)
            chosen = sorted(open_nodes)
            node = F.col("node")
            key = F.get("keys", _by_node(widest, node).cast("int"))
            part = F.shiftright(key - _by_node(low, node), bits)
            summed = (
                placed.where(node.isin(chosen))
                .select("node", part.alias("part"), "size")
                .where((F.col("part") >= 0) & (F.col("part") < 2**PASS_BITS))
                .groupBy("node", "part").agg(F.sum("size").alias("held"))
            )
            through = F.sum("held").over(Window.partitionBy("node").orderBy("part"))
            wanted = _by_node({n: math.ceil(goal[n] - below[n]) for n in chosen}, node)
            crossing = (
                summed.withColumn("through", through)
                .where(F.col("through") >= wanted)
                .groupBy("node").agg(F.min(F.struct("part", "held", "through")).alias("at"))
            )
            for n, at in crossing.collect():
                before = below[n] + at["through"] - at["held"]
                low[n] += at["part"] << bits
                allowed = off[n] * (group_tolerance / tolerance if bits <= ID_BITS else 1)
                if at["held"] <= allowed or bits == 0:
                    nearer = goal[n] - before > before + at["held"] - goal[n]
                    cuts[n] = Cut(widest[n], low[n] + ((1 << bits) if nearer else 0))
                    open_nodes.discard(n)
                below[n] = before
        for n, k in wide.items():
            del leaves[n]
            leaves |= {2 * n: k // 2, 2 * n + 1: k - k // 2}
    return cuts


def _leaf_order(cuts: dict[int, Cut], node: int = 1) -> list[int]:
    if node not in cuts:
        return [node]
    return _leaf_order(cuts, 2 * node) + _leaf_order(cuts, 2 * node + 1)


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Returns doc_id, size (bytes of the text, none for null, plus 16), text_crc32,
    shard (from 0) and slot, the document's place in its shard, without gaps from 0.
    Every row gets a place, repeated rows and null ids too. A table with fewer bytes
    than shards can share leaves some shards empty.
    """
    shared_root(documents.sparkSession)
    points = _scaled(_placed_by_group(_points(documents).checkpoint())).checkpoint()
    cuts = fit_tree(points, shards)
    number = {leaf: i for i, leaf in enumerate(_leaf_order(cuts))}
    leaf = F.create_map(*(F.lit(x) for pair in number.items() for x in pair))
    groups = 1 + points.count() // (shards * NUMBERED_TOGETHER)
    placed = points.select(
        "doc_id", "size", "text_crc32",
        leaf[_node(cuts)].alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)).alias("part"),
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("shard").alias("of_shard"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
    )
    within = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    )
    return (
        placed.withColumn("within", within)
        .join(starts, (F.col("shard") == F.col("of_shard")) & (F.col("part") == F.col("of_part")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )
