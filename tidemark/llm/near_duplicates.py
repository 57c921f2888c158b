"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its word shingles. Its MinHash signature is read in several
orders; in each order all signatures are sorted, and documents that share the longest
prefix with their neighbours are candidates. How deep that prefix is depends on the region:
where many documents are alike it is long, elsewhere short, so no depth has to be chosen.
A sketch that travels along drops neighbours that are unlike after all, and every link is
confirmed on the full sets. Links make groups, of which one document is kept.

Where a group is large, its copies can hide the original from each other: each is like the
original but not like its neighbours. The documents with the most links in a group are therefore
also compared with everything that shares a few hashes with them in some order. This goes on for
groups that have grown by it, until none does.

Documents with equal sets take part once. The number of candidates is at most a constant
for each document, order and repetition, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import Words, text_slices, window_starts
from tidemark.llm.columns import free_name
from tidemark.llm.components import connected_components, stored
from tidemark.session import shared_root


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how hard to look."""

    #: Words in a shingle; a shorter text is one shingle.
    shingle: int = 5
    #: Least per cent that the common shingles are of all shingles of two documents.
    percent: int = 80
    #: Sorted orders, and hashes in each. A pair at 80 % shares the five hashes that mostly
    #: suffice with a chance of a third in each order.
    orders: int = 20
    depth: int = 8
    #: Neighbours looked at on one side, in each order.
    reach: int = 2
    #: Hashes in the sketch, and how far its estimate may lie under ``percent``.
    sketch: int = 40
    slack: int = 20
    #: Hashes that a document shares with a hub in some order to be compared with it, and the
    #: slack for hubs. These pairs meet in no other way, so fewer may be lost to the sketch.
    hub_depth: int = 4
    hub_slack: int = 30
    #: Hubs of a group that are tried at a time; more follow while the group grows.
    hubs: int = 3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of the different shingles of every text, in lower case (A-Z only)."""
    words = Words(texts, lower=True)
    starts = window_starts(words.first, size)
    hashes = words.stretches.hash(starts, starts + size)
    counts = np.maximum(np.diff(words.first) - (size - 1), 0)
    ends = np.cumsum(counts)
    for first, last, begin, end in zip(words.first[:-1], words.first[1:], ends - counts, ends, strict=True):
        if begin < end:
            yield np.unique(hashes[begin:end])
        elif first < last:
            yield words.stretches.hash(np.array([first]), np.array([last]))
        else:
            yield hashes[:0]


def _signatures(documents: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, version (the text's hash), n_shingles, node (128 bits for the set) and signature."""
    random = np.random.default_rng(31)
    hashes = how.orders * how.depth
    flips = random.integers(0, 2**32, (hashes, 1), dtype=np.uint32)
    factors = random.integers(0, 2**32, (hashes, 1), dtype=np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sizes, nodes, signatures = [], [], []
                for found in shingle_sets(rows.column("text"), how.shingle):
                    sizes.append(len(found))
                    if not len(found):
                        nodes.append(None)
                        signatures.append(None)
                        continue
                    low = np.full(hashes, 2**32 - 1, dtype=np.uint32)
                    for part in np.array_split(found, len(found) // 2048 + 1):
                        x = (part ^ (part >> np.uint64(32))).astype(np.uint32)
                        np.minimum(low, ((x ^ flips) * factors).min(axis=1), out=low)
                    total = np.array([found.sum(), (found * (found | np.uint64(1))).sum()], dtype=np.uint64)
                    nodes.append(total.tobytes())
                    # The low half of a minimum is as good as random.
                    signatures.append(low.astype(">u2").tobytes())
                yield pa.record_batch(
                    [
                        rows.column("doc_id"), rows.column("version"), pa.array(sizes, pa.int64()),
                        pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary()),
                    ],
                    names=["doc_id", "version", "n_shingles", "node", "signature"],
                )

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        sign, f"doc_id {kind}, version long, n_shingles long, node binary, signature binary"
    )


def _picked(how: Similarity) -> np.ndarray:
    """The signature's bytes that make the sketch: hashes from all over it, one byte of each."""
    return np.linspace(0, how.orders * how.depth - 1, how.sketch).astype(int) * 2 + 1


def _ordered(sets: DataFrame, how: Similarity) -> DataFrame:
    """prefix (the order, then its hashes), node and sketch of every set in every order."""
    width = 2 * how.depth
    picked = _picked(how)

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            table = table.reshape(batch.num_rows, how.orders * width)
            sketches = pa.array([row.tobytes() for row in table[:, picked]], pa.binary())
            for order in range(how.orders):
                prefix = np.hstack([np.full((len(table), 1), order, np.uint8), table[:, order * width : (order + 1) * width]])
                yield pa.record_batch(
                    [pa.array([row.tobytes() for row in prefix], pa.binary()), batch.column("node"), sketches],
                    names=["prefix", "node", "sketch"],
                )

    return sets.select("node", "signature").mapInArrow(orders, "prefix binary, node binary, sketch binary")


def _candidates(sets: DataFrame, how: Similarity) -> DataFrame:
    """Pairs of nodes (a < b) that are neighbours in some order and look alike."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            n = rows.num_rows
            prefix, node, sketch = (
                np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(n, -1)
                for c in ("prefix", "node", "sketch")
            )
            # Two bytes are one hash; the first byte is the order.
            hashes = prefix[:, 1:].copy().view(np.uint16)
            fresh = held.num_rows if held else 0
            shared = []
            for step in range(1, how.reach + 1):
                alike = (hashes[step:] == hashes[:-step]) & (prefix[step:, :1] == prefix[:-step, :1])
                shared.append(np.minimum.accumulate(alike, axis=1).sum(axis=1))
            deepest = np.zeros(n, dtype=np.int64)
            if len(shared[0]):
                np.maximum(deepest[1:], shared[0], out=deepest[1:])
                np.maximum(deepest[:-1], shared[0], out=deepest[:-1])
            first, second = [], []
            for step, common in enumerate(shared, 1):
                later = np.arange(step, n)
                # The region's own depth, or one less: its longest common prefixes.
                near = (common >= np.maximum(1, np.minimum(deepest[step:], deepest[:-step]) - 1)) & (later >= fresh)
                later = later[near]
                equal = (sketch[later] == sketch[later - step]).mean(axis=1)
                later = later[100 * equal >= how.percent - how.slack]
                first.append(later - step)
                second.append(later)
            a, b = np.concatenate(first), np.concatenate(second)
            names = rows.column("node").to_pylist()
            pairs = {tuple(sorted((names[i], names[j]))) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
            yield pa.record_batch(
                [pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary())],
                names=["a", "b"],
            )
            held = rows.slice(max(0, n - how.reach)).to_batches()[0] if n else held

    # Rows that agree in the prefix are told apart by their node, so that a dense region is
    # spread over tasks. Neighbours that a border between tasks parts meet in other orders.
    return (
        _ordered(sets, how).repartitionByRange("prefix", "node").sortWithinPartitions("prefix", "node")
        .mapInArrow(neighbours, "a binary, b binary").distinct()
    )


def _small(frame: DataFrame) -> DataFrame:
    """The checkpointed table, sent to all executors in a join if it has few rows."""
    return F.broadcast(frame) if frame.count() <= 200_000 else frame


def _hubs(
    links: DataFrame, groups: DataFrame, grown: DataFrame | None, used: DataFrame | None, how: Similarity
) -> DataFrame:
    """hub and hub_component: the nodes with the most links in each group that has grown.

    A node with fewer links than it has neighbours in one order has no crowd around it.
    """
    degrees = (
        links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        .where(F.col("degree") >= 2 * how.reach)
    )
    if used is not None:
        degrees = degrees.join(used.select(F.col("hub").alias("node")), "node", "left_anti")
    crowded = degrees.join(groups, "node")
    if grown is not None:
        crowded = crowded.join(grown, "component", "left_semi")
    # Only the first few rows of a group leave each task.
    first = F.row_number().over(Window.partitionBy("component").orderBy(F.desc("degree"), "node"))
    return (
        crowded.withColumn("place", first).where(F.col("place") <= how.hubs)
        .select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    )


def _keyed(sets: DataFrame, how: Similarity) -> DataFrame:
    """Every set with its signature once for each order, by the order and its first hashes."""
    keys = F.array(*(
        F.concat(F.lit(bytes([order])), F.substring("signature", 1 + 2 * how.depth * order, 2 * how.hub_depth))
        for order in range(how.orders)
    ))
    return sets.select("node", "signature", F.explode(keys).alias("key"))


def _around(hubs: DataFrame, sets: DataFrame, groups: DataFrame, how: Similarity) -> DataFrame:
    """Pairs (a < b) of a hub and a node that shares a key with it, look alike and are in two groups so far."""
    picked = _picked(how)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)[:, picked]
                    for c in ("signature", "hub_signature")
                )
                near = 100 * (one == other).mean(axis=1) >= how.percent - how.hub_slack
                yield batch.select(["node", "hub"]).filter(pa.array(near))

    known = sets.select(F.col("node").alias("hub"), "signature")
    around = _keyed(known.join(_small(hubs), "hub").withColumnRenamed("hub", "node"), how).select(
        "key", F.col("node").alias("hub"), F.col("signature").alias("hub_signature")
    ).checkpoint()
    pairs = (
        _keyed(sets, how).join(_small(around), "key").where("node != hub")
        .select("node", "signature", "hub", "hub_signature")
        .mapInArrow(alike, "node binary, hub binary").distinct()
    )
    return (
        pairs.join(groups, "node", "left").join(_small(hubs), "hub")
        .where("component is null or component != hub_component")
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    )


def _joined(groups: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups after new links between them, and the components that have grown.

    Only groups with a new link are contracted, not all links again.
    """
    ends = found
    for end in ("a", "b"):
        own = groups.toDF(end, f"of_{end}")
        ends = ends.join(own, end, "left").withColumn(end, F.coalesce(f"of_{end}", end)).drop(f"of_{end}")
    onward = stored(connected_components(ends))
    moved = onward.toDF("component", "to")
    kept = groups.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    # Nodes that had no link before are groups of their own.
    fresh = onward.join(groups.select(F.col("component").alias("node")).distinct(), "node", "left_anti")
    return stored(kept.unionByName(fresh.select("node", "component"))), onward.select("component").distinct()


def _shown_texts(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text: one document shows the set of each node."""
    shown = (
        nodes.join(sets, "node").select("node", F.col("shown.doc_id").alias("shown_id"), "shown.version").checkpoint()
    )
    return (
        documents.select("doc_id", "text", F.xxhash64("text").alias("version")).join(_small(shown), "version")
        .where(F.col("doc_id").eqNullSafe(F.col("shown_id")))
        .select("node", "text").dropDuplicates(["node"]).checkpoint()
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _linked(documents: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """node and component of every node that has a near duplicate."""
    pairs = _candidates(sets, how).checkpoint()
    texts = _shown_texts(documents, sets, _ends(pairs))
    links = stored(_confirmed(pairs, texts, how))
    groups = stored(connected_components(links))
    grown = used = None
    while True:
        hubs = _hubs(links, groups, grown, used, how).checkpoint()
        if hubs.isEmpty():
            return groups
        pairs = _around(hubs, sets, groups, how).checkpoint()
        ends = _ends(pairs).checkpoint()
        unseen = ends.join(texts.select("node"), "node", "left_anti").checkpoint()
        if not unseen.isEmpty():
            texts = texts.unionByName(_shown_texts(documents, sets, unseen))
        # Only the texts of these pairs are shuffled.
        found = stored(_confirmed(pairs, texts.join(_small(ends), "node", "left_semi"), how))
        if found.isEmpty():
            return groups
        links = links.unionByName(found)
        groups, grown = _joined(groups, found)
        used = hubs if used is None else used.unionByName(hubs)


def _confirmed(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. ``texts`` has node and text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_a", 2_000_000):
                both = zip(
                    shingle_sets(rows.column("text_a"), how.shingle),
                    shingle_sets(rows.column("text_b"), how.shingle), strict=True,
                )
                good = []
                for x, y in both:
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * common >= how.percent * (len(x) + len(y) - common))
                yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .mapInArrow(compare, "a binary, b binary")
    )


def group_near_duplicates(documents: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked, directly or through others, by near duplication.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id (the
    smallest id of its group) and kept (whether that is its own id). Null and blank texts
    have no shingles and stand alone, as does everything in a table without duplicates.
    Rows with a null id can link others; they have the group's id and are not kept if the
    group has one, else they are kept. Of rows that repeat the kept id, all are kept.
    """
    return _grouped(documents, how).drop("version")


def _grouped(documents: DataFrame, how: Similarity) -> DataFrame:
    """As :func:`group_near_duplicates`, with the hash of each row's text."""
    shared_root(documents.sparkSession)
    signed = _signatures(documents, how).checkpoint()
    # The text's hash tells rows apart that share an id.
    sets = (
        signed.where("node is not null").groupBy("node")
        .agg(
            F.min("doc_id").alias("low"), F.min("signature").alias("signature"),
            F.min(F.struct("doc_id", "version")).alias("shown"),
        )
    )
    groups = _linked(documents, sets, how)
    named = (
        sets.select("node", "low").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    members = named.join(lowest, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(members, "node", "left").select(
        "doc_id", "version", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The documents without all but one of every group of near duplicates; columns as given.

    Of rows that repeat an id, only those go whose text is a near duplicate of another id's.
    """
    gone, version = free_name(documents, "gone_id"), free_name(documents, "gone_version")
    found = _grouped(documents, how).where("not kept").select(
        F.col("doc_id").alias(gone), F.col("version").alias(version)
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(gone)) & (F.xxhash64("text") == F.col(version))
    return documents.join(found, same, "left_anti")
