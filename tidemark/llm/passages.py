"""Removing passages of words that an earlier document already holds.

A window of words is removed where its sequence also starts in a document with a smaller
id. The search goes level by level: short sequences first, at places that the text's own
content chooses; only those that recur are extended to twice their length, and so on up to
the window. Most of a corpus drops out at the first level, as a few bytes per place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import Stretches, Words, blocks, text_slices, whole_groups

#: Words of the shortest sequences looked for.
SEED = 4
#: Bits of a seed's hash that are compared; two seeds with the same ones cost time, not results.
_SEED_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)
#: Words of the longest windows: places within a block are stored in 8 bits.
LONGEST_WINDOW = 128
#: Bytes of candidates that a task compares together, if no single seed has more.
COMPARED_TOGETHER = 16_000_000


def _recurring(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the smallest document with an equal key, and whether any other document has it."""
    _, group = np.unique(keys, return_inverse=True)
    low = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    high = np.full(len(low), np.iinfo(np.int64).min)
    np.minimum.at(low, group, documents)
    np.maximum.at(high, group, documents)
    return low[group], (low != high)[group]


def _extend(rows: pa.Table, window: int) -> pa.RecordBatch:
    """The windows, as runs of words, that a smaller document has. All blocks of a seed are here."""
    packed = rows.column("words").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1] // 4
    words = np.frombuffer(packed.buffers()[2], np.uint32)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    stretches = Stretches(words + np.uint64(1))
    counts = np.diff(offsets) - (window - 1)
    row = np.repeat(np.arange(len(counts)), counts)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + shift
    document = rows.column("document").to_numpy()[row]
    # Equal windows have their seed at the same place.
    seed_at = rows.column("seed_at").to_numpy()[row] - shift
    size, first = SEED, np.full(len(row), -1, dtype=np.int64)
    while size < window and len(row):
        size = min(2 * size, window)
        begin = np.minimum(seed_at, window - size)
        keys = stretches.hash(start + begin, start + begin + size) + seed_at.astype(np.uint64)
        first, recurs = _recurring(keys, document)
        row, start, document, seed_at, shift, first = (
            x[recurs] for x in (row, start, document, seed_at, shift, first)
        )
    lost = first < document
    row, shift = row[lost], shift[lost]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(shift) != 1))[: len(row)])
    length = np.diff(np.append(new, len(row)))
    at = rows.column("first").to_numpy()[row[new]] + shift[new]
    return pa.record_batch(
        [
            pa.array(rows.column("version").to_numpy()[row[new]]),
            pa.array(at.astype(np.int32)),
            pa.array((at + length - 1 + window).astype(np.int32)),
        ],
        names=["version", "begin", "end"],
    )


def repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """Per text (version) its first document and the spans of words that smaller documents hold."""
    if not SEED < window <= LONGEST_WINDOW:
        raise ValueError(f"a window has {SEED + 1} to {LONGEST_WINDOW} words, not {window}")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = Words(rows.column("text"))
                first, count, place, seed = blocks(words.stretches, words.first, window, SEED)
                row = np.searchsorted(words.first, first, side="right") - 1
                at = ((first - words.first[row]) << 16) | ((place - first) << 8) | count
                yield pa.record_batch(
                    [
                        pa.array((seed & _SEED_BITS).view(np.int64)), pa.array(rows.column("version").to_numpy()[row]),
                        pa.array(rows.column("document").to_numpy()[row]), pa.array(at),
                    ],
                    names=["seed", "version", "document", "at"],
                )

    chosen = texts.mapInArrow(choose, "seed long, version long, document long, at long")
    seeds = (
        chosen.groupBy("seed").agg(F.min("version").alias("a"), F.max("version").alias("b"))
        .where("a != b").select("seed")
    )
    wanted = (
        chosen.join(seeds, "seed").groupBy("version")
        .agg(F.collect_set(F.struct("seed", "at")).alias("blocks"), F.min("document").alias("first_document"))
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=2_000_000):
                words = Words(rows.column("text"))
                lists = rows.column("blocks")
                parts, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
                row = np.repeat(np.arange(len(sizes)), sizes)
                at = parts.field(1).to_numpy()
                first, seed_at, count = at >> 16, (at >> 8) & 255, at & 255
                begin = words.first[row] + first
                # 32 bits of each word: a window of many words is still told apart by all of them.
                short = words.hashes.astype(np.uint32)
                length = count + window - 1
                ends = np.cumsum(length)
                inside = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - length, length)
                data = short[np.repeat(begin, length) + inside]
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(length),
                    [None, pa.py_buffer(np.append(0, ends).astype(np.int64) * 4), pa.py_buffer(data)],
                )
                yield pa.record_batch(
                    [
                        parts.field(0), pa.array(rows.column("version").to_numpy()[row]),
                        pa.array(rows.column("document").to_numpy()[row]),
                        pa.array(first.astype(np.int32)), pa.array(seed_at.astype(np.int32)),
                        packed.cast(pa.binary()),
                    ],
                    names=["seed", "version", "document", "first", "seed_at", "words"],
                )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "seed", COMPARED_TOGETHER):
            yield _extend(rows, window)

    # The first document is the lowest one. Asking for "at most" keeps it out of the join's
    # keys, so that this join and the last one can share one shuffle of the texts.
    candidates = texts.join(wanted, "version").where("document <= first_document").select(
        "version", "document", "text", "blocks"
    ).mapInArrow(gather, "seed long, version long, document long, first int, seed_at int, words binary")
    return (
        candidates.repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(extend, "version long, begin int, end int")
        .groupBy("version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )


def remove_repeated_words(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word in a window of ``window`` words that a document with a smaller id holds.

    Windows are judged on the input. Returns one row per input row: doc_id, n_words,
    n_removed and kept, the remaining words joined by one space. Null counts as empty
    text. Ids are integers; a null id counts as larger than any other. Rows that repeat an id
    with the same text are alike, with other texts they are documents of equal rank, which
    take nothing from each other.
    """
    last = F.lit(2**63 - 1)
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("document"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").alias("version"),
    )
    spans = repeated_passages(texts, window)
    firsts = texts.groupBy("version").agg(F.min("document").alias("first_document"), F.count("*").alias("n")).where("n > 1")
    found = spans.join(firsts.drop("n"), "version", "full")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                out = []
                columns = (rows.column(c).to_pylist() for c in ("text", "document", "first_document", "spans"))
                for text, document, first, spans in zip(*columns, strict=True):
                    words = text.encode().split()
                    total = len(words)
                    if first is not None and first < document and total >= window:
                        words = []
                    elif spans:
                        lost = np.zeros(total + 1, dtype=np.int32)
                        for s in spans:
                            lost[s["begin"]] += 1
                            lost[s["end"]] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(lost)[:-1] == 0).tolist()]
                    out.append((total, total - len(words), b" ".join(words)))
                sizes, removed, kept = zip(*out, strict=True) if out else ((), (), ())
                yield pa.record_batch(
                    [
                        rows.column("document"), pa.array(sizes, pa.int64()),
                        pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["document", "n_words", "n_removed", "kept"],
                )

    return (
        texts.join(found, "version", "left").select("text", "document", "first_document", "spans")
        .mapInArrow(cut, "document long, n_words long, n_removed long, kept string")
        .select(F.nullif("document", last).alias("doc_id"), "n_words", "n_removed", "kept")
    )
