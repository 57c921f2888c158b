"""Finding passages of benchmark items in training documents, edited copies included.

Rare word sequences of the items are the seeds: where a document holds a few of one item
in about their order, the passage around them is aligned with the item (Smith-Waterman on
words). The alignment's score tells a copy, a shortened or a reworded one from a chance
likeness.

The benchmark is a query set against all documents. It goes to the executors in blocks of
bounded size, one scan of the documents per block, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.buffers import Words, text_slices
from tidemark.llm.columns import free_name


@dataclass(frozen=True)
class Alignment:
    #: Words of a seed. Items with fewer words are too short to be told from chance.
    seed: int = 3
    #: Seeds of an item are those at most so many times as frequent as its median one, and
    #: those that follow or precede one and the same word at least this often. Copies of an
    #: item raise the count of its seeds, but they also keep the words around them.
    rare_within: float = 4.0
    same_neighbour: float = 0.5
    #: Different seeds that a passage must hold before it is aligned.
    least_seeds: int = 2
    #: Scores of a word that agrees, one that differs, and one that is missing or added.
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    #: Least share of the score that the whole item would have.
    least_score: float = 0.5
    #: Bytes of benchmark text in one block.
    block_bytes: int = 16_000_000


@dataclass
class _Items:
    """A block of benchmark items, with the sorted hashes of their seeds."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list, size: int) -> _Items:
        texts = Words(pa.array([r["text"] for r in rows], pa.string()), plain=True)
        starts, seeds = texts.windows(size)
        item = np.searchsorted(texts.first, starts, side="right") - 1
        words = [texts.hashes[a:b] for a, b in zip(texts.first[:-1], texts.first[1:], strict=True)]
        order = np.argsort(seeds, kind="stable")
        return cls([r["item_id"] for r in rows], words, seeds[order], item[order], (starts - texts.first[item])[order])

    def rare(self, seeds: np.ndarray, counts: np.ndarray, copied: np.ndarray, within: float) -> _Items:
        """Only the seeds that are rare for their item, and those that are frequent because they are copied.

        ``seeds`` are all that occur, in order, with their counts and whether they are ``copied``.
        """
        if not len(self.seeds) or not len(seeds):
            return self
        at = np.minimum(np.searchsorted(seeds, self.seeds), len(seeds) - 1)
        known = seeds[at] == self.seeds
        count = np.where(known, counts[at], 0)
        order = np.lexsort((count, self.item))
        sizes = np.bincount(self.item, minlength=len(self.ids))
        middle = np.cumsum(sizes) - sizes + sizes // 2
        median = count[order][np.minimum(middle, len(order) - 1)]
        keep = (count <= within * np.maximum(median[self.item], 1)) | (known & copied[at])
        return _Items(self.ids, self.words, self.seeds[keep], self.item[keep], self.place[keep])


def align(passage: np.ndarray, item: np.ndarray, how: Alignment) -> int:
    """The best score of any stretch of the passage against any stretch of the item."""
    best, slope = 0, -how.gap * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, how.match, how.mismatch), above[1:] + how.gap)
        # Added words: the best score so far, less the gap for every word since.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope) - slope, 0)
        best = max(best, int(above.max()))
    return best


def _found(words: Words, items: _Items, how: Alignment) -> list[tuple[int, int, int, int, float]]:
    """Text, item, first and last word, and score of every passage that is a copy."""
    starts, hashes = words.windows(how.seed)
    if not len(items.seeds) or not len(starts):
        return []
    low = np.searchsorted(items.seeds, hashes)
    hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == hashes)
    high = np.searchsorted(items.seeds, hashes[hit], side="right")
    times = high - low[hit]
    seed = np.repeat(low[hit], times) + np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(starts[hit], times)
    text = np.searchsorted(words.first, at, side="right") - 1
    item = items.item[seed]
    # Where the item would begin; seeds of one copy agree on it but for added and missing words.
    origin = at - items.place[seed]
    order = np.lexsort((origin, item, text))
    out = []
    begin = 0
    keys = list(zip(text[order].tolist(), item[order].tolist(), origin[order].tolist(), seed[order].tolist(), strict=True))
    for end in range(1, len(keys) + 1):
        if end < len(keys) and keys[end][:2] == keys[begin][:2]:
            size = len(items.words[keys[begin][1]])
            if keys[end][2] - keys[end - 1][2] <= size // 4 + 2:
                continue
        t, i = keys[begin][:2]
        if len({k[3] for k in keys[begin:end]}) >= min(how.least_seeds, len(items.words[i]) - how.seed + 1):
            item_words = items.words[i]
            slack = len(item_words) // 4 + 2
            first = max(int(words.first[t]), keys[begin][2] - slack)
            last = min(int(words.first[t + 1]), keys[end - 1][2] + len(item_words) + slack)
            score = align(words.hashes[first:last], item_words, how) / (how.match * len(item_words))
            if score >= how.least_score:
                out.append((t, i, first - int(words.first[t]), last - int(words.first[t]), score))
        begin = end
    return out


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, how: Alignment = Alignment()
) -> DataFrame:
    """Passages of documents that copy benchmark items, also with edits.

    Returns doc_id, item_id, first_word and last_word (a stretch that holds the passage,
    counted in words without punctuation) and score, the share of the item's own score.
    Clean documents have no row. Null and empty texts match nothing; rows that repeat a
    document or an item are found each on its own.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // how.block_bytes
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType
    schema = (
        f"doc_id {kind}, item_id {item_kind.simpleString()}, first_word int, last_word int, score double"
    )
    ids = to_arrow_type(item_kind)
    context = documents.sparkSession.sparkContext
    results = []
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        block = _Items.of(own.collect(), how.seed)
        everything = context.broadcast(np.unique(block.seeds))

        def count(batches: Iterator[pa.RecordBatch], seeds=everything) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_slices(batch):
                    words = Words(rows.column("text"), plain=True)
                    starts, hashes = words.windows(how.seed)
                    at = np.searchsorted(seeds.value, hashes)
                    known = np.append(seeds.value, 0)[at] == hashes
                    starts, hashes = starts[known], hashes[known].view(np.int64)
                    around = np.concatenate([[0], words.hashes, [0]]).astype(np.uint64).view(np.int64)
                    for side, neighbour in enumerate((around[starts], around[starts + how.seed + 1])):
                        yield pa.record_batch(
                            [pa.array(hashes), pa.array(np.full(len(hashes), side, np.int8)), pa.array(neighbour)],
                            names=["seed", "side", "neighbour"],
                        )

        # One row per seed of the block comes back.
        counted = (
            texts.select("text").mapInArrow(count, "seed long, side byte, neighbour long")
            .groupBy("seed", "side", "neighbour").agg(F.count("*").alias("n"))
            .groupBy("seed", "side").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
            .groupBy("seed").agg(F.max("n").alias("n"), F.max("most").alias("most")).toArrow()
        )
        occurring = counted.column("seed").to_numpy().view(np.uint64)
        order = np.argsort(occurring)
        n, most = (counted.column(c).to_numpy()[order] for c in ("n", "most"))
        rare = context.broadcast(block.rare(occurring[order], n, most >= how.same_neighbour * n, how.rare_within))

        def find(batches: Iterator[pa.RecordBatch], items=rare) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_slices(batch):
                    found = _found(Words(rows.column("text"), plain=True), items.value, how)
                    yield pa.record_batch(
                        [
                            rows.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                            pa.array([items.value.ids[f[1]] for f in found], ids),
                            pa.array([f[2] for f in found], pa.int32()), pa.array([f[3] for f in found], pa.int32()),
                            pa.array([f[4] for f in found], pa.float64()),
                        ],
                        names=["doc_id", "item_id", "first_word", "last_word", "score"],
                    )

        results.append(texts.mapInArrow(find, schema))
    return reduce(DataFrame.unionByName, results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, how: Alignment = Alignment()
) -> DataFrame:
    """The documents without a passage of a benchmark item; columns as given.

    Of rows that repeat an id, only those go whose text holds a passage.
    """
    found, version = free_name(documents, "found_id"), free_name(documents, "found_version")
    # The text's hash travels as part of the id, to tell rows apart that share one.
    known = documents.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc_id"), "text")
    leaks = find_contamination(known, benchmark, how).select(
        F.col("doc_id.doc_id").alias(found), F.col("doc_id.version").alias(version)
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(found)) & (F.xxhash64("text") == F.col(version))
    return documents.join(leaks, same, "left_anti")
