"""Removing long passages that occur more than once, byte for byte, with suffix sorting.

The suffixes of all texts are sorted as far as they can matter: two places hold the same
string of a given length exactly if their suffixes, cut to that length, end up equal.

* Every window of that length belongs to a block whose seed its own content chooses, so
  equal windows lie in blocks with equal seeds. Blocks whose seed occurs once are done.
* The rest is dealt out by seed, and each task sorts its suffixes deep-shallow: all of them
  by their first bytes, then the groups that are still together with blind tries, which
  compare a suffix with one leader and branch where it first differs.

Texts that occur as a whole more than once take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name
from tidemark.llm.buffers import BYTE_VALUES, Stretches, blocks, text_bytes, text_slices, whole_groups
from tidemark.llm.components import stored

#: Bytes per comparison, and comparisons of the shallow sort.
_WORD, _SHALLOW = 8, 2
#: Bytes of blocks that a task sorts together, if no single seed has more.
SORTED_TOGETHER = 8_000_000


#: What sorting finds of a start: no other has the same string, it is the first that has it, or a later one.
ALONE, FIRST, LATER = 0, 1, 2


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether others have the same ``length`` bytes (at least 16) after them.

    Gives ALONE, FIRST (in the order of ``starts``) or LATER.
    """
    repeated = np.full(len(starts), ALONE, dtype=np.int8)
    if len(starts) < 2:
        return repeated
    padded = np.append(data, np.zeros(_WORD, np.uint8))
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(_WORD):
        words = (words << np.uint64(8)) | padded[i : i + len(data)]
    # The last comparison may overlap the one before it.
    steps = [*range(0, length - _WORD, _WORD), length - _WORD]

    # Shallow: sort by the first bytes; suffixes that are alone are unique.
    first = [words[starts + step] for step in steps[:_SHALLOW]]
    members = np.lexsort(first[::-1])
    changed = np.zeros(len(members) - 1, dtype=bool)
    for key in first:
        changed |= key[members[1:]] != key[members[:-1]]
    group = np.append(0, np.cumsum(changed))
    depth = np.full(len(members), _SHALLOW)

    # Deep: one blind trie per group, all of them grown at the same time.
    while True:
        sizes = np.bincount(group)
        stay = sizes[group] > 1
        members, group, depth = members[stay], group[stay], depth[stay]
        if not len(members):
            return repeated
        # All sorts are stable: the leader comes before its group's others in ``starts``.
        leads = np.append(True, group[1:] != group[:-1])
        leader = members[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
        place, other = starts[members], starts[leader]
        equal = np.flatnonzero(~leads)
        reached = depth.copy()
        for i in range(int(depth.min()), len(steps)):
            due = reached[equal] == i
            now = equal[due]
            same = words[place[now] + steps[i]] == words[other[now] + steps[i]]
            reached[now[same]] += 1
            equal = np.concatenate([equal[~due], now[same]])
        whole = (reached == len(steps)) & ~leads
        repeated[members[whole]] = LATER
        repeated[leader[whole]] = FIRST
        rest = ~whole & ~leads
        members, group, depth = members[rest], group[rest], reached[rest]
        branch = words[starts[members] + np.array(steps)[depth]]
        order = np.lexsort((branch, depth, group))
        members, group, depth, branch = members[order], group[order], depth[order], branch[order]
        new = (np.diff(group) != 0) | (np.diff(depth) != 0) | (branch[1:] != branch[:-1])
        group = np.append(0, np.cumsum(new)) if len(members) else group
        # A branch that a suffix shares with others was part of the path: they agree beyond it.
        depth = depth + 1


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _sort_blocks(rows: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    """Spans of the blocks' texts that lie in repeated windows. All blocks of a seed are here.

    With ``keep_first``, a window's first place in the order of the rows does not count.
    """
    strings = rows.column("bytes").combine_chunks().dictionary_encode()
    code = strings.indices.to_numpy()
    copies = np.bincount(code)
    seed = np.zeros(len(copies), dtype=np.int64)
    seed[code] = rows.column("seed").to_numpy()
    # A seed with one string needs no sorting, however often the string occurs.
    _, of_seed, strings_of = np.unique(seed, return_inverse=True, return_counts=True)
    sorting = np.flatnonzero(strings_of[of_seed] > 1)
    data, bounds = text_bytes(strings.dictionary)
    widths = np.diff(bounds) - length + 1
    firsts = np.append(0, np.cumsum(widths))
    marks = np.repeat(copies > 1, widths)
    counts = widths[sorting]
    within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    found = equal_suffixes(data, np.repeat(bounds[sorting], counts) + within, length)
    sorted_marks = np.repeat(firsts[sorting], counts) + within
    marks[sorted_marks] |= found != ALONE
    if keep_first:
        # The first row with a string loses only what earlier strings have, the others lose all.
        later = np.zeros(len(marks), dtype=bool)
        later[sorted_marks] = found == LATER
        other = np.ones(len(code), dtype=bool)
        other[np.unique(code, return_index=True)[1]] = False
        code = code + other * len(widths)
        marks, widths = np.append(later, marks), np.tile(widths, 2)
        firsts = np.append(0, np.cumsum(widths))
    # Runs of repeated starts, never across two strings.
    spaced = np.zeros(len(marks) + len(widths), dtype=bool)
    spaced[np.arange(len(marks)) + np.repeat(np.arange(len(widths)), widths)] = marks
    begin, end = _runs(spaced)
    owner = np.searchsorted(firsts + np.arange(len(firsts)), begin, side="right") - 1
    begin, end = begin - firsts[owner] - owner, end - firsts[owner] - owner
    # Every block with a string gets that string's runs.
    per = np.bincount(owner, minlength=len(widths))
    run_at = np.cumsum(per) - per
    times = per[code]
    row = np.repeat(np.arange(len(code)), times)
    run = np.repeat(run_at[code], times) + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    at = rows.column("first").to_numpy()[row]
    return pa.record_batch(
        [
            pa.array(rows.column("version").to_numpy()[row]),
            pa.array((at + begin[run]).astype(np.int32)),
            pa.array((at + end[run] - 1 + length).astype(np.int32)),
        ],
        names=["version", "begin", "end"],
    )


def repeated_spans(documents: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """Spans of bytes in strings of ``length`` bytes that occur more than once.

    One row per different text with such spans: version (the text's hash) and spans, an
    array of begin and end. Spans may touch or overlap. With ``keep_first``, one place of
    each string is left out, and so are texts that only equal another one as a whole.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=1_000_000):
                data, bounds = text_bytes(rows.column("text"))
                stretches = Stretches(BYTE_VALUES[data])
                # Half a window: a sentence that many texts share is mostly shorter, and then
                # their windows around it are never compared.
                first, count, _, seed = blocks(stretches, bounds, length, length // 2)
                row = np.searchsorted(bounds, first, side="right") - 1
                yield pa.record_batch(
                    [
                        pa.array(seed.view(np.int64)),
                        pa.array(rows.column("version").to_numpy()[row]),
                        pa.array((first - bounds[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(rows.column("copy").to_numpy()[row]),
                    ],
                    names=["seed", "version", "first", "count", "copy"],
                )

    # Of equal texts, the one with the lowest hash of its id stands for all.
    copy = F.xxhash64("doc_id")
    # Both the count of seeds and the choice of blocks read it: texts are hashed once.
    chosen = stored(
        texts.select("text", "version", copy.alias("copy")).mapInArrow(
            choose, "seed long, version long, first int, count int, copy long"
        )
    )
    place = F.xxhash64("version", "first")
    seeds = (
        chosen.groupBy("seed").agg(F.min(place).alias("a"), F.max(place).alias("b"))
        .where("a != b").select("seed")
    )
    wanted = (
        chosen.join(seeds, "seed").groupBy("version")
        .agg(F.collect_set(F.struct("first", "count", "seed")).alias("blocks"), F.min("copy").alias("copy"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=1_000_000):
                data, bounds = text_bytes(rows.column("text"))
                lists = rows.column("blocks")
                parts, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
                row = np.repeat(np.arange(len(sizes)), sizes)
                first, count = (parts.field(i).to_numpy() for i in (0, 1))
                begin = bounds[row] + first
                raw = data.tobytes()
                strings = [raw[a:b] for a, b in zip(begin.tolist(), (begin + count + length - 1).tolist(), strict=True)]
                yield pa.record_batch(
                    [parts.field(2), pa.array(rows.column("version").to_numpy()[row]), parts.field(0), pa.array(strings, pa.binary())],
                    names=["seed", "version", "first", "bytes"],
                )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "seed", SORTED_TOGETHER):
            yield _sort_blocks(rows, length, keep_first)

    # "At most" the lowest hash is that one, without making it a key of the join: this join
    # and the last one can then share one shuffle of the texts.
    strings = texts.join(wanted, "version").where(copy <= F.col("copy")).select(
        "version", "text", "blocks"
    ).mapInArrow(
        cut, "seed long, version long, first int, bytes binary"
    )
    spans = (
        strings.repartition("seed").sortWithinPartitions("seed", *(["version", "first"] if keep_first else []))
        .mapInArrow(sort, "version long, begin int, end int")
    )
    if keep_first:
        return spans.groupBy("version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    whole = (
        texts.groupBy("version").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end"))
        .where(f"n > 1 and end >= {length}").select("version", F.lit(0).alias("begin"), "end")
    )
    return spans.unionByName(whole).groupBy("version").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans")
    )


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in (spans if spans is not None else ())):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def outside(text: bytes, spans: list[tuple[int, int]]) -> Iterator[bytes]:
    """The parts of a text before, between and after merged spans."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    return (text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def cut_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes outside all spans) and removed (the spans, merged)."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=8_000_000):
                kept, removed, sizes = [], [], []
                texts = rows.column("text").cast(pa.binary()).to_pylist()
                for text, found in zip(texts, rows.column("spans").to_pylist(), strict=True):
                    text, found = text or b"", _merged(found)
                    kept.append(b"".join(outside(text, found)))
                    removed.append([{"begin": a, "end": b} for a, b in found])
                    sizes.append(len(text))
                yield pa.record_batch(
                    [
                        rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                        pa.array(removed, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
                    ],
                    names=["doc_id", "n_bytes", "kept", "removed"],
                )

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "version", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<begin:int,end:int>>"
    )


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    "Anywhere else" includes the same text and rows that repeat another row. Strings are
    judged on the input and never cross texts. Returns one row per input row: doc_id,
    n_bytes, kept and removed, see :func:`cut_spans`. Null counts as empty text; texts
    shorter than ``length`` stay whole.
    """
    return cut_spans(documents, repeated_spans(documents, length))


def without_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """The documents with one place left of every string of ``length`` bytes that occurs more than once.

    Columns as given. The place that stays is the one in the text with the lowest hash, so that
    neighbouring strings stay together. Rows with equal texts are treated alike, as one text:
    remove them before. Of a character that is only partly in a removed string, nothing stays.
    """
    version, spans = free_name(documents, "version"), free_name(documents, "spans")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(
            [
                text if text is None else b"".join(outside(text.encode(), _merged(spans))).decode("utf-8", "ignore")
                for text, spans in zip(texts, found, strict=True)
            ],
            dtype=object,
        )

    repeated = repeated_spans(documents, length, keep_first=True).toDF(version, spans)
    joined = documents.withColumn(version, F.xxhash64("text")).join(repeated, version, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        cut("text", F.when(F.col("text").isNotNull(), F.coalesce(spans, F.array())))
    )
    return joined.withColumn("text", text).select(documents.columns)
