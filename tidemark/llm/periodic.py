"""Finding periodic runs: stretches of words that repeat the same few (or many) words over and over.

A run of period q holds a stretch of at least q words that are equal to those q places on.
At each dyadic scale the texts are cut into blocks, short enough that such a stretch holds a
whole one. Where a block occurs again in the window that follows is read off the sums of
squared differences at all distances at once, which one convolution gives. It is computed with
a number-theoretic transform, exact in integers, so an occurrence gives a sum of zero. The
distances found are seeds, which are extended both ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.buffers import Words, text_slices

#: A prime with roots of unity for transforms of up to 2^21 values, small enough that products
#: of residues are exact in 64-bit floating point, and a generator of its residues.
PRIME, GENERATOR = 23_068_673, 3
_LONGEST = 1 << 21
#: Values that are transformed together, so that they stay in the processor's cache.
_TOGETHER = 1 << 16


def _reduced(x: np.ndarray) -> np.ndarray:
    """The residues nearest to zero; changes ``x``."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=1)
def _roots(size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Factors of each step of the transform and of its inverse, for ``size`` values."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.append(powers, powers * pow(root, len(powers), PRIME) % PRIME)
    exponents, forward = np.zeros(1, np.int64), []
    while len(exponents) < size:
        half = exponents // 2
        forward.append(_reduced(powers[half].astype(np.float64)))
        exponents = np.stack([half, half + size // 2], axis=1).ravel()
    inverse, half = [], 1
    while half < size:
        inverse.append(_reduced(powers[-np.arange(half) * (size // (2 * half)) % size].astype(np.float64)))
        half *= 2
    return forward, inverse


def _transform(x: np.ndarray, done: int = 0) -> np.ndarray:
    """Transform the columns of ``x`` in place, from the step after ``done``; rows end in bit-reversed order."""
    size = len(x)
    for step, roots in enumerate(_roots(size)[0]):
        if step < done:
            continue
        halves = x.reshape(len(roots), 2, size // (2 * len(roots)), -1)
        low, high = halves[:, 0], halves[:, 1]
        turned = _reduced(high * roots[:, None, None])
        np.subtract(low, turned, out=high)
        low += turned
    return x


def _inverse(x: np.ndarray) -> np.ndarray:
    """Undo :func:`_transform`, but for the factor ``len(x)``."""
    size = len(x)
    for roots in _roots(size)[1]:
        halves = x.reshape(size // (2 * len(roots)), 2, len(roots), -1)
        low, high = halves[:, 0], halves[:, 1]
        turned = _reduced(high * roots[None, :, None])
        np.subtract(low, turned, out=high)
        low += turned
    return x


def _occurrences(
    values: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int, nearest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` values, and the distances at which they occur again.

    Looks at ``3 * size + 1`` distances from ``nearest`` on. ``squares`` are running sums of
    the values' squares. Different values can rarely look equal.
    """
    width = 4 * size
    scale = float(pow(width, -1, PRIME))
    found = []
    inside = np.arange(width)[:, None]
    for begin in range(0, len(blocks), max(1, _TOGETHER // width)):
        starts = blocks[begin : begin + max(1, _TOGETHER // width)]
        # Zeros fill the block up to four times its size, which leaves the first two steps nothing to do.
        block = np.tile(values[starts + inside[:size][::-1]], (4, 1))
        window = values[np.minimum(starts + nearest + inside, len(values) - 1)]
        product = _inverse(_reduced(_reduced(_transform(block, done=2)) * _transform(window)))[size - 1 :]
        ends = np.minimum(starts + nearest + inside[: len(product)] + size, len(squares) - 1)
        own = squares[starts + size] - squares[starts]
        theirs = squares[ends] - squares[np.maximum(ends - size, 0)]
        differences = _reduced((own + theirs).astype(np.float64)) - 2 * _reduced(_reduced(product) * scale)
        distance, which = np.nonzero(_reduced(differences) == 0)
        found.append((starts[which], distance + nearest))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, distances = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, distances


def _agreeing(words: Words, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or, with a step of -1, before them) agree."""
    length = np.zeros(len(a), np.int64)
    if not len(a):
        return length
    reach = 1 << int(most.max()).bit_length()
    while reach:
        more = np.flatnonzero(length + reach <= most)
        x, y = a[more] + step * length[more], b[more] + step * length[more]
        if step < 0:
            x, y = x - reach, y - reach
        same = words.stretches.hash(x, x + reach) == words.stretches.hash(y, y + reach)
        length[more[same]] += reach
        reach //= 2
    return length


def word_runs(words: Words, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length and period of every run in a slice of texts, by begin and period.

    Begins count from the slice's first word. A run has at least ``least`` words (4 or more)
    and two periods; its period is its smallest one, and no word beside it keeps it.
    """
    counts = np.diff(words.first)
    text_end = np.repeat(words.first[1:], counts)
    text_begin = np.repeat(words.first[:-1], counts)
    values = (words.hashes >> np.uint64(40)).astype(np.float64)
    total = len(values)
    squares = np.append(0, np.cumsum((values.astype(np.int64) ** 2) % PRIME))
    # How far on each word occurs again in its text.
    order = np.argsort(words.hashes, kind="stable")
    again = np.full(total, 2 * total)
    same = words.hashes[order[1:]] == words.hashes[order[:-1]]
    again[order[:-1][same]] = order[1:][same]
    again = np.where(again < text_end, again, 2 * total + np.arange(total)) - np.arange(total)
    longest = int(counts.max(initial=0)) // 2
    runs = []
    size = 2
    while True:
        nearest = 1 if size == 2 else 2 * size
        if nearest > longest:
            break
        last_scale = 4 * size == _LONGEST
        reach = longest if last_scale else 4 * size - 1
        # Blocks begin at multiples of their size in each text and end a period before the text does.
        number = np.maximum((counts - nearest) // size, 0)
        shift = np.repeat(np.cumsum(number) - number, number)
        blocks = np.repeat(words.first[:-1], number) + (np.arange(int(number.sum())) - shift) * size
        # A block can occur again at such a distance only if each of its words does.
        lonely = np.append(0, np.cumsum(again > reach))
        blocks = blocks[lonely[blocks + size] == lonely[blocks]]
        seeds = [_occurrences(values, squares, blocks, size, at) for at in range(nearest, reach + 1, 3 * size + 1)]
        start, period = (np.concatenate(x) for x in zip(*seeds, strict=True))
        fits = (period <= reach) & (start + period + size <= text_end[np.minimum(start, total - 1)])
        start, period = start[fits], period[fits]
        # Neighbouring blocks with one distance lie in one stretch.
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (
            (period[1:] != period[:-1]) | (start[1:] - start[:-1] != size)
            | (text_begin[start[1:]] != text_begin[start[:-1]])
        )
        start, period = start[new], period[new]
        after = _agreeing(words, start, start + period, text_end[start] - start - period, 1)
        before = _agreeing(words, start, start + period, start - text_begin[start], -1)
        length = before + after + period
        whole = (length >= 2 * period) & (length >= least) & (after > 0)
        runs.append((start[whole] - before[whole], length[whole], period[whole]))
        if last_scale:
            break
        size *= 2
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, length, period = (np.concatenate(x) for x in zip(*runs, strict=True))
    # A stretch also keeps the multiples of its period; the smallest counts.
    order = np.lexsort((period, length, begin))
    begin, length, period = begin[order], length[order], period[order]
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    begin, length, period = begin[new], length[new], period[new]
    order = np.lexsort((period, begin))
    return begin[order], length[order], period[order]


def find_periodic_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space and compared as they are. Returns one row per
    input row: doc_id, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``, the remaining words joined by one space. A run has ``least`` words or more
    and two periods. A word goes if any run holds it after that run's first period. Null,
    empty and blank texts have no runs and an empty ``collapsed``.
    """
    if least < 12:
        raise ValueError("runs of fewer than 12 words are not found reliably")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=2_000_000):
                words = Words(rows.column("text"))
                begin, length, period = word_runs(words, least)
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, begin + period, 1)
                np.add.at(change, begin + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                dropped = np.append(0, np.cumsum(~kept))
                collapsed = []
                bounds = words.first.tolist()
                for text, a, b, lost in zip(
                    rows.column("text").to_pylist(), bounds[:-1], bounds[1:],
                    (dropped[words.first[1:]] - dropped[words.first[:-1]]).tolist(), strict=True,
                ):
                    own = (text or "").encode().split()
                    collapsed.append(b" ".join(compress(own, kept[a:b].tolist()) if lost else own))
                offsets = np.searchsorted(begin, words.first)
                first = np.repeat(words.first[:-1], np.diff(offsets))
                items = pa.StructArray.from_arrays([pa.array(x) for x in (begin - first, length, period)], fields=list(run))
                yield pa.record_batch(
                    [
                        rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), items),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
