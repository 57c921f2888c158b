"""Array operations on whole batches of texts: words, hashes of any stretch, chosen places.

Texts are handled as the UTF-8 bytes that Arrow holds, all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
#: Bits for a place within a slice of texts: two billion bytes, the most that a text can have.
_PLACE_BITS = 31
#: A random number for each byte, the same on every machine.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    row = np.full(count, base, dtype=np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


#: Powers of the base and of its inverse in two short tables each: exponents up to _LOW, and
#: multiples of it. Their products give any power without a table as long as the texts.
_LOW = 1 << 12
_UP, _DOWN = (_powers(x, _LOW) for x in (_BASE, _INVERSE))
_BIG_DOWN = pow(_INVERSE, _LOW, 2**64)


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        blocks = size // _LOW + 1
        up = np.outer(_powers(pow(_BASE, _LOW, 2**64), blocks), _UP).ravel()[:size]
        up *= values
        self.sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(up, out=self.sums[1:])
        self.down = _powers(_BIG_DOWN, blocks)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        back = self.down[starts // _LOW] * _DOWN[starts % _LOW]
        return mix((self.sums[ends] - self.sums[starts]) * back + length)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text; one longer text is a run of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``most`` bytes that never part equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        if held and sum(x.nbytes for x in held) >= most:
            # Rows up to the last key's first one complete the table.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held[-1].column(key)[-1].as_py() != keys[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """The words of a slice of texts: their bytes' bounds, hashes, and the first word of each text."""

    def __init__(self, texts: pa.Array, lower: bool = False, plain: bool = False, letters: bool = False):
        """``lower`` ignores the case of A-Z, ``plain`` also takes ASCII punctuation for white space.

        ``letters`` keeps the hashes of the bytes, for stretches within words.
        """
        self.data, self.bounds = text_bytes(texts)
        data = _PLAIN[self.data] if plain else _LOWER[self.data] if lower else self.data
        solid = ~_SPACE[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(data))]
        begins[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        within = Stretches(BYTE_VALUES[data])
        self.letters = within if letters else None
        self.hashes = within.hash(self.starts, self.ends)
        self.stretches = Stretches(self.hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of ``size`` words within one text begin, and their hashes."""
        starts = window_starts(self.first, size)
        return starts, self.stretches.hash(starts, starts + size)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Every place from which ``size`` items lie within one of the runs that ``bounds`` delimits."""
    counts = np.maximum(np.diff(bounds) - (size - 1), 0)
    total = int(counts.sum())
    shift = np.repeat(bounds[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts)
    return np.arange(total) + shift


def blocks(
    stretches: Stretches, bounds: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Divide the windows of every run into blocks that only the windows' content decides.

    Each window of ``window`` items chooses the lowest-ranked stretch of ``seed`` items in
    it, its seed. Neighbouring windows with the same choice form a block, so equal windows
    always lie in blocks with equal seeds. Returns the first window of each block, the
    number of its windows, and the place and hash of its seed.
    """
    n = len(stretches.sums) - 1
    nothing = np.zeros(0, np.int64)
    if n < window:
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    places = np.arange(n - seed + 1)
    hashes = stretches.hash(places, places + seed)
    # The place is part of the rank, so that the first of equal seeds is chosen.
    place_bits = np.uint64(_PLACE_BITS)
    rank = (hashes >> place_bits << place_bits) | places.astype(np.uint64)
    width = window - seed + 1
    padded = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(rank)] = rank
    table = padded.reshape(-1, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = window_starts(bounds, window)
    if not len(starts):
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    chosen = np.minimum(after[starts], before[starts + width - 1])
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1))
    # Windows of two texts never choose the same place: a window lies within one text.
    first = np.flatnonzero(new)
    place = (chosen[first] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return starts[first], np.diff(np.append(first, len(starts))), place, hashes[place]
