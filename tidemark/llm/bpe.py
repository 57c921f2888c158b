"""Byte-pair encoding of documents, and back.

A byte pair that occurs inside no token of the vocabulary can never be joined by a merge.
Such pairs mark certain cuts: the fragments between them are encoded on their own, each
different fragment once, and the results are put one after the other. Words recur, so
most of a text is a look-up; fragments not seen before are merged together, all at once,
with array operations.

The vocabulary is read on the calling side and sent to the executors, as it has a fixed size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.buffers import text_slices

#: Characters that count as white space when a text is cut into words.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The usual split of byte-level vocabularies: contractions, letters, digits, other marks, space.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_SPACE_BEFORE_SPACE = regex.compile(rf"[{_SPACE}] ")
#: A cut before a space that follows no white space.
_CUT = regex.compile(rf"(?V1)(?<=[^{_SPACE}])(?= )")

#: Fragments that a task remembers before it starts anew.
REMEMBERED = 800_000
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens and merges of a byte-level vocabulary."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray  # left id * 2^32 + right id, ascending
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizer.json`` file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = _byte_letters()
        ids = data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, i in special.items():
            tokens[i] = token.encode()
        byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], dtype=np.int64)
        merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(tokens, byte_ids, pairs[order], order, merged[order], special)

    def certain_cuts(self) -> np.ndarray:
        """For each pair of bytes, whether no token holds it."""
        apart = np.ones((256, 256), dtype=bool)
        for token in self.tokens:
            b = np.frombuffer(token, dtype=np.uint8)
            apart[b[:-1], b[1:]] = False
        return apart


class Encoder:
    """Encodes texts with one vocabulary, remembering the fragments it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.apart = vocabulary.certain_cuts()
        # No word of the split pattern goes on over a space that follows another character,
        # and no token does. A vocabulary with such tokens is cut into words only.
        self.spaces_cut = bool(self.apart[33:127, 32].all())
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)")
        self.known: dict[str, bytes] = {}
        ids = vocabulary.byte_ids
        ranks, merged = self._joins(np.repeat(ids, 256), np.tile(ids, 256))
        self.byte_ranks, self.byte_merged = ranks.reshape(256, 256), merged.reshape(256, 256)

    def _joins(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged token of pairs of tokens; pairs that do not join rank last."""
        v = self.vocabulary
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(v.pairs, pair), len(v.pairs) - 1)
        return np.where(v.pairs[at] == pair, v.ranks[at], _NONE), v.merged[at]

    def _merge(self, raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of every run until nothing joins; the runs begin at ``starts``.

        In each round every run joins its pair of the lowest rank, wherever it has it.
        Returns the tokens of all runs, and the run that each belongs to.
        """
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(raw))))
        symbols = self.vocabulary.byte_ids[raw]
        rank, merged = np.full(len(raw), _NONE), np.zeros(len(raw), dtype=np.int64)
        rank[:-1], merged[:-1] = self.byte_ranks[raw[:-1], raw[1:]], self.byte_merged[raw[:-1], raw[1:]]
        rank[:-1][owner[1:] != owner[:-1]] = _NONE
        done_symbols, done_owners = [], []
        while len(symbols):
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(
                np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(symbols)))
            )
            stay = lowest != _NONE
            done_symbols.append(symbols[~stay])
            done_owners.append(owner[~stay])
            # In a row of overlapping pairs, as in "aaaa", every other one is joined.
            hit = np.flatnonzero((rank == lowest) & stay)
            if len(hit):
                places = np.arange(len(hit))
                first = np.append(True, np.diff(hit) != 1)
                hit = hit[(places - np.maximum.accumulate(np.where(first, places, 0))) % 2 == 0]
            symbols[hit] = merged[hit]
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hit] = True
            stay[hit + 1] = False
            symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
            new = np.flatnonzero(changed[stay])
            look = np.concatenate([new, new[new > 0] - 1])
            inner = look < len(symbols) - 1
            inner[inner] = owner[look[inner]] == owner[look[inner] + 1]
            rank[look[~inner]] = _NONE
            look = look[inner]
            rank[look], merged[look] = self._joins(symbols[look], symbols[look + 1])
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_symbols)[order], owners[order]

    def learn(self, fragments: Iterable[str]) -> None:
        """Encode fragments that are new and remember their ids, packed as 32-bit integers."""
        new = list(fragments)
        pieces, of_fragment = [], []
        for i, fragment in enumerate(new):
            plain = fragment.isalpha() or fragment[:1] == " " and fragment[1:].isalpha()
            words = [fragment] if plain else _WORDS.findall(fragment)
            pieces.extend(words)
            of_fragment.extend([i] * len(words))
        encoded = [p.encode() for p in pieces]
        raw = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        if not len(raw):
            self.known |= dict.fromkeys(new, b"")
            return
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        begins = np.zeros(len(raw), dtype=bool)
        begins[np.cumsum(lengths)[:-1]] = True
        begins[0] = True
        begins[1:] |= self.apart[raw[:-1], raw[1:]]
        starts = np.flatnonzero(begins)
        fragment_of = np.repeat(np.array(of_fragment), lengths)[starts]
        ids, runs = self._merge(raw, starts)
        counts = np.bincount(fragment_of[runs], minlength=len(new))
        packed, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        begin = 0
        for fragment, end in zip(new, ends.tolist(), strict=True):
            self.known[fragment] = packed[begin:end]
            begin = end

    def _fragments(self, text: str) -> list[str]:
        if not self.spaces_cut:
            return _WORDS.findall(text)
        if "  " in text or _SPACE_BEFORE_SPACE.search(text):
            return _CUT.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, packed as little-endian 32-bit integers."""
        parts = []
        for text in texts:
            found, at = [], 0
            for match in self.special.finditer(text):
                found += [self._fragments(text[at : match.start()]), match.group()]
                at = match.end()
            parts.append([*found, self._fragments(text[at:])])
        special = {t: i.to_bytes(4, "little") for t, i in self.vocabulary.special.items()}
        if len(self.known) > REMEMBERED:
            self.known = {}
        missing = {f for text in parts for p in text if isinstance(p, list) for f in p}
        self.learn(missing - self.known.keys())
        known = self.known.__getitem__
        return [
            b"".join(special[p] if isinstance(p, str) else b"".join(map(known, p)) for p in text)
            for text in parts
        ]


#: Bytes of text, or of ids, that are worked on at a time.
SLICE = 1_000_000


def encode_batches(encoder: Encoder, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts slice by slice; each leaves before the next is read, so memory doesn't follow the batch."""
    for batch in batches:
        for part in text_slices(batch, most=SLICE):
            ids = encoder.encode_all([t or "" for t in part.column("text").to_pylist()])
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ``token_ids``: the text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Special tokens in a text are recognised, none are
    added. Rows stand for themselves; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(Encoder(shared.value), batches)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The rows of :func:`encode_documents` with ``decoded``, the text that the ids stand for.

    Bytes that are no valid text become replacement characters; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.tokens.__getitem__
        for part in (x for batch in batches for x in text_slices(batch, "token_ids", SLICE)):
            texts = [
                b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode("utf-8", "replace")
                for ids in part.column("token_ids").to_pylist()
            ]
            yield pa.record_batch(
                [part.column("doc_id"), part.column("token_ids"), pa.array(texts, pa.string())],
                names=["doc_id", "token_ids", "decoded"],
            )

    rows = encoded.select("doc_id", "token_ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"doc_id {kind}, token_ids binary, decoded string")
