"""Language identification in two steps: the family first, then the language within it.

Related languages share most of their letter sequences, so a single classifier mistakes
them most. Here linear support vector machines first tell families apart (each against
the rest); within the chosen family one machine per pair of languages votes.

The features are the relative frequencies of hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import text_bytes, text_slices

UNDETERMINED = "und"

#: Families of language codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}

#: Number of hashed trigrams.
FEATURES = 2048
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Training:
    #: The most documents per language that the machines are fitted on; they are chosen by
    #: a hash of the text. The sample, not the table, decides the memory that fitting takes.
    per_language: int = 400
    #: The most languages with a sample of their own, the most frequent first.
    languages: int = 200
    #: Weight of the training errors against the margin.
    cost: float = 10.0
    rounds: int = 60


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A number under ``FEATURES`` for the three bytes up to each place; A-Z count as a-z."""
    low = data.astype(np.uint32)
    low[(data >= 65) & (data <= 90)] += 32
    code = low * np.uint32(0x01000193)
    code[1:] = (code[1:] ^ low[:-1]) * np.uint32(0x01000193)
    code[2:] ^= low[:-2] * np.uint32(0x85EBCA6B)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(21)).astype(np.int64)


def frequencies(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each hashed trigram occurs, as a share of its bytes."""
    data, bounds = text_bytes(texts)
    lengths = np.diff(bounds)
    row = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(row * FEATURES + _trigrams(data), minlength=len(lengths) * FEATURES)
    return counts.reshape(-1, FEATURES) / np.maximum(lengths, 1)[:, None]


def fit_machine(x: np.ndarray, y: np.ndarray, training: Training) -> np.ndarray:
    """Weights, the offset last, of a linear machine for labels +1 and -1.

    Dual coordinate descent on the squared hinge loss.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    # The smaller class counts as much as the larger one.
    slack = 0.5 / (training.cost * np.where(y > 0, np.mean(y < 0), np.mean(y > 0)) * 2)
    scale = (x * x).sum(axis=1) + slack
    order = np.random.default_rng(7)
    for _ in range(training.rounds):
        for i in order.permutation(len(x)):
            step = (y[i] * (x[i] @ weights) - 1 + slack[i] * dual[i]) / scale[i]
            new = max(dual[i] - step, 0.0)
            if new != dual[i]:
                weights += (new - dual[i]) * y[i] * x[i]
                dual[i] = new
    return weights


@dataclass
class Identifier:
    """Fitted machines: one per family, one per pair of languages of the same family."""

    languages: list[str]
    families: list[str]
    family_weights: np.ndarray
    pairs: list[tuple[int, int]]
    pair_weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: list[str], training: Training) -> Identifier:
        languages = sorted(set(labels))
        families = sorted({family_of(x) for x in languages})
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-4
        x = (x - mean) / spread / np.sqrt(FEATURES)

        def plain(w: np.ndarray) -> np.ndarray:
            """The weights for frequencies as they are."""
            own = w[:-1] / spread / np.sqrt(FEATURES)
            return np.append(own, w[-1] - own @ mean)

        label, family = np.array(labels), np.array([family_of(x) for x in labels])
        by_family = [
            plain(fit_machine(x, np.where(family == f, 1.0, -1.0), training))
            if len(families) > 1 else np.zeros(FEATURES + 1)
            for f in families
        ]
        pairs, by_pair = [], []
        for a, b in combinations(range(len(languages)), 2):
            if family_of(languages[a]) == family_of(languages[b]):
                own = (label == languages[a]) | (label == languages[b])
                y = np.where(label[own] == languages[a], 1.0, -1.0)
                pairs.append((a, b))
                by_pair.append(plain(fit_machine(x[own], y, training)))
        return cls(
            languages, families, np.array(by_family).reshape(-1, FEATURES + 1),
            pairs, np.array(by_pair).reshape(-1, FEATURES + 1),
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language and a score from 0 to 1 for each text."""
        data, bounds = text_bytes(texts)
        lengths = np.maximum(np.diff(bounds), 1)
        code = _trigrams(data)
        filled = np.flatnonzero(np.diff(bounds))

        def margins(weights: np.ndarray) -> np.ndarray:
            out = np.repeat(weights[:, -1:], len(lengths), axis=1)
            for row, w in zip(out, weights, strict=True):
                if len(filled):
                    row[filled] += np.add.reduceat(w[code], bounds[filled]) / lengths[filled]
            return out

        family = margins(self.family_weights)
        sure = 1 / (1 + np.exp(-2 * family))
        chosen = np.argmax(family, axis=0)
        votes = np.zeros((len(self.languages), len(lengths)))
        for (a, b), margin in zip(self.pairs, margins(self.pair_weights), strict=True):
            votes[a] += 1 / (1 + np.exp(-2 * margin))
            votes[b] += 1 / (1 + np.exp(2 * margin))
        own_family = np.array([self.families.index(family_of(x)) for x in self.languages])
        rivals = np.bincount(own_family, minlength=len(self.families))[own_family] - 1
        share = np.where(rivals[:, None] > 0, votes / np.maximum(rivals, 1)[:, None], 1.0)
        share = np.where(own_family[:, None] == chosen, share, -1.0)
        best = np.argmax(share, axis=0)
        places = np.arange(len(lengths))
        score = share[best, places] * (sure[chosen, places] if len(self.families) > 1 else 1.0)
        return best, np.clip(score, 0.0, 1.0)


def fit_identifier(labelled: DataFrame, training: Training = Training()) -> Identifier | None:
    """Fit on rows with text and lang; None if there are no such rows."""
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(training.languages).collect()
    if not sizes:
        return None
    # The share of each language's texts that gives about the wanted number of them.
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    wanted = F.lit(False)
    for r in sizes:
        most = int(min(1.0, training.per_language / r["count"]) * 1_000_000) + 1
        wanted = wanted | ((F.col("lang") == r["lang"]) & (place < most))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most=1_000_000):
                x = frequencies(rows.column("text")).astype(np.float32)
                packed = pa.array([row.tobytes() for row in x], pa.binary())
                yield pa.record_batch([rows.column("lang"), packed], names=["lang", "x"])

    sample = rows.where(wanted).dropDuplicates(["text"]).mapInArrow(vectors, "lang string, x binary").collect()
    x = np.array([np.frombuffer(r["x"], dtype=np.float32) for r in sample], dtype=np.float64)
    return Identifier.fit(x, [r["lang"] for r in sample], training)


def identify_languages(documents: DataFrame, identifier: Identifier | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    ``und`` with score 0 stands for null texts, texts without a letter, and for every
    text if there was nothing to learn from. Only the text decides.
    """
    rows = documents.select("doc_id", "text")
    if identifier is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(identifier)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for part in text_slices(batch):
                best, score = shared.value.predict(part.column("text"))
                blank = np.array([not _LETTER.search(t or "") for t in part.column("text").to_pylist()])
                best, score = np.where(blank, -1, best), np.where(blank, 0.0, score)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, by checksum, to measure accuracy on documents not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
