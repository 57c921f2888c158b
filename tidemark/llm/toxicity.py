"""Scoring texts for toxicity with a small recurrent network, trained here in NumPy.

A gated recurrent network reads each window of words forwards and backwards; attention pools
its states into one value per window. A word comes in twice: by itself and by the characters
that it begins and ends with, so that inflected and unseen forms of a word still count. All
windows of a text are scored, each overlapping the next by half, and the text's score rests on
its most toxic ones.

Only whole texts are labelled, not windows. In training, the windows of a text share its
label through a smooth maximum: the strongest ones take most of the correction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.buffers import Words, text_slices
from tidemark.llm.columns import free_name


@dataclass(frozen=True)
class Training:
    #: Texts per label that are learned from, chosen by their hash, and the most characters of one.
    examples: int = 1_000
    longest: int = 6_000
    #: Words of a window. When texts are scored, the next one begins half a window on.
    window: int = 32
    #: States in each direction, and values that a word and its characters each come in as.
    states: int = 8
    width: int = 12
    #: Rows of the two tables of input values; words and characters share rows by hash.
    rows: int = 1 << 14
    #: Corrections that the network gets, and the texts behind each.
    corrections: int = 80
    batch: int = 64
    rate: float = 0.03
    seed: int = 7


#: Bytes at the beginning and at the end of a word that are looked up together.
_HEADS, _TAILS = (3, 4, 5, 6, 7, 8), (3, 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


@dataclass
class _Windows:
    """The windows of a slice of texts, over a list of its different words."""

    #: Rows of the word table and of the character table for each different word.
    word: np.ndarray
    characters: np.ndarray
    #: For each window its words, by their place in the list (-1 past a short text's end), and its text.
    items: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int, step: int, rows: int) -> _Windows:
        """Windows of ``size`` words, each beginning ``step`` words after the one before it."""
        words = Words(texts, lower=True, plain=True, letters=True)
        _, first, code = np.unique(words.hashes, return_index=True, return_inverse=True)
        start, end = words.starts[first], words.ends[first]
        characters = words.letters.hash(
            np.stack([start] * len(_HEADS) + [np.maximum(end - k, start) for k in _TAILS], axis=1),
            np.stack([np.minimum(start + k, end) for k in _HEADS] + [end] * len(_TAILS), axis=1),
        )
        # Heads and tails of one spelling are different inputs.
        kind = np.arange(characters.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        counts = np.diff(words.first)
        number = np.where(counts > 0, 1 + np.maximum(-(-(counts - size) // step), 0), 0)
        text = np.repeat(np.arange(len(counts)), number)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        # The last window ends with the text.
        begin = np.minimum(nth * step, np.maximum(counts[text] - size, 0))
        inside = begin[:, None] + np.arange(size)
        items = np.where(
            inside < counts[text][:, None],
            code[np.minimum(words.first[text][:, None] + inside, max(len(code) - 1, 0))] if len(code) else 0, -1,
        )
        modulus = np.uint64(rows)
        return cls(
            (words.hashes[first] % modulus).astype(np.int64),
            ((characters ^ kind) % modulus).astype(np.int64), items, text,
        )


@dataclass
class ToxicityModel:
    """The network's values, and how a text's score follows from those of its windows."""

    training: Training
    values: dict[str, np.ndarray] = field(default_factory=dict)
    #: Weights of the highest window, the mean of the three highest ones, the text's length, and one.
    summary: np.ndarray = field(default_factory=lambda: np.array([1.0, 0, 0, 0]))

    def __post_init__(self):
        if self.values:
            return
        t, random = self.training, np.random.default_rng(self.training.seed)
        shapes = {
            "word": (t.rows, t.width), "character": (t.rows, t.width),
            "into": (2, 2 * t.width, 3 * t.states), "bias": (2, 1, 3 * t.states),
            "gates": (2, t.states, 2 * t.states), "candidate": (2, t.states, t.states),
            "attention": (2 * t.states,), "out": (2 * t.states,), "base": (1,),
        }
        for name, shape in shapes.items():
            scale = {"word": 0.01, "character": 0.01, "bias": 0, "base": 0, "attention": 0.1}.get(name, shape[-2] ** -0.5 if len(shape) > 1 else 0.3)
            self.values[name] = (random.standard_normal(shape) * scale).astype(np.float32)

    def _inputs(self, windows: _Windows) -> np.ndarray:
        """What each different word comes in as; a last row of zeros stands for no word."""
        v = self.values
        own = np.concatenate([v["word"][windows.word], v["character"][windows.characters].mean(1)], axis=1)
        return np.concatenate([own, np.zeros((1, own.shape[1]), np.float32)])

    def _read(self, into: np.ndarray, items: np.ndarray, keep: bool) -> tuple:
        """The states at every word of every window, and with ``keep`` all that training needs.

        ``into`` has what each word adds to the gates of either direction. Arrays have a row per
        value and a column per window, so that each step works on long rows.
        """
        v, n = self.values, self.training.states
        ways = np.stack([items.T, items[:, ::-1].T])
        there = ways >= 0
        full = bool(there.all())
        gate_rows, candidate_rows = (v[k].transpose(0, 2, 1) for k in ("gates", "candidate"))
        state = np.zeros((2, n, len(items)), into.dtype)
        states = np.empty((items.shape[1] + 1, *state.shape), into.dtype)
        states[0] = state
        kept = []
        for t in range(items.shape[1]):
            x = np.stack([into[way].take(ways[way, t], axis=0, mode="wrap").T for way in (0, 1)])
            gates = gate_rows @ state
            gates += x[:, : 2 * n]
            gates = _sigmoid(gates)
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(candidate_rows @ (reset * state) + x[:, 2 * n :])
            after = state + update * (new - state)
            if not full:
                after = np.where(there[:, t, None], after, state)
            if keep:
                kept.append((update, reset, new))
            state = states[t + 1] = after
        return states, there, kept

    def _pool(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the words of each window: its states, their weights, and the pooled state."""
        both = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        weights = np.where(present.T, self.values["attention"] @ both, np.float32(-1e9))
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        return both, weights, np.einsum("tm,tnm->nm", weights, both)

    def window_scores(self, windows: _Windows) -> np.ndarray:
        """The log-odds of every window."""
        into = self._inputs(windows) @ self.values["into"] + self.values["bias"]
        scores = np.zeros(len(windows.items), np.float32)
        short = (windows.items < 0).any(axis=1)
        for group in (np.flatnonzero(~short), np.flatnonzero(short)):
            for begin in range(0, len(group), 2048):
                some = group[begin : begin + 2048]
                items = windows.items[some]
                pooled = self._pool(self._read(into, items, False)[0], items >= 0)[2]
                scores[some] = self.values["out"] @ pooled + self.values["base"]
        return scores

    def text_scores(self, windows: _Windows, texts: int) -> np.ndarray:
        """A score from 0 to 1 for each text; without words, that of the lowest log-odds."""
        logits = summarised(self.window_scores(windows), windows.text, texts) @ self.summary
        return np.where(np.bincount(windows.text, minlength=texts) > 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))), 0.0)

    def _correct(self, windows: _Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss over some texts with labels 0 and 1."""
        v, n, items = self.values, self.training.states, windows.items
        inputs = self._inputs(windows)
        states, there, kept = self._read(inputs @ v["into"] + v["bias"], items, True)
        both, weights, pooled = self._pool(states, items >= 0)
        scores = v["out"] @ pooled + v["base"]
        # The smooth maximum of a text's windows is its log-odds.
        size = len(labels)
        top = np.full(size, -np.inf, np.float32)
        np.maximum.at(top, windows.text, scores)
        share = np.exp(scores - top[windows.text])
        total = np.bincount(windows.text, share, size)
        share /= total[windows.text]
        mean = np.bincount(windows.text, share * scores, size)
        error = (_sigmoid(mean) - labels) / size
        d_scores = (error[windows.text] * share * (1 + scores - mean[windows.text])).astype(np.float32)
        grads = {"out": pooled @ d_scores, "base": d_scores.sum(keepdims=True)}
        d_pooled = v["out"][:, None] * d_scores
        d_weights = weights * (np.einsum("tnm,nm->tm", both, d_pooled) - np.einsum("nm,nm->m", pooled, d_pooled))
        grads["attention"] = np.einsum("tm,tnm->n", d_weights, both)
        d_both = weights[:, None] * d_pooled + d_weights[:, None] * v["attention"][:, None]
        steps = items.shape[1]
        grads |= {k: np.zeros_like(v[k]) for k in ("gates", "candidate")}
        d_state = np.zeros_like(states[0])
        d_steps = np.empty((2, steps, len(items), 3 * n), states.dtype)
        for t in reversed(range(steps)):
            update, reset, new = kept[t]
            before = states[t]
            d_state = d_state + np.stack([d_both[t, :n], d_both[steps - 1 - t, n:]])
            d_after = d_state * there[:, t, None]
            d_new = d_after * update * (1 - new * new)
            d_update = d_after * (new - before) * update * (1 - update)
            d_held = v["candidate"] @ d_new
            d_gates = np.concatenate([d_update, d_held * before * reset * (1 - reset)], axis=1)
            grads["candidate"] += (reset * before) @ d_new.transpose(0, 2, 1)
            grads["gates"] += before @ d_gates.transpose(0, 2, 1)
            d_steps[:, t] = np.concatenate([d_gates, d_new], axis=1).transpose(0, 2, 1)
            d_state = d_state - d_after * update + d_held * reset + v["gates"] @ d_gates
        d_into = np.zeros((2, len(inputs), 3 * n), states.dtype)
        for way, read in enumerate((items.T, items[:, ::-1].T)):
            _add(d_into[way], read.ravel(), d_steps[way].reshape(-1, 3 * n))
        grads["bias"] = d_into.sum(axis=1, keepdims=True)
        grads["into"] = inputs.T @ d_into
        d_inputs = (d_into @ v["into"].transpose(0, 2, 1)).sum(0)[:-1]
        width, kinds = self.training.width, windows.characters.shape[1]
        grads["word"], grads["character"] = np.zeros_like(v["word"]), np.zeros_like(v["character"])
        _add(grads["word"], windows.word, d_inputs[:, :width])
        _add(grads["character"], windows.characters.ravel(), np.repeat(d_inputs[:, width:] / kinds, kinds, axis=0))
        return grads


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row of the table; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    if len(rows):
        table[ordered[first]] += np.add.reduceat(values[order], first, axis=0)


def summarised(scores: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text its highest window, the mean of its three highest, the logarithm of its windows, and one."""
    order = np.lexsort((-scores, text))
    count = np.bincount(text, minlength=texts)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    top, three = np.zeros(texts), np.zeros(texts)
    ranked, owner = scores[order], text[order]
    top[owner[rank == 0]] = ranked[rank == 0]
    np.add.at(three, owner[rank < 3], ranked[rank < 3])
    return np.stack([top, three / np.clip(count, 1, 3), np.log1p(count), np.ones(texts)], axis=1)


def train(texts: list[str], labels: list[int], training: Training = Training()) -> ToxicityModel:
    """Learn from whole texts with labels 0 and 1 (Adam on the network, then Newton's method on the summary)."""
    model = ToxicityModel(training)
    random = np.random.default_rng(training.seed)
    truth = np.array(labels, dtype=np.float32)
    held = pa.array(texts, pa.string())
    batches = np.array_split(random.permutation(len(texts)), max(1, len(texts) // training.batch))
    prepared = [(_Windows.of(held.take(pa.array(b)), training.window, training.window, training.rows), truth[b]) for b in batches if len(b)]
    first = {k: np.zeros_like(x) for k, x in model.values.items()}
    second = {k: np.zeros_like(x) for k, x in model.values.items()}
    step = 0
    learnable = [x for x in prepared if len(x[0].items)]
    while learnable and step < training.corrections:
        for at in random.permutation(len(learnable)):
            windows, own = learnable[at]
            step += 1
            rate = training.rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in model._correct(windows, own).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope * slope - second[name])
                model.values[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    rows = [summarised(model.window_scores(w), w.text, len(own))[np.bincount(w.text, minlength=len(own)) > 0] for w, own in prepared]
    known = [own[np.bincount(w.text, minlength=len(own)) > 0] for w, own in prepared]
    if rows:
        model.summary = _logistic(np.concatenate(rows), np.concatenate(known))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with a small penalty."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + decay * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Learn from the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    About ``training.examples`` texts per label are brought to the driver, chosen by the hash
    of their id, none longer than ``training.longest`` characters. Null labels and texts are
    left out. Without examples of both labels every text scores as the more frequent one does.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, training.examples / counts.get(1, 1)).otherwise(training.examples / counts.get(0, 1))
    chosen = known.where(part < share)
    texts = documents.select("doc_id", "text").where(F.char_length("text") <= training.longest)
    # Twice the examples at most, so one side of the join is small whatever the tables hold.
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "toxic").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], training)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of the input, with ``toxicity``: a score from 0 to 1, higher where toxic is likelier.

    Every overlapping window of the whole text is scored. Null texts and texts without a word
    score 0. A column that is called ``toxicity`` already is replaced.
    """
    others = [c for c in documents.columns if c != "toxicity"]
    text = free_name(documents, "scored_text")
    score = pa.field("toxicity", pa.float64())
    prepared = documents.select(*others, F.col("text").alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, column=text, most=1_000_000):
                windows = _Windows.of(rows.column(text), model.training.window, model.training.window // 2, model.training.rows)
                scores = model.text_scores(windows, len(rows))
                kept = rows.select(others)
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores)], schema=kept.schema.append(score))

    schema = T.StructType([*(documents.schema[c] for c in others), T.StructField("toxicity", T.DoubleType())])
    return prepared.mapInArrow(run, schema)
