"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read as overlapping windows of words.  Each word enters the network with a
word input and a character input: how strongly the word itself, and on average its
byte n-grams, go with toxic texts in the training sample.  Forward and backward gated
recurrent units read the window, attention weights pool their states, and a logistic
unit scores the window.  A text is as toxic as its worst window, on a scale that is
calibrated to the share of toxic labels.

Everything is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.llm.sampling import labelled_texts
from costlake.session import ship_package

WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 3
WORD_BITS = 20
GRAM_BITS = 16
GRAM_BYTES = 4
Arrays = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Evidence:
    """How often hashed words or n-grams occur in texts of either label."""

    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: float
    n_clean: float

    def strength(
        self, slots: np.ndarray | slice = slice(None), own_label: int | None = None, own_weight: float = 0
    ) -> np.ndarray:
        """Log-odds of a toxic text over its standard error; 0 for what the sample never held.

        ``own_label`` and ``own_weight`` leave out one text that holds all the ``slots``,
        so that training texts look like unseen ones.
        """
        toxic = np.maximum(self.toxic[slots] - own_weight * (own_label == 1), 0)
        clean = np.maximum(self.clean[slots] - own_weight * (own_label == 0), 0)
        share = (self.n_toxic + 1) / (self.n_toxic + self.n_clean + 2)
        toxic, clean = toxic + share, clean + 1 - share
        odds = np.log(toxic / clean) - np.log(share / (1 - share))
        return (odds / np.sqrt(1 / toxic + 1 / clean)).astype(np.float32)


def _slots(chunk: texts.Chunk, w: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every word and of the n-gram that starts at every byte."""
    data = texts.LOWER[chunk.data].astype(np.uint32)
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, dtype=np.uint32)])
    gram = data
    for k in range(1, GRAM_BYTES):
        gram = gram * np.uint32(0x01000193) + padded[k : k + len(data)]
    grams = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return (w.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), grams.astype(np.int64)


def _inputs(w: texts.Words, by_word: np.ndarray, by_gram: np.ndarray) -> np.ndarray:
    """Network inputs of every word: its own strength, the mean over its n-grams, and a constant.

    The word's strength enters squared, with its sign: among thousands of words many
    reach small strengths by chance.
    """
    total = np.concatenate([[0], np.cumsum(by_gram, dtype=np.float64)])
    last = np.maximum(w.end - GRAM_BYTES + 1, w.start + 1)
    out = np.ones((len(w.start), INPUTS), dtype=np.float32)
    out[:, 0] = np.clip(by_word * np.abs(by_word) / 8, -4, 4)
    out[:, 1] = (total[last] - total[w.start]) / (last - w.start)
    return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions and mask of all overlapping windows, and the text of each.

    Every text has a window; only its last one may be partly or wholly empty.
    """
    counts = np.diff(bounds)
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = nth[:, None] * STRIDE + np.arange(WINDOW)
    mask = at < counts[text][:, None]
    return np.where(mask, at + bounds[:-1][text][:, None], 0), mask, text


def initial_weights(seed: int = 11) -> Arrays:
    rng = np.random.default_rng(seed)
    out: Arrays = {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for side in ("f", "b"):
        out["x" + side] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
        out["h" + side] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
    return out


def forward(p: Arrays, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, dict]:
    """Logits of windows ``x`` (time, window, input), and what the backward pass needs."""
    steps, n, _ = x.shape
    states = np.zeros((steps, n, 2 * HIDDEN), dtype=x.dtype)
    trace: dict = {"f": [], "b": []}
    live = mask[:, :, None].astype(x.dtype)
    for side, order, part in (("f", range(steps), slice(HIDDEN)), ("b", range(steps - 1, -1, -1), slice(HIDDEN, None))):
        h = np.zeros((n, HIDDEN), dtype=x.dtype)
        drive = x @ p["x" + side]
        for t in order:
            back = h @ p["h" + side]
            gates = _sigmoid(drive[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(drive[t, :, 2 * HIDDEN :] + reset * back[:, 2 * HIDDEN :])
            trace[side].append((t, h, reset, keep, new, back[:, 2 * HIDDEN :]))
            h = h + live[t] * (1 - keep) * (new - h)
            states[t, :, part] = h
    e = np.where(mask, states @ p["attend"], -30)
    weight = np.exp(e - e.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    trace |= {"x": x, "live": live, "mask": mask, "states": states, "weight": weight, "pooled": pooled}
    return pooled @ p["out"] + p["bias"][0], trace


def backward(p: Arrays, trace: dict, slope: np.ndarray) -> Arrays:
    """Gradients of the weights, given the loss's slope at every window's logit."""
    x, live, states, weight, pooled = (trace[k] for k in ("x", "live", "states", "weight", "pooled"))
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["out"], grads["bias"] = pooled.T @ slope, np.array([slope.sum()])
    d_pooled = slope[:, None] * p["out"]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_e = weight * (d_weight - (weight * d_weight).sum(axis=0)) * trace["mask"]
    grads["attend"] = np.einsum("tn,tnh->h", d_e, states)
    d_states = weight[:, :, None] * d_pooled + d_e[:, :, None] * p["attend"]
    for side, part in (("f", slice(HIDDEN)), ("b", slice(HIDDEN, None))):
        d_h = np.zeros_like(states[0, :, part])
        for t, h, reset, keep, new, back in reversed(trace[side]):
            d_h = d_h + d_states[t, :, part]
            move = live[t] * d_h
            d_new = move * (1 - keep) * (1 - new**2)
            d_keep = move * (h - new) * keep * (1 - keep)
            d_reset = d_new * back * reset * (1 - reset)
            d_drive = np.concatenate([d_reset, d_keep, d_new], axis=1)
            d_back = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
            grads["x" + side] += x[t].T @ d_drive
            grads["h" + side] += h.T @ d_back
            d_h = d_h - move * (1 - keep) + d_back @ p["h" + side].T
    return grads


@dataclass
class ToxicityModel:
    """Input tables, network weights, and the line from the worst window's logit to the text's."""

    by_word: np.ndarray
    by_gram: np.ndarray
    weights: Arrays
    scale: tuple[float, float]

    def scores(self, chunk: texts.Chunk) -> np.ndarray:
        """One score from 0 to 1 per text."""
        w = texts.words(chunk, texts.NO_LETTER)
        word, gram = _slots(chunk, w)
        worst = worst_windows(self.weights, _inputs(w, self.by_word[word], self.by_gram[gram]), w.bounds)
        return _sigmoid(self.scale[0] * np.tanh(worst / 4) + self.scale[1])


def worst_windows(weights: Arrays, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The greatest window logit of every text."""
    at, mask, text = windows(bounds)
    padded = inputs if len(inputs) else np.zeros((1, INPUTS), dtype=np.float32)
    logits = np.empty(len(at), dtype=np.float32)
    for a in range(0, len(at), 2048):
        x = padded[at[a : a + 2048].T] * mask[a : a + 2048].T[:, :, None]
        logits[a : a + 2048] = forward(weights, x, mask[a : a + 2048].T)[0]
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(bounds) - 1)))


def _evidence(slots: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, bits: int) -> Evidence:
    counts = np.zeros((2, 1 << bits), dtype=np.float32)
    for held, label, w in zip(slots, labels, weight, strict=True):
        counts[label, np.unique(held)] += w
    return Evidence(counts[1], counts[0], float(weight[labels == 1].sum()), float(weight[labels == 0].sum()))


def _one_vote_for_copies(hashes: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights that let near copies of one text count as one: they share their least word hashes."""
    empty = np.zeros(1, dtype=np.uint64)
    keys = [(label, h.min(), texts.mix(h).min()) for h, label in ((x if len(x) else empty, y) for x, y in zip(hashes, labels, strict=True))]
    counts = Counter(keys)
    return np.array([1 / counts[k] for k in keys])


def _calibrated(worst: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the texts' worst windows.

    Bounded logits keep a few mislabelled texts from bending the line.
    """
    worst = np.tanh(worst / 4)
    x = np.stack([worst, np.ones_like(worst)], axis=1).astype(np.float64)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ line)
        slope = x.T @ (weight * (p - labels)) + [1e-3 * line[0], 0]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(line[0]), 0.0), float(line[1])


def fit(sample: pd.DataFrame, epochs: int = 80, rate: float = 0.03, seed: int = 11) -> ToxicityModel:
    """Train on ``text``, ``label`` (0 or 1) and ``weight``.

    A toxic text need not be toxic everywhere: it trains with the window that scores
    worst at the time, and so does a clean one.  Clean texts also train cut short, down to
    nothing, since short texts are rare in the sample.  Without both labels, all texts score 0.
    """
    labels = sample["label"].to_numpy(dtype=int)
    weights = {k: v.astype(np.float32) for k, v in initial_weights(seed).items()}
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << WORD_BITS), np.zeros(1 << GRAM_BITS), weights, (0.0, -50.0))
    read = []
    for chunk in texts.chunks(pa.array(sample["text"], pa.string()), rows=1):
        w = texts.words(chunk, texts.NO_LETTER)
        read.append((w, *_slots(chunk, w)))
    votes = _one_vote_for_copies([r[0].hashes for r in read], labels)
    words = _evidence([r[1] for r in read], labels, votes, WORD_BITS)
    grams = _evidence([r[2] for r in read], labels, votes, GRAM_BITS)
    inputs = [
        _inputs(w, words.strength(word, label, vote), grams.strength(gram, label, vote))
        for (w, word, gram), label, vote in zip(read, labels, votes, strict=True)
    ]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in inputs])])
    x_all = np.concatenate([*inputs, np.zeros((1, INPUTS), dtype=np.float32)])
    at, mask, text = windows(bounds)
    first = np.searchsorted(text, np.arange(len(labels)))
    balance = votes * np.where(labels == 1, 0.5 / votes[labels == 1].sum(), 0.5 / votes[labels == 0].sum())
    clean = np.flatnonzero(labels == 0)
    balance = np.concatenate([balance, balance[clean] * 0.3])
    goal = np.concatenate([labels, np.zeros(len(clean))])
    rng = np.random.default_rng(seed)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    score = np.where(mask, x_all[at][:, :, 0], -9).max(axis=1)
    for epoch in range(epochs):
        if epoch and epoch % 20 == 0:
            score = np.concatenate(
                [forward(weights, x_all[at[a : a + 4096].T] * mask[a : a + 4096].T[:, :, None], mask[a : a + 4096].T)[0]
                 for a in range(0, len(at), 4096)]
            )
        best = np.lexsort((-score, text))[first]
        cut = np.arange(WINDOW) < rng.integers(0, WINDOW, len(clean))[:, None]
        chosen = np.concatenate([best, best[clean]])
        live = np.concatenate([mask[best], mask[best[clean]] & cut]).T
        logits, trace = forward(weights, x_all[at[chosen].T] * live[:, :, None], live)
        grads = backward(weights, trace, ((_sigmoid(logits) - goal) * balance).astype(np.float32))
        for k, g in grads.items():
            m, v = moment[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            step = m / (1 - 0.9 ** (epoch + 1)) / (np.sqrt(v / (1 - 0.99 ** (epoch + 1))) + 1e-6)
            weights[k] = (weights[k] - rate * step).astype(np.float32)
    worst = worst_windows(weights, x_all[:-1], bounds)
    scale = _calibrated(worst, labels, sample["weight"].to_numpy(dtype=float))
    return ToxicityModel(words.strength(), grams.strength(), weights, scale)


def train(
    docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 1000, characters: int = 20_000_000
) -> ToxicityModel:
    """Learn from the ``toxic`` column of ``labels`` in the rows that ``usable`` selects.

    The sample holds around ``per_label`` whole texts of either label, at most
    ``characters`` characters in all.
    """
    known = labels.where(usable).select("doc_id", F.col("toxic").alias("label")).where("label IN (0, 1)")
    return fit(labelled_texts(docs, known, per_label, characters))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(chunk.first, len(chunk))
                found = pa.array(model.scores(chunk).astype(np.float64))
                yield pa.RecordBatch.from_arrays([ids, found], names=["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
