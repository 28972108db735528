"""Toxicity scoring with a small recurrent network over windows of words.

Every word enters as two learned vectors: its own, and the mean of those of its letter sequences, so
inflected and misspelt forms are read by what they share with known ones. A bidirectional gated
recurrent network reads overlapping windows of words, attention pools its states, and a document
scores as its most toxic window. Vectors and network are trained together with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.rolling import Rolling
from aislewise.llm.wordgrid import Grid, chunks, gram_buckets, grid

BITS = 16
SIZE = 8
INPUTS = 2 * SIZE
HIDDEN = 8
WINDOW = 32
STRIDE = 16
MAX_LABELLED = 3_000
MAX_CHARACTERS = 8_000_000
LEAST_DOCUMENTS = 3
FIRST_STEPS = 40
BATCH = 2_048
ROUNDS = 6
STEPS = 10
RATE = 0.03
SEED = 7

_ROLLING = Rolling()


class Words(NamedTuple):
    """Distinct words: the row of each in the table of word vectors, and the rows of its letter
    sequences end to end, with their number per word. Row 0 is never trained."""
    rows: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray


def _words(g: Grid) -> Words:
    """The words of a grid; a letter sequence is the five letters around a letter."""
    hashes = _ROLLING.between(_ROLLING.sums(g.codes), g.starts, g.ends) >> np.uint64(64 - BITS)
    letters = gram_buckets(g.codes, 2, 2, BITS)[g.script > 0]
    return Words(np.maximum(hashes.astype(np.int32), 1), np.maximum(letters, 1).astype(np.int32), g.ends - g.starts)


def word_inputs(w: dict[str, np.ndarray], words: Words) -> np.ndarray:
    """The network's inputs for every word."""
    if not len(words.rows):
        return np.zeros((0, INPUTS), np.float32)
    starts = np.cumsum(words.lengths) - words.lengths
    letters = np.add.reduceat(w["letters"][words.letters], starts, axis=0) / words.lengths[:, None]
    return np.concatenate([w["words"][words.rows], letters], axis=1).astype(w["words"].dtype)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of each text: word numbers, mask of real words, and the text's number.

    A text has a window at every ``STRIDE`` words until one reaches its end; a text without words
    has one blank window."""
    sizes = np.diff(first)
    many = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(sizes)), many)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    at = (first[text] + place)[:, None] + np.arange(WINDOW)
    real = at < first[text + 1][:, None]
    return np.where(real, at, 0), real, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _start_weights() -> dict[str, np.ndarray]:
    """Random connections; word vectors start at zero, so words never seen in training say nothing."""
    draw = np.random.default_rng(SEED).normal
    shapes = {"input": (2, 3 * HIDDEN, INPUTS), "state": (2, 3 * HIDDEN, HIDDEN), "bias": (2, 3 * HIDDEN, 1),
              "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "base": (1,), "words": (1 << BITS, SIZE),
              "letters": (1 << BITS, SIZE)}
    flat = ("bias", "base", "words", "letters")
    return {k: draw(0, 0 if k in flat else 0.3, s).astype(np.float32) for k, s in shapes.items()}


def _forward(w: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, trace: list | None = None):
    """Log-odds of every window.

    Windows are the last axis of all arrays, so each step works on contiguous rows; states are
    indexed by time, direction of reading and unit."""
    ahead, mask = x.transpose(1, 2, 0), real.T[:, None]
    both = np.ascontiguousarray(np.stack([ahead, ahead[::-1]], axis=1))
    mask = np.stack([mask, mask[::-1]], axis=1).astype(x.dtype)
    state = np.zeros((2, HIDDEN, len(x)), x.dtype)
    seen = np.empty((WINDOW, 2 * HIDDEN, len(x)), x.dtype)
    for t in range(WINDOW):
        fed, own = w["input"] @ both[t] + w["bias"], w["state"] @ state
        gates = _sigmoid(fed[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(fed[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((state, own[:, 2 * HIDDEN:], keep, reset, new))
        state = state + mask[t] * (1 - keep) * (new - state)
        seen[t, :HIDDEN], seen[WINDOW - 1 - t, HIDDEN:] = state
    looks = np.where(real.T, np.einsum("h,thn->tn", w["look"], seen), -1e9)
    share = np.exp(looks - looks.max(axis=0)).astype(x.dtype)
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", share, seen)
    return w["out"] @ pooled + w["base"][0], (both, mask, seen, share, pooled)


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray,
               toxic: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean logistic loss, by going back through time: of the network's weights, and of
    its inputs."""
    trace: list = []
    odds, (both, mask, seen, share, pooled) = _forward(w, x, real, trace)
    error = ((_sigmoid(odds) - toxic) / len(x)).astype(x.dtype)
    grad = {k: np.zeros_like(w[k]) for k in ("input", "state", "bias")}
    to_inputs = np.zeros((WINDOW, INPUTS, len(x)), x.dtype)
    grad["out"], grad["base"] = pooled @ error, error.sum(keepdims=True)
    to_pool = w["out"][:, None] * error
    pull = share * np.einsum("thn,hn->tn", seen - pooled, to_pool)
    grad["look"] = np.einsum("tn,thn->h", pull, seen)
    back = np.zeros((2, HIDDEN, len(x)), x.dtype)
    for t in reversed(range(WINDOW)):
        state, own, keep, reset, new = trace[t]
        for way, at in enumerate((t, WINDOW - 1 - t)):
            part = slice(way * HIDDEN, (way + 1) * HIDDEN)
            back[way] += share[at] * to_pool[part] + pull[at] * w["look"][part, None]
        step = mask[t] * back
        to_new = step * (1 - keep) * (1 - new * new)
        to_keep = step * (state - new) * keep * (1 - keep)
        to_reset = to_new * own * reset * (1 - reset)
        to_fed = np.concatenate([to_keep, to_reset, to_new], axis=1)
        to_own = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
        down = w["input"].transpose(0, 2, 1) @ to_fed
        to_inputs[t] += down[0]
        to_inputs[WINDOW - 1 - t] += down[1]
        grad["input"] += to_fed @ both[t].transpose(0, 2, 1)
        grad["bias"] += to_fed.sum(axis=2, keepdims=True)
        grad["state"] += to_own @ state.transpose(0, 2, 1)
        back = back - step * (1 - keep) + w["state"].transpose(0, 2, 1) @ to_own
    return grad, to_inputs.transpose(2, 0, 1) * real[..., None]


def _sum_by(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Add up the values of each row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1)


def gradients(w: dict[str, np.ndarray], words: Words, at: np.ndarray, real: np.ndarray, toxic: np.ndarray) -> dict:
    """Gradients of all weights for windows ``at``, given as numbers of ``words``."""
    grad, to_inputs = _gradients(w, word_inputs(w, words)[at] * real[..., None], real, toxic)
    to_words = _sum_by(at.ravel(), to_inputs.reshape(-1, INPUTS), len(words.rows))
    grad["words"] = _sum_by(words.rows, to_words[:, :SIZE], 1 << BITS)
    share = np.repeat(to_words[:, SIZE:] / words.lengths[:, None], words.lengths, axis=0)
    grad["letters"] = _sum_by(words.letters, share, 1 << BITS)
    grad["words"][0] = grad["letters"][0] = 0
    return grad


def train_network(words: Words, at: np.ndarray, real: np.ndarray, doc: np.ndarray,
                  toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Fit vectors and network (Adam) on all windows of labelled documents.

    Only the document's label is known, not which window earns it. First every window counts as its
    document does, in batches: what only toxic documents hold stands out. Each round then scores all
    windows again and fits every document's most toxic one."""
    w = _start_weights()
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    draw, count = np.random.default_rng(SEED), 0

    def fit(some: np.ndarray) -> None:
        nonlocal count
        count += 1
        for k, g in gradients(w, words, at[some], real[some], toxic[doc[some]]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] = (w[k] - RATE * (mean[k] / (1 - 0.9 ** count)) / (
                np.sqrt(square[k] / (1 - 0.99 ** count)) + 1e-8)).astype(np.float32)

    order = draw.permutation(len(at))
    for step in range(FIRST_STEPS):
        fit(order[np.arange(step * BATCH, step * BATCH + min(BATCH, len(order))) % len(order)])
    for _ in range(ROUNDS):
        scores = _score_windows(w, word_inputs(w, words), at, real)
        order = np.lexsort((scores, doc))
        top = order[np.append(doc[order][1:] != doc[order][:-1], True)]
        for _ in range(STEPS):
            fit(top)
    return w


def _score_windows(w: dict[str, np.ndarray], inputs: np.ndarray, at: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Log-odds of every window."""
    inputs = inputs if len(inputs) else np.zeros((1, INPUTS), np.float32)
    parts = (slice(k, k + 1024) for k in range(0, len(at), 1024))
    return np.concatenate([_forward(w, inputs[at[p]] * real[p][..., None], real[p])[0] for p in parts])


def _widespread(rows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The rows, with 0 for those found in fewer than ``LEAST_DOCUMENTS`` documents."""
    pairs = np.unique(doc.astype(np.int64) << BITS | rows)
    held = np.bincount(pairs & ((1 << BITS) - 1), minlength=1 << BITS)
    return np.where(held[rows] >= LEAST_DOCUMENTS, rows, 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED,
                 max_characters: int = MAX_CHARACTERS) -> dict[str, np.ndarray]:
    """Learn the weights from documents with a 0/1 label.

    At most ``max_labelled`` documents with ``max_characters`` together, in the order of a hash of the
    id, train the network. Null labels are left out; an id with several labels is toxic if one of them
    says so. Words and letter sequences of fewer than three of the documents are not learned, as they
    tell documents apart rather than kinds of them.
    """
    picked = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
              .agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    text = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.xxhash64("_id"), F.col("_id"), F.xxhash64("text")]
    upto = F.sum(F.length("text")).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    rows = (text.join(F.broadcast(picked), "_id").withColumn("upto", upto).where(F.col("upto") <= max_characters)
            .orderBy(*order).select("text", "toxic").toPandas())
    if not len(rows):
        return _start_weights() | {"out": np.zeros(2 * HIDDEN, np.float32)}
    parts, hashes, sizes = [], [], []
    for part in chunks(rows.text.tolist()):
        g = grid(part)
        parts.append(_words(g))
        hashes.append(_ROLLING.between(_ROLLING.sums(g.codes), g.starts, g.ends))
        sizes.append(np.diff(g.first_word)[:len(part)])
    words, sizes = Words(*map(np.concatenate, zip(*parts))), np.concatenate(sizes)
    at, real, doc = _windows(np.append(0, np.cumsum(sizes)))
    of_word = np.repeat(np.arange(len(sizes)), sizes)
    known = _widespread(words.rows, of_word), _widespread(words.letters, np.repeat(of_word, words.lengths))
    # Each distinct word once, with its letter sequences.
    _, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    lengths = words.lengths[first]
    letters = np.repeat((np.cumsum(words.lengths) - words.lengths)[first] - np.cumsum(lengths) + lengths, lengths)
    distinct = Words(known[0][first], known[1][letters + np.arange(len(letters))], lengths)
    return train_network(distinct, number[at] if len(number) else at, real, doc, rows.toxic.to_numpy())


def score_texts(texts: list[str | None], weights: dict[str, np.ndarray]) -> np.ndarray:
    """Toxicity of every text, from 0 to 1: that of its most toxic window."""
    scores = []
    for part in chunks(texts):
        g = grid(part)
        at, real, text = _windows(g.first_word)
        odds = _score_windows(weights, word_inputs(weights, _words(g)), at, real)
        scores.append(np.maximum.reduceat(odds, np.searchsorted(text, np.arange(len(part)))))
    return _sigmoid(np.concatenate(scores).astype(np.float64)) if scores else np.zeros(0)


def toxicity_column(text: Column, weights: dict[str, np.ndarray]) -> Column:
    """The toxicity of a text column, 0 to 1. All windows of the whole text are scored; null and
    wordless texts score as one blank window."""
    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(texts.tolist(), weights))

    return toxicity(text)
