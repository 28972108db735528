"""Quality of texts, from word vectors by random indexing and a small neural network.

Every word has a fixed index vector with a few entries of 1 or -1. A word's meaning vector is the sum
of the index vectors of its neighbours over the whole corpus (Kanerva et al. 2000), so words and marks
that keep the same company have similar vectors. A document is the mean of its words' vectors, rare
words counting more. A two-layer network, trained with numpy on labelled documents, turns it into a
probability; a temperature fitted on labelled documents set aside keeps that honest.

Words are hashed to a fixed number of rows, which bounds the table of vectors whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.rolling import Rolling
from aislewise.llm.wordgrid import chunks

ROWS = 1 << 16
SIZE = 32
ENTRIES = 2
REACH = 2
COMMON = 1e-3       # a word with this share of all words counts half
HIDDEN = 16
STEPS = 600
RATE = 0.01
DECAY = 1e-3
SET_ASIDE = 5       # every fifth labelled document fits the temperature
MAX_LABELLED = 20_000
CHUNK_WORDS = 1 << 20
ECHO = 4            # a word that occurred among the last four is a repeat
SEED = 13

# Scripts written without spaces: kana and Han, where every character counts as a word.
UNSPACED = [(0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F)]
_BLANK, _LETTER, _MARK, _ALONE = range(4)
_ROLLING = Rolling()


class QualityModel(NamedTuple):
    """``vectors`` of all word rows, scaled by how much a word counts, and these ``shares``; the
    network's ``weights``; and the ``temperature`` that its log-odds are divided by."""
    vectors: np.ndarray
    shares: np.ndarray
    weights: dict[str, np.ndarray]
    temperature: float


@cache
def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every row's index vector."""
    draw = np.random.default_rng(SEED)
    return draw.integers(0, SIZE, (ENTRIES, ROWS)), draw.choice([-1.0, 1.0], (ENTRIES, ROWS))


@cache
def _kinds() -> np.ndarray:
    """Per code point whether it is blank, part of a word, a mark, or a word of its own."""
    general = {"L": _LETTER, "M": _LETTER, "N": _LETTER, "P": _MARK, "S": _MARK, "Z": _BLANK, "C": _BLANK}
    kinds = np.fromiter((general[category(chr(c))[0]] for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in UNSPACED:
        kinds[first:last + 1] = _ALONE
    return kinds


def word_rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of the words and runs of marks of several texts, end to end and case kept, and
    how many each text has. Row 0 is kept for a text's edge, and row 1 stands for a word that
    repeats one just before it."""
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    edge = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == _ALONE)
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(codes))
    seen = kinds[starts] != _BLANK
    hashes = _ROLLING.between(_ROLLING.sums(codes), starts[seen], ends[seen])
    rows = (hashes % np.uint64(ROWS - 2)).astype(np.int32) + 2
    lengths = np.diff(np.searchsorted(starts[seen], np.cumsum([0] + [len(t) + 1 for t in texts])))
    text = np.repeat(np.arange(len(texts)), lengths)
    repeats = np.zeros(len(rows), bool)
    for step in range(1, ECHO + 1):
        repeats[step:] |= (rows[step:] == rows[:-step]) & (text[step:] == text[:-step])
    return np.where(repeats, np.int32(1), rows), lengths


def neighbour_sums(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every word row the sum of its neighbours' index vectors; words of other texts are none."""
    places, signs = _index_vectors()
    padded = np.insert(rows, np.repeat(np.append(0, np.cumsum(lengths)), REACH), 0)
    total = np.zeros(ROWS * SIZE)
    for step in range(1, REACH + 1):
        for word, neighbour in ((padded[step:], padded[:-step]), (padded[:-step], padded[step:])):
            for place, sign in zip(places, signs):
                total += np.bincount(word * SIZE + place[neighbour], sign[neighbour], ROWS * SIZE)
    return total.reshape(ROWS, SIZE)


_COLUMNS = ["n", *(f"v{k}" for k in range(SIZE))]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word row how often it occurs in a partition, and the sum of its neighbours."""
    total, seen, parts = np.zeros((ROWS, SIZE)), np.zeros(ROWS, np.int64), []

    def add() -> None:
        rows, lengths = (np.concatenate(p) for p in zip(*parts))
        np.add(total, neighbour_sums(rows, lengths), out=total)
        np.add(seen, np.bincount(rows, minlength=ROWS), out=seen)
        parts.clear()

    for batch in batches:
        for texts in chunks(batch.column(0).to_pylist()):
            parts.append(word_rows(texts))
            if sum(len(rows) for rows, _ in parts) >= CHUNK_WORDS:
                add()
    if parts:
        add()
    used = np.flatnonzero(seen)
    columns = [seen[used], *total[used].T.astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, columns)], ["row", *_COLUMNS])


def word_vectors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors from the whole of a one-column table of texts, and how much each word counts."""
    schema = ", ".join(f"{name} long" for name in ["row", *_COLUMNS])
    found = texts.mapInArrow(_gather, schema).groupBy("row").agg(
        *(F.sum(name).alias(name) for name in _COLUMNS)).toPandas()  # ROWS rows at most
    vectors, seen = np.zeros((ROWS, SIZE)), np.zeros(ROWS)
    vectors[found.row] = found[_COLUMNS[1:]]
    seen[found.row] = found.n
    # What all words share, mostly the company of common words, tells nothing.
    shared = vectors.sum(axis=0) / max(seen.sum(), 1)
    vectors -= seen[:, None] * shared
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    shares = np.where(seen > 0, COMMON / (COMMON + seen / max(seen.sum(), 1)), 0)
    return (vectors * shares[:, None]).astype(np.float32), shares.astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The weighted mean vector of every text's words; zero for texts without known words."""
    means = []
    for part in chunks(texts):
        rows, lengths = word_rows(part)
        for end, length in zip(np.cumsum(lengths), lengths):
            own = rows[end - length:end]
            means.append(vectors[own].sum(axis=0) / max(shares[own].sum(), 1e-9))
    return np.array(means, np.float64).reshape(-1, SIZE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def log_odds(weights: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The network's output for pooled vectors."""
    hidden = np.tanh((x - weights["mean"]) / weights["spread"] @ weights["first"] + weights["first_bias"])
    return hidden @ weights["second"] + weights["second_bias"]


def train_network(x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Fit both layers to 0/1 labels: logistic loss, Adam, full batches."""
    draw = np.random.default_rng(SEED)
    fixed = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 1e-6}
    x = (x - fixed["mean"]) / fixed["spread"]
    w = {"first": draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), "first_bias": np.zeros(HIDDEN),
         "second": draw.normal(0, HIDDEN ** -0.5, HIDDEN), "second_bias": np.zeros(())}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ w["first"] + w["first_bias"])
        error = (_sigmoid(hidden @ w["second"] + w["second_bias"]) - label) / len(x)
        back = np.outer(error, w["second"]) * (1 - hidden * hidden)
        slopes = {"first": x.T @ back + DECAY * w["first"], "first_bias": back.sum(axis=0),
                  "second": hidden.T @ error + DECAY * w["second"], "second_bias": error.sum()}
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope * slope - square[k])
            w[k] = w[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return w | fixed


def fit_temperature(odds: np.ndarray, label: np.ndarray) -> float:
    """The temperature, from 1/20 to 20, whose probabilities make the labels likeliest."""
    steps = np.exp(np.linspace(-np.log(20), np.log(20), 241))
    loss = [np.logaddexp(0, np.where(label == 1, -odds, odds) / t).mean() for t in steps] if len(odds) else [0]
    return float(steps[int(np.argmin(loss))]) if len(odds) else 1.0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all documents, and the network from those with a 0/1 label.

    At most ``max_labelled`` labelled documents, picked by a hash of the id, train it. Null labels are
    left out; an id with several labels is of low quality if one of them says so. Without labels
    every text scores one half.
    """
    vectors, shares = word_vectors(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    picked = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
              .agg(F.min(F.col(label_col).cast("int")).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = pooled(batch.column("text").to_pylist(), vectors, shares)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("label"), pa.array(list(means))],
                                             ["_id", "label", "mean"])

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "_id")
            .select("_id", "label", "text"))
    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(pool, f"_id {kind}, label int, mean array<double>").withColumn(
        "_hash", F.xxhash64("_id")).toPandas().sort_values(["_hash", "_id", "label"], ignore_index=True)
    x = np.array(found["mean"].tolist()).reshape(-1, SIZE)
    label, aside = found.label.to_numpy(), np.arange(len(found)) % SET_ASIDE == SET_ASIDE - 1
    if not len(x):
        x, label, aside = np.zeros((2, SIZE)), np.array([0, 1]), np.array([False, False])
    weights = train_network(x[~aside], label[~aside])
    return QualityModel(vectors, shares, weights, fit_temperature(log_odds(weights, x[aside]), label[aside]))


def quality_column(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of high quality. Whole texts count; null and blank texts
    score as a text of average words."""
    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            odds = log_odds(model.weights, pooled(texts.tolist(), model.vectors, model.shares))
            yield pd.Series(_sigmoid(odds / model.temperature))

    return quality(text)
