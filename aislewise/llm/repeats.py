"""Removing long passages that occur more than once in a corpus, byte for byte.

A passage of ``LENGTH`` bytes that starts at two places is a repeat, wherever the places are. To
bring equal passages together, every window of that length is keyed by the smallest hash among its
``GRAM``-byte parts, its anchor. Neighbouring windows mostly share an anchor, so a text is a short
list of *runs* of windows, and equal windows always have equal anchors:

1. Runs whose anchor occurs once cannot repeat. Runs that are equal as a whole repeat as a whole.
2. Different runs of one anchor may still share windows. One copy of each goes through an enhanced
   suffix array, whose common-prefix intervals give all maximal repeats with all occurrences.
3. An anchor with very many different runs is split further, into single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.rolling import Rolling
from aislewise.llm.staging import written

LENGTH = 200
GRAM = 32
MAX_RUNS = 20_000
BLOCK_BYTES = 2 << 20
ROW = ["doc", "mark"]


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs_of(length: int, gram: int):
    """Runs of windows with one anchor: where they start, how many windows, anchor and content."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else b""
                if len(data) < length:
                    continue
                sums = rolling.sums(data)
                grams = rolling.between(sums, slice(0, len(data) - gram + 1), slice(gram, len(data) + 1))
                anchor = _smallest_ahead(grams, length - gram + 1)
                # A run ends where its anchor leaves the window or a smaller hash enters it.
                ahead, here = anchor[1:], anchor[:-1]
                starts = np.flatnonzero(np.concatenate([[True], (ahead != here) | (grams[:len(here)] == here)]))
                windows = np.diff(starts, append=len(anchor))
                content = rolling.between(sums, starts, starts + windows + length - 1)
                rows.append(np.full(len(starts), row))
                parts.append((starts, windows, anchor[starts].view(np.int64), content.view(np.int64)))
            if rows:
                at = pa.array(np.concatenate(rows))
                starts, windows, anchor, content = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(at), batch.column("mark").take(at),
                     pa.array(starts.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchor), pa.array(content)],
                    ["doc", "mark", "start", "windows", "anchor", "content"])
    return split


def maximal_repeats(strings: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """All maximal repeats of at least ``length`` bytes: (size, [(string, offset), ...]).

    A maximal repeat has two or more occurrences and can be extended on neither side without
    losing one; its list holds them all. The suffixes are sorted with the lengths of their common
    prefixes, and a stack over these lengths visits the tree of intervals. A suffix can belong to
    a maximal repeat only if the bytes before the equal windows differ (the start of a string
    differs from everything), so only such suffixes are sorted.
    """
    sizes = np.array([len(s) for s in strings])
    counts = np.maximum(sizes - length + 1, 0)
    if counts.sum() < 2:
        return
    data = np.frombuffer(b"".join(strings), np.uint8)
    bases = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bases[owner] + offset
    rolling = Rolling()
    window = rolling.between(rolling.sums(data), at, at + length)
    before = np.where(offset > 0, data[at - 1].astype(np.int64), -1 - owner)

    order = np.argsort(window, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(window[order]) != 0]))
    many = np.diff(heads, append=len(order)) > 1
    left = before[order]
    diverse = many & (np.minimum.reduceat(left, heads) != np.maximum.reduceat(left, heads))
    picked = order[np.repeat(diverse, np.diff(heads, append=len(order)))]
    suffixes = sorted((strings[owner[k]][offset[k]:], k) for k in picked.tolist())

    longest = max((len(s) for s, _ in suffixes), default=0)
    common = np.zeros(len(suffixes) + 1, np.int64)
    for first in range(0, len(suffixes) - 1, 4096):
        some = [s for s, _ in suffixes[first:first + 4097]]
        rows = np.frombuffer(b"".join(s.ljust(longest + 1, b"\0") for s in some), np.uint8).reshape(len(some), -1)
        differ = rows[1:] != rows[:-1]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
        lengths = np.array([len(s) for s in some])
        common[first + 1:first + len(some)] = np.minimum(same, np.minimum(lengths[1:], lengths[:-1]))

    stack: list[tuple[int, int]] = []
    for right in range(1, len(suffixes) + 1):
        size, begin = int(common[right]), right - 1
        while stack and stack[-1][0] > size:
            deep, begin = stack.pop()
            inside = [k for _, k in suffixes[begin:right]]
            if len(set(before[inside].tolist())) > 1:
                yield deep, [(int(owner[k]), int(offset[k])) for k in inside]
        if size >= length and (not stack or stack[-1][0] < size):
            stack.append((size, begin))


def _compare_runs(length: int):
    """Repeats among the runs of each anchor. Rows arrive sorted by anchor; whole anchors are
    gathered until a block is full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(rows: list[tuple]) -> pa.RecordBatch:
            deepest: dict[tuple[int, int], int] = {}
            for size, places in maximal_repeats([r[2] for r in rows], length):
                for place in places:
                    deepest[place] = max(size, deepest.get(place, 0))
            found = [(*rows[k][:2], offset, size) for (k, offset), size in deepest.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4,
                                                [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
                ["anchor", "content", "offset", "size"])

        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "bytes"))):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield repeats(block)
                    block, size = [], 0
                if not block or row[:2] != block[-1][:2]:  # repeated input rows give a run twice
                    block.append(row)
                    size += len(row[2])
        if block:
            yield repeats(block)
    return compare


def _single_windows(length: int):
    """Every window of a run with two hashes of its bytes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "bytes"))):
                digests = [hashlib.blake2b(data[k:k + length], digest_size=16).digest()
                           for k in range(len(data) - length + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * len(digests)), pa.array([content] * len(digests)),
                     pa.array(range(len(digests)), pa.int32()), pa.array(digests, pa.binary())],
                    ["anchor", "content", "offset", "digest"])
    return split


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with a key made of id and text, so rows that share an id are told apart."""
    return docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.hash(F.col(text_col)).alias("mark"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def _covered(rows: DataFrame, length: int, gram: int, max_runs: int) -> DataFrame:
    """Per row key the byte spans that repeats cover, as an array of (start, end)."""
    runs = written(rows.select(*ROW, "text").mapInArrow(
        _runs_of(length, gram),
        "doc long, mark int, start int, windows int, anchor long, content long"), "runs")
    # Written, because Spark splits a join's crowded keys only if both sides come right from a shuffle.
    recurring = written(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                        "recurring-anchors")
    runs = written(runs.join(recurring, "anchor"), "recurring-runs")

    distinct = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "mark", "start", "windows")).alias("first"))
    variety = distinct.groupBy("anchor").agg(F.count("*").alias("variety")).where("variety > 1")
    mixed = distinct.join(variety, "anchor").select("anchor", "content", "first.*", "variety")
    cut = F.expr(f"substring(cast(text as binary), start + 1, windows + {length - 1})")
    texts = written(mixed.join(rows.select(*ROW, "text"), ROW)
                    .select("anchor", "content", "variety", cut.alias("bytes")), "run-texts")
    shared = (texts.where(F.col("variety") <= max_runs).drop("variety")
              .repartition("anchor").sortWithinPartitions("anchor", "content")
              .mapInArrow(_compare_runs(length), "anchor long, content long, offset int, size int"))
    windows = texts.where(F.col("variety") > max_runs).drop("variety").mapInArrow(
        _single_windows(length), "anchor long, content long, offset int, digest binary")
    # A run never holds a window twice, so a repeated one is in runs of different content.
    twice = (windows.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
             .where("low <> high").select("digest"))
    shared = shared.union(windows.join(twice, "digest").select(
        "anchor", "content", "offset", F.lit(length).alias("size")))

    whole = distinct.where("n > 1").select(
        "anchor", "content", F.lit(0).alias("offset"),
        (F.col("first.windows") + length - 1).alias("size"))
    return (runs.join(shared.union(whole), ["anchor", "content"])
            .select(*ROW, F.struct((F.col("start") + F.col("offset")).alias("start"),
                                   (F.col("start") + F.col("offset") + F.col("size")).alias("end")).alias("span"))
            .groupBy(*ROW).agg(F.sort_array(F.collect_set("span")).alias("spans")))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for span in spans or []:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, gram: int = GRAM, max_runs: int = MAX_RUNS) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else.

    Texts are compared as UTF-8 bytes within documents, never across their ends; overlapping
    occurrences count, and all strings are judged on the input, so no copy is spared. Returns one
    row per input row: the id, ``removed`` (the cut spans as (start, end) in bytes, in order and
    apart) and ``kept``, the remaining bytes. Null counts as an empty text; shorter texts are never
    cut; repeated rows are copies of each other and lose everything long enough.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = _merged(spans)
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(removed, span_type), pa.array(kept, pa.binary())],
                ["id", "removed", "kept"])

    rows = _keyed(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.join(_covered(rows, length, gram, max_runs), ROW, "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id {id_type}, removed array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_col))
