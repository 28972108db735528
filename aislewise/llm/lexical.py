"""Ranked search for the words of query texts, over an index of bit-sliced Bloom signatures.

The index keeps documents of similar size side by side in blocks. A block is a matrix of bits with a
column for every document: each word of a document sets a few bits of its column, and a word that
occurs more often sets more. Reading a word's rows for all columns at once tells which documents may
hold it and how often at most, so weighted sums of rows bound every document's score from above.

A search scores the documents with the highest bounds exactly. The worst of the best scores found is
a floor, and every document whose bound reaches it is then scored exactly too; the others cannot
be among the best, so the ranking equals that of scoring everything.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.staging import written

TOP = 50
BITS_PER_ENTRY = 16     # at least; a column's height is the next power of two
SLICES = 4              # rows that every entry sets and a search reads
REPEATS = np.array([1, 2, 3, 5, 9, 17, 33])  # a word has an entry for each of these it occurs as often as
MIN_HEIGHT = 64
BLOCK_DOCUMENTS = 1_024
BLOCK_BITS = 1 << 25
PENDING_ENTRIES = 4_000_000
KNOWN_WORDS = 1_000_000
QUERY_BYTES = 200_000
_MIXERS = np.random.default_rng(11).integers(0, 1 << 63, (len(REPEATS), SLICES), dtype=np.uint64) * 2 + 1

# Word characters are ASCII letters and digits and everything beyond ASCII; only A to Z are lowered.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, in lower case."""
    return text.translate(_WORD_BYTES).split() if text else []


class _Hashes(dict):
    """Hashes of words; those met before are looked up."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _rows_of(hashes: np.ndarray, repeat: int, slice_: int, height: int) -> np.ndarray:
    """The rows, in a block of a given height, of words that occur at least ``REPEATS[repeat]`` times."""
    return (hashes * _MIXERS[repeat, slice_] >> np.uint64(65 - height.bit_length())).astype(np.int64)


def _block(height: int, documents: list[tuple]) -> tuple:
    """An index row for documents given as (id, number of words, word hashes, word counts)."""
    ids, lengths, hashes, counts = zip(*documents)
    column = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    bits = np.zeros((height, len(ids)), bool)
    for repeat, least in enumerate(REPEATS):
        often = counts >= least
        for slice_ in range(SLICES):
            bits[_rows_of(hashes[often], repeat, slice_, height), column[often]] = True
    return height, list(ids), list(lengths), np.packbits(bits, axis=1).tobytes()


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, entries, hash_of, id_type = defaultdict(list), 0, _Hashes(), None

    def rows(blocks: list[tuple]) -> pa.RecordBatch:
        height, ids, lengths, bits = zip(*blocks)
        return pa.RecordBatch.from_arrays(
            [pa.array(height, pa.int32()), pa.array(ids, pa.list_(id_type)), pa.array(lengths, pa.list_(pa.int64())),
             pa.array(bits, pa.binary())], ["height", "ids", "lengths", "bits"])

    for batch in batches:
        id_type = batch.schema.field("id").type
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            if not (found := words(text)):
                continue
            times = Counter(found)
            counts = np.fromiter(times.values(), np.int64, len(times))
            hashes = np.fromiter(map(hash_of.__getitem__, times), np.uint64, len(times))
            size = int(np.searchsorted(REPEATS, counts, "right").sum())
            height = max(MIN_HEIGHT, 1 << (size * BITS_PER_ENTRY - 1).bit_length())
            pending[height].append((key, len(found), hashes, counts))
            entries += len(times)
            if len(pending[height]) >= min(BLOCK_DOCUMENTS, max(1, BLOCK_BITS // height)):
                full = pending.pop(height)
                entries -= sum(len(d[2]) for d in full)
                yield rows([_block(height, full)])
        if entries > PENDING_ENTRIES:
            for height in list(pending):
                yield rows([_block(height, pending.pop(height))])
            entries = 0
    for height, documents in pending.items():
        yield rows([_block(height, documents)])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every document that has a word, in one pass without a shuffle.

    Returns a row per block: ``height`` of its columns, ``ids`` and ``lengths`` (in words) of its
    documents, and the packed ``bits``, row after row. Write it to search it more than once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_index_partition, f"height int, ids array<{kind}>, lengths array<long>, bits binary")


class Corpus(NamedTuple):
    """How many documents have a word, and how many words they have together."""
    documents: int
    words: int

    def norm(self, length):
        """What a document's length adds to the count at which a word earns half its weight."""
        return 50 + 50 * length * self.documents // self.words


def _earned(times, norm):
    """The millionths of its weight that a word earns by occurring ``times`` times."""
    return 1_000_000_000 * times // (1_000 * times + 20 * norm)


class Queries(NamedTuple):
    """Query texts as words with weights; ``keys`` are the values of their id column."""
    keys: list
    terms: list[list[bytes]]
    weight: dict[bytes, int]


def _query_blocks(items: DataFrame, item_col: str, item_text_col: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    """The query texts' ids and words, in blocks of about ``block_bytes`` of text."""
    usable = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    blocks = (usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = [(r.item, sorted(set(terms))) for r in part if (terms := words(r.text.encode()))]
        if found:
            yield [key for key, _ in found], [terms for _, terms in found]


def _weights(docs: DataFrame, text_col: str, corpus: Corpus, terms: set[bytes]) -> dict[bytes, int]:
    """Weights of the query words by the number of documents that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(terms.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                         ["term", "n"])

    held = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "term binary, n long").groupBy("term").agg(
        F.sum("n").alias("n")).collect()  # one row per query word at most
    return {bytes(r.term): int(1000 * math.log((2 * corpus.documents + 2) / (2 * r.n + 1))) for r in held}


def score_bounds(height: int, lengths: np.ndarray, bits: bytes, corpus: Corpus, hashes: np.ndarray,
                 term: np.ndarray, first: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of a block's documents, a row for each query.

    ``hashes`` are of all query words. The queries' words lie end to end: ``term`` tells which word,
    ``weight`` its weight, and ``first`` where each query begins.
    """
    matrix = np.frombuffer(bits, np.uint8).reshape(height, -1)
    norm, earned = corpus.norm(lengths), 0
    bounds = np.zeros((len(first), len(lengths)), np.int64)
    for repeat, most in enumerate([*(REPEATS[1:] - 1), np.inf]):
        rows = [matrix[_rows_of(hashes, repeat, slice_, height)] for slice_ in range(SLICES)]
        held = np.unpackbits(reduce(np.bitwise_and, rows), axis=1, count=len(lengths))
        if not held.any():
            break
        total = np.add.reduceat(held[term] * weight[:, None], first, axis=0)
        now = _earned(np.minimum(lengths, most).astype(np.int64), norm)
        bounds += total * (now - earned)
        earned = now
    return bounds


def _bounded(index: DataFrame, corpus: Corpus, queries: Queries, top: int, floors: np.ndarray | None) -> DataFrame:
    """Pairs of query number and document whose bound reaches the query's floor; without floors, each
    task's ``top`` documents by bound."""
    vocabulary = sorted(queries.weight)
    number = {word: k for k, word in enumerate(vocabulary)}
    known = [[w for w in terms if queries.weight.get(w)] for terms in queries.terms]
    asked = np.array([k for k, terms in enumerate(known) if terms], np.int32)
    term = np.array([number[w] for terms in known for w in terms], np.int64)
    first = np.cumsum([0] + [len(terms) for terms in known if terms])[:-1]
    weight = np.array([queries.weight[w] for terms in known for w in terms], np.int32)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)
    least = np.ones(len(asked), np.int64) if floors is None else np.maximum(floors[asked], 1)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_bounds, best_ids = np.zeros((len(asked), 0), np.int64), None

        def pairs(bounds: np.ndarray, ids: pa.Array, columns: np.ndarray | None = None) -> pa.RecordBatch:
            row, column = np.nonzero(bounds >= least[:, None])
            at = column if columns is None else columns[row, column]
            return pa.RecordBatch.from_arrays([pa.array(asked[row]), ids.take(pa.array(at)),
                                               pa.array(bounds[row, column])], ["item", "id", "bound"])

        for batch in batches if len(asked) else ():
            for k, height in enumerate(batch.column("height").to_pylist()):
                ids = batch.column("ids")[k].values
                lengths = batch.column("lengths")[k].values.to_numpy()
                bounds = score_bounds(height, lengths, batch.column("bits")[k].as_py(), corpus, hashes, term, first,
                                      weight)
                if floors is not None:
                    yield pairs(bounds, ids)
                    continue
                # Keep the best columns of each query; ids of all kept columns lie in one array.
                columns = np.tile(np.arange(len(ids)), (len(asked), 1))
                if best_ids is not None:
                    columns = np.hstack([columns, best_columns + len(ids)])
                    ids = pa.concat_arrays([ids, best_ids])
                bounds = np.hstack([bounds, best_bounds])
                if bounds.shape[1] > top:
                    keep = np.argpartition(-bounds, top - 1, axis=1)[:, :top]
                    bounds, columns = (np.take_along_axis(a, keep, axis=1) for a in (bounds, columns))
                used, columns = np.unique(columns, return_inverse=True)
                best_bounds, best_columns, best_ids = bounds, columns.reshape(bounds.shape), ids.take(pa.array(used))
        if best_ids is not None:
            yield pairs(best_bounds, best_ids, best_columns)

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(bound, f"item int, id {kind}, bound long")


def _scored(docs: DataFrame, pairs: DataFrame, corpus: Corpus, queries: Queries) -> DataFrame:
    """Exact scores above 0 of pairs of query number and document."""
    weight, terms = queries.weight, queries.terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, item, scores = [], [], []
            for k, (text, asked) in enumerate(zip(batch.column("text").to_pylist(), batch.column("items").to_pylist())):
                found = words(text)
                if not found:
                    continue
                times, norm = Counter(found), corpus.norm(len(found))
                earned = {w: weight[w] * _earned(times[w], norm) for w in times.keys() & weight.keys()}
                for n in asked:
                    if total := sum(earned.get(w, 0) for w in terms[n]):
                        row.append(k)
                        item.append(n)
                        scores.append(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), batch.column("id").take(pa.array(row, pa.int64())),
                 pa.array(scores, pa.int64())], ["item", "id", "score"])

    wanted = pairs.groupBy(F.col("id").alias("_id")).agg(F.collect_set("item").alias("items"))
    rows = docs.join(wanted, docs["id"].eqNullSafe(wanted["_id"])).select("id", "text", "items")
    return rows.mapInArrow(score, f"item int, id {docs.schema['id'].dataType.simpleString()}, score long")


def _best(rows: DataFrame, top: int, by: str) -> DataFrame:
    """The first rows of each query, numbered from 1; tasks drop the others before the shuffle."""
    order = Window.partitionBy("item").orderBy(F.desc(by), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", top: int = TOP,
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` documents for every query text of ``items``, best first.

    ``index`` is the written result of :func:`build_index` over ``docs``. A word's weight falls with
    the share of documents that hold it, and repeats earn less and less of it, the sooner the shorter
    the document. Returns the item's id, ``rank`` from 1, the document's id and the ``score``, a whole
    number above 0; ties go to the smaller id. Null, empty and wordless texts are neither found nor
    find anything. Equal rows of ``items`` count once; documents that share an id rank as rows of
    their own. Queries reach the tasks in blocks of about ``query_bytes``, each searched by itself.
    """
    sizes = index.select(F.explode("lengths").alias("n")).agg(F.count("n"), F.sum("n")).first()
    corpus = Corpus(sizes[0], sizes[1] or 0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    item_type, id_type = items.schema[item_col].dataType.simpleString(), rows.schema["id"].dataType.simpleString()
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"{item_col} {item_type}, rank int, {id_col} {id_type}, score long")
    for keys, terms in _query_blocks(items, item_col, item_text_col, query_bytes):
        queries = Queries(keys, terms, _weights(docs, text_col, corpus, {w for t in terms for w in t}))
        first = written(_best(_bounded(index, corpus, queries, top, None), top, "bound"), "search_first")
        floors = np.zeros(len(keys), np.int64)
        for r in _best(_scored(rows, first, corpus, queries), top, "score").where(F.col("rank") == top).collect():
            floors[r["item"]] = r["score"]  # one row per query
        reached = written(_bounded(index, corpus, queries, top, floors), "search_reached")
        names = spark.createDataFrame(list(enumerate(keys)), f"item int, _key {item_type}")
        found = found.union(_best(_scored(rows, reached, corpus, queries), top, "score").join(F.broadcast(names), "item")
                            .select(F.col("_key").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return found
