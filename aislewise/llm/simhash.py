"""Near-duplicate detection with 64-bit SimHash fingerprints and anchor-point covering.

Comparing all fingerprints is quadratic, so they meet at *anchors*: the words of a covering code.
The code is the Hamming code over bits 1-63 with bit 0 left free. It is perfect: every 64-bit
value is within one bit (the covering radius) of an anchor. Two fingerprints at most two bits
apart have a value in the middle, at most one bit from both; the anchor next to that value is at
most two bits from both. Sending each fingerprint to all anchors within two bits (33 at most)
therefore brings every close pair together at some anchor, and an anchor never meets more than
the 2,081 values within two bits of it, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.components import connected_components
from aislewise.llm.staging import unused, written

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every shingle of
    ``shingle`` words, repeats included, votes with the bits of its XXH64 hash; a text of fewer
    words is one shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) > shingle else [[w] for w in words]
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, map(b" ".join, zip(*parts))), dtype="<u8")
    votes = np.empty((8, 8), np.int64)
    for k in range(8):
        # Every eighth bit, counted in one byte each over at most 255 hashes at a time.
        lanes = hashes >> np.uint64(k) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        votes[:, k] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def anchors(value: Column) -> Column:
    """The anchors within two bits of a long, as an array of longs."""
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << i for i in range(64) if i >> k & 1)
        signed = mask - (1 << 64) if mask >> 63 else mask
        syndrome = syndrome + (F.bit_count(value.bitwiseAND(F.lit(signed).cast("long"))) % 2) * (1 << k)
    syndrome = syndrome.cast("int")
    # Flipping bits i and i ^ syndrome leads to an anchor, as does flipping the syndrome's bit.
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: i < i.bitwiseXOR(syndrome)),
        lambda i: value.bitwiseXOR(_bit(i)).bitwiseXOR(_bit(i.bitwiseXOR(syndrome))))
    return (F.when(syndrome == 0, F.array(value, value.bitwiseXOR(F.lit(1).cast("long"))))
            .otherwise(F.concat(pairs, F.array(value.bitwiseXOR(_bit(syndrome))))))


def _links_at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints that met at each anchor; emit links that join all close ones.

    Within two bits of an anchor, values that differ from it in a common bit are at most two bits
    apart, as are all values at most one bit from it, so each such set needs only links to its
    first member rather than all its pairs.
    """
    for batch in batches:
        members = batch.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        values = members.flatten().to_numpy().view(np.uint64)
        anchor = np.repeat(batch.column("anchor").to_numpy().view(np.uint64), sizes)
        off = values ^ anchor
        low = off & (~off + np.uint64(1))
        high = off ^ low
        near = high == 0
        at = np.concatenate([anchor, anchor[~near], anchor[near]])
        bit = np.concatenate([low, high[~near], np.zeros(near.sum(), np.uint64)])
        value = np.concatenate([values, values[~near], values[near]])
        # A fingerprint that is itself the anchor is close to every other one there.
        own = off == 0
        centre = np.isin(anchor, anchor[own]) & ~own
        order = np.lexsort((value, bit, at))
        at, bit, value = at[order], bit[order], value[order]
        first = np.ones(len(at), bool)
        first[1:] = (at[1:] != at[:-1]) | (bit[1:] != bit[:-1])
        head = value[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        a = np.concatenate([value, values[centre]])
        b = np.concatenate([head, anchor[centre]])
        keep = a != b
        pairs = np.unique(np.stack([a[keep], b[keep]], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame, col: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most two bits apart.

    Every two fingerprints that close are joined by a chain of links, each itself at most two
    bits long; the number of links grows with the number of fingerprints, not of pairs.
    """
    at = fingerprints.select(F.col(col).alias("value")).distinct().select(
        F.explode(anchors(F.col("value"))).alias("anchor"), "value")
    met = (at.groupBy("anchor").agg(F.collect_list("value").alias("members"))
           .where(F.size("members") > 1))
    return met.mapInArrow(_links_at_anchors, "a long, b long").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> tuple[DataFrame, DataFrame]:
    """Per row ``id``, ``mark`` (a hash of the text) and ``fingerprint``; and per distinct fingerprint
    the ``root`` of its group and the group's smallest id, ``component_id``."""
    prints = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                                 fingerprint_column(F.col(text_col), shingle).alias("fingerprint")),
                     "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct), "a", "b")
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, placed.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at two or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links (its own included). Null and wordless texts share
    fingerprint 0 and link like any other; ids may repeat, and a group whose ids are all null has
    a null component. Other input columns are ignored.
    """
    prints, groups = _grouped(docs, id_col, text_col, shingle)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The smallest id stays, null after all others. Different texts that share an id are documents
    of their own, so each group keeps one whatever its ids; repeated rows count as one document.
    """
    prints, groups = _grouped(docs, id_col, text_col, shingle)
    order = F.struct(F.col("id").isNull(), "id", "mark")
    # Copies are reduced to one row per fingerprint before they meet their group.
    first = (prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
             .groupBy("root").agg(F.min("first").alias("first"))
             .select(F.col("first.id").alias("_first_id"), F.col("first.mark").alias("_first_mark")))
    mark = unused(docs, "mark")
    marked = docs.withColumn(mark, F.xxhash64(text_col))
    same = marked[id_col].eqNullSafe(first["_first_id"]) & (marked[mark] == first["_first_mark"])
    return marked.join(first, same, "left_semi").dropDuplicates([id_col, mark]).drop(mark)
