"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aislewise.llm import queries, repeats, simhash
from aislewise.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose


def _components(values: dict[int, int], distance: int = 2) -> dict[int, int]:
    """Smallest key reachable over pairs of close values."""
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if ((values[a] ^ values[b]) % (1 << 64)).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in values}


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_plain_definition():
    texts = [*ODD_TEXTS, "One two", "One TWO three", "É é x y\x1cz w", prose(1, 700), "a b c " * 300]
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == [_plain_fingerprint(t) for t in texts]


def test_links_join_what_brute_force_joins(spark):
    draw = random.Random(4)
    values = [draw.getrandbits(64) for _ in range(20)]
    for _ in range(400):  # crowded neighbourhoods and long chains
        base = draw.choice(values)
        for bit in draw.sample(range(64), draw.choice([1, 1, 2, 3])):
            base ^= 1 << bit
        values.append(base)
    signed = dict(enumerate(int(np.uint64(v).astype(np.int64)) for v in set(values)))
    prints = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    links = simhash.fingerprint_links(prints)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).count() == 0
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    by_value = _components({v: v for v in signed.values()})
    groups = {}
    for v, low in by_value.items():
        groups.setdefault(low, set()).add(v)
    found = {}
    for v in signed.values():
        found.setdefault(roots.get(v, v), set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_near_duplicates_and_survivors(spark, odd_dir):
    long = prose(5, 2000)
    texts = [*ODD_TEXTS, long, long + " one more word", long, prose(6, 50), None]
    docs = documents(spark, texts).withColumn("component_id", F.lit("clash"))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = _components({k: _plain_fingerprint(t) for k, t in enumerate(texts)})
    assert {k: r.component_id for k, r in found.items()} == want
    kept = simhash.drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet")
    groups = queries.near_duplicate_groups(spark, odd_dir)
    assert groups.count() == odd.count()
    assert groups.where("fingerprint not rlike '^[0-9a-f]{16}$'").count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    docs = documents(spark, [prose(k, 80) for k in range(4)] + [prose(2, 80), prose(3, 80)])
    docs = docs.withColumn("doc_id", F.expr("case when doc_id < 2 then 7 when doc_id >= 4 then null else doc_id end"))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted(
        [(7, prose(0, 80)), (7, prose(1, 80)), (2, prose(2, 80)), (3, prose(3, 80))])


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    hub = [(100, k) for k in range(101, 400)]
    links = spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "x long, y long")
    roots = {r.node: r.root for r in connected_components(links, "x", "y").collect()}
    assert roots == {k: 1 for k in range(2, 61)} | {k: 100 for k in range(101, 400)}
    assert connected_components(links.limit(0), "x", "y").count() == 0


def _brute_removed(texts: list, length: int) -> list[set[int]]:
    places: dict[bytes, list] = {}
    data = [(t or "").encode() for t in texts]
    for k, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at:at + length], []).append((k, at))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for k, at in found:
                gone[k].update(range(at, at + length))
    return gone


def _passages() -> list:
    draw = random.Random(9)
    shared = [prose(50 + k, 30) for k in range(6)]
    texts = [*ODD_TEXTS, "ab" * 400, "é" * 150 + "ü" * 100]
    for k in range(40):
        parts = [prose(100 + k, draw.randint(1, 40))]
        for passage in draw.sample(shared, draw.randint(0, 4)):
            cut = draw.randint(0, 40)
            parts += [passage[cut:], prose(300 + k, draw.randint(0, 3))]
        texts.append(" ".join(parts))
    texts += [texts[-1], texts[-2], texts[-2] + "!"]
    return texts


def test_repeats_are_removed_as_brute_force_does(spark):
    texts = _passages()
    docs = documents(spark, texts).withColumn("removed", F.lit(1))
    want = _brute_removed(texts, 60)
    for most in (20_000, 1):  # the second splits crowded anchors into single windows
        cut = {r.doc_id: r for r in repeats.remove_repeats(docs, length=60, gram=12, max_runs=most).collect()}
        assert len(cut) == len(texts)
        for k, text in enumerate(texts):
            gone = {b for s in cut[k].removed for b in range(s.start, s.end)}
            assert gone == want[k], (k, text)
            data = (text or "").encode()
            assert bytes(cut[k].kept) == bytes(b for at, b in enumerate(data) if at not in want[k])
            assert all(a.end < b.start for a, b in zip(cut[k].removed, cut[k].removed[1:]))


def test_repeats_on_real_sizes_and_odd_rows(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        want = _brute_removed([r.text for r in rows], 200)
        found = queries.repeated_passages(spark, folder).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == sorted(
            (r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()), len(gone))
            for r, gone in zip(rows, want))


def test_maximal_repeats_hold_all_occurrences():
    draw = random.Random(5)
    for _ in range(300):
        length = draw.choice([3, 5, 8])
        strings = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 30))) for _ in range(draw.randint(1, 5))]
        parts: dict[bytes, list] = {}
        for k, s in enumerate(strings):
            for a in range(len(s)):
                for b in range(a + length, len(s) + 1):
                    parts.setdefault(s[a:b], []).append((k, a))
        want = set()
        for part, places in parts.items():
            left = {strings[k][a - 1] if a else -1 - k for k, a in places}
            right = {strings[k][a + len(part)] if a + len(part) < len(strings[k]) else -1 - k for k, a in places}
            if len(places) > 1 and len(left) > 1 and len(right) > 1:
                want.add((len(part), tuple(sorted(places))))
        assert {(n, tuple(sorted(p))) for n, p in repeats.maximal_repeats(strings, length)} == want
