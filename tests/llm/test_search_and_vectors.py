"""Ranked search, text quality and whitening."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import lexical, queries, text_quality, whitening
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """The ranking by scoring every document for every item."""
    held = [(key, Counter(found)) for key, text in docs if (found := WORD.findall((text or "").translate(LOWER)))]
    n, total = len(held), sum(c.total() for _, c in held)
    spread = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in held:
            norm = 20 * (50 + 50 * c.total() * n // total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + norm))
                        for w in set(WORD.findall((text or "").translate(LOWER))) if w in c)
            if score:
                scores.append((-score, key is None, key, key))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def searched(docs, items, **options) -> list[tuple]:
    index = lexical.written(lexical.build_index(docs), "test_index")
    return sorted(map(tuple, lexical.search(docs, items, index, **options).collect()))


def test_search_equals_scoring_everything(spark):
    words = prose(1, 60).split()
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(words, draw.integers(1, 90))) for _ in range(300)]
    texts += texts[:5] * 4 + [" ".join(words * 400), "ÄPFEL äpfel Apfel x2", *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("score", F.lit("clash")).withColumn("items", F.lit(1))
    asked = [(1, " ".join(words[:9])), (2, "Äpfel APFEL"), (3, None), (4, "?!"), (5, "unseen"), (6, words[3].upper())]
    items = spark.createDataFrame(asked + asked[:1], "item_id int, text string")
    expected = ranking(list(enumerate(texts)), asked, 7)
    assert {k for k, *_ in expected} == {1, 2, 6}
    assert searched(docs, items, top=7) == expected
    assert searched(docs, items, top=7, query_bytes=40) == expected
    assert searched(docs.limit(0), items) == searched(docs, items.limit(0)) == []


def test_documents_sharing_an_id_rank_as_rows_of_their_own(spark):
    rows = [(1, "red fox"), (1, "red fox fox"), (None, "red hen"), (2, "blue hen"), (3, "green")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", "red fox hen")], "item_id string, text string")
    found = searched(docs, items)
    assert [r[1] for r in found] == [1, 2, 3, 4]
    assert Counter(r[2] for r in found) == {1: 2, None: 1, 2: 1}


def test_benchmark_search_over_the_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, queries.benchmark_search(spark, odd_dir).collect())) == ranking(docs, items, 50)


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).normal(size=(12, 90))), np.diag([5.0, 5, 5, 1, 0]), np.zeros((3, 3)),
    np.cov(np.random.default_rng(2).normal(size=(20, 6))), np.array([[4.0]])])
def test_leading_eigenpairs(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 6)
    expected = np.linalg.eigvalsh(matrix)[::-1][:6]
    assert values == pytest.approx(expected[expected > 1e-9], rel=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-9)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)


def test_counts_of_eigenvalues_above_a_shift():
    draw = np.random.default_rng(4)
    for _ in range(100):
        half = draw.integers(-3, 4, (6, 6)).astype(float)
        shift = draw.normal()
        assert whitening.eigenvalues_above(half + half.T, shift) == (np.linalg.eigvalsh(half + half.T) > shift).sum()


def test_whitening_leaves_out_unusable_vectors(spark):
    points = np.random.default_rng(5).normal(size=(80, 3)) * [9, 3, 1]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate([*points.tolist(), *odd])], "id int, v array<double>")
    model = whitening.fit_whitening(rows, "v", 2)
    assert model.count == 80 and len(model.variances) == 2
    placed = [r.w for r in rows.select(whitening.whiten(F.col("v"), model).alias("w"), "id").orderBy("id").collect()]
    assert placed[80:] == [None] * len(odd)
    assert np.cov(np.array(placed[:80]).T, bias=True) == pytest.approx(np.eye(2), abs=1e-9)
    assert whitening.identity_error(rows, "v", model) < 1e-9
    for few in (rows.limit(0), rows.where("id = 1")):
        assert len(whitening.fit_whitening(few, "v").variances) == 0


def test_whitened_embeddings_of_a_table(spark, odd_dir):
    got = queries.whitened_embeddings(spark, odd_dir).toPandas()
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding is not null").toPandas()
    x = np.floor(64 * np.stack(table.embedding).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - sums / n) @ vectors[:, :-33:-1] / np.sqrt(values[:-33:-1]))
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[table.vec_id]
    assert np.abs(wide.to_numpy()) == pytest.approx(expected, abs=1e-7)
    distances = got.drop_duplicates("vec_id").set_index("vec_id").deviation.loc[table.vec_id]
    assert distances.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and (got.n == n).all()


def test_neighbour_sums_stay_inside_texts():
    rows, lengths = np.array([5, 6, 5, 7, 8, 9], np.int32), np.array([3, 0, 3])
    places, signs = text_quality._index_vectors()
    expected = np.zeros((text_quality.ROWS, text_quality.SIZE))
    for text in (rows[:3], rows[3:]):
        for i, word in enumerate(text):
            for j in range(i - text_quality.REACH, i + text_quality.REACH + 1):
                other = text[j] if 0 <= j < len(text) else 0
                if j != i:
                    np.add.at(expected[word], places[:, other], signs[:, other])
    found = text_quality.neighbour_sums(rows, lengths)
    assert (found[2:] == expected[2:]).all()


def test_temperature_softens_overconfident_scores():
    odds = np.tile([8.0, -8.0], 500)
    label = np.where(np.arange(1000) % 10 == 0, odds < 0, odds > 0).astype(int)
    assert 8 / text_quality.fit_temperature(odds, label) == pytest.approx(math.log(9), rel=0.05)


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder)
    assert scored.where("score between 0 and 1").count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    judged = scored.join(labels, "doc_id").where("held_out").toPandas()
    low = judged.quality == 0
    assert (judged.predicted[low] == 0).mean() > 0.93
    assert (judged.predicted[~low] == 1).mean() > 0.97


def test_quality_takes_odd_texts_and_labels(spark):
    texts = ODD_TEXTS + [prose(k, 40) for k in range(6)] + ["!! $$ " * 30] * 4
    docs = documents(spark, texts).withColumn("_id", F.lit("clash")).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(k, int(k < 14)) for k in range(8, 18)] + [(8, None), (99, 1)],
                                   "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = text_quality.fit_quality(docs, known)
        scores = [r[0] for r in docs.select(text_quality.quality_column(F.col("text"), model)).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert text_quality.fit_quality(docs.limit(0), labels).temperature > 0
