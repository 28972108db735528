"""Vector search, source mixing and sharding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import mixing, neighbours, queries, sharding, simhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def _nearest(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    scores = [(-float(np.cumsum(rows[query] * v)[-1]), i) for i, v in rows.items() if i != query]
    return [(-s, i) for s, i in sorted(scores)[:k]]


def test_recall_against_brute_force(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    found = queries.nearest_embeddings(spark, folder).toPandas()
    hits = total = 0
    for query, part in found.groupby("query_id"):
        best = _nearest(rows, query, 20)
        assert part["rank"].tolist() == list(range(1, 21)) or sorted(part["rank"]) == list(range(1, 21))
        hits += len({i for _, i in best} & set(part.vec_id))
        total += 20
    assert found.query_id.nunique() == sum(k % 20 == 0 for k in rows)
    assert hits / total >= 0.95


def test_every_list_within_reach_is_read(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)    # 800 lists from a small table
    draw = np.random.default_rng(2)
    rows = {k: v / np.linalg.norm(v) for k, v in enumerate(draw.normal(size=(8000, 64)))}
    table = spark.createDataFrame([(k, v.tolist()) for k, v in rows.items()], "vec_id long, embedding array<double>")
    best = {q: {i for _, i in _nearest(rows, q, 20)} for q in range(0, 8000, 200)}
    for reach, least in ((neighbours.REACH, 0.9), (10.0, 1.0)):
        found = neighbours.nearest_neighbours(table, F.col("vec_id") % 200 == 0, reach=reach).collect()
        assert len(found) == 20 * len(best)
        assert sum(r.vec_id in best[r.query_id] for r in found) >= least * len(found)


def test_recall_with_thousands_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 5)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PAGE", 2)  # a list's queries over several tasks
    draw = np.random.default_rng(6)
    middles = draw.normal(size=(300, 24))
    points = middles[draw.integers(0, 300, 22_500)] + 0.4 * draw.normal(size=(22_500, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    nearest = {q: set(np.argsort(-(points @ points[q]), kind="stable")[:21].tolist()) - {q} for q in range(0, 22_500, 100)}
    assert len(found) == len({(r.query_id, r.vec_id) for r in found}) == 20 * len(nearest)
    assert sum(r.vec_id in nearest[r.query_id] for r in found) >= 0.9 * len(found)


def test_walk_finds_the_lists_within_reach():
    points = np.random.default_rng(7).normal(size=(2_000, 4))
    centroids = neighbours.linked(points, 1.0)
    asked = np.random.default_rng(8).normal(size=(100, 4))
    far = np.linalg.norm(asked[:, None] - points, axis=2)
    within = far <= 1.25 * np.sort(far, axis=1)[:, 3:4]
    found = neighbours.near_lists(asked, centroids, 1.25, 4)
    assert np.isfinite(found)[within].mean() > 0.99 and not np.isfinite(found)[~within].any()


def test_copies_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(k, [1.0, 0.0, 0.5]) for k in range(50)] + [(k, draw.normal(size=3).tolist()) for k in range(50, 80)]
    odd = [(90, None), (91, [0.0, 0.0, 0.0]), (92, [float("nan"), 1.0, 1.0]), (93, [None, 1.0, 1.0]),
           (94, [float("inf"), 0.0, 0.0]), (95, [1.0]), (96, []), (None, [1.0, 1.0, 1.0]), (0, [1.0, 0.0, 0.5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    usable = {k: np.array(v) for k, v in rows}
    for query in (0, 20, 40, 60):
        got = [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert got == _nearest(usable, query, 5)
    assert {r.query_id for r in found} == {0, 20, 40, 60}
    few = neighbours.nearest_neighbours(table.where("vec_id in (60, 61, 62)"), F.col("vec_id") == 60, k=5)
    assert few.count() == 2
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_shards_are_contiguous_gapless_and_balanced(spark):
    texts = [*ODD_TEXTS, *(prose(k, k % 90) for k in range(400))]
    docs = documents(spark, texts).withColumn("size", F.lit("clash"))
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    rows = sorted(sharding.shard_positions(docs, shards=5).collect(), key=lambda r: (r.shard, r.slot))
    assert len(rows) == len(texts) + 2
    assert [r.doc_id if r.doc_id is not None else -1 for r in rows] == sorted([-1, 3, *range(len(texts))])
    sizes = [[r.size for r in rows if r.shard == s] for s in range(5)]
    assert all([r.slot for r in rows if r.shard == s] == list(range(len(sizes[s]))) for s in range(5))
    largest = max(r.size for r in rows)
    assert all(abs(sum(s) - sum(map(sum, sizes)) / 5) <= largest for s in sizes)
    whole = sharding.with_shards(docs, shards=5)
    assert whole.columns == [*docs.columns, "shard"]
    want = {r.doc_id: r.shard for r in rows}
    assert all(r.shard == want[r.doc_id] for r in whole.collect())
    assert sharding.with_shards(docs.limit(0)).count() == 0


def _sources(spark):
    rows = [(k, "big", 10) for k in range(3000)] + [(k, "mid", 10) for k in range(3000, 3600)]
    rows += [(k, None, 10) for k in range(3600, 3800)] + [(3800, "none", 0), (3801, "none", None)]
    return spark.createDataFrame(rows, "doc_id long, source string, n_tokens long").withColumn("weight", F.lit("clash"))


def test_quotas_follow_the_weights(spark):
    docs = _sources(spark)
    mixture = mixing.mix_sources(docs, budget=20_000, max_passes=4.0)
    found = {r.source: r for r in mixture.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("n_tokens")).alias("tokens"), F.max("copies").alias("most"),
        F.min("copies").alias("least"), F.max("weight_").alias("weight")).collect()}
    for source in ("big", "mid", None):
        assert found[source].tokens == pytest.approx(found[source].weight * 20_000, abs=15)
        assert found[source].most - found[source].least <= 1
    assert found["none"].most == 0 and mixture.count() == docs.count()
    spread = (found[None].weight / 200) / (found["big"].weight / 3000)
    assert spread == pytest.approx(4.0, rel=0.01)


def test_without_a_budget_every_document_stays(spark):
    found = mixing.mix_sources(_sources(spark), max_passes=2.0).groupBy("source").agg(
        F.min("copies").alias("least"), F.avg("copies").alias("mean")).collect()
    means = {r.source: r.mean for r in found}
    assert all(r.least >= 1 for r in found)
    assert means["big"] == 1 and means[None] == pytest.approx(2, abs=0.02)
    docs = documents(spark, [*ODD_TEXTS, prose(1, 20)])
    whole = mixing.mixed(docs)
    assert whole.columns == docs.columns and whole.select("doc_id").distinct().count() == docs.count()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_exponent_meets_the_entropy(spark):
    sizes = mixing.source_sizes(_sources(spark))
    share = np.array([r.share for r in sizes.collect()])
    exponent = mixing.find_exponent(sizes, target_entropy=0.9, max_passes=None)
    weights = share ** exponent / (share ** exponent).sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-3)


def test_columns_of_the_caller_stay(spark):
    names = ["mark", "_mark", "plan", "weight", "copies", "_source", "_tokens", "shard"]
    docs = documents(spark, [prose(k, 30) for k in range(6)]).withColumns({n: F.lit(f"own {n}") for n in names})
    kept = [simhash.drop_near_duplicates(docs), mixing.mixed(docs), sharding.with_shards(docs),
            mixing.mix_sources(docs, tokens_col="n_chars")]
    for out in kept:
        assert out.columns[:len(docs.columns)] == docs.columns
        for r in out.collect():
            assert all(r[n] == f"own {n}" for n in names)
    assert kept[2].columns[-1] == "shard_" and kept[3].columns[-2:] == ["weight_", "copies_"]
