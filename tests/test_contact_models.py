"""The contact-model run end to end: feature tables, split, boosted trees, test metrics, refit,
scoring and the checked submission."""

from __future__ import annotations

import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import Classifier
from pyspark.sql import functions as F

from aislewise.operators import models
from aislewise.operators import tracking as tr
from aislewise.operators.models import confusion_matrix
from aislewise.plans.contact import ContactPipeline

METRICS = {"accuracy", "precision_1", "recall_1", "f1_1", "mcc"}


@pytest.fixture(scope="module")
def mid_pipeline(spark, data_root):
    return ContactPipeline(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def odd_pipeline(spark, odd_dir):
    return ContactPipeline(spark, odd_dir)


def test_feature_tables_have_every_feature(mid_pipeline):
    assert set(tr.PAIR_FEATURES) <= set(mid_pipeline.pair_features.columns)
    assert set(tr.GROUND_FEATURES) <= set(mid_pipeline.ground_features.columns)
    assert len(tr.PAIR_FEATURES) == 41 and len(tr.GROUND_FEATURES) == 18


def test_split_keeps_plays_whole(mid_pipeline):
    split = mid_pipeline.split("pair")
    per_play = split.groupBy("game_play").agg(F.countDistinct("split").alias("n"))
    assert per_play.filter(F.col("n") > 1).count() == 0


def test_metrics_per_model_and_pair_beats_constant(mid_pipeline):
    rows = mid_pipeline.evaluation.collect()
    got = {(r["model"], r["metric"]): r["value"] for r in rows}
    assert set(got) == {(m, k) for m in ("pair", "ground") for k in METRICS}
    assert all(0.0 <= v <= 1.0 for (_, k), v in got.items() if k != "mcc")
    test = mid_pipeline.test_scores("pair")
    n_pos = test.filter(F.col("label") == 1).count()
    if 0 < n_pos < test.count():
        # The constant-0 predictor has MCC 0; labels follow distance, so the model must beat it.
        assert got[("pair", "mcc")] > 0.0


def test_confusion_counts_cover_test_rows(mid_pipeline):
    for kind in ("pair", "ground"):
        scored = mid_pipeline.test_scores(kind)
        total = confusion_matrix(scored).agg(F.sum("n")).first()[0] or 0
        assert total == scored.count()


def test_submission_covers_template_exactly(odd_pipeline):
    sub = odd_pipeline.submission
    template = odd_pipeline.template
    assert sub.count() == template.count() > 0
    assert sub.select("contact_id").distinct().count() == sub.count()
    assert sub.join(template, "contact_id", "left_anti").count() == 0
    assert set(r["contact"] for r in sub.collect()) <= {0, 1, None}


def test_model_selection_leaderboard(spark, odd_dir):
    from aislewise.plans.contact import select_model
    rows = select_model(spark, odd_dir).collect()
    assert sorted(r["model"] for r in rows) == [
        "boosted_trees", "boosted_trees", "decision_tree", "logistic_regression", "random_forest"]
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert all(a["auc"] >= b["auc"] for a, b in zip(by_rank, by_rank[1:]))
    assert all(0.0 <= r["auc"] <= 1.0 for r in rows)


def test_feature_importance_ranks_every_feature(spark, data_root):
    from aislewise.plans.contact import feature_importance
    rows = feature_importance(spark, str(data_root / "sf0.01")).collect()
    assert sorted(r["feature"] for r in rows) == sorted(tr.PAIR_FEATURES)
    assert sorted(r["rank"] for r in rows) == list(range(1, 42))
    assert abs(sum(r["importance"] for r in rows) - 1.0) <= 41 * 0.0005 + 1e-9
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert all((a["importance"], b["feature"]) >= (b["importance"], a["feature"])
               for a, b in zip(by_rank, by_rank[1:]))


def test_decision_tree_scores_only_test_plays(spark, data_root):
    from aislewise.plans.contact import fit_decision_tree
    folder = str(data_root / "sf0.01")
    scored = fit_decision_tree(spark, folder)
    test_ids = (ContactPipeline(spark, folder).split("pair").filter(F.col("split") == "test")
                .select("contact_id"))
    assert scored.select("contact_id").exceptAll(test_ids).count() == 0
    assert scored.count() == test_ids.count()
    for r in scored.collect():
        assert 0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5)


def test_best_model_is_saved_and_judged_on_unseen_plays(spark, data_root):
    from aislewise.plans.contact import contact_best_model_test
    folder = str(data_root / "sf0.01")
    judged = contact_best_model_test(spark, folder).toPandas()
    test = (ContactPipeline(spark, folder).split("pair").filter(F.col("split") == "test")
            .select("contact_id", "contact").toPandas())
    assert judged.contact_id.is_unique and set(judged.contact_id) == set(test.contact_id)
    assert set(judged.prediction) <= {0, 1}
    board = spark.table("contact_leaderboard").toPandas()
    assert board[board["rank"] == 1].model_path.notna().all() and len(board) == 5
    shown = spark.table("contact_best_model_accuracy").first()
    assert shown.n_rows == len(judged) and abs(shown.accuracy - (judged.contact == judged.prediction).mean()) < 1e-9


@pytest.fixture(scope="module")
def model_search(spark):
    """A model search over 300 made-up contacts: how many training rows were built in all, how many
    classifiers were fitted, and the best model's scores."""
    built, fitted, fit = spark.sparkContext.accumulator(0), [], Estimator.fit

    def counted_rows(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    def counted_fit(self, *args, **kwargs):
        if isinstance(self, Classifier):
            fitted.append(type(self).__name__)
        return fit(self, *args, **kwargs)

    rows = spark.range(300).select(
        F.col("id"), F.concat(F.lit("play_"), F.col("id") % 50).alias("game_play"), F.lit("a").alias("entity_1"),
        F.lit("b").alias("entity_2"), (F.col("id") % 7).cast("double").alias("near"),
        F.when(F.col("id") % 9 > 0, F.col("id") % 5).cast("double").alias("speed"),
        (F.col("id") % 7 < 3).cast("int").alias("contact"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Estimator, "fit", counted_fit)
        _, best = models.select_model(rows.mapInPandas(counted_rows, rows.schema), ["near", "speed"], "contact")
    return built.value, len(fitted), best.transform(rows).select("contact", "prediction").collect()


def test_model_search_builds_its_training_rows_once(model_search):
    built, _, scored = model_search
    assert built == 300
    assert len(scored) == 300 and all(r.contact == r.prediction for r in scored)


def test_model_search_refits_only_the_winner(model_search):
    _, fitted, _ = model_search
    assert fitted == 5 * 5 + 1
