"""Contact-detection jobs: feature tables from tracking, model training and evaluation, refit
and scoring of unlabelled candidates, and the filled submission template.

Training and scoring use the same feature functions; feature tables and fitted models are
written to this run's folder under the session's shared folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import models, quality
from aislewise.operators import tracking as tr
from aislewise.plans.quality import TRACKING_FEATURES_CTE
from aislewise.session import run_folder
from aislewise.sources.sinks import export_csv, write_table
from aislewise.sources.tables import SourceTables

THRESHOLD = 0.35
TEST_SIZE = 0.2
SPLIT_SEED = 0
GBT_ROUNDS = 20
GBT_DEPTH = 5


class ContactPipeline:
    """Lazily built stages of one contact-detection run over a folder of source tables."""

    def __init__(self, spark: SparkSession, source_dir: str, out_root: str | None = None):
        self.spark = spark
        self.tables = SourceTables(spark, source_dir)
        self.root = out_root or run_folder(spark, "contact_pipeline")

    @cached_property
    def tracking_features(self) -> DataFrame:
        """Distinct tracking rows with lags and deltas, written once for both feature tables."""
        return write_table(tr.tracking_features(self.tables.tracking), "tracking_features", self.root)

    @cached_property
    def pair_features(self) -> DataFrame:
        """The pair table. Both of its sides read one shuffle of the tracking features, so these are
        written first only for jobs that build the ground table too (see :meth:`_both`)."""
        t = self.tables
        written = self.tracking_features if "tracking_features" in self.__dict__ else None
        return write_table(tr.pair_features(t.contact_pairs, t.tracking, written),
                           "contact_pair_features", self.root)

    @cached_property
    def ground_features(self) -> DataFrame:
        t = self.tables
        return write_table(tr.ground_features(t.contact_pairs, t.tracking, self.tracking_features),
                           "contact_ground_features", self.root)

    def features(self, kind: str) -> tuple[DataFrame, list[str]]:
        if kind == "pair":
            return self.pair_features, tr.PAIR_FEATURES
        return self.ground_features, tr.GROUND_FEATURES

    def split(self, kind: str) -> DataFrame:
        df, _ = self.features(kind)
        return models.train_test_split(df.filter(F.col("contact").isNotNull()), "game_play",
                                       TEST_SIZE, SPLIT_SEED)

    def _save(self, model: PipelineModel, name: str) -> PipelineModel:
        model.write().save(f"{self.root}/models/{name}")
        return model

    def _both(self, fn) -> dict:
        """``fn(kind)`` for both models at once: each fit is a chain of small distributed jobs,
        so two concurrent chains keep the cluster busy (as CrossValidator's ``parallelism``)."""
        kinds = ("pair", "ground")
        self.tracking_features
        for kind in kinds:
            self.features(kind)
        with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
            return dict(zip(kinds, pool.map(fn, kinds)))

    def fit_train(self, kind: str) -> PipelineModel:
        """One model's boosted trees, fitted on its train plays and saved."""
        data = self.split(kind)
        _, feats = self.features(kind)
        m = models.fit_boosted_trees(data.filter(F.col("split") == "train"), feats, "contact",
                                     GBT_ROUNDS, GBT_DEPTH)
        return self._save(m, f"{kind}_gbt_train")

    @cached_property
    def trained(self) -> dict[str, PipelineModel]:
        return self._both(self.fit_train)

    @cached_property
    def leaderboard(self) -> DataFrame:
        """Candidate pair classifiers by cross-validated score on the train plays, written. The best
        one, fitted on all of them, is saved at the ``model_path`` of the first row."""
        board, best = models.select_model(self.split("pair").filter(F.col("split") == "train"),
                                          tr.PAIR_FEATURES, "contact")
        self._save(best, "best_pair")
        path = F.when(F.col("rank") == 1, F.lit(f"{self.root}/models/best_pair"))
        return write_table(board.withColumn("model_path", path), "contact_leaderboard", self.root)

    @cached_property
    def best_model_test(self) -> DataFrame:
        """The best model, loaded from where it was saved, on the test plays: one row per candidate
        contact with its label and the 0/1 prediction."""
        saved = self.leaderboard.filter(F.col("rank") == 1).first()["model_path"]
        data = self.split("pair").filter(F.col("split") == "test")
        scored = PipelineModel.load(saved).transform(data)
        rows = scored.select("contact_id", F.col("contact").cast("int").alias("contact"),
                             (models.positive_probability() > 0.5).cast("int").alias("prediction"))
        return write_table(rows, "contact_best_model_test", self.root)

    @cached_property
    def best_model_accuracy(self) -> DataFrame:
        """How the best model does on the test plays: accuracy, Matthews correlation and rows."""
        counts = models.matthews_corrcoef(self.best_model_test.withColumnRenamed("contact", "label"))
        right, rows = F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
        return write_table(counts.select((right / rows).alias("accuracy"), "mcc", rows.alias("n_rows")),
                           "contact_best_model_accuracy", self.root)

    @cached_property
    def _test_scores(self) -> dict[str, DataFrame]:
        self.trained

        def scores(kind: str) -> DataFrame:
            data = self.split(kind).filter(F.col("split") == "test")
            scored = self.trained[kind].transform(data)
            scored = scored.select("contact_id", F.col("contact").cast("int").alias("label"),
                                   models.positive_probability().alias("probability"))
            return write_table(models.apply_threshold(scored, THRESHOLD), f"contact_test_scores_{kind}",
                               self.root)
        return self._both(scores)

    def test_scores(self, kind: str) -> DataFrame:
        """Test-play rows of one model: label, positive probability and thresholded prediction,
        scored once and written, so every metric reads the same rows."""
        return self._test_scores[kind]

    @cached_property
    def evaluation(self) -> DataFrame:
        parts = []
        for kind in ("pair", "ground"):
            scored = self.test_scores(kind)
            write_table(models.confusion_matrix(scored).withColumn("model", F.lit(kind)),
                        f"contact_confusion_{kind}", self.root)
            rep = models.classification_report(scored)
            mcc = models.matthews_corrcoef(scored)
            acc = rep.filter(F.col("row") == "accuracy").select(F.lit("accuracy").alias("metric"),
                                                                F.col("f1").alias("value"))
            cls1 = rep.filter(F.col("row") == "1")
            m = (acc.unionByName(cls1.select(F.lit("precision_1").alias("metric"), F.col("precision").alias("value")))
                 .unionByName(cls1.select(F.lit("recall_1").alias("metric"), F.col("recall").alias("value")))
                 .unionByName(cls1.select(F.lit("f1_1").alias("metric"), F.col("f1").alias("value")))
                 .unionByName(mcc.select(F.lit("mcc").alias("metric"), F.col("mcc").alias("value"))))
            parts.append(m.select(F.lit(kind).alias("model"), "metric", "value"))
        return write_table(parts[0].unionByName(parts[1]), "contact_metrics", self.root)

    @cached_property
    def refit(self) -> dict[str, PipelineModel]:
        def fit(kind: str) -> PipelineModel:
            df, feats = self.features(kind)
            m = models.fit_boosted_trees(df.filter(F.col("contact").isNotNull()), feats, "contact",
                                         GBT_ROUNDS, GBT_DEPTH)
            return self._save(m, f"{kind}_gbt_all")
        return self._both(fit)

    @cached_property
    def predictions(self) -> dict[str, DataFrame]:
        self.refit
        out = {}
        for kind in ("pair", "ground"):
            df, _ = self.features(kind)
            todo = df.filter(F.col("contact").isNull())
            out[kind] = models.score(self.refit[kind], todo, THRESHOLD)
        return out

    @cached_property
    def scored_unlabelled(self) -> DataFrame:
        both = models.combine_predictions(self.predictions["pair"], self.predictions["ground"])
        return write_table(both, "contact_predictions", self.root)

    @cached_property
    def template(self) -> DataFrame:
        return (self.tables.contact_pairs.filter(F.col("contact").isNull())
                .select("contact_id").distinct())

    @cached_property
    def submission(self) -> DataFrame:
        filled = models.fill_template(self.template, self.scored_unlabelled)
        sub = write_table(filled, "contact_submission", self.root)
        cov = quality.template_coverage(self.template, sub, "contact_id", "contact").first()
        if cov["n_extra"] or cov["n_template"] != cov["n_predicted"]:
            raise AssertionError(f"submission does not cover the template exactly: {cov.asDict()}")
        export_csv(sub, f"{self.root}/exports/contact_submission")
        return sub


def split_pair_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact ids split into play, step and entities."""
    pairs = SourceTables(spark, source_dir).contact_pairs.select("contact_id").distinct()
    return tr.split_pair_id(pairs)


def attach_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each candidate contact with both sides' tracking rows."""
    t = SourceTables(spark, source_dir)
    feats = tr.distinct_tracking(t.tracking)
    cols = ["x_position", "y_position", "speed", "position"]
    att = tr.attach_tracking(tr.distinct_pairs(t.contact_pairs), feats, cols)
    return att.select("contact_id", *[f"{c}_{s}" for s in (1, 2) for c in cols])


def pair_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the players of each candidate pair now and at the lag rows."""
    p = ContactPipeline(spark, source_dir)
    return tr.pair_distance_table(p.tables.contact_pairs, p.tracking_features).select(
        "contact_id", *tr.DISTANCE_FEATURES)


def contact_pair_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the player-player feature table (41 features)."""
    return ContactPipeline(spark, source_dir).pair_features


def contact_ground_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the player-ground feature table (18 features)."""
    return ContactPipeline(spark, source_dir).ground_features


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled candidate contacts split 80/20 by play."""
    pairs = tr.distinct_pairs(SourceTables(spark, source_dir).contact_pairs).filter(
        F.col("contact").isNotNull())
    return models.train_test_split(pairs, "game_play", TEST_SIZE, SPLIT_SEED).select(
        "contact_id", "game_play", "contact", "split")


def fit_decision_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline decision tree trained on the train plays, scored on the test plays."""
    p = ContactPipeline(spark, source_dir)
    data = p.split("pair")
    model = models.fit_decision_tree(data.filter(F.col("split") == "train"), tr.PAIR_FEATURES, "contact")
    scored = model.transform(data.filter(F.col("split") == "test"))
    prob = models.positive_probability()
    return scored.select("contact_id", F.col("contact").cast("int").alias("contact"),
                         prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


def contact_model_train_eval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-play metrics of the pair and ground boosted-tree models at the 0.35 cutoff."""
    return ContactPipeline(spark, source_dir).evaluation


def contact_test_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of both models on the test plays at the 0.35 cutoff."""
    p = ContactPipeline(spark, source_dir)
    parts = [models.confusion_matrix(p.test_scores(kind)).select(F.lit(kind).alias("model"), "*")
             for kind in ("pair", "ground")]
    return parts[0].unionByName(parts[1])


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature importances of the pair model trained on the train plays."""
    p = ContactPipeline(spark, source_dir)
    return models.feature_importance(spark, p.fit_train("pair"), tr.PAIR_FEATURES)


def contact_refit_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both models refit on all labelled rows; unlabelled candidates scored."""
    return ContactPipeline(spark, source_dir).scored_unlabelled


def contact_submission_combine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filled, checked and exported submission template."""
    return ContactPipeline(spark, source_dir).submission


def template_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of the template by the combined predictions."""
    p = ContactPipeline(spark, source_dir)
    return quality.template_coverage(p.template, p.submission, "contact_id", "contact")


def select_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-validated leaderboard of candidate pair classifiers; the best model is saved in the run's
    folder, and ``model_path`` tells where."""
    return ContactPipeline(spark, source_dir).leaderboard


def contact_best_model_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best of several pair classifiers judged on plays it has never seen. The leaderboard, the
    saved model and its accuracy are written beside the predictions."""
    p = ContactPipeline(spark, source_dir)
    p.best_model_accuracy
    return p.best_model_test


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label counts and shares for player pairs and ground contacts."""
    pairs = tr.distinct_pairs(SourceTables(spark, source_dir).contact_pairs).filter(
        F.col("contact").isNotNull())
    kind = F.when(F.col("entity_2") == tr.GROUND, "ground").otherwise("pair")
    return quality.class_balance(pairs.withColumn("kind", kind), "contact", ["kind"]).select(
        "kind", "contact", "n", "share")


# Reference SQL (DuckDB dialect) over the source tables, stating what the jobs return.

_PAIRS_CTE = """pairs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY contact_id) AS rn
  FROM contact_pairs) WHERE rn = 1)"""


def _side(alias: str, entity: str) -> str:
    return (f"LEFT JOIN f {alias} ON {alias}.game_play = p.game_play AND {alias}.entity_id = p.{entity} "
            f"AND {alias}.step = p.step AND p.{entity} <> 'G'")


def _dist_sql(sfx: str) -> str:
    return (f"sqrt(power(a.x_position{sfx} - b.x_position{sfx}, 2) + "
            f"power(a.y_position{sfx} - b.y_position{sfx}, 2))")


def _side_cols(alias: str, side: int) -> str:
    cols = [f"{alias}.{c} AS {c}_{side}" for c in tr.SIGNALS]
    cols += [f"{alias}.{c}_{d} AS {c}_{d}_{side}" for c in tr.SIGNALS for d in ("d1", "d2")]
    return ", ".join(cols)


def _features_sql(ground: bool) -> str:
    keys = "p.contact_id, p.game_play, p.step, p.entity_1, p.entity_2, p.contact"
    if ground:
        return (TRACKING_FEATURES_CTE + ",\n" + _PAIRS_CTE +
                f"\nSELECT {keys}, {_side_cols('a', 1)} FROM pairs p {_side('a', 'entity_1')} "
                "WHERE p.entity_2 = 'G'")
    dists = (f"{_dist_sql('')} AS dist, {_dist_sql('_lag1')} AS dist_lag1, {_dist_sql('_lag2')} AS dist_lag2")
    return (TRACKING_FEATURES_CTE + ",\n" + _PAIRS_CTE +
            f",\nx AS (SELECT {keys}, {_side_cols('a', 1)}, {_side_cols('b', 2)}, {dists} FROM pairs p "
            f"{_side('a', 'entity_1')} {_side('b', 'entity_2')} WHERE p.entity_2 <> 'G')\n"
            "SELECT *, dist_lag1 - dist_lag2 AS dist_d_lag, dist - dist_lag1 AS dist_d_now FROM x")


CONTACT_PAIR_FEATURES_SQL = _features_sql(ground=False)
CONTACT_GROUND_FEATURES_SQL = _features_sql(ground=True)

PAIR_DISTANCES_SQL = CONTACT_PAIR_FEATURES_SQL.rsplit("\nSELECT", 1)[0] + (
    "\nSELECT contact_id, dist, dist_lag1, dist_lag2, dist_lag1 - dist_lag2 AS dist_d_lag, "
    "dist - dist_lag1 AS dist_d_now FROM x")

ATTACH_TRACKING_SQL = "WITH f AS (SELECT DISTINCT * FROM tracking),\n" + _PAIRS_CTE + """
SELECT p.contact_id, a.x_position AS x_position_1, a.y_position AS y_position_1, a.speed AS speed_1,
       a.position AS position_1, b.x_position AS x_position_2, b.y_position AS y_position_2,
       b.speed AS speed_2, b.position AS position_2
FROM pairs p """ + _side("a", "entity_1") + " " + _side("b", "entity_2")

NULL_COUNTS_SQL = "WITH j AS (" + ATTACH_TRACKING_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c[0] in 'xys' else ''}) "
    "AS n_null, count(*) AS n_rows FROM j"
    for c in ["contact_id", "x_position_1", "y_position_1", "speed_1", "position_1", "x_position_2",
              "y_position_2", "speed_2", "position_2"])

SPLIT_PAIR_ID_SQL = """SELECT contact_id, parts[1] || '_' || parts[2] AS game_play, TRY_CAST(parts[3] AS INTEGER) AS step,
       parts[4] AS entity_1, parts[5] AS entity_2, parts[5] = 'G' AS is_ground
FROM (SELECT contact_id, string_split(contact_id, '_') AS parts FROM (SELECT DISTINCT contact_id FROM contact_pairs))"""

TRAIN_TEST_SPLIT_SQL = "WITH " + _PAIRS_CTE + """
SELECT contact_id, game_play, contact,
  CASE WHEN CAST(('0x' || substr(md5('0:' || game_play), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < 0.2
       THEN 'test' ELSE 'train' END AS split
FROM pairs WHERE contact IS NOT NULL"""

CLASS_BALANCE_SQL = "WITH " + _PAIRS_CTE + """,
c AS (SELECT CASE WHEN entity_2 = 'G' THEN 'ground' ELSE 'pair' END AS kind, contact, count(*) AS n
      FROM pairs WHERE contact IS NOT NULL GROUP BY 1, 2)
SELECT kind, contact, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY kind) AS share FROM c"""

REFERENCE_SQL = {
    "contact_pair_features": CONTACT_PAIR_FEATURES_SQL,
    "contact_ground_features": CONTACT_GROUND_FEATURES_SQL,
    "pair_distances": PAIR_DISTANCES_SQL,
    "attach_tracking": ATTACH_TRACKING_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "split_pair_id": SPLIT_PAIR_ID_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
}
