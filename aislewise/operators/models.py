"""Contact classifiers with ``pyspark.ml``: split, fit, threshold, evaluate, score, combine.

Training and scoring share one feature function and one fitted ``PipelineModel``; missing
feature values are imputed inside the pipeline, since Spark's trees reject them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.hashing import md5_unit
from aislewise.operators.ranking import global_rank

# Value given to a missing feature inside the model pipeline (outside every signal's range, so
# trees can route missing values on their own).
MISSING_FEATURE = -999.0
DEFAULT_THRESHOLD = 0.35
# Models fitted at once in a search. Each keeps its own copy of the training rows while it is fitted.
CONCURRENT_FITS = 3


def train_test_split(df: DataFrame, key: str = "game_play", test_size: float = 0.2,
                     seed: int = 0, split_col: str = "split") -> DataFrame:
    """Unstratified split by ``key``: 'test' when the first 8 hex digits of MD5('<seed>:<key>'),
    as an unsigned integer over 2**32, fall below ``test_size``; all rows of a key share a split."""
    h = md5_unit(seed, F.col(key))
    return df.withColumn(split_col, F.when(h < F.lit(test_size), "test").otherwise("train"))


def feature_stages(features: Sequence[str]) -> list[Transformer]:
    """Missing values to a sentinel, then features to one vector."""
    filled = ", ".join(f"coalesce(double(`{c}`), {MISSING_FEATURE}) AS `__f_{c}`" for c in features)
    impute = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol="features")
    return [impute, assemble]


def feature_pipeline(features: Sequence[str], estimator: Estimator) -> Pipeline:
    """:func:`feature_stages`, then the estimator."""
    return Pipeline(stages=[*feature_stages(features), estimator])


def decision_tree(label: str, seed: int = 0) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=5, seed=seed)


def boosted_trees(label: str, max_iter: int = 30, max_depth: int = 5, seed: int = 0) -> GBTClassifier:
    return GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter,
                         maxDepth=max_depth, stepSize=0.1, seed=seed)


def fit_decision_tree(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Baseline decision tree (depth 5) on ``features``."""
    return feature_pipeline(features, decision_tree(label)).fit(_labelled(train, label))


def fit_boosted_trees(train: DataFrame, features: Sequence[str], label: str,
                      max_iter: int = 30, max_depth: int = 5) -> PipelineModel:
    """Gradient-boosted trees with explicit depth and rounds."""
    est = boosted_trees(label, max_iter, max_depth)
    return feature_pipeline(features, est).fit(_labelled(train, label))


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))


def positive_probability(prob_col: str = "probability") -> Column:
    """The positive-class entry of a probability vector column."""
    return vector_to_array(F.col(prob_col))[1]


def apply_threshold(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    prob: str = "probability", out: str = "prediction") -> DataFrame:
    """Prediction 1 when the positive probability is strictly above ``threshold``."""
    return scored.withColumn(out, (F.col(prob) > F.lit(threshold)).cast("int"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts by (actual, predicted) class, for the combinations that occur."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def _counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                      F.count_if((y == 0) & (p == 0)).alias("tn"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double")), F.lit(0.0))


def _mcc(tp, tn, fp, fn) -> Column:
    tp, tn, fp, fn = (c.cast("double") for c in (tp, tn, fp, fn))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))


def matthews_corrcoef(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, tn, fp, fn and the Matthews correlation (0 when the denominator is 0)."""
    c = _counts(scored, label, prediction)
    return c.withColumn("mcc", _mcc(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.
    Any undefined ratio is 0."""
    c = _counts(scored, label, prediction)
    tp, tn, fp, fn = F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0

    def f1(p, r):
        return _ratio(2 * p * r, p + r)

    c = c.select(p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                 s1.alias("s1"), s0.alias("s0"), n.alias("n"), _ratio(tp + tn, n).alias("acc"))
    c = c.withColumn("f1_1", f1(F.col("p1"), F.col("r1"))).withColumn("f1_0", f1(F.col("p0"), F.col("r0")))
    wt = lambda a, b: _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
    null = F.lit(None).cast("double")
    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", null, null, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", wt("p0", "p1"), wt("r0", "r1"), wt("f1_0", "f1_1"), F.col("n")),
    )
    return c.select(F.inline(rows))


def cumulative_gain(scored: DataFrame, label: str = "label", prob: str = "probability",
                    key: str = "contact_id", bins: int = 100) -> DataFrame:
    """Per class, the share of its rows within the top-scored fraction k/bins of all rows.

    Class 1 ranks by probability descending, class 0 by ``1 - p`` descending, ties by ``key``.
    The top set at k holds the first ``ceil(k * N / bins)`` rows. Each row's exact rank comes
    from :func:`global_rank` (no single-task window); a row first enters the top set at
    ``k = floor(bins * (rank - 1) / N) + 1``, so counts per (class, k) and a running sum over
    the ``bins`` values give every gain; a class's total is the sum of its counts over all k
    (every row enters at some k <= bins), so no separate count runs.
    """
    # Four narrow columns are written once to the checkpoint folder: the count and both ranked
    # sorts (each with its sampling pass) then scan them instead of re-running the scoring plan.
    base = scored.select(key, F.col(label).cast("int").alias("_y"), F.col(prob).alias("_p"),
                         (F.lit(1.0) - F.col(prob)).alias("_q")).checkpoint()
    n_rows = base.select(F.count(F.lit(1))).scalar()
    out = None
    for cls, order in ((1, [F.col("_p").desc(), F.col(key).asc()]),
                       (0, [F.col("_q").desc(), F.col(key).asc()])):
        ranked = global_rank(base, order, "_r")
        first_k = F.floor(F.lit(bins) * (F.col("_r") - 1) / n_rows) + 1
        hits = (ranked.filter(F.col("_y") == cls).groupBy(first_k.cast("int").alias("k"))
                .agg(F.count(F.lit(1)).alias("_h")))
        ks = base.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("k"))
        w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        every_k = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        g = (ks.join(hits, "k", "left")
             .withColumn("_h", F.coalesce("_h", F.lit(0)))
             .withColumn("_cum", F.sum("_h").over(w))
             .withColumn("_total", F.sum("_h").over(every_k))
             .select(F.lit(cls).alias("class"), "k", (F.col("k") / F.lit(float(bins))).alias("fraction"),
                     _ratio(F.col("_cum"), F.col("_total")).alias("gain")))
        out = g if out is None else out.unionByName(g)
    return out


def feature_importance(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """Importances of a fitted tree pipeline, rounded to 3 places, ranked (ties by name)."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(f, round(float(v), 3)) for f, v in zip(features, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def prediction_errors(scored: DataFrame, context: Sequence[str], label: str = "label",
                      prediction: str = "prediction", kind: str = "fn") -> DataFrame:
    """False negatives (or positives with ``kind='fp'``) with their context columns."""
    want = (1, 0) if kind == "fn" else (0, 1)
    return scored.filter((F.col(label) == want[0]) & (F.col(prediction) == want[1])).select(*context)


def select_model(train: DataFrame, features: Sequence[str], label: str,
                 fold_keys: Sequence[str] = ("game_play", "entity_1", "entity_2"),
                 folds: int = 5, seed: int = 0) -> tuple[DataFrame, PipelineModel]:
    """Five-fold cross-validated leaderboard (area under ROC) over a fixed grid of classifiers.

    Rows take the fold of a hash of ``fold_keys``, so all steps of a pair of players in a play,
    which are much alike, share a fold. Returns the leaderboard and the best model refit on all
    rows.

    Feature vectors are built once and kept for the whole search: every fold of every candidate is
    a filter on them. Only the winner is refit."""
    group = F.concat_ws("|", *fold_keys)
    prepare = feature_stages(features)
    rows = _labelled(train, label).withColumn("_fold", F.floor(md5_unit(seed, group) * folds).cast("int"))
    data = PipelineModel(prepare).transform(rows).select("features", label, "_fold").persist()
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
    candidates = [
        ("logistic_regression", "regParam",
         LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)),
        ("decision_tree", "maxDepth", decision_tree(label, seed)),
        ("random_forest", "maxDepth",
         RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=20, maxDepth=5, seed=seed)),
        ("boosted_trees", "maxDepth", boosted_trees(label, max_iter=10, max_depth=3, seed=seed)),
        ("boosted_trees", "maxDepth", boosted_trees(label, max_iter=10, max_depth=5, seed=seed)),
    ]

    def fold_score(run: tuple[int, int]) -> float:
        candidate, fold = run
        model = candidates[candidate][2].copy().fit(data.filter(F.col("_fold") != fold))
        return evaluator.evaluate(model.transform(data.filter(F.col("_fold") == fold)))

    try:
        if data.groupBy("_fold").count().count() < folds:
            raise ValueError(f"too few groups of {', '.join(fold_keys)} to fill {folds} folds")
        # Each fit is a chain of small distributed jobs; a few at once keep the cluster busy. The
        # longest, at the end of the list, start first.
        runs = [(c, fold) for c in reversed(range(len(candidates))) for fold in range(folds)]
        with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
            scores = dict(zip(runs, pool.map(fold_score, runs)))
        means = [sum(scores[c, fold] for fold in range(folds)) / folds for c in range(len(candidates))]
        winner = candidates[means.index(max(means))][2].fit(data)
    finally:
        data.unpersist()
    board = [(name, f"{param}={est.getOrDefault(param)}", float(mean))
             for (name, param, est), mean in zip(candidates, means)]
    lb = train.sparkSession.createDataFrame(board, "model string, params string, auc double")
    w = Window.orderBy(F.col("auc").desc(), F.col("model"), F.col("params"))
    return lb.withColumn("rank", F.row_number().over(w).cast("int")), PipelineModel([*prepare, winner])


def score(model: PipelineModel, df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
          key: str = "contact_id", out: str = "contact") -> DataFrame:
    """Score rows with a fitted pipeline; ``out`` is 1 when p is strictly above ``threshold``."""
    scored = model.transform(df).withColumn("_p", positive_probability())
    return scored.select(key, (F.col("_p") > F.lit(threshold)).cast("int").alias(out))


def combine_predictions(*frames: DataFrame) -> DataFrame:
    """Bag union by column name (missing columns filled with NULL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def fill_template(template: DataFrame, predictions: DataFrame, key: str = "contact_id",
                  value: str = "contact") -> DataFrame:
    """Each template id with its prediction (NULL when missing). An id predicted twice is an
    error: the check runs before the join."""
    dupes = predictions.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"{key} {dupes[0][key]!r} has more than one prediction")
    return template.select(key).distinct().join(predictions.select(key, value), key, "left")
