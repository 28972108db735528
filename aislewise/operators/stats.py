"""Promotion statistics on the sales-promo table: summaries, t-test, regressions, correlations
and the reproducible cluster sample.

Every statistic is a single distributed aggregate (map-side partial sums); only a one-row
result is finished in an Arrow-batched UDF where a special function is needed (the t CDF).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.hashing import md5_key
from aislewise.functions.stats import ols_intercept, ols_slope, pearson, t_test_p_value


def _promoted() -> Column:
    return F.col("promo_id").isNotNull()


def promo_summary(sales_promo: DataFrame) -> DataFrame:
    """One row: distinct SKUs and stores, distinct promoted SKUs, share of promoted rows and the
    mean markdown over promoted rows."""
    return sales_promo.agg(
        F.countDistinct("sku_id").alias("n_skus"),
        F.countDistinct("store_id").alias("n_stores"),
        F.countDistinct(F.when(_promoted(), F.col("sku_id"))).alias("n_promo_skus"),
        (F.count_if(_promoted()) / F.count(F.lit(1))).alias("promo_row_share"),
        F.avg(F.when(_promoted(), F.col("markdown_pct"))).alias("mean_markdown_pct"))


def mixed_promo_products(sales_promo: DataFrame) -> DataFrame:
    """SKUs with both promoted and unpromoted rows, and their share of all SKUs."""
    per_sku = sales_promo.groupBy("sku_id").agg(
        F.bool_or(_promoted()).alias("_p"), F.bool_or(~_promoted()).alias("_u"))
    return per_sku.agg(F.count_if(F.col("_p") & F.col("_u")).alias("n_mixed"),
                       F.count(F.lit(1)).alias("n_skus")).withColumn(
        "mixed_share", F.col("n_mixed") / F.col("n_skus"))


def two_sample_ttest(df: DataFrame, value: str = "sales", flag: Column | None = None) -> DataFrame:
    """Pooled-variance two-sided t-test of ``value`` between flagged (1) and other (0) rows.

    NULL values are skipped. Returns group sizes and means, t, degrees of freedom and p; t and p
    are NULL when df < 1 or the pooled variance is 0.
    """
    flag = _promoted() if flag is None else flag
    v = F.col(value).cast("double")
    d = df.filter(F.col(value).isNotNull()).select(v.alias("_v"), flag.alias("_f"))
    g = d.agg(F.count_if(F.col("_f")).alias("n_promo"), F.count_if(~F.col("_f")).alias("n_other"),
              F.avg(F.when(F.col("_f"), F.col("_v"))).alias("mean_promo"),
              F.avg(F.when(~F.col("_f"), F.col("_v"))).alias("mean_other"),
              F.var_samp(F.when(F.col("_f"), F.col("_v"))).alias("_v1"),
              F.var_samp(F.when(~F.col("_f"), F.col("_v"))).alias("_v0"))
    return pooled_ttest(g)


def pooled_ttest(g: DataFrame) -> DataFrame:
    """Finish a t-test from both groups' size, mean and sample variance (``_v1`` promoted, ``_v0``)."""
    n1, n0 = F.col("n_promo"), F.col("n_other")
    dof = n1 + n0 - 2
    s2 = F.try_divide((n1 - 1) * F.coalesce("_v1", F.lit(0.0)) +
                      (n0 - 1) * F.coalesce("_v0", F.lit(0.0)), dof.cast("double"))
    t = F.when((dof >= 1) & (s2 > 0) & (n1 > 0) & (n0 > 0),
               (F.col("mean_promo") - F.col("mean_other")) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0)))
    out = g.withColumn("df", dof.cast("long")).withColumn("t_stat", t)
    p = t_test_p_value(F.col("t_stat"), F.col("df").cast("double"))
    return out.withColumn("p_value", F.when(F.col("t_stat").isNotNull() & ~F.isnan(p), p)).select(
        "n_promo", "n_other", "mean_promo", "mean_other", "t_stat", "df", "p_value")


def _line(y: Column, x: Column) -> tuple[Column, Column, Column]:
    return (F.regr_count(y.cast("double"), x.cast("double")), ols_slope(y, x), ols_intercept(y, x))


def markdown_regression(sales_promo: DataFrame, targets: Sequence[str] = ("sales", "units"),
                        lo: float = 0.0, hi: float = 60.0) -> DataFrame:
    """Least-squares line of each target on ``markdown_pct`` over promoted rows with
    ``lo < markdown_pct < hi`` and the target present, all targets in one scan.
    Fitted values are ``intercept + slope * markdown_pct``."""
    x = F.col("markdown_pct")
    base = sales_promo.filter(_promoted() & (x > lo) & (x < hi))
    aggs = []
    for i, t in enumerate(targets):
        n, slope, icpt = _line(F.col(t), x)
        aggs += [n.alias(f"n{i}"), slope.alias(f"s{i}"), icpt.alias(f"c{i}")]
    g = base.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"n{i}").cast("long").alias("n"),
                              F.col(f"s{i}").alias("slope"), F.col(f"c{i}").alias("intercept"))
                     for i, t in enumerate(targets)])
    return g.select(F.inline(rows))


def markdown_regression_by_sku(sales_promo: DataFrame, y: str = "units", hi: float = 60.0) -> DataFrame:
    """Per SKU, the least-squares line of ``y`` on ``markdown_pct`` over rows with
    ``markdown_pct < hi`` and both values present (no lower bound)."""
    x = F.col("markdown_pct")
    base = sales_promo.filter(x.isNotNull() & (x < hi) & F.col(y).isNotNull())
    n, slope, icpt = _line(F.col(y), x)
    return base.groupBy("sku_id").agg(n.cast("long").alias("n"), slope.alias("slope"),
                                      icpt.alias("intercept"))


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       scopes: dict[str, Column] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations of ``columns`` in long form, one scan for all scopes.

    ``scopes`` maps a scope name to its row filter (default: all rows). The diagonal is 1 where a
    column varies; NULL where a side is constant or fewer than two rows.
    """
    scopes = scopes or {"all": F.lit(True)}
    aggs, rows = [], []
    for s_i, (scope, cond) in enumerate(scopes.items()):
        for a_i, a in enumerate(columns):
            for b_i, b in enumerate(columns):
                name = f"c_{s_i}_{a_i}_{b_i}"
                ya = F.when(cond, F.col(a).cast("double"))
                yb = F.when(cond, F.col(b).cast("double"))
                aggs.append(pearson(ya, yb).alias(name))
                rows.append(F.struct(F.lit(scope).alias("scope"), F.lit(a).alias("col_a"),
                                     F.lit(b).alias("col_b"), F.col(name).alias("corr")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def markdown_sensitive_products(sales_promo: DataFrame, threshold: float = 0.5) -> DataFrame:
    """SKUs whose markdown-to-sales correlation on promoted rows is strictly above ``threshold``."""
    corr = (sales_promo.filter(_promoted())
            .groupBy("sku_id").agg(pearson(F.col("sales"), F.col("markdown_pct")).alias("corr")))
    return corr.filter(F.col("corr") > threshold)


def markdown_sensitivity_by_price(sales_promo: DataFrame, list_prices: DataFrame,
                                  threshold: float = 0.5) -> DataFrame:
    """Every promoted SKU's markdown-to-sales correlation next to its highest list price.

    ``sensitive`` is true for the SKUs of :func:`markdown_sensitive_products`. The correlation is null
    when it is undefined, the price when none is in effect.
    """
    corr = (sales_promo.filter(_promoted()).groupBy("sku_id")
            .agg(pearson(F.col("sales"), F.col("markdown_pct")).alias("markdown_corr")))
    top = list_prices.groupBy("sku_id").agg(F.max("msrp").alias("msrp"))
    return (corr.join(top, "sku_id", "left")
            .select("sku_id", "markdown_corr",
                    F.coalesce(F.col("markdown_corr") > threshold, F.lit(False)).alias("sensitive"), "msrp"))


def sample_by_key(df: DataFrame, key: str, n: int = 50_000, seed: int = 0,
                  prefix_digits: int = 4) -> DataFrame:
    """Cluster sample: every row of the ``n`` keys with the smallest MD5 of ``'<seed>:<key>'``
    (ties by key), all keys when fewer.

    Exact without a global sort of all keys: distinct keys are counted per digest prefix bucket
    (16**prefix_digits buckets, a fixed-size table), a running count over the buckets finds the
    bucket where the n-th key falls, and only that bucket's keys are ranked. The taken keys are
    then a semi-join filter of at most ``n`` rows, broadcast if its measured size allows.
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_h", md5_key(seed, F.col("_k"))) \
        .withColumn("_b", F.substring("_h", 1, prefix_digits))
    counts = keys.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_before", F.col("_cum") - F.col("_c"))
    whole = cum.filter(F.col("_cum") <= n).select("_b")
    edge = cum.filter((F.col("_before") < n) & (F.col("_cum") > n)).select("_b", "_before")
    taken_whole = keys.join(F.broadcast(whole), "_b", "left_semi").select("_k")
    edge_keys = keys.join(F.broadcast(edge), "_b")
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_k"))
    taken_edge = (edge_keys.withColumn("_r", rank)
                  .filter(F.col("_r") + F.col("_before") <= n).select("_k"))
    taken = taken_whole.unionByName(taken_edge)
    return df.join(taken, df[key] == taken["_k"], "left_semi")
