"""Sales joined to promotions, and the per-SKU-week promotion coverage built on it.

The chain is: :func:`valid_sales` -> :func:`attach_promotions` (the sales-promo table) ->
:func:`promo_store_coverage` -> :func:`attach_alerts` -> :func:`weekly_promo_alerts`, with
:func:`promo_sales_correlation` as a side branch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import date_as_midnight, week_ending
from aislewise.functions.stats import pearson
from aislewise.operators.ranking import latest_record

DEFAULT_CUTOFF = _dt.date(2022, 1, 1)
# Days of the ranges through which sales find their promotions.
RANGE_DAYS = 64

SALES_PROMO_COLUMNS = [
    "sale_date", "sku_id", "store_id", "sale_week", "vendor_id", "sales", "units", "returns",
    "return_units", "promo_id", "markdown_pct", "markdown_amt", "promo_price", "begin_ts",
    "end_ts", "sku_desc", "promo_flag",
]

COVERAGE_COLUMNS = [
    "sale_date", "sku_id", "store_id", "sale_week", "promo_flag", "sales", "returns", "n_promos",
    "n_selling_stores", "n_promo_stores", "promo_store_ratio",
]


def valid_sales(sales: DataFrame, after: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Sales strictly after ``after`` that carry a sale amount or a non-zero return.

    ``(5, NULL)``, ``(0, 0)`` and ``(NULL, -2)`` as (sales, returns) stay; ``(NULL, 0)`` and
    ``(NULL, NULL)`` go. Zero sales stay. Repeated rows stay repeated.
    """
    has_return = F.coalesce(F.col("returns") != 0, F.lit(False))
    return sales.filter((F.col("sale_date") > F.lit(after)) &
                        (F.col("sales").isNotNull() | has_return))


def promotions_in_effect(promos: DataFrame, after: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Promotions with an id that begin (by date) after ``after``; deleted ones are kept here."""
    return promos.filter(F.col("promo_id").isNotNull() &
                         (F.to_date("begin_ts") > F.lit(after)))


def _date_range(date: Column) -> Column:
    """The aligned range of ``RANGE_DAYS`` days that holds a date."""
    return F.floor(F.unix_date(date) / F.lit(RANGE_DAYS))


def _promotion_ranges(promos: DataFrame, last_sale: Column) -> DataFrame:
    """One row per promotion and date range its match window can touch, up to the date ``last_sale``.

    A sale at date ``d`` (read as midnight) matches when ``begin_ts <= d <= end_ts`` and
    ``d <= eff_end_ts``, so only ranges from that of the begin date to that of the earlier of the two
    ends can hold a match: one or two for most promotions, 58 for one of ten years. A null effective
    end, or an end before the begin, matches nothing.
    """
    last = F.least(F.to_date("end_ts"), F.to_date("eff_end_ts"), F.col("_last_sale"))
    return (promos.withColumn("_last_sale", last_sale)
            .filter(F.col("eff_end_ts").isNotNull() & (F.to_date("begin_ts") <= last))
            .withColumn("promo_range", F.explode(F.sequence(_date_range(F.to_date("begin_ts")), _date_range(last))))
            .drop("_last_sale"))


def _first_key(c: str, descending: bool = False) -> list[Column]:
    """Struct fields that sort ``c`` ascending (or descending) with NULLs last under ``min``."""
    v = F.col(c)
    if descending:
        v = -(v.cast("decimal(20,0)") if c in ("units", "return_units") else v)
    return [F.col(c).isNull(), v]


# Sale columns carried into the sales-promo table, and the order that picks one sale row per
# (date, SKU, store) among repeated or competing rows.
_SALE_COLUMNS = ["vendor_id", "sales", "units", "returns", "return_units"]
_SALE_ORDER = [("vendor_id", False), ("sales", True), ("units", True), ("returns", True),
               ("return_units", True), ("load_ts", False)]


def _best_sale_per_day(sales: DataFrame) -> DataFrame:
    """One sale row per (sale_date, sku_id, store_id): lowest vendor id, then the largest sales,
    units, returns and return units, then the earliest load. An aggregate, so repeated rows are
    combined before the shuffle and a hot group of copies never reaches one task whole."""
    keys = [k for c, desc in _SALE_ORDER for k in _first_key(c, desc)]
    ranked = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)],
                      F.struct(*_SALE_COLUMNS).alias("row"))
    return (sales.groupBy("sale_date", "sku_id", "store_id").agg(F.min(ranked).alias("_b"))
            .select("sale_date", "sku_id", "store_id", "_b.row.*"))


def attach_promotions(sales: DataFrame, promos: DataFrame, products: DataFrame,
                      after: _dt.date = DEFAULT_CUTOFF, keep_orphaned: bool = False) -> DataFrame:
    """The sales-promo table: each valid sale with its best in-effect promotion.

    * Sales: :func:`valid_sales`. Promotions: id present and begin date after ``after``.
    * Match on SKU, store, ``begin_ts <= sale_date <= end_ts`` and ``sale_date <= eff_end_ts``,
      the date read as midnight (a promotion starting 08:00 misses that day).
    * Matches to deleted promotions are removed after the join, so a sale matched only by
      deleted promotions disappears. ``keep_orphaned=True`` drops deleted promotions before the
      join instead, keeping such a sale as unpromoted.
    * One row per (sale_date, sku_id, store_id): the highest ``markdown_pct`` (nulls last), then
      the lowest promotion id and vendor id. Repeated sales rows collapse; when several vendors
      sold that day, the lowest vendor id survives.
    * ``sale_week`` is the Sunday on or after the sale; ``promo_flag`` is 1 when a promotion
      matched; ``sku_desc`` is the newest description of the promotion's SKU (null unpromoted).

    Plan: every sale row of a (date, SKU, store) matches the same promotions, so the best pair
    is the best sale row of that day with the best promotion. Sales are first reduced to one row
    per (date, SKU, store) by an aggregate (copies combine before the shuffle). Promotions are
    expanded to the 64-day ranges they can touch and joined on (SKU, store, range), where a key holds
    64 reduced sales at most; the best-promotion window reuses the join's partitioning.
    """
    s = _best_sale_per_day(valid_sales(sales, after))
    p = promotions_in_effect(promos, after)
    if keep_orphaned:
        p = p.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    desc = (latest_record(products.select("sku_id", "sku_desc", "created"), ["sku_id"],
                          [F.col("created").desc()], ties="first",
                          tiebreak=[F.col("sku_desc").asc_nulls_last()])
            .select("sku_id", "sku_desc"))
    p = (p.select("promo_id", "sku_id", "store_id", "markdown_pct", "markdown_amt",
                  "promo_price", "begin_ts", "end_ts", "eff_end_ts", "deleted")
         .dropDuplicates()
         .join(desc, "sku_id", "left"))
    s = s.withColumn("_range", _date_range(F.col("sale_date")))
    pd = _promotion_ranges(p, sales.agg(F.max("sale_date")).scalar()).withColumnRenamed("sku_id", "p_sku").withColumnRenamed(
        "store_id", "p_store")
    d = date_as_midnight(s["sale_date"])
    cond = ((s["sku_id"] == pd["p_sku"]) & (s["store_id"] == pd["p_store"]) &
            (s["_range"] == pd["promo_range"]) &
            (pd["begin_ts"] <= d) & (d <= pd["end_ts"]) & (d <= pd["eff_end_ts"]))
    joined = (s.join(pd, cond, "left")
              .filter(~F.coalesce(F.col("deleted"), F.lit(False))))
    order = [F.col("markdown_pct").desc_nulls_last(), F.col("promo_id").asc_nulls_last(),
             F.col("begin_ts").asc_nulls_last(), F.col("end_ts").asc_nulls_last(),
             F.col("markdown_amt").desc_nulls_last(), F.col("promo_price").asc_nulls_last()]
    w = Window.partitionBy("sku_id", "store_id", "_range", "sale_date").orderBy(*order)
    best = (joined.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .withColumn("sale_week", week_ending("sale_date"))
            .withColumn("promo_flag", F.col("promo_id").isNotNull().cast("int")))
    return best.select(*SALES_PROMO_COLUMNS)


def coverage_per_week(sales_promo: DataFrame) -> DataFrame:
    """Per (sku_id, sale_week): distinct promotions, selling stores, promoting stores (NULL when
    none) and their ratio.

    The sets are bounded by the store and promotion dimensions, so one aggregate with map-side
    partial sets replaces three distinct-count passes.
    """
    return (sales_promo.groupBy("sku_id", "sale_week")
            .agg(F.size(F.collect_set("promo_id")).cast("long").alias("n_promos"),
                 F.size(F.collect_set("store_id")).cast("long").alias("n_selling_stores"),
                 F.size(F.collect_set(F.when(F.col("promo_flag") == 1, F.col("store_id"))))
                 .cast("long").alias("_n_promo_stores"))
            .withColumn("n_promo_stores", F.nullif(F.col("_n_promo_stores"), F.lit(0).cast("long")))
            .withColumn("promo_store_ratio",
                        F.col("n_promo_stores").cast("double") / F.col("n_selling_stores"))
            .drop("_n_promo_stores"))


def promo_store_coverage(sales_promo: DataFrame) -> DataFrame:
    """Each sales-promo row with its SKU-week's promotion coverage (:func:`coverage_per_week`).
    Row count and key are unchanged."""
    g = coverage_per_week(sales_promo)
    return sales_promo.join(g, ["sku_id", "sale_week"], "inner").select(*COVERAGE_COLUMNS)


def enrich_sales_promo(sales_promo: DataFrame, clean_alerts: DataFrame,
                       correlations: DataFrame) -> DataFrame:
    """Coverage rows with alert flag and correlation (as :func:`attach_alerts`), built so the
    rows are shuffled once: coverage, alert flag and correlation are first gathered on the
    per-SKU-week table, which then joins the sales-promo rows on (sku_id, sale_week)."""
    keys = (clean_alerts.select("sku_id", F.col("week").alias("sale_week")).distinct()
            .withColumn("alert_flag", F.lit(1)))
    per_week = (coverage_per_week(sales_promo)
                .join(keys, ["sku_id", "sale_week"], "left")
                .join(correlations.select("sku_id", "promo_sales_corr"), "sku_id", "left"))
    return (sales_promo.join(per_week, ["sku_id", "sale_week"], "inner")
            .select(*COVERAGE_COLUMNS, "alert_flag", "promo_sales_corr"))


def promo_sales_correlation(sales_promo: DataFrame) -> DataFrame:
    """Per SKU, Pearson correlation of ``promo_flag`` (0/1) and sales.

    Sales are first averaged per (sale_date, sku_id, store_id, promo_flag); the sales-promo
    table holds one row per (sale_date, sku_id, store_id), so that average is the row's own
    sales, and the correlation is taken over rows with non-null sales in one map-side combined
    aggregate (a hot SKU only sends partial sums through the shuffle). NULL for fewer than two rows or a constant flag or sales (a
    never-promoted SKU gives NULL, not an error).
    """
    return (sales_promo.groupBy("sku_id")
            .agg(pearson(F.col("sales"), F.col("promo_flag")).alias("promo_sales_corr")))


def attach_alerts(coverage: DataFrame, clean_alerts: DataFrame, correlations: DataFrame) -> DataFrame:
    """Coverage rows with the SKU-week's alert flag and the SKU's correlation.

    ``alert_flag`` is 1 when a clean alert has the same SKU and ``week = sale_week``, NULL
    otherwise (not 0); ``promo_sales_corr`` is NULL for SKUs without one. Row count unchanged.

    Both attributes are first joined to the distinct (sku_id, sale_week) keys, a table the size
    of the SKU-week count; the rows then take one join on (sku_id, sale_week), so they are
    shuffled once and never gathered by SKU alone (where a hot SKU would fill one task).
    """
    keys = (clean_alerts.select("sku_id", F.col("week").alias("sale_week")).distinct()
            .withColumn("alert_flag", F.lit(1)))
    per_week = (coverage.select("sku_id", "sale_week").distinct()
                .join(keys, ["sku_id", "sale_week"], "left")
                .join(correlations.select("sku_id", "promo_sales_corr"), "sku_id", "left"))
    return (coverage.join(per_week, ["sku_id", "sale_week"], "left")
            .select(*COVERAGE_COLUMNS, "alert_flag", "promo_sales_corr"))


def weekly_promo_alerts(enriched: DataFrame) -> DataFrame:
    """Per SKU and week: sales, coverage and alert status, labelled by whether promotions explain
    the alerts.

    Sums of sales and returns; means of store counts, ratio, alert flag and correlation (nulls
    skipped); the max promo flag. ``label`` is 'PROMO ALERT', 'PROMO', 'ALERT' or
    'NO PROMO ALERT'; ``promo_sales = promo_flag * sales`` and ``alert_sales = alert_flag * sales``
    (NULL without an alert).
    """
    g = (enriched.groupBy("sku_id", "sale_week")
         .agg(F.sum("sales").alias("sales"), F.sum("returns").alias("returns"),
              F.avg("n_selling_stores").alias("n_selling_stores"),
              F.avg("n_promo_stores").alias("n_promo_stores"),
              F.avg("promo_store_ratio").alias("promo_store_ratio"),
              F.avg("alert_flag").alias("alert_flag"),
              F.avg("promo_sales_corr").alias("promo_sales_corr"),
              F.max("promo_flag").alias("promo_flag")))
    promo = F.col("promo_flag") == 1
    alert = F.col("alert_flag") == 1
    label = (F.when(promo & alert, "PROMO ALERT").when(promo, "PROMO").when(alert, "ALERT")
             .otherwise("NO PROMO ALERT"))
    return g.select(
        "sku_id", "sale_week", "sales", "returns", "n_selling_stores", "n_promo_stores",
        "promo_store_ratio", "alert_flag", "promo_sales_corr", "promo_flag",
        label.alias("label"),
        (F.col("sales") * F.col("promo_flag")).cast("decimal(28,2)").alias("promo_sales"),
        F.when(F.col("alert_flag").isNotNull(),
               (F.col("sales") * F.col("alert_flag").cast("decimal(10,0)")))
        .cast("decimal(28,2)").alias("alert_sales"),
    )


def promo_weeks_by_sku(weekly: DataFrame) -> DataFrame:
    """Distinct weeks of the weekly table per SKU and promotion flag."""
    return weekly.groupBy("sku_id", "promo_flag").agg(F.countDistinct("sale_week").alias("n_weeks"))


def alert_promo_share(weekly: DataFrame) -> DataFrame:
    """Per week, the share of alerted SKUs that were on promotion against that of all others."""
    def rows(*labels: str) -> Column:
        return F.count(F.when(F.col("label").isin(*labels), 1))

    def sales(*labels: str) -> Column:
        return F.sum(F.when(F.col("label").isin(*labels), F.col("sales"))).cast("decimal(38,2)")

    counts = weekly.groupBy("sale_week").agg(
        rows("PROMO ALERT", "ALERT").alias("n_alerts"), rows("PROMO ALERT").alias("n_promo_alerts"),
        rows("PROMO", "NO PROMO ALERT").alias("n_others"), rows("PROMO").alias("n_promo_others"),
        sales("PROMO ALERT", "ALERT").alias("alert_sales"), sales("PROMO ALERT").alias("promo_alert_sales"))
    return counts.select("sale_week", "n_alerts", "n_promo_alerts",
                         F.try_divide("n_promo_alerts", "n_alerts").alias("alert_promo_share"),
                         "n_others", "n_promo_others",
                         F.try_divide("n_promo_others", "n_others").alias("other_promo_share"),
                         "alert_sales", "promo_alert_sales")


def stage_counts(stages: dict[str, DataFrame], week_cols: dict[str, str],
                 where=None) -> DataFrame:
    """Rows and distinct weeks of one slice across pipeline stages, one row per stage.

    ``week_cols`` names each stage's week column (a date column is mapped to its week first
    when given as ``'week_of:<col>'``).
    """
    out = None
    for stage, df in stages.items():
        if where is not None:
            df = df.filter(where)
        spec = week_cols[stage]
        week = week_ending(spec.split(":", 1)[1]) if spec.startswith("week_of:") else F.col(spec)
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.countDistinct(week).alias("n_weeks")).select(
            F.lit(stage).alias("stage"), "n_rows", "n_weeks")
        out = agg if out is None else out.unionByName(agg)
    return out


def total_sales(df: DataFrame, col: str = "sales") -> DataFrame:
    """One-row control total of a sales column."""
    return df.agg(F.sum(col).cast("decimal(38,2)").alias("total_sales"))


def check_sales_conserved(before: DataFrame, after: DataFrame, col: str = "sales") -> None:
    """Raise when the sales totals of two stages differ (a join lost or duplicated rows)."""
    total = lambda df, stage: df.agg(F.lit(stage).alias("stage"),
                                     F.sum(col).cast("decimal(38,2)").alias("total"))
    sums = {r["stage"]: r["total"] for r in total(before, 0).unionByName(total(after, 1)).collect()}
    a, b = sums[0], sums[1]
    if a != b:
        raise AssertionError(f"sales not conserved: {a} before, {b} after")


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()
