"""Promotion statistics jobs over the sales-promo table, each taking (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import moments, retail, stats
from aislewise.plans.promo import SALES_PROMO_CTE, PromoPipeline
from aislewise.plans.retail import SNAPSHOT_DATE
from aislewise.session import run_folder
from aislewise.sources.tables import SourceTables

SAMPLE_SKUS = 50_000
SAMPLE_SEED = 0


def _sales_promo(spark: SparkSession, source_dir: str) -> DataFrame:
    return PromoPipeline(spark, source_dir).sales_promo


def promo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of the whole sales-promo table."""
    return stats.promo_summary(_sales_promo(spark, source_dir))


def mixed_promo_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs with both promoted and unpromoted rows."""
    return stats.mixed_promo_products(_sales_promo(spark, source_dir))


def promo_ttest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled t-test of promoted against unpromoted sales."""
    return stats.two_sample_ttest(_sales_promo(spark, source_dir), "sales")


def markdown_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of sales and units on markdown over moderately marked-down promoted rows."""
    return stats.markdown_regression(_sales_promo(spark, source_dir))


def markdown_regression_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-SKU line of units on markdown."""
    return stats.markdown_regression_by_sku(_sales_promo(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markdown/sales correlations over all and over promoted rows."""
    sp = _sales_promo(spark, source_dir)
    return stats.correlation_matrix(sp, ["markdown_pct", "sales"],
                                    {"all": F.lit(True), "promoted": F.col("promo_id").isNotNull()})


def markdown_sensitive_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs whose sales follow markdown (correlation above 0.5)."""
    return stats.markdown_sensitive_products(_sales_promo(spark, source_dir))


def markdown_sensitivity_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether costly products respond more to markdowns: sensitivity next to list price."""
    prices = retail.current_msrp(SourceTables(spark, source_dir).prices, SNAPSHOT_DATE)
    return stats.markdown_sensitivity_by_price(_sales_promo(spark, source_dir), prices)


def product_statistics(spark: SparkSession, source_dir: str, kept: str | None = None) -> DataFrame:
    """How each product's sales follow promotions and markdowns, from daily sums.

    Name a folder as ``kept`` to hold the sums from run to run: only days with newly loaded sales are
    then computed again.
    """
    t = SourceTables(spark, source_dir)
    sums = moments.refresh_moments(t.store_sales, t.promotions, t.products, kept or run_folder(spark, "promo_moments"))
    return moments.product_statistics(sums)


def sample_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sales-promo rows of 50,000 reproducibly chosen SKUs."""
    sp = _sales_promo(spark, source_dir)
    return stats.sample_by_key(sp, "sku_id", SAMPLE_SKUS, SAMPLE_SEED).select(
        "sale_date", "sku_id", "store_id", "promo_flag")


# Reference SQL (DuckDB dialect) over the source tables, stating what the jobs return.


def _pearson(y: str, x: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN greatest(-1.0, least(1.0, "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


def _slope(y: str, x: str) -> str:
    return f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END"


def _intercept(y: str, x: str) -> str:
    return f"regr_avgy({y}, {x}) - ({_slope(y, x)}) * regr_avgx({y}, {x})"


_SP = SALES_PROMO_CTE + """,
d AS (SELECT *, CAST(sales AS DOUBLE) AS s, CAST(units AS DOUBLE) AS u, promo_id IS NOT NULL AS promoted
      FROM sales_promo)"""

PROMO_SUMMARY_SQL = _SP + """
SELECT count(DISTINCT sku_id) AS n_skus, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT sku_id) FILTER (WHERE promoted) AS n_promo_skus,
       CAST(count(*) FILTER (WHERE promoted) AS DOUBLE) / count(*) AS promo_row_share,
       avg(markdown_pct) FILTER (WHERE promoted) AS mean_markdown_pct FROM d"""

MIXED_PROMO_PRODUCTS_SQL = _SP + """
SELECT count(*) FILTER (WHERE p AND u) AS n_mixed, count(*) AS n_skus,
       CAST(count(*) FILTER (WHERE p AND u) AS DOUBLE) / count(*) AS mixed_share
FROM (SELECT sku_id, bool_or(promoted) AS p, bool_or(NOT promoted) AS u FROM d GROUP BY sku_id)"""

MARKDOWN_REGRESSION_SQL = _SP + f"""
SELECT 'sales' AS target, regr_count(s, markdown_pct) AS n, {_slope('s', 'markdown_pct')} AS slope,
       {_intercept('s', 'markdown_pct')} AS intercept
FROM d WHERE promoted AND markdown_pct > 0 AND markdown_pct < 60
UNION ALL
SELECT 'units', regr_count(u, markdown_pct), {_slope('u', 'markdown_pct')}, {_intercept('u', 'markdown_pct')}
FROM d WHERE promoted AND markdown_pct > 0 AND markdown_pct < 60"""

MARKDOWN_REGRESSION_BY_SKU_SQL = _SP + f"""
SELECT sku_id, regr_count(u, markdown_pct) AS n, {_slope('u', 'markdown_pct')} AS slope,
       {_intercept('u', 'markdown_pct')} AS intercept
FROM d WHERE markdown_pct IS NOT NULL AND markdown_pct < 60 AND units IS NOT NULL GROUP BY sku_id"""

CORRELATION_MATRIX_SQL = _SP + ",\nscopes AS (SELECT 'all' AS scope, * FROM d UNION ALL SELECT 'promoted', * FROM d WHERE promoted)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT scope, '{a}' AS col_a, '{b}' AS col_b, {_pearson(ea, eb)} AS corr FROM scopes GROUP BY scope"
        for a, ea in (("markdown_pct", "markdown_pct"), ("sales", "s"))
        for b, eb in (("markdown_pct", "markdown_pct"), ("sales", "s")))

MARKDOWN_SENSITIVE_PRODUCTS_SQL = _SP + f"""
SELECT * FROM (SELECT sku_id, {_pearson('s', 'markdown_pct')} AS corr FROM d WHERE promoted GROUP BY sku_id)
WHERE corr > 0.5"""

MARKDOWN_SENSITIVITY_BY_PRICE_SQL = _SP + f""",
c AS (SELECT sku_id, {_pearson('s', 'markdown_pct')} AS markdown_corr FROM d WHERE promoted GROUP BY sku_id),
m AS (SELECT sku_id, max(msrp) AS msrp FROM prices WHERE CAST(updated_ts AS DATE) = DATE '{SNAPSHOT_DATE}'
      AND DATE '{SNAPSHOT_DATE}' BETWEEN eff_begin AND eff_end GROUP BY sku_id)
SELECT sku_id, markdown_corr, coalesce(markdown_corr > 0.5, FALSE) AS sensitive, msrp FROM c LEFT JOIN m USING (sku_id)"""

PRODUCT_STATISTICS_SQL = _SP + f""",
a AS (SELECT sku_id, {_pearson('s', 'promo_flag')} AS promo_sales_corr FROM d GROUP BY sku_id),
m AS (SELECT sku_id, {_pearson('s', 'markdown_pct')} AS markdown_corr FROM d WHERE promoted GROUP BY sku_id),
l AS (SELECT sku_id, regr_count(u, markdown_pct) AS n, {_slope('u', 'markdown_pct')} AS slope,
             {_intercept('u', 'markdown_pct')} AS intercept FROM d WHERE markdown_pct < 60 GROUP BY sku_id)
SELECT sku_id, promo_sales_corr, markdown_corr, coalesce(n, 0) AS n, slope, intercept
FROM a LEFT JOIN m USING (sku_id) LEFT JOIN l USING (sku_id)"""

SAMPLE_BY_KEY_SQL = SALES_PROMO_CTE + """,
k AS (SELECT sku_id FROM (SELECT DISTINCT sku_id FROM sales_promo WHERE sku_id IS NOT NULL)
      ORDER BY md5('0:' || CAST(sku_id AS VARCHAR)), sku_id LIMIT 50000)
SELECT sale_date, sku_id, store_id, promo_flag FROM sales_promo WHERE sku_id IN (SELECT sku_id FROM k)"""

TOP_STORES_BY_SKUS_SQL = SALES_PROMO_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_skus DESC, store_id) AS INTEGER) AS rank, store_id, n_skus
FROM (SELECT store_id, count(DISTINCT sku_id) AS n_skus FROM sales_promo GROUP BY 1)
ORDER BY n_skus DESC, store_id LIMIT 10"""

REFERENCE_SQL = {
    "promo_summary": PROMO_SUMMARY_SQL,
    "mixed_promo_products": MIXED_PROMO_PRODUCTS_SQL,
    "markdown_regression": MARKDOWN_REGRESSION_SQL,
    "markdown_regression_by_sku": MARKDOWN_REGRESSION_BY_SKU_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "markdown_sensitive_products": MARKDOWN_SENSITIVE_PRODUCTS_SQL,
    "markdown_sensitivity_by_price": MARKDOWN_SENSITIVITY_BY_PRICE_SQL,
    "product_statistics": PRODUCT_STATISTICS_SQL,
    "sample_by_key": SAMPLE_BY_KEY_SQL,
    "top_stores_by_skus": TOP_STORES_BY_SKUS_SQL,
}
