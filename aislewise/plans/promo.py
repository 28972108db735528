"""The promotion-alert pipeline: sales joined to promotions, alert documents decoded and
cleaned, coverage and correlation attached, and the weekly dashboard table.

Each stage is written once as a table (in a fresh folder of this run under the session's shared
folder) and read back, so every branch scans the written result instead of recomputing the
interval join, and a lost executor only recomputes from the last written stage.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import alerts as al
from aislewise.operators import promotions as pr
from aislewise.session import run_folder
from aislewise.sources.sinks import export_csv, write_table
from aislewise.sources.tables import SourceTables

PIPELINE_CUTOFF = _dt.date(2022, 1, 1)
ALERT_AS_OF = _dt.date(2023, 1, 11)
ALERT_WEEKS = 52
HOT_SKU = 100000000


class PromoPipeline:
    """Lazily built stages of one pipeline run over a folder of source tables."""

    def __init__(self, spark: SparkSession, source_dir: str, out_root: str | None = None,
                 cutoff: _dt.date = PIPELINE_CUTOFF, as_of: _dt.date = ALERT_AS_OF,
                 weeks: int = ALERT_WEEKS):
        self.spark = spark
        self.tables = SourceTables(spark, source_dir)
        self.root = out_root or run_folder(spark, "promo_pipeline")
        self.cutoff, self.as_of, self.weeks = cutoff, as_of, weeks

    def _table(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, name, self.root)

    @cached_property
    def sales_promo(self) -> DataFrame:
        t = self.tables
        return self._table(pr.attach_promotions(t.store_sales, t.promotions, t.products,
                                                self.cutoff), "sales_promo")

    @cached_property
    def correlations(self) -> DataFrame:
        return self._table(pr.promo_sales_correlation(self.sales_promo), "sku_promo_correlation")

    @cached_property
    def active_users(self) -> DataFrame:
        return self._table(al.active_vendor_users(self.tables.vendor_users, self.sales_promo),
                           "active_alert_users")

    def export_active_users(self) -> str:
        return export_csv(self.active_users, f"{self.root}/exports/active_alert_users")

    @cached_property
    def spine(self) -> DataFrame:
        return al.week_spine(self.spark, self.as_of, self.weeks)

    @cached_property
    def collected_docs(self) -> DataFrame:
        return self._table(al.collect_alert_documents(self.tables.alert_docs, self.active_users,
                                                      self.spine), "alert_documents")

    @cached_property
    def decoded_docs(self) -> DataFrame:
        return self._table(al.decode_documents(self.tables.alert_docs), "decoded_alert_documents")

    @cached_property
    def alerts(self) -> DataFrame:
        return self._table(al.alert_rows(self.decoded_docs), "alerts")

    @cached_property
    def rejects(self) -> DataFrame:
        return self._table(al.rejected_documents(self.decoded_docs), "alert_rejects")

    @cached_property
    def clean_alerts(self) -> DataFrame:
        clean = al.drop_ambiguous_alerts(self.alerts)
        clean = self._table(clean, "clean_alerts")
        clean.createOrReplaceTempView("clean_alerts_session")
        return clean

    @cached_property
    def coverage(self) -> DataFrame:
        """A view over the written sales-promo table; the enriched table is written from it."""
        view = pr.promo_store_coverage(self.sales_promo)
        view.createOrReplaceTempView("promo_store_coverage")
        return view

    @cached_property
    def enriched(self) -> DataFrame:
        # The sales chain (interval join, correlations) and the alert chain (decode, clean) share
        # no input; building them at once keeps the cluster busy through both.
        with ThreadPoolExecutor(max_workers=2) as pool:
            sales = pool.submit(lambda: self.correlations)
            alerts = pool.submit(lambda: self.clean_alerts)
            correlations, clean = sales.result(), alerts.result()
        return self._table(pr.enrich_sales_promo(self.sales_promo, clean, correlations),
                           "promo_alert_enriched")

    @cached_property
    def weekly(self) -> DataFrame:
        weekly = self._table(pr.weekly_promo_alerts(self.enriched), "promo_alert_weekly")
        pr.check_sales_conserved(self.sales_promo, weekly)
        return weekly

    @cached_property
    def stockouts(self) -> DataFrame:
        return self._table(al.stockout_weekly(self.clean_alerts, self.tables.inventory), "alert_stockout_weekly")

    @cached_property
    def explained_alerts(self) -> DataFrame:
        return self._table(al.explain_alerts(self.clean_alerts, self.weekly, self.stockouts), "alert_explanations")

    def reconcile(self, sku_id: int = HOT_SKU) -> DataFrame:
        sales = pr.valid_sales(self.tables.store_sales, self.cutoff)
        stages = {"sales": sales, "sales_promo": self.sales_promo, "coverage": self.coverage,
                  "enriched": self.enriched, "weekly": self.weekly}
        weeks = {"sales": "week_of:sale_date", "sales_promo": "sale_week",
                 "coverage": "sale_week", "enriched": "sale_week", "weekly": "sale_week"}
        return pr.stage_counts(stages, weeks, where=F.col("sku_id") == F.lit(sku_id))


# Jobs of the pipeline, each taking (spark, folder of source tables).

def sales_promo_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales-promo table (daily sales with their best in-effect promotion)."""
    return PromoPipeline(spark, source_dir).sales_promo


def sku_promo_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the per-SKU promotion-flag/sales correlation table."""
    return PromoPipeline(spark, source_dir).correlations


def active_alert_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose alert documents are fetched; also exported as headed CSV."""
    p = PromoPipeline(spark, source_dir)
    p.export_active_users()
    return p.active_users


def alert_docs_collect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the alert documents of active users over the 52 weeks before the run date."""
    return PromoPipeline(spark, source_dir).collected_docs


def alert_docs_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write parsed alerts (one row per alert) and the rejects table of undecodable documents."""
    p = PromoPipeline(spark, source_dir)
    _ = p.rejects
    return p.alerts


def drop_ambiguous_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean alerts: SKUs with conflicting weekly differences removed."""
    return PromoPipeline(spark, source_dir).clean_alerts


def promo_store_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-promo rows with their SKU-week's promotion and store coverage."""
    return PromoPipeline(spark, source_dir).coverage


def promo_alert_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage rows with alert flag and SKU correlation."""
    return PromoPipeline(spark, source_dir).enriched


def promo_alert_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly dashboard table; raises if total sales differ from the sales-promo table."""
    return PromoPipeline(spark, source_dir).weekly


def promo_weeks_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """In how many weeks each SKU sold with and without a promotion."""
    return pr.promo_weeks_by_sku(PromoPipeline(spark, source_dir).weekly)


def alert_promo_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, how often alerted products were on promotion, and all others."""
    return pr.alert_promo_share(PromoPipeline(spark, source_dir).weekly)


def alert_stockout_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per alerted product and week, the share of store-days without stock."""
    return PromoPipeline(spark, source_dir).stockouts


def alert_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each user's alerts with their possible reasons: promotions and empty shelves."""
    return PromoPipeline(spark, source_dir).explained_alerts


def alert_docs_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert documents the decoder could not read, with their week and user."""
    return PromoPipeline(spark, source_dir).rejects


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and weeks of the hot SKU across the pipeline's stages."""
    return PromoPipeline(spark, source_dir).reconcile()


def week_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 52 week keys before the run date with the stored documents of each week."""
    p = PromoPipeline(spark, source_dir)
    return al.docs_per_week(p.tables.alert_docs, p.spine)


# Reference SQL (DuckDB dialect) over the source tables, stating what the jobs return.

# Valid sales and their best in-effect promotion, in the same total order as the job.
SALES_PROMO_CTE = """
WITH s AS (
  SELECT *, sale_date + CAST((7 - dayofweek(sale_date)) % 7 AS INTEGER) AS sale_week
  FROM store_sales
  WHERE sale_date > DATE '2022-01-01' AND (sales IS NOT NULL OR coalesce(returns <> 0, FALSE))
), latest_desc AS (
  SELECT sku_id, sku_desc FROM (
    SELECT sku_id, sku_desc, row_number() OVER (
      PARTITION BY sku_id ORDER BY created DESC, sku_desc ASC NULLS LAST) AS rn
    FROM products) WHERE rn = 1
), p AS (
  SELECT pr.*, d.sku_desc FROM promotions pr LEFT JOIN latest_desc d ON pr.sku_id = d.sku_id
  WHERE pr.promo_id IS NOT NULL AND CAST(pr.begin_ts AS DATE) > DATE '2022-01-01'
), j AS (
  SELECT s.*, p.promo_id, p.markdown_pct, p.markdown_amt, p.promo_price, p.begin_ts, p.end_ts,
         p.sku_desc, p.deleted
  FROM s LEFT JOIN p ON s.sku_id = p.sku_id AND s.store_id = p.store_id
   AND p.begin_ts <= CAST(s.sale_date AS TIMESTAMP) AND CAST(s.sale_date AS TIMESTAMP) <= p.end_ts
   AND CAST(s.sale_date AS TIMESTAMP) <= p.eff_end_ts
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sale_date, sku_id, store_id ORDER BY
      markdown_pct DESC NULLS LAST, promo_id ASC NULLS LAST, vendor_id ASC NULLS LAST,
      sales DESC NULLS LAST, units DESC NULLS LAST, returns DESC NULLS LAST,
      return_units DESC NULLS LAST, load_ts ASC NULLS LAST, begin_ts ASC NULLS LAST,
      end_ts ASC NULLS LAST, markdown_amt DESC NULLS LAST, promo_price ASC NULLS LAST) AS rn
  FROM j WHERE deleted IS NOT TRUE
), sales_promo AS (
  SELECT sale_date, sku_id, store_id, sale_week, vendor_id, sales, units, returns, return_units,
         promo_id, markdown_pct, markdown_amt, promo_price, begin_ts, end_ts, sku_desc,
         CAST(promo_id IS NOT NULL AS INTEGER) AS promo_flag
  FROM r WHERE rn = 1
)"""

SALES_PROMO_BUILD_SQL = SALES_PROMO_CTE + "\nSELECT * FROM sales_promo"

# Guarded Pearson correlation of promotion flag and sales per SKU.
SKU_PROMO_CORRELATION_SQL = SALES_PROMO_CTE + """
SELECT sku_id,
  CASE WHEN regr_sxx(sales, promo_flag) * regr_syy(sales, promo_flag) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(sales, promo_flag)
            / sqrt(regr_sxx(sales, promo_flag) * regr_syy(sales, promo_flag)))) END AS promo_sales_corr
FROM (SELECT sku_id, promo_flag, CAST(sales AS DOUBLE) AS sales FROM sales_promo) GROUP BY sku_id
"""

ACTIVE_ALERT_USERS_SQL = SALES_PROMO_CTE + """
SELECT DISTINCT user_id FROM vendor_users
WHERE vendor_flag = 'Y' AND vendor_id IN (SELECT vendor_id FROM sales_promo WHERE vendor_id IS NOT NULL)
"""

# Sunday before the Monday of the week holding 2023-01-11 - 7n, n = 1..52.
SPINE_CTE = """
spine AS (
  SELECT CAST(n AS INTEGER) AS n,
         CAST(date_trunc('week', DATE '2023-01-11' - CAST(7 * n AS INTEGER)) AS DATE) - 1 AS week
  FROM range(1, 53) t(n))"""

WEEK_SPINE_SQL = "WITH" + SPINE_CTE + """
SELECT s.n, s.week, CAST(count(d.week) AS BIGINT) AS n_docs
FROM spine s LEFT JOIN alert_docs d ON d.week = s.week GROUP BY s.n, s.week
"""

ALERT_DOCS_COLLECT_SQL = SALES_PROMO_CTE + "," + SPINE_CTE + """,
users AS (SELECT DISTINCT user_id FROM vendor_users WHERE vendor_flag = 'Y'
          AND vendor_id IN (SELECT vendor_id FROM sales_promo WHERE vendor_id IS NOT NULL))
SELECT week, user_id, min(data) AS data FROM alert_docs
WHERE data IS NOT NULL AND trim(data) <> '' AND week IN (SELECT week FROM spine)
  AND user_id IN (SELECT user_id FROM users)
GROUP BY week, user_id
"""

PROMO_STORE_COVERAGE_SQL = SALES_PROMO_CTE + """,
g AS (
  SELECT sku_id, sale_week, count(DISTINCT promo_id) AS n_promos,
         count(DISTINCT store_id) AS n_selling_stores,
         nullif(count(DISTINCT store_id) FILTER (WHERE promo_flag = 1), 0) AS n_promo_stores
  FROM sales_promo GROUP BY sku_id, sale_week)
SELECT sp.sale_date, sp.sku_id, sp.store_id, sp.sale_week, sp.promo_flag, sp.sales, sp.returns,
       g.n_promos, g.n_selling_stores, g.n_promo_stores,
       CAST(g.n_promo_stores AS DOUBLE) / g.n_selling_stores AS promo_store_ratio
FROM sales_promo sp JOIN g USING (sku_id, sale_week)
"""

# The next two read the clean alerts, the weekly table and the stockouts as tables of these names.
ALERT_STOCKOUT_WEEKLY_SQL = """
WITH days AS (
  SELECT sku_id, store_id, date, max(on_hand) <= 0 AS empty FROM inventory WHERE on_hand IS NOT NULL GROUP BY ALL
), weeks AS (
  SELECT sku_id, date + CAST((7 - dayofweek(date)) % 7 AS INTEGER) AS week, count(*) AS n,
         count(*) FILTER (WHERE empty) AS n_empty FROM days GROUP BY ALL
), alerted AS (SELECT sku_id, week, max(difference_pct) AS difference_pct FROM clean_alerts GROUP BY ALL)
SELECT alerted.*, coalesce(n, 0) AS n_store_days, coalesce(n_empty, 0) AS n_out_days, n_empty / n AS out_share
FROM alerted LEFT JOIN weeks USING (sku_id, week)"""

ALERT_EXPLANATIONS_SQL = """
SELECT a.*, w.promo_flag, w.promo_store_ratio, w.promo_sales_corr, o.out_share
FROM clean_alerts a LEFT JOIN weekly w ON w.sku_id = a.sku_id AND w.sale_week = a.week
LEFT JOIN stockouts o ON o.sku_id = a.sku_id AND o.week = a.week"""

REFERENCE_SQL = {
    "sales_promo_build": SALES_PROMO_BUILD_SQL,
    "sku_promo_correlation": SKU_PROMO_CORRELATION_SQL,
    "active_alert_users": ACTIVE_ALERT_USERS_SQL,
    "week_spine": WEEK_SPINE_SQL,
    "alert_docs_collect": ALERT_DOCS_COLLECT_SQL,
    "promo_store_coverage": PROMO_STORE_COVERAGE_SQL,
    "materialize_expiring_table": PROMO_STORE_COVERAGE_SQL.replace(
        "SELECT sp.sale_date", "SELECT 'temp' AS table_name, count(*) AS n_rows, 7 AS ttl_hours "
        "FROM (SELECT sp.sale_date", 1) + ") x",
}
