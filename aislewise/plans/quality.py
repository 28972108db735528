"""Data-quality jobs, each taking (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import anomalies, quality, tracking
from aislewise.session import run_folder
from aislewise.sources.sinks import write_table
from aislewise.sources.tables import SourceTables

NUMERIC_TRACKING = ["x_position", "y_position", "speed", "distance", "direction", "orientation",
                    "acceleration", "sa", "step", "jersey_number"]
TRACKING_KEY = ["game_play", "entity_id", "step"]
SALES_KEY = ["sale_date", "sku_id", "store_id"]


def table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the sales table."""
    s = SourceTables(spark, source_dir).store_sales
    out = quality.table_check(s, distinct=["sku_id", ["sku_id", "store_id"]],
                              sums=["sales", "units"], names=["sku_id", "sku_store"])
    return out.selectExpr("num_obs", "cntdst_sku_id", "cntdst_sku_store",
                          "cast(sum_sales as decimal(28,2)) as sum_sales", "sum_units")


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact column profile of the promotions table."""
    return quality.profile_table(SourceTables(spark, source_dir).promotions)


def profile_table_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single-pass column profile of the sales table with approximate distinct counts."""
    return quality.profile_table(SourceTables(spark, source_dir).store_sales, approximate=True)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the pair-tracking join."""
    from aislewise.plans.contact import attach_tracking
    return quality.null_counts(attach_tracking(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution summary of every numeric tracking signal."""
    return quality.describe_numeric(SourceTables(spark, source_dir).tracking, NUMERIC_TRACKING)


def key_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per tracking key, largest first."""
    return quality.key_multiplicity(SourceTables(spark, source_dir).tracking, TRACKING_KEY)


def sales_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales keys held by several rows: repeats against several vendors."""
    return quality.grain_check(SourceTables(spark, source_dir).store_sales, SALES_KEY, "vendor_id",
                               "n_vendors")


def cardinality_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose distinct timestamps and steps differ in count."""
    return quality.cardinality_mismatch(SourceTables(spark, source_dir).tracking,
                                        ["game_play", "entity_id"], "datetime", "step",
                                        ("n_datetimes", "n_steps"))


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracking with whole-row duplicates removed."""
    return quality.dedupe_rows(SourceTables(spark, source_dir).tracking)


def store_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store shares of products' weekly unit changes."""
    return anomalies.store_contribution(SourceTables(spark, source_dir).store_sales)


def store_contribution_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store shares with coordinates, written as the table that the map dashboard reads."""
    shares = anomalies.with_coordinates(store_contribution(spark, source_dir),
                                        SourceTables(spark, source_dir).stores)
    return write_table(shares, "store_contribution_map", run_folder(spark, "store_contribution_map"))


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lags of position and motion signals per player trajectory."""
    lagged = tracking.lag_features(tracking.distinct_tracking(SourceTables(spark, source_dir).tracking))
    return lagged.select(*TRACKING_KEY, *[f"{c}_lag{k}" for c in tracking.LAGGED for k in (1, 2)])


def motion_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of each motion signal since the previous rows."""
    feats = tracking.tracking_features(SourceTables(spark, source_dir).tracking)
    return feats.select(*TRACKING_KEY, *[f"{c}_{d}" for c in tracking.SIGNALS for d in ("d1", "d2")])


# Reference SQL (DuckDB dialect) over the source tables, stating what the jobs return.

_WEEK = "sale_date + CAST((7 - dayofweek(sale_date)) % 7 AS INTEGER)"
_SALES_COLUMNS = ("sale_date, sku_id, store_id, vendor_id, sales, units, returns, return_units, "
                  "ly_sales, ly_units, load_ts")

TABLE_CHECK_SQL = """SELECT count(*) AS num_obs, count(DISTINCT sku_id) AS cntdst_sku_id,
  count(DISTINCT (sku_id, store_id)) FILTER (WHERE sku_id IS NOT NULL AND store_id IS NOT NULL) AS cntdst_sku_store,
  CAST(round(sum(sales), 2) AS DECIMAL(28,2)) AS sum_sales, sum(units) AS sum_units FROM store_sales"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM tracking"
    for c in NUMERIC_TRACKING)

KEY_MULTIPLICITY_SQL = "SELECT game_play, entity_id, step, count(*) AS n FROM tracking GROUP BY 1, 2, 3"

SALES_GRAIN_CHECK_SQL = f"""SELECT sale_date, sku_id, store_id, count(*) AS n_rows,
  count(DISTINCT ({_SALES_COLUMNS})) AS n_distinct_rows,
  count(DISTINCT vendor_id) + max(CASE WHEN vendor_id IS NULL THEN 1 ELSE 0 END) AS n_vendors
FROM store_sales GROUP BY 1, 2, 3 HAVING count(*) > 1"""

CARDINALITY_MISMATCH_SQL = """SELECT * FROM (SELECT game_play, entity_id, count(DISTINCT datetime) AS n_datetimes,
  count(DISTINCT step) AS n_steps FROM tracking GROUP BY 1, 2) WHERE n_datetimes <> n_steps"""

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM tracking"

STORE_CONTRIBUTION_SQL = f"""WITH w AS (SELECT *, {_WEEK} AS sale_week FROM store_sales WHERE units IS NOT NULL),
ps AS (SELECT sku_id, sale_week, sum(units) AS u FROM w GROUP BY 1, 2),
ss AS (SELECT sku_id, store_id, sale_week, sum(units) AS u FROM w GROUP BY 1, 2, 3),
pk AS (SELECT a.sku_id, a.sale_week, a.u, a.u - coalesce(b.u, 0) AS diff, a.u - coalesce(b.u, 0) > 0 AS increase
       FROM ps a LEFT JOIN ps b ON b.sku_id = a.sku_id AND b.sale_week = a.sale_week - 7
       WHERE a.u - coalesce(b.u, 0) <> 0),
sk AS (SELECT a.sku_id, a.store_id, a.sale_week, a.u, a.u - coalesce(b.u, 0) AS diff,
              a.u - coalesce(b.u, 0) > 0 AS increase
       FROM ss a LEFT JOIN ss b ON b.sku_id = a.sku_id AND b.store_id = a.store_id AND b.sale_week = a.sale_week - 7
       WHERE a.u - coalesce(b.u, 0) <> 0),
pb AS (SELECT *, CASE WHEN lag(sale_week) OVER w = sale_week - 7 AND lag(increase) OVER w = increase
                      THEN 0 ELSE 1 END AS b FROM pk WINDOW w AS (PARTITION BY sku_id ORDER BY sale_week)),
pg AS (SELECT *, sum(b) OVER (PARTITION BY sku_id ORDER BY sale_week ROWS UNBOUNDED PRECEDING) AS g FROM pb),
pn AS (SELECT *, row_number() OVER (PARTITION BY sku_id, g ORDER BY sale_week) AS run FROM pg),
j AS (SELECT p.sale_week, p.sku_id, s.store_id, p.u AS units_sku, s.u AS units_store, p.diff AS diff_sku,
             s.diff AS diff_store, p.run
      FROM pn p JOIN sk s ON s.sku_id = p.sku_id AND s.sale_week = p.sale_week AND s.increase = p.increase
      WHERE p.run >= 2)
SELECT sale_week, sku_id, store_id, units_sku, units_store, diff_sku, diff_store,
  CASE WHEN sum(diff_store) OVER (PARTITION BY sku_id, sale_week) = 0 THEN NULL
       ELSE 100.0 * diff_store / sum(diff_store) OVER (PARTITION BY sku_id, sale_week) END AS share,
  CAST(run AS INTEGER) AS run FROM j"""

# Distinct tracking rows with lags and deltas along each (play, player) trajectory by numeric step.
_LAGS = ", ".join(f"lag({c}, {k}) OVER w AS {c}_lag{k}" for c in tracking.LAGGED for k in (1, 2))
TRACKING_FEATURES_CTE = f"""WITH t AS (SELECT DISTINCT * FROM tracking),
l AS (SELECT *, {_LAGS} FROM t WINDOW w AS (PARTITION BY game_play, entity_id ORDER BY step)),
f AS (SELECT *, {", ".join(f"{c} - {c}_lag1 AS {c}_d1, {c}_lag1 - {c}_lag2 AS {c}_d2" for c in tracking.SIGNALS)}
      FROM l)"""

LAG_FEATURES_SQL = TRACKING_FEATURES_CTE + "\nSELECT game_play, entity_id, step, " + ", ".join(
    f"{c}_lag{k}" for c in tracking.LAGGED for k in (1, 2)) + " FROM f"

MOTION_DELTAS_SQL = TRACKING_FEATURES_CTE + "\nSELECT game_play, entity_id, step, " + ", ".join(
    f"{c}_{d}" for c in tracking.SIGNALS for d in ("d1", "d2")) + " FROM f"

STORE_CONTRIBUTION_MAP_SQL = f"""SELECT c.*, s.lat, s.lon FROM ({STORE_CONTRIBUTION_SQL}) c
LEFT JOIN stores s ON s.store_id = c.store_id"""

REFERENCE_SQL = {
    "store_contribution_map": STORE_CONTRIBUTION_MAP_SQL,
    "table_check": TABLE_CHECK_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "key_multiplicity": KEY_MULTIPLICITY_SQL,
    "sales_grain_check": SALES_GRAIN_CHECK_SQL,
    "cardinality_mismatch": CARDINALITY_MISMATCH_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "store_contribution": STORE_CONTRIBUTION_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "motion_deltas": MOTION_DELTAS_SQL,
}
