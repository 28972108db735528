"""Table utility jobs: daily copy and export, incremental copy, CSV round trip, expiring
materialization, file listing, SQL scripts and previews. Each takes (spark, source_dir)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import promotions as pr
from aislewise.plans.promo import PromoPipeline
from aislewise.session import run_folder, shared_root
from aislewise.sources import sinks
from aislewise.sources.schemas import ALERTS, STORE_SALES
from aislewise.sources.tables import SourceTables
from aislewise.streaming.incremental_copy import copy_folder, incremental_copy

EXPIRING_TABLE = "temp"
TTL_HOURS = 7
MANIFEST_SUBSTRINGS = ("sales", ".parquet")


def daily_table_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the sales table whole into the destination table (replacing it) and export it as
    headed CSV; returns the destination read back."""
    root = run_folder(spark, "daily_table_copy")
    src = SourceTables(spark, source_dir).store_sales
    dest = sinks.copy_table(src, "store_sales_copy", root)
    sinks.export_csv(dest, f"{root}/exports/store_sales")
    return dest


def sales_incremental_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales table's files into a target table that every run for the same source folder
    continues, so a run copies only files that came since the last one. If copied files were replaced or
    removed since, all present files are copied to a new target."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    root = f"{shared_root(spark)}/aislewise/sales_incremental_copy/{source}"
    folder = copy_folder(spark, source_dir, "store_sales.parquet", root)
    return incremental_copy(spark, source_dir, "store_sales.parquet", STORE_SALES,
                            f"{folder}/target", f"{folder}/checkpoint")


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed alerts exported as headed CSV and read back with the declared schema."""
    p = PromoPipeline(spark, source_dir)
    folder = sinks.export_csv(p.alerts, f"{p.root}/exports/alerts_csv")
    return sinks.read_csv_export(spark, folder, ALERTS)


def materialize_expiring_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion coverage materialized as table 'temp', marked to expire after 7 hours."""
    p = PromoPipeline(spark, source_dir)
    table = sinks.materialize(pr.promo_store_coverage(p.sales_promo), EXPIRING_TABLE, "table",
                              TTL_HOURS, p.root)
    return table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(EXPIRING_TABLE).alias("table_name"), "n_rows", F.lit(TTL_HOURS).alias("ttl_hours"))


def file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of the source folder whose names hold 'sales' and '.parquet'."""
    return sinks.file_manifest(spark, source_dir, MANIFEST_SUBSTRINGS)


# A small script over the sales tables: a view of valid promoted sales, then its weekly totals.
SALES_SCRIPT = [
    """CREATE OR REPLACE TEMP VIEW promoted_sales AS
       SELECT s.sale_date, s.sku_id, s.store_id, s.sales
       FROM store_sales s
       LEFT SEMI JOIN promotions p ON s.sku_id = p.sku_id AND s.store_id = p.store_id
         AND CAST(s.sale_date AS TIMESTAMP) BETWEEN p.begin_ts AND p.end_ts
       WHERE s.sales IS NOT NULL""",
    """SELECT next_day(date_sub(sale_date, 1), 'Sun') AS sale_week,
              count(*) AS n_rows, CAST(sum(sales) AS DECIMAL(28,2)) AS sales
       FROM promoted_sales GROUP BY 1""",
]


def run_sql_script(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sales script's statements in order over the sales tables; the last result."""
    SourceTables(spark, source_dir).register_views(["store_sales", "promotions", "products"])
    return sinks.run_sql(spark, SALES_SCRIPT)


def quick_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table's row count with a preview of up to 100 rows."""
    return sinks.quick_view(SourceTables(spark, source_dir).store_sales, 100)


# Reference SQL (DuckDB dialect): both copies hold exactly the source rows.
REFERENCE_SQL = {
    "daily_table_copy": "SELECT * FROM store_sales",
    "sales_incremental_copy": "SELECT * FROM store_sales",
}
