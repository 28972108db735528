"""Store attribution of product-level weekly unit changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import week_ending


def weekly_unit_changes(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekly units per key and their change from the week 7 days earlier (0 when that week has
    no row); rows without change are dropped, ``increase`` marks rising ones.

    Aggregated per (key, week) first, so the change window sees one row per week of a key.
    """
    weekly = (sales.filter(F.col("units").isNotNull())
              .groupBy(*keys, week_ending("sale_date").alias("sale_week"))
              .agg(F.sum("units").alias("units")))
    w = Window.partitionBy(*keys).orderBy("sale_week")
    prev = F.when(F.lag("sale_week").over(w) == F.date_sub(F.col("sale_week"), 7),
                  F.lag("units").over(w)).otherwise(F.lit(0))
    return (weekly.withColumn("diff", F.col("units") - prev)
            .filter(F.col("diff") != 0)
            .withColumn("increase", F.col("diff") > 0))


def with_runs(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``run``: consecutive kept weeks (7 days apart) ending at each row that move the same way."""
    w = Window.partitionBy(*keys).orderBy("sale_week")
    breaks = ((F.lag("sale_week").over(w) != F.date_sub(F.col("sale_week"), 7)) |
              (F.lag("increase").over(w) != F.col("increase")) |
              F.lag("sale_week").over(w).isNull())
    grouped = changes.withColumn("_b", breaks.cast("int")).withColumn(
        "_g", F.sum("_b").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.withColumn("run", F.row_number().over(
        Window.partitionBy(*keys, "_g").orderBy("sale_week")).cast("int")).drop("_b", "_g")


def with_coordinates(contribution: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` of each row's store; unknown stores keep their rows, with nulls."""
    return contribution.join(stores.select("store_id", "lat", "lon"), "store_id", "left").select(
        *contribution.columns, "lat", "lon")


def store_contribution(sales: DataFrame, min_run: int = 2) -> DataFrame:
    """Each store's percentage share of its product's weekly unit change, for product-weeks in a
    run of at least ``min_run`` same-direction weeks; only stores moving the same way as the
    product count. ``share = 100 * store diff / sum of those stores' diffs`` (NULL if 0)."""
    sku = with_runs(weekly_unit_changes(sales, ["sku_id"]), ["sku_id"]).filter(F.col("run") >= min_run)
    store = weekly_unit_changes(sales, ["sku_id", "store_id"])
    joined = (sku.select("sku_id", "sale_week", F.col("units").alias("units_sku"),
                         F.col("diff").alias("diff_sku"), "increase", "run")
              .join(store.select("sku_id", "sale_week", "store_id", F.col("units").alias("units_store"),
                                 F.col("diff").alias("diff_store"), "increase"),
                    ["sku_id", "sale_week", "increase"]))
    total = F.sum("diff_store").over(Window.partitionBy("sku_id", "sale_week"))
    share = F.try_divide(F.lit(100.0) * F.col("diff_store"), F.when(total != 0, total).cast("double"))
    return joined.select("sale_week", "sku_id", "store_id", "units_sku", "units_store", "diff_sku",
                         "diff_store", share.alias("share"), "run")
