"""Retail reports over sales, assortment, product, store and vendor hierarchies.

Date filters are written as plain ranges on the stored column, so Parquet statistics and
partition pruning apply; aggregates run before joins to dimensions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.dates import week_ending
from aislewise.operators.ranking import latest_record, top_k


def _on_day(ts_col: str, day: _dt.date) -> Column:
    """``date(ts_col) = day`` as a range on the raw timestamp (keeps Parquet pushdown). Both bounds
    are midnights of the session's time zone, whatever the zone of the machine."""
    start, end = (F.lit(d).cast("timestamp") for d in (day, day + _dt.timedelta(days=1)))
    return (F.col(ts_col) >= start) & (F.col(ts_col) < end)


def _in_effect(day: _dt.date) -> Column:
    return (F.col("eff_begin") <= F.lit(day)) & (F.col("eff_end") >= F.lit(day))


def assortment_snapshot(assortment: DataFrame, as_of: _dt.date, status: str = "ACTIVE",
                        columns: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """Rows with ``status`` exactly as given (case and spaces count) last updated on ``as_of``."""
    df = assortment.filter((F.col("status") == status) & _on_day("updated_ts", as_of))
    if columns:
        df = df.select(*columns)
    return df.distinct() if distinct else df


def current_store_price(assortment: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct non-null price per SKU and store, updated on ``as_of`` and in effect that day
    (both interval ends inclusive; a NULL end excludes the row)."""
    return (assortment.filter(_on_day("updated_ts", as_of) & F.col("price").isNotNull() &
                              _in_effect(as_of))
            .select("sku_id", "store_id", "price", "eff_begin", "eff_end").distinct())


def current_vendors(prices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct vendor and department per SKU and store in the price refresh of ``as_of``; a null
    vendor or department is a value of its own."""
    return (prices.filter(_on_day("updated_ts", as_of))
            .select("sku_id", "store_id", "vendor_id", "dept_id").distinct())


def current_msrp(prices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct list prices in effect on ``as_of``, as refreshed that day. ``n_current`` tells how
    many a SKU has in a store: above 1 its list price is ambiguous."""
    rows = (prices.filter(_on_day("updated_ts", as_of) & F.col("msrp").isNotNull() & _in_effect(as_of))
            .select("sku_id", "store_id", "msrp", "eff_begin", "eff_end").distinct())
    return rows.withColumn("n_current", F.count("*").over(Window.partitionBy("sku_id", "store_id")))


def regional_prices(assortment: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per active SKU, how its price varies over stores; ``regional`` when it has more than one. A
    store's price is the highest it has there; null prices are left out."""
    store = (assortment_snapshot(assortment, as_of, columns=["sku_id", "store_id", "price"], distinct=False)
             .filter(F.col("price").isNotNull()).groupBy("sku_id", "store_id").agg(F.max("price").alias("price")))
    return (store.groupBy("sku_id")
            .agg(F.count("*").alias("n_stores"), F.countDistinct("price").alias("n_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .withColumn("regional", F.col("n_prices") > 1))


def active_promotions(assortment: DataFrame, as_of: _dt.date) -> DataFrame:
    """Assorted, promoted, in-effect rows of the assortment run dated ``as_of``; repeats stay."""
    return (assortment.filter(_on_day("run_ts", as_of) & F.col("assorted").eqNullSafe(True) &
                              F.col("promoted").eqNullSafe(True) & _in_effect(as_of))
            .select("sku_id", "store_id", "channel", "strategy",
                    F.col("price").alias("sale_price"), "previous_price", "eff_begin", "eff_end"))


def distinct_values(df: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` (values as stored), optionally on a slice."""
    if where is not None:
        df = df.filter(where)
    return df.select(*columns).distinct()


def market_of_city(stores: DataFrame) -> DataFrame:
    """Markets of each city, the city compared trimmed and upper-cased."""
    city = F.upper(F.trim("city"))
    return (stores.filter(F.col("city").isNotNull())
            .select(city.alias("city"), "market_id", "market_name").distinct())


def week_ending_counts(sales: DataFrame) -> DataFrame:
    """Rows, distinct dates and first/last date per week-ending Sunday."""
    return (sales.groupBy(week_ending("sale_date").alias("sale_week"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sale_date").alias("n_days"),
                 F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date")))


def product_activity(sales: DataFrame, assortment: DataFrame, since: _dt.date,
                     as_of: _dt.date) -> DataFrame:
    """One row: SKUs sold with positive units since ``since`` (inclusive) and SKUs on promotion
    in the assortment run of ``as_of``. Both counts come from one aggregate over a tagged union."""
    sold = (sales.filter((F.col("sale_date") >= F.lit(since)) & (F.col("units") > 0))
            .select("sku_id", F.lit(True).alias("_sold")))
    promoted = active_promotions(assortment, as_of).select("sku_id", F.lit(False).alias("_sold"))
    both = sold.unionByName(promoted)
    return both.agg(
        F.countDistinct(F.when(F.col("_sold"), F.col("sku_id"))).alias("skus_sold"),
        F.countDistinct(F.when(~F.col("_sold"), F.col("sku_id"))).alias("skus_promoted"))


def _net(sales_col: str = "sales") -> Column:
    return F.sum(sales_col)


def _gross() -> Column:
    both = F.col("sales").isNotNull() & F.col("returns").isNotNull()
    return F.sum(F.when(both, F.col("sales") - F.col("returns")))


def net_gross_sales(sales: DataFrame, as_of: _dt.date) -> DataFrame:
    """Net (sum of sales) and gross (sum of sales - returns, rows with both) of the calendar month
    before ``as_of``'s month. Returns are negative, so gross exceeds net."""
    this_month = as_of.replace(day=1)
    prev = (this_month - _dt.timedelta(days=1)).replace(day=1)
    return (sales.filter((F.col("sale_date") >= F.lit(prev)) & (F.col("sale_date") < F.lit(this_month)))
            .agg(_net().cast("decimal(28,2)").alias("net_sales"),
                 _gross().cast("decimal(29,2)").alias("gross_sales"))
            .select(F.lit(prev).alias("month_start"), "net_sales", "gross_sales"))


def vendor_sales_rank(sales: DataFrame, vendors: DataFrame, year: int,
                      k: int | None = None) -> DataFrame:
    """Net and gross sales of ``year`` per parent vendor, ranked by net (``rank``: ties share).

    Sales are summed per sub-vendor first, then joined to the distinct vendor rows, so the join
    sees one row per vendor instead of every sale. Unmapped and NULL vendors form one NULL
    parent group; a sub-vendor listed under two names fans out.
    """
    start, end = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    per_vendor = (sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
                  .groupBy("vendor_id").agg(_net().alias("net"), _gross().alias("gross")))
    links = vendors.select("vendor_id", "vendor_name", "parent_id", "parent_name").distinct()
    per_parent = (per_vendor.join(links, "vendor_id", "left")
                  .groupBy("parent_id", "parent_name")
                  .agg(F.sum("net").cast("decimal(28,2)").alias("net_sales"),
                       F.sum("gross").cast("decimal(29,2)").alias("gross_sales")))
    ranked = per_parent.withColumn(
        "sales_rank", F.rank().over(Window.orderBy(F.col("net_sales").desc_nulls_last())).cast("int"))
    return ranked.filter(F.col("sales_rank") <= k) if k else ranked


def _growth(ty: Column, ly: Column) -> Column:
    tyd, lyd = ty.cast("double"), ly.cast("double")
    return (F.when(ly.isNull(), F.lit(None).cast("double"))
            .when(lyd == 0, F.lit(0.0)).otherwise((tyd - lyd) / lyd))


def _window(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    return sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") <= F.lit(end)))


def yoy_by_product(sales: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """This-year and last-year units per SKU over [start, end], difference and growth
    ``(ty - ly) / ly`` (0 when ly = 0, NULL when ly is NULL)."""
    g = _window(sales, start, end).groupBy("sku_id").agg(
        F.sum("units").alias("ty_units"), F.sum("ly_units").alias("ly_units"))
    return g.select("sku_id", "ty_units", "ly_units",
                    (F.col("ty_units") - F.col("ly_units")).alias("diff_units"),
                    _growth(F.col("ty_units"), F.col("ly_units")).alias("growth"))


def yoy_by_category(sales: DataFrame, products: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """This-year and last-year amounts per product category, by each SKU's latest category.

    Tied newest product rows are all kept (rank 1), so such a SKU counts once per tied row.
    Sales are summed per SKU before the join to the categories.
    """
    per_sku = _window(sales, start, end).groupBy("sku_id").agg(
        F.sum("sales").alias("ty"), F.sum("ly_sales").alias("ly"))
    cats = latest_record(products.select("sku_id", "created", "category_id", "category_desc"),
                         ["sku_id"], [F.col("created").desc()], ties="keep")
    g = (per_sku.join(cats, "sku_id", "left").groupBy("category_id", "category_desc")
         .agg(F.sum("ty").cast("decimal(28,2)").alias("ty_sales"),
              F.sum("ly").cast("decimal(28,2)").alias("ly_sales")))
    return g.withColumn("growth", _growth(F.col("ty_sales"), F.col("ly_sales")))


def yoy_by_market(sales: DataFrame, stores: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """This-year and last-year amounts per store market; unknown stores form a NULL market.
    Sales are summed per store before the join to the store dimension."""
    per_store = _window(sales, start, end).groupBy("store_id").agg(
        F.sum("sales").alias("ty"), F.sum("ly_sales").alias("ly"))
    g = (per_store.join(stores.select("store_id", "market_id", "market_name"), "store_id", "left")
         .groupBy("market_id", "market_name")
         .agg(F.sum("ty").cast("decimal(28,2)").alias("ty_sales"),
              F.sum("ly").cast("decimal(28,2)").alias("ly_sales")))
    return g.withColumn("growth", _growth(F.col("ty_sales"), F.col("ly_sales")))


def on_order_ratio(inventory: DataFrame, year: int | None = None) -> DataFrame:
    """Per SKU and year, the mean of row ratios on-order / on-hand, skipping zero on-hand rows."""
    df = inventory.withColumn("year", F.year("date"))
    if year is not None:
        df = df.filter((F.col("date") >= F.lit(_dt.date(year, 1, 1))) &
                       (F.col("date") < F.lit(_dt.date(year + 1, 1, 1))))
    ratio = F.try_divide(F.col("on_order").cast("double"),
                         F.when(F.col("on_hand") != 0, F.col("on_hand")).cast("double"))
    return df.groupBy("sku_id", "year").agg(F.avg(ratio).alias("on_order_ratio"))


def distinct_count_by(df: DataFrame, by: Sequence[str], of: str | Sequence[str],
                      name: str = "n") -> DataFrame:
    """Distinct non-null values of ``of`` per group of ``by`` (overall when ``by`` is empty)."""
    cols = [of] if isinstance(of, str) else list(of)
    agg = F.countDistinct(*cols).alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def top_by_distinct(df: DataFrame, by: str, of: str, k: int, name: str = "n") -> DataFrame:
    """The ``k`` groups with the most distinct ``of``, ties by the group key ascending."""
    counts = distinct_count_by(df, [by], of, name)
    return top_k(counts, [F.col(name).desc(), F.col(by).asc_nulls_last()], k).select("rank", by, name)


def top_parents_by_subvendors(vendors: DataFrame) -> DataFrame:
    """The parent vendor(s) with the most distinct sub-vendors; tied parents are all returned."""
    counts = distinct_count_by(vendors, ["parent_id"], "vendor_id", "n_subvendors")
    w = Window.orderBy(F.col("n_subvendors").desc())
    return (counts.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
            .select("parent_id", "n_subvendors"))


def latest_product_version(products: DataFrame) -> DataFrame:
    """Each SKU's newest product rows (ties kept), with the count of distinct non-null
    categories among them repeated on each row."""
    latest = latest_record(products, ["sku_id"], [F.col("created").desc()], ties="keep")
    w = Window.partitionBy("sku_id")
    return latest.select(
        "sku_id", "sku_desc", "created", "category_desc", "category_id", "dept_id",
        F.size(F.collect_set("category_id").over(w)).cast("long").alias("categories_at_latest"))


def top_priced_products(assortment: DataFrame, as_of: _dt.date, k: int = 10) -> DataFrame:
    """The ``k`` active SKUs with the highest store price on ``as_of``, ties by SKU."""
    snap = assortment_snapshot(assortment, as_of).filter(F.col("price").isNotNull())
    best = snap.groupBy("sku_id").agg(F.max("price").alias("max_price"))
    return top_k(best, [F.col("max_price").desc(), F.col("sku_id").asc()], k).select(
        "rank", "sku_id", "max_price")


def most_variable_products(sales: DataFrame, after: _dt.date, k: int = 10) -> DataFrame:
    """Top ``k`` SKUs by sample variance of units over all their rows after ``after``."""
    var = (sales.filter((F.col("sale_date") > F.lit(after)) & F.col("units").isNotNull())
           .groupBy("sku_id").agg(F.var_samp("units").alias("units_var"))
           .filter(F.col("units_var").isNotNull()))
    return top_k(var, [F.col("units_var").desc(), F.col("sku_id").asc()], k).select(
        "rank", "sku_id", "units_var")


def product_hierarchy_levels(products: DataFrame) -> DataFrame:
    """Every product row with its seven levels, SKU to department."""
    return products.select("sku_id", "sub_sc_id", "subclass_id", "category_id", "class_id",
                           "mer_dept_id", "dept_id")


def store_hierarchy_levels(stores: DataFrame) -> DataFrame:
    """Every store with its five levels, store to division."""
    return stores.select("store_id", "market_id", "district_id", "region_id", "division_id")
