"""Retail report jobs over a folder of source tables, each taking (spark, source_dir)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import geo, pricing, retail
from aislewise.operators.promotions import valid_sales
from aislewise.plans.promo import PromoPipeline
from aislewise.session import run_folder
from aislewise.sources.sinks import write_table
from aislewise.sources.tables import SourceTables

SNAPSHOT_DATE = _dt.date(2022, 12, 13)
YEAR_START = _dt.date(2022, 1, 1)
RUN_DATE = _dt.date(2023, 1, 11)
REPORT_YEAR = 2022
YOY_START, YOY_END = _dt.date(2022, 2, 1), _dt.date(2022, 11, 30)
VARIANCE_CUTOFF = _dt.date(2022, 1, 1)
TOP_K = 10


def valid_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales after the cutoff with a sale amount or a non-zero return."""
    return valid_sales(SourceTables(spark, source_dir).store_sales, VARIANCE_CUTOFF)


def assortment_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active assortment rows updated on the snapshot date."""
    return retail.assortment_snapshot(SourceTables(spark, source_dir).assortment, SNAPSHOT_DATE)


def current_store_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-effect store prices updated on the snapshot date."""
    return retail.current_store_price(SourceTables(spark, source_dir).assortment, SNAPSHOT_DATE)


def current_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors currently selling each SKU in each store."""
    return retail.current_vendors(SourceTables(spark, source_dir).prices, SNAPSHOT_DATE)


def current_msrp(spark: SparkSession, source_dir: str) -> DataFrame:
    """List prices in effect per SKU and store, with their number. Products and stores with more than
    one are also written as a table of their own, ``ambiguous_msrp``, for correction."""
    root = run_folder(spark, "current_msrp")
    prices = write_table(retail.current_msrp(SourceTables(spark, source_dir).prices, SNAPSHOT_DATE),
                         "current_msrp", root)
    write_table(prices.filter(F.col("n_current") > 1), "ambiguous_msrp", root)
    return prices


def regional_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which active SKUs are priced differently from store to store."""
    return retail.regional_prices(SourceTables(spark, source_dir).assortment, SNAPSHOT_DATE)


def on_order_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ratio of units on order to units on hand per SKU and year."""
    return retail.on_order_ratio(SourceTables(spark, source_dir).inventory)


def active_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assorted, promoted, in-effect rows of the snapshot date's run."""
    return retail.active_promotions(SourceTables(spark, source_dir).assortment, SNAPSHOT_DATE)


def sku_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct channels, statuses and creation dates per SKU."""
    return retail.distinct_values(SourceTables(spark, source_dir).assortment,
                                  ["sku_id", "channel", "status", "created"])


def market_of_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markets of each (trimmed, upper-cased) city."""
    return retail.market_of_city(SourceTables(spark, source_dir).stores)


def week_ending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows, days and first/last date per week-ending Sunday."""
    return retail.week_ending_counts(SourceTables(spark, source_dir).store_sales)


def product_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs sold this year and SKUs on promotion on the snapshot date."""
    t = SourceTables(spark, source_dir)
    return retail.product_activity(t.store_sales, t.assortment, YEAR_START, SNAPSHOT_DATE)


def net_gross_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net and gross sales of the month before the run date."""
    return retail.net_gross_sales(SourceTables(spark, source_dir).store_sales, RUN_DATE)


def vendor_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent vendors ranked by the report year's net sales."""
    t = SourceTables(spark, source_dir)
    return retail.vendor_sales_rank(t.store_sales, t.vendor_links, REPORT_YEAR)


def yoy_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year units per SKU."""
    return retail.yoy_by_product(SourceTables(spark, source_dir).store_sales, YOY_START, YOY_END)


def yoy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year sales per latest product category."""
    t = SourceTables(spark, source_dir)
    return retail.yoy_by_category(t.store_sales, t.products, YOY_START, YOY_END)


def yoy_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year sales per store market."""
    t = SourceTables(spark, source_dir)
    return retail.yoy_by_market(t.store_sales, t.stores, YOY_START, YOY_END)


def stores_per_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stores per market, most first."""
    s = SourceTables(spark, source_dir).stores
    return (retail.distinct_count_by(s, ["market_id", "market_name"], "store_id", "n_stores")
            .orderBy(F.col("n_stores").desc(), "market_id", "market_name"))


def subvendors_per_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sub-vendors per parent among portal users' vendor links."""
    return retail.distinct_count_by(SourceTables(spark, source_dir).vendor_users, ["parent_id"],
                                    "vendor_id", "n_subvendors")


def top_parent_by_subvendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parent vendor(s) with most sub-vendors."""
    return retail.top_parents_by_subvendors(SourceTables(spark, source_dir).vendor_links)


def skus_per_description(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct SKUs per product description as stored."""
    return retail.distinct_count_by(SourceTables(spark, source_dir).products, ["sku_desc"],
                                    "sku_id", "n_skus")


def latest_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest product rows per SKU, ties kept."""
    return retail.latest_product_version(SourceTables(spark, source_dir).products)


def top_priced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest-priced active SKUs on the snapshot date."""
    return retail.top_priced_products(SourceTables(spark, source_dir).assortment, SNAPSHOT_DATE, TOP_K)


def most_variable_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten SKUs with the most variable daily units."""
    return retail.most_variable_products(SourceTables(spark, source_dir).store_sales,
                                         VARIANCE_CUTOFF, TOP_K)


def top_stores_by_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten stores selling the most distinct SKUs in the sales-promo table."""
    sp = PromoPipeline(spark, source_dir).sales_promo
    return retail.top_by_distinct(sp, "store_id", "sku_id", TOP_K, "n_skus")


def product_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row with its seven hierarchy levels."""
    return retail.product_hierarchy_levels(SourceTables(spark, source_dir).products)


def store_hierarchy_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every store with its five hierarchy levels."""
    return retail.store_hierarchy_levels(SourceTables(spark, source_dir).stores)


def price_endings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-down and round-up price endings of every distinct assortment price."""
    t = SourceTables(spark, source_dir)
    prices = t.assortment.select("price").where(F.col("price").isNotNull()).distinct()
    out = pricing.price_endings(prices, "price", t.price_ladder)
    return out.select("price", F.col("RND_DOWN_price").alias("rnd_down_price"),
                      F.col("RND_UP_price").alias("rnd_up_price"))


def nearest_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest open store of each tract."""
    t = SourceTables(spark, source_dir)
    return geo.nearest_site(t.tracts, t.stores)


def store_hierarchy_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying offices under their divisions with their JSON market lists."""
    return geo.hierarchy_children(SourceTables(spark, source_dir).stores)


def territory_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracts labelled with their nearest store's office, division and markets; written as the
    territory table."""
    t = SourceTables(spark, source_dir)
    out = geo.assign_territories(t.tracts, t.stores)
    return write_table(out, "territories", run_folder(spark, "territory_assignment"))


def territory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracts, stores and distances per buying office under nearest-store territories, to see
    which offices carry too much ground."""
    t = SourceTables(spark, source_dir)
    return geo.territory_load(geo.nearest_site(t.tracts, t.stores), t.stores)


# Reference SQL (DuckDB dialect) over the source tables, stating what the jobs return.

_ON_SNAPSHOT = "updated_ts >= TIMESTAMP '2022-12-13' AND updated_ts < TIMESTAMP '2022-12-14'"
_YOY = "sale_date BETWEEN DATE '2022-02-01' AND DATE '2022-11-30'"
_GROWTH = ("CASE WHEN ly IS NULL THEN NULL WHEN ly = 0 THEN 0.0 "
           "ELSE (CAST(ty AS DOUBLE) - CAST(ly AS DOUBLE)) / CAST(ly AS DOUBLE) END")


def _top(inner: str, order: str, cols: str, k: int = 10) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols} "
            f"FROM ({inner}) q ORDER BY {order} LIMIT {k}")


VALID_SALES_SQL = """SELECT * FROM store_sales
WHERE sale_date > DATE '2022-01-01' AND (sales IS NOT NULL OR coalesce(returns <> 0, FALSE))"""

ASSORTMENT_SNAPSHOT_SQL = f"SELECT DISTINCT * FROM assortment WHERE status = 'ACTIVE' AND {_ON_SNAPSHOT}"

CURRENT_STORE_PRICE_SQL = f"""SELECT DISTINCT sku_id, store_id, price, eff_begin, eff_end FROM assortment
WHERE {_ON_SNAPSHOT} AND price IS NOT NULL AND eff_begin <= DATE '2022-12-13' AND eff_end >= DATE '2022-12-13'"""

ACTIVE_PROMOTIONS_SQL = """SELECT sku_id, store_id, channel, strategy, price AS sale_price, previous_price,
       eff_begin, eff_end FROM assortment
WHERE run_ts >= TIMESTAMP '2022-12-13' AND run_ts < TIMESTAMP '2022-12-14' AND assorted AND promoted
  AND eff_begin <= DATE '2022-12-13' AND eff_end >= DATE '2022-12-13'"""

SKU_CHANNELS_SQL = "SELECT DISTINCT sku_id, channel, status, created FROM assortment"

MARKET_OF_CITY_SQL = """SELECT DISTINCT upper(trim(city)) AS city, market_id, market_name FROM stores
WHERE city IS NOT NULL"""

WEEK_ENDING_SQL = """SELECT sale_date + CAST((7 - dayofweek(sale_date)) % 7 AS INTEGER) AS sale_week,
       count(*) AS n_rows, count(DISTINCT sale_date) AS n_days, min(sale_date) AS first_date,
       max(sale_date) AS last_date FROM store_sales GROUP BY 1"""

PRODUCT_ACTIVITY_SQL = """SELECT
  (SELECT count(DISTINCT sku_id) FROM store_sales WHERE sale_date >= DATE '2022-01-01' AND units > 0) AS skus_sold,
  (SELECT count(DISTINCT sku_id) FROM (""" + ACTIVE_PROMOTIONS_SQL + """) a) AS skus_promoted"""

NET_GROSS_SALES_SQL = """SELECT DATE '2022-12-01' AS month_start,
  CAST(sum(sales) AS DECIMAL(28,2)) AS net_sales,
  CAST(sum(CASE WHEN sales IS NOT NULL AND returns IS NOT NULL THEN sales - returns END) AS DECIMAL(29,2)) AS gross_sales
FROM store_sales WHERE sale_date >= DATE '2022-12-01' AND sale_date < DATE '2023-01-01'"""

VENDOR_SALES_RANK_SQL = """WITH v AS (
  SELECT vendor_id, sum(sales) AS net,
         sum(CASE WHEN sales IS NOT NULL AND returns IS NOT NULL THEN sales - returns END) AS gross
  FROM store_sales WHERE sale_date >= DATE '2022-01-01' AND sale_date < DATE '2023-01-01'
  GROUP BY vendor_id),
l AS (SELECT DISTINCT vendor_id, vendor_name, parent_id, parent_name FROM vendor_links),
g AS (SELECT l.parent_id, l.parent_name, CAST(sum(v.net) AS DECIMAL(28,2)) AS net_sales,
             CAST(sum(v.gross) AS DECIMAL(29,2)) AS gross_sales
      FROM v LEFT JOIN l ON v.vendor_id = l.vendor_id GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM g"""

YOY_BY_PRODUCT_SQL = f"""SELECT sku_id, ty AS ty_units, ly AS ly_units, ty - ly AS diff_units, {_GROWTH} AS growth
FROM (SELECT sku_id, sum(units) AS ty, sum(ly_units) AS ly FROM store_sales WHERE {_YOY} GROUP BY sku_id)"""

YOY_BY_CATEGORY_SQL = f"""WITH c AS (
  SELECT sku_id, category_id, category_desc FROM (
    SELECT *, rank() OVER (PARTITION BY sku_id ORDER BY created DESC) AS rk FROM products) WHERE rk = 1),
g AS (SELECT c.category_id, c.category_desc, CAST(sum(s.sales) AS DECIMAL(28,2)) AS ty,
             CAST(sum(s.ly_sales) AS DECIMAL(28,2)) AS ly
      FROM store_sales s LEFT JOIN c ON s.sku_id = c.sku_id WHERE {_YOY.replace('sale_date', 's.sale_date')}
      GROUP BY 1, 2)
SELECT category_id, category_desc, ty AS ty_sales, ly AS ly_sales, {_GROWTH} AS growth FROM g"""

YOY_BY_MARKET_SQL = f"""WITH g AS (
  SELECT m.market_id, m.market_name, CAST(sum(s.sales) AS DECIMAL(28,2)) AS ty,
         CAST(sum(s.ly_sales) AS DECIMAL(28,2)) AS ly
  FROM store_sales s LEFT JOIN stores m ON s.store_id = m.store_id
  WHERE {_YOY.replace('sale_date', 's.sale_date')} GROUP BY 1, 2)
SELECT market_id, market_name, ty AS ty_sales, ly AS ly_sales, {_GROWTH} AS growth FROM g"""

STORES_PER_MARKET_SQL = """SELECT market_id, market_name, count(DISTINCT store_id) AS n_stores
FROM stores GROUP BY 1, 2"""

SUBVENDORS_PER_VENDOR_SQL = """SELECT parent_id, count(DISTINCT vendor_id) AS n_subvendors
FROM vendor_users GROUP BY 1"""

TOP_PARENT_BY_SUBVENDORS_SQL = """WITH c AS (SELECT parent_id, count(DISTINCT vendor_id) AS n_subvendors
  FROM vendor_links GROUP BY 1)
SELECT * FROM c WHERE n_subvendors = (SELECT max(n_subvendors) FROM c)"""

SKUS_PER_DESCRIPTION_SQL = "SELECT sku_desc, count(DISTINCT sku_id) AS n_skus FROM products GROUP BY 1"

LATEST_PRODUCT_VERSION_SQL = """WITH l AS (SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY sku_id ORDER BY created DESC) AS rk FROM products) WHERE rk = 1)
SELECT l.sku_id, l.sku_desc, l.created, l.category_desc, l.category_id, l.dept_id, c.n AS categories_at_latest
FROM l JOIN (SELECT sku_id, count(DISTINCT category_id) AS n FROM l GROUP BY 1) c USING (sku_id)"""

TOP_PRICED_PRODUCTS_SQL = _top(
    f"SELECT sku_id, max(price) AS max_price FROM assortment WHERE status = 'ACTIVE' AND {_ON_SNAPSHOT} "
    "AND price IS NOT NULL GROUP BY 1", "max_price DESC, sku_id", "sku_id, max_price")

MOST_VARIABLE_PRODUCTS_SQL = _top(
    "SELECT sku_id, var_samp(units) AS units_var FROM store_sales WHERE sale_date > DATE '2022-01-01' "
    "AND units IS NOT NULL GROUP BY 1 HAVING count(*) > 1", "units_var DESC, sku_id", "sku_id, units_var")

PRODUCT_HIERARCHY_LEVELS_SQL = """SELECT sku_id, sub_sc_id, subclass_id, category_id, class_id, mer_dept_id,
       dept_id FROM products"""

STORE_HIERARCHY_LEVELS_SQL = "SELECT store_id, market_id, district_id, region_id, division_id FROM stores"

# Haversine in metres (radius 6,371,008.8) from each tract to its nearest open store.
_NEAREST_CTE = """WITH c AS (SELECT store_id, lat AS s_lat, lon AS s_lon FROM stores
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND status IS NOT NULL AND status <> 'CLOSED STORES'),
d AS (SELECT t.geo_id, c.store_id, 2 * 6371008.8 * asin(sqrt(least(1.0,
        power(sin((radians(c.s_lat) - radians(t.lat)) / 2), 2) + cos(radians(t.lat)) * cos(radians(c.s_lat))
        * power(sin((radians(c.s_lon) - radians(t.lon)) / 2), 2)))) AS distance_m
      FROM tracts t, c WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL),
n AS (SELECT geo_id, store_id, distance_m FROM (SELECT *, row_number() OVER (
        PARTITION BY geo_id ORDER BY distance_m, store_id) AS rn FROM d) WHERE rn = 1)"""

NEAREST_SITE_SQL = _NEAREST_CTE + "\nSELECT * FROM n"

STORE_HIERARCHY_CHILDREN_SQL = """SELECT 'Division' AS parent_level, division_name, 'Buying_Office' AS current_level,
  office_name, office_id, 'Market' AS child_level,
  to_json(coalesce(list_sort(list_distinct(list(market_name) FILTER (WHERE market_name IS NOT NULL))), []))::VARCHAR AS markets
FROM stores GROUP BY division_name, office_name, office_id"""

TERRITORY_ASSIGNMENT_SQL = _NEAREST_CTE + f""",
h AS ({STORE_HIERARCHY_CHILDREN_SQL})
SELECT n.geo_id, n.store_id, s.office_id, h.office_name, h.division_name, h.markets, t.shape
FROM n JOIN stores s ON s.store_id = n.store_id LEFT JOIN h ON h.office_id = s.office_id
JOIN tracts t ON t.geo_id = n.geo_id"""

TERRITORY_LOAD_SQL = _NEAREST_CTE + """,
o AS (SELECT DISTINCT store_id, office_id FROM stores)
SELECT o.office_id, count(DISTINCT n.geo_id) AS n_regions, count(DISTINCT n.store_id) AS n_stores,
  sum(n.distance_m) AS total_distance_m, avg(n.distance_m) AS mean_distance_m,
  max(n.distance_m) AS max_distance_m
FROM n JOIN o ON o.store_id = n.store_id GROUP BY o.office_id"""

# Price endings: whole amounts ending 4-9 above 100, the ladder below 100, unchanged at 100.
PRICE_ENDINGS_SQL = """WITH p AS (SELECT DISTINCT price FROM assortment WHERE price IS NOT NULL)
SELECT p.price,
  CAST(CASE WHEN round(p.price, 2) > 100 THEN
         CASE WHEN floor(round(p.price, 2)) % 10 < 4 THEN floor(p.price) - (floor(p.price) % 10 + 1)
              ELSE floor(p.price) END
       WHEN round(p.price, 2) < 100 THEN
         (SELECT l.new_price FROM price_ladder l WHERE l.old_price = round(p.price, 2))
       ELSE p.price END AS DECIMAL(18,2)) AS rnd_down_price,
  CAST(CASE WHEN round(p.price, 2) > 100 THEN
         CASE WHEN ceil(round(p.price, 2)) % 10 < 4 THEN ceil(p.price) + (4 - ceil(p.price) % 10)
              ELSE ceil(p.price) END
       WHEN round(p.price, 2) < 100 THEN
         (SELECT min(l.new_price) FROM price_ladder l WHERE l.new_price >= p.price)
       ELSE p.price END AS DECIMAL(18,2)) AS rnd_up_price
FROM p"""

CURRENT_VENDORS_SQL = f"SELECT DISTINCT sku_id, store_id, vendor_id, dept_id FROM prices WHERE {_ON_SNAPSHOT}"

CURRENT_MSRP_SQL = f"""SELECT *, count(*) OVER (PARTITION BY sku_id, store_id) AS n_current FROM (
  SELECT DISTINCT sku_id, store_id, msrp, eff_begin, eff_end FROM prices
  WHERE {_ON_SNAPSHOT} AND msrp IS NOT NULL AND DATE '2022-12-13' BETWEEN eff_begin AND eff_end)"""

REGIONAL_PRICES_SQL = f"""SELECT sku_id, count(*) AS n_stores, count(DISTINCT price) AS n_prices,
  min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) > 1 AS regional
FROM (SELECT sku_id, store_id, max(price) AS price FROM assortment
      WHERE status = 'ACTIVE' AND {_ON_SNAPSHOT} AND price IS NOT NULL GROUP BY ALL) GROUP BY sku_id"""

ON_ORDER_RATIO_SQL = """SELECT sku_id, CAST(year(date) AS INTEGER) AS year,
  avg(CAST(on_order AS DOUBLE) / nullif(on_hand, 0)) AS on_order_ratio FROM inventory GROUP BY ALL"""

REFERENCE_SQL = {
    "current_vendors": CURRENT_VENDORS_SQL,
    "current_msrp": CURRENT_MSRP_SQL,
    "regional_prices": REGIONAL_PRICES_SQL,
    "on_order_ratio": ON_ORDER_RATIO_SQL,
    "territory_load": TERRITORY_LOAD_SQL,
    "valid_sales": VALID_SALES_SQL,
    "assortment_snapshot": ASSORTMENT_SNAPSHOT_SQL,
    "current_store_price": CURRENT_STORE_PRICE_SQL,
    "active_promotions": ACTIVE_PROMOTIONS_SQL,
    "sku_channels": SKU_CHANNELS_SQL,
    "market_of_city": MARKET_OF_CITY_SQL,
    "week_ending": WEEK_ENDING_SQL,
    "product_activity": PRODUCT_ACTIVITY_SQL,
    "net_gross_sales": NET_GROSS_SALES_SQL,
    "vendor_sales_rank": VENDOR_SALES_RANK_SQL,
    "yoy_by_product": YOY_BY_PRODUCT_SQL,
    "yoy_by_category": YOY_BY_CATEGORY_SQL,
    "yoy_by_market": YOY_BY_MARKET_SQL,
    "stores_per_market": STORES_PER_MARKET_SQL,
    "subvendors_per_vendor": SUBVENDORS_PER_VENDOR_SQL,
    "top_parent_by_subvendors": TOP_PARENT_BY_SUBVENDORS_SQL,
    "skus_per_description": SKUS_PER_DESCRIPTION_SQL,
    "latest_product_version": LATEST_PRODUCT_VERSION_SQL,
    "top_priced_products": TOP_PRICED_PRODUCTS_SQL,
    "most_variable_products": MOST_VARIABLE_PRODUCTS_SQL,
    "product_hierarchy_levels": PRODUCT_HIERARCHY_LEVELS_SQL,
    "store_hierarchy_levels": STORE_HIERARCHY_LEVELS_SQL,
    "nearest_site": NEAREST_SITE_SQL,
    "store_hierarchy_children": STORE_HIERARCHY_CHILDREN_SQL,
    "territory_assignment": TERRITORY_ASSIGNMENT_SQL,
    "price_endings": PRICE_ENDINGS_SQL,
}
