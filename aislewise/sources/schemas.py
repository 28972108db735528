"""Declared schemas of the source tables. Readers apply them instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, D, TS, DBL, B, I = (T.LongType(), T.StringType(), T.DateType(), T.TimestampType(),
                          T.DoubleType(), T.BooleanType(), T.IntegerType())

STORE_SALES = _schema(
    ("sale_date", D), ("sku_id", L), ("store_id", L), ("vendor_id", L), ("sales", MONEY),
    ("units", L), ("returns", MONEY), ("return_units", L), ("ly_sales", MONEY), ("ly_units", L),
    ("load_ts", TS),
)

PROMOTIONS = _schema(
    ("promo_id", L), ("sku_id", L), ("store_id", L), ("promo_price", MONEY), ("name", S),
    ("type", S), ("short_desc", S), ("description", S), ("begin_ts", TS), ("end_ts", TS),
    ("eff_begin_ts", TS), ("eff_end_ts", TS), ("updated_ts", TS), ("markdown_amt", MONEY),
    ("markdown_pct", DBL), ("eff_price", MONEY), ("clearance", B), ("deleted", B),
    ("deleted_date", D),
)

PRODUCTS = _schema(
    ("sku_id", L), ("sku_desc", S), ("created", D), ("category_desc", S), ("sub_sc_id", L),
    ("subclass_id", L), ("category_id", L), ("class_id", L), ("mer_dept_id", L), ("dept_id", L),
)

STORES = _schema(
    ("store_id", L), ("market_id", L), ("market_name", S), ("district_id", L), ("region_id", L),
    ("division_id", L), ("division_name", S), ("office_id", L), ("office_name", S), ("city", S),
    ("status", S), ("lat", DBL), ("lon", DBL),
)

VENDOR_LINKS = _schema(("vendor_id", L), ("vendor_name", S), ("parent_id", L), ("parent_name", S))

VENDOR_USERS = _schema(("user_id", S), ("vendor_id", L), ("parent_id", L), ("vendor_flag", S))

ALERT_DOCS = _schema(("week", D), ("user_id", S), ("data", S))

ASSORTMENT = _schema(
    ("sku_id", L), ("store_id", L), ("channel", S), ("status", S), ("strategy", S),
    ("price", MONEY), ("previous_price", MONEY), ("assorted", B), ("promoted", B),
    ("created", D), ("eff_begin", D), ("eff_end", D), ("run_ts", TS), ("updated_ts", TS),
)

PRICE_LADDER = _schema(("old_price", MONEY), ("new_price", MONEY))

TRACTS = _schema(("geo_id", S), ("lat", DBL), ("lon", DBL), ("shape", S))

TRACKING = _schema(
    ("game_play", S), ("entity_id", S), ("step", I), ("datetime", TS), ("position", S),
    ("jersey_number", I), ("x_position", DBL), ("y_position", DBL), ("speed", DBL),
    ("distance", DBL), ("direction", DBL), ("orientation", DBL), ("acceleration", DBL),
    ("sa", DBL),
)

CONTACT_PAIRS = _schema(
    ("contact_id", S), ("game_play", S), ("step", I), ("entity_1", S), ("entity_2", S),
    ("contact", I),
)

# Parsed sales alerts: one row per alert of a stored weekly document.
ALERTS = _schema(
    ("week", D), ("user_id", S), ("notification_count", L), ("sku_id", L),
    ("difference_pct", DBL), ("metric", S), ("direction", S), ("store_count", L),
)

# Daily inventory positions per SKU and store.
INVENTORY = _schema(("date", D), ("sku_id", L), ("store_id", L), ("on_hand", L), ("on_order", L))

# List price and vendor per SKU and store, one row per refresh.
PRICES = _schema(
    ("sku_id", L), ("store_id", L), ("vendor_id", L), ("dept_id", L), ("msrp", MONEY),
    ("eff_begin", D), ("eff_end", D), ("updated_ts", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "store_sales": STORE_SALES,
    "promotions": PROMOTIONS,
    "products": PRODUCTS,
    "stores": STORES,
    "vendor_links": VENDOR_LINKS,
    "vendor_users": VENDOR_USERS,
    "alert_docs": ALERT_DOCS,
    "assortment": ASSORTMENT,
    "price_ladder": PRICE_LADDER,
    "tracts": TRACTS,
    "tracking": TRACKING,
    "contact_pairs": CONTACT_PAIRS,
    "inventory": INVENTORY,
    "prices": PRICES,
}
