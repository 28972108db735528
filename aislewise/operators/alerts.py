"""Weekly sales-alert documents: who to fetch, which documents to keep, how to decode them."""

from __future__ import annotations

import ast
import datetime as _dt
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions.dates import week_ending, week_start_sunday_before

# Functions of this module run inside Arrow UDFs on executors; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_COLUMNS = ["week", "user_id", "notification_count", "sku_id", "difference_pct", "metric",
                 "direction", "store_count"]

# Decoded shape of one stored document; unknown alert keys are dropped, and a per-alert week
# (text 'YYYY-MM-DD') overrides the document's week when present.
# Values are read as text and converted one by one, so a value of another type costs only itself.
_ALERT = T.StructType([T.StructField(name, T.StringType()) for name in
                       ("sku_id", "difference_pct", "metric", "direction", "store_count", "week")])
_DOCUMENT = T.StructType([
    T.StructField("notification_count", T.StringType()),
    T.StructField("sales_alert", T.ArrayType(_ALERT)),
])
# The reader ignores text after a complete document, so a document is read as the only element of a
# list inside another one: text after it breaks the list, adds elements or hides the last field.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("d", T.ArrayType(_DOCUMENT)), T.StructField("end", T.IntegerType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def week_spine(spark: SparkSession, as_of: _dt.date, weeks: int = 52) -> DataFrame:
    """For n = 1..weeks, the Sunday just before the Monday of the week holding ``as_of - 7n``.

    With ``as_of`` 2023-01-11, n = 1 gives 2023-01-01 and n = 52 gives 2022-01-09.
    """
    n = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("n"))
    return n.withColumn("week", week_start_sunday_before(F.date_sub(F.lit(as_of), F.col("n") * 7)))


def docs_per_week(docs: DataFrame, spine: DataFrame) -> DataFrame:
    """Stored documents per spine week (all rows, blank or repeated included), 0 when none."""
    counts = (docs.join(F.broadcast(spine.select("week")), "week", "left_semi")
              .groupBy("week").agg(F.count(F.lit(1)).alias("n_docs")))
    return (spine.join(counts, "week", "left")
            .select("n", "week", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs")))


def active_vendor_users(users: DataFrame, sales_promo: DataFrame) -> DataFrame:
    """Distinct users flagged exactly ``'Y'`` whose vendor appears in the sales-promo rows.

    Case and spaces count (``'y'`` and ``'Y '`` are inactive); NULL vendor ids never match.
    """
    vendors = sales_promo.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return (users.filter(F.col("vendor_flag") == "Y")
            .join(vendors, "vendor_id", "left_semi")
            .select("user_id").distinct())


def collect_alert_documents(docs: DataFrame, users: DataFrame, spine: DataFrame) -> DataFrame:
    """The stored document of each (spine week, user) that has a non-blank one.

    A join of the document export against the users and the week spine (both semi joins; the
    spine has a fixed number of rows and is broadcast). When repeats of a (week, user) differ,
    the smallest non-blank text is kept.
    """
    kept = (docs.filter(F.col("data").isNotNull() & F.col("data").rlike(r"\S"))
            .join(F.broadcast(spine.select("week")), "week", "left_semi")
            .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    return kept.groupBy("week", "user_id").agg(F.min("data").alias("data"))


def _literal_to_json(text: str | None) -> str | None:
    """Re-encode a Python-literal or JSON document as JSON text; None when it does not decode."""
    if text is None:
        return None
    for decode in (ast.literal_eval, json.loads):
        try:
            value = decode(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(value, dict):
            try:
                return json.dumps(value, default=str)
            except (TypeError, ValueError):
                return None
        return None
    return None


@F.pandas_udf(T.StringType())
def literal_documents_to_json(texts: pd.Series) -> pd.Series:
    """Arrow-batched fallback decoder for documents the JVM JSON reader rejects
    (``None``/``True``/``False`` literals, tuples, escapes)."""
    return texts.map(_literal_to_json)


def _decode(text: F.Column, single_quotes: bool) -> F.Column:
    """The document in ``text``, or null if it is not exactly one readable document."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "allowSingleQuotes": str(single_quotes).lower()}
    read = F.from_json(F.concat(F.lit('{"d": ['), text, F.lit('], "end": 1}')), ENVELOPE_SCHEMA, options)
    whole = read["_corrupt_record"].isNull() & (read["end"] == 1) & (F.size(read["d"]) == 1)
    return F.when(whole, F.get(read["d"], F.lit(0)))


def _whole_number(c: F.Column) -> F.Column:
    """Text such as ``5`` or ``5.0`` as a long; null for anything else."""
    value = c.try_cast("decimal(38,6)")
    return F.when(value == F.floor(value), value).try_cast("long")


def decode_documents(raw: DataFrame) -> DataFrame:
    """Every stored document decoded once: its week and user, and either ``doc`` or, where it cannot be
    read, its ``data`` as stored.

    Documents are Python-literal or JSON text (single or double quotes; ``None`` is null,
    ``True``/``False`` booleans) with nothing after them. The JVM JSON reader (single quotes
    allowed) decodes most; only the text of those it rejects goes through an Arrow-batched Python
    decoder and is read again as JSON.
    """
    read = raw.withColumn("_first", _decode(F.col("data"), single_quotes=True))
    literal = literal_documents_to_json(F.when(F.col("_first").isNull(), F.col("data")))
    read = read.withColumn("_json", literal).withColumn(
        "doc", F.coalesce("_first", _decode(F.col("_json"), single_quotes=False)))
    return read.select("week", "user_id", F.when(F.col("doc").isNull(), F.col("data")).alias("data"), "doc")


def alert_rows(decoded: DataFrame) -> DataFrame:
    """One row per alert of decoded documents, as a set.

    A document gives one row per element of ``sales_alert`` with its week, user and notification
    count; an alert's own week overrides the document's; empty lists give no rows. A value of the
    wrong type is null and its alert stays.
    """
    return (decoded
            .select("week", "user_id", _whole_number(F.col("doc.notification_count")).alias("notification_count"),
                    F.explode("doc.sales_alert").alias("a"))
            .select(F.coalesce(F.expr("try_to_date(a.week)"), F.col("week")).alias("week"),
                    "user_id", "notification_count",
                    _whole_number(F.col("a.sku_id")).alias("sku_id"),
                    F.col("a.difference_pct").try_cast("double").alias("difference_pct"),
                    F.col("a.metric").alias("metric"), F.col("a.direction").alias("direction"),
                    _whole_number(F.col("a.store_count")).alias("store_count"))
            .distinct())


def rejected_documents(decoded: DataFrame) -> DataFrame:
    """Documents with null or undecodable data: week, user_id, data."""
    return decoded.filter(F.col("doc").isNull()).select("week", "user_id", "data")


def parse_alerts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(alerts, rejects)`` of stored documents: :func:`alert_rows` and :func:`rejected_documents`."""
    decoded = decode_documents(raw)
    return alert_rows(decoded), rejected_documents(decoded)


def stockout_weekly(clean_alerts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per alerted SKU and week, the share of store-days without stock.

    A store-day is a (store, date) with a stock count, and out of stock when its highest count is 0 or
    less; its week ends on the Sunday on or after the date. Stock is counted per SKU and week before
    it meets the alerts. Weeks without counts give 0 store-days and a null share. ``difference_pct``
    is the SKU-week's one value, null if it has none.
    """
    days = (inventory.filter(F.col("on_hand").isNotNull()).groupBy("sku_id", "store_id", "date")
            .agg((F.max("on_hand") <= 0).cast("long").alias("_out")))
    weeks = (days.groupBy("sku_id", week_ending("date").alias("week"))
             .agg(F.count(F.lit(1)).alias("n_store_days"), F.sum("_out").alias("n_out_days")))
    alerted = clean_alerts.groupBy("sku_id", "week").agg(F.max("difference_pct").alias("difference_pct"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_store_days", "n_out_days")]
    return (alerted.join(weeks, ["sku_id", "week"], "left")
            .select("sku_id", "week", "difference_pct", *counted,
                    (F.col("n_out_days").cast("double") / F.col("n_store_days")).alias("out_share")))


def explain_alerts(clean_alerts: DataFrame, weekly: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Every alert with what may explain it: whether its product was on promotion that week and in which
    share of its stores, how closely its sales follow promotions, and how often shelves were empty.

    All reasons are gathered per SKU and week first, so alerts take one join. Reasons are null where
    the product did not sell that week or has no stock counts. Rows stay as they are.
    """
    promotion = weekly.select("sku_id", F.col("sale_week").alias("week"), "promo_flag", "promo_store_ratio",
                              "promo_sales_corr")
    reasons = stockouts.select("sku_id", "week", "out_share").join(promotion, ["sku_id", "week"], "left")
    return (clean_alerts.join(reasons, ["sku_id", "week"], "left")
            .select(*clean_alerts.columns, "promo_flag", "promo_store_ratio", "promo_sales_corr", "out_share"))


def drop_ambiguous_alerts(alerts: DataFrame) -> DataFrame:
    """Remove every alert of a SKU whose alerts disagree on ``difference_pct`` in some week.

    NULL SKUs are discarded first (so the anti join cannot be poisoned by a NULL key). A SKU is
    ambiguous when one week holds more than one distinct non-null difference; all its rows in
    every week go. Other rows are returned unchanged.
    """
    a = alerts.filter(F.col("sku_id").isNotNull())
    ambiguous = (a.groupBy("sku_id", "week")
                 .agg(F.countDistinct("difference_pct").alias("_n"))
                 .filter(F.col("_n") > 1).select("sku_id").distinct())
    return a.join(ambiguous, "sku_id", "left_anti").select(*alerts.columns)
