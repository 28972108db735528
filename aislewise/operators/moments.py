"""Promotion statistics that are kept current instead of computed anew.

Per day and SKU the sales-promo table shrinks to a few sums: counts, totals, squares and products of
sales, units and markdown percent. Sums of different days add up, so correlations, regression lines and
t-tests over any period or product come from this small table. When sales are loaded, only the days
they belong to are computed again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.stats import clamp_unit
from aislewise.operators.promotions import attach_promotions
from aislewise.operators.stats import pooled_ttest

KEYS = ["sale_date", "sku_id", "promoted", "markdown_band"]
# Markdowns up to 0, between 0 and 60, and from 60 percent; null for rows without one.
MODERATE = 60.0
_PROGRESS = "run int, first_run int, folder string, loaded_to timestamp, n_rows long"
# A spread this small against the squares is rounding: the values are all equal.
_ROUNDING = 1e-12


def _value(name: str) -> Column:
    return F.col(name).cast("double")


def _parts(y: str) -> dict[str, Column]:
    """The sums that describe a line of ``y`` on markdown percent, over rows that have both."""
    x, y_ = _value("markdown_pct"), _value(y)
    both = x.isNotNull() & y_.isNotNull()
    terms = {"n": F.lit(1.0), "x": x, "y": y_, "xx": x * x, "xy": x * y_, "yy": y_ * y_}
    return {f"{y}_{name}": F.when(both, term) for name, term in terms.items()}


SUMS = ["n_rows", "sold_n", "sold_y", "sold_yy", *(f"{y}_{s}" for y in ("sales", "units") for s in ("n", "x", "y", "xx", "xy", "yy"))]


def promo_moments(sales_promo: DataFrame) -> DataFrame:
    """The sums of every day, SKU, promoted or not, and band of markdowns."""
    sales, x = _value("sales"), F.col("markdown_pct")
    terms = {"n_rows": F.lit(1.0), "sold_n": F.when(sales.isNotNull(), 1.0), "sold_y": sales, "sold_yy": sales * sales,
             **_parts("sales"), **_parts("units")}
    band = F.when(x <= 0, 0).when(x < MODERATE, 1).when(x >= MODERATE, 2)
    return (sales_promo.groupBy("sale_date", "sku_id", F.col("promo_id").isNotNull().alias("promoted"),
                                band.alias("markdown_band"))
            .agg(*(F.coalesce(F.sum(terms[name]), F.lit(0.0)).alias(name) for name in SUMS)))


def refresh_moments(sales: DataFrame, promos: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Bring the moments kept under ``root`` up to date with the sales table, and return them.

    Days that gained rows since the last run are computed again as a whole, with the promotions as
    they stand. Every run writes a folder of its own, and a day's sums are those of the latest run that
    has it; nothing is ever overwritten. A run counts once its progress is noted, after its sums are
    written, so an interrupted run is simply repeated. If sales already counted were removed or
    replaced, all days are computed anew.
    """
    spark = sales.sparkSession
    spark.createDataFrame([], _PROGRESS).write.mode("ignore").parquet(f"{root}/progress")
    # One row per run.
    runs = spark.read.schema(_PROGRESS).parquet(f"{root}/progress").orderBy("run").collect()
    loaded_to, n_rows = sales.agg(F.max("load_ts"), F.count(F.lit(1))).first()
    last = runs[-1] if runs else None
    if last is None or (last["loaded_to"], last["n_rows"]) != (loaded_to, n_rows):
        run, first, changed = len(runs) + 1, len(runs) + 1, sales
        if last is not None and last["n_rows"] == sales.filter(F.col("load_ts") <= F.lit(last["loaded_to"])).count():
            days = sales.filter(F.col("load_ts") > F.lit(last["loaded_to"])).select("sale_date").distinct()
            changed = sales.join(F.broadcast(days), "sale_date", "left_semi")  # a row per calendar day at most
            first = last["first_run"]
        folder = uuid4().hex
        moments = promo_moments(attach_promotions(changed, promos, products)).withColumn("run", F.lit(run))
        moments.write.parquet(f"{root}/{folder}")
        note = spark.createDataFrame([(run, first, folder, loaded_to, n_rows)], _PROGRESS)
        note.write.mode("append").parquet(f"{root}/progress")
        runs.append(note.first())
    present = [r["folder"] for r in runs if r["run"] >= runs[-1]["first_run"]]
    kept = spark.read.parquet(*(f"{root}/{folder}" for folder in present))
    latest = kept.groupBy("sale_date").agg(F.max("run").alias("run"))  # a row per calendar day
    return kept.join(F.broadcast(latest), ["sale_date", "run"], "left_semi").drop("run")


def _total(name: str, scope: Column) -> Column:
    return F.coalesce(F.sum(F.when(scope, F.col(name))), F.lit(0.0))


def _spread(n: Column, a: Column, aa: Column) -> Column:
    """The sum of squared distances from the mean; null when all values are equal."""
    spread = aa - F.try_divide(a * a, n)
    return F.when(spread > _ROUNDING * aa, spread)


def _line_sums(y: str, scope: Column) -> dict[str, Column]:
    return {s: _total(f"{y}_{s}", scope) for s in ("n", "x", "y", "xx", "xy", "yy")}


def _correlation(n: Column, x: Column, y: Column, xx: Column, xy: Column, yy: Column) -> Column:
    return clamp_unit((xy - F.try_divide(x * y, n)) / F.sqrt(_spread(n, x, xx) * _spread(n, y, yy)))


def product_statistics(moments: DataFrame) -> DataFrame:
    """Per SKU, how its sales follow promotions and markdowns.

    ``promo_sales_corr`` correlates being on promotion with sales, ``markdown_corr`` markdown percent
    with sales over promoted rows; ``slope`` and ``intercept`` give units by markdown percent over
    ``n`` rows below 60 percent. Undefined values are null.
    """
    every, promoted = F.lit(True), F.col("promoted")
    sold, on = ({s: _total(f"sold_{s}", scope) for s in ("n", "y", "yy")} for scope in (every, promoted))
    flag = _correlation(sold["n"], on["n"], sold["y"], on["n"], on["y"], sold["yy"])
    line = _line_sums("units", F.col("markdown_band") < 2)
    slope = (line["xy"] - F.try_divide(line["x"] * line["y"], line["n"])) / _spread(line["n"], line["x"], line["xx"])
    return (moments.groupBy("sku_id")
            .agg(flag.alias("promo_sales_corr"),
                 _correlation(**_line_sums("sales", promoted)).alias("markdown_corr"),
                 line["n"].cast("long").alias("n"), slope.alias("slope"),
                 F.try_divide(line["y"] - slope * line["x"], line["n"]).alias("intercept")))


def promotion_ttest(moments: DataFrame) -> DataFrame:
    """The pooled t-test of promoted against other sales, as ``stats.two_sample_ttest`` gives it."""
    groups = []
    for name, key, scope in (("promo", "1", F.col("promoted")), ("other", "0", ~F.col("promoted"))):
        n, y, yy = (_total(f"sold_{s}", scope) for s in ("n", "y", "yy"))
        groups += [n.cast("long").alias(f"n_{name}"), F.try_divide(y, n).alias(f"mean_{name}"),
                   F.try_divide(F.coalesce(_spread(n, y, yy), F.lit(0.0)), n - 1).alias(f"_v{key}")]
    return pooled_ttest(moments.agg(*groups))
