"""Price endings: round store prices down and up to valid endings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _lookups_below_100(prices: DataFrame, ladder: DataFrame) -> DataFrame:
    """For distinct prices below 100: the ladder's ``new_price`` at ``old_price = round(p, 2)``
    and the smallest ladder ``new_price >= p``.

    The round-up sorts prices and ladder values together within each whole amount (descending,
    ladder value first on ties), which is no theta join and never a sort of all prices in one task.
    A price above its amount's last ladder value takes the first one of a higher amount; these are
    at most one per whole amount below 100.
    """
    p = prices.select(F.col("_p")).distinct()
    down = (p.join(ladder.select(F.col("old_price").cast(MONEY).alias("_old"),
                                 F.col("new_price").cast(MONEY).alias("_down")),
                   F.round(F.col("_p"), 2) == F.col("_old"), "left")
            .select("_p", "_down"))
    steps = ladder.select(F.col("new_price").cast("decimal(20,4)").alias("_v"), F.lit(1).alias("_kind")).distinct()
    values = (p.select(F.col("_p").cast("decimal(20,4)").alias("_v"), F.lit(0).alias("_kind"))
              .unionByName(steps).withColumn("_whole", F.floor("_v")))
    firsts = (steps.filter(F.col("_v").isNotNull()).groupBy(F.floor("_v").alias("whole")).agg(F.min("_v").alias("first"))
              .agg(F.collect_list(F.struct("whole", "first"))).scalar())
    higher = F.array_min(F.transform(F.filter(F.col("_firsts"), lambda s: s["whole"] > F.col("_whole")), lambda s: s["first"]))
    w = (Window.partitionBy("_whole").orderBy(F.col("_v").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    up = (values.withColumn("_inside", F.min(F.when(F.col("_kind") == 1, F.col("_v"))).over(w))
          .filter(F.col("_kind") == 0).withColumn("_firsts", firsts)
          .select(F.col("_v").alias("_pv"), F.coalesce("_inside", higher).cast(MONEY).alias("_up")))
    return (down.join(up, F.col("_p").cast("decimal(20,4)") == F.col("_pv"), "left")
            .select("_p", "_down", "_up"))


def price_endings(df: DataFrame, price_col: str, ladder: DataFrame, down: bool = True,
                  up: bool = True) -> DataFrame:
    """Add ``RND_DOWN_<col>`` and ``RND_UP_<col>`` (replacing existing ones) to ``df``.

    With ``p`` the price and ``r = round(p, 2)``:

    * ``r > 100``: down is ``floor(p) - (floor(p) % 10 + 1)`` when ``floor(r) % 10 < 4``, else
      ``floor(p)``; up is ``ceil(p) + (4 - ceil(p) % 10)`` when ``ceil(r) % 10 < 4``, else
      ``ceil(p)``. Prices over 100 thus end in 4 to 9. The branch tests ``r`` but the result uses
      the raw ``p``.
    * ``r < 100``: down is the ladder's ``new_price`` where ``old_price = r``; up is the
      smallest ladder ``new_price >= p``; NULL when absent.
    * ``r = 100`` or NULL: ``p``.

    Returns a new DataFrame; the input table is never overwritten.
    """
    if not (down or up):
        raise ValueError("at least one of down or up must be requested")
    p = F.col(price_col)
    r = F.round(p, 2)
    fl, ce = F.floor(p), F.ceil(p)
    down_hi = F.when(F.floor(r) % 10 < 4, fl - (fl % 10 + 1)).otherwise(fl)
    up_hi = F.when(F.ceil(r) % 10 < 4, ce + (4 - ce % 10)).otherwise(ce)
    low = df.select(p.alias("_p")).filter(F.round(F.col("_p"), 2) < 100)
    lookups = _lookups_below_100(low, ladder)
    out = df.drop(f"RND_DOWN_{price_col}", f"RND_UP_{price_col}").join(
        lookups, p.eqNullSafe(F.col("_p")), "left")
    if down:
        out = out.withColumn(f"RND_DOWN_{price_col}", F.when(r > 100, down_hi.cast(MONEY))
                             .when(r < 100, F.col("_down")).otherwise(p.cast(MONEY)))
    if up:
        out = out.withColumn(f"RND_UP_{price_col}", F.when(r > 100, up_hi.cast(MONEY))
                             .when(r < 100, F.col("_up")).otherwise(p.cast(MONEY)))
    return out.drop("_p", "_down", "_up")
