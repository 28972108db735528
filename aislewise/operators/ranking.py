"""Ranking helpers: newest record per key, top-k with rank, and an exact global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.session import run_folder
from aislewise.sources.sinks import write_parquet


def latest_record(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  ties: str = "keep", tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Newest row(s) per key.

    ``ties='keep'`` keeps every row tied on ``order_by`` (rank 1); ``ties='first'`` keeps one,
    ordered further by ``tiebreak``. Spark plans the filter on the ranking as a group limit.
    """
    if ties not in ("keep", "first"):
        raise ValueError("ties must be 'keep' or 'first'")
    w = Window.partitionBy(*keys).orderBy(*order_by, *(tiebreak if ties == "first" else ()))
    fn = F.rank() if ties == "keep" else F.row_number()
    return df.withColumn("_rk", fn.over(w)).filter(F.col("_rk") == 1).drop("_rk")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` (which must be a total order), numbered 1..k.

    Planned as a take-ordered (each task keeps its own top k) followed by numbering of at most
    k rows.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank",
                location: str | None = None) -> DataFrame:
    """Exact 1-based position of every row in a total order, without a single-task window.

    The rows are range-partitioned and sorted (a hot key spreads over as many partitions as its
    share of the sample), and each row is tagged in the same pass with its partition and its
    place inside it (``monotonically_increasing_id`` counts rows in sorted order from
    ``partition << 33``). The tagged rows are written once to ``location`` (default: a fresh
    folder under the session's shared folder), so the range bounds are sampled once and both
    uses below read the same rows. Partition sizes summed in partition order give each
    partition's offset; the offsets table has one row per partition, a bound set by the
    shuffle, and is broadcast.
    """
    spark = df.sparkSession
    part = F.spark_partition_id()
    tagged = df.orderBy(*order_by).select(
        "*", part.alias("_part"),
        (F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << 33)).alias("_i"))
    tagged = write_parquet(tagged, location or f"{run_folder(spark, 'global_rank')}/rows")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = (tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
              .withColumn(rank_col, (F.col("_offset") + F.col("_i") + 1).cast("long")))
    return ranked.drop("_part", "_offset", "_i")
