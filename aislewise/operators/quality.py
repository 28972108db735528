"""Data-quality checks and column profiles: control totals, grains, nulls, distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# String values counted as missing by the profile, in addition to NULL.
NULL_LIKE_STRINGS = ["n/a", "N/A", "NA"]
# A sketch has 2^14 registers, for a relative standard deviation of 0.8%.
SKETCH_BITS = 14


def table_check(df: DataFrame, distinct: Sequence[str | Sequence[str]] = (),
                sums: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """One row of control totals: ``num_obs``; ``cntdst_<name>`` per key (a composite key is
    counted as a tuple, skipping tuples with a NULL part); ``sum_<col>`` rounded to 2 places."""
    aggs = [F.count(F.lit(1)).alias("num_obs")]
    for i, key in enumerate(distinct):
        cols = [key] if isinstance(key, str) else list(key)
        name = names[i] if names else "_".join(cols)
        aggs.append(F.countDistinct(*cols).alias(f"cntdst_{name}"))
    for c in sums:
        total = F.sum(c)
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
            total = F.round(total, 2)
        aggs.append(total.alias(f"sum_{c}"))
    return df.agg(*aggs)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return c.cast(T.DecimalType(38, 2)).cast("string") if dtype.scale != 2 else c.cast("string")
    return c.cast("string")


def _profile_aggregates(df: DataFrame) -> DataFrame:
    """One wide aggregate over all columns: nulls, min, max and samples, returned in long form
    (one row per column)."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, T.StringType):
            missing = missing | c.isin(*NULL_LIKE_STRINGS)
        aggs += [F.count_if(missing).alias(f"n{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}"), F.first(c, ignorenulls=True).alias(f"f{i}")]
        samples = F.array_distinct(F.filter(F.array(
            _as_text(F.col(f"f{i}"), f.dataType), _as_text(F.col(f"lo{i}"), f.dataType),
            _as_text(F.col(f"hi{i}"), f.dataType)), lambda x: x.isNotNull()))
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("long").alias("n_null"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
            samples.alias("samples")))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    return df.agg(*aggs).select(F.col("_rows"), F.inline(F.array(*rows)))


def _long_values(df: DataFrame) -> DataFrame:
    """Unpivot to (column name, value as text), non-null values only."""
    def text(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        # Adding zero turns -0.0 into 0.0, as the two are one value.
        return (value + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else value).cast("string")

    pairs = F.array(*[F.struct(F.lit(f.name).alias("k"), text(f).alias("v"))
                      for f in df.schema.fields])
    return df.select(F.inline(pairs)).filter(F.col("v").isNotNull())


def _exact_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column: map-side dedupe of (column, value) pairs, one
    shuffle of the distinct pairs, then a count per column."""
    return (_long_values(df).distinct().groupBy("k")
            .agg(F.count(F.lit(1)).alias("n_distinct"))
            .withColumnRenamed("k", "column_name"))


def column_summary(df: DataFrame) -> DataFrame:
    """One row that holds what a profile needs, in a form that can be merged: ``n_rows``, and under
    ``columns`` for each column its nulls, range, a sample value and a sketch of its distinct values.

    Store it for every load of a table; :func:`merge_summaries` of several loads equals the summary of
    all their rows. Values stay in their types, and everything comes from one aggregate.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, T.StringType):
            missing = missing | c.isin(*NULL_LIKE_STRINGS)
        # Adding zero turns -0.0 into 0.0, as the two are one value.
        value = c + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c
        parts.append(F.struct(
            F.count_if(missing).alias("n_null"), F.min(c).alias("low"), F.max(c).alias("high"),
            F.first(c, ignorenulls=True).alias("sample"),
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_BITS)).alias("sketch")).alias(f.name))
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.struct(*parts).alias("columns"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """The summary of all rows behind several summaries of the same columns."""
    parts = []
    for f in summaries.schema["columns"].dataType.fields:
        c = F.col(f"columns.`{f.name}`")
        parts.append(F.struct(
            F.sum(c["n_null"]).alias("n_null"), F.min(c["low"]).alias("low"), F.max(c["high"]).alias("high"),
            F.first(c["sample"], ignorenulls=True).alias("sample"), F.hll_union_agg(c["sketch"]).alias("sketch")).alias(f.name))
    return summaries.agg(F.sum("n_rows").alias("n_rows"), F.struct(*parts).alias("columns"))


def summary_profile(summary: DataFrame) -> DataFrame:
    """The profile, as :func:`profile_table` gives it, from a :func:`column_summary`."""
    rows = []
    for f in summary.schema["columns"].dataType.fields:
        c, kind = F.col(f"columns.`{f.name}`"), f.dataType["low"].dataType
        low, high, sample = (_as_text(c[part], kind) for part in ("low", "high", "sample"))
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(kind.simpleString()).alias("data_type"),
            F.coalesce(F.hll_sketch_estimate(c["sketch"]), F.lit(0)).cast("double").alias("n_distinct"),
            c["n_null"].alias("n_null"), F.try_divide(c["n_null"].cast("double"), F.col("n_rows")).alias("null_frac"),
            low.alias("min_value"), high.alias("max_value"),
            F.array_distinct(F.array_compact(F.array(sample, low, high))).alias("samples")))
    return summary.select(F.inline(F.array(*rows)))


PROFILE_COLUMNS = ["column_name", "data_type", "n_distinct", "n_null", "null_frac", "min_value",
                   "max_value", "samples"]


def profile_table(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: distinct non-null values, nulls (and ``'n/a'``, ``'N/A'``, ``'NA'`` in strings),
    null fraction, min and max as text (strings by code point) and up to three sample values.

    Nulls, ranges and samples come from one wide aggregate, exact distinct counts from a second pass
    over the unpivoted (column, value) pairs. With ``approximate=True`` one pass also sketches the
    distinct values (HyperLogLog, relative standard deviation 0.8%).
    Tables of any size, including under 10 rows, are profiled.
    """
    if approximate:
        return summary_profile(column_summary(df))
    base = _profile_aggregates(df).join(_exact_distinct(df), "column_name", "left").withColumn(
        "n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0).cast("long")))
    return base.withColumn("null_frac", F.try_divide(F.col("n_null").cast("double"), F.col("_rows"))) \
        .select(*PROFILE_COLUMNS)


def null_counts(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns) with the row count."""
    if where is not None:
        df = df.filter(where)
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n{i}"))
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("n_null"))
                     for i, f in enumerate(df.schema.fields)])
    return (df.agg(*aggs, F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(rows), "n_rows"))


def _values_at_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column number ``i``: exact quartiles with linear interpolation at ``(n - 1) * q``.

    Equal values are counted first. Ranges of the sorted values then get the counts of all ranges
    before them, which shows where each quartile's neighbours lie; no task sees a whole column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x"))
                      for i, c in enumerate(columns)])
    counts = df.select(F.inline(pairs)).where("x is not null").groupBy("i", "x").agg(F.count("*").alias("n"))
    # Checkpointed, as both uses must see the same ranges.
    counts = counts.repartitionByRange("i", "x").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = counts.groupBy("i", "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("i").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("i", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("i")).alias("total"))
    inside = Window.partitionBy("i", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("upto", F.sum("n").over(inside)).join(parts, ["i", "part"])
    last = F.col("before") + F.col("upto") - 1

    def value_at(place: Column) -> Column:
        return F.max(F.when((place > last - F.col("n")) & (place <= last), F.col("x")))

    aggs = []
    for q in (25, 50, 75):
        at = (F.col("total") - 1) * F.lit(q / 100)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        aggs.append((low + (high - low) * F.max(at - F.floor(at))).alias(f"q{q}"))
    return placed.groupBy("i").agg(*aggs)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation at
    ``(n - 1) * q``) and max of each column."""
    aggs, rows = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        rows.append(F.struct(
            F.lit(i).alias("i"), F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")))
    summary = df.agg(*aggs).select(F.inline(F.array(*rows)))
    return summary.join(_values_at_quartiles(df, columns), "i", "left").select(
        "column_name", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def key_multiplicity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, largest first; the grain holds when every ``n`` is 1."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc())


def grain_check(df: DataFrame, keys: Sequence[str], of: str, name: str | None = None) -> DataFrame:
    """Keys held by more than one row: ``n_rows``, ``n_distinct_rows`` (whole rows) and the
    distinct values of ``of`` (NULL counted as one value).

    Whole rows are first collapsed with their counts (map-side), so each key's second-level
    group holds distinct rows only.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (rows.groupBy(*keys)
            .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                 (F.countDistinct(of) + F.max(F.col(of).isNull().cast("long"))).alias(name or f"n_{of}"))
            .filter(F.col("n_rows") > 1))


def cardinality_mismatch(df: DataFrame, keys: Sequence[str], a: str, b: str,
                         names: tuple[str, str] | None = None) -> DataFrame:
    """Groups whose distinct non-null counts of ``a`` and ``b`` differ."""
    na, nb = names or (f"n_{a}", f"n_{b}")
    return (df.groupBy(*keys).agg(F.countDistinct(a).alias(na), F.countDistinct(b).alias(nb))
            .filter(F.col(na) != F.col(nb)))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal. Map values are compared as sorted
    entries, since maps are not comparable."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df.select("*", *[F.array_sort(F.map_entries(m)).alias(f"_e_{m}") for m in maps])
    keys = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(keys).drop(*[f"_e_{m}" for m in maps])


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of each label (per group of ``by``); shares of a group sum to 1."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def reconcile_counts(stages: dict[str, DataFrame], where: Column | None = None) -> DataFrame:
    """Row counts of one slice across stages, one row per stage."""
    out = None
    for name, df in stages.items():
        if where is not None:
            df = df.filter(where)
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def template_coverage(template: DataFrame, predictions: DataFrame, key: str, value: str) -> DataFrame:
    """Coverage of a template's ids by predictions, from one grouping of both sides by id:
    template ids, predicted rows, template ids without a non-null prediction, predicted ids
    outside the template, and positive predictions."""
    t = template.select(key, F.lit(True).alias("_t"), F.lit(None).cast("int").alias("_v"))
    p = predictions.select(key, F.lit(False).alias("_t"), F.col(value).cast("int").alias("_v"))
    per_id = (t.unionByName(p).groupBy(key)
              .agg(F.bool_or("_t").alias("in_t"),
                   F.count_if(~F.col("_t")).alias("n_p"),
                   F.count_if(~F.col("_t") & F.col("_v").isNotNull()).alias("n_nonnull"),
                   F.count_if(~F.col("_t") & (F.col("_v") == 1)).alias("n_pos")))
    return per_id.agg(
        F.count_if("in_t").alias("n_template"),
        F.coalesce(F.sum("n_p"), F.lit(0)).cast("long").alias("n_predicted"),
        F.count_if(F.col("in_t") & (F.col("n_nonnull") == 0)).alias("n_missing"),
        F.count_if(~F.col("in_t") & (F.col("n_p") > 0)).alias("n_extra"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).cast("long").alias("n_positive"))
