"""Sinks and sources: exact round trips, header rewriting, restartable incremental copy."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aislewise.plans import io
from aislewise.sources import sinks
from aislewise.sources.schemas import ALERTS, STORE_SALES
from aislewise.sources.tables import SourceTables
from aislewise.streaming.incremental_copy import incremental_copy


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [(dt.date(2022, 1, 2), "a,b", 1, 5, 1.5, 'say "hi"', "  padded  ", 3),
            (dt.date(2022, 1, 2), "", None, None, None, "naïve ✓", None, None),
            (None, "line\nbreak", 2, 6, -0.25, "back\\slash", "trail ", 0)]
    df = spark.createDataFrame(rows, ALERTS)
    folder = sinks.export_csv(df, f"{_scratch()}/alerts")
    back = sinks.read_csv_export(spark, folder, ALERTS)
    assert _multiset(back) == _multiset(df)


def test_safe_column_names():
    names = ["Sale Date", "SKU #", "store-id", "Vendor__ID", "Sales ($)", "LY_Units", "Load TS"]
    assert sinks.safe_column_names(names) == ["Sale_Date", "SKU_", "store_id", "Vendor_ID", "Sales_",
                                              "LY_Units", "Load_TS"]
    with pytest.raises(ValueError):
        sinks.safe_column_names(["a b", "a_b"])


def test_load_table_replaces_and_rejects_collisions(spark, small_dir):
    root = _scratch()
    src = SourceTables(spark, small_dir).store_sales
    renamed = src.toDF(*["Sale Date", "SKU #", "store-id", "Vendor__ID", "Sales ($)", "Units",
                         "Returns", "Return Units", "LY Sales", "LY_Units", "Load TS"])
    folder = sinks.export_csv(renamed, f"{root}/csv")
    for _ in range(2):
        loaded = sinks.load_table(spark, folder, "loaded_sales", f"{root}/t", schema=STORE_SALES,
                                  fmt="csv_folder")
    assert loaded.columns[:3] == ["Sale_Date", "SKU_", "store_id"]
    assert _multiset(loaded) == _multiset(src)
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        sinks.load_table(spark, clash, "clash", f"{root}/t")


def test_incremental_copy_survives_restarts(spark, small_dir):
    root = _scratch()
    src = SourceTables(spark, small_dir).store_sales
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=4)
    folder = f"{root}/source/sales.parquet"
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{root}/stage{i}")
        for f in Path(f"{root}/stage{i}").glob("*.parquet"):
            Path(folder).mkdir(parents=True, exist_ok=True)
            f.rename(Path(folder) / f"sales_{i}_{f.name}")
    first = incremental_copy(spark, f"{root}/source", "sales.parquet", STORE_SALES, f"{root}/target",
                             f"{root}/ck", max_files_per_trigger=1)
    assert first.count() == parts[0].count() + parts[1].count()
    again = incremental_copy(spark, f"{root}/source", "sales.parquet", STORE_SALES, f"{root}/target", f"{root}/ck")
    assert again.count() == first.count()
    parts[2].write.parquet(f"{root}/stage2")
    for f in Path(f"{root}/stage2").glob("*.parquet"):
        f.rename(Path(folder) / f"sales_2_{f.name}")
    final = incremental_copy(spark, f"{root}/source", "sales.parquet", STORE_SALES, f"{root}/target", f"{root}/ck")
    assert _multiset(final) == _multiset(src)


def test_materialize_marks_expiry(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    t = sinks.materialize(df, "expiring_probe", "table", 7, _scratch())
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES expiring_probe").collect()}
    created = dt.datetime.fromisoformat(props["created_at"])
    expires = dt.datetime.fromisoformat(props["expires_at"])
    assert expires - created == dt.timedelta(hours=7) and props["ttl_hours"] == "7"
    assert t.count() == 2
    again = sinks.materialize(df.limit(1), "expiring_probe", "table", 7, _scratch())
    assert again.count() == 1


def test_file_manifest_and_quick_view(spark, small_dir):
    names = {r["name"] for r in io.file_manifest(spark, small_dir).collect()}
    assert names == {"store_sales.parquet"}
    sizes = {r["name"]: r["size"] for r in sinks.file_manifest(spark, small_dir, (".parquet",)).collect()}
    assert sizes["store_sales.parquet"] == (Path(small_dir) / "store_sales.parquet").stat().st_size
    qv = io.quick_view(spark, small_dir)
    assert qv.count() == 100 and qv.select(F.max("n_rows")).first()[0] == 2525


def test_run_sql_returns_last_result(spark):
    out = sinks.run_sql(spark, ["CREATE OR REPLACE TEMP VIEW v AS SELECT 1 AS a UNION ALL SELECT 2",
                                "SELECT sum(a) AS s FROM v"])
    assert out.first()["s"] == 3
    money = spark.createDataFrame([(Decimal("1.10"),)], "m decimal(18,2)")
    assert sinks.run_sql(spark, "SELECT 1 AS one").first()[0] == 1 and money.count() == 1
