"""Cases that real exports bring: broken documents, open-ended promotions, other time zones."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aislewise.operators import alerts, promotions, quality, retail
from aislewise.plans import io
from aislewise.sources import sinks
from aislewise.sources.schemas import INVENTORY, PRODUCTS, PROMOTIONS, STORE_SALES
from aislewise.sources.tables import read_file, read_table
from aislewise.streaming.incremental_copy import incremental_copy

GOOD = "{'notification_count': 1, 'sales_alert': [{'sku_id': 7, 'difference_pct': 1.5}]}"


# Deliberately broken documents, made up for the test.
@pytest.mark.parametrize("text", [GOOD + " xyz", GOOD + "}", GOOD + GOOD, GOOD[:-3], "", "[1]", "null",
                                  GOOD + ", 'x': 2", GOOD + ", 'd': {'sales_alert': []}",
                                  GOOD + ", " + GOOD])
def test_a_document_with_anything_after_it_is_rejected(spark, text):
    raw = spark.createDataFrame([(dt.date(2022, 1, 2), "u", text)], "week date, user_id string, data string")
    found, rejects = alerts.parse_alerts(raw)
    assert found.count() == 0 and rejects.count() == 1


def test_one_odd_value_does_not_cost_the_other_alerts(spark):
    text = ("{'notification_count': True, 'sales_alert': [{'sku_id': 5.0, 'difference_pct': '1.5'}, "
            "{'sku_id': '6', 'difference_pct': None, 'store_count': True}, {'sku_id': 'x', 'difference_pct': 2}]}")
    raw = spark.createDataFrame([(dt.date(2022, 1, 2), "u", text)], "week date, user_id string, data string")
    found, rejects = alerts.parse_alerts(raw)
    assert rejects.count() == 0
    assert {(r.sku_id, r.difference_pct, r.store_count, r.notification_count) for r in found.collect()} == {
        (5, 1.5, None, None), (6, None, None, None), (None, 2.0, None, None)}


def test_reports_do_not_depend_on_the_machines_time_zone(small_dir):
    code = ("import sys\nfrom aislewise.session import get_session\nfrom aislewise.plans import retail\n"
            "s = get_session(master='local[2]')\n"
            "print('rows', *[f(s, sys.argv[1]).count() for f in (retail.assortment_snapshot, "
            "retail.current_store_price, retail.active_promotions, retail.top_priced_products)])")
    found = []
    for zone in ("UTC", "America/New_York"):
        run = subprocess.run([sys.executable, "-c", code, small_dir], capture_output=True, text=True, check=True,
                             cwd=Path(__file__).resolve().parents[1], env=os.environ | {"TZ": zone})
        found.append(next(line for line in run.stdout.splitlines() if line.startswith("rows")))
    assert found[0] == found[1] and found[0] != "rows 0 0 0 0"


def test_long_promotion_has_a_row_per_64_days_with_sales(spark):
    sales = spark.createDataFrame(
        [(dt.date(2022, 3, d), 1, 1, 1, Decimal(5), 1, None, None, None, None, dt.datetime(2022, 4, 1)) for d in (1, 9)],
        STORE_SALES)
    row = {f.name: None for f in PROMOTIONS.fields} | {
        "promo_id": 3, "sku_id": 1, "store_id": 1, "begin_ts": dt.datetime(2022, 3, 5), "deleted": False,
        "end_ts": dt.datetime(9999, 12, 31), "eff_end_ts": dt.datetime(9999, 12, 31), "markdown_pct": 10.0}
    promos = spark.createDataFrame([tuple(row[f.name] for f in PROMOTIONS.fields)], PROMOTIONS)
    found = promotions.attach_promotions(sales, promos, spark.createDataFrame([], PRODUCTS)).collect()
    assert {(r.sale_date.day, r.promo_flag) for r in found} == {(1, 0), (9, 1)}
    assert promotions._promotion_ranges(promos, F.lit(dt.date(2022, 3, 9))).count() == 1
    assert promotions._promotion_ranges(promos, F.lit(dt.date(2032, 3, 5))).count() == 58


def test_incremental_copy_job_resumes_over_a_folder_of_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales = read_file(spark, f"{small_dir}/store_sales.parquet", schema=STORE_SALES)
    first, second = sales.randomSplit([1.0, 1.0], seed=2)
    first.write.parquet(f"{folder}/store_sales.parquet")
    first.limit(1).write.parquet(f"{folder}/store_sales_old.parquet")
    assert io.sales_incremental_copy(spark, folder).count() == first.count()
    second.write.mode("append").parquet(f"{folder}/store_sales.parquet")
    copied = io.sales_incremental_copy(spark, folder)
    assert copied.exceptAll(sales).count() == 0 and copied.count() == sales.count()


def test_incremental_copy_job_follows_replaced_and_late_old_files(spark, small_dir):
    folder, stage = (Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    sales = read_file(spark, f"{small_dir}/store_sales.parquet", schema=STORE_SALES)
    parts = []
    for k, rows in enumerate((sales.limit(10), sales)):
        rows.coalesce(1).write.parquet(f"{stage}/{k}")
        parts.append(next((stage / str(k)).glob("*.parquet")).read_bytes())
    table = folder / "store_sales.parquet"
    for part, n in zip(parts, (10, sales.count())):
        table.write_bytes(part)
        assert io.sales_incremental_copy(spark, str(folder)).count() == n
    assert io.sales_incremental_copy(spark, str(folder)).exceptAll(sales).isEmpty()

    late = stage / "late" / "store_sales.parquet"
    late.mkdir(parents=True)
    for k, age_days in enumerate((0, 30)):
        (late / f"{k}.parquet").write_bytes(parts[0])
        os.utime(late / f"{k}.parquet", (1.7e9 - age_days * 86400,) * 2)
        assert io.sales_incremental_copy(spark, str(late.parent)).count() == 10 * (k + 1)


def test_incomplete_copy_is_an_error(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(TimeoutError):
        incremental_copy(spark, small_dir, "store_sales.parquet", STORE_SALES, f"{root}/t", f"{root}/c", timeout_s=0.001)


def test_quartiles_of_skewed_and_missing_values(spark):
    values = [None, 5.0, 1.0, 1.0, 1.0, 2.0, 10.0, -3.0]
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double")
    found = {r.column_name: r for r in quality.describe_numeric(df, ["x", "y"]).collect()}
    assert (found["x"].q25, found["x"].q50, found["x"].q75) == (1.0, 1.0, 3.5)
    assert found["y"].n == 0 and found["y"].q50 is None


def test_on_order_ratio_is_the_mean_of_row_ratios(spark):
    day = dt.date(2022, 5, 1)
    rows = [(day, 1, 1, 10, 5), (day, 1, 2, 2, 4), (day, 1, 3, 0, 9), (day, 1, 4, None, 9), (day, 2, 1, 0, 1)]
    found = {r.sku_id: r.on_order_ratio for r in retail.on_order_ratio(spark.createDataFrame(rows, INVENTORY)).collect()}
    assert found == {1: 1.25, 2: None}


def test_preview_and_readers(spark, small_dir):
    path = f"{small_dir}/stores.parquet"
    stores = read_file(spark, path)
    empty = sinks.quick_view(stores.limit(0)).collect()
    assert [r.n_rows for r in empty] == [0] and empty[0].store_id is None
    assert {r.n_rows for r in sinks.quick_view(stores, 3).collect()} == {stores.count()}
    stores.createOrReplaceTempView("stores_for_reading")
    assert read_table(spark, "stores_for_reading", ["store_id"]).columns == ["store_id"]


def test_weekly_table_answers(spark):
    week = dt.date(2022, 1, 2)
    weekly = spark.createDataFrame(
        [(week, 1, 1, "PROMO ALERT", 10.0), (week, 2, 0, "ALERT", 5.0), (week, 3, 1, "PROMO", 1.0),
         (dt.date(2022, 1, 9), 1, 1, "PROMO", 2.0)],
        "sale_week date, sku_id long, promo_flag int, label string, sales double")
    shares = {r.sale_week: r for r in promotions.alert_promo_share(weekly).collect()}
    first, second = shares[week], shares[dt.date(2022, 1, 9)]
    assert (first.n_alerts, first.alert_promo_share, first.n_others, first.other_promo_share) == (2, 0.5, 1, 1.0)
    assert (first.alert_sales, first.promo_alert_sales) == (15, 10)
    assert (second.n_alerts, second.alert_promo_share, second.alert_sales) == (0, None, None)
    weeks = {(r.sku_id, r.promo_flag): r.n_weeks for r in promotions.promo_weeks_by_sku(weekly).collect()}
    assert weeks == {(1, 1): 2, (2, 0): 1, (3, 1): 1}
