"""The alert decoder against a plain-Python decode of every stored document, and the flagship
weekly table (with its clean-alert and enriched stages) against SQL over those decoded alerts."""

from __future__ import annotations

import ast
import datetime as dt
import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from aislewise.plans import promo
from oracle import assert_matches

ALERT_COLUMNS = ["week", "user_id", "notification_count", "sku_id", "difference_pct", "metric",
                 "direction", "store_count"]


def decode_in_python(data_dir: str) -> tuple[pd.DataFrame, int]:
    """Every document decoded with the Python literal parser (JSON as fallback), one row per
    alert, duplicates removed; also the count of documents that do not decode."""
    rows, rejects = set(), 0
    for d in pq.read_table(Path(data_dir) / "alert_docs.parquet").to_pylist():
        value = None
        if d["data"] is not None:
            for decode in (ast.literal_eval, json.loads):
                try:
                    value = decode(d["data"])
                    break
                except (ValueError, SyntaxError):
                    continue
        if not isinstance(value, dict):
            rejects += 1
            continue
        for a in value.get("sales_alert") or []:
            own = a.get("week")
            week = dt.date.fromisoformat(own) if isinstance(own, str) else d["week"]
            rows.add((week, d["user_id"], value.get("notification_count"), a.get("sku_id"),
                      a.get("difference_pct"), a.get("metric"), a.get("direction"), a.get("store_count")))
    frame = pd.DataFrame(sorted(rows, key=repr), columns=ALERT_COLUMNS)
    for c in ("notification_count", "sku_id", "store_count"):
        frame[c] = frame[c].astype("Int64")
    frame["week"] = pd.to_datetime(frame["week"]).dt.date
    return frame, rejects


CLEAN_SQL = """
SELECT a.* FROM py_alerts a WHERE a.sku_id IS NOT NULL AND a.sku_id NOT IN (
  SELECT sku_id FROM py_alerts WHERE sku_id IS NOT NULL GROUP BY sku_id, week
  HAVING count(DISTINCT difference_pct) > 1)"""

ENRICHED_SQL = promo.PROMO_STORE_COVERAGE_SQL.replace(
    "FROM sales_promo sp JOIN g USING (sku_id, sale_week)", "").replace(
    "SELECT sp.sale_date", ", cov AS (SELECT sp.sale_date", 1) + """
    FROM sales_promo sp JOIN g USING (sku_id, sale_week)),
clean AS (""" + CLEAN_SQL + """),
corr AS (SELECT sku_id, CASE WHEN regr_sxx(s, promo_flag) * regr_syy(s, promo_flag) > 0 THEN
           greatest(-1.0, least(1.0, regr_sxy(s, promo_flag) / sqrt(regr_sxx(s, promo_flag) * regr_syy(s, promo_flag))))
         END AS promo_sales_corr
         FROM (SELECT sku_id, promo_flag, CAST(sales AS DOUBLE) AS s FROM sales_promo) GROUP BY sku_id),
enriched AS (
  SELECT cov.*, CASE WHEN EXISTS (SELECT 1 FROM clean c WHERE c.sku_id = cov.sku_id AND c.week = cov.sale_week)
                THEN 1 END AS alert_flag, corr.promo_sales_corr
  FROM cov LEFT JOIN corr USING (sku_id))
"""

WEEKLY_SQL = ENRICHED_SQL + """
, w AS (SELECT sku_id, sale_week, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
          CAST(sum(returns) AS DECIMAL(28,2)) AS returns, avg(n_selling_stores) AS n_selling_stores,
          avg(n_promo_stores) AS n_promo_stores, avg(promo_store_ratio) AS promo_store_ratio,
          avg(alert_flag) AS alert_flag, avg(promo_sales_corr) AS promo_sales_corr,
          max(promo_flag) AS promo_flag FROM enriched GROUP BY sku_id, sale_week)
SELECT *, CASE WHEN promo_flag = 1 AND alert_flag = 1 THEN 'PROMO ALERT' WHEN promo_flag = 1 THEN 'PROMO'
               WHEN alert_flag = 1 THEN 'ALERT' ELSE 'NO PROMO ALERT' END AS label,
       CAST(sales * promo_flag AS DECIMAL(28,2)) AS promo_sales,
       CAST(CASE WHEN alert_flag IS NOT NULL THEN sales END AS DECIMAL(28,2)) AS alert_sales
FROM w"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decoder_matches_python_decode(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected, n_rejects = decode_in_python(data)
    p = promo.PromoPipeline(spark, data)
    assert_matches(p.alerts, "SELECT * FROM py_alerts", data, extra={"py_alerts": expected})
    assert p.rejects.count() == n_rejects


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_flagship_stages_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    alerts, _ = decode_in_python(data)
    p = promo.PromoPipeline(spark, data)
    extra = {"py_alerts": alerts}
    assert_matches(p.clean_alerts, CLEAN_SQL, data, extra=extra)
    assert_matches(p.enriched, ENRICHED_SQL + "SELECT * FROM enriched", data, extra=extra)
    assert_matches(p.weekly, WEEKLY_SQL, data, extra=extra)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reasons_of_alerts_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    p = promo.PromoPipeline(spark, data)
    extra = {"clean_alerts": p.clean_alerts.toPandas(), "weekly": p.weekly.toPandas()}
    assert_matches(p.stockouts, promo.ALERT_STOCKOUT_WEEKLY_SQL, data, extra=extra)
    extra["stockouts"] = p.stockouts.toPandas()
    assert_matches(p.explained_alerts, promo.ALERT_EXPLANATIONS_SQL, data, extra=extra)
    assert p.explained_alerts.count() == p.clean_alerts.count()
