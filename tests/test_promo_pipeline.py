"""The promotion pipeline's stages against reference SQL, plus its laws (row counts kept,
sales conserved) on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislewise.plans import promo
from oracle import assert_matches

SQL_JOBS = ["sales_promo_build", "sku_promo_correlation", "active_alert_users", "week_spine",
            "alert_docs_collect", "promo_store_coverage"]


@pytest.mark.parametrize("job", SQL_JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, folder):
    data = request.getfixturevalue(folder)
    df = getattr(promo, job)(spark, data)
    assert_matches(df, promo.REFERENCE_SQL[job], data)


def test_pipeline_keeps_rows_and_conserves_sales(spark, odd_dir):
    p = promo.PromoPipeline(spark, odd_dir)
    n = p.sales_promo.count()
    assert p.coverage.count() == n
    assert p.enriched.count() == n
    assert p.sales_promo.select("sale_date", "sku_id", "store_id").distinct().count() == n
    total = p.sales_promo.agg(F.sum("sales")).first()[0]
    assert p.weekly.agg(F.sum("sales")).first()[0] == total
    labels = {r[0] for r in p.weekly.select("label").distinct().collect()}
    assert labels <= {"PROMO ALERT", "PROMO", "ALERT", "NO PROMO ALERT"}


def test_reconcile_counts_stages(spark, odd_dir):
    rows = {r["stage"]: r for r in promo.reconcile_counts(spark, odd_dir).collect()}
    assert set(rows) == {"sales", "sales_promo", "coverage", "enriched", "weekly"}
    assert rows["coverage"]["n_rows"] == rows["sales_promo"]["n_rows"] == rows["enriched"]["n_rows"]
    assert rows["weekly"]["n_rows"] == rows["weekly"]["n_weeks"]
