"""Promotion statistics against reference SQL, and the t-test on a worked case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aislewise.operators import moments, promotions
from aislewise.operators.stats import sample_by_key, two_sample_ttest
from aislewise.plans import retail, stats
from aislewise.sources.tables import SourceTables
from oracle import assert_matches


@pytest.mark.parametrize("job", sorted(stats.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, folder):
    data = request.getfixturevalue(folder)
    fn = getattr(stats, job, None) or getattr(retail, job)
    assert_matches(fn(spark, data), stats.REFERENCE_SQL[job], data)


def test_ttest_worked_case(spark):
    df = spark.createDataFrame(
        [(1, 3.0), (2, 5.0), (3, 8.0), (None, 1.0), (None, 2.0), (None, 4.0), (None, None)],
        "promo_id long, sales double")
    r = two_sample_ttest(df, "sales").first()
    assert (r["n_promo"], r["n_other"], r["df"]) == (3, 3, 4)
    assert math.isclose(r["t_stat"], 1.765045, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.152317, abs_tol=1e-6)


def _t_two_sided_p(t: float, df: int, steps: int = 20000) -> float:
    """1 - 2 * integral of the Student-t density over [0, |t|] (Simpson's rule)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    f = lambda x: c * (1 + x * x / df) ** (-(df + 1) / 2)
    h = abs(t) / steps
    area = f(0) + f(abs(t)) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return 1 - 2 * area * h / 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ttest_job_matches_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    from aislewise.plans.promo import sales_promo_build
    rows = sales_promo_build(spark, data).select("promo_id", "sales").collect()
    groups = {1: [], 0: []}
    for r in rows:
        if r["sales"] is not None:
            groups[1 if r["promo_id"] is not None else 0].append(float(r["sales"]))
    got = stats.promo_ttest(spark, data).first()
    a, b = groups[1], groups[0]
    assert (got["n_promo"], got["n_other"]) == (len(a), len(b))
    dof = len(a) + len(b) - 2
    if len(a) < 2 or len(b) < 2:
        return
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    s2 = ((len(a) - 1) * va + (len(b) - 1) * vb) / dof
    t = (ma - mb) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    assert math.isclose(got["mean_promo"], ma, rel_tol=1e-9)
    assert math.isclose(got["t_stat"], t, rel_tol=1e-6) and got["df"] == dof
    assert math.isclose(got["p_value"], _t_two_sided_p(t, dof), abs_tol=1e-6)


def test_ttest_constant_groups_give_null(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0), (None, 2.0)], "promo_id long, sales double")
    r = two_sample_ttest(df, "sales").first()
    assert r["t_stat"] is None and r["p_value"] is None


def test_sample_by_key_matches_brute_force(spark):
    import hashlib
    rows = [(k % 997, k) for k in range(5000)]
    df = spark.createDataFrame(rows, "key long, v long")
    for n in (0, 1, 10, 300, 997, 5000):
        got = {r[0] for r in sample_by_key(df, "key", n, seed=3, prefix_digits=2).select("key").distinct().collect()}
        keys = sorted({k for k, _ in rows}, key=lambda k: (hashlib.md5(f"3:{k}".encode()).hexdigest(), k))
        assert got == set(keys[:n])
    full = sample_by_key(df, "key", 10, seed=3, prefix_digits=2)
    taken = {r[0] for r in full.select("key").distinct().collect()}
    assert full.count() == sum(1 for k, _ in rows if k in taken)


def test_statistics_updated_by_load_equal_a_full_run(spark, odd_dir, tmp_path):
    t = SourceTables(spark, odd_dir)
    sales, rest = t.store_sales, (t.promotions, t.products)
    early = sales.filter(F.col("load_ts") < F.lit(dt.datetime(2023, 1, 15)))
    root = str(tmp_path / "kept")
    moments.refresh_moments(early, *rest, root)
    days = early.select("sale_date").distinct().count()
    kept = moments.refresh_moments(sales, *rest, root)
    new, = (r.folder for r in spark.read.parquet(f"{root}/progress").collect() if r.run == 2)
    late = sales.filter(F.col("load_ts") >= F.lit(dt.datetime(2023, 1, 15))).select("sale_date").distinct()
    recomputed = spark.read.parquet(f"{root}/{new}").select("sale_date").distinct()
    assert recomputed.exceptAll(late).count() == 0 < recomputed.count() < days

    full = moments.promo_moments(promotions.attach_promotions(sales, *rest)).select(kept.columns)
    assert rounded(kept) == rounded(full)
    assert rounded(moments.refresh_moments(sales, *rest, root)) == rounded(full)
    test = two_sample_ttest(promotions.attach_promotions(sales, *rest)).first()
    assert tuple(moments.promotion_ttest(kept).first()) == pytest.approx(tuple(test), rel=1e-9)
    # Sales that were counted and then disappeared: everything is built anew.
    fewer = early.filter("sku_id % 2 = 0")
    anew = moments.refresh_moments(fewer, *rest, root)
    assert rounded(anew) == rounded(moments.promo_moments(promotions.attach_promotions(fewer, *rest)).select(anew.columns))


def rounded(df) -> list:
    return sorted((tuple(f"{v:.6g}" if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
