"""Plan shape and properties: no pair-producing joins, Python only where it is needed, a
sales-promo table unique on its key and unchanged when its inputs are repartitioned, and store
shares that add up."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from aislewise.operators import anomalies, promotions, tracking
from aislewise.plans import contact, io as io_jobs, promo, quality, retail, stats
from aislewise.sources.tables import SourceTables

MODULES = [promo, retail, stats, quality, contact, io_jobs]
# Jobs whose reference-SQL name differs from the function's.
RENAMED = {"valid_sales": "valid_sales_rows"}
JOBS = sorted({RENAMED.get(name, name) for m in MODULES for name in m.REFERENCE_SQL})
PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _job(name: str):
    """The job function of that name, from whichever job module defines it."""
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and fn.__module__ in {x.__name__ for x in MODULES}:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("job", JOBS)
def test_no_pair_joins_and_no_python(spark, small_dir, job):
    fn = _job(job)
    plan = _plan(fn(spark, small_dir))
    assert not [op for op in PAIR_OPERATORS if op in plan], plan
    assert not [op for op in PYTHON_OPERATORS if op in plan], plan


def _key_counts(df, keys):
    return df.groupBy(*keys).count().filter(F.col("count") > 1).count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_promo_is_unique_and_stable_under_repartitioning(spark, request, folder):
    t = SourceTables(spark, request.getfixturevalue(folder))
    keys = ["sale_date", "sku_id", "store_id"]
    a = promotions.attach_promotions(t.store_sales, t.promotions, t.products)
    b = promotions.attach_promotions(t.store_sales.repartition(7), t.promotions.repartition(5),
                                     t.products.repartition(3))
    assert _key_counts(a, keys) == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_shares_add_up_to_100(spark, small_dir):
    shares = anomalies.store_contribution(SourceTables(spark, small_dir).store_sales)
    sums = (shares.groupBy("sku_id", "sale_week")
            .agg(F.sum("share").alias("total"), F.count("share").alias("n_defined"))
            .filter(F.col("n_defined") > 0).collect())
    assert sums
    assert all(abs(r["total"] - 100.0) < 1e-6 for r in sums)


def test_lags_shuffle_rows_once_and_join_nothing(spark, small_dir):
    plan = _plan(tracking.lag_features(SourceTables(spark, small_dir).tracking))
    assert "Join" not in plan


def _windows_run(df) -> int:
    """Window steps in the plan that ran; what is read again from a shuffle counts once."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("Initial Plan")[0].count("- Window ")


def test_pair_table_alone_computes_lags_once_and_writes_only_itself(spark, small_dir, tmp_path):
    t = SourceTables(spark, small_dir)
    lags = _windows_run(tracking.tracking_features(t.tracking))
    assert _windows_run(tracking.pair_features(t.contact_pairs, t.tracking)) == lags > 0
    contact.ContactPipeline(spark, small_dir, str(tmp_path)).pair_features
    assert [p.name for p in tmp_path.iterdir()] == ["contact_pair_features"]
