"""Quality checks and tracking features against reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislewise.operators import quality as checks
from aislewise.plans import contact, quality
from aislewise.sources.tables import SourceTables
from oracle import assert_matches

JOBS = [(quality, j) for j in sorted(quality.REFERENCE_SQL)] + \
       [(contact, j) for j in sorted(contact.REFERENCE_SQL)]
FUNCS = {"null_counts": quality.null_counts}


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, module, job, folder):
    data = request.getfixturevalue(folder)
    fn = FUNCS.get(job) or getattr(module, job)
    assert_matches(fn(spark, data), module.REFERENCE_SQL[job], data)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_profile_is_close_to_exact(spark, request, folder):
    data = request.getfixturevalue(folder)
    sales = SourceTables(spark, data).store_sales
    exact = {r["column_name"]: r for r in checks.profile_table(sales).collect()}
    approx = {r["column_name"]: r for r in checks.profile_table(sales, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        # HyperLogLog++ at 1% relative standard deviation: allow four deviations.
        assert abs(a["n_distinct"] - e["n_distinct"]) <= max(1.0, 0.04 * e["n_distinct"]), name
        assert (a["n_null"], a["min_value"], a["max_value"]) == (e["n_null"], e["min_value"], e["max_value"])


def test_summaries_of_two_loads_merge_to_the_profile_of_both(spark, odd_dir):
    promos = SourceTables(spark, odd_dir).promotions
    first = F.coalesce(F.col("promo_id") % 3, F.lit(0)) == 0
    loads = checks.column_summary(promos.filter(first)).unionByName(checks.column_summary(promos.filter(~first)))
    merged = {r.column_name: r for r in checks.summary_profile(checks.merge_summaries(loads)).collect()}
    whole = {r.column_name: r for r in checks.profile_table(promos, approximate=True).collect()}
    assert merged.keys() == whole.keys() == set(promos.columns)
    for name, r in whole.items():
        m = merged[name]
        assert (m.data_type, m.n_null, m.min_value, m.max_value) == (r.data_type, r.n_null, r.min_value, r.max_value)
        assert abs(m.n_distinct - r.n_distinct) <= 0.01 * r.n_distinct
    assert checks.profile_table(promos.limit(0), approximate=True).count() == len(promos.columns)
