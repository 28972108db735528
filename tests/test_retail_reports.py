"""Retail, pricing and geography jobs against reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from aislewise.plans import retail
from oracle import assert_matches

FUNCS = {"valid_sales": retail.valid_sales_rows}


@pytest.mark.parametrize("job", sorted(retail.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, folder):
    data = request.getfixturevalue(folder)
    fn = FUNCS.get(job) or getattr(retail, job)
    assert_matches(fn(spark, data), retail.REFERENCE_SQL[job], data)
