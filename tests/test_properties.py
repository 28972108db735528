"""Properties over generated inputs: week endings and price endings. Each generated batch runs
as one Spark job, so a few batches cover many values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aislewise.functions.dates import week_ending
from aislewise.operators import pricing

SPARK_SETTINGS = settings(max_examples=8, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])


@SPARK_SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2100, 12, 31)),
                min_size=1, max_size=60))
def test_week_ending_is_the_next_sunday(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_ending("d").alias("w")).collect():
        assert r["w"].weekday() == 6 and 0 <= (r["w"] - r["d"]).days <= 6


@SPARK_SETTINGS
@given(st.lists(st.decimals(min_value=Decimal("100.01"), max_value=Decimal("99999.99"), places=2),
                min_size=1, max_size=60))
def test_prices_over_100_round_to_endings_4_to_9(spark, prices):
    ladder = spark.createDataFrame([(Decimal("9.48"), Decimal("9.48"))],
                                   "old_price decimal(18,2), new_price decimal(18,2)")
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(18,2)")
    for r in pricing.price_endings(df, "p", ladder).collect():
        down, up = r["RND_DOWN_p"], r["RND_UP_p"]
        assert down <= r["p"] <= up
        assert int(down) % 10 >= 4 and int(up) % 10 >= 4
        assert down == int(down) and up == int(up)
