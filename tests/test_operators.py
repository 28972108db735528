"""Worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislewise.functions.dates import week_ending
from aislewise.functions.geo import haversine_m
from aislewise.operators import alerts, anomalies, geo, models, pricing, promotions, quality
from aislewise.operators import tracking
from aislewise.operators.ranking import global_rank
from aislewise.sources.schemas import PRODUCTS, PROMOTIONS, STORE_SALES

D = dt.date
TS = dt.datetime


def test_week_ending_and_spine(spark):
    df = spark.createDataFrame([(D(2022, 1, 2),), (D(2022, 1, 3),), (D(2022, 1, 8),), (None,)], "d date")
    got = [r[0] for r in df.select(week_ending("d")).collect()]
    assert got == [D(2022, 1, 2), D(2022, 1, 9), D(2022, 1, 9), None]
    spine = alerts.week_spine(spark, D(2023, 1, 11), 52).orderBy("n").collect()
    assert spine[0]["week"] == D(2023, 1, 1) and spine[-1]["week"] == D(2022, 1, 9)
    assert len({r["week"] for r in spine}) == 52
    assert all((a["week"] - b["week"]).days == 7 for a, b in zip(spine, spine[1:]))


def _sale(d, sku=1, store=1, vendor=10, sales="5.00", returns=None):
    return (d, sku, store, vendor, Decimal(sales) if sales is not None else None, 1,
            Decimal(returns) if returns is not None else None, 0, None, None, TS(2022, 3, 11))


def test_valid_sales_cases(spark):
    d = D(2022, 3, 10)
    rows = [_sale(d, sales="5", returns=None), _sale(d, sales="0", returns="0"),
            _sale(d, sales=None, returns="-2"), _sale(d, sales=None, returns="0"),
            _sale(d, sales=None, returns=None), _sale(D(2022, 1, 1), sales="7")]
    kept = promotions.valid_sales(spark.createDataFrame(rows, STORE_SALES)).collect()
    assert sorted((r["sales"], r["returns"]) for r in kept if r["sales"] is not None) == [
        (Decimal("0.00"), Decimal("0.00")), (Decimal("5.00"), None)]
    assert sum(1 for r in kept if r["sales"] is None) == 1


def _promo(pid, pct, begin, end, eff_end, deleted=False, sku=1, store=1):
    return (pid, sku, store, Decimal("9.99"), "n", "t", "s", "d", begin, end, begin, eff_end,
            begin, Decimal("1.00"), pct, Decimal("9.99"), False, deleted, None)


def _attach(spark, sales, promos):
    prods = spark.createDataFrame([(1, "OLD", D(2020, 1, 1), "c", 1, 1, 1, 1, 1, 1),
                                   (1, "NEW", D(2021, 1, 1), "c", 1, 1, 1, 1, 1, 1)], PRODUCTS)
    return promotions.attach_promotions(spark.createDataFrame(sales, STORE_SALES),
                                        spark.createDataFrame(promos, PROMOTIONS), prods).collect()


def test_promotion_match_cases(spark):
    d = D(2022, 3, 10)
    day = TS(2022, 3, 10)
    wide = (TS(2022, 3, 1), TS(2022, 3, 20), TS(2022, 3, 20))
    none = _attach(spark, [_sale(d)], [_promo(1, 10.0, TS(2022, 4, 1), TS(2022, 4, 5), TS(2022, 4, 5))])
    assert [(r["promo_flag"], r["sku_desc"]) for r in none] == [(0, None)]
    best = _attach(spark, [_sale(d)], [_promo(1, 10.0, *wide), _promo(2, 25.0, *wide)])
    assert [(r["promo_id"], r["markdown_pct"], r["sku_desc"]) for r in best] == [(2, 25.0, "NEW")]
    ends = _attach(spark, [_sale(d)], [_promo(1, 5.0, TS(2022, 3, 1), day, day)])
    assert ends[0]["promo_flag"] == 1
    late = _attach(spark, [_sale(d)], [_promo(1, 5.0, TS(2022, 3, 10, 8), TS(2022, 3, 20), TS(2022, 3, 20))])
    assert late[0]["promo_flag"] == 0
    eff = _attach(spark, [_sale(d)], [_promo(1, 5.0, TS(2022, 3, 1), TS(2022, 3, 20), TS(2022, 3, 9))])
    assert eff[0]["promo_flag"] == 0
    gone = _attach(spark, [_sale(d)], [_promo(1, 5.0, *wide, deleted=True)])
    assert gone == []
    mixed = _attach(spark, [_sale(d)], [_promo(1, 50.0, *wide, deleted=True), _promo(2, 5.0, *wide, deleted=None)])
    assert [r["promo_id"] for r in mixed] == [2]
    vendors = _attach(spark, [_sale(d, vendor=12), _sale(d, vendor=11), _sale(d, vendor=11)], [])
    assert [(r["vendor_id"], r["promo_flag"]) for r in vendors] == [(11, 0)]
    ties = _attach(spark, [_sale(d)], [_promo(7, 20.0, *wide), _promo(3, 20.0, *wide), _promo(9, None, *wide)])
    assert [r["promo_id"] for r in ties] == [3]
    backwards = _attach(spark, [_sale(d)], [_promo(1, 5.0, TS(2022, 3, 20), TS(2022, 3, 1), None)])
    assert backwards[0]["promo_flag"] == 0


def test_drop_ambiguous_alerts(spark):
    w1, w2 = D(2022, 1, 2), D(2022, 1, 9)
    rows = [(w1, "u", 1, 1, 10.0, "m", "UP", 1), (w1, "u", 1, 1, 12.0, "m", "UP", 1),
            (w2, "u", 1, 1, 5.0, "m", "UP", 1), (w1, "u", 1, 2, 7.0, "m", "UP", 1),
            (w1, "v", 1, 2, 7.0, "m", "UP", 1), (w1, "u", 1, None, 3.0, "m", "UP", 1),
            (w1, "u", 1, 3, None, "m", "UP", 1), (w1, "u", 1, 3, 4.0, "m", "UP", 1)]
    df = spark.createDataFrame(rows, "week date, user_id string, notification_count long, sku_id long, "
                                     "difference_pct double, metric string, direction string, store_count long")
    kept = alerts.drop_ambiguous_alerts(df).collect()
    assert sorted(r["sku_id"] for r in kept) == [2, 2, 3, 3]


def test_parse_alerts_decodes_literals_and_keeps_rejects(spark):
    # Made-up alert documents for the test: Python-literal, JSON, truncated and empty ones.
    docs = [
        (D(2022, 1, 2), "u1", "{'notification_count': 2, 'sales_alert': [{'sku_id': 5, 'difference_pct': 1.5, "
                              "'metric': 'SALES', 'direction': 'UP', 'store_count': 3, 'note': None, 'flag': True}]}"),
        (D(2022, 1, 2), "u2", '{"notification_count": null, "sales_alert": [{"sku_id": 6, "difference_pct": -2.0, '
                              '"metric": "RETURNS", "direction": "DOWN", "store_count": 1, "week": "2021-12-26"}]}'),
        (D(2022, 1, 2), "u2", '{"notification_count": null, "sales_alert": [{"sku_id": 6, "difference_pct": -2.0, '
                              '"metric": "RETURNS", "direction": "DOWN", "store_count": 1, "week": "2021-12-26"}]}'),
        (D(2022, 1, 9), "u3", "{'notification_count': 0, 'sales_alert': []}"),
        (D(2022, 1, 9), "u4", "{'notification_count': 4, 'sales_al"),
        (D(2022, 1, 9), "u5", None),
        (D(2022, 1, 9), "u6", "{'notification_count': 1, 'sales_alert': [{'sku_id': 7, 'metric': \"O'Neil\"}]}"),
    ]
    raw = spark.createDataFrame(docs, "week date, user_id string, data string")
    parsed, rejects = alerts.parse_alerts(raw)
    got = sorted(parsed.collect(), key=lambda r: r["user_id"])
    assert [(r["user_id"], r["week"], r["notification_count"], r["sku_id"]) for r in got] == [
        ("u1", D(2022, 1, 2), 2, 5), ("u2", D(2021, 12, 26), None, 6), ("u6", D(2022, 1, 9), 1, 7)]
    assert got[2]["metric"] == "O'Neil"
    assert sorted(r["user_id"] for r in rejects.collect()) == ["u4", "u5"]


def test_store_contribution_worked_case(spark):
    def rows(week_units):
        out = []
        for week, per_store in week_units.items():
            for store, units in per_store.items():
                out.append(_sale(week, sku=9, store=store)[:5] + (units,) + _sale(week)[6:])
        return out
    w0, w1, w2 = D(2022, 1, 2), D(2022, 1, 9), D(2022, 1, 16)
    data = rows({w0: {1: 10, 2: 10, 3: 10}, w1: {1: 20, 2: 20, 3: 20}, w2: {1: 50, 2: 30, 3: 15}})
    out = anomalies.store_contribution(spark.createDataFrame(data, STORE_SALES)).filter(
        F.col("sale_week") == w2).collect()
    shares = {r["store_id"]: r["share"] for r in out}
    assert set(shares) == {1, 2} and math.isclose(shares[1], 75.0) and math.isclose(shares[2], 25.0)
    assert {r["run"] for r in out} == {3}
    one = rows({w0: {1: 10}, w1: {1: 5}, w2: {1: 9}})
    assert anomalies.store_contribution(spark.createDataFrame(one, STORE_SALES)).count() == 0


@pytest.mark.parametrize("price,down,up", [
    ("9.50", "9.48", "9.98"), ("50.00", None, None), ("100.00", "100.00", "100.00"),
    ("102.50", "99.00", "104.00"), ("105.20", "105.00", "106.00"), ("109.50", "109.00", "114.00"),
    ("9.98", "9.98", "9.98"), (None, None, None)])
def test_price_endings_worked_cases(spark, price, down, up):
    ladder = spark.createDataFrame([(Decimal("9.48"), Decimal("9.48")), (Decimal("9.50"), Decimal("9.48")),
                                    (Decimal("9.98"), Decimal("9.98"))], "old_price decimal(18,2), new_price decimal(18,2)")
    df = spark.createDataFrame([(Decimal(price) if price else None,)], "p decimal(18,2)")
    r = pricing.price_endings(df, "p", ladder).first()
    dec = lambda v: Decimal(v) if v is not None else None
    assert (r["RND_DOWN_p"], r["RND_UP_p"]) == (dec(down), dec(up))


def test_round_up_finds_the_next_ladder_price(spark):
    steps = [Decimal("0.48"), Decimal("0.98"), Decimal("3.48"), Decimal("3.98"), Decimal("41.98")]
    ladder = spark.createDataFrame([(s, s) for s in steps], "old_price decimal(18,2), new_price decimal(18,2)")
    prices = [Decimal(c) / 100 for c in (1, 48, 49, 98, 99, 100, 250, 348, 349, 399, 3999, 4198, 4199, 9999)]
    df = spark.createDataFrame([(p,) for p in prices], "p decimal(18,2)")
    plan = pricing.price_endings(df, "p", ladder)
    assert {r.p: r.RND_UP_p for r in plan.collect()} == {p: min((s for s in steps if s >= p), default=None) for p in prices}


def test_price_endings_raw_price_quirk_and_no_direction(spark):
    ladder = spark.createDataFrame([], "old_price decimal(18,2), new_price decimal(18,2)")
    df = spark.createDataFrame([(103.996,)], "p double")
    r = pricing.price_endings(df, "p", ladder).first()
    assert (float(r["RND_DOWN_p"]), float(r["RND_UP_p"])) == (103.0, 104.0)
    with pytest.raises(ValueError):
        pricing.price_endings(df, "p", ladder, down=False, up=False)


def _track(gp, e, step, speed, direction=0.0):
    return (gp, e, step, TS(2022, 1, 1), "WR", 1, 1.0 * step, 0.0, speed, 0.1, direction, 0.0, 0.0, 0.0)


TRACK_DDL = ("game_play string, entity_id string, step int, datetime timestamp, position string, "
             "jersey_number int, x_position double, y_position double, speed double, distance double, "
             "direction double, orientation double, acceleration double, sa double")


def test_lags_follow_rows_not_steps(spark):
    rows = [_track("1_000001", "7", 10, 4.0, 10.0), _track("1_000001", "7", 1, 1.0),
            _track("1_000001", "7", 2, 2.0, 350.0), _track("1_000001", "7", 2, 2.0, 350.0)]
    feats = tracking.tracking_features(spark.createDataFrame(rows, TRACK_DDL))
    r = {x["step"]: x for x in feats.collect()}
    assert len(r) == 3
    assert (r[10]["speed_lag1"], r[10]["speed_lag2"]) == (2.0, 1.0)
    assert (r[10]["speed_d1"], r[10]["speed_d2"]) == (2.0, 1.0)
    assert r[10]["direction_d1"] == -340.0
    assert r[1]["speed_lag1"] is None and r[2]["speed_d2"] is None


def test_lags_of_a_dominant_trajectory_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    # One long trajectory (most rows, steps with gaps) beside short ones and a NULL step.
    steps = sorted(rnd.sample(range(1, 20000), 3000))
    rows = [_track("9_000001", "1", st, float(i)) for i, st in enumerate(steps)]
    for e in ("2", "3"):
        rows += [_track("9_000001", e, st, float(st)) for st in (5, 3, 8)]
    rows.append(("9_000002", "4", None) + _track("9_000002", "4", 0, 7.0)[3:])
    rows.append(_track("9_000002", "4", 1, 8.0))
    df = spark.createDataFrame(rows, TRACK_DDL).repartition(6)
    expected = {}
    for key in {(r[0], r[1]) for r in rows}:
        track = sorted((r for r in rows if (r[0], r[1]) == key),
                       key=lambda r: (r[2] is not None, r[2] or 0))
        for i, r in enumerate(track):
            expected[(r[1], r[2])] = (track[i - 1][8] if i >= 1 else None,
                                      track[i - 2][8] if i >= 2 else None)
    # Blocks of one step, of a few rows with empty ones between, and one that holds everything.
    for block_steps in (1, 13, 700, tracking.BLOCK_STEPS):
        lagged = tracking.lag_features(df, block_steps=block_steps)
        found = [((r["entity_id"], r["step"]), (r["speed_lag1"], r["speed_lag2"])) for r in lagged.collect()]
        assert len(found) == len(rows) and dict(found) == expected


def test_split_pair_id(spark):
    df = spark.createDataFrame([("7_000042_5_11_G",), ("7_000042_x_11_12",)], "contact_id string")
    rows = tracking.split_pair_id(df).orderBy("contact_id").collect()
    assert tuple(rows[0])[1:] == ("7_000042", 5, "11", "G", True)
    assert rows[1]["step"] is None and rows[1]["is_ground"] is False


def test_nearest_site_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    stores = [(i, 1, "m", 1, 1, 1, "d", 1, "o", "c", "OPEN" if i % 5 else "CLOSED STORES",
               rnd.uniform(25, 49), rnd.uniform(-124, -67)) for i in range(1, 120)]
    stores.append((500, 1, "m", 1, 1, 1, "d", 1, "o", "c", None, 40.0, -100.0))
    from aislewise.sources.schemas import STORES
    st = spark.createDataFrame(stores, STORES)
    regions = spark.createDataFrame(
        [(f"g{i}", rnd.uniform(20, 52), rnd.uniform(-130, -60), "POLY") for i in range(60)] +
        [("gnull", None, -100.0, "POLY")], "geo_id string, lat double, lon double, shape string")
    a = {r["geo_id"]: (r["store_id"], r["distance_m"]) for r in regions.alias("g").where("lat is not null").join(
        geo.open_stores(st).select("store_id", F.col("lat").alias("slat"), F.col("lon").alias("slon")))
        .groupBy("geo_id").agg(F.min(F.struct(haversine_m(F.col("lat"), F.col("lon"), F.col("slat"), F.col("slon"))
                                              .alias("distance_m"), "store_id")).alias("m"))
        .select("geo_id", "m.*").collect()}
    b = {r["geo_id"]: (r["store_id"], r["distance_m"]) for r in geo.nearest_site(regions, st).collect()}
    c = {r["geo_id"]: (r["store_id"], r["distance_m"])
         for r in geo.nearest_site(regions, st, chunk_sites=3).collect()}
    assert c.keys() == a.keys()
    for k in a:
        assert a[k][0] == c[k][0] and math.isclose(a[k][1], c[k][1])
    assert a.keys() == b.keys() and "gnull" not in a and len(a) == 60
    for k in a:
        assert a[k][0] == b[k][0] and math.isclose(a[k][1], b[k][1])
    assert all(s % 5 and s != 500 for s, _ in a.values())


def test_nearest_site_around_the_globe(spark):
    import random
    rnd = random.Random(8)
    lons = [-180.0, -179.99, 179.99, 180.0, -90.0, -89.999, 0.0, 90.0]
    lats = [-90.0, -89.99, 89.99, 90.0, 0.0, 30.0, 30.001]
    places = [(la, lo) for la in lats for lo in lons] + [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(80)]
    from aislewise.sources.schemas import STORES
    stores = [(i, 1, "m", 1, 1, 1, "d", 1, "o", "c", "OPEN", rnd.uniform(-90, 90), rnd.uniform(-180, 180))
              for i in range(60)] + [(100 + i, 1, "m", 1, 1, 1, "d", 1, "o", "c", "OPEN", 30.0005, lo)
                                     for i, lo in enumerate((-90.001, 179.995, -179.995, -179.995))]
    regions = spark.createDataFrame([(f"g{i}", *p) for i, p in enumerate(places)], "geo_id string, lat double, lon double")

    def arc(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(min(1, h)))

    for table in (stores, stores[:1]):
        found = {r.geo_id: r for r in geo.nearest_site(regions, spark.createDataFrame(table, STORES)).collect()}
        assert len(found) == len(places)
        for i, p in enumerate(places):
            best = min(arc(*p, s[11], s[12]) for s in table)
            r = found[f"g{i}"]
            assert math.isclose(r.distance_m, best, abs_tol=0.01, rel_tol=1e-9)
            assert math.isclose(arc(*p, *next(s[11:] for s in table if s[0] == r.store_id)), best, abs_tol=0.01)
        assert 103 not in {r.store_id for r in found.values()}  # as far as store 102
    assert geo.nearest_site(regions, spark.createDataFrame([], STORES)).count() == 0


def test_global_rank_matches_sorted_order(spark):
    import random
    rnd = random.Random(3)
    rows = [(i, rnd.choice([0.1, 0.2, 0.3, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, p double").repartition(7)
    ranked = global_rank(df, [F.col("p").desc_nulls_last(), F.col("id").asc()], "r").collect()
    expected = sorted(rows, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["r"])] == [t[0] for t in expected]


def test_cumulative_gain_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = [(f"c{i:03d}", rnd.randint(0, 1), rnd.choice([0.1, 0.5, 0.9, rnd.random()])) for i in range(137)]
    df = spark.createDataFrame(rows, "contact_id string, label int, probability double")
    got = {(r["class"], r["k"]): r["gain"] for r in models.cumulative_gain(df).collect()}
    n = len(rows)
    for cls in (0, 1):
        key = (lambda t: (-t[2], t[0])) if cls == 1 else (lambda t: (-(1.0 - t[2]), t[0]))
        ordered = sorted(rows, key=key)
        total = sum(1 for t in rows if t[1] == cls)
        for k in range(1, 101):
            top = ordered[:math.ceil(k * n / 100)]
            assert math.isclose(got[(cls, k)], sum(1 for t in top if t[1] == cls) / total)


def test_fill_template_rejects_duplicates_and_keeps_missing(spark):
    tmpl = spark.createDataFrame([("a",), ("b",), ("b",)], "contact_id string")
    preds = spark.createDataFrame([("a", 1), ("z", 0)], "contact_id string, contact int")
    filled = {r[0]: r[1] for r in models.fill_template(tmpl, preds).collect()}
    assert filled == {"a": 1, "b": None}
    cov = quality.template_coverage(tmpl, preds, "contact_id", "contact").first()
    assert (cov["n_template"], cov["n_predicted"], cov["n_missing"], cov["n_extra"], cov["n_positive"]) == (2, 2, 1, 1, 1)
    dup = spark.createDataFrame([("a", 1), ("a", 0)], "contact_id string, contact int")
    with pytest.raises(ValueError):
        models.fill_template(tmpl, dup)


def test_table_check_counts_tuples(spark):
    df = spark.createDataFrame([(1, 23, 1.004), (12, 3, 2.0), (12, 3, None), (None, 3, 1.0)],
                               "a long, b long, s double")
    r = quality.table_check(df, distinct=["a", ["a", "b"]], sums=["s"], names=["a", "ab"]).first()
    assert (r["num_obs"], r["cntdst_a"], r["cntdst_ab"]) == (4, 2, 2)
    assert math.isclose(r["sum_s"], 4.0)


def test_profile_small_table(spark):
    df = spark.createDataFrame([("n/a", 1.5, D(2022, 1, 1)), ("NA", None, None), ("x", 2.5, D(2022, 1, 3)),
                                (None, 2.5, None)], "s string, v double, d date")
    prof = {r["column_name"]: r for r in quality.profile_table(df).collect()}
    assert (prof["s"]["n_null"], prof["s"]["n_distinct"]) == (3, 3)
    assert (prof["s"]["min_value"], prof["s"]["max_value"]) == ("NA", "x")
    assert (prof["v"]["n_null"], prof["v"]["n_distinct"], prof["v"]["null_frac"]) == (1, 2, 0.25)
    assert prof["d"]["min_value"] == "2022-01-01" and 1 <= len(prof["d"]["samples"]) <= 3
    approx = {r["column_name"]: r["n_distinct"] for r in quality.profile_table(df, approximate=True).collect()}
    assert approx == {"s": 3.0, "v": 2.0, "d": 2.0}


def test_dedupe_rows_with_maps(spark):
    df = spark.createDataFrame([(1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}), (1, None), (1, None)],
                               "k int, m map<string,int>")
    assert quality.dedupe_rows(df).count() == 2


def test_train_test_split_is_by_key(spark):
    import hashlib
    df = spark.createDataFrame([(f"g{i % 13}", i) for i in range(200)], "game_play string, i int")
    out = models.train_test_split(df).collect()
    for r in out:
        h = int(hashlib.md5(f"0:{r['game_play']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["split"] == ("test" if h < 0.2 else "train")


def test_sales_conservation_check(spark):
    a = spark.createDataFrame([(1, Decimal("1.50")), (2, None)], "k int, sales decimal(18,2)")
    b = spark.createDataFrame([(1, Decimal("1.50"))], "k int, sales decimal(18,2)")
    promotions.check_sales_conserved(a, b)
    with pytest.raises(AssertionError):
        promotions.check_sales_conserved(a, b.union(b))
