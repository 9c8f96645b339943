"""Market-wide figures against plain Python over the stored layers they start from."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow.operators import features as feat
from tickflow.operators import market
from tickflow.plans import batch
from tickflow.plans import market as jobs

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_price(p):
    return p is not None and 0 < p < math.inf


def silver_rows(spark, tables):
    return [r for r in batch.bronze_to_silver(spark, tables).collect() if r.last_updated is not None]


def close(a, b):
    return a == b or (a is not None and b is not None and (math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)))


def test_movers(spark, tables):
    ticks = defaultdict(dict)
    for r in silver_rows(spark, tables):
        if r.id and is_price(r.current_price):
            ticks[r.id][r.last_updated] = r.current_price
    expected = {}
    for asset, prices in ticks.items():
        last = max(prices)
        base = max((t for t in prices if 24 * HOUR <= last - t < 48 * HOUR), default=None)
        if base:
            expected[asset] = (last, prices[last], base, prices[base], (prices[last] - prices[base]) / prices[base] * 100)
    got = jobs.market_movers_24h(spark, tables).collect()
    assert {r.id: tuple(r)[1:6] for r in got} == expected
    assert {r.id: r.place for r in got} == {a: 1 + sum(o[4] > e[4] for o in expected.values()) for a, e in expected.items()}


def test_equal_rows_share_a_place_over_all_tasks(spark):
    values = [5, 2, 2, -1] + [i % 100 for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = market.market_place(spark.createDataFrame([(float(v), "x") for v in values], "v double, place_of string"), "v").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(values, reverse=True)
    assert sorted((r.v, r.place) for r in got) == sorted((float(v), ordered.index(v) + 1) for v in values)
    assert market.market_place(spark.createDataFrame([], "v double"), "v").count() == 0


def test_feed_latency_names_lags_near_their_position(spark, tables):
    bronze = batch.bronze_plan(batch.open_tables(spark, tables))
    first = defaultdict(lambda: [None, None])
    typed = bronze.select("id", market.parse_event_time("last_updated").alias("t"), F.to_timestamp("kafka_timestamp").alias("k"), F.to_timestamp("ingested_at").alias("l"))
    for r in typed.where("t is not null").collect():
        times = first[r.id, r.t]
        for i, v in enumerate((r.k, r.l)):
            times[i] = v if times[i] is None else times[i] if v is None else min(v, times[i])
    hours = defaultdict(list)
    for (_, event), (logged, landed) in first.items():
        if logged and landed:
            hours[logged.strftime("%Y-%m-%d %H")].append(((logged - event).total_seconds(), (landed - logged).total_seconds()))
    got = jobs.feed_latency_by_hour(spark, tables).collect()
    assert {r.hour: r.ticks for r in got} == {h: len(v) for h, v in hours.items()}
    for r in got:
        for lags, values in zip(zip(*hours[r.hour]), ((r.event_lag_p50, r.event_lag_p95), (r.landing_lag_p50, r.landing_lag_p95))):
            lags, n = sorted(lags), len(lags)
            for share, value in zip((0.5, 0.95), values):
                spots = [i + 1 for i, lag in enumerate(lags) if lag == value]
                assert spots and min(abs(i - n * share) for i in spots) <= 1 + n / 100


def hourly_means(spark, tables):
    means = defaultdict(dict)
    for r in jobs.hourly_by_id(spark, tables).collect():
        if r.id and is_price(r.avg_price):
            means[r.id][r.hour] = r.avg_price
    return means


def test_volatility(spark, tables):
    returns = defaultdict(list)
    for asset, means in hourly_means(spark, tables).items():
        for hour, price in means.items():
            before = (dt.datetime.strptime(hour, "%Y-%m-%d %H") - HOUR).strftime("%Y-%m-%d %H")
            if before in means:
                returns[asset, dt.date.fromisoformat(hour[:10])].append(math.log(price / means[before]))
    expected = {k: (len(v), statistics.stdev(v)) for k, v in returns.items() if len(v) > 1}
    got = {(r.id, r.day): (r.returns, r.volatility) for r in jobs.daily_volatility(spark, tables).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], v if v >= 1e-9 else 0.0, rel_tol=1e-6, abs_tol=1e-12) for k, (n, v) in expected.items())


def test_steady_growth_has_no_volatility(spark):
    rows = [("a", f"2024-01-{1 + h // 24:02d} {h % 24:02d}", 3.7 * 1.01**h) for h in range(48)] + [("b", f"2024-01-01 {h:02d}", 5e-7) for h in range(3)]
    got = market.daily_volatility(spark.createDataFrame(rows, "id string, hour string, avg_price double")).collect()
    assert sorted((r.id, r.day.day, r.returns, r.volatility) for r in got) == [("a", 1, 23, 0.0), ("a", 2, 24, 0.0), ("b", 1, 2, 0.0)]


def test_minute_series(spark, tables):
    last = {}
    for r in silver_rows(spark, tables):
        key = r.id, r.last_updated.replace(second=0, microsecond=0)
        if key not in last or r.last_updated > last[key][0]:
            last[key] = r.last_updated, r.current_price
    got = {(r.id, r.minute): r.price for r in jobs.price_series_by_minute(spark, tables).collect()}
    assert got.keys() == last.keys() and all(close(got[k], p) for k, (_, p) in last.items())


def test_alerts(spark, tables):
    expected = []
    for asset, means in hourly_means(spark, tables).items():
        (since, base), *later = sorted(means.items())
        for hour, price in later:
            change = (price - base) / base * 100
            if abs(change) >= 5 - 1e-9:
                expected.append((asset, hour, since, base, price, change))
                since, base = hour, price
    assert sorted(map(tuple, jobs.price_move_alerts(spark, tables).collect())) == sorted(expected)


def test_alerts_count_from_the_last_alert(spark):
    rows = [("a", f"2024-01-01 {h:02d}", p) for h, p in enumerate((100.0, 104.0, 106.0, 101.0, 100.0))] + [("", "2024-01-01 00", 1.0), ("", "2024-01-01 01", 9.0)]
    got = market.move_alerts(spark.createDataFrame(rows, "id string, hour string, avg_price double")).collect()
    assert [(r.from_price, r.to_price) for r in got] == [(100.0, 106.0), (106.0, 100.0)]


def test_hourly_mean_keeps_its_digits_however_rows_lie(spark):
    prices = [0.1 * i + 1e-9 * i * i for i in range(4000)] + [351750.53, 1e-7, 1e9]
    ticks = spark.createDataFrame([("a", "h", p) for p in prices] + [("n", "h", math.nan), ("n", "h", 1.0), ("i", "h", math.inf), ("0", "h", None), ("big", "h", 1e300)], "name string, date_hour_ref string, current_price double")
    found = {tuple(sorted((r.name, str(r.avg_price)) for r in feat.hourly_average(t).collect())) for t in (ticks, ticks.repartition(3), ticks.orderBy(F.rand(5)).repartition(13))}
    assert len(found) == 1
    means = dict(found.pop())
    assert {k: v for k, v in means.items() if k != "a"} == {"n": "nan", "i": "inf", "0": "None", "big": "1e+300"}
    assert math.isclose(float(means["a"]), math.fsum(prices) / len(prices), rel_tol=1e-15)
