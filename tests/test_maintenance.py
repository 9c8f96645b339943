"""Compaction, repair from the log and the rolling backtest on stored tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.operators import backtest, compaction, forest, layers, repair
from tickflow.plans import batch, maintenance, messages
from tickflow.plans import forecast as jobs
from tickflow.session import run_dir


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def bag(df):
    return Counter(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("target", [compaction.TARGET_BYTES, 20_000])
def test_compaction_keeps_rows_and_bounds_files(spark, tables, target):
    t = batch.open_tables(spark, tables)
    path = run_dir(spark, "compaction-test")
    compaction.compact(t.landed_ticks, t.sink_commits, path, target)
    stored = compaction.read_compacted(spark, path, t.landed_ticks)
    assert bag(layers.raw_to_bronze(stored, "2024-01-01")) == bag(layers.raw_to_bronze(batch.committed_raw(t), "2024-01-01"))
    days, sizes = defaultdict(set), Counter()
    for c in t.sink_commits.collect():
        days[c.committed_at.date()].add(c.file)
        sizes[c.committed_at.date()] += c.size_bytes
    day_of = {f: d for d, files in days.items() for f in files}
    rows = Counter(day_of[r.landed_file] for r in t.landed_ticks.select("landed_file").collect() if r.landed_file in day_of)
    report = {r.day: r for r in compaction.compaction_report(spark, t.sink_commits, path).collect()}
    assert {d: (r.files_before, r.rows) for d, r in report.items()} == {d: (len(f), rows[d]) for d, f in days.items()}
    for day, r in report.items():
        assert (r.files_after == 0) if rows[day] == 0 else (1 <= r.files_after <= 1 + sizes[day] // target)
    if target < 1 << 20:
        assert max(r.files_after for r in report.values()) > 1
    again = run_dir(spark, "compaction-test")
    compaction.compact(stored, t.sink_commits, again, target)
    assert bag(compaction.compaction_report(spark, t.sink_commits, again).drop("files_after")) == bag(compaction.compaction_report(spark, t.sink_commits, path).drop("files_after"))


def test_compaction_notices_a_lost_row(spark, small, monkeypatch):
    t = batch.open_tables(spark, small)
    whole = compaction.read_compacted
    monkeypatch.setattr(compaction, "read_compacted", lambda *a: whole(*a).where("id is not null"))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(t.landed_ticks, t.sink_commits, run_dir(spark, "compaction-test"))


def test_repair_adds_only_what_silver_lacks(spark, tables):
    columns = ["id", "name", "symbol", "current_price", "last_updated", "last_updated_date", "last_updated_time"]
    repaired = maintenance.repair_silver_from_log(spark, tables)
    silver = batch.bronze_to_silver(spark, tables).select(*columns)
    assert bag(repaired.where("source = 'lake'").select(*columns)) == bag(silver)
    held = {(r.id, r.last_updated) for r in silver.collect()}
    first = {}
    log = messages.decoded_log(batch.open_tables(spark, tables).quote_messages).withColumn("at", layers.parse_event_time("last_updated"))
    for r in sorted((r for r in log.collect() if r.id is not None), key=lambda r: (r.kafka_timestamp, r.partition, r.offset, r.pos)):
        first.setdefault((r.id, r.at), (r.id, r.name, r.symbol, r.current_price, r.at))
    expected = Counter(str(v) for k, v in first.items() if k not in held)
    assert bag(repaired.where("source = 'log'").select(*columns[:5])) == expected and expected


def test_a_second_repair_adds_nothing(spark, small):
    t = batch.open_tables(spark, small)
    path = run_dir(spark, "repair-test")
    start = batch.silver_plan(t).drop("processed_to_silver").where("current_price > 10").withColumn("source", F.lit("lake"))
    start.write.parquet(path)
    assert repair.repair_silver(spark, t.quote_messages, path) > 0
    rows = bag(spark.read.parquet(path))
    assert repair.repair_silver(spark, t.quote_messages, path) == 0
    assert bag(spark.read.parquet(path)) == rows


def hourly(spark, days, change=None):
    """Made-up feature rows of two assets, one with a steady price; ``change`` alters prices from a row on."""
    rows = []
    for asset in ("a", "steady"):
        prices = [5.0 if asset == "steady" else 100 + 10 * np.sin(i / 5) + i % 7 for i in range(24 * days + 3)]
        if change and asset == "a":
            prices[change + 3 :] = [p * 3 for p in prices[change + 3 :]]
        start = dt.datetime(2024, 1, 1)
        rows += [(asset, f"{start + dt.timedelta(hours=i):%Y-%m-%d %H}", *map(float, prices[i + 3 : i - 1 if i else None : -1])) for i in range(24 * days)]
    return spark.createDataFrame(rows, "id string, hour string, avg_price double, lag_1 double, lag_2 double, lag_3 double")


def forecasts(features, trees=20):
    return {(r.id, r.hour): r for r in backtest.with_errors(backtest.rolling_forecasts(features, ["lag_1", "lag_2", "lag_3"], num_trees=trees)).collect()}


def test_backtest_never_looks_ahead(spark):
    days, change = 9, 24 * 5 + 7
    features = hourly(spark, days)
    found = forecasts(features)
    assert found.keys() == {(r.id, r.hour) for r in features.collect() if r.hour >= "2024-01-02"}
    assert forecasts(features.repartition(5)) == found
    assert all(r.error == 0 for r in found.values() if r.id == "steady")
    changed, cut = forecasts(hourly(spark, days, change)), f"{dt.datetime(2024, 1, 1) + dt.timedelta(hours=change):%Y-%m-%d %H}"
    assert {k: r.predicted_price for k, r in changed.items() if r.hour <= cut} == {k: r.predicted_price for k, r in found.items() if r.hour <= cut}
    assert changed["a", cut].actual_price != found["a", cut].actual_price
    assert any(changed[k].predicted_price != r.predicted_price for k, r in found.items() if r.hour > cut)


def test_backtest_stays_in_the_range_of_earlier_prices(spark, small):
    rows = defaultdict(list)
    for r in batch.hourly_lag_features_by_id(spark, small).collect():
        rows[r.id].append((r.hour, r.avg_price))
    got = jobs.forecast_accuracy(spark, small).collect()
    assert {(r.asset_id, r.hour) for r in got} == {(a, h) for a, v in rows.items() for h, _ in v if h[:10] > min(v)[0][:10]}
    for r in got:
        before = [p for h, p in rows[r.asset_id] if h < r.hour]
        assert min(before) <= r.predicted_price <= max(before)
        assert r.error == r.predicted_price - r.actual_price


def test_rows_scored_together_equal_a_walk():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(200, 3)), rng.normal(size=200)
    trees = forest.fit_forest(x, y, 1, num_trees=7)
    assert np.allclose(forest.predict_rows(trees, x), forest.predict_forest(trees, x), rtol=1e-12)


def test_compaction_sums_files_up_before_it_looks_them_up(spark, small):
    t = batch.open_tables(spark, small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = compaction.committed_fingerprints(t.landed_ticks, t.sink_commits)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")
