"""Hourly means, lags and next-step inputs on made-up hourly prices."""

from tickflow.operators import features as feat


def gold_rows(spark):
    prices = {"00": [100.0, 102.0], "01": [103.0], "02": [105.0], "04": [104.0], "05": [108.0, 110.0]}
    rows = [("X", p, f"2024-01-01 {h}") for h, ps in prices.items() for p in ps]
    rows += [("Y", 1.0, "2024-01-01 00"), ("Y", 2.0, "2024-01-01 01"), ("Y", 3.0, "2024-01-01 02")]
    rows += [(None, 5.0, "2024-01-01 00"), ("Z", 5.0, None), ("W", None, "2024-01-01 00")]
    return spark.createDataFrame(rows, "name string, current_price double, date_hour_ref string")


def test_lags_skip_gaps_and_keep_complete_rows(spark):
    hourly = feat.hourly_average(gold_rows(spark))
    assert {(r.name, r.date_hour_ref): r.avg_price for r in hourly.collect()}[("W", "2024-01-01 00")] is None
    rows = feat.lag_features(hourly).orderBy("name", "date_hour_ref").collect()
    got = [(r.name, r.date_hour_ref[-2:], r.avg_price, r.lag_1, r.lag_2, r.lag_3) for r in rows]
    assert got == [("X", "04", 104.0, 105.0, 103.0, 101.0), ("X", "05", 109.0, 104.0, 105.0, 103.0)]


def test_next_step_shifts(spark):
    latest = feat.latest_features(feat.lag_features(feat.hourly_average(gold_rows(spark))))
    rows = {r.shift: r for r in feat.next_step_inputs(latest).collect()}
    assert (rows["exact"].next_lag_1, rows["exact"].next_lag_2, rows["exact"].next_lag_3) == (109.0, 104.0, 105.0)
    assert (rows["repeat"].next_lag_1, rows["repeat"].next_lag_2, rows["repeat"].next_lag_3) == (109.0, 104.0, 104.0)
    assert rows["exact"].reference_hour == "2024-01-01 05"


def test_gap_report(spark):
    report = {r.name: r for r in feat.hourly_gap_report(feat.hourly_average(gold_rows(spark))).collect()}
    x = report["X"]
    assert (x.observed_hours, x.first_hour, x.last_hour, x.missing_hours, x.gaps) == (
        5, "2024-01-01 00", "2024-01-01 05", 1, 1)
    assert report["Y"].missing_hours == 0 and report["Y"].gaps == 0


def test_narrowed_name_features_equal_the_full_table(spark, odd):
    from tickflow.plans import batch
    from tickflow.plans import forecast as jobs

    t = batch.open_tables(spark, odd)
    narrowed = jobs.name_features(jobs.name_gold(t, jobs.HOT_ASSET_NAME), jobs.HOT_ASSET_NAME).collect()
    full = batch.features_plan(t).filter(f"name = '{jobs.HOT_ASSET_NAME}'").collect()
    assert sorted(map(tuple, narrowed)) == sorted(map(tuple, full))


def test_other_assets_are_left_out_before_commits_are_looked_up(spark, small):
    from tickflow.plans import batch
    from tickflow.plans import forecast as jobs

    plan = jobs.name_gold(batch.open_tables(spark, small), jobs.HOT_ASSET_NAME)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftSemi" in line]
    assert ["landed_file" in j for j in joins] == [True, False]


def test_named_assets_are_found_without_the_commit_log(spark, small):
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from tickflow.plans import batch
    from tickflow.plans import forecast as jobs

    t = batch.open_tables(spark, small)
    unreadable = t.sink_commits.select(F.raise_error(F.lit("read")).cast("string").alias("file"))
    jobs.name_gold(SimpleNamespace(landed_ticks=t.landed_ticks, sink_commits=unreadable), jobs.HOT_ASSET_NAME)
