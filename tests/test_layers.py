"""Bronze, silver and gold on small made-up rows, and the layer write rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickflow.operators import layers
from tickflow.plans import batch
from tickflow.schemas import RAW_COLUMNS
from tickflow.session import run_dir
from tickflow.sources.lake import LayerWriteError, overwrite_layer, read_layer

RAW_DDL = (
    "topic string, partition bigint, offset bigint, pos int, kafka_timestamp string, ingested_at string, "
    "id string, symbol string, name string, current_price double, last_updated string, landed_file string"
)


def raw_rows(spark, rows):
    """Made-up raw rows: (offset, id, price, last_updated), one per message, in arrival order."""
    out = []
    for i, (offset, asset, price, updated) in enumerate(rows):
        at = f"2024-01-02T03:00:{i:02d}.000Z"
        out.append(("quotes", 0, offset, 0, at, at, asset, "s", "N", price, updated, "f1.json"))
    return spark.createDataFrame(out, RAW_DDL)


def test_silver_keeps_first_per_parsed_instant(spark):
    raw = raw_rows(spark, [
        (1, "a", 10.0, "2024-01-01T23:30:00.123-03:00"),
        (2, "a", 11.0, "2024-01-02T02:30:00.123Z"),
        (3, "a", 12.0, "2024-01-02T02:30:00.124Z"),
        (4, "a", 13.0, "junk"),
        (5, "a", 14.0, None),
        (6, "A", 15.0, "2024-01-02T02:30:00.123Z"),
        (7, None, 16.0, "2024-01-02T02:30:00.123Z"),
    ])
    silver = layers.bronze_to_silver(layers.raw_to_bronze(raw))
    got = sorted((r.id, r.current_price, r.last_updated_date, r.last_updated_time) for r in silver.collect())
    assert got == sorted([
        ("a", 10.0, dt.date(2024, 1, 2), "02:30:00"),
        ("a", 12.0, dt.date(2024, 1, 2), "02:30:00"),
        ("a", 13.0, None, None),
        ("A", 15.0, dt.date(2024, 1, 2), "02:30:00"),
    ])


def test_silver_survivor_ignores_input_order(spark):
    rows = [(o, "a", float(o), "2024-01-02T02:30:00Z") for o in range(1, 6)]
    raw = raw_rows(spark, rows)
    shuffled = raw.repartition(5).orderBy(F.rand(7))
    silver = layers.bronze_to_silver(layers.raw_to_bronze(shuffled))
    assert [r.current_price for r in silver.collect()] == [1.0]


@pytest.mark.parametrize("keep", [("offset", None, 5), ("pos", None, 0), ("kafka_timestamp", None, "2024-01-02T03:00:00.000Z"),
                                  ("current_price", 2.0, None), ("name", "N", None), ("symbol", "s", None),
                                  ("current_price", 2.0, float("nan")), ("name", "A", "a"), ("symbol", "a", "é")])
def test_survivor_among_rows_tied_up_to_one_field(spark, keep):
    """A missing part of the arrival comes first, a missing value last, then the smaller value; the earlier fields decide."""
    column, winner, loser = keep
    base = dict(topic="quotes", partition=0, offset=1, pos=1, kafka_timestamp="2024-01-02T03:00:00.000Z", ingested_at="x", id="a", symbol="s",
                name="N", current_price=3.0, last_updated="2024-01-02T02:30:00Z", landed_file="f")
    rows = [{**base, column: loser}, {**base, column: winner}]
    later = {"current_price": [("name", "Z", "A")], "name": [("symbol", "z", "a")]}.get(column, [])
    for name, first, second in later:
        rows[1][name], rows[0][name] = first, second
    raw = spark.createDataFrame([tuple(r[c.split()[0]] for c in RAW_DDL.split(", ")) for r in rows], RAW_DDL)
    for table in (raw, raw.orderBy(F.monotonically_increasing_id().desc())):
        silver = layers.bronze_to_silver(layers.raw_to_bronze(table)).first()
        if column in silver.asDict():
            assert silver[column] == winner
    conflicts = layers.dedup_conflicts(layers.raw_to_bronze(raw)).collect()
    assert [c.kept_price for c in conflicts] == ([winner] if column == "current_price" else [])


def test_dedup_is_idempotent(spark, small):
    silver = batch.silver_plan(batch.open_tables(spark, small))
    again = layers.dedup_ticks(silver.withColumn("kafka_timestamp", F.lit(None).cast("string"))
                               .withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                               .withColumn("pos", F.lit(0)).drop("last_updated_date", "last_updated_time",
                                                                 "processed_to_silver"))
    assert again.count() == silver.count()


def test_bronze_and_quarantine_account_for_every_landed_row(spark, odd):
    t = batch.open_tables(spark, odd)
    bronze = batch.bronze_plan(t).count()
    rejected = layers.rejected_raw_rows(t.landed_ticks, t.sink_commits).count()
    assert bronze + rejected == t.landed_ticks.count()


def test_bronze_rerun_replaces(spark, small):
    first = batch.raw_to_bronze(spark, small)
    assert first.columns == RAW_COLUMNS + ["origin_file", "processed_to_bronze"]
    n = first.count()
    t = batch.open_tables(spark, small)
    from tickflow.sources.lake import Lake

    lake = Lake(run_dir(spark, "rerun"))
    assert batch.build_bronze(spark, t, lake) == n
    assert batch.build_bronze(spark, t, lake) == n


def test_overwrite_refuses_a_path_the_plan_reads(spark, tmp_path):
    path = str(tmp_path / "layer")
    spark.range(5).write.parquet(path)
    df = read_layer(spark, path).withColumn("x", F.lit(1))
    with pytest.raises(LayerWriteError):
        overwrite_layer(df, path)
    assert read_layer(spark, path).count() == 5
    assert os.path.exists(path)


def test_overwrite_replaces_schema(spark, tmp_path):
    path = str(tmp_path / "layer")
    spark.range(3).write.parquet(path)
    overwrite_layer(spark.createDataFrame([("x",)], "name string"), path)
    assert read_layer(spark, path).columns == ["name"]


def test_gold_is_written_newest_hour_first(spark, small):
    gold = batch.silver_to_gold(spark, small)
    labels = [r.date_hour_ref for r in gold.collect()]
    present = [x for x in labels if x is not None]
    assert present == sorted(present, reverse=True)
    assert labels[len(present):] == [None] * (len(labels) - len(present))


def test_scans_prune_columns_and_push_filters(spark, small):
    t = batch.open_tables(spark, small)
    plan = t.landed_ticks.filter(F.col("id") == "aurelcoin").select("id", "current_price")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,aurelcoin)]" in text
    assert "ReadSchema: struct<id:string,current_price:double>" in text


def test_no_python_in_layer_plans(spark, small):
    hourly = batch.hourly_lag_features(spark, small)
    text = hourly._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_are_a_top_k_not_a_full_sort(spark, small):
    plan = _physical(batch.recent_bronze_history(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_three_lags_share_one_window(spark, small):
    plan = _physical(batch.hourly_lag_features(spark, small))
    assert plan.count("Window [") == 1


def test_commit_log_is_probed_by_a_semi_join(spark, small):
    plan = _physical(batch.bronze_plan(batch.open_tables(spark, small)))
    assert "LeftSemi" in plan and "Inner" not in plan


def test_overwrite_guard_knows_paths_with_spaces(spark, tmp_path):
    path = f"{tmp_path}/a b"
    spark.range(3).write.parquet(path)
    with pytest.raises(LayerWriteError):
        overwrite_layer(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 3
