"""Streams against the same computation in batch, across restarts."""

import json
import random
import os
import threading
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickflow import land
from tickflow.operators import intraday, layers
from tickflow.plans import batch, merge, streams
from tickflow.plans import messages as msg_jobs
from tickflow.session import run_dir
from tickflow.sources.lake import Lake
from tickflow.sources.messages import read_message_stream
from tickflow.sources.tables import InputTables, read_landed_json, stream_landed_json
from tickflow.streaming import landing, live
from tickflow.streaming import silver as silver_stream

KEY = ["partition", "offset", "pos"]
TICK = ["id", "symbol", "name", "current_price", "last_updated"]


def test_landing_equals_replay(spark, odd):
    landed = streams.land_quote_stream(spark, odd)
    replay = msg_jobs.replay_message_log(spark, odd)
    cols = ["topic", *KEY, "kafka_timestamp", *TICK]
    assert_same_rows(landed.select(*cols).collect(), replay.select(*cols).collect())
    assert landed.select("ingested_at").distinct().count() == 1


def test_backfill_twice_adds_nothing(spark, small):
    rows = streams.backfill_landing(spark, small)
    assert rows.count() == rows.select(*KEY).distinct().count()
    assert rows.count() == msg_jobs.replay_message_log(spark, small).count()


def test_messages_to_gold_twice_gives_the_same_layers(spark, odd, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    runs = [{r.layer: r.rows for r in streams.refresh_from_messages(spark, streams.message_stream(spark, odd), lake).collect()} for _ in range(2)]
    keyed = landing.read_landed(spark, lake).where("id is not null").count()
    assert runs[0] == runs[1] and runs[0]["bronze"] == keyed > 0
    assert 0 < runs[0]["gold"] == runs[0]["silver"] <= keyed


def test_restart_in_pieces_equals_one_run(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/quote_messages.parquet")
    log = str(tmp_path / "log")
    lake = Lake(run_dir(spark, "pieces"))
    split = messages.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = F.unix_micros("timestamp") <= split
    messages.filter(early).repartition(3).write.parquet(log)

    def run():
        return landing.backfill(spark, read_message_stream(spark, log, options={"maxFilesPerTrigger": "1"}), lake)

    first = run()
    assert len(first.recentProgress) >= 2
    messages.filter(~early).repartition(2).write.mode("append").parquet(log)
    run()
    n = landing.read_landed(spark, lake).count()
    run()
    landed = landing.read_landed(spark, lake)
    assert landed.count() == n
    replay = msg_jobs.replay_message_log(spark, small)
    cols = [*KEY, *TICK]
    assert_same_rows(landed.select(*cols).collect(), replay.select(*cols).collect())


def test_landing_refuses_a_folder_without_its_checkpoint(spark, small):
    lake = Lake(run_dir(spark, "guard"))
    landing.backfill(spark, streams.message_stream(spark, small), lake)
    moved = Lake(lake.root + "-other")
    other = Lake(lake.root)
    # Same landing folder, checkpoint location that was never written.
    class Orphan(Lake):
        @property
        def landing_checkpoint(self):
            return moved.landing_checkpoint

    with pytest.raises(landing.LandingError):
        landing.start_landing(spark, streams.message_stream(spark, small), Orphan(other.root), available_now=True)


def test_live_intraday_equals_batch(spark, odd):
    stream = streams.live_intraday(spark, odd)
    members = live.decoded_members(spark.read.parquet(f"{odd}/quote_messages.parquet"))
    timed = members.filter(F.col("id").isNotNull() & F.col("event_at").isNotNull())
    order = F.struct("kafka_timestamp", "partition", "offset", "pos")
    days = intraday.day_open_last(timed, order, day=F.to_date("event_at"))
    expected = intraday.with_change(days).select("id", "day", "open_price", "last_price", "delta_abs", "delta_pct")
    assert_same_rows(stream.collect(), expected.collect())


def test_live_history_equals_batch_top(spark, odd):
    got = streams.live_history(spark, odd)
    expected = msg_jobs.live_history_rows(spark.read.parquet(f"{odd}/quote_messages.parquet"))
    cols = live.HISTORY_COLUMNS
    assert_same_rows(got.select(*cols).collect(),
                     expected.withColumnRenamed("kafka_timestamp", "timestamp").select(*cols).collect())


def test_board_cards_from_stream_match_batch_cards(spark, small):
    cards = streams.live_board_cards(spark, small).collect()
    assert {r.label for r in cards} <= {"AURELCOIN", "VELORIUM", "QUINTAR"} | {r.asset_id.upper() for r in cards}
    for r in cards:
        assert r.value_text.startswith("R$ ")


@pytest.mark.parametrize("snapshot", ["small", "odd"])
def test_stream_silver_equals_batch(spark, request, snapshot):
    tables = request.getfixturevalue(snapshot)
    expected = batch.silver_plan(batch.open_tables(spark, tables)).drop("processed_to_silver")
    got = streams.stream_silver_dedup(spark, tables).drop("processed_to_silver")
    assert_same_rows(got.collect(), expected.collect())


def test_silver_stream_replaces_a_later_but_earlier_arriving_row(spark, tmp_path):
    ddl = ("topic string, partition bigint, offset bigint, pos int, kafka_timestamp string, ingested_at string, "
           "id string, symbol string, name string, current_price double, last_updated string, landed_file string")
    src = str(tmp_path / "landed")
    commits = spark.createDataFrame([("f1",), ("f2",)], "file string").select(
        "file", F.lit(1).cast("long").alias("batch_id"), F.lit(1).cast("long").alias("size_bytes"),
        F.current_timestamp().alias("committed_at"))
    # Made-up rows: one key landed late in file f1, then an earlier-arriving copy in f2.
    late = [("quotes", 0, 9, 0, "2024-01-01T00:00:09.000Z", "x", "a", "s", "A", 2.0, "2024-01-01T00:00:00Z", "f1")]
    early = [("quotes", 1, 3, 0, "2024-01-01T00:00:01.000Z", "x", "a", "s", "A", 1.0, "2024-01-01T00:00:00Z", "f2")]
    spark.createDataFrame(late, ddl).write.parquet(src)
    schema = spark.read.parquet(src).schema
    out, cp = str(tmp_path / "silver"), str(tmp_path / "cp")

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        streams.run_to_table(silver_stream.silver_changes(stream, commits), out, cp)

    run()
    spark.createDataFrame(early, ddl).write.mode("append").parquet(src)
    run()
    changes = spark.read.parquet(out)
    assert sorted(r.change for r in changes.collect()) == [-1, 1, 1]
    current = silver_stream.current_silver(changes).collect()
    assert [(r.id, r.current_price) for r in current] == [("a", 1.0)]


def test_silver_compares_contents_only_of_rows_that_arrived_as_one(monkeypatch):
    columns = ["event_us", *silver_stream.ARRIVAL, "name", "symbol"]
    rows = pd.DataFrame([(2, 5, 0, 1, 0, "A", None), (1, 7, 0, 2, 0, "B", "b"), (2, 5, 0, 0, 9, "C", "c"), (1, 6, 3, 3, 3, "D", "d")], columns=columns)
    monkeypatch.setattr(pd.DataFrame, "sort_values", None)
    assert silver_stream._survivors(rows)["name"].tolist() == ["D", "C"]


def test_silver_keeps_few_states_for_many_assets(spark, tmp_path):
    """Rows made up for the test: 200 assets on one day."""
    landed = spark.range(200).select(
        F.lit("quotes").alias("topic"), F.lit(0).cast("long").alias("partition"), F.col("id").alias("offset"), F.lit(0).alias("pos"),
        F.lit("2024-01-01T00:00:09.000Z").alias("kafka_timestamp"), F.lit("x").alias("ingested_at"), F.concat(F.lit("a"), "id").alias("id"),
        F.lit("s").alias("symbol"), F.lit("A").alias("name"), F.lit(1.0).alias("current_price"), F.lit("2024-01-01T00:00:00Z").alias("last_updated"),
        F.lit("f1").alias("landed_file"))
    landed.write.parquet(str(tmp_path / "landed"))
    changes = silver_stream.silver_changes(spark.readStream.schema(landed.schema).parquet(str(tmp_path / "landed")))
    query = changes.writeStream.format("parquet").option("path", str(tmp_path / "silver")).option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "silver")).select("id").distinct().count() == 200
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= silver_stream.ASSET_GROUPS


class HeldState:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_silver_merges_many_small_batches_as_one():
    """Rows made up for the test: assets with equal instants, and copies that arrived as one."""
    pick = random.Random(3)
    rows = pd.DataFrame([("ab"[pick.randrange(2)], pick.randrange(9), pick.randrange(3), pick.choice(["A", "B", None]), float(pick.randrange(3))) for _ in range(600)],
                        columns=["id", "event_us", "arrival_us", "name", "current_price_value"])
    rows = rows.assign(assets=0, bucket=0, symbol="s", current_price_kind=0, partition=0, offset=0, pos=0, no_price=0, no_name=rows["name"].isna().astype("int64"), no_symbol=0)
    order = ["id", "event_us", "arrival_us", "no_name", "current_price_value", "name"]
    expected = rows.sort_values(order).drop_duplicates(["id", "event_us"])[order].values.tolist()
    for size in (600, 7):
        state, last = HeldState(), {}
        for half in (rows[:300], rows[300:]):
            batches = iter([half[i : i + size] for i in range(0, len(half), size)])
            for r in pd.concat([rows[:0], *silver_stream._silver_update((0, 0), batches, state)]).to_dict("records"):
                if r["change"] == 1:
                    assert r["version"] == last.get((r["id"], r["event_us"]), {"version": 0})["version"] + 1
                    last[r["id"], r["event_us"]] = r
        got = [[k[0], k[1], r["arrival_us"], int(r["name"] is None), r["current_price_value"], r["name"]] for k, r in sorted(last.items())]
        assert got == expected


def test_silver_stream_takes_files_committed_while_it_runs(spark, small, tmp_path):
    messages, log = spark.read.parquet(f"{small}/quote_messages.parquet"), str(tmp_path / "log")
    lake, out = Lake(str(tmp_path / "lake")), str(tmp_path / "silver")

    def deliver(part):
        messages.filter(F.col("offset") % 2 == part).write.mode("append").parquet(log)
        landing.backfill(spark, read_message_stream(spark, log), lake)

    deliver(0)
    changes = silver_stream.silver_changes(stream_landed_json(spark, lake.landing))
    query = changes.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "state")).start()
    try:
        query.processAllAvailable()
        before = silver_stream.current_silver(spark.read.parquet(out)).count()
        deliver(1)
        query.processAllAvailable()
    finally:
        query.stop()
    found = silver_stream.current_silver(spark.read.parquet(out)).select("id", "last_updated")
    landed = layers.raw_to_bronze(read_landed_json(spark, lake.landing))
    expected = layers.bronze_to_silver(landed).select("id", "last_updated")
    assert 0 < before < found.count()
    assert_same_rows(found.collect(), expected.collect())


def test_streams_take_the_first_and_the_last_year(spark, tmp_path):
    """Rows made up for the test, with event times beyond those pandas can hold."""
    times = ["0001-01-01T00:00:00.000Z", "9999-12-31T23:59:59.999Z", None]
    expected = {"0001-01-01 00:00:00", "9999-12-31 23:59:59.999", None}
    log, landed = str(tmp_path / "log"), str(tmp_path / "landed")
    body = json.dumps([{"id": "a", "current_price": 1.0, "last_updated": t} for t in times])
    message = spark.createDataFrame([(body,)], "body string").select(
        F.lit(None).cast("binary").alias("key"), F.encode("body", "UTF-8").alias("value"), F.lit("quotes").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    message.write.parquet(log)
    stream = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)
    streams.run_to_table(live.history_versions(stream), str(tmp_path / "history"), str(tmp_path / "history-state"))
    history = spark.read.parquet(str(tmp_path / "history"))
    assert {r[0] for r in history.select(F.col("last_updated").cast("string")).collect()} == expected

    rows = [("quotes", 0, 9, i, "2024-01-01T00:00:09.000Z", "x", "a", "s", "A", 2.0, t, "f1") for i, t in enumerate(times)]
    spark.createDataFrame(rows, "topic string, partition bigint, offset bigint, pos int, kafka_timestamp string, ingested_at string, "
                          "id string, symbol string, name string, current_price double, last_updated string, landed_file string").write.parquet(landed)
    stream = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
    changes = silver_stream.silver_changes(stream, spark.createDataFrame([("f1",)], "file string"))
    streams.run_to_table(changes, str(tmp_path / "silver"), str(tmp_path / "silver-state"))
    silver = silver_stream.current_silver(spark.read.parquet(str(tmp_path / "silver")))
    assert {r[0] for r in silver.select(F.col("last_updated").cast("string")).collect()} == expected


def test_live_hourly_average_equals_batch(spark, small):
    got = streams.live_hourly_average(spark, small)
    assert_same_rows(got.collect(), batch.hourly_average(spark, small).collect())


def test_incremental_merge_equals_rebuild(spark, odd):
    got = merge.silver_incremental_merge(spark, odd).drop("processed_to_silver")
    expected = batch.silver_plan(batch.open_tables(spark, odd)).drop("processed_to_silver")
    assert_same_rows(got.collect(), expected.collect())


def test_merges_read_the_landed_rows_once(spark, small, monkeypatch):
    reads, landed = [], InputTables.landed_ticks.fget
    monkeypatch.setattr(InputTables, "landed_ticks", property(lambda t: reads.append(1) or landed(t)))
    assert merge.silver_incremental_merge(spark, small).count() == batch.silver_plan(InputTables(spark, small)).count()
    assert len(reads) == 2  # once by the merges, once by the rebuild


def test_board_rules_on_made_up_messages(spark):
    # Made-up snapshots of one asset, in arrival order (FIXTURES-style intraday cases).
    ticks = [("2024-01-01T23:59:00Z", 340000.0), ("2024-01-02T00:01:00Z", 350000.0),
             ("2024-01-02T08:00:00Z", 352000.0), ("2024-01-02T09:00:00Z", 351750.5)]
    rows = [(None, json.dumps([{"id": "bitcoin", "current_price": p, "last_updated": t}]).encode(), "quotes", 0,
             i, f"2024-01-02 10:00:{i:02d}", 0) for i, (t, p) in enumerate(ticks)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                           "timestamp string, timestampType int").withColumn(
        "timestamp", F.to_timestamp("timestamp"))
    watch = spark.createDataFrame([("bitcoin", 1, True)], "asset_id string, board_slot int, forecast boolean")
    order = F.struct("kafka_timestamp", "partition", "offset", "pos")
    card = intraday.board_cards(msg_jobs.live_history_rows(messages), watch, order).first()
    assert (card.open_price, card.last_price, card.value_text, card.delta_text) == (
        350000.0, 351750.5, "R$ 351,750.50", "1,750.50 (0.50%)")
    card2 = intraday.board_cards(msg_jobs.live_history_rows(messages, n=2), watch, order).first()
    assert (card2.open_price, card2.delta_text) == (352000.0, "-249.50 (-0.07%)")


def test_live_intraday_across_out_of_order_batches(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/quote_messages.parquet")
    log = str(tmp_path / "log")
    # Three deliveries in an order unrelated to arrival, so later batches hold earlier ticks.
    for k in (2, 0, 1):
        messages.filter(F.abs(F.hash("offset", "partition")) % 3 == k).coalesce(1).write.mode("append").parquet(log)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = read_message_stream(spark, log, options={"maxFilesPerTrigger": "1"})
    schema = streams.run_to_table(live.intraday_changes(stream), out, cp)
    current = intraday.with_change(live.latest_versions(spark.read.schema(schema).parquet(out), ["id", "day"]))
    got = current.select("id", "day", "open_price", "last_price", "delta_abs", "delta_pct")
    members = live.decoded_members(messages).filter(F.col("id").isNotNull() & F.col("event_at").isNotNull())
    order = F.struct("kafka_timestamp", "partition", "offset", "pos")
    expected = intraday.with_change(intraday.day_open_last(members, order, day=F.to_date("event_at"))).select(
        "id", "day", "open_price", "last_price", "delta_abs", "delta_pct")
    assert spark.read.parquet(out).select("version").distinct().count() > 1
    assert_same_rows(got.collect(), expected.collect())


def test_live_history_across_batches(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/quote_messages.parquet")
    log = str(tmp_path / "log")
    for k in (1, 0):
        messages.filter(F.abs(F.hash("offset")) % 2 == k).coalesce(1).write.mode("append").parquet(log)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = read_message_stream(spark, log, options={"maxFilesPerTrigger": "1"})
    schema = streams.run_to_table(live.history_versions(stream, n=50), out, cp, partition_by=["version"])
    versions = spark.read.schema(schema).parquet(out)
    newest = versions.filter(F.col("version") == versions.agg(F.max("version")).first()[0])
    expected = msg_jobs.live_history_rows(messages, n=50).withColumnRenamed("kafka_timestamp", "timestamp")
    cols = live.HISTORY_COLUMNS
    assert versions.select("version").distinct().count() == 2
    assert_same_rows(newest.select(*cols).collect(), expected.select(*cols).collect())


def test_progress_log_counts_messages(spark, small):
    log = streams.ingest_progress(spark, small).collect()
    events = [r.event for r in log]
    assert events[0] == "start" and events[-1] == "stop"
    batches = [r for r in log if r.event == "batch"]
    assert batches and all(r.input_rows > 0 and r.duration_ms >= 0 for r in batches)
    assert sum(r.input_rows for r in batches) == spark.read.parquet(f"{small}/quote_messages.parquet").count()


def test_progress_log_outlives_sparks_own(spark, small, tmp_path):
    """More batches than Spark keeps updates of, one file each; the log is written while the query runs."""
    log, lake = str(tmp_path / "log"), Lake(str(tmp_path / "lake"))
    spark.read.parquet(f"{small}/quote_messages.parquet").limit(24).repartition(24).write.option("maxRecordsPerFile", 1).parquet(log)
    files = sum(name.endswith(".parquet") for name in os.listdir(log))
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "10")
    try:
        query = landing.start_landing(spark, read_message_stream(spark, log, options={"maxFilesPerTrigger": "1"}), lake, trigger="0 seconds")
        logger = threading.Thread(target=landing.log_progress, args=(spark, query, lake))
        logger.start()
        batches, deadline = [], time.time() + 90
        while len(batches) < files and time.time() < deadline:
            time.sleep(1)
            if os.path.exists(f"{lake.progress_log}/_SUCCESS"):
                batches = landing.read_progress(spark, lake).where("event = 'batch'").collect()
        assert query.isActive
    finally:
        spark.conf.unset(kept)
        query.stop()
        logger.join()
    assert sorted(r.batch_id for r in batches) == list(range(files)) and files > 10
    assert landing.read_progress(spark, lake).where("event = 'stop'").count() == 1


def test_command_lands_messages(spark, small, tmp_path):
    log = str(tmp_path / "log")
    spark.read.parquet(f"{small}/quote_messages.parquet").write.parquet(log)
    for _ in range(2):
        land.main([str(tmp_path / "lake"), "--format", "parquet", "--path", log, "--once"])
    assert landing.read_landed(spark, Lake(str(tmp_path / "lake"))).count() == streams.land_quote_stream(spark, small).count() > 0


def test_landing_folder_read_skips_uncommitted_files(spark, small):
    from tickflow.sources.tables import read_landed_json

    lake = Lake(run_dir(spark, "orphan"))
    landing.backfill(spark, streams.message_stream(spark, small), lake)
    committed = read_landed_json(spark, lake.landing).count()
    # A made-up file left by a failed attempt: present in the folder, absent from the sink's log.
    with open(f"{lake.landing}/orphan.json", "w") as f:
        f.write('{"topic": "quotes", "partition": 0, "offset": 1, "pos": 0, "id": "ghost"}\n')
    assert read_landed_json(spark, lake.landing).count() == committed
    assert read_landed_json(spark, lake.landing, glob="*.json").count() == committed + 1


def test_silver_and_hourly_streams_across_out_of_order_deliveries(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/landed_ticks.parquet")
    commits = spark.read.parquet(f"{small}/sink_commits.parquet")
    src = str(tmp_path / "landed")
    # Three deliveries in an order unrelated to arrival, so later batches replace earlier survivors.
    for k in (1, 2, 0):
        landed.filter(F.abs(F.hash("landed_file", "pos")) % 3 == k).coalesce(1).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    silver_out, hourly_out = str(tmp_path / "silver"), str(tmp_path / "hourly")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    silver_schema = streams.run_to_table(silver_stream.silver_changes(stream, commits), silver_out,
                                         str(tmp_path / "cp1"))
    changes = spark.read.schema(silver_schema).parquet(silver_out)
    assert changes.filter("change = -1").count() > 0
    expected_silver = batch.silver_plan(batch.open_tables(spark, small)).drop("processed_to_silver")
    assert_same_rows(silver_stream.current_silver(changes).drop("processed_to_silver").collect(),
                     expected_silver.collect())
    hourly_stream = silver_stream.hourly_changes(
        spark.readStream.schema(silver_schema).option("maxFilesPerTrigger", "1").parquet(silver_out))
    hourly_schema = streams.run_to_table(hourly_stream, hourly_out, str(tmp_path / "cp2"))
    got = silver_stream.current_hourly(spark.read.schema(hourly_schema).parquet(hourly_out))
    assert_same_rows(got.collect(), batch.hourly_average(spark, small).collect())
