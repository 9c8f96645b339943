"""Candles, charts, outages and market shares against plain Python over the decoded messages."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow.operators import messages as msg
from tickflow.plans import batch, messages, streams
from tickflow.sources.messages import read_message_stream
from tickflow.streaming import candles, live

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def members(spark, log):
    """Decoded members in arrival order."""
    rows = live.decoded_members(log).where("id is not null and event_at is not null").collect()
    return sorted(rows, key=lambda r: (r.kafka_timestamp, r.partition, r.offset, r.pos))


def expected_candles(spark, log):
    days, newest = defaultdict(list), log.agg(F.max("timestamp")).first()[0]
    for r in members(spark, log):
        if r.current_price is not None and 0 < r.current_price < math.inf and abs(r.event_at - r.kafka_timestamp) <= 3 * DAY:
            days[r.id, r.event_at.date()].append((r.event_at, r.current_price))
    out = {}
    for (asset, day), ticks in days.items():
        if newest >= dt.datetime.combine(day, dt.time()) + 4 * DAY:
            prices = [p for _, p in ticks]
            out[asset, day] = (min(ticks, key=lambda t: t[0])[1], max(prices), min(prices), max(ticks, key=lambda t: t[0])[1])
    return out


def test_candles(spark, tables):
    got = streams.close_daily_candles(spark, tables).collect()
    expected = expected_candles(spark, spark.read.parquet(f"{tables}/quote_messages.parquet"))
    assert len(got) == len(expected) > 0
    assert {(r.id, r.day): tuple(r)[2:] for r in got} == expected


def test_candles_over_several_runs(spark, small, tmp_path):
    """The log arrives in five parts, and the stream starts anew for each: no day is lost, repeated or rewritten."""
    log, out, state = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "state")
    messages = spark.read.parquet(f"{small}/quote_messages.parquet")
    times = [r[0] for r in messages.select("timestamp").orderBy("timestamp").collect()]
    cuts, written = [times[0], *[times[len(times) * k // 5] for k in range(1, 5)], times[-1] + DAY], 0
    for since, until in zip(cuts, cuts[1:]):
        messages.where((F.col("timestamp") >= since) & (F.col("timestamp") < until)).coalesce(1).write.mode("append").parquet(log)
        streams.run_to_table(candles.daily_candles(read_message_stream(spark, log)), out, state)
        rows = spark.read.parquet(out).collect()
        assert len(rows) >= written
        written = len(rows)
    assert {(r.id, r.day): tuple(r)[2:] for r in rows} == expected_candles(spark, messages) and len(rows) == len({(r.id, r.day) for r in rows})


def test_intraday_state_is_bounded_by_a_watermark(spark, tmp_path):
    """Messages made up for the test: a tick for a day long past arrives last."""
    log, results = str(tmp_path / "log"), {}
    ticks = [(0, "2024-01-01T10:00:00Z", 1.0), (1, "2024-01-02T10:00:00Z", 2.0), (9, "2024-01-10T10:00:00Z", 3.0), (9, "2024-01-01T11:00:00Z", 4.0), (9, "2024-01-09T11:00:00Z", 5.0)]
    for i, (days, event, price) in enumerate(ticks):
        body = json.dumps([{"id": "a", "current_price": price, "last_updated": event}])
        row = spark.createDataFrame([(None, body.encode(), "quotes", 0, i, dt.datetime(2024, 1, 1, 12, i) + days * DAY, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        row.coalesce(1).write.mode("append").parquet(log)
        for watermark in (None, 2):
            out = str(tmp_path / f"out{watermark}")
            schema = streams.run_to_table(live.intraday_changes(read_message_stream(spark, log), watermark), out, str(tmp_path / f"state{watermark}"))
            current = live.latest_versions(spark.read.schema(schema).parquet(out), ["id", "day"])
            results[watermark] = {r.day.day: (r.open_price, r.last_price) for r in current.collect()}
    assert results[None] == {1: (1.0, 4.0), 2: (2.0, 2.0), 10: (3.0, 3.0), 9: (5.0, 5.0)}
    assert results[2] == {**results[None], 1: (1.0, 1.0)}


def test_trend_charts(spark, tables):
    log = spark.read.parquet(f"{tables}/quote_messages.parquet")
    history = sorted(messages.live_history_rows(log).collect(), key=lambda r: (r.kafka_timestamp, r.partition, r.offset, r.pos))
    points = defaultdict(list)
    for r in history:
        points[r.id].append((r.last_updated, r.current_price))
    watched = [r for r in spark.read.parquet(f"{tables}/watchlist.parquet").collect() if r.board_slot is not None and r.asset_id in points]
    got = {r.asset_id: (r.board_slot, r.title, str([tuple(p) for p in r.points])) for r in streams.live_trend_charts(spark, tables).collect()}
    assert got == {r.asset_id: (r.board_slot, f"Tendência: {r.asset_id.capitalize()}", str(points[r.asset_id])) for r in watched} and got


def outages_by_hand(rows, good):
    polls = defaultdict(list)
    for r in rows:
        polls[r.fetched_at].append(r.status)
    out, run = [], []
    for at in sorted(polls):
        if at in good:
            if run:
                out.append((run[0], run[-1], at, run))
            run = []
        else:
            run.append(at)
    if run:
        out.append((run[0], run[-1], None, run))
    return sorted((a, b, c or dt.datetime.max, len(run), sorted({s for at in run for s in polls[at] if s is not None})) for a, b, c, run in out)


def test_outages(spark, tables):
    responses = spark.read.parquet(f"{tables}/api_responses.parquet")
    good = {r.fetched_at for r in messages.accept_responses(spark, tables).collect()}
    got = messages.feed_outages(spark, tables).collect()
    assert sorted((r.started_at, r.last_failed_at, r.recovered_at or dt.datetime.max, r.failed_polls, r.statuses) for r in got) == outages_by_hand(responses.collect(), good)


def test_outages_across_tasks(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(minutes=i), 200 if i % 97 == 5 else None if i % 3 else 500 + i % 4, "[]") for i in range(2000)]
    responses = spark.createDataFrame(rows, "fetched_at timestamp, status int, body string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = msg.feed_outages(responses).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = outages_by_hand(responses.collect(), {at for at, status, _ in rows if status == 200})
    assert sorted((r.started_at, r.last_failed_at, r.recovered_at or dt.datetime.max, r.failed_polls, r.statuses) for r in got) == expected
    assert msg.feed_outages(responses.limit(0)).count() == 0


def test_outages_take_no_longer_per_poll_in_a_large_range(spark):
    """Spark computes a frame up to the last row anew for every row, which is quadratic in the polls of a task."""
    responses = spark.createDataFrame([(dt.datetime(2024, 1, 1), 500, "[]")], "fetched_at timestamp, status int, body string")
    plan = msg.feed_outages(responses)._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_market_shares(spark, tables):
    values = {}
    for m in sorted(spark.read.parquet(f"{tables}/quote_messages.parquet").collect(), key=lambda m: (m.timestamp, m.partition, m.offset)):
        try:
            body = json.loads(bytes(m.value or b""))
        except ValueError:
            continue
        body = [body] if isinstance(body, dict) else body
        if not isinstance(body, list) or not all(x is None or isinstance(x, dict) for x in body):
            continue
        for x in body:
            cap, text = (x or {}).get("market_cap"), (x or {}).get("last_updated")
            if not (x and x.get("id") and isinstance(cap, (int, float)) and 0 < cap < math.inf and isinstance(text, str) and text[10:11] == "T"):
                continue
            try:
                at = dt.datetime.fromisoformat(text)
            except ValueError:
                continue
            at = at.astimezone(dt.timezone.utc) if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
            key = x["id"], at.date()
            if key not in values or at > values[key][0]:
                values[key] = at, float(cap)
    total = defaultdict(float)
    for (_, day), (_, cap) in values.items():
        total[day] += cap
    got = messages.market_share_by_day(spark, tables).collect()
    assert {(r.id, r.day): r.market_cap for r in got} == {k: v for k, (_, v) in values.items()} and got
    for r in got:
        assert math.isclose(r.share_pct, r.market_cap / total[r.day] * 100, rel_tol=1e-9)
        assert r.place == 1 + sum(d == r.day and cap > r.market_cap for (_, d), (_, cap) in values.items())


def test_messages_to_gold_equals_gold_of_the_decoded_log(spark, small, capsys):
    gold = streams.messages_to_gold(spark, small)
    first = {}
    rows = live.decoded_members(spark.read.parquet(f"{small}/quote_messages.parquet")).where("id is not null").collect()
    for r in sorted(rows, key=lambda r: (r.kafka_timestamp, r.partition, r.offset, r.pos)):
        first.setdefault((r.id, r.event_at), (r.name, r.current_price, r.event_at and r.event_at.strftime("%Y-%m-%d %H")))
    assert sorted(map(str, map(tuple, gold.collect()))) == sorted(map(str, first.values()))
    assert capsys.readouterr().out.count("current_price") == 2
