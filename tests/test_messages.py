"""Message jobs against plain-Python readings of the same rules."""

import json
import math

from pyspark.sql import functions as F

from tickflow.operators import messages as msg
from tickflow.plans import messages as jobs
from tickflow.schemas import TICK_FIELDS

FIELDS = ("id", "symbol", "name", "last_updated")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode(body):
    """The decoding rules in plain Python: a list of 5-tuples, or None when unreadable."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict):
        doc = [doc]
    if not isinstance(doc, list) or any(m is not None and not isinstance(m, dict) for m in doc):
        return None
    out = []
    for m in doc:
        if m is None:
            out.append((None,) * 5)
            continue
        p = m.get("current_price")
        price = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
        out.append((_text(m.get("id")), _text(m.get("symbol")), _text(m.get("name")), price,
                    _text(m.get("last_updated"))))
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_replay_matches_plain_decoding(spark, odd):
    messages = spark.read.parquet(f"{odd}/quote_messages.parquet").collect()
    expected = {}
    for m in messages:
        body = None if m.value is None else bytes(m.value).decode("utf-8", errors="replace")
        for pos, member in enumerate(decode(body) or []):
            expected[(m.partition, m.offset, pos)] = member
    rows = jobs.replay_message_log(spark, odd).collect()
    got = {(r.partition, r.offset, r.pos): (r.id, r.symbol, r.name, r.current_price, r.last_updated) for r in rows}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert all(_same(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


def test_replay_is_in_arrival_order(spark, small):
    rows = jobs.replay_message_log(spark, small).collect()
    keys = [(r.kafka_timestamp, r.partition, r.offset, r.pos) for r in rows]
    assert keys == sorted(keys)


def test_decode_report_counts(spark, odd):
    messages = {(m.partition, m.offset): m for m in spark.read.parquet(f"{odd}/quote_messages.parquet").collect()}
    for r in jobs.payload_decode_report(spark, odd).collect():
        m = messages[(r.partition, r.offset)]
        body = None if m.value is None else bytes(m.value).decode("utf-8", errors="replace")
        members = decode(body)
        if members is None:
            assert (r.outcome, r.members, r.keyed_members) == ("unreadable", None, None)
        else:
            assert r.members == len(members)
            assert r.keyed_members == sum(1 for x in members if x[0] is not None)
            kind = "object" if body.lstrip().startswith("{") else ("empty" if not members else "array")
            assert r.outcome == kind


def test_accept_responses_is_the_json_gate(spark, odd):
    rows = spark.read.parquet(f"{odd}/api_responses.parquet").collect()

    def ok(r):
        if r.status != 200 or r.body is None:
            return False
        try:
            json.loads(r.body)
        except ValueError:
            return False
        return True

    expected = sorted((r.fetched_at, r.body) for r in rows if ok(r))
    got = sorted((r.fetched_at, r.body) for r in jobs.accept_responses(spark, odd).collect())
    assert got == expected


def test_responses_round_trip_through_messages(spark, small):
    published = jobs.publish_accepted_responses(spark, small).collect()
    accepted = jobs.accept_responses(spark, small).collect()
    assert len(published) == len(accepted)
    assert all(r.key is None and r.topic == "quotes" for r in published)
    bodies = sorted(json.dumps(json.loads(r.body)) for r in accepted)
    values = sorted(json.dumps(json.loads(bytes(r.value).decode("utf-8"))) for r in published)
    assert bodies == values


def test_pack_then_flatten_round_trips(spark, odd):
    landed = spark.read.parquet(f"{odd}/landed_ticks.parquet").filter(F.col("topic").isNotNull())
    packed = msg.pack_snapshots(landed)
    flat = packed.select("partition", "offset", F.posexplode(msg.decode_payload("value")).alias("i", "t"))
    back = {(r.partition, r.offset, r.i): tuple(r.t) for r in flat.collect()}
    firsts = {}
    for r in landed.select("partition", "offset", "pos", *TICK_FIELDS).collect():
        firsts.setdefault((r.partition, r.offset), {}).setdefault(r.pos, tuple(r[3:]))
    expected = {}
    for (p, o), members in firsts.items():
        for i, pos in enumerate(sorted(members, key=lambda x: (x is not None, x))):
            expected[(p, o, i)] = members[pos]
    assert back.keys() == expected.keys()
    same_pos_rows = landed.groupBy("partition", "offset", "pos").agg(
        F.countDistinct(*[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in TICK_FIELDS]).alias("n")
    ).filter("n > 1").count()
    if same_pos_rows == 0:
        for k, v in expected.items():
            assert all(_same(a, b) for a, b in zip(back[k], v)), k


def test_peek_first_and_latest(spark, small):
    rows = {(r.partition, r.which): r for r in jobs.peek_messages(spark, small).collect()}
    messages = spark.read.parquet(f"{small}/quote_messages.parquet").collect()
    for p in {m.partition for m in messages}:
        offsets = sorted(m.offset for m in messages if m.partition == p)
        assert rows[(p, "first")].offset == offsets[0]
        assert rows[(p, "latest")].offset == offsets[-1]


def test_unusual_json_bodies_do_not_fail_the_job(spark):
    # Bodies made up for the test.
    bodies = ["[" * 200_000, "[" + "1" * 6000 + "]", "[1] junk"]
    rows = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    assert [r.body[:3] for r in msg.accept_responses(rows).collect()] == ["[11"]
