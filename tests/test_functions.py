"""Column functions: event-time parsing, payload decoding and report text."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tickflow.functions import (
    card_delta_text,
    card_value_text,
    decode_payload,
    event_date,
    event_time_of_day,
    forecast_change_pct,
    hour_label,
    parse_event_time,
    payload_shape,
    to_money,
    trend_label,
)


def test_event_time_rule(spark):
    cases = {
        "2024-01-01T23:30:00.123-03:00": dt.datetime(2024, 1, 2, 2, 30, 0, 123000),
        "2024-01-02T02:30:00.123Z": dt.datetime(2024, 1, 2, 2, 30, 0, 123000),
        "2024-01-02T02:30:00Z": dt.datetime(2024, 1, 2, 2, 30),
        "2024-01-02T02:30:00": dt.datetime(2024, 1, 2, 2, 30),
        "2024-01-02T02:30:00+05:30": dt.datetime(2024, 1, 1, 21, 0),
        "2024-01-02 02:30:00": None,
        "2024-01-02": None,
        "2025-13-40T99:00:00Z": None,
        "2025-02-30T10:00:00Z": None,
        "junk": None,
        "n/a": None,
        "0": None,
        "": None,
        " ": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time("s").alias("t")).collect()}
    assert got == cases


def test_calendar_labels(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00.987-03:00",)], "s string").select(
        parse_event_time("s").alias("t")
    )
    row = df.select(event_date("t"), event_time_of_day("t"), hour_label("t")).first()
    assert tuple(row) == (dt.date(2024, 1, 2), "02:30:00", "2024-01-02 02")


# Made-up message bodies covering the decoding rules.
PAYLOADS = [
    ('[{"id":"a","current_price":5,"x":1}]', "array", [("a", 5.0)]),
    ('{"id":"a","current_price":5.5}', "object", [("a", 5.5)]),
    ("[]", "empty", []),
    ('[{"id":"a"', "unreadable", None),
    ("null", "unreadable", None),
    ("", "unreadable", None),
    ("[1,2]", "unreadable", None),
    ('[{"id":"a"},3]', "unreadable", None),
    ('[null,{"id":"b"}]', "array", [(None, None), ("b", None)]),
    ('[{"id":"a","current_price":"oops"},{"id":"b","current_price":2}]', "array", [("a", None), ("b", 2.0)]),
    ('[{"id":"a","current_price":"1.5"}]', "array", [("a", None)]),
    ('[{"id":7,"current_price":NaN}]', "array", [("7", math.nan)]),
    ('{"status":{"error_code":429}}', "object", [(None, None)]),
    (None, "unreadable", None),
]


def test_payload_rules(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in PAYLOADS], "b string")
    rows = df.select(payload_shape("b").alias("shape"), decode_payload("b").alias("p")).collect()
    for (body, shape, members), row in zip(PAYLOADS, rows):
        assert row.shape == shape, body
        if members is None:
            assert row.p is None, body
            continue
        got = [(None, None) if m is None else (m.id, m.current_price) for m in row.p]
        assert len(got) == len(members), body
        for (gid, gp), (eid, ep) in zip(got, members):
            assert gid == eid
            assert (gp is None and ep is None) or (math.isnan(gp) and math.isnan(ep)) or gp == ep


def test_only_one_complete_document_decodes(spark):
    """Bodies made up for the test."""
    good = ['[{"id":"a","current_price":NaN}]', ' {"id":"a","current_price":1.5} ', '[{"id":"]}, {\\"x"}]', "[]", "[null]"]
    bad = ['[{"id":"a"}] junk', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '[{"id":"a"}],[]', "[{'id':'a'}]", '[{"id":"a"}]]', '{"id":"a"}]', "", "null", '[{"id":"a"}, 5]', '[{"id":"a"']
    rows = spark.createDataFrame([(b,) for b in good + bad], "b string").select("b", decode_payload("b").alias("p")).collect()
    assert [r.b for r in rows if r.p is not None] == good
    quoted = [('[{"id":"a","current_price":"NaN"},{"id":"b","current_price" : "-Infinity"},{"id":"NaN","current_price":2},{"id":"c","current_price":"2"}]',)]
    found = spark.createDataFrame(quoted, "b string").select(decode_payload("b").alias("p")).first().p
    assert str([(t.id, t.current_price) for t in found]) == str([("a", math.nan), ("b", -math.inf), ("NaN", 2.0), ("c", None)])
    numbers = [('[{"id":1.50,"name": -0.10e5,"symbol":"\\"id\\":7","current_price":1.50}]',)]
    tick = spark.createDataFrame(numbers, "b string").select(decode_payload("b").alias("p")).first().p[0]
    assert (tick.id, tick.name, tick.symbol, tick.current_price) == ("1.50", "-0.10e5", '"id":7', 1.5)


def test_forecast_figures(spark):
    cases = [
        (100.0, 101.5, 1.5, "UP"),
        (100.0, 99.0, -1.0, "DOWN"),
        (100.0, 100.0, 0.0, "DOWN"),
        (100.0, 100.00004, 0.0, "DOWN"),
        (0.0, 5.0, None, "DOWN"),
    ]
    df = spark.createDataFrame([(c, p) for c, p, _, _ in cases], "c double, p double")
    change = forecast_change_pct("p", "c")
    rows = df.select(change.alias("x"), trend_label(change).alias("t"), to_money("p").alias("m")).collect()
    assert [(r.x, r.t) for r in rows] == [(x, t) for _, _, x, t in cases]
    assert str(rows[0].m) == "101.50"


def test_card_text(spark):
    cases = [
        (351750.5, 1750.5, 0.5, "R$ 351,750.50", "1,750.50 (0.50%)"),
        (351750.5, -249.5, -0.0708, "R$ 351,750.50", "-249.50 (-0.07%)"),
        (339000.0, -1000.0, -0.2941, "R$ 339,000.00", "-1,000.00 (-0.29%)"),
        (0.125, 0.125, 1234.125, "R$ 0.12", "0.12 (1234.12%)"),
        (1.0, 0.0, None, "R$ 1.00", None),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "last double, d double, pct double")
    rows = df.select(card_value_text("last").alias("v"), card_delta_text("d", "pct").alias("t")).collect()
    assert [(r.v, r.t) for r in rows] == [(c[3], c[4]) for c in cases]


def test_python_formatting_agrees(spark):
    values = [0.125, 2.675, 1234.565, -0.005, 1e7 + 0.015]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(F.format_number("v", 2)).collect()]
    assert got == [f"{v:,.2f}" for v in values]
