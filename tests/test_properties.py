"""Property tests: silver's survivor against a brute-force pick, independent of
input layout, and packing then decoding returns the members."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.operators import layers
from tickflow.operators import messages as msg

RAW_DDL = (
    "topic string, partition bigint, offset bigint, pos int, kafka_timestamp string, ingested_at string, "
    "id string, symbol string, name string, current_price double, last_updated string, landed_file string"
)

# Made-up raw rows: a few ids and instants so that keys collide often.
raw_row = st.tuples(
    st.sampled_from(["a", "b", "A", "a "]),
    st.sampled_from(["2024-01-01T00:00:00Z", "2023-12-31T21:00:00-03:00", "2024-01-01T00:00:01Z", "junk", None]),
    st.integers(0, 3),
    st.integers(0, 5),
    st.integers(0, 2),
    st.one_of(st.none(), st.floats(0, 1000, allow_nan=False)),
)


def brute_force_silver(rows):
    import datetime as dt

    def parse(s):
        if s in ("2024-01-01T00:00:00Z", "2023-12-31T21:00:00-03:00"):
            return dt.datetime(2024, 1, 1)
        if s == "2024-01-01T00:00:01Z":
            return dt.datetime(2024, 1, 1, 0, 0, 1)
        return None

    best = {}
    for asset, updated, second, offset, pos, price in rows:
        key = (asset, parse(updated))
        rank = (second, 0, offset, pos, price is None, price if price is not None else -1.0)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, price)
    return sorted(((k[0], k[1], v[1]) for k, v in best.items()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_row, min_size=1, max_size=25), st.integers(1, 4))
def test_silver_survivor_matches_brute_force_and_ignores_layout(spark, rows, parts):
    data = [("quotes", 0, offset, pos, f"2024-01-02T00:00:0{second}.000Z", "x", asset, "s", "N", price, updated, "f")
            for asset, updated, second, offset, pos, price in rows]
    raw = spark.createDataFrame(data, RAW_DDL)
    expected = brute_force_silver(rows)
    for layout in (raw, raw.repartition(parts).orderBy(F.rand(parts))):
        silver = layers.bronze_to_silver(layers.raw_to_bronze(layout))
        got = sorted(((r.id, r.last_updated, r.current_price) for r in silver.collect()), key=repr)
        assert got == expected


member = st.one_of(
    st.none(),
    st.tuples(
        st.one_of(st.none(), st.text(max_size=6)),
        st.one_of(st.none(), st.text(max_size=3)),
        st.one_of(st.none(), st.text(max_size=8)),
        st.one_of(st.none(), st.floats(allow_infinity=False), st.just(math.nan)),
        st.one_of(st.none(), st.just("2024-01-01T00:00:00Z")),
    ),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(member, min_size=1, max_size=5), min_size=1, max_size=4))
def test_pack_then_decode_returns_members(spark, snapshots):
    rows = []
    for offset, members in enumerate(snapshots):
        for pos, m in enumerate(members):
            fields = m if m is not None else (None,) * 5
            rows.append(("quotes", 0, offset, pos, "t", "t", *fields, "f"))
    landed = spark.createDataFrame(rows, RAW_DDL)
    packed = msg.pack_snapshots(landed)
    decoded = packed.select("offset", "members", msg.decode_payload("value").alias("d")).collect()
    assert len(decoded) == len(snapshots)
    for r in decoded:
        original = snapshots[r.offset]
        assert r.members == len(original) == len(r.d)
        for got, want in zip(r.d, original):
            want = want if want is not None else (None,) * 5
            for a, b in zip(tuple(got), want):
                if isinstance(b, float) and math.isnan(b):
                    assert isinstance(a, float) and math.isnan(a)
                else:
                    assert a == b
