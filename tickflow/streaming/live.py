"""Live figures kept current as messages arrive: intraday open and last, and
the rolling history of the latest ticks.

Both are stateful streams that append versions of changed rows; the current
table is the latest version of each key (see :func:`latest_versions`).
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.functions.time import event_date, parse_event_time
from tickflow.operators.messages import flatten_ticks
from tickflow.session import ship_package

ARRIVAL = ["arrival_us", "partition", "offset", "pos"]
# Rows of the live view's rolling history.
HISTORY_ROWS = 1000
# Tasks that merge the partitions' latest rows before the last one does.
HISTORY_MERGE_TASKS = 16
# Stands for no event time among microseconds.
NO_TIME = -(1 << 63)


def decoded_members(messages: DataFrame) -> DataFrame:
    """Decoded members of a message stream with their arrival key and parsed event time."""
    rows = flatten_ticks(messages.withColumnRenamed("timestamp", "kafka_timestamp"))
    return rows.withColumn("arrival_us", F.unix_micros("kafka_timestamp")).withColumn(
        "event_at", parse_event_time("last_updated")
    )


def price_code(price: str = "current_price") -> list:
    """A price as (kind, value) so it survives pandas, where null and NaN look alike.

    kind 0 is a number, 1 is null and 2 is NaN.
    """
    c = F.col(price)
    kind = F.when(c.isNull(), F.lit(1)).when(F.isnan(c), F.lit(2)).otherwise(F.lit(0))
    return [kind.alias(price + "_kind"), F.when(kind == 0, c).otherwise(F.lit(0.0)).alias(price + "_value")]


def price_decode(kind: str, value: str):
    """Inverse of :func:`price_code`."""
    return (
        F.when(F.col(kind) == 1, F.lit(None).cast("double"))
        .when(F.col(kind) == 2, F.lit(float("nan")))
        .otherwise(F.col(value))
    )


def time_code(time: str):
    """A time as whole microseconds: pandas has no times of the years 0001 or 9999, and no null whole numbers."""
    return F.coalesce(F.unix_micros(time), F.lit(NO_TIME))


def time_decode(code: str):
    """Inverse of :func:`time_code`."""
    return F.when(F.col(code) != NO_TIME, F.timestamp_micros(code))


def latest_versions(changes: DataFrame, keys: list[str], version: str = "version") -> DataFrame:
    """The current table of a versioned change log: per key, the row with the highest version."""
    others = [c for c in changes.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_r")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col("_r." + c).alias(c) for c in others])


# ---------------------------------------------------------------- intraday

INTRADAY_INPUT = (
    "id string, day_num int, current_price_kind int, current_price_value double, "
    "arrival_us long, partition int, offset long, pos int"
)
INTRADAY_CHANGES = (
    "id string, day_num int, open_kind int, open_value double, last_kind int, last_value double, "
    "open_arrival_us long, last_arrival_us long, version long"
)
INTRADAY_STATE = "days binary, newest_us long"
_DAY_US = 86_400_000_000
_KEY_FIRST = ["f_at", "f_p", "f_o", "f_pos"]
_KEY_LAST = ["l_at", "l_p", "l_o", "l_pos"]


def _day_ends(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per (asset, day): the first and the last member in arrival order, side by side."""
    ordered = pdf.sort_values(ARRIVAL, kind="mergesort")
    groups = ordered.groupby(["id", "day_num"], sort=False)
    first, last = groups.head(1).set_index(["id", "day_num"]), groups.tail(1).set_index(["id", "day_num"])
    out = pd.DataFrame(index=first.index)
    for target, src in zip(_KEY_FIRST, ARRIVAL):
        out[target] = first[src]
    out["f_kind"], out["f_value"] = first["current_price_kind"], first["current_price_value"]
    last = last.reindex(first.index)
    for target, src in zip(_KEY_LAST, ARRIVAL):
        out[target] = last[src]
    out["l_kind"], out["l_value"] = last["current_price_kind"], last["current_price_value"]
    return out.reset_index()


def _partition_day_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keeps, per partition, only each (asset, day)'s first and last member, batch by batch."""
    cols = ["id", "day_num", "current_price_kind", "current_price_value", *ARRIVAL]
    kept = None
    for pdf in batches:
        ends = _day_ends(pdf if kept is None else pd.concat([kept, pdf], ignore_index=True))
        sides = ((_KEY_FIRST, "f_kind", "f_value"), (_KEY_LAST, "l_kind", "l_value"))
        kept = pd.concat([ends[["id", "day_num", kind, value, *keys]].set_axis(cols, axis=1) for keys, kind, value in sides], ignore_index=True)
    if kept is not None:
        yield kept


def _earlier(a: pd.DataFrame, a_cols: list[str], b: pd.DataFrame, b_cols: list[str]) -> pd.Series:
    """Row-wise: is key ``a`` before key ``b`` (lexicographic over the columns)?"""
    result = pd.Series(False, index=a.index)
    decided = pd.Series(False, index=a.index)
    for ca, cb in zip(a_cols, b_cols):
        lt, gt = a[ca] < b[cb], a[ca] > b[cb]
        result = result | (~decided & lt)
        decided = decided | lt | gt
    return result


def _intraday_update(keep_us: int | None):
    """Merges a micro-batch into an asset's days; ``keep_us`` is how long a day stays open after its end."""

    def open_days(ends: pd.DataFrame, newest: int) -> pd.Series:
        return (ends.index.to_series().astype("int64") + 1) * _DAY_US > newest - keep_us

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = _day_ends(pd.concat(list(batches), ignore_index=True)).set_index("day_num")
        newest = int(batch["l_at"].max())
        batch["version"] = 1
        merged = batch
        if state.exists:
            kept, before = _from_bytes(state.get[0]).set_index("day_num"), state.get[1]
            newest = max(newest, before)
            if keep_us is not None:
                batch = batch[open_days(batch, before)].copy()
            both = batch.join(kept, how="left", rsuffix="_k")
            seen = both["version_k"].notna()
            keep_first = seen & _earlier(both, [c + "_k" for c in _KEY_FIRST], both, _KEY_FIRST)
            keep_last = seen & _earlier(both, _KEY_LAST, both, [c + "_k" for c in _KEY_LAST])
            for cols, mask in ((_KEY_FIRST + ["f_kind", "f_value"], keep_first),
                               (_KEY_LAST + ["l_kind", "l_value"], keep_last)):
                for c in cols:
                    batch[c] = both[c].where(~mask, both[c + "_k"]).astype(batch[c].dtype)
            batch["version"] = both["version_k"].fillna(0).astype("int64") + 1
            merged = pd.concat([kept.drop(index=batch.index, errors="ignore"), batch])
        if keep_us is not None:
            merged = merged[open_days(merged, newest)]
        state.update((_to_bytes(merged.reset_index()), newest))
        out = batch.reset_index()
        yield pd.DataFrame(
            {
                "id": key[0],
                "day_num": out["day_num"].astype("int32"),
                "open_kind": out["f_kind"].astype("int32"),
                "open_value": out["f_value"],
                "last_kind": out["l_kind"].astype("int32"),
                "last_value": out["l_value"],
                "open_arrival_us": out["f_at"],
                "last_arrival_us": out["l_at"],
                "version": out["version"].astype("int64"),
            }
        )

    return run


def intraday_changes(messages: DataFrame, watermark_days: float | None = None) -> DataFrame:
    """Per asset and UTC day, the open and last price in arrival order, as versioned changes.

    One state per asset holds its days; each micro-batch is first reduced per
    partition to every (asset, day)'s first and last member, so a hot asset's
    batch reaches its group as a handful of rows. Without ``watermark_days`` a late
    tick updates its own day whenever it arrives, and state grows by a row a day.
    With it, a day leaves the state once the asset's messages have got that many
    days past its end; its last figures stand, and later ticks for it are passed over.
    """
    ship_package(messages.sparkSession)
    members = decoded_members(messages).filter(F.col("id").isNotNull() & F.col("event_at").isNotNull())
    keyed = members.select(
        "id", F.datediff(event_date("event_at"), F.lit("1970-01-01").cast("date")).alias("day_num"),
        *price_code(), *ARRIVAL,
    )
    reduced = keyed.mapInPandas(_partition_day_ends, INTRADAY_INPUT)
    changes = reduced.groupBy("id").applyInPandasWithState(
        _intraday_update(None if watermark_days is None else int(watermark_days * _DAY_US)), INTRADAY_CHANGES, INTRADAY_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return changes.select(
        "id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_num")).alias("day"),
        price_decode("open_kind", "open_value").alias("open_price"),
        price_decode("last_kind", "last_value").alias("last_price"),
        "open_arrival_us", "last_arrival_us", "version",
    )


# ---------------------------------------------------------------- rolling history

HISTORY_COLUMNS = ["partition", "offset", "pos", "timestamp", "id", "symbol", "name", "current_price",
                   "last_updated"]
HISTORY_CHANGES = (
    "partition int, offset long, pos int, timestamp timestamp, id string, symbol string, name string, "
    "current_price_kind int, current_price_value double, event_us long, arrival_us long, version long"
)
HISTORY_STATE = "rows binary, version long"
_HISTORY_INPUT = (
    "partition int, offset long, pos int, timestamp timestamp, id string, symbol string, name string, "
    "current_price_kind int, current_price_value double, event_us long, arrival_us long"
)


def _latest(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    if len(pdf) <= n:
        return pdf
    return pdf.sort_values(ARRIVAL, ascending=False, kind="mergesort").head(n)


def _partition_latest(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            kept = _latest(pdf if kept is None else pd.concat([kept, pdf], ignore_index=True), n)
        if kept is not None:
            yield kept

    return run


def _to_bytes(pdf: pd.DataFrame) -> bytes:
    sink = io.BytesIO()
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue()


def _from_bytes(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(io.BytesIO(data)).read_all().to_pandas()


def _history_update(n: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = _from_bytes(state.get[0]) if state.exists else None
        version = state.get[1] if state.exists else 0
        for pdf in batches:
            pdf = pdf.drop(columns=["_all"])
            kept = _latest(pdf if kept is None else pd.concat([kept, pdf], ignore_index=True), n)
        version += 1
        state.update((_to_bytes(kept.reset_index(drop=True)), version))
        yield kept.assign(version=version)

    return run


def history_versions(messages: DataFrame, n: int = HISTORY_ROWS) -> DataFrame:
    """The ``n`` members latest in arrival order, re-emitted in full after every micro-batch.

    Each partition first keeps only its own latest ``n`` members, and a fixed
    number of tasks merges those, so the one group that joins them to the
    retained history receives a bounded number of rows, however large the batch.
    """
    ship_package(messages.sparkSession)
    members = decoded_members(messages).select(
        "partition", "offset", "pos", F.col("kafka_timestamp").alias("timestamp"), "id", "symbol", "name",
        *price_code(), time_code("event_at").alias("event_us"), "arrival_us",
    )
    reduced = members.mapInPandas(_partition_latest(n), _HISTORY_INPUT)
    reduced = reduced.repartition(HISTORY_MERGE_TASKS).mapInPandas(_partition_latest(n), _HISTORY_INPUT)
    versions = reduced.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandasWithState(
        _history_update(n), HISTORY_CHANGES, HISTORY_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return versions.select(
        "partition", "offset", "pos", "timestamp", "id", "symbol", "name",
        price_decode("current_price_kind", "current_price_value").alias("current_price"),
        time_decode("event_us").alias("last_updated"), "arrival_us", "version",
    )
