"""Silver built continuously from landed files, and the hourly mean kept live.

The silver stream keeps one state per group of assets and time bucket: a table of the rows it has kept there, one per
asset and parsed event instant. Each micro-batch's rows of a bucket are merged into it in one go, as most assets have so
few rows a day that a merge of their own would cost far more than the rows in it. A row that arrives later in the
stream but earlier in arrival order (a slower partition, a replayed file) replaces the kept one: the stream appends a
retraction of the old row and the new row, so the change table stays append-only and downstream sums can be corrected.

The hourly stream reads the silver change table as its own stream and keeps, per group of display names and day, an
exact running sum and counts of each name's hours, appending the hour's new mean each time it changes. Neither stream cuts off
late data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.functions.time import hour_label
from tickflow.operators import layers
from tickflow.session import ship_package
from tickflow.streaming.live import _from_bytes, _to_bytes, latest_versions, price_code, price_decode, time_code, time_decode

ARRIVAL = ["arrival_us", "partition", "offset", "pos"]
# Stands for a missing part of the arrival, which sorts first.
NO_PART = -(1 << 63)
# Order of copies that arrived as one, as the batch silver job has it: the most complete, then the smallest values with NaN last.
CONTENTS = ["no_price", "no_name", "no_symbol", "current_price_kind", "current_price_value", "name_text", "symbol_text"]
# Days that one state of the silver stream covers. Shorter buckets suit markets with more ticks a day than ASSET_GROUPS tasks should hold.
BUCKET_DAYS = 1.0
# Groups into which a hash deals assets and names. Like BUCKET_DAYS it stays the same for the life of a checkpoint.
ASSET_GROUPS = 16

SILVER_CHANGES = (
    "id string, event_us long, name string, symbol string, current_price_kind int, "
    "current_price_value double, arrival_us long, partition long, offset long, pos long, "
    "change int, version long"
)
SILVER_CHANGE_COLUMNS = [f.split()[0] for f in SILVER_CHANGES.split(", ")]
_STATE = "rows binary"


def _survivors(rows: pd.DataFrame, asset: np.ndarray | int = 0) -> pd.DataFrame:
    """The row to keep of each event instant of an asset, by instant; of equal rows the one that stands first.

    ``asset`` numbers each row's asset.
    """
    keys = np.column_stack([np.broadcast_to(asset, len(rows)), rows[["event_us", *ARRIVAL]].to_numpy("int64")])
    order = np.lexsort(keys.T[::-1])
    same = keys[order[1:]] == keys[order[:-1]]
    copy = same.all(axis=1)
    if copy.any():
        # Only rows that arrived as one are told apart by their content, which takes far longer to sort.
        at = np.flatnonzero(np.append(copy, False) | np.append(False, copy))
        tied = rows.iloc[order[at]].reset_index(drop=True)
        tied = tied.assign(run=np.cumsum(np.append(True, ~copy))[at], name_text=tied["name"].fillna(""), symbol_text=tied["symbol"].fillna(""))
        order[at] = order[at][tied.sort_values(["run", *CONTENTS], kind="stable").index.to_numpy()]
    return rows.iloc[order[np.append(True, ~same[:, :2].all(axis=1))]].reset_index(drop=True)


def _merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(parts, ignore_index=True)
    return _survivors(rows, pd.factorize(rows["id"])[0])


def _silver_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's rows of one bucket into the kept ones, and tell what changed."""
    before = _from_bytes(state.get[0]) if state.exists else None
    parts = [] if before is None else [before]
    merged = sum(map(len, parts))
    for pdf in batches:
        parts.append(pdf.drop(columns=["assets", "bucket"]).assign(version=0))
        # Rows wait until they are as many as those merged, so that a large bucket is not sorted again for each batch.
        if sum(map(len, parts)) >= 2 * merged:
            parts = [_merged(parts)]
            merged = len(parts[0])
    kept = _merged(parts) if len(parts) > 1 else parts[0]
    is_new = kept["version"] == 0
    if not is_new.any():
        return
    added, retracted = kept.loc[is_new, ["id", "event_us"]], kept.iloc[:0]
    if before is not None:
        versions = added.merge(before[["id", "event_us", "version"]], how="left", on=["id", "event_us"])["version"]
        retracted = before.merge(added, on=["id", "event_us"])
        kept.loc[is_new, "version"] = versions.fillna(0).to_numpy("int64") + 1
    else:
        kept["version"] = 1
    state.update((_to_bytes(kept),))
    # A retraction carries the version of the row that takes its place.
    retracted = retracted.assign(version=retracted["version"] + 1)
    yield pd.concat([retracted.assign(change=-1), kept[is_new].assign(change=1)], ignore_index=True)[SILVER_CHANGE_COLUMNS]


def _group_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ASSET_GROUPS))


def silver_changes(raw: DataFrame, commits: DataFrame | None = None, bucket_days: float = BUCKET_DAYS) -> DataFrame:
    """Stream of silver changes from a stream of landed rows (with ``landed_file``).

    Rows are filtered and typed as bronze and silver define; each output row
    is an addition (``change = 1``) or a retraction (``change = -1``) with the
    micro-batch's stamp as ``processed_to_silver``. A stream over a landing
    folder (:func:`~tickflow.sources.tables.stream_landed_json`) brings committed
    files only, as they are committed. For other streams ``commits`` is the commit
    log, which must list every file that the run will read. ``bucket_days`` stays the same
    for the life of a checkpoint.
    """
    ship_package(raw.sparkSession)
    bronze = layers.raw_to_bronze(raw if commits is None else layers.committed_only(raw, commits))
    arrival = layers.arrival_key()
    part = lambda c: F.coalesce(c.cast("long"), F.lit(NO_PART))
    event = time_code("last_updated")
    typed = layers.type_ticks(bronze, keep=layers.ARRIVAL_ORDER).select(
        _group_of("id").alias("assets"), "id", F.floor(event / int(bucket_days * 86_400_000_000)).alias("bucket"), event.alias("event_us"), "name", "symbol", *price_code(),
        part(F.unix_micros(arrival["at"])).alias("arrival_us"), *[part(arrival[c]).alias(c) for c in ARRIVAL[1:]],
        *[F.col(c).isNull().cast("long").alias(f"no_{alias}") for c, alias in (("current_price", "price"), ("name", "name"), ("symbol", "symbol"))],
    )
    changes = typed.groupBy("assets", "bucket").applyInPandasWithState(
        _silver_update, SILVER_CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    return changes.select(
        "id", time_decode("event_us").alias("last_updated"), "name", "symbol",
        price_decode("current_price_kind", "current_price_value").alias("current_price"),
        *ARRIVAL, "change", "version", F.current_timestamp().alias("processed_to_silver"),
    )


def current_silver(changes: DataFrame) -> DataFrame:
    """The silver table that a change table describes."""
    added = changes.filter(F.col("change") == 1).drop("change")
    current = latest_versions(added, ["id", "last_updated"])
    return current.select(
        "id", "name", "symbol", "current_price", "last_updated",
        F.to_date("last_updated").alias("last_updated_date"),
        F.date_format("last_updated", "HH:mm:ss").alias("last_updated_time"),
        "processed_to_silver",
    )


# ---------------------------------------------------------------- hourly mean

HOURLY_CHANGES = "name string, date_hour_ref string, avg_kind int, avg_value double, rows long, version long"
_SUMS = ["name", "date_hour_ref", "sum_hi", "sum_lo", "numbers", "nans", "rows", "version"]


def _hourly_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a micro-batch's changes of some names' day to the sums of their hours."""
    sums = {row[:2]: row for row in _from_bytes(state.get[0]).itertuples(index=False, name=None)} if state.exists else {}
    touched = set()
    for pdf in batches:
        group = pdf.groupby(["name", "date_hour_ref"], sort=False).ngroup().to_numpy()
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        change, kind = pdf["change"].to_numpy("int64")[order], pdf["current_price_kind"].to_numpy()[order]
        signed = (pdf["current_price_value"].to_numpy()[order] * change).tolist()
        counts = [np.add.reduceat(c, starts).tolist() for c in (change * (kind == 0), change * (kind == 2), change)]
        hours = pdf[["name", "date_hour_ref"]].iloc[order[starts]].itertuples(index=False, name=None)
        for hour, start, end, *changed in zip(hours, starts.tolist(), [*starts[1:].tolist(), len(order)], *counts):
            _, _, hi, lo, numbers, nans, count, version = sums.get(hour, (*hour, 0.0, 0.0, 0, 0, 0, 0))
            # The sum is kept in two parts, so that what was added can be taken away again without a trace.
            parts = [hi, lo, *signed[start:end]]
            hi = math.fsum(parts)
            lo = math.fsum([*parts, -hi]) if math.isfinite(hi) else 0.0
            version += hour not in touched
            touched.add(hour)
            sums[hour] = *hour, hi, lo, numbers + changed[0], nans + changed[1], count + changed[2], version
    table = pd.DataFrame(sums.values(), columns=_SUMS)
    state.update((_to_bytes(table),))
    now = table[[hour in touched for hour in sums]]
    kind = (now["numbers"] == 0).astype(int).mask(now["nans"] > 0, 2)
    mean = (now["sum_hi"] / now["numbers"].clip(lower=1)).where(kind == 0, 0.0)
    yield pd.DataFrame({"name": now["name"], "date_hour_ref": now["date_hour_ref"], "avg_kind": kind, "avg_value": mean, "rows": now["rows"], "version": now["version"]})


def hourly_changes(silver_change_stream: DataFrame) -> DataFrame:
    """Stream of per-name hourly means from a stream of silver changes."""
    ship_package(silver_change_stream.sparkSession)
    ticks = silver_change_stream.select(
        _group_of("name").alias("names"), "name", F.to_date("last_updated").cast("string").alias("day"), hour_label("last_updated").alias("date_hour_ref"), *price_code(), "change"
    ).filter(F.col("name").isNotNull() & F.col("date_hour_ref").isNotNull())
    changes = ticks.groupBy("names", "day").applyInPandasWithState(
        _hourly_update, HOURLY_CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    return changes.select(
        "name", "date_hour_ref", price_decode("avg_kind", "avg_value").alias("avg_price"), "rows", "version"
    )


def current_hourly(changes: DataFrame) -> DataFrame:
    """The hourly table that a change table describes; hours whose rows were all retracted are gone."""
    current = latest_versions(changes, ["name", "date_hour_ref"])
    return current.filter(F.col("rows") > 0).select("name", "date_hour_ref", "avg_price")
