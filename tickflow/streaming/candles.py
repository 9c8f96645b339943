"""Daily candles from the message log, each written once, when its day can no longer change.

A member of a message counts for the day of its event time if that lies within ``lag_days`` of the message's own time. So once the
log has got ``lag_days`` past the end of a day, nothing can be added to it: its candles are appended and their state is
dropped. State therefore holds a few days per asset, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.functions.time import event_date
from tickflow.operators.market import is_price
from tickflow.session import ship_package
from tickflow.streaming.live import ARRIVAL, decoded_members

LAG_DAYS = 3
DAY_MS = 86_400_000
CANDLES = "id string, day_num int, open double, high double, low double, close double"
_STATE = "open_at array<long>, close_at array<long>, open double, high double, low double, close double"


def _candle_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a micro-batch's prices of one asset and day, or give its candle once the day is over for good."""
    if state.hasTimedOut:
        figures = state.get[2:]
        state.remove()
        yield pd.DataFrame([(*key, *figures)], columns=[c.split()[0] for c in CANDLES.split(", ")])
        return
    day_end = (int(key[1]) + 1) * DAY_MS
    if day_end <= state.getCurrentWatermarkMs():
        return
    # Positions are the event time, then the arrival. At the close the latest time counts, and of its members the first to arrive.
    open_at, close_at, opening, high, low, closing = state.get if state.exists else (None, None, None, 0.0, float("inf"), None)
    open_at, close_at = (None if at is None else tuple(at) for at in (open_at, close_at))
    for pdf in batches:
        first = pdf.sort_values(["event_us", *ARRIVAL]).iloc[0]
        last = pdf[pdf["event_us"] == pdf["event_us"].max()].sort_values(ARRIVAL).iloc[0]
        at = tuple(int(first[c]) for c in ("event_us", *ARRIVAL))
        if open_at is None or at < open_at:
            open_at, opening = at, float(first["current_price"])
        at = (-int(last["event_us"]), *(int(last[c]) for c in ARRIVAL))
        if close_at is None or at < close_at:
            close_at, closing = at, float(last["current_price"])
        high, low = max(high, float(pdf["current_price"].max())), min(low, float(pdf["current_price"].min()))
    state.update((list(open_at), list(close_at), opening, high, low, closing))
    # The candle is due when the watermark has reached the day's end.
    state.setTimeoutTimestamp(day_end - 1)


def daily_candles(messages: DataFrame, lag_days: int = LAG_DAYS) -> DataFrame:
    """Stream of (id, day, open, high, low, close), one row per asset and finished UTC day, never rewritten.

    Only finite prices above 0 count. Messages are expected in the order of their timestamps; how micro-batches cut them
    makes no difference.
    """
    ship_package(messages.sparkSession)
    members = decoded_members(messages.withWatermark("timestamp", f"{lag_days} days")).where("id is not null").where(is_price("current_price"))
    distance = F.abs(F.unix_micros("event_at") - F.unix_micros("kafka_timestamp"))
    counted = members.where(distance <= lag_days * DAY_MS * 1000).select(
        "id", F.datediff(event_date("event_at"), F.lit("1970-01-01").cast("date")).alias("day_num"),
        "kafka_timestamp", F.unix_micros("event_at").alias("event_us"), "current_price", *ARRIVAL,
    )
    candles = counted.groupBy("id", "day_num").applyInPandasWithState(_candle_update, CANDLES, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return candles.select("id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_num")).alias("day"), "open", "high", "low", "close")
