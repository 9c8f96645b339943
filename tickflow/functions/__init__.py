"""Column expressions shared by the operators. All run inside the JVM."""

from tickflow.functions.payload import decode_payload, payload_shape
from tickflow.functions.report import (
    card_delta_text,
    card_value_text,
    forecast_change_pct,
    price_change_pct,
    to_money,
    trend_label,
)
from tickflow.functions.time import (
    arrival_instant,
    event_date,
    event_time_of_day,
    hour_label,
    hour_start,
    is_iso_instant,
    parse_event_time,
)

__all__ = [
    "arrival_instant",
    "card_delta_text",
    "card_value_text",
    "decode_payload",
    "event_date",
    "event_time_of_day",
    "forecast_change_pct",
    "hour_label",
    "hour_start",
    "is_iso_instant",
    "parse_event_time",
    "payload_shape",
    "price_change_pct",
    "to_money",
    "trend_label",
]
