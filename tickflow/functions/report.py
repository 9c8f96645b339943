"""Figures and display text of forecasts and intraday cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the forecast trend.
TREND_UP = "UP"
TREND_DOWN = "DOWN"
# Currency prefix of card prices (prices are quoted in BRL).
CURRENCY_PREFIX = "R$ "
# Prefix of trend chart titles.
TREND_TITLE = "Tendência: "
MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(x: Column | str) -> Column:
    """Two decimal places, half up; null when the value does not fit."""
    return _col(x).try_cast(MONEY_TYPE)


def forecast_change_pct(prediction: Column | str, current: Column | str) -> Column:
    """``(prediction - current) / current * 100`` to four places; null when current is 0."""
    p, c = _col(prediction), _col(current)
    return F.round(F.try_divide(p - c, c) * F.lit(100.0), 4)


def trend_label(change_pct: Column | str, up: str = TREND_UP, down: str = TREND_DOWN) -> Column:
    """Up when the rounded change is positive, otherwise down (null and zero are down)."""
    return F.when(_col(change_pct) > 0, F.lit(up)).otherwise(F.lit(down))


def price_change_pct(delta: Column | str, base: Column | str) -> Column:
    """``delta / base * 100``; null when base is 0 or null."""
    return F.try_divide(_col(delta), _col(base)) * F.lit(100.0)


def card_value_text(price: Column | str, prefix: str = CURRENCY_PREFIX) -> Column:
    """``R$ 351,750.50``: comma thousands, two decimals, ties to even."""
    return F.concat(F.lit(prefix), F.format_number(_col(price), 2))


def trend_title(asset_id: Column | str) -> Column:
    """``Tendência: Aurelcoin``: the id with its first letter in upper case and the rest in lower case."""
    text = _col(asset_id)
    return F.concat(F.lit(TREND_TITLE), F.upper(F.left(text, F.lit(1))), F.lower(F.substring(text, 2, 2**31 - 1)))


def card_delta_text(delta_abs: Column | str, delta_pct: Column | str) -> Column:
    """``1,750.50 (0.50%)``; the percentage has no separators; null without a percentage."""
    pct = F.regexp_replace(F.format_number(_col(delta_pct), 2), ",", "")
    text = F.concat(F.format_number(_col(delta_abs), 2), F.lit(" ("), pct, F.lit("%)"))
    return F.when(_col(delta_pct).isNotNull(), text)
