"""Market-wide jobs over the landed ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import features as feat
from tickflow.operators import layers, market
from tickflow.operators.comovement import co_movement
from tickflow.plans.batch import bronze_plan, open_tables, silver_plan


def hourly_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean per asset id, incomplete hours included."""
    return feat.hourly_average_by_id(layers.bucketed_silver(bronze_plan(open_tables(spark, tables_dir)), "hour"))


def market_movers_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gainers and losers: every asset's change over its latest 24 hours and its place in the market."""
    return market.movers(silver_plan(open_tables(spark, tables_dir)))


def feed_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ticks took from the market to the log and from the log to the lake, per hour."""
    return market.feed_latency(bronze_plan(open_tables(spark, tables_dir)))


def daily_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each asset's hourly price swung on each day."""
    return market.daily_volatility(hourly_by_id(spark, tables_dir))


def price_series_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's last price per minute, for charts over long histories."""
    return market.minute_series(layers.bucketed_silver(bronze_plan(open_tables(spark, tables_dir)), "minute"))


def price_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of an asset's hourly price by 5% since its last alert."""
    return market.move_alerts(hourly_by_id(spark, tables_dir))


def co_moving_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the hourly returns of every two assets go together."""
    return co_movement(hourly_by_id(spark, tables_dir))
