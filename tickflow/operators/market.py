"""Market-wide figures: movers, volatility, alerts and series at minute steps.

A busy asset's ticks are first reduced by aggregates that start in each task. Windows run over hourly means, which
are few per asset, and a rank over the whole market is put together from ranks within ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tickflow.functions.payload import decode_payload
from tickflow.functions.time import arrival_instant, hour_label, hour_start, parse_event_time
from tickflow.schemas import TICK
from tickflow.session import frozen

# Standard deviations below this are rounding errors of a steady price.
STEADY = 1e-9
# A summary of this accuracy names a value whose position is off by at most a thousandth of all values.
QUANTILE_ACCURACY = 1000


def is_price(price: Column | str) -> Column:
    """True for a finite price above 0."""
    price = F.col(price) if isinstance(price, str) else price
    return price.isNotNull() & (price > 0) & (price < float("inf"))


def market_place(rows: DataFrame, by: str) -> DataFrame:
    """Adds ``place``, 1 + the number of rows with a greater ``by``; equal rows share a place.

    Rows are dealt to tasks by ranges of ``by``, ranked there, and moved on by the sizes of the ranges above, so no task
    holds all rows.
    """
    ranges = frozen(rows.repartitionByRange(F.desc(by)).withColumn("_range", F.spark_partition_id()), "market-ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, so this window is small however large the market is.
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_size").over(above), F.lit(0)).alias("_above"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(by)))
    return ranges.withColumn("_place", within).join(sizes, "_range").withColumn("place", F.col("_above") + F.col("_place")).drop("_range", "_above", "_place")


def movers(silver: DataFrame, hours: int = 24) -> DataFrame:
    """Each asset's change over its latest ``hours``, ranked over the whole market.

    The base is the asset's last price at least ``hours`` and less than twice as long before its latest tick; assets
    without one are left out, and so is the empty id, which mixes assets.
    """
    ticks = silver.where("last_updated is not null and id <> ''").where(is_price("current_price")).select("id", "last_updated", "current_price")
    ticks = frozen(ticks, "market-ticks")
    tick = F.struct("last_updated", "current_price")
    latest = ticks.groupBy("id").agg(F.max(tick).alias("last"))
    back = lambda n: F.col("last.last_updated") - F.expr(f"interval {n} hours")
    earlier = ticks.join(latest, "id").where((F.col("last_updated") <= back(hours)) & (F.col("last_updated") > back(2 * hours)))
    based = earlier.groupBy("id", "last").agg(F.max(tick).alias("base"))
    last, base = F.col("last.current_price"), F.col("base.current_price")
    changes = based.select(
        "id", F.col("last.last_updated").alias("as_of"), last.alias("last_price"),
        F.col("base.last_updated").alias("base_at"), base.alias("base_price"), ((last - base) / base * 100).alias("change_pct"),
    )
    return market_place(changes, "change_pct")


def feed_latency(bronze: DataFrame) -> DataFrame:
    """Per hour of arrival in the log, how long ticks took to get there and from there to the lake, in seconds.

    A tick counts once, from its first appearance. Medians and 95th percentiles come from summaries that tasks merge,
    not from sorted lags; the value named is one of the hour's lags, at most a thousandth of them from its position.
    """
    timed = bronze.select("id", parse_event_time("last_updated").alias("event_at"), arrival_instant("kafka_timestamp").alias("logged_at"), arrival_instant("ingested_at").alias("landed_at"))
    first = timed.where("event_at is not null").groupBy("id", "event_at").agg(F.min("logged_at").alias("logged_at"), F.min("landed_at").alias("landed_at"))
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1_000_000
    lags = first.where("logged_at is not null and landed_at is not null").select(
        hour_label("logged_at").alias("hour"), seconds("event_at", "logged_at").alias("event"), seconds("logged_at", "landed_at").alias("landing"))
    cuts = [F.percentile_approx(c, [0.5, 0.95], QUANTILE_ACCURACY).alias(c) for c in ("event", "landing")]
    hours = lags.groupBy("hour").agg(F.count(F.lit(1)).alias("ticks"), *cuts)
    return hours.select("hour", "ticks", *[F.col(c)[i].alias(f"{c}_lag_{p}") for c in ("event", "landing") for i, p in enumerate(("p50", "p95"))])


def hourly_returns(hourly: DataFrame) -> DataFrame:
    """(id, hour, ret): the logarithm of each hourly mean over that of exactly one hour before, where both are prices."""
    usable = hourly.where("id <> ''").where(is_price("avg_price"))
    hours = Window.partitionBy("id").orderBy("hour")
    before, since = F.lag("avg_price").over(hours), F.lag("hour").over(hours)
    steps = usable.select("id", "hour", F.log(F.col("avg_price") / before).alias("ret"), (F.unix_seconds(hour_start("hour")) - F.unix_seconds(hour_start(since))).alias("step"))
    return steps.where("step = 3600").drop("step")


def daily_volatility(hourly: DataFrame) -> DataFrame:
    """Per asset and day, the standard deviation of its hourly returns, where there are at least two."""
    days = hourly_returns(hourly).groupBy("id", F.to_date(F.substring("hour", 1, 10)).alias("day"))
    spread = days.agg(F.count("ret").alias("returns"), F.stddev_samp("ret").alias("deviation")).where("returns >= 2")
    return spread.select("id", "day", "returns", F.when(F.col("deviation") < STEADY, 0.0).otherwise(F.col("deviation")).alias("volatility"))


def minute_series(silver: DataFrame) -> DataFrame:
    """Each asset's last price of every UTC minute with a tick; a missing price is not skipped.

    Silver bucketed by minute is grouped where it lies.
    """
    timed = silver.where("last_updated is not null")
    if "_bucket" not in timed.columns:
        timed = timed.withColumn("_bucket", F.date_trunc("minute", "last_updated"))
    last = F.max_by("current_price", "last_updated").alias("price")
    return timed.groupBy("id", "_bucket").agg(last).withColumnRenamed("_bucket", "minute")


def move_alerts(hourly: DataFrame, percent: float = 5.0) -> DataFrame:
    """Every time an asset's hourly mean has moved by ``percent`` since its last alert, or since its first hour.

    Each alert sets the price that the next hours are compared with, so an asset's hours are gone through in order; they
    are few, however many ticks it has.
    """
    # Room for the rounding error of a change of exactly that size.
    least = percent - 1e-9
    mean = F.struct("hour", F.col("avg_price").alias("price"))
    series = hourly.where("id <> ''").where(is_price("avg_price")).groupBy("id").agg(F.array_sort(F.collect_list(mean)).alias("means"))
    start = F.struct(F.get("means", F.lit(0)).alias("base"), F.expr("cast(array() as array<struct<hour: string, from_hour: string, from_price: double, to_price: double, change_pct: double>>)").alias("alerts"))

    def step(state: Column, mean: Column) -> Column:
        base = state["base"]
        change = (mean["price"] - base["price"]) / base["price"] * 100
        alert = F.struct(mean["hour"].alias("hour"), base["hour"].alias("from_hour"), base["price"].alias("from_price"), mean["price"].alias("to_price"), change.alias("change_pct"))
        moved = F.struct(mean.alias("base"), F.concat(state["alerts"], F.array(alert)).alias("alerts"))
        return F.when(F.abs(change) >= least, moved).otherwise(state)

    found = F.aggregate("means", start, step, lambda state: state["alerts"])
    return series.select("id", F.explode(found).alias("alert")).select("id", "alert.*")


CAPPED_PAYLOAD = ArrayType(StructType([*TICK.fields, StructField("market_cap", DoubleType())]))


def market_shares(messages: DataFrame) -> DataFrame:
    """Per UTC day, each asset's last market value, its share of the day's market and its place.

    The value comes from a field that the lake's fixed payload schema drops, so the message bodies are read again.
    """
    members = messages.select(F.struct("timestamp", "partition", "offset").alias("message"), F.posexplode(decode_payload("value", CAPPED_PAYLOAD)).alias("pos", "tick"))
    timed = members.select("tick.id", "tick.market_cap", parse_event_time("tick.last_updated").alias("event_at"), F.struct("message", "pos").alias("arrival"))
    usable = timed.where("event_at is not null and id <> ''").where(is_price("market_cap"))
    # The latest time first, and of its members the first to arrive.
    first = F.min(F.struct((-F.unix_micros("event_at")).alias("back"), "arrival", "market_cap")).alias("last")
    days = usable.groupBy("id", F.to_date("event_at").alias("day")).agg(first).select("id", "day", "last.market_cap")
    day = Window.partitionBy("day")
    share = F.col("market_cap") / F.sum("market_cap").over(day) * 100
    return days.select("id", "day", "market_cap", share.alias("share_pct"), F.rank().over(day.orderBy(F.desc("market_cap"))).cast("long").alias("place"))
