"""Forecast jobs: the hot asset's next hour, per-asset forests, reports and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import backtest
from tickflow.operators import features as feat
from tickflow.operators import forecast as fc
from tickflow.operators import forest, layers
from tickflow.plans.batch import bronze_of, bronze_plan, build_bronze, build_gold, build_silver, features_plan, open_tables
from tickflow.session import frozen, run_dir
from tickflow.sources.lake import Lake, append_layer, overwrite_layer, read_layer
from tickflow.sources.tables import InputTables

# The asset of the single-asset forecast, by display name.
HOT_ASSET_NAME = "Aurelcoin"
FORECAST_SEED = forest.DEFAULT_SEED


def name_features(gold: DataFrame, name: str) -> DataFrame:
    """Complete hourly lag rows of one display name."""
    return feat.lag_features(feat.hourly_average(gold.filter(F.col("name") == F.lit(name))))


def forecast_by_name(features: DataFrame, name: str, shift: str = feat.EXACT,
                     seed: int = FORECAST_SEED) -> DataFrame:
    """Trains on ``features`` (computed once) and scores the chosen next-step row."""
    spark = features.sparkSession
    schema = "name string, reference_hour string, current_price decimal(18,2), " \
             "predicted_price decimal(18,2), change_pct double, trend string"
    if features.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    training = features.coalesce(1).sortWithinPartitions("date_hour_ref")
    model = fc.fit_forecaster(training, seed=seed)
    latest = feat.latest_features(features)
    step = feat.next_step_inputs(latest, shifts=(shift,))
    return fc.forecast_report(fc.predict_next_hour(model, step), key="name")


def name_gold(t: InputTables, name: str) -> DataFrame:
    """Gold rows that can carry ``name``: silver is built only for ids that ever use it.

    A silver row's name comes from its key's surviving bronze row, so only ids
    with a landed row of that name can have one; the ids are a small set, and
    the semi join keeps the deduplication to their rows. They are stored first, so
    that Spark knows how few they are. Whether a row is committed is looked up
    only afterwards: an id more changes no row of that name.
    """
    ids = frozen(t.landed_ticks.filter(F.col("name") == F.lit(name)).select("id").distinct(), "named-ids")
    return layers.silver_to_gold(layers.bronze_to_silver(bronze_of(t, ids)), newest_first=False)


def forecast_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot asset's next-hour forecast from its exact next-step input."""
    t = open_tables(spark, tables_dir)
    features = frozen(name_features(name_gold(t, HOT_ASSET_NAME), HOT_ASSET_NAME), "hot-asset-features")
    return forecast_by_name(features, HOT_ASSET_NAME, feat.EXACT)


def forecast_next_hour_repeat_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same forecast scored on the input that repeats the first lag."""
    t = open_tables(spark, tables_dir)
    features = frozen(name_features(name_gold(t, HOT_ASSET_NAME), HOT_ASSET_NAME), "hot-asset-features")
    return forecast_by_name(features, HOT_ASSET_NAME, feat.REPEAT)


# ---------------------------------------------------------------- per-asset forests


def id_features(bronze: DataFrame) -> DataFrame:
    silver = layers.bucketed_silver(bronze, "hour")
    return feat.lag_features(feat.hourly_average_by_id(silver), key="id", hour="hour")


def fit_asset_forests(features: DataFrame, seed: int = FORECAST_SEED) -> DataFrame:
    return forest.fit_forests(features, key="id", order="hour", label="avg_price",
                              inputs=fc.LAG_COLUMNS, seed=seed)


def forecast_assets(features: DataFrame, models: DataFrame) -> DataFrame:
    """Per-asset report from stored forests and each asset's exact next-step input."""
    latest = feat.latest_features(features, key="id", hour="hour")
    step = feat.next_step_inputs(latest, key="id", hour="hour", shifts=(feat.EXACT,))
    scored = forest.score_forests(models, step.drop("shift"), key="id", features=fc.NEXT_STEP_COLUMNS)
    return fc.forecast_report(scored, key="id").withColumnRenamed("id", "asset_id")


def _watched_bronze(t: InputTables) -> DataFrame:
    watched = t.watchlist.filter(F.col("forecast")).select(F.col("asset_id").alias("id"))
    return bronze_of(t, watched)


def forecast_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    features = frozen(id_features(_watched_bronze(t)), "watchlist-features")
    return forecast_assets(features, frozen(fit_asset_forests(features), "asset-forests"))


def forecast_every_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    features = frozen(id_features(bronze_plan(t)), "asset-features")
    return forecast_assets(features, frozen(fit_asset_forests(features), "asset-forests"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's forecast by a forest of the asset's earlier days, with its error against the observed mean."""
    t = open_tables(spark, tables_dir)
    forecasts = backtest.rolling_forecasts(id_features(bronze_plan(t)), fc.LAG_COLUMNS, FORECAST_SEED)
    return backtest.with_errors(forecasts).withColumnRenamed("id", "asset_id")


def fit_price_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits every asset's forest and stores it, so scoring needs no retraining.

    Returns the stored model table: one row per asset and tree, with the tree's
    nodes in parallel arrays, the training row count and the label range.
    """
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "models"))
    features = frozen(id_features(bronze_plan(t)), "asset-features")
    overwrite_layer(fit_asset_forests(features), lake.models, lake.fmt)
    return read_layer(spark, lake.models, lake.fmt)


def score_stored_forests(spark: SparkSession, features: DataFrame, models_path: str) -> DataFrame:
    """Forecasts from a stored model table, without retraining."""
    return forecast_assets(features, read_layer(spark, models_path))


# ---------------------------------------------------------------- report, history, refresh


def forecast_report_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over each name's exact next-step input and a stand-in prediction (the mean of its inputs)."""
    t = open_tables(spark, tables_dir)
    step = feat.next_step_inputs(feat.latest_features(features_plan(t)), shifts=(feat.EXACT,))
    stand_in = (F.col("next_lag_1") + F.col("next_lag_2") + F.col("next_lag_3")) / F.lit(3.0)
    return fc.forecast_report(step.withColumn("prediction", stand_in), key="name")


def append_forecast_history(forecast: DataFrame, history_path: str, run_at=None) -> None:
    """Appends one run's forecast rows, stamped with the run time; nothing is replaced."""
    stamp = layers.stamp(run_at)
    append_layer(forecast.withColumn("run_at", stamp), history_path)


def forecast_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the watchlist forecast appended to an empty history table."""
    lake = Lake(run_dir(spark, "forecast-history"))
    append_forecast_history(forecast_watchlist(spark, tables_dir), lake.forecast_history)
    return read_layer(spark, lake.forecast_history, lake.fmt)


def refresh_lake(spark: SparkSession, t: InputTables, lake: Lake) -> DataFrame:
    """Bronze, silver, gold and the next-hour forecast in order; each layer's stored row count."""
    raw_rows = layers.committed_only(t.landed_ticks, t.sink_commits).count()
    bronze_rows = build_bronze(spark, t, lake)
    silver_rows = build_silver(spark, lake)
    gold_rows = build_gold(spark, lake)
    gold = read_layer(spark, lake.gold, lake.fmt)
    features = frozen(name_features(gold, HOT_ASSET_NAME), "hot-asset-features")
    forecast = frozen(forecast_by_name(features, HOT_ASSET_NAME, feat.EXACT), "forecast-run")
    append_forecast_history(forecast, lake.forecast)
    counts = [("raw", raw_rows), ("bronze", bronze_rows), ("silver", silver_rows), ("gold", gold_rows),
              ("forecast", forecast.count())]
    return spark.createDataFrame(counts, "layer string, rows bigint")


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return refresh_lake(spark, t, Lake(run_dir(spark, "lake")))
