"""Next-hour forecast: training, scoring and the report.

The single-asset forecast trains MLlib's ``RandomForestRegressor`` on the
asset's complete hourly feature rows (label ``avg_price``, features the three
lags) and scores the latest row shifted one hour forward. The report money-
rounds the prices, gives the percentage change to four places and labels the
trend from the rounded change.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.report import forecast_change_pct, to_money, trend_label
from tickflow.operators.forest import DEFAULT_SEED, MAX_BINS, MAX_DEPTH, NUM_TREES

LAG_COLUMNS = ["lag_1", "lag_2", "lag_3"]
NEXT_STEP_COLUMNS = ["next_lag_1", "next_lag_2", "next_lag_3"]


def assemble_features(df: DataFrame, inputs: list[str] = LAG_COLUMNS, output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=inputs, outputCol=output).transform(df)


def fit_forecaster(features: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES):
    """A 150-tree regression forest on all complete rows, no hold-out."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="avg_price",
        numTrees=num_trees,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        impurity="variance",
        bootstrap=True,
        seed=seed,
    )
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=LAG_COLUMNS, outputCol="features"), forest])
    return pipeline.fit(features)


def predict_next_hour(model, next_step: DataFrame) -> DataFrame:
    """Scores next-step rows: their shifted lags feed the model's lag inputs."""
    renamed = next_step
    for src, dst in zip(NEXT_STEP_COLUMNS, LAG_COLUMNS):
        renamed = renamed.withColumn(dst, F.col(src))
    return model.transform(renamed).drop("features", *LAG_COLUMNS)


def forecast_report(predictions: DataFrame, key: str, current: str = "current_price",
                    prediction: str = "prediction") -> DataFrame:
    """Reference hour, money-rounded current and predicted price, change and trend."""
    change = forecast_change_pct(F.col(prediction), F.col(current))
    return predictions.select(
        key,
        "reference_hour",
        to_money(current).alias("current_price"),
        to_money(prediction).alias("predicted_price"),
        change.alias("change_pct"),
        trend_label(change).alias("trend"),
    )
