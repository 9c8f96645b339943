"""Per-asset forests: the forecast laws, and the JVM scorer against the numpy walk."""

import numpy as np
import pandas as pd
import pytest

from tickflow.operators import forest
from tickflow.operators.forecast import LAG_COLUMNS, NEXT_STEP_COLUMNS
from tickflow.plans import forecast as jobs


def made_up_features(spark):
    """Made-up hourly feature rows: a random walk, a constant series and a short series."""
    rng = np.random.default_rng(3)
    walk = 100 + rng.normal(size=80).cumsum()
    rows = []
    for name, series in (("walk", walk), ("flat", np.full(40, 7.25)), ("short", np.array([1.0, 2.0, 3.0, 4.0, 5.0]))):
        for t in range(3, len(series)):
            rows.append((name, f"h{t:04d}", float(series[t]), float(series[t - 1]), float(series[t - 2]),
                         float(series[t - 3])))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["id", "hour", "avg_price", *LAG_COLUMNS]))


def test_laws_and_scorer(spark):
    feats = made_up_features(spark)
    models = jobs.fit_asset_forests(feats, seed=11).cache()
    assert models.groupBy("id").count().collect() and all(
        r["count"] == forest.NUM_TREES for r in models.groupBy("id").count().collect()
    )
    report = {r.asset_id: r for r in jobs.forecast_assets(feats, models).collect()}
    assert set(report) == {"walk", "flat", "short"}
    assert float(report["flat"].predicted_price) == 7.25
    ranges = {r.id: (r.label_min, r.label_max) for r in models.select("id", "label_min", "label_max").distinct().collect()}
    for k, r in report.items():
        lo, hi = ranges[k]
        assert round(lo, 2) - 0.01 <= float(r.predicted_price) <= round(hi, 2) + 0.01

    again = {r.asset_id: r.predicted_price for r in jobs.forecast_assets(feats, jobs.fit_asset_forests(feats, seed=11)).collect()}
    assert again == {k: r.predicted_price for k, r in report.items()}

    inputs = feats.groupBy("id").agg({"hour": "max"}).withColumnRenamed("max(hour)", "hour").join(feats, ["id", "hour"])
    step = inputs.select("id", *[inputs[c].alias(n) for c, n in zip(["avg_price", "lag_1", "lag_2"], NEXT_STEP_COLUMNS)])
    jvm = {r.id: r.prediction for r in forest.score_forests(models, step, "id", NEXT_STEP_COLUMNS).collect()}
    for m_id in jvm:
        trees = [dict(feature=list(t.feature), threshold=list(t.threshold), left=list(t.left), right=list(t.right),
                      value=list(t.value)) for t in models.filter(models.id == m_id).orderBy("tree").collect()]
        x = np.array([[c for c in step.filter(step.id == m_id).first()[1:]]], dtype=float)
        assert jvm[m_id] == pytest.approx(forest.predict_forest(trees, x)[0], rel=1e-12)


def test_tree_growth_respects_depth():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = x[:, 0] * 2 + rng.normal(size=300)
    trees = forest.fit_forest(x, y, seed=1, num_trees=5)
    for t in trees:
        assert len(t["value"]) <= 2 ** (forest.MAX_DEPTH + 1) - 1
        assert min(t["value"]) >= y.min() and max(t["value"]) <= y.max()


def test_growth_counts_only_the_features_drawn(monkeypatch):
    """Each node may split on one of three features, so the other two need no histograms."""
    count, calls = np.bincount, []
    monkeypatch.setattr(forest.np, "bincount", lambda *args, **kwargs: calls.append(1) or count(*args, **kwargs))
    x = np.random.default_rng(3).normal(size=(200, 3))
    forest.fit_forest(x, x.sum(axis=1), seed=1, num_trees=5, max_depth=4)
    assert len(calls) <= 4 * (3 + 3) + 3


def test_hot_asset_forecast(spark, small):
    rows = jobs.forecast_next_hour(spark, small).collect()
    assert len(rows) <= 1
    for r in rows:
        assert r.name == "Aurelcoin" and r.trend in ("UP", "DOWN")


def test_stored_forests_score_like_a_fresh_fit(spark, small):
    from tickflow.plans import batch

    stored = jobs.fit_price_forest(spark, small)
    assert set(stored.columns) >= {"id", "tree", "feature", "threshold", "left", "right", "value"}
    t = batch.open_tables(spark, small)
    features = jobs.id_features(batch.bronze_plan(t))
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    later = {r.asset_id: r.predicted_price for r in jobs.score_stored_forests(spark, features, path).collect()}
    fresh = {r.asset_id: r.predicted_price for r in jobs.forecast_every_asset(spark, small).collect()}
    assert later == fresh
