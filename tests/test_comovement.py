"""Correlations between assets against a plain computation over every pair."""

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import pytest

from tickflow.functions.time import hour_label
from tickflow.operators.comovement import co_movement
from tickflow.operators.market import hourly_returns
from tickflow.plans import market as jobs

START = dt.datetime(2025, 3, 3)


def expected(returns, least=24):
    found = {}
    for a, b in combinations(sorted(returns), 2):
        hours = sorted(returns[a].keys() & returns[b].keys())
        x, y = ([returns[i][h] for h in hours] for i in (a, b))
        if len(hours) >= least and min(statistics.stdev(x), statistics.stdev(y)) >= 1e-9:
            found[a, b] = (len(hours), statistics.correlation(x, y))
    return found


def by_asset(hourly):
    returns = {}
    for r in hourly_returns(hourly).collect():
        returns.setdefault(r.id, {})[r.hour] = r.ret
    return returns


def same(rows, wanted):
    got = {(r.id_a, r.id_b): (r.hours, r.correlation) for r in rows}
    assert len(got) == len(rows) and got.keys() == wanted.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], c, abs_tol=1e-9) and abs(got[k][1]) <= 1 for k, (n, c) in wanted.items())


@pytest.mark.parametrize("name", ["small", "odd"])
def test_market_against_every_pair(spark, request, name):
    tables = request.getfixturevalue(name)
    same(jobs.co_moving_assets(spark, tables).collect(), expected(by_asset(jobs.hourly_by_id(spark, tables))))


def prices():
    rng = random.Random(5)
    walk = [100.0]
    for _ in range(79):
        walk.append(walk[-1] * math.exp(rng.gauss(0, 0.02)))
    noise = [50 * math.exp(rng.gauss(0, 0.02)) for _ in walk]
    return {
        "base": walk,
        "Scaled": [p * 1e-6 for p in walk],
        "inverse": [1 / p for p in walk],
        "fixed": [3.0] * len(walk),
        # One great leap, which the assets that begin later don't share.
        "leap": [1e-9] + noise[1:],
        "fixed after a leap": [1e-9] + [2.0] * 79,
        "late": [None] * 10 + noise[10:],
        "short": noise[:20] + [None] * 60,
        "élan": [p if i % 30 else None for i, p in enumerate(noise)],
        "": walk,
    }


def test_planted_prices_over_several_blocks(spark):
    rows = [(i, START + dt.timedelta(hours=h), p) for i, series in prices().items() for h, p in enumerate(series) if p]
    hourly = spark.createDataFrame(rows, "id string, at timestamp, avg_price double").select("id", hour_label("at").alias("hour"), "avg_price")
    found = co_movement(hourly, block_assets=3).collect()
    same(found, expected(by_asset(hourly)))
    by_pair = {(r.id_a, r.id_b): r for r in found}
    assert by_pair["Scaled", "base"].correlation == pytest.approx(1) and by_pair["base", "inverse"].correlation == pytest.approx(-1)
    assert ("fixed after a leap", "late") not in by_pair and ("base", "fixed after a leap") in by_pair
    assert not any("short" in pair or "fixed" in pair or "" in pair for pair in by_pair)
    assert co_movement(hourly.where("false")).count() == 0
