"""Every job on a snapshot whose tables hold no rows."""

import pytest

from tests.conftest import PROJECT_TABLES
from tickflow.plans import batch, forecast, merge, messages, streams

JOBS = [
    batch.bronze_to_silver, batch.silver_to_gold, batch.hourly_lag_features, batch.hourly_gap_report,
    batch.tick_price_series, batch.latest_day_ticks, batch.landing_inventory, batch.rejected_raw_rows,
    forecast.forecast_next_hour, forecast.forecast_watchlist, forecast.forecast_every_asset,
    messages.intraday_board, messages.peek_messages, messages.pack_snapshots, messages.accept_responses,
    streams.land_quote_stream, streams.live_intraday, streams.live_history, streams.stream_silver_dedup,
    merge.silver_incremental_merge,
]


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name in PROJECT_TABLES:
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_refresh_on_empty_tables(spark, empty):
    counts = {r.layer: r.rows for r in forecast.refresh_all_layers(spark, empty).collect()}
    assert counts == {"raw": 0, "bronze": 0, "silver": 0, "gold": 0, "forecast": 0}
