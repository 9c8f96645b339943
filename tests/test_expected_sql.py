"""Each batch job against the DuckDB SQL that states its result."""

import pytest

from tests.compare import assert_matches_sql
from tickflow.plans import batch, forecast, messages, streams
from tickflow.plans import expected_sql as ref

CASES = [
    (batch.silver_to_gold, ref.GOLD_ROWS_SQL),
    (batch.rejected_raw_rows, ref.REJECTED_RAW_ROWS_SQL),
    (batch.latest_ingested_bronze, ref.LATEST_INGESTED_BRONZE_SQL),
    (batch.recent_bronze_history, ref.RECENT_BRONZE_HISTORY_SQL),
    (batch.landing_inventory, ref.LANDING_INVENTORY_SQL),
    (batch.unparsed_event_times, ref.UNPARSED_EVENT_TIMES_SQL),
    (batch.dedup_conflicts, ref.DEDUP_CONFLICTS_SQL),
    (batch.shared_name_report, ref.SHARED_NAME_REPORT_SQL),
    (batch.hourly_average, ref.HOURLY_AVERAGE_SQL),
    (batch.hourly_lag_features, ref.HOURLY_LAG_FEATURES_SQL),
    (batch.hourly_lag_features_by_id, ref.HOURLY_LAG_FEATURES_BY_ID_SQL),
    (batch.next_step_inputs, ref.NEXT_STEP_INPUTS_SQL),
    (batch.hourly_gap_report, ref.HOURLY_GAP_REPORT_SQL),
    (batch.daily_open_last, ref.DAILY_OPEN_LAST_SQL),
    (batch.latest_day_ticks, ref.LATEST_DAY_TICKS_SQL),
    (batch.tick_price_series, ref.TICK_PRICE_SERIES_SQL),
    (batch.watchlist_ticks, ref.WATCHLIST_TICKS_SQL),
    (forecast.forecast_report_format, ref.FORECAST_REPORT_FORMAT_SQL),
    (messages.accept_responses, ref.ACCEPT_RESPONSES_SQL),
    (messages.peek_messages, ref.PEEK_MESSAGES_SQL),
    (forecast.refresh_all_layers, ref.REFRESH_ROW_COUNTS_SQL),
    (messages.replay_message_log, ref.REPLAY_MESSAGE_LOG_SQL),
    (messages.payload_decode_report, ref.PAYLOAD_DECODE_REPORT_SQL),
    (messages.responses_to_raw, ref.RESPONSES_TO_RAW_SQL),
    (messages.intraday_board, ref.INTRADAY_BOARD_SQL),
    (streams.live_intraday, ref.LIVE_INTRADAY_SQL),
    (streams.live_history, ref.LIVE_HISTORY_SQL),
    (streams.live_board_cards, ref.LIVE_BOARD_CARDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("snapshot", ["small", "odd"])
def test_job_matches_sql(spark, request, snapshot, job, sql):
    tables = request.getfixturevalue(snapshot)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_silver_layer_matches_sql(spark, small):
    silver = batch.bronze_to_silver(spark, small).drop("processed_to_silver")
    assert_matches_sql(silver, small, ref.SILVER_ROWS_SQL)
