"""DuckDB SQL that states what the batch jobs return, for tests.

The views are the input tables under their own names. Building blocks are
common table expressions that mirror the lake layers; each ``*_SQL`` constant
is one complete statement.
"""

# Committed raw rows that have an asset id, with their file as origin_file.
BRONZE_CTE = r"""
bronze AS (
  SELECT topic, "partition", "offset", pos, kafka_timestamp, ingested_at, id, symbol, name,
         current_price, last_updated, landed_file AS origin_file
  FROM landed_ticks
  WHERE id IS NOT NULL AND landed_file IN (SELECT file FROM sink_commits)
)"""

# The event-time rule: ISO 8601 with optional fraction and zone, UTC when no zone.
PARSED_TIME_EXPR = r"""CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  THEN try_cast(CASE WHEN regexp_matches(last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN last_updated
                     ELSE last_updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""

TYPED_CTE = rf"""
typed AS (
  SELECT id, name, symbol, CAST(current_price AS DOUBLE) AS current_price,
         {PARSED_TIME_EXPR} AS last_updated,
         kafka_timestamp, "partition", "offset", pos
  FROM bronze
)"""

# Arrival order, then the most complete copy, then values, as silver picks its survivor.
SURVIVOR_ORDER = """kafka_timestamp NULLS FIRST, "partition" NULLS FIRST, "offset" NULLS FIRST, pos NULLS FIRST, current_price IS NULL, name IS NULL,
    symbol IS NULL, current_price, name, symbol"""

SILVER_CTE = rf"""
silver AS (
  SELECT id, name, symbol, current_price, last_updated,
         CAST(last_updated AS DATE) AS last_updated_date,
         strftime(last_updated, '%H:%M:%S') AS last_updated_time
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id, last_updated ORDER BY {SURVIVOR_ORDER}) AS rn
    FROM typed
  ) WHERE rn = 1
)"""

GOLD_CTE = r"""
gold AS (
  SELECT name, current_price, strftime(last_updated, '%Y-%m-%d %H') AS date_hour_ref FROM silver
)"""

HOURLY_CTE = r"""
hourly AS (
  SELECT name, date_hour_ref, avg(current_price) AS avg_price
  FROM gold WHERE name IS NOT NULL AND date_hour_ref IS NOT NULL
  GROUP BY name, date_hour_ref
)"""

FEATURES_CTE = r"""
features AS (
  SELECT * FROM (
    SELECT name, date_hour_ref, avg_price,
           lag(avg_price, 1) OVER w AS lag_1, lag(avg_price, 2) OVER w AS lag_2, lag(avg_price, 3) OVER w AS lag_3
    FROM hourly WINDOW w AS (PARTITION BY name ORDER BY date_hour_ref)
  ) WHERE avg_price IS NOT NULL AND NOT isnan(avg_price)
      AND lag_1 IS NOT NULL AND NOT isnan(lag_1)
      AND lag_2 IS NOT NULL AND NOT isnan(lag_2)
      AND lag_3 IS NOT NULL AND NOT isnan(lag_3)
)"""

LAYERS = ",".join([BRONZE_CTE, TYPED_CTE, SILVER_CTE, GOLD_CTE, HOURLY_CTE, FEATURES_CTE])

SILVER_ROWS_SQL = f"WITH {LAYERS} SELECT * FROM silver"

GOLD_ROWS_SQL = f"WITH {LAYERS} SELECT * FROM gold"

HOURLY_AVERAGE_SQL = f"WITH {LAYERS} SELECT * FROM hourly"

HOURLY_LAG_FEATURES_SQL = f"WITH {LAYERS} SELECT * FROM features"

HOURLY_LAG_FEATURES_BY_ID_SQL = f"""WITH {LAYERS},
hourly_id AS (
  SELECT id, strftime(last_updated, '%Y-%m-%d %H') AS hour, avg(current_price) AS avg_price
  FROM silver WHERE id IS NOT NULL AND last_updated IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT id, hour, avg_price,
         lag(avg_price, 1) OVER w AS lag_1, lag(avg_price, 2) OVER w AS lag_2, lag(avg_price, 3) OVER w AS lag_3
  FROM hourly_id WINDOW w AS (PARTITION BY id ORDER BY hour)
) WHERE avg_price IS NOT NULL AND NOT isnan(avg_price) AND lag_1 IS NOT NULL AND NOT isnan(lag_1)
    AND lag_2 IS NOT NULL AND NOT isnan(lag_2) AND lag_3 IS NOT NULL AND NOT isnan(lag_3)
"""

NEXT_STEP_INPUTS_SQL = f"""WITH {LAYERS},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date_hour_ref DESC) AS rn FROM features)
  WHERE rn = 1
)
SELECT name, s.shift, date_hour_ref AS reference_hour, avg_price AS current_price,
       avg_price AS next_lag_1, lag_1 AS next_lag_2,
       CASE WHEN s.shift = 'exact' THEN lag_2 ELSE lag_1 END AS next_lag_3
FROM latest CROSS JOIN (VALUES ('exact'), ('repeat')) s(shift)
"""

HOURLY_GAP_REPORT_SQL = f"""WITH {LAYERS},
steps AS (
  SELECT name, date_hour_ref,
         epoch(strptime(date_hour_ref, '%Y-%m-%d %H'))
           - epoch(strptime(lag(date_hour_ref) OVER (PARTITION BY name ORDER BY date_hour_ref), '%Y-%m-%d %H')) AS step
  FROM hourly
)
SELECT name, count(*) AS observed_hours, min(date_hour_ref) AS first_hour, max(date_hour_ref) AS last_hour,
       CAST((epoch(strptime(max(date_hour_ref), '%Y-%m-%d %H')) - epoch(strptime(min(date_hour_ref), '%Y-%m-%d %H'))) / 3600 AS BIGINT)
         + 1 - count(*) AS missing_hours,
       count(*) FILTER (WHERE step > 3600) AS gaps
FROM steps GROUP BY name
"""

DEDUP_CONFLICTS_SQL = f"""WITH {BRONZE_CTE}, {TYPED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, last_updated ORDER BY {SURVIVOR_ORDER}) AS rn
  FROM typed
)
SELECT id, last_updated, count(*) AS rows,
       count(DISTINCT coalesce(CAST(current_price AS VARCHAR), '<null>')) AS distinct_prices,
       max(current_price) FILTER (WHERE rn = 1) AS kept_price
FROM ranked GROUP BY id, last_updated
HAVING count(DISTINCT coalesce(CAST(current_price AS VARCHAR), '<null>')) > 1
"""

SHARED_NAME_REPORT_SQL = f"""WITH {LAYERS}
SELECT name, count(DISTINCT id) AS ids, count(*) AS ticks, list_sort(list(DISTINCT id)) AS id_list
FROM silver WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
"""

UNPARSED_EVENT_TIMES_SQL = f"""WITH {BRONZE_CTE}
SELECT "partition", "offset", pos, id, last_updated, origin_file FROM bronze
WHERE last_updated IS NOT NULL AND ({PARSED_TIME_EXPR}) IS NULL
"""

REJECTED_RAW_ROWS_SQL = """
WITH tagged AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM sink_commits c WHERE c.file = l.landed_file) AS uncommitted
  FROM landed_ticks l
)
SELECT topic, "partition", "offset", pos, kafka_timestamp, ingested_at, id, symbol, name, current_price,
       last_updated, landed_file,
       CASE WHEN uncommitted THEN 'uncommitted' WHEN topic IS NULL THEN 'unreadable' ELSE 'no_id' END AS reason
FROM tagged
WHERE uncommitted OR id IS NULL
"""

LANDING_INVENTORY_SQL = """
WITH per_file AS (SELECT landed_file AS file, count(*) AS rows FROM landed_ticks GROUP BY 1),
log AS (
  SELECT file, min(batch_id) AS batch_id, arg_min(size_bytes, batch_id) AS size_bytes,
         arg_min(committed_at, batch_id) AS committed_at
  FROM sink_commits GROUP BY file
)
SELECT coalesce(p.file, c.file) AS file, c.file IS NOT NULL AS committed, c.batch_id, c.size_bytes,
       c.committed_at, coalesce(p.rows, 0) AS rows
FROM per_file p FULL OUTER JOIN log c ON p.file = c.file
"""

RECENT_BRONZE_HISTORY_SQL = f"""WITH {BRONZE_CTE}
SELECT topic, "partition", "offset", pos, kafka_timestamp, ingested_at, id, symbol, name, current_price, last_updated
FROM bronze ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC, pos DESC LIMIT 1000
"""

LATEST_INGESTED_BRONZE_SQL = f"""WITH {BRONZE_CTE}
SELECT * FROM bronze
ORDER BY ingested_at DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC, pos DESC LIMIT 5
"""

DAILY_OPEN_LAST_SQL = f"""WITH {LAYERS}
SELECT id, CAST(last_updated AS DATE) AS day,
       arg_min_null(current_price, last_updated) AS open_price, arg_max_null(current_price, last_updated) AS last_price,
       count(*) AS ticks,
       arg_max_null(current_price, last_updated) - arg_min_null(current_price, last_updated) AS delta_abs,
       (arg_max_null(current_price, last_updated) - arg_min_null(current_price, last_updated))
         / nullif(arg_min_null(current_price, last_updated), 0) * 100 AS delta_pct
FROM silver WHERE last_updated IS NOT NULL GROUP BY ALL
"""

LATEST_DAY_TICKS_SQL = f"""WITH {LAYERS}
SELECT id, name, symbol, current_price, last_updated, last_updated_date, last_updated_time
FROM silver s
WHERE last_updated IS NOT NULL
  AND CAST(last_updated AS DATE) = (SELECT CAST(max(last_updated) AS DATE) FROM silver t WHERE t.id = s.id)
"""

TICK_PRICE_SERIES_SQL = f"""WITH {LAYERS}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY last_updated) AS seq, last_updated, current_price
FROM silver WHERE last_updated IS NOT NULL
"""

WATCHLIST_TICKS_SQL = f"""WITH {LAYERS}
SELECT s.id, s.name, s.symbol, s.current_price, s.last_updated, s.last_updated_date, s.last_updated_time,
       w.board_slot, w.forecast
FROM silver s JOIN watchlist w ON s.id = w.asset_id
"""

FORECAST_REPORT_FORMAT_SQL = f"""WITH {LAYERS},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date_hour_ref DESC) AS rn FROM features)
  WHERE rn = 1
),
pred AS (SELECT name, date_hour_ref, avg_price, (avg_price + lag_1 + lag_2) / 3 AS prediction FROM latest),
report AS (
  SELECT name, date_hour_ref AS reference_hour,
         CAST(round(CAST(CAST(avg_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) AS current_price,
         CAST(round(CAST(CAST(prediction AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) AS predicted_price,
         CAST(CAST(round(CAST(CAST((prediction - avg_price) / nullif(avg_price, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 4)
              AS DECIMAL(18,4)) AS DOUBLE) AS change_pct
  FROM pred
)
SELECT *, CASE WHEN change_pct > 0 THEN 'UP' ELSE 'DOWN' END AS trend FROM report
"""

ACCEPT_RESPONSES_SQL = """
SELECT fetched_at, status, body FROM api_responses
WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
"""

PEEK_MESSAGES_SQL = """
WITH ends AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") AS latest_offset
  FROM quote_messages GROUP BY "partition"
)
SELECT m."partition", w.which, m."offset", m."timestamp", decode(m.value) AS payload
FROM ends e
CROSS JOIN (VALUES ('first'), ('latest')) w(which)
JOIN quote_messages m
  ON m."partition" = e."partition"
 AND m."offset" = CASE WHEN w.which = 'first' THEN e.first_offset ELSE e.latest_offset END
"""

REFRESH_ROW_COUNTS_SQL = f"""WITH {LAYERS},
raw AS (SELECT * FROM landed_ticks WHERE landed_file IN (SELECT file FROM sink_commits))
SELECT 'raw' AS layer, count(*) AS rows FROM raw
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM gold
UNION ALL SELECT 'forecast', least(count(*), 1) FROM features WHERE name = 'Aurelcoin'
"""

# Members of every message body, decoded as the landing stream does: an array of
# objects or nulls, or a lone object; fields as text, the price only when a JSON number.
PRICE_EXPR = """CASE WHEN json_type(m, '$.current_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
  THEN CAST(json_extract(m, '$.current_price') AS DOUBLE) END"""

DECODED_CTE = rf"""
docs AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN
      CASE json_type(CAST(body AS JSON))
        WHEN 'ARRAY' THEN json_extract(CAST(body AS JSON), '$[*]')
        WHEN 'OBJECT' THEN [CAST(body AS JSON)] END END AS members
  FROM bodies
),
readable AS (
  SELECT * FROM docs
  WHERE members IS NOT NULL
    AND coalesce(list_bool_and(list_transform(members, lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
),
flat AS (
  SELECT * EXCLUDE (members, body), unnest(members) AS m, CAST(generate_subscripts(members, 1) - 1 AS INTEGER) AS pos
  FROM readable
),
decoded AS (
  SELECT * EXCLUDE (m),
         json_extract_string(m, '$.id') AS id, json_extract_string(m, '$.symbol') AS symbol,
         json_extract_string(m, '$.name') AS name, {PRICE_EXPR} AS current_price,
         json_extract_string(m, '$.last_updated') AS last_updated
  FROM flat
)"""

MESSAGE_BODIES_CTE = """
bodies AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, decode(value) AS body FROM quote_messages
)"""

REPLAY_MESSAGE_LOG_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}
SELECT topic, "partition", "offset", pos, kafka_timestamp, id, symbol, name, current_price, last_updated
FROM decoded
"""

PAYLOAD_DECODE_REPORT_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}
SELECT b."partition", b."offset",
       CASE WHEN r.members IS NULL THEN 'unreadable'
            WHEN regexp_matches(b.body, '^\\s*\\{{') THEN 'object'
            WHEN len(r.members) = 0 THEN 'empty' ELSE 'array' END AS outcome,
       CAST(len(r.members) AS INTEGER) AS members,
       CAST(list_count(list_filter(r.members, lambda x: json_extract_string(x, '$.id') IS NOT NULL)) AS INTEGER)
         AS keyed_members
FROM bodies b LEFT JOIN readable r ON b."partition" = r."partition" AND b."offset" = r."offset"
"""

RESPONSES_TO_RAW_SQL = f"""WITH bodies AS (
  SELECT fetched_at, body FROM api_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
), {DECODED_CTE}
SELECT fetched_at, pos, id, symbol, name, current_price, last_updated FROM decoded
"""

# Members with their parsed event time (the silver rule) in the live views.
TIMED_MEMBERS_CTE = f"""
timed AS (
  SELECT *, {PARSED_TIME_EXPR} AS event_at FROM decoded
)"""

LIVE_INTRADAY_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}, {TIMED_MEMBERS_CTE},
days AS (
  SELECT id, CAST(event_at AS DATE) AS day,
         arg_min_null(current_price, (kafka_timestamp, "partition", "offset", pos)) AS open_price,
         arg_max_null(current_price, (kafka_timestamp, "partition", "offset", pos)) AS last_price
  FROM timed WHERE id IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL
)
SELECT id, day, open_price, last_price, last_price - open_price AS delta_abs,
       (last_price - open_price) / nullif(open_price, 0) * 100 AS delta_pct
FROM days
"""

LIVE_HISTORY_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}, {TIMED_MEMBERS_CTE}
SELECT "partition", "offset", pos, kafka_timestamp AS "timestamp", id, symbol, name, current_price,
       event_at AS last_updated
FROM timed ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC, pos DESC LIMIT 1000
"""

# Card text: comma thousands and two decimals; the percentage without separators.
CARD_COLUMNS = """upper(asset_id) AS label, 'R$ ' || format('{:,.2f}', last_price) AS value_text,
       CASE WHEN delta_pct IS NOT NULL THEN format('{:,.2f}', delta_abs) || ' (' || format('{:.2f}', delta_pct) || '%)' END
         AS delta_text"""

INTRADAY_BOARD_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}, {TIMED_MEMBERS_CTE},
history AS (
  SELECT * FROM timed ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC, pos DESC LIMIT 1000
),
watched AS (SELECT asset_id, board_slot FROM watchlist WHERE board_slot IS NOT NULL),
last_day AS (
  SELECT id, CAST(arg_max(event_at, (kafka_timestamp, "partition", "offset", pos)) AS DATE) AS day
  FROM history WHERE id IS NOT NULL AND event_at IS NOT NULL GROUP BY id
),
cards AS (
  SELECT w.asset_id, w.board_slot, d.day,
         arg_min_null(h.current_price, (h.kafka_timestamp, h."partition", h."offset", h.pos)) AS open_price,
         arg_max_null(h.current_price, (h.kafka_timestamp, h."partition", h."offset", h.pos)) AS last_price
  FROM watched w JOIN last_day d ON d.id = w.asset_id
  JOIN history h ON h.id = d.id AND h.event_at IS NOT NULL AND CAST(h.event_at AS DATE) = d.day
  GROUP BY ALL
),
changes AS (
  SELECT *, last_price - open_price AS delta_abs, (last_price - open_price) / nullif(open_price, 0) * 100 AS delta_pct
  FROM cards
)
SELECT asset_id, board_slot, day, open_price, last_price, delta_abs, delta_pct, {CARD_COLUMNS} FROM changes
"""

LIVE_BOARD_CARDS_SQL = f"""WITH {MESSAGE_BODIES_CTE}, {DECODED_CTE}, {TIMED_MEMBERS_CTE},
days AS (
  SELECT id, CAST(event_at AS DATE) AS day,
         arg_min_null(current_price, (kafka_timestamp, "partition", "offset", pos)) AS open_price,
         arg_max_null(current_price, (kafka_timestamp, "partition", "offset", pos)) AS last_price
  FROM timed WHERE id IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT w.asset_id, w.board_slot, d.* EXCLUDE (id)
  FROM watchlist w JOIN days d ON d.id = w.asset_id
  WHERE w.board_slot IS NOT NULL AND d.day = (SELECT max(day) FROM days x WHERE x.id = w.asset_id)
),
changes AS (
  SELECT *, last_price - open_price AS delta_abs, (last_price - open_price) / nullif(open_price, 0) * 100 AS delta_pct
  FROM latest
)
SELECT asset_id, board_slot, day, open_price, last_price, delta_abs, delta_pct, {CARD_COLUMNS} FROM changes
"""
