"""DuckDB SQL stating what the tick parse computes, as an independent check.

``PARSED_TICKS_SQL`` is a common table expression over the ``tick_messages``
view: one row per message with the five tick fields and ``event_time`` as a
naive UTC timestamp. Other statements build on it.
"""

# White space stripped from symbols: space, tab, line feed, carriage return,
# vertical tab, form feed.
WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"

PARSED_TICKS_SQL = f"""
raw_text AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM tick_messages
),
raw_json AS (
  SELECT *, CASE WHEN try(json_type(txt)) = 'OBJECT' THEN txt::JSON END AS js
  FROM raw_text
),
parsed_fields AS (
  SELECT "partition", "offset", "timestamp", value,
    CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN js->>'$.symbol'
         WHEN json_type(js, '$.symbol') IN {_NUMBER_TYPES} THEN json_extract(js, '$.symbol')::VARCHAR END AS symbol,
    CASE WHEN json_type(js, '$.price') IN {_NUMBER_TYPES}
         THEN json_extract(js, '$.price')::DOUBLE END AS price,
    CASE WHEN json_type(js, '$.volume') IN {_INTEGER_TYPES}
         THEN try_cast(json_extract(js, '$.volume') AS BIGINT) END AS volume,
    CASE WHEN json_type(js, '$.ts') = 'VARCHAR' THEN js->>'$.ts' END AS ts,
    CASE WHEN json_type(js, '$.ts_epoch_ms') IN {_INTEGER_TYPES}
         THEN try_cast(json_extract(js, '$.ts_epoch_ms') AS BIGINT) END AS ts_epoch_ms
  FROM raw_json
),
parsed_ticks AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts,
           '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
         THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches(ts, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts ELSE ts || 'Z' END
           AS TIMESTAMPTZ)) END AS event_time
  FROM parsed_fields
)"""


def _over_parsed(select: str) -> str:
    return f"WITH {PARSED_TICKS_SQL}\n{select}"


TICK_PARSE_SQL = _over_parsed(
    'SELECT "partition", "offset", symbol, price, volume, ts, ts_epoch_ms FROM parsed_ticks'
)

TICK_TIME_PARSE_SQL = _over_parsed('SELECT "partition", "offset", ts, event_time FROM parsed_ticks')

SYMBOL_NORMALIZE_SQL = _over_parsed(
    f"SELECT \"partition\", \"offset\", nullif(upper(trim(symbol, {WHITE_SPACE})), '') AS symbol "
    "FROM parsed_ticks"
)

TICK_DEDUP_SQL = _over_parsed("""
SELECT "partition", "offset", symbol, price, volume, ts, ts_epoch_ms, event_time
FROM parsed_ticks
QUALIFY row_number() OVER (
  PARTITION BY symbol, ts_epoch_ms ORDER BY "timestamp", "partition", "offset") = 1
""")

DUPLICATE_TICK_REPORT_SQL = f"""
WITH {PARSED_TICKS_SQL},
keys AS (
  SELECT symbol, ts_epoch_ms, count(*) AS copies,
         arg_min(event_time, (event_time, "timestamp", "partition", "offset")) AS first_time
  FROM parsed_ticks
  WHERE symbol IS NOT NULL AND ts_epoch_ms IS NOT NULL AND event_time IS NOT NULL
  GROUP BY symbol, ts_epoch_ms
)
SELECT symbol, strftime(first_time, '%Y-%m-%d') AS date,
       sum(copies)::BIGINT AS messages, count(*)::BIGINT AS distinct_keys,
       (sum(copies) - count(*))::BIGINT AS replays
FROM keys GROUP BY ALL
"""

TICK_KEY_MISMATCH_SQL = _over_parsed("""
SELECT "partition", "offset", symbol, event_time, ts_epoch_ms,
       ts_epoch_ms - (epoch_us(event_time) // 1000) AS diff_ms
FROM parsed_ticks
WHERE event_time IS NOT NULL AND ts_epoch_ms IS NOT NULL
  AND ts_epoch_ms <> epoch_us(event_time) // 1000
""")

FUTURE_TICK_REPORT_SQL = _over_parsed("""
SELECT "partition", "offset", symbol, event_time, "timestamp",
       (epoch_us(event_time) - epoch_us("timestamp")) // 1000000 AS lead
FROM parsed_ticks
WHERE epoch_us(event_time) - epoch_us("timestamp") > 3600000000
""")

TOPIC_PARTITION_LAG_SQL = _over_parsed("""
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE lag > 120000000) AS late,
       count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) AS max_lag_us
FROM (SELECT "partition", epoch_us("timestamp") - epoch_us(event_time) AS lag
      FROM parsed_ticks WHERE event_time IS NOT NULL)
GROUP BY "partition"
""")

SYMBOL_SPELLING_REPORT_SQL = f"""
WITH {PARSED_TICKS_SQL},
spelled AS (
  SELECT nullif(upper(trim(symbol, {WHITE_SPACE})), '') AS symbol, symbol AS raw
  FROM parsed_ticks WHERE symbol IS NOT NULL
)
SELECT symbol, raw, count(*) AS messages
FROM spelled WHERE symbol IS DISTINCT FROM raw
GROUP BY ALL
"""

# The quarantine's reasons; payload text is left out because DuckDB cannot
# decode invalid UTF-8 with replacement characters.
TICK_QUARANTINE_REASONS_SQL = _over_parsed("""
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR try(json_type(try(decode(value)))) IS DISTINCT FROM 'OBJECT'
            THEN 'unreadable'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN price IS NULL THEN 'no_price' END AS reason
FROM parsed_ticks
WHERE reason IS NOT NULL
""")

