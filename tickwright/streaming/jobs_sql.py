"""DuckDB SQL stating what the streaming jobs return, as independent checks.

A stream read whole in one micro-batch closes every window whose end is at
most the greatest event time minus the lateness; those are its final bars.
"""

from tickwright.plans.archive_sql import ARCHIVE_BARS_SQL
from tickwright.plans.bars_sql import HOURLY_BARS_SQL, MINUTE_BARS_SQL, NORMALIZED_MINUTE_BARS_SQL, bars_sql_over
from tickwright.plans.quotes_sql import QUOTE_TICK_PUBLISH_SQL, WATCHLIST_SYMBOLS_SQL, filled_sql
from tickwright.plans.ticks_sql import PARSED_TICKS_SQL

_MAX_TOPIC_TIME = f"(WITH {PARSED_TICKS_SQL} SELECT max(event_time) FROM parsed_ticks)"


def final_sql(bars: str, max_time: str = _MAX_TOPIC_TIME) -> str:
    return f"SELECT * FROM ({bars}) WHERE window_end <= {max_time} - INTERVAL 2 MINUTE"


_BAR_COLS = ("symbol, window_start, window_end, price_avg, price_min, price_max, "
             "price_first, price_last, pct_change")

KAFKA_TOPIC_SCAN_SQL = 'SELECT topic, "partition", "offset", "timestamp", value FROM tick_messages'
FINAL_MINUTE_BARS_SQL = final_sql(MINUTE_BARS_SQL)
FINAL_HOURLY_BARS_SQL = final_sql(HOURLY_BARS_SQL)
RUNNING_MINUTE_BARS_SQL = f"SELECT {_BAR_COLS} FROM ({MINUTE_BARS_SQL})"
RUNNING_HOURLY_BARS_SQL = f"SELECT {_BAR_COLS} FROM ({HOURLY_BARS_SQL})"
FINAL_ARCHIVE_BARS_SQL = final_sql(ARCHIVE_BARS_SQL, "(SELECT max(event_time) FROM archived_ticks)")
STREAM_QUOTE_PUBLISH_SQL = QUOTE_TICK_PUBLISH_SQL

STREAM_TICK_DEDUP_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT "partition", "offset", symbol, price, volume, ts, ts_epoch_ms, event_time
FROM parsed_ticks
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY symbol, ts_epoch_ms, epoch_us(event_time) // 60000000
  ORDER BY "timestamp", "partition", "offset") = 1
"""

INGEST_FANOUT_SQL = f"""
SELECT 'archive_parquet' AS sink, count(*) AS rows FROM tick_messages
UNION ALL SELECT 'archive_csv', count(*) FROM tick_messages
UNION ALL SELECT 'bars_parquet', count(*) FROM ({FINAL_MINUTE_BARS_SQL})
UNION ALL SELECT 'bars_csv', count(*) FROM ({FINAL_MINUTE_BARS_SQL})
"""

LIVE_TOPIC_INGEST_SQL = f"""
SELECT sink AS output, rows FROM ({INGEST_FANOUT_SQL})
UNION ALL SELECT 'running_bars', count(*) FROM ({MINUTE_BARS_SQL})
UNION ALL SELECT 'message_preview', count(*) FROM tick_messages
"""

# The counted copy of a quote is the earliest, then the cheapest: these stand in for the delivery order.
_QUOTE_TICKS = f"""{filled_sql().strip().removeprefix("WITH ")},
quote_ticks AS (
  SELECT symbol, price, epoch_us(quote_time) // 1000 AS ts_epoch_ms, quote_time AS event_time,
         quote_time AS "timestamp", price AS "partition", 0 AS "offset"
  FROM filled WHERE price IS NOT NULL AND symbol IN (SELECT symbol FROM ({WATCHLIST_SYMBOLS_SQL}))
)"""
WATCHLIST_QUOTE_BARS_SQL = final_sql(
    bars_sql_over(_QUOTE_TICKS, "quote_ticks", 60_000_000), f"(WITH {_QUOTE_TICKS} SELECT max(event_time) FROM quote_ticks)"
)

STREAM_WATERMARK_PROGRESS_SQL = f"""
WITH {PARSED_TICKS_SQL},
mark AS (SELECT max(event_time) AS max_event_time,
                max(event_time) - INTERVAL 2 MINUTE AS watermark FROM parsed_ticks),
windows AS (
  SELECT DISTINCT symbol, epoch_us(event_time) // 60000000 AS w FROM parsed_ticks, mark
  WHERE event_time IS NOT NULL AND make_timestamp((epoch_us(event_time) // 60000000 + 1) * 60000000) > watermark
)
SELECT max_event_time, watermark, (SELECT count(*) FROM windows) AS open_windows FROM mark
"""

PRICE_MOVE_ALERTS_SQL = f"""
WITH bars AS (
  SELECT symbol, window_start, price_last, lag(price_last) OVER w AS previous_price, lag(window_start) OVER w AS previous_start
  FROM ({final_sql(NORMALIZED_MINUTE_BARS_SQL)}) WHERE price_last > 0 AND isfinite(price_last)
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
)
SELECT symbol, window_start, price_last, previous_price, (price_last - previous_price) / previous_price * 100 AS change_pct
FROM bars WHERE previous_start >= window_start - INTERVAL 10 MINUTE AND abs((price_last - previous_price) / previous_price * 100) >= 1
"""
