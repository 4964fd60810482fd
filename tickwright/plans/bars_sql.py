"""DuckDB SQL stating what the batch bar jobs compute, as independent checks."""

from tickwright.plans.ticks_sql import PARSED_TICKS_SQL, WHITE_SPACE

_BARS_TEMPLATE = """
WITH {parsed},
counted AS (
  SELECT {symbol} AS symbol, price, ts_epoch_ms, "timestamp", "partition", "offset",
         epoch_us(event_time) AS event_us,
         (epoch_us(event_time) // {size_us}) * {size_us} AS window_us
  FROM {source}
  WHERE event_time IS NOT NULL {where}
),
deduped AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (
    PARTITION BY symbol, ts_epoch_ms, window_us
    ORDER BY "timestamp", "partition", "offset") = 1
),
bars AS (
  SELECT symbol, window_us,
         avg(price) AS price_avg, min(price) AS price_min, max(price) AS price_max,
         arg_min(price, event_us) FILTER (WHERE price IS NOT NULL) AS price_first,
         arg_max(price, event_us) FILTER (WHERE price IS NOT NULL) AS price_last
  FROM deduped GROUP BY symbol, window_us
)
SELECT symbol,
       make_timestamp(window_us) AS window_start,
       make_timestamp(window_us + {size_us}) AS window_end,
       price_avg, price_min, price_max, price_first, price_last,
       (price_last - price_first) / nullif(price_first, 0) * 100 AS pct_change,
       strftime(make_timestamp(window_us), '%Y-%m-%d') AS date
FROM bars
"""


def bars_sql(size_us: int, *, normalized: bool = False) -> str:
    """Bars of ``size_us`` microseconds over the parsed topic."""
    symbol = f"upper(trim(symbol, {WHITE_SPACE}))" if normalized else "symbol"
    where = f"AND nullif({symbol}, '') IS NOT NULL" if normalized else ""
    return _BARS_TEMPLATE.format(
        parsed=PARSED_TICKS_SQL, source="parsed_ticks", size_us=size_us, symbol=symbol, where=where
    )


def bars_sql_over(ticks_cte: str, source: str, size_us: int) -> str:
    """Bars of ``size_us`` over ``source``, a CTE with symbol, price, ts_epoch_ms,
    event_time and the delivery order columns timestamp, partition, offset."""
    return _BARS_TEMPLATE.format(
        parsed=ticks_cte, source=source, size_us=size_us, symbol="symbol", where=""
    )


MINUTE_BARS_SQL = bars_sql(60_000_000)
HOURLY_BARS_SQL = bars_sql(3_600_000_000)
DAILY_BARS_SQL = bars_sql(86_400_000_000)
SEVEN_MINUTE_BARS_SQL = bars_sql(7 * 60_000_000)
NORMALIZED_MINUTE_BARS_SQL = bars_sql(60_000_000, normalized=True)

_BAR_COLS = ("symbol, window_start, window_end, price_avg, price_min, price_max, "
             "price_first, price_last, pct_change")

MULTI_WINDOW_BARS_SQL = f"""
SELECT 'minute' AS granularity, {_BAR_COLS} FROM ({MINUTE_BARS_SQL})
UNION ALL SELECT 'hour', {_BAR_COLS} FROM ({HOURLY_BARS_SQL})
UNION ALL SELECT 'day', {_BAR_COLS} FROM ({DAILY_BARS_SQL})
"""

# Minute bars breaking a bar law (none, for correct bars); NaN breaks no law.
BAR_OPEN_WINDOW_CHECK_SQL = f"""
WITH b AS ({MINUTE_BARS_SQL}),
checked AS (
  SELECT symbol, window_start,
    CASE
      WHEN NOT (isnan(price_first) OR isnan(price_last) OR isnan(price_min) OR isnan(price_max))
           AND (price_first < price_min OR price_first > price_max
                OR price_last < price_min OR price_last > price_max) THEN 'open_close_range'
      WHEN NOT (isnan(price_avg) OR isnan(price_min) OR isnan(price_max))
           AND (price_avg < price_min OR price_avg > price_max) THEN 'avg_range'
      WHEN window_end <> window_start + INTERVAL 1 MINUTE THEN 'window_size'
      WHEN date <> strftime(window_start, '%Y-%m-%d') THEN 'date'
    END AS law
  FROM b
)
SELECT * FROM checked WHERE law IS NOT NULL
"""

BAR_GAP_REPORT_SQL = f"""
SELECT symbol, date, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS bars,
       (epoch_us(max(window_start)) - epoch_us(min(window_start))) // 60000000 + 1 - count(*) AS missing
FROM ({MINUTE_BARS_SQL}) GROUP BY symbol, date
"""
