"""DuckDB SQL stating what the market jobs return, as independent checks."""

from tickwright.plans.bars_sql import NORMALIZED_MINUTE_BARS_SQL
from tickwright.plans.quotes_sql import WATCHLIST_SYMBOLS_SQL
from tickwright.plans.ticks_sql import PARSED_TICKS_SQL, WHITE_SPACE

CONTINUOUS_MINUTE_PRICES_SQL = f"""
WITH bars AS ({NORMALIZED_MINUTE_BARS_SQL}),
days AS (
  SELECT symbol, date, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
  FROM bars GROUP BY symbol, date
)
SELECT d.symbol, d.minute, p.price_last AS price, b.symbol IS NOT NULL AS has_bar
FROM days d
LEFT JOIN bars b ON b.symbol = d.symbol AND b.window_start = d.minute
ASOF LEFT JOIN (SELECT * FROM bars WHERE price_last IS NOT NULL) p
  ON p.symbol = d.symbol AND p.date = d.date AND d.minute >= p.window_start
"""

DAILY_MOVERS_SQL = f"""
WITH closes AS (
  SELECT symbol, date, arg_max(price_last, window_start) AS close
  FROM ({NORMALIZED_MINUTE_BARS_SQL}) WHERE price_last IS NOT NULL GROUP BY symbol, date
),
changes AS (
  SELECT c.symbol, c.date, c.close, p.close AS previous_close,
         (c.close - p.close) / nullif(p.close, 0) * 100 AS change_pct
  FROM closes c JOIN closes p ON p.symbol = c.symbol
    AND p.date = (SELECT max(date) FROM closes e WHERE e.symbol = c.symbol AND e.date < c.date)
)
SELECT *, CASE WHEN change_pct IS NOT NULL THEN 1 + (
    SELECT count(*) FROM changes o WHERE o.date = c.date AND o.change_pct > c.change_pct) END::INT AS rank
FROM changes c
"""

PROVIDER_CLOSE_CHECK_SQL = f"""
WITH ours AS (
  SELECT symbol, window_end AS bar_time, price_last FROM ({NORMALIZED_MINUTE_BARS_SQL}) WHERE price_last IS NOT NULL
),
theirs AS (
  SELECT upper(trim(symbol, {WHITE_SPACE})) AS symbol, bar_time, max(close) AS close
  FROM minute_closes WHERE close IS NOT NULL AND trim(symbol, {WHITE_SPACE}) <> '' GROUP BY 1, 2
)
SELECT symbol, bar_time, price_last, close, (price_last - close) / nullif(close, 0) * 100 AS diff_pct
FROM ours FULL JOIN theirs USING (symbol, bar_time)
"""

WATCHLIST_COVERAGE_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT w.name, w.symbol, count(t."offset") AS messages,
       count(DISTINCT epoch_us(t.event_time) // 60000000) AS minutes, max(t."timestamp") AS last_seen
FROM ({WATCHLIST_SYMBOLS_SQL}) w
LEFT JOIN parsed_ticks t ON upper(trim(t.symbol, {WHITE_SPACE})) = w.symbol
GROUP BY w.name, w.symbol
"""

_USABLE = "price_last > 0 AND isfinite(price_last)"

WATCHLIST_INDEX_SQL = f"""
WITH bars AS (SELECT symbol, date, window_start, price_last FROM ({NORMALIZED_MINUTE_BARS_SQL}) WHERE {_USABLE}),
lists AS ({WATCHLIST_SYMBOLS_SQL}),
minutes AS (
  SELECT name, date, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
  FROM bars JOIN lists USING (symbol) GROUP BY name, date
),
firsts AS (SELECT symbol, date, arg_min(price_last, window_start) AS first_price FROM bars GROUP BY symbol, date),
held AS (
  SELECT m.name, m.minute, b.price_last / f.first_price * 100 AS value
  FROM minutes m JOIN lists l ON l.name = m.name JOIN firsts f ON f.symbol = l.symbol AND f.date = m.date
  ASOF JOIN bars b ON b.symbol = l.symbol AND b.date = m.date AND m.minute >= b.window_start
)
SELECT name, minute, count(*) AS symbols, avg(value) AS level FROM held GROUP BY name, minute
"""

PRICE_CORRELATIONS_SQL = f"""
WITH hours AS (
  SELECT symbol, date_trunc('hour', window_start) AS hour, arg_max(price_last, window_start) AS price
  FROM ({NORMALIZED_MINUTE_BARS_SQL}) WHERE {_USABLE} GROUP BY 1, 2
),
changes AS (
  SELECT h.symbol, h.hour, h.price / p.price - 1 AS change
  FROM hours h JOIN hours p ON p.symbol = h.symbol AND p.hour = h.hour - INTERVAL 1 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1 THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY 1, 2
"""

_COUNTED_TICKS = f"""{PARSED_TICKS_SQL},
counted AS (
  SELECT * REPLACE (upper(trim(symbol, {WHITE_SPACE})) AS symbol), strftime(event_time, '%Y-%m-%d') AS date
  FROM parsed_ticks WHERE event_time IS NOT NULL AND trim(symbol, {WHITE_SPACE}) <> ''
  QUALIFY row_number() OVER (
    PARTITION BY upper(trim(parsed_ticks.symbol, {WHITE_SPACE})), ts_epoch_ms, epoch_us(event_time) // 60000000
    ORDER BY "timestamp", "partition", "offset") = 1
)"""

VOLUME_WEIGHTED_PRICES_SQL = f"""
WITH {_COUNTED_TICKS}
SELECT symbol, date, count(*) AS ticks, sum(volume)::DECIMAL(38,0) AS volume, sum(price * volume) / sum(volume) AS vwap
FROM counted WHERE price IS NOT NULL AND volume > 0 GROUP BY symbol, date
"""

PRICE_OUTLIER_QUARANTINE_SQL = f"""
WITH {_COUNTED_TICKS},
typical AS (SELECT symbol, date, median(price) AS typical_price FROM counted WHERE isfinite(price) GROUP BY symbol, date)
SELECT "partition", "offset", symbol, event_time, price, typical_price
FROM counted LEFT JOIN typical USING (symbol, date)
WHERE NOT isfinite(price) OR abs(price - typical_price) * 100 > 20 * abs(typical_price)
"""
