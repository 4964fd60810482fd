"""DuckDB SQL stating what the quote jobs compute, as independent checks."""

from tickwright.plans.ticks_sql import WHITE_SPACE

_NORM = "nullif(upper(trim({c}, " + WHITE_SPACE + ")), '')"

WATCHLIST_SYMBOLS_SQL = f"""
SELECT DISTINCT name, {_NORM.format(c='entry')} AS symbol
FROM (SELECT name, unnest(string_split(tickers, ',')) AS entry
      FROM ticker_settings WHERE tickers IS NOT NULL)
WHERE {_NORM.format(c='entry')} IS NOT NULL
"""

QUOTE_WATCHLIST_FILTER_SQL = f"""
SELECT {_NORM.format(c='symbol')} AS symbol, quote_time, price, price_alt, volume, volume_alt
FROM quote_snapshots
WHERE {_NORM.format(c='symbol')} IN (
  SELECT symbol FROM ({WATCHLIST_SYMBOLS_SQL}) WHERE name = 'default')
"""

QUOTE_FIELD_FALLBACK_SQL = """
SELECT symbol, quote_time,
       coalesce(nullif(price, 0), price_alt) AS price,
       coalesce(nullif(volume, 0), volume_alt) AS volume
FROM quote_snapshots
"""

_FILLED = f"""
WITH chosen AS (
  SELECT {_NORM.format(c='symbol')} AS symbol, quote_time,
         coalesce(nullif(price, 0), price_alt) AS price,
         coalesce(nullif(volume, 0), volume_alt) AS volume
  FROM {{snapshots}}
),
closes AS (
  SELECT {_NORM.format(c='symbol')} AS symbol, bar_time, close
  FROM minute_closes WHERE close IS NOT NULL
),
matched AS (
  SELECT q.*, c.bar_time, c.close
  FROM chosen q ASOF LEFT JOIN closes c
    ON q.symbol = c.symbol AND q.quote_time >= c.bar_time
),
filled AS (
  SELECT symbol, quote_time, volume,
         CASE WHEN price IS NOT NULL THEN price
              WHEN bar_time >= quote_time - INTERVAL 24 HOUR THEN close END AS price,
         price IS NULL AND bar_time >= quote_time - INTERVAL 24 HOUR
           AND bar_time IS NOT NULL AS filled
  FROM matched
)"""


def filled_sql(snapshots: str = "quote_snapshots") -> str:
    return _FILLED.format(snapshots=snapshots)


QUOTE_HISTORY_FILL_SQL = filled_sql() + """
SELECT symbol, quote_time, price, coalesce(filled, false) AS filled FROM filled
"""

QUOTE_RESOLVE_SQL = filled_sql() + """
SELECT symbol, quote_time, price, trunc(volume)::BIGINT AS volume
FROM filled WHERE price IS NOT NULL
"""

UNPRICED_QUOTE_REPORT_SQL = filled_sql() + """
SELECT symbol, strftime(quote_time, '%Y-%m-%d') AS date, count(*) AS dropped
FROM filled WHERE price IS NULL GROUP BY ALL
"""

LATEST_CLOSE_SQL = f"""
SELECT {_NORM.format(c='symbol')} AS symbol, max(bar_time) AS bar_time,
       arg_max(close, bar_time) AS close
FROM minute_closes
WHERE close IS NOT NULL
  AND bar_time BETWEEN TIMESTAMP '2026-03-05 21:00:00' AND TIMESTAMP '2026-03-06 21:00:00'
  AND {_NORM.format(c='symbol')} IS NOT NULL
GROUP BY 1
"""

SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT * FROM quote_snapshots"

QUOTE_TICK_BUILD_SQL = filled_sql() + """
SELECT symbol, price, trunc(volume)::BIGINT AS volume,
       strftime(quote_time, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ts,
       epoch_us(quote_time) // 1000 AS ts_epoch_ms
FROM filled WHERE price IS NOT NULL
"""

MESSAGES_ROUNDTRIP_SQL = QUOTE_TICK_BUILD_SQL

QUOTE_TICK_PUBLISH_SQL = (
    filled_sql(f"({QUOTE_WATCHLIST_FILTER_SQL})")
    + """
SELECT symbol, price, trunc(volume)::BIGINT AS volume,
       strftime(quote_time, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ts,
       epoch_us(quote_time) // 1000 AS ts_epoch_ms
FROM filled WHERE price IS NOT NULL
"""
)
