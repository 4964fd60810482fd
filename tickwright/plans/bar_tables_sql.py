"""DuckDB SQL stating what the bar table jobs compute, as independent checks."""

from tickwright.plans.archive_sql import ARCHIVE_BARS_SQL
from tickwright.plans.bars_sql import MINUTE_BARS_SQL, bars_sql_over
from tickwright.plans.ticks_sql import PARSED_TICKS_SQL

BARS_FOR_DATE_SQL = f"SELECT * FROM ({MINUTE_BARS_SQL}) WHERE date = '2026-03-04'"

BAR_PARTITION_COMPACTION_SQL = f"SELECT date, count(*) AS bars FROM ({MINUTE_BARS_SQL}) GROUP BY date"

BAR_RECONCILE_SQL = f"""
WITH s AS ({MINUTE_BARS_SQL}), a AS ({ARCHIVE_BARS_SQL}),
j AS (
  SELECT coalesce(s.symbol, a.symbol) AS symbol,
         coalesce(s.window_start, a.window_start) AS window_start,
         s.window_start IS NOT NULL AS in_s, a.window_start IS NOT NULL AS in_a,
         (s.price_avg IS NOT DISTINCT FROM a.price_avg
            OR abs(s.price_avg - a.price_avg) <= 1e-9 * greatest(abs(s.price_avg), abs(a.price_avg)))
         AND s.price_min IS NOT DISTINCT FROM a.price_min
         AND s.price_max IS NOT DISTINCT FROM a.price_max
         AND s.price_first IS NOT DISTINCT FROM a.price_first
         AND s.price_last IS NOT DISTINCT FROM a.price_last AS same
  FROM s FULL OUTER JOIN a
    ON s.symbol IS NOT DISTINCT FROM a.symbol AND s.window_start = a.window_start
)
SELECT symbol, window_start,
       CASE WHEN NOT in_a THEN 'only_stream' WHEN NOT in_s THEN 'only_archive' ELSE 'differ' END AS status
FROM j WHERE NOT in_a OR NOT in_s OR NOT coalesce(same, false)
"""

_MERGED_TICKS = f"""{PARSED_TICKS_SQL},
merged_ticks AS (
  SELECT symbol, price, ts_epoch_ms, event_time, write_time AS "timestamp",
         NULL::INT AS "partition", NULL::BIGINT AS "offset"
  FROM archived_ticks
  UNION ALL
  SELECT symbol, price, ts_epoch_ms, event_time, "timestamp", "partition", "offset"
  FROM parsed_ticks
)"""

BAR_LATE_UPSERT_SQL = bars_sql_over(_MERGED_TICKS, "merged_ticks", 60_000_000)
