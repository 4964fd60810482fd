"""DuckDB SQL stating what the archive jobs compute, as independent checks."""

from tickwright.plans.bars_sql import bars_sql_over
from tickwright.plans.ticks_sql import PARSED_TICKS_SQL

# Archive rows of every message, stamped with the default ingest instant.
ARCHIVE_WRITE_SQL = f"""
WITH {PARSED_TICKS_SQL}
SELECT symbol, price, volume, ts, ts_epoch_ms, event_time,
       TIMESTAMP '2026-03-14 00:00:00' AS write_time
FROM parsed_ticks
"""

ARCHIVE_DAILY_COUNTS_SQL = """
SELECT strftime(write_time, '%Y-%m-%d') AS date, event_time IS NOT NULL AS parsed,
       count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM archived_ticks GROUP BY ALL
"""

_ISO = "'\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?'"
_ZONED = "'(Z|[+-]\\d{2}:\\d{2})$'"

ARCHIVE_TICK_REPARSE_SQL = f"""
WITH reparsed AS (
  SELECT symbol, ts, event_time,
    CASE WHEN regexp_full_match(ts, {_ISO})
         THEN timezone('UTC', try_cast(
           CASE WHEN regexp_matches(ts, {_ZONED}) THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ))
    END AS parsed_time
  FROM archived_ticks
)
SELECT * FROM reparsed WHERE parsed_time IS DISTINCT FROM event_time
"""

ARCHIVE_COMPACT_SQL = """
SELECT symbol, price, volume, ts, ts_epoch_ms, event_time, write_time
FROM archived_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts_epoch_ms ORDER BY write_time) = 1
"""

_ARCHIVE_TICKS = """archive_ticks AS (
  SELECT symbol, price, ts_epoch_ms, event_time, write_time AS "timestamp",
         0 AS "partition", 0 AS "offset"
  FROM archived_ticks
)"""

ARCHIVE_BARS_SQL = bars_sql_over(_ARCHIVE_TICKS, "archive_ticks", 60_000_000)

# Re-published archive rows parse back to their own five fields.
ARCHIVE_REPLAY_PUBLISH_SQL = "SELECT symbol, price, volume, ts, ts_epoch_ms FROM archived_ticks"
