"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from tickwright.schemas import MESSAGE

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 14, 30, tzinfo=UTC)


def messages(spark, payloads, start=T0, step_ms=10, partition=0):
    """Broker records for payloads (str, bytes or None), in delivery order."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append(("events", partition, i, start + dt.timedelta(milliseconds=step_ms * i), value))
    return spark.createDataFrame(rows, MESSAGE)


def tick(symbol, price, ts, ms=None, volume=1):
    """A tick payload; ``ms`` defaults to the stamp of ``ts`` truncated to ms."""
    import json

    if ms is None:
        when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        if when.tzinfo is None:
            when = when.replace(tzinfo=UTC)
        ms = int(when.timestamp() * 1000) if when.microsecond % 1000 == 0 else (
            int(when.replace(microsecond=0).timestamp()) * 1000 + when.microsecond // 1000)
    body = {"symbol": symbol, "price": price, "volume": volume, "ts": ts, "ts_epoch_ms": ms}
    return json.dumps(body, allow_nan=True)
