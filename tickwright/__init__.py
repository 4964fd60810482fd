"""tickwright: price ticks to time-windowed price bars on Spark.

The package is a library of ``DataFrame -> DataFrame`` operators built from
Spark's built-in expressions. The same operators serve tables and
Structured Streaming queries. Jobs in :mod:`tickwright.plans` and
:mod:`tickwright.streaming` chain them together: parse broker messages, archive
and deduplicate ticks, compute per-symbol bars, and turn quote snapshots into
tick messages.
"""

__version__ = "0.1.0"
