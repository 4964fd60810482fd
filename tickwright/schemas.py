"""Fixed schemas. Every read applies one of these; nothing is inferred."""

from pyspark.sql import types as T

# Fields of one tick message on the wire, in wire order.
TICK_FIELDS = ["symbol", "price", "volume", "ts", "ts_epoch_ms"]

TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("ts_epoch_ms", T.LongType()),
    ]
)

# A broker record as the topic delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Parsed tick plus its ingest stamp: the tick archive.
ARCHIVE = T.StructType(
    TICK.fields
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("write_time", T.TimestampType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

BAR_MEASURES = ["price_avg", "price_min", "price_max", "price_first", "price_last", "pct_change"]
BAR_COLUMNS = ["symbol", "window_start", "window_end"] + BAR_MEASURES + ["date"]

# Bar files hold nine columns; ``date`` lives in the folder name.
BAR_FILE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in BAR_MEASURES]
)
BAR = T.StructType(BAR_FILE.fields + [T.StructField("date", T.StringType())])

QUOTE_SNAPSHOT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("quote_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("price_alt", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("volume_alt", T.DoubleType()),
    ]
)

MINUTE_CLOSE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
    ]
)

TICKER_SETTING = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("tickers", T.StringType())]
)
