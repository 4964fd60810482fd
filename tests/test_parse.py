import datetime as dt
import math

from pyspark.sql import functions as F

from tests.helpers import messages
from tickwright.functions import parse_iso_time
from tickwright.operators.messages import decode_messages, encode_ticks, parse_ticks, quarantine

# Made-up payloads covering readable, partly readable and unreadable messages.
PAYLOADS = [
    "{oops",
    "null",
    "{}",
    '[{"symbol":"A"}]',
    "",
    None,
    '{"symbol":"A","price":"x","volume":3}',
    '{"symbol":"A","price":"1.5"}',
    '{"symbol":"A","price":2,"volume":1.5,"z":1}',
    '{"Symbol":"A","price":NaN}',
    '{"symbol":7}',
    '{"symbol":"A","price":"NaN"}',
    b'\xff\xfe{"symbol":"B","price":1}',
]


def _rows(spark, payloads):
    df = parse_ticks(messages(spark, payloads))
    return {r["offset"]: r for r in df.collect()}


def test_fields_follow_the_wire_rules(spark):
    got = _rows(spark, PAYLOADS)
    for i in range(6):
        assert all(got[i][f] is None for f in ["symbol", "price", "volume", "ts", "ts_epoch_ms"]), i
    assert (got[6]["symbol"], got[6]["price"], got[6]["volume"]) == ("A", None, 3)
    assert (got[7]["symbol"], got[7]["price"]) == ("A", None)
    assert (got[8]["symbol"], got[8]["price"], got[8]["volume"]) == ("A", 2.0, None)
    assert got[9]["symbol"] is None and math.isnan(got[9]["price"])
    assert got[10]["symbol"] == "7"
    assert got[11]["price"] is None
    assert got[12]["symbol"] is None


def test_wrong_types_and_trailing_text(spark):
    """Made-up payloads: text fields sent as other types, and more or less than one object."""
    kept = ['{"symbol":true,"ts":5,"volume":1}', '{"symbol":{"a":1},"ts":[1],"volume":1}',
            '{"symbol":[2],"price":NaN,"ts":false,"volume":1}', '{"symbol":NaN,"ts":-Infinity,"volume":1}']
    text = ['{"symbol":"true","ts":"5","price":NaN}', '{"symbol":"[x","ts":"{","price":1}']
    unreadable = ['{"symbol":"A"} junk', '{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"},{"symbol":"B"}',
                  "{'symbol':'A'}", '{"symbol":"A"}]']
    got = _rows(spark, kept + text + unreadable)
    assert [(got[i]["symbol"], got[i]["ts"], got[i]["volume"]) for i in range(4)] == [(None, None, 1)] * 4
    assert [(got[i]["symbol"], got[i]["ts"]) for i in (4, 5)] == [("true", "5"), ("[x", "{")]
    assert all(got[i]["symbol"] is None for i in range(6, 11))
    reasons = {r["offset"]: r["reason"] for r in quarantine(messages(spark, [*unreadable, '\t{"x":1}', "{}"])).collect()}
    assert [reasons[i] for i in range(7)] == ["unreadable"] * 5 + ["no_symbol"] * 2


def test_one_row_per_message_replays_included(spark):
    df = parse_ticks(messages(spark, ['{"symbol":"A"}'] * 3 + [None]))
    assert df.count() == 4


def test_iso_times(spark):
    cases = {
        "2024-01-01T05:30:00.123456+05:30": dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T00:00:00+00:00": dt.datetime(2024, 1, 1),
        "2024-01-01 00:00:00": dt.datetime(2024, 1, 1),
        "2024-01-01T00:00:00Z": dt.datetime(2024, 1, 1),
        "2024-01-01T09:00:00.5-04:00": dt.datetime(2024, 1, 1, 13, 0, 0, 500000),
        "n/a": None,
        "": None,
        "0000-00-00": None,
        "2024-01-01": None,
        "2024-13-01T00:00:00Z": None,
        "yesterday": None,
        "2024-01-01T00:00:00Z\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "ts string")
    got = {r["ts"]: r["t"] for r in df.select("ts", parse_iso_time(F.col("ts")).alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_decode_replaces_bad_bytes(spark):
    df = decode_messages(messages(spark, [b"ok", b"\xffx", b"", None]), keep=["offset"])
    got = {r["offset"]: r["value"] for r in df.collect()}
    assert got == {0: "ok", 1: "�x", 2: "", 3: None}


def test_encode_then_parse_returns_the_ticks(spark):
    rows = [("A", 1.25, 3, "2026-03-02T14:30:00.000001+00:00", 1772461800000),
            ("B", float("nan"), None, None, None),
            (None, None, None, "x", 5),
            ('q"uo\nte', -0.5, 0, "2026-03-02T14:30:00.000000+00:00", 1772461800000)]
    ticks = spark.createDataFrame(rows, "symbol string, price double, volume bigint, ts string, ts_epoch_ms bigint")
    encoded = encode_ticks(ticks).select("value", F.lit("events").alias("topic"), F.lit(0).alias("partition"),
                                         F.lit(0).cast("long").alias("offset"),
                                         F.current_timestamp().alias("timestamp"))
    back = parse_ticks(encoded, keep=[]).select("symbol", "price", "volume", "ts", "ts_epoch_ms").collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back), key=str) == sorted(map(key, rows), key=str)


def test_quarantine_reasons(spark):
    payloads = [
        "{oops", None, "", "[1]",
        '{"price":1,"ts":"2026-03-02T14:30:00Z"}',
        '{"symbol":"A","price":1,"ts":"junk"}',
        '{"symbol":"A","ts":"2026-03-02T14:30:00Z"}',
        '{"symbol":"A","price":0,"ts":"2026-03-02T14:30:00Z"}',
        '{"symbol":"A","price":NaN,"ts":"2026-03-02T14:30:00Z","volume":null}',
    ]
    got = {r["offset"]: r["reason"] for r in quarantine(messages(spark, payloads)).collect()}
    assert got == {0: "unreadable", 1: "unreadable", 2: "unreadable", 3: "unreadable",
                   4: "no_symbol", 5: "no_time", 6: "no_price"}
