"""Broker messages: decode, parse into ticks, encode ticks, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import decode_utf8, parse_iso_time
from tickwright.schemas import TICK, TICK_FIELDS

# Broker columns that identify and order a record; carried through parsing.
DELIVERY = ["partition", "offset", "timestamp"]
_TICK = TICK.simpleString()


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payload bytes as UTF-8 text in ``value``; broker metadata dropped except ``keep``."""
    keep = keep or []
    return messages.select(*keep, decode_utf8(F.col("value")).alias("value"))


_STRICT = {"allowSingleQuotes": "false"}


def _one_object(text: Column, kind: str) -> Column:
    """The payload text as one JSON object of type ``kind``, in an array of one; else null in it.

    The text is read as the first of two elements of a JSON array. So a second
    object, or anything else after the first, makes it unreadable. A readable
    object keeps the fields whose types fit, the others are null.
    """
    listed = F.concat(F.lit("["), text, F.lit(",{}]"))
    parsed = F.when(F.is_valid_utf8(text), F.from_json(listed, f"array<{kind}>", _STRICT))
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 2, found[0]))


_NON_FINITE = r":\s*[+-]?(NaN|Infinity|INF)"


def _sent_as_text(text: Column, field: str) -> Column:
    """Whether a payload's ``field`` is a JSON string. This parses the payload again."""
    finite = F.regexp_replace(text, _NON_FINITE, ":0")
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(finite), f"$.{field}", "variant"))
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def _price(price: Column, text: Column) -> Column:
    """``price``, except that the text "NaN" or "Infinity" sent quoted is text,
    not a number. Only non-finite prices pay for the second look at the payload."""
    special = F.isnan(price) | (F.abs(price) == F.lit(float("inf")))
    return F.when(special, F.when(~_sent_as_text(text, "price"), price)).otherwise(price)


def _text_field(value: Column, text: Column, field: str, other: str) -> Column:
    """``value``, unless it was sent as another type than text.

    Spark's reader gives other values as their JSON text. Only values that look
    like such text, by the pattern ``other``, pay for a second look at the payload:
    within a nested ``when``, as Spark evaluates both sides of an ``&`` ahead if
    other columns share a part of them.
    """
    return F.when(value.rlike(other), F.when(_sent_as_text(text, field), value)).otherwise(value)


# A bare NaN or Infinity comes out of Spark's reader in quotes.
_NOT_SCALAR = r"^(true|false|\"[-+A-Za-z]+\"|[\[{][\s\S]*)\z"
_NOT_TEXT = r"^(true|false|\"[-+A-Za-z]+\"|[-+0-9.eE]+|[\[{][\s\S]*)\z"


def parse_ticks(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Five tick fields plus ``event_time`` from each message; one row per message.

    Unreadable messages stay as rows of nulls, and so does a field of the wrong
    type; a numeric symbol counts as its text. ``event_time`` comes from the ISO
    text in ``ts`` (null when it is not a time), never from ``ts_epoch_ms``.
    ``keep`` names broker columns to carry along, such as partition and offset.

    The parsed struct comes out of a one-element ``explode``: the generator is a
    barrier the optimizer does not inline through, so each payload is parsed
    once, rather than once per extracted field and again in pushed-down filters.
    """
    keep = list(keep if keep is not None else DELIVERY)
    text = F.col("value").cast("string")
    parsed = messages.select(
        *keep, text.alias("_text"), F.explode(_one_object(text, _TICK)).alias("tick")
    )
    tick = F.col("tick")
    return parsed.select(
        *keep,
        _text_field(tick.getField("symbol"), F.col("_text"), "symbol", _NOT_SCALAR).alias("symbol"),
        _price(tick.getField("price"), F.col("_text")).alias("price"),
        tick.getField("volume").alias("volume"),
        _text_field(tick.getField("ts"), F.col("_text"), "ts", _NOT_TEXT).alias("ts"),
        tick.getField("ts_epoch_ms").alias("ts_epoch_ms"),
        parse_iso_time(tick.getField("ts")).alias("event_time"),
    )


# Spark's JSON writer quotes non-finite doubles; the wire format sends them
# as bare NaN / Infinity tokens, which the parser reads back as numbers. The
# price is the second field, so its key follows the first field's comma.
_QUOTED_SPECIAL_PRICE = r'(,"price":)"(NaN|Infinity|-Infinity)"'


def encode_ticks(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five tick fields plus ``value``: one UTF-8 JSON object, nulls written
    as null, a NaN or infinite price as a bare token."""
    keep = keep or []
    body = F.to_json(
        F.struct(*[F.col(f) for f in TICK_FIELDS]), {"ignoreNullFields": "false"}
    )
    body = F.regexp_replace(body, _QUOTED_SPECIAL_PRICE, "$1$2")
    return ticks.select(*keep, *TICK_FIELDS, body.cast("binary").alias("value"))


QUARANTINE_REASONS = ["unreadable", "no_symbol", "no_time", "no_price"]


def quarantine_reason(value: Column, tick: dict[str, Column]) -> Column:
    """First reason a message cannot count in any bar, or null when it can.

    ``tick`` maps each of the five tick fields and ``event_time`` to its
    column. A message with any readable field is a JSON object; only messages
    whose fields all came out null get the second, stricter look at their text.
    """
    text = value.cast("string")
    any_field = None
    for f in TICK_FIELDS:
        any_field = tick[f].isNotNull() if any_field is None else any_field | tick[f].isNotNull()
    strict = _one_object(text, "map<string,string>")[0].isNotNull()
    is_object = F.when(any_field, F.lit(True)).otherwise(strict)
    return (
        F.when(value.isNull() | ~is_object, F.lit("unreadable"))
        .when(tick["symbol"].isNull(), F.lit("no_symbol"))
        .when(tick["event_time"].isNull(), F.lit("no_time"))
        .when(tick["price"].isNull(), F.lit("no_price"))
    )


def split_quarantine(messages: DataFrame) -> DataFrame:
    """Every message with its parsed tick and ``reason`` (null for valid ticks)."""
    parsed = parse_ticks(messages, keep=DELIVERY + ["value"])
    cols = {c: F.col(c) for c in [*TICK_FIELDS, "event_time"]}
    return parsed.withColumn("reason", quarantine_reason(F.col("value"), cols))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot count in any bar: partition, offset, payload text, reason."""
    split = split_quarantine(messages)
    return split.where(F.col("reason").isNotNull()).select(
        "partition", "offset", decode_utf8(F.col("value")).alias("value"), "reason"
    )
