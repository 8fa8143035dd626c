"""Message-level operators: frame headers, decoding and encoding of topic values.

All of these are narrow (no shuffle) and work the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions import avro
from eventsieve.schema import EVENT_FIELDS

HEADER_BYTES = 5
DECODABLE = "decodable"
_LAYOUT = "_frame_layout"


def payload(value: Column) -> Column:
    """The value without its 5-byte header, unchecked.

    Empty binary when the value has 5 bytes or fewer; NULL stays NULL.
    """
    rest = F.greatest(F.length(value) - F.lit(HEADER_BYTES), F.lit(0))
    return F.substring(value, HEADER_BYTES + 1, rest)


def strip_headers(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each message's payload, with the identifying columns copied."""
    return messages.select(*keep, payload(F.col("value")).alias("payload"))


def header_magic(value: Column) -> Column:
    """Byte 0 of the value as 0-255; NULL for NULL values or values under 5 bytes."""
    return F.when(
        F.length(value) >= HEADER_BYTES, F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int")
    )


def header_schema_id(value: Column) -> Column:
    """Bytes 1-4 as an unsigned big-endian integer; NULL for NULL or short values."""
    return F.when(
        F.length(value) >= HEADER_BYTES, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] | list[str] = (), fields: tuple[str, ...] | list[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode every message value into event fields.

    Adds the boolean ``decodable`` and the event columns in ``fields`` (NULL
    when not decodable) after the ``keep`` columns. No row is dropped, so the
    undecodable ones can be counted or set aside. Whether a message is
    decodable never depends on ``fields``; naming fewer only saves work.
    """
    carried = list(keep) + ([] if "value" in keep else ["value"])
    located = messages.select(*carried, avro.frame_layout("value", fields).alias(_LAYOUT))
    return avro.decode_columns(located, _LAYOUT, list(keep), DECODABLE, fields)


def decoded_events(
    messages: DataFrame, keep: tuple[str, ...] | list[str] = (), fields: tuple[str, ...] | list[str] = EVENT_FIELDS
) -> DataFrame:
    """Only decodable messages, as flat events; transport columns dropped unless kept."""
    return (
        decode_messages(messages, keep, fields)
        .filter(F.col(DECODABLE))
        .select(*keep, *(name for name in EVENT_FIELDS if name in set(fields)))
    )


def undecodable_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp", "key", "value")
) -> DataFrame:
    """The messages that cannot be decoded, tombstones included, with raw columns unchanged."""
    return decode_messages(messages, keep=keep, fields=()).filter(~F.col(DECODABLE)).select(*keep)


def undecodable_reasons(messages: DataFrame) -> DataFrame:
    """Undecodable messages per failure reason (NULL value, short, truncated, bad length, ...)."""
    located = messages.select(avro.frame_layout("value", ()).alias(_LAYOUT))
    return (
        located.filter(~F.coalesce(F.col(_LAYOUT)["ok"], F.lit(False)))
        .groupBy(avro.failure_reason(_LAYOUT).alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode_messages(events: DataFrame, schema_id: int) -> DataFrame:
    """Framed, keyed messages for events with no NULL field; rows with a NULL are left out."""
    complete = events
    for name in EVENT_FIELDS:
        complete = complete.filter(F.col(name).isNotNull())
    return complete.select(
        avro.encode_key("id").alias("key"),
        avro.encode_value(schema_id).alias("value"),
    )
