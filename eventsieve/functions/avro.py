"""Encode and decode framed binary Avro user records as Spark columns.

Wire format of a message value: byte 0 is the magic byte 0x00, bytes 1-4 the
schema id (big-endian), then the binary Avro body of the flat record: each
string as a zigzag varint byte length plus UTF-8 bytes, each instant as a zigzag
varint of epoch milliseconds.

Both directions are Arrow UDFs that work on whole batches at once (see
``avro_frames``). As column expressions, encoding outgrows what Spark compiles,
and decoding needs a walk over variable-length fields. The decoder returns a
struct whose fields Spark reads directly.
"""

from __future__ import annotations

import functools
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions import avro_frames
from eventsieve.schema import STRING_FIELDS, TIMESTAMP_FIELDS

# Executors unpickle the frame parser by value, so they need only numpy and
# pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[avro_frames.__name__])

MAGIC_BYTE = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_header(schema_id: int | Column) -> Column:
    """The 5-byte header: magic byte then the schema id as 4 big-endian bytes."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.unhex(F.concat(F.lit("%02X" % MAGIC_BYTE), F.lpad(F.hex(sid.cast("int")), 8, "0")))


@functools.lru_cache(maxsize=None)
def _encode_udf():
    return F.arrow_udf(avro_frames.encode, T.BinaryType())


def encode_value(schema_id: int | Column, fields: dict[str, Column] | None = None) -> Column:
    """The framed message value of one user record.

    ``fields`` maps each event field to its column; by default the columns of
    the same names. A NULL in any field gives a NULL value, since the wire
    schema has no NULLs.
    """
    fields = fields or {}
    strings = [_col(fields.get(name, name)) for name in STRING_FIELDS]
    instants = [F.unix_millis(_col(fields.get(name, name))) for name in TIMESTAMP_FIELDS]
    return _encode_udf()(frame_header(schema_id), *strings, *instants)


def encode_key(id_col: Column | str) -> Column:
    """Message key: the UTF-8 bytes of the record id."""
    return F.encode(_col(id_col), "UTF-8")


def _frame_type(wanted: tuple[int, ...]) -> T.StructType:
    return T.StructType(
        [T.StructField("ok", T.BooleanType())]
        + [T.StructField(f"s{i}", T.StringType()) for i in wanted]
        + [T.StructField(f"l{i}", T.LongType()) for i in range(avro_frames.LONG_COUNT)]
        + [T.StructField("reason", T.IntegerType())]
    )


@functools.lru_cache(maxsize=None)
def _decode_udf(wanted: tuple[int, ...]):
    # Marked nondeterministic only so that the optimizer never copies the call
    # into a pushed-down filter: each value is decoded exactly once.
    return F.arrow_udf(avro_frames.decoder(wanted), _frame_type(wanted)).asNondeterministic()


def frame_layout(value: Column | str, fields: tuple[str, ...] | list[str] = STRING_FIELDS) -> Column:
    """Struct of the decoded record: ``ok``, the string fields asked for, the two epoch-millisecond longs.

    Naming only the string fields a job reads saves copying the others out of
    the Python worker; decodability is judged on the whole record either way.
    """
    wanted = tuple(i for i, name in enumerate(STRING_FIELDS) if name in set(fields))
    return _decode_udf(wanted)(_col(value))


def failure_reason(layout: Column | str) -> Column:
    """Why a value did not decode, as text ("decoded" when it did)."""
    code = _col(layout)["reason"]
    out = F.lit(None).cast("string")
    for number, text in sorted(avro_frames.REASONS.items(), reverse=True):
        out = F.when(code == F.lit(number), F.lit(text)).otherwise(out)
    return out


def decode_columns(
    df: DataFrame, layout: str, keep: list[str], flag: str, fields: tuple[str, ...] | list[str] = STRING_FIELDS
) -> DataFrame:
    """Project ``keep``, the event fields asked for and the decodable ``flag`` from a decoded struct.

    Every output is a plain struct field access, so the optimizer may inline
    them into later filters and projections at no cost.
    """
    lay = F.col(layout)
    strings = [(i, name) for i, name in enumerate(STRING_FIELDS) if name in set(fields)]
    instants = [(i, name) for i, name in enumerate(TIMESTAMP_FIELDS) if name in set(fields)]
    return df.select(
        *keep,
        *(lay[f"s{i}"].alias(name) for i, name in strings),
        *(F.timestamp_millis(lay[f"l{i}"]).alias(name) for i, name in instants),
        F.coalesce(lay["ok"], F.lit(False)).alias(flag),
    )
