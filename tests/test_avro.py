"""Binary Avro framing: golden bytes, edge cases, and agreement with a plain decoder."""

import datetime as dt

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_avro
from eventsieve.functions import avro, avro_frames
from eventsieve import schema
from eventsieve.operators import quality, wire
from eventsieve.schema import EVENT_FIELDS

UTC = dt.timezone.utc

# A made-up record and its framed bytes as the Apache Avro Java library writes them.
GOLDEN = (
    "u1", "Zoë", "Li", "female", "z@x.io", "zl", "NO", "0150", "555", "p",
    dt.datetime(2020, 1, 1, tzinfo=UTC),
    dt.datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=UTC),
)
GOLDEN_BODY_HEX = (
    "047531085A6FC3AB044C690C66656D616C650C7A40782E696F047A6C044E4F083031353006353535027080A0B7E6EB5B96C090A59863"
)


def events_df(spark, records):
    schema = ", ".join(f"{n} string" for n in EVENT_FIELDS[:10]) + ", registered_date timestamp, created_at timestamp"
    return spark.createDataFrame(records, schema)


def values_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")


def decode_all(spark, values):
    rows = wire.decode_messages(values_df(spark, values), keep=("offset",)).orderBy("offset").collect()
    out = []
    for r in rows:
        if not r["decodable"]:
            out.append(None)
            continue
        fields = [r[n] for n in EVENT_FIELDS]
        fields[10:] = [t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC) for t in fields[10:]]
        out.append(tuple(fields))
    return out


def test_golden_message_encodes_to_known_bytes(spark):
    msg = wire.encode_messages(events_df(spark, [GOLDEN]), schema_id=1).first()
    assert bytes(msg["value"]).hex().upper() == "0000000001" + GOLDEN_BODY_HEX
    assert bytes(msg["key"]) == b"u1"


def test_golden_message_decodes(spark):
    value = bytes.fromhex("0000000001" + GOLDEN_BODY_HEX)
    assert decode_all(spark, [value]) == [GOLDEN]
    assert plain_avro.decode(value) == GOLDEN


def test_schema_id_is_big_endian(spark):
    msg = wire.encode_messages(events_df(spark, [GOLDEN]), schema_id=0x01020304).first()
    assert bytes(msg["value"])[:5] == b"\x00\x01\x02\x03\x04"


def test_instant_before_epoch_is_floored(spark):
    rec = GOLDEN[:10] + (dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=UTC), GOLDEN[11])
    value = bytes(wire.encode_messages(events_df(spark, [rec]), schema_id=1).first()["value"])
    # -1 ms zigzags to 1, a single byte, right after the ten strings
    assert value == plain_avro.encode(rec[:10] + (dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC), rec[11]))
    assert plain_avro.decode(value)[10] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)


def test_long_and_multibyte_strings_round_trip(spark):
    rec = ("x" * 3000, "Ёлка", "Ωμέγα", "カタカナ", "a@b.co\n", "", " ", "A1 2BC", "555", "https://p/" + "y" * 2000) + GOLDEN[10:]
    value = bytes(wire.encode_messages(events_df(spark, [rec]), schema_id=3).first()["value"])
    assert value == plain_avro.encode(rec, schema_id=3)
    assert decode_all(spark, [value]) == [rec]


def test_rows_with_a_null_field_are_not_encoded(spark):
    rec = (None,) + GOLDEN[1:]
    assert wire.encode_messages(events_df(spark, [rec, GOLDEN]), schema_id=1).count() == 1


def test_damaged_values_are_undecodable(spark):
    good = plain_avro.encode(GOLDEN)
    # Deliberately broken values, made up for this test.
    damaged = [
        None,
        b"",
        b"\x00\x00\x00\x00\x01",
        good[:8],
        good[:-1],
        b"\x00\x00\x00\x00\x01\x01",
        b"\x00\x00\x00\x00\x01\xd0\x0fabc",
        b"\x00\x00\x00\x00\x01" + b"\xff" * 11,
        good[:8] + b"\x02\xff" + good[13:],
    ]
    assert decode_all(spark, damaged) == [None] * len(damaged)
    reasons = wire.undecodable_reasons(values_df(spark, damaged)).collect()
    assert {r["reason"]: r["messages"] for r in reasons} == {
        "null value": 1, "shorter than header": 1, "truncated": 4, "negative length": 1,
        "overlong varint": 1, "invalid utf-8": 1,
    }


def test_header_is_not_checked_and_trailing_bytes_are_ignored(spark):
    body = plain_avro.encode(GOLDEN)[5:]
    values = [b"\x07\x00\x00\x00\x01" + body, b"\x00\x00\x00\x63\x63" + body, b"\x00\x00\x00\x00\x01" + body + b"junk"]
    assert decode_all(spark, values) == [GOLDEN] * 3


def test_strip_header(spark):
    df = values_df(spark, [None, b"", b"\x00\x01\x02", b"\x00\x00\x00\x00\x01", b"\x00\x00\x00\x00\x01ab"])
    got = [r["payload"] for r in wire.strip_headers(df, keep=("offset",)).orderBy("offset").collect()]
    assert [None if g is None else bytes(g) for g in got] == [None, b"", b"", b"", b"ab"]


def test_header_fields(spark):
    df = values_df(spark, [None, b"\x00\x01", b"\xff\xff\xff\xff\xfe", b"\x00\x00\x00\x00\x03rest"])
    rows = df.select(
        "offset", wire.header_magic(F.col("value")).alias("m"), wire.header_schema_id(F.col("value")).alias("s")
    ).orderBy("offset").collect()
    assert [(r["m"], r["s"]) for r in rows] == [(None, None), (None, None), (255, 4294967294), (0, 3)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=60), min_size=1, max_size=30))
def test_arbitrary_bytes_never_fail_and_match_plain_decoder(spark, blobs):
    # Random byte strings, made up by hypothesis; some get a valid record prefix.
    framed = [b"\x00\x00\x00\x00\x01" + b for b in blobs]
    values = blobs + framed + [plain_avro.encode(GOLDEN) + b for b in blobs]
    assert decode_all(spark, values) == [plain_avro.decode(v) for v in values]


def test_varint_edges_match_plain_encoder():
    longs = [0, 1, -1, 63, 64, -65, 127, 128, 8191, 8192, 2**20, 2**27, 2**31 - 1, 2**34, 2**41, 2**48 - 1, -(2**48),
             2**55, -(2**55), 2**62, -(2**62), 2**63 - 1, -(2**63), -62_135_596_800_000, 253_402_300_799_999, 9_223_372_036_854_775]
    got = avro_frames.zigzag_varints(np.array(longs, np.int64)).to_pylist()
    assert got == [plain_avro._zigzag_varint(v) for v in longs]
    assert len(avro_frames.zigzag_varints(np.array([], np.int64))) == 0


def test_a_null_in_any_field_gives_a_null_value(spark):
    records = [tuple(None if i == missing else v for i, v in enumerate(GOLDEN)) for missing in range(13)]
    values = events_df(spark, records).select(avro.encode_value(1)).collect()
    assert [r[0] is None for r in values] == [True] * 12 + [False]


_TEXT = st.text(st.characters(exclude_categories=("Cs",)), max_size=40)
_INSTANT = st.datetimes(
    min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31, 23, 59, 59), timezones=st.just(UTC)
).map(lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*([_TEXT] * 10), _INSTANT, _INSTANT), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, records):
    # Arbitrary records made up by hypothesis, instants at millisecond precision.
    values = [bytes(m["value"]) for m in wire.encode_messages(events_df(spark, records), schema_id=3).collect()]
    assert values == [plain_avro.encode(r, schema_id=3) for r in records]
    assert decode_all(spark, values) == records


def test_decoder_handles_sliced_arrays_and_field_subsets():
    good = plain_avro.encode(GOLDEN)
    # A mix of good and damaged values, made up for the test.
    values = [good, None, good[:9], b"\x00\x00\x00\x00\x01\x01", good + b"tail"] * 7
    whole = pa.array(values, type=pa.binary())
    for lo, hi in ((0, len(values)), (3, 17), (11, 12), (20, 20)):
        sliced = avro_frames.decode_frames(whole[lo:hi])
        fresh = avro_frames.decode_frames(pa.array(values[lo:hi], type=pa.binary()))
        assert sliced.equals(fresh)
        subset = avro_frames.decode_frames(whole[lo:hi], (0, 6))
        assert subset.field("ok").equals(fresh.field("ok"))
        assert subset.field("reason").equals(fresh.field("reason"))
        assert subset.field("s6").equals(fresh.field("s6"))


def test_a_date_sent_in_microseconds_decodes_and_fails_its_rule(spark):
    # An invented record whose producer wrote microseconds where milliseconds belong.
    columns = {name: F.lit("x@example.org") for name in schema.STRING_FIELDS}
    far = F.timestamp_millis(F.lit(1_184_000_000_000_000))
    row = spark.range(1).select(*(c.alias(n) for n, c in columns.items()), far.alias("registered_date"), F.current_timestamp().alias("created_at"))
    decoded = wire.decoded_events(wire.encode_messages(row, schema_id=3))
    checked = quality.annotate(decoded, quality.user_rules("2026-09-29 00:00:00"))
    got = checked.select(F.unix_millis("registered_date"), quality.ERRORS).collect()
    assert [tuple(r) for r in got] == [(1_184_000_000_000_000, ["registered_date_in_future"])]
