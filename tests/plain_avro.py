"""Plain-Python codec for the framed user record, used as an independent check.

It walks one value at a time with no Spark and no numpy, so it shares no code
with the library's decoder.
"""

from __future__ import annotations

import datetime as dt

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    raw = 0
    for _ in range(10):
        if pos >= len(buf):
            raise ValueError("truncated varint")
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            raw &= (1 << 64) - 1
            return (raw >> 1) ^ -(raw & 1), pos
    raise ValueError("varint too long")


def decode(value: bytes | None) -> tuple | None:
    """The twelve fields of a framed value, or None when it cannot be decoded."""
    if value is None or len(value) < 5:
        return None
    buf = bytes(value)[5:]
    pos = 0
    out: list = []
    try:
        for _ in range(10):
            n, pos = _varint(buf, pos)
            if n < 0 or pos + n > len(buf):
                return None
            out.append(buf[pos : pos + n].decode("utf-8"))
            pos += n
        for _ in range(2):
            ms, pos = _varint(buf, pos)
            out.append(EPOCH + dt.timedelta(milliseconds=ms))
    except (ValueError, UnicodeDecodeError, OverflowError):
        return None
    return tuple(out)


def _zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def encode(record: tuple, schema_id: int = 1) -> bytes:
    """Frame ten strings and two aware datetimes as a message value."""
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for s in record[:10]:
        b = s.encode("utf-8")
        out += _zigzag_varint(len(b)) + b
    for t in record[10:]:
        micros = (t - EPOCH) // dt.timedelta(microseconds=1)
        out += _zigzag_varint(micros // 1000)
    return bytes(out)


def failure(value: bytes | None) -> str:
    """Why a value cannot be decoded, in the words of the library's reason codes."""
    if value is None:
        return "null value"
    if len(value) < 5:
        return "shorter than header"
    buf = bytes(value)[5:]
    pos = 0
    fields = []
    for i in range(12):
        shift = raw = 0
        for k in range(10):
            if pos >= len(buf):
                return "truncated"
            b = buf[pos]
            pos += 1
            raw |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                break
        else:
            return "overlong varint"
        raw &= (1 << 64) - 1
        n = (raw >> 1) ^ -(raw & 1)
        if i < 10:
            if n < 0:
                return "negative length"
            if pos + n > len(buf):
                return "truncated"
            fields.append(buf[pos : pos + n])
            pos += n
        elif not abs(n) <= 9_223_372_036_854_775:
            return "instant out of range"
    for f in fields:
        try:
            f.decode("utf-8")
        except UnicodeDecodeError:
            return "invalid utf-8"
    return "decoded"
