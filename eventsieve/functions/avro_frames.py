"""Vectorised encoding and decoding of framed binary Avro user records, one Arrow batch at a time.

The record is flat: ten strings, then two longs. A string is a zigzag varint byte
length followed by that many bytes; a long is a zigzag varint. A value starts
with a 5-byte header (magic byte, schema id) that is skipped unchecked. Bytes
after the record are ignored.

The decoder works on whole batches with numpy: one pass per field, each pass
reading at most ten varint bytes for every row at once, then one gather per
string field that copies all its bytes into a new Arrow string array. Rows that
are NULL, truncated, malformed or not valid UTF-8 come back with ``ok`` false,
NULL fields and a ``reason`` code (see ``REASONS``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HEADER_BYTES = 5
STRING_COUNT = 10
LONG_COUNT = 2
MAX_VARINT_BYTES = 10

# Why a value could not be decoded, as reported in the ``reason`` field (0: decoded).
REASONS: dict[int, str] = {
    0: "decoded",
    1: "null value",
    2: "shorter than header",
    3: "truncated",
    4: "negative length",
    5: "overlong varint",
    6: "invalid utf-8",
    7: "instant out of range",
}

# Epoch milliseconds that a Spark timestamp (64-bit microseconds) can hold.
MAX_MILLIS = (2**63 - 1) // 1000
MIN_MILLIS = -MAX_MILLIS


def zigzag_varints(values: np.ndarray) -> pa.BinaryArray:
    """The zigzag varint of every 64-bit integer, 1 to 10 bytes each."""
    values = values.astype(np.int64)
    rest = (values << np.int64(1) ^ values >> np.int64(63)).view(np.uint64)
    groups = rest[:, None] >> np.arange(0, 7 * MAX_VARINT_BYTES, 7, dtype=np.uint64)
    used = groups > 0
    used[:, 0] = True
    more = np.zeros(used.shape, np.uint64)
    more[:, :-1] = used[:, 1:]
    data = (groups & np.uint64(0x7F) | more << np.uint64(7)).astype(np.uint8)[used]
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode(header: pa.Array, *fields: pa.Array) -> pa.Array:
    """Framed values from their headers, the strings and the epoch milliseconds; NULL where any of them is."""
    pieces = [header.cast(pa.binary())]
    for text in fields[:STRING_COUNT]:
        text = text.cast(pa.binary())
        lengths = pc.fill_null(pc.binary_length(text), 0)
        pieces += [zigzag_varints(lengths.to_numpy(zero_copy_only=False)), text]
    for millis in fields[STRING_COUNT:]:
        varints = zigzag_varints(pc.fill_null(millis, 0).to_numpy(zero_copy_only=False))
        pieces.append(pc.if_else(millis.is_valid(), varints, pa.scalar(None, pa.binary())))
    return pc.binary_join_element_wise(*pieces, b"")


def _read_varints(data, pos, end, ok):
    """Read one zigzag varint at ``pos`` for every row where ``ok``.

    Returns (value as int64, bytes used, success, ran past the end). A varint
    that runs past ``end`` or has no final byte within ten bytes fails.
    """
    n = pos.shape[0]
    raw = np.zeros(n, dtype=np.uint64)
    used = np.zeros(n, dtype=np.int64)
    done = np.zeros(n, dtype=bool)
    short = np.zeros(n, dtype=bool)
    active = ok.copy()
    for k in range(MAX_VARINT_BYTES):
        idx = pos + k
        short |= active & (idx >= end)
        active &= idx < end
        if not active.any():
            break
        byte = data[np.where(active, idx, 0)].astype(np.uint64)
        raw |= np.where(active, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        used += active
        last = active & (byte < np.uint64(0x80))
        done |= last
        active &= ~last
    value = (raw >> np.uint64(1)).astype(np.int64) ^ -((raw & np.uint64(1)).astype(np.int64))
    return value, used, done, short


def _gather(data, starts, lengths):
    """Concatenate data[starts[i] : starts[i] + lengths[i]] for all rows: (offsets, bytes)."""
    offsets = np.zeros(starts.shape[0] + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return offsets, np.zeros(0, dtype=np.uint8)
    idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    return offsets, data[idx]


def _utf8_rows(offsets, payload, ok):
    """Which rows hold valid UTF-8: one Arrow check for the batch, per row only if that fails."""
    arr = pa.Array.from_buffers(pa.large_string(), len(ok), [None, pa.py_buffer(offsets), pa.py_buffer(payload)])
    try:
        arr.validate(full=True)
        return ok
    except pa.ArrowInvalid:
        good = ok.copy()
        blob = payload.tobytes()
        high = np.concatenate([[0], np.cumsum(payload >= 0x80)])  # ASCII needs no closer look
        for i in np.flatnonzero(ok & (high[offsets[1:]] > high[offsets[:-1]])):
            try:
                blob[offsets[i] : offsets[i + 1]].decode("utf-8")
            except UnicodeDecodeError:
                good[i] = False
        return good


def _valid_text(data, high_bytes, starts, lengths, ok):
    """Rows whose string field is valid UTF-8.

    ``high_bytes`` counts bytes of 0x80 and above up to each position, so a
    field with none of them is ASCII, hence valid, without copying it. Only the
    fields that contain such bytes are gathered and checked.
    """
    ends = starts + lengths
    suspect = ok & (high_bytes[ends] - high_bytes[starts] > 0)
    rows = np.flatnonzero(suspect)
    if rows.size == 0:
        return ok
    offs, payload = _gather(data, starts[rows], lengths[rows])
    checked = _utf8_rows(offs, payload, np.ones(rows.size, dtype=bool))
    good = ok.copy()
    good[rows[~checked]] = False
    return good


def decode_frames(values: pa.Array, wanted: tuple[int, ...] = tuple(range(STRING_COUNT))) -> pa.Array:
    """Decode each framed value of a binary Arrow array into a struct of the record's fields.

    Every field is parsed and every string is checked, so ``ok`` and ``reason``
    do not depend on ``wanted``; only the string fields listed in ``wanted``
    (by position) are copied out, as ``s<i>``.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    n = len(values)
    buffers = values.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[values.offset : values.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    # Work only on this batch's bytes: a sliced array shares its parent's buffer.
    base = int(offsets[0]) if n else 0
    data = data[base : int(offsets[-1])] if n else data[:0]
    offsets = offsets - base
    if data.size == 0:
        data = np.zeros(1, np.uint8)
    begin = offsets[:-1]
    end = offsets[1:]
    present = values.is_valid().to_numpy(zero_copy_only=False)
    ok = present & (end - begin >= HEADER_BYTES)
    reason = np.where(present, np.where(ok, 0, 2), 1).astype(np.int32)
    pos = begin + HEADER_BYTES

    def fail(keep, code):
        nonlocal ok, reason
        reason = np.where(ok & ~keep, np.int32(code), reason)
        ok = ok & keep

    starts = np.zeros((STRING_COUNT, n), dtype=np.int64)
    lengths = np.zeros((STRING_COUNT, n), dtype=np.int64)
    longs = np.zeros((LONG_COUNT, n), dtype=np.int64)
    for field in range(STRING_COUNT + LONG_COUNT):
        value, used, read, short = _read_varints(data, pos, end, ok)
        fail(~short, 3)
        fail(read, 5)
        after = pos + used
        if field < STRING_COUNT:
            fail(value >= 0, 4)
            fail(value <= end - after, 3)
            starts[field] = np.where(ok, after, 0)
            lengths[field] = np.where(ok, value, 0)
            pos = np.where(ok, after + value, pos)
        else:
            fail((value >= MIN_MILLIS) & (value <= MAX_MILLIS), 7)
            longs[field - STRING_COUNT] = np.where(ok, value, 0)
            pos = np.where(ok, after, pos)

    # Fields to return are copied out and checked in one go; the others are
    # checked in place, copying only those that hold non-ASCII bytes.
    high_bytes = None
    pieces = {}
    for field in range(STRING_COUNT):
        kept = np.where(ok, lengths[field], 0)
        if field in wanted:
            offs, payload = _gather(data, starts[field], kept)
            fail(_utf8_rows(offs, payload, ok), 6)
            pieces[field] = (offs, payload)
        else:
            if high_bytes is None:
                high_bytes = np.zeros(data.size + 1, dtype=np.int32)
                np.cumsum(data >= 0x80, dtype=np.int32, out=high_bytes[1:])
            fail(_valid_text(data, high_bytes, starts[field], kept, ok), 6)

    # A row that fails a later check keeps its bytes in the copied buffers, but
    # the validity bitmap marks it NULL in every field.
    validity = pa.array(ok, type=pa.bool_()).buffers()[1]
    columns = [pa.array(ok, type=pa.bool_())]
    for field in wanted:
        offs, payload = pieces[field]
        arr = pa.Array.from_buffers(pa.large_string(), n, [validity, pa.py_buffer(offs), pa.py_buffer(payload)])
        columns.append(arr.cast(pa.string()))
    for i in range(LONG_COUNT):
        columns.append(pa.Array.from_buffers(pa.int64(), n, [validity, pa.py_buffer(np.where(ok, longs[i], 0))]))
    columns.append(pa.array(reason, type=pa.int32()))
    names = ["ok"] + [f"s{i}" for i in wanted] + [f"l{i}" for i in range(LONG_COUNT)] + ["reason"]
    return pa.StructArray.from_arrays(columns, names=names)


def decoder(wanted: tuple[int, ...]):
    """A batch decoder that copies out only the string fields in ``wanted``."""

    def decode(values: pa.Array) -> pa.Array:
        return decode_frames(values, wanted)

    return decode
