"""Remove long byte strings that a corpus repeats, by sorting the few suffixes that can matter.

A byte goes if some window of `length` bytes that covers it also starts earlier in the corpus. Sorting every suffix
would move the corpus a hundredfold, so windows are handled in *stretches*: neighbouring windows of a text whose
smallest 24-byte gram (in a random order) is the same one. Equal windows have equal smallest grams, wherever they are.

1. Stretches meet by gram. A gram seen once ends there: none of its windows repeats. Of equal stretches, all but the
   first are repeats as a whole.
2. What is left are different stretches around the same gram, at the edges of repeated passages. Their suffixes are
   sorted deep-shallow: by multikey sorting to a shallow depth of 16 bytes, then by blind tries, which find where a
   group of long common prefixes branches, look at that byte alone and skip what lies before. Windows that reach the
   full length together are equal, and all but the first are repeats.
3. Each text drops its repeats.

Equal stretches of one batch are settled before the shuffle, so a passage that a third of all texts share sends one row
per batch. A gram with very many different stretches is split up by whole windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.storage import group_offsets, stored, whole_groups
from eventsieve.llm.words import RangeHasher, batches_by_size, mix64

GRAM = 24
SHALLOW = 16
HOT_ROWS = 50_000  # stretches around one gram that one task sorts
_SLICE = 1 << 20

_STRETCH = "gram long, content long, doc_id long, start int, more int"
_NAMES = ["gram", "content", "doc_id", "start", "more"]


def _arrow(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def find_stretches(hasher: RangeHasher, data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of the texts that end at `ends`: text, start, further windows, hash of the gram, of all bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hasher.load(data)
    grams, span = hasher.runs(GRAM), length - GRAM + 1
    rank = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(rank) // span) * span, np.uint64(2**64 - 1))
    padded[: len(rank)] = rank
    blocks = padded.reshape(-1, span)  # the minimum of any `span` values: the end of one block and the start of the next
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    smallest = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), side="right")
    inside = np.arange(n) + length <= ends[np.minimum(text, len(ends) - 1)]
    begins = inside.copy()
    begins[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(inside & np.concatenate([begins[1:] | ~inside[1:], [True]]))
    more = stops - starts
    content = hasher(starts, stops + length)
    return text[starts], starts, more, grams[smallest[starts]], content


def _settle_copies(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Mark all but the first of a batch's equal stretches as repeats: `more` turns negative, the gram random."""
    gram, content, doc_id, start, more = columns
    order = np.lexsort([start, doc_id])
    both = (mix64(gram.view(np.uint64)) ^ content.view(np.uint64))[order]
    by_key = np.argsort(both, kind="stable")
    again = order[by_key[1:][both[by_key[1:]] == both[by_key[:-1]]]]
    gram, more = gram.copy(), more.copy()
    gram[again] = mix64((doc_id[again] * 1_000_003 + start[again]).view(np.uint64)).view(np.int64)
    more[again] = -1 - more[again]
    return [gram, content, doc_id, start, more]


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of (`doc_id`, `text`) as UTF-8 bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            parts = []
            for part in batches_by_size(texts, _SLICE):
                raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts[part]]
                ends = np.cumsum([len(r) for r in raw])
                text, start, more, gram, content = find_stretches(
                    hasher, np.frombuffer(b"".join(raw), np.uint8), ends, length
                )
                own = start - np.concatenate([[0], ends])[text]
                columns = [gram.view(np.int64), content.view(np.int64), ids[part][text]]
                parts.append([*columns, own.astype(np.int32), more.astype(np.int32)])
            if parts:
                yield _arrow(_settle_copies([np.concatenate(c) for c in zip(*parts, strict=True)]), _NAMES)

    return docs.mapInArrow(scan, _STRETCH)


def mark_repeats(rows: DataFrame) -> DataFrame:
    """Stretches that repeat an earlier one (`repeats`), and first ones whose gram has other stretches too.

    Reads each gram's rows in order and keeps only the last one in mind, however many there are.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, int] | None = None
        waiting: list[np.ndarray] | None = None  # the only stretch of the current gram so far
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(5)]
            settled = columns[4] < 0
            known = [c[settled] for c in columns]
            known[4] = -1 - known[4]
            out = [(known, np.ones(len(known[0]), bool))]
            columns = [c[~settled] for c in columns]
            gram, content = columns[:2]
            if len(gram):
                goes_on = np.concatenate([[last is not None and last[0] == gram[0]], gram[1:] == gram[:-1]])
                same = goes_on & np.concatenate([[last is not None and last[1] == content[0]], content[1:] == content[:-1]])
                out.append(([c[same] for c in columns], np.ones(same.sum(), bool)))
                run = np.cumsum(~goes_on) - (not goes_on[0])
                first = np.flatnonzero(~same)
                classes = np.bincount(run[first], minlength=run[-1] + 1)
                if goes_on[0]:
                    if waiting is not None and classes[0]:
                        out.append((waiting, np.zeros(1, bool)))
                        waiting = None
                    earlier = 1 if waiting is not None else 2  # with none waiting, several were seen
                    classes[0] += earlier
                else:
                    waiting = None
                several = first[classes[run[first]] > 1]
                out.append(([c[several] for c in columns], np.zeros(len(several), bool)))
                if classes[-1] == 1 and len(first) and run[first[-1]] == run[-1]:
                    waiting = [c[first[-1:]] for c in columns]
                elif run[-1] > 0 or classes[-1] > 1:
                    waiting = None if classes[-1] > 1 else waiting
                last = int(gram[-1]), int(content[-1])
            merged = [np.concatenate([part[i] for part, _ in out]) for i in (0, 2, 3, 4)]
            repeats = np.concatenate([flags for _, flags in out])
            if len(repeats):
                yield _arrow([*merged, repeats], ["gram", "doc_id", "start", "more", "repeats"])

    in_order = rows.repartition("gram").sortWithinPartitions("gram", "content", "doc_id", "start")
    return in_order.mapInArrow(mark, "gram long, doc_id long, start int, more int, repeats boolean")


def equal_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Sort the suffixes at `starts` deep-shallow to `length` bytes; a class number for each, -1 if none is equal."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)  # eight bytes from every position, as one number in byte order
    for i in range(8):
        words |= padded[i : i + len(data)] << np.uint64(56 - 8 * i)
    classes, n_classes = np.full(len(starts), -1), 0
    order = np.lexsort([words[starts + 8], words[starts]])
    at = starts[order]
    changes = (words[at[1:]] != words[at[:-1]]) | (words[at[1:] + 8] != words[at[:-1] + 8])
    group = np.concatenate([[0], np.cumsum(changes)]) if len(at) else np.zeros(0, np.int64)
    while len(order):
        sizes = np.bincount(group)
        kept = sizes[group] > 1
        order, group = order[kept], group[kept]
        if not len(order):
            break
        offsets = group_offsets(group)
        sizes = np.diff(offsets)
        at, head = starts[order], np.repeat(starts[order[offsets[:-1]]], sizes)
        common, open_ = np.full(len(order), length), np.arange(len(order))
        for depth in range(SHALLOW, length, 8):
            differ = words[at[open_] + depth] ^ words[head[open_] + depth]
            if length - depth < 8:
                differ >>= np.uint64(64 - 8 * (length - depth))
                differ <<= np.uint64(64 - 8 * (length - depth))
            found = differ != 0
            first = (differ[found].astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
            common[open_[found]] = depth + first
            open_ = open_[~found]
            if not len(open_):
                break
        branch = np.repeat(np.minimum.reduceat(common, offsets[:-1]), sizes)
        whole = branch >= length
        leaf = np.repeat(np.arange(len(sizes)), sizes)[whole]
        classes[order[whole]] = leaf + n_classes
        n_classes += len(sizes)
        order, group, branch = order[~whole], group[~whole], branch[~whole]
        byte = data[starts[order] + branch]
        by_byte = np.lexsort([byte, group])
        order, group, byte = order[by_byte], group[by_byte], byte[by_byte]
        group = np.concatenate([[0], np.cumsum((group[1:] != group[:-1]) | (byte[1:] != byte[:-1]))]) if len(order) else group
    return classes


def _sort_edges(length: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            raw, more = table["bytes"].to_pylist(), table["more"].to_numpy()
            data = np.frombuffer(b"".join(raw), np.uint8)
            begins = np.cumsum([0, *map(len, raw)])[:-1]
            row = np.repeat(np.arange(len(raw)), more + 1)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
            doc_id, start = table["doc_id"].to_numpy()[row], table["start"].to_numpy()[row] + offset
            classes = equal_windows(data, begins[row] + offset, length)
            order = np.lexsort([start, doc_id, classes])
            order = order[classes[order] >= 0]
            again = order[1:][classes[order[1:]] == classes[order[:-1]]]
            again = again[np.lexsort([start[again], doc_id[again]])]
            if len(again):
                doc_id, start = doc_id[again], start[again]
                cut = np.flatnonzero((doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + 1)) + 1
                first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(again)]]) - 1
                runs = (start[last] - start[first]).astype(np.int32)
                yield _arrow([doc_id[first], start[first].astype(np.int32), runs], ["doc_id", "start", "more"])

    return resolve


def _text_pieces(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """The bytes of the marked stretches, read from their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, ids, starts, more, pieces = [], [], [], [], []
            for doc_id, text, marked in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for mark in marked:
                    piece = raw[mark["start"] : mark["start"] + mark["more"] + length]
                    if len(piece) == mark["more"] + length:
                        grams.append(mark["gram"])
                        ids.append(doc_id)
                        starts.append(mark["start"])
                        more.append(mark["more"])
                        pieces.append(piece)
            columns = [pa.array(grams, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32())]
            columns += [pa.array(more, pa.int32()), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "start", "more", "bytes"])

    by_doc = marks.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "more")).alias("marks"))
    joined = docs.join(by_doc, "doc_id").select("doc_id", "text", "marks")
    return joined.mapInArrow(cut, "gram long, doc_id long, start int, more int, bytes binary")


def _windows(pieces: DataFrame, length: int) -> DataFrame:
    """Every window of the pieces as a stretch of its own, known by two hashes of its bytes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            if not batch.num_rows:
                continue
            raw, more = batch.column(4).to_pylist(), batch.column(3).to_numpy()
            hasher.load(np.frombuffer(b"".join(raw), np.uint8))
            row = np.repeat(np.arange(len(raw)), more + 1)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
            at = np.cumsum([0, *map(len, raw)])[row] + offset
            halves = hasher(at, at + length // 2), hasher(at + length // 2, at + length)
            start = (batch.column(2).to_numpy()[row] + offset).astype(np.int32)
            columns = [*(h.view(np.int64) for h in halves), batch.column(1).to_numpy()[row], start, np.zeros_like(start)]
            yield _arrow(_settle_copies(columns), _NAMES)

    return pieces.mapInArrow(split, _STRETCH)


def find_repeats(docs: DataFrame, length: int = 100, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Runs of repeated windows in (`doc_id`, `text`): `doc_id`, `start`, and `more` windows after the first."""
    marks = stored(mark_repeats(stretches(docs, length)), "repeat-marks")
    edges = marks.where(~F.col("repeats"))
    found = marks.where("repeats").select("doc_id", "start", "more")
    hot = stored(edges.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > hot_rows).select("gram"), "hot-grams")
    if not hot.isEmpty():
        windows = _windows(_text_pieces(docs, edges.join(hot, "gram"), length), length)
        found = found.union(mark_repeats(windows).where("repeats").select("doc_id", "start", "more"))
        edges = edges.join(hot, "gram", "left_anti")
    pieces = _text_pieces(docs, edges, length).repartition("gram").sortWithinPartitions("gram")
    return found.union(pieces.mapInArrow(_sort_edges(length), "doc_id long, start int, more int"))


def remove_repeats(docs: DataFrame, length: int = 100, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_bytes`, `kept` (the bytes left), `n_removed`, `n_spans` (runs removed).

    Earlier means a smaller `doc_id`, or an earlier start in the same text. Null texts count as empty. Rows without an
    id are returned whole and never counted as an earlier place. Ids must be unique: rows that share one lose what any
    of them repeats. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    runs = find_repeats(docs.where("doc_id is not null"), length, hot_rows)
    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "more")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, end, spans, removed = [], 0, 0, 0
                for begin, stop in sorted((r["start"], r["start"] + r["more"] + length) for r in found or []):
                    stop = min(stop, len(raw))
                    if begin > end or (begin == end and not spans):
                        kept.append(raw[end:begin])
                        spans += 1
                    removed += max(stop - max(begin, end), 0)
                    end = max(end, stop)
                rows.append((len(raw), b"".join([*kept, raw[end:]]), removed, spans))
            sizes, texts, gone, spans = zip(*rows, strict=True) if rows else ((), (), (), ())
            columns = [pa.array(sizes, pa.int64()), pa.array(texts, pa.binary()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(spans, pa.int64())],
                ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"],
            )

    joined = docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long")
