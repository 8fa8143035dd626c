"""Token ids of a corpus as packed binary blocks in a Parquet dataset.

Documents are tokenised in ascending id order, or in one that the caller gives, and their ids written as *segments*: one row holds the ids of some
whole consecutive documents. Inside a segment the ids form blocks of 128, each in patched frame-of-reference form:

* the block's smallest id is subtracted;
* the differences are packed at the width that a chosen percentile of them needs;
* the high bits of the few larger ones follow as exceptions (position in the block, high part);
* `block_starts` indexes the byte where each block begins, so any range of ids can be read by itself.

Spark's writer commits the segments, so lost tasks are simply run again and any Hadoop file system will do.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventsieve.session import fresh_dir

BLOCK = 128
PERCENTILE = 90
SEGMENT_IDS = 1 << 18
PIECES_AT_ONCE = 8

SEGMENTS = (
    "shard int, segment int, first_id long, n_ids long, block_starts binary, blocks binary, "
    "doc_ids array<long>, doc_lengths array<long>"
)

_SPACE = "\u0120"  # how byte-level vocabularies spell a space
_BEFORE_SPACED_WORD = re.compile(r"(?= \S)")


class _Memory:
    """Ids of words in two generations: when the younger is full, it takes the place of the older one.

    Words in use move on to the younger generation, so frequent ones are never forgotten.
    """

    def __init__(self, characters: int) -> None:
        self._half, self._used = characters // 2, 0
        self.young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def missing(self, words: set[str]) -> list[str]:
        """The words whose ids are not known. All others can be looked up in `young` until words are missing again."""
        if self._used > self._half:
            self._old, self.young, self._used = self.young, {}, 0
        unknown = []
        for word in words.difference(self.young):
            ids = self._old.get(word)
            if ids is None:
                unknown.append(word)
            else:
                self.add(word, ids)
        return unknown

    def add(self, word: str, ids: bytes) -> None:
        self.young[word] = ids
        self._used += len(word)


class WordwiseEncoder:
    """A byte-level BPE tokenizer that seldom encodes a word twice.

    Such tokenizers never merge across a space that a word follows, so a text may be cut before those spaces and the
    ids of its pieces joined. Pieces are remembered, up to `memory` characters.
    """

    def __init__(self, tokenizer_file: str, memory: int = 8_000_000) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._first, self._spaced = _Memory(memory // 4), _Memory(memory * 3 // 4)
        vocabulary = self._tokenizer.get_vocab()
        self._begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _encode(self, pieces: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(pieces), PIECES_AT_ONCE):  # the tokenizer's results are far larger than their ids
            for encoding in self._tokenizer.encode_batch_fast(pieces[i : i + PIECES_AT_ONCE], add_special_tokens=False):
                yield np.array(encoding.ids, "<u4")

    def _learn_spaced(self, words: list[str]) -> None:
        """Encode many words as one text. Only the first id of each begins with a space."""
        groups = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        for group, ids in zip(groups, self._encode([" " + " ".join(g) for g in groups]), strict=True):
            starts = (np.flatnonzero(self._begins_word[ids]) * 4).tolist()
            raw = ids.tobytes()
            for word, begin, end in zip(group, starts, [*starts[1:], len(raw)], strict=True):
                self._spaced.add(word, raw[begin:end])

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [text.split(" ") for text in texts]
        spaced = set(chain.from_iterable(words[1:] for words in split))
        odd = {word for word in spaced if not word or word[0].isspace()}
        self._learn_spaced(self._spaced.missing(spaced - odd))
        whole = [bool(odd) and not odd.isdisjoint(words[1:]) for words in split]
        split = [_BEFORE_SPACED_WORD.split(text) if w else words for words, text, w in zip(split, texts, whole, strict=True)]
        plain = self._first.missing(set(chain.from_iterable(words if w else words[:1] for words, w in zip(split, whole, strict=True))))
        for piece, ids in zip(plain, self._encode(plain), strict=True):
            self._first.add(piece, ids.tobytes())
        first, spaced_ids = self._first.young, self._spaced.young
        return [
            b"".join(map(first.__getitem__, words))
            if w
            else first[words[0]] + b"".join(map(spaced_ids.__getitem__, words[1:]))
            for words, w in zip(split, whole, strict=True)
        ]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordwiseEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task already, and each thread keeps memory
    return WordwiseEncoder(tokenizer_file)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, np.floor(np.log2(np.maximum(values, 1))).astype(np.int64) + 1, 0)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Blocks of the ids, and the index of block starts (little-endian 32-bit, with the end of the last block).

    A block is: smallest id (4 bytes), width, number of exceptions, the packed differences, the exceptions'
    positions (1 byte each) and their high parts (4 bytes each).
    """
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return b"", np.zeros(1, "<u4").tobytes()
    padded = np.concatenate([ids, np.full(n_blocks * BLOCK - len(ids), ids[-1], ids.dtype)]).astype(np.int64)
    table = padded.reshape(n_blocks, BLOCK)
    smallest = table.min(axis=1)
    over = table - smallest[:, None]
    widths = _bit_length(np.sort(over, axis=1)[:, BLOCK * PERCENTILE // 100])
    high = over >> widths[:, None]
    exceptions = np.count_nonzero(high, axis=1)
    sizes = 6 + widths * (BLOCK // 8) + exceptions * 5
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    out[starts[:-1, None] + np.arange(4)] = smallest.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts[:-1] + 4], out[starts[:-1] + 5] = widths, exceptions
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        octets = over[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4)
        bits = np.unpackbits(octets, axis=2, count=width, bitorder="little")
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[starts[own, None] + 6 + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(high)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    tail = starts[block] + 6 + widths[block] * (BLOCK // 8)
    out[tail + rank] = position
    high_bytes = high[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(tail + exceptions[block] + rank * 4)[:, None] + np.arange(4)] = high_bytes
    return out.tobytes(), starts.astype("<u4").tobytes()


def unpack_ids(blocks: bytes, block_starts: bytes, first: int, count: int) -> np.ndarray:
    """Ids `first` to `first + count` of a segment, reading only the blocks that hold them."""
    if count <= 0:
        return np.zeros(0, np.uint32)
    data, every = np.frombuffer(blocks, np.uint8), np.frombuffer(block_starts, "<u4").astype(np.int64)
    begin = first // BLOCK
    starts = every[begin : -(-(first + count) // BLOCK)]
    smallest = np.ascontiguousarray(data[starts[:, None] + np.arange(4)]).view("<u4").ravel().astype(np.int64)
    widths, exceptions = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    over = np.zeros((len(starts), BLOCK), np.int64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = data[starts[own, None] + 6 + np.arange(width * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        over[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    tail = starts[block] + 6 + widths[block] * (BLOCK // 8)
    where = (tail + exceptions[block] + rank * 4)[:, None] + np.arange(4)
    high = np.ascontiguousarray(data[where]).view("<u4").ravel().astype(np.int64)
    over[block, data[tail + rank]] += high << widths[block]
    skip = first - begin * BLOCK
    return (over + smallest[:, None]).ravel()[skip : skip + count].astype(np.uint32)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: Sequence[Column] = ()
) -> None:
    """Encode all texts and write their segments, sorted by `order` or else by `doc_id`, to a new folder.

    Each document's ids end with `end_id`; a null or empty text has only that. Without `order`, a null `doc_id` comes
    first and rows with the same id follow each other, ordered by text. Other columns are ignored. An empty table writes no segment.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks, starts = pack_ids(ids)
            lengths = [len(p) // 4 for p in parts]
            row = [shard, segment, first, len(ids), starts, blocks, doc_ids, lengths]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        held = 0
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for begin in range(0, len(keys), 256):
                encoded = encoder([t or "" for t in texts[begin : begin + 256].to_pylist()])
                for key, ids in zip(keys[begin : begin + 256], encoded, strict=True):
                    doc_ids.append(key)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield flush()
                        segment, first, held, doc_ids, parts = segment + 1, first + held, 0, [], []
        if parts:
            yield flush()

    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), longs, longs]
    names = [field.split()[0] for field in SEGMENTS.split(", ")]
    sorting = [column.alias(f"order_{i}") for i, column in enumerate(order)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), *sorting)
    if order:
        ordered = rows.repartitionByRange(*rows.columns[2:]).sortWithinPartitions(*rows.columns[2:]).select("doc_id", "text")
    else:
        ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a written folder, with `start`: how many ids of the whole corpus come before the segment."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")  # one row for each written file
    shards = shards.select("shard", before.alias("shard_start"))
    return segments.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("first_id"))


def document_digests(segments: DataFrame) -> DataFrame:
    """Per document, read back from the blocks: its first position in the corpus, its length and a checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["blocks"], row["block_starts"], 0, row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                begins = ends - row["doc_lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["start"], pa.int64()),
                        pa.array(row["doc_lengths"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    used = segments.select("start", "n_ids", "block_starts", "blocks", "doc_ids", "doc_lengths")
    return used.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(docs: DataFrame, tokenizer_file: str, end_id: int = 2, order: Sequence[Column] = ()) -> DataFrame:
    """Write the corpus as token blocks to a new shared folder, read it back and return each document's digest."""
    path = fresh_dir(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, tokenizer_file, end_id, order)
    return document_digests(read_token_blocks(docs.sparkSession, path))
