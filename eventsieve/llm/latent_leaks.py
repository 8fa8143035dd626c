"""Find benchmark items in a corpus, reworded ones included, by latent semantic retrieval.

Texts are compared in passages of 24 words. Passages become TF-IDF vectors over hashed words, with frequencies counted over
all documents, and are projected onto the main singular directions of such vectors. The directions come from a sketch of
the passages of all documents: each passage is added to one of `SKETCH_ROWS` rows with a random sign, which keeps the main
directions. The passages of all documents are then compared with those of all items by their cosine.

A passage that is close enough makes its item a candidate. It counts as a leak if the longest common subsequence with the
words of the item covers enough of it, and the item's answer (or last sentence) shows in the same place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.words import WordHasher, batches_by_size, mix64

TERMS = 1 << 13
RANK = 128
STEP = 8
PASSAGE = 3 * STEP
SKETCH_ROWS = 2 * RANK
LEAST_COSINE = 0.35
LEAST_COMMON = 0.4  # of a candidate's hashed words; with fewer, their order need not be compared
LEAST_SHARED = 0.6
ITEMS_AT_ONCE = 5_000  # so that the table of their words stays within about 150 MB
PASSAGES_AT_ONCE = 2_048

_BLANK = " \t\n\x0b\f\r"  # what parts words here as in `WordHasher`
_BLANKS = re.compile(f"[{_BLANK}]+")
_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def _terms(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hasher(texts)
    return (words >> np.uint64(51)).astype(np.int64), offsets


def _passages(terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping passages that cover every text: number of the text, first word in it, its three steps; and all steps.

    Steps are eight hashed words in a row, the last of a text filled up with -1. A passage beyond the end of its text has
    step -1 there, which picks the empty one at the end of the table.
    """
    counts = np.diff(offsets)
    steps = np.concatenate([[0], np.cumsum(-(-counts // STEP))])
    table = np.full((steps[-1] + 1) * STEP, -1)
    table[np.arange(len(terms)) + np.repeat(steps[:-1] * STEP - offsets[:-1], counts)] = terms
    each = np.where(counts > 0, np.maximum(np.diff(steps) - 2, 1), 0)
    text = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    parts = (nth + steps[text])[:, None] + np.arange(PASSAGE // STEP)
    return text, nth * STEP, np.where(parts < steps[text + 1][:, None], parts, -1), table.reshape(-1, STEP)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each hashed word occurs, and at the end the number of documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in batches_by_size(texts):
                terms, offsets = _terms(hasher, texts[part])
                for first in range(0, len(offsets) - 1, 512):
                    own = offsets[first : first + 513]
                    known = np.zeros((len(own) - 1, TERMS), bool)
                    known[np.repeat(np.arange(len(known)), np.diff(own)), terms[own[0] : own[-1]]] = True
                    counts[:TERMS] += known.sum(axis=0)
            counts[TERMS] += len(texts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    rows = docs.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(TERMS + 1, np.int64)
    for term, n in rows.collect():  # one row for each hashed word
        counts[term] = n
    return counts


def _sketch(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Signed sums of the unit TF-IDF vectors of all texts, cut into passages; each task sends its own sums.

    Passages do not overlap here, and the last of a text may be shorter, so that every word counts once.
    Row and sign of a passage follow from its place and the columns of its document, so copies with other ids differ.
    """

    def add_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(SKETCH_ROWS * TERMS, np.float32)
        for batch in batches:
            texts, keys = batch.column(0).to_pylist(), batch.column(1).to_numpy().view(np.uint64)
            for part in batches_by_size(texts):
                terms, offsets = _terms(hasher, texts[part])
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                nth = np.arange(len(terms)) - offsets[text]
                first = np.flatnonzero(nth % PASSAGE == 0)
                passage, weight = np.cumsum(nth % PASSAGE == 0) - 1, weights[terms]
                chance = mix64(keys[part][text[first]] + nth[first].astype(np.uint64))
                scale = np.where(chance >> np.uint64(63), 1, -1) / np.sqrt(np.bincount(passage, weight * weight))
                row = (chance % np.uint64(SKETCH_ROWS)).astype(np.int64)
                np.add.at(total, row[passage] * TERMS + terms, (weight * scale[passage]).astype(np.float32))
        sums = [row.tobytes() for row in total.reshape(SKETCH_ROWS, TERMS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_ROWS)), pa.array(sums)], ["row", "sums"])

    def add(key, table):
        total = sum(np.frombuffer(sums, np.float32) for sums in table["sums"])
        return table.iloc[:1].assign(sums=[total.tobytes()])

    keyed = docs.select("text", F.xxhash64(*docs.columns).alias("key"))
    rows = keyed.mapInArrow(add_passages, "row long, sums binary").groupBy("row").applyInPandas(add, "row long, sums binary")
    out = np.zeros((SKETCH_ROWS, TERMS), np.float32)
    for row, sums in rows.collect():
        out[row] = np.frombuffer(bytes(sums), np.float32)
    return out


def latent_basis(docs: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Weight of every hashed word in each latent direction of all documents.

    Directions are scaled by the fourth root of their length. With less of it common words hide the others, with more of it
    words that are in few passages do; both lose reworded items.
    """
    weights = np.log((1 + counts[TERMS]) / (1 + counts[:TERMS])).astype(np.float32) + 1
    _, lengths, directions = np.linalg.svd(_sketch(docs, weights), full_matrices=False)
    used = lengths[:RANK] > lengths[0] * 1e-3
    scale = used * np.where(used, lengths[:RANK], 1) ** -0.25
    return (weights[:, None] * directions[:RANK].T * scale).astype(np.float32)


def _summed(values: np.ndarray, parts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sum of the words' rows of `values` for consecutive passages. They share steps, so every step is summed only once.

    The last row of `values`, which -1 picks, is for no word.
    """
    first, last = parts[0, 0], parts.max() + 1
    steps = np.zeros((last - first + 1, values.shape[1]), values.dtype)
    for i in range(STEP):
        steps[:-1] += values[table[first:last, i]]
    out = steps[parts[:, 0] - first]
    for part in parts.T[1:]:
        out += steps[np.where(part < 0, -1, part - first)]
    return out


def _latent(basis: np.ndarray, parts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Unit vectors of consecutive passages."""
    out = _summed(basis, parts, table)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one machine operation for each word of `b`."""
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & where.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Item:
    item_id: int | None
    words: list[str]
    answer: list[str]


def _item(item_id: int | None, text: str, answer: str | None) -> Item:
    last = answer or [s for s in _SENTENCE.split(text.strip()) if _WORD.search(s)][-1]
    return Item(item_id, _WORD.findall(text.lower()), _WORD.findall(last.lower()))


def shared_share(item: Item, near: list[str]) -> float:
    """How much of the item shows in the text near a passage; 0 if less than half of its answer does."""
    if 2 * common_subsequence(item.answer, near) < len(item.answer):
        return 0.0
    return common_subsequence(item.words, near) / len(item.words)


def _word_table(passages: np.ndarray) -> np.ndarray:
    """Whether each hashed word (rows) occurs in each passage; the last row, which -1 picks, is for no word."""
    table = np.zeros((TERMS + 1, len(passages)), np.uint8)
    row, place = np.nonzero(passages >= 0)
    table[passages[row, place], row] = 1
    return table


def _search(docs: DataFrame, basis: np.ndarray, rows: list[tuple]) -> DataFrame:
    items = [_item(*row) for row in rows]
    terms, offsets = _terms(WordHasher(), [text for _, text, _ in rows])
    owner, lead, parts, table = _passages(terms, offsets)
    basis = np.vstack([basis, np.zeros((1, basis.shape[1]), np.float32)])
    asked = np.vstack([_latent(basis, parts[i : i + PASSAGES_AT_ONCE], table) for i in range(0, len(parts), PASSAGES_AT_ONCE)])
    sizes = np.diff(offsets)
    asked_words = table[parts].reshape(-1, PASSAGE).astype(np.int16)
    least = np.ceil(LEAST_COMMON * (asked_words >= 0).sum(axis=1)).astype(np.uint8)
    blocks = [slice(i, i + PASSAGES_AT_ONCE) for i in range(0, len(asked), PASSAGES_AT_ONCE)]
    known = [_word_table(asked_words[block]) for block in blocks]

    def candidates(parts: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for first in range(0, len(parts), PASSAGES_AT_ONCE):
            some = parts[first : first + PASSAGES_AT_ONCE]
            vectors = _latent(basis, some, table)
            words = table[some].reshape(-1, PASSAGE).astype(np.int16)
            for block, own in zip(blocks, known, strict=True):
                alike = vectors @ asked[block].T
                # Words of the passage that the item has, then words of the item that the passage has: repeats count in one.
                p, q = np.nonzero((alike >= LEAST_COSINE) & (_summed(own, some, table) >= least[block]))
                like, q = alike[p, q], q + block.start
                item = asked_words[q]
                found = (item[:, :, None] == words[p][:, None, :]).any(axis=2) & (item >= 0)
                enough = np.flatnonzero(found.sum(axis=1) >= least[q])
                yield from zip((p[enough] + first).tolist(), q[enough].tolist(), like[enough].tolist(), strict=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts, found = batch.column(1).to_pylist(), {}
            for part in batches_by_size(texts):
                terms, offsets = _terms(hasher, texts[part])
                text, begins, parts, table = _passages(terms, offsets)
                words: dict[int, list[str]] = {}
                for p, q, like in candidates(parts, table):
                    t, i = int(text[p]), int(owner[q])
                    if t not in words:
                        words[t] = _BLANKS.split(texts[part][t].strip(_BLANK))
                    at = int(begins[p] - lead[q])
                    near = " ".join(words[t][max(at - STEP, 0) : at + int(sizes[i]) + STEP]).lower()
                    share = shared_share(items[i], _WORD.findall(near))
                    key = part.start + t, i
                    if share >= LEAST_SHARED:
                        found[key] = max(found.get(key, (0.0, 0.0)), (share, like))
            keys = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([t for t, _ in keys], pa.int64())),
                    pa.array([items[i].item_id for _, i in keys], pa.int64()),
                    pa.array([found[k][1] for k in keys], pa.float64()),
                    pa.array([found[k][0] for k in keys], pa.float64()),
                ],
                ["doc_id", "item_id", "cosine", "shared"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return texts.mapInArrow(search, "doc_id long, item_id long, cosine double, shared double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it gives away: `doc_id`, `item_id`, `cosine`, `shared`.

    `benchmark` has `item_id`, `text` and, if known, `answer`. Null texts and texts without words match nothing.
    Repeated rows give repeated pairs. Other columns are ignored. Items are searched in blocks of a fixed number.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    used = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    used = used.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    texts = docs.select("doc_id", "text")
    basis, found, block = None, None, []
    for row in [*used.toLocalIterator(), None]:
        if row is not None:
            block.append(tuple(row))
        if block and (row is None or len(block) == ITEMS_AT_ONCE):
            basis = latent_basis(texts, document_frequencies(texts)) if basis is None else basis
            more = _search(docs, basis, block)
            found, block = more if found is None else found.union(more), []
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, shared double")
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that give no benchmark item away, with their columns as they are."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), F.col("doc_id").alias("_id"))
    return rows.join(leaks, F.col("_id") == F.col("_leak"), "left_anti").select("row.*")
