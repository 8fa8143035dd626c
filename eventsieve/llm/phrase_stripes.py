"""Collocations: phrases of two to four words that occur together far more often than their parts suggest.

Phrases are counted as *stripes*. A prefix of zero to three words keys a counter of the words that follow it; tasks count
in blocks of text and send one stripe for each prefix, and equal stripes are merged element by element. A merged stripe
gives the counts of all extensions of its prefix, and the largest of them says whether a longer phrase stands for it.

A phrase is frequent only if its parts are. So words are counted first, then pairs of frequent words, then longer runs of
frequent pairs. Tasks learn what is frequent from a bitmap of fixed size; a false hit there costs a little work and no
accuracy, because every count is checked after merging. The stripe of a prefix that holds a large share of all words is
cut into parts by its next words, so that no task merges all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.storage import group_offsets, stored
from eventsieve.llm.words import RangeHasher, WordHasher, mix64

LONGEST = 4
BLOCK_BYTES = 6 << 20
FREQUENT_BITS = 1 << 27
HOT_SHARE = 2048  # a prefix with more than one in so many words has its stripe cut
UNKNOWN_LANG = "und"

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_OUTSIDE = _BREAK | np.isin(np.arange(256), [9, 32])
_STRIPES = "lang string, prefix string, part int, next string, n string"  # words and their counts, parted by spaces


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and UTF-8 texts of a few megabytes at a time; longer texts are cut where no phrase crosses."""
    langs: list[str] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass").lower()
            begin = 0
            while begin < len(raw):
                end = len(raw)
                if end - begin > BLOCK_BYTES:
                    ends = np.flatnonzero(_BREAK[np.frombuffer(raw, np.uint8, offset=begin + BLOCK_BYTES)])
                    end = begin + BLOCK_BYTES + int(ends[0]) if len(ends) else end
                langs.append(lang)
                texts.append(raw[begin:end])
                size += end - begin
                begin = end
                if size >= BLOCK_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def _phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of so many consecutive word hashes."""
    out = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        out = mix64(out + words[i : i + len(out)], seed=i + 1)
    return out


def _word_hashes(hasher: RangeHasher, words: pa.StringArray) -> np.ndarray:
    """The hash of each of some distinct words. Hashing takes 40 bytes for each byte, so whole texts are not hashed."""
    _, offsets, letters = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
    hasher.load(np.frombuffer(letters, np.uint8)[: ends[-1]])
    return hasher(ends[:-1], ends[1:])


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(FREQUENT_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _frequent_bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit for the hash of each phrase of `length` words. Its size is fixed, whatever the number of phrases."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            words, _ = hasher(batch.column(0).to_pylist())
            bit = _phrase_hashes(words, length)[::length] % np.uint64(FREQUENT_BITS)
            place = pa.array((bit >> np.uint64(6)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([place, pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["place", "bits"])

    rows = phrases.select("phrase").mapInArrow(hashes, "place long, bits long")
    found = rows.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(FREQUENT_BITS // 64, np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _stripe_counter(
    prefixes: list[int], known: int, bitmap: np.ndarray | None, hot: dict[str, int]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts what follows prefixes of the given numbers of words, where all runs of `known` words are in the bitmap.

    `hot` says into how many parts the stripes of frequent words are cut. The stripe of the empty prefix also counts
    all words, under the empty word.
    """

    def stripes(length: int, lang: np.ndarray, names: list[str], piece: np.ndarray, ids: np.ndarray, words: pa.Array, fine: np.ndarray, cut: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
        size = max(len(piece) - length, 0)
        usable = piece[:size] == piece[length:]
        for i in range(length + 2 - known if known else 0):
            usable &= fine[i : i + size]
        at = np.flatnonzero(usable)
        prefix, parts = lang[at], np.full(len(at), HOT_SHARE if not length else 1 << 30)
        for i in range(length):
            word = ids[at + i]
            prefix = np.unique(prefix * len(words) + word, return_inverse=True)[1]
            parts = np.minimum(parts, cut[word])
        _, first, counts = np.unique(prefix * len(words) + ids[at + length], return_index=True, return_counts=True)
        following = ids[at[first] + length]
        part = (spread[following] % parts[first].astype(np.uint64)).astype(np.int64)
        order = np.argsort(prefix[first] * HOT_SHARE * 2 + part, kind="stable")
        begins = group_offsets(prefix[first][order] * HOT_SHARE * 2 + part[order])
        heads = first[order[begins[:-1]]]
        text = [words.take(pa.array(ids[at[heads] + i])) for i in range(length)]
        joined = pc.binary_join_element_wise(*text, " ") if length else pa.array([""] * len(heads), pa.string())
        offsets = pa.array(begins, pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()).take(pa.array(lang[at[heads]])),
                joined,
                pa.array(part[order[begins[:-1]]], pa.int32()),
                pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(following[order]))), " "),
                pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(counts[order]).cast(pa.string())), " "),
            ],
            ["lang", "prefix", "part", "next", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for langs, texts in _blocks(batches):
            data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
            inside = ~_OUTSIDE[data]
            edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            starts, ends = edges[::2], edges[1::2]
            if not len(starts):
                continue
            letters = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            plain = pa.StringArray.from_buffers(len(starts), pa.py_buffer(letters), pa.py_buffer(data[inside]))
            coded = plain.dictionary_encode()
            ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            names, lang_of = np.unique(np.array(langs, object), return_inverse=True)
            text_ends = np.cumsum([len(t) + 1 for t in texts])
            lang = lang_of[np.searchsorted(text_ends, starts, side="right")]
            piece = np.cumsum(_BREAK[data])[starts]
            spread = _word_hashes(hasher, words)
            fine = np.zeros(0, bool) if bitmap is None else _is_set(bitmap, _phrase_hashes(spread[ids], known))
            cut = np.ones(len(words), np.int64)
            if hot:
                at = pc.index_in(words, pa.array(list(hot), pa.string())).fill_null(-1).to_numpy()
                cut[at >= 0] = np.array(list(hot.values()))[at[at >= 0]]
            for length in prefixes:
                yield stripes(length, lang, names.tolist(), piece, ids, words, fine, cut, spread)
            if not prefixes[0]:
                n = np.bincount(lang, minlength=len(names))
                rows = [[k, "", 0, "", str(c)] for k, c in zip(names.tolist(), n.tolist(), strict=True)]
                types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next", "n"])

    return count


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """The sum of all stripes, one row for each word that follows a prefix `least` times or more."""
    dealt = stripes.repartition("lang", "prefix", "part")
    pairs = F.arrays_zip(F.split("next", " ").alias("next"), F.split("n", " ").cast("array<long>").alias("n"))
    entries = dealt.select("lang", "prefix", "part", F.inline(pairs))
    summed = entries.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return summed.select("lang", phrase.alias("phrase"), "n")


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Stored tables: number of words of each `lang`, and (`lang`, `phrase`, `n`) of all frequent phrases of 1 to 4 words."""
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").alias("text"))
    words = stored(_merged(rows.mapInArrow(_stripe_counter([0], 0, None, {}), _STRIPES), least), "frequent-words")
    totals = words.where("phrase = ''").select("lang", F.col("n").alias("words"))
    words = words.where("phrase != ''")

    share = F.ceil(F.col("n") * HOT_SHARE / F.lit(totals.agg(F.sum("words")).first()[0] or 1)).cast("int")
    hot = {r.phrase: r.parts for r in words.groupBy("phrase").agg(F.sum("n").alias("n")).select("phrase", share.alias("parts")).where("parts > 1").collect()}
    pairs = _stripe_counter([1], 1, _frequent_bitmap(words, 1), hot)
    pairs = stored(_merged(rows.mapInArrow(pairs, _STRIPES), least), "frequent-pairs")
    longer = _stripe_counter(list(range(2, LONGEST)), 2, _frequent_bitmap(pairs, 2), hot)
    longer = stored(_merged(rows.mapInArrow(longer, _STRIPES), least), "frequent-runs")
    return totals, words.union(pairs).union(longer)


def _run(words: Column, begin: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, stands_for: int = 80) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    Texts are lower-cased (A to Z) and cut at `.,;:!?` and line ends; phrases lie between cuts. `a` is how often the
    phrase occurs. Cutting it in two gives parts that occur `l` and `r` times, and the score floor(2000000 * a / (l + r)).
    The lowest-scoring cut counts, the first of equals. A phrase is left out if a longer frequent one that contains it
    occurs at least `stands_for` percent as often. Equal scores rank by `a`, then by the phrase's bytes.

    A null `lang` is `und`. Null and empty texts and texts without words count nothing; repeated rows count each time.
    Very long texts are counted in parts. Other columns are ignored. No frequent phrase, or no row, gives no row.
    """
    totals, counts = count_phrases(docs, least)
    length = F.size("words")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(length > 1)

    inner = phrases.where(length > 2).select(
        "lang", F.explode(F.array(_run("words", 1, length - 1), _run("words", 2, length - 1))).alias("phrase"), "n"
    )
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longest, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("n") * stands_for, F.lit(True)))

    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _run("words", 1, F.col("k")).alias("left"), _run("words", F.col("k") + 1, length).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    parts = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = parts.groupBy("lang", "phrase", "a").agg(weakest).join(totals, "lang")

    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
