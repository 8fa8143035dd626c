"""Quality rules for documents: simple counts, and how far a text lies from its language.

Two histograms describe a text: the kinds of its characters, and how often it uses the commonest words of its language.
Both are compared with those of the language by the Jensen-Shannon distance (0 for equal histograms, 1 for disjoint ones).
The language's histograms are means over all its documents that pass the counts, so no single document weighs much.

A short text has an uneven histogram by chance, so a text is judged only from a minimum length on.

Everything is built from DataFrame functions and stays in the JVM; only word counts and means are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WORD = r"[^\x20\x09-\x0D]"
RUN = 8  # words
COMMON_WORDS = 32
FIRST_LETTER = 64  # before A
# From how many words on each histogram is judged, and how far it may lie from the language's.
LEAST_WORDS = 50
MOST_CHARACTERS_APART = 0.28
LEAST_WORDS_FOR_USES = 150
MOST_WORDS_APART = 0.3
UNKNOWN_LANG = "und"

# Kinds of characters, each counted in what the earlier ones leave. The last bin holds the rest.
KINDS = (r"\p{Ll}+", BLANKS, r"\p{Lu}+", r"[.,;:!?'\x22()-]+", r"\p{N}+", r"\p{L}+")


def _sum(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda total, value: total + value)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _kind_counts(text: Column) -> Column:
    lengths, rest = [F.length(text)], text
    for kind in KINDS:
        rest = F.regexp_replace(rest, kind, "")
        lengths.append(F.length(rest))
    return F.array(*[a - b for a, b in zip(lengths, lengths[1:], strict=False)], lengths[-1])


def count_words(docs: DataFrame) -> DataFrame:
    """Adds `words` (an array) and the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.

    Repeated words lie in a run of eight words that the text holds twice or more. A run's hash is joined from those of its
    halves. Runs are sorted by their hash, so equal ones are neighbours; their places, sorted again, tell how many words
    they cover.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select("*", _words(text).alias("words"), lines.alias("lines")).select(
        *docs.columns,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    known = counted.columns
    runs = counted.select("*", F.when(F.size("words") > RUN, F.transform("words", lambda word: F.xxhash64(word))).alias("runs"))
    for half in (1, 2, 4):
        joined = F.transform("runs", lambda run, i: F.xxhash64(run, F.get("runs", i + half)))
        runs = runs.select(*known, joined.alias("runs"))
    runs = runs.select(*known, F.slice("runs", 1, F.size("runs") - RUN + 1).alias("runs"))
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    ordered = runs.select(*known, F.when(F.size("runs") > F.size(F.array_distinct("runs")), placed).alias("placed"))

    def repeated(one: Column, i: Column) -> Column:
        same_before = (i > 0) & F.coalesce(F.get("placed", i - 1)["run"] == one["run"], F.lit(False))
        return same_before | F.coalesce(F.get("placed", i + 1)["run"] == one["run"], F.lit(False))

    places = F.array_sort(F.transform(F.filter("placed", repeated), lambda one: one["at"]))
    found = ordered.select(*known, places.alias("places"))
    covered = F.transform("places", lambda at, i: F.least(F.coalesce(F.get("places", i + 1) - at, F.lit(RUN)), F.lit(RUN)))
    return found.select(*known, F.coalesce(_sum(covered, F.lit(0)), F.lit(0)).cast("long").alias("n_repeat_words"))


def common_words(docs: DataFrame) -> DataFrame:
    """The words found in most documents of each language: `lang`, `common` (an array; fewer if the language has fewer)."""
    words = F.array_distinct(_words(F.coalesce("text", F.lit(""))))
    counts = docs.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS)
    return top.groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("common"))


def _shares(counts: str) -> Column:
    total = _sum(F.col(counts), F.lit(0)).cast("double")
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance of two histograms of equal length, each with a sum of 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    return F.sqrt(F.greatest(_sum(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0)), F.lit(0.0)))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (`doc_id`, `text`, `lang`): its counts, `base_failed`, both distances and `kept`.

    `base_failed` marks texts of fewer than 20 words and those with over 30% of their words in repeated runs. Others are
    kept unless they lie too far from their language in a histogram for which they have enough words. A null `lang` is a
    language of its own, `und`.

    Null and empty texts have no words and fail. A language in which no document passes the counts has no histograms:
    both distances are null then. Repeated rows are judged alike, and count each time in their language. Very long texts
    are judged as a whole; other columns are ignored, and an empty table gives no row.
    """
    rows = docs.select("doc_id", "text", F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"))
    common = stored(common_words(rows), "common-words")
    # Common words as one letter each, by their place in the list, so that counting them is a matter of lengths.
    hits = F.filter("words", lambda word: F.array_contains("common", word))
    letters = F.array_join(F.transform(hits, lambda word: F.char(F.array_position("common", word) + FIRST_LETTER)), "")
    counted = count_words(rows).join(common, "lang", "left").withColumn("letters", F.coalesce(letters, F.lit("")))
    each = [F.length("letters") - F.length(F.replace("letters", F.lit(chr(FIRST_LETTER + i)), F.lit(""))) for i in range(1, COMMON_WORDS + 1)]
    other = F.size("words") - F.length("letters")
    few, repeats = F.col("n_words") < 20, F.col("n_repeat_words") * 100 > F.col("n_words") * 30
    profiles = counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (few | repeats).alias("base_failed"),
        _kind_counts(F.coalesce("text", F.lit(""))).alias("kinds"),
        F.array(*each, other).alias("uses"),
    )
    profiles = stored(profiles, "text-profiles")
    shares = profiles.select("*", _shares("kinds").alias("kind_shares"), _shares("uses").alias("use_shares"))

    def mean(name: str, size: int) -> Column:
        return F.filter(F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)]), lambda share: share.isNotNull())

    judged = (F.col("n_words") >= LEAST_WORDS) & ~F.col("base_failed")
    means = shares.where(judged).groupBy("lang").agg(
        mean("kind_shares", len(KINDS) + 1).alias("mean_kinds"), mean("use_shares", COMMON_WORDS + 1).alias("mean_uses")
    )
    means = stored(means, "language-histograms")
    apart = shares.join(means, "lang", "left").select(
        *profiles.columns,
        jensen_shannon(F.col("kind_shares"), F.col("mean_kinds")).alias("characters_apart"),
        jensen_shannon(F.col("use_shares"), F.col("mean_uses")).alias("words_apart"),
    )
    odd_characters = (F.col("n_words") >= LEAST_WORDS) & (F.col("characters_apart") > MOST_CHARACTERS_APART)
    odd_uses = (F.col("n_words") >= LEAST_WORDS_FOR_USES) & (F.col("words_apart") > MOST_WORDS_APART)
    odd = F.coalesce(odd_characters | odd_uses, F.lit(False))
    return apart.drop("lang", "kinds", "uses").withColumn("kept", ~F.col("base_failed") & ~odd)
