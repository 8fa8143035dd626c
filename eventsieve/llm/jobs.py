"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventsieve.llm import (
    chosen_path,
    latent_leaks,
    mixture_tree,
    phrase_stripes,
    quality_ranker,
    repeat_spans,
    secret_index,
    shard_shuffle,
    text_divergence,
    token_blocks,
    turn_repair,
    vector_graph,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into packed token blocks and report what the blocks hold for each document."""
    return token_blocks.encode_corpus(_table(spark, tables_dir, "documents"), tokenizer_path())


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 40 shards whose row counts differ by one at most."""
    sent = shard_shuffle.shuffle_into_shards(_table(spark, tables_dir, "documents"), shards=40)
    text = F.coalesce("row.text", F.lit(""))
    return sent.select(
        "row.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, repeats counted, and each copy's shard."""
    placed = mixture_tree.place_documents(
        _table(spark, tables_dir, "documents"), mixture_tree.word_count(F.col("text"))
    )
    taken = (F.col("size") * F.size("places")).alias("taken")
    return placed.select("row.doc_id", "size", "source_size", "target", taken, "places")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of each kind in every document and list where they are."""
    found = secret_index.find_secrets(_table(spark, tables_dir, "documents"))
    texts = F.transform("secrets", lambda s: F.concat_ws(":", s.kind, s.begin.cast("string"), s.end.cast("string")))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in secret_index.RULES]
    spans = found.select("doc_id", *counts, F.array_join(texts, ",").alias("spans"))
    return spans.withColumn("base_sha256", F.sha2(F.col("spans"), 256))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the ids is held out, so that their labels can test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_ranker.score_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 85% of their five-word shingles, directly or through others."""
    found = chosen_path.near_duplicates(_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every embedding's neighbours of the same label at a cosine of 0.98 or more, and group them."""
    found = vector_graph.near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every 100-byte string that the corpus has seen before out of all documents."""
    cut = repeat_spans.remove_repeats(_table(spark, tables_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that give benchmark items away, word for word or reworded."""
    return latent_leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, among phrases that occur 30 times or more."""
    return phrase_stripes.collocations(_table(spark, tables_dir, "documents"), least=30, top=2000)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document, and reject those that are unlike their language."""
    return text_divergence.judge_texts(_table(spark, tables_dir, "documents"))


def audit_repairs(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """What is wrong with the turns of each of the given conversations, and how they are repaired.

    Returns one row for each `conv_id` of `conversations`: missing turn numbers (`gaps`), turns by first fault, neighbours
    whose roles do not follow each other (`illegal`), the repair's cost, its edits and a checksum of the repaired turns.
    """
    repaired = turn_repair.repair_conversations(turns)
    given = repaired.where("nth = 0").withColumn("initial", F.substring("role", 1, 1))
    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place")), "initial")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = given.withColumn("pair", pair).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal")
    )
    costs = repaired.groupBy("conv_id").agg(F.sum(turn_repair.repair_cost(F.col("edit"), F.col("fault"))).cast("long").alias("cost"))
    found = counts.join(costs, "conv_id").join(turn_repair.repair_digests(repaired), "conv_id")
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
