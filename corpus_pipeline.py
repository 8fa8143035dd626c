"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import chosen_path, latent_leaks, mixture_tree, quality_ranker, token_blocks
from eventsieve.llm.jobs import tokenizer_path
from eventsieve.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return quality_ranker.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return chosen_path.keep_first(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that give benchmark items away."""
    return latent_leaks.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks: some documents repeat, others are left out."""
    return mixture_tree.mixed_documents(mixture_tree.place_documents(docs, mixture_tree.word_count(F.col("text"))))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token blocks in the order in which the mix was written, and report what they hold for each document."""
    as_written = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return token_blocks.encode_corpus(docs, tokenizer_path(), order=as_written)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
