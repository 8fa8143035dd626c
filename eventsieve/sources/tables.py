"""Readers for the tables the jobs use, by folder.

A *tables folder* holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files): the raw topic (``topic_messages``), landed raw
responses (``user_responses``), the landed events (``created_users``), the
daily summary (``daily_country_counts``) and the schema registry contents
(``registry_schemas``). Readers select only the columns a job needs, so
Parquet column pruning and filter pushdown apply.

A consumer may use a tables folder as its root. The rows that it lands there,
in one sub-folder per batch, belong to the landed events like those of
``created_users``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.timefmt import as_date, day_bounds
from eventsieve.schema import EVENT_FIELDS, EVENT_SCHEMA
from eventsieve.sources.sinks import path_exists

TOPIC = "topic_messages"
RESPONSES = "user_responses"
LANDED = "created_users"
SUMMARY = "daily_country_counts"
REGISTRY = "registry_schemas"
BATCH_LOG = "consumer_batches"

# The consumer's batches below its root, and the columns that partition each batch. The creation day is set for
# valid messages alone.
BATCHES = "batches"
OUTCOME = "outcome"
VALID = "valid"
CREATED_DAY = "created_day"
BATCH_PARTITIONS = T.StructType([T.StructField(OUTCOME, T.StringType()), T.StructField(CREATED_DAY, T.DateType())])


def table_path(tables_dir: str, name: str) -> str:
    if "://" in tables_dir:
        return f"{tables_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path a file stream source can watch for the table.

    A table stored as a folder is watched as that folder. A single-file table
    is watched through a glob that matches just that file, since file stream
    sources take folders or patterns, not plain files.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic messages in the Kafka source layout."""
    return read_table(spark, tables_dir, TOPIC)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESPONSES)


def read_landed(
    spark: SparkSession,
    tables_dir: str,
    first_day: str | dt.date | None = None,
    last_day: str | dt.date | None = None,
) -> DataFrame:
    """The landed events, in the event's twelve columns: the table's rows and those a consumer landed in this folder.

    With a first or last UTC day of creation, only events from then on or up to then are read: batches skip the
    folders of other days, the table its row groups.
    """
    parts = []
    batches = f"{tables_dir.rstrip('/')}/{BATCHES}"
    if path_exists(spark, batches):
        full = T.StructType(EVENT_SCHEMA.fields + BATCH_PARTITIONS.fields)
        landed = spark.read.schema(full).parquet(batches).filter(F.col(OUTCOME) == F.lit(VALID))
        if first_day is not None:
            landed = landed.filter(F.col(CREATED_DAY) >= F.lit(as_date(first_day)))
        if last_day is not None:
            landed = landed.filter(F.col(CREATED_DAY) <= F.lit(as_date(last_day)))
        parts.append(landed.select(*EVENT_FIELDS))
    if not parts or path_exists(spark, table_path(tables_dir, LANDED)):
        parts.append(read_table(spark, tables_dir, LANDED).select(*EVENT_FIELDS))
    events = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if first_day is not None:
        events = events.filter(F.col("created_at") >= F.lit(day_bounds(first_day)[0]))
    if last_day is not None:
        events = events.filter(F.col("created_at") < F.lit(day_bounds(last_day)[1]))
    return events


def read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary with ``user_count`` widened to bigint."""
    return read_table(spark, tables_dir, SUMMARY).select(
        "run_date", "country", F.col("user_count").cast("long").alias("user_count")
    )


def read_batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets every batch of the consumer read, and when it was written."""
    return read_table(spark, tables_dir, BATCH_LOG)


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)
