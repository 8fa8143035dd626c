"""Streaming jobs over a tables folder, run as catch-up (available-now) queries.

Each reads its input table as a stream (the whole table arrives after the
start), runs to completion on a fresh checkpoint under the work folder, and
returns what the stream wrote, read back. The same queries run continuously
with a processing-time trigger; see ``eventsieve.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.plans.consumer import IngestOutputs, read_dead_letters, read_flow_counts, read_landed_batches
from eventsieve.plans.producer import read_messages
from eventsieve.session import fresh_dir
from eventsieve.sources import registry, tables
from eventsieve.streaming import aggregates, archive, current_users
from eventsieve.streaming.ingest import read_topic_stream, run_available_now
from eventsieve.streaming.publish import read_responses_stream, run_publish_available_now

DEFAULT_AS_OF = "2026-09-29 00:00:00"


def run_stream_ingest(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, runs: int = 1
) -> IngestOutputs:
    """Run the streaming consumer over the topic ``runs`` times on one checkpoint."""
    registry.resolve_value_schema(tables.read_registry(spark, tables_dir))
    outputs = IngestOutputs(fresh_dir(spark, "stream-ingest"))
    for _ in range(runs):
        stream = read_topic_stream(spark, tables.stream_path(spark, tables_dir, tables.TOPIC))
        run_available_now(stream, outputs, as_of=as_of)
    return outputs


def stream_ingest_user_messages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return read_landed_batches(spark, run_stream_ingest(spark, tables_dir, as_of))


def stream_ingest_available_now(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two catch-up runs on one checkpoint; the second finds no new input and adds nothing."""
    return read_landed_batches(spark, run_stream_ingest(spark, tables_dir, as_of, runs=2))


def stream_ingest_dead_letters(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    outputs = run_stream_ingest(spark, tables_dir, as_of)
    return read_dead_letters(spark, outputs).select("key", "value")


def dead_letters_per_batch(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    outputs = run_stream_ingest(spark, tables_dir, as_of)
    return read_dead_letters(spark, outputs).groupBy("batch_id").agg(F.count(F.lit(1)).alias("dead_letters"))


def flow_counts_per_batch(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    outputs = run_stream_ingest(spark, tables_dir, as_of)
    return read_flow_counts(spark, outputs).select("batch_id", "received", "undecodable", "valid", "invalid")


def _snapshot_job(spark: SparkSession, tables_dir: str, build, name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    stream = read_topic_stream(spark, tables.stream_path(spark, tables_dir, tables.TOPIC))
    aggregate = build(stream)
    aggregates.run_snapshots_available_now(aggregate, f"{root}/snapshots", f"{root}/_checkpoint")
    return aggregates.latest_snapshot(spark, f"{root}/snapshots", aggregate.schema)


def stream_daily_country_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _snapshot_job(
        spark, tables_dir, lambda s: aggregates.daily_country_counts_stream(s, as_of), "stream-daily-counts"
    )


def stream_hourly_valid_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _snapshot_job(
        spark, tables_dir, lambda s: aggregates.hourly_valid_counts_stream(s, as_of), "stream-hourly-counts"
    )


def stream_rule_violation_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _snapshot_job(
        spark, tables_dir, lambda s: aggregates.rule_violation_counts_stream(s, as_of), "stream-rule-counts"
    )


def stream_publish_user_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish responses as a stream, then restart on the same checkpoint; returns the topic folder."""
    schema_id = registry.resolve_value_schema(tables.read_registry(spark, tables_dir))
    root = fresh_dir(spark, "stream-publish")
    for _ in range(2):
        stream = read_responses_stream(spark, tables.stream_path(spark, tables_dir, tables.RESPONSES))
        run_publish_available_now(stream, schema_id, f"{root}/topic", f"{root}/_checkpoint")
    return read_messages(spark, f"{root}/topic")


def stream_archive_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw topic by day as it arrives; returns what each day and partition of the archive holds."""
    root = fresh_dir(spark, "topic-archive")
    archive.run_archive_available_now(read_topic_stream(spark, tables.stream_path(spark, tables_dir, tables.TOPIC)), root)
    return archive.archive_contents(archive.read_archive(spark, root))


def stream_current_users(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest valid event of every user id, kept up to date as messages stream in."""
    root = fresh_dir(spark, "current-users")
    stream = read_topic_stream(spark, tables.stream_path(spark, tables_dir, tables.TOPIC))
    current_users.run_updates_available_now(stream, as_of, root)
    return current_users.read_current_users(spark, root)
