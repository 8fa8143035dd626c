"""Continuously maintained counts over the message stream.

All three keep Spark's state store per group and never drop late messages:
there is no watermark, because the counts must include messages that arrive
days after their creation time. Their state is one row per day and country,
per hour, or a single row, so it grows with the time span covered, not with
the number of messages.

Results are written from ``foreachBatch`` as a full snapshot per micro-batch
(complete output mode) into the batch's own folder; the newest batch folder is
the current result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.timefmt import instant_lit, utc_date
from eventsieve.operators import quality, wire
from eventsieve.sources import sinks


def _valid_events(topic_stream: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    events = wire.decoded_events(topic_stream, fields=quality.RULE_FIELDS + ("created_at",))
    return quality.valid_only(events, quality.user_rules(instant_lit(as_of)))


def daily_country_counts_stream(topic_stream: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """(run_date, country, user_count) of valid messages, kept up to date."""
    return (
        _valid_events(topic_stream, as_of)
        .groupBy(utc_date("created_at").alias("run_date"), "country")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def hourly_valid_counts_stream(topic_stream: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Valid messages per one-hour tumbling window of created_at (windows aligned to UTC hours)."""
    return (
        _valid_events(topic_stream, as_of)
        .groupBy(F.window("created_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "users",
        )
    )


def rule_violation_counts_stream(topic_stream: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Running failures per rule: always five rows, zeros included."""
    events = wire.decoded_events(topic_stream, fields=quality.RULE_FIELDS)
    return quality.failure_counts(events, quality.user_rules(instant_lit(as_of)))


def start_snapshots(
    aggregate: DataFrame, root: str, checkpoint: str, available_now: bool = False, processing_time: str = "5 seconds"
) -> StreamingQuery:
    """Write the full aggregate after every micro-batch to ``root/batch_id=<n>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Shuffled into one small file: coalescing instead would have a single task merge the state of all groups.
        sinks.write_batch(batch.repartition(1), root, batch_id)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_snapshots_available_now(aggregate: DataFrame, root: str, checkpoint: str) -> None:
    query = start_snapshots(aggregate, root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest batch's snapshot (the current result), without ``batch_id``."""
    snapshots = sinks.read_batches(spark, root, schema)
    newest = snapshots.select(F.max("batch_id")).scalar()
    return snapshots.filter(F.col("batch_id") == newest).drop("batch_id")
