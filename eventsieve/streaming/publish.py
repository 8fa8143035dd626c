"""The producer as a checkpointed stream over landed response files.

New response files are picked up as they appear; each micro-batch is published
by ``plans.producer.publish`` into its own batch folder of the topic, so a
replayed batch rewrites only its own messages and a restart publishes nothing
twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventsieve.plans.producer import publish
from eventsieve.schema import RESPONSES_SCHEMA

log = logging.getLogger(__name__)


def read_responses_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_publish(
    responses_stream: DataFrame,
    schema_id: int,
    topic_dir: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "5 seconds",
    kafka_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish every micro-batch to a folder, or to the broker that ``kafka_options`` name."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = publish(batch, schema_id, topic_dir, batch_id, kafka_options=kafka_options)
        log.info("publish batch %s: %s", batch_id, counts)

    writer = responses_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_publish_available_now(responses_stream: DataFrame, schema_id: int, topic_dir: str, checkpoint: str) -> None:
    query = start_publish(responses_stream, schema_id, topic_dir, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
