"""The consumer as a checkpointed Structured Streaming query.

The topic is read as a stream (the Kafka source when options are given, else a
folder of Parquet files in the same column layout) and every micro-batch goes
through ``plans.consumer.process_batch`` from ``foreachBatch``. Offsets are
recorded in the checkpoint, so a restart resumes where the last committed batch
ended; a batch cut off before its commit is replayed under the same batch id
and overwrites its own output folders, so nothing is landed twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.timefmt import instant_lit
from eventsieve.plans.consumer import AS_OF_COLUMN, IngestOutputs, process_batch
from eventsieve.schema import DEFAULT_TOPIC, TOPIC_SCHEMA

log = logging.getLogger(__name__)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The raw topic as a streaming DataFrame with the Kafka source's columns.

    The per-trigger limits bound the size of each micro-batch, which is also how
    a large backlog should be caught up: as an available-now stream whose
    batches each fit comfortably in the cluster, rather than as one batch.
    """
    if kafka_options:
        options = dict(kafka_options)
        if not {"subscribe", "subscribePattern", "assign"} & set(options):
            options["subscribe"] = DEFAULT_TOPIC
        # A new consumer starts at the end of the topic and keeps running when
        # retention has removed offsets it had not read yet.
        options.setdefault("startingOffsets", "latest")
        options.setdefault("failOnDataLoss", "false")
        if max_offsets_per_trigger:
            options.setdefault("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return spark.readStream.format("kafka").options(**options).load()
    if path is None:
        raise ValueError("give a topic folder or Kafka options")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_ingest(
    topic_stream: DataFrame,
    outputs: IngestOutputs,
    as_of: str | dt.datetime | None = None,
    available_now: bool = False,
    processing_time: str = "5 seconds",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming consumer.

    ``as_of`` pins the instant rules are checked at; by default each micro-batch
    uses its own batch time. ``available_now`` processes what is there and stops.
    """
    stream = topic_stream.withColumn(AS_OF_COLUMN, F.current_timestamp())
    checked_at: Column = F.col(AS_OF_COLUMN) if as_of is None else instant_lit(as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The query keeps its id as long as its checkpoint, so restarts go on with the same run.
        run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        counts = process_batch(batch, batch_id, outputs, checked_at, f"stream-{run}")
        log.info("batch %s flow counts: %s", batch_id, counts)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", outputs.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available_now(
    topic_stream: DataFrame, outputs: IngestOutputs, as_of: str | dt.datetime | None = None
) -> None:
    """One catch-up run: process everything available, then stop (checkpoint kept)."""
    query = start_ingest(topic_stream, outputs, as_of=as_of, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
