"""The raw topic, archived by day as it arrives, so that messages outlive the topic's retention.

Spark's file sink records which files every batch committed, so a replayed batch adds nothing and readers never see half a
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_date

ARCHIVE_DATE = "archive_date"


def run_archive_available_now(topic_stream: DataFrame, root: str) -> None:
    """Archive everything available under the UTC date of its broker time, then stop; a later run goes on from there."""
    dated = topic_stream.withColumn(ARCHIVE_DATE, utc_date("timestamp")).repartition(ARCHIVE_DATE, "partition")
    writer = dated.writeStream.format("parquet").partitionBy(ARCHIVE_DATE).option("checkpointLocation", f"{root}/_checkpoint")
    query = writer.trigger(availableNow=True).start(f"{root}/messages")
    query.awaitTermination()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages with their columns as they were, and ``archive_date``."""
    return spark.read.parquet(f"{root}/messages")


def archive_contents(messages: DataFrame) -> DataFrame:
    """Per archive date and topic partition: messages, first and last offset, NULL values, and bytes of the others."""
    return messages.groupBy(ARCHIVE_DATE, "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
