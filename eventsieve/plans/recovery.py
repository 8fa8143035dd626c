"""Jobs that compare the topic with the consumer's read log, and that land what was lost or set aside.

The read log is the table ``consumer_batches``: which stretch of each topic partition every batch read, and when it was
written. Batches can skip messages when a consumer restarts at the end of a topic, and read some again after a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import MICROS_PER_DAY, instant_lit, utc_date
from eventsieve.operators import coverage, quality, wire
from eventsieve.plans import consumer
from eventsieve.plans.consumer import DEFAULT_AS_OF, IngestOutputs
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables

DEFAULT_RETRY_AS_OF = "2027-09-29 00:00:00"


def land_skipped_messages(spark: SparkSession, topic: DataFrame, read_log: DataFrame, outputs: IngestOutputs, as_of: str) -> dict[str, int]:
    """Run the consumer over the messages that no batch read; returns its flow counts. Running it again lands nothing more."""
    skipped = coverage.messages_read(topic, read_log, F.size(coverage.READS) == 0).drop(coverage.READS)
    return consumer.ingest_once(skipped, outputs, as_of)


def backfill_skipped_messages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The events landed by running the consumer over the messages that no batch ever read."""
    outputs = IngestOutputs(fresh_dir(spark, "backfill"))
    land_skipped_messages(spark, tables.read_topic(spark, tables_dir), tables.read_batch_log(spark, tables_dir), outputs, as_of)
    return consumer.read_landed_batches(spark, outputs)


def consumer_replay_audit(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid messages that several batch writes landed: how often, and by which batches."""
    topic = tables.read_topic(spark, tables_dir).select("partition", "offset", "value")
    again = coverage.messages_read(topic, tables.read_batch_log(spark, tables_dir), F.size(coverage.READS) > 1)
    events = wire.decoded_events(again, keep=("partition", "offset", coverage.READS), fields=quality.RULE_FIELDS)
    batches = F.array_sort(F.array_distinct(F.transform(coverage.READS, lambda read: read["batch_id"])))
    return quality.valid_only(events, quality.user_rules(as_of)).select(
        "partition", "offset", "id", F.size(coverage.READS).cast("long").alias("landings"), batches.alias("batch_ids")
    )


def consumer_backlog_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, how many messages had reached the topic but were not yet read."""
    return coverage.backlog_by_hour(tables.read_topic(spark, tables_dir), tables.read_batch_log(spark, tables_dir))


def daily_run_completeness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per creation day and country, valid users landed before the day's summary ran at midnight, after it, or never."""
    events = wire.decoded_events(
        tables.read_topic(spark, tables_dir), keep=("partition", "offset"), fields=quality.RULE_FIELDS + ("created_at",)
    )
    valid = quality.valid_only(events, quality.user_rules(as_of))
    slim = valid.select("partition", "offset", utc_date("created_at").alias("run_date"), "country")
    landed = coverage.with_reads(slim, tables.read_batch_log(spark, tables_dir)).withColumn("landed_at", coverage.first_read())
    run_at = F.timestamp_micros((F.unix_date("run_date") + 1).cast("long") * MICROS_PER_DAY)
    return landed.groupBy("run_date", "country").agg(
        F.count_if(F.col("landed_at") <= run_at).alias("on_time"),
        F.count_if(F.col("landed_at") > run_at).alias("late"),
        F.count_if(F.col("landed_at").isNull()).alias("never_landed"),
    )


def redrive_dead_letters(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, retry_as_of: str = DEFAULT_RETRY_AS_OF
) -> DataFrame:
    """The events landed by retrying the topic's dead letters at a later time."""
    outputs = IngestOutputs(fresh_dir(spark, "redrive"))
    letters = consumer.dead_letter_envelopes(spark, tables_dir, as_of)
    sinks.write_batch(letters, outputs.of_run(outputs.dead_letters, "first-judged"), 0)
    consumer.retry_dead_letters(spark, outputs, retry_as_of)
    return consumer.read_landed_batches(spark, outputs)


def scheduled_ingest_runs(
    spark: SparkSession,
    tables_dir: str,
    run_times: tuple[str, ...] = ("2026-08-01 00:00:00", "2026-09-01 00:00:00"),
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The log of a consumer that runs at the given times and once more at the end, reading each time what is new.

    ``table_rows`` is the size of the landed table after each run.
    """
    outputs = IngestOutputs(fresh_dir(spark, "scheduled"))
    topic, before = tables.read_topic(spark, tables_dir), tables.read_landed(spark, tables_dir).count()
    log = []
    for run, until in enumerate([*sorted(run_times), None], start=1):
        arrived = topic if until is None else topic.filter(F.col("timestamp") < instant_lit(until))
        counts = consumer.ingest_once(arrived, outputs, as_of, run=f"scheduled-{run}")
        landed = before + consumer.read_landed_batches(spark, outputs).count()
        log.append((run, counts["received"], counts["undecodable"], counts["valid"], counts["invalid"], landed))
    return spark.createDataFrame(log, "run int, received long, undecodable long, valid long, invalid long, table_rows long")
