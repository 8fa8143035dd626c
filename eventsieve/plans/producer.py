"""The producer: landed raw signup responses to framed, keyed topic messages.

``publish`` parses every response with a declared nested schema, keeps the
complete records, stamps each with a fresh UUID and its creation time, frames
it with the latest registered value schema id and writes the messages. It is
one narrow pass with no shuffle; the published/rejected counts are gathered
by ``DataFrame.observe`` during the write instead of by extra passes.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions import avro
from eventsieve.functions.timefmt import utc_date
from eventsieve.operators import normalize, quality, wire
from eventsieve.schema import EVENT_FIELDS, RECORD_FIELDS
from eventsieve.session import fresh_dir
from eventsieve.sources import registry, sinks, tables

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-09-29 00:00:00"
DEFAULT_SCHEMA_ID = 1


def framed_messages(stamped: DataFrame, schema_id: int) -> DataFrame:
    """key and value of stamped, complete records."""
    return stamped.select(
        avro.encode_key("id").alias("key"),
        avro.encode_value(schema_id).alias("value"),
    )


def publish(
    responses: DataFrame,
    schema_id: int,
    topic_dir: str | None,
    batch_id: int = 0,
    kafka_options: dict[str, str] | None = None,
) -> dict[str, int]:
    """Publish one batch of responses; returns read/published/rejected counts.

    Messages go to the Kafka sink when ``kafka_options`` are given (they must
    name the bootstrap servers and the ``topic``), else to ``topic_dir``.
    """
    parsed = normalize.parse_responses(responses)
    ok = F.col("has_record") & normalize.complete()
    seen = Observation(f"publish-{batch_id}-{uuid.uuid4().hex}")
    observed = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("published"),
        F.count_if(~ok).alias("rejected"),
    )
    stamped = normalize.stamp(observed.filter(ok).select("fetched_at", *RECORD_FIELDS))
    messages = framed_messages(stamped, schema_id)
    if kafka_options:
        sinks.write_kafka(messages, kafka_options)
    else:
        sinks.write_batch(messages, topic_dir, batch_id)
    counts = {k: int(v) for k, v in seen.get.items()}
    log.info("batch %s: published %s, rejected %s", batch_id, counts["published"], counts["rejected"])
    return counts


MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def read_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    return sinks.read_batches(spark, topic_dir, MESSAGE_SCHEMA).select("key", "value")


# ---------------------------------------------------------------------------
# Jobs over a tables folder.
# ---------------------------------------------------------------------------


def latest_user_schema(spark: SparkSession, tables_dir: str, subject: str = "users_created-value") -> DataFrame:
    return registry.latest_schema(tables.read_registry(spark, tables_dir), subject)


LATEST_USER_SCHEMA_SQL = """
SELECT schema_id, version, schema FROM registry_schemas
WHERE subject = 'users_created-value'
ORDER BY version DESC LIMIT 1
"""


def normalize_user_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_users(tables.read_responses(spark, tables_dir))


def gate_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = normalize.split_complete(tables.read_responses(spark, tables_dir), keep=("response_id",))
    return accepted


def rejected_user_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = normalize.split_complete(tables.read_responses(spark, tables_dir))
    return rejected


def stamp_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = normalize.split_complete(tables.read_responses(spark, tables_dir))
    return normalize.stamp(accepted).select("response_id", *EVENT_FIELDS)


def publish_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.publish_counts(tables.read_responses(spark, tables_dir))


def encode_user_events(spark: SparkSession, tables_dir: str, schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    return wire.encode_messages(tables.read_landed(spark, tables_dir), schema_id)


def publish_user_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic folder after publishing every landed response once."""
    schema_id = registry.resolve_value_schema(tables.read_registry(spark, tables_dir))
    topic_dir = fresh_dir(spark, "topic")
    publish(tables.read_responses(spark, tables_dir), schema_id, topic_dir)
    return read_messages(spark, topic_dir)


def end_to_end_daily_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw responses to daily per-country counts of valid users, as the flow would land them.

    Records are stamped and carried at the wire's millisecond precision, then
    checked by the consumer's rules and counted per creation day and country.
    """
    accepted, _ = normalize.split_complete(tables.read_responses(spark, tables_dir))
    landed = normalize.stamp(accepted).withColumn(
        "registered_date", F.timestamp_millis(F.unix_millis("registered_date"))
    )
    valid = quality.valid_only(landed, quality.user_rules(as_of))
    return valid.groupBy(utc_date("created_at").alias("run_date"), "country").agg(
        F.count(F.lit(1)).alias("user_count")
    )
