"""Audits of the raw topic: headers, hot keys, retries, key mismatches and lag.

Each job takes (spark, tables_dir) and returns a DataFrame. ``*_SQL`` constants
state the result in DuckDB SQL over the same tables where that is possible
without decoding Avro bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_date
from eventsieve.operators import audit, quality, wire
from eventsieve.sources import tables

DEFAULT_AS_OF = "2026-09-29 00:00:00"


def header_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.header_census(tables.read_topic(spark, tables_dir))


HEADER_CENSUS_SQL = """
SELECT CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT) AS BIGINT) END
         AS schema_id,
       count(*) AS messages
FROM topic_messages
GROUP BY 1, 2
"""


def top_message_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return audit.top_keys(tables.read_topic(spark, tables_dir), k)


TOP_MESSAGE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM topic_messages) AS share
FROM (SELECT key, count(*) AS messages FROM topic_messages WHERE key IS NOT NULL GROUP BY key)
ORDER BY messages DESC, key
LIMIT 20
"""


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.retry_duplicates(tables.read_topic(spark, tables_dir))


PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages WHERE value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""


def strip_message_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.strip_headers(tables.read_topic(spark, tables_dir))


STRIP_MESSAGE_HEADERS_SQL = """
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN NULL
            WHEN octet_length(value) <= 5 THEN unhex('')
            ELSE unhex(substr(hex(value), 11)) END AS payload
FROM topic_messages
"""


def undecodable_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages fail to decode, by reason, to tell producer bugs from broken segments."""
    return wire.undecodable_reasons(tables.read_topic(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, total messages and the busiest key's share, to spot keys that overload one partition."""
    return audit.partition_skew(tables.read_topic(spark, tables_dir).select("partition", "key"))


PARTITION_SKEW_SQL = """
WITH k AS (SELECT partition, key, count(*) AS n FROM topic_messages GROUP BY partition, key),
ranked AS (
  SELECT partition, key, n, row_number() OVER (PARTITION BY partition ORDER BY n DESC, key) AS r
  FROM k WHERE key IS NOT NULL
),
totals AS (SELECT partition, sum(n) AS messages, count(key) AS keys FROM k GROUP BY partition)
SELECT t.partition, t.messages, t.keys, r.key AS top_key, r.n AS top_key_messages, r.n / t.messages AS top_key_share
FROM totals t LEFT JOIN ranked r ON r.partition = t.partition AND r.r = 1
"""


def key_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = wire.decode_messages(
        tables.read_topic(spark, tables_dir), keep=("partition", "offset", "key"), fields=("id",)
    )
    return audit.key_id_mismatches(decoded)


def undecodable_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = wire.decode_messages(tables.read_topic(spark, tables_dir), keep=("partition", "value"), fields=())
    return audit.undecodable_by_partition(decoded)


def ingest_lag_stats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = wire.decode_messages(
        tables.read_topic(spark, tables_dir), keep=("timestamp",), fields=("created_at",)
    )
    return audit.ingest_lag_by_day(decoded)


def approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = wire.decode_messages(
        tables.read_topic(spark, tables_dir), keep=("timestamp",), fields=("created_at",)
    )
    return audit.lag_quantiles(decoded)


def late_arrival_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = wire.decode_messages(
        tables.read_topic(spark, tables_dir), keep=("timestamp",), fields=("created_at",)
    )
    return audit.late_arrival_days(decoded)


def topic_vs_table_by_day(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid messages per creation day against landed rows per day, with the difference.

    Both sides are reduced to one row per day before the full outer join, so
    the join is between two tables of at most a few thousand rows.
    """
    events = wire.decoded_events(
        tables.read_topic(spark, tables_dir), fields=quality.RULE_FIELDS + ("created_at",)
    )
    valid = quality.valid_only(events, quality.user_rules(as_of))
    topic_days = valid.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("topic_valid")
    )
    landed_days = (
        tables.read_landed(spark, tables_dir)
        .filter(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    return (
        topic_days.join(landed_days, "day", "full")
        .select(
            "day",
            F.coalesce("topic_valid", F.lit(0)).cast("long").alias("topic_valid"),
            F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
        )
        .withColumn("difference", F.col("landed") - F.col("topic_valid"))
    )
