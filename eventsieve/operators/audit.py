"""Audits of the landed table and the topic: repeats, gaps, lag, hot keys, headers.

Written to stay distributed at any size:

* grouping by whole rows or (key, value) pairs relies on partial aggregation, so
  a hot key or a heavily replayed row is combined map-side before the shuffle;
* ordering questions over time (gaps, hourly history) are first reduced to one
  row per time bucket, so the only ordered step works on a table whose size
  grows with the time span, never with the number of rows;
* top-k uses Spark's distributed take-ordered, not a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions import avro
from eventsieve.functions.timefmt import (
    MILLIS_PER_HOUR,
    millis_between,
    utc_date,
    utc_hour_ceiling,
    utc_hour_start,
)
from eventsieve.operators.wire import DECODABLE, header_magic, header_schema_id
from eventsieve.schema import EVENT_FIELDS


def replayed_row_groups(landed: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with ``copies``. NULLs group together."""
    return (
        landed.groupBy(*EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dedupe_rows(landed: DataFrame) -> DataFrame:
    """Each distinct whole row once."""
    return landed.select(*EVENT_FIELDS).distinct()


def duplicate_ids(landed: DataFrame) -> DataFrame:
    """Ids on more than one row: rows, distinct_rows, first and last created_at.

    Two aggregation steps: whole rows first (a hot id spreads over many groups
    because its rows differ), then per id over the already-combined rows.
    """
    per_row = (
        landed.filter(F.col("id").isNotNull())
        .groupBy(*EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy("id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(F.col("rows") > 1)
    )


def _bucket_spans(landed: DataFrame, width_us: int) -> DataFrame:
    """Earliest and latest created_at within each ``width_us``-wide bucket that has rows."""
    micros = F.unix_micros("created_at")
    return (
        landed.filter(F.col("created_at").isNotNull())
        .groupBy((micros - F.pmod(micros, F.lit(width_us))).alias("bucket"))
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )


def landing_gaps(landed: DataFrame, longer_than_ms: int = MILLIS_PER_HOUR) -> DataFrame:
    """Consecutive distinct created_at values more than ``longer_than_ms`` apart.

    Rows are first reduced to buckets as wide as the threshold. Two values in
    the same bucket are closer than the threshold, so only the step from one
    non-empty bucket's last value to the next non-empty bucket's first value
    can qualify; the single ordered pass runs over buckets, whose number is
    bounded by the time span over the threshold, not by the rows.
    """
    if longer_than_ms <= 0:
        raise ValueError("the threshold must be positive")
    ordered = Window.orderBy("bucket")
    return (
        _bucket_spans(landed, longer_than_ms * 1000)
        .select("last", F.lead("first").over(ordered).alias("next_first"))
        .filter(F.col("next_first").isNotNull())
        .filter(
            F.unix_micros(F.col("next_first")) - F.unix_micros(F.col("last")) > F.lit(longer_than_ms * 1000)
        )
        .select(
            F.col("last").alias("gap_start"),
            F.col("next_first").alias("gap_end"),
            millis_between(F.col("next_first"), F.col("last")).alias("gap_ms"),
        )
    )


def hourly_freshness_history(landed: DataFrame) -> DataFrame:
    """The hourly freshness check replayed at every whole hour of the history.

    Check times run from the first whole hour after the earliest created_at to
    the first whole hour at or after the latest. A row counts for the check
    whose hour closes its (check - 1h, check] window, i.e. its hour ceiling.
    """
    stamped = landed.filter(F.col("created_at").isNotNull())
    counts = stamped.groupBy(utc_hour_ceiling("created_at").alias("check_time")).agg(
        F.count(F.lit(1)).alias("recent_count")
    )
    span = stamped.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    bounds = span.select(
        (utc_hour_start("lo") + F.expr("INTERVAL 1 HOUR")).alias("first_check"),
        utc_hour_ceiling("hi").alias("last_check"),
    )
    checks = bounds.filter(F.col("first_check") <= F.col("last_check")).select(
        F.explode(F.sequence("first_check", "last_check", F.expr("INTERVAL 1 HOUR"))).alias("check_time")
    )
    return (
        checks.join(counts, "check_time", "left")
        .select(
            "check_time",
            F.coalesce("recent_count", F.lit(0)).cast("long").alias("recent_count"),
        )
        .withColumn("healthy", F.col("recent_count") > 0)
    )


def key_id_mismatches(decoded: DataFrame) -> DataFrame:
    """Decodable messages whose key is NULL or not the UTF-8 bytes of the decoded id."""
    return decoded.filter(
        F.col(DECODABLE) & (F.col("key").isNull() | (F.col("key") != avro.encode_key("id")))
    ).select("partition", "offset", "key", "id")


def top_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest non-NULL keys: rank, key, messages, share of all messages.

    Ties go to the smaller key (bytes compared unsigned, as Spark orders binary).
    The total is a scalar subquery, so no row is joined to it.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    busiest = (
        messages.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy(F.desc("messages"), F.asc("key"))
        .limit(k)
    )
    ranked = Window.orderBy(F.desc("messages"), F.asc("key"))
    return busiest.select(
        F.row_number().over(ranked).alias("rank"),
        "key",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct non-NULL keys, and the busiest key with its share.

    Counts per (partition, key) first, with a map-side partial step, so a hot
    key is combined before the shuffle; the per-partition step then reads one
    row per key. Ties for the busiest key go to the smaller key.
    """
    per_key = messages.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.col("key").isNotNull()
    return (
        per_key.groupBy("partition")
        .agg(
            F.sum("_n").alias("messages"),
            F.count_if(keyed).alias("keys"),
            F.min_by("key", F.when(keyed, F.struct((-F.col("_n")).alias("n"), F.col("key").alias("k")))).alias(
                "top_key"
            ),
            F.max(F.when(keyed, F.col("_n"))).alias("top_key_messages"),
        )
        .withColumn("top_key_share", F.col("top_key_messages") / F.col("messages"))
    )


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Messages sent more than once with identical key and value (NULL keys alike)."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .filter(F.col("copies") > 1)
    )


def header_census(messages: DataFrame) -> DataFrame:
    """Messages per (magic byte, schema id); NULL or short values form one NULL group."""
    return messages.groupBy(
        header_magic(F.col("value")).alias("magic"),
        header_schema_id(F.col("value")).alias("schema_id"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def undecodable_by_partition(decoded: DataFrame) -> DataFrame:
    """Per topic partition: all messages, tombstones, undecodable (tombstones included)."""
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(~F.col(DECODABLE)).alias("undecodable"),
    )


def _lagged(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col(DECODABLE)).select(
        "created_at",
        "timestamp",
        millis_between(F.col("timestamp"), F.col("created_at")).alias("lag_ms"),
    )


def ingest_lag_by_day(decoded: DataFrame, late_after_ms: int = MILLIS_PER_HOUR) -> DataFrame:
    """Per UTC creation day: messages, min/max/mean lag and how many were late."""
    return (
        _lagged(decoded)
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("avg_lag_ms"),
            F.count_if(F.col("lag_ms") > late_after_ms).alias("late_messages"),
        )
    )


def lag_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p95, p99 of arrival lag; rank error at most n / accuracy."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return _lagged(decoded).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


def late_arrival_days(decoded: DataFrame) -> DataFrame:
    """Creation days that got messages on a later UTC date, with count and largest delay."""
    return (
        _lagged(decoded)
        .filter(utc_date("timestamp") > utc_date("created_at"))
        .groupBy(utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("late_messages"), F.max("lag_ms").alias("max_delay_ms"))
    )
