"""What a consumer's read log says about the messages of a topic.

The log has one row for each read: ``batch_id, partition, from_offset`` (inclusive), ``until_offset`` (exclusive) and
``written_at``. Reads may overlap, repeat or leave gaps.

Offsets are matched with reads by stretches of 256. A read belongs to every stretch it touches, cut off where the topic
begins and ends, so long reads cost one row for 256 offsets. All reads of a stretch meet a message in one row. No read is
spread over its offsets, no task gets a whole partition, and a message never has more than one partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_hour_ceiling, utc_hour_start

STRETCH_BITS = 8
READS = "reads"


def _stretch(offset: Column) -> Column:
    return F.shiftright(offset, STRETCH_BITS)


def with_reads(messages: DataFrame, read_log: DataFrame) -> DataFrame:
    """Adds ``reads`` to messages with ``partition`` and ``offset``: all reads that cover them, as (batch_id, written_at).

    The array is empty for a message that was never read. Select what is needed first, as messages may be shuffled.
    """
    ends = messages.groupBy("partition").agg(F.min("offset").alias("least"), F.max("offset").alias("greatest"))
    first = F.greatest("from_offset", "least").alias("first")
    last = F.least(F.col("until_offset") - 1, F.col("greatest")).alias("last")
    reads = read_log.join(ends, "partition").select("partition", "batch_id", "written_at", first, last).filter("first <= last")
    touched = F.explode(F.sequence(_stretch(F.col("first")), _stretch(F.col("last"))))
    read = F.struct("first", "last", "batch_id", "written_at")
    stretches = (
        reads.select(F.col("partition").alias("_partition"), touched.alias("_stretch"), read.alias("read"))
        .groupBy("_partition", "_stretch")
        .agg(F.collect_list("read").alias("_near"))
    )
    covering = F.filter("_near", lambda r: F.col("offset").between(r["first"], r["last"]))
    found = F.transform(covering, lambda r: F.struct(r["batch_id"].alias("batch_id"), r["written_at"].alias("written_at")))
    same = (F.col("partition") == F.col("_partition")) & (_stretch(F.col("offset")) == F.col("_stretch"))
    return messages.join(stretches, same, "left").select(
        *messages.columns, F.coalesce(found, F.array().cast("array<struct<batch_id:bigint,written_at:timestamp>>")).alias(READS)
    )


def first_read() -> Column:
    """When a message was first read; NULL if never."""
    return F.array_min(F.transform(READS, lambda r: r["written_at"]))


def messages_read(messages: DataFrame, read_log: DataFrame, times: Column) -> DataFrame:
    """The messages for whose number of reads ``times`` holds, with ``reads``. Only their keys and offsets are matched."""
    keys = with_reads(messages.select("partition", "offset"), read_log).filter(times)
    wanted = keys.select(F.col("partition").alias("_partition"), F.col("offset").alias("_offset"), READS).distinct()
    same = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
    return messages.join(wanted, same).drop("_partition", "_offset")


def backlog_by_hour(messages: DataFrame, read_log: DataFrame) -> DataFrame:
    """(check_time, waiting) for every whole UTC hour from the first message to the last write.

    A message waits from its broker time until it is first read. Messages that are never read do not count. Each adds one
    at the first whole hour of its wait and takes it off again at the first hour after it; hours then sum up in order.
    """
    known = with_reads(messages.select("partition", "offset", "timestamp"), read_log).withColumn("read_at", first_read())
    waits = known.select(utc_hour_ceiling("timestamp").alias("begin"), utc_hour_ceiling("read_at").alias("end")).filter("begin < end")
    changes = waits.selectExpr("stack(2, begin, 1L, end, -1L) as (check_time, change)")

    begin = messages.agg(utc_hour_ceiling(F.min("timestamp")).alias("begin"))
    end = read_log.agg(utc_hour_start(F.max("written_at")).alias("end"))
    every_hour = F.explode(F.sequence("begin", "end", F.expr("interval 1 hour"))).alias("check_time")
    hours = begin.join(end, F.col("begin") <= F.col("end")).select(every_hour)
    per_hour = changes.groupBy("check_time").agg(F.sum("change").alias("change"))
    # One row for each hour, so the single ordered partition grows with the time span alone.
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("check_time"))
    return hours.join(per_hour, "check_time", "left").select("check_time", total.alias("waiting"))
