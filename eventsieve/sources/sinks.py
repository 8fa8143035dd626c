"""File sinks: per-batch folders and the date-partitioned summary table.

Per-batch folders (``<root>/batch_id=<n>``) are written with overwrite, so a
replayed micro-batch replaces exactly its own earlier output and nothing else.
Reading the root gives the union of all batches, with ``batch_id`` recovered
from the folder names.

The summary table is a Parquet folder partitioned by ``run_date``. Replacing a
day overwrites that one partition folder (a static partition overwrite), which
also empties a day that now has no rows; other days are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.timefmt import as_date
from eventsieve.schema import SUMMARY_SCHEMA


RUN_PARTITIONS = T.StructType([T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType())])


def _join(root: str, leaf: str) -> str:
    return f"{root.rstrip('/')}/{leaf}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system Hadoop resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's rows to its own folder, replacing an earlier attempt."""
    target = _join(root, f"batch_id={int(batch_id)}")
    df.write.mode("overwrite").parquet(target)
    return target


def write_kafka(messages: DataFrame, kafka_options: dict[str, str]) -> None:
    """Publish ``key`` and ``value`` columns with Spark's Kafka sink, from the executors."""
    messages.select("key", "value").write.format("kafka").options(**kafka_options).save()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches under ``root`` with a ``batch_id`` column; empty when nothing was written."""
    return _read_partitions(spark, root, schema, T.StructType([T.StructField("batch_id", T.LongType())]))


def read_run_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of all runs under ``root`` (``run=<name>/batch_id=<n>``), with ``run`` and ``batch_id`` columns."""
    return _read_partitions(spark, root, schema, RUN_PARTITIONS)


def _read_partitions(spark: SparkSession, root: str, schema: T.StructType, partitions: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + partitions.fields)
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


# Columns stored in each run_date partition folder.
_SUMMARY_DATA = T.StructType([f for f in SUMMARY_SCHEMA.fields if f.name != "run_date"])
_SUMMARY_MARKS = T.StructType([T.StructField("run_date", T.DateType()), *_SUMMARY_DATA.fields])
_SUMMARY_READ = T.StructType(list(_SUMMARY_DATA.fields) + [T.StructField("run_date", T.DateType())])


def create_summary_table(spark: SparkSession, root: str) -> None:
    """Create an empty summary table at ``root`` unless one exists."""
    if not path_exists(spark, root):
        spark.createDataFrame([], SUMMARY_SCHEMA).write.partitionBy("run_date").parquet(root)


def write_summary(summary: DataFrame, root: str) -> None:
    """Write a whole summary table (run_date, country, user_count), partitioned by day."""
    (
        summary.select("run_date", "country", F.col("user_count").cast("long").alias("user_count"))
        .repartition("run_date")
        .write.mode("overwrite")
        .partitionBy("run_date")
        .parquet(root)
    )


def read_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The summary's rows, without the marks of emptied days."""
    rows = spark.read.schema(_SUMMARY_READ).parquet(root).select("run_date", "country", "user_count")
    return rows.filter(F.col("user_count").isNotNull())


def replace_day(day_rows: DataFrame, root: str, run_date: str | dt.date) -> None:
    """Replace one day of the summary with ``day_rows`` (country, user_count).

    Static partition overwrite: the day's folder is rewritten even when there
    are no rows, so a rerun that finds nothing empties the day.
    """
    day = as_date(run_date)
    (
        day_rows.select("country", F.col("user_count").cast("long").alias("user_count"))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(_join(root, f"run_date={day.isoformat()}"))
    )


def replace_days(spark: SparkSession, rows: DataFrame, root: str, days: list[dt.date]) -> None:
    """Replace every day in ``days`` with its rows from ``rows`` (run_date, country, user_count).

    All days are rewritten together by one dynamic partition overwrite. That leaves alone partitions without new rows, so
    every day also gets a mark, a row without a count, which readers leave out. A day without rows then holds only its mark.
    """
    if not days:
        return
    marks = spark.createDataFrame([(day, None, None) for day in sorted(set(days))], _SUMMARY_MARKS)
    counts = rows.select("run_date", "country", F.col("user_count").cast("long").alias("user_count"))
    wanted = counts.join(F.broadcast(marks.select("run_date")), "run_date", "left_semi")
    (
        wanted.unionByName(marks)
        .repartition("run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )
