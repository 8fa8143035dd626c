"""Table paths for streams, per-batch folders and their read-back."""

import os

from pyspark.sql import types as T

from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables

SCHEMA = T.StructType([T.StructField("n", T.LongType())])


def test_stream_path_for_file_and_folder_tables(spark, small):
    as_file = tables.stream_path(spark, small, tables.TOPIC)
    assert as_file.endswith("topic_messages.parque[t]")
    folder = fresh_dir(spark, "folder-table")
    spark.range(3).write.parquet(os.path.join(folder, "things.parquet"))
    assert tables.stream_path(spark, folder, "things") == os.path.join(folder, "things.parquet")


def test_batches_replace_their_own_folder_only(spark):
    root = fresh_dir(spark, "batches-test")
    assert sinks.read_batches(spark, root, SCHEMA).count() == 0
    sinks.write_batch(spark.range(5).withColumnRenamed("id", "n"), root, 0)
    sinks.write_batch(spark.range(2).withColumnRenamed("id", "n"), root, 1)
    sinks.write_batch(spark.range(3).withColumnRenamed("id", "n"), root, 1)
    counts = {r["batch_id"]: r["count"] for r in sinks.read_batches(spark, root, SCHEMA).groupBy("batch_id").count().collect()}
    assert counts == {0: 5, 1: 3}
