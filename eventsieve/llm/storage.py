"""Intermediate tables and group-wise streaming, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventsieve.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps never recompute it."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup a partition sorted by `key` into tables that never cut a group of equal keys in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[batch.num_rows - 1]
        begins = pc.index(pc.equal(keys, last), pa.scalar(True)).as_py()
        if begins or (held and held[-1].column(key)[held[-1].num_rows - 1] != last):
            if begins:
                held.append(batch.slice(0, begins))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal values in a sorted array, and the array's length at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
