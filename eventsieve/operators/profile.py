"""Defects of the landed table that no quality rule looks for: a profile of all columns, and countries spelled in many ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_text

ASCII_BLANKS = " \t\n\x0b\x0c\r"
_OUTER_BLANKS = r"(?U)^\s+|\s+\z"


def profile_columns(events: DataFrame) -> DataFrame:
    """One row per column of text or instants: NULL, blank and padded values, distinct values and the most frequent one.

    Equal values are counted first, in one shuffle for all columns, and everything else follows from those counts. So a
    value that fills a column costs no more than a rare one. Instants are written in UTC. Of equally frequent values the
    smallest is shown. A table without rows gives a row of zeros for each column.
    """
    spark = events.sparkSession
    texts = {f.name: utc_text(F.col(f.name)) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in events.schema}
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), text.alias("value")) for name, text in texts.items()])
    counts = events.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    absent = spark.createDataFrame([(name, None, 0) for name in texts], "column_name string, value string, n long")
    trimmed = F.btrim("value", F.lit(ASCII_BLANKS))

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))
    found = counts.union(absent).groupBy("column_name").agg(
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(trimmed == "").alias("blank"),
        rows_where(trimmed != F.col("value")).alias("padded"),
        F.count("value").alias("distinct_values"),
        top.alias("top"),
    )
    return found.select(
        "column_name", "nulls", "blank", "padded", "distinct_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("long").alias("top_rows"),
    )


def replaced_spellings(events: DataFrame) -> DataFrame:
    """The spellings of a country to replace: `country`, its `replacement` and how many rows have it.

    Spellings belong together if they differ in case or outer white space only. The one with the most rows stays, the
    smallest of equals. NULL is no spelling.
    """
    same = F.lower(F.regexp_replace("country", _OUTER_BLANKS, ""))
    counts = events.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("same", same)
    best = counts.groupBy("same").agg(F.min(F.struct(-F.col("rows"), F.col("country").alias("country"))).alias("best"))
    joined = counts.join(best.select("same", F.col("best.country").alias("replacement")), "same")
    return joined.filter("country != replacement").select("country", "replacement", "rows")
