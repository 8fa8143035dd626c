"""JDBC access for deployments that keep the landed and summary tables in a database.

* ``read_landed_jdbc`` reads the landed table with a partitioned scan on
  ``created_at``, so executors read disjoint ranges in parallel and a day
  filter becomes a WHERE clause in the database.
* ``append_landed_jdbc`` appends valid rows from the executors. Text columns are
  created as VARCHAR so string filters push down.
* ``export_summary`` copies the partitioned summary into a table keyed by
  (run_date, country): it writes the rows to a staging table and then replaces
  the target's rows for the exported days inside one transaction of the
  database (the statements are given, so they can be adapted to its dialect).

The driver class must be on the class path; the database itself is the user's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventsieve.schema import EVENT_FIELDS, STRING_FIELDS


def read_landed_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    first: dt.datetime,
    last: dt.datetime,
    partitions: int = 64,
    table: str = "created_users",
) -> DataFrame:
    """The landed table, read in ``partitions`` parallel ranges of created_at."""
    return spark.read.jdbc(
        url,
        table,
        column="created_at",
        lowerBound=first.isoformat(sep=" "),
        upperBound=last.isoformat(sep=" "),
        numPartitions=partitions,
        properties=properties,
    ).select(*EVENT_FIELDS)


def append_landed_jdbc(valid: DataFrame, url: str, properties: dict[str, str], table: str = "created_users") -> None:
    """Append valid rows; creates the table with unbounded text columns if it is missing."""
    column_types = ", ".join(f"{name} TEXT" for name in STRING_FIELDS)
    (
        valid.select(*EVENT_FIELDS)
        .write.mode("append")
        .option("createTableColumnTypes", column_types)
        .jdbc(url, table, properties=properties)
    )


def export_summary(
    spark: SparkSession,
    summary: DataFrame,
    url: str,
    properties: dict[str, str],
    table: str = "daily_country_counts",
    staging: str = "daily_country_counts_staging",
) -> None:
    """Replace the exported days of ``table`` with ``summary``, keyed by (run_date, country).

    The staging table is overwritten from the executors; the swap runs as SQL in
    the database through a single JDBC connection opened on the Spark driver.
    """
    rows = summary.select("run_date", "country", "user_count")
    rows.write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(
            f"CREATE TABLE IF NOT EXISTS {table} (run_date DATE NOT NULL, country TEXT NOT NULL, "
            "user_count BIGINT NOT NULL, PRIMARY KEY (run_date, country))"
        )
        stmt.executeUpdate(f"DELETE FROM {table} WHERE run_date IN (SELECT DISTINCT run_date FROM {staging})")
        stmt.executeUpdate(
            f"INSERT INTO {table} (run_date, country, user_count) "
            f"SELECT run_date, country, user_count FROM {staging}"
        )
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
