"""The daily summary table: per-day, per-country counts of landed users.

A daily run recounts one UTC day from the landed table and replaces that day in
the summary, so reruns are idempotent, a day that lost all rows is emptied, and
other days are left alone. Backfill and repair replace many days with one
aggregation over the landed table (filtered to the affected days at the scan)
and one partitioned write.

The summary table is small: one row per (day, country). Jobs below that start
from an existing summary copy it once into a partitioned table under the work
folder and then apply their replacements there.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import MICROS_PER_DAY, as_date, day_bounds, utc_date
from eventsieve.operators import audit, metrics, profile, wire
from eventsieve.plans import consumer
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2026-08-15"
DEFAULT_BACKFILL_START = "2026-07-01"
DEFAULT_BACKFILL_END = "2026-09-28"


def run_daily_summary(spark: SparkSession, landed: DataFrame, summary_root: str, run_date: str | dt.date) -> int:
    """Recount ``run_date`` and replace it in the summary table; returns the day's country count."""
    sinks.create_summary_table(spark, summary_root)
    day_rows = metrics.daily_country_counts(landed, run_date).select("country", "user_count")
    sinks.replace_day(day_rows, summary_root, run_date)
    stored = sinks.read_summary_table(spark, summary_root)
    countries = metrics.countries_in_day(stored, run_date).first()["countries"]
    log.info("summary table %s: replaced %s, now %s rows", summary_root, as_date(run_date), countries)
    return int(countries)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill(
    spark: SparkSession,
    landed: DataFrame,
    summary_root: str,
    start: str | dt.date,
    end: str | dt.date,
) -> None:
    """Replace every day in [start, end] with its recount, in one aggregation."""
    first, last = as_date(start), as_date(end)
    sinks.create_summary_table(spark, summary_root)
    counts = metrics.country_counts_by_day(landed, first, last)
    sinks.replace_days(spark, counts, summary_root, _days(first, last))


def _day_start(day: Column) -> Column:
    """The instant at which a UTC day begins."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def _on_days(ts: str, days: list[dt.date]) -> Column:
    """True for instants on any of the sorted UTC days: one plain range for each run of days, so it reaches the scan."""
    runs: list[list[dt.date]] = []
    for day in days:
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    ranges = [(F.col(ts) >= F.lit(day_bounds(a)[0])) & (F.col(ts) < F.lit(day_bounds(b)[1])) for a, b in runs]
    return functools.reduce(operator.or_, ranges)


def drift(landed: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary rows that differ from a recount of their day.

    Only days present in the summary are recounted: landed events are
    filtered to the summary's first to last day, and a semi join
    against the (small) list of days leaves out those between.
    Output: run_date, country, stored_count, actual_count (NULL when absent).
    """
    days = summary.select("run_date").distinct()
    first = summary.select(_day_start(F.min("run_date"))).scalar()
    end = summary.select(_day_start(F.date_add(F.max("run_date"), 1))).scalar()
    actual = (
        metrics.country_counts_by_day(landed.filter((F.col("created_at") >= first) & (F.col("created_at") < end)))
        .join(days, "run_date", "left_semi")
        .withColumnRenamed("user_count", "actual_count")
    )
    stored = summary.withColumnRenamed("user_count", "stored_count")
    same_key = stored["run_date"].eqNullSafe(actual["run_date"]) & stored["country"].eqNullSafe(actual["country"])
    return (
        stored.join(actual, same_key, "full")
        .select(
            F.coalesce(stored["run_date"], actual["run_date"]).alias("run_date"),
            F.coalesce(stored["country"], actual["country"]).alias("country"),
            "stored_count",
            "actual_count",
        )
        .filter(~F.col("stored_count").eqNullSafe(F.col("actual_count")))
    )


def recount(spark: SparkSession, landed: DataFrame, summary_root: str, days: list[dt.date]) -> None:
    """Replace exactly the given days with their recount, in one aggregation."""
    if days:
        counts = metrics.country_counts_by_day(landed.filter(_on_days("created_at", sorted(days))))
        sinks.replace_days(spark, counts, summary_root, days)


def repair(spark: SparkSession, landed: DataFrame, summary_root: str) -> list[dt.date]:
    """Rerun the summary for exactly the days that drifted; returns those days."""
    stored = sinks.read_summary_table(spark, summary_root)
    drifted = sorted(r["run_date"] for r in drift(landed, stored).select("run_date").distinct().collect())
    recount(spark, landed, summary_root, drifted)
    return drifted


def ingest_and_summarize(spark: SparkSession, tables_dir: str, as_of: str = consumer.DEFAULT_AS_OF) -> DataFrame:
    """The summary table after landing the topic and recounting every day that received new rows."""
    outputs = consumer.IngestOutputs(fresh_dir(spark, "ingest-summary"))
    topic, schemas = tables.read_topic(spark, tables_dir), tables.read_registry(spark, tables_dir)
    consumer.run_batch_ingest(spark, topic, schemas, outputs, as_of)
    root = _seeded_summary(spark, tables_dir)
    landed = tables.read_landed(spark, tables_dir).unionByName(consumer.read_landed_batches(spark, outputs))
    recount(spark, landed, root, consumer.landed_days(spark, outputs))
    return sinks.read_summary_table(spark, root)


def unite_countries(spark: SparkSession, landed: DataFrame, corrected_dir: str, summary_root: str) -> list[dt.date]:
    """Give every country one spelling in the landed table, and recount the days that this changes; returns those days.

    The corrected table goes to ``corrected_dir``, a new tables folder, with the list of replaced spellings beside it. The
    old table stays as it is, so a run that was cut off is simply started again. Only the spellings to replace are
    joined; Spark broadcasts them if their stored size allows it.
    """
    replaced = f"{corrected_dir}/replaced_spellings"
    profile.replaced_spellings(landed).write.mode("overwrite").parquet(replaced)
    spellings = spark.read.parquet(replaced).select("country", "replacement")
    wrong = landed.select("country", "created_at").filter(F.col("created_at").isNotNull()).join(spellings, "country", "left_semi")
    days = sorted(r[0] for r in wrong.select(utc_date("created_at")).distinct().collect())
    right = landed.join(spellings, "country", "left").withColumn("country", F.coalesce("replacement", "country"))
    path = tables.table_path(corrected_dir, tables.LANDED)
    right.select(*landed.columns).write.mode("overwrite").parquet(path)
    recount(spark, spark.read.schema(landed.schema).parquet(path), summary_root, days)
    return days


def _seeded_summary(spark: SparkSession, tables_dir: str) -> str:
    root = fresh_dir(spark, "summary")
    sinks.write_summary(tables.read_summary(spark, tables_dir), root)
    return root


# ---------------------------------------------------------------------------
# Jobs over a tables folder.
# ---------------------------------------------------------------------------


def repair_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table after every country got one spelling in the landed table."""
    root = _seeded_summary(spark, tables_dir)
    unite_countries(spark, tables.read_landed(spark, tables_dir), fresh_dir(spark, "corrected"), root)
    return sinks.read_summary_table(spark, root)


def countries_in_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.countries_in_day(tables.read_summary(spark, tables_dir), run_date)


COUNTRIES_IN_DAY_SQL = """
SELECT DATE '2026-08-15' AS run_date, count(*) AS countries
FROM daily_country_counts WHERE run_date = DATE '2026-08-15'
"""


def daily_summary_run(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The summary table after the daily run for ``run_date``."""
    root = _seeded_summary(spark, tables_dir)
    run_daily_summary(spark, tables.read_landed(spark, tables_dir, run_date, run_date), root, run_date)
    return sinks.read_summary_table(spark, root)


_RECOUNT = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS run_date, country, count(*) AS user_count
FROM created_users WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_SUMMARY_RUN_SQL = f"""
SELECT run_date, country, CAST(user_count AS BIGINT) AS user_count FROM daily_country_counts
WHERE run_date <> DATE '2026-08-15'
UNION ALL
SELECT run_date, country, user_count FROM ({_RECOUNT}) WHERE run_date = DATE '2026-08-15'
"""


def backfill_daily_country_counts(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_BACKFILL_START,
    end: str = DEFAULT_BACKFILL_END,
) -> DataFrame:
    root = _seeded_summary(spark, tables_dir)
    backfill(spark, tables.read_landed(spark, tables_dir, start, end), root, start, end)
    return sinks.read_summary_table(spark, root)


BACKFILL_SQL = f"""
SELECT run_date, country, CAST(user_count AS BIGINT) AS user_count FROM daily_country_counts
WHERE run_date NOT BETWEEN DATE '2026-07-01' AND DATE '2026-09-28'
UNION ALL
SELECT run_date, country, user_count FROM ({_RECOUNT})
WHERE run_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-28'
"""


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift(tables.read_landed(spark, tables_dir), tables.read_summary(spark, tables_dir))


SUMMARY_DRIFT_SQL = f"""
WITH s AS (SELECT run_date, country, CAST(user_count AS BIGINT) AS stored_count FROM daily_country_counts),
a AS (SELECT run_date, country, user_count AS actual_count FROM ({_RECOUNT})
      WHERE run_date IN (SELECT run_date FROM daily_country_counts))
SELECT coalesce(s.run_date, a.run_date) AS run_date, coalesce(s.country, a.country) AS country,
       stored_count, actual_count
FROM s FULL OUTER JOIN a ON s.run_date IS NOT DISTINCT FROM a.run_date AND s.country IS NOT DISTINCT FROM a.country
WHERE stored_count IS DISTINCT FROM actual_count
"""


def missing_summary_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days with landed users but no summary row at all, i.e. daily runs that never happened."""
    landed = tables.read_landed(spark, tables_dir).filter(F.col("created_at").isNotNull())
    landed_days = landed.groupBy(utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("landed"))
    summary_days = tables.read_summary(spark, tables_dir).select(F.col("run_date").alias("day")).distinct()
    return landed_days.join(summary_days, "day", "left_anti")


MISSING_SUMMARY_DAYS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS landed
FROM created_users WHERE created_at IS NOT NULL
GROUP BY 1
HAVING CAST(created_at AT TIME ZONE 'UTC' AS DATE) NOT IN (SELECT run_date FROM daily_country_counts)
"""


def summary_rerun_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day whose summary should be recomputed, with the reasons.

    One row per UTC day with late messages on the topic (``late_messages``),
    stored counts that no longer match the landed table (``drifted_rows``), or
    landed users but no summary at all (``never_run``). Each signal is first
    reduced to one row per day, so the joins are between day-sized tables.
    """
    decoded = wire.decode_messages(
        tables.read_topic(spark, tables_dir), keep=("timestamp",), fields=("created_at",)
    )
    late = audit.late_arrival_days(decoded).select("day", "late_messages")
    drifted = (
        drift(tables.read_landed(spark, tables_dir), tables.read_summary(spark, tables_dir))
        .groupBy(F.col("run_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("drifted_rows"))
    )
    missing = missing_summary_days(spark, tables_dir).select("day", F.lit(True).alias("never_run"))
    return (
        late.join(drifted, "day", "full")
        .join(missing, "day", "full")
        .select(
            "day",
            F.coalesce("late_messages", F.lit(0)).cast("long").alias("late_messages"),
            F.coalesce("drifted_rows", F.lit(0)).cast("long").alias("drifted_rows"),
            F.coalesce("never_run", F.lit(False)).alias("never_run"),
        )
    )


def repair_drifted_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _seeded_summary(spark, tables_dir)
    repair(spark, tables.read_landed(spark, tables_dir), root)
    return sinks.read_summary_table(spark, root)


REPAIR_DRIFTED_DAYS_SQL = f"""
WITH drifted AS (
  SELECT DISTINCT run_date FROM ({SUMMARY_DRIFT_SQL})
)
SELECT run_date, country, CAST(user_count AS BIGINT) AS user_count FROM daily_country_counts
WHERE run_date NOT IN (SELECT run_date FROM drifted)
UNION ALL
SELECT run_date, country, user_count FROM ({_RECOUNT})
WHERE run_date IN (SELECT run_date FROM drifted)
"""
