"""Jobs over the landed table: freshness, day selections, repeats and coverage.

Each job takes (spark, tables_dir) and returns a DataFrame. Where the result can
be stated in plain SQL, a ``*_SQL`` constant beside the job gives it, written
for DuckDB over the same tables registered as views under their names; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsieve.functions.timefmt import utc_instant
from eventsieve.operators import audit, metrics, profile
from eventsieve.sources import tables

DEFAULT_AS_OF = "2026-09-28 12:00:00"
DEFAULT_RUN_DATE = "2026-08-15"

_COLUMNS = (
    "id, first_name, last_name, gender, email, username, country, post_code, phone, picture_url, "
    "registered_date, created_at"
)


def _recent_days(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Landed events from the day on in which the hour before `as_of` begins."""
    return tables.read_landed(spark, tables_dir, (utc_instant(as_of) - metrics.ONE_HOUR).date())


def users_in_last_hour(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.recent_rows(_recent_days(spark, tables_dir, as_of), as_of)


USERS_IN_LAST_HOUR_SQL = f"""
SELECT {_COLUMNS} FROM created_users
WHERE created_at > TIMESTAMPTZ '2026-09-28 12:00:00+00' - INTERVAL 1 HOUR
"""


def freshness_check_run(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The hourly health check: the one-row result, raising StaleDataError when unhealthy."""
    check = metrics.freshness(_recent_days(spark, tables_dir, as_of), as_of)
    metrics.assert_fresh(check)
    return check


FRESHNESS_CHECK_SQL = """
SELECT TIMESTAMPTZ '2026-09-28 12:00:00+00' AS as_of, count(*) AS recent_count, count(*) > 0 AS healthy
FROM created_users
WHERE created_at > TIMESTAMPTZ '2026-09-28 12:00:00+00' - INTERVAL 1 HOUR
"""


def hourly_freshness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.hourly_freshness_history(tables.read_landed(spark, tables_dir))


HOURLY_FRESHNESS_HISTORY_SQL = """
WITH t AS (
  SELECT created_at AT TIME ZONE 'UTC' AS c FROM created_users WHERE created_at IS NOT NULL
), b AS (
  SELECT date_trunc('hour', min(c)) + INTERVAL 1 HOUR AS lo,
         CASE WHEN date_trunc('hour', max(c)) = max(c) THEN max(c)
              ELSE date_trunc('hour', max(c)) + INTERVAL 1 HOUR END AS hi
  FROM t
), h AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS check_time FROM b WHERE lo <= hi
)
SELECT h.check_time AT TIME ZONE 'UTC' AS check_time, count(t.c) AS recent_count, count(t.c) > 0 AS healthy
FROM h LEFT JOIN t ON t.c > h.check_time - INTERVAL 1 HOUR AND t.c <= h.check_time
GROUP BY h.check_time
"""


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landing_gaps(tables.read_landed(spark, tables_dir))


LANDING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT created_at FROM created_users WHERE created_at IS NOT NULL),
p AS (SELECT created_at AS gap_start, lead(created_at) OVER (ORDER BY created_at) AS gap_end FROM d)
SELECT gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM p
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""


def replayed_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.replayed_row_groups(tables.read_landed(spark, tables_dir))


REPLAYED_ROW_GROUPS_SQL = f"""
SELECT {_COLUMNS}, count(*) AS copies FROM created_users
GROUP BY {_COLUMNS} HAVING count(*) > 1
"""


def duplicate_ids_in_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_ids(tables.read_landed(spark, tables_dir))


DUPLICATE_IDS_SQL = f"""
SELECT id, count(*) AS "rows", count(DISTINCT ({_COLUMNS})) AS distinct_rows,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM created_users WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""


def dedupe_created_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.dedupe_rows(tables.read_landed(spark, tables_dir))


DEDUPE_CREATED_USERS_SQL = f"SELECT DISTINCT {_COLUMNS} FROM created_users"


def users_created_on_day(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.users_created_on_day(tables.read_landed(spark, tables_dir, run_date, run_date), run_date)


USERS_CREATED_ON_DAY_SQL = f"""
SELECT {_COLUMNS} FROM created_users
WHERE created_at >= TIMESTAMPTZ '2026-08-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-08-16 00:00:00+00'
"""


def daily_country_counts_for_day(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    return metrics.daily_country_counts(tables.read_landed(spark, tables_dir, run_date, run_date), run_date)


DAILY_COUNTRY_COUNTS_FOR_DAY_SQL = """
SELECT DATE '2026-08-15' AS run_date, country, count(*) AS user_count FROM created_users
WHERE created_at >= TIMESTAMPTZ '2026-08-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-08-16 00:00:00+00'
GROUP BY country
"""


def countries_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.countries_per_day(tables.read_landed(spark, tables_dir))


COUNTRIES_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT country) AS countries, count(*) AS users
FROM created_users WHERE created_at IS NOT NULL
GROUP BY 1
"""


def approx_distinct_users_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return metrics.approx_distinct_ids_by_day(tables.read_landed(spark, tables_dir), rsd)


def profile_landed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile all columns of the landed table, to find defects that need new quality rules."""
    return profile.profile_columns(tables.read_landed(spark, tables_dir))
