"""Jobs that plain SQL can state, compared with DuckDB running that SQL over the same tables."""

import pytest

import compare
from datasets import table_dirs
from eventsieve.operators import audit
from eventsieve.plans import consumer, landed, producer, summary, topic
from eventsieve.sources import tables

CASES = [
    (topic.strip_message_headers, topic.STRIP_MESSAGE_HEADERS_SQL),
    (topic.header_census, topic.HEADER_CENSUS_SQL),
    (topic.top_message_keys, topic.TOP_MESSAGE_KEYS_SQL),
    (topic.producer_retry_duplicates, topic.PRODUCER_RETRY_DUPLICATES_SQL),
    (topic.partition_skew, topic.PARTITION_SKEW_SQL),
    (producer.latest_user_schema, producer.LATEST_USER_SCHEMA_SQL),
    (landed.freshness_check_run, landed.FRESHNESS_CHECK_SQL),
    (landed.users_in_last_hour, landed.USERS_IN_LAST_HOUR_SQL),
    (landed.hourly_freshness_history, landed.HOURLY_FRESHNESS_HISTORY_SQL),
    (landed.landing_gaps, landed.LANDING_GAPS_SQL),
    (landed.replayed_row_groups, landed.REPLAYED_ROW_GROUPS_SQL),
    (landed.duplicate_ids_in_table, landed.DUPLICATE_IDS_SQL),
    (landed.dedupe_created_users, landed.DEDUPE_CREATED_USERS_SQL),
    (landed.users_created_on_day, landed.USERS_CREATED_ON_DAY_SQL),
    (landed.daily_country_counts_for_day, landed.DAILY_COUNTRY_COUNTS_FOR_DAY_SQL),
    (landed.countries_per_day, landed.COUNTRIES_PER_DAY_SQL),
    (consumer.revalidate_landed_users, consumer.REVALIDATE_LANDED_USERS_SQL),
    (summary.countries_in_day, summary.COUNTRIES_IN_DAY_SQL),
    (summary.daily_summary_run, summary.DAILY_SUMMARY_RUN_SQL),
    (summary.backfill_daily_country_counts, summary.BACKFILL_SQL),
    (summary.summary_drift, summary.SUMMARY_DRIFT_SQL),
    (summary.repair_drifted_days, summary.REPAIR_DRIFTED_DAYS_SQL),
    (summary.missing_summary_days, summary.MISSING_SUMMARY_DAYS_SQL),
]


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, tables_dir, job, sql):
    con = compare.duck_connection(tables_dir)
    got = compare.spark_rows(job(spark, tables_dir))
    expected = compare.duck_rows(con, sql)
    assert got == expected, compare.diff(got, expected)


def test_gap_threshold_below_an_hour(spark, sf001):
    con = compare.duck_connection(sf001)
    sql = landed.LANDING_GAPS_SQL.replace("3600000000", "600000000")
    got = compare.spark_rows(audit.landing_gaps(tables.read_landed(spark, sf001), longer_than_ms=600_000))
    assert got == compare.duck_rows(con, sql)
