"""What the consumer lands in a tables folder is what the summary and the health check read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_date
from eventsieve.operators.metrics import StaleDataError
from eventsieve.plans import consumer, landed, summary
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables

AS_OF = "2026-09-29 00:00:00"


@pytest.fixture(scope="module")
def folder(spark, small):
    """A tables folder with an existing landed row, created in 2020, and one ingested topic."""
    root = fresh_dir(spark, "landing-test")
    old = tables.read_landed(spark, small).limit(1).withColumn("created_at", F.timestamp_seconds(F.lit(1_577_900_000)))
    old.write.parquet(tables.table_path(root, tables.LANDED))
    ingest(spark, small, root)
    return root


def ingest(spark, small, root):
    topic, schemas = tables.read_topic(spark, small), tables.read_registry(spark, small)
    return consumer.run_batch_ingest(spark, topic, schemas, consumer.IngestOutputs(root), AS_OF)


def test_landed_rows_are_old_and_new_and_a_replay_adds_none(spark, small, folder):
    valid = consumer.valid_users(spark, small).count()
    assert valid > 0
    assert tables.read_landed(spark, folder).count() == valid + 1
    ingest(spark, small, folder)
    assert tables.read_landed(spark, folder).count() == valid + 1


def test_summary_and_health_check_see_ingested_rows(spark, small, folder):
    users = consumer.valid_users(spark, small)
    newest = users.agg(F.max(F.unix_millis("created_at"))).first()[0]
    at = dt.datetime.fromtimestamp(newest / 1000, dt.timezone.utc)
    expected = {
        r["country"]: r["count"]
        for r in users.filter(utc_date("created_at") == F.lit(at.date())).groupBy("country").count().collect()
    }
    root = fresh_dir(spark, "landing-summary")
    summary.run_daily_summary(spark, tables.read_landed(spark, folder, at.date(), at.date()), root, at.date())
    stored = sinks.read_summary_table(spark, root).collect()
    assert {r["country"]: r["user_count"] for r in stored} == expected

    soon, late = at + dt.timedelta(minutes=30), at + dt.timedelta(hours=2)
    assert landed.freshness_check_run(spark, folder, soon.strftime("%Y-%m-%d %H:%M:%S")).first()["healthy"]
    with pytest.raises(StaleDataError):
        landed.freshness_check_run(spark, folder, late.strftime("%Y-%m-%d %H:%M:%S"))


def test_a_day_reads_only_its_folders(spark, small, folder):
    day = consumer.valid_users(spark, small).select(utc_date("created_at").alias("day")).first()["day"]
    one = tables.read_landed(spark, folder, day, day)
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all(f"created_day={day}" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(outcome" in plan and "created_day#" in plan
    assert one.count() == tables.read_landed(spark, folder).filter(utc_date("created_at") == F.lit(day)).count()
