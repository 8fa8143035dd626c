"""Daily summary table semantics: replace one day, empty a day, backfill, repair."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from eventsieve.plans import landed as landed_jobs
from eventsieve.plans import summary, topic
from eventsieve.schema import EVENT_FIELDS
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks

UTC = dt.timezone.utc
SCHEMA = ", ".join(f"{n} string" for n in EVENT_FIELDS[:10]) + ", registered_date timestamp, created_at timestamp"


def landed(spark, rows):
    """Landed users from (country, created_at) pairs; other fields are filler made up for the test."""
    full = [("u%d" % i, "F", "L", "x", "a@b.co", "u", c, "1", "5", "p", None, t) for i, (c, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def _order(row):
    return tuple((v is not None, v) for v in row)


def table(spark, root):
    rows = [(r["run_date"], r["country"], r["user_count"]) for r in sinks.read_summary_table(spark, root).collect()]
    return sorted(rows, key=_order)


def at(day, h=12, m=0, s=0, us=0):
    return dt.datetime(2026, 8, day, h, m, s, us, tzinfo=UTC)


def test_daily_run_replaces_only_its_day(spark):
    root = fresh_dir(spark, "summary-test")
    d15, d16 = dt.date(2026, 8, 15), dt.date(2026, 8, 16)
    first = landed(spark, [("NO", at(15)), ("NO", at(15)), ("SE", at(15, 23, 59, 59, 999000)), ("NO", at(16, 0)), (None, at(16))])
    assert summary.run_daily_summary(spark, first, root, d15) == 2
    assert summary.run_daily_summary(spark, first, root, d16) == 2
    before = table(spark, root)
    assert before == [(d15, "NO", 2), (d15, "SE", 1), (d16, None, 1), (d16, "NO", 1)]
    summary.run_daily_summary(spark, first, root, d15)
    assert table(spark, root) == before

    second = landed(spark, [("NO", at(15))])
    assert summary.run_daily_summary(spark, second, root, d15) == 1
    assert table(spark, root) == [(d15, "NO", 1), (d16, None, 1), (d16, "NO", 1)]

    empty = landed(spark, [])
    assert summary.run_daily_summary(spark, empty, root, d15) == 0
    assert table(spark, root) == [(d16, None, 1), (d16, "NO", 1)]


def test_backfill_equals_daily_runs_and_keeps_outside_days(spark):
    rows = landed(spark, [("NO", at(d, h)) for d in (10, 11, 13) for h in (1, 5)] + [("DK", at(12))])
    outside = dt.date(2026, 8, 20)
    seeded = spark.createDataFrame(
        [(outside, "NO", 9), (dt.date(2026, 8, 14), "XX", 4), (dt.date(2026, 8, 10), "NO", 1)],
        "run_date date, country string, user_count long",
    )
    by_backfill = fresh_dir(spark, "backfill-test")
    sinks.write_summary(seeded, by_backfill)
    summary.backfill(spark, rows, by_backfill, "2026-08-10", "2026-08-14")
    by_days = fresh_dir(spark, "daily-test")
    sinks.write_summary(seeded, by_days)
    for day in range(14, 9, -1):
        summary.run_daily_summary(spark, rows, by_days, dt.date(2026, 8, day))
    assert table(spark, by_backfill) == table(spark, by_days)
    assert (outside, "NO", 9) in table(spark, by_backfill)
    assert not [r for r in table(spark, by_backfill) if r[0] == dt.date(2026, 8, 14)]


def test_repair_touches_only_drifted_days(spark):
    rows = landed(spark, [("NO", at(10)), ("NO", at(11)), ("SE", at(11))])
    stored = spark.createDataFrame(
        [(dt.date(2026, 8, 10), "NO", 1), (dt.date(2026, 8, 11), "NO", 5), (dt.date(2026, 8, 12), "DK", 2)],
        "run_date date, country string, user_count long",
    )
    root = fresh_dir(spark, "repair-test")
    sinks.write_summary(stored, root)
    drift = sorted((tuple(r) for r in summary.drift(rows, sinks.read_summary_table(spark, root)).collect()), key=_order)
    assert drift == [
        (dt.date(2026, 8, 11), "NO", 5, 1),
        (dt.date(2026, 8, 11), "SE", None, 1),
        (dt.date(2026, 8, 12), "DK", 2, None),
    ]
    assert summary.repair(spark, rows, root) == [dt.date(2026, 8, 11), dt.date(2026, 8, 12)]
    assert table(spark, root) == [(dt.date(2026, 8, 10), "NO", 1), (dt.date(2026, 8, 11), "NO", 1), (dt.date(2026, 8, 11), "SE", 1)]
    assert summary.repair(spark, rows, root) == []


def test_day_counts_sum_to_the_days_rows(spark, sf001):
    for day in ("2026-07-01", "2026-08-15", "2026-09-27"):
        counts = landed_jobs.daily_country_counts_for_day(spark, sf001, day)
        total = counts.agg(F.sum("user_count")).first()[0] or 0
        assert total == landed_jobs.users_created_on_day(spark, sf001, day).count()


def test_rerun_plan_joins_the_three_signals(spark, sf001):
    plan = {r["day"]: (r["late_messages"], r["drifted_rows"], r["never_run"])
            for r in summary.summary_rerun_plan(spark, sf001).collect()}
    late = {r["day"]: r["late_messages"] for r in topic.late_arrival_days(spark, sf001).collect()}
    drifted = collections.Counter(r["run_date"] for r in summary.summary_drift(spark, sf001).collect())
    missing = {r["day"] for r in summary.missing_summary_days(spark, sf001).collect()}
    days = set(late) | set(drifted) | missing
    assert plan == {d: (late.get(d, 0), drifted.get(d, 0), d in missing) for d in days}
