"""Results are the same whatever the session time zone: every day, hour and text is UTC."""

import collections

from pyspark.sql import functions as F

from eventsieve.functions import timefmt
from eventsieve.plans import consumer, landed, streams


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def jobs(spark, tables_dir):
    return {
        "dead_letters": bag(consumer.dead_letter_envelopes(spark, tables_dir)),
        "by_day": bag(consumer.rule_failures_by_day(spark, tables_dir)),
        "by_hour": bag(consumer.flow_counts_by_hour(spark, tables_dir)),
        "day_counts": bag(landed.daily_country_counts_for_day(spark, tables_dir)),
        "history": bag(landed.hourly_freshness_history(spark, tables_dir)),
        "windows": bag(streams.stream_hourly_valid_counts(spark, tables_dir)),
    }


def test_session_time_zone_does_not_change_results(spark, small):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = jobs(spark, small)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = jobs(spark, small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_instants_of_a_repeated_hour_keep_their_utc_text(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    seconds = {1793511000: "2026-11-01 05:30:00", 1793514600: "2026-11-01 06:30:00", 1773038700: "2026-03-09 06:45:00"}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(s,) for s in seconds], "s long")
        texts = rows.select("s", timefmt.python_text(F.timestamp_seconds("s")), timefmt.python_text(F.timestamp_micros(F.col("s") * 1_000_000 + 120)))
        got = texts.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r[0]: r[1] for r in got} == seconds
    assert {r[0]: r[2] for r in got} == {s: f"{t}.000120" for s, t in seconds.items()}
