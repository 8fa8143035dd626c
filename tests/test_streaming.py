"""Streaming jobs agree with their batch forms, restart cleanly and replay idempotently."""

import collections
import glob
import os

from pyspark.sql import functions as F

from eventsieve.functions.timefmt import utc_date
from eventsieve.operators import quality, wire
from eventsieve.plans import consumer, producer, streams
from eventsieve.plans.consumer import IngestOutputs, process_batch, read_dead_letters, read_flow_counts, read_landed_batches
from eventsieve.schema import TOPIC_SCHEMA
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables
from eventsieve.streaming.ingest import read_topic_stream, run_available_now

AS_OF = "2026-09-29 00:00:00"


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_split(spark, sf001):
    assert bag(streams.stream_ingest_user_messages(spark, sf001)) == bag(consumer.valid_users(spark, sf001))


def test_second_catch_up_run_adds_nothing(spark, small):
    outputs = streams.run_stream_ingest(spark, small, AS_OF)
    first = bag(read_landed_batches(spark, outputs))
    batches = read_flow_counts(spark, outputs).count()
    run_available_now(read_topic_stream(spark, tables.stream_path(spark, small, tables.TOPIC)), outputs, as_of=AS_OF)
    assert bag(read_landed_batches(spark, outputs)) == first
    assert read_flow_counts(spark, outputs).count() == batches


def test_stream_outputs_match_batch_outputs(spark, sf001):
    outputs = streams.run_stream_ingest(spark, sf001, AS_OF)
    streamed = bag(read_dead_letters(spark, outputs).select(
        "key", F.get_json_object("value", "$.original_record").alias("r"),
        F.get_json_object("value", "$.validation_errors").alias("e")))
    batch = bag(consumer.dead_letter_envelopes(spark, sf001).select(
        "key", F.get_json_object("value", "$.original_record").alias("r"),
        F.get_json_object("value", "$.validation_errors").alias("e")))
    assert streamed == batch
    totals = read_flow_counts(spark, outputs).agg(*(F.sum(c).alias(c) for c in ("received", "undecodable", "valid", "invalid"))).first()
    flow = consumer.flow_counts(spark, sf001).first()
    assert all(totals[c] == flow[c] for c in ("received", "undecodable", "valid", "invalid"))
    quarantined = {(r["partition"], r["offset"]) for r in consumer.read_quarantine(spark, outputs).collect()}
    assert quarantined == {(r["partition"], r["offset"]) for r in consumer.undecodable_messages(spark, sf001).collect()}


def test_stream_aggregates_match_batch(spark, sf001):
    valid = consumer.valid_users(spark, sf001)
    daily = valid.groupBy(utc_date("created_at").alias("run_date"), "country").agg(F.count(F.lit(1)).alias("user_count"))
    assert bag(streams.stream_daily_country_counts(spark, sf001)) == bag(daily)
    hourly = streams.stream_hourly_valid_counts(spark, sf001)
    hour = 3_600_000_000
    per_hour = collections.Counter(r[0] // hour for r in valid.select(F.unix_micros("created_at")).collect())
    windows = hourly.select(F.unix_micros("window_start"), F.unix_micros("window_end"), "users")
    assert bag(windows) == collections.Counter((h * hour, (h + 1) * hour, n) for h, n in per_hour.items())
    assert bag(streams.stream_rule_violation_counts(spark, sf001)) == bag(consumer.rule_violation_counts(spark, sf001))


def test_replayed_batch_overwrites_its_own_output(spark, small):
    outputs = IngestOutputs(fresh_dir(spark, "replay-test"))
    topic = tables.read_topic(spark, small)
    once = process_batch(topic, 4, outputs, AS_OF)
    landed_once = bag(read_landed_batches(spark, outputs))
    again = process_batch(topic, 4, outputs, AS_OF)
    assert once == again
    assert bag(read_landed_batches(spark, outputs)) == landed_once
    assert read_dead_letters(spark, outputs).count() == once["invalid"]


def test_empty_and_undecodable_batches_land_nothing(spark):
    outputs = IngestOutputs(fresh_dir(spark, "empty-test"))
    empty = spark.createDataFrame([], TOPIC_SCHEMA)
    assert process_batch(empty, 0, outputs, AS_OF)["received"] == 0
    assert not sinks.path_exists(spark, outputs.root)
    # Undecodable values, made up for the test.
    junk = spark.createDataFrame([(None, b"\x00\x01", "t", 0, 1, None, 0), (b"k", None, "t", 0, 2, None, 0)], TOPIC_SCHEMA)
    counts = process_batch(junk, 1, outputs, AS_OF)
    assert counts["undecodable"] == 2 and counts["decoded"] == 0
    assert read_landed_batches(spark, outputs).count() == 0
    assert not sinks.path_exists(spark, outputs.dead_letters)
    assert consumer.read_quarantine(spark, outputs).count() == 2


def test_restart_resumes_and_replays_an_uncommitted_batch(spark, sf001):
    root = fresh_dir(spark, "restart-test")
    landing = os.path.join(root, "landing")
    topic = tables.read_topic(spark, sf001)
    topic.filter(F.col("partition") < 6).repartition(2).write.parquet(landing)
    outputs = IngestOutputs(os.path.join(root, "out"))
    run_available_now(read_topic_stream(spark, landing, max_files_per_trigger=1), outputs, as_of=AS_OF)
    commits = sorted(glob.glob(os.path.join(outputs.checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) == 2
    # Simulate a crash after the last batch wrote its files but before it committed.
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    topic.filter(F.col("partition") >= 6).repartition(2).write.mode("append").parquet(landing)
    run_available_now(read_topic_stream(spark, landing, max_files_per_trigger=1), outputs, as_of=AS_OF)
    assert bag(read_landed_batches(spark, outputs)) == bag(consumer.valid_users(spark, sf001))
    assert read_flow_counts(spark, outputs).agg(F.sum("received")).first()[0] == topic.count()


def test_default_as_of_is_fixed_per_batch(spark, small):
    outputs = IngestOutputs(fresh_dir(spark, "clock-test"))
    run_available_now(read_topic_stream(spark, tables.stream_path(spark, small, tables.TOPIC)), outputs)
    counts = read_flow_counts(spark, outputs).first()
    assert counts["received"] == counts["undecodable"] + counts["valid"] + counts["invalid"]
    assert read_landed_batches(spark, outputs).count() == counts["valid"]
    assert read_dead_letters(spark, outputs).count() == counts["invalid"]


def test_stream_publish_restart_publishes_each_response_once(spark, small):
    streamed = streams.stream_publish_user_responses(spark, small).collect()
    batch = producer.publish_flow_counts(spark, small).first()
    assert len(streamed) == batch["published"]
    decoded = spark.createDataFrame([(m["value"],) for m in streamed], "value binary")
    events = wire.decoded_events(decoded)
    assert events.count() == batch["published"]
    assert events.select("id").distinct().count() == batch["published"]
    rules = quality.user_rules(AS_OF)
    assert quality.valid_only(events, rules).count() <= batch["published"]


def test_rerun_without_invalid_rows_leaves_no_dead_letters(spark, small, tmp_path):
    outputs = consumer.IngestOutputs(str(tmp_path))
    topic = tables.read_topic(spark, small)
    first = consumer.process_batch(topic, 0, outputs, "2026-09-29 00:00:00")
    assert first["invalid"] and consumer.read_dead_letters(spark, outputs).count() == first["invalid"]
    clean = topic.where("value is null")
    assert consumer.process_batch(clean, 0, outputs, "2026-09-29 00:00:00")["invalid"] == 0
    assert consumer.read_dead_letters(spark, outputs).count() == 0
