"""Jobs on the consumer's read log, retries and repeated runs, against plain computations over whole tables."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from eventsieve.operators import coverage, quality, wire
from eventsieve.plans import consumer, recovery, streams, summary
from eventsieve.plans.consumer import IngestOutputs
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables
from eventsieve.streaming.ingest import read_topic_stream, run_available_now

AS_OF = "2026-09-29 00:00:00"
HOUR = 3_600_000_000


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


class Topic:
    """All messages of a folder with their event if valid, and the reads that cover them."""

    def __init__(self, spark, folder):
        topic = tables.read_topic(spark, folder)
        decoded = quality.annotate(wire.decoded_events(topic, keep=("partition", "offset")), quality.user_rules(AS_OF))
        events = {(r["partition"], r["offset"]): r for r in decoded.collect()}
        self.valid = {k: r for k, r in events.items() if not r["validation_errors"]}
        log = tables.read_batch_log(spark, folder).withColumn("at", F.unix_micros("written_at")).collect()
        self.last_write = max(r["at"] for r in log)
        self.times, self.reads = {}, {}
        for r in topic.select("partition", "offset", F.unix_micros("timestamp").alias("at")).distinct().collect():
            key = r["partition"], r["offset"]
            self.times[key] = r["at"]
            self.reads[key] = [b for b in log if b["partition"] == key[0] and b["from_offset"] <= key[1] < b["until_offset"]]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def topic(request, spark):
    folder = data_dir(request.param)
    return folder, Topic(spark, folder)


def test_backfill_lands_exactly_the_valid_skipped_messages(spark, topic):
    folder, known = topic
    expected = collections.Counter(r["id"] for k, r in known.valid.items() if not known.reads[k])
    assert collections.Counter(r["id"] for r in recovery.backfill_skipped_messages(spark, folder).collect()) == expected


def test_replay_audit_counts_every_landing(spark, topic):
    folder, known = topic
    expected = {
        (*k, r["id"], len(known.reads[k]), tuple(sorted({b["batch_id"] for b in known.reads[k]})))
        for k, r in known.valid.items()
        if len(known.reads[k]) > 1
    }
    got = recovery.consumer_replay_audit(spark, folder).collect()
    assert {(*r[:4], tuple(r[4])) for r in got} == expected and len(got) == len(expected)


def test_backlog_counts_waiting_messages_at_every_hour(spark, topic):
    folder, known = topic
    got = {r[0] // HOUR: r[1] for r in recovery.consumer_backlog_by_hour(spark, folder).select(F.unix_micros("check_time"), "waiting").collect()}
    first, last = -(-min(known.times.values()) // HOUR), known.last_write // HOUR
    assert sorted(got) == list(range(first, last + 1))
    read = [(at, min(b["at"] for b in known.reads[k])) for k, at in known.times.items() if known.reads[k]]
    for hour in [*range(first, last + 1, 37), last]:
        assert got[hour] == sum(at <= hour * HOUR < seen for at, seen in read)


def test_completeness_splits_valid_messages_by_their_landing(spark, topic):
    folder, known = topic
    expected = collections.defaultdict(lambda: [0, 0, 0])
    for key, r in known.valid.items():
        day = r["created_at"].date()
        midnight = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 10**6 + 24 * HOUR
        landed = min((b["at"] for b in known.reads[key]), default=None)
        expected[day, r["country"]][2 if landed is None else int(landed > midnight)] += 1
    got = recovery.daily_run_completeness(spark, folder).collect()
    assert {(r[0], r[1]): list(r)[2:] for r in got} == expected


def test_overlapping_and_endless_reads_cover_each_offset_they_span(spark):
    messages = spark.createDataFrame([(0, o) for o in (0, 255, 256, 1000, 5000)] + [(1, 7)], "partition int, offset long")
    at = dt.datetime(2026, 7, 1)
    log = [(1, 0, 0, 256, at), (2, 0, 255, 1001, at), (3, 0, 0, 2**62, at), (4, 0, 300, 300, at), (5, 2, 0, 99, at)]
    read_log = spark.createDataFrame(log, "batch_id long, partition int, from_offset long, until_offset long, written_at timestamp")
    got = {(r[0], r[1]): sorted(b["batch_id"] for b in r["reads"]) for r in coverage.with_reads(messages, read_log).collect()}
    assert got == {(0, 0): [1, 3], (0, 255): [1, 2, 3], (0, 256): [2, 3], (0, 1000): [2, 3], (0, 5000): [3], (1, 7): []}
    assert coverage.with_reads(messages, read_log.limit(0)).where("size(reads) = 0").count() == 6


def test_ingests_add_up_and_replays_add_nothing(spark, small):
    topic, schemas = tables.read_topic(spark, small), tables.read_registry(spark, small)
    outputs = IngestOutputs(fresh_dir(spark, "two-halves"))
    valid = bag(consumer.valid_users(spark, small))
    even, odd = topic.where("offset % 2 = 0"), topic.where("offset % 2 = 1")
    first = consumer.run_batch_ingest(spark, even, schemas, outputs, AS_OF)
    second = consumer.run_batch_ingest(spark, odd, schemas, outputs, AS_OF)
    assert bag(consumer.read_landed_batches(spark, outputs)) == valid
    assert consumer.run_batch_ingest(spark, even, schemas, outputs, AS_OF) == first
    assert consumer.run_batch_ingest(spark, odd, schemas, outputs, AS_OF) == second
    # A snapshot that holds both halves, and a stream with its own batch numbers, find nothing new either.
    assert consumer.run_batch_ingest(spark, topic, schemas, outputs, AS_OF)["received"] == 0
    run_available_now(read_topic_stream(spark, tables.stream_path(spark, small, tables.TOPIC)), outputs, as_of=AS_OF)
    assert bag(consumer.read_landed_batches(spark, outputs)) == valid
    assert consumer.read_dead_letters(spark, outputs).count() == first["invalid"] + second["invalid"]


def test_a_stream_continues_what_a_batch_run_landed(spark, small, tmp_path):
    outputs = IngestOutputs(str(tmp_path / "shared"))
    topic = tables.read_topic(spark, small)
    consumer.ingest_once(topic.where("partition < 4"), outputs, AS_OF)
    run_available_now(read_topic_stream(spark, tables.stream_path(spark, small, tables.TOPIC)), outputs, as_of=AS_OF)
    assert bag(consumer.read_landed_batches(spark, outputs)) == bag(consumer.valid_users(spark, small))


def test_retried_letters_land_once_and_equal_their_messages(spark, sf001):
    outputs = IngestOutputs(fresh_dir(spark, "retry-test"))
    counts = consumer.ingest_once(tables.read_topic(spark, sf001), outputs, AS_OF)
    before = bag(consumer.read_landed_batches(spark, outputs))
    assert consumer.retry_dead_letters(spark, outputs, AS_OF) == 0
    assert consumer.read_dead_letters(spark, outputs).count() == counts["invalid"]
    later = "2028-01-01 00:00:00"
    landed = consumer.retry_dead_letters(spark, outputs, later)
    assert landed > 0
    assert bag(consumer.read_landed_batches(spark, outputs)) == bag(consumer.valid_users(spark, sf001, later))
    assert bag(consumer.read_landed_batches(spark, outputs)) - before == bag(recovery.redrive_dead_letters(spark, sf001, retry_as_of=later))
    assert consumer.read_dead_letters(spark, outputs).count() == counts["invalid"] - landed
    assert consumer.retry_dead_letters(spark, outputs, later) == 0


def test_scheduled_runs_read_each_message_once(spark, small):
    log = recovery.scheduled_ingest_runs(spark, small).collect()
    flow, before = consumer.flow_counts(spark, small).first(), tables.read_landed(spark, small).count()
    assert [r["run"] for r in log] == [1, 2, 3]
    assert all(sum(r[c] for r in log) == flow[c] for c in ("received", "undecodable", "valid", "invalid"))
    assert [r["table_rows"] for r in log] == [before + sum(r["valid"] for r in log[:i]) for i in (1, 2, 3)]


def test_ingest_recounts_only_the_days_it_touched(spark, topic):
    folder, known = topic
    new = [(r["created_at"].date(), r["country"]) for r in known.valid.values()]
    days = {day for day, _ in new}
    old = [(r[0], r[1]) for r in tables.read_landed(spark, folder).select(F.to_date("created_at"), "country").collect()]
    expected = collections.Counter(row for row in new + old if row[0] in days)
    stored = {(r[0], r[1]): r[2] for r in tables.read_summary(spark, folder).collect() if r[0] not in days}
    got = summary.ingest_and_summarize(spark, folder).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {**stored, **expected} and len(got) == len(stored) + len(expected)


def test_emptied_days_leave_no_rows_and_other_days_alone(spark):
    root = fresh_dir(spark, "emptied-days")
    days = [dt.date(2026, 7, d) for d in range(1, 6)]
    rows = spark.createDataFrame([(d, "Peru", 2) for d in days], "run_date date, country string, user_count long")
    sinks.write_summary(rows, root)
    changed = spark.createDataFrame([(days[1], None, 5), (days[4], "Chad", 9)], rows.schema)
    sinks.replace_days(spark, changed, root, days[:3])
    expected = [(days[1], None, 5), (days[3], "Peru", 2), (days[4], "Peru", 2)]
    assert sorted(map(tuple, sinks.read_summary_table(spark, root).collect())) == expected


def test_archive_and_current_users_match_the_topic(spark, topic):
    folder, known = topic
    got = streams.stream_archive_topic(spark, folder)
    assert got.agg(F.sum("messages")).first()[0] == tables.read_topic(spark, folder).count()
    latest = {}
    for key, r in known.valid.items():
        order = r["created_at"], known.times[key], *key
        if r["id"] not in latest or latest[r["id"]][0] < order:
            latest[r["id"]] = order, tuple(r)[2:14]
    assert bag(streams.stream_current_users(spark, folder)) == collections.Counter(row for _, row in latest.values())
