"""Producer jobs: publish round trip, encoding of landed rows, end-to-end counts."""

import collections
import datetime as dt
import re

import duckdb
import pytest

import plain_avro
import plain_rules
from datasets import table_dirs
from plain_json import plain_record
from eventsieve.plans import producer
from eventsieve.session import fresh_dir
from eventsieve.sources import tables

UTC = dt.timezone.utc
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def floor_ms(ts):
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def complete_records(tables_dir):
    """(ten fields, created_at) for every response a plain reader finds complete."""
    rows = duckdb.sql(f"SELECT fetched_at, body FROM read_parquet('{tables_dir}/user_responses.parquet')").fetchall()
    out = collections.Counter()
    for fetched, body in rows:
        rec = plain_record(body)
        if rec is not None and all(v is not None for v in rec):
            out[rec[:9] + (floor_ms(rec[9]), floor_ms(fetched.astimezone(UTC)))] += 1
    return out


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_publish_round_trip(spark, tables_dir):
    messages = producer.publish_user_responses(spark, tables_dir).collect()
    decoded = [plain_avro.decode(bytes(m["value"])) for m in messages]
    assert all(d is not None for d in decoded)
    assert all(bytes(m["value"])[:5] == b"\x00\x00\x00\x00\x03" for m in messages)
    assert all(bytes(m["key"]) == d[0].encode() for m, d in zip(messages, decoded))
    ids = [d[0] for d in decoded]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)
    assert collections.Counter(d[1:] for d in decoded) == complete_records(tables_dir)


def test_publish_counts(spark, sf001):
    counts = producer.publish(tables.read_responses(spark, sf001), 3, fresh_dir(spark, "publish-test"))
    flow = producer.publish_flow_counts(spark, sf001).first().asDict()
    assert counts == flow
    assert flow["published"] == sum(complete_records(sf001).values())
    assert flow["responses"] == flow["published"] + flow["rejected"]


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_encode_landed_rows(spark, tables_dir):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/created_users.parquet')").fetchall()
    expected = collections.Counter()
    for r in rows:
        if all(v is not None for v in r):
            rec = tuple(r[:10]) + tuple(floor_ms(t.astimezone(UTC)) for t in r[10:])
            expected[(rec[0].encode(), plain_avro.encode(rec, schema_id=1))] += 1
    got = collections.Counter((bytes(m["key"]), bytes(m["value"])) for m in producer.encode_user_events(spark, tables_dir).collect())
    assert got == expected


def test_end_to_end_counts(spark, sf001):
    as_of = dt.datetime(2026, 9, 29, tzinfo=UTC)
    expected = collections.Counter()
    for rec, n in complete_records(sf001).items():
        ok = plain_rules.email_ok(rec[3]) and rec[4] != "" and rec[5] != "" and not rec[9] > as_of
        if ok:
            expected[(rec[10].date(), rec[5])] += n
    got = {(r["run_date"], r["country"]): r["user_count"] for r in producer.end_to_end_daily_counts(spark, sf001).collect()}
    assert got == dict(expected)
