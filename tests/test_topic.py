"""Decode-based jobs over whole topic tables, checked against plain Python.

Every expected value is computed from the raw Parquet rows with the plain
decoder in ``plain_avro`` and Python versions of the rules, sharing no code
with the Spark jobs.
"""

import collections
import datetime as dt
import json

import duckdb
import pytest

import plain_avro
import plain_rules
from datasets import table_dirs
from eventsieve.plans import consumer, topic

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 9, 29, tzinfo=UTC)
LABELS = ["missing_id", "invalid_email", "missing_username", "missing_country", "registered_date_in_future"]


def errors(rec):
    return plain_rules.errors(rec, AS_OF)


def utc(ts):
    return None if ts is None else ts.astimezone(UTC)


def millis(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module", params=table_dirs())
def plain(request):
    path = f"{request.param}/topic_messages.parquet"
    rows = duckdb.sql(
        f"SELECT partition, \"offset\", \"timestamp\", key, value FROM read_parquet('{path}')"
    ).fetchall()
    out = []
    for part, off, ts, key, value in rows:
        rec = plain_avro.decode(value)
        out.append(dict(partition=part, offset=off, timestamp=utc(ts), key=key, value=value, rec=rec,
                        errors=None if rec is None else errors(rec)))
    return request.param, out


def rec_of(row):
    return tuple(row[n] for n in ("id", "first_name", "last_name", "gender", "email", "username", "country",
                                  "post_code", "phone", "picture_url")) + (utc(row["registered_date"]), utc(row["created_at"]))


def test_decode_and_undecodable_cover_every_message(spark, plain):
    tables_dir, rows = plain
    got = collections.Counter(rec_of(r) for r in consumer.decode_user_messages(spark, tables_dir).collect())
    assert got == collections.Counter(r["rec"] for r in rows if r["rec"] is not None)
    bad = {(r["partition"], r["offset"]) for r in consumer.undecodable_messages(spark, tables_dir).collect()}
    assert bad == {(r["partition"], r["offset"]) for r in rows if r["rec"] is None}


def test_flow_counts(spark, plain):
    tables_dir, rows = plain
    got = consumer.flow_counts(spark, tables_dir).first().asDict()
    decoded = [r for r in rows if r["rec"] is not None]
    valid = sum(1 for r in decoded if not r["errors"])
    assert got == {"received": len(rows), "undecodable": len(rows) - len(decoded), "decoded": len(decoded),
                   "valid": valid, "invalid": len(decoded) - valid}
    hourly = consumer.flow_counts_by_hour(spark, tables_dir).collect()
    assert sum(h["received"] for h in hourly) == len(rows)
    assert all(h["received"] == h["undecodable"] + h["valid"] + h["invalid"] for h in hourly)


def test_annotation_and_rule_counts(spark, plain):
    tables_dir, rows = plain
    got = {(r["partition"], r["offset"]): list(r["validation_errors"])
           for r in consumer.annotate_validation_errors(spark, tables_dir).collect()}
    assert got == {(r["partition"], r["offset"]): r["errors"] for r in rows if r["rec"] is not None}
    counts = {r["label"]: r["failures"] for r in consumer.rule_violation_counts(spark, tables_dir).collect()}
    assert counts == {lab: sum(lab in (r["errors"] or []) for r in rows) for lab in LABELS}
    combos = {r["errors"]: r["messages"] for r in consumer.error_combination_counts(spark, tables_dir).collect()}
    assert combos == dict(collections.Counter(",".join(r["errors"]) for r in rows if r["errors"]))


def test_valid_invalid_split(spark, plain):
    tables_dir, rows = plain
    valid = collections.Counter(rec_of(r) for r in consumer.valid_users(spark, tables_dir).collect())
    invalid = collections.Counter(rec_of(r) for r in consumer.invalid_users(spark, tables_dir).collect())
    assert valid == collections.Counter(r["rec"] for r in rows if r["errors"] == [])
    assert invalid == collections.Counter(r["rec"] for r in rows if r["errors"])


def test_per_day_and_country_breakdowns(spark, plain):
    tables_dir, rows = plain
    decoded = [r for r in rows if r["rec"] is not None]
    by_day = collections.defaultdict(lambda: [0, 0])
    fail_day = collections.Counter()
    by_country = collections.Counter()
    fail_country = collections.Counter()
    for r in decoded:
        day = r["rec"][11].date()
        by_day[day][1 if r["errors"] else 0] += 1
        by_country[r["rec"][6]] += 1
        for lab in r["errors"]:
            fail_day[(day, lab)] += 1
            fail_country[(r["rec"][6], lab)] += 1
    got = {r["day"]: (r["valid"], r["invalid"], r["invalid_share"])
           for r in consumer.validation_outcomes_by_day(spark, tables_dir).collect()}
    assert got == {d: (v, i, pytest.approx(i / (v + i))) for d, (v, i) in by_day.items()}
    got = {(r["day"], r["label"]): r["failures"] for r in consumer.rule_failures_by_day(spark, tables_dir).collect()}
    assert got == dict(fail_day)
    got = {(r["country"], r["label"]): (r["failures"], r["messages"])
           for r in consumer.rule_failures_by_country(spark, tables_dir).collect()}
    assert got == {k: (v, by_country[k[0]]) for k, v in fail_country.items()}


def test_key_mismatches_and_partitions(spark, plain):
    tables_dir, rows = plain
    got = {(r["partition"], r["offset"]) for r in topic.key_id_mismatches(spark, tables_dir).collect()}
    assert got == {(r["partition"], r["offset"]) for r in rows
                   if r["rec"] is not None and (r["key"] is None or bytes(r["key"]) != r["rec"][0].encode())}
    parts = {r["partition"]: (r["messages"], r["tombstones"], r["undecodable"])
             for r in topic.undecodable_by_partition(spark, tables_dir).collect()}
    expected = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        e = expected[r["partition"]]
        e[0] += 1
        e[1] += r["value"] is None
        e[2] += r["rec"] is None
    assert parts == {k: tuple(v) for k, v in expected.items()}


def test_lag_by_day_and_late_days(spark, plain):
    tables_dir, rows = plain
    lags = collections.defaultdict(list)
    late = collections.defaultdict(list)
    for r in rows:
        if r["rec"] is None:
            continue
        created = r["rec"][11]
        lag = millis(r["timestamp"]) - millis(created)
        lags[created.date()].append(lag)
        if r["timestamp"].date() > created.date():
            late[created.date()].append(lag)
    got = {r["day"]: (r["messages"], r["min_lag_ms"], r["max_lag_ms"], r["avg_lag_ms"], r["late_messages"])
           for r in topic.ingest_lag_stats_by_day(spark, tables_dir).collect()}
    assert got == {d: (len(v), min(v), max(v), pytest.approx(sum(v) / len(v)), sum(x > 3_600_000 for x in v))
                   for d, v in lags.items()}
    got = {r["day"]: (r["late_messages"], r["max_delay_ms"]) for r in topic.late_arrival_days(spark, tables_dir).collect()}
    assert got == {d: (len(v), max(v)) for d, v in late.items()}
    every = sorted(x for v in lags.values() for x in v)
    q = topic.approx_ingest_lag_quantiles(spark, tables_dir).first()
    n = len(every)
    for value, p in ((q["p50_ms"], 0.5), (q["p95_ms"], 0.95), (q["p99_ms"], 0.99)):
        assert value in every
        lo, hi = every.index(value), n - 1 - every[::-1].index(value)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_approx_distinct_within_five_percent(spark, plain):
    tables_dir, rows = plain
    exact = collections.defaultdict(set)
    for r in rows:
        if r["errors"] == []:
            exact[r["rec"][6]].add(r["rec"][0])
    got = {r["country"]: r["approx_users"] for r in consumer.approx_distinct_users_by_country(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(ids)) <= 0.05 * len(ids) for c, ids in exact.items())


def test_dead_letter_envelopes(spark, plain):
    tables_dir, rows = plain
    got = collections.Counter()
    for r in consumer.dead_letter_envelopes(spark, tables_dir, batch_id=3).collect():
        v = json.loads(r["value"])
        got[(r["key"], tuple(sorted(v["original_record"].items())), tuple(v["validation_errors"]), v["batch_id"])] += 1
    names = ["id", "first_name", "last_name", "gender", "email", "username", "country", "post_code", "phone",
             "picture_url", "registered_date", "created_at"]
    expected = collections.Counter()
    for r in rows:
        if r["errors"]:
            text = [str(x) if not isinstance(x, dt.datetime) else str(x.replace(tzinfo=None)) for x in r["rec"]]
            expected[(r["rec"][0], tuple(sorted(zip(names, text))), tuple(r["errors"]), 3)] += 1
    assert got == expected


def test_topic_against_table_by_day(spark, plain):
    tables_dir, rows = plain
    topic_days = collections.Counter(r["rec"][11].date() for r in rows if r["errors"] == [])
    landed = duckdb.sql(
        f"SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM read_parquet('{tables_dir}/created_users.parquet') "
        "WHERE created_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    landed_days = dict(landed)
    expected = {d: (topic_days.get(d, 0), landed_days.get(d, 0)) for d in set(topic_days) | set(landed_days)}
    got = {r["day"]: (r["topic_valid"], r["landed"]) for r in topic.topic_vs_table_by_day(spark, tables_dir).collect()}
    assert got == expected
    assert all(r["difference"] == r["landed"] - r["topic_valid"] for r in topic.topic_vs_table_by_day(spark, tables_dir).collect())


def test_undecodable_reasons(spark, plain):
    tables_dir, rows = plain
    got = {r["reason"]: r["messages"] for r in topic.undecodable_reasons(spark, tables_dir).collect()}
    expected = collections.Counter(plain_avro.failure(r["value"]) for r in rows if r["rec"] is None)
    assert got == dict(expected)
    assert all(plain_avro.failure(r["value"]) == "decoded" for r in rows if r["rec"] is not None)
