"""Raw response parsing, the schema gate, rejects, stamping and producer counts."""

import collections
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from datasets import table_dirs
from plain_json import plain_record
from eventsieve.operators import normalize
from eventsieve.schema import RECORD_FIELDS
from eventsieve.sources import tables

UTC = dt.timezone.utc
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def result(**changes):
    """One signup result; every value here, the password included, is made up for the test."""
    base = {
        "gender": "female", "name": {"title": "Ms", "first": "Ann", "last": "Lee"}, "email": "ann@x.io",
        "login": {"username": "ann1", "password": "made-up"}, "location": {"country": "Norway", "postcode": "0150"},
        "phone": "555", "picture": {"medium": "https://img.example.net/a.jpg"},
        "registered": {"date": "2007-07-09T05:51:59.123Z"},
    }
    base.update(changes)
    return base


def responses(spark, bodies):
    rows = [(i, dt.datetime(2026, 7, 1, 0, 0, 0, 123456, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, fetched_at timestamp, body string")


def normalized(spark, bodies):
    got = normalize.normalize_users(responses(spark, bodies)).orderBy("response_id").collect()
    return {r["response_id"]: r for r in got}


def test_first_result_only_and_postcode_text(spark):
    # Signup responses below are made up for the test.
    bodies = [
        json.dumps({"results": [result(), result(email="second@x.io")]}),
        json.dumps({"results": [result(location={"country": "NO", "postcode": 1234})]}),
        "  \n" + json.dumps({"results": [result()]}, ensure_ascii=True) + "\t ",
        json.dumps({"results": [result(name={"first": "Zoë", "last": "Ωμέγα"})]}, ensure_ascii=False),
    ]
    got = normalized(spark, bodies)
    assert got[0]["email"] == "ann@x.io"
    assert got[1]["post_code"] == "1234"
    assert got[2]["post_code"] == "0150"
    assert (got[3]["first_name"], got[3]["last_name"]) == ("Zoë", "Ωμέγα")


def test_offsets_are_applied(spark):
    bodies = [json.dumps({"results": [result(registered={"date": "2007-07-09T05:51:59+02:00"})]})]
    ts = normalized(spark, bodies)[0]["registered_date"]
    assert ts.astimezone(UTC) == dt.datetime(2007, 7, 9, 3, 51, 59, tzinfo=UTC)


def test_responses_without_a_record(spark):
    # Damaged documents, made up for the test.
    bodies = [None, "", "   ", '{"results": [', '{"error": "rate limited"}', '{"results": []}', '{"results": null}']
    assert normalized(spark, bodies) == {}


def test_gate_and_rejects_partition_the_input(spark):
    # Incomplete records, made up for the test.
    bodies = [
        json.dumps({"results": [result()]}),
        json.dumps({"results": [result(location={"country": "NO", "postcode": None})]}),
        json.dumps({"results": [result(registered={"date": "not-a-date"})]}),
        json.dumps({"results": [{k: v for k, v in result().items() if k != "phone"}]}),
        json.dumps({"results": [result(email=None)]}),
        json.dumps({"results": [result(email="")]}),
        "{broken",
    ]
    accepted, rejected = normalize.split_complete(responses(spark, bodies))
    assert sorted(r["response_id"] for r in accepted.collect()) == [0, 5]
    assert sorted(r["response_id"] for r in rejected.collect()) == [1, 2, 3, 4, 6]
    counts = normalize.publish_counts(responses(spark, bodies)).first().asDict()
    assert counts == {"responses": 7, "published": 2, "rejected": 5}


def test_stamp(spark):
    accepted, _ = normalize.split_complete(responses(spark, [json.dumps({"results": [result()]})] * 50))
    rows = normalize.stamp(accepted).collect()
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == 50 and all(UUID4.match(i) for i in ids)
    assert {r["created_at"].astimezone(UTC) for r in rows} == {dt.datetime(2026, 7, 1, 0, 0, 0, 123000, tzinfo=UTC)}


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_whole_table_matches_plain_json_reader(spark, tables_dir):
    raw = tables.read_responses(spark, tables_dir).select("response_id", "body").collect()
    expected = collections.Counter()
    for r in raw:
        rec = plain_record(r["body"])
        if rec is not None:
            expected[(r["response_id"],) + rec] += 1
    got = collections.Counter()
    for r in normalize.normalize_users(tables.read_responses(spark, tables_dir)).collect():
        values = tuple(r[n] for n in RECORD_FIELDS)
        ts = values[-1].astimezone(UTC) if values[-1] is not None else None
        got[(r["response_id"],) + values[:-1] + (ts,)] += 1
    assert got == expected


def test_only_well_formed_bodies_count_and_only_their_first_result(spark):
    """Invented bodies: what a strict JSON reader takes or refuses."""
    good = '{"name": {"first": "Ann"}, "registered": {"date": "%s"}}'
    one = '{"results": [' + good % "2007-07-09T05:51:59Z" + "%s]}"
    bodies = {
        one % "": True,
        one % ', "zz"': True,
        one % "" + "xyz": False,
        one % "" + "]": False,
        one % "" + "] junk": False,
        one % "" + ', {"end": 1}]': False,
        one % "" + ', {"end": 1}': False,
        one % "" + one % "": False,
        one % "" + ", " + one % "": False,
        (one % "").replace('"', "'"): False,
        '{"results": ["zz"]}': False,
        '{"results": []}': False,
        "  " + one % "" + "\n": True,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    parsed = normalize.parse_responses(rows, keep=("body",)).select("body", "has_record", "first_name").collect()
    assert {r.body: r.has_record for r in parsed} == bodies
    assert all((r.first_name == "Ann") == r.has_record for r in parsed)


def test_dates_must_be_iso_instants(spark):
    dates = {
        "2007-07-09T05:51:59Z": 1183960319,
        "20070709T055159Z": 1183960319,
        "2007-07-09T07:51:59+02:00": 1183960319,
        "2007-07-09": 1183939200,
        "20070709": 1183939200,
        "2007-07-09T05:51:59+02": 1183953119,
        "2007-07-09T05": 1183957200,
        "20070709T0551Z": 1183960260,
        "2007-07-09T05:51:59,123456789Z": 1183960319,
        "2007-07-09 05:51": 1183960260,
        "2007-0709": None,
        "12:30": None,
        "2007": None,
        "2007-07-09T05:51:59 Europe/Paris": None,
        "2007-13-09": None,
    }
    rows = spark.createDataFrame([(d,) for d in dates], "date string")
    got = rows.select("date", F.unix_seconds(normalize.iso_instant(F.col("date"))).alias("at")).collect()
    assert {r.date: r["at"] for r in got} == dates
