"""Quality rules, annotation order, valid/invalid split and dead-letter envelopes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventsieve.functions.timefmt import python_text
from eventsieve.operators import quality
from eventsieve.schema import EVENT_FIELDS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 31, tzinfo=UTC)
# A user record made up for the test.
BASE = dict(
    id="u1", first_name="Zoë", last_name="Li", gender="female", email="z@x.io", username="zl",
    country="NO", post_code="0150", phone="555", picture_url="p",
    registered_date=dt.datetime(2020, 1, 1, tzinfo=UTC),
    created_at=dt.datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=UTC),
)
SCHEMA = ", ".join(f"{n} string" for n in EVENT_FIELDS[:10]) + ", registered_date timestamp, created_at timestamp"


def frame(spark, changes):
    rows = [tuple({**BASE, **c}[n] for n in EVENT_FIELDS) for c in changes]
    return spark.createDataFrame(rows, SCHEMA)


def labels(spark, changes):
    df = quality.annotate(frame(spark, changes), quality.user_rules(AS_OF))
    df = df.withColumn("_order", F.monotonically_increasing_id()).orderBy("_order")
    return [list(r[quality.ERRORS]) for r in df.collect()]


def test_clean_row_has_empty_list(spark):
    assert labels(spark, [{}]) == [[]]


def test_blank_fields_fail_but_a_space_passes(spark):
    got = labels(spark, [{"id": None}, {"id": ""}, {"id": " "}, {"username": ""}, {"country": None}, {"country": " "}])
    assert got == [["missing_id"], ["missing_id"], [], ["missing_username"], ["missing_country"], []]


def test_email_pattern(spark):
    passing = ["a@b.co", "a@b..c", "é@ü.de", "a@b.co\n", "a@b.co\r\n"]
    failing = [None, "", "a@b", "a@b.", "a@.co", "a@@b.co", "a b@c.de", "a@b.co\n\n", " a@b.co", "a@b.co\t"]
    got = labels(spark, [{"email": e} for e in passing + failing])
    assert got == [[]] * len(passing) + [["invalid_email"]] * len(failing)


def test_registration_in_future(spark):
    got = labels(
        spark,
        [
            {"registered_date": AS_OF},
            {"registered_date": None},
            {"registered_date": AS_OF + dt.timedelta(milliseconds=1)},
        ],
    )
    assert got == [[], [], ["registered_date_in_future"]]


def test_all_rules_broken_in_rule_order(spark):
    broken = {"id": "", "email": "x", "username": None, "country": "", "registered_date": AS_OF + dt.timedelta(days=1)}
    assert labels(spark, [broken]) == [list(quality.RULE_LABELS)]


def test_split_is_complementary(spark):
    df = frame(spark, [{}, {"id": ""}, {"email": "bad"}, {}])
    valid, invalid = quality.split_valid_invalid(df, quality.user_rules(AS_OF))
    assert valid.count() == 2 and invalid.count() == 2
    assert quality.ERRORS not in valid.columns
    assert quality.valid_only(df, quality.user_rules(AS_OF)).count() == 2


def test_failure_counts_has_every_label(spark):
    df = frame(spark, [{"id": ""}, {"id": "", "email": "bad"}])
    got = {r["label"]: r["failures"] for r in quality.failure_counts(df, quality.user_rules(AS_OF)).collect()}
    assert got == {"missing_id": 2, "invalid_email": 1, "missing_username": 0, "missing_country": 0,
                   "registered_date_in_future": 0}


def python_envelope(record, errors, batch_id):
    """The envelope as a plain Python consumer would build it, via str()."""
    def text(v):
        if isinstance(v, dt.datetime):
            return str(v.astimezone(UTC).replace(tzinfo=None))
        return str(v)

    return {"original_record": {k: text(v) for k, v in record.items()}, "validation_errors": errors, "batch_id": batch_id}


def test_dead_letter_envelopes_match_python_str(spark):
    changes = [
        {"id": None, "created_at": dt.datetime(2024, 1, 1, 0, 0, 7, 120000, tzinfo=UTC)},
        {"id": "", "created_at": dt.datetime(2024, 1, 1, 0, 0, 7, tzinfo=UTC)},
        {"email": "no-at", "first_name": "Ωμέγα \"quoted\"", "registered_date": dt.datetime(2023, 5, 1, 12, 0, 0, 5000, tzinfo=UTC)},
    ]
    df = frame(spark, changes)
    _, invalid = quality.split_valid_invalid(df, quality.user_rules(AS_OF))
    rows = quality.dead_letter_envelopes(invalid, 7).collect()
    got = sorted((r["key"], json.dumps(json.loads(r["value"]), sort_keys=True)) for r in rows)
    expected = []
    for c in changes:
        record = {**BASE, **c}
        errors = ["missing_id"] if not record["id"] else ["invalid_email"]
        key = "None" if record["id"] is None else record["id"]
        expected.append((key, json.dumps(python_envelope(record, errors, 7), sort_keys=True)))
    assert got == sorted(expected)
    values = {r["key"]: json.loads(r["value"]) for r in rows}
    assert values["None"]["original_record"]["created_at"] == "2024-01-01 00:00:07.120000"
    assert values[""]["original_record"]["created_at"] == "2024-01-01 00:00:07"


def test_instant_text_matches_python_str_before_1970_and_with_microseconds(spark):
    instants = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 9, 28, 12, 0, 0, 1, tzinfo=UTC),
        dt.datetime(1, 1, 1, 0, 0, 0, tzinfo=UTC),
        dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t timestamp")
    got = [r["s"] for r in df.select("i", python_text(F.col("t")).alias("s")).orderBy("i").collect()]
    assert got == [str(t.replace(tzinfo=None)) for t in instants]
