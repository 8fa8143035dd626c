"""The profile of the landed table and the repair of its countries, against plain Python over the same rows."""

import collections
import datetime as dt

import duckdb
import pytest

from datasets import table_dirs
from eventsieve.operators import profile
from eventsieve.plans import landed, summary
from eventsieve.schema import EVENT_FIELDS, EVENT_SCHEMA
from eventsieve.session import fresh_dir
from eventsieve.sources import sinks, tables

UTC = dt.timezone.utc
BLANKS = " \t\n\x0b\x0c\r"


def read_rows(tables_dir, name, columns):
    return duckdb.sql(f"SELECT {', '.join(columns)} FROM read_parquet('{tables_dir}/{name}.parquet')").fetchall()


def as_text(value):
    return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else value


def plain_profile(rows):
    for i, name in enumerate(EVENT_FIELDS):
        values = [as_text(row[i]) for row in rows]
        known = [v for v in values if v is not None]
        counts = collections.Counter(known)
        top = min(counts, key=lambda v: (-counts[v], v.encode()), default=None)
        blank, padded = sum(not v.strip(BLANKS) for v in known), sum(v.strip(BLANKS) != v for v in known)
        yield name, len(values) - len(known), blank, padded, len(counts), top, counts[top]


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_profile_of_all_columns(spark, tables_dir):
    got = sorted(map(tuple, landed.profile_landed_users(spark, tables_dir).collect()))
    assert got == sorted(plain_profile(read_rows(tables_dir, "created_users", EVENT_FIELDS)))


def test_profile_of_an_empty_table(spark):
    got = profile.profile_columns(spark.createDataFrame([], EVENT_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted((name, 0, 0, 0, 0, None, 0) for name in EVENT_FIELDS)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_countries_get_one_spelling(spark, tables_dir):
    rows = read_rows(tables_dir, "created_users", ["country", "created_at"])
    counts = collections.Counter(c for c, _ in rows if c is not None)
    best = {}
    for country in sorted(counts, key=lambda c: (-counts[c], c.encode())):
        best.setdefault(country.strip().lower(), country)
    right = [(c if c is None else best[c.strip().lower()], at and at.astimezone(UTC).date()) for c, at in rows]
    changed = {day for (old, _), (new, day) in zip(rows, right, strict=True) if old != new and day}
    expected = {(day, c): n for day, c, n in read_rows(tables_dir, "daily_country_counts", ["run_date", "country", "user_count"]) if day not in changed}
    expected |= collections.Counter((day, c) for c, day in right if day in changed)
    got = summary.repair_country_spellings(spark, tables_dir).collect()
    assert len(got) == len(expected) and {(r.run_date, r.country): r.user_count for r in got} == expected


def test_corrected_table_keeps_everything_else_and_needs_no_second_repair(spark):
    at = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)
    # Invented users, alike but for their countries.
    countries = ["Norway", "Norway", "norway ", "\u00a0NORWAY", None, "", " ", "Peru", "peru"]
    users = [(str(i), *["x"] * 5, c, *["x"] * 3, at, None if c == "peru" else at) for i, c in enumerate(countries)]
    events = spark.createDataFrame(users, EVENT_SCHEMA)
    target, root = fresh_dir(spark, "corrected-test"), fresh_dir(spark, "summary-test")
    assert summary.unite_countries(spark, events, target, root) == [at.date()]
    corrected = tables.read_landed(spark, target)
    united = ["Norway"] * 4 + [None, "", "", "Peru", "Peru"]
    assert sorted(map(tuple, corrected.collect())) == sorted(
        tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in (*u[:6], c, *u[7:])) for u, c in zip(users, united, strict=True)
    )
    replaced = spark.read.parquet(f"{target}/replaced_spellings").collect()
    assert sorted(map(tuple, replaced)) == [(" ", "", 1), ("norway ", "Norway", 1), ("peru", "Peru", 1), ("\u00a0NORWAY", "Norway", 1)]
    assert {(r.country, r.user_count) for r in sinks.read_summary_table(spark, root).collect()} == {("Norway", 4), (None, 1), ("", 2), ("Peru", 1)}
    assert summary.unite_countries(spark, corrected, fresh_dir(spark, "corrected-again"), root) == []
