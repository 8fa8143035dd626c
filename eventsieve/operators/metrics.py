"""Counts over landed users, summaries and message flows.

Aggregations here are hash aggregates with a partial (map-side) step, so only
one small partial row per group and task is shuffled. Skewed groups, such as
one country or one day holding most rows, cost no more than even ones.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import (
    as_date,
    day_bounds,
    instant_lit,
    on_utc_day,
    utc_date,
    utc_hour_start,
)
from eventsieve.operators.quality import Rule, any_failure
from eventsieve.operators.wire import DECODABLE

log = logging.getLogger(__name__)

ONE_HOUR = dt.timedelta(hours=1)


def users_created_on_day(landed: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Landed rows created on the UTC day ``run_date``; a range filter that reaches the scan."""
    return landed.filter(on_utc_day("created_at", run_date))


def daily_country_counts(landed: DataFrame, run_date: str | dt.date) -> DataFrame:
    """(run_date, country, user_count) for one UTC day; counts rows, NULL country is a group."""
    day = as_date(run_date)
    return (
        users_created_on_day(landed, day)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select(F.lit(day).alias("run_date"), "country", "user_count")
    )


def country_counts_by_day(
    landed: DataFrame, first: str | dt.date | None = None, last: str | dt.date | None = None
) -> DataFrame:
    """(run_date, country, user_count) for every UTC day in [first, last] (open ends allowed)."""
    rows = landed.filter(F.col("created_at").isNotNull())
    if first is not None:
        rows = rows.filter(F.col("created_at") >= F.lit(day_bounds(first)[0]))
    if last is not None:
        rows = rows.filter(F.col("created_at") < F.lit(day_bounds(last)[1]))
    return (
        rows.groupBy(utc_date("created_at").alias("run_date"), "country")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def countries_in_day(summary: DataFrame, run_date: str | dt.date) -> DataFrame:
    """(run_date, countries): summary rows held for the day; 0 when none."""
    day = as_date(run_date)
    return (
        summary.filter(F.col("run_date") == F.lit(day))
        .agg(F.count(F.lit(1)).alias("countries"))
        .select(F.lit(day).alias("run_date"), "countries")
    )


def recent_rows(landed: DataFrame, as_of: str | dt.datetime, window: dt.timedelta = ONE_HOUR) -> DataFrame:
    """Rows created strictly after ``as_of - window``; no upper bound."""
    return landed.filter(F.col("created_at") > instant_lit(as_of) - F.lit(window))


def freshness(landed: DataFrame, as_of: str | dt.datetime, window: dt.timedelta = ONE_HOUR) -> DataFrame:
    """One row (as_of, recent_count, healthy)."""
    return (
        recent_rows(landed, as_of, window)
        .agg(F.count(F.lit(1)).alias("recent_count"))
        .select(
            instant_lit(as_of).alias("as_of"),
            "recent_count",
            (F.col("recent_count") > 0).alias("healthy"),
        )
    )


class StaleDataError(RuntimeError):
    """Raised when no landed row is recent enough."""


def assert_fresh(check: DataFrame) -> dict:
    """Fetch the one-row freshness result and raise when it is unhealthy."""
    row = check.first()
    log.info("freshness check: %s", None if row is None else row.asDict())
    if row is None or not row["healthy"]:
        raise StaleDataError(
            f"no users created in the hour before {row['as_of'] if row else 'as_of'}: "
            "the producer or the consumer may be down"
        )
    return row.asDict()


def countries_per_day(landed: DataFrame) -> DataFrame:
    """(day, countries, users) per UTC day present; NULL country not counted."""
    return (
        landed.filter(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(
            F.count_distinct("country").alias("countries"),
            F.count(F.lit(1)).alias("users"),
        )
    )


def approx_distinct_ids_by_day(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, approx_users): HyperLogLog++ estimate of distinct non-NULL ids per UTC day."""
    return (
        landed.filter(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(F.approx_count_distinct("id", rsd).alias("approx_users"))
    )


def flow_counts(decoded: DataFrame, rules: list[Rule], by: list[Column] | None = None) -> DataFrame:
    """received, undecodable, decoded, valid, invalid in one pass (optionally grouped).

    ``decoded`` is the output of ``wire.decode_messages``: every message with its
    ``decodable`` flag.
    """
    ok = F.col(DECODABLE)
    bad = any_failure(rules)
    aggs = [
        F.count(F.lit(1)).alias("received"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok).alias("decoded"),
        F.count_if(ok & ~bad).alias("valid"),
        F.count_if(ok & bad).alias("invalid"),
    ]
    grouped = decoded.groupBy(*by) if by else decoded
    return grouped.agg(*aggs)


def flow_counts_by_hour(decoded: DataFrame, rules: list[Rule]) -> DataFrame:
    """Flow counts per UTC hour of broker arrival."""
    return flow_counts(decoded, rules, by=[utc_hour_start("timestamp").alias("hour_start")]).select(
        "hour_start", "received", "undecodable", "valid", "invalid"
    )
