"""Row-level quality rules, error annotation, valid/invalid split and dead letters.

A rule is a boolean column that is true when the row fails it. Rules are
literal: there is no trimming, case matters, and a NULL registration date
passes. Every rule runs on every row, and the failed labels are kept in rule
order. All rules compare against one ``as_of`` instant chosen by the caller, so
both sides of a split agree even when they are computed by separate actions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.timefmt import instant_lit, python_text
from eventsieve.schema import EVENT_FIELDS, STRING_FIELDS

# Email check, a Java regular expression: something@something.something with no
# white space or second @. Java's $ also matches before one final line break.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Rule labels, in the order rules run and labels are listed.
RULE_LABELS: tuple[str, ...] = (
    "missing_id",
    "invalid_email",
    "missing_username",
    "missing_country",
    "registered_date_in_future",
)

ERRORS = "validation_errors"

# The event fields the rules read.
RULE_FIELDS: tuple[str, ...] = ("id", "email", "username", "country", "registered_date")


@dataclass(frozen=True)
class Rule:
    label: str
    fails: Column


def _blank(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == F.lit(""))


def user_rules(as_of: Column | str) -> list[Rule]:
    """The five rules of a user-created event, checked at ``as_of``."""
    now = as_of if isinstance(as_of, Column) else instant_lit(as_of)
    return [
        Rule("missing_id", _blank("id")),
        Rule("invalid_email", F.col("email").isNull() | ~F.col("email").rlike(EMAIL_PATTERN)),
        Rule("missing_username", _blank("username")),
        Rule("missing_country", _blank("country")),
        Rule("registered_date_in_future", F.coalesce(F.col("registered_date") > now, F.lit(False))),
    ]


def _fails(rule: Rule) -> Column:
    return F.coalesce(rule.fails, F.lit(False))


def error_list(rules: list[Rule]) -> Column:
    """Failed labels in rule order; an empty array when every rule passes."""
    none = F.array().cast("array<string>")
    return F.concat(*(F.when(_fails(r), F.array(F.lit(r.label))).otherwise(none) for r in rules))


def any_failure(rules: list[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | _fails(r)
    return out


def annotate(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``validation_errors``; drops no row."""
    return events.withColumn(ERRORS, error_list(rules))


def split_valid_invalid(events: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the error column, invalid rows with it).

    Both sides filter on the boolean rule flags; only invalid rows build the
    label array.
    """
    failed = any_failure(rules)
    valid = events.filter(~failed)
    invalid = events.filter(failed).withColumn(ERRORS, error_list(rules))
    return valid, invalid


def valid_only(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows passing every rule, decided directly on the rule flags."""
    return events.filter(~any_failure(rules))


def failure_counts(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule label with the number of rows failing it (0 included).

    A single pass: one conditional count per rule, then the row is unpivoted.
    """
    counted = events.agg(*(F.count_if(_fails(r)).alias(r.label) for r in rules))
    pairs = ", ".join(f"'{r.label}', `{r.label}`" for r in rules)
    return counted.selectExpr(f"stack({len(rules)}, {pairs}) as (label, failures)")


def failed_labels(events: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One row per (row, failed rule): the ``keep`` columns and ``label``."""
    return annotate(events, rules).select(*keep, F.explode(ERRORS).alias("label"))


def dead_letter_envelopes(invalid: DataFrame, batch_id: int | Column) -> DataFrame:
    """Keyed JSON envelopes for invalid rows.

    key: the id as text ("None" for NULL). value: JSON with ``original_record``
    (every field as text, instants as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS`` with a
    zero fraction dropped, NULL as "None"), ``validation_errors`` and
    ``batch_id``.
    """
    batch = F.lit(batch_id) if isinstance(batch_id, int) else batch_id
    as_text = {
        name: (F.col(name) if name in STRING_FIELDS else python_text(F.col(name))) for name in EVENT_FIELDS
    }
    record = F.struct(*(F.coalesce(as_text[n], F.lit("None")).alias(n) for n in EVENT_FIELDS))
    envelope = F.struct(
        record.alias("original_record"),
        F.col(ERRORS).alias("validation_errors"),
        batch.cast("long").alias("batch_id"),
    )
    return invalid.select(
        F.coalesce(F.col("id"), F.lit("None")).alias("key"),
        F.to_json(envelope).alias("value"),
    )


def original_records(letters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed event in each dead-letter envelope (``value``), equal to the one that it was made from.

    The wire format has no NULL, so the text "None" is taken as it stands; an instant "None" is NULL.
    """
    texts = ", ".join(f"{name}: string" for name in EVENT_FIELDS)
    record = F.from_json("value", f"struct<original_record: struct<{texts}>>")["original_record"]
    parsed = letters.select(*keep, record.alias("record"))

    def typed(name: str) -> Column:
        text = F.col("record")[name]
        return text if name in STRING_FIELDS else F.when(text != "None", F.concat(text, F.lit("Z")).cast("timestamp"))

    return parsed.select(*keep, *(typed(name).alias(name) for name in EVENT_FIELDS))
