"""From raw signup-API responses to complete, stamped user-created records.

Each response body is JSON ``{"results": [result, ...], "info": {...}}``; only
the first result is used, whatever the others look like. A malformed, empty or
NULL body yields no record and the job carries on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.schema import RAW_RESPONSE_SCHEMA, RECORD_FIELDS

_FIRST = "_first_result"


def first_result(body: Column) -> Column:
    """The first element of ``results`` as a struct; NULL when there is none."""
    # The body is parsed between a bracket and an end mark. Anything after the document, a bracket that closes the array
    # early included, changes what is read there, so it makes the body malformed instead of being ignored. The mark is a
    # hash of the body, so no body can hold its own.
    strict = {"allowSingleQuotes": "false"}
    mark = F.xxhash64(body)
    framed = F.concat(F.lit("["), body, F.lit(', {"end": '), mark.cast("string"), F.lit("}]"))
    documents = F.from_json(framed, "array<struct<results: array<string>, end: long>>", strict)
    whole = (F.size(documents) == 2) & (F.get(documents, F.lit(1))["end"] == mark)
    first = F.get(F.when(whole, F.get(documents, F.lit(0))["results"]), F.lit(0))
    return F.from_json(F.when(first.startswith("{"), first), RAW_RESPONSE_SCHEMA["results"].dataType.elementType, strict)


_USUAL_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([.]\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# Groups: year, hyphen, month, day, hour, minute, second, fraction, offset, its hours, its minutes.
_ISO_INSTANT = (
    r"^(\d{4})(-?)(\d{2})\2(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?(Z|([+-]\d{2})(?::?(\d{2}))?)?)?$"
)


def iso_instant(text: Column) -> Column:
    """An ISO-8601 calendar date, with or without time and offset, as an instant; NULL for anything else.

    Basic and extended forms, shortened times and offsets, and a decimal comma are read. Without an offset it is UTC.
    """

    def group(n: int, missing: str) -> Column:
        found = F.regexp_extract(text, _ISO_INSTANT, n)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    day = F.concat_ws("-", group(1, ""), group(3, ""), group(4, ""))
    time = F.concat_ws(":", group(5, "00"), group(6, "00"), group(7, "00"))
    offset = F.concat(group(10, "+00"), F.lit(":"), group(11, "00"))
    spelled_out = F.concat(day, F.lit("T"), time, F.lit("."), F.substring(group(8, "0"), 1, 6), offset)
    return F.try_to_timestamp(F.when(text.rlike(_USUAL_INSTANT), text).when(text.rlike(_ISO_INSTANT), spelled_out))


def record_fields(result: Column) -> dict[str, Column]:
    """The record's fields from a parsed result, by event field name.

    A missing key or JSON null gives NULL; a JSON number postcode becomes its
    decimal text; the registration date is parsed as an ISO-8601 instant with
    its offset applied (NULL when unparseable).
    """
    return {
        "first_name": result["name"]["first"],
        "last_name": result["name"]["last"],
        "gender": result["gender"],
        "email": result["email"],
        "username": result["login"]["username"],
        "country": result["location"]["country"],
        "post_code": result["location"]["postcode"],
        "phone": result["phone"],
        "picture_url": result["picture"]["medium"],
        "registered_date": iso_instant(result["registered"]["date"]),
    }


def parse_responses(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "fetched_at")) -> DataFrame:
    """Every response with ``has_record`` and its normalized fields (NULL when no record)."""
    located = responses.select(*keep, first_result(F.col("body")).alias(_FIRST))
    fields = record_fields(F.col(_FIRST))
    return located.select(
        *keep,
        F.col(_FIRST).isNotNull().alias("has_record"),
        *(fields[name].alias(name) for name in RECORD_FIELDS),
    )


def complete(fields: list[str] | tuple[str, ...] = RECORD_FIELDS) -> Column:
    """True when none of the fields is NULL (empty strings pass)."""
    out = F.lit(True)
    for name in fields:
        out = out & F.col(name).isNotNull()
    return out


def normalize_users(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per response that yields a record, with its ten fields."""
    return (
        parse_responses(responses, keep)
        .filter(F.col("has_record"))
        .select(*keep, *RECORD_FIELDS)
    )


def split_complete(
    responses: DataFrame, keep: tuple[str, ...] = ("response_id", "fetched_at")
) -> tuple[DataFrame, DataFrame]:
    """(records with all ten fields present, responses that cannot become an event).

    The second side holds the ``keep`` columns of every rejected response:
    no record at all, or a record with a NULL field.
    """
    parsed = parse_responses(responses, keep)
    ok = F.col("has_record") & complete()
    accepted = parsed.filter(ok).select(*keep, *RECORD_FIELDS)
    rejected = parsed.filter(~ok).select(*keep)
    return accepted, rejected


def stamp(records: DataFrame, created_from: str = "fetched_at") -> DataFrame:
    """Adds a random UUID v4 ``id`` and ``created_at`` (the source instant, floored to ms)."""
    return records.withColumn("id", F.expr("uuid()")).withColumn(
        "created_at", F.timestamp_millis(F.unix_millis(F.col(created_from)))
    )


def publish_counts(responses: DataFrame) -> DataFrame:
    """One row: responses read, records published, responses rejected."""
    parsed = parse_responses(responses, keep=())
    ok = F.col("has_record") & complete()
    return parsed.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("published"),
        F.count_if(~ok).alias("rejected"),
    )
