"""Schema registry lookups.

The registry is read as a table of (schema_id, subject, version, schema). The
jobs need the latest version of the value subject: its id to frame outgoing
messages, and its field list to check that incoming bodies can be decoded with
the record layout this library implements.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.schema import DEFAULT_VALUE_SUBJECT, STRING_FIELDS, TIMESTAMP_FIELDS


def latest_schema(registry: DataFrame, subject: str = DEFAULT_VALUE_SUBJECT) -> DataFrame:
    """The registry row of ``subject`` with the highest version: schema_id, version, schema.

    No row when the subject is absent. Subjects match exactly.
    """
    return (
        registry.filter(F.col("subject") == F.lit(subject))
        .orderBy(F.desc("version"), F.desc("schema_id"))
        .limit(1)
        .select("schema_id", "version", "schema")
    )


class UnsupportedSchemaError(ValueError):
    """The registered schema is not the flat user record this library encodes."""


def check_user_schema(schema_text: str) -> None:
    """Raise unless the schema is a record of the ten strings then two timestamp-millis longs."""
    try:
        schema = json.loads(schema_text)
    except json.JSONDecodeError as err:
        raise UnsupportedSchemaError(f"schema is not JSON: {err}") from err
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise UnsupportedSchemaError("schema is not a record")
    fields = schema.get("fields") or []
    names = tuple(f.get("name") for f in fields)
    if names != STRING_FIELDS + TIMESTAMP_FIELDS:
        raise UnsupportedSchemaError(f"unexpected fields {names}")
    for f in fields[: len(STRING_FIELDS)]:
        if f.get("type") != "string":
            raise UnsupportedSchemaError(f"field {f.get('name')} is not a plain string")
    for f in fields[len(STRING_FIELDS) :]:
        t = f.get("type")
        if not (isinstance(t, dict) and t.get("type") == "long" and t.get("logicalType") == "timestamp-millis"):
            raise UnsupportedSchemaError(f"field {f.get('name')} is not timestamp-millis")


def resolve_value_schema(registry: DataFrame, subject: str = DEFAULT_VALUE_SUBJECT) -> int:
    """Id of the latest value schema, after checking its layout. Fetches one row."""
    row = latest_schema(registry, subject).first()
    if row is None:
        raise LookupError(f"subject {subject!r} is not registered")
    check_user_schema(row["schema"])
    return int(row["schema_id"])
