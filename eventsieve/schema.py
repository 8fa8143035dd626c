"""Schemas of the user-created event, its raw source document and its transport.

The event is a flat record of ten strings and two millisecond instants. The field
order below is the wire order of the binary Avro body, so encoders and decoders
take it from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten string fields of the event, in wire order.
STRING_FIELDS: tuple[str, ...] = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "email",
    "username",
    "country",
    "post_code",
    "phone",
    "picture_url",
)

# The two instant fields (Avro long, logical type timestamp-millis), in wire order.
TIMESTAMP_FIELDS: tuple[str, ...] = ("registered_date", "created_at")

EVENT_FIELDS: tuple[str, ...] = STRING_FIELDS + TIMESTAMP_FIELDS

# Fields a raw response must supply; id and created_at are stamped later.
RECORD_FIELDS: tuple[str, ...] = tuple(f for f in EVENT_FIELDS if f not in ("id", "created_at"))

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in STRING_FIELDS]
    + [T.StructField(name, T.TimestampType(), True) for name in TIMESTAMP_FIELDS]
)

# Column layout of a Kafka source (and of topic folders written by this library).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("user_count", T.LongType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema", T.StringType(), True),
    ]
)

# The part of a raw signup response the jobs read. Only results[0] is used; all
# other keys are ignored. Postcode is declared as a string: JSON numbers are read
# as their decimal text.
_RESULT = T.StructType(
    [
        T.StructField(
            "name",
            T.StructType([T.StructField("first", T.StringType()), T.StructField("last", T.StringType())]),
        ),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("login", T.StructType([T.StructField("username", T.StringType())])),
        T.StructField(
            "location",
            T.StructType(
                [T.StructField("country", T.StringType()), T.StructField("postcode", T.StringType())]
            ),
        ),
        T.StructField("phone", T.StringType()),
        T.StructField("picture", T.StructType([T.StructField("medium", T.StringType())])),
        T.StructField("registered", T.StructType([T.StructField("date", T.StringType())])),
    ]
)

RAW_RESPONSE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(_RESULT))])

DEFAULT_TOPIC = "users_created"
DEFAULT_VALUE_SUBJECT = "users_created-value"
