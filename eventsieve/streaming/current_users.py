"""One current row per user id, kept up to date by a stream.

Every micro-batch is reduced to the latest valid event of each id and written to its own folder. Events carry their order
(creation, broker time, partition, offset), so batches merge in any order, a late message never wins over a newer one, and
a replayed batch replaces its own folder. Reading the table keeps the latest row of each id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.timefmt import instant_lit
from eventsieve.operators import quality, wire
from eventsieve.schema import EVENT_FIELDS, EVENT_SCHEMA, TOPIC_SCHEMA
from eventsieve.sources import sinks

_ORDER = ("timestamp", "partition", "offset")
_STORED = T.StructType(EVENT_SCHEMA.fields + [f for f in TOPIC_SCHEMA.fields if f.name in _ORDER])


def latest_events(events: DataFrame) -> DataFrame:
    """The latest event of each id, from events with their broker time, partition and offset."""
    newest = F.max_by(F.struct(*_STORED.fieldNames()), F.struct("created_at", *_ORDER)).alias("newest")
    return events.groupBy("id").agg(newest).select("newest.*")


def run_updates_available_now(topic_stream: DataFrame, as_of: str | dt.datetime, root: str) -> None:
    """Bring the table up to date with everything available, then stop; a later run goes on from there."""
    rules = quality.user_rules(instant_lit(as_of))

    def update(batch: DataFrame, batch_id: int) -> None:
        events = quality.valid_only(wire.decoded_events(batch, keep=_ORDER), rules)
        sinks.write_batch(latest_events(events), f"{root}/updates", batch_id)

    query = topic_stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def read_current_users(spark: SparkSession, root: str) -> DataFrame:
    return latest_events(sinks.read_batches(spark, f"{root}/updates", _STORED)).select(*EVENT_FIELDS)
