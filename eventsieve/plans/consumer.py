"""The consumer: decode topic messages, validate them, land the valid ones and
dead-letter the rest, for one batch of messages at a time.

``process_batch`` is the unit of work. The batch job runs it once over a whole
topic snapshot, and the streaming job (``eventsieve.streaming.ingest``) runs it
from ``foreachBatch`` for every micro-batch, so both paths share one plan.

Per batch it makes one decoding pass that writes every checked message once,
partitioned by outcome (the flow counts are observed during that write): the
valid part, partitioned by day of creation, is landed and the undecodable part
is the quarantine. With a tables folder as the consumer's root, every job that
reads the landed events from that folder sees the new rows. Then
it writes the dead-letter envelopes, built from the invalid part alone, and a
one-row flow count. Each output goes to the batch's own folder with overwrite,
so a replayed batch replaces its own files and never duplicates rows. An empty
batch writes nothing; a wholly undecodable one lands nothing and writes no
dead letters.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.functions.timefmt import instant_lit, utc_date, utc_hour_start
from eventsieve.operators import metrics, quality, wire
from eventsieve.operators.quality import ERRORS
from eventsieve.schema import EVENT_FIELDS, EVENT_SCHEMA, TOPIC_SCHEMA
from eventsieve.session import fresh_dir
from eventsieve.sources import registry, sinks, tables
from eventsieve.sources.tables import CREATED_DAY, OUTCOME, VALID

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-09-29 00:00:00"
RAW_COLUMNS = ("partition", "offset", "timestamp", "key", "value")

# Outcomes of a checked message besides a valid one.
INVALID = "invalid"
UNDECODABLE = "undecodable"

DEAD_LETTER_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
FLOW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("received", "undecodable", "decoded", "valid", "invalid")
    ]
)
# Columns of a checked message as a batch folder stores it (raw key and value
# only for undecodable messages).
CHECKED_SCHEMA = T.StructType(
    [f for f in TOPIC_SCHEMA.fields if f.name in ("partition", "offset", "timestamp")]
    + list(EVENT_SCHEMA.fields)
    + [
        T.StructField("decodable", T.BooleanType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("validation_errors", T.ArrayType(T.StringType())),
    ]
)


_OFFSETS = T.StructType([f for f in CHECKED_SCHEMA.fields if f.name in ("partition", "offset")])


@dataclass(frozen=True)
class IngestOutputs:
    """Folders a consumer writes, each holding one sub-folder per run and batch.

    ``root`` may be the tables folder whose landed events the consumer adds to.

    ``batches`` holds every checked message once, partitioned by batch and
    outcome: the landed table is its ``outcome=valid`` part and the quarantine
    of undecodable messages its ``outcome=undecodable`` part. Dead letters and
    flow counts have their own folders. With ``dead_letter_kafka`` set
    (bootstrap servers and ``topic``), dead letters are published to that topic
    instead.
    """

    root: str
    dead_letter_kafka: dict[str, str] | None = None

    @property
    def batches(self) -> str:
        return f"{self.root.rstrip('/')}/{tables.BATCHES}"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def flow(self) -> str:
        return f"{self.root}/flow_counts"

    @property
    def retried(self) -> str:
        return f"{self.root}/retried_dead_letters"

    def of_run(self, folder: str, run: str) -> str:
        """Where one of these folders holds the batches of a run."""
        return f"{folder}/run={run}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


# Column a stream adds before ``foreachBatch`` to fix one checking instant per
# micro-batch (``current_timestamp()`` is constant within a streaming batch and
# kept when the batch is replayed).
AS_OF_COLUMN = "_as_of"


def validated_messages(messages: DataFrame, as_of: Column, keep: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Every message with ``decodable``, its event fields and ``validation_errors``.

    The error list is NULL for undecodable messages and empty for valid ones.
    """
    if AS_OF_COLUMN in messages.columns and AS_OF_COLUMN not in keep:
        keep = tuple(keep) + (AS_OF_COLUMN,)
    decoded = wire.decode_messages(messages, keep=keep)
    rules = quality.user_rules(as_of)
    ok = F.col(wire.DECODABLE)
    # Raw bytes are only needed to set undecodable messages aside; dropping them
    # for decoded rows roughly halves what a staged batch holds.
    raw = [F.when(~ok, F.col(c)).alias(c) for c in ("key", "value") if c in keep]
    others = [c for c in decoded.columns if c not in ("key", "value")]
    return decoded.select(*others, *raw).withColumn(ERRORS, F.when(ok, quality.error_list(rules)))


def unread_messages(messages: DataFrame, outputs: IngestOutputs, run: str) -> DataFrame:
    """The messages that no other run has read into these outputs.

    Only offsets are compared, and only with batches that lie in the same range of offsets.
    """
    spark = messages.sparkSession
    read = sinks.read_run_batches(spark, outputs.batches, _OFFSETS).filter(F.col("run") != run)
    if read.isEmpty():
        return messages
    least, greatest = messages.agg(F.min("offset"), F.max("offset")).first()
    if least is None:
        return messages
    known = read.filter(F.col("offset").between(least, greatest)).select(
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset")
    )
    same = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
    return messages.join(known, same, "left_anti")


def process_batch(
    messages: DataFrame,
    batch_id: int,
    outputs: IngestOutputs,
    as_of: Column | str | dt.datetime,
    run: str = "consumer",
) -> dict[str, int]:
    """Run the consumer over one batch of raw messages; returns its flow counts.

    ``run`` names the consumer whose batches are numbered by ``batch_id``. Messages that another run has read into these
    outputs are left out, so several consumers can share them.

    One decoding pass writes every checked message once, into the batch's
    folder partitioned by outcome, while ``observe`` collects the flow counts.
    That write lands the valid rows and sets the undecodable ones aside; then
    the dead-letter envelopes are built from the invalid partition alone, and
    the counts are written. Every write replaces the batch's own folder, so a
    replayed batch never duplicates anything.
    """
    spark = messages.sparkSession
    batch_dir = f"{outputs.of_run(outputs.batches, run)}/batch_id={int(batch_id)}"
    unread = unread_messages(messages, outputs, run)
    nothing = unread.isEmpty()
    if nothing and not sinks.path_exists(spark, batch_dir):
        return {k: 0 for k in FLOW_SCHEMA.fieldNames()}
    now = as_of if isinstance(as_of, Column) else instant_lit(as_of)
    validated = validated_messages(unread, now)
    ok = F.col(wire.DECODABLE)
    clean = F.size(ERRORS) == 0
    outcome = F.when(~ok, F.lit(UNDECODABLE)).when(clean, F.lit(VALID)).otherwise(F.lit(INVALID))
    seen = Observation(f"ingest-{batch_id}-{uuid.uuid4().hex}")
    checked = validated.drop(AS_OF_COLUMN).withColumn(OUTCOME, outcome).observe(
        seen,
        F.count(F.lit(1)).alias("received"),
        F.count_if(~ok).alias("undecodable"),
        F.count_if(ok).alias("decoded"),
        F.count_if(ok & clean).alias("valid"),
        F.count_if(ok & ~clean).alias("invalid"),
    )
    _write_checked(checked, batch_dir)
    # Spark observes nothing where it plans no rows.
    counts = {k: 0 if nothing else int(seen.get[k] or 0) for k in FLOW_SCHEMA.fieldNames()}
    if counts["undecodable"]:
        log.error("batch %s: %s undecodable messages set aside", batch_id, counts["undecodable"])
    if counts["invalid"]:
        log.warning("batch %s: %s invalid rows dead-lettered", batch_id, counts["invalid"])
        invalid = spark.read.schema(CHECKED_SCHEMA).parquet(f"{batch_dir}/{OUTCOME}={INVALID}").drop(CREATED_DAY)
    else:
        invalid = spark.createDataFrame([], CHECKED_SCHEMA)
    envelopes = quality.dead_letter_envelopes(invalid, batch_id)
    letters = outputs.of_run(outputs.dead_letters, run)
    if outputs.dead_letter_kafka:
        if counts["invalid"]:
            sinks.write_kafka(envelopes, outputs.dead_letter_kafka)
    elif counts["invalid"] or sinks.path_exists(spark, f"{letters}/batch_id={int(batch_id)}"):
        # A rerun without invalid rows replaces what an earlier attempt left.
        sinks.write_batch(envelopes, letters, batch_id)
    _log_counts(spark, outputs, run, batch_id, counts)
    return counts


def _write_checked(checked: DataFrame, batch_dir: str) -> None:
    """Write checked messages by outcome and, if valid, by day of creation, with the rows of a day gathered in few files."""
    day = F.when(F.col(OUTCOME) == F.lit(VALID), utc_date("created_at")).alias(CREATED_DAY)
    rows = checked.select(*CHECKED_SCHEMA.fieldNames(), OUTCOME, day).hint("rebalance", OUTCOME, CREATED_DAY)
    rows.write.mode("overwrite").partitionBy(OUTCOME, CREATED_DAY).parquet(batch_dir)


def _log_counts(spark: SparkSession, outputs: IngestOutputs, run: str, batch_id: int, counts: dict[str, int]) -> None:
    row = spark.range(1).select(*(F.lit(counts[k]).cast("long").alias(k) for k in FLOW_SCHEMA.fieldNames()))
    sinks.write_batch(row, outputs.of_run(outputs.flow, run), batch_id)


def _checked(spark: SparkSession, outputs: IngestOutputs, which: str) -> DataFrame:
    stored = T.StructType(CHECKED_SCHEMA.fields + tables.BATCH_PARTITIONS.fields)
    return sinks.read_run_batches(spark, outputs.batches, stored).filter(F.col(OUTCOME) == F.lit(which))


def read_landed_batches(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The rows this consumer landed: the valid part of its batches."""
    return _checked(spark, outputs, VALID).select(*EVENT_FIELDS)


def landed_days(spark: SparkSession, outputs: IngestOutputs) -> list[dt.date]:
    """The UTC days of creation of all rows this consumer landed, from the names of their folders."""
    days = _checked(spark, outputs, VALID).select(CREATED_DAY).distinct().collect()
    return [r[0] for r in days if r[0] is not None]


def read_dead_letters(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The waiting dead letters with their run and batch: those that no retry has taken up."""
    letters = sinks.read_run_batches(spark, outputs.dead_letters, DEAD_LETTER_SCHEMA)
    if not sinks.path_exists(spark, outputs.retried):
        return letters
    return letters.join(spark.read.schema(sinks.RUN_PARTITIONS).parquet(outputs.retried), ["run", "batch_id"], "left_anti")


def read_flow_counts(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    return sinks.read_run_batches(spark, outputs.flow, FLOW_SCHEMA)


def read_quarantine(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """Undecodable messages with their raw columns and batch id."""
    return _checked(spark, outputs, UNDECODABLE).select(*RAW_COLUMNS, "batch_id")


def _fingerprint(rows: DataFrame, *columns: str) -> str:
    """A name for a set of rows, the same whenever they are the same."""
    n, mixed = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).first()
    return f"{n}-{(mixed or 0) & (2**64 - 1):016x}"


def ingest_once(
    messages: DataFrame, outputs: IngestOutputs, as_of: str | dt.datetime, run: str | None = None
) -> dict[str, int]:
    """Run the consumer over a snapshot of a topic as one batch, adding to what earlier runs landed in these outputs.

    A run is known by its name, or else by the offsets it is given. A finished run is not done again: its recorded counts
    are returned. One that was cut off replaces what it left. So every message is landed once, however often runs repeat
    and whatever they share.
    """
    spark = messages.sparkSession
    run = run or f"snapshot-{_fingerprint(messages, 'partition', 'offset')}"
    if sinks.path_exists(spark, f"{outputs.of_run(outputs.flow, run)}/batch_id=0/_SUCCESS"):
        done = read_flow_counts(spark, outputs).filter(F.col("run") == run).first()
        return {k: done[k] for k in FLOW_SCHEMA.fieldNames()}
    counts = process_batch(messages, 0, outputs, as_of, run)
    if not counts["received"]:
        _log_counts(spark, outputs, run, 0, counts)
    return counts


def run_batch_ingest(
    spark: SparkSession,
    topic: DataFrame,
    registry_table: DataFrame,
    outputs: IngestOutputs,
    as_of: str | dt.datetime,
    run: str | None = None,
) -> dict[str, int]:
    """The whole consumer over a topic snapshot as one batch (see ``ingest_once``).

    Looks up the latest value schema first and refuses a layout it cannot
    decode; the per-message schema id is not consulted.
    """
    registry.resolve_value_schema(registry_table)
    return ingest_once(topic, outputs, as_of, run)


def retry_dead_letters(spark: SparkSession, outputs: IngestOutputs, as_of: str | dt.datetime) -> int:
    """Check the waiting dead letters again at a later time; returns how many were landed.

    Letters that now pass every rule are landed; the others wait on, unchanged, as letters of this retry. At the end the
    batches they came from are marked as taken up. A retry that was cut off before that is done again under the same name
    and replaces what it wrote, so no letter is landed twice.
    """
    letters = read_dead_letters(spark, outputs)
    sources = letters.select("run", "batch_id").distinct()
    if sources.isEmpty():
        return 0
    run = f"retry-{_fingerprint(sources, 'run', 'batch_id')}"
    events = quality.original_records(letters, keep=("key", "value"))
    fails = quality.any_failure(quality.user_rules(as_of))
    waiting = events.filter(fails).select("key", "value")
    # A landed letter has its message's event, but no longer its offset or broker time.
    stored = {field.name: field.dataType for field in CHECKED_SCHEMA.fields}
    missing = [F.lit(None).cast(stored[name]).alias(name) for name in ("partition", "offset", "timestamp", "key", "value")]
    passed = events.filter(~fails).select(
        *EVENT_FIELDS, *missing, F.lit(True).alias("decodable"), F.array().cast("array<string>").alias(ERRORS), F.lit(VALID).alias(OUTCOME)
    )
    _write_checked(passed, f"{outputs.of_run(outputs.batches, run)}/batch_id=0")
    sinks.write_batch(waiting, outputs.of_run(outputs.dead_letters, run), 0)
    sources.coalesce(1).write.mode("overwrite").parquet(f"{outputs.retried}/by={run}")
    return _checked(spark, outputs, VALID).filter(F.col("run") == run).count()


# ---------------------------------------------------------------------------
# Jobs over a tables folder. Each takes (spark, tables_dir) and returns a DataFrame.
# ---------------------------------------------------------------------------


_RULES_AND_CREATION = quality.RULE_FIELDS + ("created_at",)


def _decoded(spark: SparkSession, tables_dir: str, keep: tuple[str, ...], fields: tuple[str, ...]) -> DataFrame:
    return wire.decode_messages(tables.read_topic(spark, tables_dir), keep=keep, fields=fields)


def decode_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.decoded_events(tables.read_topic(spark, tables_dir))


def undecodable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.undecodable_messages(tables.read_topic(spark, tables_dir))


def annotate_validation_errors(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), keep=("partition", "offset"))
    return quality.annotate(events, quality.user_rules(as_of))


def valid_users(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir))
    return quality.split_valid_invalid(events, quality.user_rules(as_of))[0]


def invalid_users(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir))
    return quality.split_valid_invalid(events, quality.user_rules(as_of))[1]


def dead_letter_envelopes(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, batch_id: int = 0
) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir))
    invalid = quality.split_valid_invalid(events, quality.user_rules(as_of))[1]
    return quality.dead_letter_envelopes(invalid, batch_id)


def rule_violation_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=quality.RULE_FIELDS)
    return quality.failure_counts(events, quality.user_rules(as_of))


def error_combination_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=quality.RULE_FIELDS)
    annotated = quality.annotate(events, quality.user_rules(as_of))
    return (
        annotated.filter(F.size(ERRORS) > 0)
        .groupBy(F.array_join(ERRORS, ",").alias("errors"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def dead_letter_reasons_by_hour(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dead letters per hour of broker arrival and failed rule; one that fails several rules counts under each."""
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), keep=("timestamp",), fields=quality.RULE_FIELDS)
    return (
        quality.failed_labels(events, quality.user_rules(as_of), keep=["timestamp"])
        .groupBy(utc_hour_start("timestamp").alias("hour_start"), "label")
        .agg(F.count(F.lit(1)).alias("dead_letters"))
    )


def rule_failures_by_day(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=_RULES_AND_CREATION)
    dated = events.withColumn("day", utc_date("created_at"))
    return (
        quality.failed_labels(dated, quality.user_rules(as_of), keep=["day"])
        .groupBy("day", "label")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def rule_failures_by_country(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failures per (country, rule) with the country's message count, from one aggregation."""
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=quality.RULE_FIELDS)
    rules = quality.user_rules(as_of)
    per_country = events.groupBy("country").agg(
        F.count(F.lit(1)).alias("messages"),
        *(F.count_if(F.coalesce(r.fails, F.lit(False))).alias(r.label) for r in rules),
    )
    pairs = ", ".join(f"'{r.label}', `{r.label}`" for r in rules)
    return (
        per_country.selectExpr("country", "messages", f"stack({len(rules)}, {pairs}) as (label, failures)")
        .filter(F.col("failures") > 0)
        .select("country", "label", "failures", "messages")
    )


def validation_outcomes_by_day(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=_RULES_AND_CREATION)
    bad = quality.any_failure(quality.user_rules(as_of))
    return (
        events.groupBy(utc_date("created_at").alias("day"))
        .agg(F.count_if(~bad).alias("valid"), F.count_if(bad).alias("invalid"))
        .withColumn("invalid_share", F.col("invalid") / (F.col("valid") + F.col("invalid")))
    )


def revalidate_landed_users(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    landed = tables.read_landed(spark, tables_dir)
    return quality.split_valid_invalid(landed, quality.user_rules(as_of))[1]


# The five rules in DuckDB. RE2 has no Java-style $, so the one optional final
# line terminator is spelled out, and \s is widened by the vertical tab.
REVALIDATE_LANDED_USERS_SQL = r"""
SELECT id, first_name, last_name, gender, email, username, country, post_code, phone, picture_url,
       registered_date, created_at, errs AS validation_errors
FROM (
  SELECT *, list_filter([
      CASE WHEN id IS NULL OR id = '' THEN 'missing_id' END,
      CASE WHEN email IS NULL
             OR NOT regexp_full_match(email, '[^@\s\x0B]+@[^@\s\x0B]+\.[^@\s\x0B]+(\r\n|\n|\r|\x{85}|\x{2028}|\x{2029})?')
           THEN 'invalid_email' END,
      CASE WHEN username IS NULL OR username = '' THEN 'missing_username' END,
      CASE WHEN country IS NULL OR country = '' THEN 'missing_country' END,
      CASE WHEN registered_date > TIMESTAMPTZ '2026-09-29 00:00:00+00' THEN 'registered_date_in_future' END
    ], lambda x: x IS NOT NULL) AS errs
  FROM created_users
)
WHERE len(errs) > 0
"""


def flow_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    decoded = _decoded(spark, tables_dir, keep=(), fields=quality.RULE_FIELDS)
    return metrics.flow_counts(decoded, quality.user_rules(as_of))


def flow_counts_by_hour(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    decoded = _decoded(spark, tables_dir, keep=("timestamp",), fields=quality.RULE_FIELDS)
    return metrics.flow_counts_by_hour(decoded, quality.user_rules(as_of))


def approx_distinct_users_by_country(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, rsd: float = 0.01
) -> DataFrame:
    events = wire.decoded_events(tables.read_topic(spark, tables_dir), fields=quality.RULE_FIELDS)
    valid = quality.valid_only(events, quality.user_rules(as_of))
    return valid.groupBy("country").agg(F.approx_count_distinct("id", rsd).alias("approx_users"))


def ingest_user_messages(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The landed table after one batch run of the consumer over the whole topic.

    The existing landed table is not copied: the result is its rows plus the
    rows this run appended to its own folder.
    """
    outputs = IngestOutputs(fresh_dir(spark, "ingest"))
    run_batch_ingest(
        spark,
        tables.read_topic(spark, tables_dir),
        tables.read_registry(spark, tables_dir),
        outputs,
        as_of,
    )
    return tables.read_landed(spark, tables_dir).unionByName(read_landed_batches(spark, outputs))
