"""Rebuild conversations from messages that quote each other.

Lines that start with one or more `>` are quotes; the number of marks is their level. Neighbouring lines of one level form
a passage. Passages keep their lines when they are quoted, so a quoted passage is normalised, hashed and looked up among
the passages that other messages wrote themselves; the latest earlier message with it is where the quote comes from. Its
single lines are looked up too, for quotes that were cut, but a passage found whole goes before them.

A message answers the one that most of its outermost quotes (by length) come from. That message had quoted the deeper
levels itself, so these count only if the outer ones come from no known message. Hence a greeting that half the mailbox
ends with joins nothing. Replies connect the messages to conversations, which are returned in order and without quotes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.components import connected_components
from eventsieve.llm.storage import stored

_MARKS = r"^[\s>]*>"


def parse_lines(text: Column) -> Column:
    """Every line that is not blank, in order: its `level` (0: the message's own words) and the `line` without marks."""

    def parse(raw: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(raw, _MARKS, 0), r"\s", ""))
        return F.struct(level.alias("level"), F.regexp_replace(raw, _MARKS + r"\s?", "").alias("line"))

    return F.filter(F.transform(F.split(text, r"\r?\n"), parse), lambda x: F.trim(x["line"]) != "")


def hash_passages(messages: DataFrame) -> DataFrame:
    """A `key` for every passage of several lines (`whole`) and for every line: `message_id`, `level`, `key`, `whole`, `weight`."""
    lines = messages.select("message_id", parse_lines(F.col("text")).alias("lines"))
    new_level = F.filter(
        F.transform("lines", lambda _, i: i), lambda i: (i == 0) | (F.get("lines", i - 1)["level"] != F.get("lines", i)["level"])
    )
    starts = lines.select("*", new_level.alias("starts"))
    end = F.size("lines")
    cut = F.transform("starts", lambda s, i: F.slice("lines", s + 1, F.coalesce(F.get("starts", i + 1), end) - s))
    passages = starts.select("message_id", F.explode(cut).alias("passage"))
    normal = F.transform("passage", lambda x: F.lower(F.trim(F.regexp_replace(x["line"], r"\s+", " "))))
    passages = passages.select("message_id", F.get("passage", F.lit(0))["level"].alias("level"), normal.alias("lines"))
    singles = F.transform("lines", lambda line: F.array(line))
    parts = F.when(F.size("lines") > 1, F.array_append(singles, F.col("lines"))).otherwise(singles)
    return passages.select("message_id", "level", F.explode(parts).alias("part")).select(
        "message_id",
        "level",
        F.struct(F.xxhash64("part").alias("a"), F.xxhash64(F.lit(1), "part").alias("b")).alias("key"),
        (F.size("part") > 1).alias("whole"),
        F.length(F.array_join("part", "")).alias("weight"),
    )


def _origins(quotes: DataFrame, own: DataFrame, width: int) -> DataFrame:
    """For each quoted passage or line, the latest earlier message that wrote it.

    A passage may be as common as it likes: messages are ordered in cells of `width` ids, first inside each cell, then
    cell by cell.
    """
    cell = F.floor(F.col("message_id") / width)
    written = own.select("key", "message_id", F.col("message_id").alias("origin"), F.lit(None).cast("int").alias("level"), F.lit(False).alias("whole"), F.lit(0).alias("weight"))
    asked = quotes.select("key", "message_id", F.lit(None).cast("long").alias("origin"), "level", "whole", "weight")
    both = written.distinct().union(asked).withColumn("cell", cell)
    before = Window.partitionBy("key", "cell").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("origin").over(before)).where("level is not null")
    cells = both.groupBy("key", "cell").agg(F.max("origin").alias("last"))
    earlier = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("key", "cell", F.max("last").over(earlier).alias("far"))
    found = near.join(cells, ["key", "cell"]).withColumn("origin", F.coalesce("near", "far"))
    return found.where("origin is not null").select("message_id", "level", "whole", "weight", "origin")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations from (`message_id`, `text`): `conversation_id`, `position`, `message_id`, `reply_to`, `text`.

    Ids must be unique and grow with time. `text` keeps the message's own lines only. A message without quotes, or
    whose quotes nobody wrote, starts a conversation; so does a null or empty text. Repeated texts are told apart by their
    ids. Very long texts are read whole. Rows without an id are left out, other columns are ignored, and an empty table
    gives no row.
    """
    messages = messages.where("message_id is not null")
    messages = messages.select(F.col("message_id").cast("long").alias("message_id"), F.col("text").alias("text"))
    span = messages.agg(F.min("message_id"), F.max("message_id"), F.count("*")).first()
    width = max(int(((span[1] or 0) - (span[0] or 0)) / math.sqrt(span[2] or 1)), 1)
    passages = stored(hash_passages(messages), "message-passages")

    quotes = passages.where("level > 0")
    origins = _origins(quotes, passages.where("level = 0"), width)
    weights = [F.sum(F.when(F.col("whole") == whole, F.col("weight")).otherwise(0)).alias(name) for name, whole in (("passages", True), ("lines", False))]
    votes = origins.groupBy("message_id", "level", "origin").agg(*weights)
    best = F.max_by("origin", F.struct(-F.col("level"), F.col("passages"), F.col("lines"), F.col("origin")))
    replies = stored(votes.groupBy("message_id").agg(best.alias("reply_to")), "message-replies")
    groups = connected_components(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))

    rows = messages.select("message_id").join(replies, "message_id", "left")
    rows = rows.join(groups.withColumnRenamed("id", "message_id"), "message_id", "left")
    rows = rows.withColumn("conversation_id", F.coalesce("component", "message_id")).withColumn("cell", F.floor(F.col("message_id") / width))
    sizes = rows.groupBy("conversation_id", "cell").agg(F.count("*").alias("n"))
    start = F.sum("n").over(Window.partitionBy("conversation_id").orderBy("cell")) - F.col("n")
    nth = F.row_number().over(Window.partitionBy("conversation_id", "cell").orderBy("message_id"))
    placed = rows.withColumn("nth", nth).join(sizes.select("conversation_id", "cell", start.alias("start")), ["conversation_id", "cell"])
    own = F.transform(F.filter(parse_lines(F.col("text")), lambda x: x["level"] == 0), lambda x: x["line"])
    texts = messages.select("message_id", F.coalesce(F.array_join(own, "\n"), F.lit("")).alias("text"))
    return placed.join(texts, "message_id").select(
        "conversation_id", (F.col("start") + F.col("nth") - 1).alias("position"), "message_id", "reply_to", "text"
    )
