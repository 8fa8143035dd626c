"""Uniform shuffle of a corpus into shards of exact sizes, in DataFrame expressions alone.

A uniform random permutation of N rows, cut into shards of fixed sizes, sends a random number of rows from every
input partition to every shard. Those counts follow a multivariate hypergeometric law, so they can be drawn first:

1. every input partition permutes its own rows, which numbers them from 0;
2. the *communication matrix* (partition x shard) is drawn with exact row and column sums;
3. the permuted rows of a partition go to the shards in runs of the drawn lengths;
4. each shard permutes what it received, which gives every row its slot.

The matrix comes from a tree: the list of partitions is halved again and again, and each half gets its share of every
shard by hypergeometric draws. Its size is partitions x shards, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventsieve.llm.storage import stored

_NONE = "array<bigint>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def hypergeometric(good: Column, bad: Column, draws: Column, u: Column) -> Column:
    """How many of `draws` balls, taken from `good` + `bad`, are good: the inverse distribution at `u`.

    Sums the weights from 10 standard deviations and 20 balls below the mean to as far above it; the mass outside is
    below 1e-20, less than double precision resolves.
    """
    total = F.greatest(good + bad, F.lit(1)).cast("double")
    mean = draws * (good / total)
    spread = 20 + 10 * F.sqrt(F.greatest(mean * (bad / total) * (total - draws) / F.greatest(total - 1, F.lit(1)), F.lit(0.0)))
    zero = F.lit(0).cast("long")
    lowest = F.greatest(zero, draws - bad, F.floor(mean - spread))
    highest = F.least(draws, good, F.ceil(mean + spread))

    def pick(s: Column) -> Column:
        steps = F.when(s.hi > s.lo, F.sequence(s.lo + 1, s.hi)).otherwise(F.array().cast(_NONE))

        def weight(before: Column, k: Column) -> Column:
            return before * ((good - k + 1) / k.cast("double")) * ((draws - k + 1) / (bad - draws + k).cast("double"))

        one = F.lit(1.0)
        mass = F.aggregate(
            steps,
            F.struct(one.alias("w"), one.alias("sum")),
            lambda a, k: _let(weight(a.w, k), lambda w: F.struct(w.alias("w"), (a.sum + w).alias("sum"))),
            lambda a: a.sum,
        )
        return _let(
            mass * u,
            lambda target: F.aggregate(
                steps,
                F.struct(one.alias("w"), one.alias("sum"), s.lo.alias("k")),
                lambda a, k: _let(
                    weight(a.w, k),
                    lambda w: F.struct(
                        w.alias("w"), (a.sum + w).alias("sum"), F.when(a.sum <= target, k).otherwise(a.k).alias("k")
                    ),
                ),
                lambda a: a.k,
            ),
        )

    return _let(F.struct(lowest.cast("long").alias("lo"), highest.cast("long").alias("hi")), pick)


def _draw_shares(quotas: Column, rows: Column, *seed: Column) -> Column:
    """Split off `rows` rows from the shards' quotas: how many of them each shard gives."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(rows.alias("draws"), total.alias("rest"), F.array().cast(_NONE).alias("out"))

    def take(a: Column, quota: Column) -> Column:
        u = _uniform(*seed, F.size(a.out))
        return _let(
            hypergeometric(quota, a.rest - quota, a.draws, u),
            lambda x: F.struct(
                (a.draws - x).alias("draws"), (a.rest - quota).alias("rest"), F.concat(a.out, F.array(x)).alias("out")
            ),
        )

    return F.aggregate(quotas, start, take, lambda a: a.out)


def communication_matrix(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """From (`block`, `n`): for every block, `bounds`, the running total of its rows for the shards in turn.

    Shard sizes differ by one at most, the first shards being the larger ones.
    """
    n_blocks = blocks.count()
    every = F.sort_array(F.collect_list(F.struct("block", F.col("n").cast("long").alias("n"))))
    total = F.sum("n").cast("long")
    sizes = F.array(*[F.floor((total + shards - 1 - s) / shards).cast("long") for s in range(shards)])
    nodes = blocks.agg(every.alias("blocks"), sizes.alias("quotas")).where(F.size("blocks") > 0)
    for level in range(math.ceil(math.log2(max(n_blocks, 1)))):
        half = F.ceil(F.size("blocks") / 2).cast("int")
        nodes = nodes.withColumns(
            {"left": F.slice("blocks", 1, half), "right": F.slice("blocks", half + 1, F.size("blocks"))}
        )
        rows = F.aggregate("left", F.lit(0).cast("long"), lambda a, b: a + b.n)
        share = _draw_shares(F.col("quotas"), rows, F.lit(seed), F.lit(level), F.col("left")[0].block)
        nodes = nodes.withColumn("share", F.when(F.size("right") > 0, share).otherwise(F.col("quotas")))
        rest = F.zip_with("quotas", "share", lambda q, s: q - s)
        children = F.array(
            F.struct(F.col("left").alias("blocks"), F.col("share").alias("quotas")),
            F.struct(F.col("right").alias("blocks"), rest.alias("quotas")),
        )
        nodes = nodes.select(F.inline(children)).where(F.size("blocks") > 0)
        if level % 6 == 5:
            nodes = nodes.repartition("blocks")  # by now there are enough nodes to share out the draws
    running = F.aggregate(
        "quotas",
        F.array().cast(_NONE),
        lambda out, q: F.concat(out, F.array(q + F.coalesce(F.try_element_at(out, F.lit(-1)), F.lit(0)))),
    )
    return nodes.select(F.col("blocks")[0].block.alias("block"), running.alias("bounds"))


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """Every row of `docs`, whole, as the struct `row`, with its `shard` and its gapless `slot` there (from 0).

    Any columns are allowed, null or not, under any names. Equal rows are shuffled like others. An empty table gives
    an empty result; with fewer rows than shards, the last shards stay empty.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    permuted = (
        docs.select(row.alias("row"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"))
        .withColumn("block", F.spark_partition_id())
        .sortWithinPartitions("first")
        .withColumn("seat", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .drop("first")
    )
    permuted = stored(permuted, "permuted-rows")
    blocks = permuted.groupBy("block").agg(F.count("*").alias("n"))
    matrix = stored(communication_matrix(blocks, shards, seed), "communication-matrix")
    # A shard is permuted in cells, about as many as a cell has rows, so that no task needs a whole shard.
    cells = math.ceil(math.sqrt(permuted.count() / shards)) or 1
    shard = F.size(F.filter("bounds", lambda b: b <= F.col("seat")))
    sent = permuted.join(matrix, "block").withColumns(
        {"shard": shard, "cell": F.floor(F.col("second") * cells).cast("int")}
    )
    in_order = Window.partitionBy("shard").orderBy("cell")
    starts = sent.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "cell", (F.sum("n").over(in_order) - F.col("n")).alias("cell_start"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("second", "block", "seat")
    placed = sent.select("row", "shard", "cell", F.row_number().over(in_cell).alias("nth"))
    slot = F.col("cell_start") + F.col("nth") - 1
    return placed.join(starts, ["shard", "cell"]).select("row", "shard", slot.alias("slot"))
