"""Mix sources to target weights, with exact quotas for every output shard.

Sources share the corpus size by weight; none is repeated more than `max_repeats` times, and what it cannot give is
shared among the others. Each source's documents are put in a random but fixed order and cut into *blocks* of about
`block_size`. A source gives whole passes over its documents and then its first blocks until its target is met.

Which shard gets which block is decided by a splitting tree: the shards are halved again and again, and each half
draws its number of blocks from the sources by a multivariate hypergeometric law. Every shard thus has exactly its
number of blocks, with a composition as of a uniform shuffle. A shard's blocks are disjoint stretches of the sources'
permuted blocks; the shard then shuffles its documents locally.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"

_PLAN = "missing boolean, name string, source_size long, target double, width double, tickets long, bounds array<long>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Share the total of `sizes` by weight; a target over `max_repeats` sizes is cut and the excess shared again."""
    caps, targets = sizes * max_repeats, np.zeros(len(sizes))
    free, left = sizes > 0, float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Shares of `quotas` (one for each source) for the shards, whose totals differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    left, total = shards // 2, int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def place_documents(
    docs: DataFrame,
    size: Column,
    shards: int = 64,
    block_size: int = 20_000,
    max_repeats: float = 3.0,
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 29,
) -> DataFrame:
    """Every row of `docs` as the struct `row`, with `size`, `source_size`, `target` and `places`.

    `places` holds the shard of each copy that the mix takes, so an empty array means that the row is left out. `docs`
    needs `doc_id`, `text` and `source`; other columns are carried whatever their names. Weights repeat over the
    sources by name, a null source being the last. Rows of no size are left out unless their source has blocks to give
    at that point of its order; a source of no size at all has target 0. Equal rows are placed alike or next to each
    other; the same input always gives the same mix.
    """
    source = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), source.alias("from"), size.alias("size"), order.alias("order"))

    # A source's running size is summed in cells, about as many as a cell has rows: no task needs a whole source.
    cells = math.ceil(math.sqrt(docs.count())) or 1
    rows = rows.withColumn("cell", F.pmod(F.shiftrightunsigned("order", 20), F.lit(cells)))
    by_cell = rows.groupBy("from", "cell").agg(F.sum("size").alias("cell_size"))
    before = F.sum("cell_size").over(Window.partitionBy("from").orderBy("cell")) - F.col("cell_size")
    starts = by_cell.select("from", "cell", before.alias("cell_start"))
    in_cell = Window.partitionBy("from", "cell").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(in_cell), F.lit(0)))

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        table = sources.sort_values(["missing", "name"]).reset_index(drop=True)
        sizes = table["source_size"].to_numpy(np.float64)
        targets = share_targets(sizes, np.resize(weights, len(sizes)), max_repeats)
        blocks = np.ceil(sizes / block_size).astype(np.int64)
        width = sizes / np.maximum(blocks, 1)
        passes = np.floor(targets / np.maximum(sizes, 1))
        rest = np.ceil((targets - passes * sizes) / np.maximum(width, 1)).astype(np.int64)
        tickets = passes.astype(np.int64) * blocks + rest
        shares = split_quotas(tickets, shards, np.random.default_rng(seed))
        table["target"], table["width"], table["tickets"] = targets, width, tickets
        table["bounds"] = list(np.cumsum(shares, axis=0).T)
        return table[["missing", "name", "source_size", "target", "width", "tickets", "bounds"]]

    # One row for each source, however many documents there are.
    totals = by_cell.groupBy("from").agg(F.sum("cell_size").alias("source_size"))
    plans = totals.select("from.*", "source_size").groupBy().applyInPandas(plan, _PLAN)
    plans = plans.withColumn("from", F.struct("missing", "name")).drop("missing", "name")

    placed = rows.join(starts, ["from", "cell"]).join(plans, "from")
    start = F.col("cell_start") + F.col("before")
    # What the target still lacks at the middle of the document, in the first pass: the last one taken is the nearest.
    left = F.col("target") - start - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.ceil(left / F.col("source_size")), F.lit(0))).otherwise(0)
    n_blocks = F.ceil(F.col("source_size") / F.greatest("width", F.lit(1.0)))
    block = F.least(F.floor(start / F.greatest("width", F.lit(1.0))), n_blocks - 1)

    def shard_of(nth_pass: Column) -> Column:
        ticket = F.least(nth_pass * n_blocks + block, F.col("tickets") - 1)
        # 7919 is prime, so its multiples reach every ticket once unless it divides their number.
        step = F.when(F.col("tickets") % 7919 == 0, 1).otherwise(7919)
        permuted = F.pmod(ticket * step, F.col("tickets"))
        return F.size(F.filter("bounds", lambda b: b <= permuted))

    passes = F.sequence(F.lit(0).cast("long"), F.col("copies").cast("long") - 1)
    places = F.when(F.col("copies") > 0, F.transform(passes, shard_of)).otherwise(F.array().cast("array<int>"))
    return placed.withColumn("copies", copies).select("row", "size", "source_size", "target", places.alias("places"))


def mixed_documents(placed: DataFrame, seed: int = 31) -> DataFrame:
    """The mix itself: one row for each copy taken, grouped by shard and in random order inside it."""
    copies = placed.select("row", F.posexplode("places").alias("copy", "shard"))
    copies = copies.withColumn("turn", F.xxhash64(F.lit(seed), F.col("copy"), F.col("row.doc_id"), F.col("row.text")))
    return copies.repartitionByRange("shard", "turn").sortWithinPartitions("shard", "turn").select("row.*")
