"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every document has a set of shingles and a *sketch*: for each of 64 random orders of all shingles, the first one in
its set. Two sets agree on such a choice with a probability equal to their Jaccard similarity.

Several independent trees branch the documents by chosen shingles of the sketch. A document follows the path of its
own choices, so similar ones tend to stay together. Large nodes branch by two choices at a time, more than one over the
similarity sought, so that similar pairs do not thin out with depth. Once a node is small, its sketches are compared
exhaustively, and documents that may be similar form a group. Groups are then checked on the full sets. A pair missed by
one tree is found by another with high probability; the number of trees sets the recall.

Nodes that are still large after a few choices hold documents that are all alike, such as pages of one template, and more
choices would not part them. They are cut into parts, and every two parts are compared, so no pair is left out.

Equal sets are merged before anything else, so copies cost nothing, and only links that connect something new leave a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.components import Forest, connected_components
from eventsieve.llm.storage import group_offsets, stored, whole_groups
from eventsieve.llm.words import WordHasher, batches_by_size, distinct_shingles, mix64

CHOICES = 64
TREES = 8
NODE_ROWS = 20_000  # larger nodes branch
LEAF_ROWS = 2_048  # larger nodes are compared in parts
LEVELS = 3  # of branching, by two choices each
ID_BITS = 1 << 26
SLACK = 0.2  # sketches of a similar pair fall this far below its similarity less than once in 10,000 pairs

_FACTORS = mix64(np.arange(CHOICES, dtype=np.uint64), seed=101) | np.uint64(1)
_MASKS = mix64(np.arange(CHOICES, dtype=np.uint64), seed=102)


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each non-empty set, as rows of 32-bit values."""
    values = np.concatenate(sets)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), CHOICES), np.uint32)
    for i in range(CHOICES):
        out[:, i] = np.minimum.reduceat((values ^ _MASKS[i]) * _FACTORS[i], begins) >> np.uint64(32)
    return out


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document: number of distinct shingles, a 128-bit fingerprint of the set, its sketch and the sketch in brief (null if empty)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_by_size(texts):
                sets = distinct_shingles(hasher, texts[part], width)
                full = [i for i, s in enumerate(sets) if len(s)]
                sketches: list[bytes | None] = [None] * len(sets)
                briefs: list[bytes | None] = [None] * len(sets)
                if full:
                    for i, row in zip(full, sketch_sets([sets[i] for i in full]), strict=True):
                        sketches[i], briefs[i] = row.tobytes(), row.astype(np.uint8).tobytes()
                prints = [[int(mix64(s, seed).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (7, 8)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part.start : part.stop],
                        pa.array([len(s) for s in sets], pa.int64()),
                        *[pa.array(p, pa.int64()) for p in prints],
                        pa.array(sketches, pa.binary()),
                        pa.array(briefs, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "sketch", "brief"],
                )

    columns = "doc_id long, n_shingles long, print_a long, print_b long, sketch binary, brief binary"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(sketch, columns)


def _branch(rows: DataFrame, sketches: DataFrame, level: int) -> DataFrame:
    """Send the rows of large nodes on by two more choices, which depend on the node."""
    first = F.pmod(F.xxhash64(F.lit(level), "node"), F.lit(CHOICES)).cast("int")
    second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(level)), F.lit(CHOICES - 1)), F.lit(CHOICES)).cast("int")
    ways = [F.xxhash64("node", choice, F.substring("sketch", choice * 4 + 1, F.lit(4))) for choice in (first, second)]
    return rows.join(sketches, "id").select("id", F.explode(F.array(*ways)).alias("node"))


def _part_pairs(large: DataFrame, node_rows: int) -> DataFrame:
    """Cut nodes with `n` rows into parts of half the permitted size, and give every two parts a node of their own."""
    parts = F.ceil(F.col("n") / F.lit(node_rows / 2)).cast("int")
    part = large.select("node", "id", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    others = part.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).where("part != other")
    return others.select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "id")


def build_nodes(sketches: DataFrame, trees: int, node_rows: int) -> DataFrame:
    """From (`id`, `sketch`): rows (`node`, `id`) of all nodes with two documents or more, of about `node_rows` at most."""

    def first(tree: int) -> Column:
        value = F.substring("sketch", tree * 4 + 1, 4)
        return F.xxhash64(F.lit(tree), value)

    rows = sketches.select("id", F.explode(F.array(*[first(t) for t in range(trees)])).alias("node"))
    done = []
    for level in range(LEVELS + 1):
        sizes = stored(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
        done.append(rows.join(sizes.where(F.col("n") <= node_rows).select("node"), "node").select("node", "id"))
        large = sizes.where(F.col("n") > node_rows)
        if large.isEmpty():
            break
        rows = rows.join(large, "node")
        if level < LEVELS:
            rows = stored(_branch(rows, sketches, level + 1), "large-nodes")
        else:
            done.append(_part_pairs(rows, node_rows))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _leaves(size: int, leaf_rows: int) -> Iterator[np.ndarray]:
    """Cover every pair of a node's members by leaves: the whole node, or every two of its parts."""
    if size <= leaf_rows:
        yield np.arange(size)
        return
    parts = np.array_split(np.arange(size), -(-2 * size // leaf_rows))
    for i, a in enumerate(parts):
        for b in parts[i + 1 :]:
            yield np.concatenate([a, b])


def _likely_groups(sketches: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """Split a leaf into groups connected by sketches that agree on a share of `least` or more."""
    if len(sketches) == 2:
        if np.count_nonzero(sketches[0] == sketches[1]) >= least * CHOICES:
            yield np.arange(2)
        return
    forest = Forest(len(sketches))
    for i in range(len(sketches) - 1):
        agree = np.count_nonzero(sketches[i + 1 :] == sketches[i], axis=1)
        for j in np.flatnonzero(agree >= least * CHOICES).tolist():
            forest.join(i, i + 1 + j)
    roots = np.array([forest.root(i) for i in range(len(sketches))])
    order = np.argsort(roots, kind="stable")
    offsets = group_offsets(roots[order])
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - begin > 1:
            yield order[begin:end]


def _group_search(least: float, leaf_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            nodes, ids = table["node"].to_numpy(), table["id"].to_numpy()
            # The lowest byte of each choice is enough to compare sketches, as other choices seldom share it.
            sketches = np.frombuffer(b"".join(table["brief"].to_pylist()), np.uint8).reshape(-1, CHOICES)
            offsets = group_offsets(nodes)
            groups, members = [], []
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = sketches[begin:end]
                for leaf in _leaves(end - begin, leaf_rows):
                    for group in _likely_groups(own[leaf], least):
                        found = np.sort(ids[begin + leaf[group]])
                        weights = mix64(found.view(np.uint64), seed=9)
                        groups.append(np.full(len(found), weights.sum(dtype=np.uint64)).view(np.int64))
                        members.append(found)
            if groups:
                columns = [pa.array(np.concatenate(groups)), pa.array(np.concatenate(members))]
                yield pa.RecordBatch.from_arrays(columns, ["group", "id"])

    return search


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the full sets of each group's documents; gives links that connect all that is similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            offsets = group_offsets(table["group"].to_numpy())
            ids, raw = table["id"].to_numpy(), table["shingles"].to_pylist()
            links = []
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                sizes = np.array([len(r) // 8 for r in raw[begin:end]])
                values, codes = np.unique(np.frombuffer(b"".join(raw[begin:end]), np.uint64), return_inverse=True)
                starts = np.concatenate([[0], np.cumsum(sizes)])
                forest, inside = Forest(end - begin), np.zeros(len(values), bool)
                for i in range(end - begin - 1):
                    if len({forest.root(j) for j in range(i, end - begin)}) == 1:
                        continue
                    own = codes[starts[i] : starts[i + 1]]
                    inside[own] = True
                    common = np.add.reduceat(inside[codes[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
                    inside[own] = False
                    joint = sizes[i] + sizes[i + 1 :] - common
                    for j in np.flatnonzero(100 * common >= percent * joint).tolist():
                        if forest.join(i, i + 1 + j):
                            links.append((ids[begin + i], ids[begin + i + 1 + j]))
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return confirm


def _id_bitmap(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each id, in a table of fixed size."""
    bit = F.pmod(F.col("id"), F.lit(ID_BITS))
    place, mask = F.shiftright(bit, 6).alias("place"), F.expr(f"shiftleft(1L, cast(pmod(id, {ID_BITS}) % 64 as int))")
    found = ids.groupBy(place).agg(F.bit_or(mask).alias("bits")).toArrow()
    bitmap = np.zeros(ID_BITS // 64, np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _shingles(docs: DataFrame, width: int, wanted: np.ndarray) -> DataFrame:
    """The shingles of the documents whose ids are in the bitmap, so that no other document is moved."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            bit = batch.column(0).to_numpy(zero_copy_only=False) % ID_BITS
            batch = batch.filter(pa.array((wanted[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1))
            texts = batch.column(1).to_pylist()
            for part in batches_by_size(texts):
                sets = [s.tobytes() for s in distinct_shingles(hasher, texts[part], width)]
                ids = batch.column(0)[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(extract, "id long, shingles binary")


def near_duplicates(
    docs: DataFrame,
    percent: int = 85,
    width: int = 5,
    trees: int = TREES,
    node_rows: int = NODE_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_shingles`, and `component_id`, the smallest id that it is linked to.

    Two documents are linked if the shingles they share are at least `percent` of all their distinct shingles. A text
    of fewer than `width` words is one shingle; null texts and texts without words link with nothing. Ids must be
    unique and not null for links to mean anything; other columns are ignored.
    """
    sketched = stored(sketch_documents(docs, width), "document-sketches")
    same = ["n_shingles", "print_a", "print_b"]
    first = F.min(F.struct(F.col("doc_id").alias("id"), F.col("sketch"), F.col("brief")))
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(first.alias("first")).select(*same, "first.*")
    classes = stored(classes, "distinct-sets")

    sketches = classes.select("id", "sketch")
    nodes = build_nodes(sketches, trees, node_rows).join(classes.select("id", "brief"), "id")
    search = _group_search(percent / 100 - SLACK, leaf_rows)
    groups = nodes.repartition("node").sortWithinPartitions("node", "id").mapInArrow(search, "group long, id long")
    groups = stored(groups.distinct(), "likely-groups")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text")).where("id is not null")
    sets = _shingles(texts, width, _id_bitmap(groups))
    checked = groups.join(sets, "id").repartition("group").sortWithinPartitions("group", "id")
    links = checked.mapInArrow(_confirm(percent), "a long, b long")

    linked = connected_components(links)
    joined = classes.join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = sketched.select("doc_id", *same).join(joined, same, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The rows of `docs` without near duplicates: of each linked group only the one with the smallest id stays."""
    found = near_duplicates(docs, percent, width)
    gone = found.where("component_id != doc_id").select(F.col("doc_id").alias("_gone"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), F.col("doc_id").alias("_id")).join(gone, F.col("_id") == F.col("_gone"), "left_anti").select("row.*")
