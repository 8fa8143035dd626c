"""Near-duplicate embeddings by range search on robust-pruned neighbour graphs.

Only vectors with equal labels and lengths are compared. Equal vectors are merged first. Each label's vectors are then
dealt to overlapping cluster shards: a vector belongs to its nearest centre's shard and visits every other shard in
which a vector within range of it could be at home. So each close pair meets in the home shard of either side.

In every shard a flat graph is built: a vector's nearest neighbours, pruned so that the edges left point in different
directions. A vector's adjacency lists from all its shards are joined. The search then starts at a shard's medoid,
walks greedily towards the query, and once it is near enough keeps expanding everything in range. Each shard audits
its recall against an exhaustive comparison of some queries; where it is too low, the search is repeated with a wider
beam, and at last exhaustively. Every link is verified in double precision.

In a tight cluster every vector visits every shard. A shard of too many rows is therefore dealt into parts by a hash of
the id: its own vectors get a graph for each part, and every part of all its vectors searches each of them in a group of
its own. Where much of a shard is near each query, all its vectors are compared, as a walk would reach them anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.components import Forest, connected_components
from eventsieve.llm.storage import stored

SHARD_ROWS = 2_000
PART_ROWS = 4_000  # of a shard that one task compares with each other
SAMPLE_ROWS = 100_000  # vectors that the centres are fitted on, over all labels
DEGREE = 16
CANDIDATES = 48
BEAM = 24
AUDITED = 64
LEAST_RECALL = 0.99
CROWDED = 0.05  # of a shard's vectors near a query, from which on a walk costs more than comparing all

_KEY = ["label", "length"]


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.array(vectors.tolist(), np.float64)
    table = table / np.abs(table).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def fit_centres(vectors: np.ndarray, n: int, seed: int = 3, steps: int = 8) -> np.ndarray:
    """Centres of `n` clusters by Lloyd's algorithm, started from random vectors."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(n, len(vectors)), replace=False)]
    for _ in range(steps if n > 1 else 1):
        nearest = np.argmax(vectors @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def shards_of(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, shard, at home) for each vector's own shard and those whose vectors may be within `reach` of it."""
    squares = ((vectors * vectors).sum(axis=1)[:, None] - 2 * vectors @ centres.T) + (centres * centres).sum(axis=1)
    home = squares.argmin(axis=1)
    gaps = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(axis=2), 1e-18))[home]
    beyond = (squares - squares[np.arange(len(vectors)), home][:, None]) / (2 * gaps)  # to the plane between centres
    near = beyond <= reach
    near[np.arange(len(vectors)), home] = True
    rows, shards = np.nonzero(near)
    return rows, shards, home[rows] == shards


def prune_neighbours(likeness: np.ndarray, degree: int, candidates: int, slack: float = 1.2) -> np.ndarray:
    """Robust pruning of each vector's nearest candidates: (vector x degree) neighbours, -1 where there are fewer.

    Takes the nearest candidate left, then drops those that are closer to it, by the factor `slack`, than to the vector.
    """
    n = len(likeness)
    k = min(candidates, n - 1)
    if k < 1:
        return np.full((n, degree), -1)
    own = likeness.copy()
    np.fill_diagonal(own, -np.inf)
    near = np.argpartition(-own, k - 1, axis=1)[:, :k]
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(own, near, axis=1), 0))
    out = np.full((n, degree), -1)
    rows = np.arange(n)
    for step in range(degree):
        best = distance.argmin(axis=1)
        left = np.isfinite(distance[rows, best])
        chosen = near[rows, best]
        out[left, step] = chosen[left]
        between = np.sqrt(np.maximum(2 - 2 * likeness[chosen[:, None], near], 0))
        distance = np.where(slack * between <= distance, np.inf, distance)
        distance[rows, best] = np.inf
    return out


def _passing(least: float) -> float:
    """Likeness at 1.5 times the distance that `least` stands for."""
    return 1 - 2.25 * (1 - least)


def range_search(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, graph: np.ndarray, start: int, least: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of likeness `least` or more that a walk over the graph reaches.

    `own` says which of the vectors each query is, -1 if it is none of them.

    The expansion starts from what the walk found and from the query's own place. It also passes through vectors up to
    1.5 times as far away, behind which others in range may lie.
    """
    n, passing = len(own), _passing(least)
    every = np.arange(n)
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for missing neighbours
    seen[:, -1] = seen[:, start] = True
    held = np.full((n, beam), -1)
    score, open_ = np.full((n, beam), -np.inf), np.zeros((n, beam), bool)
    held[:, 0], score[:, 0], open_[:, 0] = start, queries @ vectors[start], True
    elsewhere = (own != start) & (own >= 0)
    seen[elsewhere, own[elsewhere]] = True
    hits = [(every, np.full(n, start), score[:, 0].copy()), (every[elsewhere], own[elsewhere], np.ones(elsewhere.sum()))]

    def visit(of: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        new = graph[nodes]
        query = np.repeat(of, new.shape[1])
        pairs = np.unique(query * seen.shape[1] + np.where(new < 0, len(vectors), new).ravel())
        pairs = pairs[~seen.ravel()[pairs]]
        seen.ravel()[pairs] = True
        query, node = np.divmod(pairs, seen.shape[1])
        return query, node, np.einsum("ij,ij->i", queries[query], vectors[node])

    while True:
        best = np.where(open_, score, -np.inf).argmax(axis=1)
        active = every[open_[every, best]]
        if not len(active):
            break
        open_[active, best[active]] = False
        query, node, like = visit(active, held[active, best[active]])
        hits.append((query, node, like))
        if not len(query):
            continue
        place = np.arange(len(query)) - np.searchsorted(query, query)
        wide = graph.shape[1]
        more, more_score = np.full((n, wide), -1), np.full((n, wide), -np.inf)
        more[query, place], more_score[query, place] = node, like
        all_score = np.hstack([score, more_score])
        top = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        score = np.take_along_axis(all_score, top, axis=1)
        held = np.take_along_axis(np.hstack([held, more]), top, axis=1)
        open_ = np.take_along_axis(np.hstack([open_, more_score > -np.inf]), top, axis=1)

    def near(query: np.ndarray, node: np.ndarray, like: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return query[like >= passing], node[like >= passing], like[like >= passing]

    reached = [near(*(np.concatenate(part) for part in zip(*hits, strict=True)))]
    while len(reached[-1][0]):
        reached.append(near(*visit(*reached[-1][:2])))
    query, node, like = (np.concatenate(part) for part in zip(*reached, strict=True))
    return query[like >= least], node[like >= least]


def _search_shard(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, home: np.ndarray, graph: np.ndarray, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All links from any query to the vectors at home in the shard, in blocks of queries."""
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    audited = np.random.default_rng(len(queries)).choice(len(queries), min(AUDITED, len(queries)), replace=False)
    likeness = queries[audited] @ vectors.T
    true = (likeness >= least).sum()
    crowded = len(vectors) > AUDITED and (likeness >= _passing(least)).mean() > CROWDED
    beam = BEAM
    while beam <= 4 * BEAM and not crowded:
        found = range_search(queries[audited], own[audited], vectors, graph, medoid, least, beam)
        if len(found[0]) >= LEAST_RECALL * true:
            break
        beam *= 2
    for begin in range(0, len(queries), 1000):
        block = slice(begin, begin + 1000)
        if beam <= 4 * BEAM and not crowded:
            query, node = range_search(queries[block], own[block], vectors, graph, medoid, least, beam)
        else:
            query, node = np.nonzero(queries[block] @ vectors.T >= least)
        right = home[node] & (own[block][query] != node)
        yield query[right] + begin, node[right]


def near_vectors(
    table: DataFrame, cosine: float = 0.98, shard_rows: int = SHARD_ROWS, part_rows: int = PART_ROWS
) -> DataFrame:
    """Per row of `table` (`vec_id`, `embedding`, `label`): `vec_id`, `n_links`, `component_id`.

    `n_links` counts the other vectors of the same label and length whose cosine is `cosine` or more; `component_id`
    is the smallest id reachable over such links. Vectors that are null, empty or zero, hold null or non-finite
    components, or have no label link with nothing. Ids must be unique; other columns are ignored.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    rows = table.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    rows = stored(rows.withColumn("length", F.size("embedding")), "vectors")

    same = [*_KEY, "embedding"]
    distinct = rows.where("embedding is not null").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    labels = distinct.groupBy(*_KEY).agg(F.count("*").alias("n"))
    share = min(1.0, SAMPLE_ROWS / max(distinct.count(), 1))
    label_type = dict(table.dtypes)["label"]

    def centres(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        found = fit_centres(_unit(part["embedding"]), -(-int(part["n"].iloc[0]) // shard_rows))
        return pd.DataFrame({**{k: part[k].iloc[0] for k in _KEY}, "n": part["n"].iloc[0], "centres": [found.ravel()]})

    in_sample = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1_000_000)) < max(share * 1_000_000, 1)
    first = distinct.groupBy(*_KEY).agg(F.min("id").alias("first"))  # so that no label is without a centre
    sample = distinct.join(first, _KEY).where(in_sample | (F.col("id") == F.col("first"))).join(labels, _KEY)
    fitted = sample.select(*_KEY, "id", "n", "embedding").groupBy(*_KEY)
    fitted = stored(fitted.applyInPandas(centres, f"label {label_type}, length int, n long, centres array<double>"), "vector-centres")

    def assign(vectors: pd.DataFrame, of: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame(columns=[*_KEY, "id", "copies", "own", "visits", "embedding"], dtype=object)
        unit = _unit(vectors["embedding"])
        row, shard, home = shards_of(unit, of["centres"].iloc[0].reshape(-1, unit.shape[1]), reach)
        visits = np.split(shard, np.searchsorted(row, np.arange(1, len(unit))))
        return vectors[[*_KEY, "id", "copies"]].assign(own=shard[home], visits=visits, embedding=list(unit))

    # A label's vectors meet its centres in parts, so that a large label is no single task.
    parts = F.ceil(F.col("n") / 5_000).cast("int")
    dealt = distinct.join(labels, _KEY).withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).drop("n")
    copied = fitted.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).select(*_KEY, "part", "centres")
    keys = [*_KEY, "part"]
    types = f"label {label_type}, length int, id long, copies long, own int, visits array<int>, embedding array<double>"
    placed = dealt.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInPandas(assign, types)
    placed = stored(placed, "vector-shards")

    one_shard = [*_KEY, "shard"]
    visits = placed.select(*_KEY, F.explode("visits").alias("shard"), "own")
    sizes = visits.groupBy(*one_shard).agg(F.count("*").alias("n"), F.count_if(F.col("shard") == F.col("own")).alias("n_home"))
    split = F.col("n") > part_rows

    def n_parts(rows: str) -> Column:
        return F.when(split, F.greatest(F.ceil(F.col(rows) / part_rows), F.lit(1))).otherwise(1).cast("int")

    sizes = sizes.select(*one_shard, split.alias("split"), n_parts("n").alias("askers"), n_parts("n_home").alias("graphs"))
    sizes = stored(sizes, "shard-sizes")  # one row for each shard

    def in_shards(vectors: DataFrame) -> DataFrame:
        """Every vector in each shard it visits, with the part that it asks in and the graph that it may stand in."""
        vectors = vectors.withColumn("shard", F.explode("visits")).withColumn("home", F.col("shard") == F.col("own"))
        vectors = vectors.join(F.broadcast(sizes), one_shard).drop("visits", "own")
        return vectors.withColumns({
            "asker": F.pmod(F.xxhash64("id"), "askers").cast("int"),
            "graph": F.pmod(F.xxhash64(F.lit(2), "id"), "graphs").cast("int"),
        })

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        unit, ids = np.array(part["embedding"].tolist()), part["id"].to_numpy()
        near = prune_neighbours(unit @ unit.T, DEGREE, CANDIDATES)
        lists = [[j for j in row if j >= 0] for row in near.tolist()]
        for i, row in enumerate(near.tolist()):  # edges are walked both ways, and every vector needs one that leads to it
            ends = [j for j in row if j >= 0]
            free = [j for j in ends if len(lists[j]) < 2 * DEGREE] or sorted(ends, key=lambda j: len(lists[j]))[:1]
            for j in free:
                lists[j].append(i)
        return pd.DataFrame({"id": ids, "near": [ids[row] for row in lists]})

    standing = in_shards(placed.drop("copies")).where("home or not split").select(*one_shard, "graph", "id", "embedding")
    lists = standing.groupBy(*one_shard, "graph").applyInPandas(build, "id long, near array<long>")
    graph = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        told, asking = part[part["told"]], part[part["asks"]]
        if not len(told) or not len(asking):
            return pd.DataFrame({"id": part["id"], "linked": part["id"], "n": 0})
        unit, ids = np.array(told["embedding"].tolist()), told["id"].to_numpy()
        copies, home = told["copies"].to_numpy(), told["home"].to_numpy()
        lengths = told["near"].map(len).to_numpy()
        near = np.concatenate(told["near"].tolist()).astype(np.int64) if lengths.sum() else np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        edges = np.full((len(ids), max(int(lengths.max()), 1)), -1)
        here = ids[at] == near  # a list also names vectors of other shards
        row = np.repeat(np.arange(len(ids)), lengths)[here]
        edges[row, np.arange(len(row)) - np.searchsorted(row, row)] = at[here]

        queries, askers = np.array(asking["embedding"].tolist()), asking["id"].to_numpy()
        own = np.minimum(np.searchsorted(ids, askers), len(ids) - 1)
        own = np.where(ids[own] == askers, own, -1)
        every = np.union1d(ids, askers)
        of_node, of_query = np.searchsorted(every, ids), np.searchsorted(every, askers)
        forest, n_links = Forest(len(every)), np.zeros(len(every), np.int64)
        for query, node in _search_shard(queries, own, unit, home, edges, cosine):
            np.add.at(n_links, of_query[query], copies[node])
            forest.join_all(of_query[query], of_node[node])
        return pd.DataFrame({"id": every, "linked": every[forest.roots()], "n": n_links})

    # In a shard of several parts, a vector asks every graph, and one at home is told of to every part.
    asks = F.transform(
        F.sequence(F.lit(0), F.col("graphs") - 1),
        lambda g: F.struct(F.col("asker").alias("asker"), g.alias("graph"), F.lit(True).alias("asks"), (~F.col("split")).alias("told")),
    )
    told = F.transform(
        F.sequence(F.lit(0), F.col("askers") - 1),
        lambda a: F.struct(a.alias("asker"), F.col("graph").alias("graph"), F.lit(False).alias("asks"), F.lit(True).alias("told")),
    )
    meetings = F.when(F.col("split") & F.col("home"), F.concat(asks, told)).otherwise(asks)
    met = in_shards(placed.join(graph, "id")).withColumn("meeting", F.explode(meetings))
    met = met.select(*one_shard, "meeting.*", "home", "id", "copies", "embedding", F.when(F.col("meeting.told"), F.col("near")).alias("near"))
    found = met.groupBy(*one_shard, "asker", "graph").applyInPandas(search, "id long, linked long, n long")
    found = stored(found, "vector-links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n")).join(joined, "id", "left")
    known = distinct.join(counts, "id").select(
        *same, (F.col("n") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    out = rows.select("vec_id", *same).join(known, same, "left")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
