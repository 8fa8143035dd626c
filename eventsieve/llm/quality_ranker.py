"""Rank documents by quality, learned from preferences between labelled documents.

A Bradley-Terry model gives every document a score so that the chance of preferring one over another is the logistic
function of the difference of their scores. Each training pair puts a document labelled good against one labelled
bad; the score is linear in style features, so training is logistic regression on feature differences.

The features describe how a text is written, not what it says: which classes of characters follow each other, how
often words, lines and word pairs repeat, and how long words are. They need no language and no vocabulary.

The threshold is a quantile of the scores of all documents: of 1,000 such quantiles, the one that best separates the
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.words import WordHasher, batches_by_size, mix64

# Blank, line break, lower-case and upper-case ASCII letter, digit, sentence mark, other ASCII mark, beyond ASCII.
_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[[9, 11, 12, 13, 32]] = 0
_CLASSES[10] = 1
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = 2, 3, 4
_CLASSES[[ord(c) for c in ".,;:'"]] = 5
_CLASSES[128:] = 7
_N_CLASSES = 8
N_FEATURES = _N_CLASSES**2 + 6


def _distinct_share(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's values are different, as a share."""
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    distinct = np.unique(mix64(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(text[distinct], minlength=len(counts)) / np.maximum(counts, 1)


def style_features(hasher: WordHasher, texts: list[str | None]) -> np.ndarray:
    """One row of features for each text; a null text counts as empty."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) for r in raw])
    classes = _CLASSES[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    pairs = classes[:-1].astype(np.int64) * _N_CLASSES + classes[1:]
    inside = text[:-1] == text[1:]
    cells = _N_CLASSES**2
    table = np.bincount(text[:-1][inside] * cells + pairs[inside], minlength=len(texts) * cells).reshape(-1, cells)
    words, offsets = hasher(texts)
    counts = np.diff(offsets)
    couples = mix64(words[:-1]) + words[1:] if len(words) else words
    couple_offsets = np.minimum(offsets, len(couples))
    lines = np.array([r.count(b"\n") + 1 for r in raw])
    distinct_lines = np.array([len(set(r.split(b"\n"))) for r in raw])
    more = [
        _distinct_share(words, offsets),
        _distinct_share(couples, couple_offsets),
        distinct_lines / lines,
        np.log1p(counts) / 10,
        np.log1p(sizes / np.maximum(counts, 1)),
        counts == 0,
    ]
    return np.column_stack([np.sqrt(table / np.maximum(sizes - 1, 1)[:, None]), *more]).astype(np.float64)


def features_of(texts: list[str | None]) -> np.ndarray:
    hasher = WordHasher()
    parts = [style_features(hasher, texts[part]) for part in batches_by_size(texts)]
    return np.vstack(parts) if parts else np.zeros((0, N_FEATURES))


@dataclass(frozen=True)
class Ranker:
    """A linear score over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = 200_000, penalty: float = 1e-3, seed: int = 5) -> Ranker:
    """Fit the ranker on random pairs of a good and a bad document, by Newton steps on the logistic loss.

    Without documents of both kinds there is nothing to prefer, and every score is 0.
    """
    mean, scale = features.mean(axis=0) if len(features) else np.zeros(N_FEATURES), np.ones(N_FEATURES)
    weights = np.zeros(features.shape[1])
    if good.any() and not good.all():
        deviation = features.std(axis=0)
        scale = np.where(deviation > 1e-9, deviation, 1.0)
        table = np.clip((features - mean) / scale, -8, 8)
        rng = np.random.default_rng(seed)
        better, worse = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
        delta = table[better] - table[worse]
        for _ in range(12):
            wrong = 1 / (1 + np.exp(np.clip(delta @ weights, -30, 30)))
            gradient = delta.T @ wrong / pairs - penalty * weights
            curvature = (delta * (wrong * (1 - wrong))[:, None]).T @ delta / pairs
            step = np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
    return Ranker(mean, scale, weights)


def train_ranker(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000) -> tuple[Ranker, np.ndarray, np.ndarray]:
    """Train on labelled documents; returns the ranker, their scores and which of them are good.

    At most `most_rows` labelled documents are used, chosen by a hash of their id. Rows without id or label are
    ignored; a document labelled more than once is good only if all its labels say so.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def extract(batches):
        for batch in batches:
            table = features_of(batch["text"].tolist())
            yield pd.DataFrame({"label": batch["label"], "features": list(table)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    rows = texts.join(chosen, "doc_id").select("doc_id", "label", "text")
    table = rows.mapInPandas(extract, "label double, features array<double>").toPandas()
    features = np.array(table["features"].tolist(), np.float64).reshape(-1, N_FEATURES)
    order = np.lexsort([*features.T, table["label"]])  # whatever order the rows arrive in
    features, good = features[order], table["label"].to_numpy()[order] > 0
    ranker = fit_pairs(features, good)
    return ranker, ranker(features), good


def raw_score(ranker: Ranker, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranker(features_of(texts.tolist())))

    return score(text)


def best_quantile(quantiles: np.ndarray, scores: np.ndarray, good: np.ndarray) -> float:
    """The quantile that gets most labelled documents right as a threshold; the middle one of equals."""
    if not len(quantiles) or not good.any() or good.all():
        return -np.inf
    bad, fine = np.sort(scores[~good]), np.sort(scores[good])
    right = np.searchsorted(bad, quantiles) + len(fine) - np.searchsorted(fine, quantiles)
    best = np.flatnonzero(right == right.max())
    return float((quantiles[best[0]] + quantiles[best[-1]]) / 2)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """`docs` with `quality_score`, from 0 to 1; at `threshold` and above, a document counts as good.

    The chosen quantile of the raw scores maps to `threshold`, the rest by the logistic function. Every row gets a
    score, null and empty texts too; with labels of one kind only, or none, every row counts as good.
    """
    ranker, scores, good = train_ranker(docs, labels)
    raw = raw_score(ranker, F.col("text"))
    steps = [i / 1000 for i in range(1, 1000)]
    quantiles = docs.select(raw.alias("raw")).agg(F.percentile_approx("raw", steps, 20_000)).first()[0] or []
    cut = best_quantile(np.array(quantiles), scores, good)
    if np.isinf(cut):
        return docs.withColumn("quality_score", F.lit((1 + threshold) / 2))
    shift = float(np.log(threshold / (1 - threshold)))
    return docs.withColumn("quality_score", 1 / (1 + F.exp(-(raw - F.lit(cut)) - F.lit(shift))))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` that count as good, with their columns as they are."""
    scored = score_quality(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text"), labels, threshold)
    return scored.where(F.col("quality_score") >= threshold).select("row.*")
