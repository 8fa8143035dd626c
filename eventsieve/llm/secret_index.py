r"""Find credentials in texts with regular expressions, behind a trigram index.

Each rule's expression is turned into a Boolean trigram query: the three-byte strings that any match must contain. For
every batch of texts an inverted index (trigram -> texts) is built over the trigrams that the rules ask for; a rule's
postings are intersected and joined as its query says, and only the remaining texts are searched. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.

Both the index and the queries ignore the case of A-Z, which can only add candidates, never lose one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.words import batches_by_size

#: All of these must hold; each is a choice between sets of trigrams that occur together.
Query = tuple[frozenset[frozenset[bytes]], ...]
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the given group of a match must be at least."""

    kind: str
    pattern: str
    flags: int
    group: int
    shortest: int


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 0, 16),
)


def _strings(part: tuple) -> frozenset[str] | None:
    """All strings that one element of an expression can match, or None if they are many."""
    kind, value = part
    if kind is op.LITERAL:
        return frozenset({chr(value)})
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return frozenset(chr(v) for _, v in value)
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        each = [_sequence_strings(branch) for branch in value[1]]
        return None if None in each else frozenset().union(*each)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _sequence_strings(value[2])
        return once and (once | {""} if value[0] == 0 else once)
    return None


def _sequence_strings(parts: list) -> frozenset[str] | None:
    out = frozenset({""})
    for part in parts:
        own = _strings(part)
        if own is None or len(out) * len(own) > _MOST_STRINGS:
            return None
        out = frozenset(a + b for a, b in product(out, own))
    return out


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.encode().lower()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """What every match of the expression contains; empty when nothing is mandatory.

    Neighbouring elements with few possible strings are joined, so `api_?key` asks for the trigrams of `apikey` or
    those of `api_key`.
    """
    known, groups = frozenset({""}), []
    for part in [*parser.parse(pattern, flags), None]:
        own = part and _strings(part)
        if own and len(known) * len(own) <= _MOST_STRINGS:
            known = frozenset(a + b for a, b in product(known, own))
            continue
        groups.append(frozenset(map(_trigrams, known)))
        known = own or frozenset({""})
    groups.append(frozenset(map(_trigrams, known)))
    least = [frozenset(o for o in g if not any(other < o for other in g)) for g in groups]
    return tuple(dict.fromkeys(g for g in least if frozenset() not in g))


class SecretScanner:
    """The rules' compiled expressions and queries, and the table of trigrams that they ask for."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = [(rule, re.compile(rule.pattern, rule.flags)) for rule in rules]
        self.queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
        asked = sorted({t for query in self.queries for options in query for option in options for t in option})
        self._row = {t: i for i, t in enumerate(asked)}
        self._rows = np.zeros(1 << 24, np.uint16)
        for trigram, i in self._row.items():
            self._rows[int.from_bytes(trigram, "big")] = i + 1

    def postings(self, texts: list[str]) -> np.ndarray:
        """The inverted index of the texts: for every trigram asked for, which texts contain it."""
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        data = np.frombuffer(b"\0".join([*raw, b"\0\0"]), np.uint8)
        codes = data[:-2].astype(np.int32) << 16
        codes |= data[1:-1].astype(np.int32) << 8
        codes |= data[2:]
        found = self._rows[codes]
        at = np.flatnonzero(found)
        ends = np.cumsum([len(r) + 1 for r in raw])
        index = np.zeros((len(self._row), len(texts)), bool)
        index[found[at] - 1, np.searchsorted(ends, at, side="right")] = True
        return index

    def candidates(self, query: Query, index: np.ndarray) -> np.ndarray:
        """Numbers of the texts whose trigrams satisfy the query."""
        left = np.ones(index.shape[1], bool)
        for options in query:
            left &= np.any([index[[self._row[t] for t in option]].all(axis=0) for option in options], axis=0)
        return np.flatnonzero(left)

    def __call__(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text, its secrets as (start, rule number, end), in order; positions are code points."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        index = self.postings(texts)
        for number, ((rule, expression), query) in enumerate(zip(self.rules, self.queries, strict=True)):
            for i in self.candidates(query, index).tolist():
                for match in expression.finditer(texts[i]):
                    begin, end = match.span(rule.group)
                    if end - begin >= rule.shortest:
                        spans[i].append((match.start(), number, match.end()))
        return [sorted(s) for s in spans]


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of `docs`: `doc_id` and `secrets`, an array of (kind, begin, end) ordered by begin, then by rule.

    Matches are leftmost and do not overlap within a rule; a match that is too short is dropped after it was found. A
    null or empty text has no secrets. Repeated rows give repeated results; other columns are ignored.
    """
    kinds = [rule.kind for rule in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [spans for part in batches_by_size(texts) for spans in scanner(texts[part])]
            rows = [[{"kind": kinds[k], "begin": a, "end": b} for a, k, b in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, secrets)], ["doc_id", "secrets"])

    secrets = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, begin: int, end: int>>")

