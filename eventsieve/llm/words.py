"""Vectorised word hashes and word shingles of whole texts, for use inside Arrow tasks.

A word is a maximal run of characters other than the ASCII blanks (space, and tab to carriage return), compared
after lower-casing A-Z only. Every function takes a whole batch of texts, so the work stays in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE_BYTES = 1 << 19  # hashing takes 40 bytes for each of them


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = values + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix64(np.arange(256, dtype=np.uint64), seed=1)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RangeHasher:
    """Hashes any ranges of a byte array in constant time each; keeps its power tables between arrays."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data]
        values *= self._up[: len(data)]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def runs(self, width: int) -> np.ndarray:
        """The hash of every range of `width` bytes."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix64(sums * self._down[: len(sums)])


class WordHasher:
    """Hashes the words of many texts at once."""

    def __init__(self) -> None:
        self._ranges = RangeHasher()

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hash of every word, and the word offsets of the texts (one more than there are texts)."""
        raw = [b"" if t is None else t.encode("utf-8", "surrogatepass").lower() for t in texts]
        data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
        self._ranges.load(data)
        blank = _BLANK[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        text_starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]) + 1
        return self._ranges(starts, ends), np.searchsorted(starts, text_starts)


def batches_by_size(texts: Sequence[str | None], limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about the given number of characters, at least one text each."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= limit:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside each text, with offsets; a shorter text is one shingle of its own."""
    counts = np.diff(offsets)
    full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        full += words[k : k + len(full)] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(per_text)])
    source = np.repeat(offsets[:-1] - out_offsets[:-1], per_text) + np.arange(out_offsets[-1])
    out = full[np.minimum(source, max(len(full) - 1, 0))] if len(full) else np.zeros(len(source), np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[i])
        for word in words[offsets[i] : offsets[i + 1]].tolist():
            value = (value * _BASE + word) % (1 << 64)
        out[out_offsets[i]] = value
    return mix64(out, seed=width), out_offsets


def distinct_shingles(hasher: WordHasher, texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """The set of shingles of each text, as sorted distinct hashes."""
    values, offsets = shingle_hashes(*hasher(texts), width)
    sets = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = np.sort(values[begin:end])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
    return sets
