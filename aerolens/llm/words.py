"""Hashed words and word n-grams of whole Arrow text columns.

A word is a run of bytes other than ASCII white space (``\\x20`` and
``\\x09``-``\\x0D``).  Words are hashed with a positional sum over a table of
random byte codes, so one pass over a column's byte buffer hashes every word
without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_codes = np.random.default_rng(20240611)
BYTE_CODES = _codes.integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C13
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's UTF-8 bytes and the n + 1 offsets of its rows; null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or rows[-1] == rows[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


class Words:
    """The words of a text column: byte spans, hashes and each row's first word."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        data, self.rows = text_bytes(texts)
        self.data = LOWER[data] if fold_case else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(IS_SPACE[data], out=inside[1:-1])
        row_start = np.zeros(len(data) + 1, dtype=bool)
        row_start[self.rows] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_start[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_start[1:])) + 1
        self.first = np.searchsorted(self.starts, self.rows)
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.data] * up[:len(data)], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, of its first ``prefix`` bytes if given."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.first))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words, by the run's first word."""
    count = max(0, len(hashes) - n + 1)
    run = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        run = run * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return mix(run)


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, at least one row each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each row's sorted distinct ``n``-word shingles, upper case A-Z folded.

    A text with one to ``n - 1`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words = Words(texts, fold_case=True)
    hashes = words.hashes()
    runs, sets = ngrams(hashes, n), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        else:
            sets.append(ngrams(hashes[a:b], b - a) if b > a else runs[:0])
    return sets
