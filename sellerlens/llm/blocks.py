"""Arrow batches of documents in blocks of bounded size, and hashes of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 2_000_000

#: The six white-space bytes that separate words: tab, line feed, vertical tab, form feed, return, space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the columns an operator needs, under fixed names, so that no other column can clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *more)


def text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8: at most `size` bytes of text, or a single row.

    A null text comes as an empty one.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, at least `n` of each."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + BLOCK_BYTES // 8)  # a block and the spaces between its texts
        _powers[:] = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0], _powers[1]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all white-space-separated words, and the number of words of each text.

    A word's hash is a polynomial of its bytes, read off one running sum over the whole block.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = SPACES[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data))
    total = np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)
    hashes = mix((total[ends - 1] - total[starts - 1]) * down[starts])
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hashed_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` consecutive word hashes."""
    if len(words) < width or not width:
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return mix((total[width:] - total[:-width]) * down[: len(words) - width + 1])


def spans(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each text's words in a block's word array."""
    ends = np.cumsum(counts)
    return zip((ends - counts).tolist(), ends.tolist())


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` by text; texts without words get 0."""
    out = np.zeros((len(counts), *values.shape[1:]), np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        out[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


class WordTable:
    """Numbers words and keeps one row of values for each, so that a repeated word costs one look-up.

    `compute` turns a list of new words into an array of rows. The table is emptied
    when it holds `limit` words, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.index: dict[bytes, int] = {}
        self.rows: np.ndarray | None = None
        self.used = 0

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Row numbers of the words in `self.rows`, valid until the next call."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if self.rows is not None and not len(missing):
            return at
        new = list({words[i] for i in missing.tolist()})
        if self.index and len(self.index) + len(new) > self.limit:
            self.index, self.used, missing = {}, 0, np.arange(len(words))
            new = list(set(words))
        values = self.compute(new)
        if self.rows is None or self.used + len(new) > len(self.rows):
            grown = np.empty((max(2 * self.used, self.used + len(new), 1024), *values.shape[1:]), values.dtype)
            if self.used:
                grown[: self.used] = self.rows[: self.used]
            self.rows = grown
        self.rows[self.used : self.used + len(new)] = values
        self.index.update(zip(new, range(self.used, self.used + len(new))))
        self.used += len(new)
        at[missing] = [self.index[words[i]] for i in missing.tolist()]
        return at

    def values(self, words: list[bytes]) -> np.ndarray:
        at = self.look_up(words)
        return self.rows[at]
