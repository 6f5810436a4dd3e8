"""Fingerprints of documents from their most improbable passages, kept in chained Bloom filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import id_and_text, mix

#: Bytes of a window, and of the neighbourhood in which the rarest window is selected.
WINDOW, REACH = 32, 64
#: A filter's size in 64-bit words, the bits that a feature sets, and the features it takes before the next begins.
FILTER_WORDS, BITS, FEATURES = 32, 4, 192

_FEATURE = np.random.default_rng(11).integers(1, 2**63, WINDOW // 8, dtype=np.uint64) | np.uint64(1)


def _equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window, the pairs of equal bytes in it: few in windows of high (collision) entropy."""
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    first = np.concatenate([[0], np.cumsum(ahead, dtype=np.int64)])
    return np.cumsum(behind, dtype=np.int64)[WINDOW - 1 :] - first[: n - WINDOW + 1]


def _extreme(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each REACH consecutive values (a power of two)."""
    step = 1
    while step < REACH:
        values = pick(values[step:], values[:-step])
        step *= 2
    return values


def features(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of each text's selected windows, in order.

    A window ranks by its rarity, the highest entropy first, then by its content; in every
    neighbourhood the first in rank is selected. Texts shorter than a window are one feature.
    """
    pad = REACH + WINDOW
    gap = bytes(pad)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = pad + np.cumsum(lengths + pad) - lengths - pad
    size = len(data) - WINDOW + 1
    inside = np.zeros(len(data) + 1, np.int8)
    full = lengths >= WINDOW
    np.add.at(inside, starts[full], 1)
    np.add.at(inside, (starts + lengths - WINDOW + 1)[full], -1)
    valid = np.cumsum(inside[:size], dtype=np.int8).astype(bool)
    wide = data.astype(np.uint32)
    content = wide[:size] | wide[1 : size + 1] << 8 | wide[5 : size + 5] << 16 | wide[11 : size + 11] << 24
    rank = _equal_pairs(data).astype(np.uint32) << np.uint32(20) | (content * np.uint32(0x9E3779B1)) >> np.uint32(12)
    rank[~valid] = 0xFFFFFFFF
    best = _extreme(_extreme(rank, np.minimum), np.maximum)
    at = np.flatnonzero((rank[REACH - 1 : REACH - 1 + len(best)] == best) & valid[REACH - 1 : REACH - 1 + len(best)]) + REACH - 1
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    hashes = mix((np.ascontiguousarray(windows).view(np.uint64) * _FEATURE).sum(axis=1, dtype=np.uint64))
    cuts = np.searchsorted(at, np.concatenate([starts, [len(data)]]))
    found = [hashes[a:b] for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero(~full & (lengths > 0)):
        whole = hashlib.blake2b(texts[i], digest_size=8).digest()
        found[i] = np.frombuffer(whole, np.uint64)
    return found


def filters(hashes: np.ndarray) -> np.ndarray:
    """Chained Bloom filters of a text's distinct features, one row of 64-bit words for each FEATURES of them."""
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    out = np.zeros((-(-len(hashes) // FEATURES), FILTER_WORDS), np.uint64)
    row = np.arange(len(hashes)) // FEATURES
    for k in range(BITS):
        bit = (hashes >> np.uint64(16 * k)) & np.uint64(64 * FILTER_WORDS - 1)
        np.bitwise_or.at(out, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two fingerprints from 0 to 1, beyond what chance gives.

    Each filter of the shorter chain counts with its best partner in the other.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(not len(b))
    ones, size = np.bitwise_count(b).sum(axis=1, dtype=np.int64), 64 * FILTER_WORDS
    total = weight = 0.0
    for row in a:
        own = int(np.bitwise_count(row).sum())
        chance, most = own * ones / size, np.minimum(own, ones)
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        total += own * float(np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max())
        weight += own
    return total / weight


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by part in the wanted order, each part ended by guests that only serve as the next document."""

    def result(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, each with the one after it."""
        texts = [r[3] for r in rows]
        edited = []
        for text, after in zip(texts, texts[1:]):
            cut = len(text) // 3
            edited.append((text[: len(text) - cut] + after[:cut]).encode())
        prints = [filters(f) for f in features([t.encode() for t in texts] + edited)]
        plain, changed = prints[: len(texts)], prints[len(texts) :]
        out = [
            (r[2], len(r[3]), hashlib.sha256(e).hexdigest(), p.tobytes().hex(), c.tobytes().hex(), likeness(p, c),
             likeness(p, q))
            for r, after, e, p, c, q in zip(rows, rows[1:], edited, plain, changed, plain[1:])
            if not r[1] and r[0] == after[0]
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate(types)], RESULT)

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))):
            held.append(row)
            size += len(row[3])
            if size > 500_000 and len(held) > 1:
                yield result(held)
                held, size = held[-1:], len(row[3])
    if len(held) > 1:
        yield result(held)


RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, compared with an edited copy of itself and with the next document.

    The next document is the one with the next smaller id (after the smallest: the largest; rows
    without an id come last; among equal ids, texts in ascending order). The edited copy has its last
    third of code points replaced by as many from the next document's start. Equal texts have equal
    fingerprints; a null text is an empty one, whose fingerprint is empty and like only another empty one.

    The table is dealt into ranges of ids once. Each range also gets the first row of the one below
    it, so neighbours always meet without one task seeing all rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = id_and_text(docs, id_col, text_col).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    ids = rows.agg(F.percentile_approx("place", cuts, 10_000).alias("cuts"), F.max("place").alias("top")).first()
    bounds, top = sorted(set(ids["cuts"] or [])), ids["top"]
    steps = F.array(*(F.lit(b).cast("long") for b in bounds)) if bounds else F.expr("array(bigint(0))")
    own = F.size(F.filter(steps, lambda b: b < F.col("place")))
    spot = lambda part, guest: F.struct(part.cast("int").alias("part"), F.lit(guest).alias("guest"))
    spots = F.concat(
        F.array(spot(own, 0)),
        F.when(F.array_contains(steps, F.col("place")), F.array(spot(own + 1, 1))).otherwise(F.array()),
        F.when(F.col("place") == F.lit(top), F.array(spot(F.lit(0), 1))).otherwise(F.array()),
    )
    dealt = (
        rows.withColumn("spot", F.explode(spots)).select("spot.part", "spot.guest", "place", "doc_id", "text")
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("part", "guest", F.desc("place"), "text").drop("place")
    )
    return dealt.mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
