"""Drawing the documents of a corpus that are most like a target collection, by importance weights."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import id_and_text, text_blocks
from sellerlens.llm.places import with_places

#: What separates words once A-Z are lower-case: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words, and the number of words of each text.

    The buckets come text by text: first those of its words, then those of its pairs.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    flat, text = pc.list_flatten(words), pc.list_parent_indices(words)
    filled = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(filled).dictionary_encode()
    text = text.filter(filled).to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.bincount(text, minlength=len(texts))
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    single = np.fromiter(map(zlib.crc32, known), np.int64, len(known))
    opened = [zlib.crc32(b" ", c) for c in single.tolist()]
    beside = np.flatnonzero(text[1:] == text[:-1]) if len(text) else np.empty(0, np.int64)
    pairs = pa.array(at[beside] * len(known) + at[beside + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(zero_copy_only=False), max(1, len(known)))
    double = np.fromiter((zlib.crc32(known[b], opened[a]) for a, b in zip(first.tolist(), second.tolist())), np.int64, len(first))
    buckets = np.concatenate([single[at], double[pairs.indices.to_numpy(zero_copy_only=False)]]) % BUCKETS
    order = np.argsort(np.concatenate([text, text[beside]]), kind="stable")
    return buckets[order], counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many features of the task's texts fall in each bucket."""
    held = np.zeros(BUCKETS, np.int64)
    for rows, _ in text_blocks(batches):
        held += np.bincount(feature_buckets(rows.column(1))[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(held)], ["bucket", "n"])


def _weigh(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_blocks(batches):
            buckets, words = feature_buckets(rows.column(1))
            features = np.maximum(2 * words - 1, 0)
            total = np.concatenate([[0], np.cumsum(gains[buckets])])
            ends = np.cumsum(features)
            weight = (total[ends] - total[ends - features]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])
    return run


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features in each bucket over all texts (doc_id, text); the result has 10,000 numbers, whatever the input."""
    out = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def importance_ranks(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 25, min_words: int = 20, seed: int = 7,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; those with a rank are drawn.

    Words and pairs of neighbouring words are hashed into 10,000 buckets. A bucket's gain is a
    thousand times the log ratio of its shares in `target` and in `docs`; a document's weight is the mean
    gain of its features, rounded down. The score adds Gumbel noise made from the seed and the id, so that taking
    the highest scores draws without replacement in proportion to the weights, and alike on every run.

    Of the documents with at least `min_words` words, `percent` in a hundred are drawn, ranked from 1; equal
    scores go to the smaller id. A null text has no words, and a document without words has weight 0.
    Repeated rows are scored and drawn each; a null id counts as an empty one in the noise. An empty
    target makes all gains depend on `docs` alone.
    """
    rows = id_and_text(docs, id_col, text_col)
    have = bucket_counts(rows)
    want = bucket_counts(target.select(F.lit(0).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    ratio = (want + 1.0) * (have.sum() + BUCKETS) / ((have + 1.0) * (want.sum() + BUCKETS))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = rows.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long").select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("long_enough"))
    placed = with_places(scored, "long_enough", F.desc("score"), "doc_id")
    drawn = F.col("long_enough") & (F.col("place") < F.expr(f"total * {percent} div 100"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how: int) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws, with all their columns."""
    drawn = importance_ranks(docs, target, id_col, text_col, **how).filter("rank IS NOT NULL").select(F.col("doc_id").alias(id_col))
    return docs.join(drawn.distinct(), id_col, "left_semi")
