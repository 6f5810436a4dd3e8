"""Passages that repeat across documents: a count-min sketch picks the windows worth an exact look."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import hashed_windows, hashed_words, id_and_text, mix, spans, text_blocks
from sellerlens.session import checkpoint_root

#: Cells of one shard of the sketch; rows of the sketch; the most cells of a row, whatever the corpus.
SHARD, DEPTH, MOST_CELLS = 1 << 20, 2, 1 << 29


def window_marks(words: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` words, the least hash of the half-width word runs inside it.

    Equal windows have equal marks, and neighbouring windows mostly share theirs: counting marks
    takes a fraction of the room that counting windows would.
    """
    part = width // 2
    low = hashed_windows(words, part)
    reach = width - part + 1
    if len(low) < reach:
        return np.empty(0, np.uint64)
    step = 1
    while 2 * step <= reach:
        low = np.minimum(low[step:], low[:-step])
        step *= 2
    rest = reach - step
    return np.minimum(low[rest:], low[:-rest]) if rest else low


def _profiles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words, counts = hashed_words(texts)
            digests = [hashlib.sha256(b" ".join(t.split())).digest() for t in texts]
            marks = [np.unique(window_marks(words[a:b], width)).view(np.int64) for a, b in spans(counts)]
            first = [int.from_bytes(d[:8], "little", signed=True) for d in digests]
            second = [int.from_bytes(d[8:16], "little", signed=True) for d in digests]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array([d.hex() for d in digests]), pa.array(marks, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "d1", "d2", "sha256", "marks"])
    return run


def _cells(marks: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(marks + np.uint64(row)) & np.uint64(cells - 1)


def _partial_sketches(cells: int):
    """Each batch's counts, as the cells it raises, by shard."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).flatten().to_numpy().view(np.uint64)
            at = np.sort(np.concatenate([_cells(marks, r, cells) + np.uint64(r * cells) for r in range(DEPTH)]))
            shards, starts = np.unique(at // np.uint64(SHARD), return_index=True)
            pieces = np.split((at % np.uint64(SHARD)).astype(np.uint32), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards.astype(np.int64)), pa.array([p.tobytes() for p in pieces[: len(shards)]], pa.binary())],
                ["shard", "raised"])
    return run


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shard, one bit for each cell whose merged count is two or more."""
    def bits(shard: int | None, counts: np.ndarray) -> pa.RecordBatch:
        known = shard is not None
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * known, pa.int64()), pa.array([np.packbits(counts >= 2).tobytes()] * known, pa.binary())],
            ["shard", "repeated"])

    current, counts = None, np.zeros(SHARD, np.int64)
    for batch in batches:
        for shard, raised in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if shard != current:
                yield bits(current, counts)
                current, counts = shard, np.zeros(SHARD, np.int64)
            counts += np.bincount(np.frombuffer(raised, np.uint32), minlength=SHARD)
    yield bits(current, counts)


def repeated_cells(marks: DataFrame, cells: int) -> np.ndarray:
    """The sketch's cells that count two documents or more, as bits: DEPTH * cells / 8 bytes."""
    parts = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        marks.mapInArrow(_partial_sketches(cells), "shard long, raised binary")
        .repartition(parts, "shard").sortWithinPartitions("shard")
        .mapInArrow(_merged, "shard long, repeated binary")
    )
    out = np.zeros(max(DEPTH * cells, SHARD) // 8, np.uint8)
    for row in shards.toLocalIterator():
        out[row.shard * SHARD // 8 : (row.shard + 1) * SHARD // 8] = np.frombuffer(row.repeated, np.uint8)
    return out


def _flagged(width: int, cells: int, sketch: Broadcast):
    """Windows whose mark the sketch estimates in two documents or more: hashes and first words, by document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for rows, texts in text_blocks(batches):
            words, counts = hashed_words(texts)
            docs, hashes, starts = [], [], []
            for doc, (a, b) in zip(rows.column(0).to_pylist(), spans(counts)):
                marks = window_marks(words[a:b], width)
                if not len(marks):
                    continue
                change = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
                seen = np.ones(len(change), bool)
                for r in range(DEPTH):
                    at = _cells(marks[change], r, cells) + np.uint64(r * cells)
                    seen &= (bits[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
                at = np.flatnonzero(np.repeat(seen, np.diff(np.append(change, len(marks)))))
                if len(at):
                    docs.append(doc)
                    hashes.append(hashed_windows(words[a:b], width)[at].view(np.int64))
                    starts.append(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(hashes, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int32()))],
                ["doc_id", "hashes", "starts"])
    return run


def _without(width: int):
    """Digest and number of the words that stay when those of the given windows go."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            removed, kept, digests = [], [], []
            for text, starts in zip(texts, rows.column(2).to_pylist()):
                words = text.split()
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.array(starts) + width, -1)
                stay = np.cumsum(edge[:-1]) == 0
                text = b" ".join([words[i] for i in np.flatnonzero(stay).tolist()])
                removed.append(len(words) - int(stay.sum()))
                digests.append(hashlib.sha256(text).hexdigest())
                kept.append(text.decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(removed, pa.int64()), pa.array(digests), pa.array(kept)],
                ["doc_id", "n_removed", "kept_sha256", "kept_text"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept_text): each document without passages from earlier ones.

    A word goes if it lies in a window of `width` words that also begins in a document with a smaller
    id. kept_text joins the remaining words by single spaces where words went from the middle of a
    text; it is null for documents that keep all or nothing. A null text has no words. Each row
    gets its own result, equal rows equal ones; rows that share an id are taken to be equal, and rows
    without an id neither lose words nor count as earlier.

    A first pass merges count-min sketches of all windows' marks; they can overestimate, never miss.
    A second pass groups exactly those windows that the sketch estimates repeated. The sketch grows
    with the corpus up to a fixed size, beyond which it lets more single windows through.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = id_and_text(docs, id_col, text_col)
    profile = rows.mapInArrow(
        _profiles(width), "doc_id long, n_words long, d1 long, d2 long, sha256 string, marks array<long>").checkpoint()
    firsts = profile.groupBy("d1", "d2").agg(F.min("doc_id").alias("first"))
    marks = profile.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("marks")
    total = profile.agg(F.sum(F.size("marks"))).first()[0] or 0
    cells = min(MOST_CELLS, max(SHARD, 1 << (4 * total).bit_length()))
    sketch = spark.sparkContext.broadcast(repeated_cells(marks, cells))
    flagged = rows.filter("doc_id is not null").mapInArrow(
        _flagged(width, cells, sketch), "doc_id long, hashes array<long>, starts array<int>")
    windows = flagged.select("doc_id", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        "doc_id", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).filter(
        "earliest < latest").drop("latest")
    gone = (
        windows.join(earliest, "hash").filter("earliest < doc_id")
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    # Whole copies of an earlier document lose every word; their texts need no second look.
    copy = F.col("first") < F.col("doc_id")
    known = profile.drop("marks").join(firsts, ["d1", "d2"]).select(
        "doc_id", "n_words", "sha256", (copy & (F.col("n_words") >= width)).alias("copy"))
    # Equal rows lose the same words, so one cut serves them all.
    cut = rows.join(gone, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "starts").mapInArrow(
        _without(width), "doc_id long, n_removed long, kept_sha256 string, kept_text string")
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return known.join(cut, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), empty).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        F.when(~F.coalesce("copy", F.lit(False)), F.col("kept_text")).alias("kept_text"),
    )
