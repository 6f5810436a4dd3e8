"""Packing tokenised documents into training sequences along a space-filling curve."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import BLOCK_BYTES, id_and_text, mix, text_blocks

#: Buckets of a document's hashed token counts, dimensions they are projected to, bits of each on the curve.
BUCKETS, DIMENSIONS, LEVELS = 512, 4, 10
#: Documents for each partition whose place on the curve is looked up beforehand, to cut it evenly.
SAMPLED = 30
#: Words whose token ids a task remembers at most.
REMEMBERED = 1_200_000
#: Words that the tokenizer gets at once: what it returns takes far more memory than their ids.
AT_ONCE = 10_000

_PROJECTION = np.random.default_rng(3).standard_normal((BUCKETS, DIMENSIONS))


def hilbert_keys(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below 2^levels.

    Level by level, the cell's corner is read as a Gray code, and the lower bits are mirrored or
    swapped so that the curve enters the next cell where it left the last one.
    """
    x = points.T.astype(np.uint64).copy()
    n = len(x)
    for level in range(levels - 1, 0, -1):
        bit, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(n):
            high = (x[i] & bit) != 0
            swapped = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for i in range(n):
            key = key << np.uint64(1) | (x[i] >> np.uint64(level)) & np.uint64(1)
    return key


def curve_places(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, from its token ids."""
    doc = np.repeat(np.arange(len(counts)), counts)
    spot = mix(ids.astype(np.uint64)) % np.uint64(BUCKETS)
    vectors = np.bincount(doc * BUCKETS + spot.astype(np.int64), minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    spread = 0.5 + 0.5 * np.tanh(vectors @ _PROJECTION)
    return hilbert_keys(np.minimum(spread * (1 << LEVELS), (1 << LEVELS) - 1).astype(np.int64))


class WordTokens:
    """Token ids of texts by way of their words, each of which the tokenizer sees once.

    Right for tokenizers that ignore case and white space and never join words. Their special tokens
    do heed case, so a text that holds one in any case goes through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The words seen so far and their ids: Arrow arrays take far less memory than a dictionary.
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    @staticmethod
    def _ids(encoding) -> bytes:
        return array("I", encoding.ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        lowered = [t.lower() for t in texts]
        whole = {i for token in self.special for i, t in enumerate(lowered) if token in t}
        for i in whole:
            lowered[i] = b""
        # Arrow numbers the block's words, so that each distinct one is looked up once.
        split = pc.ascii_split_whitespace(pa.array(lowered, pa.large_binary()).view(pa.large_string()))
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary
        rows = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        new = np.flatnonzero(rows < 0)
        if len(new):
            unseen = words.take(pa.array(new))
            rows[new] = np.arange(len(self.words), len(self.words) + len(new))
            got = [self._ids(encoding) for i in range(0, len(unseen), AT_ONCE) for encoding in
                   self.tokenizer.encode_batch_fast(unseen[i : i + AT_ONCE].to_pylist(), add_special_tokens=False)]
            self.words = pa.concat_arrays([self.words, unseen])
            self.ids = pa.concat_arrays([self.ids, pa.array(got, pa.large_binary())])
        ids = self.ids.take(pa.array(rows[numbered.indices.to_numpy()]))
        if len(self.words) > REMEMBERED:
            self.words, self.ids = words, self.ids.take(pa.array(rows))
        _, places, data = ids.buffers()
        data = data.to_pybytes() if data else b""
        bounds = np.frombuffer(places, np.int64)[split.offsets.to_numpy()].tolist()
        return [
            self._ids(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False)) if i in whole
            else data[start:end] for i, (start, end) in enumerate(zip(bounds, bounds[1:]))]


_encoders: dict[int, WordTokens] = {}


def _encoder(tokenizer: Broadcast) -> WordTokens:
    """One encoder for each Python process, shared by its tasks."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordTokens(tokenizer.value)
    return _encoders[key]


def _tokens(tokenizer: Broadcast, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        # The larger a block, the smaller the share of its words that are distinct.
        for rows, texts in text_blocks(batches, 2 * BLOCK_BYTES):
            encoded = [e + end for e in encoder.encode(texts)]
            counts = np.array([len(e) // 4 for e in encoded])
            ids = np.frombuffer(b"".join(encoded), "<u4")
            places = curve_places(ids, counts)
            salt = np.array([0 if d is None else d for d in rows.column(0).to_pylist()], np.int64).view(np.uint64)
            keys = places << np.uint64(23) | mix(salt) >> np.uint64(41)
            if ids.max() < 65536:
                encoded = [np.frombuffer(e, "<u4").astype(np.uint16).tobytes() for e in encoded]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(keys.astype(np.int64)), pa.array(counts, pa.int64()), pa.array(encoded, pa.binary())],
                ["doc_id", "place", "doc_tokens", "ids"])
            # Else Arrow keeps the block's memory for later, beside what this process's next tasks need.
            pa.default_memory_pool().release_unused()
    return run


def _packed(length: int, keep_ids: bool):
    """Cuts each part's stream of documents into sequences of `length` ids; the rest into powers of two."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, filled = None, 0, 0
        pending: list[tuple] = []

        def pieces(room: int) -> list[tuple]:
            """The first `room` ids of the pending documents as one sequence."""
            nonlocal number, filled, pending
            out, at = [], 0
            while at < room:
                doc, start, ids, total = pending[0]
                take = min(room - at, len(ids))
                piece = ids[:take].astype("<u4")
                out.append((doc, start, take, zlib.crc32(piece.tobytes()), total, (part << 40) + number, at,
                            piece.astype(np.int32) if keep_ids else None))
                if take == len(ids):
                    pending.pop(0)
                else:
                    pending[0] = (doc, start + take, ids[take:], total)
                at += take
            number += 1
            filled -= room
            return out

        def rest() -> list[tuple]:
            out = []
            while filled:
                out += pieces(1 << (filled.bit_length() - 1))
            return out

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], PIECE)

        for batch in batches:
            out: list[tuple] = []
            for own, doc, total, data in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "doc_tokens", "ids"))):
                if own != part:
                    out += rest()
                    part, number = own, 0
                pending.append((doc, 0, np.frombuffer(data, "<u2" if len(data) == 2 * total else "<u4"), total))
                filled += total
                while filled >= length:
                    out += pieces(length)
            yield batch_of(out)
        yield batch_of(rest())
    return run


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def pack_along_curve(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 4096,
    end_id: int = 2, keep_ids: bool = True,
) -> DataFrame:
    """The pieces of all documents in training sequences of `length` tokens, similar documents side by side.

    Each document's token counts are hashed into a vector and projected to four dimensions; its place
    on the Hilbert curve through that space gives the order. The stream of documents, each ended by
    `end_id`, is cut every `length` ids. What remains of each partition becomes sequences whose
    lengths are powers of two, so nothing is padded.

    Columns: doc_id, start and length (of the piece in its document), ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence), ids (null
    unless `keep_ids`). An empty or null text is its end id alone; repeated rows are packed each.

    The curve is cut into even ranges at quantiles of sampled documents; equal places are told apart
    by a hash of the id, so a large group of copies spreads over several ranges. Every document is packed.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    schema = "doc_id long, place long, doc_tokens long, ids binary"
    rows = id_and_text(docs, id_col, text_col)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED * parts / max(1, rows.count()))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    sampled = rows.sample(share, 17).mapInArrow(_tokens(tokenizer, end_id), schema)
    bounds = sorted(set(sampled.agg(F.percentile_approx("place", cuts, 10_000)).first()[0] or []))
    steps = F.array(*(F.lit(b).cast("long") for b in bounds)) if bounds else F.expr("array(bigint(0))")
    dealt = (
        rows.mapInArrow(_tokens(tokenizer, end_id), schema)
        .withColumn("part", F.size(F.filter(steps, lambda b: b < F.col("place"))))
        .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "place", "doc_id")
    )
    return dealt.mapInArrow(
        _packed(length, keep_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
