"""Byte-level BPE at corpus scale: every distinct word is encoded once for the whole corpus."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from sellerlens.session import new_work_folder

#: The pattern that splits a text into the pieces that are encoded by themselves.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces in one block of documents, and pieces whose ids are put in place at once.
BLOCK_PIECES, STEP_PIECES = 4_000_000, 250_000
#: How hard pieces and their ids are compressed, and the numbers of a block's pieces, which take most of the disk.
LEVEL, NUMBERS_LEVEL = 13, 16
#: Distinct pieces whose ids a task remembers at most; beyond that they are encoded again.
REMEMBERED = 1_000_000

_BLOCKS = "block long, shard int, doc_ids array<long>, counts array<int>, data binary, n int"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with one base64 token and its id in each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, filter(None, map(bytes.strip, f)))}


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes, and where each value begins and the last one ends."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The binary column of which `_bytes_of` gives these bytes and ends."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _planes(numbers: np.ndarray) -> bytes:
    """The bytes of 32-bit numbers, all lowest ones first; small numbers then compress well."""
    return numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _packed(places: np.ndarray, sizes: np.ndarray, content: bytes) -> bytes:
    """Ascending places of pieces in their block, with the sizes and joined contents of the pieces."""
    return zstandard.ZstdCompressor(LEVEL).compress(_planes(np.diff(places, prepend=0)) + _planes(sizes) + content)


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """What `_packed` was given, for `n` pieces."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    return np.cumsum(_numbers(raw[: 4 * n]), dtype=np.int64), _numbers(raw[4 * n : 8 * n]).astype(np.int64), raw[8 * n :]


def _split_into_blocks(shards: int):
    """For each block of documents, one row with its pieces as numbers, and the distinct pieces dealt to shards."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(ends):
                limit = (ends[start - 1] if start else 0) + BLOCK_PIECES
                stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
                yield _block_rows(number, batch.slice(start, stop - start), shards)
                start, number = stop, number + 1
            pa.default_memory_pool().release_unused()
    return run


def _block_rows(number: int, batch: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    pieces = batch.column(1).flatten().dictionary_encode()
    codes = pieces.indices.to_numpy(zero_copy_only=False)
    # Frequent pieces get small numbers.
    order = np.argsort(-np.bincount(codes, minlength=len(pieces.dictionary)), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    words = pieces.dictionary.cast(pa.binary()).take(pa.array(order))
    shard = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words)) % shards
    dealt = np.argsort(shard, kind="stable")
    data, ends = _bytes_of(words.take(pa.array(dealt)))
    present, starts = np.unique(shard[dealt], return_index=True)
    rows = [(number, None, batch.column(0).to_pylist(), pc.list_value_length(batch.column(1)).to_pylist(),
             zstandard.ZstdCompressor(NUMBERS_LEVEL).compress(_planes(rank[codes])), len(codes))]
    for s, a, b in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(dealt)]):
        rows.append((number, s, None, None, _packed(dealt[a:b], np.diff(ends[a : b + 1]), data[ends[a] : ends[b]].tobytes()), b - a))
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "shard", "doc_ids", "counts", "data", "n"])


def _encode_words(ranks: Broadcast):
    """Replaces the pieces of each shard row by their ids. All copies of a piece meet in one task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # The pattern takes each piece whole, so that none is split again.
        encoder = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            out = []
            for data, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at, sizes, words = _unpacked(data, n)
                ends = np.cumsum(sizes).tolist()
                found = []
                for a, b in zip([0, *ends], ends):
                    word = words[a:b]
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        ids = known[word] = np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes()
                    found.append(ids)
                lengths = np.fromiter(map(len, found), np.int64, n) // 4
                out.append(_packed(at, lengths, _planes(np.frombuffer(b"".join(found), "<u4"))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()), batch.column(2)], ["block", "data", "n"])
    return run


def _put_in_place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block, with the ids of their pieces one after another."""
    for batch in batches:
        for i in range(len(batch)):
            row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
            parts = [_unpacked(p["data"], p["n"]) for p in row["coded"] or []]
            places = np.concatenate([p[0] for p in parts] or [np.empty(0, np.int64)])
            sizes = np.concatenate([p[1] for p in parts] or [np.empty(0, np.int64)])
            order = np.empty(len(places), np.int64)
            order[places] = np.arange(len(places))
            ids = np.concatenate([_numbers(p[2]) for p in parts] or [np.empty(0, "<u4")])
            held = _binary(ids.view(np.uint8), np.concatenate([[0], np.cumsum(4 * sizes)]))
            held = held.take(pa.array(order))
            codes = _numbers(zstandard.ZstdDecompressor().decompress(row["data"]))
            ends = np.concatenate([[0], np.cumsum(row["counts"])]).astype(np.int64)
            start = 0
            while start < len(ends) - 1:
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + STEP_PIECES, side="right")) - 1)
                data, cuts = _bytes_of(held.take(pa.array(codes[ends[start] : ends[stop]])))
                ids = _binary(data, cuts[ends[start : stop + 1] - ends[start]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][start:stop], pa.int64()), pc.divide(pc.binary_length(ids), 4).cast(pa.int64()), ids],
                    ["doc_id", "n_tokens", "ids"])
                start = stop


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document; `ids` holds little-endian unsigned 32-bit numbers.

    Texts are split by `pattern`, and each piece is encoded by itself, as the tiktoken library does; no
    special tokens are known. Blocks of documents note where each of their distinct pieces stands. The
    pieces are dealt over the cluster by their hash, so that each is encoded in one place however many
    blocks hold it; the ids then return to the blocks and are put in their places.

    A null or empty text has no ids. Repeated rows and null ids are encoded like others. A very common piece
    is one entry for each block, so no task gets more than its share.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.regexp_extract_all(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(f"(?U){pattern}"), F.lit(0))
    folder = os.path.join(new_work_folder(spark, "pieces"), "blocks")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), pieces.alias("pieces")).mapInArrow(
        _split_into_blocks(shards), _BLOCKS).write.parquet(folder)
    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    coded = (
        blocks.filter("shard IS NOT NULL").repartitionById(shards, "shard").select("block", "data", "n")
        .mapInArrow(_encode_words(ranks), "block long, data binary, n int")
        .groupBy("block").agg(F.collect_list(F.struct("data", "n")).alias("coded"))
    )
    return blocks.filter("shard IS NULL").select("block", "doc_ids", "counts", "data").join(coded, "block", "left").mapInArrow(
        _put_in_place, "doc_id long, n_tokens long, ids binary")


def _bytes_for_ids(tokens: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, pa.binary())
        for batch in batches:
            data, ends = _bytes_of(batch.column(1))
            ids, ends = data.view("<u4"), ends // 4
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + STEP_PIECES, side="right")) - 1)
                found = table.take(pa.array(ids[ends[start] : ends[stop]]))
                if found.null_count:
                    raise ValueError("ids that the vocabulary does not hold")
                text, cuts = _bytes_of(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), _binary(text, cuts[ends[start : stop + 1] - ends[start]])], ["key", "text"])
                start = stop
    return run


def decode(tokens: DataFrame, ranks_file: str, key: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(key, text) of every row: the bytes of its ids, joined in each task with the vocabulary's table of bytes.

    The text is binary, since ids may stop within a character. Null ids give an empty text, unknown ones an error.
    """
    ranks = read_ranks(ranks_file)
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, number in ranks.items():
        table[number] = token
    shared = tokens.sparkSession.sparkContext.broadcast(table)
    kept = tokens.schema[key].dataType.simpleString()
    return tokens.select(F.col(key).alias("key"), F.col(ids_col).alias("ids")).mapInArrow(
        _bytes_for_ids(shared), f"key {kept}, text binary").withColumnRenamed("key", key)
