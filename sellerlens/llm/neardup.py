"""Near-duplicate documents: MinHash bands find candidates, odd sketches and full sets confirm them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import hashed_windows, hashed_words, id_and_text, mix, spans, text_blocks
from sellerlens.llm.components import components
from sellerlens.session import checkpoint_root

#: 32 bands of 4 values: a pair of similarity 0.8 shares no band once in twenty million.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
#: Bits of an odd sketch, and how far its estimate may lie below the wanted similarity (over five deviations).
SKETCH_BITS, MARGIN = 1024, 0.25
#: Documents of a candidate group that are compared at a time, and how many of a larger group join its parts.
PART, HUBS = 1000, 16

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_ROW_FACTORS = _random.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(hashed_windows(words, min(width, len(words))))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """For each of SAMPLES permutations, the least value of any shingle."""
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(low, (values[at : at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """MinHash samples folded into parity bits: equal samples of two sketches cancel out in their XOR."""
    spot = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    bits = np.bincount(spot.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def most_different_bits(similarity: float) -> float:
    """XOR bits expected between two sketches at this similarity."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _signatures(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words, counts = hashed_words([t.lower() for t in texts])
            sizes, sums, mixed, bands = [], [], [], []
            for a, b in spans(counts):
                found = shingle_set(words[a:b], width)
                sizes.append(len(found))
                sums.append(found.sum(dtype=np.uint64))
                mixed.append(mix(found + np.uint64(1)).sum(dtype=np.uint64))
                if len(found):
                    rows_of = minhash(found).reshape(BANDS, ROWS).astype(np.uint64)
                    bands.append(mix((rows_of * _ROW_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "d1", "d2", "bands"])
    return run


#: Bytes of text whose shingle sets a task makes at a time.
BLOCK = 500_000


def _sets(width: int):
    """Each document's shingle set, once for each cell in which it is compared."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, BLOCK):
            words, counts = hashed_words([t.lower() for t in texts])
            out: list[tuple] = []
            wanted = (rows.column(name).to_pylist() for name in ("doc_id", "d1", "name", "cells"))
            for (a, b), doc, total, name, cells in zip(spans(counts), *wanted):
                found = shingle_set(words[a:b], width)
                if int(found.sum(dtype=np.uint64).view(np.int64)) != total:
                    continue  # another text under the same id
                data = found.tobytes()
                for cell in cells:
                    out.append((cell, doc, name, data))
                    if len(out) * len(data) > 16_000_000:
                        yield _rows(out)
                        out = []
            yield _rows(out)
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["cell", "doc_id", "name", "shingles"])


def linked(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two of these documents which a chain of similar ones joins.

    Documents of one name are joined already. Odd sketches rule out most pairs; the full sets
    confirm the others, the likeliest first. Pairs that earlier links have joined need no look, so
    a group of copies costs one link each.
    """
    root = np.array(names)
    sketches = np.stack([odd_sketch(minhash(s)) for s in sets])
    sizes = np.array([len(s) for s in sets])
    most = most_different_bits(percent / 100 - MARGIN)
    links = []
    for i in range(len(names) - 1):
        after = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        if not len(after):
            continue
        small, large = np.minimum(sizes[after], sizes[i]), np.maximum(sizes[after], sizes[i])
        after = after[100 * small >= percent * large]
        apart = np.bitwise_count(sketches[after] ^ sketches[i]).sum(axis=1)
        near = apart <= most
        for j in after[near][np.argsort(apart[near], kind="stable")].tolist():
            if root[j] == root[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((names[i], names[j]))
                root[root == root[j]] = root[i]
    return links


def _links(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(members: dict[int, tuple[int, bytes]]) -> pa.RecordBatch:
            names, sets = [m[0] for m in members.values()], [np.frombuffer(m[1], np.uint64) for m in members.values()]
            found = linked(names, sets, percent) if len(members) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        current, members = None, {}
        for batch in batches:
            for cell, doc, name, data in zip(*(c.to_pylist() for c in batch.columns)):
                if cell != current:
                    yield flush(members)
                    current, members = cell, {}
                members[doc] = (name, data)
        yield flush(members)
    return run


def _compared(rows: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the names of similar documents; `members` has (doc_id, d1, name, cells)."""
    wanted = members.groupBy("doc_id", "d1", "name").agg(F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.join(wanted, "doc_id").select("doc_id", "text", "d1", "name", "cells")
        .mapInArrow(_sets(width), "cell long, doc_id long, name long, shingles binary")
        .repartition(parts, "cell").sortWithinPartitions("cell", "doc_id")
        .mapInArrow(_links(percent), "a long, b long")
    )


def _in_parts(members: DataFrame) -> DataFrame:
    """Cells of a first look at each group: every document in one part, a few in all parts to join them."""
    parts = f"cast(ceil(members / {PART}) as long)"
    return members.select("doc_id", "d1", F.col("doc_id").alias("name"), F.expr(
        f"transform(if(pmod(xxhash64(doc_id, 1), members) < {HUBS}, sequence(0L, {parts} - 1),"
        f" array(pmod(xxhash64(doc_id), {parts}))), p -> xxhash64(group, p))").alias("cells"))


def _strays(members: DataFrame, reached: DataFrame) -> DataFrame:
    """Cells in which all documents outside a group's largest component meet every document of the group."""
    named = members.join(reached, "doc_id", "left").withColumn("name", F.coalesce("component", "doc_id"))
    sizes = (
        named.groupBy("group", "name").agg(F.count("*").alias("n"))
        .groupBy("group").agg(F.max(F.struct("n", "name")).alias("top"), F.sum("n").alias("all"))
        .select("group", F.col("top.name").alias("top"), (F.col("all") - F.col("top.n")).alias("strays"))
        .filter("strays > 0")
    )
    parts, blocks = (f"cast(ceil({n} / {PART}) as long)" for n in ("members", "strays"))
    return named.join(sizes, "group").select("doc_id", "d1", "name", F.expr(
        f"concat(transform(sequence(0L, {blocks} - 1), b -> xxhash64(group, pmod(xxhash64(doc_id), {parts}), b)),"
        f" if(name = top, array(), transform(sequence(0L, {parts} - 1),"
        f" p -> xxhash64(group, p, pmod(xxhash64(doc_id), {blocks})))))").alias("cells"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): which documents are near copies of one another.

    Two documents are linked if the Jaccard similarity of their sets of `width`-word shingles (words
    lower-cased, A-Z) reaches `percent`; component_id is the smallest id that links reach, and kept
    marks the document that has it. A document of fewer words is one shingle; without words or text
    it is linked with nothing. An id in several rows counts as one document with the first of its
    texts (in order of content); rows without an id are not compared and stay unlinked.

    Documents with equal sets collapse first. Bands of MinHash samples group the rest; groups with
    equal members are compared once, and each comparison returns links that span its copies, never
    all pairs. A large group is compared in parts that a few of its documents join. Only those that
    this leaves outside its largest component then meet the whole group, so a group of near copies
    costs work in proportion to its size and still loses no link.
    """
    checkpoint_root(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    every = rows.mapInArrow(_signatures(width), "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>").checkpoint()
    known = every.filter("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("n_shingles", "d1", "d2")).alias("s")).select("doc_id", "s.*")
    copies = known.filter("n_shingles > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("first"))
    first = every.join(copies.select(F.col("first").alias("doc_id"), "d1", "d2"), ["doc_id", "d1", "d2"], "left_semi").dropDuplicates(
        ["doc_id", "d1", "d2"])
    keys = first.select("doc_id", "d1", F.posexplode("bands").alias("band", "key"))
    groups = (
        keys.groupBy("band", "key")
        .agg(F.count("*").alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("s"),
             F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("x"))
        .filter("members > 1")
        .groupBy("members", "s", "x").agg(F.min(F.struct("band", "key")).alias("k"))
        .select("k.band", "k.key", "members")
    )
    members = keys.join(groups, ["band", "key"]).select(
        "doc_id", "d1", F.xxhash64("band", "key").alias("group"), "members").checkpoint()
    reached = components(_compared(rows, _in_parts(members), width, percent)).withColumnRenamed("node", "doc_id")
    named = copies.join(reached.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "d1", "d2", F.coalesce("component", "first").alias("component_id"))
    large = members.filter(F.col("members") > PART)
    if not large.isEmpty():
        joined = components(_compared(rows, _strays(large, reached), width, percent)).withColumnRenamed("node", "component_id")
        named = named.join(joined, "component_id", "left").select(
            "d1", "d2", F.coalesce("component", "component_id").alias("component_id"))
    return (
        known.join(named, ["d1", "d2"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: one of each group stays, with all its columns.

    Rows without an id stay; of rows that share an id, one stays.
    """
    kept = near_duplicates(docs, "doc_id", "text", width, percent).filter("kept").select("doc_id")
    single = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(docs.filter("doc_id is null"))
