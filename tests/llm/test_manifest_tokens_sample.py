"""The dataset manifest, byte-level tokens and importance sampling against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from sellerlens.llm import bytebpe, jobs, merkle, resample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int, place int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls, empty and very long texts, equal texts, an id that occurs twice, and columns named like the operators' own."""
    texts = [None, "", " \n\t ", "a", "É x y ça\x1fb  z   q ", "don't we'll 1234 x", "日本語 text", "ab" * 30_000, "one two " * 4000]
    texts += [f"Word{i} and {i % 7} more words of text {'x ' * (i % 30)}" for i in range(190)]
    out = [(i, t, None if i % 11 == 0 else ("en", "de", "", "é")[i % 97 % 4 if i % 3 else 0], None if i % 5 == 0 else f"s{i % 3}",
            None if t is None else len(t), 1, 2) for i, t in enumerate(texts)]
    return out + [out[20], out[20], (None, "no id", "en", None, None, 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree of fanout 8, and each leaf's siblings level by level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    siblings[leaf] += [nodes[k] for k in run if k != j]
        below = [[leaf for j in run for leaf in below[j]] for run in runs]
        nodes = [_digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("local", [1, 3])
def test_manifest_equals_a_plain_tree(docs, rows, monkeypatch, local):
    monkeypatch.setattr(merkle, "LOCAL", local)
    monkeypatch.setattr(merkle, "BLOCK", 8**local)
    trees: dict[str | None, list[tuple]] = {}
    for i, text, lang, source, n, *_ in rows:
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))
        trees.setdefault(lang, []).append((i is not None, i, leaf))
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    built = {k: (sorted(v), *_tree([leaf for *_, leaf in sorted(v)])) for k, v in trees.items()}
    root, last = _tree([built[k][1] for k in order])
    expected = Counter()
    for k, upper in zip(order, last):
        for (_, i, leaf), siblings in zip(built[k][0], built[k][2]):
            expected[i, k, leaf, built[k][1], root, _digest(*siblings, *upper)] += 1
    proven = merkle.manifest(docs, also=F.lit("x")).select(
        "doc_id", "lang", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")),
        merkle.fold(F.col("also"), F.col("proof"))).collect()
    assert Counter(tuple(r)[:6] for r in proven) == expected
    assert all(r[6] == root != r[7] for r in proven)


def test_changed_documents_fail_the_proof(spark, small_folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_folder, "documents.parquet")).collect()}
    for r in jobs.dataset_manifest(spark, small_folder).collect():
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and re.search("[A-Z]", texts[r.doc_id])
        assert r.verified == (not changed)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows, monkeypatch):
    import tiktoken

    monkeypatch.setattr(bytebpe, "BLOCK_PIECES", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT, mergeable_ranks=bytebpe.read_ranks(path), special_tokens={})
    coded = bytebpe.encode(docs, path)
    expected = Counter((r[0], np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes()) for r in rows)
    got = coded.collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected and all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert Counter((r.doc_id, bytes(r.text)) for r in bytebpe.decode(coded, path).collect()) == Counter((r[0], (r[1] or "").encode()) for r in rows)


def test_importance_ranks_equal_a_plain_count(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text: str | None) -> tuple[list[int], int]:
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)

    target = ["word3 and more", None, "ÉÉ x x x", "text of x"]
    have, want = (Counter(b for t in part for b in buckets(t)[0]) for part in ([r[1] for r in rows], target))
    all_have, all_want = have.total() + 10_000, want.total() + 10_000
    gain = [math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want))) for b in range(10_000)]
    expected, entitled = Counter(), []
    for i, text, *_ in rows:
        held, n = buckets(text)
        weight = sum(gain[b] for b in held) // len(held) if held else 0
        draw = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected[i, len(held), weight, score] += 1
        if n >= 20:
            entitled.append((-score, i is not None, i))
    got = resample.importance_ranks(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(tuple(r)[:4] for r in got) == expected
    drawn = sorted(entitled)[: len(entitled) // 4]
    assert [(-r.score, r.doc_id) for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == [(s, i) for s, _, i in drawn]
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_resampled_documents_keep_their_columns(spark, docs):
    kept = resample.resampled(docs, spark.createDataFrame([("more words",)], "text string"), percent=50, min_words=1)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for frame in (merkle.manifest(none), bytebpe.encode(none, path), resample.importance_ranks(none, none)):
        assert frame.count() == 0


def test_blocks_of_pieces_take_little_disk():
    """Phrases that come back shrink the numbers of a block's pieces further than a quick compression does."""
    rng = np.random.default_rng(5)
    phrases = [rng.zipf(1.3, 4) % 20_000 for _ in range(4_000)]
    pieces = [f" w{n}" for i in rng.zipf(1.2, 60_000) % 4_000 for n in phrases[i]]
    rows = bytebpe._block_rows(0, pa.RecordBatch.from_arrays([pa.array([1]), pa.array([pieces])], ["doc_id", "pieces"]), 4)
    data = rows.column(4)[0].as_py()
    numbers = zstandard.ZstdDecompressor().decompress(data)
    assert len(numbers) == 4 * len(pieces)
    assert len(data) < 0.97 * len(zstandard.ZstdCompressor(9).compress(numbers))
