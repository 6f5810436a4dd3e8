"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A word's probability has three factors: its class after the words before it, its group within the
class after the same words, and its share of the group. The first two come from a maximum-entropy
model over hashed n-gram and skip features, trained by gradients that Spark's tasks sum up; the third
comes from word counts over the whole corpus. All words that never occurred in training are one
outcome together, so the probabilities of all outcomes add up to 1.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from sellerlens.llm.blocks import WordTable, id_and_text, spans, sums, text_blocks
from sellerlens.session import checkpoint_root

#: Frequent words kept in memory; bits of a class number, and of that of a group in its class. The last class holds all other words.
FREQUENT, BITS = 200_000, 4
WAYS = 1 << BITS
OTHERS = WAYS - 1
#: Buckets of each of the three kinds of features, training steps, and tokens looked at together.
BUCKETS, STEPS, CHUNK = 1 << 15, 8, 32_768
#: Gradients (7 MB each) that the driver adds up by itself; of more, tasks form partial sums first.
FEW = 8
#: Added to every count; the token that ends a text (no word holds a space); words counted before a task passes them on.
ADDED, END, HELD = 0.1, b" ", 400_000
#: Log share of classes and groups without words.
NEVER = -60.0


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()).cast(pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    for _, texts in text_blocks(batches):
        held.update(b" ".join(texts).lower().split())
        held[END] += len(texts)
        if len(held) > HELD:
            yield rows()
            held = Counter()
    yield rows()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of `texts` (doc_id, text), counted in each task before the shuffle."""
    return texts.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _size_class(n: Column) -> Column:
    return F.floor(F.log2(n) * 8)


@dataclass
class Vocabulary:
    """The frequent words with their counts and groups (numbered through all classes), and each group's size."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    groups: np.ndarray
    totals: np.ndarray  # smoothed occurrences in each group

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word: group and hash in one number, log10 of its smoothed count (NaN where that is not in memory)."""
        at = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & 0xFFFF
        held = at >= 0
        groups, logs = np.full(len(words), OTHERS * WAYS), np.full(len(words), np.nan)
        groups[held], logs[held] = self.groups[at[held]], np.log10(self.counts[at[held]] + ADDED)
        return np.stack([groups << 16 | hashes, logs], axis=1)

    def norms(self) -> np.ndarray:
        return np.log10(np.maximum(self.totals, ADDED))

    def priors(self) -> np.ndarray:
        """Log shares of the classes in the first row, then of the groups in each class."""
        groups = self.totals.reshape(WAYS, WAYS)
        counts = np.vstack([groups.sum(axis=1), groups])
        with np.errstate(divide="ignore", invalid="ignore"):
            shares = np.log(counts / counts.sum(axis=1, keepdims=True))
        return np.where(np.isfinite(shares), shares, NEVER).astype(np.float32)


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, Column]:
    """The frequent words of `counts`, and the condition that the others meet."""
    sizes = sorted(((r.size, r["count"]) for r in counts.groupBy(_size_class(F.col("n")).alias("size")).count().collect()), reverse=True)
    least, held = 1 << 20, 0
    for size, number in sizes:
        held += number
        if held > FREQUENT:
            break
        least = size
    rare = _size_class(F.col("n")) < least
    top = counts.filter(~rare).toArrow()
    words, n = top.column("word").cast(pa.binary()).to_pylist(), top.column("n").to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    words, n = [words[i] for i in order], n[order]
    # Equal shares of the frequent words' occurrences; the most frequent words have groups of their own.
    groups = ((np.cumsum(n) - n / 2) / max(1, n.sum()) * OTHERS * WAYS).astype(np.int64)
    totals = np.bincount(groups, weights=n + ADDED, minlength=WAYS * WAYS).astype(float)
    other = counts.filter(rare).agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    totals[OTHERS * WAYS] = (other.n or 0) + ADDED * (other.v + 1)
    return Vocabulary({w: i for i, w in enumerate(words)}, n, groups, totals), rare


def _numbered(known: Broadcast):
    """Each text's tokens as numbers, what memory holds of their counts, and its other words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(known.value.describe)
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_blocks(batches):
            split = [tokens(t) for t in texts]
            counts = np.array([len(w) for w in split])
            values = table.values([w for words in split for w in words])
            codes, logs = values[:, 0].astype("<u4"), values[:, 1]
            kept = ~np.isnan(logs)
            others = [
                list(Counter(words[j].decode() for j in np.flatnonzero(~kept[a:b]).tolist()).items()) if n < b - a else []
                for words, (a, b), n in zip(split, spans(counts), sums(kept, counts))]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(texts))), batch.column(0), batch.column(2),
                pa.array([codes[a:b].tobytes() for a, b in spans(counts)], pa.binary()),
                pa.array(sums(kept, counts).astype(np.int64)), pa.array(sums(np.where(kept, logs, 0.0), counts)),
                pa.array(others, pa.map_(pa.string(), pa.int64())),
            ], ["row", "doc_id", "part", "codes", "held", "plain", "others"])
            row += len(texts)
    return run


def choices(codes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """The choices of class and of group for all tokens of some texts, a chunk at a time.

    For each: the chunk's place, its rows of the priors, its three features and the outcomes.
    """
    one, two = np.roll(codes, 1), np.roll(codes, 2)
    # One before a text's start stands the end of another; two before it stands the same.
    starts = np.cumsum(counts) - counts
    two[starts] = one[starts]
    contexts = one & 0xFFFF, two & 0xFFFF, one >> 16 + BITS << BITS | two >> 16 + BITS
    for begin in range(0, len(codes), CHUNK):
        at = slice(begin, begin + CHUNK)
        kind = codes[at] >> 16 + BITS
        for rows, outcome in ((np.zeros_like(kind), kind), (kind + 1, codes[at] >> 16 & WAYS - 1)):
            hashed = [(c[at] << 6 | rows) * np.uint32(0x9E3779B1) >> 17 for c in contexts]
            yield at, rows, np.stack(hashed).astype(np.uint16), outcome


def log_odds(priors: np.ndarray, weights: np.ndarray, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all outcomes of each choice."""
    out = priors.take(rows, axis=0)
    for table, at in zip(weights, features):
        out += table.take(at, axis=0)
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return out


def _gradient(priors: np.ndarray, weights: Broadcast):
    """Each task's summed gradient and feature counts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, BUCKETS, WAYS + 1), np.float32)
        for _, texts in text_blocks(batches, column="codes"):
            counts = np.array([len(t) // 4 for t in texts])
            for _, rows, features, outcome in choices(np.frombuffer(b"".join(texts), "<u4"), counts):
                slope = -np.exp(log_odds(priors, weights.value, rows, features))
                slope[np.arange(len(rows)), outcome] += 1
                for table, feature in zip(total, features):
                    order = np.argsort(feature, kind="stable")
                    ordered = feature.take(order)
                    first = np.flatnonzero(np.diff(ordered, prepend=ordered[0] ^ 1))
                    at = ordered[first]
                    table[at, :WAYS] += np.add.reduceat(slope.take(order, axis=0), first, axis=0)
                    table[at, WAYS] += np.diff(first, append=len(ordered))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gradient"])
    return run


def gradient_tasks(tokens: int, cores: int) -> int:
    """Tasks that share a training step over so many tokens.

    A gradient is as large for a small task as for a large one. So each task gets about as many tokens as
    a gradient has numbers, and there are no more tasks than cores.
    """
    return max(1, min(cores, math.ceil(tokens / (3 * BUCKETS * (WAYS + 1)))))


def train(numbered: DataFrame, priors: np.ndarray) -> np.ndarray:
    """Weights by feature and outcome; Spark sums each step's gradients over the partitions of `numbered`.

    Each step learns from its own part of the texts, and all steps together from every text once.
    """
    context = numbered.sparkSession.sparkContext
    weights = np.zeros((3, BUCKETS, WAYS), np.float32)
    for step in range(STEPS):
        sent = context.broadcast(weights)
        chosen = numbered.filter(F.col("part") == step).select("codes")
        gradients = chosen.mapInArrow(_gradient(priors, sent), "gradient binary").rdd.map(lambda row: np.frombuffer(row.gradient, np.float32))
        depth = 1 if gradients.getNumPartitions() <= FEW else 2
        total = gradients.treeAggregate(np.zeros(3 * BUCKETS * (WAYS + 1), np.float32), np.add, np.add, depth)
        total = total.reshape(3, BUCKETS, WAYS + 1)
        # Each choice has three features and a curvature of at most one half, so such a step never overshoots.
        weights = weights + total[..., :WAYS] / (1.5 * total[..., WAYS:] + 1)
        sent.destroy()
    return weights


def token_odds(priors: np.ndarray, norms: np.ndarray, weights: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each token of some texts, log10 of its group's probability less that of the group's size.

    With log10 of the token's own smoothed count added, this is the token's log probability.
    """
    logs = -norms[codes >> 16]
    for at, rows, features, outcome in choices(codes, counts):
        logs[at] += log_odds(priors, weights, rows, features)[np.arange(len(rows)), outcome] / np.log(10)
    return logs


def _scored(priors: np.ndarray, norms: np.ndarray, weights: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, column="codes"):
            counts = np.array([len(t) // 4 for t in texts])
            logs = token_odds(priors, norms, weights.value, np.frombuffer(b"".join(texts), "<u4"), counts)
            kept = [batch.column(batch.schema.get_field_index(name)) for name in ("row", "doc_id", "held", "plain")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(counts, pa.int64()), pa.array(sums(logs, counts))], ["row", "doc_id", "held", "plain", "n_tokens", "model"])
    return run


def score_texts(docs: DataFrame, learned: Column | str = "true", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of `docs`.

    The model learns from the rows that the condition `learned` holds for. Tokens are words in lower
    case (A-Z) and one end for each text; a null text has only its end. n_known counts tokens that
    occur in the rows learned from, train_tokens all of theirs. Scores are log10 probabilities of the
    text: base_score by smoothed word frequencies alone, score by the model. Repeated rows each get
    their own result.

    Counts and model learn from all chosen rows. The counts of the most frequent words travel to every
    task; the others are joined by word, so no key is hot and the vocabulary may outgrow any task.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    chosen = F.coalesce(F.expr(learned) if isinstance(learned, str) else learned, F.lit(False))
    part = F.when(chosen, F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.lit(31)), F.lit(STEPS))).cast("int").alias("part")
    texts = id_and_text(docs, id_col, text_col, part)
    counts = word_counts(texts.filter("part is not null")).checkpoint()
    size = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, distinct = size.n or 0, size.v
    known, rare = vocabulary(counts)
    numbered = texts.mapInArrow(
        _numbered(spark.sparkContext.broadcast(known)),
        "row long, doc_id long, part int, codes binary, held long, plain double, others map<string,long>").checkpoint()
    priors = known.priors()
    tasks = gradient_tasks(total // STEPS, spark.sparkContext.defaultParallelism)
    weights = spark.sparkContext.broadcast(train(numbered.coalesce(tasks), priors))
    scored = numbered.select("row", "doc_id", "codes", "held", "plain").mapInArrow(
        _scored(priors, known.norms(), weights),
        "row long, doc_id long, held long, plain double, n_tokens long, model double")
    others = (
        numbered.select("row", F.explode("others").alias("word", "times")).join(counts.filter(rare), "word", "left").groupBy("row")
        .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found"),
             F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("logs"))
    )
    norm = float(np.log10(total + ADDED * (distinct + 1)))
    counted = F.col("plain") + F.coalesce("logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * norm).alias("base_score"), (counted + F.col("model")).alias("score"))
