"""Toxic spans by a linear-chain conditional random field over words."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import WordTable, id_and_text, spans, text_blocks

#: Labelled documents of each kind that are learned from at most.
LEARNED_FROM = 2000
#: Hashed features, steps of training, and the words of a training segment (fewer where the text is shorter).
FEATURES, STEPS, SEGMENT = 1 << 22, 40, 24
#: A mark of toxic documents occurs in this many of them at least, and this many times as often as in others.
SUPPORT, RATIO = 3, 20

#: ASCII letters and digits in lower case and all of UTF-8 beyond ASCII; anything else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def traits(word: bytes) -> list[bytes]:
    """What the model sees of a word: that it is one, itself, its beginnings and its ends."""
    text = word.decode(errors="replace")
    return [b"", b"=" + word, *(b"<" + text[:n].encode() for n in (4, 5, 6)), *(b">" + text[-n:].encode() for n in (3, 5))]


def features(words: list[bytes]) -> np.ndarray:
    return np.array([[zlib.crc32(t) % FEATURES for t in traits(w)] for w in words], np.int32).reshape(len(words), -1)


@dataclass
class Field:
    """Weights for the state `toxic` against `clean`, log transition weights, and the score's two numbers."""

    weights: np.ndarray
    turns: np.ndarray  # [from, to]
    slope: float = 1.0
    base: float = 0.0

    def evidence(self, words: list[bytes]) -> np.ndarray:
        return self.weights[features(words)].sum(axis=1)


def _onward(turns: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log odds that the chain brings to a word from the odds at the word before it."""
    (t00, t01), (t10, t11) = np.exp(turns)
    odds = np.exp(np.minimum(before, 60.0))
    return np.log((t01 + t11 * odds) / (t00 + t10 * odds))


def _chain(evidence: np.ndarray, first: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """One direction of forward-backward for many texts at once: log odds at each word from itself and all before it.

    Starts as if every word before were clean, then carries corrections onward until none is left;
    they die out within a few words, so few words are visited twice.
    """
    rest = turns[0, 1] - turns[0, 0]
    odds = evidence + rest
    at = np.arange(1, len(odds))
    at = at[~first[1:]]
    while len(at):
        new = evidence[at] + _onward(turns, odds[at - 1])
        changed = np.abs(new - odds[at]) > 1e-6
        odds[at] = new
        at = at[changed] + 1
        at = at[at < len(odds)]
        at = at[~first[at]]
    return odds


def marginals(evidence: np.ndarray, counts: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Probability of `toxic` for every word of the texts, from forward-backward over each whole text."""
    first = np.zeros(len(evidence), bool)
    ends = np.cumsum(counts)
    first[(ends - counts)[counts > 0]] = True
    last = np.zeros(len(evidence), bool)
    last[(ends - 1)[counts > 0]] = True
    forward = _chain(evidence, first, turns)
    backward = _chain(evidence[::-1], last[::-1], turns.T)[::-1]
    odds = forward + backward - evidence  # both directions count the word's own evidence
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def marks_of(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """The features that set toxic documents apart, given each document's distinct features.

    Of the features that toxic documents have far more often, the one that explains most of them is
    taken, then the one that explains most of the rest, and so on: what merely stands beside a mark,
    as in copies of one document, explains nothing new.
    """
    bad, good = (np.bincount(np.concatenate([[0], *x]), minlength=FEATURES) for x in (toxic, clean))
    ratio = len(toxic) / max(1, len(clean))
    apart = (bad >= SUPPORT) & (bad >= RATIO * ratio * (good + 0.2))
    left = [f[apart[f]] for f in toxic]
    marks = np.zeros(FEATURES, bool)
    while left:
        counts = np.bincount(np.concatenate([[0], *left]), minlength=FEATURES)
        best = int((counts - RATIO * ratio * good).argmax())
        if counts[best] < SUPPORT:
            break
        marks[best] = True
        left = [f for f in left if best not in f]
    return marks


def train(toxic: list[list[bytes]], clean: list[list[bytes]], prior: float = 0.1) -> Field:
    """A field from texts whose words are labelled by the marks that set the toxic ones apart.

    `prior` is the share of toxic texts where the field will be used.
    """
    table = WordTable(features, limit=10**9)
    numbers = [[table.look_up(words) for words in texts] for texts in (clean, toxic)]
    seen = table.rows[: table.used] if table.rows is not None else np.zeros((0, 1), np.int32)
    held = [[np.unique(seen[np.unique(n)]) for n in texts] for texts in numbers]
    marks = marks_of(held[1], held[0])
    common = np.bincount(np.concatenate([[0], *held[0], *held[1]]), minlength=FEATURES) >= SUPPORT
    marked = marks[seen].any(axis=1)
    alike = np.zeros(FEATURES, bool)
    alike[seen[marked, 1:]] = True
    alike = alike[seen[:, 1:]].any(axis=1)  # words to tell from the marked ones
    random = np.random.default_rng(1)
    at, truth = [], []
    for kind, texts in enumerate(numbers):
        for words in texts:
            labels = marked[words] & bool(kind)
            starts = {max(0, min(int(i) - int(random.integers(SEGMENT)), len(words) - SEGMENT)) for i in np.flatnonzero(labels)[:3]}
            starts |= {max(0, min(int(i) - SEGMENT // 2, len(words) - SEGMENT)) for i in np.flatnonzero(alike[words] & ~labels)[:3]}
            starts |= {int(s) for s in random.integers(0, max(1, len(words) - SEGMENT + 1), 3)}
            for s in sorted(starts):
                if len(words):
                    at.append(words[s : s + SEGMENT])
                    truth.append(labels[s : s + SEGMENT])
    turns = np.log(np.array([[0.999, 0.001], [0.9, 0.1]]))
    if not at or not marks.any():
        return Field(np.zeros(FEATURES, np.float32), turns, 1.0, 0.0)
    counts = np.array([len(words) for words in at])
    at, truth = np.concatenate(at), np.concatenate(truth)
    inner = np.ones(len(at), bool)
    inner[np.cumsum(counts) - counts] = False  # a segment's first word follows none
    after = np.flatnonzero(inner)
    turned = np.bincount(2 * truth[after - 1] + truth[after], minlength=4).reshape(2, 2)
    pairs = turned / max(1, len(after)) + 1e-5
    turns = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    used, place = np.unique(seen, return_inverse=True)
    place = place.reshape(seen.shape)
    weights, square = np.zeros(len(used)), np.full(len(used), 1e-6)
    for _ in range(STEPS):
        p = marginals(weights[place].sum(axis=1)[at], counts, turns)
        slope = np.bincount(at, truth - p, minlength=len(seen))
        gradient = np.bincount(place.ravel(), np.repeat(slope, seen.shape[1]), minlength=len(used)) - 1e-2 * weights
        gradient *= common[used]  # rare features say nothing of other texts
        square += gradient**2
        weights += 0.5 * gradient / np.sqrt(square)
    field = Field(np.zeros(FEATURES, np.float32), turns)
    field.weights[used] = weights
    evidence = weights[place].sum(axis=1)
    odds = np.array([_document_odds(marginals(evidence[w], np.array([len(w)]), turns)) for texts in numbers for w in texts])
    label = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    share = np.where(label == 1, prior / max(1, len(toxic)), (1 - prior) / max(1, len(clean)))
    a, b = 1.0, 0.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-(a * odds + b)))
        off, curve = share * (label - p), share * p * (1 - p) + 1e-9
        a = float(np.clip(a + 0.5 * (off * odds).sum() / ((curve * odds**2).sum() + 1e-3), 0.3, 3.0))
        b = float(np.clip(b + 0.5 * off.sum() / (curve.sum() + 1e-3), -4.0, 4.0))
    field.slope, field.base = a, b
    return field


def _document_odds(p: np.ndarray) -> float:
    """Log odds of the likeliest word: a text is as toxic as its worst passage, whatever its length."""
    worst = float(p.max()) if len(p) else 0.0
    return float(np.log(max(worst, 1e-5)) - np.log(max(1 - worst, 1e-5)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = LEARNED_FROM) -> Field:
    """A field from documents that `labels` (doc_id, toxic) marks 0 or 1: at most `most` of each, by a hash of their ids."""
    marked = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, F.lit(most / max(most, sizes.get(1, 0)))).otherwise(
        F.lit(most / max(most, sizes.get(0, 0))))
    chosen = marked.filter(chance < share).dropDuplicates(["doc_id"])
    texts: dict[int, list[list[bytes]]] = {0: [], 1: []}
    shared: dict[bytes, bytes] = {}
    for row in id_and_text(docs, id_col, text_col).filter("text is not null").join(F.broadcast(chosen), "doc_id").select(
            "toxic", "text").toLocalIterator():
        texts[row.toxic].append([shared.setdefault(w, w) for w in words_of(row.text.encode())])
    return train(texts[1], texts[0], sizes.get(1, 0) / max(1, sum(sizes.values())))


class Scorer:
    """Scores texts and finds their toxic spans in one task."""

    def __init__(self, field: Field):
        self.field, self.table = field, WordTable(field.evidence)

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[int]]]:
        """Scores, and the numbers of the words more likely toxic than not."""
        split = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in split])
        flat = [w for words in split for w in words]
        p = marginals(self.table.values(flat), counts, self.field.turns) if flat else np.zeros(0)
        odds, found = [], []
        for a, b in spans(counts):
            odds.append(_document_odds(p[a:b]))
            found.append(np.flatnonzero(p[a:b] > 0.5).tolist())
        return 1 / (1 + np.exp(-(self.field.slope * np.array(odds) + self.field.base))), found


def _spans(text: bytes, numbers: list[int]) -> list[dict]:
    """Offsets in code points of the words with these numbers."""
    if not numbers:
        return []
    plain, out, at, points, number, wanted = text.translate(_WORDS), [], 0, 0, 0, set(numbers)
    for word in plain.split():
        start = plain.index(word, at)
        points += len(text[at:start].decode())
        length = len(text[start : start + len(word)].decode())
        if number in wanted:
            out.append({"start": points, "end": points + length})
        points, at, number = points + length, start + len(word), number + 1
    return out


def _scored(field: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(field.value)
        for rows, texts in text_blocks(batches):
            scores, found = scorer.scores(texts)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(scores), pa.array([_spans(t, n) for t, n in zip(texts, found)], span)],
                ["doc_id", "score", "toxic_spans"])
    return run


def score_toxicity(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, toxic_spans) for each row: how likely the text is toxic, and where, in code points.

    The model's marginals over each whole text give the chance that any word is toxic. Null and empty
    texts have no spans and the lowest score.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _scored(docs.sparkSession.sparkContext.broadcast(field)),
        "doc_id long, score double, toxic_spans array<struct<start:long,end:long>>")


def _clean(field: Broadcast, below: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(field.value)
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array(scorer.scores(texts)[0] < below))
    return run


def drop_toxic(docs: DataFrame, field: Field, below: float = 0.3) -> DataFrame:
    """The documents whose toxicity score is below the limit, with all their columns."""
    return docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(field), below), docs.schema)
