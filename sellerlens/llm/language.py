"""Language identification by character language models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from sellerlens.llm.blocks import WordTable, id_and_text, mix, sums, text_blocks

#: Longest character sequence of a model, its discount, and the documents a language is learned from at most.
ORDER, DISCOUNT, LEARNED_FROM = 5, 0.75, 1500
#: One of so many chosen documents is kept from learning and sets its language's limit instead.
KEPT = 10
#: Share of a language's own documents that may count as foreign to it.
REJECTED = 0.001

#: ASCII letters in lower case and all of UTF-8 beyond ASCII; anything else separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters(text: str) -> list[bytes]:
    """The words of a text without digits, signs and case."""
    return text.lower().encode().translate(_LETTERS).split()


def grams(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` characters (with the word's borders), and the word each lies in."""
    texts = [f" {w.decode()} " for w in words]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(t) for t in texts])
    word = np.repeat(np.arange(len(texts)), lengths)
    hashes = np.full(max(0, len(codes) - size + 1), np.uint64(size))
    for i in range(size):
        hashes = mix(hashes * np.uint64(31) + codes[i : i + len(hashes)])
    inside = word[: len(hashes)] == word[size - 1 :]
    return hashes[inside], word[: len(hashes)][inside]


def _prefix_and_last(words: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """For every run of `size` characters: its hash, that of its start without the last one, that of its end, its word."""
    whole, word = grams(words, size)
    if size == 1:
        return whole, np.zeros(len(whole), np.uint64), np.zeros(len(whole), np.uint64), word
    short, short_word = grams(words, size - 1)
    # A word of n characters has n - size + 1 runs of this size and one more of the shorter ones.
    last = np.concatenate([short_word[1:] != short_word[:-1], [True]]) if len(short) else np.zeros(0, bool)
    first = np.concatenate([[True], short_word[1:] != short_word[:-1]]) if len(short) else np.zeros(0, bool)
    return whole, short[~last], short[~first], word


@dataclass
class Models:
    """Every language's model in common sorted arrays: one row for each hash, one column for each language."""

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]      # by size: run hashes, discounted probabilities
    contexts: list[tuple[np.ndarray, np.ndarray]]  # by size: context hashes, weights of the shorter runs
    limits: np.ndarray                             # cross-entropy beyond which a text counts as foreign

    @staticmethod
    def _rows(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
        keys, values = table
        if not len(keys):
            return np.full((len(hashes), values.shape[1]), missing)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where((keys[at] == hashes)[:, None], values[at], missing)

    def costs(self, words: list[bytes]) -> np.ndarray:
        """For each word, its bits in each language, and its number of characters."""
        out = np.zeros((len(words), len(self.languages) + 1))
        lower = None
        for size in range(1, ORDER + 1):
            whole, before, _, word = _prefix_and_last(words, size)
            seen = self._rows(self.seen[size - 1], whole, 0.0)
            if size == 1:
                lower = np.maximum(seen, 1e-7)
            else:
                # Runs of this size end at all characters but a word's first ones, which keep their shorter context.
                lengths = np.bincount(previous_word, minlength=len(words))
                first = np.cumsum(lengths) - lengths
                lost = np.zeros(len(previous_word), bool)
                lost[first[lengths > 0]] = True
                out[:, :-1] -= sums(np.log2(lower[lost]), (lengths > 0).astype(np.int64))
                lower = seen + self._rows(self.contexts[size - 1], before, 1.0) * lower[~lost]
            previous_word = word
        out[:, :-1] -= sums(np.log2(lower), np.bincount(previous_word, minlength=len(words)))
        out[:, -1] = [len(w.decode()) + 2 for w in words]
        return out


def learn(counts: dict[str, Counter], own: dict[str, list[list[bytes]]] | None = None) -> Models:
    """Models from each language's word counts.

    The longest runs and those that begin a word count by occurrences, all others by how many
    different characters precede them. `own` holds texts of each language, kept from its counts, that
    set the limit beyond which a text counts as foreign.
    """
    languages = sorted(counts)
    seen: list[list] = [[] for _ in range(ORDER)]
    contexts: list[list] = [[] for _ in range(ORDER)]
    for number, language in enumerate(languages):
        words = list(counts[language])
        weight = np.fromiter(counts[language].values(), np.float64, len(words))
        continued: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in range(ORDER, 0, -1):
            whole, before, after, word = _prefix_and_last(words, size)
            keys, first, at = np.unique(whole, return_index=True, return_inverse=True)
            # Runs that begin a word have no character before them, so they keep their occurrences.
            n = np.bincount(at, weights=weight[word], minlength=len(keys))
            if size < ORDER:
                ends, times = continued[size]
                n[np.searchsorted(keys, ends)] = times
            if size > 1:
                ends, times = np.unique(after[first], return_counts=True)
                continued[size - 1] = (ends, times)
            context, spot = np.unique(before[first], return_inverse=True)
            total = np.bincount(spot, weights=n)
            discount = np.full(len(n), DISCOUNT if size > 1 else 0.0)
            left = np.bincount(spot, weights=discount) / total
            seen[size - 1].append((keys, (n - discount) / total[spot], number))
            contexts[size - 1].append((context, left, number))

    def joined(tables: list, missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _, _ in tables]))
        values = np.full((len(keys), len(languages)), missing)
        for k, v, number in tables:
            values[np.searchsorted(keys, k), number] = v
        return keys, values

    models = Models(languages, [joined(t, 0.0) for t in seen], [joined(t, 1.0) for t in contexts], np.full(len(languages), np.inf))
    if own:
        for number, language in enumerate(languages):
            rates = []
            for words in own[language]:
                if words:
                    total = models.costs(words).sum(axis=0)
                    rates.append(total[number] / total[-1])
            models.limits[number] = 1.25 * np.quantile(rates, 1 - REJECTED) if rates else np.inf
    return models


def fit(docs: DataFrame, id_col: str, text_col: str, lang_col: str, most: int = LEARNED_FROM) -> Models | None:
    """Models of all languages of `docs`, each from at most `most` documents, chosen by a hash of their ids.

    None if no row has both a text with letters and a language.
    """
    rows = id_and_text(docs, id_col, text_col, F.col(lang_col).cast("string").alias("lang")).filter(
        "text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(1.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, most / size))).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000)) / 1_000_000
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    own: dict[str, list[list[bytes]]] = {lang: [] for lang in sizes}
    read: Counter = Counter()
    for row in rows.filter(chance < share).select("lang", "text").toLocalIterator():
        words = letters(row.text)
        read[row.lang] += bool(words)
        if words and read[row.lang] % KEPT == 0:
            own[row.lang].append(words)
        else:
            counts[row.lang].update(words)
    counts = {k: v for k, v in counts.items() if v}
    return learn(counts, own) if counts else None


def _predict(models: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Models = models.value
        table = WordTable(m.costs)
        for rows, texts in text_blocks(batches):
            split = [letters(t.decode()) for t in texts]
            # Signs beyond ASCII can stand where letters would.
            split = [w if any(c.isalpha() for x in w for c in x.decode()) else [] for w in split]
            counts = np.array([len(w) for w in split])
            flat = [w for words in split for w in words]
            cost = sums(table.values(flat), counts) if flat else np.zeros((len(texts), len(m.languages) + 1))
            rate = cost[:, :-1] / np.maximum(cost[:, -1:], 1)
            best = rate.argmin(axis=1)
            # Evidence grows with the text but is not independent from one character to the next.
            gap = (rate - rate.min(axis=1, keepdims=True)) * np.minimum(cost[:, -1:], 50)
            score = 1 / np.exp2(-gap).sum(axis=1)
            known = counts > 0
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([m.languages[b] if k else "und" for b, k in zip(best, known)]),
                 pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, rate.min(axis=1), np.nan)),
                 pa.array(~known | (rate.min(axis=1) > m.limits[best]))],
                ["doc_id", "lang_pred", "score", "bits_per_char", "rejected"])
    return run


def identify_languages(
    docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(doc_id, lang_pred, score, bits_per_char, rejected) for each row of `docs`, learned from `examples`.

    The language whose model needs the fewest bits for each character wins; the score, 0 to 1, is its
    weight against the others. `rejected` marks texts that fit even the best model worse than nearly
    all examples of that language that were kept from learning. A text that is null or has no letter is `und` with score
    0, as is every text if nothing could be learned. Examples without text or language are passed over.
    Repeated rows each get their own result.
    """
    models = fit(examples, id_col, text_col, lang_col)
    rows = id_and_text(docs, id_col, text_col)
    if models is None or not models.languages:
        return rows.selectExpr("doc_id", "'und' lang_pred", "0D score", "double('NaN') bits_per_char", "true rejected")
    return rows.mapInArrow(
        _predict(docs.sparkSession.sparkContext.broadcast(models)),
        "doc_id long, lang_pred string, score double, bits_per_char double, rejected boolean")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls into the fold kept from learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold
