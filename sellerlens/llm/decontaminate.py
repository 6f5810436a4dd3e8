"""Benchmark items in training documents: a BM25 index of the items, searched with every passage."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sellerlens.llm.blocks import hashed_windows, hashed_words, id_and_text, spans, text_blocks

#: BM25's saturation and length weight; postings in a block; words of a passage and of the step to the next.
SATURATION, LENGTH_WEIGHT, BLOCK = 1.2, 0.5, 16
PASSAGE, STEP = 64, 32
#: Share of an entry's own score that a passage must reach, and share of the item's word pairs that must occur in it.
LIKE, OVERLAP = 0.3, 0.5

#: ASCII letters and digits in lower case and all of UTF-8 beyond ASCII; anything else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and signs, and the number of words of each text."""
    return hashed_words([t.decode().lower().encode().translate(_WORDS) for t in texts])


def word_pairs(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of each text's neighbouring word pairs, in order."""
    words, counts = plain_words(texts)
    pairs = hashed_windows(words, 2)
    return [pairs[a : max(a, b - 1)] for a, b in spans(counts)]


class ItemIndex:
    """Inverted index of test items by their word pairs, with the greatest score of each pair and of each block.

    An item longer than a passage has several entries, equal parts of it that a passage can hold; any
    of them retrieves the whole item.
    """

    def __init__(self, items: list[bytes]):
        usable = [(t.decode(), p.tolist()) for t, p in zip(items, word_pairs(items)) if len(p)]
        self.texts, self.items = [t for t, _ in usable], [p for _, p in usable]
        entries = []
        self.owners: list[int] = []  # the item of each entry
        for number, item in enumerate(self.items):
            parts = -(-len(item) // PASSAGE)
            entries += [item[i * len(item) // parts : (i + 1) * len(item) // parts] for i in range(parts)]
            self.owners += [number] * parts
        mean = np.mean([len(e) for e in entries]) if entries else 1.0
        held = Counter(t for entry in entries for t in set(entry))
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for number, entry in enumerate(entries):
            room = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(entry) / mean)
            for t, n in Counter(entry).items():
                rarity = np.log1p((len(entries) - held[t] + 0.5) / (held[t] + 0.5))
                postings[t].append((number, float(rarity * n * (1 + SATURATION) / (n + room))))
        self.postings = dict(postings)
        self.most = {t: max(s for _, s in p) for t, p in postings.items()}
        self.blocks = {
            t: [(p[min(i + BLOCK, len(p)) - 1][0], max(s for _, s in p[i : i + BLOCK])) for i in range(0, len(p), BLOCK)]
            for t, p in postings.items()
        }
        self.wanted = [LIKE * sum(dict(postings[t])[i] for t in set(entry)) for i, entry in enumerate(entries)]
        self.least = min(self.wanted, default=np.inf)
        self.terms = np.array(sorted(self.most), np.uint64)
        self.bounds = np.array([self.most[int(t)] for t in self.terms])

    def bound(self, pairs: np.ndarray) -> np.ndarray:
        """The most that each pair can add to any item's score."""
        if not len(self.terms):
            return np.zeros(len(pairs))
        at = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        return np.where(self.terms[at] == pairs, self.bounds[at], 0.0)

    def search(self, terms: set[int]) -> list[int]:
        """All entries whose score for these terms reaches their threshold (block-max WAND).

        Lists advance by entry number. An entry is scored only if the terms that may reach it, by
        their greatest scores and then by those of the blocks it lies in, can reach the threshold.
        """
        lists = [[self.postings[t], 0, t] for t in terms if t in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            total = 0.0
            for pivot, (posts, at, term) in enumerate(lists):
                total += self.most[term]
                if total >= self.least:
                    break
            else:
                break
            entry = lists[pivot][0][lists[pivot][1]][0]
            within = [x for x in lists if x[0][x[1]][0] <= entry]
            ceiling = sum(next((m for last, m in self.blocks[x[2]][x[1] // BLOCK :] if last >= entry), 0.0) for x in within)
            for x in within:
                while x[1] < len(x[0]) and x[0][x[1]][0] < entry:
                    x[1] += 1
            if ceiling >= self.wanted[entry]:
                score = sum(x[0][x[1]][1] for x in within if x[1] < len(x[0]) and x[0][x[1]][0] == entry)
                if score >= self.wanted[entry]:
                    found.append(entry)
            for x in within:
                if x[1] < len(x[0]) and x[0][x[1]][0] == entry:
                    x[1] += 1
            lists = [x for x in lists if x[1] < len(x[0])]
        return found

    def contains(self, pairs: set[int], item: int) -> bool:
        """Whether enough word pairs of both halves of the item, question and answer, occur."""
        own = self.items[item]
        middle = (len(own) + 1) // 2
        return all(sum(t in pairs for t in half) >= OVERLAP * len(half) for half in (own[:middle], own[middle:]))

    def leaks(self, texts: list[bytes]) -> list[list[int]]:
        """The items that each text contains, looked for passage by passage in all of it."""
        words, counts = plain_words(texts)
        every = hashed_windows(words, 2)
        scores = self.bound(every)
        out: list[list[int]] = []
        for a, b in spans(counts):
            found: list[int] = []
            out.append(found)
            pairs, bounds = every[a : max(a, b - 1)], scores[a : max(a, b - 1)]
            if bounds.sum() < self.least:
                continue
            total = np.concatenate([[0.0], np.cumsum(bounds)])
            starts = np.arange(0, max(1, len(pairs) - PASSAGE + STEP), STEP)
            ends = np.minimum(starts + PASSAGE, len(pairs))
            # No passage can match whose pairs' greatest scores sum to less than the lowest threshold.
            for i in np.flatnonzero(total[ends] - total[starts] >= self.least).tolist():
                start, end = int(starts[i]), int(ends[i])
                entries = self.search(set(pairs[start:end][bounds[start:end] > 0].tolist()))
                for item in dict.fromkeys(self.owners[e] for e in entries):
                    around = len(self.items[item])
                    if item not in found and self.contains(set(pairs[max(0, start - around) : end + around].tolist()), item):
                        found.append(item)
        return out


def _clean(index: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array([not found for found in index.value.leaks(texts)]))
    return run


def build_index(items: DataFrame, text_col: str = "text") -> ItemIndex:
    """Index of a benchmark's texts. Benchmarks are small; items of fewer than two words are passed over."""
    texts = [row[0].encode() for row in items.select(text_col).distinct().toLocalIterator() if row[0]]
    return ItemIndex(sorted(texts))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Every passage of 64 words (each overlapping the next by half) queries the index, which holds
    longer items in parts; retrieved items count as contained if most neighbouring word pairs of both
    their halves occur there. Null and empty texts contain nothing; without items all documents stay.
    """
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))
    return docs.mapInArrow(_clean(index), docs.schema)


def _listed(index: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = [[index.value.texts[i] for i in items] for items in index.value.leaks(texts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.string()))], ["doc_id", "items"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, items) for each row of `docs`: the texts of the benchmark items that it contains."""
    index = docs.sparkSession.sparkContext.broadcast(build_index(items))
    return id_and_text(docs, id_col, text_col).mapInArrow(_listed(index), "doc_id long, items array<string>")
