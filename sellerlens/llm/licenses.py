"""Licence notices in texts, also with a few typing errors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sellerlens.llm.blocks import id_and_text, text_blocks

#: Words that name a licence wherever they stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices that are also found with up to ERRORS insertions, deletions and substitutions.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
ERRORS = 4

#: Bytes to words: A-Z in lower case; digits, letters and all of UTF-8 beyond ASCII stay; the rest separates.
_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def seeds(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """The notice cut into errors + 1 pieces with their offsets: with that many errors, one piece is intact."""
    cuts = [round(i * len(notice) / (errors + 1)) for i in range(errors + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


class NoticeSearch:
    """Finds notices in normalised text: exact seeds locate candidates, bounded-error matching verifies them."""

    def __init__(self, notices: dict[str, str] = NOTICES, errors: int = ERRORS):
        self.errors = errors
        self.notices = [
            (len(n), label, seeds(n, errors), regex.compile(rf"(?b)(?:{regex.escape(n)}){{e<={errors}}}".encode()))
            for n, label in notices.items()
        ]

    def find(self, words: bytes) -> list[tuple[int, int, str, int]]:
        """(start, end, label, errors) in bytes of the normalised text; overlapping finds of a notice count once."""
        found = []
        for length, label, pieces, pattern in self.notices:
            near = set()
            for offset, piece in pieces:
                at = words.find(piece)
                while at >= 0:
                    near.add(at - offset)
                    at = words.find(piece, at + 1)
            done = -1
            for at in sorted(near):
                if at < done:
                    continue
                m = pattern.search(words, max(0, at - self.errors, done), at + length + 2 * self.errors)
                if m:
                    found.append((m.start(), m.end(), label, sum(m.fuzzy_counts)))
                    done = m.end()
        return found


def phrase_starts(words: bytes, phrases: dict[str, str]) -> Iterator[tuple[int, str]]:
    """Word numbers at which a phrase begins, with its label. `words` has a space at both ends."""
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at, counted, number = words.find(wanted), 0, 0
        while at >= 0:
            number += words.count(b" ", counted, at)
            counted = at
            yield number, label
            at = words.find(wanted, at + 1)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch()
    span = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("errors", pa.int64())])
    for rows, texts in text_blocks(batches):
        out: dict[str, list] = {k: [] for k in (
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")}
        for text in texts:
            pieces = text.translate(_WORDS).split()
            words = b" " + b" ".join(pieces) + b" "
            base = list(phrase_starts(words, PHRASES))
            notices = [
                {"first_word": words.count(b" ", 0, a + 1) - 1, "n_words": len(words[a:b].split()),
                 "label": label, "errors": e}
                for a, b, label, e in search.find(words)
            ]
            at, labels = [n for n, _ in base], {label for _, label in base}
            out["n_words"].append(len(pieces))
            out["n_base"].append(len(base))
            out["first_word"].append(min(at, default=None))
            out["last_word"].append(max(at, default=None))
            out["base_labels"].append(",".join(sorted(labels)))
            out["labels"].append(",".join(sorted(labels | {n["label"] for n in notices})))
            out["score"].append(max([0.9 * bool(base), *(1 - n["errors"] / (4 * ERRORS) for n in notices)]))
            out["notices"].append(notices)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), *(pa.array(v, t) for v, t in zip(out.values(), types))], ["doc_id", *out])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of `docs`: licence phrases, and notices with up to four typing errors.

    n_base counts the places of exact phrases, first_word and last_word are the smallest and largest
    word number of one (null without any), base_labels their labels. `notices` lists the spans found
    by bounded-error matching; `labels` joins both. The score is 1 for an intact notice, lower with
    errors or a bare phrase, 0 without any. A null text is an empty one: no words, no labels, score 0.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<first_word:long,n_words:long,label:string,errors:long>>",
    )
