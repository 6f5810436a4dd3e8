"""Secrets in texts, told from widely copied examples by how many owners share them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sellerlens.llm.blocks import id_and_text, text_blocks
from sellerlens.session import checkpoint_root

#: The kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "provider")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens that carry their issuer's mark, and the marks themselves for a quick look.
PROVIDER = re.compile(
    r"gh[pousr]_[A-Za-z0-9]{30,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    r"|AIza[A-Za-z0-9_-]{30,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"
)
MARKS = ("gh", "sk_live_", "xox", "AIza", "eyJ")
#: Words shortly before a hexadecimal run that tell a credential from a digest or a number.
NAMED = re.compile(r"passw|secret|token|credential|private|auth|\bkey|[_-]key|api ?key", re.I | re.A)
NEARBY = 24

Span = tuple[int, int, int, str]


def is_evident(text: str, span: Span) -> bool:
    """Whether a candidate looks like a credential: by its key's name, its issuer's mark, or such a word shortly before it."""
    start, kind, _, value = span
    return kind != 2 or not value.isdigit() and NAMED.search(text, max(0, start - NEARBY), start) is not None


def candidates(text: str) -> list[Span]:
    """(start, kind number, end, secret value) of every candidate, in order; offsets count code points."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if any(mark in text for mark in MARKS):
        found += [(m.start(), 3, m.end(), m[0]) for m in PROVIDER.finditer(text)]
    return sorted(found)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        counts: list[list[int]] = [[], [], []]
        digests, found = [], []
        for data in texts:
            text = data.decode()
            spans = candidates(text)
            for kind, column in enumerate(counts):
                column.append(sum(s[1] == kind for s in spans))
            base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans if k < 3)
            digests.append(hashlib.sha256(base.encode()).hexdigest())
            found.append([
                {"start": s[0], "kind": s[1], "end": s[2], "evident": is_evident(text, s),
                 "value": int.from_bytes(hashlib.sha256(s[3].encode()).digest()[:8], "little", signed=True)}
                for s in spans
            ])
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("evident", pa.bool_()), ("value", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(1), rows.column(2), *(pa.array(c, pa.int64()) for c in counts),
             pa.array(digests), pa.array(found, pa.list_(span))],
            ["doc_id", "repository", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"],
        )


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str | None = None,
    owner_col: str = "source", max_owners: int = 2, max_repositories: int = 4,
) -> DataFrame:
    """One row for each row of `docs`, with its secrets and how widely each is shared.

    Candidates are keys and tokens in assignments, access keys, long hexadecimal runs and tokens
    marked by their issuer. Over the whole table, each value's distinct owners and repositories are
    counted (a document is its own repository unless a column is named). A value that more than
    `max_owners` owners and more than `max_repositories` repositories hold is a widely copied example.
    Any other counts as live if it looks like a credential: all kinds do but bare hexadecimal runs,
    which need a word such as "key" or "token" shortly before them.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of the first three
    kinds), found: array of (start, kind, end, value, owners, repositories, live) in text order.
    A null text is an empty one and has no spans; a null owner counts as no owner. Repeated rows
    each get their own result.
    """
    checkpoint_root(docs.sparkSession)
    repository = F.col(repository_col or id_col).cast("string").alias("repository")
    rows = id_and_text(docs, id_col, text_col, repository, F.col(owner_col).cast("string").alias("owner"))
    scan = rows.select("doc_id", "repository", "owner", "text").mapInArrow(
        _scan,
        "doc_id long, repository string, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, "
        "found array<struct<start:long,kind:int,end:long,evident:boolean,value:long>>",
    ).checkpoint()
    scan = scan.withColumn("row", F.monotonically_increasing_id())
    each = scan.filter(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("s"))
    # Two small counts, each combined before its shuffle, instead of one that gathers a value's rows.
    held = each.select(F.col("s.value").alias("value"), "owner", "repository")
    owners = held.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("owners"))
    repositories = held.select("value", "repository").distinct().groupBy("value").agg(
        F.count("repository").alias("repositories"))
    shared = owners.join(repositories, "value")
    found = (
        each.select("row", "s.*").join(shared, "value")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", "value", "owners", "repositories",
            (F.col("evident") & ((F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories))).alias("live"),
        ))).alias("found"))
    )
    return scan.drop("found", "repository", "owner").join(found, "row", "left").drop("row")


def spans_text(found: str, keep: str) -> F.Column:
    """kind:start:end of the spans that the SQL condition `keep` on s holds for, comma-joined."""
    names = ",".join(f"'{k}'" for k in KINDS)
    return F.expr(
        f"array_join(transform(filter(coalesce({found}, array()), s -> {keep}),"
        f" s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')"
    )


def _redacted(spans: str):
    """Replaces the spans listed in the column `spans`, and drops that column."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, live in enumerate(batch.column(spans).to_pylist()):
                if live:
                    parts, done = [], 0
                    for s in live:
                        if s["end"] > done:
                            parts += [texts[i][done : max(done, s["start"])], "[secret]" if s["start"] >= done else ""]
                            done = s["end"]
                    texts[i] = "".join([*parts, texts[i][done:]])
            names = [n for n in batch.schema.names if n != spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)
    return run


def redact_live_secrets(docs: DataFrame, owner_col: str = "source", max_owners: int = 2, max_repositories: int = 4) -> DataFrame:
    """The same documents, each live secret in their texts replaced by `[secret]`.

    Spans belong to an id and its text, so rows that share an id keep their own. All other columns
    stay as they are, whatever their names, except `n_chars`, which follows the text.
    """
    # Longer than every column's name, so equal to none.
    spans = "live_spans".ljust(1 + max(map(len, docs.columns)), "_")
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("key"), "text", F.col(owner_col).alias("owner"))
    live = (
        find_secrets(keyed, "key", "text", owner_col="owner", max_owners=max_owners, max_repositories=max_repositories)
        .select(F.col("doc_id").alias(f"{spans}key"), F.expr("filter(found, s -> s.live)").alias(spans))
        .filter(F.size(spans) > 0).dropDuplicates([f"{spans}key"])
    )
    joined = docs.join(live, key == F.col(f"{spans}key"), "left").drop(f"{spans}key")
    out = joined.mapInArrow(_redacted(spans), docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
