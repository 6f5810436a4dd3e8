"""Runnable jobs over a data folder: each reads its tables and returns one operator's result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellerlens.llm import (
    bytebpe, credentials, decontaminate, digests, language, licenses, maxent, merkle, neardup, packing, resample, substrings, toxicity,
)
from sellerlens.sources.tables import read_table


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans, and all spans as text.

    Tokens known only by their issuer's mark count unless many documents of several sources share them.
    """
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        credentials.spans_text("found", "s.kind < 3 or s.live").alias("spans"),
        F.expr("size(filter(coalesce(found, array()), s -> s.live))").cast("long").alias("n_live"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to its edited copy and to its neighbour."""
    return digests.fingerprints(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, one kept of each."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), width=4)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that remain when passages of 50 words from earlier documents go."""
    return substrings.repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_along_curve(read_table(spark, folder, "documents"), tokenizer, keep_ids=False).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, folder, "documents")
    apart = language.held_out("doc_id", 5, 0)
    return language.identify_languages(docs, docs.filter(~apart)).withColumn("held_out", apart)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    apart = language.held_out("doc_id", 4, 2)
    field = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~apart))
    return toxicity.score_toxicity(docs, field).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    apart = language.held_out("doc_id", 10, 0)
    return maxent.score_texts(docs, ~apart).withColumn("held_out", apart)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle root and proof of every document, and whether its present text still leads to the root.

    To show that changes are found, the texts of a third of the documents are read in lower case.
    """
    docs = read_table(spark, folder, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    present = F.when(language.held_out("doc_id", 3, 0), lower).otherwise(F.col("text"))
    read = merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), present)
    proven = merkle.manifest(docs, also=read).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.fold(F.col("also"), F.col("proof")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level vocabulary in TOKENIZER_DIR, and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = bytebpe.encode(read_table(spark, folder, "documents"), ranks)
    known = F.struct("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256")).alias("known")
    return bytebpe.decode(coded.select(known, "ids"), ranks, "known").select("known.*", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if it is among the quarter drawn."""
    return resample.importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
