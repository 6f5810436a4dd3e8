"""A Merkle tree over a dataset: one root digest for all rows, and for each row the proof that it belongs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sellerlens.llm.places import with_places

#: Nodes that one parent joins, and levels of the tree that are built within one block of rows.
FANOUT, LOCAL = 8, 3
BLOCK = FANOUT**LOCAL
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each is its length in UTF-8 bytes, a colon and its text, or `-` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to; the row is the one of the manifest if it is the manifest's root."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256))


def _parents(nodes: str) -> str:
    """SQL for the parents of an array of digests."""
    return (f"transform(sequence(0, (size({nodes}) - 1) div {FANOUT}), "
            f"i -> sha2(array_join(slice({nodes}, i * {FANOUT} + 1, {FANOUT}), ''), 256))")


def _siblings(nodes: str, at: str) -> str:
    """SQL for the digests before and after place `at` in its run of `nodes`."""
    return (f"named_struct('before', array_join(slice({nodes}, {at} - {at} % {FANOUT} + 1, {at} % {FANOUT}), ''), "
            f"'after', array_join(slice({nodes}, {at} + 2, {FANOUT} - 1 - {at} % {FANOUT}), ''))")


def _swap_round(held: DataFrame, reach: int) -> DataFrame:
    """One exchange: blocks whose ancestors are siblings show them to each other and all hash the parent.

    `reach` is the number of blocks below a full ancestor. Blocks meet that have the same place below
    their ancestors, so each meets at most seven others. The last ancestor may have fewer blocks than
    its siblings; then these also stand in at the places that are missing.
    """
    own, run = f"block div {reach}", f"block div {reach * FANOUT}"
    width = f"least({reach}, blocks - ({own}) * {reach})"
    widest = f"least({reach}, blocks - ({run}) * {reach * FANOUT})"
    shown = held.withColumn("lane", F.explode(F.expr(f"sequence(block % {reach}, {widest} - 1, {width})")))
    met = shown.groupBy("tree", "blocks", F.expr(run).alias("run"), "lane").agg(F.sort_array(F.collect_list(F.struct(
        F.expr(f"{own} % {FANOUT}").alias("digit"), "block", "node", "proof"))).alias("family"))
    met = met.withColumn("nodes", F.expr("transform(family, f -> f.node)"))
    met = met.withColumn("parent", F.expr("sha2(array_join(nodes, ''), 256)")).withColumn("f", F.explode("family"))
    return met.filter(f"f.block % {reach} = lane").select(
        "tree", "blocks", "f.block", F.col("parent").alias("node"),
        F.expr(f"concat(f.proof, array({_siblings('nodes', 'f.digit')}))").alias("proof"))


def _trees(leaves: DataFrame) -> DataFrame:
    """Adds to each leaf (tree, leaf, place, total, row) the root of its tree as `top`, and its proof."""
    height = f"size(filter(transform(sequence(0, 20), k -> power({FANOUT}, k)), p -> p < total))"
    blocks = leaves.groupBy("tree", "total", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("rows"))
    blocks = blocks.withColumn("l0", F.expr("transform(rows, r -> r.leaf)"))
    for level in range(1, LOCAL + 1):
        blocks = blocks.withColumn(f"l{level}", F.expr(f"if({height} < {level}, l{level - 1}, {_parents(f'l{level - 1}')})"))
    below = ", ".join(_siblings(f"l{k}", f"(i div {FANOUT**k})") for k in range(LOCAL))
    blocks = blocks.select(
        "tree", "total", "block", F.col(f"l{LOCAL}")[0].alias("node"),
        F.expr(f"transform(rows, (r, i) -> struct(r.leaf, r.row, slice(array({below}), 1, {height}) AS proof))").alias("rows"),
    ).checkpoint()
    held = blocks.select(
        "tree", F.expr(f"(total - 1) div {BLOCK} + 1").alias("blocks"), "block", "node", F.expr(f"CAST(array() AS {PROOF})").alias("proof"))
    largest = held.agg(F.max("blocks")).first()[0] or 0
    reach, done = 1, []
    while reach < largest:
        done.append(held.filter(f"blocks <= {reach}"))
        held = _swap_round(held.filter(f"blocks > {reach}"), reach).checkpoint()
        reach *= FANOUT
    for part in done:
        held = held.unionByName(part)
    upper = held.select("tree", "block", F.col("node").alias("top"), F.col("proof").alias("upper"))
    return blocks.select("tree", "block", "rows").join(upper, ["tree", "block"]).select(
        "tree", "top", "upper", F.explode("rows").alias("r")).select(
        "tree", "top", "r.leaf", "r.row", F.concat("r.proof", "upper").alias("proof"))


def manifest(
    docs: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    also: Column | None = None,
) -> DataFrame:
    """(doc_id, lang, leaf, subroot, root, proof, also) of every row, by a Merkle tree for each language under one root.

    A leaf is the digest of the row's `columns`. Leaves of a language stand in the order of their ids
    (null first; equal ids by digest, so repeated rows are leaves of their own), and every eight
    neighbours have one parent. The languages' roots, null first, are joined in the same way.
    `proof` lists the siblings of each level, from which `fold` recomputes the root. `also` is any
    value of the row that shall come with it. An empty table gives no rows.

    Blocks of 512 neighbouring leaves build their subtrees alone. Above them, blocks swap roots in
    groups of eight, round by round, and each hashes the ancestors itself: after the last round every
    block holds its whole proof, and no digest is passed down the tree. No step holds more than one
    block or one group, however large a language is.
    """
    row = F.struct(F.col(id_col).alias("id"), F.col(tree_col).cast("string").alias("name"),
                   (F.lit(None).cast("string") if also is None else also).alias("also"))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("tree"),
        row.alias("row"), leaf_digest(*(F.col(c) for c in columns)).alias("leaf"))
    proven = _trees(with_places(leaves, "tree", "row.id", "leaf"))
    subroots = proven.select("tree", "top").distinct().select(
        F.lit("all").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("leaf"))
    roots = _trees(with_places(subroots, "tree", "row")).select(
        F.col("row").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    return proven.join(roots, "tree").select(
        F.col("row.id").alias("doc_id"), F.col("row.name").alias("lang"), "leaf", F.col("top").alias("subroot"), "root",
        F.concat("proof", "last").alias("proof"), F.col("row.also").alias("also"))
