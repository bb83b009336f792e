"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row's digest is a leaf. The leaves of a source, in order of their ids, form a tree in
which every three neighbours are hashed into one node, and the roots of all sources form
another tree with the root of the dataset. Whoever knows that root can check a single row
with the few digests beside its way up.

A tree is cut into superblocks of ``3 ** levels`` neighbouring nodes. One pass reduces every
superblock to its top node; these nodes form the next, much smaller table, and so on. On the
way back each superblock meets the one outer row it needs, with the digests beside the way from its
top to the root, in a cogrouped call that reduces the block again, joins both parts of
every proof and folds the received digests up to the root. No task sees more than one
superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from sigmaflow.llm.tables import stored, with_python

WIDTH, LEVELS = 3, 7
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, pos long, total long, digest string"
PATHS = "tree string, pos long, id long, digest string, subroot string, root string, proof array<string>, folded string"


def row_digest(*fields: Column | str) -> Column:
    """The SHA-256 of a row: each field as its count of UTF-8 bytes, a colon and its value, or ``-`` if null."""
    def part(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(f) for f in fields]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` by ``order``: adds ``pos`` from 0 and ``total``.

    Rows are sorted over all tasks by range, so a large tree spreads over many of them; the
    places before each task's share are summed from one row per tree and task.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("task", F.spark_partition_id())
                    .withColumn("at", F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1))), "placed")
    whole = Window.partitionBy("tree")
    shares = placed.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shares = shares.select("tree", "task", F.sum("n").over(whole).alias("total"),
                           (F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.join(shares, ["tree", "task"]).withColumn("pos", F.col("at") + F.col("shift"))
            .drop("task", "at", "shift"))


def _reduce(digests: list[str], total: int, levels: int) -> tuple[str, list[list[str]]]:
    """The top node of one superblock, and for each of its nodes the steps up to there.

    A step is the node's place among its neighbours, then their digests. A superblock
    of a larger tree is reduced by all its levels, even if few nodes are left.
    """
    rows, many = [digests], total > WIDTH ** levels
    while (len(rows) <= levels) if many else (len(rows[-1]) > 1):
        last = rows[-1]
        rows.append([_hash("".join(last[k:k + WIDTH])) for k in range(0, len(last), WIDTH)])
    steps: list[list[str]] = [[]]
    for row in reversed(rows[:-1]):
        steps = [[f"{k % WIDTH}{''.join(row[k - k % WIDTH:k])}{''.join(row[k + 1:k - k % WIDTH + WIDTH])}",
                  *steps[k // WIDTH]] for k in range(len(row))]
    return rows[-1][0], steps


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a row's ``digest`` and its ``proof``."""
    for step in proof:
        cut = 1 + HEX * int(step[0])
        digest = _hash(step[1:cut] + digest + step[cut:])
    return digest


def _top_node(levels: int):
    def top_node(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        top, _ = _reduce(block.sort_values("pos")["digest"].tolist(), total, levels)
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "total": [-(-total // WIDTH ** levels)], "digest": [top]})
    return top_node


def _join_proofs(levels: int):
    def join_proofs(key: tuple, block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        _, steps = _reduce(block["digest"].tolist(), int(block["total"].iloc[0]), levels)
        above = list(outer["proof"].iloc[0])
        proofs = [own + above for own in steps]
        return pd.DataFrame({
            "tree": key[0], "pos": block["pos"], "id": block["id"], "digest": block["digest"],
            "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0], "proof": proofs,
            "folded": [fold(d, p) for d, p in zip(block["received"], proofs)]})
    return join_proofs


def _prove(nodes: DataFrame, levels: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Prove ``nodes(tree, pos, total, digest, id, received)`` up to the root.

    ``above`` gives ``tree, subroot, root, proof`` for the finished roots of all trees.
    """
    block = F.expr(f"pos div {WIDTH ** levels}").alias("block")
    blocks = nodes.select("tree", block, "pos", "total", "digest", "id", "received")
    tops = stored(blocks.select("tree", "block", "pos", "total", "digest").groupBy("tree", "block")
                  .applyInPandas(_top_node(levels), NODES), "tops")
    if tops.where("total > 1").isEmpty():
        outer = above(tops).select("tree", F.lit(0).cast("long").alias("block"), "subroot", "root", "proof")
    else:
        upper = tops.withColumn("id", F.lit(None).cast("long")).withColumn("received", F.col("digest"))
        outer = _prove(upper, levels, above).select("tree", F.col("pos").alias("block"), "subroot", "root", "proof")
    return blocks.groupBy("tree", "block").cogroup(stored(outer, "outer").groupBy("tree", "block")).applyInPandas(
        _join_proofs(levels), PATHS)


def _dataset_proofs(subroots: DataFrame, levels: int) -> DataFrame:
    """``tree, subroot, root, proof`` for the root of every source, from the tree over all of them."""
    one = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest",
                          F.lit(None).cast("long").alias("id"), F.col("digest").alias("received"))
    nodes = stored(_positions(one, ["source"]), "subroots")
    paths = _prove(nodes, levels, lambda top: top.select(
        "tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
        F.array().cast("array<string>").alias("proof")))
    return (nodes.select("pos", "source").join(paths, "pos")
            .select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))


def prove_rows(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs(doc_id, source, lang, n_chars, text)``, with every row checked against it.

    ``received`` is the digest (see ``row_digest``) of each row as it arrived elsewhere; by default the row's own.
    Returns one row per row of ``docs``: ``doc_id``; ``leaf``, its digest; ``subroot``, its source's root; ``root``;
    ``proof``, one step per level from the leaf to the root: the place (0 to 2) of the
    row's node among its neighbours, then their digests; ``folded_root``, which follows from
    ``received`` and the proof; and ``verified``, whether that is the root. ``levels`` sets the size of the superblocks, not the result. Sources stand in order of their UTF-8
    bytes, rows without one first. Rows that repeat a doc_id follow each other by digest. An
    empty table gives no rows and has no root; other columns are ignored.
    """
    with_python(docs.sparkSession)
    leaf = row_digest(*FIELDS)
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                         F.col("doc_id").cast("long").alias("id"), leaf.alias("digest"),
                         (leaf if received is None else received).alias("received"))
    proved = _prove(_positions(leaves, ["id", "digest", "received"]), levels,
                    lambda subroots: _dataset_proofs(subroots, levels))
    return proved.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                         F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
