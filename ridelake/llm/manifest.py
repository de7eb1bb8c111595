"""A Merkle tree over a dataset: one hash that stands for all rows, and for each
row a proof that it belongs to it."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

#: Nodes that are hashed together.
FANOUT = 16
#: A block is a subtree of this many levels, 4,096 nodes at most. One task reduces it as a whole.
LEVELS = 3
#: What a node needs to be folded to the root: for each level its place in the run and the other digests of the run.
PATH = "array<struct<place:int,others:array<string>>>"


def _hash(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(node: str, path: Sequence[dict]) -> str:
    """The root that a node and the digests beside its way up lead to."""
    for step in path:
        others = list(step["others"])
        node = _hash([*others[:step["place"]], node, *others[step["place"]:]])
    return node


def climb(nodes: Sequence[str], all_nodes: int, levels: int) -> list[list[str]]:
    """The levels of a block, its nodes first: up to one node if the tree has no
    other block, else ``levels`` more."""
    made = [list(nodes)]
    while len(made[-1]) > 1 if all_nodes <= FANOUT ** levels else len(made) <= levels:
        made.append([_hash(made[-1][i:i + FANOUT]) for i in range(0, len(made[-1]), FANOUT)])
    return made


def _beside(levels: list[list[str]], place: int) -> list[dict]:
    """The path of a node inside its block."""
    path = []
    for level in levels[:-1]:
        start = place - place % FANOUT
        run = level[start:start + FANOUT]
        path.append({"place": place - start, "others": run[:place - start] + run[place - start + 1:]})
        place //= FANOUT
    return path


def leaf(fields: Sequence[Column]) -> Column:
    """Hash of a row: each field as its length in UTF-8 bytes, a colon and its text; NULL as a hyphen."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _numbered(rows: DataFrame, tree: list[str], order: list[str], scratch: Scratch) -> DataFrame:
    """Rows with ``at``, their place in their tree from 0, and ``size``, the nodes of the tree.

    Rows are dealt out in order, so that a large tree spans many tasks, and are
    numbered within each task's part; the parts' sizes give the rest."""
    part = Window.partitionBy("part", *tree)
    dealt = scratch.store(rows.repartitionByRange(*tree, *order).withColumn("part", F.spark_partition_id()))
    sizes = dealt.groupBy("part", *tree).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*tree)
    before = sizes.select(
        F.col("part").alias("__part"), *[F.col(c).alias(f"__{c}") for c in tree],
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(whole).alias("size"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ["part", *tree]])
    placed = dealt.withColumn("within", F.row_number().over(part.orderBy(*order)) - 1).join(before, same)
    return placed.select(*rows.columns, (F.col("before") + F.col("within")).alias("at"), "size")


def _block(levels: int) -> Column:
    return F.floor(F.col("at") / FANOUT ** levels)


def _reduced(nodes: DataFrame, tree: list[str], levels: int) -> DataFrame:
    """The top node of each block."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        first = block.iloc[:1]
        return first.assign(node=climb(block["node"].tolist(), first["size"].iloc[0], levels)[-1][0],
                            at=first["at"] // FANOUT ** levels, size=-(-first["size"] // FANOUT ** levels))

    return nodes.groupBy(*tree, _block(levels)).applyInPandas(top, nodes.schema)


def _with_paths(nodes: DataFrame, outer: DataFrame, tree: list[str], made: str, levels: int, finish) -> DataFrame:
    """Nodes and what stands above their block meet by block; ``finish`` (nodes in order, their
    paths inside the block, the row of ``outer`` for it) gives the columns ``made``."""
    def run(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at").reset_index(drop=True)
        nodes_by_level = climb(block["node"].tolist(), block["size"].iloc[0], levels)
        return finish(block, [_beside(nodes_by_level, i) for i in range(len(block))], above.iloc[0])

    return nodes.groupBy(*tree, _block(levels)).cogroup(outer.groupBy(*tree, "at")).applyInPandas(run, made)


def _paths(nodes: DataFrame, tree: list[str], levels: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(nodes with the path to the top of their tree, top node of each tree)."""
    if not nodes.where(F.col("size") > 1).head(1):
        return nodes.withColumn("path", F.array().cast(PATH)), nodes
    blocks, tops = _paths(scratch.store(_reduced(nodes, tree, levels)), tree, levels, scratch)
    joined = lambda block, inside, above: block.assign(path=[[*p, *above["path"]] for p in inside])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return scratch.store(_with_paths(nodes, blocks, tree, f"{schema}, path {PATH}", levels, joined)), tops


def verified_manifest(rows: DataFrame, key: str, group: str, fields: Sequence[Column], received: Sequence[Column],
                      levels: int = LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, proof, folded_root, verified) of each of ``rows``.

    A row's leaf is the hash of its ``fields``. The leaves of a ``group`` stand in order of
    ``key``, and of their hash where keys are equal; NULL comes first. Every 16 nodes in a row
    make one of the level above, until one is left: the group's subroot. The
    subroots, by group in order of their UTF-8 bytes, make the root likewise.
    ``proof`` is the hash of all digests beside the leaf's way to the root.

    ``received`` are the same fields as somebody else holds them. ``folded_root``
    is what these and the proof's digests lead to; the row is verified if that is the root.
    Repeated rows are leaves of their own; no rows give no rows.

    Only leaves travel, not the rows. Blocks of ``levels`` levels are reduced to one node each, and these again, so no
    task holds more than a block of a group. Each block then meets the digests
    above it, and proofs are made and folded there.
    """
    scratch = Scratch(rows.sparkSession)
    hashed = rows.select(F.col(key).alias("key"), F.col(group).cast("string").alias("group"), leaf(fields).alias("node"), leaf(received).alias("held"))
    leaves = scratch.store(_numbered(hashed, ["group"], ["key", "node"], scratch))
    blocks, tops = _paths(scratch.store(_reduced(leaves.drop("held", "key"), ["group"], levels)), ["group"], levels, scratch)
    subroots = _numbered(tops.select("group", F.col("node"), F.lit(0).alias("tree")), ["tree"], ["group"], scratch)
    subroots, root = _paths(scratch.store(subroots), ["tree"], levels, scratch)
    above = subroots.select(F.col("group").alias("__group"), F.col("node").alias("subroot"), F.col("path").alias("__path"))
    outer = blocks.join(above, F.col("group").eqNullSafe(F.col("__group"))).crossJoin(F.broadcast(root.select(F.col("node").alias("root")))) \
        .select("group", "at", "subroot", "root", F.concat("path", "__path").alias("path"))

    def prove(block: pd.DataFrame, inside: list, above: pd.Series) -> pd.DataFrame:
        outside = [d for step in above["path"] for d in step["others"]]
        reached = [fold(held, path) for held, path in zip(block["held"], inside)]
        root_of = {node: fold(node, above["path"]) for node in set(reached)}
        return pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": above["subroot"], "root": above["root"],
            "proof": [_hash([d for step in path for d in step["others"]] + outside) for path in inside],
            "folded_root": [root_of[node] for node in reached]})

    kind = leaves.schema["key"].dataType.simpleString()
    proved = _with_paths(leaves, outer, ["group"], f"key {kind}, leaf string, subroot string, root string, proof string, folded_root string", levels, prove)
    return proved.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
