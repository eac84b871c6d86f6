"""A Merkle manifest of a table: one root digest for all rows, and for each row a proof that it is among them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import small_side
from gridlens.operators.ranking import numbered
from gridlens.session import stored

FAN = 8  # nodes under one parent
HEIGHT = 3  # levels that one task grows at once
BLOCK = FAN ** HEIGHT
_STEP = pa.struct({"before": pa.string(), "after": pa.string()})


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class Growing:
    """A tree that grows by one node at a time, with a witness of every node appended.

    A witness has a step for each level: the digests before and after its subtree
    in their run of ``FAN`` nodes.  The subtrees of an open run have partial
    witnesses, which each later sibling extends; subtrees share their steps, so a
    sibling is written down once however many nodes are below.
    """

    def __init__(self, digests: list[str] = ()):
        self.runs: list[list[tuple[str, list[list], list[str]]]] = [[]]  # of each level, the open run: digest, witnesses below, step
        self.witnesses: list[list[list[str]]] = []
        for d in digests:
            self.append(d)

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, self.witnesses[-1:])

    def _add(self, level: int, digest: str, below: list[list]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        run = self.runs[level]
        for _, _, step in run:
            step[1] += digest
        step = ["".join(d for d, _, _ in run), ""]
        for w in below:
            w.append(step)
        run.append((digest, below, step))
        if len(run) == FAN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        self._add(level + 1, _hash([d for d, _, _ in run]), [w for _, below, _ in run for w in below])

    def finish(self, height: int | None = None) -> str:
        """Close the open runs up to ``height`` levels, or until one node remains; returns its digest."""
        level = 0
        while level < height if height is not None else level < len(self.runs) - 1 or len(self.runs[level]) > 1:
            if self.runs[level]:
                self._close(level)
            level += 1
        (digest, below, _), = self.runs[level]
        for w in below:
            w.pop()  # the last node has no siblings yet
        return digest


def _grown(nodes: pa.StructScalar, places: int) -> tuple[str, list[list[list[str]]]]:
    """The top digest of a block, and its nodes' witnesses; a block among others always gets ``HEIGHT`` levels."""
    tree = Growing(nodes.values.field("digest").to_pylist())
    return tree.finish(HEIGHT if places > BLOCK else None), tree.witnesses


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """From ``nodes`` (tree, place, places, digest, row) up: the blocks of each level, lowest first, and the top node of every tree.

    The top of a block is appended to the level above like any other node.
    """
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grown = [_grown(n, p)[0] for n, p in zip(b.column("nodes"), b.column("places").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column("tree"), b.column("block"), pa.array(-(-b.column("places").to_numpy() // BLOCK)), pa.array(grown, pa.string())],
                                             names=["tree", "place", "places", "digest"])
    levels: list[DataFrame] = []
    while not levels or nodes.where("places > 1").head(1):
        node = F.struct("place", "digest", *[c for c in nodes.columns if c == "row"])
        levels.append(stored(nodes.groupBy("tree", "places", F.floor(F.col("place") / BLOCK).alias("block"))
                             .agg(F.array_sort(F.collect_list(node)).alias("nodes")), "blocks"))
        nodes = stored(levels[-1].mapInArrow(tops, f"tree {nodes.schema['tree'].dataType.simpleString()}, place long, places long, digest string"), "tops")
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the top nodes ``above`` (tree, place, proof, subroot, root) down: every lowest node with its whole proof."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, (nodes, places, upper) in enumerate(zip(b.column("nodes"), b.column("places").to_pylist(), b.column("proof").to_pylist(), strict=True)):
                upper = [(s["before"], s["after"]) for s in upper]
                witnesses = [[*w, *upper] for w in _grown(nodes, places)[1]]
                steps = [pa.array([s[k] for w in witnesses for s in w], pa.string()) for k in (0, 1)]
                ends = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
                same = pa.array(np.full(len(witnesses), i))
                values = nodes.values
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(same) for c in ("tree", "subroot", "root")), *values.flatten(),
                     pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(steps, fields=list(_STEP)))],
                    names=["tree", "subroot", "root", *(f.name for f in values.type), "proof"])
    for level in reversed(levels):
        upper = small_side(above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "proof", "subroot", "root"), most=10_000)
        blocks = level.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place")))
        node = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in level.schema["nodes"].dataType.elementType)
        above = blocks.select("tree", "places", "nodes", "proof", "subroot", "root").mapInArrow(
            prove, f"tree {level.schema['tree'].dataType.simpleString()}, subroot string, root string, {node}, proof array<struct<before:string,after:string>>")
    return above


def leaf(*values: Column) -> Column:
    """The digest of a row's values: each as ``-`` if null, else its length in bytes, a colon and the value."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(told, values)).cast("binary"), 256)


def manifest(rows: DataFrame, tree: str, order: str, digest: Column) -> DataFrame:
    """A tree over the rows of each ``tree`` value in ``order``, and one over the roots of these trees.

    Returns row (the row as it came), ``leaf`` (its ``digest``), ``subroot``, ``root`` and
    ``proof``, which leads from the leaf to the root (see ``folded`` and
    ``siblings``).  Trees stand in the order of their value, null first; rows
    with the same ``order`` follow their digests, null first.  Repeated rows are
    leaves of their own, and a table without rows has no root.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    leaves = stored(rows.select(F.col(tree).alias("tree"), F.col(order).alias("at"), digest.alias("digest"), whole.alias("row")), "leaves")
    levels, subroots = _climb(numbered(leaves, ["at", "digest"], ["tree"]))
    trees = numbered(subroots.select("digest", F.col("tree").alias("row")), ["row"]).withColumn("tree", F.lit(0))
    upper, root = _climb(trees)
    top = root.select("tree", "place", F.array().cast("array<struct<before:string,after:string>>").alias("proof"),
                      F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(upper, top).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(levels, tops).select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(digest: Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest gives with its proof; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, digest, lambda x, s: F.sha2(F.concat(s["before"], x, s["after"]).cast("binary"), 256))


def siblings(proof: str = "proof") -> Column:
    """All digests of a proof as one text, level by level and from left to right."""
    return F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"])))
