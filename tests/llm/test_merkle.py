"""The dataset manifest equals a plain tree over sorted leaves, odd rows included."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm import merkle

SCHEMA = "doc_id long, lang string, text string, place string, digest int, root double"  # the last three clash with names used inside


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The root, and for each node its place and run on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a:a + 8], below[a:a + 8]) for a in range(0, len(nodes), 8)]
        for run, under in runs:
            for k, leaves in enumerate(under):
                for i in leaves:
                    paths[i].append((k, run))
        nodes, below = [_hash(*run) for run, _ in runs], [sum(under, []) for _, under in runs]
    return nodes[0], paths


def _rows():
    r = random.Random(4)
    sizes = {None: 3, "": 1, "de": 64, "en": 1100, "es": 513, "é": 9, **{f"l{i}": 1 for i in range(5)}}
    rows = [(n, lang, r.choice([None, "", "Some Text", "ÄÖ ü", "x" * 50_000 if n == 7 else "y"])) for lang, size in sizes.items() for n in r.sample(range(5000), size)]
    return [*rows, rows[100], rows[100], (None, "de", "no id"), (None, None, None)]


def test_manifest_equals_a_plain_tree(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "p", 1, 2.0) for r in rows], SCHEMA).repartition(5)
    found = merkle.manifest(docs, "lang", "doc_id", merkle.leaf(F.col("doc_id"), F.col("text")))
    found = found.select("row.*", "leaf", F.col("subroot").alias("sub"), F.col("root").alias("top"), merkle.siblings().alias("siblings"),
                         merkle.folded(F.col("leaf")).alias("own"), merkle.folded(merkle.leaf(F.col("row.doc_id"), F.lit("changed"))).alias("changed"))
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    ordered = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[0], r[2]))) for lang in langs}
    trees = {lang: _tree([_leaf(r[0], r[2]) for r in ordered[lang]]) for lang in langs}
    root, tops = _tree([trees[lang][0] for lang in langs])
    want = [(*r, _leaf(r[0], r[2]), trees[lang][0], root, "".join(d for k, run in [*path, *top] for i, d in enumerate(run) if i != k))
            for lang, top in zip(langs, tops, strict=True) for r, path in zip(ordered[lang], trees[lang][1], strict=True)]
    got = found.collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.lang, r.text, r.leaf, r.sub, r.top, r.siblings)) for r in got)
    assert all(r.own == r.top != r.changed for r in got)


@pytest.mark.parametrize("size", [0, 1])
def test_small_tables(spark, size):
    docs = spark.createDataFrame([(1, None, "only", None, None, None)][:size], SCHEMA)
    found = merkle.manifest(docs, "lang", "doc_id", merkle.leaf(F.col("text"))).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in found] == [(_leaf("only"), _leaf("only"), _leaf("only"), [])][:size]


def test_a_growing_tree_extends_its_witnesses():
    tree, digests = merkle.Growing(), [_hash(str(i)) for i in range(100)]
    for n, d in enumerate(digests, 1):
        tree.append(d)
        assert len(tree.witnesses) == n
    root, paths = _tree(digests)
    assert tree.finish() == root
    assert [["".join(s) for s in w] for w in tree.witnesses] == [["".join(d for i, d in enumerate(run) if i != k) for k, run in p] for p in paths]
