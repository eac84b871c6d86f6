"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import map_batches, small_side
from gridlens.operators.components import connected_components
from gridlens.session import stored

SHINGLE = 4  # words
MAX_BITS = 4  # fingerprints with at most so many differing bits are linked
GROUP = 256  # fingerprints under one node of the index


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, with A-Z in lower case; 0 without words.

    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    k = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(line[a:b - 1], 42) for a, b in zip([0, *ends], ends[k - 1:], strict=False)]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``fingerprint`` (as a signed long) of every row of ``docs`` (key, text); the key may have any type."""
    def of(b: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_pydict({"key": b.column("key"), "fingerprint": found.view(np.int64)})
    return map_batches(docs.select("key", "text"), of, f"key {docs.schema['key'].dataType.simpleString()}, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Where a code stands in Gray order, in which neighbours differ in one bit."""
    for by in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, by))
    return code


def gray_nodes(codes: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """The index: nodes of up to ``GROUP`` codes that are neighbours in Gray order and share a band.

    Codes that differ in at most ``max_bits`` bits agree in ``blocks - max_bits``
    of ``blocks`` blocks of bits at least, so each code stands once under every
    such choice of blocks (its bands).  The table is sorted by band and Gray
    rank, and cut into ranges: a common band spreads over many tasks.  A node
    keeps the bits that all its codes share (``mask``) and their values (``pattern``).
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    bits = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(bits, blocks - max_bits)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    bands = F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("code").bitwiseAND(F.lit(signed(m))).alias("value")) for i, m in enumerate(masks)]))
    table = codes.select("code", bands.alias("b")).select("b.*", "code", gray_rank(F.col("code")).alias("rank"))

    def nodes(batches):
        rows = list(batches)
        if not rows:
            return
        band, value, code = (np.concatenate([b.column(c).to_numpy() for b in rows]) for c in ("band", "value", "code"))
        new = np.append(True, (np.diff(band) != 0) | (value[1:] != value[:-1]))
        first = np.flatnonzero(new)
        in_band = np.arange(len(code)) - np.repeat(first, np.diff(np.append(first, len(code))))
        starts = np.flatnonzero(in_band % GROUP == 0)
        size = np.diff(np.append(starts, len(code)))
        whole = new[starts] & np.append(new[starts[1:]], True)
        alone = whole & (size == 1) & (starts > 0) & (starts + size < len(code))  # nothing else has its band
        every, some = np.bitwise_and.reduceat(code, starts), np.bitwise_or.reduceat(code, starts)
        keep = np.flatnonzero(~alone)
        inside = np.repeat(~alone, size)
        offsets = np.concatenate([[0], np.cumsum(size[keep])]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "band": band[starts[keep]], "value": value[starts[keep]], "first": code[starts[keep]],
            "mask": ~(every ^ some)[keep], "pattern": every[keep],
            "codes": pa.ListArray.from_arrays(pa.array(offsets), pa.array(code[inside])),
        })
    return table.repartitionByRange("band", "value", "rank").sortWithinPartitions("band", "value", "rank").mapInArrow(
        nodes, "band int, value long, first long, mask long, pattern long, codes array<long>")


def star(codes: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code with a neighbour: the code, and the smallest place it reaches through ``near``."""
    label, before = np.arange(len(codes)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(near, label, len(codes)).min(axis=1))
    linked = label != np.arange(len(codes))
    return codes[linked], codes[label[linked]]


def blocks_for(codes: int, max_bits: int) -> int:
    """Into how many blocks of bits the index cuts its codes: the fewest, two above ``max_bits`` at least, that leave unlike codes few common bands."""
    return next(b for b in range(max_bits + 2, 65) if codes >> (64 * (b - max_bits) // b) < GROUP or b == min(max_bits + 6, 64))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that connect the distinct ``code`` values with at most ``max_bits`` differing bits.

    Nodes of the index meet where they share a band, unless the bits that each
    shares within itself already differ too much.  Links inside a pair of nodes
    come as stars, at most one for each code, so a large group of copies never
    becomes all its pairs.  More ``blocks`` store each code more often and
    compare fewer; their number follows that of the codes unless it is given.
    """
    nodes = stored(gray_nodes(codes, max_bits, blocks or blocks_for(codes.count(), max_bits)), "index")
    a, b = nodes.alias("a"), nodes.alias("b")
    differ = F.col("a.pattern").bitwiseXOR(F.col("b.pattern")).bitwiseAND(F.col("a.mask")).bitwiseAND(F.col("b.mask"))
    met = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.first") <= F.col("b.first"))
                 & (F.bit_count(differ) <= max_bits)).select(F.col("a.codes").alias("a"), F.col("b.codes").alias("b"))

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        ends = []
        (one, at), (two, to) = ((x.flatten().to_numpy(), x.offsets.to_numpy() - x.offsets[0].as_py()) for x in (batch.column("a"), batch.column("b")))
        for i in range(batch.num_rows):
            x, y = one[at[i]:at[i + 1]], two[to[i]:to[i + 1]]
            if len(x) == len(y) == 1 and x[0] == y[0]:
                continue
            near = np.bitwise_count((x[:, None] ^ y).view(np.uint64)) <= max_bits
            if x[0] == y[0]:  # a node with itself
                if near.sum() > len(x):
                    ends.append(star(x, near))
            elif near.any():
                n, both = len(x), np.zeros((len(x) + len(y),) * 2, dtype=bool)
                both[:n, n:], both[n:, :n] = near, near.T
                ends.append(star(np.concatenate([x, y]), both))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *(e[k] for e in ends)])) for k in (0, 1)], names=["a", "b"])
    return map_batches(met, link, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Every row of ``docs`` (key, text) as ``key``, ``fingerprint`` and ``first``, the smallest key of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and a group is what links connect.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("key").alias("low")), "codes")
    groups = connected_components(near_links(codes.select("code"), max_bits, blocks)).withColumnRenamed("node", "code")
    named = codes.join(groups, "code", "left")
    lowest = small_side(named.where("component IS NOT NULL").groupBy("component").agg(F.min("low").alias("first")))
    named = named.withColumn("component", F.coalesce("component", "code"))  # codes without links would else all meet under null
    found = named.join(lowest, "component", "left").select(F.col("code").alias("fingerprint"), F.coalesce("first", "low").alias("first"))
    return marked.join(found, "fingerprint").select("key", "fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, blocks: int | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id of the document's group (``near_groups``),
    itself included.  Texts without words (null too) have fingerprint zero and
    are linked like any other.  Repeated rows stay; a null doc_id never names a component unless alone.
    """
    found = near_groups(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), shingle, max_bits, blocks)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("first").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` (doc_id, text, ...) for each group of near-duplicates, the one with the smallest doc_id (null: the largest).

    Rows are told apart by doc_id and text together, so documents without a
    doc_id, or with one that another text has too, are judged by their own group.
    """
    number = F.col("doc_id").cast("long")
    key = F.struct(number.isNull().alias("unnamed"), F.coalesce(number, F.lit(0)).alias("number"), F.xxhash64("text").alias("digest"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    kept = near_groups(keyed.select("key", "row.text")).select(F.col("first").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
