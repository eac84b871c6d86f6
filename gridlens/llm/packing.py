"""Packing tokenised documents into as few sequences of fixed length as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import map_batches
from gridlens.llm.tokens import Tokens
from gridlens.session import stored

CAPACITY = 4096  # tokens in a sequence
END = 1  # token id after each document
SHARD = 4096  # pieces that are packed together
ISLANDS, EPOCHS = 2, 2


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The tokens of each row of ``docs`` (doc_id, text) and ``end``, cut every ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers).  A null or empty text is the end token alone.
    """
    def cut(b: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts = Tokens(b.column("text"), path).ids(end)
        many = -(-np.diff(starts) // capacity)  # pieces of each text
        text = np.repeat(np.arange(len(many)), many)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
        first = starts[text] + piece * capacity
        last = np.minimum(first + capacity, starts[text + 1])
        held = memoryview(ids.astype("<u4")).cast("B")
        return pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id").take(pa.array(text)), "piece": piece.astype(np.int32), "start": piece * capacity, "length": last - first,
            "ids_crc32": pa.array([zlib.crc32(held[4 * x:4 * y]) for x, y in zip(first.tolist(), last.tolist(), strict=True)], pa.int64())})
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, items: np.ndarray, plan: np.ndarray, free: dict[int, int], capacity: int) -> None:
    """Put ``items`` in turn into the bin of ``plan`` with the least room that suffices, or else into a new one."""
    room, new = sorted((r, b) for b, r in free.items()), max(free, default=-1) + 1
    for i in items.tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        left, to = room.pop(at) if at < len(room) else (capacity, new)
        new += to == new
        plan[i] = to
        if left > size:
            insort(room, (left - size, to))


def fills(sizes: np.ndarray, plan: np.ndarray) -> np.ndarray:
    return np.bincount(plan, weights=sizes).astype(np.int64)


def worth(sizes: np.ndarray, plan: np.ndarray, capacity: int) -> float:
    """Mean squared fill of the used bins: few full bins and one empty-ish are better than all half full."""
    fill = fills(sizes, plan)
    return float(((fill / capacity) ** 2).sum() / max((fill > 0).sum(), 1))


def crossed(sizes: np.ndarray, one: np.ndarray, two: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """``one`` with some of the best-filled bins of ``two`` put in whole.

    Bins of ``one`` that share an item with them, and its two emptiest, are taken apart, and their other items placed again by best fit.
    """
    fill = fills(sizes, two)
    best = np.lexsort((random.random(len(fill)), -fill))[:max(1, int((fill > 0).sum()) // 2)]
    put = np.isin(two, random.choice(best, random.integers(1, len(best) + 1), replace=False))
    apart = np.isin(one, np.append(np.unique(one[put]), np.argsort(fills(sizes, one), kind="stable")[:2]))
    child = np.where(put, two + one.max() + 1, one)
    child[apart & ~put] = -1
    _, kept = np.unique(child[child >= 0], return_inverse=True)
    child[child >= 0] = kept
    fill = fills(sizes[child >= 0], kept)
    loose = np.flatnonzero(child < 0)
    blur = random.uniform(1, 1 + random.random(), len(loose))
    best_fit(sizes, loose[np.argsort(-sizes[loose] * blur, kind="stable")], child, dict(enumerate((capacity - fill).tolist())), capacity)
    return child


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int, people: int = 6, rounds: int = 24) -> np.ndarray:
    """The best packing an island finds, starting from ``elites`` of all islands or from best-fit packings."""
    random, least = np.random.default_rng(seed), -(-int(sizes.sum()) // capacity)
    group = list(elites)
    while len(group) < people and not any(p.max() < least for p in group):
        blur = random.uniform(1, 1 + 0.2 * len(group), len(sizes))  # the first is best-fit decreasing itself
        plan = np.full(len(sizes), -1)
        best_fit(sizes, np.argsort(-sizes * blur if group else -sizes, kind="stable"), plan, {}, capacity)
        group.append(plan)
    rank = [worth(sizes, p, capacity) for p in group]
    for _ in range(rounds):
        if min(p.max() for p in group) < least:
            break  # no packing has fewer bins
        one, two = random.choice(len(group), 2, replace=False)
        child = crossed(sizes, group[one], group[two], capacity, random)
        value, worst = worth(sizes, child, capacity), int(np.argmin(rank))
        if value > rank[worst]:
            group[worst], rank[worst] = child, value
    return min(zip((int(p.max()) for p in group), (-r for r in rank), range(len(group)), group, strict=True))[3]


def _shards(pieces: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """``pieces`` dealt evenly into rows of up to ``SHARD`` pieces, each with a best-fit ``plan`` (the bin of every piece).

    ``fewest`` tells whether no plan can have fewer bins.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], TaskContext.get().partitionId() << 24

        def shard() -> pa.RecordBatch:
            items = pa.Table.from_batches(held).combine_chunks().to_struct_array().combine_chunks()
            sizes, plan = items.field("length").to_numpy(), np.full(len(items), -1)
            best_fit(sizes, np.argsort(-sizes, kind="stable"), plan, {}, capacity)
            one = pa.array([0, len(items)], pa.int32())
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays(one, items), pa.ListArray.from_arrays(one, pa.array(plan.astype(np.int32))),
                                               pa.array([plan.max() < -(-int(sizes.sum()) // capacity)])], names=["shard", "items", "plan", "fewest"])
        for b in batches:
            while b.num_rows:
                room = SHARD - sum(x.num_rows for x in held)
                held.append(b.slice(0, room))
                b = b.slice(room)
                if held[-1].num_rows == room:
                    yield shard()
                    held, number = [], number + 1
        if held:
            yield shard()
    return pieces.repartition(tasks).mapInArrow(gather, f"shard long, items array<{pieces.schema.simpleString()}>, plan array<int>, fewest boolean")


def _evolved(shards: DataFrame, capacity: int) -> DataFrame:
    """``shards`` with better plans: islands evolve apart and pass their best on after each epoch."""
    found = shards.select("shard", F.col("items.length").alias("sizes"), F.array("plan").alias("elites"))
    for epoch in range(EPOCHS):
        def live(b: pa.RecordBatch, epoch: int = epoch) -> pa.RecordBatch:
            plans = [evolve(np.array(s), [np.array(e) for e in elites], capacity, epoch * ISLANDS + island)
                     for s, elites, island in zip(*(b.column(c).to_pylist() for c in ("sizes", "elites", "island")), strict=True)]
            return pa.RecordBatch.from_arrays([b.column("shard"), b.column("sizes"), pa.array([p.tolist() for p in plans], pa.list_(pa.int32()))],
                                              names=["shard", "sizes", "elite"])
        islands = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
        lived = map_batches(islands.repartition("shard", "island"), live, "shard long, sizes array<long>, elite array<int>")
        found = lived.groupBy("shard").agg(F.first("sizes").alias("sizes"), F.array_sort(F.collect_list("elite")).alias("elites"))
    best = F.array_min(F.transform("elites", lambda p: F.struct(F.array_max(p).alias("bins"), p.alias("plan"))))["plan"]
    return shards.drop("plan").join(found.select("shard", best.alias("plan")), "shard").select(*shards.columns)


def _placer(names: list[str], level: int, capacity: int):
    """Turns packed shards back into pieces, each with its sequence, its offset there and whether the sequence is ``loose``.

    Loose are the emptiest quarter of a shard's sequences, unless they are full.
    """
    def place(b: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for shard, items, plan in zip(b.column("shard").to_pylist(), b.column("items"), b.column("plan"), strict=True):
            sizes, plan = items.values.field("length").to_numpy(), plan.values.to_numpy()
            order = np.argsort(plan, kind="stable")
            bins, ends, fill = plan[order], np.cumsum(sizes[order]), fills(sizes, plan)
            starts, loose = ends - sizes[order], fill < capacity
            loose[np.argsort(fill, kind="stable")[max(len(fill) // 4, 1):]] = False
            columns = [*items.values.take(pa.array(order)).flatten(), pa.array((level << 56) + (shard << 12) + bins.astype(np.int64)),
                       pa.array(starts - starts[np.searchsorted(bins, bins)]), pa.array(loose[bins])]
            out.append(pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset", "loose"]))
        return pa.concat_batches(out)
    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (length, ...; none longer than ``capacity``) with sequence_id and offset, gapless from 0.

    Pieces are dealt into shards.  Where best fit leaves more sequences than the
    tokens need, a grouping genetic algorithm looks for a better plan.  The emptiest
    sequences of each shard are then taken apart and packed with those of other
    shards, until one shard is left.  Repeated rows are separate pieces.
    """
    pieces = stored(pieces, "pieces")
    whole = pieces.where(F.col("length") >= capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, level = [whole], pieces.where(F.col("length") < capacity), 0
    most, before = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), None
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    while n := rest.count():
        shards = stored(_shards(rest, min(-(-n // SHARD), most), capacity), "shards")
        if shards.where("NOT fewest").head(1):
            shards = shards.where("fewest").unionByName(_evolved(shards.where("NOT fewest"), capacity))
        placed = stored(map_batches(shards, _placer(pieces.columns, level, capacity), f"{schema}, sequence_id long, offset long, loose boolean"), "packed")
        if n <= SHARD or n == before:
            done.append(placed.drop("loose"))
            break
        done.append(placed.where("NOT loose").drop("loose"))
        rest, level, before = placed.where("loose").select(*pieces.columns), level + 1, n
    return reduce(DataFrame.unionByName, done)
