"""Phrases whose words keep company: counted in weighted automata, scored by the cut that holds them together least.

An automaton is a tree of labels (a language, then words) written in preorder as
``depth``, ``label`` (a place among its ``names``, one on each line) and ``weight``,
how often the path that ends there was met.  The count of a beginning is the sum of the
weights from its node to the next one that isn't below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.texts import Words, map_batches
from gridlens.session import stored

LONGEST = 4  # words in a phrase
LEAST = 30  # times a phrase must occur
TOP = 2000  # phrases for each language
INSIDE = 80  # a phrase goes if a longer one that holds it is at least so many percent as frequent
CHARS = 8_000_000  # text behind the paths summed up together
SLICE = 8_000_000  # bytes of text read at once
FILTER_BITS = 1 << 27  # of the filter of frequent words or pairs
_BREAK = r"[.,;:!?\n-\r]"
_SCHEMA = "bucket int, names string, depth array<byte>, label array<int>, weight array<long>"


def _keys(paths: np.ndarray) -> list[np.ndarray]:
    """The columns of ``paths`` (-1: ended) packed into as few numbers as hold them, in the same order."""
    bits = int(paths.max(initial=0) + 1).bit_length()
    keys = []
    for a in range(0, paths.shape[1], 63 // bits):
        key = np.zeros(len(paths), dtype=np.int64)
        for column in paths[:, a:a + 63 // bits].T:
            key = (key << bits) | (column + 1)
        keys.append(key)
    return keys


def summed(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``paths`` in order, the sum of each one's weights, and how many labels it begins with like the one before."""
    keys = _keys(paths)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    paths = paths[order[first]]
    like, same = np.zeros(len(first), dtype=np.int64), np.ones(max(len(first) - 1, 0), dtype=bool)
    for column in paths.T:
        same &= (column[1:] == column[:-1]) & (column[1:] >= 0)
        like[1:] += same
    return paths, np.add.reduceat(weights[order], first) if len(first) else weights, like


def beginnings(paths: np.ndarray, weights: np.ndarray, like: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each beginning of ``labels`` labels first stands among sorted ``paths``, and its count: the sum over its range."""
    starts = np.flatnonzero(like < labels)
    total = np.add.reduceat(weights, starts) if len(starts) else weights
    long = paths[starts, labels - 1] >= 0
    return starts[long], total[long]


def automata(buckets: np.ndarray, paths: np.ndarray, weights: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    """An automaton for each bucket, of the paths that belong there; each keeps only the names it needs."""
    table, weights, like = summed(np.column_stack([buckets, paths]), weights)
    length, like = (table >= 0).sum(axis=1), np.maximum(like, 1)
    row = np.repeat(np.arange(len(table)), length - like)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length - like) - length, length - like)
    bucket = table[row, 0]
    own, firsts = np.unique(bucket, return_index=True)
    used, label = np.unique(bucket * len(names) + table[row, depth], return_inverse=True)
    name_starts = np.searchsorted(used, own * len(names))
    ends = pa.array(np.append(firsts, len(row)).astype(np.int32))
    label -= np.repeat(name_starts, np.diff(np.append(firsts, len(row))))
    lists = [depth.astype(np.int8), label.astype(np.int32), np.where(depth == length[row] - 1, weights[row], 0)]
    own_names = pa.ListArray.from_arrays(pa.array(np.append(name_starts, len(used)).astype(np.int32)), names.take(pa.array(used % max(len(names), 1))))
    return pa.RecordBatch.from_arrays(
        [pa.array(own.astype(np.int32)), pc.binary_join(own_names, "\n"), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in lists)], names=["bucket", "names", "depth", "label", "weight"])


def _paths(automaton: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The paths of some automata with their weights, labelled by places in one array of names."""
    names = pc.split_pattern(automaton.column("names"), "\n")
    coded = names.flatten().dictionary_encode()
    size = pc.list_value_length(automaton.column("label")).to_numpy()
    offset = np.repeat(np.cumsum([0, *pc.list_value_length(names).to_numpy()])[:-1], size)
    depth, label, weight = (automaton.column(c).flatten().to_numpy() for c in ("depth", "label", "weight"))
    label, ends = coded.indices.to_numpy()[label + offset], np.flatnonzero(weight)
    paths = np.full((len(ends), int(depth.max(initial=0))), -1, dtype=np.int64)
    for d in range(paths.shape[1]):
        nodes = np.flatnonzero(depth == d + 1)
        last, inside = np.searchsorted(nodes, ends, side="right") - 1, depth[ends] > d
        paths[inside, d] = label[nodes[last[inside]]]
    return paths, weight[ends], coded.dictionary


def _mixed(*hashes: np.ndarray) -> np.ndarray:
    """One hash of several, in their order."""
    out = np.zeros(len(hashes[0]), dtype=np.uint64)
    for h in hashes:
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h
    return out ^ (out >> np.uint64(32))


def _hashes(names: pa.Array) -> np.ndarray:
    """A hash of each name, and 0 for the place -1."""
    return np.array([*map(xxhash.xxh3_64_intdigest, names.to_pylist()), 0], dtype=np.uint64)


def _shared(longest: int) -> int:
    """How many first words decide on the bucket of phrases of up to ``longest`` words."""
    return min(longest, max(longest - 1, 2))


def shard_automata(batch: pa.RecordBatch, buckets: int, shortest: int, longest: int, known: np.ndarray | None = None) -> pa.RecordBatch:
    """The phrases of some texts (lang, text) as automata, one for each bucket that their beginnings belong to.

    Every place in a text gives the longest phrase from there on, up to
    ``longest`` words, within its piece and, if given, as long as the filter
    ``known`` has its parts of ``shortest`` - 1 words (one or two).  Phrases go by their
    first ``_shared`` words; shorter ones, down to ``shortest`` words, are summed up here
    and go to buckets of their own, so that no frequent beginning burdens one.
    """
    texts = pc.ascii_lower(pc.replace_substring_regex(batch.column("text").cast(pa.large_string()).fill_null(""), _BREAK, " . "))
    words, langs = Words(texts), batch.column("lang").dictionary_encode()
    codes, names = words.codes.astype(np.int64), pa.concat_arrays([words.distinct.cast(pa.string()), langs.dictionary.cast(pa.string())])
    lang, hashes = np.repeat(langs.indices.to_numpy() + len(words.distinct), words.count), _hashes(names)
    between = codes == pc.index(words.distinct, pa.scalar(".", words.distinct.type)).as_py()
    if known is not None and shortest == 2:
        between |= ~_known(known, _mixed(hashes[lang], hashes[codes]))
    joined = ~between
    joined[:-1] &= ~between[1:]
    joined[words.starts[1:][words.count > 0] - 1] = False
    if known is not None and shortest == 3:
        at = np.flatnonzero(joined)
        joined[at] = _known(known, _mixed(hashes[lang[at]], hashes[codes[at]], hashes[codes[at + 1]]))
    apart = np.flatnonzero(~joined)
    room = apart[np.searchsorted(apart, np.arange(len(codes)))] - np.arange(len(codes)) + 1
    at = np.flatnonzero(~between & (room >= shortest))
    paths = np.full((len(at), longest + 1), -1, dtype=np.int64)
    paths[:, 0] = lang[at]
    for d in range(longest):
        inside = room[at] > d
        paths[inside, d + 1] = codes[at[inside] + d]
    paths, weights, like = summed(paths, np.ones(len(at), dtype=np.int64))
    shared = _shared(longest)
    long = paths[:, shared] >= 0
    parts = [(paths[long], weights[long])]
    for n in range(shortest, shared):
        first, total = beginnings(paths, weights, like, n + 1)
        parts.append((np.where(np.arange(longest + 1) <= n, paths[first], -1), total))
    paths, weights = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    bucket = _mixed(*hashes[paths[:, :shared + 1].T]) % np.uint64(buckets)
    return automata(bucket.astype(np.int64), paths, weights, names)


def frequent(automaton: pa.RecordBatch, least: int, shortest: int, longest: int) -> pa.RecordBatch:
    """What occurs ``least`` times or more, of a whole bucket: lang, phrase, words, count and a hash.

    With single words comes a row for each language, words = 0, with the sum of all of them.
    """
    paths, weights, names = _paths(automaton)
    paths = np.pad(paths, ((0, 0), (0, longest + 1 - paths.shape[1])), constant_values=-1)
    paths, weights, like = summed(paths, weights)
    length, found = (paths >= 0).sum(axis=1), []
    for n in range(shortest, longest + 1):
        at, total = beginnings(paths, weights, like, n + 1) if n >= _shared(longest) else (np.flatnonzero(length == n + 1), weights[length == n + 1])
        if n == 1:
            langs, of = np.unique(paths[at, 0], return_inverse=True)
            every = np.bincount(of, weights=total, minlength=len(langs)).astype(np.int64)
            found.append([names.take(pa.array(langs)), pa.nulls(len(langs), pa.string()), np.zeros(len(langs), np.int32), every, every])
        at, total = at[total >= least], total[total >= least]
        lang, *own = (names.take(pa.array(x)) for x in paths[at, :n + 1].T)
        digest = _mixed(*[_hashes(x)[:-1] for x in (lang, *own)]).view(np.int64)
        found.append([lang, pc.binary_join_element_wise(*own, " "), np.full(len(at), n, np.int32), total, digest])
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(f[k]) for f in found]) for k in range(5)], names=["lang", "phrase", "words", "count", "hash"])


def _counted(texts: DataFrame, buckets: int, least: int, shortest: int, longest: int, known: np.ndarray | None) -> DataFrame:
    """The frequent phrases of ``texts`` (lang, text) with ``shortest`` to ``longest`` words: shards' automata, united bucket by bucket."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            bucket = b.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
            for a, z in zip(cuts, cuts[1:], strict=False):
                if held and held[0].column("bucket")[0].as_py() != bucket[a]:
                    yield frequent(pa.concat_batches(held), least, shortest, longest)
                    held = []
                held.append(b.slice(a, z - a))
                if sum(x.nbytes for x in held[1:]) > max(held[0].nbytes, 4 * CHARS):  # sum up what has come so far
                    paths, weights, names = _paths(pa.concat_batches(held))
                    held = [automata(np.full(len(paths), bucket[a], dtype=np.int64), paths, weights, names)]
        if held:
            yield frequent(pa.concat_batches(held), least, shortest, longest)
    shards = map_batches(texts, lambda b: shard_automata(b, buckets, shortest, longest, known), _SCHEMA, most_bytes=SLICE)
    return shards.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(unite, "lang string, phrase string, words int, count long, hash long")


def _known(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter ``known`` holds."""
    place = hashes % np.uint64(FILTER_BITS)
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _filter(counts: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase; the filter's size is fixed, and a phrase let through by another's bit only costs time."""
    place = F.expr(f"pmod(hash, {FILTER_BITS}) + 1")
    parts = counts.where("words > 0").groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    known = np.zeros((FILTER_BITS >> 15, 4096), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        known[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return known.ravel()


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Counts of the words and phrases of ``docs`` (lang, text) met ``least`` times or more in their language: lang, phrase, words, count.

    Words come first, then pairs, then longer phrases, as a phrase is only frequent
    if its parts are.  Rows with words = 0 hold how many words a language has, in parts to be summed.
    """
    texts = docs.select(F.hex(F.coalesce("lang", F.lit("und"))).alias("lang"), "text")  # no name may hold a line break
    size = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    found: list[DataFrame] = []
    for shortest, longest in ((1, 1), (2, 2), (3, LONGEST)):
        known = _filter(found[-1]) if found else None
        found.append(stored(_counted(texts, -(-size // CHARS) or 1, least, shortest, longest, known), "phrases"))
    return reduce(DataFrame.unionByName, found).select(F.decode(F.unhex("lang"), "UTF-8").alias("lang"), "phrase", "words", "count")


def _cut(phrase: str, first: int, last: int):
    """The words of a phrase from ``first`` to ``last`` (from 1)."""
    return F.concat_ws(" ", F.slice(F.split(phrase, " "), first, last - first + 1))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) that hold together best.

    Returns lang, rank (from 1), phrase, a (its count), l and r (the counts of
    its two parts at the weakest cut), n (all words of the language) and score,
    2,000,000 a / (l + r) rounded down.  Phrases that mostly occur inside a longer
    one are left out.  Case counts for other letters than A-Z only, a null language is
    ``und``, and null or empty texts have no words.  Repeated rows count again.
    """
    counts = phrase_counts(docs, least)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cuts, inner = [], []
    for n in range(2, LONGEST + 1):
        own = phrases.where(F.col("words") == n)
        cuts += [own.select("lang", "phrase", "a", F.lit(k).alias("k"), _cut("phrase", 1, k).alias("first"), _cut("phrase", k + 1, n).alias("rest")) for k in range(1, n)]
        inner += [own.select("lang", _cut("phrase", i, i + m - 1).alias("phrase"), "a") for m in range(2, n) for i in range(1, n - m + 2)]
    part = lambda name, count: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    parted = reduce(DataFrame.unionByName, cuts).join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("CAST(2000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) + r)")
    weakest = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    holders = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = weakest.join(holders, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(19)) < {INSIDE} * CAST(a AS DECIMAL(19))")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
