"""Line deduplication: passages that an earlier document already has are deleted from the later one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import Lines, map_batches
from gridlens.session import stored

MIN_WORDS = 10  # shorter common passages stay: such lines coincide by chance
SPACE = " \t\n\v\f\r"  # what parts words
_LAST = 2**63 - 1  # where documents without an id are ordered


def shortest_passages(words: np.ndarray, starts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs (start, end) of adjacent lines with ``min_words`` words or more, the shortest from each line on and up to each line.

    ``words`` counts those of each line, and text i has the lines from starts[i]
    to starts[i + 1].  Every longer run is the union of the shortest ones in it.
    """
    total, line = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end = np.searchsorted(total, total[:-1] + min_words)
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    on, back = end <= starts[1:][text], start >= starts[:-1][text]
    runs = np.concatenate([np.stack([line[on], end[on]], axis=1), np.stack([start[back], line[back] + 1], axis=1)])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def hashed_runs(lines: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of lines, from the hashes of its lines in their order."""
    out = lines[start]
    for k in range(1, int((end - start).max(initial=0))):
        at = np.flatnonzero(start + k < end)
        out[at] = (out[at] ^ (out[at] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + lines[start[at] + k]
    return out


def passage_table(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages of every text: document, first and last place (exclusive) among its lines with words, and a hash."""
    def split(b: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(b.column("text"))
        hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in lines.distinct.to_pylist()], dtype=np.uint64)
        real = lines.words.count > 0
        starts = np.concatenate([[0], np.cumsum(real)])[lines.starts]
        start, end = shortest_passages(lines.words.count[real], starts, min_words)
        text = lines.text[real][start]
        return pa.RecordBatch.from_pydict({
            "doc": b.column("doc").take(pa.array(text)), "digest": b.column("digest").take(pa.array(text)),
            "start": (start - starts[text]).astype(np.int32), "end": (end - starts[text]).astype(np.int32),
            "hash": hashed_runs(hashes[lines.codes[real]], start, end).view(np.int64),
        })
    return map_batches(docs, split, "doc long, digest long, start int, end int, hash long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each document (doc, digest) with passages that an earlier document has: their places among its lines with words.

    Each of the shortest passages is looked up as a whole, so all its lines stand
    together in one earlier document, wherever the passages around them come
    from.  It points to its first holder only, whether two documents share it or
    a third of all, so there are never more pairs than passages.
    """
    passages = stored(passage_table(docs, min_words), "passages")
    shared = passages.groupBy("hash").agg(F.min(F.struct("doc", "digest")).alias("first"), F.max(F.struct("doc", "digest")).alias("last"))
    later = passages.join(shared.where("first <> last").drop("last"), "hash").where("doc <> first.doc OR digest <> first.digest")
    return later.groupBy("doc", "digest").agg(F.collect_set(F.struct("start", "end")).alias("repeated"))


def without(text: str, passages: list[dict]) -> tuple[str, int]:
    """What is left of a text without its ``passages``, and how many lines went."""
    lines = text.split("\n")
    real = [n for n, x in enumerate(lines) if x.strip(SPACE)]
    gone = {real[place] for x in passages for place in range(x["start"], x["end"])}
    return "\n".join(x for n, x in enumerate(lines) if n not in gone) if len(gone) < len(real) else "", len(gone)


def line_dedup(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``doc``, the text ``kept`` of it and the number of lines ``removed``.

    A passage of ``min_words`` words or more that a document with a smaller
    doc_id (null: the largest) holds in the same order is deleted; its first
    holder keeps it.  Rows equal in doc_id and text are one document and are
    treated alike.  A text that loses all its words becomes empty; null stays null.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("digest"))
    found = repeated_passages(keyed.select("doc", "digest", "row.text"), min_words)
    joined = keyed.join(found, ["doc", "digest"], "left").select(F.col("row").alias("doc"), "repeated")

    def cut(b: pa.RecordBatch) -> pa.RecordBatch:
        texts, repeated = b.column("doc").field("text").to_pylist(), b.column("repeated").to_pylist()
        left = [without(t, x) if x else (t, 0) for t, x in zip(texts, repeated, strict=True)]
        return pa.RecordBatch.from_arrays([b.column("doc"), pa.array([t for t, _ in left], pa.string()), pa.array([n for _, n in left], pa.int64())],
                                          names=["doc", "kept", "removed"])
    return map_batches(joined, cut, f"doc {docs.schema.simpleString()}, kept string, removed long")
