"""Lines and words of whole columns of text, as flat arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; a line ends at a line feed.  Each distinct word
of a batch is looked at once, and what is known of it is summed per line or text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import stored

ROWS, BYTES = 2_000, 16_000_000  # of texts handled at once, or a single longer one: bounds the memory of a task


def parts(b: pa.RecordBatch, most_bytes: int = BYTES) -> Iterator[pa.RecordBatch]:
    """``b`` in pieces of at most ``ROWS`` rows and ``most_bytes``; a single larger row is a piece of its own."""
    if b.num_rows > 1 and (b.num_rows > ROWS or b.nbytes > most_bytes):
        half = b.num_rows // 2
        yield from parts(b.slice(0, half), most_bytes)
        yield from parts(b.slice(half), most_bytes)
    elif b.num_rows:
        yield b


def map_batches(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, most_bytes: int = BYTES) -> DataFrame:
    """``f`` over the rows of ``df`` in small batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from map(f, parts(b, most_bytes))
    return df.mapInArrow(run, schema)


def small_side(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df`` stored and, if it has at most ``most`` rows, marked for broadcast; Spark shuffles a larger one."""
    df = stored(df, "side")
    return F.broadcast(df) if df.count() <= most else df


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of values[starts[i]:starts[i+1]] for each i; also right for empty stretches."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), dtype=np.result_type(values, np.int64)), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]


class Words:
    """The words of each text of ``texts`` (null: none)."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        offsets = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        self.distinct: pa.Array = coded.dictionary
        real = np.append(pc.utf8_length(self.distinct).to_numpy() > 0, False)[codes]  # text ends give empty words
        self.codes = codes[real]
        self.starts = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
        self.count = np.diff(self.starts)

    def total(self, of_word: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a figure known for each distinct word."""
        return sums(of_word[self.codes], self.starts)

    def matches(self, pattern: str) -> np.ndarray:
        """How often ``pattern`` occurs in each distinct word."""
        return pc.count_substring_regex(self.distinct, pattern).to_numpy()


class Lines:
    """The lines of each text, with the words of each line."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
        offsets = split.offsets.to_numpy()
        self.starts = offsets - offsets[0]  # of each text, in lines
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.starts))  # of each line
        lines = split.flatten()
        coded = lines.dictionary_encode()
        self.distinct: pa.Array = coded.dictionary
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.words = Words(lines)

    def per_text(self, of_line: np.ndarray) -> np.ndarray:
        return sums(of_line, self.starts)

    def occurrence(self) -> np.ndarray:
        """How many earlier lines of its text each line equals."""
        key = self.text * (int(self.codes.max(initial=0)) + 1) + self.codes
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        out = np.empty(len(key), dtype=np.int64)
        out[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
        return out

    def repeats(self) -> np.ndarray:
        """Whether a line has a word and equals an earlier line of its text."""
        return (self.occurrence() > 0) & (self.words.count > 0)

    def repeated_words(self, window: int = 5) -> np.ndarray:
        """Words of each text inside a ``window``-word stretch found at least twice in it, the first time included."""
        codes, starts = self.words.codes.astype(np.uint64), self.words.starts[self.starts]
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts)).astype(np.uint64)
        n = len(codes) - window + 1
        if n <= 0:
            return np.zeros(len(starts) - 1, dtype=np.int64)
        odd = np.random.default_rng(7).integers(2**62, 2**63, window + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        key = text[:n] * odd[window]
        for i in range(window):
            part = codes[i:i + n] * odd[i]
            key += part ^ (part >> np.uint64(29))
        inside = text[:n] == text[window - 1:]
        ordered = np.sort(key[inside])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        at = np.searchsorted(twice, key)
        hit = inside & (np.append(twice, 0)[at] == key) & (at < len(twice))
        edge = np.zeros(len(codes) + 1, dtype=np.int64)
        edge[:n] += hit
        edge[window:window + n] -= hit
        return sums((np.cumsum(edge[:-1]) > 0).astype(np.int64), starts)
