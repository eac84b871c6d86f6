"""Token ids and token counts of whole texts under a public word-end BPE vocabulary.

Such a tokenizer encodes every space-separated word on its own, piece by piece, so
each distinct piece is encoded once and remembered.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm.texts import Words, map_batches, sums

KNOWN = 600_000  # pieces of words remembered in a Python process
#: Words of printable Latin characters, which lower-casing and composing leave free of context.
_PLAIN = "^[!-&(-~¡-¬®-įı-ɏ]+$"
#: The tokenizer's own split of such words: letters, single digits, other characters.
_PIECE = r"\p{L}+|\p{N}|[^\p{L}\p{N}]+"
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write each byte as a character: printable ones as they are, the others from 256 on.
_BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... of each stretch in a row."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _plain(words: pa.Array) -> pa.Array:
    return pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|"))


class WordTokenizer:
    """Ids of words, equal to those that the ``tokenizers`` library gives for the whole text.

    A plain word is the row of its pieces in lower case, and each distinct piece is
    encoded once; the library encodes other words, which may hold a special token, as they are.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        if getattr(self.library.model, "end_of_word_suffix", None) != "</w>":
            raise ValueError(f"{path}: a BPE vocabulary with word ends is needed")
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, units: pa.Array) -> None:
        """Remember new pieces and words."""
        plain = _plain(units)
        pieces, words = (units.filter(x).to_pylist() for x in (plain, pc.invert(plain)))
        model = self.library.model
        shown = [p if p.isascii() else p.encode().decode("latin-1").translate(_BYTES) for p in pieces]
        ids = [[t.id for t in model.tokenize(p)] for p in shown]
        ids += [e.ids for e in self.library.encode_batch(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(sizes.sum()))])
        self.place.update(zip([*pieces, *words], range(len(self.place), len(self.place) + len(ids)), strict=True))

    def _places(self, units: pa.Array) -> np.ndarray:
        """For each of some distinct units, the i for which flat[starts[i]:starts[i + 1]] holds its ids."""
        names = units.to_pylist()
        found = np.fromiter(map(self.place.get, names, repeat(-1)), dtype=np.int64, count=len(names))
        new = np.flatnonzero(found < 0)
        if len(new) + len(self.place) > KNOWN and self.place:
            self._forget()
            new = np.arange(len(names))
        if len(new):
            self._learn(units.take(pa.array(new)))
            found = np.fromiter(map(self.place.__getitem__, names), dtype=np.int64, count=len(names))
        return found

    def encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        units = Words(pc.if_else(_plain(words), pc.replace_substring_regex(pc.utf8_lower(words), _PIECE, r"\0 "), words))
        place = self._places(units.distinct)[units.codes]
        sizes = self.starts[place + 1] - self.starts[place]
        return self.flat[stretches(self.starts[place], sizes)], sums(sizes, units.starts)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One for each file and Python process."""
    return WordTokenizer(path)


class Tokens:
    """The tokens of each text: how many each word has, and the ids."""

    def __init__(self, texts: pa.Array, path: str):
        self.words = Words(texts)
        self.flat, self.sizes = tokenizer(path).encoded(self.words.distinct)
        self.count = self.sizes[self.words.codes]  # of each word of the column
        self.before = np.concatenate([[0], np.cumsum(self.count)])

    def ids(self, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end``, and where each text begins."""
        starts = self.before[self.words.starts] + np.arange(len(self.words.starts))
        out, inside = np.full(starts[-1], end, dtype=np.int32), np.ones(starts[-1], dtype=bool)
        inside[starts[1:] - 1] = False
        out[inside] = self.flat[stretches((np.cumsum(self.sizes) - self.sizes)[self.words.codes], self.count)]
        return out, starts


def token_prefixes(docs: DataFrame, path: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``prefix``, the exact token count of the text up to each of its words.

    The count up to a word is the count up to the word before plus its own
    tokens.  ``prefix_tokens`` and ``words_within`` answer from it how long a
    text is and where a token budget cuts it, without encoding anything again.
    ``n_bytes`` is the UTF-8 length.  A null or blank text has no words and an empty ``prefix``.
    """
    def count(b: pa.RecordBatch) -> pa.RecordBatch:
        tokens = Tokens(b.column("text"), path)
        starts = tokens.words.starts
        running = tokens.before[1:] - np.repeat(tokens.before[starts[:-1]], tokens.words.count)
        return pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), "n_bytes": pc.binary_length(b.column("text").fill_null("")).cast(pa.int64()),
            "prefix": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(running, pa.int64())),
        })
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), count, "doc_id long, n_bytes long, prefix array<long>")


def prefix_tokens(prefix: str = "prefix") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix, F.lit(-1)), F.lit(0)).cast("long")


def words_within(budget: int, prefix: str = "prefix") -> Column:
    """How many words from the start of the text fit into ``budget`` tokens."""
    return F.size(F.filter(prefix, lambda n: n <= budget))
