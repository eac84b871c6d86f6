"""Quality rules: which documents are worth keeping, judged line by line."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import crf, line_examples
from gridlens.llm.texts import Lines, map_batches

MIN_WORDS = 10  # shorter documents are rejected
MAX_REPEATED = 20  # per cent of words inside repeated five-word stretches
MIN_CONTENT = 0.5  # share of words in content lines
TRAIN_DOCS = 2_000  # labelled documents the line model is fitted on, at most
SYMBOLS = r"[#*$%&|<>]"
CONTENT, BOILERPLATE = 0, 1


def line_features(lines: Lines) -> np.ndarray:
    """Yes/no features of each line: its length, how it ends, and how much of it is capitals, symbols or repeats."""
    words = lines.words
    n = np.maximum(words.count, 1)
    share = lambda pattern: words.total(np.minimum(words.matches(pattern), 1)) / n
    capitals, symbols, marked = share(r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$"), share(SYMBOLS), share("!!|[?]{2}")
    text_end = np.zeros(len(n), dtype=bool)
    text_end[lines.starts[1:] - 1] = True
    in_text = np.repeat(np.arange(len(n)), words.count)
    distinct = np.bincount(np.unique(np.column_stack([in_text, words.codes]), axis=0)[:, 0], minlength=len(n)) if len(in_text) else n
    return np.column_stack([
        np.ones(len(n)), words.count == 0, words.count <= 3, words.count >= 12, capitals > 0.5, symbols > 0.2, symbols > 0.6,
        marked > 0.3, (distinct / n < 0.5) & (n >= 8), share(r"[0-9]") > 0.3, lines.repeats(), text_end,
    ]).astype(float)


def train_line_model(labelled: DataFrame, max_docs: int = TRAIN_DOCS) -> crf.Crf:
    """A chain model of content and boilerplate lines from documents marked good (1) or bad (0).

    ``labelled``: doc_id, text, quality.  Every line takes the mark of its
    document and stands for itself, as such marks never show a change from one to
    the other.  How lines follow each other is learned from documents with labelled
    lines, repeated until they have about as many lines as the rest.  At most ``max_docs`` documents are used, chosen by a hash of
    doc_id; rows without a mark are left out.
    """
    rows = (labelled.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_docs)
            .select("text", F.col("quality").cast("long").alias("quality")).toArrow())
    lines = Lines(rows["text"].combine_chunks())
    marks = np.where(rows["quality"].to_numpy() == 1, CONTENT, BOILERPLATE)
    mixed = Lines(pa.array(["\n".join(x[2:] for x in d) for d in line_examples.DOCUMENTS]))
    each = np.array([CONTENT if x[0] == "C" else BOILERPLATE for d in line_examples.DOCUMENTS for x in d])
    times = max(1, len(lines.text) // len(each))
    features = np.concatenate([line_features(lines), np.tile(line_features(mixed), (times, 1))])
    starts = np.concatenate([np.arange(len(lines.text) + 1), *(len(lines.text) + i * len(each) + mixed.starts[1:] for i in range(times))])
    return crf.train(features, np.concatenate([marks[lines.text], np.tile(each, times)]), starts, 2)


def quality_rules(docs: DataFrame, model: crf.Crf, carry: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its counts and whether it is kept.

    ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines equal to an earlier one; ``n_repeat_words``: words in
    five-word stretches that occur twice or more; ``base_failed``: too short or
    too repetitive; ``content_share``: share of words in lines that ``model``
    marks as content.  Kept: not failed, and at least half is content.  A null
    text has no words and is not kept.  ``carry`` adds each row as it came, as struct ``doc``.
    """
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")] if carry else []

    def judge(b: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(b.column("text"))
        words, n_words = lines.words, lines.per_text(lines.words.count)
        content = model.decode(line_features(lines), lines.starts) == CONTENT
        share = lines.per_text(words.count * content) / np.maximum(n_words, 1)
        repeated = lines.repeated_words()
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
        return pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), "n_words": n_words,
            "word_chars": lines.per_text(words.total(pc.utf8_length(words.distinct).to_numpy())),
            "n_symbols": lines.per_text(words.total(words.matches(SYMBOLS))),
            "n_dup_lines": lines.per_text(lines.repeats()), "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & (share >= MIN_CONTENT), "content_share": share, **({"doc": b.column("doc")} if carry else {}),
        })
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", *whole), judge,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "base_failed boolean, kept boolean, content_share double" + (f", doc {docs.schema.simpleString()}" if carry else ""))
