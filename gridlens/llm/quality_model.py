"""A quality score for every document, learnt from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import Lines, map_batches
from gridlens.session import stored

FEATURES = 128  # random Fourier features
RIDGE = 1e-3
STATISTICS = ("words", "word_length", "capitals", "symbols", "shouted", "digits", "barred", "sentence_ends", "distinct",
              "repeated_lines", "repeated_words", "line_length")


def statistics(lines: Lines) -> np.ndarray:
    """The ``STATISTICS`` of each text: sizes as logarithms, the others as shares of its words or lines."""
    words = lines.words
    n_words, n_lines = lines.per_text(words.count), np.maximum(lines.per_text(words.count > 0), 1)
    n = np.maximum(n_words, 1)
    share = lambda pattern: lines.per_text(words.total(np.minimum(words.matches(pattern), 1))) / n
    text = np.repeat(lines.text, words.count)
    distinct = np.bincount(np.unique(text * (len(words.distinct) + 1) + words.codes) // (len(words.distinct) + 1), minlength=len(n))
    return np.column_stack([
        np.log1p(n_words), lines.per_text(words.total(words.matches(r"."))) / n, share(r"\p{Lu}{2}"), share(r"[#*$%&<>]"), share("!!"),
        share("[0-9]"), share(r"^\|$"), share(r"[.?!]$"), distinct / np.sqrt(n), lines.per_text(lines.repeats()) / n_lines,
        lines.repeated_words() / n, np.log1p(n_words / n_lines),
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` of each row of ``docs`` (doc_id, text); nothing else of a document counts. Null is an empty text."""
    def of(b: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "stats": pa.array(list(statistics(Lines(b.column("text")))), pa.list_(pa.float64()))})
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), of, "doc_id long, stats array<double>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


@dataclass
class QualityModel:
    """Ridge regression on random Fourier features, which stand for a Gaussian kernel, then an isotonic curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def lift(self, stats: np.ndarray) -> np.ndarray:
        """The random features of rows of statistics, and a one."""
        random = np.random.default_rng(11)
        waves = random.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(x @ waves + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.lift(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def train(labelled: DataFrame) -> QualityModel:
    """A model from rows of ``stats`` and ``quality`` (0 or 1; null rows are left out).

    Every partition sums its share of the normal equations, and only their sum,
    of fixed size, reaches the driver.  Without rows every score is 0.5.
    """
    labelled = stored(labelled.where("quality IS NOT NULL").select("stats", F.col("quality").cast("double").alias("quality")), "labelled")
    width = len(STATISTICS)
    spread = labelled.agg(F.count(F.lit(1)), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if not spread[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(FEATURES), 0.5))
    model = QualityModel(np.array(spread[1:1 + width]), np.maximum(spread[1 + width:], 1e-6), np.zeros(FEATURES + 1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in batches:
            x = model.lift(_matrix(b.column("stats"), width))
            total += x.T @ np.column_stack([x, b.column("quality").to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})
    summed = labelled.mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = summed.sort_values("cell")["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * spread[0] * np.diag(np.append(np.ones(FEATURES), 0)) / FEATURES, total[:, -1])

    def score(b: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"raw": np.round(np.clip(model.raw(_matrix(b.column("stats"), width)), -1, 2), 3), "quality": b.column("quality")})
    steps = map_batches(labelled, score, "raw double, quality double").groupBy("raw").agg(F.avg("quality").alias("quality"), F.count(F.lit(1)).cast("double").alias("rows"))
    fitted = IsotonicRegression(featuresCol="raw", labelCol="quality", weightCol="rows").fit(steps)
    model.curve = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def quality_scores(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better) for each row of ``document_statistics``."""
    def score(b: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "score": model.score(_matrix(b.column("stats"), len(STATISTICS)))})
    return map_batches(stats, score, "doc_id long, score double")
