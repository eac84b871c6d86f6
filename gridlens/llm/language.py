"""The language of web pages from their text, their markup and their address together."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import map_batches, small_side
from gridlens.session import stored

GRAMS = 1 << 15  # hashed byte triples
TEMPER = 0.1  # neighbouring triples overlap and repeat each other's evidence
HOST_WEIGHT, SUFFIX_WEIGHT = 5.0, 20.0  # pages' worth of belief taken from the level above
TRUST = 10.0  # pages' worth of belief that markup declares the true language
LEAST_DOCS = 20  # labelled documents from which a language is known
SURE = 0.5  # least probability of a page's language
STRANGE = 2.0  # nats by which a triple of a text in no known language is less likely than usual, on average
_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*(?:>|\Z)")


@dataclass
class TextModel:
    """How likely each triple is in each of the known languages."""

    languages: tuple[str, ...]
    logs: np.ndarray  # a row for each language

    @property
    def usual(self) -> np.ndarray:
        """The mean log-likelihood of a triple in a text of each language."""
        return (np.exp(self.logs) * self.logs).sum(axis=1)


def grams(text: str) -> np.ndarray:
    """Hashes of all byte triples of the lower-cased text."""
    b = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.int64)
    return (b[:-2] * 7919 + b[1:-1] * 263 + b[2:]) * 2654435761 % 2**32 >> 17


def train_text_model(docs: DataFrame, least_docs: int = LEAST_DOCS) -> TextModel:
    """The model of all languages that ``least_docs`` rows of ``docs`` (text, lang) or more are labelled with, counted over all of them.

    What reaches the driver is one count for each triple and language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    languages = tuple(sorted(r[0] for r in labelled.groupBy("lang").count().where(F.col("count") >= least_docs).collect()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), GRAMS), dtype=np.int64)
        for b in batches:
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist(), strict=True):
                total[languages.index(lang)] += np.bincount(grams(text), minlength=GRAMS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": total.ravel()[cells]})
    rows = labelled.where(F.col("lang").isin(*languages))
    counts = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(len(languages) * GRAMS, 0.5)
    total[counts["cell"]] += counts["n"]
    total = total.reshape(len(languages), GRAMS)
    return TextModel(languages, np.log(total / total.sum(axis=1, keepdims=True)))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """For each row of ``pages`` (page_id, url, html): the text's log-likelihoods and ``belief`` in each language, declared language, host and suffix.

    A text that is ``strange`` to all languages, by its mean likelihood, believes in none.
    """
    def read(b: pa.RecordBatch) -> pa.RecordBatch:
        seen = [grams(t) if t.strip() else np.zeros(0, dtype=int) for t in (html.unescape(_HIDDEN.sub(" ", t or "")) for t in b.column("html").to_pylist())]
        logs = np.array([model.logs[:, g].sum(axis=1) for g in seen]).reshape(-1, len(model.languages))
        size = np.array([len(g) for g in seen])
        strange = (logs < (model.usual - STRANGE - 10 / np.maximum(size, 1)[:, None]) * size[:, None]).all(axis=1) & (size > 0)
        belief = np.where(strange[:, None], 0, _softmax(TEMPER * logs))
        return pa.RecordBatch.from_arrays([*(b.column(c) for c in ("page_id", "host", "suffix", "declared")),
                                           *(pa.array(list(x), pa.list_(pa.float64())) for x in (TEMPER * logs, belief)), pa.array(strange)],
                                          names=["page_id", "host", "suffix", "declared", "logs", "belief", "strange"])
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    declared = F.lower(F.coalesce(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1), F.lit("")))
    return map_batches(pages.select("page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), "html"),
                       read, "page_id long, host string, suffix string, declared string, logs array<double>, belief array<double>, strange boolean")


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """page_id, ``lang``, its ``probability`` and the language by the text alone, for each row of ``pages``.

    Bayes' rule joins the text's likelihood, how often pages of a language
    declare what this one declares, and what is usual on its host.  A host's
    shares lean on those of its address suffix, and these on all pages', so a
    host with few pages says little; a page's own text is not counted among its
    host's.  Missing texts, addresses or declarations leave the rest to decide.
    A page is undecided (null) if its text is in no known language or nothing about it tells one.
    """
    languages, n = model.languages, len(model.languages)
    if not n:
        return pages.select(F.col("page_id").cast("long"), *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"))])
    seen = stored(page_evidence(pages, model), "evidence")
    tally = [F.sum(F.col("belief")[i]) for i in range(n)]
    by = lambda key: seen.groupBy(key).agg(F.array(*tally).alias(f"by_{key}"))
    overall = np.array(seen.agg(F.array(*[F.coalesce(t, F.lit(0.0)) for t in tally])).first()[0])
    joined = seen.join(by("host"), "host").join(small_side(by("suffix")), "suffix").join(small_side(by("declared")), "declared")

    def fuse(b: pa.RecordBatch) -> pa.RecordBatch:
        logs, own, host, suffix, declared = (b.column(c).flatten().to_numpy().reshape(-1, n) for c in ("logs", "belief", "by_host", "by_suffix", "by_declared"))
        share = lambda counts, above, weight: (counts + weight * above) / (counts.sum(axis=1, keepdims=True) + weight)
        every = (overall + 1) / (overall + 1).sum()
        usual = share(np.maximum(host - own, 0), share(np.maximum(suffix - own, 0), every, SUFFIX_WEIGHT), HOST_WEIGHT)
        says = np.array(b.column("declared").to_pylist())[:, None] == np.array(languages)
        markup = (np.maximum(declared - own, 0) + TRUST * says + 0.1) / (overall + TRUST + 0.1 * (n + 1))
        final = _softmax(logs + np.log(usual) + np.log(markup))
        best, strange = final.max(axis=1), b.column("strange").to_numpy(zero_copy_only=False)
        named = lambda x, unknown: pa.array(np.array(languages)[x.argmax(axis=1)].tolist(), pa.string(), mask=unknown)
        return pa.RecordBatch.from_pydict({"page_id": b.column("page_id"), "lang": named(final, strange | (best < SURE)), "probability": best, "text_lang": named(logs, strange)})
    return map_batches(joined, fuse, "page_id long, lang string, probability double, text_lang string")
