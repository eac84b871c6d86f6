"""Personal data in texts: addresses, card and phone numbers, by patterns and by a chain model."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import crf, pii_examples
from gridlens.llm.texts import map_batches, sums

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place in KINDS, start, end (exclusive), in code points

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CHUNK = re.compile(r"[A-Za-z0-9._%+@()-]+")
_DATE = re.compile(r"(?:[0-9]{4}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4})")
_LABELLED = re.compile(r"\[(" + "|".join(KINDS) + r") ([^]]+)\]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Found from each @, so that a long run of letters is read once and not from each of its letters."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            out.append((start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return out


def pattern_spans(text: str) -> list[Span]:
    """Spans by fixed patterns, for each kind from left to right; a match that fails its check is dropped."""
    out = [(0, *s) for s in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return out


def _shape(chunk: str) -> list[bool]:
    d, plain = _digits(chunk), chunk.strip(".-")
    parts = plain.split(".")
    numbers = len(parts) == 4 and all(_digits(p) == p != "" for p in parts)
    return ["@" in chunk, chunk.rfind(".", 0, -1) > chunk.find("@", 1) + 1 > 1, numbers, numbers and all(len(p) < 4 and int(p) < 256 for p in parts),
            13 <= len(d) <= 19 and luhn(d), 13 <= len(d) <= 19, 7 <= len(d) <= 12, len(d) <= 4, plain.startswith("+"), "(" in chunk,
            "-" in plain, any(c.isalpha() for c in chunk), 1 <= len(d) <= 2, len(d) == 3, len(d) == 4, 9 <= len(d) <= 12, plain.startswith("0"),
            bool(re.search(r"[0-9]{3}[.-][0-9]{4}$", plain)), bool(_DATE.fullmatch(plain)),
            bool(re.fullmatch("(?:19|20)[0-9]{2}", plain)), d.endswith("00"), bool(re.search("[^@]@[^@]", chunk))]


def chunks(text: str) -> tuple[list[tuple[int, int]], list[int]]:
    """Pieces of a text with a digit or an @, and where each run of neighbouring pieces begins."""
    found = [m.span() for m in _CHUNK.finditer(text) if re.search("[0-9@]", m.group())]
    return found, [i for i, (a, _) in enumerate(found) if not i or a > found[i - 1][1] + 1]


def shape_features(text: str, found: list[tuple[int, int]], runs: list[int]) -> np.ndarray:
    """The shape of each piece and of its neighbours in the same run."""
    own = np.array([_shape(text[a:b]) for a, b in found], dtype=float).reshape(len(found), -1)
    before, after, first = np.zeros_like(own), np.zeros_like(own), np.isin(np.arange(len(found)), runs)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[np.append(first[1:], True)] = 0, 0
    return np.hstack([np.ones((len(found), 1)), own, before, after])


def labelled(line: str) -> tuple[str, list[Span]]:
    """The text of a labelled line, and the spans of its labels."""
    text, spans, at = "", [], 0
    for m in _LABELLED.finditer(line):
        text += line[at:m.start()]
        spans.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
        text, at = text + m[2], m.end()
    return text + line[at:], spans


def train_pii_model(lines: list[str] = pii_examples.LINES) -> crf.Crf:
    """The chain model, from labelled lines; each piece has the kind (from 1; 0: none) of the span it touches."""
    rows, labels, starts, n = [], [], [], 0
    for text, spans in map(labelled, lines):
        found, runs = chunks(text)
        rows.append(shape_features(text, found, runs))
        labels += [next((k + 1 for k, s, e in spans if s < b and a < e), 0) for a, b in found]
        starts += [n + i for i in runs]
        n += len(found)
    return crf.train(np.vstack(rows), np.array(labels, dtype=int), np.array([*starts, n]), len(KINDS) + 1)


def _plausible(kind: int, text: str) -> bool:
    """Whether a card or phone number has as many digits as the patterns ask for, and a card its check digit."""
    d = _digits(text)
    return {"card": 13 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}.get(KINDS[kind], True)


def _more(text: str, found: list[tuple[int, int]], runs: list[int], labels: list[int], base: list[Span]) -> list[Span]:
    """Spans that only the model sees: neighbouring pieces of one kind, unless they touch a pattern span."""
    out: list[list[int]] = []
    first = set(runs)
    for i, ((a, b), label) in enumerate(zip(found, labels, strict=True)):
        if label and out and i and i not in first and labels[i - 1] == label and label > 2:
            out[-1][2] = b
        elif label:
            out.append([label - 1, a, b])
    for x in out:
        while x[2] > x[1] and text[x[2] - 1] in "._%+-()":
            x[2] -= 1
    return [(k, a, b) for k, a, b in out if b > a and _plausible(k, text[a:b]) and not any(s < b and a < e for _, s, e in base)]


def _told(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_pii(docs: DataFrame, model: crf.Crf) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text): counts of each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:end of all finds.  The counts are those of the
    patterns alone, and ``base_sha256`` is the hash of their list.  The model adds
    to ``spans`` what looks like a kind from its shape and neighbours but is
    written in another way.  Null is an empty text.
    """
    def find(b: pa.RecordBatch) -> pa.RecordBatch:
        texts = b.column("text").fill_null("")
        base: list[list[Span]] = [[] for _ in range(len(texts))]
        spans = list(base)
        at = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
        some = texts.take(pa.array(at)).to_pylist()
        cut = [chunks(t) for t in some]
        features = [shape_features(t, *c) for t, c in zip(some, cut, strict=True)]
        ends = np.cumsum([0, *(len(f) for f, _ in cut)])
        starts = [e + i for e, (_, runs) in zip(ends, cut, strict=False) for i in runs]
        labels = model.decode(np.vstack(features), np.array([*starts, ends[-1]])).tolist() if some else []
        for i, text, (found, runs), a in zip(at, some, cut, ends, strict=False):
            base[i] = pattern_spans(text)
            spans[i] = base[i] + _more(text, found, runs, labels[a:a + len(found)], base[i])
        kinds = np.array([s[0] for x in base for s in x], dtype=int)
        many = sums(np.eye(len(KINDS), dtype=int)[kinds], np.cumsum([0, *map(len, base)]))
        return pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), **{f"n_{k}": many[:, i] for i, k in enumerate(KINDS)},
            "base_sha256": [hashlib.sha256(_told(x).encode()).hexdigest() for x in base], "spans": [_told(x) for x in spans],
        })
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), find,
                       ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"]))
