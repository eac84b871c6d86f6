"""Collocations equal plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gridlens.llm import collocations


def _plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, c in counts.items():
        some = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in some.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * c[p[i:i + m]]}
        cuts = {p: min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p))) for p, a in some.items() if p not in inside}
        best = sorted(cuts, key=lambda p: (-cuts[p][0], -c[p], " ".join(p).encode()))[:top]
        out += [(lang, i, " ".join(p), c[p], c[p[:cuts[p][1]]], c[p[cuts[p][1]:]], words[lang], cuts[p][0]) for i, p in enumerate(best, 1)]
    return sorted(out)


def _rows():
    r = random.Random(1)
    words = ["New", "york", "the", "of", "ÉTÉ", "été", "a\u00a0b", "x|y", "日本", "-", "c"]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for _ in range(n))
    rows = [(r.choice(["en", "en", "de", None]), text(r.randint(0, 60))) for _ in range(300)]
    return [*rows, *[("en", "is one of the best and the most")] * 40, (None, None), ("en", ""), ("fr", "new york " * 5000), ("es", "once"), ("l\nf", "once more")]


@pytest.mark.parametrize("least,top", [(30, 2000), (8, 20)])
def test_collocations_equal_plain_counting(spark, monkeypatch, least, top):
    monkeypatch.setattr(collocations, "CHARS", 20_000)  # several buckets
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(4)
    found = collocations.collocations(docs, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_uniting_automata_adds_their_weights():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": ["a b c. a b", "a b d e", "c"]})
    one = collocations.shard_automata(batch, 1, 1, 2)
    twice = pa.concat_batches([one, one])
    paths, weights, names = collocations._paths(twice)
    united = collocations.automata(paths[:, 0] * 0, paths, weights, names)
    both = [collocations.frequent(x, 1, 1, 2).to_pandas().sort_values(["words", "phrase"]).to_dict("records") for x in (united, twice)]
    assert both[0] == both[1]
    assert {r["phrase"]: r["count"] for r in both[0]} == {None: 20, "a": 6, "b": 6, "c": 4, "d": 2, "e": 2, "a b": 6, "b c": 2, "b d": 2, "d e": 2}
