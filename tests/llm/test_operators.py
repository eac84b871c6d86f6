"""Corpus operators on small rows made up for the tests, nulls, empty texts, repeats and clashing columns included."""

import binascii
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import (language, line_dedup, mixing, packing, pii, quality_model, quality_rules, queries, simhash,
                          sketch, tokens)
from tests.conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, doc string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    r = random.Random(5)
    words = ["alpha", "Beta,", "gamma", "delta.", "naïve", "ÉTÉ", "x1", "|", "don't", "zeta"]
    line = lambda n: " ".join(r.choice(words) + r.choice(["", "", "s", "ly"]) for _ in range(n))
    base = ["\n".join(line(r.randint(1, 30)) for _ in range(r.randint(1, 8))) for _ in range(40)]
    near = [t + " end" for t in base[:6]]
    return [*base, *near, base[7], base[7], None, "", " \n\t ", "word", "日本語 テスト", "a" * 30_000, "one two " * 3_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 5}" if i % 9 else None, len(t or ""), "12", None, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    found = simhash.near_duplicates(docs).collect()
    codes = {r.doc_id: _simhash(r.text) for r in rows}
    assert len(found) == len(rows) and all(int(r.fingerprint, 16) == codes[r.doc_id] for r in found)
    group = {i: i for i in codes if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (codes[a] ^ codes[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group


def test_one_of_each_group_stays_whatever_its_id(spark, docs, empty):
    r = random.Random(3)
    a, b, c, d, e = (" ".join(str(r.random()) for _ in range(40)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, d), (None, d), (8, e), (5, e), (None, None)]
    some = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, some, "")
    assert kept.dtypes == some.dtypes
    assert sorted(map(str, kept.drop("key").collect())) == sorted(
        str(x) for x in spark.createDataFrame([(None, a), (None, b), (7, c), (7, d), (5, e), (None, None)], "doc_id long, text string").collect())
    groups = {x.fingerprint: x.component_id for x in simhash.near_duplicates(docs).collect()}
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == len({k if v is None else v for k, v in groups.items()})
    assert corpus_pipeline.keep_one_of_each_group(spark, empty, "").count() == 0


def test_the_index_grows_with_the_codes():
    assert [simhash.blocks_for(n, 4) for n in (0, 10**6, 10**8, 10**10, 10**12, 10**15)] == [6, 6, 6, 7, 8, 10]


def test_index_finds_every_close_pair_in_a_crowd(spark):
    r = np.random.default_rng(6)
    flips = [int(np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, r.integers(0, 6)).astype(np.uint64), initial=np.uint64(0))) for _ in range(700)]
    codes = sorted({(0x0123456789ABCDEF ^ f) for f in flips} | {int(x) for x in r.integers(0, 2**63, 300)})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code long").repartition(5)).collect()
    root = {c: c for c in signed}

    def top(x, of):
        while of[x] != x:
            x = of[x]
        return x
    for a, b in links:
        root[top(a, root)] = top(b, root)
    want = {c: c for c in signed}
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                want[top(a, want)] = top(b, want)
    of = lambda root: {frozenset(c for c in signed if top(c, root) == t) for t in {top(c, root) for c in signed}}
    assert of(root) == of(want)


def test_pattern_spans_equal_the_plain_patterns():
    text = ("a.b@c.de x@y a@b@c.org, 1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255 4111 1111 1111 1111 4111111111111112 "
            "+1 (555) 010-9999 +12 +49 30 1234567- é@x.y ..@a-b.c.")  # all made up
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    passes = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
              "card": lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15}
    want = [(k, *m.span()) for k, kind in enumerate(pii.KINDS) for m in re.finditer(plain[kind], text) if passes[kind](m.group())]
    assert pii.pattern_spans(text) == want and pii.luhn("4111111111111111")


def test_personal_data_keeps_pattern_spans_and_rows(docs, empty):
    some = docs.withColumn("text", F.concat(F.lit("write to ann@example.org or +1 (555) 010-9999 "), "text"))  # made up
    model = pii.train_pii_model()
    found = pii.find_pii(some, model).collect()
    assert len(found) == docs.count()
    assert all(("email:9:24" in r.spans) == (r.n_email > 0) and r.n_email == (r.doc_id != 48) for r in found)
    assert pii.find_pii(empty, model).count() == 0


def test_personal_data_in_forms_the_patterns_miss(spark):
    held_out = [  # all made up, none of them among the labelled lines
        "please call [phone 555-123-4567] soon", "my number: [phone (555) 123-4567].", "or try [phone 646.555.0155] after 6", "ask [phone 720 555 0176] for it",
        "Tel [phone 040 5550 7788] Hamburg", "portable [phone 07 55 50 11 22] le soir", "charged to [card 4012.8888.8888.1881] twice", "sent by [email admin@intranet] at 5",
        "on 2022-07-19 we met 14 people", "born 23.08.1975 in room 101", "number 4012888888881882 is wrong", "in 2015 2016 2017 and 2018", "version 3.11.4 of 2023", "pages 311-325", "order 7654321 of 8"]
    lines = [pii.labelled(x) for x in held_out]
    assert not any(pii.pattern_spans(t) for t, _ in lines)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.find_pii(docs, pii.train_pii_model()).collect()}
    assert found == {i: ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in spans) for i, (_, spans) in enumerate(lines)}


def test_counts_of_personal_data_are_those_of_the_patterns(spark):
    text = "ask ann@example.org or call 555-123-4567 soon"  # made up; the patterns miss the phone number
    row = pii.find_pii(spark.createDataFrame([(1, text)], "doc_id long, text string"), pii.train_pii_model()).head()
    assert row.spans == "email:4:19,phone:28:40"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 0)


def test_quality_rules_count_and_reject(docs, empty):
    model = quality_rules.train_line_model(docs.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    for r in quality_rules.quality_rules(docs, model, carry=True).collect():
        words, text = WORD.findall(r.doc.text or ""), r.doc.text or ""
        seen, covered = {}, set()
        for i in range(len(words) - 4):
            seen.setdefault(tuple(words[i:i + 5]), []).append(i)
        for places in seen.values():
            covered |= {p + k for p in places for k in range(5)} if len(places) > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.kept and r.base_failed)
    untrained = quality_rules.train_line_model(empty.withColumn("quality", F.lit(1)))
    assert quality_rules.quality_rules(empty, untrained).count() == 0


def test_content_share_of_a_text_that_is_half_boilerplate(spark):
    folder = sf_dir("sf0.01")
    model = queries.line_model(spark, spark.read.parquet(os.path.join(folder, "documents.parquet")), folder)
    prose = "The old mill by the road was sold last spring to a couple from the coast who want to bake bread."
    button = "SIGN UP!! FREE!! TODAY!! ONLY!! HERE!! NOW!! GO!! " * 3
    texts = [f"{prose}\n{prose[4:]}\n{button}", f"{button}\n{prose}\n{prose[8:]}", f"{prose}\n{button}\n{prose[4:]}", f"{prose}\n{prose[4:]}", button]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.content_share for r in quality_rules.quality_rules(docs, model).collect()}
    want = {i: sum(len(x.split()) for x in t.split("\n") if "!!" not in x) / len(t.split()) for i, t in enumerate(texts)}
    assert found == pytest.approx(want)


def test_mix_meets_its_targets(spark, empty):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 40 == 0, "a").when(F.col("id") % 3 == 0, "b").when(F.col("id") % 3 == 1, "c").alias("source"), F.lit(1).alias("size"))
    mix = mixing.mix(docs).groupBy("doc.source").agg(F.first("source_size"), F.first("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies"))
    rows = {r[0]: r[1:] for r in mix.collect()}
    total = sum(r[0] for r in rows.values())
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert rows["a"][1] == 3 * rows["a"][0]  # a small source with a large weight is capped
    rest = (total - rows["a"][1]) / 8
    assert all(r[1] == pytest.approx(rest * weights[s]) for s, r in rows.items() if s != "a")
    assert all(abs(r[2] - r[1]) < 0.02 * r[1] + 50 and r[3] <= 3 for r in rows.values())
    assert sorted(mixing.mixed(docs).collect(), key=str) == sorted(mixing.mixed(docs.repartition(7)).collect(), key=str)
    assert mixing.mixed(empty).count() == 0


def test_token_counts_and_packing_equal_the_library(docs, empty):
    path, library = queries.tokenizer_path(), Tokenizer.from_file(queries.tokenizer_path())
    special = docs.withColumn("text", F.when(F.col("doc_id") == 5, "a <|endoftext|>b ΑΣ. ½ ﬁ").otherwise(F.col("text")))
    texts = {r.doc_id: r.text or "" for r in special.collect()}
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for r in tokens.token_prefixes(special, path).select("*", tokens.prefix_tokens().alias("n"), tokens.words_within(20).alias("fit")).collect():
        words = WORD.findall(texts[r.doc_id])
        assert (r.n, r.n_bytes, len(r.prefix)) == (len(ids[r.doc_id]) - 1, len(texts[r.doc_id].encode()), len(words))
        assert len(library.encode(" ".join(words[:r.fit]), add_special_tokens=False).ids) <= 20
    packed = packing.pack(packing.token_pieces(special, path)).toPandas()
    assert packed["length"].sum() == sum(len(ids[r.doc_id]) for r in special.select("doc_id").collect())
    for r in packed.itertuples():
        own = np.array(ids[None if r.doc_id != r.doc_id else int(r.doc_id)][r.start:r.start + r.length], dtype="<u4")
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(own.tobytes())
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert list(s["offset"]) == [0, *np.cumsum(s["length"])[:-1]] and s["length"].sum() <= 4096
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 4096) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_packing_shard_by_shard_wastes_little(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 64)
    for low, high in ((1, 900), (100, 110), (1400, 1500)):
        sizes = np.random.default_rng(high).integers(low, high, 3000).tolist()
        packed = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id long, length long"), 4096).toPandas()
        assert sorted(zip(packed["doc_id"], packed["length"], strict=True)) == list(enumerate(sizes))
        for _, s in packed.sort_values("offset").groupby("sequence_id"):
            assert list(s["offset"]) == [0, *np.cumsum(s["length"])[:-1]] and s["length"].sum() <= 4096
        fewest = -(-len(sizes) // (4096 // low)) if low > 1000 else -(-sum(sizes) // 4096)  # two of the last kind fit, never three
        assert packed["sequence_id"].nunique() <= 1.02 * fewest + 2


def test_evolution_beats_best_fit_decreasing():
    greedy = evolved = 0
    for k in range(20):
        sizes, plan = np.random.default_rng(k).integers(800, 2400, 100), np.full(100, -1)
        packing.best_fit(sizes, np.argsort(-sizes, kind="stable"), plan, {}, 4096)
        found = packing.evolve(sizes, [], 4096, seed=k, rounds=200)
        assert 0 < packing.fills(sizes, found).min() and packing.fills(sizes, found).max() <= 4096 and found.max() <= plan.max()
        greedy, evolved = greedy + plan.max() + 1, evolved + found.max() + 1
    assert evolved < greedy - 5


def test_fingerprints_tell_the_share_in_common(docs, empty):
    rows = {r.doc_id: r for r in sketch.fingerprint_versions(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    texts = dict(enumerate(t or "" for t in _texts()))
    n = len(texts)

    def keys(text):
        return {(k, x[:k]) for x in text.split("\n") for k in sketch.BEGINNINGS if len(x) > k} | {(0, x) for x in text.split("\n")}

    like = lambda a, b: 2 * len(keys(a) & keys(b)) / (len(keys(a)) + len(keys(b)))
    for i, t in texts.items():
        after = texts[(i - 1) % n]
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        assert rows[i].near_edited == pytest.approx(like(t, edited)) and rows[i].near_next == pytest.approx(like(t, after))
    assert rows[46].fingerprint == rows[47].fingerprint == rows[7].fingerprint != rows[8].fingerprint
    assert sketch.fingerprint_versions(empty).count() == 0


def test_the_next_document_is_found_across_sparse_ids(spark):
    ids = [*range(0, 600), *range(1_000, 90_000, 700), -5, None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    after = {r.doc_id: r.next.doc_id for r in sketch.with_next(docs, "next").collect()}
    order = [*sorted((i for i in ids if i is not None), reverse=True), None]
    assert after == dict(zip(order, order[1:] + order[:1], strict=True))


def test_line_dedup_leaves_the_first_copy(spark, empty):
    passage = "\n".join(f"line {i} of a passage that two documents share word by word" for i in range(6))
    rows = [(1, f"own start\n{passage}\nown end"), (2, passage), (3, f"other words\n{passage}\nlast words"), (4, "own start"), (5, None), (5, ""), (None, passage), (6, f"{passage}\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("x"))
    got = {(r.doc.doc_id, r.doc.text): (r.kept, r.removed) for r in line_dedup.line_dedup(docs).collect()}
    assert [got[r] for r in rows] == [(rows[0][1], 0), ("", 6), ("other words\nlast words", 6), ("own start", 0), (None, 0), ("", 0), ("", 6), ("", 12)]
    assert line_dedup.line_dedup(empty).count() == 0


def test_line_dedup_finds_every_passage_of_one_earlier_document(spark):
    one, two = ("\n".join(f"{name} passage line {i} in words of its own" for i in range(3)) for name in ("first", "second"))
    rows = [(1, f"{one}\n{two}"), (2, f"{two}\nnew\n{one}"), (3, f"{two}\n\nnew\n{one}"),  # crossing passages, then a copy of them
            (4, "see also the notes\nalone"), (5, "back to the top\nalone too"), (6, "all rights are reserved\nand more"),
            (7, "see also the notes\nback to the top\nall rights are reserved")]  # no earlier document has these lines together
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc.doc_id: (r.kept, r.removed) for r in line_dedup.line_dedup(docs).collect()}
    assert got == {i: (t, 0) for i, t in rows} | {2: ("new", 6), 3: ("", 7)}


def test_line_dedup_equals_comparing_all_runs_of_lines(spark):
    r = random.Random(8)
    texts = ["\n".join(r.choice(["a b c", "d e", "f", "", "g h i j k l m n o p q", "r s t u", "\u00a0"]) for _ in range(r.randint(0, 9))) for _ in range(120)]
    own = [[x for x in t.split("\n") if WORD.search(x)] for t in texts]
    runs = [{tuple(x[a:b]) for a in range(len(x)) for b in range(a + 1, len(x) + 1)} for x in own]
    found = line_dedup.line_dedup(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    for row in found:
        i, gone = row.doc.doc_id, set()
        for a in range(len(own[i])):
            for b in range(a + 1, len(own[i]) + 1):
                run = tuple(own[i][a:b])
                if len(WORD.findall(" ".join(run))) >= 10 and any(run in x for x in runs[:i]):
                    gone |= set(range(a, b))
        assert row.removed == len(gone)
        assert [x for x in row.kept.split("\n") if WORD.search(x)] == [x for n, x in enumerate(own[i]) if n not in gone]


def test_quality_scores_on_held_out_labels(spark, empty):
    folder = sf_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(binascii.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    stats = quality_model.document_statistics(empty)
    assert quality_model.quality_scores(stats, quality_model.train(stats.withColumn("quality", F.lit(1)))).count() == 0


def test_languages_from_text_markup_and_host(spark):
    words = {"en": "the house and this tree with those", "de": "das haus und dieser baum mit jenen", "fr": "la maison et cet arbre avec ceux", "es": "la casa y este árbol con aquellos"}
    docs = spark.createDataFrame([(t * 20, k) for k, t in words.items()] + [(None, "en"), ("x", None), ("y", "zz")], "text string, lang string")
    page = lambda lang, text: f"<html lang='{lang}'><script>the and with</script><p>{text}</p></html>"
    rows = [(i, f"http://{k}.example.org/{i}", page(k, t)) for i, (k, t) in enumerate(words.items())]
    rows += [(10 + i, "https://de.example.org/a", page("de", words["de"])) for i in range(9)]
    rows += [(30, "https://de.example.org/b", "<p></p>"), (31, None, None), (32, "nonsense", page("fr-CA", "")), (33, "", page("en", words["es"] * 9))]
    found = language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), language.train_text_model(docs, least_docs=1))
    got = {r.page_id: r.lang for r in found.collect()}
    assert len(got) == len(rows) and [got[i] for i in range(4)] == list(words)
    assert (got[30], got[32], got[33]) == ("de", "fr", "es")


def test_pages_in_unknown_languages_are_undecided(spark):
    folder = sf_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("text", "lang")
    model = language.train_text_model(docs.where("lang <> 'de'"))
    assert model.languages == ("en", "es", "fr") and language.train_text_model(docs).languages == ("de", "en", "es", "fr")
    texts = [(r.lang, r.text) for r in docs.where("lang IS NOT NULL AND length(text) > 300").collect()]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", f"<p>{t}</p>") for i, (_, t) in enumerate(texts)], "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in language.identify_languages(pages, model).collect()}
    right = [found[i] == (None if lang == "de" else lang) for i, (lang, _) in enumerate(texts)]
    assert np.mean(right) > 0.95
    none = language.train_text_model(docs.limit(0))
    assert {r.lang for r in language.identify_languages(pages, none).collect()} == {None}


def test_very_long_odd_texts_take_no_longer():
    for text in ("<!-- " * 200_000, "<script>" * 100_000, "<" * 1_000_000):
        assert len(language._HIDDEN.sub(" ", text)) < len(text)
    long = "a@" * 500_000
    assert pii.shape_features(long, *pii.chunks(long)).shape[0] == 1 and pii.pattern_spans(long) == []


def test_pipeline_stages_pass_documents_on(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes and after.count() > 100, name
    assert corpus_pipeline.run(spark, folder).count() > 100
