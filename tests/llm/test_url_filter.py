"""URL filter verdicts equal trying every rule on every URL."""

import random
import re

from gridlens.llm import url_filter

RULES = [*url_filter.RULES, ("allow", "a.b", "/x"), ("block", "b", "/x/y/z"), ("block", "a.b", "/x"), ("block", "c", ""), ("allow", "www.c", ""), ("allow", "d.e.f.g", "/1/2/3/"),
         (None, "h", "/"), ("block", None, "/"), ("block", "c", None)]


def _urls():
    r = random.Random(2)
    hosts = ["net", "example.net", "EXAMPLE.net", "www.example.com", "example.com", "notexample.com", "fr.org", "a.b", "z.a.b", "b", "c", "www.c", "x.www.c", "d.e.f.g",
             "net:80", "user@net", ".net", "net.", "", "h", "a." * 3000 + "net"]
    paths = ["", "/", "/en/", "/en", "/EN/", "/de/1", "/fr/?q=/en/", "/x", "/xy", "/x/y/z1", "/1/2/3/4", "/1/2/3", "//", "/en/\n/", "?a=b/", "#/en/", "/" * 5000]
    return [*(f"{r.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths), None, "", "example.net/en/", "http:/net/", "a://b://net/", "://net/"]


def test_verdicts_equal_trying_every_rule(spark):
    urls = _urls()
    rows = [(i if i % 50 else None, u, "x", 1) for i, u in enumerate(urls)] + [(3, urls[3], "y", 2)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, row int").repartition(3)
    want = []
    for page_id, url, *_ in rows:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1] if "://" in (url or "") else "").groups()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in RULES if None not in (h, p) and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        best = max(fits, key=lambda f: (*f[:2], f[2] or ""), default=(0, 0, None, None))
        want.append((page_id, host, path, best[3], best[2] or "allow"))
    found = url_filter.judge(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://net/")], "page_id long, url string")
    assert [tuple(r) for r in url_filter.judge(pages, none, otherwise="block").collect()] == [(1, "net", "/", None, "block")]
    assert url_filter.judge(pages.limit(0), spark.createDataFrame(url_filter.RULES, none.schema)).count() == 0
