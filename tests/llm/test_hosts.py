"""Url parts and rules against plain string handling, and shrinkage of host shares."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from peakline.llm.hosts import RULES, domain_of, host_reputation, judge_urls, labelled_outcomes, suffix_of
from peakline.llm.jobs import judged_urls_job

URLS = [
    None, "", "no-scheme.com/en/", "http://", "http://Example.COM/en/1?x#y", "https://www.example.com/en/1",
    "https://a.www.example.com/en/", "http://notexample.com/en/1", "http://x.net/es/1", "http://x.net/es",
    "http://com/", "http://net?/es/", "http://a.org#/x", "a://b://c.com/d", "http://x.net/fr/\n1", "http://É.com",
]


def by_hand(url: str | None) -> tuple[str, str, str | None]:
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host):])[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        r for r in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])
    ]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    table = spark.createDataFrame([(i, u, 1) for i, u in enumerate(URLS)], "page_id long, url string, host int")
    got = {r.page_id: r for r in judge_urls(table).collect()}
    assert [tuple(got[i])[1:4] for i in range(len(URLS))] == [by_hand(u) for u in URLS]
    assert all(r.verdict == RULES[r.rule] for r in got.values() if r.rule)
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert judge_urls(table.limit(0)).count() == 0


def test_little_evidence_is_shrunk_to_the_domain(spark):
    rows = [("a.bad.org", False)] * 60 + [("b.bad.org", True)] + [("c.bad.org", False)] * 40
    rows += [("a.good.org", True)] * 80 + [("b.good.org", False)] + [("c.good.org", True)] * 50 + [(None, True)]
    known = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert known["a.bad.org"].high < 0.5 < known["a.good.org"].low
    assert known["b.bad.org"].share < known["b.good.org"].share
    pages = spark.createDataFrame([(1, "http://a.bad.org/"), (2, "http://a.good.org/"), (3, "http://new.xyz/")], "page_id long, url string")
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, outcomes).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow"}


def test_suffixes_and_registered_domains(spark):
    want = {
        "a.b.co.uk": ("co.uk", "b.co.uk"), "co.uk": ("co.uk", "co.uk"), "x.aco.uk": ("uk", "aco.uk"), "a.org.net": ("net", "org.net"),
        "a.b.com": ("com", "b.com"), "com": ("com", "com"), "": ("", ""), "b.gov.au": ("gov.au", "b.gov.au"),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", suffix_of(F.col("host")), domain_of(F.col("host"))).collect()} == want


def plain_shares(counts: dict[str, tuple[int, int]], parents: list[dict[str, str]]) -> dict[str, float]:
    """Posterior shares of hosts from their (good, seen); ``parents`` name each host's domain and suffix."""
    good, seen = (sum(c[i] for c in counts.values()) for i in (0, 1))
    above = defaultdict(lambda: (good + 1) / (seen + 2))
    for names in (parents[1], parents[0], {h: h for h in counts}):
        own, over = defaultdict(lambda: [0, 0]), {}
        for host, (g, n) in counts.items():
            own[names[host]][0] += g
            own[names[host]][1] += n
            over[names[host]] = above[host]
        known = [(g, n, over[k]) for k, (g, n) in own.items() if n > 1]
        total = sum(n for _, n, _ in known)
        binomial = sum(n * m * (1 - m) for _, n, m in known)
        excess = sum(n * (g / n - m) ** 2 for g, n, m in known) * total / binomial - len(known)
        strength = min(max((total - len(known)) / excess - 1, 1), 1000) if excess > 0 else 1000
        share = {k: (g + strength * over[k]) / (n + strength) for k, (g, n) in own.items()}
        above = {host: share[names[host]] for host in counts}
    return above


def test_shares_equal_a_plain_calculation(spark):
    counts = {
        "a.x.co.uk": (9, 10), "b.x.co.uk": (30, 31), "new.x.co.uk": (0, 0), "a.y.co.uk": (1, 20), "new.y.co.uk": (0, 0),
        "z.org": (5, 9), "a.w.org": (40, 41), "new.v.org": (0, 0), "new.xyz": (0, 0), "y.com": (2, 30),
    }
    rows = [(h, i < good) for h, (good, seen) in counts.items() for i in range(seen)] + [(h, None) for h in counts]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    domains = {h: ".".join(h.split(".")[-3 if h.endswith("co.uk") else -2:]) for h in counts}
    suffixes = {h: "co.uk" if h.endswith("co.uk") else h.split(".")[-1] for h in counts}
    assert {h: r.share for h, r in got.items()} == pytest.approx(plain_shares(counts, [domains, suffixes]))
    assert got["new.y.co.uk"].share < got["new.x.co.uk"].share
    assert all(r.low < r.share < r.high for r in got.values())


def test_labels_of_documents_outweigh_path_rules(spark, tmp_path):
    # Invented pages: a rule blocks the Spanish ones of a host whose documents are good; another host's are bad.
    urls = [f"http://fine.net/es/{i}" for i in range(40)] + [f"http://fine.net/en/{i}.html?x=1" for i in range(40, 80)]
    urls += [f"http://poor.org/en/{i}/#top" for i in range(80, 160)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i, int(i < 80), 0) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: r.verdict for r in judged_urls_job(spark, str(tmp_path)).collect()}
    assert got == {i: "allow" if 40 <= i < 80 else "block" for i in range(160)}


def test_pages_without_a_labelled_document_have_no_outcome(spark):
    urls = [None, "", "http://a.org", "http://a.org/7x", "http://a.org/x7", "http://a.org/8", "http://a.org/" + "9" * 30, "http://a.org/7?8"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    labels = spark.createDataFrame([(7, 1), (9, 0), (None, 1)], "doc_id long, quality int")
    assert [tuple(r) for r in labelled_outcomes(pages, labels).collect()] == [("a.org", True)]
