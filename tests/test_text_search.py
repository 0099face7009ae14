"""The text search of spell pages against scores worked out in plain Python."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter

import pytest

from lorekeep.functions.html import parse_page
from lorekeep.plans import page_jobs as pj
from tests.test_pages import PAGE_DDL

SPELLS = "https://www.grimoire.test/magic/all-spells"
DAY = [datetime.datetime(2026, 3, n) for n in range(1, 4)]
ARTICLE = '<h1>{}</h1><p>frost</p><div class="article-content">{}</div><p>ward</p>'
PAGES = [  # made up for the test
    (1, f"{SPELLS}/a/", "spell", DAY[0], 200, ARTICLE.format("Ward", "ward ward ward")),
    (2, f"{SPELLS}/a/", "spell", DAY[1], 200, ARTICLE.format("Frost Ward", "bare <b>FRO=\r\nST</b>, frosty; frost_ward 2 wärd")),
    (2, f"{SPELLS}/a/", "spell", DAY[1], 200, ARTICLE.format("Frost Ward", "bare <b>FRO=\r\nST</b>, frosty; frost_ward 2 wärd")),
    (3, f"{SPELLS}/a/", "spell", DAY[2], 500, None),
    (4, f"{SPELLS}/b/", "spell", DAY[0], 200, '<div class="article-content"><h1>ward</h1>fro<i>st</i></div><div class="article-content">frost</div>'),
    (5, f"{SPELLS}/c/", "spell", DAY[0], 200, "<p>frost</p>"),
    (6, f"{SPELLS}/d/", "spell", DAY[0], 200, ARTICLE.format("Ash", "nothing cold")),
    (7, "https://www.grimoire.test/bestiary/monsters/x/", "monster", DAY[0], 200, ARTICLE.format("frost", "")),
]
WORDS = {"a": "frost ward bare frost frosty frost ward 2 wärd", "b": "ward fro st", "c": "", "d": "ash nothing cold"}


def scores(pages, wanted):
    counts = {url: Counter(words) for url, words in pages.items()}
    average = sum(map(len, pages.values())) / len(pages)
    found = {}
    for word in wanted:
        n = sum(word in c for c in counts.values())
        for url, c in counts.items():
            if f := c[word]:
                part = math.log(1 + (len(pages) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(pages[url]) / average)
                matched, score = found.get(url, (0, 0))
                found[url] = matched + 1, score + part
    return found


def assert_scores(rows, want):
    assert {r.url: r.matched for r in rows} == {url: matched for url, (matched, _) in want.items()}
    assert len(rows) == len(want)
    for r in rows:
        assert r.score == pytest.approx(want[r.url][1])


def test_small_site(spark, tmp_path):
    spark.createDataFrame(PAGES, PAGE_DDL).write.parquet(f"{tmp_path}/crawled_pages.parquet")
    want = scores({f"{SPELLS}/{name}/": words.split() for name, words in WORDS.items()}, ["frost", "ward"])
    assert_scores(pj.spell_text_search(spark, str(tmp_path)).collect(), want)
    assert_scores(pj.spell_text_search(spark, str(tmp_path)).collect(), want)  # answered from the stored index


def test_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/crawled_pages.parquet").where("spider = 'spell' and status = 200 and html is not null").collect()
    latest = {}
    for r in sorted((r for r in rows if "/magic/all-spells/" in r.url), key=lambda r: (r.fetched_at, r.page_id)):
        latest[r.url] = r.html.replace("=\r\n", "")
    pages = {url: [w.lower() for text in parse_page(html)["texts"] for w in re.findall(r"[^\W_]+", text)] for url, html in latest.items()}
    want = scores(pages, ["frost", "ward"])
    assert want
    assert_scores(pj.spell_text_search(spark, odd).collect(), want)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGE_DDL).write.parquet(f"{tmp_path}/crawled_pages.parquet")
    assert pj.spell_text_search(spark, str(tmp_path)).collect() == []
