"""Every page job over one small site whose results can be worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from lorekeep.plans import page_jobs as pj
from tests.oracle import assert_same_bag
from tests.test_pages import PAGE_DDL, render

SITE = "https://www.grimoire.test"
SPELLS, MONSTERS = f"{SITE}/magic/all-spells", f"{SITE}/bestiary/monsters"
DAY = [datetime.datetime(2026, 3, n) for n in range(1, 4)]


def row(*links):
    return "<tr>" + "".join(f'<td class="text"><a href="{link}">x</a></td>' for link in links) + "</tr>"


ASH = render("Ash", [("sorcerer/wizard", "0")], "V, M/DF", "no")
PAGES = [  # made up for the test
    (1, f"{SITE}/magic/spell-lists/w/", "spell", DAY[0], 200, "<table>" + row("/magic/all-spells/outdated/") + "</table>"),
    (2, f"{SITE}/magic/spell-lists/w/", "spell", DAY[1], 200,
     "<table>" + row("/magic/all-spells/ash/#top", "/second-cell/") + row("/magic/all-spells/never/") + "</table>"),
    (3, f"{SITE}/magic/spell-lists/w/", "spell", DAY[2], 500, None),
    (4, f"{SITE}/bestiary/by-cr/1/", "monster", DAY[0], 200,
     "<article><table>" + row("/bestiary/monsters/imp/", "https://elsewhere.test/") + row("../../../magic/all-spells/ash/")
     + row("/magic/all-spells/broken/") + "</table></article>"),
    (5, f"{SPELLS}/ash/", "spell", DAY[0], 200, ASH), (5, f"{SPELLS}/ash/", "spell", DAY[0], 200, ASH),
    (6, f"{SPELLS}/broken/", "spell", DAY[0], 503, None),
    (7, f"{MONSTERS}/imp/", "monster", DAY[0], 200,
     '<h1>Imp <i>Lord</i></h1><a class="spell" href="/s">Ash</a>, <a class="spell" href="/s">heal</a>, <a class="spell">Ash</a>'),
    (8, f"{SPELLS}/birch/", "spell", DAY[0], 200, '<h1>Birch</h1><div class="article-content"><p>plain\n  text</p></div>'),
]
ASH_MARKUP = ASH.split('article-content">\n')[1].split("</div>")[0]
ASH_TEXT = ASH_MARKUP.replace('<a href="/c/sorcerer/wizard">', "").replace("</a>", "")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("site"))
    spark.createDataFrame(PAGES, PAGE_DDL).write.parquet(f"{base}/crawled_pages.parquet")
    spark.createDataFrame([("Old Ash", {"bard": "1"}, ["S"], None, f"{SPELLS}/ash/"), ("Elm", {"bard": "1"}, ["V"], "no", f"{SPELLS}/elm/")],
                          "name string, levels map<string,string>, components array<string>, SR string, source_url string") \
        .write.parquet(f"{base}/spell_catalog.parquet")
    return base


WANT = {
    pj.crawl_frontier: [(f"{SPELLS}/ash/", 2), (f"{SPELLS}/never/", 1), (f"{SPELLS}/broken/", 1), (f"{MONSTERS}/imp/", 1)],
    pj.crawl_follow_links: [(5, f"{SPELLS}/ash/", DAY[0], 200), (6, f"{SPELLS}/broken/", DAY[0], 503), (7, f"{MONSTERS}/imp/", DAY[0], 200)],
    pj.dead_links: [(f"{SPELLS}/never/", 1, False), (f"{SPELLS}/broken/", 1, True)],
    pj.page_spell_terms: [(4, f"{SITE}/bestiary/by-cr/1/", []), (7, f"{MONSTERS}/imp/", ["Ash", "heal"])],
    pj.monster_pages_to_tags: [(f"{MONSTERS}/imp/", ["Imp ", "Lord"], ["Ash", "heal"])],
    pj.monster_pages_to_index: [("Ash", ["Imp ", "Lord"], "Imp  | Lord"), ("heal", ["Imp ", "Lord"], "Imp  | Lord")],
    pj.spell_level_maps: [(1, None), (2, None), (5, {"sorcerer/wizard": "0"}), (8, None)],
    pj.spell_component_codes: [(1, None), (2, None), (5, ["V", "M", "DF"]), (8, None)],
    pj.spell_record_validation: [(1, "rejected", "no heading"), (2, "rejected", "no heading"), (5, "ok", None), (8, "rejected", "no level label")],
    pj.catalog_merge_recrawl: [("Elm", {"bard": "1"}, ["V"], "no", f"{SPELLS}/elm/", "catalog"),
                               ("Ash", {"sorcerer/wizard": "0"}, ["V", "M", "DF"], "no", f"{SPELLS}/ash/", "crawl")],
}


@pytest.mark.parametrize("job", WANT, ids=lambda job: job.__name__)
def test_job(spark, site, job):
    assert_same_bag(job(spark, site), WANT[job])


def test_links_and_headings(spark, site):
    links = [tuple(r) for r in pj.page_links(spark, site).where("page_id = 2").collect()]
    cells = ["/magic/all-spells/ash/#top", "/magic/all-spells/never/"]
    every = [cells[0], "/second-cell/", cells[1]]
    assert sorted(links) == sorted([(2, "list", n, href, SITE + href) for n, href in enumerate(cells, 1)]
                                   + [(2, "all", n, href, SITE + href) for n, href in enumerate(every, 1)])
    headings = {r.page_id: r.nodes for r in pj.page_headings(spark, site).collect()}
    assert headings[7] == ["Imp ", "Lord"] and headings[5] == ["Ash"] and headings[2] == []


def test_article_texts(spark, site):
    blocks = {r.page_id: r.markup for r in pj.article_blocks(spark, site).collect()}
    assert blocks == {1: None, 2: None, 5: ASH_MARKUP, 8: "<p>plain\n  text</p>"}
    texts = {r.page_id: (r.clean, r.flat) for r in pj.article_clean_text(spark, site).collect()}
    assert texts[5] == (ASH_TEXT, ASH_TEXT) and texts[8] == ("<p>plain\n text</p>", "<p>plain text</p>")
    fields = {r.page_id: (r.level, r.components, r.resistance) for r in pj.spell_labelled_fields(spark, site).collect()}
    assert fields[5] == (" sorcerer/wizard 0", " V, M/DF", " no") and fields[8] == (None, None, None)
