"""Page extraction: hand-worked pages, selector scopes, and a render-then-extract round trip."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lorekeep.functions import markup as mk
from lorekeep.functions.html import parse_page, resolve
from lorekeep.functions.markup import clean_markup
from lorekeep.operators import crawl as cr
from lorekeep.plans import page_jobs as pj

# A spell page made up for the test, in the wiki's layout.
AMBER = (
    '<h1>Amber <i>Signal</i></h1>\n'
    '<div class="wide article-content">\n'
    '<p><b>Level</b> <a href="/c/bard">bard</a> 1, sorcerer/ wizard 2</p>\n'
    '<p><b>Components</b> V, F (a Brass bell)</p>\n'
    '<p><b>Spell Resistance</b> no</p>\n'
    '</div>'
)


def test_headings_and_markup_of_sample_page():
    page = parse_page(AMBER, "https://www.grimoire.test/magic/all-spells/a/amber/")
    assert page["headings"] == ["Amber ", "Signal"]
    assert page["markup"] == ('<p><b>Level</b> <a href="/c/bard">bard</a> 1, sorcerer/ wizard 2</p>'
                              '<p><b>Components</b> V, F (a Brass bell)</p><p><b>Spell Resistance</b> no</p>')
    assert [link["target"] for link in page["links"]] == ["https://www.grimoire.test/c/bard"]


def test_pages_reach_the_parser_about_a_megabyte_at_a_time(spark, monkeypatch):
    @F.pandas_udf("long")
    def sent_together(html: pd.Series) -> pd.Series:
        return pd.Series([html.str.len().sum()] * len(html))

    monkeypatch.setattr(cr, "parse_pages", lambda html, url, parts: sent_together(html))
    # Bodies of 20,000 letters, made up for the test: 6 MB in one partition.
    pages = spark.range(0, 300, 1, 1).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), 20_000).alias("html"))
    assert cr.parsed(pages, ["texts"]).agg(F.max("p")).first()[0] < 1_200_000


def test_implicit_closes_and_entities():
    html = ('<div class="article-content">x<p>one &amp; <b>two<p>three</div>'
            '<h1>A&eacute;<h2>B</h2></h1><h1> </h1>')
    page = parse_page(html)
    assert page["markup"] == "<p>one &amp; <b>two<p>three"
    assert page["headings"] == ["Aé", " "]
    assert parse_page("<p>no container</p>")["markup"] is None
    assert parse_page('<div class="article-content">only text</div>')["markup"] == ""


def test_crlf_is_normalised_in_text_but_not_in_markup():
    html = '<h1>Line\r\nTwo</h1><div class="article-content"><p>a=\r\nb</p></div>'
    page = parse_page(html)
    assert page["headings"] == ["Line\nTwo"]
    assert page["markup"] == "<p>a=\r\nb</p>"


def test_link_scopes():
    html = ('<table><tr><td class="text"><a href="/s/1">S1</a></td><td class="text"><a href="/c">c</a></td></tr>'
            '<tr><td>plain</td><td class="text extra"><a href="/s/2#top">S2</a><b><a href="/deep">d</a></b></td></tr>'
            '</table>'
            '<article><table><thead><tr><td><a href="/head">h</a></td></tr></thead>'
            '<tr><td><a href="/m/1">M1</a></td><td><a href="/m/2">M2</a></td></tr></table></article>'
            '<a name="no-href">x</a><a href="https://elsewhere.test/">off</a>')
    page = parse_page(html, "https://www.grimoire.test/magic/spell-lists/1/")
    by_scope = {}
    for link in page["links"]:
        by_scope.setdefault(link["scope"], []).append((link["pos"], link["href"]))
    assert by_scope["list"] == [(1, "/s/1"), (2, "/s/2#top")]
    assert by_scope["article"] == [(1, "/m/1"), (2, "/m/2")]
    assert [h for _, h in by_scope["all"]] == ["/s/1", "/c", "/s/2#top", "/deep", "/head", "/m/1", "/m/2",
                                               "https://elsewhere.test/"]


def test_spell_terms_use_class_tokens():
    html = ('<p><a class="spell" href="/a">Heal</a>, <a class="spell sla" href="/b">heal</a>, '
            '<a class="spells" href="/c">Not</a>, <a class="spell" href="/d">cure  minor wounds</a>'
            '<a class="spell" href="/e">Heal</a></p>')
    assert parse_page(html)["terms"] == ["Heal", "cure  minor wounds", "heal"]


def fields_of(spark, markup: str):
    df = spark.createDataFrame([(markup,)], "markup string")
    clean = mk.clean_markup(F.col("markup"))
    flat = mk.flatten_markup(clean)
    row = df.select(clean.alias("clean"), flat.alias("flat"),
                    mk.level_text(flat).alias("level"), mk.components_text(clean).alias("components"),
                    mk.resistance_first_line(clean).alias("resistance"),
                    mk.resistance_anywhere(clean).alias("SR")).first()
    return row


def test_clean_and_labelled_fields(spark):
    row = fields_of(spark, '<p><b>Level</b> <A HREF="/x">bard</a> 1,  \n  <abbr>x</abbr></p>=\r\n<p>'
                           '<b>Level</b> cleric 3</p><b>Component</b>: V<b>Components</b> S'
                           '\n<b>Spell Resistance</b> yes')
    assert row.clean == '<p><b>Level</b> bard 1, \n <abbr>x</abbr></p>=\r\n<p><b>Level</b> cleric 3</p>' \
                        '<b>Component</b>: V<b>Components</b> S\n<b>Spell Resistance</b> yes'
    assert row.flat.startswith("<p><b>Level</b> bard 1,  <abbr>x</abbr></p><p>")
    assert row.level == " cleric 3"
    assert row.components == " V"
    assert row.resistance is None and row.SR == "yes"
    empty = fields_of(spark, "<p><b>Components</b><i>none</i></p>")
    assert empty.components == "" and empty.level is None and empty.SR == ""


def test_level_maps_and_codes(spark):
    df = spark.createDataFrame([(" bard 1, sorcerer/ wizard 2",), ("bard 1, bard 3",), ("none here",), (None,),
                                ("sorcerer/wizard  4; Cleric 2",)], "t string")
    got = [r[0] for r in df.select(mk.parse_levels(F.col("t"))).collect()]
    assert got == [{"bard": "1", "sorcerer/ wizard": "2"}, {"bard": "3"}, {}, None,
                   {"sorcerer/wizard ": "4", "Cleric": "2"}]
    codes = spark.createDataFrame([("V, M/DF",), ("M (Tin/Lead)",), ("F (a Brass bell)",), ("",), (None,),
                                   (" V, S, M (see text), DF",)], "t string")
    got = [r[0] for r in codes.select(mk.parse_codes(F.col("t"))).collect()]
    assert got == [["V", "M", "DF"], ["M", "T", "L"], ["F"], [], None, ["V", "S", "M", "DF"]]


def test_validation_order(spark):
    rows = [(None, None, None), ("A", None, None), ("A", "x", None), ("A", "x", ""), ("A", "x", "no code")]
    df = spark.createDataFrame(rows, "first string, level string, components string")
    status, reason = mk.validate_record(F.col("first"), F.col("level"), F.col("components"))
    got = [tuple(r) for r in df.select(status, reason).collect()]
    assert got == [("rejected", "no heading"), ("rejected", "no level label"),
                   ("rejected", "no components label"), ("warning", "empty components"), ("ok", None)]


def test_frontier_domain_rules(spark):
    links = spark.createDataFrame(
        [("https://example.org/list", t) for t in ["https://example.org/a", "https://example.org/a#top",
                                                   "https://m.example.org/b", "https://badexample.org/c",
                                                   "ftp://example.org/d", "http://[bad/"]],
        "url string, target string")
    got = {r.url for r in cr.link_frontier(links, "example.org").collect()}
    assert got == {"https://example.org/a", "https://m.example.org/b"}


PAGE_DDL = "page_id bigint, url string, spider string, fetched_at timestamp_ntz, status int, html string"


def render(name, levels, codes, sr, crlf=False):
    """A spell page in the wiki's layout; made up for the test."""
    level = ", ".join(f'<a href="/c/{k}">{k}</a> {v}' if i == 0 else f"{k} {v}" for i, (k, v) in enumerate(levels))
    nl = "\r\n" if crlf else "\n"
    return (f"<html><body><h1>{name}</h1>{nl}<div class=\"wide article-content\">{nl}"
            f"<p><b>School</b> evocation; <b>Level</b> {level}</p><p><b>Components</b> {codes}</p>"
            f"<p><b>Saving Throw</b> none; <b>Spell Resistance</b> {sr}</p></div></body></html>")


def test_records_round_trip_through_pages(spark, tmp_path):
    t = datetime.datetime(2026, 3, 1)
    url = "https://www.grimoire.test/magic/all-spells/"
    rows = [
        (1, url + "a/", "spell", t, 200, render("Ash &amp; Oak", [("sorcerer/wizard", "0")], "V", "no")),
        (2, url + "b/", "spell", t, 200, render("Birch ", [("cleric", "1"), ("sorcerer / wizard", "4")],
                                                 "V, M/DF", "yes (harmless)", crlf=True)),
        (3, url + "c/", "spell", t, 200, "<h1>Cedar</h1><div class='article-content'><p>no labels</p></div>"),
        (4, url + "c/", "spell", t - datetime.timedelta(days=1), 200, render("Old", [("bard", "2")], "S", "no")),
        (5, url + "d/", "spell", t + datetime.timedelta(days=1), 404, "missing"),
        (6, url + "d/", "spell", t, 200, render("Dusk", [("bard", "2")], "F (a Brass bell)", " no ")),
        (6, url + "d/", "spell", t, 200, render("Dusk", [("bard", "2")], "F (a Brass bell)", " no ")),
    ]
    pages = spark.createDataFrame(rows, PAGE_DDL)
    base = str(tmp_path)
    pages.write.parquet(f"{base}/crawled_pages.parquet")
    got = {r.url: r for r in pj.spell_records(spark, base).collect()}
    assert set(got) == {url + "a/", url + "b/", url + "c/", url + "d/"}
    assert got[url + "a/"].name == "Ash & Oak" and got[url + "a/"].levels == {"sorcerer/wizard": "0"}
    assert got[url + "b/"].levels == {"cleric": "1", "sorcerer / wizard": "4"}
    assert got[url + "b/"].components == ["V", "M", "DF"] and got[url + "b/"].SR == "yes (harmless)"
    assert got[url + "c/"].status == "rejected" and got[url + "c/"].reason == "no level label"
    assert got[url + "d/"].components == ["F"] and got[url + "d/"].SR == "no"
    flagship = {r.url for r in pj.pages_to_castable_spells(spark, base).collect()}
    assert flagship == {url + "a/"}


def test_attribute_references_follow_html5_rules():
    html = ('<a href="/x?a=1&notify=2&amp;b=3&copy;&copy=4&lt5">t &notify</a><a href="/w?&lt;x&gt">w</a>'
            "<a href='/y?q=&quot;z&quot;'>u</a><a href=/z#top>v</a>")
    page = parse_page(html, "https://www.grimoire.test/list/")
    hrefs = [link["href"] for link in page["links"] if link["scope"] == "all"]
    assert hrefs == ["/x?a=1&notify=2&b=3©&copy=4&lt5", "/w?<x>", '/y?q="z"', "/z#top"]
    assert [link["target"] for link in page["links"]][-1] == "https://www.grimoire.test/z#top"


def test_crawl_status_report_matches_duckdb(spark, sf001, odd):
    from tests.oracle import assert_same_bag, duckdb_rows
    for base in (sf001, odd):
        assert_same_bag(pj.crawl_status_report(spark, base), duckdb_rows(base, pj.CRAWL_STATUS_REPORT_SQL))


def test_parser_survives_tag_soup():
    import random
    pieces = ['<a href="/x">', "</a>", '<td class="text">', "</td>", "<tr>", "</tr>", "<table>", "</table>",
              "<tbody>", "<article>", "</article>", "<h1>", "</h1>", "<p>", "</p>",
              '<div class="article-content">', "</div>", "<b>Level</b>", "text ", "&amp;", "&#99999999;", "<br/>",
              "<!--", "<![CDATA[x]]>", "<script>a < b</script>", "<", ">", "</", '"', "\r\n", "=\r\n",
              '<a class="spell" href="http://[bad">', "<li>", "</body>", "\x00", "é", '<A HREF="/Y">']
    rnd = random.Random(3)
    for _ in range(2000):
        html = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 40)))
        page = parse_page(html, "https://www.grimoire.test/a/b/")
        assert all(link["pos"] >= 1 for link in page["links"])


def test_container_tag_and_class_are_parameters():
    html = '<section class="stats"><p>a</p><br><p>b</p></section><div class="stats"><p>c</p></div>'
    assert parse_page(html, container_class="stats", container_tag="section")["markup"] == "<p>a</p><br><p>b</p>"
    assert parse_page(html, container_class="stats")["markup"] == "<p>c</p>"


def test_crawled_link_pagerank_matches_python(spark, sf001):
    from urllib.parse import urlsplit

    import duckdb
    rows = duckdb.connect().execute(
        f"select page_id, url, fetched_at, html from read_parquet('{sf001}/crawled_pages.parquet') "
        f"where status = 200 and html is not null").fetchall()
    latest = {}
    for page_id, url, fetched_at, html in rows:
        if url not in latest or (fetched_at, page_id) > latest[url][:2]:
            latest[url] = (fetched_at, page_id, html)
    edges = {}
    for url, (_, _, html) in latest.items():
        out = []
        for link in parse_page(html, url)["links"]:
            target = link["target"]
            if link["scope"] != "all" or target is None:
                continue
            target = target.split("#", 1)[0]
            parts = urlsplit(target)
            if parts.scheme.lower() in ("http", "https") and (parts.hostname or "") == "www.grimoire.test":
                out.append(target)
        edges[url] = out
    rank = {u: 1.0 for u in latest}
    for _ in range(20):
        total = {}
        for u, out in edges.items():
            for v in out:
                total[v] = total.get(v, 0.0) + rank[u] / len(out)
        rank = {v: (0.15 if v in latest else 0.0) + 0.85 * total.get(v, 0.0) for v in set(latest) | set(total)}
    got = dict(pj.crawled_link_pagerank(spark, sf001).collect())
    assert set(got) == set(rank)
    assert max(abs(got[k] - rank[k]) / rank[k] for k in rank) < 1e-9


def test_references_keep_empty_queries_and_fragments():
    base = "https://w.test/p/q?old=1#top"
    assert [resolve(base, href) for href in ("#", "/a#", "/a?", "?", "?n=2#x", "r", "")] == [
        "https://w.test/p/q?old=1#", "https://w.test/a#", "https://w.test/a?", "https://w.test/p/q?",
        "https://w.test/p/q?n=2#x", "https://w.test/p/r", "https://w.test/p/q?old=1"]


def test_an_ignored_end_tag_does_not_split_a_text_node():
    assert parse_page("<h1>Dire </b>Rat</h1>")["headings"] == ["Dire Rat"]


def test_link_tags_with_quoted_angle_brackets_go_whole(spark):
    # Made-up markup.
    df = spark.createDataFrame([('<a title="x > y" href="/q">bard</a> it\'s <a href=it\'s>b</a> <abbr>c</abbr>',)], "m string")
    assert df.select(clean_markup(F.col("m"))).first()[0] == "bard it's b <abbr>c</abbr>"


def test_levels_by_source_count_merged_rows(spark, odd):
    want = {}
    for r in pj.catalog_merge_recrawl(spark, odd).collect():
        for level in {v for k, v in (r.levels or {}).items() if k.replace(" ", "") == "sorcerer/wizard" and v is not None}:
            key = (r.source_url, level, r.origin)
            want[key] = want.get(key, 0) + 1
    got = {(r.source_url, r.level, r.origin): r.spells for r in pj.spell_level_by_source(spark, odd).collect()}
    assert got == want and len(got) > 0


@pytest.mark.parametrize(("html", "nodes"), [
    ("<h1>Dire <td>Rat</h1>", ["Dire Rat"]), ("<h1>Dire <tbody>R<col>at</h1>", ["Dire Rat"]), ("<h1>Dire <b>Rat</b></h1>", ["Dire ", "Rat"]),
    ("<h1>Dire<br>Rat</h1>", ["Dire", "Rat"]), ("<h1>Dire </i>Rat</h1>", ["Dire Rat"])])
def test_ignored_tags_leave_text_whole(html, nodes):
    assert parse_page(html)["headings"] == nodes


def test_pages_reach_the_parser_a_few_at_a_time(spark):
    pages = spark.range(0, 2000, 1, 1).select(F.col("id").alias("page_id"), F.lit("https://a.test/").alias("url"),
                                              F.repeat(F.lit("x"), 10_000).alias("html"))

    @F.pandas_udf("long")
    def rows_at_once(html: pd.Series) -> pd.Series:
        return pd.Series([len(html)] * len(html))

    cr.parsed(pages, ["links"])
    assert pages.agg(F.max(rows_at_once("html"))).first()[0] * 10_000 < 2_000_000
