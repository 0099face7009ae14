"""Islands of pages, companions of terms and fates of failed fetches."""

from __future__ import annotations

from lorekeep.operators.companions import companions
from lorekeep.operators.crawl import failed_fetches
from lorekeep.operators.islands import link_islands
from lorekeep.plans import graph_jobs, index_jobs, page_jobs
from tests.oracle import assert_same_bag, duckdb_rows


def islands_by_union(pages, links):
    root = {page: page for pair in links for page in pair} | {page: page for page in pages}

    def find(page):
        while root[page] != page:
            root[page] = page = root[root[page]]
        return page

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    size = {}
    for page in root:
        size[find(page)] = size.get(find(page), 0) + 1
    return {(page, find(page), size[find(page)]) for page in root}


def found_islands(spark, pages, links):
    got = link_islands(spark.createDataFrame([(p,) for p in pages], "id string"), spark.createDataFrame(links, "src string, dst string"))
    return [tuple(row) for row in got.collect()]


def test_long_chains_and_large_hubs(spark):
    order = [(i * 7919) % 1000 for i in range(1001)]
    chain = [(f"c{a}", f"c{b}") if a % 2 else (f"c{b}", f"c{a}") for a, b in zip(order[:999], order[1:1000], strict=True)]
    hub = [("hub", f"h{i}") for i in range(10_000)]
    rows = found_islands(spark, ["alone"], chain + hub)
    assert len(rows) == len(set(rows)) == 11_002
    assert set(rows) == islands_by_union(["alone"], chain + hub)


def test_repeated_links_and_links_to_the_page_itself(spark):
    links = [("b", "a"), ("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, "e")]
    assert sorted(found_islands(spark, ["f"], links)) == [
        ("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1)]
    assert found_islands(spark, [], []) == []


def test_islands_of_the_link_table(spark, sf001, odd):
    for base in (sf001, odd):
        rows = duckdb_rows(base, "SELECT src, neighbours FROM link_lists", ["link_lists"])
        links = [(src, page) for src, pages in rows for page in pages or [] if page is not None]
        assert {tuple(row) for row in graph_jobs.link_islands(spark, base).collect()} == islands_by_union([src for src, _ in rows], links)


def test_companions(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_bag(index_jobs.spell_companions(spark, base), duckdb_rows(base, index_jobs.SPELL_COMPANIONS_SQL), digits=12)
    listed = spark.createDataFrame([("p", t) for t in "abcabb"] + [("q", "a"), ("q", "d"), ("r", "e"), ("r", None), (None, "e")],
                                   "url string, term string")
    got = {tuple(row) for row in companions(listed, k=2).collect()}
    assert got == {("a", "b", 1, 0.5, 1), ("a", "c", 1, 0.5, 2), ("b", "c", 1, 1.0, 1), ("b", "a", 1, 0.5, 2),
                   ("c", "b", 1, 1.0, 1), ("c", "a", 1, 0.5, 2), ("d", "a", 1, 0.5, 1)}


def test_failed_fetches(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_bag(page_jobs.failed_fetch_retries(spark, base), duckdb_rows(base, page_jobs.FAILED_FETCH_RETRIES_SQL))
    # Page a fails twice at one time, recovers and fails for good; copies of a row count once.
    rows = [(1, "a", 503, 1, None), (2, "a", 500, 1, None), (2, "a", 500, 1, None), (3, "a", 200, 5, "x"), (4, "a", 200, 7, "x"),
            (5, "a", 200, 8, None), (6, "b", 404, 2, "x"), (7, "b", 200, 1, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, status int, fetched_at int, html string")
    got = {(r.page_id, r.retry_id, r.recovered_at) for r in failed_fetches(pages).collect()}
    assert got == {(1, 2, 5), (2, 3, 5), (5, None, None), (6, None, None)}
    plan = failed_fetches(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert "html" not in plan[:plan.index("isnotnull(html")]


def test_monsters_to_castable_spells(spark, sf001):
    castable = {" ".join(r.name.split()).lower() for r in page_jobs.pages_to_castable_spells(spark, sf001).collect()}
    want = {}
    for row in page_jobs.monster_pages_to_tags(spark, sf001).collect():
        spells = sorted({" ".join(s.split()).lower() for s in row.spells or []} & castable)
        if spells:
            want[row.url] = (row.name, spells)
    got = page_jobs.monsters_to_castable_spells(spark, sf001).collect()
    assert want and {r.url: (r.name, r.spells) for r in got} == want and len(got) == len(want)
