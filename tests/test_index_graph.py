"""Index and link-graph jobs against DuckDB, plus hand-worked graph cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lorekeep.operators import graph as g
from lorekeep.operators import index as ix
from lorekeep.plans import graph_jobs as gj
from lorekeep.plans import index_jobs as ij
from tests.oracle import assert_same_bag, duckdb_rows

CASES = [
    (ij.spell_postings, ij.SPELL_POSTINGS_SQL),
    (ij.spell_index_build, ij.SPELL_INDEX_BUILD_SQL),
    (ij.spell_keyword_search, ij.SPELL_KEYWORD_SEARCH_SQL),
    (ij.spell_term_lookup, ij.SPELL_TERM_LOOKUP_SQL),
    (ij.index_text_lines, ij.INDEX_TEXT_LINES_SQL),
    (ij.spell_popularity, ij.SPELL_POPULARITY_SQL),
    (ij.keyword_monsters, ij.KEYWORD_MONSTERS_SQL),
    (ij.monster_max_spell_level, ij.MONSTER_MAX_SPELL_LEVEL_SQL),
    (gj.link_edges, gj.LINK_EDGES_SQL),
    (gj.rank_contributions, gj.RANK_CONTRIBUTIONS_SQL),
    (gj.incoming_rank_totals, gj.INCOMING_RANK_TOTALS_SQL),
    (gj.damped_rank_step, gj.DAMPED_RANK_STEP_SQL),
    (gj.approx_top_linked_pages, gj.APPROX_TOP_LINKED_PAGES_SQL),
    (gj.link_hop_counts, gj.LINK_HOP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_bag(job(spark, base), duckdb_rows(base, sql))


def tagged(spark):
    # Monster records made up for the test.
    rows = [(["Dire Rat"], ["heal", "blur"], "u1"), (["Rat"], ["heal", "cure light wounds"], "u2"),
            (["Owl", "Elder"], ["cure poison"], "u3"), (["Moth"], ["Heal"], "u4"), (["Slug"], [], "u5"),
            (None, ["heal"], "u6")]
    return spark.createDataFrame(rows, "name array<string>, spells array<string>, url string")


def test_small_index(spark):
    postings = ix.explode_postings(tagged(spark))
    assert postings.count() == 7
    index = {r.term: r.names for r in ix.inverted_index(postings).collect()}
    assert len(index) == 5 and index["heal"] == ["Dire Rat", "Rat"]
    found = {r.term for r in ix.keyword_search(ix.inverted_index(postings)).collect()}
    assert found == {"heal", "cure light wounds"}


def four_pages(spark):
    return spark.createDataFrame([("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", ["C"])],
                                 "src string, neighbours array<string>")


def test_pagerank_hand_worked(spark, tmp_path):
    links = four_pages(spark)
    edges = g.adjacency_edges(links)
    sources = links.select(F.col("src").alias("id"))
    trace = {(r.iteration, r.id): r.rank for r in
             g.pagerank_trace(edges, sources, str(tmp_path / "trace"), iterations=20).collect()}
    assert trace[(1, "A")] == pytest.approx(1.0) and trace[(1, "B")] == pytest.approx(0.575)
    assert trace[(1, "C")] == pytest.approx(2.275) and trace[(1, "D")] == pytest.approx(0.15)
    assert trace[(2, "A")] == pytest.approx(2.08375) and trace[(2, "C")] == pytest.approx(1.19125)
    for r in range(1, 21):
        assert sum(v for (i, _), v in trace.items() if i == r) == pytest.approx(4.0)
    final = dict(g.pagerank(edges, sources, str(tmp_path / "final")).collect())
    assert final["A"] == pytest.approx(1.4901, abs=1e-3) and final["C"] == pytest.approx(1.5766, abs=1e-3)
    stable, rounds, converged = g.pagerank_until_stable(edges, sources)
    stable = dict(stable.collect())
    assert converged and stable["B"] == pytest.approx(0.7833, abs=1e-4)


def test_fixed_point_is_reached_in_few_rounds(spark):
    # A hub and its spokes, made up for the test: single rounds come closer by 15 percent each, so 1e-9 takes over 100.
    links = spark.createDataFrame([("hub", [f"p{i}" for i in range(9)] + ["leaf"])] + [(f"p{i}", ["hub"]) for i in range(9)],
                                  "src string, neighbours array<string>")
    found, rounds, converged = g.pagerank_until_stable(g.adjacency_edges(links), links.select(F.col("src").alias("id")), tolerance=1e-9)
    # hub = 0.15 + 0.85 * 9 * p and p = 0.15 + 0.85 * hub / 10
    hub = (0.15 + 0.85 * 9 * 0.15) / (1 - 0.85 * 9 * 0.085)
    want = {"hub": hub, "leaf": 0.085 * hub} | {f"p{i}": 0.15 + 0.085 * hub for i in range(9)}
    assert converged and rounds <= 30
    assert dict(found.collect()) == pytest.approx(want, rel=1e-8)


def test_pagerank_resumes_from_saved_round(spark, tmp_path):
    links = four_pages(spark)
    edges = g.adjacency_edges(links)
    sources = links.select(F.col("src").alias("id"))
    state = str(tmp_path / "rounds")
    for _ in g.pagerank_rounds(edges, sources, state, iterations=7, save_every=1):
        pass
    resumed = dict(g.pagerank(edges, sources, state, iterations=20).collect())
    fresh = dict(g.pagerank(edges, sources, str(tmp_path / "fresh"), iterations=20).collect())
    assert resumed == pytest.approx(fresh)


def test_rounds_exchange_numbers_and_never_sort_the_links(spark, tmp_path):
    links = four_pages(spark)
    edges, sources = g.adjacency_edges(links), links.select(F.col("src").alias("id"))
    pages = g._numbered_pages(edges, sources, str(tmp_path / "pages"))
    with g.fixed_partitioning(spark):
        prepared = g._prepare(edges, pages)
        ranks = g._round(prepared, g._start(sources, pages), g.BASE, g.DAMPING)
        assert dict(ranks.dtypes)["page"] == "bigint"
        plan = ranks._jdf.queryExecution().executedPlan().toString()
        prepared.unpersist()
    before_links = plan[plan.index("SortMergeJoin"):plan.index("InMemoryTableScan")]
    assert "Sort [" not in before_links and "Exchange" not in before_links


def test_single_edge_rounds(spark, tmp_path):
    links = spark.createDataFrame([("A", ["B"])], "src string, neighbours array<string>")
    trace = {(r.iteration, r.id): r.rank for r in g.pagerank_trace(
        g.adjacency_edges(links), links.select(F.col("src").alias("id")), str(tmp_path / "t"), 2).collect()}
    assert trace[(1, "A")] == pytest.approx(0.15) and trace[(1, "B")] == pytest.approx(0.85)
    assert trace[(2, "B")] == pytest.approx(0.1275)


def test_hop_counts_hand_worked(spark, tmp_path):
    links = four_pages(spark)
    hops, converged = g.hop_counts(g.adjacency_edges(links), "D", str(tmp_path / "hops"))
    assert converged and dict(hops.collect()) == {"D": 0, "C": 1, "A": 2, "B": 3}
    _, converged = g.hop_counts(g.adjacency_edges(links), "D", str(tmp_path / "hops2"), max_rounds=2)
    assert not converged


def test_link_pagerank_matches_python_loop(spark, sf001):
    import duckdb
    rows = duckdb.connect().execute(
        f"select src, neighbours from read_parquet('{sf001}/link_lists.parquet')").fetchall()
    srcs = {s for s, _ in rows}
    rank = {s: 1.0 for s in srcs}
    for _ in range(20):
        total = {}
        for s, nb in rows:
            if nb:
                for d in nb:
                    total[d] = total.get(d, 0.0) + rank[s] / len(nb)
        rank = {v: (0.15 if v in srcs else 0.0) + 0.85 * total.get(v, 0.0) for v in srcs | set(total)}
    got = dict(gj.link_pagerank(spark, sf001).collect())
    assert set(got) == set(rank)
    assert max(abs(got[k] - rank[k]) / rank[k] for k in rank) < 1e-9
    top = gj.pagerank_top_pages(spark, sf001).orderBy("rank_no").collect()
    want = sorted(rank.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [r.id for r in top] == [k for k, _ in want]
    stable = dict(gj.pagerank_until_stable(spark, sf001).collect())
    assert set(stable) == set(rank)


def test_replaced_input_starts_fresh_rounds(spark, tmp_path):
    base = str(tmp_path)
    first = spark.createDataFrame([("A", ["B"]), ("B", ["A"])], "src string, neighbours array<string>")
    first.write.parquet(f"{base}/link_lists.parquet")
    before = dict(gj.link_pagerank(spark, base).collect())
    second = spark.createDataFrame([("A", ["B"]), ("B", [])], "src string, neighbours array<string>")
    second.write.mode("overwrite").parquet(f"{base}/link_lists.parquet")
    after = dict(gj.link_pagerank(spark, base).collect())
    assert before["A"] == pytest.approx(1.0) and after["A"] == pytest.approx(0.15)


def test_hop_counts_resume_after_a_stop(spark, sf001, tmp_path):
    edges = gj._edges(spark, sf001)
    state = str(tmp_path / "hops")
    _, done = g.hop_counts(edges, gj.HOME_PAGE, state, max_rounds=2)
    assert not done
    resumed, done = g.hop_counts(edges, gj.HOME_PAGE, state)
    fresh, _ = g.hop_counts(edges, gj.HOME_PAGE, str(tmp_path / "fresh"))
    assert done and dict(resumed.collect()) == dict(fresh.collect())


def test_earlier_results_stay_readable_after_reruns(spark, sf001):
    first = ij.spell_index_build(spark, sf001)
    again = ij.spell_index_build(spark, sf001)
    ranks = gj.link_pagerank(spark, sf001)
    gj.pagerank_top_pages(spark, sf001).collect()
    assert first.count() == again.count() > 0
    assert ranks.count() > 0
