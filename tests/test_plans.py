"""Plan shape: Python only for HTML parsing, one parse per page, no nested loops on grid joins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lorekeep.operators import graph as g
from lorekeep.operators import spatial as sp
from lorekeep.plans import catalog_jobs, combat_jobs, graph_jobs, index_jobs, page_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [catalog_jobs.castable_spells, catalog_jobs.spell_level_histogram,
                                 index_jobs.monster_max_spell_level, combat_jobs.net_round_deltas,
                                 combat_jobs.nearest_foes, graph_jobs.damped_rank_step])
def test_no_python_outside_parsing(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "Python" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [page_jobs.page_links, page_jobs.spell_record_validation,
                                 page_jobs.pages_to_castable_spells, page_jobs.crawl_frontier])
def test_one_parse_per_page(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_net_deltas_aggregate_by_hash(spark, sf001):
    plan = plan_of(combat_jobs.net_round_deltas(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_grid_join_has_no_nested_loop(spark):
    df = spark.createDataFrame([(i, i % 7, (i * 13) % 50, (i * 29) % 50, 3, 9) for i in range(200)],
                               "id bigint, grp int, x int, y int, near int, far int")
    pairs = sp.neighbourhood_pairs(df, df, 5, 1, group=["grp"])
    plan = plan_of(pairs)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_fixed_point_within_tolerance_of_exact_solution(spark, sf001):
    import duckdb
    rows = duckdb.connect().execute(
        f"select src, neighbours from read_parquet('{sf001}/link_lists.parquet')").fetchall()
    ids = sorted({s for s, _ in rows} | {d for _, nb in rows if nb for d in nb})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    base = np.zeros(n)
    for s, nb in rows:
        base[pos[s]] = 0.15
        for d in nb or []:
            m[pos[d], pos[s]] += 1.0 / len(nb)
    # Sources' ranks solve r = base + 0.85 M r; pages without out-links send nothing.
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, base)
    got = dict(graph_jobs.pagerank_until_stable(spark, sf001).collect())
    assert set(got) == set(ids)
    worst = max(abs(got[v] - exact[pos[v]]) / exact[pos[v]] for v in ids)
    assert worst < 1e-6
