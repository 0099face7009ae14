"""Generic message passing: hop counts by rounds equal the dedicated breadth-first job."""

from __future__ import annotations

from pyspark.sql import functions as F

from lorekeep.operators import graph as g
from lorekeep.operators.iterate import iterate_messages
from lorekeep.plans import graph_jobs as gj
from lorekeep.sources.tables import format_rows, inline_table, sql_view


def hops_by_messages(spark, edges, start, max_rounds=1000):
    links = edges.select("src", "dst").distinct()
    state = spark.createDataFrame([(start, 0)], "id string, hops int")

    def send(cur, r):
        frontier = cur.where(F.col("hops") == r - 1).select(F.col("id").alias("src"))
        reached = links.join(frontier, "src").select(F.col("dst").alias("id"))
        return reached.join(cur.select("id"), "id", "left_anti")

    def combine(messages):
        return messages.distinct()

    def update(cur, combined, r):
        return cur.unionByName(combined.withColumn("hops", F.lit(r)))

    return iterate_messages(state, send, combine, update, max_rounds)


def test_messages_equal_breadth_first(spark, sf001, tmp_path):
    edges = gj._edges(spark, sf001)
    state, rounds, converged = hops_by_messages(spark, edges, gj.HOME_PAGE)
    want, _ = g.hop_counts(edges, gj.HOME_PAGE, str(tmp_path / "hops"))
    assert converged and dict(state.collect()) == dict(want.collect())


def test_max_rounds_reports_no_convergence(spark):
    links = spark.createDataFrame([("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", ["C"])],
                                  "src string, neighbours array<string>")
    state, rounds, converged = hops_by_messages(spark, g.adjacency_edges(links), "D", max_rounds=2)
    assert not converged and rounds == 2 and dict(state.collect()) == {"D": 0, "C": 1, "A": 2}
    _, _, done = hops_by_messages(spark, g.adjacency_edges(links), "D")
    assert done


def test_view_and_text_helpers(spark):
    df = inline_table(spark, [("heal", 2), ("blur", 1)], "term string, n int")
    got = sql_view(df, "terms", "SELECT term FROM terms WHERE n > 1").collect()
    assert [r.term for r in got] == ["heal"]
    assert sorted(r.line for r in format_rows(df, "%s:%d", "term", "n").collect()) == ["blur:1", "heal:2"]
