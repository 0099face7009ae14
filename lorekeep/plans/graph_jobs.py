"""Jobs over the site's link graph (``link_lists``: one row per page)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import graph as g
from lorekeep.operators import islands
from lorekeep.session import output_dir
from lorekeep.plans import keep_result, result_dir
from lorekeep.sources.storage import fingerprint
from lorekeep.sources.tables import read_table, table_path

HOME_PAGE = "https://www.grimoire.test/"


def _links(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_lists")


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return g.adjacency_edges(_links(spark, base))


def _sources(spark: SparkSession, base: str) -> DataFrame:
    return _links(spark, base).select(F.col("src").alias("id"))


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges with their source's out-degree, repeats and self-links kept."""
    return _edges(spark, base)


LINK_EDGES_SQL = """
SELECT src, unnest(neighbours) AS dst, CAST(len(neighbours) AS INTEGER) AS out_degree
FROM link_lists WHERE neighbours IS NOT NULL AND len(neighbours) > 0
"""


def rank_contributions(spark: SparkSession, base: str) -> DataFrame:
    """First-round shares: start rank 1.0 split over each page's out-links."""
    ranks = _sources(spark, base).withColumn("rank", F.lit(g.START))
    return g.edge_contributions(_edges(spark, base), ranks)


RANK_CONTRIBUTIONS_SQL = """
SELECT src, unnest(neighbours) AS dst, 1.0 / len(neighbours) AS share
FROM link_lists WHERE neighbours IS NOT NULL AND len(neighbours) > 0
"""


def incoming_rank_totals(spark: SparkSession, base: str) -> DataFrame:
    """First-round share totals per receiving page."""
    return g.sum_contributions(rank_contributions(spark, base))


INCOMING_RANK_TOTALS_SQL = f"SELECT dst AS id, sum(share) AS total FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst"


def damped_rank_step(spark: SparkSession, base: str) -> DataFrame:
    """One damped update from start rank 1.0."""
    return g.damped_union(incoming_rank_totals(spark, base), _sources(spark, base))


DAMPED_RANK_STEP_SQL = f"""
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN 0.15 ELSE 0 END + 0.85 * coalesce(t.total, 0) AS rank
FROM (SELECT src AS id FROM link_lists) s FULL OUTER JOIN ({INCOMING_RANK_TOTALS_SQL}) t ON s.id = t.id
"""


def _rounds_dir(spark: SparkSession, base: str, job: str) -> str:
    """Saved rounds of one run over the current contents of the link table."""
    return output_dir(spark, job, base) + "/rounds-" + fingerprint(spark, table_path(base, "link_lists"))


def link_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Twenty rounds of unnormalised PageRank, stored as a table."""
    return keep_result(spark, result_dir(spark, "link_pagerank", base, ["link_lists"]) + "/ranks",
                       lambda: g.pagerank(_edges(spark, base), _sources(spark, base),
                                          _rounds_dir(spark, base, "link_pagerank"), iterations=20))


def pagerank_trace(spark: SparkSession, base: str) -> DataFrame:
    """Incoming total and rank of every page after each of the twenty rounds."""
    return g.pagerank_trace(_edges(spark, base), _sources(spark, base),
                            _rounds_dir(spark, base, "pagerank_trace"), iterations=20)


def pagerank_top_pages(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest-ranked pages after twenty rounds."""
    ranks = link_pagerank(spark, base)
    return g.top_ranked(ranks, "rank", "id", 20, "rank_no")


def pagerank_until_stable(spark: SparkSession, base: str) -> DataFrame:
    """PageRank run to its fixed point."""
    ranks, _, _ = g.pagerank_until_stable(_edges(spark, base), _sources(spark, base), tolerance=1e-9)
    return ranks


def link_hop_counts(spark: SparkSession, base: str) -> DataFrame:
    """Shortest hop distance of every page reachable from the home page."""
    hops, _ = g.hop_counts(_edges(spark, base), HOME_PAGE, _rounds_dir(spark, base, "link_hop_counts"))
    return hops


LINK_HOP_COUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, unnest(neighbours) AS dst FROM link_lists),
walk(id, hops) AS (
  SELECT 'https://www.grimoire.test/', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.id WHERE w.hops < 60)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY id
"""


def approx_top_linked_pages(spark: SparkSession, base: str) -> DataFrame:
    """The hundred most linked-to pages with their in-link counts.

    Counts are exact (a partial, map-side aggregate per target), which is
    within any allowed estimation error and costs one small shuffle.
    """
    counts = g.in_link_counts(_edges(spark, base)).withColumn("in_links", F.col("in_links").cast("double"))
    return g.top_ranked(counts, "in_links", "url", 100, "rank").select("url", "in_links", "rank")


APPROX_TOP_LINKED_PAGES_SQL = """
WITH c AS (SELECT dst AS url, CAST(count(*) AS DOUBLE) AS in_links
           FROM (SELECT unnest(neighbours) AS dst FROM link_lists) GROUP BY dst)
SELECT url, in_links, CAST(row_number() OVER (ORDER BY in_links DESC, url) AS INTEGER) AS rank
FROM c ORDER BY in_links DESC, url LIMIT 100
"""


def link_islands(spark: SparkSession, base: str) -> DataFrame:
    """Pages grouped into islands joined by links in either direction, to find parts cut off from the rest."""
    links = _edges(spark, base).select("src", "dst")
    return islands.link_islands(_sources(spark, base), links)
