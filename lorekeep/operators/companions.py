"""Terms that typically stand together on the same pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def companions(listed: DataFrame, k: int = 5) -> DataFrame:
    """``(term, companion, together, share, rank)``: the ``k`` terms that share most of their pages with each term.

    ``listed`` has rows of ``url`` and ``term``; nulls and repeats change
    nothing.  ``share`` is the number of pages that list both terms over the
    number that list either, and equal shares are ranked by companion.

    Pairs are made page by page and summed before they move, so a term that
    stands on very many pages is spread over all tasks.  For the ranking, each
    task hands on only its ``k`` best companions of a term.
    """
    rows = listed.where(F.col("url").isNotNull() & F.col("term").isNotNull()).select("url", "term").distinct()
    counts = rows.groupBy("term").agg(F.count("*").alias("n"))
    on_page = rows.join(counts, "term").groupBy("url").agg(F.array_sort(F.collect_list(F.struct("term", "n"))).alias("terms"))
    pairs = (on_page.select("terms", F.posexplode("terms").alias("place", "a"))
             .select("a", F.explode(F.slice("terms", F.col("place") + 2, F.size("terms"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("together")))
    share = F.col("together") / (F.col("a.n") + F.col("b.n") - F.col("together"))
    both = pairs.select("together", share.alias("share"), F.explode(F.array(
        F.struct(F.col("a.term").alias("term"), F.col("b.term").alias("companion")),
        F.struct(F.col("b.term").alias("term"), F.col("a.term").alias("companion")))).alias("way"))
    best = Window.partitionBy("term").orderBy(F.desc("share"), "companion")
    return (both.select("way.term", "way.companion", "together", "share")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
