"""Pages joined by links in either direction, however long the way between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.session import checkpoint_dir


def link_islands(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, island, pages)``: each page with the smallest id of its island and the island's size.

    ``pages`` has an ``id``; ``links`` join ``src`` and ``dst``, whichever way
    they point.  Repeated links, links to the page itself and links with a null
    end change nothing.  A page without links is an island of its own.
    """
    stars = hang_on_least(links)
    every = (pages.select("id").union(links.select("src")).union(links.select("dst"))
             .where(F.col("id").isNotNull()).distinct())
    placed = every.join(stars, "id", "left").select("id", F.coalesce("island", "id").alias("island"))
    return placed.join(placed.groupBy("island").agg(F.count("*").alias("pages")), "island").select("id", "island", "pages")


def hang_on_least(links: DataFrame) -> DataFrame:
    """``(id, island)`` for every page but the smallest of each island.

    Each link leads from a larger to a smaller page.  In turn, pages hand their
    smallest neighbour to their larger neighbours and to their smaller ones.
    Ways shorten by about half each time until every page hangs on its
    island's smallest one, so the number of rounds grows with the logarithm of
    the longest way and needs no limit.  Rounds are checkpointed to the
    cluster's shared folder.
    """
    checkpoint_dir(links.sparkSession)
    down = (links.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("island")).distinct().checkpoint())
    while True:
        around = down.unionByName(down.select(F.col("island").alias("id"), F.col("id").alias("island")))
        least = around.groupBy("id").agg(F.min("island").alias("least")).select("id", F.least("id", "least").alias("least"))
        higher = (around.where("island > id").join(least, "id")
                  .select(F.col("island").alias("id"), F.col("least").alias("island")).distinct())
        least = higher.groupBy("id").agg(F.min("island").alias("least"))
        lower = (higher.join(least, "id").where("island > least").select(F.col("island").alias("id"), F.col("least").alias("island"))
                 .unionByName(least.withColumnRenamed("least", "island")).distinct().checkpoint())
        # Equal rows in both rounds: nothing has moved.
        if lower.count() == down.count() and lower.join(down, ["id", "island"], "left_anti").isEmpty():
            return lower
        down = lower
