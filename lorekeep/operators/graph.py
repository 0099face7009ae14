"""Link-graph operators: edges, rank shares, PageRank and hop counts.

PageRank here is the unnormalised variant: every source starts at 1.0; each
round a source sends ``rank / out_degree`` along each out-link (repeats and
self-links count), and the new rank is ``base + damping * total`` for sources
and ``damping * total`` for pages that are only link targets.  Rank sent by
sources without out-links is lost.

Iterations keep their rank vector in stored round tables: each saved round
cuts the lineage, and a run that stops resumes from its last saved round.
Pages are numbered once, so that rounds exchange numbers and not URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.operators.iterate import iterate_messages, round_path, saved_rounds
from lorekeep.session import scratch_dir
from lorekeep.sources.storage import is_committed, save_table

DAMPING = 0.85
BASE = 0.15
START = 1.0


def adjacency_edges(df: DataFrame, src: str = "src", neighbours: str = "neighbours") -> DataFrame:
    """``(src, dst, out_degree)``: one row per list element, repeats kept."""
    return df.select(F.col(src).alias("src"), F.explode(neighbours).alias("dst"),
                     F.size(neighbours).alias("out_degree"))


def edge_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, share)``: each source's rank split evenly over its out-edges."""
    return (edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .select("src", "dst", (F.col("rank") / F.col("out_degree")).alias("share")))


def sum_contributions(shares: DataFrame) -> DataFrame:
    """``(id, total)``: shares summed per receiving page (partial, then final)."""
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("total"))


def damped_union(totals: DataFrame, sources: DataFrame, base: float = BASE,
                 damping: float = DAMPING) -> DataFrame:
    """``(id, rank)``: base score for sources plus damped totals, pages of either side kept."""
    scaled = totals.select("id", (F.col("total") * damping).alias("rank"))
    based = sources.select("id", F.lit(base).alias("rank"))
    return based.unionByName(scaled).groupBy("id").agg(F.sum("rank").alias("rank"))


def link_weights(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: repeated links merged into one weighted edge, ``w`` = count / out_degree.

    Rows without an out-degree are no links; a pair that has only those gets a null ``w``.
    """
    return (edges.groupBy("src", "dst")
            .agg((F.count("out_degree") / F.first("out_degree", ignorenulls=True)).alias("w")))


@contextmanager
def fixed_partitioning(spark):
    """Plan the rounds with a fixed partitioning instead of adaptive re-planning.

    Every round joins the cached edge table, hash-partitioned on the source,
    with ranks that come out of an aggregate hash-partitioned the same way.
    Adaptive execution would coalesce the aggregate's partitions and so force
    a re-shuffle (or a broadcast) of the ranks each round; with the
    partitioning fixed the join needs no exchange and the partial aggregate
    is the round's only shuffle.  Skew on link targets is absorbed by the
    map-side partial aggregation.  The previous setting is restored.
    """
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _numbered_pages(edges: DataFrame, sources: DataFrame, path: str) -> DataFrame:
    """``(id, page)``: every page with its number, odd for sources; stored at ``path``, so that numbers never change."""
    if is_committed(edges.sparkSession, path):
        return edges.sparkSession.read.parquet(path)
    ids = (sources.where(F.col("id").isNotNull()).select("id", F.lit(1).alias("is_src"))
           .unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("is_src"))))
    once = ids.groupBy("id").agg(F.max("is_src").alias("is_src"))
    return save_table(once.select("id", (2 * F.monotonically_increasing_id() + F.col("is_src")).alias("page")), path)


def _is_source(page: str) -> Column:
    return F.col(page) % 2 == 1


def _prepare(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Cached round input ``(src, links)`` in page numbers, hash-partitioned on ``src`` and in its order.

    ``links`` lists the ``(dst, w)`` of one source, so a round joins one row
    per source and not one per link.  Repeated links are merged into weighted
    edges, and every source gets a weightless edge to itself, which keeps it in
    a round's output when it receives nothing.  A round is then one join with
    the sending ranks, which neither moves nor sorts the edges, and one partial
    aggregate per target.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (edges.join(pages.toDF("src", "from"), "src")
             .join(pages.toDF("id", "to"), F.col("dst").eqNullSafe(F.col("id")))
             .select(F.col("from").alias("src"), F.col("to").alias("dst"), F.col("out_degree").cast("long").alias("out_degree")))
    own = pages.where(_is_source("page")).select(F.col("page").alias("src"), F.col("page").alias("dst"),
                                                 F.lit(None).cast("long").alias("out_degree"))
    return (link_weights(links.unionByName(own).repartition(n, "src"))
            .groupBy("src").agg(F.collect_list(F.struct("dst", "w")).alias("links")).sortWithinPartitions("src")
            .persist(StorageLevel.MEMORY_AND_DISK))


def _start(sources: DataFrame, pages: DataFrame, start: float = START) -> DataFrame:
    return sources.join(pages, "id").select(F.col("page").alias("src"), F.lit(start).alias("rank"))


def _round(prepared: DataFrame, src_ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """One round: ``(page, total, rank)`` from the sending ranks ``(src, rank)``."""
    # Merged where they lie: broadcasting the edges or the ranks in every round would cost far more.
    links = prepared.join(src_ranks.hint("merge"), "src").select("rank", F.inline("links"))
    sent = links.select(F.col("dst").alias("page"), (F.col("w") * F.col("rank")).alias("c"))
    agg = sent.groupBy("page").agg(F.sum("c").alias("total"))
    rank = (F.when(_is_source("page"), F.lit(base)).otherwise(F.lit(0.0))
            + F.lit(damping) * F.coalesce(F.col("total"), F.lit(0.0)))
    return agg.select("page", "total", rank.alias("rank"))


def _sending(ranks: DataFrame) -> DataFrame:
    return ranks.where(_is_source("page")).select(F.col("page").alias("src"), "rank")


def _named(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    return ranks.join(pages, "page").select("id", _is_source("page").alias("is_src"), "total", "rank")


def pagerank_rounds(edges: DataFrame, sources: DataFrame, state_dir: str, iterations: int = 20,
                    damping: float = DAMPING, base: float = BASE, start: float = START,
                    save_every: int = 1) -> Iterator[tuple[int, DataFrame]]:
    """Run PageRank rounds, yielding ``(round, ranks)`` for each saved round.

    ``sources`` holds one ``id`` per page given the start and base scores.
    Every ``save_every`` rounds (and the last) the ranks are written to
    ``state_dir``, which cuts the lineage; a rerun finds the saved rounds and
    resumes after the last.  ``ranks`` has ``(id, is_src, total, rank)``.
    """
    spark = edges.sparkSession
    state_dir = f"{state_dir}/numbered"
    pages = _numbered_pages(edges, sources, f"{state_dir}/pages")
    done = [r for r in saved_rounds(spark, state_dir) if r <= iterations]
    for r in done:
        yield r, _named(spark.read.parquet(round_path(state_dir, r)), pages)
    last = done[-1] if done else 0
    if last >= iterations:
        return
    saved = []
    with fixed_partitioning(spark):
        prepared = _prepare(edges, pages)
        if last:
            src_ranks = _sending(spark.read.parquet(round_path(state_dir, last)))
        else:
            src_ranks = _start(sources, pages, start)
        try:
            for r in range(last + 1, iterations + 1):
                ranks = _round(prepared, src_ranks, base, damping)
                if r % save_every == 0 or r == iterations:
                    ranks.write.mode("overwrite").parquet(round_path(state_dir, r))
                    ranks = spark.read.parquet(round_path(state_dir, r))
                    saved.append(r)
                src_ranks = _sending(ranks)
        finally:
            prepared.unpersist()
    for r in saved:
        yield r, _named(spark.read.parquet(round_path(state_dir, r)), pages)


def pagerank(edges: DataFrame, sources: DataFrame, state_dir: str, iterations: int = 20,
             damping: float = DAMPING, base: float = BASE, save_every: int = 5) -> DataFrame:
    """``(id, rank)`` after ``iterations`` rounds."""
    final = None
    for _, ranks in pagerank_rounds(edges, sources, state_dir, iterations, damping, base,
                                    save_every=save_every):
        final = ranks
    return final.select("id", "rank")


def pagerank_trace(edges: DataFrame, sources: DataFrame, state_dir: str, iterations: int = 20,
                   damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """``(iteration, id, total, rank)`` for every round; total is null without in-links."""
    rounds = [ranks.select(F.lit(r).alias("iteration"), "id", "total", "rank")
              for r, ranks in pagerank_rounds(edges, sources, state_dir, iterations, damping, base,
                                              save_every=1)]
    out = rounds[0]
    for df in rounds[1:]:
        out = out.unionByName(df)
    return out


def pagerank_until_stable(edges: DataFrame, sources: DataFrame, tolerance: float = 5e-8,
                          max_rounds: int | None = None, damping: float = DAMPING, base: float = BASE,
                          check_every: int = 5) -> tuple[DataFrame, int, bool]:
    """Iterate until the largest relative change of any rank is below ``tolerance``.

    Each round shrinks the distance to the fixed point by a factor of at most
    ``damping``, so once successive rounds differ by at most ``tolerance``
    (relative) the remaining distance is within ``tolerance * damping / (1 -
    damping)``.  Convergence is tested every ``check_every`` rounds; each
    tested pair of rounds is checkpointed to the session's checkpoint folder,
    which also cuts the lineage.  The rounds after a test start from a mix of
    the last two tested ones, which is closer to the fixed point than either
    (see :func:`_mixed`).  Returns ``(ranks, rounds, converged)``.
    """
    spark = edges.sparkSession
    with fixed_partitioning(spark):
        return _until_stable(edges, sources, tolerance, max_rounds, damping, base, check_every)


def _mixed(ranks: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(src, rank)`` to go on from: two tested rounds ``(page, rank, before)`` mixed so that their changes cancel out best.

    A round is linear in the ranks, so the mix of two rounds' results changes
    by the mix of their changes.  Its share is the one with the least squares.
    The mix is taken only if its changes add up to no more than those of
    ``ranks``; since rounds shrink that sum, mixing never keeps them from converging.
    """
    old = earlier.select("page", F.col("rank").alias("old_rank"), (F.col("rank") - F.col("before")).alias("old_step"))
    both = (ranks.where(_is_source("page")).join(old, "page")
            .withColumn("step", F.col("rank") - F.col("before")).withColumn("gap", F.col("old_step") - F.col("step")))
    along, square = both.agg(F.sum(F.col("gap") * F.col("step")), F.sum(F.col("gap") * F.col("gap"))).first()
    if not square:
        return _sending(ranks)
    share = F.lit(-along / square)
    mixed, plain = both.agg(F.sum(F.abs(F.col("step") + share * F.col("gap"))), F.sum(F.abs("step"))).first()
    if not mixed <= plain:
        return _sending(ranks)
    return both.select(F.col("page").alias("src"), (F.col("rank") + share * (F.col("old_rank") - F.col("rank"))).alias("rank"))


def _until_stable(edges, sources, tolerance, max_rounds, damping, base, check_every):
    pages = _numbered_pages(edges, sources, scratch_dir(edges.sparkSession, "numbered-pages"))
    prepared = _prepare(edges, pages)
    src_ranks = _start(sources, pages)
    converged = False
    r = 0
    ranks = None
    try:
        while not converged and (max_rounds is None or r < max_rounds):
            for _ in range(check_every - 1):
                src_ranks = _sending(_round(prepared, src_ranks, base, damping))
                r += 1
            before = _round(prepared, src_ranks, base, damping).checkpoint()
            earlier, ranks = ranks, (_round(prepared, _sending(before), base, damping)
                                     .join(before.select("page", F.col("rank").alias("before")), "page", "left").checkpoint())
            r += 2
            change = ranks.select(F.max(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0)))
                                        / F.abs(F.col("rank"))).alias("d")).first()["d"]
            converged = change is None or change < tolerance
            if not converged:
                src_ranks = _mixed(ranks, earlier) if earlier else _sending(ranks)
        return _named(ranks, pages).select("id", "rank"), r, converged
    finally:
        prepared.unpersist()


def hop_counts(edges: DataFrame, start: str, state_dir: str, max_rounds: int | None = None) -> tuple[DataFrame, bool]:
    """Breadth-first hop distance from ``start`` by rounds of message passing.

    In each round the pages found last write to the pages they link to that are
    still without a distance.  Rounds are saved under ``state_dir``, and a rerun
    resumes after the last one.  Returns ``(id, hops)`` and whether it stopped by
    itself, which only a ``max_rounds`` set by the caller can prevent.
    """
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    links = links.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)

    def send(found: DataFrame, r: int) -> DataFrame:
        newest = found.where(F.col("hops") == r - 1).select(F.col("id").alias("src"))
        return (links.join(newest, "src").select(F.col("dst").alias("id")).distinct()
                .join(found.select("id"), "id", "left_anti"))

    def update(found: DataFrame, reached: DataFrame, r: int) -> DataFrame:
        return found.unionByName(reached.select("id", F.lit(r).alias("hops")))

    try:
        seed = edges.sparkSession.createDataFrame([(start, 0)], "id string, hops int")
        # Messages are distinct when sent, so there is nothing left to combine.
        found, _, converged = iterate_messages(seed, send, lambda messages: messages, update, max_rounds, state_dir)
        return found, converged
    finally:
        links.unpersist()


def in_link_counts(edges: DataFrame) -> DataFrame:
    """``(url, in_links)``: link elements pointing at each page (partial then final count)."""
    return (edges.where(F.col("dst").isNotNull())
            .groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("in_links")))


def top_ranked(df: DataFrame, value: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with largest ``value`` (ties by ``key``), numbered from 1.

    ``limit`` after ``orderBy`` runs as a per-partition top-k and a final merge
    of at most ``k`` rows per partition; the numbering window sees only ``k`` rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())))
