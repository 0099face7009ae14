"""Grid-cell spatial joins under the grid distance.

The grid distance ``max(dx, dy) + floor(min(dx, dy) / 2)`` is never below
``max(dx, dy)``, so every point within distance ``r`` of a point lies in the
square of cells of side ``c`` around it, ``ceil(r / c)`` cells in each
direction.  Joins therefore replicate each probe row into its neighbouring
cells and equi-join on ``(group..., cell_x, cell_y)``; Spark never falls
back to a nested loop, and the residual filter only sees nearby pairs.  A
crowded cell is an ordinary skewed join key, which adaptive execution splits.

Rows are ``(id, x, y, ...)``; ``group`` columns (such as an encounter) must
match exactly, and an optional ``condition(left, right)`` column expression
filters pairs (such as "different faction").
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.grid import grid_distance
from lorekeep.operators.stance import top_k_per_key

# A pair filter built from accessors of the left and right rows' columns,
# e.g. ``lambda L, R: L("faction") != R("faction")``.
Condition = Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None


def _cell(c: Column, side: int) -> Column:
    return F.floor(c / F.lit(side)).cast("long")


def _placed(rows: DataFrame, cell: int) -> DataFrame:
    return rows.withColumn("_cx", _cell(F.col("x"), cell)).withColumn("_cy", _cell(F.col("y"), cell))


def _around(reach: Column) -> Column:
    """The offsets from a row's own cell to all cells within ``reach`` cells of it."""
    return F.sequence(-reach.cast("long"), reach.cast("long"))


def neighbourhood_pairs(left: DataFrame, right: DataFrame, cell: int, reach: Column | int = 1,
                        group: Sequence[str] = (), condition: Condition = None,
                        left_extra: Sequence[str] = ()) -> DataFrame:
    """``(id, neighbour_id, distance, *left_extra)`` for right rows in the probed cells.

    Each left row is replicated into the cells within ``reach`` cells (a
    column or a constant) of its own; right rows sit in their own cell only.
    Pairs of a row with itself are excluded.
    """
    steps = _around(reach if isinstance(reach, Column) else F.lit(reach))
    probes = (_placed(left, cell).withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps))
              .withColumn("_cx", F.col("_cx") + F.col("_dx")).withColumn("_cy", F.col("_cy") + F.col("_dy")))
    return _pairs_in_cells(probes, _placed(right, cell), group, condition, left_extra)


def _pairs_in_cells(probes: DataFrame, placed: DataFrame, group: Sequence[str], condition: Condition,
                    left_extra: Sequence[str]) -> DataFrame:
    cond = F.col("l.id") != F.col("r.id")
    for key in (*group, "_cx", "_cy"):
        cond = cond & (F.col(f"l.{key}") == F.col(f"r.{key}"))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"l.{c}"), lambda c: F.col(f"r.{c}"))
    j = probes.alias("l").join(placed.alias("r"), cond)
    dist = grid_distance(F.col("l.x"), F.col("l.y"), F.col("r.x"), F.col("r.y"))
    return j.select(F.col("l.id").alias("id"), F.col("r.id").alias("neighbour_id"), dist.alias("distance"),
                    *[F.col(f"l.{c}").alias(c) for c in left_extra])


def occupied_probes(left: DataFrame, right: DataFrame, cell: int, reach: Column, group: Sequence[str]) -> DataFrame:
    """``left`` once for each cell within ``reach`` that it has to look into.

    A row with a small reach takes all cells around it.  One that would take
    more cells than its group occupies goes through the occupied ones instead,
    so no radius makes more copies of a row than there are occupied cells.
    """
    cells = _placed(right, cell).select(*group, F.struct("_cx", "_cy").alias("cell")).distinct()
    counts = cells.groupBy(*group).agg(F.count("*").alias("_cells"))
    rows = _placed(left, cell).withColumn("_reach", reach.cast("long")).join(counts, list(group))
    few = F.pow(2 * F.col("_reach") + 1, F.lit(2)) <= F.col("_cells")
    steps = _around(F.col("_reach"))
    near = (rows.where(few).withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps))
            .withColumn("_cx", F.col("_cx") + F.col("_dx")).withColumn("_cy", F.col("_cy") + F.col("_dy")))
    within = lambda c: (F.abs(c["_cx"] - F.col("_cx")) <= F.col("_reach")) & (F.abs(c["_cy"] - F.col("_cy")) <= F.col("_reach"))
    every = cells.groupBy(*group).agg(F.collect_list("cell").alias("_every"))
    wide = (rows.where(~few).join(every, list(group)).withColumn("_at", F.explode(F.filter("_every", within)))
            .withColumn("_cx", F.col("_at._cx")).withColumn("_cy", F.col("_at._cy")))
    return near.select(*left.columns, "_cx", "_cy").unionByName(wide.select(*left.columns, "_cx", "_cy"))


def distance_band_join(left: DataFrame, right: DataFrame, near: str, far: str, group: Sequence[str] = (),
                       condition: Condition = None, cell: int | None = None) -> DataFrame:
    """``(id, neighbour_id, distance, band)``: 'near' when d <= near, 'far' when near < d < far.

    ``near`` and ``far`` are per-row radius columns of ``left``.  The cell
    side defaults to the 90th percentile of the radii (at least 1), so a few
    very large radii do not coarsen the grid for everyone: each row probes
    only the ``ceil(radius / cell)`` rings of cells its own radius can reach,
    and of those no more than its group occupies.
    """
    radius = F.greatest(F.col(near), F.col(far) - F.lit(1), F.lit(0))
    if cell is None:
        typical = left.select(F.percentile_approx(radius, 0.9).alias("r")).first()["r"]
        cell = max(int(typical or 0), 1)
    reach = F.greatest(F.ceil(radius / F.lit(cell)), F.lit(1))
    left, right, group = _grouped(left, right, group)
    pairs = _pairs_in_cells(occupied_probes(left, right, cell, reach, group), _placed(right, cell), group, condition, [near, far])
    d = F.col("distance")
    band = F.when(d <= F.col(near), "near").when((d > F.col(near)) & (d < F.col(far)), "far")
    return pairs.withColumn("band", band).where(F.col("band").isNotNull()).select(
        "id", "neighbour_id", "distance", "band")


def _grouped(left: DataFrame, right: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with at least one group column; without any, all rows are one group."""
    return (left, right, list(group)) if group else (
        left.withColumn("_all", F.lit(0)), right.withColumn("_all", F.lit(0)), ["_all"])


def knn_join(left: DataFrame, right: DataFrame, k: Column | int, group: Sequence[str] = (),
             condition: Condition = None, cell: int = 8) -> DataFrame:
    """The ``k`` nearest right rows of each left row: ``(id, neighbour_id, distance, rank)``.

    Ties go to the smaller neighbour id.  Starting with cells of side
    ``cell``, a left row is settled once its k-th candidate lies within the
    cell side (nothing outside the searched square can be closer), or once the
    square covers all rows of its own group, however few they are.  The rest
    are searched again with the side doubled.  Settled rows leave the search,
    so each pass works only on the rows still open.
    """
    left, right, group = _grouped(left, right, group)
    reach = right.groupBy(*group).agg(F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    span = F.greatest(F.col("x") - F.col("_x0"), F.col("_x1") - F.col("x"), F.col("y") - F.col("_y0"), F.col("_y1") - F.col("y"))
    k_col = k if isinstance(k, Column) else F.lit(k)
    probe = left.withColumn("_k", k_col.cast("int")).where(F.col("_k") > 0).join(reach, group).withColumn("_span", span)
    found, side = None, max(int(cell), 1)
    # Each pass is checkpointed to the session's checkpoint folder: the
    # next one's plan starts from stored rows, not from the passes before.
    open_rows = probe.drop("_x0", "_x1", "_y0", "_y1").checkpoint()
    while True:
        pairs = neighbourhood_pairs(open_rows, right, side, 1, group, condition, left_extra=["_k"])
        top = top_k_per_key(pairs, "id", [F.col("distance"), F.col("neighbour_id")], F.col("_k")).checkpoint()
        seen = top.groupBy("id").agg(F.count("*").alias("_n"), F.max("distance").alias("_farthest"))
        enough = (F.col("_n") >= F.col("_k")) & (F.col("_farthest") <= side)
        done = open_rows.join(seen, "id", "left").where((F.col("_span") <= side) | enough).select("id")
        settled = top.join(done, "id", "left_semi").select("id", "neighbour_id", "distance", F.col("rank").cast("int").alias("rank"))
        found = settled if found is None else found.unionByName(settled)
        open_rows = open_rows.join(done, "id", "left_anti").checkpoint()
        if open_rows.isEmpty():
            return found
        side *= 2
