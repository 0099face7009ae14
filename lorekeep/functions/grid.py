"""Grid distance between squares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Steps between two squares: straight steps cost 1 and diagonal steps 1.5, truncated.

    Walking ``min(dx, dy)`` diagonals and ``max - min`` straight steps costs
    ``max(dx, dy) + floor(min(dx, dy) / 2)``.  The result is a bigint.
    """
    dx = F.abs(ax.cast("long") - bx.cast("long"))
    dy = F.abs(ay.cast("long") - by.cast("long"))
    return F.greatest(dx, dy) + F.floor(F.least(dx, dy) / F.lit(2)).cast("long")
