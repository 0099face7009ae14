"""Bulk-synchronous message passing over a keyed state table.

Each round every sender sees the same snapshot of the state: ``send`` turns
the state into messages keyed by target ``id``, ``combine`` reduces them to
one per target (use partial aggregates so hot targets combine map-side), and
``update`` folds them into a new state.  The loop stops when a round sends
nothing; only a caller who sets ``max_rounds`` can end it earlier.  Each
round's state is cut from its lineage and survives the loss of executors: it
is checkpointed to the session's checkpoint folder or, given a ``state_dir``,
saved there as a table from which a later run goes on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lorekeep.sources.storage import is_committed, list_children, save_table

Send = Callable[[DataFrame, int], DataFrame]
Combine = Callable[[DataFrame], DataFrame]
Update = Callable[[DataFrame, DataFrame, int], DataFrame]


_ROUND = re.compile(r"^round=(\d+)$")


def saved_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    """Rounds already saved (and fully committed) under ``state_dir``."""
    out = []
    for name in list_children(spark, state_dir):
        m = _ROUND.match(name)
        if m and is_committed(spark, f"{state_dir}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def round_path(state_dir: str, r: int) -> str:
    return f"{state_dir}/round={r:04d}"


def iterate_messages(state: DataFrame, send: Send, combine: Combine, update: Update,
                     max_rounds: int | None = None, state_dir: str | None = None) -> tuple[DataFrame, int, bool]:
    """Run rounds until no messages are sent; returns ``(state, rounds, converged)``.

    ``send(state, round)`` and ``update(state, combined, round)`` receive the
    1-based round number.
    """
    spark = state.sparkSession

    def keep(df: DataFrame, r: int) -> DataFrame:
        return save_table(df, round_path(state_dir, r)) if state_dir else df.checkpoint()

    done = saved_rounds(spark, state_dir) if state_dir else []
    last = done[-1] if done else 0
    current = spark.read.parquet(round_path(state_dir, last)) if done else keep(state, 0)
    for r in count(last + 1):
        if max_rounds is not None and r > max_rounds:
            return current, r - 1, False
        messages = send(current, r).checkpoint()
        if messages.isEmpty():
            return current, r - 1, True
        current = keep(update(current, combine(messages), r), r)
