"""Keyed state updates from a log of changes.

A state row is a creature: ``(id, hp, max_hp, dead, x, y)``.  A change is a
logged event ``(target_id, round, delta, x, y)``; a round's events for one
creature combine into one net change whose position is the greatest
``(x, y)`` among events that carry one.  Applying a net change sums first,
then caps at ``max_hp``; there is no lower bound and a creature is active
while its hp is at least 0.

Replaying rounds needs no loop.  With ``P_r`` the running sum of net changes
and ``h_0`` the starting hp, ``h_r = min(h_{r-1} + d_r, cap)`` unrolls to
``h_r = P_r + min(h_0, cap - max(P_1 .. P_r))``, a running sum and a running
maximum over each creature's rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAMAGING_ACTIONS = ["melee", "ranged"]


def creature_state(creatures: DataFrame) -> DataFrame:
    """Starting state: ``(id, encounter_id, hp, max_hp, dead, x, y)``."""
    return creatures.select(F.col("creature_id").alias("id"), "encounter_id", "hp", "max_hp", "dead", "x", "y")


def dedup_log(log: DataFrame, key: str = "log_id", columns: list[str] | None = None) -> DataFrame:
    """One row per event id; rows sharing it are redelivered copies.

    With ``columns``, only those columns (and the key) are kept, and since
    copies are identical the de-duplication is a plain ``distinct`` -- a hash
    aggregate on the projected columns rather than a sort-based ``first``.
    """
    if columns is None:
        return log.dropDuplicates([key])
    return log.select(key, *[c for c in columns if c != key]).distinct()


_X_SHIFT = 2 ** 32


def _position(x: Column, y: Column) -> Column:
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def pack_position(x: Column, y: Column) -> Column:
    """``(x, y)`` as one bigint ordered like the pair (x first, then y); null without a position.

    Keeping the greatest position as a long keeps the aggregate hash-based.
    """
    packed = x.cast("long") * F.lit(_X_SHIFT) + (y.cast("long") + F.lit(2 ** 31))
    return F.when(x.isNotNull() & y.isNotNull(), packed)


def unpack_position(packed: Column) -> tuple[Column, Column]:
    x = F.shiftright(packed, 32).cast("int")
    y = (packed.bitwiseAND(F.lit(_X_SHIFT - 1)) - F.lit(2 ** 31)).cast("int")
    return x, y


NET_INPUT = ["target_id", "round", "delta", "x", "y"]


def combine_deltas(events: DataFrame, key: str = "target_id", batch: str = "round") -> DataFrame:
    """``(id, round, delta, x, y)``: net change per key and round.

    The sum and the greatest position are both partial aggregates, so a key
    that receives a large share of all events is combined map-side.
    """
    agg = (events.groupBy(F.col(key).alias("id"), F.col(batch).alias("round"))
           .agg(F.sum("delta").alias("delta"), F.max(pack_position(F.col("x"), F.col("y"))).alias("pos")))
    x, y = unpack_position(F.col("pos"))
    return agg.select("id", "round", "delta", x.alias("x"), y.alias("y"))


def ordered_totals(deltas: DataFrame) -> DataFrame:
    """Net change per round and key, sorted by round then key."""
    return deltas.select("round", "id", "delta").orderBy("round", "id")


def apply_deltas(state: DataFrame, deltas: DataFrame, reactivate: bool) -> DataFrame:
    """Apply one batch of net changes: ``(id, hp, active, x, y)`` for every state row.

    A row with a change gets ``least(hp + delta, max_hp)``; it is active when
    the new hp is at least 0 and, unless ``reactivate``, it was not already
    dead.  Its position moves when the change carries one.  A row without a
    change keeps hp and position and is active when not dead.
    """
    d = deltas.select("id", F.col("delta").alias("_d"), F.col("x").alias("_x"), F.col("y").alias("_y"))
    j = state.join(d, "id", "left")
    changed = F.col("_d").isNotNull()
    new_hp = F.least(F.col("hp") + F.col("_d"), F.col("max_hp"))
    alive = new_hp >= 0 if reactivate else (~F.col("dead") & (new_hp >= 0))
    moved = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    return j.select(
        "id",
        F.when(changed, new_hp).otherwise(F.col("hp")).alias("hp"),
        F.when(changed, alive).otherwise(~F.col("dead")).alias("active"),
        F.when(changed & moved, F.col("_x")).otherwise(F.col("x")).alias("x"),
        F.when(changed & moved, F.col("_y")).otherwise(F.col("y")).alias("y"),
    )


def replay_deltas(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """``(id, round, hp, active, x, y)`` after each round in which a row changed.

    Rounds apply in ascending order with revival allowed.  The window holds
    one row per (id, round), so its partitions are bounded by the number of
    rounds however many events a hot key received.
    """
    start = state.select("id", F.col("hp").alias("_h0"), "max_hp", F.col("x").alias("_x0"),
                         F.col("y").alias("_y0"))
    per = deltas.join(start, "id")
    w = Window.partitionBy("id").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("delta").over(w)
    peak = F.max("_p").over(w)
    pos = F.last(_position(F.col("x"), F.col("y")), ignorenulls=True).over(w)
    with_p = per.withColumn("_p", running)
    out = with_p.select(
        "id", "round",
        (F.col("_p") + F.least(F.col("_h0"), F.col("max_hp") - peak)).alias("hp"),
        pos.alias("_pos"), "_x0", "_y0")
    return out.select(
        "id", "round", "hp", (F.col("hp") >= 0).alias("active"),
        F.coalesce(F.col("_pos.x"), F.col("_x0")).alias("x"),
        F.coalesce(F.col("_pos.y"), F.col("_y0")).alias("y"))


def final_state(state: DataFrame, replay: DataFrame) -> DataFrame:
    """``(id, encounter_id, hp, active, x, y, rounds)`` after the last replayed round.

    Rows without changes keep their starting hp and position, active when not dead.
    """
    last = replay.groupBy("id").agg(
        F.max_by(F.struct("hp", "active", "x", "y"), F.col("round")).alias("_s"),
        F.count(F.lit(1)).cast("int").alias("rounds"))
    j = state.join(last, "id", "left")
    has = F.col("_s").isNotNull()
    return j.select(
        "id", "encounter_id",
        F.when(has, F.col("_s.hp")).otherwise(F.col("hp")).alias("hp"),
        F.when(has, F.col("_s.active")).otherwise(~F.col("dead")).alias("active"),
        F.when(has, F.col("_s.x")).otherwise(F.col("x")).alias("x"),
        F.when(has, F.col("_s.y")).otherwise(F.col("y")).alias("y"),
        F.coalesce(F.col("rounds"), F.lit(0)).alias("rounds"))


def active_snapshot(state: DataFrame, caps: DataFrame) -> DataFrame:
    """``(id, hp, max_hp)`` of the rows still active."""
    return state.where("active").join(caps.select("id", "max_hp"), "id").select("id", "hp", "max_hp")


def encounter_outcomes(start: DataFrame, final: DataFrame) -> DataFrame:
    """Per encounter: creatures, fallen, revived and standing counts."""
    j = start.select("id", "encounter_id", "dead").join(final.select("id", "active"), "id")
    return j.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("creatures"),
        F.count(F.when(~F.col("dead") & ~F.col("active"), 1)).alias("fallen"),
        F.count(F.when(F.col("dead") & F.col("active"), 1)).alias("revived"),
        F.count(F.when(F.col("active"), 1)).alias("standing"))


def damage_by_source(events: DataFrame, actions=DAMAGING_ACTIONS) -> DataFrame:
    """``(source_id, damage, hits, targets)`` over damaging events.

    Aggregated per (source, target) first, so the distinct-target count needs
    no expansion of the rows.
    """
    hits = events.where(F.col("action").isin(list(actions)) & F.col("source_id").isNotNull() & (F.col("delta") < 0))
    pairs = hits.groupBy("source_id", "target_id").agg(F.sum("delta").alias("d"), F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("source_id").agg(
        (-F.sum("d")).alias("damage"), F.sum("n").alias("hits"), F.count(F.lit(1)).alias("targets"))


def group_fanout(senders: DataFrame, members: DataFrame, group_cols: list[str], amount: str) -> DataFrame:
    """``(id, source_id, delta)``: every sender's amount to every member of its group.

    An equi-join on the group columns; output is one row per (member, sender).
    """
    s = senders.select(*group_cols, F.col("id").alias("source_id"), F.col(amount).cast("long").alias("delta"))
    m = members.select(*group_cols, "id")
    return m.join(s, group_cols).select("id", "source_id", "delta")
