"""How encounters go: who fell to whom, and when the fighting was over.

A creature's states are its start and its state after each round that changed
it, each holding until the next one.  Rounds are never walked one by one:
times at which two foes both stand are spans, and an encounter is over at the
first moment that no such span covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.operators.combat import DAMAGING_ACTIONS
from lorekeep.operators.stance import OPPOSED, encounter_members, with_members

START, NEVER = -(2 ** 31), 2 ** 31 - 1  # before every round, after every round


def falls(state: DataFrame, replay: DataFrame) -> DataFrame:
    """``(id, round, hp)`` for each round after which a creature is down that stood before it.

    A creature that comes back can fall again; one that starts down has not fallen.
    """
    before = F.lag("active").over(Window.partitionBy("id").orderBy("round"))
    rows = replay.select("id", "round", "hp", "active").join(state.select("id", "dead"), "id")
    return rows.withColumn("stood", F.coalesce(before, ~F.col("dead"))).where("stood and not active").select("id", "round", "hp")


def strongest_attackers(events: DataFrame) -> DataFrame:
    """``(id, round, felled_by, damage)``: who dealt each creature the most damage in a round, ties to the smaller id."""
    hits = events.where(F.col("action").isin(DAMAGING_ACTIONS) & F.col("source_id").isNotNull() & (F.col("delta") < 0))
    dealt = hits.groupBy("target_id", "round", "source_id").agg((-F.sum("delta")).alias("damage"))
    most = F.max_by(F.struct("source_id", "damage"), F.struct("damage", -F.col("source_id"))).alias("most")
    return dealt.groupBy(F.col("target_id").alias("id"), "round").agg(most).select(
        "id", "round", F.col("most.source_id").alias("felled_by"), "most.damage")


def falls_with_attackers(fallen: DataFrame, attackers: DataFrame) -> DataFrame:
    """Falls beside their round's strongest attacker, null where nobody dealt damage."""
    return fallen.join(attackers, ["id", "round"], "left").select("id", "round", "hp", "felled_by", "damage")


def all_states(state: DataFrame, replay: DataFrame) -> DataFrame:
    """``(encounter_id, id, round, hp, active)``: the start, as round ``START``, and every later state."""
    start = state.select("encounter_id", "id", F.lit(START).alias("round"), "hp", (~F.col("dead")).alias("active"))
    later = replay.join(state.select("id", "encounter_id"), "id").select("encounter_id", "id", "round", "hp", "active")
    return start.unionByName(later)


def standing_spans(states: DataFrame) -> DataFrame:
    """``(creature_id, spans)``: from which to before which rounds each creature stands."""
    w = Window.partitionBy("id").orderBy("round")
    turns = states.withColumn("before", F.lag("active").over(w)).where("before is null or before <> active")
    turns = turns.withColumn("until", F.coalesce(F.lead("round").over(w), F.lit(NEVER))).where("active")
    return turns.groupBy(F.col("id").alias("creature_id")).agg(
        F.collect_list(F.struct(F.col("round").alias("since"), "until")).alias("spans"))


def first_peace(vectors: DataFrame, creatures: DataFrame, states: DataFrame) -> DataFrame:
    """``(encounter_id, over)``: the first round after which nobody standing has a standing foe.

    ``over`` is ``START`` if that holds from the beginning and ``NEVER`` if it
    never does.  Hostility in one direction keeps an encounter going.
    """
    standing = creatures.select("creature_id", "encounter_id").join(standing_spans(states), "creature_id", "left")
    facing = with_members(vectors, standing, encounter_members(standing, "spans"), "spans").where(F.col("spans").isNotNull())
    foes = F.zip_with("kinds", "members", lambda kind, m: F.when(kind == OPPOSED, m["spans"]))
    both = (facing.select("encounter_id", F.explode("spans").alias("own"), F.flatten(F.array_compact(foes)).alias("theirs"))
            .select("encounter_id", "own", F.explode("theirs").alias("other"))
            .select("encounter_id", F.greatest("own.since", "other.since").alias("since"), F.least("own.until", "other.until").alias("until"))
            .where("since < until").groupBy("encounter_id", "since").agg(F.max("until").alias("until")))
    earlier = Window.partitionBy("encounter_id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    reached = both.withColumn("reached", F.coalesce(F.max("until").over(earlier), F.lit(START)))
    # The first gap between spans, or else the end of the last one.
    over = reached.groupBy("encounter_id").agg(
        F.coalesce(F.min(F.when(F.col("since") > F.col("reached"), F.col("reached"))), F.max("until")).alias("over"))
    return (creatures.select("encounter_id").distinct().join(over, "encounter_id", "left")
            .select("encounter_id", F.coalesce("over", F.lit(START)).alias("over")))


def survivors(states: DataFrame, ends: DataFrame) -> DataFrame:
    """``(encounter_id, ended, ended_round, survivors, survivors_hp)`` at the moment each encounter was over.

    One that never was is counted after its last round.
    """
    last = (states.join(ends, "encounter_id").where(F.col("round") <= F.col("over"))
            .groupBy("encounter_id", "over", "id").agg(F.max_by(F.struct("active", "hp"), "round").alias("last")))
    counted = last.groupBy("encounter_id", "over").agg(
        F.count_if("last.active").alias("survivors"), F.sum(F.when(F.col("last.active"), F.col("last.hp")).otherwise(0)).alias("survivors_hp"))
    during = (F.col("over") > START) & (F.col("over") < NEVER)
    return counted.select("encounter_id", (F.col("over") < NEVER).alias("ended"), F.when(during, F.col("over")).alias("ended_round"),
                          "survivors", "survivors_hp")
