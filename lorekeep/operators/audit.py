"""Check logged attacks against the state of the fight at their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.functions.grid import grid_distance
from lorekeep.operators.stance import OPPOSED, encounter_members


def states_around(state: DataFrame, replay: DataFrame, moments: DataFrame) -> DataFrame:
    """``(id, round, before, after)``: a creature's state before and after each of the ``(id, round)`` moments.

    ``before`` and ``after`` hold ``(active, x, y)``.  A creature keeps the state of
    its latest replayed round; until it has one, its starting state holds.
    Moments are made distinct first, so a window has at most one row for each
    round of its creature, however many events ask about it.  Ids without a
    starting state give no row.
    """
    changes = replay.select("id", "round", F.struct("active", "x", "y").alias("now"))
    rows = moments.select("id", "round").distinct().withColumn("asked", F.lit(True)).join(changes, ["id", "round"], "full")
    so_far = Window.partitionBy("id").orderBy("round")
    before = F.last("now", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last("now", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = state.select("id", F.struct((~F.col("dead")).alias("active"), "x", "y").alias("start"))
    return (rows.select("id", "round", "asked", before.alias("before"), after.alias("after")).where("asked")
            .join(start, "id")
            .select("id", "round", F.coalesce("before", "start").alias("before"), F.coalesce("after", "start").alias("after")))


def with_stance(attacks: DataFrame, vectors: DataFrame, creatures: DataFrame) -> DataFrame:
    """``attacks`` with ``opposed``: whether the attacker's stance vector names the target a foe.

    The item is looked up by the target's place in its encounter.  Vectors are
    not unnested, and each is sent once to where its creature's attacks are.
    """
    places = (encounter_members(creatures).select("encounter_id", F.posexplode("members").alias("place", "member"))
              .select(F.col("member.creature_id").alias("target_id"), F.col("encounter_id").alias("_there"), "place"))
    owners = (vectors.join(creatures.select("creature_id", "encounter_id"), "creature_id")
              .select(F.col("creature_id").alias("source_id"), F.col("encounter_id").alias("_here"), "kinds"))
    found = attacks.join(places, "target_id", "left").join(owners, "source_id", "left")
    opposed = (F.col("_here") == F.col("_there")) & (F.get("kinds", F.col("place")) == OPPOSED)
    return found.select(*attacks.columns, F.coalesce(opposed, F.lit(False)).alias("opposed"))


def attack_faults(attacks: DataFrame, state: DataFrame, replay: DataFrame, vectors: DataFrame,
                  creatures: DataFrame) -> DataFrame:
    """``(log_id, distance, faults)`` for every attack ``(log_id, round, source_id, target_id, action)``.

    ``faults`` lists what was wrong, empty for a correct attack: 'attacker down',
    'target down', 'not a foe', 'out of reach'.  Attackers move before they
    strike, so distance runs from the attacker's square after the round to the
    target's square before it.  Where either creature is not known, the only
    fault is 'unknown' and there is no distance.
    """
    moments = (attacks.select(F.col("source_id").alias("id"), "round")
               .union(attacks.select("target_id", "round")).where(F.col("id").isNotNull()))
    states = states_around(state, replay, moments)
    ranges = creatures.select(F.col("creature_id").alias("id"), "melee_range", "ranged_range")
    attackers = states.join(ranges, "id").select(
        F.col("id").alias("source_id"), "round", F.struct("before", "after", "melee_range", "ranged_range").alias("by"))
    targets = states.select(F.col("id").alias("target_id"), "round", F.col("before").alias("on"))
    seen = (with_stance(attacks, vectors, creatures)
            .join(attackers, ["source_id", "round"], "left").join(targets, ["target_id", "round"], "left")
            .withColumn("distance", grid_distance(F.col("by.after.x"), F.col("by.after.y"), F.col("on.x"), F.col("on.y"))))
    known = F.col("by").isNotNull() & F.col("on").isNotNull()
    near = F.col("distance") <= F.col("by.melee_range")
    reached = F.when(F.col("action") == "melee", near).otherwise(~near & (F.col("distance") < F.col("by.ranged_range")))
    faults = F.array_compact(F.array(
        F.when(~F.col("by.before.active"), F.lit("attacker down")), F.when(~F.col("on.active"), F.lit("target down")),
        F.when(~F.col("opposed"), F.lit("not a foe")), F.when(~reached, F.lit("out of reach"))))
    return seen.select("log_id", F.when(known, F.col("distance")).alias("distance"),
                       F.when(known, faults).otherwise(F.array(F.lit("unknown"))).alias("faults"))
