"""Advances to contact: everybody walks towards their closest foe at once, round by round.

An encounter's squares travel as one array in the order of creature ids, which
is also the order of stance items.  Whom a creature may pursue never changes,
so it is worked out once; a round shuffles squares, never stances.  Large
encounters are dealt out in blocks of creatures.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.grid import grid_distance
from lorekeep.operators.iterate import iterate_messages
from lorekeep.operators.stance import OPPOSED, encounter_members

BLOCK = 1000  # creatures of an encounter that one task moves together


def pursuits(vectors: DataFrame, creatures: DataFrame) -> DataFrame:
    """``(encounter_id, block, place, reach, speed, foes)``: every creature's place and those of its living foes.

    ``foes`` is empty for the fallen and for those without a living foe: they stay where they are.
    """
    members = encounter_members(creatures, "dead").withColumn("members", F.transform(
        "members", lambda m, place: F.struct(m["creature_id"].alias("creature_id"), m["dead"].alias("dead"), place.alias("place"))))
    foe = lambda kind, m: F.when((kind == OPPOSED) & ~m["dead"], m["place"])
    foes = F.when(~F.col("dead"), F.array_compact(F.zip_with("kinds", "members", foe)))
    place = F.array_position(F.col("members.creature_id"), F.col("creature_id")).cast("int") - 1
    return (creatures.select("encounter_id", "creature_id", "dead", "melee_range", "move_speed")
            .join(vectors, "creature_id", "left").join(members, "encounter_id")
            .select("encounter_id", F.floor(place / BLOCK).cast("int").alias("block"), place.alias("place"),
                    F.greatest("melee_range", F.lit(0)).alias("reach"), F.greatest("move_speed", F.lit(0)).alias("speed"),
                    F.coalesce(foes, F.array().cast("array<int>")).alias("foes")))


def steps_towards(far: Column, side: Column, distance: Column, speed: Column, reach: Column) -> tuple[Column, Column]:
    """``(straight, diagonal)`` steps to a square ``far`` and ``side`` squares away on its longer and shorter axis.

    Straight steps come first and cost 1; once both axes are equal, each
    diagonal step costs 1.5 and may be taken with 1 left.  Walking stops within ``reach``.
    """
    straight = F.least(far - side, speed, F.greatest(distance - reach, F.lit(0)))
    affordable = F.floor((2 * (speed - straight) + 1) / 3)
    wanted = side - F.floor((2 * reach + 1) / 3)
    return straight, F.when(straight == far - side, F.greatest(F.least(affordable, wanted), F.lit(0))).otherwise(0)


def next_squares(state: DataFrame, chases: DataFrame, r: int) -> DataFrame:
    """``(encounter_id, creature_id, x, y, contact)`` of every creature after round ``r``.

    ``contact`` becomes the number of rounds before this one once the closest foe is in reach.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.size("squares") - 1) / BLOCK).cast("int"))
    at = state.select("encounter_id", "squares", F.explode(blocks).alias("block")).join(chases, ["encounter_id", "block"])
    at = at.withColumn("own", F.get("squares", F.col("place")))

    def seen_from_here(foe: Column) -> Column:
        square = F.get("squares", foe)
        return F.struct(grid_distance(F.col("own.x"), F.col("own.y"), square["x"], square["y"]).alias("distance"),
                        foe.alias("place"), square["x"].alias("x"), square["y"].alias("y"))

    at = at.select("encounter_id", "own", "reach", "speed", F.array_min(F.transform("foes", seen_from_here)).alias("goal"))
    at = at.select("*", (F.col("goal.x") - F.col("own.x")).alias("dx"), (F.col("goal.y") - F.col("own.y")).alias("dy"))
    wide, high = F.abs("dx"), F.abs("dy")
    straight, diagonal = steps_towards(F.greatest(wide, high), F.least(wide, high), F.col("goal.distance"), F.col("speed"), F.col("reach"))
    at = at.select("*", straight.alias("straight"), diagonal.alias("diagonal"))

    def moved(axis: str, way: str, longer: Column) -> Column:
        steps = F.col("diagonal") + F.when(longer, F.col("straight")).otherwise(0)
        return F.coalesce((F.col(f"own.{axis}") + F.signum(way) * steps).cast("long"), f"own.{axis}").alias(axis)

    contact = F.coalesce("own.contact", F.when(F.col("goal.distance") <= F.col("reach"), r - 1))
    return at.select("encounter_id", "own.creature_id", moved("x", "dx", wide > high), moved("y", "dy", high > wide), contact.alias("contact"))


def _placement(squares: Column) -> Column:
    return F.sha2(F.array_join(F.transform(squares, lambda s: F.concat_ws(" ", s["x"], s["y"])), ","), 256)


def settle(state: DataFrame, moved: DataFrame) -> DataFrame:
    """Put everybody onto their new squares; an encounter ends when a placement returns."""
    placed = state.join(moved, "encounter_id", "left").withColumn("placement", _placement(F.col("moved")))
    return placed.select("encounter_id", F.coalesce("moved", "squares").alias("squares"),
                         F.when(F.col("moved").isNull(), F.col("seen")).otherwise(F.array_append("seen", F.col("placement"))).alias("seen"),
                         (F.col("ended") | F.array_contains("seen", F.col("placement"))).alias("ended"))


def advance(vectors: DataFrame, creatures: DataFrame) -> DataFrame:
    """``(id, x, y, contact_round)``: where every creature ends up, and when its closest foe first was in melee reach.

    ``contact_round`` is 0 for those in reach from the start and null for those never in reach.
    """
    square = F.transform("members", lambda m: F.struct(m["creature_id"].alias("creature_id"), m["x"].cast("long").alias("x"),
                                                       m["y"].cast("long").alias("y"), F.lit(None).cast("int").alias("contact")))
    start = (encounter_members(creatures, "x", "y").select("encounter_id", square.alias("squares"))
             .select("encounter_id", "squares", F.array(_placement(F.col("squares"))).alias("seen"), F.lit(False).alias("ended")))
    chases = pursuits(vectors, creatures).repartition("encounter_id", "block").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        final, _, _ = iterate_messages(
            start,
            send=lambda state, r: next_squares(state.where(~F.col("ended")), chases, r),
            combine=lambda moved: moved.groupBy("encounter_id").agg(
                F.array_sort(F.collect_list(F.struct("creature_id", "x", "y", "contact"))).alias("moved")),
            update=lambda state, moved, r: settle(state, moved))
    finally:
        chases.unpersist()
    return final.select(F.inline("squares")).select(
        F.col("creature_id").alias("id"), F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), F.col("contact").alias("contact_round"))
