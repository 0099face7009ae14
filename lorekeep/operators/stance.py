"""Relations between creatures of an encounter and distance-based pairing.

Stance vectors are dense: item ``i`` of a creature's vector is its stance
towards the ``i``-th creature (0-based, ascending id) of its encounter; 0 is
itself, 1 opposed, 2 allied.  A vector is matched with the array of its
encounter's creatures, item by item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.functions.grid import grid_distance

OPPOSED = 1
ALLIED = 2


def encounter_members(creatures: DataFrame, *columns: str) -> DataFrame:
    """``(encounter_id, members)``: an encounter's creatures in one array, by ascending id.

    A stance vector has one item for each of them, so the array is no longer
    than the vectors that it is matched with.
    """
    return creatures.groupBy("encounter_id").agg(
        F.array_sort(F.collect_list(F.struct("creature_id", *columns))).alias("members"))


def with_members(vectors: DataFrame, creatures: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Every vector beside its creature's ``columns`` and its encounter's ``members``."""
    owner = creatures.select("creature_id", "encounter_id", *columns)
    return vectors.join(owner, "creature_id").join(members, "encounter_id")


def relation_edges(vectors: DataFrame, creatures: DataFrame, kinds: Sequence[int] = (OPPOSED, ALLIED)) -> DataFrame:
    """``(src, dst, kind)`` for vector items of the given kinds.

    Vectors meet their encounter whole and are unnested there, so no pair is
    ever shuffled.  Items beyond the encounter's size name no creature and give no row.
    """
    items = F.zip_with("kinds", "members", lambda kind, m: F.struct(m["creature_id"].alias("dst"), kind.cast("int").alias("kind")))
    return (with_members(vectors, creatures, encounter_members(creatures))
            .select(F.col("creature_id").alias("src"), F.inline(items))
            .where(F.col("dst").isNotNull() & F.col("kind").isin(list(kinds))))


def living_relations(vectors: DataFrame, creatures: DataFrame, kind: int = OPPOSED, extra: Sequence[str] = ()) -> DataFrame:
    """``(src, others, *extra)``: each living creature with the living ones it holds a stance towards.

    ``others`` is an array of ``(distance, dst)``, which sorts by distance and
    then by id; choosing among a creature's foes needs no further shuffle.
    """
    members = encounter_members(creatures, "x", "y", "dead")
    other = lambda stance, m: F.when((stance == kind) & ~m["dead"], F.struct(
        grid_distance(F.col("x"), F.col("y"), m["x"], m["y"]).alias("distance"), m["creature_id"].alias("dst")))
    return (with_members(vectors, creatures.where(~F.col("dead")), members, "x", "y", *extra)
            .select(F.col("creature_id").alias("src"), F.array_compact(F.zip_with("kinds", "members", other)).alias("others"), *extra))


def related_pairs(relations: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``(src, dst, distance, *extra)``: one row for each of a creature's ``others``."""
    return relations.select("src", F.inline("others"), *extra).select("src", "dst", "distance", *extra)


def nearest_relations(relations: DataFrame, k: Column) -> DataFrame:
    """``(id, neighbour_id, distance, rank)``: the ``k`` nearest of each creature's ``others``, ties by smaller id."""
    nearest = relations.select("src", F.posexplode(F.slice(F.array_sort("others"), F.lit(1), k)).alias("place", "other"))
    return nearest.select(F.col("src").alias("id"), F.col("other.dst").alias("neighbour_id"), "other.distance",
                          (F.col("place") + 1).alias("rank"))


def top_k_per_key(df: DataFrame, key: str, order: Sequence[Column], k: Column | int,
                  rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows per key in ``order``; ``k`` may be a column."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.where(F.col(rank_col) <= limit)


def reach_bands(pairs: DataFrame, near: str = "melee_range", far: str = "ranged_range") -> DataFrame:
    """Label pairs 'near' (d <= near) or 'far' (near < d < far); others are dropped."""
    d = F.col("distance")
    band = (F.when(d <= F.col(near), F.lit("near"))
            .when((d > F.col(near)) & (d < F.col(far)), F.lit("far")))
    return pairs.withColumn("band", band).where(F.col("band").isNotNull())


def mutual_pairs(nearest: DataFrame, key: str = "id", other: str = "neighbour_id") -> DataFrame:
    """``(a, b, distance)`` for keys that are each other's nearest, with ``a < b``.

    Both directions of such a pair fall into one group, so ``nearest`` is read once.
    """
    pairs = nearest.where(F.col(key) != F.col(other)).groupBy(F.least(key, other).alias("a"), F.greatest(key, other).alias("b"))
    return pairs.agg(F.min("distance").alias("distance"), F.count("*").alias("n")).where("n = 2").select("a", "b", "distance")
