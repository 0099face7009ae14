"""Jobs over creatures and the combat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators import advance as adv
from lorekeep.operators import audit
from lorekeep.operators import combat as cb
from lorekeep.operators import encounters as en
from lorekeep.operators import stance as st
from lorekeep.plans import keep_result, result_dir
from lorekeep.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "combat_log")


def _creatures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "creatures")


def _net(spark: SparkSession, base: str) -> DataFrame:
    return cb.combine_deltas(cb.dedup_log(_log(spark, base), columns=cb.NET_INPUT))


def combat_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The combat log without redelivered copies, stored as a table."""
    return keep_result(spark, result_dir(spark, "combat_log_dedup", base, ["combat_log"]),
                       lambda: cb.dedup_log(_log(spark, base)))


COMBAT_LOG_DEDUP_SQL = "SELECT DISTINCT ON (log_id) * FROM combat_log"

_NET_SQL = """
WITH e AS (SELECT DISTINCT ON (log_id) * FROM combat_log)
SELECT target_id AS id, round, sum(delta)::BIGINT AS delta,
       max({'x': x, 'y': y}) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL).x AS x,
       max({'x': x, 'y': y}) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL).y AS y
FROM e GROUP BY target_id, round
"""


def net_round_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Net change and new position per creature and round."""
    return _net(spark, base)


NET_ROUND_DELTAS_SQL = _NET_SQL


def round_totals_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Net change per round and creature, in round then creature order."""
    return cb.ordered_totals(_net(spark, base))


ROUND_TOTALS_ORDERED_SQL = f"SELECT round, id, delta FROM ({_NET_SQL}) ORDER BY round, id"


def _apply_round_one(spark: SparkSession, base: str, reactivate: bool) -> DataFrame:
    state = cb.creature_state(_creatures(spark, base))
    return cb.apply_deltas(state, _net(spark, base).where(F.col("round") == 1), reactivate)


def apply_round_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Round 1 applied to the starting states; the fallen stay down."""
    return _apply_round_one(spark, base, reactivate=False)


def apply_round_deltas_revive(spark: SparkSession, base: str) -> DataFrame:
    """Round 1 applied to the starting states; the fallen may come back."""
    return _apply_round_one(spark, base, reactivate=True)


_APPLY_SQL = f"""
WITH d AS (SELECT * FROM ({_NET_SQL}) WHERE round = 1)
SELECT c.creature_id AS id,
       CASE WHEN d.id IS NULL THEN c.hp ELSE least(c.hp + d.delta, c.max_hp) END AS hp,
       CASE WHEN d.id IS NULL THEN NOT c.dead ELSE {{alive}} END AS active,
       CASE WHEN d.x IS NOT NULL THEN d.x ELSE c.x END AS x,
       CASE WHEN d.y IS NOT NULL THEN d.y ELSE c.y END AS y
FROM creatures c LEFT JOIN d ON d.id = c.creature_id
"""
APPLY_ROUND_DELTAS_SQL = _APPLY_SQL.replace("{alive}", "(NOT c.dead AND least(c.hp + d.delta, c.max_hp) >= 0)")
APPLY_ROUND_DELTAS_REVIVE_SQL = _APPLY_SQL.replace("{alive}", "least(c.hp + d.delta, c.max_hp) >= 0")


def _replay(spark: SparkSession, base: str) -> DataFrame:
    return cb.replay_deltas(cb.creature_state(_creatures(spark, base)), _net(spark, base))


def combat_log_replay(spark: SparkSession, base: str) -> DataFrame:
    """State of every creature after each round in which something happened to it."""
    return _replay(spark, base)


def final_state(spark: SparkSession, base: str) -> DataFrame:
    state = cb.creature_state(_creatures(spark, base))
    return cb.final_state(state, cb.replay_deltas(state, _net(spark, base)))


def combat_final_state(spark: SparkSession, base: str) -> DataFrame:
    """Final state of every creature after the whole log, stored as a table."""
    return keep_result(spark, result_dir(spark, "combat_final_state", base, ["creatures", "combat_log"]),
                       lambda: final_state(spark, base))


def standing_creatures(spark: SparkSession, base: str) -> DataFrame:
    """Creatures still active after the whole log, with final hp and max_hp."""
    caps = cb.creature_state(_creatures(spark, base))
    return cb.active_snapshot(final_state(spark, base), caps)


def encounter_casualties(spark: SparkSession, base: str) -> DataFrame:
    """Per encounter: creatures, fallen, revived and standing after the log."""
    return cb.encounter_outcomes(cb.creature_state(_creatures(spark, base)), final_state(spark, base))


def damage_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Damage dealt, hits and distinct targets per attacking creature."""
    columns = ["source_id", "target_id", "action", "delta"]
    return cb.damage_by_source(cb.dedup_log(_log(spark, base), columns=columns))


DAMAGE_BY_SOURCE_SQL = """
WITH e AS (SELECT DISTINCT ON (log_id) * FROM combat_log)
SELECT source_id, (-sum(delta))::BIGINT AS damage, count(*) AS hits, count(DISTINCT target_id) AS targets
FROM e WHERE action IN ('melee', 'ranged') AND source_id IS NOT NULL AND delta < 0
GROUP BY source_id
"""


def ally_heal_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Each regenerating creature's regen sent to every living member of its side."""
    c = _creatures(spark, base).where(~F.col("dead")).withColumnRenamed("creature_id", "id")
    return cb.group_fanout(c.where(F.col("regen") > 0), c, ["encounter_id", "faction"], "regen")


ALLY_HEAL_FANOUT_SQL = """
SELECT r.creature_id AS id, s.creature_id AS source_id, CAST(s.regen AS BIGINT) AS delta
FROM creatures s JOIN creatures r ON r.encounter_id = s.encounter_id AND r.faction = s.faction
WHERE NOT s.dead AND s.regen > 0 AND NOT r.dead
"""


def _stance(spark: SparkSession, base: str) -> DataFrame:
    return st.relation_edges(read_table(spark, base, "relation_vectors"), _creatures(spark, base))


def stance_edges(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges (opposed 1, allied 2) from the dense stance vectors."""
    return _stance(spark, base)


STANCE_EDGES_SQL = """
WITH slots AS (SELECT encounter_id, creature_id,
                      row_number() OVER (PARTITION BY encounter_id ORDER BY creature_id) - 1 AS slot
               FROM creatures),
items AS (SELECT v.creature_id, c.encounter_id, generate_subscripts(v.kinds, 1) - 1 AS slot, unnest(v.kinds) AS kind
          FROM relation_vectors v JOIN creatures c ON c.creature_id = v.creature_id)
SELECT i.creature_id AS src, s.creature_id AS dst, CAST(i.kind AS INTEGER) AS kind
FROM items i JOIN slots s ON s.encounter_id = i.encounter_id AND s.slot = i.slot
WHERE i.kind IN (1, 2)
"""


def _foes(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    return st.living_relations(read_table(spark, base, "relation_vectors"), _creatures(spark, base), st.OPPOSED, extra)


def opposed_pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Grid distance from every living creature to each living creature it opposes."""
    return st.related_pairs(_foes(spark, base))


OPPOSED_PAIR_DISTANCES_SQL = f"""
SELECT e.src, e.dst,
       (greatest(abs(a.x - b.x), abs(a.y - b.y)) + least(abs(a.x - b.x), abs(a.y - b.y)) // 2)::BIGINT AS distance
FROM ({STANCE_EDGES_SQL}) e JOIN creatures a ON a.creature_id = e.src JOIN creatures b ON b.creature_id = e.dst
WHERE e.kind = 1 AND NOT a.dead AND NOT b.dead
"""


def nearest_foes(spark: SparkSession, base: str) -> DataFrame:
    """Each living creature's k nearest living foes, k = its number of melee attacks."""
    return st.nearest_relations(_foes(spark, base, "melee_touch"), F.size("melee_touch"))


NEAREST_FOES_SQL = f"""
SELECT id, neighbour_id, distance, rank FROM (
  SELECT p.src AS id, p.dst AS neighbour_id, p.distance,
         CAST(row_number() OVER (PARTITION BY p.src ORDER BY p.distance, p.dst) AS INTEGER) AS rank,
         len(c.melee_touch) AS k
  FROM ({OPPOSED_PAIR_DISTANCES_SQL}) p JOIN creatures c ON c.creature_id = p.src)
WHERE rank <= k
"""


def closest_foe(spark: SparkSession, base: str) -> DataFrame:
    """Each living creature's single nearest living foe."""
    nearest = _foes(spark, base).select("src", F.array_min("others").alias("other")).where(F.col("other").isNotNull())
    return nearest.select(F.col("src").alias("id"), F.col("other.dst").alias("neighbour_id"), "other.distance")


CLOSEST_FOE_SQL = f"""
SELECT src AS id, arg_min(dst, (distance, dst)) AS neighbour_id, min(distance) AS distance
FROM ({OPPOSED_PAIR_DISTANCES_SQL}) GROUP BY src
"""


def foes_in_reach(spark: SparkSession, base: str) -> DataFrame:
    """Every living foe of each living creature labelled 'near' or 'far' by its reach."""
    reach = ["melee_range", "ranged_range"]
    pairs = st.related_pairs(_foes(spark, base, *reach), reach)
    return st.reach_bands(pairs).select(F.col("src").alias("id"), F.col("dst").alias("neighbour_id"),
                                        "distance", "band")


FOES_IN_REACH_SQL = f"""
SELECT p.src AS id, p.dst AS neighbour_id, p.distance,
       CASE WHEN p.distance <= c.melee_range THEN 'near' ELSE 'far' END AS band
FROM ({OPPOSED_PAIR_DISTANCES_SQL}) p JOIN creatures c ON c.creature_id = p.src
WHERE p.distance <= c.melee_range OR (p.distance > c.melee_range AND p.distance < c.ranged_range)
"""


def mutual_nearest_foes(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of living creatures that are each other's closest foe."""
    return st.mutual_pairs(closest_foe(spark, base))


MUTUAL_NEAREST_FOES_SQL = f"""
WITH n AS ({CLOSEST_FOE_SQL})
SELECT x.id AS a, x.neighbour_id AS b, x.distance FROM n x JOIN n y ON x.neighbour_id = y.id AND y.neighbour_id = x.id
WHERE x.id < x.neighbour_id
"""


COMBAT_LOG_REPLAY_SQL = f"""
WITH RECURSIVE net AS ({_NET_SQL}),
seq AS (SELECT n.*, row_number() OVER (PARTITION BY n.id ORDER BY n.round) AS k
        FROM net n JOIN creatures c ON c.creature_id = n.id),
walk AS (
  SELECT s.id, s.k, s.round, least(c.hp + s.delta, c.max_hp) AS hp,
         coalesce(s.x, c.x) AS x, coalesce(s.y, c.y) AS y, c.max_hp
  FROM seq s JOIN creatures c ON c.creature_id = s.id WHERE s.k = 1
  UNION ALL
  SELECT s.id, s.k, s.round, least(w.hp + s.delta, w.max_hp), coalesce(s.x, w.x), coalesce(s.y, w.y), w.max_hp
  FROM walk w JOIN seq s ON s.id = w.id AND s.k = w.k + 1)
SELECT id, round, hp, hp >= 0 AS active, x, y FROM walk
"""

COMBAT_FINAL_STATE_SQL = f"""
WITH r AS ({COMBAT_LOG_REPLAY_SQL}),
last AS (SELECT id, arg_max({{'hp': hp, 'active': active, 'x': x, 'y': y}}, round) AS s, count(*) AS rounds
         FROM r GROUP BY id)
SELECT c.creature_id AS id, c.encounter_id,
       CASE WHEN l.id IS NULL THEN c.hp ELSE l.s.hp END AS hp,
       CASE WHEN l.id IS NULL THEN NOT c.dead ELSE l.s.active END AS active,
       CASE WHEN l.id IS NULL THEN c.x ELSE l.s.x END AS x,
       CASE WHEN l.id IS NULL THEN c.y ELSE l.s.y END AS y,
       CAST(coalesce(l.rounds, 0) AS INTEGER) AS rounds
FROM creatures c LEFT JOIN last l ON l.id = c.creature_id
"""

STANDING_CREATURES_SQL = f"""
SELECT f.id, f.hp, c.max_hp FROM ({COMBAT_FINAL_STATE_SQL}) f JOIN creatures c ON c.creature_id = f.id
WHERE f.active
"""

ENCOUNTER_CASUALTIES_SQL = f"""
SELECT c.encounter_id, count(*) AS creatures,
       count(*) FILTER (WHERE NOT c.dead AND NOT f.active) AS fallen,
       count(*) FILTER (WHERE c.dead AND f.active) AS revived,
       count(*) FILTER (WHERE f.active) AS standing
FROM creatures c JOIN ({COMBAT_FINAL_STATE_SQL}) f ON f.id = c.creature_id
GROUP BY c.encounter_id
"""


def _living_positions(spark: SparkSession, base: str) -> DataFrame:
    return (_creatures(spark, base).where(~F.col("dead"))
            .select(F.col("creature_id").alias("id"), "encounter_id", "faction", "x", "y", "melee_touch",
                    "melee_range", "ranged_range"))


def _rival(L, R):
    return L("faction") != R("faction")


def nearest_rivals(spark: SparkSession, base: str) -> DataFrame:
    """Each living creature's k nearest living creatures of another faction in its encounter.

    Found on the grid with a cell join (no stance vectors needed); k is the
    creature's number of melee attacks, ties go to the smaller id.
    """
    from lorekeep.operators.spatial import knn_join
    living = _living_positions(spark, base)
    return knn_join(living, living, F.size("melee_touch"), group=["encounter_id"], condition=_rival)


NEAREST_RIVALS_SQL = """
WITH a AS (SELECT * FROM creatures WHERE NOT dead),
p AS (SELECT x.creature_id AS id, y.creature_id AS neighbour_id,
             (greatest(abs(x.x - y.x), abs(x.y - y.y)) + least(abs(x.x - y.x), abs(x.y - y.y)) // 2)::BIGINT AS distance,
             len(x.melee_touch) AS k
      FROM a x JOIN a y ON x.encounter_id = y.encounter_id AND x.faction <> y.faction)
SELECT id, neighbour_id, distance, rank FROM (
  SELECT id, neighbour_id, distance, k,
         CAST(row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS INTEGER) AS rank FROM p)
WHERE rank <= k
"""


def rivals_in_reach(spark: SparkSession, base: str) -> DataFrame:
    """Living creatures of another faction within melee ('near') or ranged ('far') reach."""
    from lorekeep.operators.spatial import distance_band_join
    living = _living_positions(spark, base)
    return distance_band_join(living, living, "melee_range", "ranged_range", group=["encounter_id"],
                              condition=_rival)


RIVALS_IN_REACH_SQL = """
WITH a AS (SELECT * FROM creatures WHERE NOT dead),
p AS (SELECT x.creature_id AS id, y.creature_id AS neighbour_id, x.melee_range, x.ranged_range,
             (greatest(abs(x.x - y.x), abs(x.y - y.y)) + least(abs(x.x - y.x), abs(x.y - y.y)) // 2)::BIGINT AS distance
      FROM a x JOIN a y ON x.encounter_id = y.encounter_id AND x.faction <> y.faction)
SELECT id, neighbour_id, distance, CASE WHEN distance <= melee_range THEN 'near' ELSE 'far' END AS band
FROM p WHERE distance <= melee_range OR (distance > melee_range AND distance < ranged_range)
"""


def creature_falls(spark: SparkSession, base: str) -> DataFrame:
    """Every fall of a creature, with the attacker who dealt it the most damage in that round."""
    state = cb.creature_state(_creatures(spark, base))
    hits = cb.dedup_log(_log(spark, base), columns=["source_id", "target_id", "round", "action", "delta"])
    return en.falls_with_attackers(en.falls(state, _replay(spark, base)), en.strongest_attackers(hits))


CREATURE_FALLS_SQL = f"""
WITH states AS (
  SELECT r.*, coalesce(lag(r.active) OVER (PARTITION BY r.id ORDER BY r.round), NOT c.dead) AS stood
  FROM ({COMBAT_LOG_REPLAY_SQL}) r JOIN creatures c ON c.creature_id = r.id),
hits AS (
  SELECT target_id, round, source_id, (-sum(delta))::BIGINT AS damage
  FROM (SELECT DISTINCT ON (log_id) * FROM combat_log)
  WHERE action IN ('melee', 'ranged') AND source_id IS NOT NULL AND delta < 0 GROUP BY ALL),
worst AS (SELECT DISTINCT ON (target_id, round) * FROM hits ORDER BY target_id, round, damage DESC, source_id)
SELECT s.id, s.round, s.hp, w.source_id AS felled_by, w.damage
FROM states s LEFT JOIN worst w ON w.target_id = s.id AND w.round = s.round WHERE s.stood AND NOT s.active
"""


def encounter_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """When each encounter was first over, nobody standing having a standing foe, and who had survived by then."""
    creatures = _creatures(spark, base)
    states = en.all_states(cb.creature_state(creatures), _replay(spark, base))
    ends = en.first_peace(read_table(spark, base, "relation_vectors"), creatures, states)
    return en.survivors(states, ends)


def advance_to_contact(spark: SparkSession, base: str) -> DataFrame:
    """Where everybody ends up who walks towards their closest foe, and when that foe first was in melee reach."""
    return adv.advance(read_table(spark, base, "relation_vectors"), _creatures(spark, base))


def combat_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every logged attack with what was wrong about it: who was down, who was no foe, who was out of reach."""
    creatures = _creatures(spark, base)
    log = cb.dedup_log(_log(spark, base), columns=["round", "source_id", "target_id", "action"])
    attacks = log.where(F.col("action").isin(cb.DAMAGING_ACTIONS))
    return audit.attack_faults(attacks, cb.creature_state(creatures), _replay(spark, base),
                               read_table(spark, base, "relation_vectors"), creatures)


COMBAT_LOG_AUDIT_SQL = f"""
WITH states AS MATERIALIZED ({COMBAT_LOG_REPLAY_SQL}),
foes AS ({STANCE_EDGES_SQL}),
attacks AS (SELECT DISTINCT ON (log_id) * FROM combat_log WHERE action IN ('melee', 'ranged')),
seen AS (
  SELECT a.log_id, a.action, s.melee_range AS near, s.ranged_range AS far, f.kind IS NOT NULL AS foe,
         s.creature_id IS NOT NULL AND t.creature_id IS NOT NULL AS known,
         coalesce(sb.active, NOT s.dead) AS attacker_up, coalesce(tb.active, NOT t.dead) AS target_up,
         abs(coalesce(sa.x, s.x)::BIGINT - coalesce(tb.x, t.x)) AS dx, abs(coalesce(sa.y, s.y)::BIGINT - coalesce(tb.y, t.y)) AS dy
  FROM attacks a LEFT JOIN creatures s ON s.creature_id = a.source_id LEFT JOIN creatures t ON t.creature_id = a.target_id
  ASOF LEFT JOIN states sb ON sb.id = a.source_id AND a.round > sb.round
  ASOF LEFT JOIN states sa ON sa.id = a.source_id AND a.round >= sa.round
  ASOF LEFT JOIN states tb ON tb.id = a.target_id AND a.round > tb.round
  LEFT JOIN foes f ON f.src = a.source_id AND f.dst = a.target_id AND f.kind = 1),
measured AS (SELECT *, CASE WHEN known THEN greatest(dx, dy) + least(dx, dy) // 2 END AS distance FROM seen)
SELECT log_id, distance, CASE WHEN NOT known THEN ['unknown'] ELSE list_filter([
    CASE WHEN NOT attacker_up THEN 'attacker down' END, CASE WHEN NOT target_up THEN 'target down' END,
    CASE WHEN NOT foe THEN 'not a foe' END,
    CASE WHEN NOT (CASE action WHEN 'melee' THEN distance <= near ELSE distance > near AND distance < far END)
         THEN 'out of reach' END], lambda fault: fault IS NOT NULL) END AS faults
FROM measured
"""
