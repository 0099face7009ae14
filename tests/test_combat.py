"""Combat-log state and stance queries against DuckDB and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lorekeep.functions.grid import grid_distance
from lorekeep.operators import combat as cb
from lorekeep.plans import combat_jobs as cj
from tests.oracle import assert_same_bag, duckdb_rows

CASES = [
    (cj.combat_log_dedup, cj.COMBAT_LOG_DEDUP_SQL),
    (cj.net_round_deltas, cj.NET_ROUND_DELTAS_SQL),
    (cj.apply_round_deltas, cj.APPLY_ROUND_DELTAS_SQL),
    (cj.apply_round_deltas_revive, cj.APPLY_ROUND_DELTAS_REVIVE_SQL),
    (cj.combat_log_replay, cj.COMBAT_LOG_REPLAY_SQL),
    (cj.combat_final_state, cj.COMBAT_FINAL_STATE_SQL),
    (cj.standing_creatures, cj.STANDING_CREATURES_SQL),
    (cj.encounter_casualties, cj.ENCOUNTER_CASUALTIES_SQL),
    (cj.damage_by_source, cj.DAMAGE_BY_SOURCE_SQL),
    (cj.ally_heal_fanout, cj.ALLY_HEAL_FANOUT_SQL),
    (cj.stance_edges, cj.STANCE_EDGES_SQL),
    (cj.opposed_pair_distances, cj.OPPOSED_PAIR_DISTANCES_SQL),
    (cj.nearest_foes, cj.NEAREST_FOES_SQL),
    (cj.closest_foe, cj.CLOSEST_FOE_SQL),
    (cj.foes_in_reach, cj.FOES_IN_REACH_SQL),
    (cj.mutual_nearest_foes, cj.MUTUAL_NEAREST_FOES_SQL),
    (cj.creature_falls, cj.CREATURE_FALLS_SQL),
    (cj.nearest_rivals, cj.NEAREST_RIVALS_SQL),
    (cj.rivals_in_reach, cj.RIVALS_IN_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_bag(job(spark, base), duckdb_rows(base, sql))


def test_round_totals_are_sorted(spark, sf001):
    rows = [(r.round, r.id) for r in cj.round_totals_ordered(spark, sf001).collect()]
    assert rows == sorted(rows) and len(rows) == len(set(rows))


def test_grid_distance_cases(spark):
    pts = [(0, 0, 0), (1, 1, 1), (2, 2, 3), (5, 0, 5), (-3, 4, 5), (10, 10, 15)]
    df = spark.createDataFrame(pts, "x int, y int, want long")
    got = df.select(grid_distance(F.lit(0), F.lit(0), F.col("x"), F.col("y")).alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


STATE_DDL = "id bigint, encounter_id bigint, hp bigint, max_hp bigint, dead boolean, x int, y int"
DELTA_DDL = "id bigint, round int, delta bigint, x int, y int"


def test_apply_deltas_cases(spark):
    state = spark.createDataFrame([(1, 1, 5, 10, False, 0, 0), (2, 1, 5, 10, False, 1, 1), (3, 1, 9, 10, False, 2, 2),
                                   (4, 1, -2, 10, True, 3, 3), (5, 1, 7, 10, True, 4, 4)], STATE_DDL)
    events = spark.createDataFrame([(1, 1, -5, None, None), (2, 1, -6, None, None), (3, 1, 5, None, None),
                                    (3, 1, -3, None, None), (4, 1, 50, None, None)],
                                   "target_id bigint, round int, delta bigint, x int, y int")
    net = cb.combine_deltas(events)
    keep = {r.id: (r.hp, r.active, r.x) for r in cb.apply_deltas(state, net, False).collect()}
    back = {r.id: (r.hp, r.active) for r in cb.apply_deltas(state, net, True).collect()}
    assert keep == {1: (0, True, 0), 2: (-1, False, 1), 3: (10, True, 2), 4: (10, False, 3), 5: (7, False, 4)}
    assert back == {1: (0, True), 2: (-1, False), 3: (10, True), 4: (10, True), 5: (7, False)}


def test_replay_equals_batch_by_batch(spark):
    state = spark.createDataFrame([(1, 1, 9, 10, False, 0, 0), (2, 1, 3, 10, False, 5, 5)], STATE_DDL)
    deltas = spark.createDataFrame([(1, 1, 5, None, None), (1, 2, -3, 7, 8), (1, 3, -20, None, None),
                                    (1, 4, 30, None, None), (2, 2, -1, None, None)], DELTA_DDL)
    replay = {(r.id, r.round): (r.hp, r.active, r.x, r.y) for r in cb.replay_deltas(state, deltas).collect()}
    assert replay[(1, 1)] == (10, True, 0, 0)
    assert replay[(1, 2)] == (7, True, 7, 8)
    assert replay[(1, 3)] == (-13, False, 7, 8)
    assert replay[(1, 4)] == (10, True, 7, 8)
    assert replay[(2, 2)] == (2, True, 5, 5)
    # Applying one batch at a time with apply_deltas gives the same states.
    cur = state
    for rnd in range(1, 5):
        step = cb.apply_deltas(cur, deltas.where(F.col("round") == rnd), True)
        got = {r.id: (r.hp, r.active, r.x, r.y) for r in step.collect()}
        for key, value in got.items():
            if (key, rnd) in replay:
                assert replay[(key, rnd)] == value
        cur = step.join(state.select("id", "encounter_id", "max_hp", "dead"), "id").select(
            "id", "encounter_id", "hp", "max_hp", (~F.col("active")).alias("dead"), "x", "y")


def test_packed_positions_keep_pair_order(spark):
    pairs = [(-5, 7), (-5, -2**31), (0, 0), (0, 2**31 - 1), (3, -1), (2**31 - 1, 2**31 - 1), (-2**31, 5)]
    df = spark.createDataFrame(pairs, "x int, y int")
    packed = df.select("x", "y", cb.pack_position(F.col("x"), F.col("y")).alias("p"))
    x, y = cb.unpack_position(F.col("p"))
    rows = packed.select("x", "y", "p", x.alias("ux"), y.alias("uy")).collect()
    assert all((r.ux, r.uy) == (r.x, r.y) for r in rows)
    assert [(r.x, r.y) for r in sorted(rows, key=lambda r: r.p)] == sorted(pairs)


def test_replay_equals_sequential_fold_on_random_logs(spark):
    import random
    rnd = random.Random(11)
    creatures, events = [], []
    log_id = 0
    for cid in range(1, 121):
        cap = rnd.randint(1, 60)
        hp = rnd.randint(-10, cap + 15)  # may start above the cap or below 0
        creatures.append((cid, cid % 4, hp, cap, rnd.random() < 0.2, rnd.randint(-5, 5), rnd.randint(-5, 5)))
        for _ in range(rnd.randint(0, 25)):
            log_id += 1
            pos = (rnd.randint(-9, 9), rnd.randint(-9, 9)) if rnd.random() < 0.3 else (None, None)
            row = (log_id, cid, rnd.randint(1, 8), rnd.randint(-30, 25), *pos)
            events.append(row)
            if rnd.random() < 0.1:
                events.append(row)  # a redelivered copy
    state = spark.createDataFrame(creatures, STATE_DDL)
    log = spark.createDataFrame(events, "log_id bigint, target_id bigint, round int, delta bigint, x int, y int")
    net = cb.combine_deltas(cb.dedup_log(log, columns=cb.NET_INPUT))
    got = {(r.id, r.round): (r.hp, r.active, r.x, r.y) for r in cb.replay_deltas(state, net).collect()}
    final = {r.id: (r.hp, r.active, r.x, r.y, r.rounds) for r in
             cb.final_state(state, cb.replay_deltas(state, net)).collect()}
    unique = {e[0]: e for e in events}.values()
    want, want_final = {}, {}
    for cid, _, hp, cap, dead, x, y in creatures:
        rounds = sorted({e[2] for e in unique if e[1] == cid})
        cur, px, py = hp, x, y
        for rd in rounds:
            evs = [e for e in unique if e[1] == cid and e[2] == rd]
            cur = min(cur + sum(e[3] for e in evs), cap)
            spots = [(e[4], e[5]) for e in evs if e[4] is not None]
            if spots:
                px, py = max(spots)
            want[(cid, rd)] = (cur, cur >= 0, px, py)
        want_final[cid] = (cur, cur >= 0 if rounds else not dead, px, py, len(rounds))
    assert got == want
    assert final == want_final
