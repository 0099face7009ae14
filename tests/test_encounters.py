"""Falls and ends of encounters against a fight walked round by round."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lorekeep.operators import combat as cb
from lorekeep.operators import encounters as en
from lorekeep.plans import combat_jobs as cj

CREATURE_DDL = "creature_id bigint, encounter_id bigint, hp bigint, max_hp bigint, dead boolean, x int, y int"


def outcomes_round_by_round(creatures, vectors, log):
    """Walk every encounter through its rounds, testing all pairs after each one."""
    stance = {v["creature_id"]: v["kinds"] for v in vectors}
    changes, seen = {}, set()
    for e in log:
        if e["log_id"] not in seen:
            seen.add(e["log_id"])
            key = e["target_id"], e["round"]
            changes[key] = changes.get(key, 0) + e["delta"]
    members = {}
    for c in sorted(creatures, key=lambda c: c["creature_id"]):
        members.setdefault(c["encounter_id"], []).append(c)
    found = set()
    for encounter, own in members.items():
        ids = [c["creature_id"] for c in own]
        hp, up = {c["creature_id"]: c["hp"] for c in own}, {c["creature_id"]: not c["dead"] for c in own}
        cap = {c["creature_id"]: c["max_hp"] for c in own}

        def fighting():
            return any(kind == 1 and up[a] and up[b] for a in ids for b, kind in zip(ids, stance.get(a, []), strict=False))

        ended, at = not fighting(), None
        for r in sorted({r for i, r in changes if i in up}):
            if ended:
                break
            for i in ids:
                if (i, r) in changes:
                    hp[i] = min(hp[i] + changes[i, r], cap[i])
                    up[i] = hp[i] >= 0
            if not fighting():
                ended, at = True, r
        found.add((encounter, ended, at, sum(up.values()), sum(hp[i] for i in ids if up[i])))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_outcomes_equal_a_walk_through_the_rounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    tables = [pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist() for name in ("creatures", "relation_vectors", "combat_log")]
    got = {tuple(row) for row in cj.encounter_outcomes(spark, base).collect()}
    assert got == outcomes_round_by_round(*tables)


def small_fight(spark, creatures, vectors, log):
    """Made up for the test: creatures ``(id, encounter, hp, dead)``, stances and changes ``(id, round, delta)``."""
    table = spark.createDataFrame([(i, e, hp, 10, dead, 0, 0) for i, e, hp, dead in creatures], CREATURE_DDL)
    deltas = spark.createDataFrame([(*row, None, None) for row in log], "id bigint, round int, delta bigint, x int, y int")
    state = cb.creature_state(table)
    replay = cb.replay_deltas(state, deltas)
    states = en.all_states(state, replay)
    stances = spark.createDataFrame(vectors, "creature_id bigint, kinds array<int>")
    ends = en.first_peace(stances, table, states)
    return {tuple(row) for row in en.survivors(states, ends).collect()}, {tuple(row) for row in en.falls(state, replay).collect()}


def test_revivals_and_one_way_hostility(spark):
    creatures = [(1, 7, 5, False), (2, 7, 5, False), (3, 8, 5, False), (4, 8, 3, True), (5, 9, 5, False), (6, 9, 4, False)]
    vectors = [(1, [0, 1]), (2, [2, 0]), (3, [0, 1]), (4, [1, 0]), (5, [0, 1])]
    # 2 falls in round 2, when all is over, and comes back in round 4; 6 never falls.
    log = [(2, 1, -3), (2, 2, -3), (2, 4, 9), (2, 5, -20), (6, 3, -1)]
    outcomes, fallen = small_fight(spark, creatures, vectors, log)
    assert outcomes == {(7, True, 2, 1, 5), (8, True, None, 1, 5), (9, False, None, 2, 8)}
    assert fallen == {(2, 2, -1), (2, 5, -12)}


def test_a_revival_in_the_same_round_keeps_the_fight_going(spark):
    creatures = [(1, 1, 5, False), (2, 1, 5, False), (3, 1, 5, True)]
    vectors = [(1, [0, 1, 1])]
    log = [(2, 3, -6), (3, 3, 1), (3, 6, -9)]
    outcomes, _ = small_fight(spark, creatures, vectors, log)
    assert outcomes == {(1, True, 6, 1, 5)}


def test_ties_between_attackers_go_to_the_smaller_id(spark):
    hits = spark.createDataFrame([(4, 1, 1, "melee", -5), (3, 1, 1, "ranged", -2), (3, 1, 1, "melee", -3), (None, 1, 2, "melee", -9),
                                  (5, 1, 2, "heal", -9)], "source_id bigint, target_id bigint, round int, action string, delta bigint")
    fallen = spark.createDataFrame([(1, 1, -1), (1, 2, -3)], "id bigint, round int, hp bigint")
    got = {tuple(row) for row in en.falls_with_attackers(fallen, en.strongest_attackers(hits)).collect()}
    assert got == {(1, 1, -1, 3, 5), (1, 2, -3, None, None)}


def test_nearest_foes_shuffle_no_pairs(spark, sf001):
    plan = cj.nearest_foes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    before_pairs = plan[:plan.index("zip_with")]
    assert "Exchange" not in before_pairs
