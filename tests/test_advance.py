"""Advances to contact against a fight walked step by step."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lorekeep.operators.advance import advance
from lorekeep.plans import combat_jobs as cj


def apart(a, b):
    dx, dy = abs(a[0] - b[0]), abs(a[1] - b[1])
    return max(dx, dy) + min(dx, dy) // 2


def walk(at, goal, speed, reach):
    """One creature's steps, each paid for as it is taken."""
    while apart(at, goal) > reach and apart(at, goal) != 0 and speed >= 1:
        dx, dy = goal[0] - at[0], goal[1] - at[1]
        step = (dx > 0) - (dx < 0), (dy > 0) - (dy < 0)
        if abs(dx) == abs(dy):
            speed -= 1.5
        else:
            step, speed = ((step[0], 0) if abs(dx) > abs(dy) else (0, step[1])), speed - 1
        at = at[0] + step[0], at[1] + step[1]
    return at


def advance_step_by_step(creatures, vectors):
    stance = {v["creature_id"]: v["kinds"] for v in vectors}
    members, found = {}, set()
    for c in sorted(creatures, key=lambda c: c["creature_id"]):
        members.setdefault(c["encounter_id"], []).append(c)
    for own in members.values():
        foes = [[] if c["dead"] else [n for n, (kind, o) in enumerate(zip(stance.get(c["creature_id"], []), own)) if kind == 1 and not o["dead"]]
                for c in own]
        at = [(c["x"], c["y"]) for c in own]
        contact, seen, r = [None] * len(own), set(), 0
        while tuple(at) not in seen:
            seen.add(tuple(at))
            after = list(at)
            for n, c in enumerate(own):
                if foes[n]:
                    goal = min(foes[n], key=lambda f: (apart(at[n], at[f]), f))
                    if contact[n] is None and apart(at[n], at[goal]) <= c["melee_range"]:
                        contact[n] = r
                    after[n] = walk(at[n], at[goal], c["move_speed"], c["melee_range"])
            at, r = after, r + 1
        found |= {(c["creature_id"], *at[n], contact[n]) for n, c in enumerate(own)}
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_advance_equals_single_steps(spark, request, folder):
    base = request.getfixturevalue(folder)
    tables = [pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist() for name in ("creatures", "relation_vectors")]
    got = [tuple(row) for row in cj.advance_to_contact(spark, base).collect()]
    assert len(got) == len(tables[0]) and set(got) == advance_step_by_step(*tables)


def test_chases_in_a_circle_end_and_idle_creatures_stay(spark):
    """Each of three pursues the next; ties, a fallen foe, no vector, no speed and reach 0 are in the second encounter."""
    creatures = [(1, 1, 0, 0, 3, 1, False), (2, 1, 9, 0, 3, 1, False), (3, 1, 4, 8, 3, 1, False),
                 (4, 2, 0, 0, 9, 0, False), (5, 2, 6, 6, 0, 1, False), (6, 2, -6, 6, 5, 1, False), (7, 2, 1, 1, 5, 1, True), (8, 2, 2, 2, 5, 1, False)]
    vectors = [(1, [0, 1, 2]), (2, [2, 0, 1]), (3, [1, 2, 0]), (4, [0, 1, 1, 1, 0, 1]), (5, [1, 0, 0, 0, 0]), (6, [0, 0, 0, 1, 0]), (7, [1, 1, 1, 0, 1])]
    names = ["creature_id", "encounter_id", "x", "y", "move_speed", "melee_range", "dead"]
    table = spark.createDataFrame(creatures, "creature_id bigint, encounter_id bigint, x int, y int, move_speed int, melee_range int, dead boolean")
    got = advance(spark.createDataFrame(vectors, "creature_id bigint, kinds array<int>"), table).collect()
    want = advance_step_by_step([dict(zip(names, c)) for c in creatures], [dict(creature_id=i, kinds=k) for i, k in vectors])
    assert {tuple(r) for r in got} == want
    assert {(7, 1, 1, None), (8, 2, 2, None)} <= want


def test_no_creatures(spark, sf0001):
    creatures, vectors = (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).where("false") for name in ("creatures", "relation_vectors"))
    assert advance(vectors, creatures).collect() == []
