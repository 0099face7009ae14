"""Attacks checked against the fight's state, and page wordings followed through time."""

from __future__ import annotations

import datetime
import random
from itertools import groupby

import pytest

from lorekeep.operators import audit
from lorekeep.operators import combat as cb
from lorekeep.operators import crawl as cr
from lorekeep.plans import combat_jobs as cj
from lorekeep.plans import page_jobs as pj
from tests.oracle import assert_same_bag, duckdb_rows

CREATURES = ("creature_id bigint, encounter_id bigint, hp bigint, max_hp bigint, dead boolean, x int, y int,"
             " melee_range int, ranged_range int")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_audit_equals_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_bag(cj.combat_log_audit(spark, base), duckdb_rows(base, cj.COMBAT_LOG_AUDIT_SQL))


def test_attacks_are_judged_at_their_moment(spark):
    creatures = spark.createDataFrame([(1, 9, 5, 5, False, 0, 0, 1, 6), (2, 9, 5, 5, False, 9, 0, 1, 6), (3, 9, 5, 5, True, 1, 0, 1, 6),
                                       (7, 8, 5, 5, False, 0, 0, 1, 6)], CREATURES)
    vectors = spark.createDataFrame([(1, [0, 1, 2]), (2, [1, 0])], "creature_id bigint, kinds array<int>")
    # Creature 1 walks next to 2 in round 2, and 2 falls in round 3.
    log = spark.createDataFrame([(1, 2, 0, 8, 0), (2, 3, -9, None, None)], "target_id bigint, round int, delta bigint, x int, y int")
    attacks = spark.createDataFrame(
        [(10, 1, 1, 2, "melee"), (11, 2, 1, 2, "melee"), (12, 2, 1, 2, "ranged"), (13, 3, 2, 1, "melee"), (14, 4, 2, 3, "ranged"),
         (15, 1, 1, 7, "melee"), (16, 1, None, 2, "melee"), (17, 1, 1, 99, "melee"), (18, 1, 1, None, "ranged")],
        "log_id bigint, round int, source_id bigint, target_id bigint, action string")
    state = cb.creature_state(creatures)
    replay = cb.replay_deltas(state, cb.combine_deltas(log))
    got = {r.log_id: (r.distance, r.faults) for r in audit.attack_faults(attacks, state, replay, vectors, creatures).collect()}
    assert got == {
        10: (9, ["out of reach"]), 11: (1, []), 12: (1, ["out of reach"]), 13: (1, []),
        14: (8, ["attacker down", "target down", "not a foe", "out of reach"]), 15: (0, ["not a foe"]),
        16: (None, ["unknown"]), 17: (None, ["unknown"]), 18: (None, ["unknown"])}


def test_wordings_follow_each_other_without_gaps(spark):
    rnd = random.Random(3)
    day = datetime.datetime(2026, 3, 1)
    fetches = [(f"u{rnd.randrange(5)}", n, day + datetime.timedelta(hours=rnd.randrange(40)), rnd.choice(["a", "A", "", None]))
               for n in range(200)]
    want = []
    for url, own in groupby(sorted(fetches, key=lambda f: (f[0], f[2], f[1])), key=lambda f: f[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda f: (f[3] is None, f[3]))]
        ends = [run[0][2] for run in runs[1:]] + [None]
        want += [(url, n, run[0][1], run[0][2], end, len(run), run[0][3]) for n, (run, end) in enumerate(zip(runs, ends, strict=True), 1)]
    rows = spark.createDataFrame(fetches, "url string, page_id bigint, fetched_at timestamp_ntz, text string")
    assert_same_bag(cr.text_versions(rows), want)


def test_history_of_stored_pages(spark, tmp_path):
    page = '<h1>Ward</h1><div class="article-content"><p>{}</p></div>'
    url = "https://wiki.test/magic/all-spells/ward/"
    at = [datetime.datetime(2026, 3, n) for n in range(1, 7)]
    rows = [(1, url, "spell", at[0], 200, page.format("old")), (1, url, "spell", at[0], 200, page.format("old")),
            (2, url, "spell", at[1], 500, None), (3, url, "spell", at[2], 200, page.format("old")),
            (4, url, "spell", at[3], 200, page.format("new")), (5, url, "spell", at[4], 200, "<h1>Ward</h1>"),
            (6, "https://wiki.test/magic/", "spell", at[5], 200, page.format("list"))]
    spark.createDataFrame(rows, "page_id bigint, url string, spider string, fetched_at timestamp_ntz, status int, html string") \
        .write.parquet(f"{tmp_path}/crawled_pages.parquet")
    got = [(r.version, r.page_id, r.valid_from, r.valid_to, r.fetches, r.text) for r in pj.spell_text_history(spark, str(tmp_path)).orderBy("version").collect()]
    assert [g[:5] for g in got] == [(1, 1, at[0], at[3], 2), (2, 4, at[3], at[4], 1), (3, 5, at[4], None, 1)]
    assert "old" in got[0][5] and "new" in got[1][5] and got[2][5] is None
