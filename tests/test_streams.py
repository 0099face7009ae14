"""Streams go on after batches that bring nothing new."""

from __future__ import annotations

import datetime

from lorekeep.operators import index as ix
from lorekeep.streaming import combat_stream, export_stream, index_stream

CREATURES = ("creature_id bigint, encounter_id bigint, name string, faction int, ac int, hp bigint, max_hp bigint,"
             " melee_touch array<int>, melee_range int, ranged_range int, regen int, dr int, move_speed int, x int, y int,"
             " dead boolean")


def test_combat_stream_goes_on_after_a_batch_of_redelivered_events(spark, tmp_path):
    creatures = spark.createDataFrame([(1, 9, "a", 0, 10, 20, 20, [1], 1, 0, 0, 0, 6, 0, 0, False)], CREATURES)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    at = datetime.datetime(2026, 3, 1)
    hit, later = (1, 9, 1, None, 1, "melee", -5, None, None, at), (2, 9, 2, None, 1, "melee", -4, None, None, at)
    for event, hp in ((hit, 15), (hit, 15), (later, 11)):
        spark.createDataFrame([event], combat_stream.LOG_SCHEMA).write.mode("append").parquet(landing)
        combat_stream.start_combat_stream(spark, landing, out, checkpoint).awaitTermination()
        assert [r.hp for r in combat_stream.read_state(spark, creatures, out).collect()] == [hp]


def test_index_stream_goes_on_after_a_batch_without_postings(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    for record, terms in (((None, ["heal"], "u1"), []), ((["Imp"], ["heal"], "u2"), ["heal"]), ((["Elf"], None, "u3"), ["heal"])):
        spark.createDataFrame([record], index_stream.TAGS_SCHEMA).write.mode("append").parquet(landing)
        index_stream.start_index_stream(spark, landing, out, checkpoint).awaitTermination()
        assert [r.term for r in index_stream.read_index(spark, out).collect()] == terms


def test_page_counts_per_term_are_exact_for_small_terms(spark):
    tags = spark.range(3000).selectExpr("concat('u', id) AS url", "array(concat('t', id % 300), 'common') AS spells")
    counts = dict(ix.approx_term_page_counts(tags.unionByName(tags)).collect())
    assert counts.pop("common") == 3000 and set(counts.values()) == {10.0} and len(counts) == 300


def test_split_export_files_keep_their_line_numbers(spark, tmp_path):
    # Made-up exports: one large file, a small one without a final line break, an empty one.
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    folder = tmp_path / "landing" / "day one"
    folder.mkdir(parents=True)
    names = [f"spell {n}" + "!" * (n % 50) for n in range(1, 20_001)]
    lines = ['{"name": "%s"}' % name if n % 1000 else "broken" for n, name in enumerate(names, 1)]
    (folder / "large.jl").write_text("\n".join(lines[:9] + [""] + lines[10:]) + "\n")
    (folder / "small.jl").write_text('{"name": "a"}\n\n{"name": "b"}')
    (folder / "empty.jl").write_text("")
    tasks = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    placed_lines = export_stream.placed_lines
    export_stream.placed_lines = lambda batch: tasks.append(batch.rdd.getNumPartitions()) or placed_lines(batch)
    try:
        export_stream.start_export_stream(spark, landing, out, checkpoint).awaitTermination()
    finally:
        export_stream.placed_lines = placed_lines
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file.split("/")[-1], r.line_no): r.name for r in export_stream.read_export_records(spark, out).collect()}
    want = {("large.jl", n): name for n, name in enumerate(names, 1) if n % 1000 and n != 10}
    assert got == want | {("small.jl", 1): "a", ("small.jl", 3): "b"}
    assert tasks[0] > 5
