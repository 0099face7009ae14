"""Export ingest and schema report against a plain-Python reading of the same lines."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from lorekeep.plans import catalog_jobs, export_jobs
from lorekeep.sources.spell_exports import flatten_schema, json_scan, RECORD_SCHEMA
from tests.oracle import assert_same_bag


def python_records(base: str):
    rows = duckdb.connect().execute(
        f"select file, line_no, line, max(line_no) over (partition by file) from "
        f"read_parquet('{base}/spell_feed.parquet')").fetchall()
    good, bad = [], []
    for file, line_no, line, last in rows:
        is_array = file.endswith(".json")
        if not line.strip() or (is_array and line_no in (1, last)):
            continue
        text = line[:-1] if is_array and line.endswith(",") else line
        try:
            value = json.loads(text)
        except ValueError:
            bad.append((file, line_no, line))
            continue
        if not isinstance(value, dict):
            bad.append((file, line_no, line))
            continue
        levels = value.get("levels")
        comps = value.get("components")
        good.append((file, line_no, value.get("name"), levels, comps, value.get("SR")))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python_json(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    good, bad = python_records(base)
    assert_same_bag(export_jobs.spell_export_ingest(spark, base), good)
    from lorekeep.plans import result_dir
    quarantine = spark.read.parquet(result_dir(spark, "spell_export_ingest", base, ["spell_feed"]) + "/quarantine")
    assert_same_bag(quarantine, bad)


def test_castable_from_exports(spark, sf001):
    good, _ = python_records(sf001)
    want = [(f, n, name, comps) for f, n, name, levels, comps, _ in good
            if levels and any(k.replace(" ", "") == "sorcerer/wizard" and v in "01234" and len(v) == 1
                              for k, v in levels.items())
            and comps is not None and not any(c in ("S", "M") for c in comps)]
    assert_same_bag(export_jobs.export_castable_spells(spark, sf001), want)


def test_schema_report_lists_every_key(spark, sf001):
    good, _ = python_records(sf001)
    rows = duckdb.connect().execute(f"select line from read_parquet('{sf001}/spell_feed.parquet')").fetchall()
    top, level_keys = set(), set()
    for (line,) in rows:
        try:
            value = json.loads(line[:-1] if line.endswith(",") else line)
        except ValueError:
            continue
        if isinstance(value, dict):
            top.update(value)
            level_keys.update((value.get("levels") or {}).keys())
    report = dict(export_jobs.catalog_schema_report(spark, sf001).collect())
    want = {k: "string" for k in top - {"levels", "components"}}
    want["components"] = "array<string>"
    want.update({f"levels.{k}": "string" for k in level_keys})
    assert report == want
    assert {"levels.sorcerer/wizard", "levels.sorcerer / wizard"} <= set(report)


def test_json_round_trip_of_odd_values(spark, tmp_path):
    # Made-up records with the awkward values an export can hold.
    rows = [("  Ætherial  ", {"sorcerer/wizard": "1", "a\"b": None}, [], " no", "u1"),
            (None, {}, None, None, "u2"), ("x", None, [None, "V"], "", "u3"), ("x", None, [None, "V"], "", "u3")]
    df = spark.createDataFrame(rows, "name string, levels map<string,string>, components array<string>, "
                                     "SR string, source_url string")
    from lorekeep.sources.spell_exports import CATALOG_SCHEMA, json_sink
    json_sink(df, str(tmp_path / "out"))
    assert_same_bag(json_scan(spark, str(tmp_path / "out"), CATALOG_SCHEMA), rows)


def test_array_layout_reads_like_lines(spark, tmp_path):
    records = [{"name": "Ash", "levels": {"sorcerer/wizard": "0"}, "components": ["V"], "SR": "no"},
               {"name": "Birch", "levels": {}, "components": None, "SR": "yes"}]
    (tmp_path / "a.json").write_text("[\n" + ",\n".join(json.dumps(r) for r in records) + "\n]\n")
    (tmp_path / "b.jl").write_text("\n".join(json.dumps(r) for r in records) + "\n")
    whole = json_scan(spark, str(tmp_path / "a.json"), RECORD_SCHEMA, array=True)
    lines = json_scan(spark, str(tmp_path / "b.jl"), RECORD_SCHEMA)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, lines.collect()), key=str)
    assert [p for p, _ in flatten_schema(RECORD_SCHEMA)] == ["name", "levels", "components", "SR"]


def test_only_whole_single_objects_are_records(spark):
    # Made-up export lines, good and damaged.
    lines = [("f.jl", 1, '{"name": "a", "components": ["V"]}'), ("f.jl", 2, '{"name": "c"} junk'),
             ("f.jl", 3, '{"name":"h"}{"name":"i"}'), ("f.jl", 4, '{"name": "d"},'), ("f.jl", 5, "null"),
             ("f.jl", 6, '{"name": "f", "components": "V"}'), ("f.jl", 7, " {} "), ("f.jl", 8, '{"name": "tr'),
             ("f.jl", 9, "   "), ("f.jl", 10, '[{"name": "x"}]'), ("f.jl", 11, "{'name': 'q'}")]
    from lorekeep.sources.spell_exports import parse_export_lines
    parsed = parse_export_lines(spark.createDataFrame(lines, "file string, line_no bigint, line string"))
    assert sorted(r.line_no for r in parsed.records.collect()) == [1, 7]
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [2, 3, 4, 5, 6, 8, 10, 11]
