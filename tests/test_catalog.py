"""Catalog queries against DuckDB formulations, plus small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lorekeep.operators import catalog as cat
from lorekeep.plans import catalog_jobs as jobs
from tests.oracle import assert_same_bag, duckdb_rows

CASES = [
    (jobs.castable_spells, jobs.CASTABLE_SPELLS_SQL),
    (jobs.spell_class_level, jobs.SPELL_CLASS_LEVEL_SQL),
    (jobs.spells_by_class_level, jobs.SPELLS_BY_CLASS_LEVEL_SQL),
    (jobs.spells_without_components, jobs.SPELLS_WITHOUT_COMPONENTS_SQL),
    (jobs.spell_facet_search, jobs.SPELL_FACET_SEARCH_SQL),
    (jobs.spell_level_histogram, jobs.SPELL_LEVEL_HISTOGRAM_SQL),
    (jobs.spell_component_frequency, jobs.SPELL_COMPONENT_FREQUENCY_SQL),
    (jobs.conflicting_spell_records, jobs.CONFLICTING_SPELL_RECORDS_SQL),
    (jobs.catalog_json_export, jobs.CATALOG_JSON_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_job_matches_duckdb(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_bag(job(spark, base), duckdb_rows(base, sql))


CATALOG_DDL = "name string, levels map<string,string>, components array<string>, SR string"


def small_catalog(spark):
    # Spell records made up for the test.
    rows = [
        ("Ash", {"sorcerer/wizard": "0"}, ["V"], "no"),
        ("Birch", {"sorcerer / wizard": "4"}, ["F"], "yes"),
        ("Cedar", {"sorcerer/ wizard": "2"}, [], "yes (harmless)"),
        ("Elm", {"sorcerer/wizard": "5"}, ["V"], ""),
        ("Fir", {"sorcerer/wizard": "1"}, ["V", "S"], "no"),
        ("Hazel", {"cleric": "1"}, ["V"], "yes"),
        ("Oak", {"sorcerer/wizard": "1"}, None, "no"),
        ("Null levels", None, ["V"], None),
        ("Null code", {"sorcerer/wizard": "1"}, [None, "V"], " yes"),
    ]
    return spark.createDataFrame(rows, CATALOG_DDL)


def test_flagship_small_case(spark):
    got = {r.name for r in cat.catalog_query(small_catalog(spark)).collect()}
    assert got == {"Ash", "Birch", "Cedar", "Null code"}


def test_facet_search_small_case(spark):
    got = {r.name for r in cat.facet_search(small_catalog(spark), codes=["V"], level="1", resistance="yes").collect()}
    assert got == {"Hazel", "Null code"}


def test_project_level_missing_key_is_null(spark):
    got = dict(cat.project_level(small_catalog(spark)).select("name", "level").collect())
    assert got["Birch"] is None and got["Ash"] == "0" and got["Null levels"] is None


def test_results_ignore_partitioning(spark):
    df = small_catalog(spark)
    one = sorted(cat.catalog_query(df.repartition(1)).select("name").collect())
    many = sorted(cat.catalog_query(df.repartition(5)).select("name").collect())
    assert one == many


def test_flagship_plan_has_no_python_and_no_shuffle(spark, sf001):
    plan = jobs.castable_spells(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_versioned_table_keeps_old_versions_readable(spark, tmp_path):
    from lorekeep.sources.storage import commit_version, read_versioned, table_versions
    path = str(tmp_path / "catalog")
    first = small_catalog(spark)
    commit_version(first, path)
    commit_version(first.where(F.col("name") != "Ash"), path)
    assert table_versions(spark, path) == [1, 2]
    assert read_versioned(spark, path, 1).count() == first.count()
    assert read_versioned(spark, path).count() == first.count() - 1
