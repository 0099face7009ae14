"""Jobs over the exported spell catalog (``spell_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorekeep.operators import catalog as cat
from lorekeep.plans import result_dir
from lorekeep.sources.storage import is_committed
from lorekeep.sources.spell_exports import CATALOG_SCHEMA, json_scan, json_sink
from lorekeep.sources.tables import read_table


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spell_catalog")


def castable_spells(spark: SparkSession, base: str) -> DataFrame:
    """Wizard spells of level 0-4 needing neither somatic nor material components."""
    return cat.catalog_query(_catalog(spark, base))


CASTABLE_SPELLS_SQL = """
SELECT name, components FROM spell_catalog
WHERE components IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(components) AS c) WHERE c IN ('S', 'M'))
  AND EXISTS (SELECT 1 FROM (SELECT unnest(map_keys(levels)) AS k, unnest(map_values(levels)) AS v)
              WHERE replace(k, ' ', '') = 'sorcerer/wizard' AND v IN ('0', '1', '2', '3', '4'))
"""


def spell_class_level(spark: SparkSession, base: str) -> DataFrame:
    """Each spell's level under the exact key ``sorcerer/wizard``."""
    return cat.project_level(_catalog(spark, base))


SPELL_CLASS_LEVEL_SQL = """
SELECT name, CASE WHEN levels IS NULL THEN NULL ELSE levels['sorcerer/wizard'] END AS level
FROM spell_catalog
"""


def spells_by_class_level(spark: SparkSession, base: str) -> DataFrame:
    """Spells whose wizard level, under any spelling of the class, is 0 to 4."""
    return cat.filter_levels(_catalog(spark, base))


SPELLS_BY_CLASS_LEVEL_SQL = """
SELECT * FROM spell_catalog
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(map_keys(levels)) AS k, unnest(map_values(levels)) AS v)
              WHERE replace(k, ' ', '') = 'sorcerer/wizard' AND v IN ('0', '1', '2', '3', '4'))
"""


def spells_without_components(spark: SparkSession, base: str) -> DataFrame:
    """Spells needing neither somatic nor material components."""
    return cat.exclude_codes(_catalog(spark, base))


SPELLS_WITHOUT_COMPONENTS_SQL = """
SELECT * FROM spell_catalog
WHERE components IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(components) AS c) WHERE c IN ('S', 'M'))
"""


def spell_facet_search(spark: SparkSession, base: str) -> DataFrame:
    """Spells named like 'ward', with V, some class at level 1 and resistance 'yes'."""
    return cat.facet_search(_catalog(spark, base), name="ward", codes=["V"], level="1", resistance="yes")


SPELL_FACET_SEARCH_SQL = """
SELECT * FROM spell_catalog
WHERE contains(lower(name), 'ward')
  AND components IS NOT NULL AND list_contains(components, 'V')
  AND list_contains(map_values(levels), '1')
  AND starts_with(lower(regexp_replace(SR, '^\\s+|\\s+$', '', 'g')), 'yes')
"""


def spell_level_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pages per (class, level), class spellings folded."""
    return cat.level_histogram(_catalog(spark, base))


SPELL_LEVEL_HISTOGRAM_SQL = """
SELECT replace(k, ' ', '') AS class, v AS level, count(DISTINCT source_url) AS spells
FROM (SELECT source_url, unnest(map_keys(levels)) AS k, unnest(map_values(levels)) AS v FROM spell_catalog)
GROUP BY 1, 2
"""


def spell_component_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pages per component code."""
    return cat.component_frequency(_catalog(spark, base))


SPELL_COMPONENT_FREQUENCY_SQL = """
SELECT code, count(DISTINCT source_url) AS spells
FROM (SELECT source_url, unnest(components) AS code FROM spell_catalog)
WHERE code IS NOT NULL
GROUP BY code
"""


def conflicting_spell_records(spark: SparkSession, base: str) -> DataFrame:
    """Pages exported more than once with differing content."""
    return cat.conflicting_records(_catalog(spark, base))


CONFLICTING_SPELL_RECORDS_SQL = """
WITH v AS (
  SELECT source_url,
         CASE WHEN levels IS NULL THEN NULL ELSE list_sort(map_entries(levels)) END AS lv,
         name, SR, components
  FROM spell_catalog)
SELECT source_url, count(DISTINCT (name, SR, components, lv)) AS versions, count(*) AS copies
FROM v GROUP BY source_url
HAVING count(DISTINCT (name, SR, components, lv)) >= 2
"""


def catalog_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the catalog as JSON lines and return the files read back."""
    path = result_dir(spark, "catalog_json_export", base, ["spell_catalog"])
    if not is_committed(spark, path):
        json_sink(_catalog(spark, base).select(*[f.name for f in CATALOG_SCHEMA.fields]), path)
    return json_scan(spark, path, CATALOG_SCHEMA)


CATALOG_JSON_EXPORT_SQL = "SELECT name, levels, components, SR, source_url FROM spell_catalog"
