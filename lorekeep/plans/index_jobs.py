"""Jobs over exported monster records (``monster_tags``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions.text import normalise_name, without_spaces
from lorekeep.operators import index as ix
from lorekeep.operators.catalog import WIZARD
from lorekeep.operators.companions import companions
from lorekeep.plans import keep_result, result_dir
from lorekeep.sources.storage import is_committed, save_text_lines
from lorekeep.sources.tables import read_table


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monster_tags")


def spell_postings(spark: SparkSession, base: str) -> DataFrame:
    """Spell-term and monster-name postings, as a bag."""
    return ix.explode_postings(_tags(spark, base))


SPELL_POSTINGS_SQL = """
SELECT t.term, u.nm AS name
FROM (SELECT unnest(spells) AS term, name AS names FROM monster_tags) t, unnest(t.names) AS u(nm)
"""


def build_index(spark: SparkSession, base: str) -> DataFrame:
    return ix.inverted_index(ix.explode_postings(_tags(spark, base)))


def spell_index_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the spell -> monster-names index and store it."""
    return keep_result(spark, result_dir(spark, "spell_index", base, ["monster_tags"]),
                       lambda: build_index(spark, base))


SPELL_INDEX_BUILD_SQL = """
WITH p AS (SELECT DISTINCT term, name
           FROM (SELECT unnest(spells) AS term, name AS names FROM monster_tags) t, unnest(t.names) AS u(name)
           WHERE term IS NOT NULL AND name IS NOT NULL)
SELECT term, list_sort(list(name)) AS names, array_to_string(list_sort(list(name)), ' | ') AS names_text
FROM p GROUP BY term
"""


def spell_keyword_search(spark: SparkSession, base: str) -> DataFrame:
    """Index entries for healing spells."""
    return ix.keyword_search(build_index(spark, base))


SPELL_KEYWORD_SEARCH_SQL = f"""
SELECT * FROM ({SPELL_INDEX_BUILD_SQL})
WHERE contains(term, 'heal') OR (contains(term, 'cure') AND contains(term, 'wounds'))
"""


def spell_term_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The index entry of the term 'heal'."""
    return ix.term_lookup(build_index(spark, base), "heal")


SPELL_TERM_LOOKUP_SQL = f"SELECT * FROM ({SPELL_INDEX_BUILD_SQL}) WHERE term = 'heal'"


def index_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the index as text lines and return the lines read back."""
    path = result_dir(spark, "index_text_lines", base, ["monster_tags"])
    if is_committed(spark, path):
        return spark.read.text(path).withColumnRenamed("value", "line")
    return save_text_lines(ix.index_lines(build_index(spark, base)), "line", path)


INDEX_TEXT_LINES_SQL = f"SELECT term || ' ::: ' || names_text AS line FROM ({SPELL_INDEX_BUILD_SQL})"


def spell_popularity(spark: SparkSession, base: str) -> DataFrame:
    """The 20 spells listed by the most distinct monster pages."""
    return ix.top_terms(ix.term_page_counts(_tags(spark, base)), 20).select("term", "monsters", "rank")


SPELL_POPULARITY_SQL = """
WITH c AS (SELECT term, count(DISTINCT url) AS monsters
           FROM (SELECT url, unnest(spells) AS term FROM monster_tags) WHERE term IS NOT NULL GROUP BY term)
SELECT term, monsters, CAST(row_number() OVER (ORDER BY monsters DESC, term) AS INTEGER) AS rank
FROM c ORDER BY monsters DESC, term LIMIT 20
"""


def keyword_monsters(spark: SparkSession, base: str) -> DataFrame:
    """Monster pages listing at least one healing spell."""
    return ix.keyword_pages(_tags(spark, base))


KEYWORD_MONSTERS_SQL = """
SELECT url, count(DISTINCT term) AS matches
FROM (SELECT url, unnest(spells) AS term FROM monster_tags)
WHERE contains(term, 'heal') OR (contains(term, 'cure') AND contains(term, 'wounds'))
GROUP BY url
"""


def approx_monsters_per_spell(spark: SparkSession, base: str) -> DataFrame:
    """Distinct monster pages per spell term (exact, so within any allowed error)."""
    return ix.approx_term_page_counts(_tags(spark, base))


def monster_max_spell_level(spark: SparkSession, base: str) -> DataFrame:
    """Per monster page: spells known to the catalog and their highest wizard level."""
    tags = _tags(spark, base)
    catalog = read_table(spark, base, "spell_catalog")
    return max_known_level(tags, catalog)


def max_known_level(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(url, matched, max_level)`` joining normalised spell terms to catalog names.

    The catalog side is reduced to one row per normalised name and the monster
    side to distinct (url, term) pairs before the join, so each pair meets at
    most one catalog row.  A very common term is a skewed join key; adaptive
    execution splits its partition (or broadcasts the catalog side when small).
    """
    wizard = F.filter(F.map_entries("levels"), lambda e: without_spaces(e["key"]) == WIZARD)
    known = (catalog.select(normalise_name("name").alias("nterm"),
                            F.array_max(F.transform(wizard, lambda e: e["value"].try_cast("int"))).alias("lvl"))
             .groupBy("nterm").agg(F.max("lvl").alias("lvl"))
             .withColumn("_hit", F.lit(True)))
    terms = (tags.select("url", F.explode_outer("spells").alias("term"))
             .select("url", normalise_name("term").alias("nterm")).distinct())
    joined = terms.join(known, "nterm", "left")
    return joined.groupBy("url").agg(
        F.count(F.when(F.col("_hit"), F.lit(1))).alias("matched"),
        F.max("lvl").alias("max_level"))


MONSTER_MAX_SPELL_LEVEL_SQL = r"""
WITH known AS (
  SELECT lower(regexp_replace(trim(regexp_replace(name, '\s+', ' ', 'g')), '\s+', ' ', 'g')) AS nterm,
         max(TRY_CAST(v AS INTEGER)) FILTER (WHERE replace(k, ' ', '') = 'sorcerer/wizard') AS lvl
  FROM (SELECT name, unnest(CASE WHEN levels IS NULL OR cardinality(levels) = 0 THEN [NULL] ELSE map_keys(levels) END) AS k,
               unnest(CASE WHEN levels IS NULL OR cardinality(levels) = 0 THEN [NULL] ELSE map_values(levels) END) AS v
        FROM spell_catalog)
  GROUP BY 1),
terms AS (
  SELECT DISTINCT url, lower(trim(regexp_replace(term, '\s+', ' ', 'g'))) AS nterm
  FROM (SELECT url, unnest(CASE WHEN spells IS NULL OR len(spells) = 0 THEN [NULL] ELSE spells END) AS term
        FROM monster_tags))
SELECT t.url, count(k.nterm) AS matched, CAST(max(k.lvl) AS INTEGER) AS max_level
FROM terms t LEFT JOIN known k ON t.nterm = k.nterm
GROUP BY t.url
"""


def spell_companions(spark: SparkSession, base: str) -> DataFrame:
    """For each spell, the five spells that most typically stand beside it on monster pages."""
    listed = read_table(spark, base, "monster_tags").select("url", F.explode("spells").alias("term"))
    return companions(listed, k=5)


SPELL_COMPANIONS_SQL = """
WITH t AS (SELECT DISTINCT url, term FROM (SELECT url, unnest(spells) AS term FROM monster_tags) WHERE term IS NOT NULL),
n AS (SELECT term, count(*) AS n FROM t GROUP BY term),
p AS (SELECT a.term, b.term AS companion, count(*) AS together
      FROM t a JOIN t b ON a.url = b.url AND a.term <> b.term GROUP BY ALL),
s AS (SELECT p.*, p.together / (x.n + y.n - p.together) AS share
      FROM p JOIN n x ON x.term = p.term JOIN n y ON y.term = p.companion)
SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY share DESC, companion) AS INTEGER) AS rank
FROM s QUALIFY rank <= 5
"""
