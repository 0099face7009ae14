"""Jobs over stored crawl responses (``crawled_pages``).

The wiki lives under one host; list pages link to detail pages:
spell lists (``/magic/spell-lists/``) link from the first text cell of each
row, monster lists (``/bestiary/by-cr/``) from the cells of an article table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions import markup as mk
from lorekeep.functions.text import cut_fragment, normalise_name
from lorekeep.operators import catalog as cat
from lorekeep.operators import crawl as cr
from lorekeep.operators import graph as g
from lorekeep.operators import index as ix
from lorekeep.operators import text_search as ts
from lorekeep.operators.catalog import WIZARD
from lorekeep.plans import keep_result, result_dir
from lorekeep.session import output_dir
from lorekeep.sources.storage import commit_version, fingerprint, is_committed, read_versioned, save_table
from lorekeep.sources.tables import read_table, table_path

SITE_HOST = "www.grimoire.test"
SPELL_LIST_PATH = "/magic/spell-lists/"
MONSTER_LIST_PATH = "/bestiary/by-cr/"
SPELL_PAGE_PATH = "/magic/all-spells/"
MONSTER_PAGE_PATH = "/bestiary/monsters/"
_FETCH_KEYS = ("url", "page_id", "fetched_at")


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawled_pages")


def crawl_latest_pages(spark: SparkSession, base: str) -> DataFrame:
    """One current response per url: its latest successful fetch, with its fetch count."""
    pages = _pages(spark, base)
    return cr.latest_fetches(pages).join(cr.fetch_counts(pages), "url").select(
        "url", "page_id", "spider", "fetched_at", "html", "fetches")


CRAWL_LATEST_PAGES_SQL = """
WITH ok AS (SELECT * FROM crawled_pages WHERE status = 200 AND html IS NOT NULL),
best AS (SELECT url, arg_max({'page_id': page_id, 'spider': spider, 'fetched_at': fetched_at, 'html': html},
                             (fetched_at, page_id)) AS b FROM ok GROUP BY url),
n AS (SELECT url, count(DISTINCT page_id) AS fetches FROM crawled_pages GROUP BY url)
SELECT best.url, b.page_id, b.spider, b.fetched_at, b.html, n.fetches FROM best JOIN n USING (url)
"""


def _successful_parsed(spark: SparkSession, base: str, parts, spider: str | None = None) -> DataFrame:
    pages = cr.successful(_pages(spark, base))
    if spider is not None:
        pages = pages.where(F.col("spider") == spider)
    return cr.distinct_pages(cr.parsed(pages, parts))


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Links of every stored page in the list, article and all scopes."""
    links = cr.extract_links(cr.successful(_pages(spark, base)))
    return links.dropDuplicates(["page_id", "scope", "pos"]).select("page_id", "scope", "pos", "href", "target")


def _seed_links(spark: SparkSession, base: str) -> DataFrame:
    """``(url, target)`` of the list pages' links in the scope of each list kind."""
    pages = _pages(spark, base)
    path = cr.path_of(F.col("url"))
    lists = pages.where(F.coalesce(path.startswith(SPELL_LIST_PATH) | path.startswith(MONSTER_LIST_PATH), F.lit(False)))
    # Parsed where they are read: only links, not bodies, are shuffled to find each list's latest fetch.
    seeds = cr.latest_rows(cr.parsed(cr.successful(lists), ["links"], keep=_FETCH_KEYS), ["p"])
    links = cr.page_links(seeds, keep=("url",))
    seed_path = cr.path_of(F.col("url"))
    scope = F.when(seed_path.startswith(SPELL_LIST_PATH), "list").otherwise("article")
    return links.where(F.col("scope") == scope).select("url", "target")


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """In-domain link targets of the list pages, without fragment, distinct."""
    return cr.link_frontier(_seed_links(spark, base), SITE_HOST)


def crawl_follow_links(spark: SparkSession, base: str) -> DataFrame:
    """Stored responses of the pages one hop from the list pages."""
    frontier = crawl_frontier(spark, base)
    return cr.follow_links(_pages(spark, base), frontier, ["page_id", "url", "fetched_at", "status"])


def dead_links(spark: SparkSession, base: str) -> DataFrame:
    """Frontier urls never fetched successfully, and whether they were fetched at all."""
    frontier = crawl_frontier(spark, base)
    # Only a success flag leaves the scan, and only rows of frontier urls are aggregated.
    flags = _pages(spark, base).select("url", ((F.col("status") == 200) & F.col("html").isNotNull()).alias("ok"))
    seen = (flags.join(frontier.select("url"), "url", "left_semi")
            .groupBy("url").agg(F.max("ok").alias("_ok")))
    j = frontier.join(seen, "url", "left")
    return j.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "url", "source_pages", F.col("_ok").isNotNull().alias("fetched"))


def page_headings(spark: SparkSession, base: str) -> DataFrame:
    """Text nodes under the h1 headings of every stored page."""
    return cr.distinct_pages(cr.extract_headings(cr.successful(_pages(spark, base))))


def page_spell_terms(spark: SparkSession, base: str) -> DataFrame:
    """Distinct texts of the spell-class links of every monster page."""
    monsters = cr.successful(_pages(spark, base)).where(F.col("spider") == "monster")
    return cr.distinct_pages(cr.extract_terms(monsters, "spell"))


def _spell_fields(spark: SparkSession, base: str) -> DataFrame:
    p = _successful_parsed(spark, base, ["headings", "markup"], spider="spell")
    return cr.article_fields(p, ["page_id"])


def article_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Markup of the article container's child elements of every spell page."""
    spells = cr.successful(_pages(spark, base)).where(F.col("spider") == "spell")
    return cr.distinct_pages(cr.extract_block(spells, "article-content")).select("page_id", "markup")


def article_clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Article markup with links unwrapped and spaces collapsed, and its flat form."""
    return _spell_fields(spark, base).select("page_id", "clean", "flat")


def spell_labelled_fields(spark: SparkSession, base: str) -> DataFrame:
    """Level, components and resistance texts after their bold labels."""
    return _spell_fields(spark, base).select("page_id", "level", "components", "resistance")


def spell_level_maps(spark: SparkSession, base: str) -> DataFrame:
    """Class -> level maps of every spell page."""
    return _spell_fields(spark, base).select("page_id", mk.parse_levels(F.col("level")).alias("levels"))


def spell_component_codes(spark: SparkSession, base: str) -> DataFrame:
    """Component codes of every spell page."""
    return _spell_fields(spark, base).select("page_id", mk.parse_codes(F.col("components")).alias("codes"))


def spell_record_validation(spark: SparkSession, base: str) -> DataFrame:
    """ok / warning / rejected status of every spell page, with the reason."""
    return cr.catalog_records(_spell_fields(spark, base), ["page_id"]).select("page_id", "status", "reason")


def _fetches_of(spark: SparkSession, base: str, spider: str, path: str) -> DataFrame:
    """Successful fetches of one spider's pages under a path (filters reach the scan)."""
    return cr.successful(cr.with_path_prefix(_pages(spark, base).where(F.col("spider") == spider), path))


def spell_records(spark: SparkSession, base: str) -> DataFrame:
    """Validated records of the latest successful spell page fetch per url.

    Every successful fetch is parsed where it is read (no shuffle), and the
    latest one per url is then chosen among the compact records.
    """
    pages = _fetches_of(spark, base, "spell", SPELL_PAGE_PATH)
    fields = cr.article_fields(cr.parsed(pages, ["headings", "markup"], keep=_FETCH_KEYS), list(_FETCH_KEYS))
    records = cr.catalog_records(fields, list(_FETCH_KEYS))
    columns = ["page_id", "name", "levels", "components", "SR", "status", "reason"]
    return cr.latest_rows(records, columns + ["fetched_at"]).select("url", *columns)


def spell_text_history(spark: SparkSession, base: str) -> DataFrame:
    """Every wording of each spell's rules text with the time it was valid, stored as a table."""
    def build() -> DataFrame:
        pages = _fetches_of(spark, base, "spell", SPELL_PAGE_PATH)
        fields = cr.article_fields(cr.parsed(pages, ["headings", "markup"], keep=_FETCH_KEYS), list(_FETCH_KEYS))
        texts = fields.select(*_FETCH_KEYS, F.col("flat").alias("text"))
        return cr.text_versions(cr.distinct_pages(texts))

    return keep_result(spark, result_dir(spark, "spell_text_history", base, ["crawled_pages"]), build)


def spell_text_search(spark: SparkSession, base: str) -> DataFrame:
    """Spell pages about frost or wards, scored from a stored index of every word of the latest pages."""
    out = result_dir(spark, "spell_text_search", base, ["crawled_pages"])
    if not is_committed(spark, f"{out}/index"):
        # Line ends that a mail-style export put inside words go before the page is parsed.
        pages = _fetches_of(spark, base, "spell", SPELL_PAGE_PATH).withColumn("html", F.replace("html", F.lit("=\r\n"), F.lit("")))
        words = cr.parsed(pages, ["texts"], keep=_FETCH_KEYS).select(*_FETCH_KEYS, ts.words_of(F.col("p.texts")).alias("words"))
        latest = save_table(cr.latest_rows(words, ["words"]), f"{out}/pages")
        save_table(ts.page_lengths(latest), f"{out}/lengths")
        save_table(ts.word_index(latest), f"{out}/index")
    return ts.search(spark.read.parquet(f"{out}/index"), spark.read.parquet(f"{out}/lengths"), ["frost", "ward"])


RECORD_COLUMNS = ["url", "name", "levels", "components", "SR", "status"]


def spell_pages_to_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records of the latest spell pages as the catalog table; rejects quarantined."""
    out = result_dir(spark, "spell_pages_to_catalog", base, ["crawled_pages"])
    if is_committed(spark, f"{out}/catalog"):
        return spark.read.parquet(f"{out}/catalog")
    records = save_table(spell_records(spark, base), f"{out}/_all_records")
    save_table(records.where(F.col("status") == "rejected").select("url", "page_id", "reason"), f"{out}/quarantine")
    return save_table(records.where(F.col("status") != "rejected").select(*RECORD_COLUMNS), f"{out}/catalog")


def monster_tags_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """One tagged record per monster url, from its latest successful fetch."""
    pages = _fetches_of(spark, base, "monster", MONSTER_PAGE_PATH)
    tags = cr.tagged_records(cr.parsed(pages, ["headings", "terms"], keep=_FETCH_KEYS), list(_FETCH_KEYS))
    return cr.latest_rows(tags, ["name", "spells", "fetched_at", "page_id"]).select("url", "name", "spells")


def monster_pages_to_tags(spark: SparkSession, base: str) -> DataFrame:
    """One tagged record per monster page, stored as a table."""
    return keep_result(spark, result_dir(spark, "monster_pages_to_tags", base, ["crawled_pages"]),
                       lambda: monster_tags_from_pages(spark, base))


def pages_to_castable_spells(spark: SparkSession, base: str) -> DataFrame:
    """The flagship catalog query over records extracted from the stored pages."""
    accepted = spell_records(spark, base).where(F.col("status") != "rejected")
    return cat.catalog_query(accepted, columns=("url", "name", "components"))


def monster_pages_to_index(spark: SparkSession, base: str) -> DataFrame:
    """The spell -> monster-names index built from the stored monster pages."""
    return keep_result(spark, result_dir(spark, "monster_pages_to_index", base, ["crawled_pages"]),
                       lambda: ix.inverted_index(ix.explode_postings(monster_tags_from_pages(spark, base))))


def crawled_link_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Twenty PageRank rounds over the links recovered from the latest page fetches."""
    pages = cr.successful(_pages(spark, base))
    parsed = cr.parsed(pages, ["links"], keep=_FETCH_KEYS)
    latest = cr.latest_rows(parsed, ["p", "fetched_at", "page_id"])
    links = cr.page_links(latest, keep=("url",))
    dst = cut_fragment(F.col("target"))
    host = F.lower(F.try_parse_url(dst, F.lit("HOST")))
    scheme = F.lower(F.try_parse_url(dst, F.lit("PROTOCOL")))
    keep = (F.col("scope") == "all") & F.coalesce(scheme.isin("http", "https") & (host == SITE_HOST), F.lit(False))
    targets = links.where(keep).select(F.col("url").alias("src"), dst.alias("dst"))
    out_degree = targets.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    out = output_dir(spark, "crawled_link_pagerank", base)
    run = f"{out}/run-" + fingerprint(spark, table_path(base, "crawled_pages"))
    # The recovered graph is stored once, so the rounds never re-read or re-parse pages.
    if is_committed(spark, f"{run}/edges") and is_committed(spark, f"{run}/sources"):
        edges, sources = spark.read.parquet(f"{run}/edges"), spark.read.parquet(f"{run}/sources")
    else:
        latest.persist(StorageLevel.MEMORY_AND_DISK)  # parsed once for both tables
        try:
            edges = save_table(targets.join(out_degree, "src"), f"{run}/edges")
            sources = save_table(latest.select(F.col("url").alias("id")), f"{run}/sources")
        finally:
            latest.unpersist()
    return keep_result(spark, f"{run}/ranks", lambda: g.pagerank(edges, sources, f"{run}/rounds", iterations=20))


def catalog_merge_recrawl(spark: SparkSession, base: str) -> DataFrame:
    """The exported catalog with re-crawled pages replaced by their fresh records.

    The merged catalog is committed as a new version of the table; readers
    see the previous or the new version, never a mix.
    """
    updates = spell_pages_to_catalog(spark, base)
    catalog = read_table(spark, base, "spell_catalog")
    kept = catalog.join(updates.select(F.col("url").alias("source_url")), "source_url", "left_anti")
    merged = kept.select("name", "levels", "components", "SR", "source_url", F.lit("catalog").alias("origin")).unionByName(
        updates.select("name", "levels", "components", "SR", F.col("url").alias("source_url"),
                       F.lit("crawl").alias("origin")))
    path = output_dir(spark, "catalog_merge_recrawl", base)
    commit_version(merged, path)
    return read_versioned(spark, path)


def spell_level_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Merged catalog rows per source page and wizard level, to check the merge end to end.

    The wizard level may stand under any spelling of the class name, spaces
    aside; a row whose spellings disagree counts under each of its levels.
    """
    levels = F.array_distinct(F.transform(
        F.filter(F.map_entries("levels"), lambda e: (F.replace(e["key"], F.lit(" "), F.lit("")) == WIZARD) & e["value"].isNotNull()),
        lambda e: e["value"]))
    found = catalog_merge_recrawl(spark, base).select("source_url", "origin", F.explode(levels).alias("level"))
    return found.groupBy("source_url", "level", "origin").agg(F.count("*").alias("spells")).select(
        "source_url", "level", "spells", "origin")


def crawl_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Fetch health per spider and site section (the first two path segments).

    Per (spider, section): urls fetched, stored responses (distinct page ids),
    urls with at least one status-200 response, and urls whose latest fetch
    (greatest fetched_at, then page_id) did not return 200.  Only narrow
    columns are read; page bodies never leave the scan.
    """
    pages = _pages(spark, base).select("page_id", "url", "spider", "fetched_at", "status")
    section = F.regexp_extract(F.coalesce(cr.path_of(F.col("url")), F.lit("")), r"^(/[^/]*/[^/]*/?)", 1)
    keyed = pages.withColumn("section", section).withColumn("ok", F.col("status") == 200)
    per_url = keyed.groupBy("spider", "section", "url").agg(
        F.count_distinct("page_id").alias("responses"),
        F.max("ok").alias("any_ok"),
        F.max_by("ok", F.struct("fetched_at", "page_id")).alias("latest_ok"))
    return per_url.groupBy("spider", "section").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("responses").alias("responses"),
        F.count(F.when(F.col("any_ok"), 1)).alias("ok_urls"),
        F.count(F.when(~F.col("latest_ok"), 1)).alias("latest_failed"))


CRAWL_STATUS_REPORT_SQL = r"""
WITH p AS (
  SELECT DISTINCT page_id, url, spider, fetched_at, status,
         coalesce(regexp_extract(CASE WHEN url LIKE '%://%' THEN '/' || split_part(split_part(split_part(url, '://', 2), '?', 1), '#', 1) ELSE '' END,
                                 '^/[^/]*(/[^/]*/[^/]*/?)', 1), '') AS section
  FROM crawled_pages),
u AS (
  SELECT spider, section, url, count(DISTINCT page_id) AS responses, bool_or(status = 200) AS any_ok,
         arg_max(status = 200, (fetched_at, page_id)) AS latest_ok
  FROM p GROUP BY spider, section, url)
SELECT spider, section, count(*) AS urls, sum(responses)::BIGINT AS responses,
       count(*) FILTER (WHERE any_ok) AS ok_urls, count(*) FILTER (WHERE NOT latest_ok) AS latest_failed
FROM u GROUP BY spider, section
"""


def failed_fetch_retries(spark: SparkSession, base: str) -> DataFrame:
    """Each failed fetch with its retry and the page's recovery, to tell passing failures from lasting ones."""
    return cr.failed_fetches(_pages(spark, base))


FAILED_FETCH_RETRIES_SQL = """
WITH f AS (SELECT DISTINCT page_id, url, status, fetched_at, status = 200 AND html IS NOT NULL AS ok FROM crawled_pages)
SELECT a.page_id, a.url, a.status, a.fetched_at,
       (SELECT arg_min(b.page_id, (b.fetched_at, b.page_id)) FROM f b
        WHERE b.url = a.url AND (b.fetched_at, b.page_id) > (a.fetched_at, a.page_id)) AS retry_id,
       (SELECT min(b.fetched_at) FROM f b
        WHERE b.url = a.url AND b.ok AND (b.fetched_at, b.page_id) > (a.fetched_at, a.page_id)) AS recovered_at
FROM f a WHERE NOT a.ok
"""


def monsters_to_castable_spells(spark: SparkSession, base: str) -> DataFrame:
    """Monsters that list wizard spells of level 0 to 4 castable without somatic or material components."""
    castable = pages_to_castable_spells(spark, base).select(normalise_name("name").alias("spell")).distinct()
    listed = monster_pages_to_tags(spark, base).select("url", "name", F.explode("spells").alias("spell"))
    found = listed.withColumn("spell", normalise_name("spell")).join(castable, "spell")
    return found.groupBy("url").agg(F.first("name").alias("name"), F.array_sort(F.collect_set("spell")).alias("spells"))
