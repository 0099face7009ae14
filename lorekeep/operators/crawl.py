"""Stored crawl responses: latest fetches, links, frontier and page records.

A crawl table holds one row per stored response ``(page_id, url, spider,
fetched_at, status, html)``; rows with the same ``page_id`` are copies.
Pages are parsed once per row by :func:`lorekeep.functions.html.parse_pages`
and the compact parse results, not the bodies, are de-duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.functions import markup as mk
from lorekeep.functions.html import ALL_PARTS, parse_pages
from lorekeep.functions.text import cut_fragment
from lorekeep.session import in_small_batches

PAGE_BATCH = "1m"  # parse results take many times the memory of the bodies they come from


def successful(pages: DataFrame) -> DataFrame:
    """Responses with status 200 and a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetches(pages: DataFrame, columns: Sequence[str] = ("page_id", "spider", "fetched_at", "html")) -> DataFrame:
    """One row per url: its successful fetch with the greatest ``(fetched_at, page_id)``.

    ``max`` over a struct led by the ordering keys is a partial aggregate:
    each task keeps one candidate per url before the shuffle.
    """
    keyed = successful(pages).select(
        "url", F.struct("fetched_at", "page_id", *[c for c in columns if c not in ("fetched_at", "page_id")]).alias("_b"))
    best = keyed.groupBy("url").agg(F.max("_b").alias("_b"))
    return best.select("url", *[F.col(f"_b.{c}").alias(c) for c in columns])


def latest_rows(df: DataFrame, columns: Sequence[str], key: str = "url",
                order: Sequence[str] = ("fetched_at", "page_id")) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (a partial ``max_by`` aggregate).

    Used on compact parse results, so choosing each url's latest fetch never
    shuffles page bodies.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    best = df.groupBy(key).agg(F.max_by(payload, F.struct(*order)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in columns])


def text_versions(fetches: DataFrame) -> DataFrame:
    """``(url, version, page_id, valid_from, valid_to, fetches, text)``: each url's wordings, one after another.

    ``fetches`` holds one ``(url, page_id, fetched_at, text)`` row per fetch.
    A version is a longest run of successive fetches with equal text, where two
    missing texts are equal; a wording that returns is a version of its own.
    Every step works on the rows of one url in time order, so texts are shuffled once.
    """
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    first = (F.row_number().over(in_time) == 1) | ~F.col("text").eqNullSafe(F.lag("text").over(in_time))
    numbered = (fetches.select("url", "page_id", "fetched_at", "text", first.alias("first"))
                .withColumn("version", F.sum(F.col("first").cast("int")).over(in_time).cast("int")))
    runs = numbered.groupBy("url", "version").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("start"), F.count("*").alias("fetches"), F.first("text").alias("text"))
    following = F.lead("start.fetched_at").over(Window.partitionBy("url").orderBy("version"))
    return runs.select("url", "version", "start.page_id", F.col("start.fetched_at").alias("valid_from"),
                       following.alias("valid_to"), "fetches", "text")


def fetch_counts(pages: DataFrame) -> DataFrame:
    """``(url, fetches)``: distinct stored responses per url, any status."""
    return pages.select("url", "page_id").distinct().groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))


def path_of(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("PATH"))


def with_path_prefix(df: DataFrame, prefix: str, url_col: str = "url") -> DataFrame:
    return df.where(F.coalesce(path_of(F.col(url_col)).startswith(prefix), F.lit(False)))


def parsed(pages: DataFrame, parts: Iterable[str] = ALL_PARTS, keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns plus a ``p`` struct of parse results, one parse per row."""
    return in_small_batches(pages, PAGE_BATCH).select(*keep, parse_pages(F.col("html"), F.col("url"), parts).alias("p"))


def distinct_pages(df: DataFrame, key: str = "page_id") -> DataFrame:
    """Drop stored copies after parsing (copies parse identically)."""
    return df.dropDuplicates([key])


def page_links(parsed_pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``(*keep, scope, pos, href, target)`` from parsed pages."""
    return parsed_pages.select(*keep, F.explode("p.links").alias("l")).select(
        *keep, "l.scope", "l.pos", "l.href", "l.target")


def in_domain(url: Column, domain: str) -> Column:
    """http(s) URL whose lower-cased host is ``domain`` or one of its subdomains."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    scheme = F.lower(F.try_parse_url(url, F.lit("PROTOCOL")))
    ok = scheme.isin("http", "https") & ((host == domain) | host.endswith("." + domain))
    return F.coalesce(ok, F.lit(False))


def link_frontier(links: DataFrame, domain: str, source_col: str = "url") -> DataFrame:
    """``(url, source_pages)``: distinct in-domain targets without fragment."""
    t = links.select(F.col(source_col).alias("_src"), cut_fragment(F.col("target")).alias("url"))
    t = t.where(F.col("url").isNotNull() & in_domain(F.col("url"), domain))
    return t.groupBy("url").agg(F.count_distinct("_src").alias("source_pages"))


def follow_links(pages: DataFrame, frontier: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored responses whose url without fragment is in the frontier (semi-join)."""
    keyed = pages.select(*columns, cut_fragment(F.col("url")).alias("_u"))
    hit = keyed.join(frontier.select(F.col("url").alias("_u")), "_u", "left_semi")
    return hit.select(*columns).dropDuplicates(["page_id"])


def article_fields(parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Markup, clean/flat text and labelled fields from parsed pages."""
    m = parsed_pages.select(*keep, F.col("p.headings").alias("nodes"), F.col("p.markup").alias("markup"),
                            F.col("p.error").alias("error"))
    m = m.withColumn("clean", mk.clean_markup(F.col("markup")))
    m = m.withColumn("flat", mk.flatten_markup(F.col("clean")))
    return m.select(
        *keep, "nodes", F.try_element_at("nodes", F.lit(1)).alias("first"), "markup", "clean", "flat",
        mk.level_text(F.col("flat")).alias("level"),
        mk.components_text(F.col("clean")).alias("components"),
        mk.resistance_first_line(F.col("clean")).alias("resistance"),
        mk.resistance_anywhere(F.col("clean")).alias("SR"), "error")


def catalog_records(fields: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Validated catalog records from article fields."""
    status, reason = mk.validate_record(F.col("first"), F.col("level"), F.col("components"))
    # A page the parser could not read is quarantined with the parser's own reason.
    unread = F.col("error").isNotNull()
    status = F.when(unread, "rejected").otherwise(status)
    reason = F.when(unread, F.concat(F.lit("unreadable page: "), "error")).otherwise(reason)
    return fields.select(
        *keep, F.col("first").alias("name"), mk.parse_levels(F.col("level")).alias("levels"),
        mk.parse_codes(F.col("components")).alias("components"), "SR",
        status.alias("status"), reason.alias("reason"))


def tagged_records(parsed_pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``(*keep, name, spells)``: heading nodes and link terms; never null."""
    return parsed_pages.select(*keep, F.coalesce("p.headings", F.array().cast("array<string>")).alias("name"),
                               F.coalesce("p.terms", F.array().cast("array<string>")).alias("spells"))


def extract_links(pages: DataFrame, scope: str | None = None) -> DataFrame:
    """``(page_id, url, scope, pos, href, target)`` of every page, optionally one scope only."""
    links = page_links(parsed(pages, ["links"]), keep=("page_id", "url"))
    return links if scope is None else links.where(F.col("scope") == scope)


def extract_headings(pages: DataFrame) -> DataFrame:
    """``(page_id, url, first, nodes)``: text nodes under the h1 headings."""
    p = parsed(pages, ["headings"])
    return p.select("page_id", "url", F.try_element_at("p.headings", F.lit(1)).alias("first"),
                    F.col("p.headings").alias("nodes"))


def extract_terms(pages: DataFrame, css_class: str = "spell") -> DataFrame:
    """``(page_id, url, terms)``: distinct texts of links carrying a class token, sorted."""
    p = in_small_batches(pages, PAGE_BATCH).select(
        "page_id", "url", parse_pages(F.col("html"), F.col("url"), ["terms"], term_class=css_class).alias("p"))
    return p.select("page_id", "url", F.col("p.terms").alias("terms"))


def extract_block(pages: DataFrame, css_class: str = "article-content", tag: str = "div") -> DataFrame:
    """``(page_id, url, markup)``: child-element markup of the first ``tag`` with a class token."""
    p = in_small_batches(pages, PAGE_BATCH).select(
        "page_id", "url", parse_pages(F.col("html"), F.col("url"), ["markup"], container_class=css_class,
                                      container_tag=tag).alias("p"))
    return p.select("page_id", "url", F.col("p.markup").alias("markup"))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Each failed fetch with the next fetch of its url and the time of the next success.

    ``(page_id, url, status, fetched_at, retry_id, recovered_at)``.  Fetches
    follow each other by time, then by ``page_id``; ``retry_id`` is null after
    the last one, and ``recovered_at`` where no success follows.  Only whether
    a body is there leaves the scan, never the body.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    fetches = pages.select("page_id", "url", "status", "fetched_at", ok.alias("ok")).distinct()
    # Read from the latest fetch backwards, what lies ahead of a fetch has been seen already.
    later = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    success = F.last(F.when(F.col("ok"), F.col("fetched_at")), ignorenulls=True)
    return (fetches.withColumn("retry_id", F.lag("page_id").over(later))
            .withColumn("recovered_at", success.over(later.rowsBetween(Window.unboundedPreceding, -1)))
            .where(~F.col("ok")).drop("ok"))
