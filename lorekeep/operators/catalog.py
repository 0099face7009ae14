"""Queries over spell catalog records.

A record is ``(name, levels map<string,string>, components array<string>, SR)``.
Class names in ``levels`` come in spelling variants that differ only in
spaces (``sorcerer/wizard``, ``sorcerer / wizard``, ...), so class keys are
compared with their spaces removed.  Levels stay digit strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.text import strip_whitespace, without_spaces

WIZARD = "sorcerer/wizard"
# The class-name spellings the exports use for the wizard list.
WIZARD_SPELLINGS = ["sorcerer/wizard", "sorcerer / wizard", "sorcerer/ wizard", "sorcerer/  wizard"]
LOW_LEVELS = ["0", "1", "2", "3", "4"]
SOMATIC_OR_MATERIAL = ["S", "M"]


def level_of(levels: Column, key: str) -> Column:
    """The value stored under exactly ``key``; null when absent or ``levels`` is null."""
    return F.try_element_at(levels, F.lit(key))


def has_level(levels: Column, keys: Iterable[str], values: Sequence[str]) -> Column:
    """True when some entry's key (spaces removed) is one of ``keys`` (spaces
    removed) and its value is one of ``values``; false for null or empty maps."""
    folded = sorted({k.replace(" ", "") for k in keys})
    return F.coalesce(F.exists(F.map_entries(levels), lambda e: F.coalesce(
        without_spaces(e["key"]).isin(folded) & e["value"].isin(list(values)), F.lit(False))), F.lit(False))


def lacks_codes(components: Column, codes: Sequence[str]) -> Column:
    """True when the array is not null and no element equals one of ``codes``."""
    return components.isNotNull() & ~F.exists(
        components, lambda c: F.coalesce(c.isin(list(codes)), F.lit(False)))


def project_level(catalog: DataFrame, key: str = WIZARD) -> DataFrame:
    """``(name, level)``: the level under one class key, null when missing."""
    return catalog.select("name", level_of(F.col("levels"), key).alias("level"))


def filter_levels(catalog: DataFrame, keys: Iterable[str] = WIZARD_SPELLINGS,
                  values: Sequence[str] = LOW_LEVELS) -> DataFrame:
    """Rows where any listed class key (spaces ignored) has an allowed level."""
    return catalog.where(has_level(F.col("levels"), keys, values))


def exclude_codes(catalog: DataFrame, codes: Sequence[str] = SOMATIC_OR_MATERIAL) -> DataFrame:
    """Rows whose components are known and contain none of ``codes``."""
    return catalog.where(lacks_codes(F.col("components"), codes))


def catalog_query(catalog: DataFrame, keys: Iterable[str] = WIZARD_SPELLINGS,
                  values: Sequence[str] = LOW_LEVELS,
                  codes: Sequence[str] = SOMATIC_OR_MATERIAL,
                  columns: Sequence[str] = ("name", "components")) -> DataFrame:
    """Spells castable at low wizard level without somatic or material components."""
    keep = has_level(F.col("levels"), keys, values) & lacks_codes(F.col("components"), codes)
    return catalog.where(keep).select(*columns)


def facet_search(catalog: DataFrame, name: str | None = None, codes: Sequence[str] | None = None,
                 level: str | None = None, resistance: str | None = None) -> DataFrame:
    """AND of the given facets; a null field fails its facet.

    name: case-insensitive substring of the name.  codes: every code present.
    level: some class has exactly this level.  resistance: the trimmed,
    lower-cased spell-resistance text starts with this word.
    """
    cond = F.lit(True)
    if name is not None:
        cond = cond & F.coalesce(F.lower(F.col("name")).contains(name.lower()), F.lit(False))
    if codes is not None:
        has_all = F.lit(True)
        for code in codes:
            has_all = has_all & F.coalesce(F.array_contains("components", code), F.lit(False))
        cond = cond & F.col("components").isNotNull() & has_all
    if level is not None:
        cond = cond & F.coalesce(F.exists(F.map_values("levels"),
                                          lambda v: F.coalesce(v == level, F.lit(False))), F.lit(False))
    if resistance is not None:
        cond = cond & F.coalesce(F.lower(strip_whitespace("SR")).startswith(resistance.lower()), F.lit(False))
    return catalog.where(cond)


def level_histogram(catalog: DataFrame, key_col: str = "source_url") -> DataFrame:
    """``(class, level, spells)``: distinct pages per folded class name and level."""
    entries = catalog.select(key_col, F.explode("levels").alias("k", "level"))
    return (entries.select(without_spaces("k").alias("class"), "level", key_col)
            .groupBy("class", "level")
            .agg(F.count_distinct(key_col).alias("spells")))


def component_frequency(catalog: DataFrame, key_col: str = "source_url") -> DataFrame:
    """``(code, spells)``: distinct pages whose components contain each code."""
    codes = catalog.select(key_col, F.explode("components").alias("code")).where(F.col("code").isNotNull())
    return codes.groupBy("code").agg(F.count_distinct(key_col).alias("spells"))


def version_key(levels: Column, components: Column, name: Column, sr: Column) -> Column:
    """A comparable identity of one record's content: levels as a sorted entry list."""
    return F.struct(name.alias("name"), sr.alias("SR"), components.alias("components"),
                    F.array_sort(F.map_entries(levels)).alias("levels"))


def conflicting_records(catalog: DataFrame, key_col: str = "source_url") -> DataFrame:
    """Pages exported more than once with differing content: ``(key, versions, copies)``.

    Rows are first reduced to distinct (page, version) pairs, so the second
    aggregate sees at most one row per version however often a page repeats.
    """
    keyed = catalog.select(key_col, version_key(F.col("levels"), F.col("components"),
                                                F.col("name"), F.col("SR")).alias("v"))
    per_version = keyed.groupBy(key_col, "v").agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy(key_col)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("copies"))
            .where(F.col("versions") >= 2))
