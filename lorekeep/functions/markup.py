"""Field extraction from article markup with native regular expressions.

These run inside whole-stage code generation; no Python is involved.

* ``clean``: every start and end tag of the ``a`` element removed, then runs
  of two or more spaces collapsed to one (other whitespace untouched).
* ``flat``: ``clean`` without ``=`` CR LF soft breaks, then without CR and LF.
  Spaces collapse before line ends go, so ``flat`` may keep double spaces.
* A labelled field is the text after a bold label up to the next ``<``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorekeep.functions.text import strip_whitespace

# A quoted attribute value may hold ">".
LINK_TAG = r"""(?i)</?a(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>"""
LEVEL_LABEL = "<b>Level</b>"
COMPONENTS_LABEL = r"<b>Components?</b>:?"
RESISTANCE_LABEL = "<b>Spell Resistance</b>"
# A class-level pair: a key starting with a letter or '/', then letters, '/'
# or spaces, then one space and digits.
LEVEL_PAIR = r"([A-Za-z/][A-Za-z/ ]*) ([0-9]+)"
# A bracketed note right after a code, holding no '/' and no inner ')'.
CODE_NOTE = r"([A-Z]+) *\([^/)]*\)"
CODE = r"[A-Z]+"


def clean_markup(markup: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(markup, LINK_TAG, ""), " {2,}", " ")


def flatten_markup(clean: Column) -> Column:
    no_soft = F.replace(clean, F.lit("=\r\n"), F.lit(""))
    return F.replace(F.replace(no_soft, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def _quote(label: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}/" else ch for ch in label)


def labelled_field(text: Column, label_pattern: str, which: str) -> Column:
    """Text after the first or last label match up to the next ``<``.

    Null when the label is absent (or ``text`` is null); ``''`` when the label
    is directly followed by ``<``.
    """
    found = F.regexp_extract_all(text, F.lit(label_pattern + "([^<]*)"), 1)
    return F.try_element_at(found, F.lit(1 if which == "first" else -1))


def level_text(flat: Column) -> Column:
    return labelled_field(flat, _quote(LEVEL_LABEL), "last")


def components_text(clean: Column) -> Column:
    return labelled_field(clean, COMPONENTS_LABEL, "first")


def resistance_first_line(clean: Column) -> Column:
    """Text after the last resistance label that starts before the first LF."""
    found = F.regexp_extract_all(clean, F.lit("^[^\\n]*" + _quote(RESISTANCE_LABEL) + "([^<]*)"), 1)
    return F.try_element_at(found, F.lit(1))


def resistance_anywhere(clean: Column) -> Column:
    """Trimmed text after the last resistance label anywhere; ``''`` when absent."""
    return F.coalesce(strip_whitespace(labelled_field(clean, _quote(RESISTANCE_LABEL), "last")), F.lit(""))


def parse_levels(level: Column) -> Column:
    """Map of class name -> level digits; the last of repeated keys wins."""
    keys = F.regexp_extract_all(level, F.lit(LEVEL_PAIR), 1)
    values = F.regexp_extract_all(level, F.lit(LEVEL_PAIR), 2)
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last_only = F.filter(pairs, lambda e, i: F.array_position(
        F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["k"]) == 0)
    entries = F.transform(last_only, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
    return F.when(level.isNotNull(), F.map_from_entries(entries))


def parse_codes(components: Column) -> Column:
    """Upper-case codes in order, skipping a bracketed note right after a code."""
    without_notes = F.regexp_replace(components, CODE_NOTE, "$1,")
    return F.regexp_extract_all(without_notes, F.lit(CODE), 0)


def validate_record(first: Column, level: Column, components: Column) -> tuple[Column, Column]:
    """``(status, reason)``: the first failing test decides."""
    status = (F.when(first.isNull(), "rejected").when(level.isNull(), "rejected")
              .when(components.isNull(), "rejected").when(components == "", "warning").otherwise("ok"))
    reason = (F.when(first.isNull(), "no heading").when(level.isNull(), "no level label")
              .when(components.isNull(), "no components label")
              .when(components == "", "empty components"))
    return status, reason


def validate_records(df, first: str = "first", level: str = "level", components: str = "components"):
    """``df`` with ``status`` and ``reason`` columns from its heading and field texts."""
    status, reason = validate_record(F.col(first), F.col(level), F.col(components))
    return df.withColumn("status", status).withColumn("reason", reason)
