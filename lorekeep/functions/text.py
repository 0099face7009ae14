"""Text expressions on string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_spaces(c) -> Column:
    """The string with every U+0020 space removed."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def strip_whitespace(c) -> Column:
    """Leading and trailing whitespace (Unicode white space) removed."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalise_name(c) -> Column:
    """Lower-cased, trimmed, inner whitespace runs collapsed to one space."""
    return F.regexp_replace(strip_whitespace(F.lower(_col(c))), r"(?U)\s+", " ")


def cut_fragment(c) -> Column:
    """The URL up to, not including, its first ``#``."""
    return F.substring_index(_col(c), "#", 1)
