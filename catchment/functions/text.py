"""Text cleanup expressions. All are built-in Spark functions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (Spark's trim removes only ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove white space, including tabs, newlines and Unicode spaces, from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def name_key(c: Column) -> Column:
    """Matching key of a name: lower case, every run of non-letters and non-digits one space, trimmed.

    Case, punctuation and spacing stop mattering; accented letters stay distinct from plain ones.
    """
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", " "))


def replace_hyphens(c: Column) -> Column:
    """Each '-' becomes a space."""
    return F.translate(c, "-", " ")


def absolute_url(base: str, href: Column) -> Column:
    """Prefix a relative link with the site's base address; a missing link stays null."""
    return F.concat(F.lit(base), href)


def first_token(c: Column, sep: str = ", ") -> Column:
    """Text before the first separator, or all of it."""
    return F.substring_index(c, sep, 1)


def token_from_end(c: Column, k: int, sep: str = ",", trim: bool = True) -> Column:
    """The k-th separated token counted from the end; null when there are fewer than k tokens."""
    token = F.try_element_at(F.split(c, sep, -1), F.lit(-k))
    return strip_space(token) if trim else token


def require_comma(c: Column) -> Column:
    """The value when it contains a comma, else null."""
    return F.when(c.contains(","), c)


def strip_markers(c: Column, markers: str = "*") -> Column:
    """Strip white space, then the marker characters, from both ends."""
    return F.btrim(strip_space(c), F.lit(markers))


def null_if_equals(c: Column, sentinel: str) -> Column:
    """Null when the value equals the sentinel exactly."""
    return F.nullif(c, F.lit(sentinel))
