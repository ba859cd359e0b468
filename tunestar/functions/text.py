"""Text cleaning: blanks to null, title normal form, client platform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty text, or text made only of white space (Unicode white space included).
_BLANK = r"(?U)\A\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for empty or whitespace-only text, null for null."""
    return _col(c).rlike(_BLANK)


def blank_to_null(c) -> Column:
    """Empty or whitespace-only text becomes null; other text is kept exactly."""
    c = _col(c)
    return F.when(~c.rlike(_BLANK), c)


def normal_title(c) -> Column:
    """Title normal form: surrounding white space removed, letters lower-cased.

    Used for case- and space-insensitive matching; inner spaces, accents and
    Unicode form are kept. Titles that become empty are null.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    return F.when(stripped != "", F.lower(stripped))


# Client platform read from a browser string, first rule that applies wins.
# Each entry is (substring, platform); matching is case-sensitive.
PLATFORM_RULES = [
    ("iPhone", "ios"),
    ("iPad", "ios"),
    ("Android", "android"),
    ("Macintosh", "mac"),
    ("Windows", "windows"),
    ("Linux", "linux"),
]


def platform_of(user_agent) -> Column:
    """Platform of a user agent: 'unknown' when missing or blank, else the first
    matching rule, else 'other'."""
    ua = blank_to_null(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for needle, platform in PLATFORM_RULES:
        expr = expr.when(ua.contains(needle), F.lit(platform))
    return expr.otherwise(F.lit("other"))
