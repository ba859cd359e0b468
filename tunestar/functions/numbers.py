"""Numbers sent as text: integers with an optional zero fraction, and doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in decimal, optionally with a fraction of zeros ("12", "12.0").
_INT_TEXT = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c, type_name: str = "int") -> Column:
    """Integer value of text; null when the text is null, not an integer with an
    optional zero fraction, or out of range for ``type_name``."""
    c = _col(c)
    # Plain integers take the cast; only other text pays for the pattern, where
    # no match extracts "", which try_cast turns into NULL.
    return F.coalesce(c.try_cast(type_name), F.regexp_extract(c, _INT_TEXT, 1).try_cast(type_name))


def int_digits(c) -> Column:
    """The integer that text stands for, of any size, in plain digits ("+07.0" is "7");
    null when it is not an integer with an optional zero fraction."""
    form = r"^\s*(?:\+|(-))?0*([0-9]+)(?:\.0*)?\s*$"
    digits = F.regexp_extract(_col(c), form, 2)
    sign = F.when(digits == "0", "").otherwise(F.regexp_extract(_col(c), form, 1))
    return F.when(digits != "", F.concat(sign, digits))


# A decimal number in exponent notation ("1.5E12"), as JSON parsers print doubles.
_EXP_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\s*$"


def json_int(c, type_name: str = "int") -> Column:
    """Integer value of a JSON number or text: like ``int_text``, and also
    exponent notation whose value is a whole number ("1.5E3" is 1500)."""
    c = _col(c)
    exact = F.when(c.rlike(_EXP_TEXT), c.try_cast("decimal(38,10)"))
    # Beyond ten decimals only the double still shows a fraction.
    near = c.try_cast("double")
    whole = F.when((exact == F.floor(exact)) & (near == F.floor(near)), exact.try_cast(type_name))
    return F.coalesce(int_text(c, type_name), whole)


def int_text_is_bad(c, type_name: str = "int") -> Column:
    """True when non-null text has no integer value of the given type."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(r"(?U)\A\s*\z") & int_text(c, type_name).isNull()


def double_text(c) -> Column:
    """Double value of text, null when it is not a number."""
    return _col(c).try_cast("double")


def listener_id(user_id_text) -> Column:
    """Listener id: the integer value of the userId text (zero fraction allowed).

    Empty, blank or non-integer ids, and ids out of the int range, are null.
    """
    return int_text(user_id_text, "int")
