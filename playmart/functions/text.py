"""Text expressions: white-space trimming, strict number parsing, byte widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space: space, tab, newline, vertical tab, form feed, return.
_WS = r"[ \t\n\x0B\f\r]"
_INT_LITERAL = r"^[+-]?[0-9]+$"
_DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def _strict(c: str | Column, pattern: str, type_name: str) -> Column:
    """Parse text as a number only when it is a literal of the type.

    Returns NULL for NULL input and for text that is not a literal or does
    not fit the type; callers tell the two apart by checking the input.
    """
    t = trim_ws(c)
    return F.when(t.rlike(pattern), t.try_cast(type_name))


def strict_int(c: str | Column) -> Column:
    return _strict(c, _INT_LITERAL, "int")


def strict_long(c: str | Column) -> Column:
    return _strict(c, _INT_LITERAL, "bigint")


def strict_double(c: str | Column) -> Column:
    return _strict(c, _DECIMAL_LITERAL, "double")


def utf8_bytes(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes (not characters)."""
    return F.octet_length(_col(c))


def region_of(location: str | Column) -> Column:
    """The text after the last comma of a location, trimmed; NULL without a comma.

    ``'Brill-Ash, QX-TR'`` gives ``'QX-TR'``.
    """
    loc = _col(location)
    return F.when(loc.contains(","), trim_ws(F.substring_index(loc, ",", -1)))
