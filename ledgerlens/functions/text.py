"""Small string helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_or_null(c: str | Column) -> Column:
    """An address column with '' folded into null (an empty recipient creates a contract)."""
    a = _col(c)
    return F.when(a != "", a)


def is_address(c: str | Column) -> Column:
    """True for a non-null, non-empty address."""
    a = _col(c)
    return a.isNotNull() & (a != "")


def char_count(c: str | Column) -> Column:
    """Length in code points; null stays null, '' is 0."""
    return F.char_length(_col(c))


def hex_to_text(c: str | Column) -> Column:
    """Decode '0x'-prefixed hex to UTF-8 text, null when it is not valid hex."""
    h = F.regexp_replace(_col(c), "^0x", "")
    return F.when(h.rlike("^([0-9a-fA-F]{2})+$"), F.try_to_binary(h, F.lit("hex"))).cast("string")
