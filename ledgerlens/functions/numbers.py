"""Strict parsing of integer fields delivered as text.

A field is a number only when it is a plain base-10 integer (optional
sign, surrounding spaces) that fits the column type; '1.5', '1e21',
'NaN', '1_000' or '21000.0' are not numbers.  Spark's own casts are more
lenient (a decimal cast rounds '1.5' to 2), so the pattern is checked
first and ``try_cast`` then rejects values that overflow the type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INTEGER = r"\A *[+-]?[0-9]+ *\z"

WEI = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(text: str | Column) -> Column:
    return _col(text).rlike(PLAIN_INTEGER)


def strict_integer(text: str | Column, type_name: str = "bigint") -> Column:
    """The integer a text field holds, or null if it is not a plain integer of that type."""
    t = _col(text)
    return F.when(is_plain_integer(t), F.trim(t).try_cast(type_name))


def bad_number(text: str | Column, type_name: str = "bigint") -> Column:
    """True when a non-empty field is not a plain integer fitting its type."""
    t = _col(text)
    return t.isNotNull() & (t != "") & strict_integer(t, type_name).isNull()
