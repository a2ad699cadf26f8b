"""How an event's members are read: as text, as a long or as a decimal.

A parsed event carries ``fields``, a map from member name to its text read. The long and
decimal reads are derived from that text, so every query reads a member the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of rule values and their sums.
VALUE_TYPE = "decimal(38,6)"
# Wide enough for any long plus a fraction to truncate.
_LONG_VIA = "decimal(38,18)"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def text_read(name: str, fields: str | Column = "fields") -> Column:
    """The member's text: decoded string, number text, true/false, compact JSON; null if absent."""
    col = F.col(fields) if isinstance(fields, str) else fields
    return F.try_element_at(col, F.lit(name))


def long_of_text(text: Column) -> Column:
    """A number, or a string holding one, truncated toward zero; anything else is null."""
    return text.try_cast(_LONG_VIA).try_cast("bigint")


def long_read(name: str, fields: str | Column = "fields") -> Column:
    return long_of_text(text_read(name, fields))


def int_of_long(value: Column) -> Column:
    """Keep a long read only when it fits a 32-bit int."""
    return F.when(value.between(_INT_MIN, _INT_MAX), value.cast("int"))


def int_read(name: str, fields: str | Column = "fields") -> Column:
    return int_of_long(long_read(name, fields))


def decimal_of_text(text: Column) -> Column:
    """A number or numeric string rounded half up to 6 places; null when not numeric."""
    return text.try_cast(VALUE_TYPE)


def decimal_read(name: str, fields: str | Column = "fields") -> Column:
    """Decimal read for field extraction: a present but blank string counts as 0."""
    text = text_read(name, fields)
    return F.when(F.trim(text) == "", F.lit(0).cast(VALUE_TYPE)).otherwise(decimal_of_text(text))


def blank_to_null(text: Column) -> Column:
    """Empty or white-space-only text becomes null (used for group keys)."""
    return F.when(text.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(text)
