"""Rule conditions compiled to Spark columns.

A condition is ``(fieldName, operatorType, value)``. String operators compare the member's
text read literally and case-sensitively; numeric operators compare its long read with an
integer literal. A missing or unreadable member fails every condition, negated ones too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.reads import long_of_text, text_read

Reader = Callable[[str], Column]


def map_reader(fields: str | Column = "fields") -> Reader:
    """Read members from the parsed event map."""
    return lambda name: text_read(name, fields)

# The four text operators and the six integer comparators a condition may use.
STRING_OPERATORS = ("EQUAL_STR", "NOT_EQUAL_STR", "CONTAIN_STR", "NOT_CONTAIN_STR")
NUMERIC_OPERATORS = ("EQUAL", "NOT_EQUAL", "GREATER", "LESS", "GREATER_EQUAL", "LESS_EQUAL")
CONDITION_OPERATORS = STRING_OPERATORS + NUMERIC_OPERATORS

_INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


def compare(left: Column, op: str, right: Column) -> Column:
    """Apply one of the six comparators."""
    if op == "EQUAL":
        return left == right
    if op == "NOT_EQUAL":
        return left != right
    if op == "GREATER":
        return left > right
    if op == "LESS":
        return left < right
    if op == "GREATER_EQUAL":
        return left >= right
    if op == "LESS_EQUAL":
        return left <= right
    raise ValueError(f"unknown comparator {op!r}")


def string_condition(field: str, op: str, value: str | None,
                     fields: str | Column = "fields", reader: Reader | None = None) -> Column:
    text = (reader or map_reader(fields))(field)
    literal = F.lit(value).cast("string")
    if op == "EQUAL_STR":
        out = text == literal
    elif op == "NOT_EQUAL_STR":
        out = text != literal
    elif op == "CONTAIN_STR":
        out = text.contains(literal)
    elif op == "NOT_CONTAIN_STR":
        out = ~text.contains(literal)
    else:
        raise ValueError(f"unknown string operator {op!r}")
    return F.coalesce(out, F.lit(False))


def parse_integer_literal(value: str | None) -> int:
    if value is None or not _INTEGER.match(value):
        raise ValueError(f"numeric condition needs an integer literal, got {value!r}")
    return int(value.strip())


def numeric_condition(field: str, op: str, value: str | None,
                      fields: str | Column = "fields", strict: bool = True,
                      reader: Reader | None = None) -> Column:
    """Compare the long read with an integer literal.

    ``strict`` makes a non-integer literal an error; otherwise the condition never holds.
    """
    try:
        literal = parse_integer_literal(value)
    except ValueError:
        if strict:
            raise
        return F.lit(False)
    number = long_of_text((reader or map_reader(fields))(field))
    return F.coalesce(compare(number, op, F.lit(literal)), F.lit(False))


def condition_column(cond: Mapping | None, fields: str | Column = "fields",
                     strict: bool = True, reader: Reader | None = None) -> Column:
    """One condition; a null operator is skipped (always true)."""
    if cond is None:
        return F.lit(True)
    op = cond.get("operatorType")
    if op is None:
        return F.lit(True)
    field = cond.get("fieldName")
    value = cond.get("value")
    if op in STRING_OPERATORS:
        if field is None:
            return F.lit(False)
        return string_condition(field, op, value, fields, reader)
    if op in NUMERIC_OPERATORS:
        if field is None:
            return F.lit(False)
        return numeric_condition(field, op, value, fields, strict=strict, reader=reader)
    raise ValueError(f"unknown condition operator {op!r}")


def conditions_column(conditions: Iterable[Mapping] | None, fields: str | Column = "fields",
                      strict: bool = True, reader: Reader | None = None) -> Column:
    """AND of a condition list; a null or empty list holds for every event."""
    columns = [condition_column(c, fields, strict, reader) for c in (conditions or [])]
    return reduce(lambda a, b: a & b, columns, F.lit(True))
