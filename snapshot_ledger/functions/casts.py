"""Lenient casts used by the column mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import strip_ws

_INTEGER = r"^[+-]?[0-9]+$"


INTEGER_TYPES = ("int", "integer", "bigint")
#: Mapping targets whose text is normalised through a type; all others are plain text.
TYPED = (*INTEGER_TYPES, "double", "date", "timestamp")


def lenient_text(col: Column, kind: str) -> Column:
    """Text through a type of TYPED: as int, '007' -> '7' and ' 42 ' -> '42'. What does not fit becomes NULL.

    Integers are an optional sign followed by ASCII digits, so '12.7' and '1e3' give NULL there.
    """
    s = strip_ws(F.coalesce(col, F.lit("")))
    value = s.try_cast(kind)
    return (F.when(s.rlike(_INTEGER), value) if kind in INTEGER_TYPES else value).cast("string")


def lenient_int_text(col: Column) -> Column:
    """Text through a 32-bit integer."""
    return lenient_text(col, "int")


def is_int64_text(col: Column) -> Column:
    """True when trimmed text is an optionally signed integer within 64 bits."""
    s = strip_ws(col)
    return s.rlike(_INTEGER) & s.try_cast("bigint").isNotNull()


#: What the text of a typed value must look like. Numbers take ASCII digits only, moments have no zone.
FORMS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?[0-9]+(\.[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def typed_value(col: Column, kind: str) -> Column:
    """Text as a value of a type of FORMS, without surrounding white space; null if it isn't written in the type's form or names no value."""
    text = strip_ws(col)
    return F.when(text.rlike(FORMS[kind]), text.try_cast("timestamp_ntz" if kind == "timestamp" else kind))
