"""Normalised comparison keys for registrations, parties and names.

Spark SQL has no Unicode normalisation function, so NFC runs in a pandas UDF.
Only values outside Latin-1 can change under NFC (Latin-1 holds no combining
marks), so the UDF receives NULL for every other value and the Arrow batches
stay nearly empty on typical French text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = r"\s+"


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col: Column) -> Column:
    """Unicode NFC of a string column."""
    needs = col.rlike("[^\\x00-\\xFF]")
    return F.when(needs, _nfc(F.when(needs, col))).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def reg_key(registration: Column) -> Column:
    """Aircraft identity: registration trimmed, upper-cased, hyphens removed."""
    return F.replace(F.upper(strip_ws(registration)), F.lit("-"), F.lit(""))


def party_key(name: Column) -> Column:
    """Owner, lessee or creditor identity: NFC, white space collapsed and trimmed, upper-cased."""
    return F.upper(strip_ws(F.regexp_replace(nfc(name), _WS, " ")))


def name_key(name: Column) -> Column:
    """Manufacturer identity: NFC, trimmed, upper-cased (inner spacing kept)."""
    return F.upper(strip_ws(nfc(name)))


def code_key(code: Column) -> Column:
    """Airfield code identity: trimmed and upper-cased."""
    return F.upper(strip_ws(code))


def section_of(path: Column) -> Column:
    """Section of a landed file: the text between the last '_' and '.csv' of its path."""
    return F.regexp_extract(path, r"_([^_/]*)\.csv$", 1)
