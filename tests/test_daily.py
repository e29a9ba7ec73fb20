"""The chain from pages to records against Python's csv module, and typed storage against SQL."""

from __future__ import annotations

import collections
import csv
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from snapshot_ledger.functions.casts import FORMS, typed_value
from snapshot_ledger.plans import inspections
from snapshot_ledger.plans import inspections_sql as sql
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources.tables import read_table
from snapshot_ledger.spec import spec_from_mapping
from tests.conftest import assert_same, duck


def plain_records(body, delimiter, encoding, rules):
    """The loadable records of one file, by Python's own CSV reader."""
    text = bytes(body).decode({"UTF-8": "utf-8-sig", "ISO-8859-1": "latin-1", "windows-1252": "cp1252"}[encoding])
    lines = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if r]
    names = [n.strip().lower() for n in lines[0]]
    for values in lines[1:]:
        row = dict(zip(names, values))
        out = []
        for r in rules:
            value = row.get(r.source, "")
            if r.target_type == "int":
                number = value.strip()
                value = str(int(number)) if re.fullmatch("[+-]?[0-9]+", number) and -(2**31) <= int(number) < 2**31 else None
            out.append(value)
        if all(v is None or len(v.rstrip(" ")) <= 255 for v in out):
            yield tuple(v if v is None else v[:255] for v in out)


@pytest.mark.parametrize("job,statement", [(inspections.load_inspections, sql.LOAD_INSPECTIONS_SQL), (inspections.inspection_owners, sql.INSPECTION_OWNERS_SQL)],
                         ids=["load_inspections", "inspection_owners"])
def test_inspections_match_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)


def test_inspections_are_stored_once_in_their_types(spark, sf0001):
    root = scratch_dir(spark, "t-inspections")
    first = inspections.load_inspections(spark, sf0001, root)
    assert dict(first.dtypes)["engine_seconds"] == "bigint" and dict(first.dtypes)["inspected_at"] == "timestamp_ntz"
    n = first.count()
    assert inspections.load_inspections(spark, sf0001, root).count() == n > 0


def test_typed_values(spark):
    cases = {
        "int": {" +007\t": 7, "12.0": None, "2147483648": None, "": None, "١": None},
        "double": {"12.50": 12.5, "-3": -3.0, "1,5": None, "1e3": None, "5 kg": None, ".5": None},
        "date": {"2024-02-29": "2024-02-29", "2023-02-29": None, "29/02/2024": None, "2024-02": None},
        "timestamp": {"2024-01-02T03:04:05": "2024-01-02 03:04:05", "2024-01-02 25:00:00": None, "2024-01-02": None},
    }
    for kind, values in cases.items():
        rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", typed_value(F.col("v"), kind).alias("x")).collect()
        assert {r.v: r.x if r.x is None or kind in ("int", "double") else str(r.x) for r in rows} == values
    assert set(cases) | {"bigint"} == set(FORMS)


def test_a_mapping_that_cannot_be_followed_stops_the_load(spark, sf0001):
    source, mapping = (read_table(spark, sf0001, t) for t in ("inspection_rows", "inspection_map"))
    for column, value in (("source_column", "absent"), ("target_type", "colour"), ("target_column", "seats")):
        broken = spec_from_mapping(mapping.withColumn(column, F.when(F.col("position") == 1, value).otherwise(F.col(column))))
        with pytest.raises(ValueError, match="mapping can't be followed"):
            inspections.stored_fields(broken, source)
