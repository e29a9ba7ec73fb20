"""Column mapping on made-up rows: lenient serial cast, blanks, length limits and the trailing-space cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapshot_ledger.functions.casts import lenient_text
from snapshot_ledger.operators.mapping import apply_mapping, length_violations, split_loadable
from snapshot_ledger.presets import SOURCE_COLUMNS, registry_spec

SERIALS = [
    ("123", "123"), ("007", "7"), (" 42 ", "42"), ("+5", "5"), ("-3", "-3"), ("-0", "0"),
    ("A-12", None), ("", None), ("12.7", None), ("1e3", None), ("2147483648", None), (None, None),
]


def _rows(spark, values):
    data = []
    for serial, owner in values:
        row = {c: None for c in SOURCE_COLUMNS}
        row.update(immatriculation="F-TEST", numero_serie=serial, proprietaire=owner)
        data.append(tuple(row[c] for c in SOURCE_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS))


def test_serial_number_cast(spark):
    out = apply_mapping(_rows(spark, [(s, "o") for s, _ in SERIALS]), registry_spec(), carry=()).collect()
    assert [r.serial_number for r in out] == [want for _, want in SERIALS]


def test_blanks_become_empty_text_or_stay_null(spark):
    df = _rows(spark, [("1", None)])
    assert apply_mapping(df, registry_spec(), carry=()).first().owner_lessor == ""
    assert apply_mapping(df, registry_spec(blank_as=None), carry=()).first().owner_lessor is None


def test_length_limit_and_trailing_space_cut(spark):
    spec = registry_spec()
    # Row 4 holds 230 letters, 30 of them with a decomposed accent: 260 code points.
    values = [("1", "x" * 255), ("2", "y" * 255 + "   "), ("3", "z" * 256), ("4", "\u00e9" * 200 + "e\u0301" * 30)]
    mapped = apply_mapping(_rows(spark, values), spec, carry=())
    loadable, quarantined = split_loadable(mapped, spec)
    kept = {r.serial_number: r.owner_lessor for r in loadable.collect()}
    assert kept == {"1": "x" * 255, "2": "y" * 255}
    assert sorted(r.serial_number for r in quarantined.collect()) == ["3", "4"]
    bad = {(r.column_name, r.length) for r in length_violations(mapped, spec, ids=("serial_number",)).collect()}
    assert bad == {("owner_lessor", 256), ("owner_lessor", 260)}


def test_missing_source_column_maps_to_blank(spark):
    df = _rows(spark, [("9", "o")]).drop("adresse_locataire")
    row = apply_mapping(df, registry_spec(), carry=()).first()
    assert row.beneficiary_address == "" and row.serial_number == "9"


def test_upper_case_source_names_bind(spark):
    df = _rows(spark, [("9", "Owner")])
    df = df.select(*[F.col(c).alias(c.upper()) for c in df.columns])
    assert apply_mapping(df, registry_spec(), carry=()).first().owner_lessor == "Owner"


@pytest.mark.parametrize(
    "kind,text,stored",
    [
        ("bigint", "3000000000", "3000000000"), ("bigint", "9223372036854775808", None), ("double", " 2.50 ", "2.5"), ("double", "x", None),
        ("date", "2024-02-03", "2024-02-03"), ("date", "2024-02-30", None), ("timestamp", "2024-02-03 04:05", "2024-02-03 04:05:00"),
    ],
)
def test_text_takes_the_form_of_its_declared_type(spark, kind, text, stored):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_text(F.col("t"), kind).alias("s")).first().s == stored
