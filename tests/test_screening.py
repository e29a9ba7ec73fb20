"""Loads that screen rows: what is quarantined, what is stored, and that a strict load writes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapshot_ledger.plans import screening
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.plans.loads import open_ledger
from snapshot_ledger.session import scratch_dir


def test_rows_with_a_violation_are_quarantined_and_the_rest_loads(spark, sf001):
    root, reg = scratch_dir(spark, "t-lengths"), RegistryData(spark, sf001)
    found = screening.check_lengths(spark, sf001, ledger_root=root)
    ledger = open_ledger(reg, root)
    assert found.count() >= ledger.quarantine().count() > 0
    assert ledger.history().count() + ledger.quarantine().count() == reg.current_rows.count()
    again = screening.check_lengths(spark, sf001, ledger_root=root)
    assert sorted(again.collect()) == sorted(found.collect())


def test_a_strict_load_fails_before_any_write(spark, sf001):
    root = scratch_dir(spark, "t-strict")
    with pytest.raises(ValueError, match="nothing was written"):
        screening.check_lengths(spark, sf001, strict=True, ledger_root=root)
    assert open_ledger(RegistryData(spark, sf001), root).commits() == []


def test_rows_without_a_registration_are_quarantined_and_lost_serials_load(spark, sf0001):
    """The registrations of one aircraft and of all rows without a manufacturer are blanked out for the test."""
    folder, root, reg = scratch_dir(spark, "t-blank"), scratch_dir(spark, "t-validate"), RegistryData(spark, sf0001)
    one = reg.rows.agg(F.min("immatriculation")).first()[0]
    blank = F.when(F.col("immatriculation") == one, "  ").when(F.col("constructeur").isNull(), None).otherwise(F.col("immatriculation"))
    reg.rows.withColumn("immatriculation", blank).write.parquet(f"{folder}/registry_rows.parquet")
    for table in ("registry_files", "column_map"):
        reg.table(table).write.parquet(f"{folder}/{table}.parquet")
    reg = RegistryData(spark, folder)
    found = screening.validate_registry_rows(spark, folder, ledger_root=root)
    reasons = {r.reason: r["count"] for r in found.groupBy("reason").count().collect()}
    ledger = open_ledger(reg, root)
    missing = "trim(registration) = ''"
    assert ledger.history().where(missing).count() == 0
    assert ledger.quarantine().where(missing).count() == reasons["no_registration"] > 0
    assert ledger.history().where("serial_number is null").count() > 0 < reasons["serial_lost"]
    assert ledger.history().count() + ledger.quarantine().count() == reg.current_rows.count()
