"""Loads that check every landed row first: what can't be stored goes to the quarantine, the rest into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import strip_ws
from snapshot_ledger.operators.mapping import any_violation, lacks_required, length_violations, mapped_columns
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.plans.loads import load_files, open_ledger, snapshot_files


def check_lengths(spark: SparkSession, folder: str, strict: bool = False, ledger_root: str | None = None) -> DataFrame:
    """Load all current files and list the values that were too long for their column, one row each.

    Rows with such a value are in the ledger's quarantine, the others are loaded; an excess of spaces only is cut off.
    With ``strict`` the first such value stops the load before anything is written.
    """
    reg = RegistryData(spark, folder)
    ledger = open_ledger(reg, ledger_root)
    load_files(ledger, reg.rows, reg.spec, snapshot_files(reg.current, dated=False), strict=strict)
    return length_violations(ledger.quarantine().join(reg.current, "file_id", "left_semi"), reg.spec)


def validate_registry_rows(spark: SparkSession, folder: str, ledger_root: str | None = None) -> DataFrame:
    """Load all current files, and list what is wrong with their rows, one row per reason.

    ``too_long`` and ``no_registration`` put a row in the quarantine. ``serial_lost`` is a warning: the row is
    loaded, without the serial number that the integer cast can't keep.
    """
    reg = RegistryData(spark, folder)
    spec = reg.spec.with_options(required=("registration",))
    load_files(open_ledger(reg, ledger_root), reg.rows, spec, snapshot_files(reg.current, dated=False))
    rows = reg.current_rows
    mapped = rows.select("file_id", "immatriculation", "numero_serie", *mapped_columns(rows, spec))
    lost = (F.coalesce(strip_ws(F.col("numero_serie")), F.lit("")) != "") & F.col("serial_number").isNull()
    reasons = F.array(
        F.when(any_violation(spec), F.lit("too_long")),
        F.when(lacks_required(spec), F.lit("no_registration")),
        F.when(lost, F.lit("serial_lost")),
    )
    return mapped.select("file_id", "immatriculation", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
