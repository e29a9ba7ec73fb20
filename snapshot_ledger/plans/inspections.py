"""The inspections register: a second published table, stored in the types that its own mapping declares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.functions.casts import FORMS, typed_value
from snapshot_ledger.functions.keys import reg_key, strip_ws
from snapshot_ledger.operators.mapping import split_loadable
from snapshot_ledger.operators.registry import representatives
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.plans.ledger import Ledger
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources.tables import read_table
from snapshot_ledger.spec import LoadSpec, spec_from_mapping

_TEXT = ("varchar", "string")
_STORED = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampNTZType()}
ID = "inspection_id"


def stored_fields(spec: LoadSpec, source: DataFrame) -> list[T.StructField]:
    """The columns that a mapping declares. Raises for a mapping that can't be followed, before anything is read or written."""
    faults = [f"no column {r.source}" for r in spec.rules if r.source.lower() not in {c.lower() for c in source.columns}]
    faults += [f"unknown type {r.target_type} of {r.target}" for r in spec.rules if r.target_type.lower() not in (*_TEXT, *FORMS)]
    targets = [r.target.lower() for r in spec.rules]
    faults += [f"{t} is mapped twice" for t in sorted(set(targets)) if targets.count(t) > 1]
    if faults or not targets:
        raise ValueError("mapping can't be followed: " + ("; ".join(faults) or "it is empty"))
    return [T.StructField(r.target, _STORED.get(r.target_type.lower(), T.StringType())) for r in spec.rules]


def typed_rows(source: DataFrame, spec: LoadSpec) -> DataFrame:
    """Each source column in its declared type, and ``lost``: how many texts that weren't blank became null."""
    values, losses = [], []
    for r in spec.rules:
        text = F.coalesce(F.col(r.source), F.lit(""))
        if r.target_type.lower() in _TEXT:
            values.append(text.alias(r.target))
        else:
            value = typed_value(text, r.target_type.lower())
            values.append(value.alias(r.target))
            losses.append((value.isNull() & (strip_ws(text) != "")).cast("int"))
    return source.select(ID, *values, sum(losses, F.lit(0)).alias("lost"))


def load_inspections(spark: SparkSession, folder: str, ledger_root: str | None = None) -> DataFrame:
    """Append the inspections not stored yet to a history table of the declared types; returns that table.

    Rows with a text too long to store go to the quarantine. A value that isn't of its type becomes null and changes nothing else.
    """
    source = read_table(spark, folder, "inspection_rows")
    spec = spec_from_mapping(read_table(spark, folder, "inspection_map"))
    fields = [T.StructField(ID, T.LongType()), *stored_fields(spec, source), T.StructField("lost", T.IntegerType())]
    ledger = Ledger(spark, ledger_root or scratch_dir(spark, "inspections"), fields)
    known = ledger.history().select(ID).unionByName(ledger.quarantine().select(ID))
    rows = typed_rows(source.join(known, ID, "left_anti"), spec)
    rows = rows.withColumn("batch_id", F.lit(0).cast("long")).withColumn("_at", F.current_timestamp().cast("timestamp_ntz"))
    loadable, too_long = split_loadable(rows, spec)
    ledger.add(loadable, quarantined=too_long)
    return ledger.history().select(*[f.name for f in fields])


def inspection_owners(spark: SparkSession, folder: str, ledger_root: str | None = None) -> DataFrame:
    """Who owned and operated each inspected aircraft at that time: its record in the latest snapshot up to that day.

    Inspections and records of an aircraft stand in one line by date, and each inspection looks back to the last record: one shuffle on
    the aircraft and no pairs.
    """
    reg = RegistryData(spark, folder)
    kept = ("owner_lessor", "beneficiary", "home_airfield")
    records = representatives(reg.keyed, reg.spec.targets).select("reg_key", F.col("snapshot_date").alias("day"), F.struct(F.col("snapshot_date").alias("recorded_on"), *kept).alias("record"))
    visits = load_inspections(spark, folder, ledger_root).select(ID, reg_key(F.col("registration")).alias("reg_key"), "inspected_at", F.to_date("inspected_at").alias("day"))
    # Inspections without a date or registration have no record; they don't go through the line.
    dated = (F.col("reg_key") != "") & F.col("day").isNotNull()
    line = visits.where(dated).unionByName(records, allowMissingColumns=True)
    found = line.withColumn("last", F.expr(f"last_value(record) IGNORE NULLS OVER (PARTITION BY reg_key ORDER BY day, {ID} NULLS FIRST ROWS UNBOUNDED PRECEDING)"))
    with_record = found.where(F.col(ID).isNotNull()).select(ID, "reg_key", "inspected_at", *[F.col(f"last.{c}").alias(c) for c in ("recorded_on", *kept)])
    return with_record.unionByName(visits.where(~dated).select(ID, "reg_key", "inspected_at"), allowMissingColumns=True)
