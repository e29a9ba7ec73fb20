"""Physical plans: pruning, partition filters, where Python runs, and no single-task window over data."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapshot_ledger.operators.ids import assign_ids
from snapshot_ledger.plans import snapshots
from snapshot_ledger.plans.context import RegistryData


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_partition_listing_reads_no_text_columns(spark, sf0001):
    plan = plan_of(snapshots.list_partitions(spark, sf0001))
    scans = [line for line in plan.split("\n") if "registry_rows.parquet" in line]
    assert scans and all("proprietaire" not in line and "immatriculation" not in line for line in scans)


def test_mapping_runs_without_python(spark, sf0001):
    plan = plan_of(snapshots.apply_mapping(spark, sf0001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_id_assignment_has_no_window_over_the_data(spark, sf0001):
    df = snapshots.apply_mapping(spark, sf0001).select("registration", "serial_number")
    plan = plan_of(assign_ids(df, ["registration", "serial_number"], 0))
    # The data is a checkpointed scan numbered through a broadcast of per-partition offsets;
    # the only window runs inside that broadcast, over one row per partition.
    assert "BroadcastHashJoin" in plan
    data_side = plan.split("BroadcastExchange")[0]
    assert "Window" not in data_side
