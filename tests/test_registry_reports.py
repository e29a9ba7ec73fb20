"""Registry reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from snapshot_ledger.plans import registry_reports as jobs
from snapshot_ledger.plans import registry_sql as sql
from tests.conftest import assert_same, duck

CASES = [
    (jobs.current_registry_merge, sql.CURRENT_REGISTRY_MERGE_SQL),
    (jobs.complete_registry, sql.COMPLETE_REGISTRY_SQL),
    (jobs.version_intervals, sql.VERSION_INTERVALS_SQL),
    (jobs.ownership_changes, sql.OWNERSHIP_CHANGES_SQL),
    (jobs.registry_as_of, sql.REGISTRY_AS_OF_SQL),
    (jobs.snapshot_diff, sql.SNAPSHOT_DIFF_SQL),
    (jobs.registration_timeline, sql.REGISTRATION_TIMELINE_SQL),
    (jobs.fleet_by_manufacturer, sql.FLEET_BY_MANUFACTURER_SQL),
    (jobs.owner_portfolio, sql.OWNER_PORTFOLIO_SQL),
    (jobs.encumbered_aircraft, sql.ENCUMBERED_AIRCRAFT_SQL),
    (jobs.airfield_fleet, sql.AIRFIELD_FLEET_SQL),
    (jobs.creditor_exposure, sql.CREDITOR_EXPOSURE_SQL),
    (jobs.owner_fleet_trend, sql.OWNER_FLEET_TREND_SQL),
    (jobs.reregistered_airframes, sql.REREGISTERED_AIRFRAMES_SQL),
    (jobs.duplicate_rows_in_snapshot, sql.DUPLICATE_ROWS_IN_SNAPSHOT_SQL),
    (jobs.owner_name_variants, sql.OWNER_NAME_VARIANTS_SQL),
    (jobs.section_snapshot_counts, sql.SECTION_SNAPSHOT_COUNTS_SQL),
    (jobs.new_registrations_by_month, sql.NEW_REGISTRATIONS_BY_MONTH_SQL),
    (jobs.departures_by_month, sql.DEPARTURES_BY_MONTH_SQL),
    (jobs.backfilled_files, sql.BACKFILLED_FILES_SQL),
    (jobs.landing_lag_by_day, sql.LANDING_LAG_BY_DAY_SQL),
    (jobs.missing_snapshots, sql.MISSING_SNAPSHOTS_SQL),
    (jobs.lessee_portfolio, sql.LESSEE_PORTFOLIO_SQL),
    (jobs.airfield_moves, sql.AIRFIELD_MOVES_SQL),
    (jobs.seizure_events, sql.SEIZURE_EVENTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)


def test_upserting_snapshots_in_order_equals_the_merge(spark, sf0001):
    from pyspark.sql import functions as F

    from snapshot_ledger.operators import registry as ops
    from snapshot_ledger.plans.context import RegistryData
    from tests.conftest import rows_of_spark

    reg = RegistryData(spark, sf0001)
    cols = reg.spec.targets
    reps = ops.representatives(reg.keyed, cols).cache()
    dates = sorted(r.snapshot_date for r in reps.select("snapshot_date").distinct().collect())[:6]
    current = None
    for d in dates:
        snap = reps.where(F.col("snapshot_date") == d)
        if current is None:
            current = snap.select("reg_key", *cols, F.col("snapshot_date").alias("first_seen"), F.col("snapshot_date").alias("last_seen"))
        else:
            current = ops.upsert_current(current, snap, cols)
    merged = ops.merge_current(reps.where(F.col("snapshot_date").isin(dates)), cols)
    out = ["reg_key", *cols, "first_seen", "last_seen"]
    assert rows_of_spark(current, out) == rows_of_spark(merged, out)


def test_snapshots_are_compared_without_shuffling_texts(spark, sf0001):
    plan = jobs.snapshot_diff(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if any(step in line for step in ("Join", "Aggregate", "Window", "Repartition"))]
    assert moved and not any("owner_address" in line for line in moved)
