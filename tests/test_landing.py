"""Landing area: CSV round trip, same-day replacement, schema inference, partitions and drift."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapshot_ledger.plans import landing as jobs
from snapshot_ledger.plans import landing_sql as sql
from tests.conftest import assert_same, duck

CASES = [
    (jobs.land_snapshot, sql.LAND_SNAPSHOT_SQL),
    (jobs.register_partitions, sql.REGISTER_PARTITIONS_SQL),
    (jobs.schema_drift, sql.SCHEMA_DRIFT_SQL),
    (jobs.infer_schema, sql.INFER_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)
