"""Snapshot jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from snapshot_ledger.plans import snapshot_sql as sql
from snapshot_ledger.plans import snapshots as jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.current_files, sql.CURRENT_FILES_SQL),
    (jobs.snapshot_date, sql.SNAPSHOT_DATE_SQL),
    (jobs.list_partitions, sql.LIST_PARTITIONS_SQL),
    (jobs.latest_partition, sql.LATEST_PARTITION_SQL),
    (jobs.latest_partition_lexical, sql.LATEST_PARTITION_LEXICAL_SQL),
    (jobs.filter_partition, sql.FILTER_PARTITION_SQL),
    (jobs.apply_mapping, sql.APPLY_MAPPING_SQL),
    (jobs.cast_serial_numbers, sql.CAST_SERIAL_NUMBERS_SQL),
    (jobs.latest_distinct_records, sql.LATEST_DISTINCT_RECORDS_SQL),
    (jobs.first_seen, sql.FIRST_SEEN_SQL),
    (jobs.first_seen_nulls_equal, sql.FIRST_SEEN_NULLS_EQUAL_SQL),
    (jobs.new_versions, sql.NEW_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)
