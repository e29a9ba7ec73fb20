"""Corrections of a stored ledger against SQL, a rebuild without the snapshot, and the files that are left."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from snapshot_ledger.plans import loads
from snapshot_ledger.plans import corrections_sql as sql
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.session import scratch_dir
from tests.conftest import  rows_of_spark

TARGETS = [c.strip() for c in sql.COLS.split(",")]
ROWS = ["timestamp", "batch_id", *TARGETS]


def files_of(ledger):
    found = [os.path.join(d, f) for d, _, names in os.walk(ledger.root.removeprefix("file://")) for f in names if f.endswith(".parquet")]
    return [f for f in found if "/history/" in f or "/versions/" in f]


@pytest.fixture
def ledger(spark, sf0001):
    return loads.rebuild(RegistryData(spark, sf0001), scratch_dir(spark, "t-corrected"), per_pass=30)


def test_compaction_keeps_all_rows_in_fewer_files(spark, sf0001, ledger):
    history, versions, files = rows_of_spark(ledger.history(), ["id", *ROWS]), rows_of_spark(ledger.versions(), ["id", *ROWS]), files_of(ledger)
    ledger.compact()
    assert len(files_of(ledger)) == 2 < len(files)
    assert rows_of_spark(ledger.history(), ["id", *ROWS]) == history and rows_of_spark(ledger.versions(), ["id", *ROWS]) == versions
    assert ledger.compact() == [] and len(files_of(ledger)) == 2
    loads.rebuild(RegistryData(spark, sf0001), ledger.root)
    assert ledger.history().count() == len(history)


def test_compaction_into_several_files_shuffles_no_rows(spark, ledger):
    live = ledger._live("history")
    size = max(sum(r.rows for r in live) // 4, max(r.rows for r in live))
    assert "Exchange" not in ledger._in_order("history", live, size)._jdf.queryExecution().executedPlan().toString()
    before = rows_of_spark(ledger.history(), ["id", *ROWS])
    ledger.compact(size)
    stored = ledger.history().select("_metadata.file_path", "batch_id", "id").orderBy("batch_id", "id").collect()
    files = [r.file_path for r in stored]
    assert 2 <= len(set(files)) == 1 + sum(a != b for a, b in zip(files, files[1:]))  # files don't overlap in that order
    assert rows_of_spark(ledger.history(), ["id", *ROWS]) == before


def test_erasing_sends_the_list_of_parties_to_the_rows(spark, ledger):
    blanked = ledger.without_parties(ledger.history(), ledger.history().select(F.col("owner_lessor").alias("party")))
    assert "SortMergeJoin" not in blanked._jdf.queryExecution().executedPlan().toString()
