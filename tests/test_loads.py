"""Load jobs: ledger contents against DuckDB, replay idempotence, batch-at-a-time law, dense ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshot_ledger.operators.ids import assign_ids, number_rows, rows_with_ids
from snapshot_ledger.plans import loads
from snapshot_ledger.plans import loads_sql as sql
from snapshot_ledger.plans import screening, snapshots
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.plans.ledger import Ledger
from snapshot_ledger.session import scratch_dir
from tests.conftest import assert_same, duck, rows_of_spark

TARGETS = [c.strip() for c in sql.COLS.split(",")]


def _ids_dense(df, start=0):
    ids = sorted(r.id for r in df.select("id").collect())
    return ids == list(range(start + 1, start + 1 + len(ids)))


@pytest.mark.parametrize(
    "job,statement",
    [
        (screening.check_lengths, sql.CHECK_LENGTHS_SQL),
        (screening.validate_registry_rows, sql.VALIDATE_REGISTRY_ROWS_SQL),
        (loads.append_history, sql.APPEND_HISTORY_SQL),
        (loads.write_jdbc, sql.WRITE_JDBC_SQL),
        (loads.ledger_audit, sql.LEDGER_AUDIT_SQL),
        (loads.record_load_history, sql.RECORD_LOAD_HISTORY_SQL),
    ],
    ids=["check_lengths", "validate_registry_rows", "append_history", "write_jdbc", "ledger_audit", "record_load_history"],
)
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same(job(spark, sf001), duck(sf001), statement)


def test_load_latest_snapshot(spark, sf001):
    out = loads.load_latest_snapshot(spark, sf001)
    assert_same(out, duck(sf001), sql.LATEST_HISTORY_SQL, ["timestamp", *TARGETS])
    assert _ids_dense(out)


def test_rebuild_ledger_versions(spark, sf001):
    out = loads.rebuild_ledger(spark, sf001)
    assert_same(out, duck(sf001), sql.REBUILD_VERSIONS_SQL, ["timestamp", *TARGETS])
    assert _ids_dense(out)


def test_later_batches_get_higher_ids(spark, sf0001):
    ledger = loads.rebuild(RegistryData(spark, sf0001), scratch_dir(spark, "t-order"))
    for table in (ledger.history(), ledger.versions()):
        spans = table.groupBy("batch_id").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("batch_id").collect()
        assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))


def test_insert_with_unique_and_replay(spark, sf001):
    out = loads.insert_with_unique(spark, sf001)
    assert_same(out, duck(sf001), sql.INSERT_WITH_UNIQUE_SQL, ["timestamp", *TARGETS])


def test_replay_changes_nothing_and_batches_commit_together(spark, sf0001):
    reg = RegistryData(spark, sf0001)
    rows, ats = loads.snapshot_batches(reg)
    at_map = {r.batch_id: r.at for r in ats.collect()}
    ledger = Ledger(spark, scratch_dir(spark, "t-ledger"), reg.spec.targets)
    first = sorted(at_map)[:3]
    for b in first:
        ledger.load(rows.where(F.col("batch_id") == b), b, at_map[b])
    before_h = rows_of_spark(ledger.history(), ["id", "batch_id", *TARGETS])
    before_v = rows_of_spark(ledger.versions(), ["id", "batch_id", *TARGETS])
    ledger.load(rows.where(F.col("batch_id") == first[1]), first[1], at_map[first[1]])
    assert rows_of_spark(ledger.history(), ["id", "batch_id", *TARGETS]) == before_h
    assert rows_of_spark(ledger.versions(), ["id", "batch_id", *TARGETS]) == before_v
    assert ledger.history().count() == rows.where(F.col("batch_id").isin(first)).count()


def test_one_batch_at_a_time_equals_one_pass(spark, sf0001):
    reg = RegistryData(spark, sf0001)
    _, ats = loads.snapshot_batches(reg)
    stop = sorted(r.batch_id for r in ats.collect())[8]
    a = loads.rebuild(reg, scratch_dir(spark, "t-a"), per_pass=1, before=stop)
    b = loads.rebuild(reg, scratch_dir(spark, "t-b"), before=stop)
    cols = ["id", "timestamp", *TARGETS]
    assert rows_of_spark(a.versions(), cols) == rows_of_spark(b.versions(), cols)
    assert rows_of_spark(a.history(), cols) == rows_of_spark(b.history(), cols)


def test_rebuild_resumes_after_last_commit(spark, sf0001):
    reg = RegistryData(spark, sf0001)
    root = scratch_dir(spark, "t-resume")
    rows, ats = loads.snapshot_batches(reg)
    ids = sorted(r.batch_id for r in ats.collect())
    part = loads.rebuild(reg, root, before=ids[len(ids) // 2])
    done = {c.batch_id for c in part.commits()}
    resumed = loads.rebuild(reg, root)
    assert {c.batch_id for c in resumed.commits()} == set(ids) and done < set(ids)
    full = loads.rebuild(reg, scratch_dir(spark, "t-full"))
    cols = ["id", "timestamp", *TARGETS]
    assert rows_of_spark(resumed.versions(), cols) == rows_of_spark(full.versions(), cols)


def test_each_run_continues_the_stored_ledger(spark, sf0001):
    root = scratch_dir(spark, "t-continue")
    out = loads.continue_ledger(spark, sf0001, ledger_root=root)
    assert_same(out, duck(sf0001), sql.CONTINUE_LEDGER_SQL, ["run", *TARGETS, "new_version"])
    spans = out.groupBy("run").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("id").alias("n"), F.countDistinct("id").alias("ids")).orderBy("run").collect()
    assert [s.run for s in spans] == [1, 2, 3] and all(s.n == s.ids for s in spans)
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    again = loads.continue_ledger(spark, sf0001, runs=(*loads.RUNS, None), ledger_root=root)
    assert rows_of_spark(again, out.columns) == rows_of_spark(out, out.columns)


def test_daily_loads_share_one_ledger_at_a_uri(spark, sf0001, tmp_path):
    latest = snapshots.latest_partition(spark, sf0001).first().snapshot_date
    files = RegistryData(spark, sf0001).current
    kept = files.where(F.col("snapshot_date") < F.lit(latest)).select("file_id")
    for table in ("registry_rows", "registry_files", "column_map"):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (df.join(kept, "file_id", "left_semi") if table == "registry_files" else df).write.parquet(f"{tmp_path}/day1/{table}.parquet")
    root = f"file://{tmp_path}/ledger"
    first = rows_of_spark(loads.load_latest_snapshot(spark, f"{tmp_path}/day1", ledger_root=root), ["id", *TARGETS])
    second = rows_of_spark(loads.load_latest_snapshot(spark, sf0001, ledger_root=root), ["id", *TARGETS])
    ledger = Ledger(spark, root, TARGETS)
    assert rows_of_spark(ledger.history(), ["id", *TARGETS]) == sorted(first + second)
    complete = {r[1:] for r in first + second if None not in r}
    with_null = [r for r in first + second if None in r]
    assert ledger.versions().count() == len(complete) + len(with_null)
    opened = loads.query_tables(spark, sf0001, ledger_root=root).orderBy("batch_id").collect()
    assert [r.rows for r in opened] == [len(first), len(second)]


def test_rows_of_a_stopped_load_are_never_read(spark, tmp_path):
    rows = spark.createDataFrame([("F-AAAA",), ("F-BBBB",)], "registration string")
    ledger = Ledger(spark, f"file://{tmp_path}/ledger", ["registration"])
    ledger.load(rows.limit(1), 1, dt.datetime(2024, 1, 1))
    # What a load leaves behind when it stops before its commit record.
    rows.select(F.lit(7).alias("id"), "registration", F.lit(2).alias("batch_id")).write.parquet(f"{ledger.root}/history/stopped/part=2")
    assert ledger.history().count() == 1
    ledger.load(rows, 2, dt.datetime(2024, 1, 2))
    assert sorted(r.id for r in ledger.history().collect()) == [1, 2, 3]
    assert sorted(r.registration for r in ledger.versions().collect()) == ["F-AAAA", "F-BBBB"]


def test_assign_ids_independent_of_partitioning(spark, sf0001):
    df = snapshots.apply_mapping(spark, sf0001).select(*TARGETS)
    a = assign_ids(df.repartition(3), TARGETS, 1000)
    b = assign_ids(df.repartition(7), TARGETS, 1000)
    assert _ids_dense(a, 1000)
    assert rows_of_spark(a, ["id", *TARGETS]) == rows_of_spark(b, ["id", *TARGETS])


# Invented first-seen edge cases: three loads over (registration, owner, creditor).
EDGE_ROWS = [
    (1, "F-AAAA", "Owner A", "Bank"), (1, "F-AAAA", "Owner A", "Bank"), (1, "F-BBBB", "Owner B", None),
    (1, "F-CCCC", "Owner C", ""), (2, "F-AAAA", "Owner A", "Bank"), (2, "F-BBBB", "Owner B", None),
    (2, "F-CCCC", "Owner C", ""), (2, "F-AAAA", "Owner Z", "Bank"), (3, "F-AAAA", "Owner A", "Bank"),
    (3, "F-AAAA", "owner a", "Bank"),
]


@pytest.mark.parametrize("nulls,kept", [("distinct", 6), ("equal", 5)])
def test_first_seen_edge_cases(spark, nulls, kept):
    cols = ["registration", "owner_lessor", "creditor"]
    rows = spark.createDataFrame(EDGE_ROWS, "batch_id long, registration string, owner_lessor string, creditor string")
    ledger = Ledger(spark, scratch_dir(spark, "t-edge"), cols, nulls)
    for b in (1, 2, 3):
        ledger.load(rows.where(F.col("batch_id") == b), b, dt.datetime(2024, 1, b))
    assert ledger.history().count() == len(EDGE_ROWS)
    v = ledger.versions()
    assert v.count() == kept
    assert v.where((F.col("registration") == "F-BBBB")).count() == (2 if nulls == "distinct" else 1)


@pytest.mark.parametrize("span", [100_000, 1 << 40])
def test_rows_are_found_by_a_bitmap_of_their_ids(spark, span):
    ids = [1, 8, 9, 32768, 32769, 65536, 65537, 99_999, 100_000]
    found = rows_with_ids(spark.range(1, 100_001), spark.createDataFrame([(i,) for i in ids], "id long"), span)
    assert sorted(r.id for r in found.collect()) == ids
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert span > 100_000 or "BroadcastHashJoin" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_history_of_records_shuffles_no_history_texts(spark):
    row = lambda day, a, b: (dt.datetime(2024, 1, day), a, b)
    schema = "timestamp timestamp_ntz, a string, b string"
    spark.createDataFrame([row(1, "x", "1"), row(2, "x", "1"), row(2, "x", "1"), row(2, "x", None)], schema).createOrReplaceTempView("history")
    spark.createDataFrame([row(1, "x", "1"), row(2, "x", None)], schema).createOrReplaceTempView("versions")
    found = spark.sql(loads.RECORD_LOADS_SQL.format(columns="a, b", complete="a IS NOT NULL AND b IS NOT NULL"))
    assert "hashpartitioning(a#" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("x", "1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 2)]


def test_rows_of_a_load_do_not_meet_in_one_task(spark):
    ledger = Ledger(spark, scratch_dir(spark, "t-jobs"), ["a"])
    for job in ("1", "2"):
        rows = spark.createDataFrame([("x",), (job,)], "a string").select("a", F.lit(int(job)).alias("batch_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("_at"))
        ledger.add(rows, label=job)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = loads.job_rows(ledger, ["a"])
        assert "hashpartitioning(load_id#" not in "".join(x for x in _plan(found).splitlines() if "label" not in x)
        assert sorted((r.job, r.a, r.version_job) for r in found.collect()) == [(1, "1", 1), (1, "x", 1), (2, "2", 2), (2, "x", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_are_numbered_by_their_place_in_the_files_of_their_batch(spark, tmp_path):
    """Made-up rows whose batches alternate within each task."""
    rows = spark.range(1_000, numPartitions=3).select((F.col("id") % 5).alias("batch_id"), F.col("id").alias("n"))
    numbered = number_rows(rows, 10, "batch_id", str(tmp_path / "rows")).collect()
    assert sorted(r.n for r in numbered) == list(range(1_000))
    assert [r.id for r in sorted(numbered, key=lambda r: r.id)] == list(range(11, 1_011))
    assert [r.batch_id for r in sorted(numbered, key=lambda r: r.id)] == [b for b in range(5) for _ in range(200)]
    assert len(list((tmp_path / "rows").glob("part=*/*.parquet"))) == 15
    assert number_rows(rows.where("n < 0"), 10, "batch_id", str(tmp_path / "none")).count() == 0
