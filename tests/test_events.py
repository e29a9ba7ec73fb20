"""The streaming failure alarm: copies, the edge of lateness, and streams without failures. All events are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from snapshot_ledger.streaming import events as ev

NOON = dt.datetime(2024, 1, 1, 12)
SCHEMA = (
    "seq long, event_id string, ts timestamp, account string, region string, "
    "detail struct<job_name:string,job_run_id:string,catalog_id:string,state:string,error_message:string>"
)


def _alarm(spark, tmp_path, batches):
    """Counts by window after one micro-batch per list of (event_id, minutes after noon, state)."""
    seq = 0
    for k, batch in enumerate(batches):
        lines = []
        for event_id, minute, state in batch:
            ts = (NOON + dt.timedelta(minutes=minute)).isoformat() + "Z"
            lines.append(json.dumps({"seq": seq, "event_id": event_id, "ts": ts, "detail": {"job_name": "load", "state": state}}))
            seq += 1
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{k}.json").write_text("\n".join(lines))
        stream = spark.readStream.schema(SCHEMA).json(str(tmp_path / "in"))
        ev.run_failure_alarm(stream, "seq", str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    found = ev.read_failure_alarm(spark, str(tmp_path / "out")).collect()
    return {int((r.window_start - NOON).total_seconds() // 60): r.failures for r in found}


@pytest.mark.parametrize(
    "batches,failures",
    [
        ([[("a", 0, "FAILED"), ("b", 20, "SUCCEEDED"), ("a", 0, "FAILED")]], {0: 1}),
        ([[("a", 20, "FAILED")], [("a", 20, "FAILED"), ("b", 21, "TIMEOUT")]], {20: 1, 21: 1}),
        ([[("a", 15, "SUCCEEDED")], [("b", 16, "SUCCEEDED")], [("c", 1, "FAILED"), ("d", 0, "FAILED")]], {1: 1}),
        ([[("a", 0, "SUCCEEDED")]], {}),
    ],
    ids=["copy in a micro-batch", "copy in a later one", "exactly 15 minutes late", "no failures"],
)
def test_failure_alarm(spark, tmp_path, batches, failures):
    assert _alarm(spark, tmp_path, batches) == failures


def test_greatest_before_equals_a_plain_loop_over_ranges(spark):
    """Made-up arrivals over several ranges, with ties, a null and a jump back in time."""
    values = [5, 3, None, 9, 9, 2, 11, 1, 10, 12, 4, 30, 6, 7, 29, 31] * 5
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small ranges stay apart
    try:
        rows = spark.createDataFrame(list(enumerate(values)), "arrival long, value int").repartition(5)
        out = ev.greatest_before(rows, "arrival", "value", "before").orderBy("arrival").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    known = [[v for v in values[:i] if v is not None] for i in range(len(values))]
    assert [r.before for r in out] == [max(k, default=None) for k in known]
