"""Streams over load-job state events: redelivery removal, alerts and the failure alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshot_ledger.operators import monitoring as mon
from snapshot_ledger.session import path_exists


_MAX_SCHEMA = "max_ts timestamp, max_arrival long, _epoch long"


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id, from its first delivery; the dedup state never expires.

    Redelivered copies can arrive any time later, so no watermark bounds this
    state; it holds one key per event (use the RocksDB state store for volume).
    """
    flat = mon.flatten_events(events)
    return flat.dropDuplicates(["event_id"]).select("event_id", "ts", "job_name", "job_run_id", "state", "error_message")


def failure_alert_stream(events: DataFrame, states=("FAILED",)) -> DataFrame:
    """Alert rows for failed runs, each event alerted once across micro-batches and restarts."""
    flat = mon.flatten_events(events).dropDuplicates(["event_id"])
    return mon.failure_alerts(flat, states)


def failure_counts(events: DataFrame, states=("FAILED", "TIMEOUT"), delay: str = "15 minutes", period: str = "1 minute") -> DataFrame:
    """Failures per event-time window, ignoring redelivered copies and events later than ``delay``.

    The watermark trails the greatest event time seen by ``delay``. Copies share
    their event time, so deduplicating on (event_id, ts) catches every copy that
    is not itself too late, and lets the dedup state expire with the watermark.
    """
    flat = mon.flatten_events(events).withWatermark("ts", delay).dropDuplicates(["event_id", "ts"])
    failures = flat.where(F.col("state").isin(*states))
    g = failures.groupBy(F.window("ts", period).alias("w")).agg(F.count(F.lit(1)).alias("failures"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")


def greatest_before(rows: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add the greatest ``value`` of all rows earlier in ``order`` (distinct), null for the first row.

    Rows are dealt out by ranges of ``order``. A running maximum over the ranges, of which there are as many as
    partitions, joins them, so no task ranks all rows.
    """
    ranged = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    past = Window.rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy("_range").agg(F.max(value).alias("_top"))
    tops = tops.select("_range", F.max("_top").over(past.orderBy("_range")).alias("_top"))
    inside = F.max(value).over(past.partitionBy("_range").orderBy(order))
    return ranged.join(F.broadcast(tops), "_range").withColumn(out, F.greatest(inside, "_top")).drop("_range", "_top")


def run_failure_alarm(events: DataFrame, order_col: str, sink: str, checkpoint: str, states=("FAILED", "TIMEOUT"),
                      delay_minutes: int = 15, period: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Failures per event-time window with the exact arrival-order lateness rule.

    An event is late when its time is more than ``delay_minutes`` before the
    greatest event time of anything delivered before it, and it is judged by
    its first copy. The stream's state keeps each event's first arrival
    (``order_col``, e.g. the source offset, which grows from one micro-batch
    to the next) until the watermark passes it. The greatest event time and
    arrival of earlier micro-batches are kept in ``{sink}/_max``: they tell
    late events, and copies of events counted before. Each micro-batch writes
    its partial counts under its own id, so a replay replaces them;
    ``read_failure_alarm`` sums them. A micro-batch is split into ranges of
    arrivals; each is ranked on its own, with the greatest event time of the ranges before it.
    """
    flat = mon.flatten_events(events.withColumn("_arrival", F.col(order_col)), keep=("_arrival",))
    # The watermark drops what is exactly as old as it, which is still on time.
    timed = flat.withWatermark("ts", f"{delay_minutes * 60_000 + 1} milliseconds")
    firsts = timed.groupBy("event_id", "ts").agg(F.min(F.struct("_arrival", "state")).alias("_first")).select("ts", "_first.*")
    max_path, counts_path = f"{sink}/_max", f"{sink}/counts"

    def load(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prior = None
        if path_exists(spark, max_path):
            prior = spark.read.schema(_MAX_SCHEMA).parquet(max_path).where(F.col("_epoch") < epoch).agg(F.max("max_ts"), F.max("max_arrival")).first()
        max_ts, max_arrival = prior or (None, None)
        new = batch if max_arrival is None else batch.where(F.col("_arrival") > max_arrival)
        ranked = greatest_before(new, "_arrival", "ts", "_bound").withColumn("_bound", F.greatest("_bound", F.lit(max_ts).cast("timestamp")))
        bound = F.col("_bound")
        on_time = ranked.where(bound.isNull() | (F.col("ts") >= bound - F.expr(f"INTERVAL {delay_minutes} MINUTES")))
        failures = on_time.where(F.col("state").isin(*states))
        counts = failures.groupBy(F.window("ts", period).alias("w")).agg(F.count(F.lit(1)).alias("failures"))
        counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
        tag = F.lit(epoch).cast("bigint").alias("_epoch")
        counts.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(counts_path)
        top = batch.agg(F.max("ts").alias("max_ts"), F.max("_arrival").cast("long").alias("max_arrival")).select("*", tag)
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(max_path)

    w = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(load)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_failure_alarm(spark, sink: str) -> DataFrame:
    """Final alarm table of ``run_failure_alarm``: windows with at least one failure."""
    parts = spark.read.schema("window_start timestamp, window_end timestamp, failures long, _epoch long").parquet(f"{sink}/counts")
    return parts.groupBy("window_start", "window_end").agg(F.sum("failures").alias("failures")).where(F.col("failures") >= 1)
