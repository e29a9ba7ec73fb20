"""Load-job state events: redelivery removal, failure alerts and run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_events(events: DataFrame, keep=()) -> DataFrame:
    """Event columns with the detail struct's fields at top level (plus any ``keep`` columns)."""
    return events.select(
        "event_id", "ts", "account", "region", *keep,
        F.col("detail.job_name").alias("job_name"),
        F.col("detail.job_run_id").alias("job_run_id"),
        F.col("detail.catalog_id").alias("catalog_id"),
        F.col("detail.state").alias("state"),
        F.col("detail.error_message").alias("error_message"),
    )


def _part(c: Column) -> Column:
    return F.coalesce(c, F.lit("unknown"))


def alert_message(flat_cols=None) -> Column:
    """'Job J failed in account A, region R. Run X in catalog C ended with state S. Reason: E.'"""
    return F.concat(
        F.lit("Job "), _part(F.col("job_name")),
        F.lit(" failed in account "), _part(F.col("account")),
        F.lit(", region "), _part(F.col("region")),
        F.lit(". Run "), _part(F.col("job_run_id")),
        F.lit(" in catalog "), _part(F.col("catalog_id")),
        F.lit(" ended with state "), _part(F.col("state")),
        F.lit(". Reason: "), _part(F.col("error_message")),
        F.lit("."),
    )


def failure_alerts(flat: DataFrame, states=("FAILED",)) -> DataFrame:
    """One alert per event in an alerting state, with its message."""
    f = flat.where(F.col("state").isin(*states))
    return f.select("event_id", "ts", "job_name", "job_run_id", alert_message().alias("message"))


def run_summary(flat: DataFrame) -> DataFrame:
    """Per job run: name, start, end, final state, duration and reason."""
    running = F.col("state") == "RUNNING"
    final = F.struct("ts", "event_id", "state", "error_message")
    g = flat.groupBy("job_run_id").agg(
        F.max(F.struct("ts", "event_id", "job_name")).alias("_last"),
        F.min(F.when(running, F.col("ts"))).alias("started_at"),
        F.max(F.when(~running | F.col("state").isNull(), final)).alias("_final"),
    )
    ended = F.col("_final.ts")
    dur = F.unix_micros(ended) - F.unix_micros(F.col("started_at"))
    return g.select(
        "job_run_id",
        F.col("_last.job_name").alias("job_name"),
        "started_at",
        ended.alias("ended_at"),
        F.col("_final.state").alias("final_state"),
        (dur / F.lit(1e6)).cast("double").alias("duration_seconds"),
        F.col("_final.error_message").alias("error_message"),
    )
