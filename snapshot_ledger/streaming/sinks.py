"""Streaming sinks with exactly-once results across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_append(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes each micro-batch land once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(sink)


def run_updates(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write an aggregation's changed rows per micro-batch; a replayed batch replaces its own partition."""

    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("_epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch")
            .parquet(sink)
        )

    w = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_updates(spark: SparkSession, sink: str, keys, schema=None) -> DataFrame:
    """The latest written value of every key of an update sink."""
    df = spark.read.parquet(sink)
    cols = [c for c in df.columns if c not in keys and c != "_epoch"]
    g = df.groupBy(*keys).agg(F.max(F.struct("_epoch", *cols)).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])
