"""Reading the input tables of a data folder, and writing tables in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.session import ensure_utc, session_setting

#: Files that a task keeps open while it writes; it sorts the rows that belong to further ones.
OPEN_FILES = 128
#: Bytes that each of them buffers.
BUFFERED = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_parts(df: DataFrame, by: str, path: str) -> None:
    """Write a Parquet table with a folder ``part=...`` per value of ``by``, and one file in it per task that has such rows.

    Rows go straight to the open file of their part. Sorting them by part first would spill most of a large table to disk.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        out = df.withColumn("part", F.col(by)).write.partitionBy("part")
        out.option("maxRecordsPerFile", 0).option("parquet.block.size", BUFFERED).parquet(path)
