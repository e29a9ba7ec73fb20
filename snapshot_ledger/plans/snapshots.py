"""Jobs over landed snapshots: files, partitions, mapping, casts and first sightings.

Each job takes a SparkSession and the folder holding the registry tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.casts import lenient_int_text
from snapshot_ledger.functions.dates import snapshot_date as snapshot_date_of
from snapshot_ledger.operators import dedup, files as files_ops, partitions as parts_ops
from snapshot_ledger.operators.registry import with_scalar
from snapshot_ledger.plans.context import RegistryData
from snapshot_ledger.spec import NULLS_EQUAL


def current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed path: the file on disk (latest landing) and how many landings it replaced."""
    return files_ops.current_files(RegistryData(spark, folder).files)


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of every landed file's year / month name / day."""
    files = RegistryData(spark, folder).files
    return files.select("file_id", snapshot_date_of(F.col("year"), F.col("month"), F.col("day")).alias("snapshot_date"))


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (month, day) values holding rows, year ignored, as the load job lists them."""
    return parts_ops.list_partitions(RegistryData(spark, folder).current_rows)


def latest_partition(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar-latest snapshot partition holding rows, with its row count."""
    return RegistryData(spark, folder).latest.select("snapshot_date", "year", "month", "day", "rows")


def latest_partition_lexical(spark: SparkSession, folder: str) -> DataFrame:
    """The 'latest' partitions of a month-text sort: greatest month name, then day, every year."""
    return RegistryData(spark, folder).latest_lexical.select("year", "month", "day", "snapshot_date", "rows")


def filter_partition(spark: SparkSession, folder: str, month: str = "Sep", day: int = 30) -> DataFrame:
    """Rows of current files in the given month and day, from every year."""
    reg = RegistryData(spark, folder)
    return parts_ops.filter_partition(reg.current_rows, month=month, day=day).select(*reg.rows.columns)


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of current files under the stored English schema."""
    reg = RegistryData(spark, folder)
    return reg.mapped.select("file_id", "snapshot_date", *reg.spec.targets)


def cast_serial_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw serial number: what the lenient integer cast stores and whether it loses information."""
    reg = RegistryData(spark, folder)
    raw = F.col("numero_serie")
    counted = reg.current_rows.groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    stored = lenient_int_text(F.col("raw"))
    return counted.select(
        "raw",
        stored.alias("serial_number"),
        (F.col("raw").isNotNull() & (stored.isNull() | (stored != F.col("raw")))).alias("lossy"),
        "rows",
    )


def latest_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records of the calendar-latest snapshot under their English names (NULLs never equal)."""
    reg = RegistryData(spark, folder)
    return dedup.distinct_records(reg.in_latest(reg.mapped), reg.spec.targets)


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting date of every distinct record across all snapshots, NULLs never equal."""
    reg = RegistryData(spark, folder)
    return dedup.first_seen(reg.mapped, reg.spec.targets, "snapshot_date", out_col="first_date")


def first_seen_nulls_equal(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting date of every distinct record, a NULL equal to a NULL."""
    reg = RegistryData(spark, folder)
    return dedup.first_seen(reg.mapped, reg.spec.targets, "snapshot_date", nulls=NULLS_EQUAL, out_col="first_date")


def new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the latest snapshot matching no row of any earlier snapshot; repeats kept."""
    reg = RegistryData(spark, folder)
    keys = reg.spec.targets
    batch = reg.in_latest(reg.mapped)
    latest_date = reg.latest.select(F.col("snapshot_date").alias("_latest"))
    existing = with_scalar(reg.mapped, latest_date).where(F.col("snapshot_date") < F.col("_latest"))
    return dedup.new_records(batch.select(*keys), existing.select(*keys), keys)
