"""The registry's derived frames, built once per data folder and shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.keys import reg_key
from snapshot_ledger.operators import files as files_ops
from snapshot_ledger.operators import partitions as parts_ops
from snapshot_ledger.operators.mapping import apply_mapping, split_loadable
from snapshot_ledger.sources.tables import read_table
from snapshot_ledger.spec import LoadSpec, spec_from_mapping

CARRY = ("file_id", "snapshot_date", "landed_at", "section", "year", "month", "day")


class RegistryData:
    """Lazy DataFrames over one folder of registry tables.

    Nothing here runs a job except reading the small column mapping; every
    property is a logical plan that Catalyst prunes to the columns used.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: LoadSpec | None = None):
        self.spark = spark
        self.folder = folder
        self._spec = spec

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def spec(self) -> LoadSpec:
        if self._spec is not None:
            return self._spec
        return spec_from_mapping(self.table("column_map"))

    @cached_property
    def files(self) -> DataFrame:
        return self.table("registry_files")

    @cached_property
    def rows(self) -> DataFrame:
        return self.table("registry_rows")

    @cached_property
    def current(self) -> DataFrame:
        """Current files with partition values, snapshot_date and section."""
        return files_ops.current_file_info(self.files)

    @cached_property
    def current_with_dialect(self) -> DataFrame:
        """Current files with their size, header line, delimiter and encoding as well."""
        return files_ops.current_file_info(self.files, extra=("size_bytes", "header", "delimiter", "encoding"))

    @cached_property
    def current_rows(self) -> DataFrame:
        """registry_rows of current files, with snapshot_date, landed_at, section and path."""
        return files_ops.rows_of_current_files(self.rows, self.current)

    @cached_property
    def mapped(self) -> DataFrame:
        """apply_mapping over rows of current files, carrying file metadata."""
        return apply_mapping(self.current_rows, self.spec, carry=CARRY)

    @cached_property
    def keyed(self) -> DataFrame:
        """Mapped rows with the aircraft identity reg_key."""
        return self.mapped.withColumn("reg_key", reg_key(F.col("registration")))

    @cached_property
    def partitions(self) -> DataFrame:
        return parts_ops.snapshot_partitions(self.current_rows)

    @cached_property
    def latest(self) -> DataFrame:
        return parts_ops.latest_partition(self.partitions)

    @cached_property
    def latest_lexical(self) -> DataFrame:
        return parts_ops.latest_partition_lexical(self.partitions)

    def in_latest(self, df: DataFrame, lexical: bool = False) -> DataFrame:
        return parts_ops.rows_in(df, self.latest_lexical if lexical else self.latest)

    @cached_property
    def loadable(self) -> DataFrame:
        return split_loadable(self.mapped, self.spec)[0]

    @cached_property
    def quarantined(self) -> DataFrame:
        return split_loadable(self.mapped, self.spec)[1]
