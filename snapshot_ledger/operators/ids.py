"""Dense, unique 64-bit ids without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.session import checkpoint_root
from snapshot_ledger.sources.tables import write_parts


def assign_ids(df: DataFrame, order_cols, start: int, id_col: str = "id") -> DataFrame:
    """Ids start+1 .. start+n in the order of ``order_cols``.

    The frame is range-partitioned and sorted on ``order_cols``, and each row's
    partition and position are frozen by a reliable checkpoint, so both passes
    (count per partition, then number rows) see the same split. The per-partition
    offsets are one row per partition and are broadcast back. Rows equal on
    ``order_cols`` are interchangeable, so the (id, row) pairs do not depend on
    how the input was partitioned; a tie-breaker lets the range partitioner
    split a record repeated many times across tasks.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    # Identical rows get distinct tie-breakers so range partitioning can split a hot record.
    staged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order_cols, "_tie")
        .drop("_tie")
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = staged.join(F.broadcast(offsets), "_pid")
    ident = F.lit(start).cast("bigint") + F.col("_off") + (F.col("_mid") - F.col("_base")) + F.lit(1)
    return numbered.select(ident.alias(id_col), *cols)


#: Most offsets that are worked out on the driver and sent to every task; beyond, a shuffle joins them.
SENT_OFFSETS = 100_000


def number_rows(df: DataFrame, start: int, by: str, staging: str, id_col: str = "id") -> DataFrame:
    """Ids start+1 .. start+n that rise with ``by``; the order of rows equal in it is open.

    No row leaves its partition, and none is sorted: each task writes a file per value of ``by`` to the folder ``staging``. A
    row's place in its file plus the number of rows in earlier files gives its id. The result reads
    ``staging``, which the caller may remove once it has used the result.
    """
    placed = df.withColumn("_pid", F.spark_partition_id())
    write_parts(placed, by, staging)
    staged = df.sparkSession.read.schema(placed.schema).parquet(staging).select(*df.columns, "_pid", F.col("_metadata.row_index").alias("_row"))
    counts = staged.groupBy(by, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    few = counts.limit(SENT_OFFSETS + 1).collect()
    if len(few) <= SENT_OFFSETS:
        offsets, before = [], start + 1
        for r in sorted(few, key=lambda r: (r[by], r["_pid"])):
            offsets.append((r[by], r["_pid"], before))
            before += r["_n"]
        offsets = F.broadcast(df.sparkSession.createDataFrame(offsets, f"{by} long, _pid int, _off long"))
    else:
        earlier = Window.orderBy(by, "_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(by, "_pid", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start + 1).alias("_off"))
    return staged.join(offsets, [by, "_pid"]).select((F.col("_row") + F.col("_off")).alias(id_col), *df.columns)


#: Longest span of ids that is sent to every task as a bitmap (32 MB); a longer one is joined by a shuffle.
SENT_SPAN = 1 << 28


def rows_with_ids(rows: DataFrame, ids: DataFrame, span: int) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, all of which lie within a range of ``span`` positive numbers.

    Every task gets the ids as one bit per number of that range, so the rows, however wide, are not shuffled.
    """
    if span > SENT_SPAN:
        return rows.join(ids, "id", "left_semi")
    bitmaps = ids.groupBy(F.bitmap_bucket_number("id").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("_bits"))
    place = F.bitmap_bit_position("id").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(rows["id"]) == F.col("_bucket")) & (F.getbit(byte, place.bitwiseAND(7)) == 1), "left_semi")
