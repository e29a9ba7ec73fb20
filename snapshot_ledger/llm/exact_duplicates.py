"""Exact duplicates by chunk recipes: a text is the list of its chunks' names, and equal texts have equal lists."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.columns import spare
from snapshot_ledger.llm.text import LOWER, MULTIPLIER, chunks
from snapshot_ledger.session import checkpoint_root
from snapshot_ledger.sources.tables import read_table

#: A chunk ends where a hash of the next 8 bytes begins with this many zero bits, about every 4 KB.
CUT_BITS = 12
SHORTEST, LONGEST = 1 << 10, 1 << 15
#: Bytes of a chunk's name.
NAME_BYTES = 16


def chunk_ends(data: np.ndarray, offsets: list[int]) -> list[list[int]]:
    """Where the chunks of each text end. Only the text's own bytes decide, so equal texts are cut alike."""
    places = np.zeros(0, np.int64)
    if len(data) >= 8:
        window = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
        window = window[:-2] | window[2:].astype(np.uint32) << np.uint32(16)
        window = window[:-4] | window[4:].astype(np.uint64) << np.uint64(32)
        places = np.flatnonzero(window * np.uint64(MULTIPLIER) >> np.uint64(64 - CUT_BITS) == 0)
    out = []
    for at, end in zip(offsets, offsets[1:]):
        ends = []
        while end - at > SHORTEST:
            k = int(np.searchsorted(places, at + SHORTEST))
            cut = int(places[k]) if k < len(places) else end
            at = min(at + LONGEST, cut if cut + 8 <= end else end)  # a window that reaches into the next text doesn't count
            ends.append(at)
        out.append(ends if ends and ends[-1] == end else [*ends, end])
    return out


def _cut(column: pa.Array) -> Iterator[tuple[int, int, list[list[bytes]]]]:
    """(first row, last row, the chunks of each text in lower case) of a few hundred kilobytes at a time."""
    for part in chunks(column):
        data = LOWER[part.data]
        whole, offsets = data.tobytes(), part.offsets.tolist()
        yield part.first, part.last, [[whole[a:b] for a, b in zip([start, *ends], ends)] for start, ends in zip(offsets, chunk_ends(data, offsets))]


def _name(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _recipes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in _cut(batch.column(1)):
                recipes = [b"".join([_name(c, size) for c in text]) for text in texts]
                digests = [hashlib.sha256(b"".join(text)).hexdigest() for text in texts]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(recipes, pa.binary()), pa.array(digests, pa.string())], ["id", "recipe", "digest"])

    return run


def _contents(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in _cut(batch.column(0)):
                found = list({c for text in texts for c in text})
                yield pa.RecordBatch.from_arrays([pa.array([_name(c, size) for c in found], pa.binary()), pa.array(found, pa.binary())], ["name", "content"])

    return run


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", name_bytes: int = NAME_BYTES) -> DataFrame:
    """For each row, which row of its equal texts stays: the one with the largest ``id``.

    Texts are equal when they are identical after lower-casing A-Z; null is empty. Returns one row per
    input row: ``id``, ``keep_id``, ``group_size``, ``kept``, and ``text_sha256`` of the lower-cased text. Of
    rows that repeat an id and text one stays. A row without an id stays only if its whole group has none.

    Texts are cut into chunks where their content says so, and each chunk is named by a hash. The
    distinct chunks are compared as they are: if two different ones share a name, all names are made twice as long. Then only
    lists of names are grouped and joined, so long texts aren't moved again. A text that many rows
    share is one row per task before anything is shuffled.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    while True:
        contents = rows.select("text").mapInArrow(_contents(name_bytes), "name binary, content binary").distinct()
        if contents.groupBy("name").count().where("count > 1").isEmpty():
            break
        name_bytes *= 2
    schema = f"id {docs.schema[id].dataType.simpleString()}, recipe binary, digest string"
    recipes = rows.mapInArrow(_recipes(name_bytes), schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    stays = F.max(F.struct(F.col("id").isNotNull().alias("known"), "id", "row")).alias("stays")
    several = recipes.groupBy("recipe").agg(stays, F.count("row").alias("group_size")).where("group_size > 1")
    single = F.col("group_size").isNull()
    return recipes.join(several, "recipe", "left").select(
        F.col("id").alias(id),
        F.when(single, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.when(single, 1).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (single | (F.col("stays.row") == F.col("row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text equals that of another with a larger ``id``; all columns stay."""
    digest, known = spare(docs, "digest"), spare(docs, "known")
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    kept = exact_duplicates(docs, id, text).where("kept").select(F.col(id).alias(known), F.col("text_sha256").alias(digest + "_kept"))
    own = docs.withColumn(digest, F.sha2(lowered.cast("binary"), 256)).dropDuplicates([id, digest])
    return own.join(kept, F.col(id).eqNullSafe(F.col(known)) & (F.col(digest) == F.col(digest + "_kept")), "left_semi").drop(digest)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    return exact_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
