"""Exact token counts of every prefix of a text, for truncation and budget questions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.bpe import PieceEncoder, lists, tokenizer_file
from snapshot_ledger.llm.text import chunks
from snapshot_ledger.sources.tables import read_table

MODEL_LIMIT = 2048


def prefix_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", column: str = "prefix_tokens") -> DataFrame:
    """Add an array that holds, at position n, how many tokens the first n characters have.

    ``tokenizer`` is the path of a byte-level BPE file whose vocabulary marks word ends. Characters
    are those of the text in NFC and lower case, as that vocabulary sees them. The counts come from
    a recurrence over prefixes, so cutting a text or fitting it to a budget needs no further
    encoding. Null and empty texts get an empty array; other columns pass through, and an existing
    ``column`` is replaced. Each row stands for itself: no shuffle, and repeated rows are fine.
    """
    kept = docs.drop(column)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceEncoder(tokenizer)
        for batch in batches:
            for part in chunks(batch.column(batch.schema.get_field_index(text))):
                rows = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists(*own.prefix_counts(part))], [*rows.schema.names, column])

    return kept.mapInArrow(count, schema)


def tokens_of(prefix_tokens: Column | str, characters: Column | None = None) -> Column:
    """Tokens of the first ``characters`` characters, or of the whole text."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    at = F.size(counts) if characters is None else F.least(characters, F.size(counts))
    return F.when(at > 0, F.element_at(counts, at.cast("int"))).otherwise(0).cast("long")


def characters_within(prefix_tokens: Column | str, budget: int) -> Column:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = prefix_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    n_tokens = tokens_of("prefix_tokens")
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > MODEL_LIMIT).alias("over_limit"),
    )
