"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies STAGES to ``{folder}/documents.parquet``. Each stage gets what the one
before kept, reread from Parquet, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.bpe import tokenizer_file
from snapshot_ledger.llm.decontamination import clean_texts
from snapshot_ledger.llm.near_duplicates import drop_near_duplicates
from snapshot_ledger.llm.packing import pack_mixture
from snapshot_ledger.llm.quality import KEEP_SCORE, quality_scores
from snapshot_ledger.llm.repeats import drop_repeats
from snapshot_ledger.session import scratch_dir
from snapshot_ledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality_scores(docs, read_table(spark, folder, "labels"), column="_score")
    return scored.where(F.col("_score") >= KEEP_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out strings of 200 bytes and more that occur more than once."""
    return with_length(drop_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of the benchmark."""
    return with_length(clean_texts(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into 1024-token sequences mixed from the sources."""
    return pack_mixture(docs, tokenizer_file("byte_bpe_50k.json"))


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the character count up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; returns the pieces of the packed sequences."""
    docs = read_table(spark, folder, "documents")
    root = scratch_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{root}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
