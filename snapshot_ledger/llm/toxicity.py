"""Toxicity of documents and their sentences, learnt from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.labelled import held_out, sample
from snapshot_ledger.llm.text import LOWER, Chunk, chunks, prefix_hashes, span_hashes, words
from snapshot_ledger.sources.tables import read_table

#: Labelled documents of each class to learn from, at most.
SAMPLE_PER_CLASS = 10_000
#: A word counts as a whole and by its first bytes, which covers its inflected forms.
STEM_BYTES = (4, 5, 6, 7)
FEATURES = 20_000
TOXIC_SCORE = 0.7
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def features(part: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and word index of every word and word beginning of a chunk, and the word starts."""
    found = words(part)
    prefixes = prefix_hashes(LOWER[part.data])
    names, where = [found.hashes], [np.arange(len(found.hashes))]
    for size in STEM_BYTES:
        long = np.flatnonzero(found.ends - found.starts >= size)
        names.append(span_hashes(prefixes, found.starts[long], found.starts[long] + size) ^ np.uint64(size))
        where.append(long)
    return np.concatenate(names), np.concatenate(where), found.starts


def sentences(part: Chunk) -> np.ndarray:
    """Start of every sentence: texts, and what follows a line break or a full stop, question or exclamation mark."""
    stop = np.isin(part.data, np.frombuffer(b".!?\n", np.uint8))
    begins = np.zeros(len(part.data) + 1, bool)
    begins[1:] = stop
    begins[part.offsets] = True
    return np.flatnonzero(begins[:-1])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for part in chunks(batch.column(2)):
            name, word, starts = features(part)
            text = np.searchsorted(part.offsets, starts, "right")[word] - 1
            order = np.lexsort((text, name))
            name, text = name[order], text[order]
            new = np.ones(len(name), bool)
            new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
            name, row = name[new], text[new] + part.first
            unique, at = np.unique(name, return_inverse=True)
            counts = [np.bincount(at, labels[row] == k, len(unique)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), *map(pa.array, counts)], ["feature", "clean", "toxic"])


class SentenceModel:
    """Logistic sentence scores combined by noisy-or: a document is toxic if any of its sentences is."""

    def __init__(self, names: np.ndarray):
        self.names = np.sort(names)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.names >> np.uint64(44)] = True
        self.weights, self.bias = np.zeros(len(names)), -8.0

    def matches(self, part: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(sentence, feature) for all features that the model knows, each once a sentence; and the sentence starts."""
        name, word, starts = features(part)
        begins = sentences(part)
        likely = np.flatnonzero(self.maybe[name >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.names, name[likely]), max(0, len(self.names) - 1))
        known = self.names[at] == name[likely] if len(self.names) else np.zeros(0, bool)
        sentence = np.searchsorted(begins, starts[word[likely[known]]], "right") - 1
        pairs = np.unique(sentence * max(1, len(self.names)) + at[known])
        return pairs // max(1, len(self.names)), pairs % max(1, len(self.names)), begins

    def fit(self, sentence: np.ndarray, feature: np.ndarray, text: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 400) -> None:
        """``text`` is the document of each sentence; documents without a known feature only fix the bias."""
        m, v = np.zeros(len(self.weights)), np.zeros(len(self.weights))
        count = len(toxic)
        for t in range(1, steps + 1):
            logit = self.bias + np.bincount(sentence, self.weights[feature], len(text))
            clean = -np.logaddexp(0, logit)  # log of the chance that the sentence is clean
            none = np.bincount(text, clean, count)
            miss = np.exp(none)
            # Slope of the log loss by each sentence's logit: p for clean documents, -p * miss / (1 - miss) for toxic ones.
            slope = np.where(toxic == 1, -miss / np.maximum(1 - miss, 1e-9), 1.0) * weight / weight.sum()
            g = np.bincount(feature, (slope[text] * np.exp(logit + clean))[sentence], len(m)) + 2e-5 * self.weights
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
            self.weights -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-10)
            np.clip(self.weights, 0, None, out=self.weights)

    def score(self, part: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each text, of each sentence, and the sentence starts."""
        sentence, feature, begins = self.matches(part)
        logit = self.bias + np.bincount(sentence, self.weights[feature], len(begins))
        own = np.searchsorted(part.offsets, begins, "right") - 1
        # Sentences without a known feature say nothing, so a long clean text doesn't add up to a toxic one.
        clean = np.where(np.isin(np.arange(len(begins)), sentence), -np.logaddexp(0, logit), 0)
        return -np.expm1(np.bincount(own, clean, part.last - part.first)), 1 / (1 + np.exp(-logit)), begins


def learn(known: DataFrame) -> SentenceModel:
    """Train on a bounded sample of (label, weight, text).

    Words are chosen by how many documents of the sample have them. Weights count in the fit only, so
    a word of one document stays rare however many documents that one stands for.
    """
    counts = known.mapInArrow(_feature_counts, "feature long, clean double, toxic double").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    base = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("label").alias("n")).collect()}
    if len(base) < 2:
        return SentenceModel(np.zeros(0, np.uint64))
    lift = (F.col("toxic") / base[1]) / ((F.col("clean") + 0.5) / base[0])
    chosen = counts.where((F.col("toxic") >= 3) & (lift >= 6)).orderBy(F.desc(lift * F.sqrt("toxic")), "feature").limit(FEATURES)
    model = SentenceModel(chosen.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(2)):
                sentence, feature, begins = model.matches(part)
                used, at = np.unique(sentence, return_inverse=True)
                bounds = np.searchsorted(at, np.arange(len(used) + 1))
                text = np.searchsorted(part.offsets, begins[used], "right") - 1
                found: list[list] = [[] for _ in range(part.last - part.first)]
                for s, t in enumerate(text.tolist()):
                    found[t].append(feature[bounds[s] : bounds[s + 1]].tolist())
                rows = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found, pa.list_(pa.list_(pa.int64())))], ["label", "weight", "found"])

    rows = known.mapInArrow(match, "label int, weight double, found array<array<long>>").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["label"], r["weight"], r["found"]))
    own = [(i, s) for i, r in enumerate(rows) for s in r["found"]]
    sentence = np.repeat(np.arange(len(own)), [len(s) for _, s in own]).astype(np.int64)
    feature = np.array([f for _, s in own for f in s], np.int64)
    text = np.array([i for i, _ in own], np.int64)
    model.bias = -6.0
    model.fit(sentence, feature, text, np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows]))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``score``, the chance that a document is toxic, and ``toxic_sentences``, the byte spans that make it so.

    The model learns from at most ``most`` labelled documents per class which words and word
    beginnings make a sentence toxic, though only whole documents are labelled. It sees nothing but
    the text. Null, empty and wordless texts score 0, as does everything if ``labels`` knows fewer
    than two classes. Existing columns of these names are replaced, others pass through.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(sample(docs, labels, id, text, label, most)))
    kept = docs.drop("score", "toxic_sentences")
    at = kept.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(at)):
                rows = batch.slice(part.first, part.last - part.first)
                scores, single, begins = model.value.score(part)
                bad = np.flatnonzero(single >= 0.5)
                text_of = np.searchsorted(part.offsets, begins[bad], "right") - 1
                ends = np.append(begins, len(part.data))[bad + 1]
                spans = pa.StructArray.from_arrays([pa.array(begins[bad] - part.offsets[text_of]), pa.array(ends - part.offsets[text_of]), pa.array(single[bad])], ["start", "end", "score"])
                bounds = pa.array(np.searchsorted(text_of, np.arange(len(rows) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.ListArray.from_arrays(bounds, spans)], [*rows.schema.names, "score", "toxic_sentences"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("toxic_sentences", SPANS)]))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one in three ids are held out from learning."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    aside = held_out("doc_id", 3, 1)
    scores = toxicity_scores(docs, labels.where(~aside))
    return scores.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
