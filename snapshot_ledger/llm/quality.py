"""Quality scores from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.labelled import held_out, sample
from snapshot_ledger.llm.text import IN_WORD, LOWER, Chunk, chunks, mix, prefix_hashes, span_hashes
from snapshot_ledger.sources.tables import read_table

DIMENSIONS = 32
WORD_BITS, SHAPE_BITS = 15, 10
VOCABULARY = (1 << WORD_BITS) + (1 << SHAPE_BITS)
#: Labelled documents of each class that the network learns from, at most.
SAMPLE_PER_CLASS = 10_000
KEEP_SCORE = 0.3


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number and shape number of each run of non-blank bytes, and each text's first run.

    The word is the run in lower case up to its last letter or digit. The shape says how it is
    written: capitals, punctuation at its end and inside, length, and whether it repeats the word before.
    """
    raw = chunk.data
    n = len(raw)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(chunk.offsets), np.int64)
    solid = raw > 32
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & ~(before & ~edge[:-1]))
    ends = np.flatnonzero(solid & ~(after & ~edge[1:])) + 1
    first = np.searchsorted(starts, chunk.offsets)
    data = LOWER[raw]
    inside = IN_WORD[data]
    total = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
    letters, capitals = total(inside), total((raw > 64) & (raw < 91))
    last = np.maximum.accumulate(np.where(inside, np.arange(1, n + 1, dtype=np.int32), 0))[ends - 1]
    core = np.maximum(last, starts)
    names = span_hashes(prefix_hashes(data), starts, core)
    count, upper = letters[ends] - letters[starts], capitals[ends] - capitals[starts]
    tail = ends - core
    same = np.zeros(len(starts), bool)
    same[1:] = names[1:] == names[:-1]
    same[first[first < len(starts)]] = False
    sign = np.where(tail > 0, raw[ends - 1], 0).astype(np.uint64)
    caps = np.where(2 * upper > count, 2, upper > 0)
    shape = sign
    for value, size in ((np.minimum(tail, 3), 4), (caps, 3), (ends - starts - tail > count, 2), (np.minimum(count, 15) // 4, 4), (same, 2)):
        shape = shape * np.uint64(size) + value.astype(np.uint64)
    word = (names >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return word, (1 << WORD_BITS) + (mix(shape) >> np.uint64(64 - SHAPE_BITS)).astype(np.int64), first


def index_vectors() -> np.ndarray:
    """The fixed random vector of every word and shape number: a few components are 1 or -1."""
    return np.random.default_rng(11).choice(np.array([-1, 0, 1], np.float32), (VOCABULARY, DIMENSIONS), p=(0.1, 0.8, 0.1))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, sums = index_vectors(), np.zeros((DIMENSIONS, VOCABULARY))
    for batch in batches:
        for part in chunks(batch.column(0)):
            word, shape, first = tokens(part)
            near = index[word] + index[shape]
            around = near.copy()
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for step in (1, 2):
                if len(word) > step:
                    same = (text[step:] == text[:-step])[:, None]
                    around[step:] += near[:-step] * same
                    around[:-step] += near[step:] * same
            both = np.concatenate([word, shape])
            for d in range(DIMENSIONS):
                sums[d] += np.bincount(both, np.tile(around[:, d], 2), VOCABULARY)
    used = np.flatnonzero(np.abs(sums).sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(s[used]) for s in sums)], ["number", *(f"c{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Random-indexing vectors over all texts: what stands within two words, summed and scaled to length 1.

    Words share a fixed number of rows by their hash, so the table has the same size for any corpus.
    Each task sums its own texts first; Spark adds up the sums.
    """
    names = [f"c{d}" for d in range(DIMENSIONS)]
    sums = docs.select(text).mapInArrow(_context_sums, "number int, " + ", ".join(f"{c} double" for c in names))
    total = sums.groupBy("number").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    vectors = np.zeros((VOCABULARY, DIMENSIONS), np.float32)
    vectors[total["number"].to_numpy()] = np.stack([total[c].to_numpy() for c in names], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(part: Chunk, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector of each text, side by side; zeros for a text without words."""
    word, shape, first = tokens(part)
    out = np.zeros((len(first) - 1, 2 * DIMENSIONS), np.float32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for k, numbers in enumerate((word, shape)):
            out[filled, k * DIMENSIONS : (k + 1) * DIMENSIONS] = np.add.reduceat(vectors[numbers], first[filled], 0)
        out[filled] /= np.diff(first)[filled, None]
    return out


class Network:
    """Two layers, trained by Adam on weighted log loss; a temperature calibrates its probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 24, steps: int = 600, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-4
        z = (x - self.mean) / self.scale
        aside = rng.random(len(y)) < 0.2
        aside = aside if 0 < y[aside].sum() < aside.sum() and 0 < y[~aside].sum() < (~aside).sum() else np.zeros(len(y), bool)
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        learn = np.flatnonzero(~aside)
        for t in range(1, steps + 1):
            rows = rng.choice(learn, min(512, len(learn)), replace=False)
            a = np.tanh(z[rows] @ self.layers[0] + self.layers[1])
            error = (1 / (1 + np.exp(-np.clip(a @ self.layers[2] + self.layers[3], -30, 30))) - y[rows]) * weight[rows] / weight[rows].sum()
            back = np.outer(error, self.layers[2]) * (1 - a**2)
            slopes = [z[rows].T @ back, back.sum(0), a.T @ error, error.sum(keepdims=True)]
            for k, (p, g, (m, v)) in enumerate(zip(self.layers, slopes, moments, strict=True)):
                g = g + 1e-5 * p
                m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
                moments[k] = m, v
                p -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        self.temperature = 1.0
        if aside.any():
            logits, truth, share = self.logits(x[aside]), y[aside], weight[aside]
            loss = lambda t: (share * np.logaddexp(0, np.where(truth == 1, -logits, logits) / t)).sum()
            self.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))

    def logits(self, x: np.ndarray) -> np.ndarray:
        a = np.tanh((x - self.mean) / self.scale @ self.layers[0] + self.layers[1])
        return a @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def quality_scores(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", column: str = "score", most: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Add the probability that a document has label 1, judged by its text alone.

    Word vectors come from all of ``docs``; the network learns from at most ``most`` rows of
    ``labels`` per class. Null and empty texts are scored too, as texts without words. If
    ``labels`` knows fewer than two classes, every score is the share of label 1 in it, or 0.5
    for an empty table. Other columns pass through; an existing ``column`` is replaced.
    """
    vectors = word_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(2)):
                rows = batch.slice(part.first, part.last - part.first)
                values = pa.array(list(pooled(part, shared.value)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), values], ["label", "weight", "x"])

    known = sample(docs, labels, id, text, label, most).mapInArrow(pool, "label int, weight double, x array<float>").toArrow()
    y, weight = known["label"].to_numpy().astype(float), known["weight"].to_numpy()
    network = None
    constant = float(np.average(y, weights=weight)) if len(y) else 0.5
    if 0 < y.sum() < len(y):
        x = np.stack(known["x"].to_numpy()).astype(np.float64)
        order = np.lexsort((*x.T, y))
        network = Network(x[order], y[order], weight[order])  # in a fixed order, whatever task was first
    kept = docs.drop(column)
    at = kept.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(at)):
                rows = batch.slice(part.first, part.last - part.first)
                values = network.probability(pooled(part, shared.value)) if network else np.full(len(rows), constant)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(values.astype(np.float64))], [*rows.schema.names, column])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of one in five ids are held out from learning."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    aside = held_out("doc_id", 5, 0)
    scores = quality_scores(docs, labels.where(~aside))
    return scores.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
