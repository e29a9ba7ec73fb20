"""Benchmark decontamination: find test phrases in training documents and the spans to remove."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.fm_index import FmIndex
from snapshot_ledger.llm.text import Chunk, Words, chunks, words
from snapshot_ledger.sources.tables import read_table

WINDOW_WORDS = 10
#: Bytes of benchmark text searched for at once. A larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20
#: Words of one index.
SHARD_WORDS = 1 << 19

REPORT = ("n_words", "n_hit", "hit_items", "hit_spans")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Phrases:
    """All windows of a block of benchmark items, over the vocabulary of that block."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        column = pa.array([t for _, t in items], pa.string())
        hashes = [(part.first + i, found.hashes[found.first[i] : found.first[i + 1]]) for part in chunks(column) for found in [words(part)] for i in range(part.last - part.first)]
        self.vocabulary = np.unique(np.concatenate([h for _, h in hashes] or [np.zeros(0, np.uint64)]))
        table: dict[tuple[int, ...], set[int]] = {}
        for item, h in hashes:
            symbols = (np.searchsorted(self.vocabulary, h) + 1).tolist()
            for i in range(max(1, len(symbols) - window + 1) if symbols else 0):
                table.setdefault(tuple(symbols[i : i + window]), set()).add(item)
        self.ids = [i for i, _ in items]
        self.lengths = np.array([len(p) for p in table], np.int64)
        self.patterns = np.zeros((len(table), window), np.int64)
        for k, p in enumerate(table):
            self.patterns[k, window - len(p) :] = p
        self.items = [np.array(sorted(v), np.int64) for v in table.values()]
        self.shortest = int(self.lengths.min()) if len(table) else 0
        self._maybe = np.zeros(1 << 18, bool)
        self._maybe[self.vocabulary >> np.uint64(46)] = True

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, from 1, or 0."""
        out = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self._maybe[hashes >> np.uint64(46)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        out[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return out

    def occurrences(self, part: Chunk, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, word of the chunk) of every occurrence. Words that no item holds can't be in one and aren't indexed."""
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(found.hashes):
            return empty
        symbols = self.symbols(found.hashes)
        known = symbols > 0
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        first = found.first[:-1][np.diff(found.first) > 0]
        begins[first] = known[first]
        run = np.cumsum(begins)[known] - 1
        where = np.flatnonzero(known)
        kept = np.bincount(run)[run] >= self.shortest if len(run) else np.zeros(0, bool)
        where, run = where[kept], run[kept]
        if not len(where):
            return empty
        run = np.concatenate([[0], np.cumsum(run[1:] != run[:-1])])
        out, i = [], 0
        while i < len(where):  # whole runs; a run longer than a shard stays in one piece
            j = len(where) if len(where) - i <= SHARD_WORDS else int(np.searchsorted(run, run[i + SHARD_WORDS]))
            j = int(np.searchsorted(run, run[i], "right")) if j <= i else j
            place = np.arange(j - i) + run[i:j] - run[i]
            text = np.zeros(int(place[-1]) + 1, np.int64)
            text[place] = symbols[where[i:j]]
            origin = np.zeros(len(text), np.int64)
            origin[place] = where[i:j]
            pattern, at = FmIndex(text, len(self.vocabulary)).search(self.patterns, self.lengths)
            out.append((pattern, origin[at]))
            i = j
        pattern, at = map(np.concatenate, zip(*out, strict=True))
        return pattern, at


def _join(parts: list[Chunk]) -> Chunk:
    shift = np.cumsum([0, *(len(p.data) for p in parts)])
    offsets = np.concatenate([parts[0].offsets[:1], *(p.offsets[1:] + s for p, s in zip(parts, shift[:-1], strict=True))])
    return Chunk(parts[0].first, parts[-1].last, np.concatenate([p.data for p in parts]), offsets)


def _runs(hit: np.ndarray, found: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of consecutive hit words within their texts, and each text's offset in them."""
    before, after = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    before[1:], after[:-1] = hit[:-1], hit[1:]
    inner = found.first[(found.first > 0) & (found.first < len(hit))]
    before[inner], after[inner - 1] = False, False
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    bounds = np.searchsorted(first, found.first)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return found.starts[first] - base, found.ends[last] - base, bounds


def find_phrases(docs: DataFrame, benchmark: DataFrame, id: str = "item_id", text: str = "text", phrase: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add where word windows of benchmark items occur in each document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. An item's windows
    are its runs of ``window`` words; a shorter item with words is one window. New columns:
    ``n_words``, ``n_hit`` (words inside any occurrence), ``hit_items`` (ids as strings, each once)
    and ``hit_spans`` (byte spans to remove, merged where hit words follow each other). Columns of
    these names are replaced, all others pass through.

    Documents are not shuffled: each task indexes its texts as they stream by and searches them for
    the benchmark, which is sent out in blocks of bounded size. Null and empty texts have no words;
    an empty benchmark hits nothing; repeated rows are judged alike; items without an id count
    through their words only.
    """
    types = (T.LongType(), T.LongType(), T.ArrayType(T.StringType()), SPANS)
    items = benchmark.select(F.col(id).cast("string").alias("item"), F.col(phrase).alias("phrase")).where(F.octet_length("phrase") > 0)
    size = items.select(F.sum(F.octet_length("phrase") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out = docs.drop(*REPORT).withColumns({n: F.lit(None).cast(t) for n, t in zip(REPORT, types, strict=True)})
    fields = docs.drop(*REPORT).schema.fields
    schema = T.StructType([*fields, *(T.StructField(n, t) for n, t in zip(REPORT, types, strict=True))])
    for b in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(blocks)) == b).distinct()
        phrases = Phrases([(r["item"], r["phrase"]) for r in chosen.collect()], window)
        out = out.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(phrases), text, len(fields)), schema)
    return out


def _scanner(shared, text: str, kept: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = shared.value
        for batch in batches:
            for part in chunks(batch.column(batch.schema.get_field_index(text)), 4 << 20):
                rows = batch.slice(part.first, part.last - part.first)
                found = words(part)
                pattern, at = phrases.occurrences(part, found)
                marks = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(marks, at, 1)
                np.add.at(marks, at + phrases.lengths[pattern], -1)
                hit = np.cumsum(marks)[:-1] > 0
                doc = np.searchsorted(found.first, at, "right") - 1
                pairs = np.unique(np.stack([doc, pattern]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
                named: dict[int, set] = {}
                for d, p in pairs.T.tolist():
                    named.setdefault(d, set()).update(phrases.ids[i] for i in phrases.items[p])
                for d, earlier in enumerate(rows.column(kept + 2).to_pylist() if rows.column(kept + 2).null_count < len(rows) else ()):
                    if earlier:  # of the blocks searched before
                        named.setdefault(d, set()).update(earlier)
                        for s in rows.column(kept + 3)[d].as_py():
                            a, b = np.searchsorted(found.starts, [part.offsets[d] + s["start"], part.offsets[d] + s["end"]])
                            hit[a:b] = True
                start, end, bounds = _runs(hit, found, part.offsets)
                hits = np.concatenate([[0], np.cumsum(hit)])[found.first]
                ids = pa.array([sorted(named.get(d, ()), key=lambda i: (i is None, i)) for d in range(len(rows))], pa.list_(pa.string()))
                spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
                columns = [pa.array(np.diff(found.first), pa.int64()), pa.array(np.diff(hits), pa.int64()), ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:kept], *columns], rows.schema.names)

    return scan


def clean_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with the spans that ``find_phrases`` reports cut out of their texts.

    A line of spans is cut from the first letter of its first word to the last of its last one. Null
    texts stay null, and texts without a hit stay as they are.
    """
    found = find_phrases(docs.withColumnsRenamed({c: f"_{c}" for c in REPORT}), benchmark, text=text, window=window)
    raw = F.col(text).cast("binary")
    # What stands before each span and after the last one.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("hit_spans.end"))
    starts = F.concat(F.col("hit_spans.start"), F.array(F.octet_length(text).cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(raw, s["a"].cast("int") + 1, (s["b"] - s["a"]).cast("int")).cast("string"))
    cut = found.withColumn(text, F.when(F.size("hit_spans") > 0, F.array_join(kept, "")).otherwise(F.col(text)))
    return cut.drop(*REPORT).withColumnsRenamed({f"_{c}": c for c in REPORT if c in docs.columns}).select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_phrases(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
