"""Long byte strings that occur more than once in a corpus, found with suffix arrays, and their removal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.columns import spare
from snapshot_ledger.llm.text import Chunk, chunks, prefix_hashes, span_hashes
from snapshot_ledger.sources.tables import read_table

LENGTH = 200
#: Strings that repeat share an anchor, the smallest 40-byte fingerprint in them.
ANCHOR_BYTES = 40
#: Bytes of segments that one suffix array is built over, if no single anchor has more.
ARRAY_BYTES = 1 << 20
#: Anchors with more distinct segments are settled by counting strings instead of sorting them in one task.
CROWDED = 20_000


def segments(part: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping segments: (anchor, content, start, end), in bytes of the chunk.

    Every string of ``length`` bytes has one anchor: its smallest 40-byte fingerprint, the leftmost of
    equals. Neighbouring strings with the same anchor form a segment. Equal strings have equal
    anchors, so they lie in segments of one anchor wherever they occur.
    """
    n, width = len(part.data), length - ANCHOR_BYTES + 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    prefixes = prefix_hashes(part.data)
    at = np.arange(n - ANCHOR_BYTES + 1)
    grams = span_hashes(prefixes, at, at + ANCHOR_BYTES)
    low = np.uint64((1 << int(n).bit_length()) - 1)
    values = np.full(-(-len(grams) // width) * width + width, ~np.uint64(0), np.uint64)
    values[: len(grams)] = (grams & ~low) | at.astype(np.uint64)
    blocks = values.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = n - length + 1
    anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))[:count]
    anchor[np.arange(count) + length > ends] = -1  # strings that would reach into the next text
    edge = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(edge[1:], count) - 1
    inside = anchor[edge] >= 0
    start, end = edge[inside], last[inside] + length
    return grams[anchor[start]], span_hashes(prefixes, start, end), start, end


def suffix_ranks(text: np.ndarray, run: np.ndarray, longest: int) -> np.ndarray:
    """Rank of every suffix of every run by prefix doubling. ``run`` numbers the runs; no suffix passes its end."""
    n = len(text)
    stop = np.searchsorted(run, run, "right")
    key = np.zeros(n, np.uint64)
    for k in range(7):  # seven bytes, each 1 to 256, 0 past the end
        inside = np.arange(n) + k < stop
        key = key * np.uint64(257) + np.where(inside, text[np.minimum(np.arange(n) + k, n - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    rank = np.unique(key, return_inverse=True)[1].astype(np.int64)
    width = 7
    while width < longest:
        following = np.arange(n) + width
        following = np.where(following < stop, rank[np.minimum(following, n - 1)] + 1, 0)
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1].astype(np.int64)
        width *= 2
    return rank


def maximal_repeats(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``length`` bytes within the runs that begin at ``offsets``.

    Returns the suffix order and, for each repeat, its length and its range [first, last] in that
    order, which lists all of its occurrences. The stack scan walks the common-prefix intervals of
    the enhanced suffix array. An interval counts if its occurrences are not all preceded by the same
    byte; the start of a run differs from every byte.
    """
    none = (np.zeros(0, np.int64),) * 4
    prefixes = prefix_hashes(text)
    run = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    left = offsets[1:][run] - np.arange(len(text))
    start = np.flatnonzero(left >= length)
    if not len(start):
        return none
    _, which, times = np.unique(span_hashes(prefixes, start, start + length), return_inverse=True, return_counts=True)
    start = start[times[which] > 1]  # a string that occurs once is in no interval
    if not len(start):
        return none
    used = np.zeros(len(offsets) - 1, bool)
    used[run[start]] = True
    kept = used[run]
    moved = np.cumsum(kept) - 1
    rank = suffix_ranks(text[kept], run[kept], int(np.diff(offsets).max()))[moved[start]]
    order = start[np.argsort(rank, kind="stable")]
    a, b = order[:-1], order[1:]
    common, most = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
    for bit in range(int(most.max(initial=1)).bit_length() - 1, -1, -1):
        longer = common + (1 << bit)
        fits = longer <= most
        reach = np.where(fits, longer, 0)
        same = fits & (span_hashes(prefixes, a, a + reach) == span_hashes(prefixes, b, b + reach))
        common[same] = longer[same]
    before = np.where(np.isin(order, offsets[:-1]), -1 - np.arange(len(order)), text[np.maximum(order - 1, 0)].astype(np.int64))
    # Runs of neighbours that share enough bytes. If all of one are preceded by the same byte, so is every interval in it.
    head = np.concatenate([[0], np.flatnonzero(common < length) + 1])
    tail = np.append(head[1:], len(order))
    diverse = (np.minimum.reduceat(before, head) != np.maximum.reduceat(before, head)) & (tail - head > 1)
    found = []
    for i, j in zip(head[diverse].tolist(), tail[diverse].tolist(), strict=True):
        shared = common[i : j - 1].tolist()
        if min(shared) == max(shared):
            found.append((shared[0], i, j - 1))
            continue
        change = np.concatenate([[0], np.cumsum(before[i + 1 : j] != before[i : j - 1])])
        stack = []
        for k, value in enumerate([*shared, 0]):
            first = k
            while stack and stack[-1][0] > value:
                size, first = stack.pop()
                if change[k] > change[first]:
                    found.append((size, i + first, i + k))
            if value and (not stack or stack[-1][0] < value):
                stack.append((value, first))
    size, first, last = np.array(found, np.int64).reshape(-1, 3).T
    return order, size, first, last


def _covered(text: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """True for each byte inside any repeat."""
    order, size, first, last = maximal_repeats(text, offsets, length)
    marks = np.zeros(len(text) + 1, np.int64)
    count = last - first + 1
    rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    start, size = order[rows], np.repeat(size, count)
    np.add.at(marks, start, 1)
    np.add.at(marks, start + size, -1)
    return np.cumsum(marks)[:-1] > 0


def _edges(hit: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of true values that stay within [offsets[i], offsets[i + 1])."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    before[1:], after[:-1] = hit[:-1], hit[1:]
    return np.flatnonzero(hit & (~before | edge[:-1])), np.flatnonzero(hit & (~after | edge[1:])) + 1


def _pack(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A span as one number: the start, and its length in the low 16 bits."""
    return (start << 16) | (end - start)


def _cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part in chunks(batch.column(1)):
                anchor, content, start, end = segments(part, length)
                text = np.searchsorted(part.offsets, start, "right") - 1
                span = _pack(start - part.offsets[text], end - part.offsets[text])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor.view(np.int64), content.view(np.int64), keys[part.first + text], span))], ["anchor", "content", "key", "span"])

    return cut


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted segments of each text."""
    names = ["anchor", "key", "span", "once", "body"]

    def joined(parts: list, bodies: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.concat_arrays, zip(*parts, strict=True)), pa.array(bodies, pa.binary())], names)

    for batch in batches:
        parts, bodies, size = [], [], 0
        for key, text, wanted in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
            raw, wanted = text.as_buffer().to_pybytes(), wanted.values
            spans = wanted.field("span").to_numpy()
            parts.append((wanted.field("anchor"), pa.array(np.full(len(spans), key.as_py(), np.int64)), wanted.field("span"), wanted.field("once")))
            bodies += [raw[s >> 16 : (s >> 16) + (s & 0xFFFF)] for s in spans.tolist()]
            size += len(raw)
            if size > ARRAY_BYTES:
                yield joined(parts, bodies)
                parts, bodies, size = [], [], 0
        if parts:
            yield joined(parts, bodies)


def _sorter(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: pa.Table) -> pa.RecordBatch:
            body = rows["body"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(body.buffers()[1], np.int64)[body.offset : body.offset + len(body) + 1]
            text = np.frombuffer(body.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            start, end = _edges(_covered(text, offsets, length), offsets)
            segment = np.searchsorted(offsets, start, "right") - 1
            base = (rows["span"].to_numpy() >> 16)[segment] - offsets[segment]
            once = rows["once"].to_numpy()[segment]
            return pa.RecordBatch.from_arrays([pa.array(rows["key"].to_numpy()[segment][once]), pa.array(_pack(base + start, base + end)[once])], ["key", "span"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if size + batch.nbytes > ARRAY_BYTES and held:
                anchor = batch.column(0).to_numpy()
                here = int(np.searchsorted(anchor, held[-1].column(0)[-1].as_py(), "right"))
                held.append(batch.slice(0, here))
                if here < len(batch):
                    yield flush(pa.Table.from_batches(held))
                    held, size = [], 0
                    batch = batch.slice(here)
                else:
                    size += batch.nbytes
                    continue
            anchor, first = batch.column(0).to_numpy(), 0
            while batch.nbytes * (len(batch) - first) / max(1, len(batch)) > ARRAY_BYTES:  # whole anchors only
                aim = first + max(1, int(ARRAY_BYTES / batch.nbytes * len(batch)))
                aim = int(np.searchsorted(anchor, anchor[min(aim, len(batch) - 1)], "left"))
                aim = aim if aim > first else int(np.searchsorted(anchor, anchor[first], "right"))
                if aim >= len(batch):
                    break
                yield flush(pa.Table.from_batches([batch.slice(first, aim - first)]))
                first = aim
            held.append(batch.slice(first))
            size += batch.nbytes * (len(batch) - first) // max(1, len(batch))
        if held:
            yield flush(pa.Table.from_batches(held))

    return sort


def _strings(length: int):
    """All strings of ``length`` bytes of each segment, by fingerprint."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                body = np.frombuffer(batch.column(4)[i].as_buffer(), np.uint8)
                start = np.arange(len(body) - length + 1)
                names = span_hashes(prefix_hashes(body), start, start + length).view(np.int64)
                span = _pack((batch.column(2)[i].as_py() >> 16) + start, (batch.column(2)[i].as_py() >> 16) + start + length)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.full(len(start), batch.column(1)[i].as_py(), np.int64)), pa.array(span)], ["name", "key", "span"])

    return explode


def repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, text, spans): every row with the spans of it that repeat, as packed numbers, overlapping and unordered.

    A byte is in a span if a string of ``length`` bytes around it starts anywhere else as well, in
    the same text or in another; no string crosses from one text to the next.

    Texts are cut into segments that begin and end with the content. A segment that occurs twice
    repeats as a whole, which settles the inside of long copies by counting. Segments that only
    share their anchor, at the edges of copies, are brought together by it, and a suffix array
    over each bounded set of anchors gives their maximal repeats. Very crowded anchors, such as a line
    on every page, are settled by counting their strings, so no task holds an unbounded group.
    """
    if length < 2 * ANCHOR_BYTES or length > 30_000:
        raise ValueError(f"length must be between {2 * ANCHOR_BYTES} and 30000 bytes")
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("key"), F.col(text).alias("text"))
    cut = keyed.select("key", "text").mapInArrow(_cutter(length), "anchor long, content long, key long, span long")
    contents = cut.groupBy("content").agg(F.count("key").alias("n"), *(F.first(c).alias(c) for c in ("anchor", "key", "span")))
    # Both uses of these counts read all columns, so Spark cuts and shuffles the segments once for them.
    again = contents.where("n > 1 and anchor is not null and key is not null and span is not null").select("content")
    whole = cut.join(again, "content").select("key", "span")
    shared = contents.groupBy("anchor").agg(F.count("n").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("anchor", "kinds")
    wanted = contents.join(shared, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "span", (F.col("n") == 1).alias("once"), "kinds")).alias("wanted"))
    # The texts are dealt out by key here and for the result, so Spark shuffles them once.
    fields = "anchor long, key long, span long, once boolean, body binary"

    def edges(chosen) -> DataFrame:
        some = wanted.withColumn("wanted", F.filter("wanted", chosen)).where(F.size("wanted") > 0)
        return keyed.join(some, "key").select("id", "key", "text", "wanted").mapInArrow(_extract, fields)

    sorted_ = edges(lambda w: w["kinds"] <= CROWDED).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorter(length), "key long, span long")
    strings = edges(lambda w: w["kinds"] > CROWDED).mapInArrow(_strings(length), "name long, key long, span long")
    twice = strings.groupBy("name").agg(F.count("key").alias("n")).where("n > 1").select("name")
    counted = strings.join(twice, "name").select("key", "span")
    spans = whole.unionByName(sorted_).unionByName(counted).groupBy("key").agg(F.collect_set("span").alias("spans"))
    return keyed.join(spans, "key", "left").select("id", "key", "text", "spans")


def _kept(text: bytes, spans: np.ndarray) -> tuple[list[bytes], int, int]:
    """What is left of a text, the bytes removed, and the number of runs they form."""
    if not len(spans):
        return [text], 0, 0
    marks = np.zeros(len(text) + 1, np.int32)
    np.add.at(marks, spans >> 16, 1)
    np.add.at(marks, (spans >> 16) + (spans & 0xFFFF), -1)
    hit = np.cumsum(marks)[:-1] > 0
    start, end = _edges(hit, np.array([0, len(text)]))
    bounds = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)], int(hit.sum()), len(start)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(2), batch.column(3), strict=True):
            body = text.as_buffer().to_pybytes() if text.is_valid else b""
            parts, removed, runs = _kept(body, spans.values.to_numpy() if spans.is_valid else np.zeros(0, np.int64))
            rows.append((len(body), removed, runs, hashlib.sha256(b"".join(parts)).hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeat_digests(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: its bytes, those that removal takes, the runs they form, and the SHA-256 of the rest.

    Null and empty texts have nothing to remove. A repeated row repeats as a whole.
    """
    found = repeated_spans(docs, id, text, length)
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(_digest, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id)


def drop_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with all repeated strings cut out of their texts. Characters are never cut in half.

    Null texts stay null. Other columns are unchanged.
    """
    key, cuts = spare(docs, "key"), spare(docs, "spans")
    spans = repeated_spans(docs, id, text, length).where("spans is not null").select(F.col("key").alias(key), F.col("spans").alias(cuts)).dropDuplicates([key])
    joined = docs.withColumn(key, F.xxhash64(id, text)).join(spans, key, "left").select(*docs.columns, cuts)
    at = docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, spans in zip(batch.column(at), batch.column(len(batch.columns) - 1), strict=True):
                if not spans.is_valid:
                    out.append(body.as_py())
                    continue
                raw = body.as_buffer().to_pybytes()
                start = spans.values.to_numpy() >> 16
                end = start + (spans.values.to_numpy() & 0xFFFF)
                whole = np.append((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80, True)
                after = np.maximum.accumulate(np.where(whole, np.arange(len(whole)), 0))
                before = np.minimum.accumulate(np.where(whole, np.arange(len(whole)), len(raw))[::-1])[::-1]
                out.append(b"".join(_kept(raw, _pack(before[start], after[end]))[0]).decode("utf-8"))
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(remove, T.StructType(docs.schema.fields))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing all strings of 200 bytes that occur more than once."""
    return repeat_digests(read_table(spark, folder, "documents"))
