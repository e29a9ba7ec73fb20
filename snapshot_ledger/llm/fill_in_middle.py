"""Fill-in-the-middle training texts: the middle of a document moves behind its ending."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.llm.columns import spare
from snapshot_ledger.llm.frames import ARROW_FRAMES, FRAMES, FramedText
from snapshot_ledger.llm.text import chunks
from snapshot_ledger.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the documents that are transformed, and of these that put the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
_MARKS = {m: FramedText.of(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)}
RESULTS = ("n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256")


def store_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its compressed frames, a column of the same name. Null is the empty text, without frames."""
    at = docs.columns.index(text)
    schema = T.StructType([T.StructField(text, FRAMES) if f.name == text else f for f in docs.schema.fields])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(at)):
                data, offsets = part.data.tobytes(), part.offsets.tolist()
                columns = list(batch.slice(part.first, part.last - part.first).columns)
                columns[at] = frames_column([FramedText.of(data[a:b]) for a, b in zip(offsets, offsets[1:])])
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(store, schema)


def frames_column(texts: list[FramedText]) -> pa.Array:
    return pa.array([{"ends": t.ends, "frames": t.frames} for t in texts], ARROW_FRAMES)


def framed(column: pa.Array) -> list[FramedText]:
    return [FramedText(v["ends"], v["frames"]) if v else FramedText() for v in column.to_pylist()]


def rearrange(text: FramedText, cuts: tuple[int, int], form: str) -> FramedText:
    """The training text of a form: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle)."""
    if form == "plain":
        return text
    prefix, middle, suffix = text.part(0, cuts[0]), text.part(*cuts), text.part(cuts[1], len(text))
    marked = [_MARKS[PREFIX] + prefix, _MARKS[SUFFIX] + suffix]
    return (marked[0] + marked[1] if form == "psm" else marked[1] + marked[0]) + _MARKS[MIDDLE] + middle


def restore(output: FramedText, form: str) -> FramedText:
    """The original text, from a training text and its form. A mark always has a frame of its own."""
    if form == "plain":
        return output
    parts, current = {}, FramedText()
    marks = {t.frames[0]: m for m, t in _MARKS.items()}
    for frame, units in zip(output.frames, [b - a for a, b in zip([0, *output.ends], output.ends)]):
        if frame in marks:
            current = parts[marks[frame]] = FramedText()
        else:
            current.add(frame, units)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Cut each text into prefix, middle and suffix and put them in an order from which a model learns to fill in.

    Replaces ``text`` by ``n`` (code points), ``form`` (see ``rearrange``), ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output`` (the new text as compressed frames; ``read_texts`` unpacks it), ``output_sha256``, and
    ``restored_sha256`` of the text rebuilt from output and form. A hash of ``seed`` and ``id`` picks form and
    cuts, so every run gives the same. Empty and null texts and those that hold a mark stay plain. Rows stand for
    themselves: rows that repeat an id are treated alike, a null id counts as empty text. Other columns pass through; columns named as a result are replaced.

    Long texts stay compressed: only frames that a cut goes through are unpacked to select the parts, and
    digests read one frame at a time.
    """
    docs = docs.drop(*[c for c in RESULTS if c not in (id, text)])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    draws, plain = spare(docs, "draws"), spare(docs, "plain")
    marked = F.coalesce(F.col(text).contains(PREFIX) | F.col(text).contains(SUFFIX) | F.col(text).contains(MIDDLE), F.lit(False))
    drawn = docs.withColumn(draws, F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])).withColumn(plain, marked)
    stored = store_texts(drawn, text)
    rest = [f for f in docs.schema.fields if f.name != text]
    kinds = (T.LongType(), T.StringType(), T.LongType(), T.LongType(), FRAMES, T.StringType(), T.StringType())
    schema = T.StructType([*rest, *[T.StructField(n, k) for n, k in zip(RESULTS, kinds)]])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for source, h, is_plain in zip(framed(batch.column(text)), batch.column(draws).to_pylist(), batch.column(plain).to_pylist()):
                n = len(source)
                cuts = tuple(sorted((h[0] % (n + 1), h[1] % (n + 1))))
                form = "plain" if is_plain or not n or h[2] % 100 >= TRANSFORMED else "spm" if h[3] % 100 < SUFFIX_FIRST else "psm"
                output = rearrange(source, cuts, form)
                sizes = (None, None) if form == "plain" else (cuts[0], cuts[1] - cuts[0])
                results.append((n, form, *sizes, output, output.sha256(), restore(output, form).sha256()))
            n, form, prefix, middle, output, made, restored = map(list, zip(*results)) if results else [[]] * 7
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), frames_column(output), pa.array(made, pa.string()), pa.array(restored, pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in rest], *columns], schema.names)

    return stored.mapInArrow(transform, schema)


def read_texts(stored: DataFrame, column: str = "output") -> DataFrame:
    """Replace a column of compressed frames by its text."""
    at = stored.columns.index(column)
    schema = T.StructType([T.StructField(column, T.StringType()) if f.name == column else f for f in stored.schema.fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([b"".join(t.stream()) for t in framed(columns[at])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return stored.mapInArrow(read, schema)


def transformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form and cuts, and digests of the new and of the restored text."""
    return fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text")).drop("output")
