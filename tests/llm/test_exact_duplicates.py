"""Exact duplicates against grouping whole texts, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from snapshot_ledger.llm.exact_duplicates import chunk_ends, drop_exact_duplicates, exact_duplicates
from snapshot_ledger.llm.text import chunks

import pyarrow as pa


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_rows():
    """Made-up texts: some of many chunks, copies that differ in case, one character or only their end, and odd rows."""
    rng = random.Random(6)
    long = ["".join(rng.choices("abcdéf gh\n", k=n)) for n in (9_000, 30_000, 120_000)] + ["a" * 70_000]
    texts = long + [t.upper().replace("É", "é") for t in long] + [t[:-1] + "!" for t in long] + ["x" + t for t in long]
    texts += [None, "", "", " ", "É", "é", "Some Text", "some text", "some text "] + ["often"] * 30
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*rows, (None, "often", "x", "y"), (None, "alone", "x", "y"), (None, "alone", "x", "y"), rows[6], rows[6]]


@pytest.mark.parametrize("name_bytes", [16, 1])
def test_groups_equal_those_of_whole_texts(spark, name_bytes):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string, kept string").repartition(5)
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[lowered(t)].append(i)
    got = collections.defaultdict(list)
    for r in exact_duplicates(docs, name_bytes=name_bytes).collect():
        got[r.text_sha256].append(r)
    assert len(got) == len(groups)
    for text, ids in groups.items():
        own = got[hashlib.sha256(text.encode()).hexdigest()]
        largest = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in own)
        assert {(r.keep_id, r.group_size) for r in own} == {(largest, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [largest]


def test_one_document_of_each_text_stays_whole(spark):
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string, digest string, known string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert collections.Counter(lowered(r.text) for r in left.collect()) == collections.Counter({lowered(t) for _, t, *_ in made_rows()})
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_cuts_depend_on_the_text_alone():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh", k=50_000))
    part = next(chunks(pa.array(["before", text, text, "after", text]), 1 << 20))
    ends = chunk_ends(part.data, part.offsets.tolist())
    own = [[e - s for e in ends[k]] for k, s in enumerate(part.offsets[:-1].tolist())]
    assert own[1] == own[2] == own[4] and len(own[1]) > 5
    shifted = next(chunks(pa.array([text[3_000:]]), 1 << 20))
    later = {e + 3_000 for e in chunk_ends(shifted.data, shifted.offsets.tolist())[0]}
    assert len(later & set(own[1])) > len(own[1]) / 2
