"""Fill-in-the-middle texts against slicing plain strings, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

from snapshot_ledger.llm.fill_in_middle import fill_in_middle, read_texts
from snapshot_ledger.llm.frames import FramedText


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(id, text):
    text = text or ""
    h = [int(sha(f"1:{'' if id is None else id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_equal_sliced_strings(spark):
    """Made-up texts of one to many frames, with marks, wide characters, nulls, repeated rows and clashing columns."""
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é😀\n<P", k=rng.choice([1, 3, 50, 2_000]))) for _ in range(300)]
    texts += ["".join(rng.choices("abcé😀 ", k=n)) for n in (16_384, 16_385, 100_000, 70_001)] + [None, "", "a <M> b", "<P>"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, "no id", "x", "y"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, draws string")
    out = read_texts(fill_in_middle(docs)).collect()
    assert len(out) == len(rows) and {r.draws for r in out} == {"y"}
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    source = {i: t for i, t, *_ in rows}
    for r in out:
        want = plain_version(r.doc_id, source[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.output_sha256 == sha(want[-1]) and r.restored_sha256 == sha(source[r.doc_id] or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_a_part_unpacks_only_the_frames_it_cuts():
    text = "äbc" * 1_000
    stored = FramedText.of(text.encode(), size=100)
    part = stored.part(150, 2_950)
    assert b"".join(part.stream()).decode() == text[150:2_950] and len(part) == 2_800
    assert sum(f in stored.frames for f in part.frames[1:-1]) == len(part.frames) - 2
    assert len(stored.part(7, 7)) == 0 and len(stored.part(3_000, 3_000)) == 0
