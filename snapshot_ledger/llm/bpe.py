"""Byte-pair token ids and token counts of many texts at once.

A ``tokenizers`` file fixes how a text splits into pieces and how each piece splits into tokens.
Words repeat, so a text is cut into pieces with array operations, each distinct piece is encoded
once and remembered, and the ids of a text are put together from its pieces. The results are
those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, Tokenizer, pre_tokenizers

from snapshot_ledger.llm.text import Chunk, prefix_hashes, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Ends a word in vocabularies that mark word ends. The byte occurs in no UTF-8 text.
WORD_END = b"\xff"
#: Capitals that are newer than Python's own tables (Unicode 16 and 17) and their small letters.
NEW_CAPITALS = (
    {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
    | {c: c + 0x20 for c in range(0x10D50, 0x10D66)}
    | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}
)
_has_new_capital = re.compile("[" + "".join(map(chr, NEW_CAPITALS)) + "]").search
_TABLE_BITS = 21
_POOL_LIMIT = 12_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_UNKNOWN = 255
_classes = np.full(0x110000, _UNKNOWN, np.uint8)


def character_classes(code: np.ndarray) -> np.ndarray:
    """Class of each code point, as the tokenizer library's own patterns see it. Looked up once per character."""
    kind = _classes[code]
    unknown = kind == _UNKNOWN
    if unknown.any():
        new = np.unique(code[unknown])
        text = new.astype("<u4").tobytes().decode("utf-32-le")
        _classes[new] = OTHER
        for name, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            rest = np.zeros(len(new), bool)
            for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
                rest[start:end] = True
            _classes[new[~rest]] = name
        kind = _classes[code]
    return kind


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest as characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceEncoder:
    """Encoder for one byte-level BPE file, in either of two layouts. It takes about 100 MB, so a task makes its own and lets it go.

    Without a word-end mark, white space belongs to the pieces and case counts. With one, texts
    are lower-cased after NFC and white space is dropped.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.marked = bool(spec["model"].get("end_of_word_suffix"))
        suffix = spec["model"].get("end_of_word_suffix") or ""
        symbols = _byte_of_symbol()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            ended = self.marked and token.endswith(suffix)
            body = bytes(symbols[c] for c in (token[: -len(suffix)] if ended else token))
            ranks[body + WORD_END if ended else body] = rank
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self._start = np.zeros(1 << _TABLE_BITS, np.int32)
        self._count = np.zeros(1 << _TABLE_BITS, np.int32)
        self._pool = np.zeros(1 << 16, np.int32)
        self._used = 0

    def encode_piece(self, piece: bytes) -> list[int]:
        return self._pieces._encode_single_piece(piece + WORD_END if self.marked else piece)

    def _look_up(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids lie in the pool, and how many there are. Pieces not seen before are encoded."""
        if self._used > _POOL_LIMIT:
            self._clear()
        slots = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        start, count = self._start[slots], self._count[slots]
        missing = np.flatnonzero(self._keys[slots] != hashes)
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            spans = missing[first]
            ids = [self.encode_piece(data[a:b]) for a, b in zip(starts[spans].tolist(), ends[spans].tolist(), strict=True)]
            counts = np.fromiter(map(len, ids), np.int32, len(ids))
            places = self._used + np.cumsum(counts, dtype=np.int32) - counts
            total = int(counts.sum())
            if self._used + total > len(self._pool):
                self._pool = np.concatenate([self._pool, np.zeros(max(len(self._pool), total), np.int32)])
            self._pool[self._used : self._used + total] = np.fromiter((i for x in ids for i in x), np.int32, total)
            self._used += total
            start[missing], count[missing] = places[inverse], counts[inverse]
            slots = slots[spans]
            self._keys[slots], self._start[slots], self._count[slots] = new, places, counts
        return start, count

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans [start, end) of the pieces, and the start byte of each character."""
        code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        kind = character_classes(code)
        n = len(code)
        at = np.flatnonzero((data & 0xC0) != 0x80) if n < len(data) else np.arange(n)
        first = np.zeros(n + 1, bool)
        first[np.searchsorted(at, offsets)] = True
        begins = np.ones(n + 1, bool)
        begins[1:n] = kind[1:] != kind[:-1]
        begins |= first
        single = np.flatnonzero(begins[:-1] & begins[1:] & (code == ord("'")))  # an apostrophe on its own
        if self.marked:
            begins[:-1] |= kind == NUMBER
        else:
            word = np.flatnonzero(begins[1:-1] & ~first[1:-1] & (kind[:-1] == SPACE)) + 1
            begins[word - 1] = True
            begins[word[code[word - 1] == ord(" ")]] = False
            single = single[begins[single]]
        # 's 't 'm 'd and 're 've 'll are pieces of their own; what follows them begins a new piece.
        single = single[~first[single + 1]]
        one = code[single + 1]
        two = np.where(first[np.minimum(single + 2, n)], 0, code[np.minimum(single + 2, n - 1)])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(single), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        begins[single[short | long] + 1] = False
        begins[single[short] + 2] = True
        begins[single[long & ~short] + 3] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        if self.marked:
            kept = kind[starts] != SPACE
            starts, ends = starts[kept], ends[kept]
        at = np.append(at, len(data))
        return at[starts], at[ends], at

    def _normal(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts as the vocabulary expects them."""
        if not self.marked:
            return chunk.data, chunk.offsets
        raw = chunk.data.tobytes()
        if raw.isascii():
            return np.frombuffer(raw.lower(), np.uint8), chunk.offsets
        ends = chunk.offsets.tolist()
        out = []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            text = unicodedata.normalize("NFC", raw[a:b].decode("utf-8"))
            text = text.translate(NEW_CAPITALS) if _has_new_capital(text) else text
            out.append(text.replace("Σ", "σ").lower().encode("utf-8"))
        offsets = np.zeros(len(ends), np.int64)
        np.cumsum([len(x) for x in out], out=offsets[1:])
        return np.frombuffer(b"".join(out), np.uint8), offsets

    def ids(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and each text's offset in them."""
        data, offsets = self._normal(chunk)
        n = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(n + 1, np.int64)
        starts, ends, _ = self._cut(data, offsets)
        raw = data.tobytes()
        place, count = self._look_up(span_hashes(prefix_hashes(data), starts, ends), starts, ends, raw)
        total = np.zeros(len(count) + 1, np.int64)
        np.cumsum(count, out=total[1:])
        out = self._pool[np.repeat(place - total[:-1], count) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        if not any(s.encode() in raw for s in self.special):
            return out, bounds
        parts = []
        original, where = chunk.data.tobytes(), chunk.offsets
        for i in range(n):  # strings of special tokens inside a text are rare; the tokenizer itself handles those texts
            text = original[where[i] : where[i + 1]]
            has = any(s.encode() in text for s in self.special)
            parts.append(np.array(self._whole.encode(text.decode("utf-8"), add_special_tokens=False).ids, np.int32) if has else out[bounds[i] : bounds[i + 1]])
        bounds = np.zeros(n + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=bounds[1:])
        return np.concatenate(parts), bounds

    def prefix_counts(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Token count of every non-empty prefix of every text, and each text's offset in these counts.

        Pieces are encoded apart from each other, which gives the recurrence
        ``count(prefix) = count(prefix up to the last piece) + count(the last piece as far as it goes)``.
        The last term depends on a few characters only and is looked up. Prefixes end after each
        character of the normalised text. Needs a vocabulary that marks word ends.
        """
        if not self.marked:
            raise ValueError("prefix counts need a vocabulary that marks word ends and drops white space")
        data, offsets = self._normal(chunk)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        specials = self._special_spans(raw, offsets)
        starts, ends, at = self._cut(data, np.unique(np.concatenate([offsets, [b for _, b in specials]]).astype(np.int64)))
        first = np.searchsorted(at, starts)
        last = np.searchsorted(at, ends)
        length = last - first
        piece = np.repeat(np.arange(len(starts)), length)
        char = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length) + first[piece]
        _, part = self._look_up(span_hashes(prefix_hashes(data), starts[piece], at[char + 1]), starts[piece], at[char + 1], raw)
        whole = part[np.cumsum(length) - 1] if len(length) else part
        before = np.cumsum(whole) - whole
        counts = np.zeros(len(at), np.int64)  # of the chunk's bytes up to each character
        counts[char + 1] = before[piece] + part
        gaps = np.ones(len(at), bool)  # white space adds nothing
        gaps[char + 1] = gaps[0] = False
        filled = np.maximum.accumulate(np.where(gaps, 0, np.arange(len(at))))
        counts = counts[filled]
        bounds = np.searchsorted(at, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        # A text's last prefix holds all its pieces, so it is the base of the next text.
        base = np.concatenate([[0], np.cumsum(whole)])[np.searchsorted(starts, offsets[:-1])]
        result = counts[1:] - base[text]
        for a, b in specials:  # the whole special string is one token after what stands before it
            i, j = np.searchsorted(at, [a, b])
            end = bounds[np.searchsorted(bounds, i, "right")]
            before_it = result[i - 1] if i > bounds[np.searchsorted(bounds, i, "right") - 1] else 0
            result[j - 1 : end] += before_it + 1 - result[j - 1]
        return result.astype(np.int32), bounds

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        found = []
        for s in map(str.encode, self.special):
            i = raw.find(s)
            while i >= 0:
                if np.searchsorted(offsets, i, "right") == np.searchsorted(offsets, i + len(s), "left"):
                    found.append((i, i + len(s)))
                i = raw.find(s, i + 1)
        return sorted(found)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
