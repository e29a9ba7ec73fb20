"""Texts as seekable compressed frames: any part of a text can be read without unpacking the rest."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import types as T

#: Code points of one frame.
FRAME_UNITS = 1 << 14
#: Column type of a stored text: its frames, and how many code points end with each.
FRAMES = T.StructType([T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("frames", T.ArrayType(T.BinaryType()))])
ARROW_FRAMES = pa.struct([("ends", pa.list_(pa.int64())), ("frames", pa.list_(pa.binary()))])

_pack = zstandard.ZstdCompressor(level=1)
_unpack = zstandard.ZstdDecompressor()


def code_points(data: bytes) -> np.ndarray:
    """Where each code point of UTF-8 bytes begins."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


@dataclass
class FramedText:
    """Independent zstandard frames, each a whole number of code points, with the running count at each frame's end."""

    ends: list[int] = field(default_factory=list)
    frames: list[bytes] = field(default_factory=list)

    @classmethod
    def of(cls, data: bytes, size: int = FRAME_UNITS) -> FramedText:
        """Store UTF-8 bytes in frames of ``size`` code points."""
        out, at = cls(), code_points(data)
        cuts = [*at[::size].tolist(), len(data)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            out.add(_pack.compress(data[a:b]), min(size, len(at) - k * size))
        return out

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, frame: bytes, units: int) -> None:
        if units:
            self.ends.append(len(self) + units)
            self.frames.append(frame)

    def stream(self) -> Iterator[bytes]:
        """The text's bytes in order, one frame at a time."""
        return map(_unpack.decompress, self.frames)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for data in self.stream():
            digest.update(data)
        return digest.hexdigest()

    def part(self, start: int, end: int) -> FramedText:
        """The code points from ``start`` up to ``end``. Only frames that a cut goes through are unpacked."""
        out, k = FramedText(), bisect_right(self.ends, start)
        while start < end:
            first, last = self.ends[k - 1] if k else 0, min(end, self.ends[k])
            if start == first and last == self.ends[k]:
                out.add(self.frames[k], last - start)
            else:
                data = _unpack.decompress(self.frames[k])
                at = [*code_points(data).tolist(), len(data)]
                out.add(_pack.compress(data[at[start - first] : at[last - first]]), last - start)
            start, k = last, k + 1
        return out

    def __add__(self, other: FramedText) -> FramedText:
        return FramedText(self.ends + [len(self) + e for e in other.ends], self.frames + other.frames)
