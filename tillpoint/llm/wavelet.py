"""A wavelet matrix: a sequence of token ids as bit-planes that answer questions without being unpacked.

Plane by plane, from the highest bit down, the sequence is split stably into
ids with a 0 and ids with a 1.  A directory of running counts makes rank and
select on a plane cheap, and from these follow access to a token, the count of
a token in any range, and the places where it occurs.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

BLOCK = 512
"""Bits between two entries of a plane's directory."""

MAGIC = b"WVLT1\n"


class BitPlane:
    """Packed bits with the number of ones before every block."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.size = size
        self.blocks = np.zeros((size // BLOCK + 1, BLOCK // 8), dtype=np.uint8)
        self.blocks.ravel()[: len(packed)] = packed
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64))])
        self.zeros = size - int(self.ones[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.blocks, count=self.size).view(bool)

    def rank(self, at: int) -> int:
        """Ones before position ``at``."""
        block, rest = divmod(at, BLOCK)
        return int(self.ones[block]) + int(np.unpackbits(self.blocks[block], count=rest).sum()) if rest else int(self.ones[block])

    def get(self, at: int) -> int:
        return int(self.blocks[at // BLOCK, at % BLOCK // 8] >> (7 - at % 8)) & 1

    def select(self, numbers: np.ndarray, bit: int) -> np.ndarray:
        """Positions of the ones (or zeros) with these numbers, counted from 0."""
        before = self.ones if bit else np.arange(len(self.ones)) * BLOCK - self.ones
        block = np.searchsorted(before, numbers, "right") - 1
        places = np.empty(len(numbers), dtype=np.int64)
        for b in np.unique(block):
            mine = block == b
            places[mine] = b * BLOCK + np.flatnonzero(np.unpackbits(self.blocks[b]) == bit)[numbers[mine] - before[b]]
        return places


class WaveletMatrix:
    """Token ids of one shard."""

    def __init__(self, planes: list[BitPlane], size: int) -> None:
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        width = max(1, int(tokens.max(initial=0)).bit_length())
        rest = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for level in reversed(range(width)):
            ones = (rest >> level & 1).astype(bool)
            planes.append(BitPlane(np.packbits(ones), len(rest)))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(planes, len(tokens))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            found[plane.zeros :] |= found.dtype.type(1 << level)
            ones, upper = plane.bits(), np.empty_like(found)
            upper[~ones], upper[ones] = found[: plane.zeros], found[plane.zeros :]
            found = upper
        return found.astype(np.uint32)

    def access(self, at: int) -> int:
        """The token at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for plane in self.planes:
            bit, ones = plane.get(at), plane.rank(at)
            token = token << 1 | bit
            at = plane.zeros + ones if bit else at - ones
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            low, high = plane.rank(start), plane.rank(end)
            start, end = (plane.zeros + low, plane.zeros + high) if token >> level & 1 else (start - low, end - high)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Ascending positions of ``token``."""
        if token >> len(self.planes):
            return np.zeros(0, dtype=np.int64)
        places = np.arange(*self._range(token, 0, self.size))
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            places = plane.select(places - plane.zeros * bit, bit)
        return places

    def to_bytes(self) -> bytes:
        """Header and planes, each plane compressed by itself."""
        parts = [pa.compress(np.packbits(plane.bits()).tobytes(), "zstd", asbytes=True) for plane in self.planes]
        return MAGIC + struct.pack("<QI", self.size, len(parts)) + struct.pack(f"<{len(parts)}Q", *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = len(MAGIC)
        size, count = struct.unpack_from("<QI", data, at)
        at += 12
        lengths = struct.unpack_from(f"<{count}Q", data, at)
        at += 8 * count
        planes = []
        for length in lengths:
            packed = pa.decompress(data[at : at + length], (size + 7) // 8, "zstd", asbytes=True) if size else b""
            planes.append(BitPlane(np.frombuffer(packed, dtype=np.uint8), size))
            at += length
        return cls(planes, size)
