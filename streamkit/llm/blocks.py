"""Patched frame-of-reference blocks: arrays of unsigned integers in few bits.

Ids are cut into blocks of :data:`BLOCK`.  A block stores its minimum once, then
every value's distance from it in as many bits as the chosen percentile of the
distances needs.  Larger distances are exceptions: their low bits stay in
place, and their positions and full distances follow the packed bits.  An index
of block starts lets a reader decode any block alone.

Layout of a block, little-endian: minimum (4 bytes), number of values (2),
exceptions (2), width in bits (1); the packed distances, lowest bit first, padded to
whole bytes; exception positions (2 each); exception distances (4 each).
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
PERCENTILE = 95
_HEAD = struct.Struct("<IHHB")


def pack(values: np.ndarray, percentile: float = PERCENTILE) -> tuple[bytes, np.ndarray]:
    """The blocks of ``values`` (unsigned, up to 32 bits) and the byte at which each begins."""
    out, starts, at = [], [], 0
    for i in range(0, len(values), BLOCK):
        part = values[i : i + BLOCK].astype("<u4")
        low = part.min()
        part -= low
        rank = min(len(part) - 1, int(len(part) * percentile / 100))
        width = int(np.partition(part, rank)[rank]).bit_length()
        over = np.flatnonzero(part >> width) if width < 32 else np.empty(0, np.int64)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        block = b"".join(
            (
                _HEAD.pack(int(low), len(part), len(over), width),
                np.packbits(bits, bitorder="little").tobytes(),
                over.astype("<u2").tobytes(),
                part[over].tobytes(),
            )
        )
        out.append(block)
        starts.append(at)
        at += len(block)
    return b"".join(out), np.array(starts, np.int64)


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The values of the block that begins at byte ``at``."""
    low, n, exceptions, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little")
    full = np.zeros((n, 32), np.uint8)
    full[:, :width] = bits.reshape(n, width)
    values = np.packbits(full, axis=1, bitorder="little").view("<u4").reshape(n).copy()
    at += size
    if exceptions:
        where = np.frombuffer(data, "<u2", exceptions, at)
        values[where] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return values + np.uint32(low)


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """All values of the blocks that begin at ``starts``."""
    return np.concatenate([unpack_block(data, int(at)) for at in starts]) if len(starts) else np.empty(0, "<u4")
