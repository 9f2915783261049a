"""Zstandard frames of bytes and of number arrays, as the jobs pass them between tasks."""

from __future__ import annotations

import numpy as np
import zstandard

_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(data: bytes) -> bytes:
    return _COMPRESSOR.compress(data)


def unpack(frame: bytes) -> bytes:
    return _DECOMPRESSOR.decompress(frame)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """64-bit integers, by their differences, which are mostly small."""
    return pack(np.diff(numbers.astype(np.int64), prepend=np.int64(0)).tobytes())


def unpack_numbers(frame: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(unpack(frame), np.int64))
