"""Standard 32-bit Murmur3 (x86) of UTF-8 text, vectorised over Arrow batches.

Spark's own ``hash`` mixes trailing bytes one at a time, so it differs from the
standard function for text whose byte length is not a multiple of four. This
version matches the published algorithm, so buckets agree with other engines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Murmur3 x86_32 mixing constants.
C1 = np.uint32(0xCC9E2D51)
C2 = np.uint32(0x1B873593)
M = np.uint32(5)
N = np.uint32(0xE6546B64)
F1 = np.uint32(0x85EBCA6B)
F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_block(h: np.ndarray, k: np.ndarray) -> np.ndarray:
    k = _rotl(k * C1, 15) * C2
    h = h ^ k
    return _rotl(h, 13) * M + N


def murmur3_32(values: pd.Series, seed: int = 42) -> pd.Series:
    """Signed 32-bit Murmur3 of each value's UTF-8 bytes; NULL stays NULL."""
    encoded = [None if v is None else v.encode("utf-8") for v in values]
    lengths = np.array([-1 if b is None else len(b) for b in encoded])
    out = np.zeros(len(encoded), dtype=np.int64)
    with np.errstate(over="ignore"):
        for length in np.unique(lengths[lengths >= 0]):
            idx = np.nonzero(lengths == length)[0]
            raw = np.frombuffer(b"".join(encoded[i] for i in idx), dtype=np.uint8).reshape(len(idx), length)
            h = np.full(len(idx), seed, dtype=np.uint32)
            blocks = length // 4
            if blocks:
                words = np.ascontiguousarray(raw[:, : blocks * 4]).view("<u4").reshape(len(idx), blocks)
                for j in range(blocks):
                    h = _mix_block(h, words[:, j].astype(np.uint32))
            tail = length & 3
            if tail:
                k = np.zeros(len(idx), dtype=np.uint32)
                for t in range(tail):
                    k = k | (raw[:, blocks * 4 + t].astype(np.uint32) << np.uint32(8 * t))
                h = h ^ (_rotl(k * C1, 15) * C2)
            h = h ^ np.uint32(length)
            h = h ^ (h >> np.uint32(16))
            h = h * F1
            h = h ^ (h >> np.uint32(13))
            h = h * F2
            h = h ^ (h >> np.uint32(16))
            out[idx] = h.view(np.int32)
    result = pd.Series(out, dtype="Int64")
    result[lengths < 0] = pd.NA
    return result.astype("Int32")


def murmur3_column(c) -> Column:
    """Murmur3 (seed 42) of a text column as an Arrow-batched pandas function."""
    fn = F.pandas_udf(lambda s: murmur3_32(s, 42), "int")
    return fn(F.col(c) if isinstance(c, str) else c)


def murmur3_bucket(c, n: int) -> Column:
    """Non-negative remainder mod ``n`` of the standard Murmur3 hash."""
    return F.pmod(murmur3_column(c), F.lit(n))
