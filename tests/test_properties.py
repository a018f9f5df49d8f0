"""Property checks against plain-Python statements of the same rules."""

import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import cleanse
from tidemark.functions.hashing import murmur3_32


def _murmur3_reference(data: bytes, seed: int) -> int:
    """Textbook Murmur3 x86_32, one value at a time."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h, n = seed, len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=30), st.integers(0, 2**31 - 1))
def test_vectorised_murmur3_matches_textbook(values, seed):
    got = murmur3_32(pd.Series(values, dtype=object), seed)
    for v, g in zip(values, got):
        if v is None:
            assert g is pd.NA
        else:
            assert int(g) == _murmur3_reference(v.encode("utf-8"), seed)


WORDS = st.one_of(st.none(), st.text(alphabet="+-0123456789 .ea", max_size=12),
                  st.sampled_from(["2147483647", "2147483648", "-2147483648", "9223372036854775808", "+0", "00"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_whole_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r.i, r.b) for r in df.select(cleanse.whole_number("s", "int").alias("i"),
                                         cleanse.whole_number("s", "bigint").alias("b")).collect()]
    for v, (i, b) in zip(values, got):
        exact = v is not None and re.fullmatch(r"[+-]?[0-9]+", v) is not None
        n = int(v) if exact else None
        assert i == (n if exact and -2**31 <= n < 2**31 else None)
        assert b == (n if exact and -2**63 <= n < 2**63 else None)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=1, max_size=30))
def test_dimension_cleaning_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.c for r in df.select(cleanse.clean_dimension("s").alias("c")).collect()]
    for v, c in zip(values, got):
        missing = v is None or v.lower() in ("", "-", "null")
        assert c == ("other" if missing else v)
