"""Text helpers: code-point lengths, prefixes and one-row-per-character explosion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleanse import col_of


def text_length(c) -> Column:
    """Code points of the text, 0 when NULL."""
    return F.coalesce(F.length(col_of(c)), F.lit(0))


def prefix_code(c, n: int = 3) -> Column:
    """First ``n`` code points upper-cased; shorter text is upper-cased whole."""
    return F.upper(F.substring(col_of(c), 1, n))


def characters(c) -> Column:
    """Array of the text's code points; NULL or empty text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(col_of(c), F.lit("(?s)."), 0), F.array().cast("array<string>"))


def explode_chars(df: DataFrame, col: str, keep: list[str], repeat: int | None = None) -> DataFrame:
    """One row per code point of ``col``: the kept columns, 1-based ``pos`` and ``ch``.

    With ``repeat``, a ``tripled``-style column holds the character repeated that many times.
    """
    out = df.select(*keep, F.posexplode(characters(col)).alias("pos0", "ch"))
    out = out.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "ch")
    if repeat:
        out = out.withColumn("tripled", F.repeat("ch", repeat))
    return out
