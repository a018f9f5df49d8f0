"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are compared as sequences of normalised words. Each
distinct item word gets one symbol, so a document becomes a string with one
symbol a word, and the automaton reads it once. A match is a range of words,
which maps straight back to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import append_columns
from tidemark.llm.words import NOT_ALPHANUMERIC, byte_table, find_words

# One automaton holds about this many item characters; more items are scanned in further passes. A word takes two characters
# or more, so the words of a group always have a symbol each, and an automaton takes some 200 MB.
MAX_ITEM_CHARS = 1_500_000
_SURROGATES = 0xD800, 0x800


def _symbols(codes: np.ndarray) -> str:
    """One character a code, leaving out the surrogate range, which strings can't hold."""
    first, width = _SURROGATES
    return (codes + width * (codes >= first)).astype("<u4").tobytes().decode("utf-32-le")


def item_patterns(items: list[tuple], window: int) -> tuple[np.ndarray, dict[str, list[str]]]:
    """The items' word hashes in order, and each window (as symbols) with the ids of its items."""
    words = find_words(pa.array([text for _, text in items], pa.string()), byte_table(NOT_ALPHANUMERIC, lower=True))
    vocabulary = np.unique(words.hashes)
    text = _symbols(np.searchsorted(vocabulary, words.hashes) + 1)
    patterns: dict[str, set[str]] = defaultdict(set)
    for (item, _), begin, end in zip(items, words.rows[:-1].tolist(), words.rows[1:].tolist()):
        for at in range(begin, max(end - window, begin) + 1 if end > begin else begin):
            patterns[text[at:min(at + window, end)]].update([] if item is None else [str(item)])
    return vocabulary, {k: sorted(v) for k, v in patterns.items()}


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [tuple(x) for x in out]


def _scan(docs: DataFrame, text: str, items: list[tuple], window: int) -> DataFrame:
    """Add the matches of one group of items to those that ``docs`` already carries."""
    vocabulary, patterns = item_patterns(items, window)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, patterns))
    built = []

    def automaton():
        if not built:
            import ahocorasick

            built.append(ahocorasick.Automaton())
            for pattern, ids in shared.value[1].items():
                built[0].add_word(pattern, (len(pattern), ids))
            built[0].make_automaton()
        return built[0]

    def compute(part: pa.RecordBatch) -> dict:
        known, find = shared.value[0], automaton() if shared.value[1] else None
        words = find_words(part.column(text), byte_table(NOT_ALPHANUMERIC, lower=True))
        at = np.searchsorted(known, words.hashes) if len(known) else np.zeros(len(words.hashes), np.int64)
        codes = np.where(known[np.minimum(at, len(known) - 1)] == words.hashes, at + 1, 0) if len(known) else at
        symbols = _symbols(codes)
        out = {"n_words": np.diff(words.rows), "hit_words": part.column("hit_words").to_pylist(),
               "item_ids": part.column("item_ids").to_pylist(), "hit_spans": part.column("hit_spans").to_pylist()}
        bytes_before = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        for row, (begin, end) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
            found = [(last + 1 - size, last + 1, ids) for last, (size, ids) in find.iter(symbols[begin:end])] \
                if find and end > begin else []
            if found:
                old = [(x["begin"], x["end"]) for x in out["hit_words"][row]]
                ranges = _merged(old + [x[:2] for x in found])
                out["hit_words"][row] = [{"begin": a, "end": b} for a, b in ranges]
                out["item_ids"][row] = sorted({*out["item_ids"][row], *(i for x in found for i in x[2])})
                start = bytes_before[words.data_row[row]]
                out["hit_spans"][row] = [
                    {"begin": int(bytes_before[words.starts[begin + a]] - start),
                     "end": int(bytes_before[words.ends[begin + b - 1]] - start)} for a, b in ranges]
        return out

    span = "ARRAY<STRUCT<begin: BIGINT, end: BIGINT>>"
    return append_columns(docs, f"n_words BIGINT, hit_words {span}, hit_spans {span}, item_ids ARRAY<STRING>", compute)


def mark_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                        max_item_chars: int = MAX_ITEM_CHARS) -> DataFrame:
    """``docs`` with the places where windows of ``window`` consecutive item words occur.

    ``items`` has the columns ``item_id`` and ``text``. A word is a run of
    digits, letters and non-ASCII characters, A-Z in lower case. An item of
    fewer words is one window; an item or document without text has no words.
    Items are read in groups of about ``max_item_chars`` characters, one
    automaton and one pass each, so no task holds more at once however large
    the benchmark is.

    Added columns: ``n_words``; ``hit_words``, merged ranges of word positions
    inside any match; ``hit_spans``, the same ranges as character offsets of the
    original text; ``item_ids``, the matching items as sorted text (an item
    without an id marks words only). A column of ``docs`` with one of these
    names is replaced; all others are kept.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = 1 + chars // max_item_chars
    span = "ARRAY<STRUCT<begin: BIGINT, end: BIGINT>>"
    out = docs.withColumns({"hit_words": F.array().cast(span), "hit_spans": F.array().cast(span),
                            "item_ids": F.array().cast("ARRAY<STRING>")})
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        out = _scan(out, text, [tuple(r) for r in part.toLocalIterator()], window)
    return out


def _text_codes(items: DataFrame, window: int) -> DataFrame:
    """The distinct texts that can count, with an id that tells what a match of each is worth.

    A text of ``window`` words or more has the id "full". A shorter one has "item text words", and is left out
    where it lies within another text of its item.
    """
    ascii_lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(ascii_lower, F.lit(r"[0-9a-z[^\x00-\x7F]]+"), F.lit(0))
    texts = items.select("item_id", words.alias("words")).where(F.size("words") > 0) \
        .select("item_id", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text"), F.size("words").alias("n")).distinct()
    full = texts.where(F.col("n") >= window).select(F.lit("full").alias("item_id"), "text")
    others = texts.where("item_id IS NOT NULL").groupBy("item_id").agg(F.collect_list("text").alias("others")).where(F.size("others") > 1)
    inside = F.exists("others", lambda o: (o != F.col("text")) & F.contains(o, F.col("text")))
    short = texts.where(F.col("n") < window).join(others, "item_id").where(~inside)
    return full.union(short.select(F.concat_ws(" ", F.xxhash64("item_id"), F.xxhash64("text"), "n"), "text"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, least: int = 5) -> DataFrame:
    """``docs`` without those that hold ``window`` consecutive words of a benchmark item.

    ``items`` has the columns ``item_id`` and ``text``; the rows with one id are the texts of one item, such as a question
    and its answer. A text of fewer than ``window`` words, which any document may hold by chance, counts only
    where the document holds another short text of the same item too, and both have ``least`` words together.
    """
    marked = mark_benchmark_text(docs, _text_codes(items, window), window)
    start = F.struct(F.lit("").alias("item"), F.lit(0).alias("texts"), F.lit(0).alias("words"), F.lit(False).alias("found"))

    def add(done: Column, code: Column) -> Column:
        """Ids are sorted, so the texts of an item follow each other."""
        item, n = F.substring_index(code, " ", 1), F.substring_index(code, " ", -1).cast("int")
        same = item == done["item"]
        texts, words = F.when(same, done["texts"]).otherwise(0) + 1, F.when(same, done["words"]).otherwise(0) + n
        return F.struct(item.alias("item"), texts.alias("texts"), words.alias("words"),
                        (done["found"] | ((texts > 1) & (words >= least))).alias("found"))

    short = F.filter("item_ids", lambda code: code != "full")
    return marked.where(~F.array_contains("item_ids", "full") & ~F.aggregate(short, start, add, lambda done: done["found"])).select(docs.columns)
