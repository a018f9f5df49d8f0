"""Remove long passages that an earlier document already has, found with difference-cover anchors.

Word positions are taken modulo a period, and only those in a difference cover
get a hash of the words that follow. For any two places in any two documents
some small shift moves both onto the cover, so two equal passages of the full
length always share an anchor, though about a fifth of the positions have one.
Only around shared anchors are whole passages compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import append_columns, emit_rows
from tidemark.llm.sketches import bit_filter, may_contain, repeated_hashes, rows_by_filter
from tidemark.llm.words import SPACES, byte_table, find_words, window_hashes
from tidemark.session import cut_lineage

# Every residue modulo the period is a difference of two members of the cover.
COVERS = {31: (1, 5, 11, 24, 25, 27), 13: (0, 1, 3, 9), 7: (1, 2, 4), 3: (0, 1), 1: (0,)}


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves at least two fifths of the window to an anchor."""
    return next((p, c) for p, c in COVERS.items() if p == 1 or window - p + 1 >= 0.4 * window)


class _Places:
    """Word windows of a slice of documents, with positions counted inside each document."""

    def __init__(self, part: pa.RecordBatch, window: int):
        self.words = find_words(part.column("text"), byte_table(SPACES, lower=False))
        self.count = len(self.words.hashes)
        row = self.words.row_of_word()
        self.place = np.arange(self.count) - self.words.rows[row]
        self.left = self.words.rows[row + 1] - np.arange(self.count)
        period, cover = cover_for(window)
        self.span = period
        anchor = window_hashes(self.words.hashes, window - period + 1)
        self.anchors = np.flatnonzero(np.isin(self.place[:len(anchor)] % period, cover)
                                      & (self.left[:len(anchor)] >= window - period + 1))
        self.anchor_hashes = anchor[self.anchors]
        self.row = row

    def near(self, shared: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold an anchor of the filter ``shared``."""
        seen = np.zeros(self.count + self.span + 1, np.int64)
        seen[self.anchors[may_contain(shared, self.anchor_hashes)] + 1] = 1
        seen = np.cumsum(seen)
        at = np.flatnonzero((seen[self.span:self.span + self.count] > seen[:self.count]) & (self.left >= window))
        return at, window_hashes(self.words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)


def _keep(text: str | None, ranges: list | None, window: int) -> tuple[str, int, int]:
    """The words outside all windows joined by blanks, the number of words and of removed ones."""
    words = (text or "").encode().split()
    gone = np.zeros(len(words) + 1, np.int64)
    if ranges:
        np.add.at(gone, np.array(ranges), 1)
        np.add.at(gone, np.array(ranges) + window, -1)
        gone = np.cumsum(gone)
        kept = [w for w, g in zip(words, gone.tolist()) if not g]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)
    return b" ".join(words).decode(), len(words), 0


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the passages of ``window`` or more words that a document with a smaller id also has.

    Words are split at ASCII white space. A word goes if it lies in any run of
    ``window`` words that also occurs in a document with a smaller ``doc_id``; that document keeps its copy,
    and repeats inside one document stay. Passages are judged on the input, not on what is left.
    A null text counts as empty. A row without an id is kept whole and removes nothing.
    Only ``doc_id`` (a whole number) and ``text`` are read.

    Returns ``doc_id``, ``text`` (the kept words, joined by one blank), ``n_words`` and ``n_removed``.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")

    def shared_keys(rows: DataFrame) -> DataFrame:
        """Keys of more than one document, with the smallest of them."""
        return rows.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")) \
            .where("first <> last").select("key", "first")

    # Anchors repeated inside one document pass too; the full windows around them are told apart by document.
    anchors = repeated_hashes(docs.select("text"), lambda part: _Places(part, window).anchor_hashes)
    shared = context.broadcast(bit_filter(anchors, F.col("hash")))

    def windows(part: pa.RecordBatch) -> dict:
        places = _Places(part, window)
        at, hashes = places.near(shared.value, window)
        return {"key": hashes.view(np.int64), "doc": part.column("doc_id").take(pa.array(places.row[at]))}

    first = cut_lineage(shared_keys(emit_rows(docs, "key BIGINT, doc BIGINT", windows)))
    repeated = context.broadcast(bit_filter(first, F.col("key")))

    def repeats(part: pa.RecordBatch) -> dict:
        places = _Places(part, window)
        at, hashes = places.near(shared.value, window)
        kept = may_contain(repeated.value, hashes)
        at, hashes = at[kept], hashes[kept]
        row = pa.array(places.row[at])
        return {"key": hashes.view(np.int64), "doc": part.column("doc_id").take(row),
                "version": part.column("version").take(row), "place": places.place[at]}

    # The text's hash tells rows apart that repeat an id.
    docs = docs.withColumn("version", F.xxhash64("text"))
    gone = cut_lineage(emit_rows(docs, "key BIGINT, doc BIGINT, version BIGINT, place INT", repeats).join(first, "key")
                       .where("doc > first").groupBy("doc", "version").agg(F.collect_set("place").alias("places")))
    touched = bit_filter(gone, F.col("version"), 24)
    changed = context.broadcast(touched)

    def finish(part: pa.RecordBatch) -> dict:
        places = part.column("places").to_pylist() if "places" in part.schema.names else [None] * part.num_rows
        done = [_keep(t, p, window) for t, p in zip(part.column("text").to_pylist(), places)]
        return {"text": [d[0] for d in done], "n_words": [d[1] for d in done], "n_removed": [d[2] for d in done]}

    some = rows_by_filter(docs, "version", touched, True).join(
        gone.withColumnsRenamed({"doc": "d", "version": "v"}), (F.col("doc_id") == F.col("d")) & (F.col("version") == F.col("v")), "left").drop("d", "v")
    added = "text STRING, n_words BIGINT, n_removed BIGINT"
    return append_columns(docs, added, finish, drop=("version",),
                          only=lambda part: ~may_contain(changed.value, part.column("version").to_numpy().view(np.uint64))) \
        .unionByName(append_columns(some, added, finish, drop=("version", "places")))
