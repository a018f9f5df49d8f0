"""Summaries of fixed size that tasks can hold whole, whatever the size of the corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import runs, slices
from tidemark.llm.words import mix
from tidemark.session import cut_lineage


def bit_filter(df: DataFrame, key: Column, bits: int = 27) -> np.ndarray:
    """A set of evenly spread hashes as ``2**bits`` bits (29 at most): no member is missed, a few others pass too.

    Of each hash's lowest 40 bits the highest choose a word, and the lowest two bits in it. Tasks OR their words before
    the shuffle; the driver gets at most ``2**bits / 64`` words.
    """
    one = F.expr("1L")
    bit = lambda n: F.call_function("shiftleft", one, (F.shiftright(key, n).bitwiseAND(F.lit(63))).cast("int"))
    words = df.select(F.shiftright(key, 46 - bits).bitwiseAND(F.lit((1 << (bits - 6)) - 1)).alias("word"), bit(0).bitwiseOR(bit(6)).alias("bits")) \
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.int64).view(np.uint64)
    return out


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in a :func:`bit_filter`."""
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (hashes & low) | one << (hashes >> np.uint64(6) & low)
    return words[hashes >> np.uint64(41 - len(words).bit_length()) & np.uint64(len(words) - 1)] & bits == bits


def frequent_form(hashes: np.ndarray) -> np.ndarray:
    """The hashes under which :func:`repeated_hashes` marks those that are frequent."""
    return mix(hashes & np.uint64((1 << 40) - 1)) & np.uint64((1 << 40) - 1)


def rows_by_filter(df: DataFrame, key: str, words: np.ndarray, inside: bool) -> DataFrame:
    """Rows whose 64-bit hash in column ``key`` may be in a filter, or those for which it can't be."""
    shared = df.sparkSession.sparkContext.broadcast(words)

    def pick(batches):
        for batch in batches:
            hashes = batch.column(key).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_contain(shared.value, hashes) == inside))

    return df.mapInArrow(pick, df.schema)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``.

    A small filter first passes most other rows, so that only a few wide rows are shuffled for the join.
    """
    ids = cut_lineage(ids)
    words = bit_filter(ids, F.xxhash64("doc_id"), min(max(16, (16 * ids.count()).bit_length()), 27))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id"))
    near = rows_by_filter(keyed, "_key", words, True).join(ids, "doc_id", "left_anti").select(keyed.columns)
    return rows_by_filter(keyed, "_key", words, False).union(near).drop("_key")


def repeated_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], blocks: int = 256,
                    flush: int = 1_000_000, frequent: int | None = None) -> DataFrame:
    """``hash``: the evenly spread hashes that occur more than once in ``df``, by their lowest 40 bits.

    Tasks send sorted lists of 3 bytes a distinct hash for each block of the hash space, and one task finds the
    repeats of a block. It holds about one ``blocks``-th of all hashes, so ``blocks`` (a power of two up to
    65,536) should grow with the corpus. Hashes that occur ``frequent`` times or more are also there in
    their :func:`frequent_form`, so that one filter tells both.
    """
    def pack(held: list[np.ndarray]):
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        # A repeat inside the task is sent as often as it matters, so that the block's task sees it.
        values = np.repeat(values, np.minimum(counts, frequent or 2))
        low = values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        top = (values >> np.uint64(24)).astype(np.int64)
        sizes = np.bincount(top, minlength=1 << 16).reshape(blocks, -1)
        ends = np.cumsum(sizes.sum(axis=1))
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.arange(blocks), pa.int32()),
            "sizes": pa.array([r.astype(np.uint32).tobytes() for r in sizes], pa.binary()),
            "low": pa.array([low[e - n:e].tobytes() for e, n in zip(ends, sizes.sum(axis=1))], pa.binary())})

    def send(batches):
        held = [np.zeros(0, np.uint64)]
        for part in slices(batches):
            held.append(hashes(part) & np.uint64((1 << 40) - 1))
            if sum(map(len, held)) >= flush:
                yield pack(held)
                held = [np.zeros(0, np.uint64)]
        yield pack(held)

    def find(batches):
        for table in runs(batches, ["block"]):
            first = table.column("block")[0].as_py() * ((1 << 16) // blocks)
            found = []
            for sizes, low in zip(table.column("sizes"), table.column("low")):
                sizes = np.frombuffer(sizes.as_buffer(), np.uint32)
                body = np.frombuffer(low.as_buffer(), np.uint8).reshape(-1, 3).astype(np.int64)
                top = np.repeat(np.arange(first, first + len(sizes)), sizes)
                found.append(top << 24 | body[:, 2] << 16 | body[:, 1] << 8 | body[:, 0])
            found = np.sort(np.concatenate(found))
            yield pa.RecordBatch.from_pydict({"hash": np.unique(found[1:][found[1:] == found[:-1]])})
            if frequent:
                last = found[frequent - 1:]
                often = np.unique(last[last == found[:len(last)]])
                yield pa.RecordBatch.from_pydict({"hash": frequent_form(often.view(np.uint64)).view(np.int64)})

    return df.mapInArrow(send, "block INT, sizes BINARY, low BINARY").repartition("block") \
        .sortWithinPartitions("block").mapInArrow(find, "hash BIGINT")
