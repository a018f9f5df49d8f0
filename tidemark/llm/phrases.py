"""Collocations: phrases of two to five words that occur together far more often than their parts let expect.

1. No phrase is more frequent than a part of it. So words are counted first, then pairs of frequent words by a hash with few
   bits, and the rest only looks at runs of words whose pairs may be frequent.
2. Each task counts in a trie of limited size, :class:`PhraseTrie`. Its upper level is a prefix of two words; below
   a prefix lies a container of the phrases seen since, which bursts into sorted entries when it is full. When the
   trie is full, whole subtrees are spilled as sorted runs.
3. All runs of one prefix partition are merged by one task. A partition too large for that is dealt out anew by the next word.
4. Scores, contained phrases and ranks are joins and windows over the frequent phrases, which are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import emit_rows, runs, slices
from tidemark.llm.sketches import bit_filter, may_contain
from tidemark.llm.words import SPACES, byte_table, find_words, mix
from tidemark.session import cut_lineage, scratch_path

MAX_WORDS = 5
PIECE_ENDS = ".,;:!?\n\v\f\r"
# Distinct phrases a task holds at once, and those of one partition: 24 bytes each, and as much again to sort them.
TRIE_PHRASES = 2_000_000
PARTITION_PHRASES = 2_000_000
# Five codes of this size fit in two integers.
_CODE_BITS = 21
_CODE = (1 << _CODE_BITS) - 1
# Buckets of word pairs that one task adds up.
_BLOCK_BITS = 20
_ENDS = np.isin(np.arange(256), [ord(c) for c in PIECE_ENDS])
_RUN_COLUMNS = "part BIGINT, size BIGINT, words BINARY, run BINARY"


def _words(part: pa.RecordBatch):
    """Words of every text, and an id for each that differs by language."""
    found = find_words(part.column("text"), byte_table(SPACES + PIECE_ENDS, lower=True))
    languages = part.column("lang").dictionary_encode()
    codes = np.array([int.from_bytes(hashlib.sha1(x.encode()).digest()[:8], "little") for x in languages.dictionary.to_pylist()] or [0], np.uint64)
    with np.errstate(over="ignore"):
        ids = mix(found.hashes + np.repeat(codes[languages.indices.to_numpy()], np.diff(found.rows)))
    return found, languages, np.maximum(ids, np.uint64(1))


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``id``, ``word`` and ``n``; a null word stands for all words of its language."""
    def compute(part: pa.RecordBatch) -> dict:
        found, languages, ids = _words(part)
        body, names = found.data.tobytes().lower(), np.array(languages.dictionary.to_pylist() + [""], object)
        ids, at, counts = np.unique(ids, return_index=True, return_counts=True)
        texts = [body[s:e].decode() for s, e in zip(found.starts[at].tolist(), found.ends[at].tolist())]
        rows = np.searchsorted(found.rows, at, side="right") - 1
        index = languages.indices.to_numpy()
        total = np.bincount(index, np.diff(found.rows), len(names) - 1).astype(np.int64)
        return {"lang": np.concatenate((names[index[rows]], names[:-1])).tolist(), "id": np.append(ids, np.zeros(len(total), np.uint64)).view(np.int64),
                "word": texts + [None] * len(total), "n": np.append(counts, total)}

    return emit_rows(docs, "lang STRING, id BIGINT, word STRING, n BIGINT", compute).groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def _merge(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct phrases with their counts added up."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    fresh = np.ones(len(high), bool)
    fresh[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = np.flatnonzero(fresh)
    return high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _pack(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d, e = codes
    return a << 2 * _CODE_BITS | b << _CODE_BITS | c, d << _CODE_BITS | e


def _unpack(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    return [high >> 2 * _CODE_BITS, high >> _CODE_BITS & _CODE, high & _CODE, low >> _CODE_BITS, low & _CODE]


def _part_of(ids: list[np.ndarray], parts: int) -> np.ndarray:
    """The partition of a prefix, given the ids of its words."""
    out = np.full(len(ids[0]), len(ids), np.uint64)
    with np.errstate(over="ignore"):
        for column in ids:
            out = mix(out * np.uint64(3) + column)
    return (out % np.uint64(parts)).astype(np.int64)


def _runs(part: np.ndarray, names: np.ndarray, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each partition: the ids of the words it uses, and its phrases as columns of short codes."""
    order = np.argsort(part, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(part[order], prepend=part[order[:1]] - 1)), len(order))
    rows = {"part": [], "size": [], "words": [], "run": []}
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        mine = order[begin:end]
        codes = np.stack(_unpack(high[mine], low[mine]))
        used = np.zeros(len(names), bool)
        used[codes.ravel()] = used[0] = True
        codes = np.cumsum(used)[codes] - 1
        body = np.vstack((codes, counts[mine] & 0xFFFFFFFF, counts[mine] >> 32)).astype(np.uint32)
        rows["part"].append(int(part[order[begin]]))
        rows["size"].append(end - begin)
        rows["words"].append(names[used].tobytes())
        rows["run"].append(pa.compress(body.view(np.uint8).reshape(len(body), -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True))
    yield pa.RecordBatch.from_arrays([pa.array(rows["part"], pa.int64()), pa.array(rows["size"], pa.int64()),
                                      pa.array(rows["words"], pa.binary()), pa.array(rows["run"], pa.binary())], names=list(rows))


def _read_runs(table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``table`` as one list of phrases: the ids behind its codes, and the packed phrases with counts."""
    words = [np.frombuffer(w.as_buffer(), np.uint64) for w in table.column("words")]
    names, codes = np.unique(np.concatenate(words), return_inverse=True)
    if len(names) > _CODE:
        raise ValueError("a partition has more distinct words than codes; lower the phrases of a partition")
    high, low, counts, at = [], [], [], 0
    for size, own, run in zip(table.column("size").to_pylist(), words, table.column("run")):
        body = np.frombuffer(pa.decompress(run.as_buffer(), decompressed_size=4 * (MAX_WORDS + 2) * size, codec="zstd"), np.uint8)
        body = np.ascontiguousarray(body.reshape(MAX_WORDS + 2, 4, size).transpose(0, 2, 1)).view(np.uint32)[..., 0].astype(np.int64)
        for held, new in zip((high, low, counts), (*_pack(list(codes[at:at + len(own)][body[:MAX_WORDS]])), body[-2] | body[-1] << 32)):
            held.append(new)
        at += len(own)
    return names, *_merge(np.concatenate(high), np.concatenate(low), np.concatenate(counts))


class PhraseTrie:
    """Counts of phrases under prefixes of two words, in a limited space.

    Words get short codes as they arrive; code 0 means that the phrase has ended. Whatever a phrase of
    five words counts, each phrase that it begins with counts too, so only the longest one is stored.
    """

    def __init__(self, parts: int, room: int):
        self.parts, self.room = parts, room
        self._restart()

    def _restart(self) -> None:
        self.known, self.code_of, self.names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.uint64)
        self.sorted = (np.zeros(0, np.int64),) * 3
        self.waiting, self.size = [], 0

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """The code of each word id, new ones included."""
        distinct, where = np.unique(ids, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        fresh = len(self.names) + np.arange(new.sum())
        self.names = np.append(self.names, distinct[new])
        self.known, self.code_of = np.insert(self.known, at[new], distinct[new]), np.insert(self.code_of, at[new], fresh)
        return self.code_of[np.searchsorted(self.known, distinct)][where]

    def add(self, ids: np.ndarray, linked: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count every phrase in a row of words, where ``linked`` tells if a word and the next may be in one phrase."""
        if len(self.names) + len(ids) > _CODE:
            yield from self.spill(0)
        codes, rows = np.zeros(len(ids) + MAX_WORDS, np.int64), np.flatnonzero(linked)
        used = linked.copy()
        used[1:] |= linked[:-1]
        codes[:len(ids)][used] = self.codes(ids[used])
        linked = np.append(linked, np.zeros(MAX_WORDS, bool))
        columns, open_ = [codes[rows]], np.ones(len(rows), bool)
        for k in range(1, MAX_WORDS):
            open_ = open_ & linked[rows + k - 1]
            columns.append(codes[rows + k] * open_)
        self.waiting.append(_pack(columns))
        self.size += len(rows)
        if self.size >= self.room // 2:
            self.burst()
            if len(self.sorted[0]) > self.room // 2:
                yield from self.spill(self.room // 4)

    def burst(self) -> None:
        """Move the phrases that wait in containers to their sorted places."""
        high, low, counts = self.sorted
        self.sorted = _merge(np.concatenate([high] + [w[0] for w in self.waiting]), np.concatenate([low] + [w[1] for w in self.waiting]),
                             np.append(counts, np.ones(self.size, np.int64)))
        self.waiting, self.size = [], 0

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Send away the largest subtrees until at most ``keep`` phrases are left."""
        self.burst()
        high, low, counts = self.sorted
        if len(high):
            part = _part_of([self.names[c] for c in _unpack(high, low)[:2]], self.parts)
            sizes = np.bincount(part, minlength=self.parts)
            by_size = np.argsort(-sizes, kind="stable")
            stay = np.zeros(self.parts, bool)
            stay[by_size[len(high) - np.cumsum(sizes[by_size]) + sizes[by_size] <= keep]] = True
            gone = ~stay[part]
            yield from _runs(part[gone], self.names, high[gone], low[gone], counts[gone])
            self.sorted = (high[~gone], low[~gone], counts[~gone])
        if not keep:
            self._restart()


def _linked(part: pa.RecordBatch, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, and whether each and the next are in one piece and both may be in the filter ``usual``."""
    found, _, ids = _words(part)
    linked = np.zeros(len(ids), bool)
    if len(ids) > 1:
        piece = np.searchsorted(np.flatnonzero(_ENDS[found.data]), found.starts)
        row, kept = found.row_of_word(), may_contain(usual, ids)
        linked[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1]) & kept[1:] & kept[:-1]
    return ids, linked


def _pair_buckets(ids: np.ndarray, first: np.ndarray, bits: int) -> np.ndarray:
    """The bucket, of ``2**bits``, of the words at each place of ``first`` and after it."""
    with np.errstate(over="ignore"):
        return mix(ids[first] * np.uint64(3) + ids[first + 1]) >> np.uint64(64 - bits)


def _frequent_buckets(docs: DataFrame, words: np.ndarray, bits: int, least: int) -> DataFrame:
    """``bucket``: hashed buckets that hold ``least`` pairs of words or more, so every frequent pair is in one of them.

    Tasks send the steps between their buckets and the counts, a byte or two each, and one task adds up a block of buckets.
    """
    shared, most = docs.sparkSession.sparkContext.broadcast(words), min(least, (1 << 16) - 1)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        buckets, counts = np.unique(np.concatenate(held), return_counts=True)
        block, place = (buckets >> np.uint64(_BLOCK_BITS)).astype(np.int64), (buckets & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.uint32)
        bounds = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block)).tolist()
        bodies = []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            body = np.stack((np.diff(place[begin:end], prepend=np.uint32(0)), np.minimum(counts[begin:end], most).astype(np.uint32)))
            bodies.append(pa.compress(body.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(block[bounds[:-1]], pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(bodies, pa.binary())],
                                          names=["block", "size", "counts"])

    def send(batches):
        held, size = [np.zeros(0, np.uint64)], 0
        for part in slices(batches):
            ids, linked = _linked(part, shared.value)
            held.append(_pair_buckets(ids, np.flatnonzero(linked), bits))
            size += len(held[-1])
            if size >= 2 * TRIE_PHRASES:
                yield pack(held)
                held, size = [np.zeros(0, np.uint64)], 0
        yield pack(held)

    def add(batches):
        for table in runs(batches, ["block"]):
            total = np.zeros(1 << _BLOCK_BITS, np.int64)
            for size, body in zip(table.column("size").to_pylist(), table.column("counts")):
                body = np.frombuffer(pa.decompress(body.as_buffer(), decompressed_size=8 * size, codec="zstd"), np.uint8)
                body = np.ascontiguousarray(body.reshape(2, 4, size).transpose(0, 2, 1)).view(np.uint32)[..., 0]
                total[np.cumsum(body[0])] += body[1]
            found = np.flatnonzero(total >= most) + (table.column("block")[0].as_py() << _BLOCK_BITS)
            yield pa.RecordBatch.from_pydict({"bucket": mix(found.astype(np.uint64)).view(np.int64)})

    return docs.mapInArrow(send, "block BIGINT, size BIGINT, counts BINARY").repartition("block") \
        .sortWithinPartitions("block").mapInArrow(add, "bucket BIGINT")


def _count_in_tries(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, bits: int, parts: int, room: int) -> DataFrame:
    """Sorted runs of phrases whose words, and the buckets of whose pairs, may be in two filters."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches):
        words, pairs = shared.value
        trie = PhraseTrie(parts, room)
        for part in slices(batches):
            ids, linked = _linked(part, words)
            at = np.flatnonzero(linked)
            linked[at] = may_contain(pairs, mix(_pair_buckets(ids, at, bits)))
            yield from trie.add(ids, linked)
        yield from trie.spill(0)

    return docs.mapInArrow(count, _RUN_COLUMNS)


def _phrases(names, high, low, counts, shortest: int, longest: int, least: int) -> pa.RecordBatch:
    """Phrases of ``shortest`` to ``longest`` words that the sorted entries begin with, and that count ``least`` or more."""
    codes, found, numbers = np.stack(_unpack(high, low)), [], []
    fresh = np.zeros(len(counts), bool)
    fresh[:1] = True
    for k in range(1, longest + 1):
        fresh[1:] |= codes[k - 1, 1:] != codes[k - 1, :-1]
        if k >= shortest and len(counts):
            first = np.flatnonzero(fresh)
            n = np.add.reduceat(counts, first)
            kept = (n >= least) & (codes[k - 1, first] > 0)
            found += names[codes[:k, first[kept]].T].view(np.int64).tolist()
            numbers += n[kept].tolist()
    return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), pa.array(numbers, pa.int64())], names=["ids", "n"])


def _merge_runs(spilled: DataFrame, least: int, capacity: int) -> DataFrame:
    """``ids`` of the words and ``n`` of each phrase that occurs ``least`` times or more."""
    def merge(shortest: int):
        def run(batches):
            for table in runs(batches, ["part"]):
                yield _phrases(*_read_runs(table), shortest, MAX_WORDS, least)
        return run

    def each_row(batches):
        """A partition that is dealt out is too large to be held whole."""
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.Table.from_batches([batch.slice(k, 1)])

    def prefixes(length: int):
        def run(batches):
            for table in each_row(batches):
                yield _phrases(*_read_runs(table), length, length, 1)
        return run

    def deal(depth: int):
        def run(batches):
            for table in each_row(batches):
                names, high, low, counts = _read_runs(table)
                codes = _unpack(high, low)
                longer = codes[depth - 1] > 0
                if longer.any():
                    finer = _part_of([names[c[longer]] for c in codes[:depth]], 1 << 62)
                    parts = -(-table.column("total")[0].as_py() // capacity)
                    home = np.full(1, table.column("part")[0].as_py()).view(np.uint64) * np.uint64(MAX_WORDS)
                    slots = mix(np.arange(parts, dtype=np.uint64) + mix(home)).view(np.int64)
                    yield from _runs(slots[finer % parts], names, high[longer], low[longer], counts[longer])
        return run

    out, space, schema = None, scratch_path(spilled.sparkSession, "phrases"), "ids ARRAY<BIGINT>, n BIGINT"
    for depth in range(2, MAX_WORDS + 1):
        spilled.write.parquet(f"{space}/{depth}")
        spilled = spilled.sparkSession.read.parquet(f"{space}/{depth}")
        # Entries of five words that are equal merge into one, so there is nothing left to deal out at that depth.
        large = cut_lineage(spilled.groupBy(F.col("part").alias("p")).agg(F.sum("size").alias("total"))
                            .where((F.col("total") > capacity) & F.lit(depth < MAX_WORDS)))
        small = spilled.join(large, F.col("part") == F.col("p"), "left_anti").repartition("part").sortWithinPartitions("part") \
            .mapInArrow(merge(depth), schema)
        out = small if out is None else out.union(small)
        if large.isEmpty():
            break
        spilled = spilled.join(F.broadcast(large), F.col("part") == F.col("p")).drop("p")
        out = out.union(spilled.mapInArrow(prefixes(depth), schema).groupBy("ids").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        spilled = spilled.mapInArrow(deal(depth + 1), _RUN_COLUMNS)
    return out


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut, without those that only occur inside a longer frequent phrase."""
    size, wide = F.size("ids"), lambda c: F.col(c).cast("decimal(16,0)")
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("i"), F.col("n").alias("m"))
    free = phrases.join(inner, (F.col("ids") == F.col("i")) & (F.col("n") == F.col("m")), "left_anti")
    known = phrases.union(words.select(F.array("id"), "n"))
    cuts = free.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")) \
        .withColumns({"first": F.slice("ids", 1, F.col("cut")), "rest": F.slice("ids", F.col("cut") + 1, size)}) \
        .join(known.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first") \
        .join(known.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest")
    cuts = cuts.join(words.select("id", "lang"), F.col("ids")[0] == F.col("id")).join(F.broadcast(totals), "lang")
    # Decimals, as the products pass 64 bits.
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("total"), wide("l") * wide("r"))
    weakest = cuts.withColumn("score", score).groupBy("lang", "ids", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    return weakest.select("lang", "ids", "a", "w.l", "w.r", F.col("total").alias("n"), "w.score")


def find_collocations(docs: DataFrame, least: int = 100, top: int = 2000, room: int = TRIE_PHRASES,
                      capacity: int = PARTITION_PHRASES) -> DataFrame:
    """The ``top`` collocations of each language.

    Only ``text`` and ``lang`` are read; a null language is ``und``, a null text has no words. Texts, with A-Z in
    lower case, are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs. A phrase is 2 to 5
    consecutive words of a piece that occur together ``least`` times or more in the language.

    A phrase of count ``a``, cut in two parts that occur ``l`` and ``r`` times among the ``n`` words of the language,
    scores ``floor(1000 * a * n / (l * r))``; its lowest cut counts, of equal ones the first. A phrase that never
    occurs outside one longer frequent phrase is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``; equal scores are ranked by ``a``, then by the phrase. Exact but for collisions of 64-bit word hashes.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = cut_lineage(_count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()))
    words, totals = counted.where("word IS NOT NULL"), counted.where("word IS NULL").select("lang", F.col("n").alias("total"))
    size = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    # Filters grow with what they hold, and buckets with the corpus: about four words for each. Beyond the limits, rare pairs are counted too.
    sized = lambda df, key: bit_filter(df, F.col(key), bits=min(max(16, (32 * df.count()).bit_length()), 27))
    usual, bits = sized(words, "id"), min(max(_BLOCK_BITS, (size // 4).bit_length()), 34)
    pairs = sized(cut_lineage(_frequent_buckets(docs, usual, bits, least)), "bucket")
    spilled = _count_in_tries(docs, usual, pairs, bits, -(-size // (8 * capacity)) + 1, room)
    phrases = cut_lineage(_merge_runs(spilled, least, capacity))
    order = [F.desc("score"), F.desc("a")]
    # Ranks within slices first, so that no task sorts a whole language.
    best = _scored(phrases, words, totals).withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(64)))
    for group in (["lang", "slice"], ["lang"]):
        best = best.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    named = best.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id") \
        .groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
