"""Exact Jaccard self-join of texts as sets of word shingles, in the metric space of the Jaccard distance.

1. Every set is reduced to the few of its rarest shingles of which a similar set must share one.
   Sets sharing such a shingle elect a pivot: the member with the most common content, so copies
   edited in different places gather around their original.
2. Sets connected through pivots form a region, so each set is in one. Those within the distance limit of the pivot are linked
   through it and need no comparison with each other.
3. The triangle inequality bounds the rest: only members whose distances to the pivot differ by at
   most the limit are compared, those nearest to the pivot first. Once two groups are linked, their members are not compared.
4. A region too large for one task is first taken apart into the groups of its pivots. A group that is
   still too large is cut into two Voronoi cells, the sets near its pivot and those far from it; sets
   near the boundary are in both. Cells are joined in the same way, recursively. In what then is
   still too large, blocks of sets not linked to the pivot are joined with blocks of all sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import append_columns, emit_rows, runs
from tidemark.llm.components import connected
from tidemark.llm.sketches import bit_filter, frequent_form, may_contain, repeated_hashes
from tidemark.llm.words import SPACES, byte_table, find_words, mix, shingle_sets, window_hashes
from tidemark.session import cut_lineage

# Shingles of all members of a region that one task compares: 8 MB of hashes.
REGION_SHINGLES = 1_000_000
MAX_DEPTH = 2
# Shingles that occur so often, as in licences and other set phrases, are the last by which texts are brought together.
FREQUENT = 32


def _sets(part: pa.RecordBatch, length: int):
    return shingle_sets(find_words(part.column("text"), byte_table(SPACES, lower=True)), length)


def repeated_shingles(docs: DataFrame, length: int) -> np.ndarray:
    """A filter of the shingles that occur more than once, and of the frequent ones, exact copies of a text aside.

    It has about a bit for each word up to 2^29, as more and more shingles repeat in a larger corpus.
    """
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    copies = docs.select("doc_id", F.xxhash64("text").alias("t")).withColumn("k", F.xxhash64("doc_id"))
    copies = copies.join(copies.groupBy("t").agg(F.min("k").alias("first"), F.count("*").alias("n")).where("n > 1"), "t") \
        .where("k <> first").select("k")
    further = docs.sparkSession.sparkContext.broadcast(bit_filter(copies, F.col("k"), min(max(16, (16 * count).bit_length()), 27)))

    def hashes(part: pa.RecordBatch) -> np.ndarray:
        once = ~may_contain(further.value, part.column("k").to_numpy().view(np.uint64))
        texts = part.column("text").filter(pa.array(once))
        return window_hashes(find_words(texts, byte_table(SPACES, lower=True)).hashes, length)

    blocks = 1 << min(max(8, (size >> 22).bit_length()), 16)
    found = repeated_hashes(docs.select("text", F.xxhash64("doc_id").alias("k")), hashes, blocks, frequent=FREQUENT)
    return bit_filter(found, F.col("hash"), min(max(16, size.bit_length() - 3), 29))


def _ranked(shingles: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, int]:
    """Shingles as keys that sort those of a single text first and frequent ones last, and the set's id.

    The id starts with the share of repeated shingles, so the largest id of a group is its pivot.
    """
    common = may_contain(repeated, shingles).astype(np.uint64)
    with np.errstate(over="ignore"):
        body = mix(np.array([np.sum(mix(shingles)), np.bitwise_xor.reduce(shingles)], np.uint64))
        body = int(mix(body[:1] + body[1:] * np.uint64(3))[0]) >> 8
    level = common + common * may_contain(repeated, frequent_form(shingles))
    return level << np.uint64(56) | shingles >> np.uint64(8), int(127 * common.mean()) << 56 | body


def _prefix_rows(docs: DataFrame, repeated, length: int, percent: int, only=None) -> DataFrame:
    """(key, id) for the rarest shingles of each set; one of them is shared by any set that is similar enough."""
    def compute(part: pa.RecordBatch) -> dict:
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in _sets(part, length):
            if len(s):
                key, name = _ranked(s, repeated.value)
                key = np.sort(key)[:len(s) + 1 + (-percent * len(s)) // 100]
                key = key[np.searchsorted(key, np.uint64(1) << np.uint64(56)):]  # no other set has the shingles of a single text
                if only is not None:
                    key = key[may_contain(only.value, key)]
                keys.append(key)
                ids.append(np.full(len(key), name))
        return {"key": np.concatenate(keys).view(np.int64), "id": np.concatenate(ids)}

    return emit_rows(docs.select("text"), "key BIGINT, id BIGINT", compute)


class _Region:
    """The sets of one region with their shingles as small integers, for fast overlaps of one with others.

    Shingles of a single text are in no overlap, so sets come without them, but with their whole sizes.
    """

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        known, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(known), np.int32)

    def overlaps(self, k: int, others: np.ndarray | None = None) -> np.ndarray:
        """Shingles that set ``k`` has in common with each of ``others``, or of all."""
        own = self.flat[self.starts[k]:self.starts[k + 1]]
        self.mark[own] = 1
        if others is None:
            flat, starts = self.flat, self.starts
        else:
            flat = np.concatenate([self.flat[i:j] for i, j in zip(self.starts[others].tolist(), self.starts[others + 1].tolist())])
            starts = np.concatenate(([0], np.cumsum(self.starts[others + 1] - self.starts[others])))
        sums = np.concatenate(([0], np.cumsum(self.mark[flat])))
        self.mark[own] = 0
        return sums[starts[1:]] - sums[starts[:-1]]

    def similar(self, k: int, common: np.ndarray, percent: int, others: np.ndarray | slice = slice(None)) -> np.ndarray:
        return 100 * common >= percent * (self.sizes[others] + self.sizes[k] - common)


def _join_region(region: _Region, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar in a region, at most one a member."""
    ids, limit = region.ids, 1 - percent / 100 + 1e-9
    pivot = int(np.argmax(ids))
    common = region.overlaps(pivot)
    away = 1 - common / (region.sizes + region.sizes[pivot] - common)
    group = np.where(region.similar(pivot, common, percent), pivot, np.arange(len(ids)))
    todo = group != pivot
    rest = np.flatnonzero(todo)
    free = ~todo  # members of the pivot's group are only compared from the other side
    order = np.argsort(away, kind="stable")
    for k in rest.tolist():
        todo[k] = False
        near = (np.abs(away - away[k]) <= limit) & (group != group[k]) & (free | todo) \
            & (100 * np.minimum(region.sizes, region.sizes[k]) >= percent * np.maximum(region.sizes, region.sizes[k]))
        near, step = order[near[order]], 16
        while len(near):
            some, near, step = near[:step], near[step:], 2 * step
            for other in np.unique(group[some[region.similar(k, region.overlaps(k, some), percent, some)]]).tolist():
                group[group == other] = group[k]
            near = near[group[near] != group[k]]
    first = {}
    return [(int(ids[k]), int(ids[first.setdefault(g, k)])) for k, g in enumerate(group.tolist()) if first.setdefault(g, k) != k]


def _packed(shingles: np.ndarray) -> bytes:
    """Six bytes of each hash: enough to tell the shingles of one region apart."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _region(table: pa.Table) -> _Region:
    """The rows of one region with the columns id, width and shingles."""
    sets = []
    for x in table.column("shingles"):
        body = np.zeros((len(x.as_buffer()) // 6, 8), np.uint8)
        body[:, 2:] = np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 6)
        sets.append(body.view(np.uint64)[:, 0])
    return _Region(table.column("id").to_numpy(), sets, table.column("width").to_numpy())


def _join_all(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links inside each region (or pair of blocks), each held whole by one task."""
    def join(batches):
        for table in runs(batches, keys):
            links = _join_region(_region(table), percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in links], pa.int64()),
                                              "b": pa.array([x[1] for x in links], pa.int64())})

    return members.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(join, "a BIGINT, b BIGINT")


def _cells(members: DataFrame, sets: DataFrame, sizes: DataFrame, percent: int, capacity: int,
           depth: int) -> DataFrame:
    """Cut regions into Voronoi cells: (cell, id, away, pivot, linked), a row for each cell that a member belongs to.

    Members are dealt out in parts of ``capacity`` shingles, each with a copy of the region's pivot.
    """
    limit = 1 - percent / 100 + 1e-9
    parts = members.join(sizes.select(F.col("region").alias("r"), F.ceil(F.col("size") / capacity).alias("parts")),
                         F.col("region") == F.col("r")).drop("r")
    order = F.col("id") if depth == 0 else F.xxhash64("id", F.lit(depth))
    first = Window.partitionBy("region").orderBy(order.desc())
    pivots = parts.withColumn("place", F.row_number().over(first)).where(F.col("place") == 1) \
        .select("region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                F.lit(0).alias("role"), "id")
    dealt = parts.select("region", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), F.lit(1).alias("role"), "id")

    def assign(batches):
        for table in runs(batches, ["region", "part"]):
            ids, role = table.column("id").to_numpy(), table.column("role").to_numpy()
            region = _region(table)
            heads = np.flatnonzero(role == 0)
            common = np.stack([region.overlaps(k) for k in heads])
            away = 1 - common / (region.sizes + region.sizes[heads][:, None] - common)
            linked = np.stack([region.similar(k, c, percent) for k, c in zip(heads, common)])
            # Of a similar pair, the set closer to any pivot has the other in that pivot's cell, unless both
            # are so far from all pivots that they share the last cell.
            least = away.min(axis=0)
            inside = np.vstack(((away <= least + limit) & (away < 1), least >= 1 - limit)) & (role == 1)
            which, who = np.nonzero(inside)
            home = table.column("region").to_numpy()[:1].view(np.uint64)
            heads = np.append(ids[heads], 0)
            cell = mix(home ^ mix(heads.view(np.uint64) + np.uint64(1))).view(np.int64)
            away, linked = np.vstack((away, np.ones(len(ids)))), np.vstack((linked, np.zeros(len(ids), bool)))
            yield pa.RecordBatch.from_pydict({"region": cell[which], "id": ids[who], "away": away[which, who],
                                              "pivot": heads[which], "linked": linked[which, who]})

    return pivots.union(dealt).join(sets, "id").select("region", "part", "role", "id", "width", "shingles") \
        .repartition("region", "part").sortWithinPartitions("region", "part", "role", "id") \
        .mapInArrow(assign, "region BIGINT, id BIGINT, away DOUBLE, pivot BIGINT, linked BOOLEAN")


def _join_regions(members: DataFrame, sets: DataFrame, width: DataFrame, percent: int, capacity: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each region.

    ``members`` has region and id, ``sets`` id, width (the number of shingles) and shingles, ``width`` only the first two.
    """
    limit, links, leaves = 1 - percent / 100 + 1e-9, [], []
    members = members.withColumn("outer", F.lit(True))
    for depth in range(MAX_DEPTH + 1):
        sizes = cut_lineage(members.join(width, "id").groupBy("region").agg(
            F.sum("width").alias("size"), F.sum(F.when(F.col("outer"), F.col("width"))).alias("outer_size")).where(F.col("size") > capacity))
        if sizes.isEmpty():
            break
        leaves.append(members.join(sizes, "region", "left_anti"))
        large = members.join(sizes, "region")
        if depth == MAX_DEPTH:
            blocks = lambda size: F.ceil(2 * F.col(size) / capacity)
            place = lambda size: F.pmod(F.xxhash64("id"), blocks(size))
            every = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), blocks(size) - 1))
            pairs = large.where("outer").select("region", "id", place("outer_size").alias("x"), every("size").alias("y")) \
                .union(large.select("region", "id", every("outer_size"), place("size"))).distinct()
            links.append(_join_all(pairs.join(sets, "id"), ["region", "x", "y"], percent))
            members = None
            break
        cells = cut_lineage(_cells(large.select("region", "id"), sets, sizes, percent, capacity, depth))
        links.append(cells.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        # A cell whose members are all linked to its pivot is done, however many they are.
        rest = cells.where(~F.col("linked")).groupBy("region").agg(F.min("away").alias("least"))
        members = cells.join(rest, "region").where(F.col("away") >= F.col("least") - limit) \
            .select("region", "id", (~F.col("linked")).alias("outer"))
    leaves += [members] if members is not None else []
    small = leaves[0]
    for more in leaves[1:]:
        small = small.union(more)
    out = _join_all(small.select("region", "id").join(sets, "id"), ["region"], percent)
    for more in links:
        out = out.union(more)
    return out


def join_similar(docs: DataFrame, length: int = 5, percent: int = 80, capacity: int = REGION_SHINGLES) -> DataFrame:
    """Group texts whose sets of ``length``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space, A-Z in lower case. A shorter text is one
    shingle; a null text or one without words has none and is linked with nothing.
    Only ``doc_id`` and ``text`` are read; a repeated id counts as one document with several texts.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links. The join is exact
    but for collisions of the 64-bit shingle hashes. Equal sets are compared once, so copies cost no pairs.
    """
    # Filters of documents and ids grow with them.
    context, bits = docs.sparkSession.sparkContext, lambda count: min(max(16, (16 * count).bit_length()), 27)
    repeated = context.broadcast(repeated_shingles(docs, length))
    shared = cut_lineage(_prefix_rows(docs, repeated, length, percent).groupBy("key")
                         .agg(F.max("id").alias("region"), F.min("id").alias("other")).where("region <> other")
                         .select("key", "region"))
    only = context.broadcast(bit_filter(shared, F.col("key"), bits(shared.count())))
    near = cut_lineage(_prefix_rows(docs, repeated, length, percent, only).join(shared, "key").select("region", "id").distinct())
    members = cut_lineage(connected(near).select(F.col("root").alias("region"), F.col("node").alias("id")))
    wanted = context.broadcast(bit_filter(members, F.col("id"), bits(members.count())))

    def profile(part: pa.RecordBatch) -> dict:
        sets = list(_sets(part, length))
        ids = np.array([_ranked(s, repeated.value)[1] if len(s) else 0 for s in sets], np.int64)
        used = may_contain(wanted.value, ids.view(np.uint64))
        return {"n_shingles": [len(s) for s in sets], "set_id": [i if len(s) else None for i, s in zip(ids.tolist(), sets)],
                "shingles": [_packed(s[may_contain(repeated.value, s)]) if u and len(s) else None for u, s in zip(used, sets)]}

    rows = cut_lineage(append_columns(docs.select("doc_id", "text"), "n_shingles BIGINT, set_id BIGINT, shingles BINARY",
                                      profile, drop=("text",)))
    sets = rows.where("shingles IS NOT NULL").select(F.col("set_id").alias("id"), F.col("n_shingles").alias("width"), "shingles").dropDuplicates(["id"])
    width = rows.where("shingles IS NOT NULL").select(F.col("set_id").alias("id"), F.col("n_shingles").alias("width")).distinct()
    sizes = members.join(width, "id").groupBy("region").agg(F.sum("width").alias("size"))
    large = members.join(sizes.where(F.col("size") > capacity), "region", "left_semi")
    members = members.join(sizes.where(F.col("size") <= capacity), "region", "left_semi") \
        .union(near.join(large.select("id"), "id", "left_semi").select("region", "id"))
    roots = connected(_join_regions(cut_lineage(members), sets, width, percent, capacity))
    rows = rows.select("doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
