"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations, with verified pairs.

Each vector is hashed several times. Hashes of one vector alone are dropped by a filter of fixed size before
anything is shuffled, so vectors without a neighbour are never moved. Those that share a bucket, directly
or through others, form a region, in which all pairs are compared in double precision.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import emit_rows, runs
from tidemark.llm.components import connected
from tidemark.llm.sketches import bit_filter, may_contain, repeated_hashes, rows_by_filter
from tidemark.llm.words import mix
from tidemark.session import cut_lineage

# Vectors of a region that one task compares at a time; larger regions are joined in pairs of blocks.
BLOCK = 1024
PROBES = 2


def _rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of the rows, up to scale: three times random signs and a fast Hadamard transform."""
    rows, size = x.shape
    for signs in np.random.default_rng(seed).choice(np.float32([-1, 1]), (3, size)):
        x, left = x * signs, size
        while left > 1:  # transform up to three bits of the position and move them to the front
            step = min(left, 8)
            small = np.ones((1, 1), np.float32)
            while len(small) < step:
                small = np.block([[small, small], [small, -small]])
            x = (x.reshape(-1, step) @ small).reshape(rows, -1, step).transpose(0, 2, 1).reshape(rows, size)
            left //= step
    return x


def _closest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's closest and second closest vertex of the cross-polytope, and by how much the first is closer."""
    row, away = np.arange(len(x)), np.abs(x)
    first = away.argmax(axis=1)
    most = away[row, first]
    away[row, first] = -1
    second = away.argmax(axis=1)
    return 2 * first + (x[row, first] < 0), 2 * second + (x[row, second] < 0), most - away[row, second]


def _hash(x: np.ndarray, table: int, turns: int) -> list[np.ndarray]:
    """The bucket of each row in one hash table, and its likeliest neighbouring buckets."""
    first, second, gap = (np.stack(v, axis=1) for v in zip(*(_closest(_rotate(x, table * turns + k)) for k in range(turns))))
    order, row, out = np.argsort(gap, axis=1), np.arange(len(x)), []
    for probe in range(PROBES + 1):
        vertices = first.copy()
        if probe:
            moved = order[:, probe - 1]
            vertices[row, moved] = second[row, moved]
        spot = np.full(len(x), table, np.uint64)
        for k in range(turns):
            spot = mix((spot << np.uint64(1)) + vertices[:, k].astype(np.uint64) + np.uint64(1))
        out.append(spot)
    return out


@functools.cache
def table_count(size: int, turns: int, least: float, recall: float = 0.97) -> int:
    """Hash tables in which a pair at cosine ``least`` meets at least once with a chance of ``recall``.

    The chance for one table is measured on 4,096 random pairs of that cosine, the same ones in every task.
    """
    a, b = np.random.default_rng(0).normal(size=(2, 4096, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = least * a + math.sqrt(max(0.0, 1 - least**2)) * b / np.linalg.norm(b, axis=1, keepdims=True)
    ours, theirs = (np.stack(_hash(v.astype(np.float32), 0, turns), axis=1) for v in (a, b))
    meet = min((ours[:, :, None] == theirs[:, None, :]).any(axis=(1, 2)).mean(), 0.999)
    return max(3 * turns, math.ceil(math.log(1 - recall) / math.log(1 - max(meet, 1e-3))))


def buckets(x: np.ndarray, count: int, least: float = 0.93) -> np.ndarray:
    """(rows, hashes): the bucket of each unit vector in each hash table, and its likeliest neighbouring buckets.

    A bucket is a vertex from each of several rotations; a probe moves the least certain ones to the second
    closest. The more vectors there are (``count``), the more rotations are used, so that unrelated vectors seldom meet in
    a corpus of any size, and as many tables as pairs at cosine ``least`` then need to be found.
    """
    size = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1]))).astype(np.float32)
    turns = max(2, math.ceil(math.log(1000 * count + 1) / math.log(2 * size)))
    return np.stack([spot for table in range(table_count(size, turns, least)) for spot in _hash(x, table, turns)], axis=1)


def _unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision; scaled first, so that squares neither overflow nor vanish."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair; ``parent`` points every member at the smallest of its group."""
    while len(a):
        x, y = parent[a], parent[b]
        a, b, x, y = (v[x != y] for v in (a, b, x, y))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _join_cell(table: pa.Table, element: np.dtype, least: float) -> dict:
    """For each vector of a region (or of two of its blocks) a link to its group and the number of vectors near it."""
    # A repeated row may come twice.
    table = table.take(pa.array(np.unique(table.column("key").to_numpy(), return_index=True)[1]))
    key, ids, copies, block = (table.column(n).to_numpy() for n in ("key", "id", "copies", "block"))
    x = _unit_rows(np.frombuffer(b"".join(v.as_py() for v in table.column("vector")), element).reshape(len(ids), -1))
    same_block = table.column("low")[0] == table.column("high")[0]
    count, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin in range(0, len(ids), 256):
        rows = np.arange(begin, min(begin + 256, len(ids)))
        near = x[rows] @ x.T >= least
        near[rows - begin, rows] = False
        if not same_block:
            near &= block[rows][:, None] != block
        count[rows] = near @ copies
        i, j = np.nonzero(near)
        _unite(parent, rows[i], j)
    some = np.flatnonzero(count)
    return {"key": key[some], "a": ids[some], "b": ids[parent[some]], "n": count[some]}


def near_vectors(rows: DataFrame, least: float = 0.93, block: int = BLOCK) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``least``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are not used. Vectors with a null label, or that
    are null, empty, zero or hold a null or non-finite component, are linked with nothing, as are vectors of different lengths.
    Equal vectors are compared once. A region of more than ``block`` vectors is joined in pairs of blocks, so none
    is cut short. Hashing may miss a few links; none below ``least`` is made.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id``, the smallest id reachable.
    """
    context = rows.sparkSession.sparkContext
    single = isinstance(rows.schema["embedding"].dataType.elementType, T.FloatType)
    element = np.dtype(np.float32 if single else np.float64)
    x = F.col("embedding").cast("array<float>" if single else "array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    key = F.when(F.coalesce(F.col("label").isNotNull() & finite, F.lit(False)), F.xxhash64("label", "embedding"))
    keyed = rows.select("vec_id", key.alias("key"), F.xxhash64("label", F.size("embedding")).alias("space"), x.alias("embedding"))
    valid = keyed.where("key IS NOT NULL")
    copies = cut_lineage(valid.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    count = copies.count()

    def hashed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Keys and buckets of the distinct vectors of a slice."""
        keys, first = np.unique(part.column("key").to_numpy(), return_index=True)
        part = part.take(pa.array(first))
        vectors, space = part.column("embedding"), part.column("space").to_numpy().view(np.uint64)
        width = np.diff(vectors.offsets.to_numpy())
        who, spots = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in np.unique(width).tolist():
            which = np.flatnonzero(width == size)
            found = buckets(_unit_rows(vectors.take(pa.array(which)).flatten().to_numpy().reshape(-1, size)), count, least)
            spots.append(mix(found ^ space[which][:, None]).ravel())
            who.append(np.repeat(keys[which], found.shape[1]))
        return np.concatenate(who), np.concatenate(spots)

    def meeting(words: np.ndarray) -> DataFrame:
        """(bucket, key) for the buckets that may be in a filter."""
        wanted = context.broadcast(words)

        def compute(part: pa.RecordBatch) -> dict:
            who, spots = hashed(part)
            kept = may_contain(wanted.value, spots)
            return {"bucket": spots[kept].view(np.int64), "key": who[kept]}

        return emit_rows(valid.select("key", "space", "embedding"), "bucket BIGINT, key BIGINT", compute)

    repeated = repeated_hashes(valid.select("key", "space", "embedding"), lambda part: hashed(part)[1])
    shared = cut_lineage(meeting(bit_filter(repeated, F.col("hash"))).groupBy("bucket")
                         .agg(F.max("key").alias("region"), F.min("key").alias("other")).where("region <> other").select("bucket", "region"))
    near = meeting(bit_filter(shared, F.col("bucket"))).join(shared, "bucket").select("region", "key").distinct()
    members = cut_lineage(connected(near).select(F.col("root").alias("region"), F.col("node").alias("key")).join(copies, "key"))

    # One row stands for all equal vectors, so a frequent vector is moved once.
    row = F.xxhash64("key", "id")
    stands = rows_by_filter(valid.select("key", F.col("vec_id").alias("id"), "embedding").withColumn("row", row), "row",
                            bit_filter(members.select(row.alias("row")), F.col("row")), True)
    vectors = emit_rows(stands.select("key", "id", "embedding"), "key BIGINT, id BIGINT, vector BINARY", lambda part: {
        "key": part.column("key"), "id": part.column("id"),
        "vector": [v.values.to_numpy().tobytes() for v in part.column("embedding")]})
    blocks = members.groupBy("region").agg(F.count("*").alias("size")) \
        .select("region", F.when(F.col("size") > block, F.ceil(2 * F.col("size") / block)).otherwise(1).alias("blocks"))
    cell = ["region", "low", "high"]
    cells = members.join(blocks, "region").join(vectors, ["key", "id"]) \
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "key", "id", "copies", "block", "vector")

    def join(batches):
        for table in runs(batches, cell):
            yield pa.RecordBatch.from_pydict(_join_cell(table, element, least))

    links = cut_lineage(cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(join, "key BIGINT, a BIGINT, b BIGINT, n BIGINT"))
    names = copies.join(links.groupBy("key").agg(F.sum("n").alias("n")), "key", "left") \
        .join(connected(links.select("a", "b")), F.col("id") == F.col("node"), "left") \
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return keyed.select("vec_id", "key").join(names, "key", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
