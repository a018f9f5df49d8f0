"""Align the tokens of two tokenizers over a corpus, and count which tokens of one meet which of the other.

Equal texts are shuffled together by their full text, so each distinct text is encoded and aligned once and its
pair counts are weighted by its number of copies. The measures of a text then return to every document that has it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import emit_rows, slices
from tidemark.session import scratch_path

# How a byte-level BPE vocabulary splits a text before it merges bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of token ids is kept in 32 bits, 16 for each vocabulary.
_ID_BITS = 16
# Pairs whose corpus counts every task holds at once: 17 bytes each.
PAIRS_PER_PASS = 4_000_000
_HELD_PAIRS = 4_000_000
_SEPARATORS = ",|;"
# tiktoken's pattern engine runs out of stack in runs of white space ten times as long.
_LONG_SPACE = 100_000


class Tokenizers(NamedTuple):
    """Two encoders, and for each the bytes of every token."""

    encode_a: object
    encode_b: object
    bytes_a: pa.Array
    bytes_b: pa.Array
    ids_as_text: pa.Array  # the decimal of every id with each of the separators


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _slow_encoder(path: str):
    """The same tokens as from tiktoken, at a third of its speed."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    return encoder


@lru_cache(maxsize=2)
def load_tokenizers(path_a: str, path_b: str) -> Tokenizers:
    """A byte-level BPE vocabulary in JSON, whose ids follow the order of its merges, and a sentence-piece model."""
    import sentencepiece
    import tiktoken

    with open(path_a, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described["added_tokens"]}
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in entry): k for entry, k in described["model"]["vocab"].items() if entry not in special}
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for entry, k in ranks.items():
        bytes_a[k] = entry
    model = sentencepiece.SentencePieceProcessor(model_file=path_b)
    pieces = [(k, model.id_to_piece(k)) for k in range(model.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
    if max(len(bytes_a), len(bytes_b)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary has more than {1 << _ID_BITS} tokens")
    ids = [f"{k}{s}".encode() for k in range(max(len(bytes_a), len(bytes_b))) for s in _SEPARATORS]
    encoding = tiktoken.Encoding("a", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_a(text: str) -> list[int]:
        if len(text) > _LONG_SPACE and any(m.end() - m.start() > _LONG_SPACE for m in re.finditer(r"\s{2,}", text)):
            return _slow_encoder(path_a).encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return Tokenizers(encode_a, lambda text: model.encode(text, num_threads=1),
                      *[pa.array(x, pa.large_binary()) for x in (bytes_a, bytes_b, ids)])


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """Where each entry begins (and the last ends) in the entries put together, and those bytes."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(ids) + 1]
    return offsets, memoryview(taken.buffers()[2] or b"").cast("B")


class Aligned(NamedTuple):
    """Tokens and links of several texts; each array of bounds has one entry more than there are texts."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_bounds: np.ndarray
    pairs: np.ndarray  # B id, A id of every link, in the order of the text
    groups_sha256: list[str]


def _encoded(texts: list[str], encode, table: pa.Array, spaced: list[bytes], lead: str):
    """Ids of all texts, the first of each text, and which texts the tokens spell exactly."""
    ids = [np.array(encode(lead + t), np.int64) for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
    ids = np.concatenate(ids)
    at, body = _joined(table, ids)
    return ids, bounds, np.array([body[at[i]:at[j]] == s for i, j, s in zip(bounds[:-1], bounds[1:], spaced)])


def align(texts: list[str], tools: Tokenizers) -> Aligned:
    """Tokens of every text with a space before it; a text that either tokenizer does not spell exactly, or an empty one, has none."""
    spaced = [b" " + t.encode() for t in texts]
    a, rows_a, right_a = _encoded(texts, tools.encode_a, tools.bytes_a, spaced, " ")
    b, rows_b, right_b = _encoded(texts, tools.encode_b, tools.bytes_b, spaced, "")
    used = right_a & right_b & (np.array([len(s) for s in spaced]) > 1)
    n_a, n_b = np.diff(rows_a) * used, np.diff(rows_b) * used
    a, b = a[np.repeat(used, np.diff(rows_a))], b[np.repeat(used, np.diff(rows_b))]
    size = np.array([len(s) for s in spaced]) * used
    # Bit 1 of a byte position: a token of A ends there; bit 2: one of B does.
    ends = np.zeros(int(size.sum()) + 1, np.uint8)
    for ids, table, bit in ((a, tools.bytes_a, 1), (b, tools.bytes_b, 2)):
        lengths = np.diff(np.frombuffer(table.buffers()[1], np.int64)[:len(table) + 1])
        ends[np.cumsum(lengths[ids])] |= bit
    cuts = np.flatnonzero(ends)
    kind = ends[cuts]
    # Between two cuts lie one token of A and one of B, and no other cut has the same two.
    done_a, done_b = np.cumsum(kind & 1, dtype=np.int64), np.cumsum(kind >> 1, dtype=np.int64)
    pairs = b[done_b - (kind >> 1)] << _ID_BITS | a[done_a - (kind & 1)]
    shared = np.flatnonzero(kind == 3)
    bounds = np.concatenate(([0], np.cumsum(size)))
    return Aligned(n_a, n_b, np.diff(np.searchsorted(cuts[shared], bounds, side="right")),
                   np.searchsorted(cuts, bounds, side="right"), pairs.astype(np.uint32),
                   _group_digests(a, b, done_a[shared], done_b[shared], n_a + n_b, tools))


def _group_digests(a, b, after_a, after_b, sizes, tools: Tokenizers) -> list[str]:
    """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; ``after_a`` and ``after_b`` count the tokens up to each group's end."""
    groups = np.arange(len(after_a))
    group_a = np.repeat(groups, np.diff(after_a, prepend=0))
    group_b = np.repeat(groups, np.diff(after_b, prepend=0))
    entries = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[after_a - 1], last_b[after_b - 1] = 1, 2
    entries[np.arange(len(a)) + np.append(0, after_b)[group_a]] = len(_SEPARATORS) * a + last_a
    entries[np.arange(len(b)) + after_a[group_b]] = len(_SEPARATORS) * b + last_b
    at, body = _joined(tools.ids_as_text, entries)
    ends = at[np.cumsum(np.append(0, sizes))]
    return [hashlib.sha256(body[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _pack(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs as steps, and their counts, compressed."""
    steps = np.diff(pairs, prepend=np.uint32(0)).astype(np.uint32)
    body = np.concatenate((steps.view(np.uint8).reshape(-1, 4).T.ravel(), counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.ravel()))
    return len(body).to_bytes(8, "little") + pa.compress(body.tobytes(), codec="zstd", asbytes=True)


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and counts of all rows, and the number of pairs of each row."""
    pairs, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    for value in column:
        held = value.as_buffer()
        size = int.from_bytes(held[:8].to_pybytes(), "little")
        body = np.frombuffer(pa.decompress(held[8:], decompressed_size=size, codec="zstd"), np.uint8).reshape(2, 4, -1)
        pairs.append(np.cumsum(np.ascontiguousarray(body[0].T).view(np.uint32).ravel(), dtype=np.uint32))
        counts.append(np.ascontiguousarray(body[1].T).view(np.uint32).ravel())
    return np.concatenate(pairs), np.concatenate(counts), np.array([len(p) for p in pairs[1:]], np.int64)


def _align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Measures and packed pair counts of each distinct text."""
    def compute(part: pa.RecordBatch) -> dict:
        found = align(part.column("text").to_pylist(), load_tokenizers(path_a, path_b))
        links = np.diff(found.link_bounds)
        keyed = np.repeat(np.arange(len(links), dtype=np.uint64) << np.uint64(32), links) | found.pairs
        keyed, counts = np.unique(keyed, return_counts=True)
        at = np.searchsorted(keyed, np.arange(len(links) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        pairs = keyed.astype(np.uint32)
        return {"digest": part.column("digest"), "copies": part.column("copies"), "n_a": found.n_a, "n_b": found.n_b,
                "n_groups": found.n_groups, "n_links": links, "groups_sha256": found.groups_sha256,
                "pairs": [_pack(pairs[i:j], counts[i:j]) for i, j in zip(at[:-1], at[1:])]}

    return emit_rows(texts, "digest STRING, copies BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, "
                            "groups_sha256 STRING, pairs BINARY", compute)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint32(1)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the links of the whole corpus that have it; each task adds up its texts before the shuffle."""
    def add(batches):
        keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        waiting, size = [], 0
        for part in slices(batches):
            pairs, times, sizes = _unpack(part.column("pairs"))
            waiting.append((pairs, times * np.repeat(part.column("copies").to_numpy(), sizes)))
            size += len(pairs)
            if size >= _HELD_PAIRS:
                keys, counts = _summed(np.concatenate([keys] + [w[0] for w in waiting]), np.concatenate([counts] + [w[1] for w in waiting]))
                waiting, size = [], 0
        keys, counts = _summed(np.concatenate([keys] + [w[0] for w in waiting]), np.concatenate([counts] + [w[1] for w in waiting]))
        yield pa.RecordBatch.from_pydict({"pair": keys.astype(np.int64), "n": counts})

    return aligned.select("copies", "pairs").mapInArrow(add, "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n"))


def _count_measures(aligned: DataFrame, counts: DataFrame, pairs_per_pass: int) -> DataFrame:
    """``digest``, ``n_best`` and ``count_sum`` of each text, from passes over the B ids with equal remainders.

    A pass sends the counts of its B ids to all tasks. There are as many passes as keep that below ``pairs_per_pass`` on average.
    """
    context, passes, out = aligned.sparkSession.sparkContext, max(1, -(-counts.count() // pairs_per_pass)), None
    for turn in range(passes):
        table = counts.where(F.shiftright("pair", _ID_BITS) % passes == turn).sort("pair").toArrow()
        keys, n = table.column("pair").to_numpy().astype(np.uint32), table.column("n").to_numpy()
        owner = keys >> np.uint32(_ID_BITS)
        first = np.flatnonzero(np.diff(owner, prepend=owner[:1] ^ np.uint32(1)))
        most = np.maximum.reduceat(n, first) if len(first) else n
        best = n == np.repeat(most, np.diff(np.append(first, len(n))))
        shared = context.broadcast((keys, n, best))

        def measure(part: pa.RecordBatch, shared=shared, turn=turn) -> dict:
            keys, n, best = shared.value
            pairs, times, sizes = _unpack(part.column("pairs"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            mine = (pairs >> np.uint32(_ID_BITS)) % np.uint32(passes) == turn
            at, row, times = np.searchsorted(keys, pairs[mine]), row[mine], times[mine].astype(np.int64)
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], row, times * best[at])
            np.add.at(sums[1], row, times * n[at])
            return {"digest": part.column("digest"), "n_best": sums[0], "count_sum": sums[1]}

        more = emit_rows(aligned.select("digest", "pairs"), "digest STRING, n_best BIGINT, count_sum BIGINT", measure)
        out = more if out is None else out.union(more)
    return out.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, folder: str | None = None, name_a: str = "byte_bpe_50k.json",
                     name_b: str = "piece_bpe_32k.model", pairs_per_pass: int = PAIRS_PER_PASS) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut each text, and the corpus counts of their token pairs.

    ``folder`` holds the vocabulary files on every machine; by default the variable TOKENIZER_DIR names it. Only
    ``doc_id`` and ``text`` are read. Both tokenizers see the text with one space before it and take the names of
    special tokens for plain text.

    Returns two tables. The first has a row for each row of ``docs``: ``doc_id``; ``n_a`` and ``n_b``, the tokens;
    ``n_groups``, the shortest runs of bytes that begin and end at token ends of both; ``n_links``, the pairs of an A
    and a B token that share a byte; ``n_best``, the links whose pair is the most frequent of its B token in the corpus,
    ties included; ``count_sum``, the corpus counts of all links added up; and ``groups_sha256``. A text that is null
    or empty, or that a tokenizer changes, has zeros and an empty digest. The second has ``b``, ``a`` and ``n``, a row
    for each pair of token ids that is linked anywhere.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    path = scratch_path(docs.sparkSession, "alignment")
    _align_texts(texts, f"{folder}/{name_a}", f"{folder}/{name_b}").write.parquet(f"{path}/texts")
    aligned = docs.sparkSession.read.parquet(f"{path}/texts")
    _pair_counts(aligned).write.parquet(f"{path}/pairs")
    counts = docs.sparkSession.read.parquet(f"{path}/pairs")
    measures = aligned.drop("copies", "pairs").join(_count_measures(aligned, counts, pairs_per_pass), "digest")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    rows = docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest", "left") \
        .select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    ids = F.shiftright("pair", _ID_BITS).alias("b"), F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1)).alias("a")
    return rows, counts.select(*ids, "n")
