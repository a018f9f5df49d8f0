"""Language identification: a sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with the follow-the-regularised-leader update under an
elastic-net penalty, and its scores are calibrated with one temperature.
"""

from __future__ import annotations

import functools
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import append_columns, emit_rows

_BITS = 16
_ORDERS = 3
UNKNOWN = "und"


class Model(NamedTuple):
    """``weights`` holds a row per n-gram bucket (IDF included) and a column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for anything that is no letter."""
    low = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(0x110000))
    return np.fromiter((ord(c[0]) for c in low), np.uint32, 0x110000)


def _grams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Row starts, a bucket per position for each n-gram length, and the positions that hold a letter.

    Rows are parted by a blank; runs of other characters between words stay as they are long.
    """
    texts = [" " + (t or "") + " " for t in texts.to_pylist()]
    starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)]
    letter = codes != 0
    mixed, buckets = np.zeros(len(codes), np.uint32), []
    for order in range(_ORDERS):
        mixed = mixed * np.uint32(0x9E3779B1) + np.concatenate((codes[order:], np.zeros(min(order, len(codes)), np.uint32)))
        folded = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)
        buckets.append((folded >> np.uint32(32 - _BITS)).astype(np.uint16))
    return starts, buckets, letter


def _counts(texts: pa.Array):
    """Per text, its n-gram buckets and how often each occurs among the positions that hold a letter."""
    starts, buckets, letter = _grams(texts)
    for begin, end in zip(starts[:-1], starts[1:]):
        at = letter[begin:end]
        count = sum(np.bincount(b[begin:end][at], minlength=1 << _BITS) for b in buckets)
        ids = np.flatnonzero(count)
        yield ids, count[ids]


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows, and the number of rows with each n-gram bucket, over all of ``docs``."""
    def compute(part: pa.RecordBatch) -> dict:
        seen = np.zeros(1 << _BITS, np.int64)
        for ids, _ in _counts(part.column("text")):
            seen[ids] += 1
        used = np.flatnonzero(seen)
        return {"bucket": np.append(used, -1), "n": np.append(seen[used], part.num_rows)}

    rows = emit_rows(docs.select("text"), "bucket INT, n BIGINT", compute).groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros((1 << _BITS) + 1, np.int64)
    for bucket, n in rows.collect():  # at most one row a bucket
        found[bucket] = n
    return int(found[-1]), found[:-1]


def _train(examples: list[tuple], languages: list[str], rate: float, l1: float, l2: float, epochs: int,
           seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader, per coordinate, over the examples in a seeded order."""
    size = 1 << _BITS
    z, n = np.zeros((size + 1, len(languages))), np.zeros((size + 1, len(languages)))

    def weights(rows):
        zr, step = z[rows], (1.0 + np.sqrt(n[rows])) / rate + l2
        return np.where(np.abs(zr) > l1, -(zr - np.sign(zr) * l1) / step, 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            rows, values, label = examples[k]
            w = weights(rows)
            p = np.exp((s := values @ w) - s.max())
            p /= p.sum()
            p[label] -= 1.0
            slope = values[:, None] * p
            z[rows] += slope - (np.sqrt(n[rows] + slope**2) - np.sqrt(n[rows])) / rate * w
            n[rows] += slope**2
    full = weights(np.arange(size + 1))
    return full[:-1], full[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are most likely."""
    def loss(t: float) -> float:
        s = logits / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]))

    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


def fit_languages(docs: DataFrame, max_per_language: int = 1500, rate: float = 20.0, l1: float = 1e-4,
                  l2: float = 1e-4, epochs: int = 3, seed: int = 7) -> Model:
    """Train on ``text`` and non-null ``lang`` of ``docs``.

    IDF covers every labelled row. The regression is fitted in one task on at most
    ``max_per_language`` rows of each language, the first in a seeded hash order; a fifth of them is kept
    back to calibrate the temperature. Without labelled rows the model knows no language.
    """
    docs = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    total, seen = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + seen)) + 1
    # First within slices of a language, so that no task orders all rows of a frequent one.
    picked = docs.select("doc_id", "lang").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(256)))
    for keys in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        picked = picked.withColumn("at", F.row_number().over(order)).where(F.col("at") <= max_per_language)
    sample = docs.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")

    def features(part: pa.RecordBatch) -> dict:
        pairs = [(ids, count / count.sum() * idf[ids]) for ids, count in _counts(part.column("text"))]
        return {"doc_id": part.column("doc_id").cast(pa.string()), "lang": part.column("lang"),
                "ids": [p[0] for p in pairs], "vals": [p[1] for p in pairs]}

    def fit(batches):
        rows = [r for b in batches for r in b.to_pylist() if r["ids"]]
        rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
        languages = sorted({r["lang"] for r in rows})
        data = [(np.append(r["ids"], 1 << _BITS).astype(np.int64), np.append(r["vals"], 1.0), languages.index(r["lang"]))
                for r in rows]
        kept = np.random.default_rng(seed).random(len(data)) < 0.2
        weights, bias = _train([d for d, k in zip(data, kept) if not k], languages, rate, l1, l2, epochs, seed)
        logits = [d[1][:-1] @ weights[d[0][:-1]] + bias for d, k in zip(data, kept) if k]
        t = _temperature(np.array(logits), np.array([d[2] for d, k in zip(data, kept) if k], np.int64))
        model = Model(languages, (weights * idf[:, None]).astype(np.float32), bias, float(t))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(tuple(model))], pa.binary())})

    rows = emit_rows(sample, "doc_id STRING, lang STRING, ids ARRAY<INT>, vals ARRAY<DOUBLE>", features)
    return Model(*pickle.loads(rows.repartition(1).mapInArrow(fit, "model BINARY").first()[0]))


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its calibrated probability; only ``text`` is read.

    A null text, or one without a letter, is ``und`` with score 0, as is every text for a
    model without languages. Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(part: pa.RecordBatch) -> dict:
        languages, weights, bias, temperature = shared.value
        starts, buckets, letter = _grams(part.column("text"))
        letters = np.add.reduceat(letter, starts[:-1], dtype=np.int64)
        known = (letters > 0) & (len(languages) > 0)
        if not known.any():
            return {"lang_pred": [UNKNOWN] * len(known), "score": np.zeros(len(known))}
        logits = np.empty((len(known), len(languages)))
        for k in range(len(languages)):
            column = np.ascontiguousarray(weights[:, k])
            sums = sum(column[b] for b in buckets) * letter
            logits[:, k] = np.add.reduceat(sums, starts[:-1], dtype=np.float64)
        logits = (logits / np.maximum(_ORDERS * letters, 1)[:, None] + bias) / temperature
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        best = p.argmax(axis=1)
        return {"lang_pred": [languages[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                "score": np.where(known, p.max(axis=1) / p.sum(axis=1), 0.0)}

    return append_columns(docs, "lang_pred STRING, score DOUBLE", compute)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by a checksum of their id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
