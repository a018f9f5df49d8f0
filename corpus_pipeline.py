"""Prepare a training corpus in five stages: language, near copies, benchmark text, secrets, source mix."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmarks, languages, mixing, secrets, similar_texts
from tidemark.llm.queries import SOURCE_WEIGHTS
from tidemark.llm.sketches import without_ids
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

# A document whose best language is less certain than this is rejected; one in four is a blind guess.
MIN_LANGUAGE_SCORE = 0.4
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeps_other_columns(stage: Callable) -> Callable:
    """Carry further columns through a stage under names that it does not use itself, such as ``score``."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"_other_{k}" for k, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        new = {c: f"{c}_by_stage" for c in done.columns if c in aside}
        return done.withColumnsRenamed(new).withColumnsRenamed({held: c for c, held in aside.items()})

    return run_stage


@keeps_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language of the labels is recognised."""
    model = languages.fit_languages(docs.where(~languages.held_out(F.col("doc_id"))))
    return languages.predict_languages(docs, model) \
        .where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


@keeps_other_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similar_texts.join_similar(docs)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


@keeps_other_columns
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or several shorter texts of one item."""
    return benchmarks.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


@keeps_other_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential by a mark; documents without one stay as they are.

    Widely copied examples are replaced too, and so is prose of the same form, such as "secret: always". Many owners
    do not prove that a credential is harmless, as a leaked one is copied as well, and a lost word costs less than a secret kept.
    """
    found = secrets.find_secrets(docs).where(F.size("spans") > 0).distinct() \
        .select(F.col("doc_id").alias("d"), "text_hash", "spans")
    marked = docs.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), F.col("spans")))
    return marked.withColumn("text", text) \
        .withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


@keeps_other_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the source mix takes, with ``taken``, the words to take from each, repeats counted.

    Where the documents have a column of that name already, the new one is ``taken_by_stage``.
    """
    # Documents without an id are told apart by their source and size; of those equal in both, each gets the most taken from one.
    taken = mixing.mix_sources(docs, SOURCE_WEIGHTS).withColumn("size", F.when(F.col("doc_id").isNull(), F.col("size"))) \
        .groupBy(F.col("doc_id").alias("d"), F.when(F.col("doc_id").isNull(), F.col("source")).alias("s"), F.col("size").alias("n")) \
        .agg(F.max("taken").alias("taken")).where("taken > 0")
    size, source = (F.when(F.col("doc_id").isNull(), c) for c in (mixing.word_count(F.col("text")), F.col("source")))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & source.eqNullSafe(F.col("s")) & size.eqNullSafe(F.col("n"))) \
        .select(*docs.columns, "taken")


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scans", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each is written to the shared scratch folder and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
