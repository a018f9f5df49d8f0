"""Named jobs over the corpus tables; each takes (spark, base), the folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmarks, languages, main_text, mixing, passages, phrases, pseudonyms, secrets, similar_texts, token_alignment, vectors, web_archive
from tidemark.session import cut_lineage, scratch_path
from tidemark.sources.tables import read_table

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
# The session setting that holds the key of pseudonyms; Spark hides settings of this name in its logs.
PSEUDONYM_KEY = "spark.tidemark.pseudonym.secret"


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, base, "documents")
    model = languages.fit_languages(docs.where(~languages.held_out(F.col("doc_id"))))
    return languages.predict_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that lie inside a 10-word window of a benchmark item, and the items found."""
    marked = benchmarks.mark_benchmark_text(read_table(spark, base, "documents").select("doc_id", "text"),
                                            read_table(spark, base, "benchmark"))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         (F.size("hit_words") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credential spans of each document, and how many of them look live or widely copied."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base_spans = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in secrets.BASE_KINDS],
                        F.sha2(secrets.describe(base_spans), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
                        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_copied"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, at most three epochs of a source."""
    return mixing.mix_sources(read_table(spark, base, "documents"), SOURCE_WEIGHTS) \
        .select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 5-word shingles, directly or through others."""
    return similar_texts.join_similar(read_table(spark, base, "documents"))


def unique_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words left of each document without passages of 50 or more words that an earlier document has."""
    kept = passages.remove_repeated_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups among embeddings of one label; the smallest id of each group is kept."""
    return vectors.near_vectors(read_table(spark, base, "embeddings")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, read every record back by its index, and describe the payloads."""
    return archive_and_describe(read_table(spark, base, "pages"))


def archive_and_describe(pages: DataFrame) -> DataFrame:
    """One row for each row of ``pages``, repeated ones included; a revisit has the payload of the record it refers to."""
    folder = scratch_path(pages.sparkSession, "archive")
    index = web_archive.write_archive(pages, folder)
    payload = F.col("payload")
    read = cut_lineage(web_archive.read_records(index, folder).select(
        "page_id", "record_type", "refers_to", F.col("payload_digest").alias("named_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest")))
    full = read.where("record_type = 'response'").select(
        F.col("page_id").alias("p"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")).distinct()
    revisits = read.where("record_type = 'revisit'").join(full, (F.col("refers_to") == F.col("p")) & (F.col("named_digest") == F.col("d"))) \
        .select("page_id", F.col("b").alias("payload_bytes"), F.col("d").alias("payload_digest"), "record_type", "refers_to")
    return read.where("record_type = 'response'").select(revisits.columns).union(revisits)


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format, under the key that the session names."""
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"set {PSEUDONYM_KEY} to the secret key of the pseudonyms")
    return pseudonyms.pseudonymise(read_table(spark, base, "documents").select("doc_id", "text"), key)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how usual their token pairs are in the corpus."""
    rows, _ = token_alignment.align_tokenizers(read_table(spark, base, "documents"))
    return rows


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and the like."""
    pages = read_table(spark, base, "pages")
    return main_text.extract_main_text(pages.select("page_id", "url", "html"), main_text.fit_main_text(pages)) \
        .withColumn("n_chars", F.length("text").cast("long"))
