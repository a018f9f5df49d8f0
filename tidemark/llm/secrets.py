"""Find credentials in documents, and tell widely copied examples from ones that a single owner holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Kinds in the order that breaks ties between spans with the same start: (name, pattern, group that
# holds the secret, least length of that group). The lengths of "access" and "hex" stand in the
# patterns, where they select the same runs as a filter afterwards would.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
    # Long mixed runs with no name in front. On their own they are weak evidence, so they
    # count only where the corpus shows that a single owner has them.
    ("bare", r"((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{32,})", 1, 32),
]
BASE_KINDS = ("assign", "access", "hex")
_SPAN = "STRUCT<begin: BIGINT, rank: INT, end: BIGINT, kind: STRING, secret: BIGINT>"


def _spans(text: Column, rank: int) -> Column:
    """Spans of one kind, in code points: running sums over the pieces between matches and the matches."""
    kind, pattern, group, least = KINDS[rank]
    found, secrets = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), secrets.alias("secret"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"ARRAY<{_SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("begin"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(piece["secret"]).alias("secret"))
        keep = F.coalesce(F.length(piece["secret"]), F.lit(0)) >= least
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, step)["spans"]) \
        .otherwise(F.array().cast(f"ARRAY<{_SPAN}>"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 2) -> DataFrame:
    """Credential spans of each document, with how many owners hold the same credential.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``repository``
    and ``owner``. Every candidate's hash is counted over the whole corpus by
    distinct repositories and owners. One held by at most ``max_owners`` owners
    looks live; one held by more is a copied example. Spans of the base kinds
    are always returned; unnamed long tokens only if they look live and lie in
    no base span.

    Returns one row per input row: ``doc_id``, ``text_hash`` and ``spans``, an array of
    (begin, rank, end, kind, secret, owners, repositories, live) in order of start and kind. Offsets
    count characters, the end is exclusive. A null text has no spans. A null owner counts as one owner.
    """
    found = cut_lineage(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.concat(*[_spans(F.coalesce("text", F.lit("")), k) for k in range(len(KINDS))]).alias("spans")))
    hits = found.where(F.size("spans") > 0).select("doc_id", "text_hash", "repository", "owner", "spans").distinct() \
        .select("doc_id", "text_hash", "repository", "owner", F.explode("spans").alias("span"))
    owners = hits.groupBy(F.col("span.secret").alias("secret"), "owner", "repository").agg(F.lit(1).alias("one")) \
        .groupBy("secret", "owner").agg(F.sum("one").alias("repositories")) \
        .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    span = F.struct("span.*", "owners", "repositories", (F.col("owners") <= max_owners).alias("live"))
    judged = hits.join(owners, F.col("span.secret") == F.col("secret")).groupBy("doc_id", "text_hash") \
        .agg(F.array_sort(F.collect_set(span)).alias("spans"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    inside = lambda s: F.exists("base", lambda b: (b["begin"] < s["end"]) & (s["begin"] < b["end"]))
    judged = judged.withColumn("base", base).select(
        F.col("doc_id").alias("d"), F.col("text_hash").alias("h"),
        F.filter("spans", lambda s: (s["rank"] < len(BASE_KINDS)) | (s["live"] & ~inside(s))).alias("spans"))
    rows = found.select("doc_id", "text_hash")
    return rows.join(judged, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left") \
        .select("doc_id", "text_hash", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    def cut(done: Column, span: Column) -> Column:
        fresh = span["begin"] >= done["at"]
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["begin"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
