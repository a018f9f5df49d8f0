"""File sinks that are safe to re-run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def export_directory(spark: SparkSession, df: DataFrame, path: str, fmt: str = "csv", options: dict | None = None) -> None:
    """Replace everything in ``path`` with the query result (``INSERT OVERWRITE DIRECTORY``)."""
    view = f"export_src_{abs(hash(path)) % 10**8}"
    df.createOrReplaceTempView(view)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    using = f"USING {fmt}" + (f" OPTIONS ({opts})" if opts else "")
    spark.sql(f"INSERT OVERWRITE DIRECTORY '{path}' {using} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (file lengths only, no content is read)."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .load(path).where(~F.col("path").rlike(r"/[._][^/]*$")).agg(F.sum("length")).first()[0]
    return int(sizes or 0)


def clear_partitions(spark: SparkSession, root: str, columns: StructType, partitions: list[str]) -> None:
    """Replace each partition folder (like ``year=2025``) of the files under ``root`` by one without rows."""
    for partition in partitions:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{root}/{partition}")


def mark(spark: SparkSession, path: str) -> None:
    """Record that a step is complete, with one small file that appears at once."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(path)


def is_marked(spark: SparkSession, path: str) -> bool:
    """Whether :func:`mark` has recorded the step."""
    try:
        return spark.read.parquet(path).count() > 0
    except AnalysisException:
        return False


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024,
                  fmt: str = "parquet") -> DataFrame:
    """Rewrite a folder of many small files into ``ceil(bytes / target)`` files in a new folder.

    Rows are kept (their order is not); the source folder is only read.
    """
    n = max(1, math.ceil(folder_bytes(spark, src) / target_bytes))
    rows = spark.read.format(fmt).load(src)
    # Whole input splits are put together; only a target below the split size needs a shuffle.
    merged = rows.coalesce(n) if rows.rdd.getNumPartitions() >= n else rows.repartition(n)
    merged.write.mode("errorifexists").format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)


def write_clustered(df: DataFrame, path: str, key: str, sort: str, partitions: int | None = None) -> None:
    """Distribute rows by ``key`` and sort each output file by ``sort`` (CLUSTER BY-style layout).

    Every value of ``key`` lands in exactly one file.
    """
    parts = df.repartition(partitions, key) if partitions else df.repartition(key)
    parts.sortWithinPartitions(F.col(sort).asc_nulls_first()).write.mode("errorifexists").parquet(path)


SAVE_MODES = ["errorifexists", "append", "ignore", "overwrite"]


def write_with_mode(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> None:
    """Fail, append, do nothing or replace when ``path`` exists."""
    df.write.mode(mode).format(fmt).save(path)
