"""Catalog tables over files in the shared scratch folder.

Writes never overwrite the files a query is reading: replacements go to a new
folder and the table is switched to it, or rows are checkpointed first.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _type_ddl(df: DataFrame, cols: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in cols)


def create_partitioned_table(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str],
                             location: str, fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the frame's columns, partitioned by ``partition_by`` (in order)."""
    data_cols = [c for c in df.columns if c not in partition_by]
    cols = _type_ddl(df, data_cols) + ", " + ", ".join(
        f"`{c}` {df.schema[c].dataType.simpleString()}" for c in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
              f"PARTITIONED BY ({', '.join('`%s`' % c for c in partition_by)}) LOCATION '{location}'")


def insert_by_name(df: DataFrame, table: str, overwrite: bool = False, dynamic: bool = True) -> None:
    """Insert matching columns by name (``insertInto`` is positional, so reorder first).

    With ``overwrite`` and ``dynamic``, only the partitions present in ``df`` are replaced.
    """
    target_cols = df.sparkSession.table(table).columns
    w = df.select(*target_cols).write
    if overwrite and dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.insertInto(table, overwrite=overwrite)


def load_partitioned(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str], location: str) -> DataFrame:
    """Create the table if absent and load ``df``, each row into the partition of its own values.

    Re-loading replaces only the partitions present in ``df``. A rebalance on the
    partition columns keeps few files per partition while AQE splits a hot one.
    """
    create_partitioned_table(spark, table, df, partition_by, location)
    insert_by_name(df.hint("rebalance", *partition_by), table, overwrite=True)
    return spark.table(table)


def create_table_as(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create a table from a query result; fails when the table exists."""
    df.write.mode("errorifexists").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def save_bucketed(df: DataFrame, name: str, buckets: int, keys: list[str], location: str,
                  sort_by: list[str] | None = None) -> DataFrame:
    """Hash-bucket the rows on ``keys`` (recorded in the catalog), optionally sorted in each bucket.

    Rows are first dealt out by bucket, so each bucket is one file, or a few if it is too large for one task.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(buckets))).hint("rebalance", "_bucket").drop("_bucket")
    w = dealt.write.mode("errorifexists").option("path", location).bucketBy(buckets, *keys)
    if sort_by:
        w = w.sortBy(*sort_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _partition_spec(name: str) -> str:
    """The name of a partition, such as ``dt=1/city=x``, as SQL."""
    pairs = [part.split("=", 1) for part in name.split("/")]
    return ", ".join(f"`{k}` = " + ("NULL" if v in ("null", "__HIVE_DEFAULT_PARTITION__") else "'%s'" % unquote(v).replace("'", "\\'"))
                     for k, v in pairs)


def _point_at(spark: SparkSession, table: str, location: str) -> None:
    """Make ``location`` the place of the table's files, and of each of its partitions."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    if _partition_columns(spark, table):
        for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            spark.sql(f"ALTER TABLE {table} PARTITION ({_partition_spec(name)}) SET LOCATION '{location}/{name}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")


def switch_to_new_version(spark: SparkSession, table: str, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` to a new folder under ``root`` and point ``table`` at it.

    The folder being read is never overwritten, so a failure leaves the old
    version whole. ``df`` may read the table itself.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    keys = [k for k in _partition_columns(spark, table) if k in df.columns]
    df.write.mode("errorifexists").partitionBy(*keys).parquet(version)
    if df.schema == spark.table(table).schema:
        _point_at(spark, table, version)
    else:
        # A new layout: re-register the (external) table over the new files; the old files stay.
        spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
        if keys:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def partition_counts(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Row count per partition value."""
    return spark.table(table).groupBy(key).agg(F.count("*").alias("row_count"))


def add_partition(spark: SparkSession, table: str, spec: str, location: str) -> None:
    """Attach existing files as a partition, e.g. ``spec = "dt = 20990101"``."""
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{location}'")


def rename_partition(spark: SparkSession, table: str, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {table} PARTITION ({old}) RENAME TO PARTITION ({new})")


def drop_partition(spark: SparkSession, table: str, spec: str) -> None:
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def create_view(spark: SparkSession, name: str, query: str, comments: dict[str, str], comment: str) -> DataFrame:
    """A persistent view with a comment on each column."""
    cols = ", ".join(f"`{c}` COMMENT '{text}'" for c, text in comments.items())
    spark.sql(f"CREATE VIEW {name} ({cols}) COMMENT '{comment}' AS {query}")
    return spark.table(name)


def load_partition_files(spark: SparkSession, table: str, rows: DataFrame, spec: str, overwrite: bool) -> None:
    """Append rows read from files to one named partition, or replace that partition (``spec`` like ``dt = 1``).

    The files are read in place; nothing is moved or deleted.
    """
    view = f"partition_load_{uuid.uuid4().hex[:10]}"
    rows.createOrReplaceTempView(view)
    part_cols = {p.split("=")[0].strip() for p in spec.split(",")}
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns if c not in part_cols)
    verb = "OVERWRITE TABLE" if overwrite else "INTO"
    spark.sql(f"INSERT {verb} {table} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def relocate_table(spark: SparkSession, table: str, new_location: str) -> None:
    """Copy the table's rows to ``new_location`` and point the table there; the old files stay."""
    spark.table(table).write.mode("errorifexists").partitionBy(*_partition_columns(spark, table)).parquet(new_location)
    _point_at(spark, table, new_location)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table; an external table's data files are kept."""
    spark.sql(f"DROP TABLE {table}")


def update_by_key(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], measures: list[str],
                  root: str) -> DataFrame:
    """Overwrite ``measures`` on rows whose ``keys`` match an update (NULL values too); others unchanged.

    Updates with no target row are not added. The result is a new table version.
    """
    current = spark.table(table)
    upd = updates.select(*keys, *[F.col(m).alias(f"_new_{m}") for m in measures], F.lit(True).alias("_hit"))
    joined = current.join(upd, keys, "left")
    out = joined.select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in measures else F.col(c)).alias(c)
        for c in current.columns])
    return switch_to_new_version(spark, table, out, root)


def accumulate_counters(spark: SparkSession, table: str, deltas: DataFrame, key: str, value: str, root: str) -> DataFrame:
    """Add ``(key, delta)`` pairs to the stored counters; a key absent on either side counts 0."""
    current = spark.table(table).select(key, value)
    merged = current.unionByName(deltas.select(key, value)).groupBy(key).agg(F.sum(value).cast("bigint").alias(value))
    return switch_to_new_version(spark, table, merged, root)


def read_partition(spark: SparkSession, table: str, spec: dict) -> DataFrame:
    """Rows of one partition of a catalog table; the equality filters prune the other partitions."""
    df = spark.table(table)
    for col, value in spec.items():
        df = df.where(F.col(col) == F.lit(value))
    return df


def partition_locations(spark: SparkSession, table: str) -> dict[str, str]:
    """Where the catalog says that each partition lies, by its name such as ``dt=20250301``."""
    out = {}
    for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        facts = spark.sql(f"DESCRIBE EXTENDED {table} PARTITION ({_partition_spec(name)})").collect()
        out[name] = next(r["data_type"] for r in facts if r["col_name"] == "Location")  # the table's own comes later
    return out


def lies_below(location: str, folder: str) -> bool:
    """Whether a location is in a folder; local paths are the same with and without their scheme."""
    location, folder = (re.sub(r"^file:/+", "/", p).rstrip("/") + "/" for p in (location, folder))
    return location.startswith(folder)


def archive_partitions(spark: SparkSession, table: str, keep_from: int | str, archive: str) -> list[str]:
    """Copy every partition below ``keep_from`` to ``archive`` and read it from there; return the names of those moved.

    ``table`` has one partition column. A partition is redirected only once its copy is complete and holds as many
    rows, so a run that stops halfway leaves each partition readable in one place; run again, it moves what is left. Old files stay,
    and each copy goes to a new folder, so nothing that is read is overwritten.
    """
    (key,) = _partition_columns(spark, table)
    kind, moved, archive = spark.table(table).schema[key].dataType, [], archive.rstrip("/")
    for name, location in partition_locations(spark, table).items():
        value = F.lit(unquote(name.split("=", 1)[1])).cast(kind)
        if lies_below(location, archive) or not spark.range(1).select(value < F.lit(keep_from).cast(kind)).first()[0]:
            continue
        rows, target = spark.table(table).where(F.col(key) == value).drop(key), f"{archive}/{name}/v-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(target)
        if spark.read.schema(rows.schema).parquet(target).count() != rows.count():
            raise RuntimeError(f"the copy of {table} {name} is not complete")
        spark.sql(f"ALTER TABLE {table} PARTITION ({_partition_spec(name)}) SET LOCATION '{target}'")
        moved.append(name)
    spark.sql(f"REFRESH TABLE {table}")
    return moved


def create_documented_table(spark: SparkSession, table: str, columns: dict[str, str], partition_by: list[str]) -> None:
    """Create a table of text columns with a comment on each, unless it exists."""
    quoted = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    cols = ", ".join(f"`{c}` STRING COMMENT '{quoted(comment)}'" for c, comment in columns.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})")


def create_table_like(spark: SparkSession, table: str, model: str) -> None:
    """Create an empty table with the structure of ``model``, comments and partitions included, unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} LIKE {model}")


def describe_fill(spark: SparkSession, table: str) -> DataFrame:
    """``table_name`` without its database, and for each column its position, name, comment, whether it partitions, and its non-NULL values."""
    columns = spark.catalog.listColumns(table)
    facts = spark.createDataFrame([(table.split(".")[-1], k, c.name, c.description, c.isPartition) for k, c in enumerate(columns, 1)],
                                  "table_name string, position int, column_name string, comment string, partitioned boolean")
    names = [c.name for c in columns]
    filled = spark.table(table).agg(*[F.count(c).alias(c) for c in names]).unpivot([], names, "name", "filled")
    return facts.join(F.broadcast(filled), F.col("column_name") == F.col("name")).drop("name")
