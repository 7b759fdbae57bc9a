"""Writers and table maintenance: appends, partition overwrites, upserts, layouts.

Parquet tables enforce no keys and allow no row-level updates, so upserts and
insert-ignore are DataFrame joins whose result is written as a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that treats NULL keys as equal."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def append_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create the catalog table if absent, then append rows matched by column name."""
    w = df.write.mode("append").format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    n: int = 16,
    path: str | None = None,
    mode: str = "append",
) -> None:
    """Write a table hash-bucketed and sorted on ``key`` for shuffle-free joins.

    Rows are first hash-partitioned into the ``n`` buckets, so each task writes
    one file per bucket instead of up to ``n`` small files.
    """
    w = (
        df.repartition(n, key)
        .write.mode(mode)
        .format("parquet")
        .bucketBy(n, key)
        .sortBy(key)
    )
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    This makes a periodic job safe to rerun: writing day D twice leaves one copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """``CREATE TABLE AS``: write a result, replacing what was there."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    set_cols: Sequence[str] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE``.

    New keys are inserted.  A matching key takes the named columns from the
    update (all non-key columns when ``set_cols`` is None), even when the new
    value is NULL.  Two updates for one key fail the query, as a database would.
    Keys compare NULL-safe.
    """
    cols = target.columns
    set_cols = [c for c in (set_cols if set_cols is not None else cols) if c not in keys]
    dup = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    upd = updates.select(*cols).withColumn(
        "_dup", F.when(dup > 1, F.raise_error(F.lit("upsert: duplicate update key")))
    )
    t = target.alias("t").withColumn("_t", F.lit(True)).alias("t")
    u = upd.withColumn("_u", F.lit(True)).alias("u")
    joined = t.join(u, null_safe_on(t, u, keys), "full")
    has_u = F.col("u._u").isNotNull()
    has_t = F.col("t._t").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            e = F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in set_cols:
            e = F.when(has_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            e = F.when(has_t, F.col(f"t.{c}")).otherwise(F.col(f"u.{c}"))
        out.append(e.alias(c))
    # Reading _dup makes a duplicate update key raise instead of passing silently.
    out[0] = F.when(F.col("u._dup").isNull(), out[0]).alias(cols[0])
    return joined.select(*out)


def insert_ignore(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored rows win, then one new row per key.

    Keys compare NULL-safe.  Among several new rows for one key the first in
    ``order_by`` (default: all columns ascending) is inserted.
    """
    cols = target.columns
    rows = rows.select(*cols)
    order = list(order_by) if order_by else [F.col(c).asc_nulls_last() for c in cols if c not in keys]
    if order:
        rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("_rn", rn).where("_rn = 1").drop("_rn")
    fresh = rows.alias("r").join(target.alias("t"), null_safe_on(rows.alias("r"), target.alias("t"), keys), "left_anti")
    return target.unionByName(fresh)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new version of a whole table beside the stored one, then point readers to it.

    ``df`` may read the stored version.  The pointer is one row appended after all
    files of the version are in place, so a run that breaks off halfway leaves the
    stored version readable, and its remains are never read.  Older versions stay
    for readers that have begun.  A table has one writer at a time.
    """
    number = max((r["number"] for r in _versions(df.sparkSession, path)), default=0) + 1
    folder = f"version={number}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    df.sparkSession.createDataFrame([(number, folder)], "number int, folder string").coalesce(1).write.mode("append").parquet(f"{path}/versions")


def _versions(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema("number int, folder string").parquet(f"{path}/versions").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def read_replaced(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version that :func:`replace_table` has completed; a partitioned table without rows needs its ``schema``."""
    rows = _versions(spark, path)
    if not rows:
        raise FileNotFoundError(f"no stored version of {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{max(rows)['folder']}")


def insert_into_stored(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Rewrite a stored table with the rows whose key it lacks; stored rows win."""
    replace_table(insert_ignore(read_replaced(spark, path), rows, keys), path)


def add_stored_column(spark: SparkSession, path: str, name: str, expr: Column) -> None:
    """Add a column to a stored table and fill it for every row (``ALTER TABLE ADD`` plus ``UPDATE``)."""
    replace_table(read_replaced(spark, path).withColumn(name, expr), path)


def sort_layout(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort rows inside each partition by low-cardinality columns, without a shuffle."""
    return df.sortWithinPartitions(*cols)


def write_lookup_layout(df: DataFrame, path: str, key: str, num_files: int | None = None) -> None:
    """Lay a table out so filters on ``key`` skip most files.

    Range partitioning gives each file a narrow key range, and sorting inside
    files gives tight Parquet min/max statistics, so a key filter reads few
    row groups.  Range bounds are sampled, so a hot key does not fill one file.
    """
    ranged = df.repartitionByRange(num_files, key) if num_files else df.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def stored_size(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes of the Parquet files under ``path``, as one row."""
    files = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
    )
    per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
