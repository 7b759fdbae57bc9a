"""Advancing period-partitioned tables one period at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cumulus.sources.sinks import overwrite_partitions


@dataclass(frozen=True)
class PeriodicTable:
    """A table that holds, for each period, its rows as of that period.

    ``build(period)`` makes one period from the source in a single pass and
    ``step(prev, period)`` makes it from the stored period before; both give the
    same rows.  ``span(first, last)``, for tables that have it, makes the rows of all
    periods of a range together, so that the source is not read once for each.
    """

    name: str
    build: Callable[[object], DataFrame]
    step: Callable[[DataFrame, object], DataFrame]
    column: str = "date"
    span: Callable[[object, object], DataFrame] | None = None


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if its folder does not exist yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_partition(spark: SparkSession, path: str, column: str, value, schema: str) -> DataFrame:
    """Rows of one partition of a stored table, or no rows when the table or partition is absent."""
    stored = read_stored(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.where(F.col(column) == F.lit(value))


def stored_periods(spark: SparkSession, path: str, column: str) -> list:
    """Partition values already written (one small row per period)."""
    stored = read_stored(spark, path)
    return [] if stored is None else sorted(r[0] for r in stored.select(column).distinct().collect())


def write_period(df: DataFrame, path: str, column: str, value) -> None:
    """Replace one period of a table, also when the new period has no rows; other periods stay."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_period(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """One stored period, without listing the files of the others."""
    return spark.read.option("basePath", path).parquet(f"{path}/{column}={value}")


def newest_rows(stored: DataFrame, column: str, order: Sequence[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order``, which begins with the newest period; older periods are left unread.

    ``stored`` is a scan of a table partitioned by the date ``column``, with any filters.
    Periods are taken from the newest back, each time twice as many, until they hold
    ``limit`` rows.  Their names come from the file listing.
    """
    names = {f.split(f"/{column}=")[1].split("/")[0] for f in stored.inputFiles()}
    periods, taken, rows = sorted(names, reverse=True), 1, stored
    while taken < len(periods):
        rows = stored.where(F.col(column) >= F.lit(periods[taken - 1]).cast("date"))
        if rows.limit(limit).count() == limit:
            return rows.orderBy(*order).limit(limit)
        taken *= 2
    return stored.orderBy(*order).limit(limit)


def advance(
    spark: SparkSession,
    path: str,
    column: str,
    prev_value,
    value,
    schema: str,
    step: Callable[[DataFrame], DataFrame],
) -> None:
    """Compute period ``value`` from the stored period ``prev_value`` and replace its partition.

    Writing the period before the next one reads it cuts the lineage at every
    step, so a long chain of periods never builds a deep plan.
    """
    prev = read_partition(spark, path, column, prev_value, schema)
    overwrite_partitions(step(prev), path, [column])


def catch_up(spark: SparkSession, root: str, table: PeriodicTable, first, last, following: Callable) -> list:
    """Write every period after the newest stored one up to ``last``; return the periods written.

    A table that has no period yet starts with ``first``, built in one pass.
    Periods already stored are left as they are, so a second run writes nothing.
    A table that exists but cannot be read is an error.
    """
    path = f"{root}/{table.name}"
    stored = max(stored_periods(spark, path, table.column), default=None)
    period = first if stored is None else following(stored)
    written = []
    while period <= last:
        if stored is None:
            rows = table.build(period)
        else:
            rows = table.step(read_period(spark, path, table.column, stored), period)
        write_period(rows, path, table.column, period)
        written.append(period)
        stored, period = period, following(period)
    return written
