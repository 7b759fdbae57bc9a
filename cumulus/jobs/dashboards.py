"""Rebuild the stored dashboards: ``python -m cumulus.jobs.dashboards --raw R --root T``.

Each dashboard is one table partitioned by ``aggregation_level``, so a page
reads only its own grain.  All grains of a dashboard must add up to the same
total; otherwise the run fails.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.dashboards import dashboard_level
from cumulus.session import job_session
from cumulus.sources.sinks import materialize


def refresh(spark: SparkSession, name: str, rows: DataFrame, levels, total: str, root: str) -> DataFrame:
    """Replace a stored dashboard, read back each of its ``levels`` and return their rows and totals.

    ``total`` names the measure that every grain must share.
    """
    path = f"{root}/{name}"
    materialize(rows, path, ["aggregation_level"])
    stored = spark.read.schema(rows.schema).parquet(path)
    grains = [
        dashboard_level(stored, level).groupBy("aggregation_level").agg(
            F.count(F.lit(1)).alias("num_rows"), F.sum(total).cast("double").alias("total")
        )
        for level in levels
    ]
    report = reduce(DataFrame.unionByName, grains).select(F.lit(name).alias("dashboard"), "aggregation_level", "num_rows", "total")
    bounds = report.agg(F.min("total").alias("low"), F.max("total").alias("high")).first()
    # Sums of fractions may differ in their last digits with the order of addition.
    if bounds.low is not None and bounds.high - bounds.low > 1e-9 * max(abs(bounds.low), abs(bounds.high)):
        raise ValueError(f"{name}: the grains disagree in {total}, from {bounds.low} to {bounds.high}")
    return report


def main(argv=None) -> None:
    from cumulus.plans.refresh import dashboards_refresh

    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--raw", required=True, help="folder of the raw tables")
    p.add_argument("--root", required=True, help="folder of the stored dashboards")
    a = p.parse_args(argv)
    dashboards_refresh(job_session("dashboards"), a.raw, a.root).show(truncate=False)


if __name__ == "__main__":
    main()
