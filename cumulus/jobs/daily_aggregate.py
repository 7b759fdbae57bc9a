"""Daily metric-array job: ``python -m cumulus.jobs.daily_aggregate --events E --table T --day D``.

Writes, for every user with hits on D, (day of month - 1) zeros followed by
the day's hit count, replacing only D's month and metric in the target table
(partitioned by month_start and metric_name).  ``--step`` instead reads the
stored month arrays and writes D's slot into them; days of the month skipped
since the last one stored are counted first.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cumulus.jobs.periodic import read_stored
from cumulus.operators import metric_arrays
from cumulus.session import job_session
from cumulus.sources.sinks import overwrite_partitions

SCHEMA = "user_id bigint, month_start date, metric_name string, metric_array array<float>"
METRIC = "site_hits"


def _stored_month(spark: SparkSession, table: str, month: dt.date):
    stored = read_stored(spark, table)
    if stored is None:
        return spark.createDataFrame([], SCHEMA)
    return stored.where((F.col("month_start") == F.lit(month)) & (F.col("metric_name") == METRIC))


def run_day(spark: SparkSession, events_path: str, table: str, day: dt.date, step: bool = False) -> None:
    """Write the arrays of ``day``'s month up to that day."""
    events = spark.read.parquet(events_path)
    if not step:
        counts = metric_arrays.daily_counts(events, "user_id", "event_time", day, day)
        overwrite_partitions(metric_arrays.metric_array_seed(counts, "user_id", day, METRIC), table, ["month_start", "metric_name"])
        return
    month = day.replace(day=1)
    written = _stored_month(spark, table, month).agg(F.max(F.size("metric_array"))).first()[0] or 0
    for n in range(min(written + 1, day.day), day.day + 1):
        now = day.replace(day=n)
        counts = metric_arrays.daily_counts(events, "user_id", "event_time", now, now)
        prev = _stored_month(spark, table, month).select(*[c.split()[0] for c in SCHEMA.split(", ")])
        # The month is read from the table being replaced, so cut the lineage first.
        rows = metric_arrays.metric_array_step(prev.checkpoint(), counts, "user_id", now, METRIC)
        overwrite_partitions(rows, table, ["month_start", "metric_name"])


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--events", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--day", required=True, type=dt.date.fromisoformat)
    p.add_argument("--step", action="store_true")
    a = p.parse_args(argv)
    run_day(job_session("daily_aggregate"), a.events, a.table, a.day, a.step)


if __name__ == "__main__":
    main()
