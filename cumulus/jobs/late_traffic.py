"""Correct stored 5-minute host counts: ``python -m cumulus.jobs.late_traffic --topic P --table T``.

The live job counts an event only if it arrives before its window closes.  This
job counts the late ones from the stored topic and upserts the windows that
have any, on (event_hour, host).  Other rows keep their values, and a second
run writes the same counts again.  The table is partitioned by ``event_date``
(the UTC date of the window); only dates with late events are rewritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import strict_utc_timestamp, utc_date
from cumulus.session import job_session, run_dir
from cumulus.sources.sinks import overwrite_partitions, upsert
from cumulus.streaming.traffic import WATERMARK_DELAY, WINDOW_SIZE, decode

KEYS = ["event_hour", "host"]


def window_arrivals(raw: DataFrame) -> DataFrame:
    """Per window and host: hits that arrived in time (``stored_hits``), late ones, and both (``num_hits``)."""
    events = decode(raw).where("_valid").select(
        F.col("_m.host").alias("host"), strict_utc_timestamp(F.col("_m.event_time")).alias("ts"), "kafka_timestamp"
    )
    known = events.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    late = F.col("kafka_timestamp") > F.col("w.end") + F.expr(f"INTERVAL {WATERMARK_DELAY}")
    return (
        known.select("host", F.window("ts", WINDOW_SIZE).alias("w"), "kafka_timestamp")
        .select(F.col("w.start").alias("event_hour"), "host", late.alias("late"))
        .groupBy(*KEYS)
        .agg(
            F.count_if(~F.col("late")).alias("stored_hits"),
            F.count_if("late").alias("late_hits"),
            F.count(F.lit(1)).alias("num_hits"),
        )
    )


def restate(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Upsert the corrected counts into the stored table and return them."""
    work = run_dir(spark, "late_traffic")
    window_arrivals(raw).where("late_hits > 0").write.parquet(f"{work}/corrected")
    corrected = spark.read.parquet(f"{work}/corrected")
    updates = corrected.select(*KEYS, "num_hits", utc_date("event_hour").alias("event_date"))
    stored = spark.read.parquet(table).select(*KEYS, "num_hits", "event_date")
    touched = stored.join(updates.select("event_date").distinct(), "event_date", "left_semi").select(stored.columns)
    # The merged rows replace files they are read from, so they are written elsewhere first.
    upsert(touched, updates, KEYS).write.parquet(f"{work}/merged")
    overwrite_partitions(spark.read.parquet(f"{work}/merged"), table, ["event_date"])
    return corrected


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--topic", required=True, help="stored messages of the traffic topic")
    p.add_argument("--table", required=True, help="stored counts, partitioned by event_date")
    a = p.parse_args(argv)
    spark = job_session("late_traffic")
    restate(spark, spark.read.parquet(a.topic), a.table)


if __name__ == "__main__":
    main()
