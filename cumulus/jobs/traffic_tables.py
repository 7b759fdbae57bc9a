"""Keep all tables of the web-traffic topic, late events included: ``python -m cumulus.jobs.traffic_tables --topic P --root T``.

One streaming job writes ``processed_events`` and ``quarantine``, and for every
micro-batch the counts and sessions of its own events.  Such parts can be added
up in any order, so an event that comes late corrects its window and extends or
joins sessions like any other.  When the input at hand is used up, the parts
become new versions of ``processed_events_aggregated``,
``processed_events_aggregated_source`` and ``sessionized_events``, which then
hold what they would if no event had been late.

Everything belongs to the job's checkpoint: a run that was broken off goes on
without loss or repeats, and a new checkpoint has tables of its own.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.session import job_session
from cumulus.sources.sinks import read_replaced, replace_table
from cumulus.streaming import jobs, traffic

WINDOW_TABLES = {"processed_events_aggregated": ["host"], "processed_events_aggregated_source": ["host", "referrer"]}
SESSIONS = "sessionized_events"


def _window_parts(events: DataFrame) -> DataFrame:
    """Events of a micro-batch per window, host and referrer."""
    start = F.window("event_timestamp", traffic.WINDOW_SIZE)["start"].alias("event_hour")
    return events.groupBy(start, "host", "referrer").agg(F.count(F.lit(1)).alias("num_events"))


def _stored(spark: SparkSession, root: str, table: str, query: str) -> DataFrame:
    return jobs.read_output(spark, f"{root}/{table}", query)


def run(raw: DataFrame, root: str, checkpoint: str) -> str:
    """Take in all messages the stream has now and settle the tables; return the id that names them."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        query = jobs.query_id(batch)

        def write(df: DataFrame, table: str) -> None:
            df.write.mode("overwrite").parquet(jobs.batch_folder(f"{root}/{table}", query, batch_id))

        write(traffic.parse_events(batch), "processed_events")
        write(traffic.quarantine(batch), "quarantine")
        events = batch.sparkSession.read.parquet(jobs.batch_folder(f"{root}/processed_events", query, batch_id))
        timed = events.where(F.col("event_timestamp").isNotNull())
        write(_window_parts(timed), "parts/windows")
        write(traffic.sessionize_batch(timed), "parts/sessions")

    query = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    settle(raw.sparkSession, root, query.id)
    return query.id


def settle(spark: SparkSession, root: str, query: str) -> None:
    """Add up the parts of all micro-batches into new versions of the counted and sessionized tables."""
    windows = _stored(spark, root, "parts/windows", query)
    for table, keys in WINDOW_TABLES.items():
        hits = F.sum(F.when(F.col("host").isNotNull(), F.col("num_events")).otherwise(0)).alias("num_hits")
        counts = windows.groupBy("event_hour", *keys).agg(hits, F.sum("num_events").alias("num_events"))
        replace_table(counts, f"{root}/{table}/query_id={query}")
    sessions = traffic.merge_sessions(_stored(spark, root, "parts/sessions", query))
    replace_table(sessions.repartitionByRange("host").sortWithinPartitions("host"), f"{root}/{SESSIONS}/query_id={query}")


def daily_report(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Rows of each table by date, and the messages behind them; an error if the tables disagree on their number."""

    def per_day(table: str, rows: DataFrame, date: Column, events: Column) -> DataFrame:
        counts = rows.groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("num_rows"), events.cast("bigint").alias("num_events"))
        return counts.select(F.lit(table).alias("table_name"), "date", "num_rows", "num_events")

    each, behind = F.count(F.lit(1)), F.sum("num_events")
    report = per_day("processed_events", _stored(spark, root, "processed_events", query), utc_date("event_timestamp"), each)
    report = report.unionByName(per_day("quarantine", _stored(spark, root, "quarantine", query), F.lit(None).cast("date"), each))
    for table, time in [*((t, "event_hour") for t in WINDOW_TABLES), (SESSIONS, "session_start")]:
        report = report.unionByName(per_day(table, read_replaced(spark, f"{root}/{table}/query_id={query}"), utc_date(time), behind))
    replace_table(report.coalesce(1), f"{root}/daily_report/query_id={query}")
    stored = read_replaced(spark, f"{root}/daily_report/query_id={query}")
    settled = stored.where(F.col("table_name").isin(*WINDOW_TABLES, SESSIONS))
    totals = {r["table_name"]: r["n"] for r in settled.groupBy("table_name").agg(F.sum("num_events").alias("n")).collect()}
    if len(set(totals.values())) > 1 or len(totals) not in (0, 3):
        raise ValueError(f"the traffic tables disagree on the number of events: {totals}")
    return stored


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--topic", required=True, help="Parquet copy of the topic")
    p.add_argument("--root", required=True, help="folder of the tables")
    p.add_argument("--checkpoint", help="folder of the checkpoint (default: within the root)")
    p.add_argument("--files", type=int, help="files taken in at once (default: all)")
    a = p.parse_args(argv)
    spark = job_session("traffic_tables")
    raw = jobs.read_traffic_stream(spark, a.topic, max_files_per_trigger=a.files)
    daily_report(spark, a.root, run(raw, a.root, a.checkpoint or f"{a.root}/checkpoint")).show(truncate=False)


if __name__ == "__main__":
    main()
