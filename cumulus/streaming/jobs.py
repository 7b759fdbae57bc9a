"""Starting the streaming jobs: sources, checkpoints and sinks.

Sinks are replay-safe.  Each micro-batch goes into a folder of its own, so a
batch replayed after a failure replaces its own output instead of adding rows.
The folder also names the query, whose id belongs to its checkpoint: a job
started with a new checkpoint counts its batches from 0 again and leaves earlier
output alone.  :func:`read_output` reads a table without these two columns.
Connection options are passed through and never logged.

A bounded input ends with windows and sessions still open.  :func:`run_to_end`
runs a job over all of it and then closes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.jobs.periodic import read_stored
from cumulus.streaming import traffic

# What closes a bounded stream: a message later than all others, which moves the watermark past them.
LAST_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
LAST_MESSAGE = (-1, -1, LAST_TIME, '{"event_time":"9000-01-01T00:00:00.000Z"}')


# How long a location that was looked up stays valid.
CACHE_DAYS = 30


def read_traffic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw traffic topic as a stream of (kafka_partition, kafka_offset, kafka_timestamp, value).

    With ``kafka_options`` (bootstrap servers, topic, security settings) it
    subscribes from the latest offsets; otherwise it reads Parquet files of
    the same columns from ``path``, which is how stored copies are replayed.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").option("startingOffsets", "latest").options(**kafka_options).load()
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(traffic.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, a path may name a folder of files or one file.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def batch_folder(root: str, query_id: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/query_id={query_id}/batch_id={batch_id}"


def query_id(batch: DataFrame) -> str:
    """Id of the streaming query that a micro-batch belongs to; it stays the same as long as the checkpoint does."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _write_batch(df: DataFrame, root: str, query: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, query, batch_id))


def read_output(spark: SparkSession, root: str, query: str | None = None) -> DataFrame:
    """Rows that all jobs, or one query, have written to a table."""
    return spark.read.parquet(f"{root.rstrip('/')}/query_id={query or '*'}/batch_id=*")


def _append(df: DataFrame, out_path: str, checkpoint: str, trigger: Mapping | None, sort_by: str | None = None) -> StreamingQuery:
    """Write the rows a stateful query emits; with ``sort_by``, files hold narrow ranges of that column."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        laid = batch.repartitionByRange(sort_by).sortWithinPartitions(sort_by) if sort_by else batch
        _write_batch(laid, out_path, query_id(batch), batch_id)

    w = df.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def run_to_end(start: Callable[[DataFrame], StreamingQuery], raw: DataFrame, closing: str) -> str:
    """Run a job over a bounded stream, close what is still open, and return the query's id.

    ``start`` starts the job on the stream it is given.  ``closing`` is a folder
    for the closing message, which belongs to the job's checkpoint: a run that was
    broken off goes on with both and closes each window once.  Messages that arrive
    after that are late for this checkpoint; a further input needs a new one.
    """
    spark = raw.sparkSession
    spark.createDataFrame([], traffic.RAW_SCHEMA).write.mode("ignore").parquet(f"{closing}/part=0")
    ends = spark.readStream.schema(traffic.RAW_SCHEMA).parquet(f"{closing}/part=*")
    both = raw.unionByName(ends.select(*raw.columns))
    start(both).awaitTermination()
    spark.createDataFrame([LAST_MESSAGE], traffic.RAW_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{closing}/part=1")
    query = start(both)
    query.awaitTermination()
    return query.id


def start_parse(
    raw: DataFrame, events_path: str, quarantine_path: str, checkpoint: str, trigger: Mapping | None = None
) -> StreamingQuery:
    """Decode messages into ``events_path`` and send undecodable ones to ``quarantine_path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(traffic.parse_events(batch), events_path, query_id(batch), batch_id)
            _write_batch(traffic.quarantine(batch), quarantine_path, query_id(batch), batch_id)
        finally:
            batch.unpersist()

    w = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def resolve_cached(
    ips: DataFrame, resolve: Callable[[DataFrame], DataFrame], cache: str, query: str, batch_id: int, today: dt.date | None = None
) -> DataFrame:
    """Locations of distinct addresses; those found within :data:`CACHE_DAYS` come from ``cache``, the others are added to it.

    Failed lookups are kept like others, so an address has one location until it
    expires.  The cache is partitioned by day, and expired days are never read.  A
    replayed micro-batch leaves its own earlier entries out and replaces them.
    """
    today = today or dt.datetime.now(dt.timezone.utc).date()
    stored = read_stored(ips.sparkSession, cache)
    if stored is None:
        new, known = ips, None
    else:
        own = (F.col("query_id") == query) & (F.col("batch_id") == batch_id)
        fresh = stored.where((F.col("resolved_on") > F.lit(today - dt.timedelta(days=CACHE_DAYS))) & ~own)
        # Jobs that share a cache may have looked an address up twice.
        known = fresh.join(ips, "ip", "left_semi").groupBy("ip").agg(F.max_by("geodata", F.struct("resolved_on", "geodata")).alias("geodata"))
        new = ips.join(known, "ip", "left_anti")
    folder = batch_folder(f"{cache}/resolved_on={today}", query, batch_id)
    resolve(new).write.mode("overwrite").parquet(folder)
    added = ips.sparkSession.read.parquet(folder)
    return added if known is None else added.unionByName(known)


def start_enrich(
    raw: DataFrame,
    out_path: str,
    checkpoint: str,
    ranges: DataFrame | None = None,
    resolver: Callable[[str], dict | None] | None = None,
    timeout: float = 2.0,
    cache: str | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Append enriched events to ``out_path`` (the processed events table).

    Locations come from an IP range table or from a resolver called once
    per distinct address of a micro-batch, or, with a ``cache`` folder, once in
    :data:`CACHE_DAYS` (see :func:`resolve_cached`).  ``publish`` may also send the
    rows elsewhere (see :func:`json_publisher`).  Errors fail the query.
    """
    if ranges is None and resolver is None:
        raise ValueError("give an IP range table or a resolver")

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = traffic.parse_events(batch).persist()
        try:
            ips = events.where(F.col("ip").isNotNull()).select("ip").distinct()
            if ranges is not None:
                locs = traffic.resolve_by_ranges(ips, ranges)
            elif cache is None:
                locs = traffic.resolve_with(ips, resolver, timeout)
            else:
                locs = resolve_cached(ips, lambda new: traffic.resolve_with(new, resolver, timeout), cache, query_id(batch), batch_id)
            enriched = traffic.enrich_location(events, locs)
            _write_batch(enriched, out_path, query_id(batch), batch_id)
            if publish is not None:
                publish(enriched, batch_id)
        finally:
            events.unpersist()

    w = raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def start_window_counts(
    raw: DataFrame, keys, out_path: str, checkpoint: str, trigger: Mapping | None = None
) -> StreamingQuery:
    """Append closed 5-minute windows of hits per ``keys`` to a Parquet table (exactly once)."""
    return _append(traffic.tumbling_hits(traffic.timed_events(raw), list(keys)), out_path, checkpoint, trigger)


def start_sessions(raw: DataFrame, out_path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Append closed sessions, laid out by host so that a filter on it reads few files."""
    return _append(traffic.sessionize(traffic.timed_events(raw)), out_path, checkpoint, trigger, sort_by="host")


def start_replay_filter(raw: DataFrame, out_path: str, checkpoint: str, delay: str = "1 hour", trigger: Mapping | None = None) -> StreamingQuery:
    """Append each message body once; replays within ``delay`` of event time are dropped."""
    return _append(traffic.drop_replays(raw, delay), out_path, checkpoint, trigger)


def jdbc_publisher(url: str, table: str, properties: Mapping[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending rows with their batch id to a database table.

    The batch id column lets a reader drop rows of a replayed batch.
    """

    def publish(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.jdbc(url, table, mode="append", properties=dict(properties))

    return publish


def json_publisher(kafka_options: Mapping[str, str] | None = None, path: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing rows as JSON: to a Kafka topic, or to text files."""

    def publish(df: DataFrame, batch_id: int) -> None:
        out = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
        if kafka_options:
            out.write.format("kafka").options(**kafka_options).save()
        else:
            out.write.mode("overwrite").text(batch_folder(path, query_id(df), batch_id))

    return publish
