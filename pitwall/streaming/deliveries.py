"""Structured Streaming over landing deliveries.

Feeds land as Parquet files carrying ``file_date``. Each stream reads only
the files that arrived since its last trigger (progress is in the
checkpoint, so a restarted stream resumes where it stopped) and runs with
``availableNow``: process what is there, then stop.

A micro-batch only says *which* deliveries arrived; ``foreachBatch`` then
re-reads those deliveries whole from the landing area, so a delivery split
over several files or micro-batches is always loaded complete, and the load
rules (latest delivery per race, latest row per id) keep an older delivery
from replacing a newer one. Re-running a batch after a failure rewrites the
same partitions, so the effect is exactly once.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.lake import DEFAULT_SOURCE, Lake, load_deliveries
from pitwall.plans.loads import backfill, process_delivery
from pitwall.plans.state_sql import PROCESSED_STATE_SQL, STANDINGS_SQL
from pitwall.session import fresh_dir, run_together
from pitwall.sinks import writers
from pitwall.sources import fs
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog

# The given delivery log as a stream source: a table of each feed, one file or a folder of files.
LOG_STREAM_PATTERN = "{root}/{feed}.parquet"
# A landing folder per feed, possibly partitioned by file_date.
LANDING_PATTERN = "{root}/{feed}"

RACE_FEEDS = ["results", "pit_stops", "lap_times", "qualifying"]


def feed_stream(spark: SparkSession, root: str, feed: str, pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one feed's landed files with the declared schema."""
    source = DeliveryLog(spark, root, pattern)
    reader = spark.readStream.schema(source.schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.path(feed)
    folder, name = path.rsplit("/", 1)
    if "*" in name or name.endswith(".parquet") and not fs.is_dir(spark, path):
        # Files of several feeds share the folder: watch it, keep this feed's names.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def arrivals(spark: SparkSession, root: str, feeds, pattern: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of (feed, file_date) for rows arriving in any of ``feeds``."""
    parts = [feed_stream(spark, root, f, pattern, max_files_per_trigger)
             .select(F.lit(f).alias("feed"), "file_date") for f in feeds]
    return reduce(DataFrame.union, parts)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available through ``handler``, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _arrived(batch: DataFrame) -> list[tuple[str, str]]:
    """Distinct (feed, delivery) pairs of a micro-batch; bounded by the deliveries in it."""
    rows = batch.select("feed", "file_date").distinct().collect()
    return sorted((r[0], r[1]) for r in rows if r[1] is not None)


def ingest_new_deliveries(spark: SparkSession, root: str, lake: Lake, checkpoint_root: str,
                          pattern: str = LANDING_PATTERN, data_source: str = DEFAULT_SOURCE,
                          max_files_per_trigger: int | None = None) -> None:
    """Load into the processed layer every delivery that landed since the last run."""
    source = DeliveryLog(spark, root, pattern)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        by_feed: dict[str, list[str]] = {}
        for feed, day in _arrived(batch):
            by_feed.setdefault(feed, []).append(day)
        run_together(spark, [partial(load_deliveries, source, lake, feed, dates=sorted(days), data_source=data_source)
                             for feed, days in by_feed.items()])

    run_available(arrivals(spark, root, list(FEEDS), pattern, max_files_per_trigger), handle,
                  f"{checkpoint_root}/ingest")


def stream_process_deliveries(spark: SparkSession, root: str, lake: Lake, checkpoint_root: str,
                              pattern: str = LANDING_PATTERN, data_source: str = DEFAULT_SOURCE,
                              max_files_per_trigger: int | None = None) -> None:
    """Keep both layers, standings included, current as deliveries land.

    Each micro-batch re-runs the per-delivery job, in date order, from the
    earliest delivery that received rows; a late file for an old delivery
    therefore replays the deliveries after it, as loading them in order would.
    """
    source = DeliveryLog(spark, root, pattern)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        days = sorted({day for _, day in _arrived(batch)})
        if not days:
            return
        todo = [d for d in source.delivery_dates() if d >= days[0]]
        if len(todo) > 1 and not lake.has(lake.mart_path("race_results")):
            # Nothing loaded yet: one backfill equals running the earlier days in order.
            backfill(source, lake, upto=todo[-2], data_source=data_source)
            todo = todo[-1:]
        for day in todo:
            process_delivery(source, lake, day, data_source=data_source)

    run_available(arrivals(spark, root, list(FEEDS), pattern, max_files_per_trigger), handle,
                  f"{checkpoint_root}/process")


def delivery_audit(rows: DataFrame, drivers: DataFrame, feed: str) -> DataFrame:
    """Per delivery of a race feed: rows, exact repeats, races and unknown-driver rows.

    A driver is unknown when no drivers row was delivered on or before the
    row's delivery. Repeats are rows minus distinct rows (nulls equal).
    """
    columns = rows.columns
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    per_day = groups.groupBy("file_date").agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("__distinct"),
        F.count_distinct("raceId").alias("race_count"))
    first_seen = drivers.groupBy(F.col("driverId").alias("__d")).agg(F.min("file_date").alias("__first"))
    flagged = groups.join(first_seen, F.col("driverId") == F.col("__d"), "left")
    unknown = flagged.groupBy("file_date").agg(F.sum(F.when(
        F.col("__first").isNull() | (F.col("__first") > F.col("file_date")), F.col("__n"))
        .otherwise(0)).alias("unknown_driver_rows"))
    return (per_day.join(unknown, "file_date")
            .select(F.lit(feed).alias("feed"), "file_date", F.col("row_count").cast("bigint"),
                    (F.col("row_count") - F.col("__distinct")).cast("bigint").alias("repeat_rows"),
                    "race_count", F.col("unknown_driver_rows").cast("bigint")))


def stream_delivery_audit(spark: SparkSession, root: str, out_path: str, checkpoint_root: str,
                          pattern: str = LANDING_PATTERN,
                          max_files_per_trigger: int | None = None) -> None:
    """Maintain the per-feed, per-delivery audit table as deliveries land.

    Deliveries that received rows are recomputed whole; a drivers delivery
    recomputes every later delivery of the race feeds, whose unknown-driver
    counts it can change. Audit partitions (feed, delivery) are replaced.
    """
    source = DeliveryLog(spark, root, pattern)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        arrived = _arrived(batch)
        driver_days = [d for f, d in arrived if f == "drivers"]
        drivers = source.feed("drivers")
        for feed in RACE_FEEDS:
            days = {d for f, d in arrived if f == feed}
            if driver_days:
                days |= {d for d in source.delivery_dates([feed]) if d >= min(driver_days)}
            if not days:
                continue
            audit = delivery_audit(source.feed(feed, dates=sorted(days)), drivers, feed)
            writers.replace_partitions(audit, out_path, ["feed", "file_date"])

    run_available(arrivals(spark, root, RACE_FEEDS + ["drivers"], pattern, max_files_per_trigger),
                  handle, f"{checkpoint_root}/audit")


# -- jobs over the delivered feed tables --------------------------------------

AUDIT_SCHEMA = ("row_count BIGINT, repeat_rows BIGINT, race_count BIGINT, "
                "unknown_driver_rows BIGINT, feed STRING, file_date STRING")


def ingest_new_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed results after streaming in every delivery of the feed tables."""
    work = fresh_dir(spark, "stream-ingest")
    lake = Lake(spark, f"{work}/lake")
    ingest_new_deliveries(spark, source_dir, lake, f"{work}/checkpoints", LOG_STREAM_PATTERN)
    return lake.processed("results").select("result_id", "driver_id", "constructor_id", "position",
                                            "points", "file_date", "race_id")


def stream_driver_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings kept current by streaming every delivery through both layers."""
    work = fresh_dir(spark, "stream-standings")
    lake = Lake(spark, f"{work}/lake")
    stream_process_deliveries(spark, source_dir, lake, f"{work}/checkpoints", LOG_STREAM_PATTERN)
    return lake.mart("driver_standings")


def stream_delivery_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and delivery: rows, exact repeats, races and unknown-driver rows."""
    work = fresh_dir(spark, "stream-audit")
    out = f"{work}/audit"
    stream_delivery_audit(spark, source_dir, out, f"{work}/checkpoints", LOG_STREAM_PATTERN)
    return spark.read.schema(AUDIT_SCHEMA).parquet(out).select(
        "feed", "file_date", "row_count", "repeat_rows", "race_count", "unknown_driver_rows")


# -- reference SQL ------------------------------------------------------------

INGEST_NEW_DELIVERIES_SQL = PROCESSED_STATE_SQL + """
SELECT result_id, driver_id, constructor_id, position, points, file_date, race_id FROM p_results"""

STREAM_DRIVER_STANDINGS_SQL = STANDINGS_SQL + "SELECT * FROM driver_standings"

STREAM_DELIVERY_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, t.file_date, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed} x WHERE x.file_date = t.file_date))
         AS repeat_rows,
       count(DISTINCT raceId) AS race_count,
       count(*) FILTER (WHERE f.first_fd IS NULL OR f.first_fd > t.file_date) AS unknown_driver_rows
FROM {feed} t LEFT JOIN (SELECT driverId, min(file_date) AS first_fd FROM drivers GROUP BY driverId) f
  ON t.driverId = f.driverId
GROUP BY t.file_date""" for feed in RACE_FEEDS)
