"""Loading deliveries through both layers.

* :func:`process_delivery` - one dated delivery: the eight feed loads, the
  race results mart for that delivery, the standings of the seasons it
  touches, and ``calculated_race_results``. A date with no delivery changes
  nothing.
* :func:`backfill` - many deliveries in one job per table: each race keeps
  its last delivery, each dimension row its latest version, and the marts are
  built as the per-delivery jobs would have left them.
* :func:`full_refresh` - both layers rebuilt from every delivery, with the
  mart joined to the *current* dimension rows throughout.

The ``*_job`` functions run these over a folder of delivered feeds into a
new lake under the shared working folder and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.rankings import standings
from pitwall.operators.state import latest_partitions, not_held_newer
from pitwall.plans.lake import (DEFAULT_SOURCE, MART_PARTITIONS, Lake, load_deliveries,
                                load_stamps, processed_state)
from pitwall.plans.marts import (CONSTRUCTOR_STANDINGS_GROUP, DRIVER_STANDINGS_GROUP,
                                 calculated_race_results, mart_rows, mart_runs,
                                 race_results_current)
from pitwall.plans.state_sql import PROCESSED_STATE_SQL, STANDINGS_SQL
from pitwall.session import fresh_dir, run_together, work_root
from pitwall.sinks import writers
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog

PROCESSED_TABLES = list(FEEDS)
# The feeds that the marts are made from.
MART_FEEDS = ("circuits", "races", "constructors", "drivers", "results")
MART_TABLES = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]
STANDINGS_GROUPS = {"driver_standings": DRIVER_STANDINGS_GROUP,
                    "constructor_standings": CONSTRUCTOR_STANDINGS_GROUP}


class FrameSource:
    """Delivered rows already in DataFrames, one per feed (declared columns plus ``file_date``)."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def has_delivery(self, date: str, feeds=None) -> bool:
        for name in feeds or self.frames:
            if self.frames[name].where(F.col("file_date") == date).limit(1).count():
                return True
        return False

    def feed(self, feed: str, upto: str | None = None, dates=None) -> DataFrame:
        df = self.frames[feed]
        if upto is not None:
            df = df.where(F.col("file_date") <= F.lit(upto))
        if dates is not None:
            df = df.where(F.col("file_date").isin(list(dates)))
        return df


def each_feed(spark: SparkSession, load: Callable, build: Callable | None = None) -> dict:
    """Call ``load`` with every feed, side by side, and return its results by feed.

    ``build`` makes the marts. It gets the results of the feeds they are made from as soon
    as these are loaded, so it does not wait for the lap times, which take the longest.
    """
    def mart_feeds() -> dict:
        loaded = dict(zip(MART_FEEDS, run_together(spark, [partial(load, feed) for feed in MART_FEEDS])))
        if build is not None:
            build(loaded)
        return loaded

    work_root(spark)
    others = [feed for feed in FEEDS if feed not in MART_FEEDS]
    loaded, *rest = run_together(spark, [mart_feeds] + [partial(load, feed) for feed in others])
    loaded |= dict(zip(others, rest))
    return {feed: loaded[feed] for feed in FEEDS}


def load_all_feeds(source, lake: Lake, dates=None, upto: str | None = None, data_source: str = DEFAULT_SOURCE,
                   at=None, build: Callable | None = None) -> dict[str, DataFrame]:
    """Load the given deliveries of all eight feeds into the processed layer.

    The feeds are loaded side by side, and ``build`` makes the marts (:func:`each_feed`).
    Returns, per feed, the processed rows the load wrote.
    """
    load = partial(load_deliveries, source, lake, dates=dates, upto=upto, data_source=data_source, at=at)
    return each_feed(lake.spark, load, build)


def _standings_of(rows: DataFrame, table: str) -> DataFrame:
    return standings(rows, "race_year", STANDINGS_GROUPS[table])


def refresh_affected_seasons(lake: Lake, rows: DataFrame, left=()) -> list[int]:
    """Recompute both standings for the seasons of some mart rows, from all their mart rows.

    ``left`` names more seasons, such as those that a race has moved out of. The
    seasons are a short list, so they are collected once; only their
    partitions are read from the mart and replaced in the standings.
    """
    touched = sorted({row[0] for row in rows.select("race_year").where("race_year is not null").distinct().collect()} | set(left))
    season_rows = lake.mart("race_results").where(F.col("race_year").isin(touched))
    gone = set(left)
    if gone:
        gone -= {row[0] for row in season_rows.select("race_year").distinct().collect()}

    def refresh(table: str) -> None:
        writers.replace_partitions(_standings_of(season_rows, table), lake.mart_path(table), ["race_year"])
        writers.empty_partitions(lake.spark, lake.mart_path(table), lake.mart(table).schema, [{"race_year": year} for year in sorted(gone)])

    run_together(lake.spark, [partial(refresh, table) for table in STANDINGS_GROUPS])
    return touched


def replace_races(lake: Lake, rows: DataFrame, races: DataFrame | None = None) -> None:
    """Put mart rows in place of their races' older ones, and refresh their seasons.

    Races that the mart holds from a newer delivery are left alone, so the order
    of loads does not matter. A race that comes in another season than before
    leaves its old one. With ``races`` (race_id), exactly these are replaced,
    whatever the mart holds of them; those that have no rows any more are
    gone. Only the seasons that these races are or were in are read and written.
    """
    path = lake.mart_path("race_results")
    work_root(lake.spark)
    rows = rows.checkpoint(eager=True)  # written and then read again for the seasons
    before = set()
    if lake.has(path):
        if races is None:
            rows = not_held_newer(rows, lake.mart("race_results"), "race_id")
        before = writers.replace_keys(rows, lake.mart("race_results"), path, "race_id", *MART_PARTITIONS, races)
    else:
        writers.overwrite(rows, path, MART_PARTITIONS, ["race_id"])
    run_together(lake.spark, [partial(refresh_affected_seasons, lake, rows, before - {None}), partial(rebuild_calculated, lake)])


def rebuild_calculated(lake: Lake) -> None:
    """Replace ``calculated_race_results`` from the processed layer."""
    table = calculated_race_results(lake.processed("results"), lake.processed("races"),
                                    lake.processed("drivers"), lake.processed("constructors"))
    writers.overwrite(table, lake.mart_path("calculated_race_results"))


def process_delivery(source, lake: Lake, file_date: str, data_source: str = DEFAULT_SOURCE,
                     at=None) -> bool:
    """Load one delivery through the processed and presentation layers.

    Returns False, changing nothing, when no feed has rows for the date.
    """
    if not source.has_delivery(file_date):
        return False

    def build(loaded: dict[str, DataFrame]) -> None:
        # The delivery's processed results are exactly the rows this load wrote.
        replace_races(lake, mart_rows(loaded["results"], source, file_date, data_source, at))

    load_all_feeds(source, lake, dates=[file_date], data_source=data_source, at=at, build=build)
    return True


def build_marts(lake: Lake, mart: DataFrame) -> None:
    """Write the mart, both standings (all seasons) and the scored finishes."""
    writers.overwrite(mart, lake.mart_path("race_results"), MART_PARTITIONS, ["race_id"])
    stored = lake.mart("race_results")
    run_together(lake.spark, [partial(rebuild_calculated, lake)] + [
        partial(writers.overwrite, _standings_of(stored, table), lake.mart_path(table), ["race_year"]) for table in STANDINGS_GROUPS])


def backfill(source, lake: Lake, dates=None, upto: str | None = None,
             data_source: str = DEFAULT_SOURCE, at=None) -> None:
    """Load many deliveries at once, leaving both layers as date-by-date loads would.

    Into a lake that has marts already, only the loaded races are replaced.
    """
    chosen = None if dates is None else sorted(set(dates))

    def build(loaded: dict[str, DataFrame]) -> None:
        rows = latest_partitions(mart_runs(source, max(chosen) if chosen else upto, data_source, chosen, at), "race_id")
        if lake.has(lake.mart_path("race_results")):
            replace_races(lake, rows)
        else:
            build_marts(lake, rows)

    load_all_feeds(source, lake, dates=dates, upto=upto, data_source=data_source, at=at, build=build)


def full_refresh(source, lake: Lake, data_source: str = DEFAULT_SOURCE, at=None) -> None:
    """Rebuild both layers from every delivery; the mart uses current dimension rows."""
    def load(feed: str) -> None:
        lake.overwrite_processed(feed, processed_state(source, feed, data_source=data_source, at=at), load_stamps(data_source, at))

    def build(loaded: dict[str, None]) -> None:
        build_marts(lake, race_results_current(lake.processed("results"), lake.processed("races"),
                                               lake.processed("circuits"), lake.processed("drivers"),
                                               lake.processed("constructors"), at))

    each_feed(lake.spark, load, build)


def table_counts(lake: Lake) -> DataFrame:
    """Row count of every table of both layers (repeats counted)."""
    held = {feed: lake.processed(feed) for feed in PROCESSED_TABLES if lake.has(lake.processed_path(feed))}
    held |= {table: lake.mart(table) for table in MART_TABLES if lake.has(lake.mart_path(table))}
    rows = [(name, held[name].count() if name in held else 0) for name in PROCESSED_TABLES + MART_TABLES]
    return lake.spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


# -- jobs over a folder of delivered feeds ------------------------------------

def _new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    return Lake(spark, fresh_dir(spark, label))


def _ingest(spark: SparkSession, source_dir: str, feed: str, upto: str | None,
            data_source: str) -> DataFrame:
    lake = _new_lake(spark)
    load_deliveries(DeliveryLog(spark, source_dir), lake, feed, upto=upto, data_source=data_source)
    return lake.processed(feed)


def ingest_circuits_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                        data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed circuits after every delivery up to ``upto``."""
    return _ingest(spark, source_dir, "circuits", upto, data_source)


def ingest_races_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                     data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed races after every delivery up to ``upto``, stored by season."""
    return _ingest(spark, source_dir, "races", upto, data_source)


def ingest_constructors_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                            data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed constructors after every delivery up to ``upto``."""
    return _ingest(spark, source_dir, "constructors", upto, data_source)


def ingest_drivers_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                       data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed drivers after every delivery up to ``upto``."""
    return _ingest(spark, source_dir, "drivers", upto, data_source)


def ingest_results_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                       data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed results after every delivery up to ``upto``, stored by race."""
    return _ingest(spark, source_dir, "results", upto, data_source)


def ingest_pit_stops_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                         data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed pit stops after every delivery up to ``upto``, stored by race."""
    return _ingest(spark, source_dir, "pit_stops", upto, data_source)


def ingest_lap_times_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                         data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed lap times after every delivery up to ``upto``, stored by race."""
    return _ingest(spark, source_dir, "lap_times", upto, data_source)


def ingest_qualifying_job(spark: SparkSession, source_dir: str, upto: str | None = None,
                          data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed qualifying after every delivery up to ``upto``, stored by race."""
    return _ingest(spark, source_dir, "qualifying", upto, data_source)


def results_rows_per_race_job(spark: SparkSession, source_dir: str,
                              upto: str | None = None) -> DataFrame:
    """Processed result rows per race after a load, highest race id first."""
    table = _ingest(spark, source_dir, "results", upto, DEFAULT_SOURCE)
    return (table.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("race_id").desc()))


def backfill_deliveries_job(spark: SparkSession, source_dir: str, dates=None) -> DataFrame:
    """Processed results after loading a set of deliveries (all by default) in one job."""
    lake = _new_lake(spark)
    backfill(DeliveryLog(spark, source_dir), lake, dates=dates)
    return lake.processed("results").select(
        "result_id", "driver_id", "constructor_id", "position", "position_order", "points",
        "laps", "file_date", "race_id")


def processed_through(spark: SparkSession, source_dir: str, upto: str | None = None) -> Lake:
    """A lake after processing every delivery up to ``upto`` in date order.

    All deliveries but the last are backfilled in one job (the same state as
    running them one by one); the last runs through :func:`process_delivery`.
    """
    log = DeliveryLog(spark, source_dir)
    dates = [d for d in log.delivery_dates() if upto is None or d <= upto]
    lake = _new_lake(spark)
    if not dates:
        return lake
    if len(dates) > 1:
        backfill(log, lake, upto=dates[-2])
    process_delivery(log, lake, dates[-1])
    return lake


def process_delivery_job(spark: SparkSession, source_dir: str, upto: str | None = None) -> DataFrame:
    """Row counts of all twelve tables after processing every delivery up to ``upto``."""
    return table_counts(processed_through(spark, source_dir, upto))


def refresh_affected_seasons_job(spark: SparkSession, source_dir: str,
                                 upto: str | None = None) -> DataFrame:
    """Driver standings after the touched-season refresh of the last delivery."""
    lake = processed_through(spark, source_dir, upto)
    return lake.mart("driver_standings").select(
        "driver_name", "driver_nationality", "constructors_name", "total_points", "win_count",
        "rank", "race_year")


def weekly_standings_leaders_job(spark: SparkSession, source_dir: str, season: int = 2021) -> DataFrame:
    """Who led one season's driver standings after each delivery, replayed in one job.

    The per-delivery mart runs of the season give each race's rows and the
    delivery from which they are current until the race's next run. Each
    run's per-driver totals are spread over the deliveries during which it
    is current (an ``explode`` over delivery indices, bounded by the number
    of deliveries), summed per delivery, ranked, and the leaders kept.
    """
    log = DeliveryLog(spark, source_dir)
    dates = log.delivery_dates()
    if not dates:
        return spark.createDataFrame([], "file_date STRING, driver_name STRING, "
                                     "driver_nationality STRING, constructors_name STRING, "
                                     "total_points DOUBLE, win_count BIGINT")
    index = spark.createDataFrame(list(enumerate(dates)), "idx INT, day STRING")
    runs = mart_runs(log).where(F.col("race_year") == season)
    group = DRIVER_STANDINGS_GROUP
    contrib = runs.groupBy("race_id", "file_date", *group).agg(
        F.sum("points").alias("__pts"), F.count_if(F.col("position") == 1).alias("__wins"))
    w = Window.partitionBy("race_id").orderBy("file_date")
    spans = (contrib.select("race_id", "file_date").distinct()
             .withColumn("__next", F.lead("file_date").over(w))
             .join(index.select(F.col("day").alias("file_date"), F.col("idx").alias("__from")),
                   "file_date")
             .join(index.select(F.col("day").alias("__next"), F.col("idx").alias("__to")),
                   "__next", "left"))
    last = len(dates) - 1
    spans = spans.withColumn("__idx", F.explode(F.sequence(
        F.col("__from"), F.coalesce(F.col("__to") - 1, F.lit(last)))))
    current = contrib.join(spans.select("race_id", "file_date", "__idx"), ["race_id", "file_date"])
    per_day = current.groupBy("__idx", *group).agg(F.sum("__pts").alias("total_points"),
                                                  F.sum("__wins").cast("bigint").alias("win_count"))
    wr = Window.partitionBy("__idx").orderBy(F.col("total_points").desc(), F.col("win_count").desc())
    leaders = per_day.withColumn("__rank", F.rank().over(wr)).where(F.col("__rank") == 1)
    return (leaders.join(index.withColumnRenamed("idx", "__idx"), "__idx")
            .select(F.col("day").alias("file_date"), *group, "total_points", "win_count"))


# -- reference SQL -----------------------------------------------------------

RESULTS_ROWS_PER_RACE_SQL = PROCESSED_STATE_SQL + """
SELECT race_id, count(*) AS row_count FROM p_results GROUP BY race_id ORDER BY race_id DESC"""

BACKFILL_DELIVERIES_SQL = PROCESSED_STATE_SQL + """
SELECT result_id, driver_id, constructor_id, position, position_order, points, laps, file_date, race_id
FROM p_results"""

_COUNTS_BODY = """
SELECT 'circuits' AS table_name, count(*) AS row_count FROM p_circuits
UNION ALL SELECT 'races', count(*) FROM p_races
UNION ALL SELECT 'constructors', count(*) FROM p_constructors
UNION ALL SELECT 'drivers', count(*) FROM p_drivers
UNION ALL SELECT 'results', count(*) FROM p_results
UNION ALL SELECT 'pit_stops', count(*) FROM p_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM p_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM p_qualifying
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_race_results"""

PROCESS_DELIVERY_SQL = STANDINGS_SQL + _COUNTS_BODY

FULL_REFRESH_SQL = PROCESSED_STATE_SQL + """,
race_results AS (
  SELECT r.position, r.points, ra.race_year, d.name AS driver_name, d.nationality AS driver_nationality,
         co.name AS constructors_name
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  JOIN p_circuits ci ON ra.circuit_id = ci.circuit_id
  JOIN p_drivers d ON r.driver_id = d.driver_id
  JOIN p_constructors co ON r.constructor_id = co.constructor_id),
driver_standings AS (SELECT DISTINCT race_year, driver_name, driver_nationality, constructors_name
                     FROM race_results),
constructor_standings AS (SELECT DISTINCT race_year, constructors_name FROM race_results),
calculated_race_results AS (
  SELECT r.* FROM p_results r JOIN p_drivers d ON r.driver_id = d.driver_id
  JOIN p_constructors co ON r.constructor_id = co.constructor_id
  JOIN p_races ra ON r.race_id = ra.race_id WHERE r.position BETWEEN 1 AND 10)
""" + _COUNTS_BODY

REFRESH_AFFECTED_SEASONS_SQL = STANDINGS_SQL + "SELECT * FROM driver_standings"

WEEKLY_STANDINGS_LEADERS_SQL = STANDINGS_SQL + """,
runs AS (SELECT * FROM mart_joined WHERE race_year = 2021),
days AS (SELECT DISTINCT file_date AS d FROM (
  SELECT file_date FROM results UNION ALL SELECT file_date FROM races
  UNION ALL SELECT file_date FROM circuits UNION ALL SELECT file_date FROM constructors
  UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM pit_stops
  UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)),
active AS (SELECT days.d, r.race_id, max(r.file_date) AS fd
           FROM days JOIN (SELECT DISTINCT race_id, file_date FROM runs) r ON r.file_date <= days.d
           GROUP BY days.d, r.race_id),
rows_at AS (SELECT a.d, m.* FROM active a JOIN runs m ON m.race_id = a.race_id AND m.file_date = a.fd),
st AS (SELECT d, driver_name, driver_nationality, constructors_name, sum(points) AS total_points,
              count(CASE WHEN position = 1 THEN 1 END) AS win_count
       FROM rows_at GROUP BY ALL),
rk AS (SELECT *, rank() OVER (PARTITION BY d ORDER BY total_points DESC, win_count DESC) AS rnk FROM st)
SELECT d AS file_date, driver_name, driver_nationality, constructors_name, total_points, win_count
FROM rk WHERE rnk = 1"""
