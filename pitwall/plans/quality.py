"""Data-quality checks on delivered feeds: quarantine, orphans, corrections.

* :func:`validate_results` splits a results delivery into rows the marts can
  use and rows to quarantine, with the first failing check as the reason.
* :func:`referential_check_query` counts fact rows whose ids point nowhere.
* :func:`delivery_changes_query` lists races delivered more than once.

Reference lookups are per-id aggregates (first delivery of each id), small
tables joined after a size check; duplicate detection is a hash aggregate
over all columns, so copies never meet in a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.state import join_small
from pitwall.plans.lake import DEFAULT_SOURCE, Lake, load_deliveries, processed_state
from pitwall.plans.loads import FrameSource
from pitwall.plans.state_sql import PROCESSED_STATE_SQL
from pitwall.session import fresh_dir
from pitwall.sinks import writers
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog

RESULT_KEYS = ["resultId", "raceId", "driverId", "constructorId"]


def _first_delivery(dim: DataFrame, key: str, alias: str) -> DataFrame:
    return dim.groupBy(F.col(key).alias(f"__{alias}_id")).agg(
        F.min("file_date").alias(f"__{alias}_first"))


def validate_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered results rows into (passing, failing-with-reason).

    Checks in order, first failure wins: a null key; a race, driver or
    constructor id with no row delivered on or before the row's delivery;
    an exact copy of another row of the same delivery (all copies but one).
    """
    checked = results
    for dim, key, alias in ((races, "raceId", "race"), (drivers, "driverId", "driver"),
                            (constructors, "constructorId", "constructor")):
        checked = join_small(checked, _first_delivery(dim, key, alias),
                             F.col(key) == F.col(f"__{alias}_id"), "left")

    def unknown(alias):
        first = F.col(f"__{alias}_first")
        return first.isNull() | (first > F.col("file_date"))

    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in RESULT_KEYS])
    reason = (F.when(null_key, "null_key").when(unknown("race"), "unknown_race")
              .when(unknown("driver"), "unknown_driver")
              .when(unknown("constructor"), "unknown_constructor"))
    columns = results.columns
    checked = checked.select(*columns, reason.alias("reason"))
    failed_early = checked.where(F.col("reason").isNotNull())
    groups = (checked.where(F.col("reason").isNull()).drop("reason")
              .groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies")))
    passing = groups.drop("__copies")
    repeats = (groups.where(F.col("__copies") > 1)
               .withColumn("__n", F.explode(F.sequence(F.lit(2), F.col("__copies"))))
               .select(*columns, F.lit("repeat").alias("reason")))
    return passing, failed_early.unionByName(repeats)


def validate_results_delivery_job(spark: SparkSession, source_dir: str,
                                  data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Quarantine unusable results rows of every delivery; load the rest."""
    log = DeliveryLog(spark, source_dir)
    passing, failing = validate_results(log.feed("results"), log.feed("races"),
                                        log.feed("drivers"), log.feed("constructors"))
    lake = Lake(spark, fresh_dir(spark, "validated"))
    writers.overwrite(failing, f"{lake.root}/quarantine/results", ["file_date"])
    load_deliveries(FrameSource({"results": passing}), lake, "results", data_source=data_source)
    quarantine = spark.read.schema(failing.schema).parquet(f"{lake.root}/quarantine/results")
    return quarantine.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                             F.col("driverId").alias("driver_id"), "file_date", "reason")


VALIDATE_RESULTS_DELIVERY_SQL = """
WITH rf AS (SELECT raceId, min(file_date) AS f FROM races GROUP BY raceId),
df AS (SELECT driverId, min(file_date) AS f FROM drivers GROUP BY driverId),
cf AS (SELECT constructorId, min(file_date) AS f FROM constructors GROUP BY constructorId),
checked AS (
  SELECT r.*, CASE
    WHEN r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL OR r.constructorId IS NULL
      THEN 'null_key'
    WHEN rf.f IS NULL OR rf.f > r.file_date THEN 'unknown_race'
    WHEN df.f IS NULL OR df.f > r.file_date THEN 'unknown_driver'
    WHEN cf.f IS NULL OR cf.f > r.file_date THEN 'unknown_constructor' END AS early
  FROM results r LEFT JOIN rf ON r.raceId = rf.raceId LEFT JOIN df ON r.driverId = df.driverId
  LEFT JOIN cf ON r.constructorId = cf.constructorId),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY resultId, raceId, driverId, constructorId, number, grid,
      position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank,
      fastestLapTime, fastestLapSpeed, statusId, file_date ORDER BY resultId) AS copy_no
  FROM checked WHERE early IS NULL)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date, early AS reason
FROM checked WHERE early IS NOT NULL
UNION ALL
SELECT resultId, raceId, driverId, file_date, 'repeat' FROM numbered WHERE copy_no > 1"""


# Fact feed, referenced dimension, fact id column, dimension processed id column.
REFERENCE_PAIRS = [
    ("results", "race", "race_id", "races", "race_id"),
    ("results", "driver", "driver_id", "drivers", "driver_id"),
    ("results", "constructor", "constructor_id", "constructors", "constructor_id"),
    ("qualifying", "race", "race_id", "races", "race_id"),
    ("qualifying", "driver", "driver_id", "drivers", "driver_id"),
    ("qualifying", "constructor", "constructor_id", "constructors", "constructor_id"),
    ("lap_times", "race", "race_id", "races", "race_id"),
    ("lap_times", "driver", "driver_id", "drivers", "driver_id"),
    ("pit_stops", "race", "race_id", "races", "race_id"),
    ("pit_stops", "driver", "driver_id", "drivers", "driver_id"),
    ("races", "circuit", "circuit_id", "circuits", "circuit_id"),
]


def referential_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose id is null or matches no row of the referenced table, per checked pair."""
    log = DeliveryLog(spark, source_dir)
    states = {name: processed_state(log, name) for name in FEEDS}
    counts = []
    for feed, ref, col, dim, dim_col in REFERENCE_PAIRS:
        ids = states[dim].select(F.col(dim_col).alias("__ref")).distinct()
        orphans = states[feed].select(col).join(ids, F.col(col) == F.col("__ref"), "left_anti")
        counts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                      .select(F.lit(feed).alias("feed"), F.lit(ref).alias("reference"), "orphan_rows"))
    return reduce(DataFrame.unionByName, counts)


REFERENTIAL_CHECK_SQL = PROCESSED_STATE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{ref}' AS reference, count(*) AS orphan_rows FROM p_{feed} f "
    f"WHERE f.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM p_{dim} d WHERE d.{dim_col} = f.{col})"
    for feed, ref, col, dim, dim_col in REFERENCE_PAIRS)


RACE_FEEDS = ["results", "qualifying", "lap_times", "pit_stops"]


def delivery_changes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races delivered more than once per feed, with first and last delivery and row counts."""
    log = DeliveryLog(spark, source_dir)
    frames = []
    for feed in RACE_FEEDS:
        per_delivery = log.feed(feed).groupBy("raceId", "file_date").agg(
            F.count(F.lit(1)).alias("__rows"))
        per_race = per_delivery.groupBy("raceId").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
            F.min_by("__rows", "file_date").alias("rows_first"),
            F.max_by("__rows", "file_date").alias("rows_last"))
        frames.append(per_race.where(F.col("deliveries") >= 2).select(
            F.lit(feed).alias("feed"), F.col("raceId").alias("race_id"), "deliveries",
            "first_file_date", "last_file_date", "rows_first", "rows_last"))
    return reduce(DataFrame.unionByName, frames)


DELIVERY_CHANGES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, raceId AS race_id, count(*) AS deliveries, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date, arg_min(n, file_date) AS rows_first,
       arg_max(n, file_date) AS rows_last
FROM (SELECT raceId, file_date, count(*) AS n FROM {feed} GROUP BY raceId, file_date)
GROUP BY raceId HAVING count(*) >= 2""" for feed in RACE_FEEDS)
