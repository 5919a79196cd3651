"""Repairs of loaded layers: late dimension rows, and deliveries that should not have come.

Both work out what the mart should hold, compare it with what it holds by a fingerprint
of each race, and rewrite only the races that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.state import bounded, latest_partitions, latest_rows
from pitwall.plans.lake import DEFAULT_SOURCE, Lake, processed_rows
from pitwall.plans.loads import each_feed, processed_through, rebuild_calculated, replace_races
from pitwall.plans.marts import MART_COLUMNS, mart_rows, race_results_current, race_results_replayed
from pitwall.session import work_root
from pitwall.sinks import writers
from pitwall.sources.feeds import DIMENSION, FEEDS
from pitwall.sources.readers import DeliveryLog

COMPARED = [name for name in MART_COLUMNS if name != "created_date"]


def _fingerprint(rows: DataFrame) -> DataFrame:
    """A sum that tells whether a race has the same mart rows, however often each is repeated."""
    return rows.groupBy("race_id").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*COMPARED).cast("decimal(38,0)")).alias("total"))


def replace_differing_races(lake: Lake, expected: DataFrame) -> DataFrame:
    """Make the race results mart equal ``expected``; returns the ids of the races it rewrote."""
    work_root(lake.spark)
    expected = expected.checkpoint(eager=True)
    held, wanted = _fingerprint(lake.mart("race_results")), _fingerprint(expected)
    same = ["race_id", "n", "total"]
    differing = held.join(wanted, same, "left_anti").unionAll(wanted.join(held, same, "left_anti")).select("race_id").distinct().checkpoint(eager=True)
    if not differing.isEmpty():
        replace_races(lake, expected.join(differing, "race_id", "left_semi").select(*MART_COLUMNS), differing)
    return differing


def _current_mart(lake: Lake, carry=()) -> DataFrame:
    return race_results_current(*(lake.processed(feed) for feed in ("results", "races", "circuits", "drivers", "constructors")), carry=carry)


def _by_result(rows: DataFrame, side: str) -> DataFrame:
    """Each result's season, number of mart rows and values; repeated rows of a result are equal."""
    return rows.groupBy("race_id", "result_id").agg(
        F.count("*").alias(f"rows_{side}"), F.max("race_year").alias(f"race_year_{side}"), F.min(F.xxhash64(*COMPARED)).alias(f"values_{side}"))


def repair_late_dimensions(source, lake: Lake) -> DataFrame:
    """Bring the marts up to date with drivers, teams, races and circuits that came or changed after their results.

    Reports each race whose rows differ: its season and rows before and after, the results
    that had no row, and those with other values. The mart must be as the loads left it.
    """
    loaded = lake.mart("race_results").select("race_id", "file_date").distinct()
    results = processed_rows(source.feed("results"), FEEDS["results"], DEFAULT_SOURCE).join(loaded, ["race_id", "file_date"], "left_semi")
    before = _by_result(mart_rows(results, source, carry=["result_id"]), "before")
    after = _by_result(_current_mart(lake, ["result_id"]), "after")
    report = before.join(after, ["race_id", "result_id"], "full").groupBy("race_id").agg(
        F.max("race_year_before").alias("race_year_before"), F.max("race_year_after").alias("race_year_after"),
        F.coalesce(F.sum("rows_before"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("rows_after"), F.lit(0)).alias("rows_after"),
        F.count_if(F.col("values_before").isNull()).alias("recovered_results"),
        F.count_if(F.col("values_before") != F.col("values_after")).alias("changed_results")).checkpoint(eager=True)
    return report.join(replace_differing_races(lake, _current_mart(lake)), "race_id", "left_semi")


class Without:
    """A source of deliveries as if those of one date had never come."""

    def __init__(self, source, date: str):
        self.source = source
        self.date = date

    def feed(self, feed: str, upto: str | None = None, dates=None) -> DataFrame:
        return self.source.feed(feed, upto=upto, dates=dates).where(F.col("file_date") != self.date)


def _take_back_processed(source: Without, lake: Lake, feed: str) -> None:
    """Let every race or dimension row that comes from the delivery fall back to its latest other one, or go."""
    spec, path = FEEDS[feed], lake.processed_path(feed)
    rest = source.feed(feed)
    if spec.kind == DIMENSION:
        table = processed_rows(latest_rows(rest, spec.key), spec, DEFAULT_SOURCE)
        seasons = [] if not spec.partition_by else (lake.processed(feed).select(*spec.partition_by).distinct()
                                                    .join(table.select(*spec.partition_by).distinct(), list(spec.partition_by), "left_anti").collect())
        if seasons:
            writers.empty_partitions(lake.spark, path, lake.processed(feed).schema, [row.asDict() for row in seasons])
        writers.overwrite(table, path, spec.partition_by)
        return
    touched, few = bounded(lake.processed(feed).where(F.col("file_date") == source.date).select("race_id").distinct())
    rows = rest.join(F.broadcast(touched) if few else touched, F.col(spec.race_key) == F.col("race_id"), "left_semi")
    rows = processed_rows(latest_partitions(rows, spec.race_key), spec, DEFAULT_SOURCE).checkpoint(eager=True)
    lake.replace_races(feed, rows, touched)


def _race_summary(lake: Lake, side: str) -> DataFrame:
    rows = F.count("*").cast("long")
    results = lake.processed("results").groupBy("race_id").agg(F.max("file_date").alias(f"file_date_{side}"), rows.alias(f"results_rows_{side}"))
    mart = lake.mart("race_results").groupBy("race_id").agg(rows.alias(f"mart_rows_{side}"), F.sum("points").alias(f"mart_points_{side}"))
    return results.join(mart, "race_id", "left").checkpoint(eager=True)


def withdraw_delivery(source, lake: Lake, date: str) -> DataFrame:
    """Take a delivery back out of both layers, as if it had never come, and report each race before and after.

    Mart rows of later deliveries that used a dimension row of this one change as well.
    A date without a delivery changes nothing.
    """
    work_root(lake.spark)
    before = _race_summary(lake, "before")
    rest = Without(source, date)

    def take_back(feed: str) -> None:
        if source.has_delivery(date, [feed]):
            _take_back_processed(rest, lake, feed)

    def build(taken_back: dict[str, None]) -> None:
        if replace_differing_races(lake, race_results_replayed(rest)).isEmpty():
            rebuild_calculated(lake)  # else done with the races

    if source.has_delivery(date):
        each_feed(lake.spark, take_back, build)
    pairs = [f"{name}_{side}" for name in ("file_date", "results_rows", "mart_rows", "mart_points") for side in ("before", "after")]
    return (before.join(_race_summary(lake, "after"), "race_id", "left").select("race_id", *pairs)
            .fillna(0, [name for name in pairs if "_rows_" in name]))


def repair_late_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery, then repair what later dimension rows changed."""
    return repair_late_dimensions(DeliveryLog(spark, source_dir), processed_through(spark, source_dir))


def _last_correction(source: DeliveryLog) -> str | None:
    """The last delivery that brought a race again which an earlier one had, else the last of all."""
    first: Column = F.min("file_date").alias("first")
    held = source.feed("results").groupBy("raceId").agg(first, F.max("file_date").alias("last"))
    row = held.agg(F.max(F.when(F.col("first") < F.col("last"), F.col("last"))), F.max("last")).first()
    return row[0] or row[1]


def withdraw_delivery_job(spark: SparkSession, source_dir: str, date: str | None = None) -> DataFrame:
    """Load every delivery, then take one back: by default the last that corrected a race."""
    source = DeliveryLog(spark, source_dir)
    return withdraw_delivery(source, processed_through(spark, source_dir), date or _last_correction(source))
