"""The presentation layer: the race results mart and what follows from it.

``race_results`` joins each delivery's results to races, circuits, drivers
and constructors as loaded up to that delivery. Two forms compute it:

* :func:`mart_rows` - the mart rows of any results, for the per-delivery job and over
  the processed layer; it replaces the races its output holds;
* :func:`race_results_replayed` - the mart after a whole run of deliveries
  in one declarative job: each results row is joined to the dimension
  versions current at its delivery (an as-of join on the id), and each race
  keeps the output of its last delivery that produced rows.

Both give the same mart; tests check that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.rankings import standings, top_ten_score
from pitwall.operators.state import as_of_versions, join_as_of, latest_partitions
from pitwall.plans.lake import DEFAULT_SOURCE, processed_rows, processed_state
from pitwall.sources.feeds import FEEDS

MART_COLUMNS = ["grid", "fastest_lap_time", "race_time", "laps", "points", "position", "file_date",
                "race_year", "race_name", "race_date", "circuit_location", "driver_name",
                "driver_number", "driver_nationality", "constructors_name", "created_date", "race_id"]

DRIVER_STANDINGS_GROUP = ["driver_name", "driver_nationality", "constructors_name"]
CONSTRUCTOR_STANDINGS_GROUP = ["constructors_name"]


def _run_time(at) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def _dimension_sides(races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame, carry=()):
    """Processed dimension rows narrowed and renamed for the mart join.

    ``carry`` names extra columns (such as as-of ranges) kept on every side.
    """
    extra = [F.col(c) for c in carry]
    r = races.select(F.col("race_id").alias("__race_id"), "race_year",
                     F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
                     F.col("circuit_id").alias("__circuit_id"), *extra)
    c = circuits.select(F.col("circuit_id").alias("__c_id"),
                        F.col("name").alias("circuit_location"), *extra)
    d = drivers.select(F.col("driver_id").alias("__d_id"), F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), *extra)
    k = constructors.select(F.col("constructor_id").alias("__k_id"),
                            F.col("name").alias("constructors_name"), *extra)
    return r, c, d, k


def _mart_select(df: DataFrame, at, carry=()) -> DataFrame:
    return df.select(
        *carry,
        "grid", "fastest_lap_time", F.col("time").alias("race_time"), "laps", "points", "position",
        "file_date", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "constructors_name",
        _run_time(at).alias("created_date"), "race_id")


def mart_rows(results: DataFrame, source, upto: str | None = None, data_source: str = DEFAULT_SOURCE,
              at=None, carry=()) -> DataFrame:
    """The mart rows of processed ``results``, whenever they are loaded, with more of their columns if asked.

    Each row is joined to the dimension versions current at its own delivery,
    so loading an old delivery again gives the rows it gave the first time.
    Rows without a match on any side (including null ids) are dropped.
    """
    def versions(feed, key, *columns):
        rows = processed_rows(source.feed(feed, upto=upto), FEEDS[feed], data_source, at)
        return as_of_versions(rows.select(key, *columns, "file_date"), key)

    races, circuits, drivers, constructors = _dimension_sides(
        versions("races", "race_id", "race_year", "name", "race_timestamp", "circuit_id"), versions("circuits", "circuit_id", "name"),
        versions("drivers", "driver_id", "name", "number", "nationality"), versions("constructors", "constructor_id", "name"),
        carry=("__valid_from", "__valid_to"))
    joined = join_as_of(results, races, "race_id", "__race_id")
    joined = join_as_of(joined, circuits, "__circuit_id", "__c_id")
    joined = join_as_of(joined, drivers, "driver_id", "__d_id")
    joined = join_as_of(joined, constructors, "constructor_id", "__k_id")
    return _mart_select(joined, at, carry)


def mart_runs(source, upto: str | None = None, data_source: str = DEFAULT_SOURCE, dates=None,
              at=None, seasons=None) -> DataFrame:
    """Every output row of the per-delivery mart job, for every delivery up to ``upto``.

    ``dates`` limits the results to some deliveries, ``seasons`` to races that
    any delivery placed in these seasons. A race has one set of rows per delivery
    that produced any.
    """
    results = processed_rows(source.feed("results", upto=upto, dates=dates), FEEDS["results"], data_source, at)
    if seasons is not None:
        races = processed_rows(source.feed("races", upto=upto), FEEDS["races"], data_source, at)
        results = results.join(races.where(F.col("race_year").isin(list(seasons))).select("race_id"), "race_id", "left_semi")
    return mart_rows(results, source, upto, data_source, at)


def race_results_replayed(source, upto: str | None = None, data_source: str = DEFAULT_SOURCE,
                          at=None, seasons=None) -> DataFrame:
    """The race results mart after running the per-delivery job for every delivery up to ``upto``.

    Each race keeps the rows of its last delivery whose run produced rows. With
    ``seasons``, only these seasons' races are joined and returned.
    """
    mart = latest_partitions(mart_runs(source, upto, data_source, at=at, seasons=seasons), "race_id")
    return mart if seasons is None else mart.where(F.col("race_year").isin(list(seasons)))


def race_results_current(results: DataFrame, races: DataFrame, circuits: DataFrame,
                         drivers: DataFrame, constructors: DataFrame, at=None, carry=()) -> DataFrame:
    """The mart rebuilt from scratch: every current results row with current dimension rows."""
    r, c, d, k = _dimension_sides(races, circuits, drivers, constructors)
    joined = (results
              .join(r, F.col("race_id") == F.col("__race_id"))
              .join(c, F.col("__circuit_id") == F.col("__c_id"))
              .join(d, F.col("driver_id") == F.col("__d_id"))
              .join(k, F.col("constructor_id") == F.col("__k_id")))
    return _mart_select(joined, at, carry)


def standings_of(mart: DataFrame, which: str = "driver") -> DataFrame:
    """Driver or constructor standings from race results mart rows."""
    group = DRIVER_STANDINGS_GROUP if which == "driver" else CONSTRUCTOR_STANDINGS_GROUP
    return standings(mart, "race_year", group)


def calculated_race_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame, best: int = 1, worst: int = 10) -> DataFrame:
    """Top-ten finishes scored on one scale: ``11 - position``.

    Inner joins on driver, constructor and race; null positions and places
    outside 1..10 are dropped.
    """
    top = results.where(F.col("position").between(best, worst))
    d = drivers.select(F.col("driver_id").alias("__d_id"), F.col("name").alias("driver_name"))
    k = constructors.select(F.col("constructor_id").alias("__k_id"), F.col("name").alias("team_name"))
    r = races.select(F.col("race_id").alias("__race_id"), "race_year")
    joined = (top.join(d, F.col("driver_id") == F.col("__d_id"))
              .join(k, F.col("constructor_id") == F.col("__k_id"))
              .join(r, F.col("race_id") == F.col("__race_id")))
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         top_ten_score(F.col("position"), best, worst).alias("calculated_points"))


def calculated_from_source(source, upto: str | None = None) -> DataFrame:
    """:func:`calculated_race_results` over the processed state after all deliveries."""
    return calculated_race_results(processed_state(source, "results", upto),
                                   processed_state(source, "races", upto),
                                   processed_state(source, "drivers", upto),
                                   processed_state(source, "constructors", upto))
