"""Queries over the processed dimension tables: filters, joins, ranks, text.

Each ``*_query`` takes a session and the folder of delivered feeds and reads
the processed state after every delivery. ``*_SQL`` states the same result
in SQL over the delivered feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.text import blank_piece, joined_ref
from pitwall.plans.lake import processed_state
from pitwall.plans.state_sql import PROCESSED_STATE_SQL
from pitwall.sources.readers import DeliveryLog


def _state(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return processed_state(DeliveryLog(spark, source_dir), feed)


def races_of_season_rounds_query(spark: SparkSession, source_dir: str, season: int = 2010,
                                 last_round: int = 5) -> DataFrame:
    """The first rounds of one season."""
    races = _state(spark, source_dir, "races")
    return (races.where((F.col("race_year") == season) & (F.col("round") <= last_round))
            .select("race_id", "round", "circuit_id", "name", "race_timestamp", "race_year"))


RACES_OF_SEASON_ROUNDS_SQL = PROCESSED_STATE_SQL + """
SELECT race_id, round, circuit_id, name, race_timestamp, race_year FROM p_races
WHERE race_year = 2010 AND round <= 5"""


def young_drivers_by_nationality_query(spark: SparkSession, source_dir: str,
                                       nationality: str = "British", born_after: str = "1990-01-01",
                                       any_age: str = "Polish") -> DataFrame:
    """Drivers of one nationality born after a date, or of another at any age; youngest first."""
    drivers = _state(spark, source_dir, "drivers")
    keep = (((F.col("nationality") == nationality) & (F.col("dob") > F.lit(born_after).cast("date")))
            | (F.col("nationality") == any_age))
    return (drivers.where(keep)
            .select("driver_id", "name", "nationality", F.col("dob").alias("date_of_birth"))
            .orderBy(F.col("date_of_birth").desc_nulls_last(), "driver_id"))


YOUNG_DRIVERS_BY_NATIONALITY_SQL = PROCESSED_STATE_SQL + """
SELECT driver_id, name, nationality, dob AS date_of_birth FROM p_drivers
WHERE (nationality = 'British' AND dob > DATE '1990-01-01') OR nationality = 'Polish'
ORDER BY dob DESC"""


def _circuit_and_race_sides(spark, source_dir, max_circuit: int = 70, season: int = 2019):
    circuits = (_state(spark, source_dir, "circuits").where(F.col("circuit_id") < max_circuit)
                .select("circuit_id", F.col("name").alias("circuit_name"), "location", "country"))
    races = (_state(spark, source_dir, "races").where(F.col("race_year") == season)
             .select("race_id", F.col("name").alias("race_name"), "round",
                     F.col("circuit_id").alias("race_circuit_id")))
    return circuits, races


def _circuit_race_join(spark, source_dir, how: str) -> DataFrame:
    circuits, races = _circuit_and_race_sides(spark, source_dir)
    return circuits.join(races, F.col("circuit_id") == F.col("race_circuit_id"), how)


def circuits_races_inner_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-id circuits paired with their races of one season."""
    return _circuit_race_join(spark, source_dir, "inner").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round")


def circuits_races_left_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-id circuits and their races, keeping circuits without a race."""
    return _circuit_race_join(spark, source_dir, "left").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round")


def circuits_races_right_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every race of the season, with its circuit when that circuit is a low-id one."""
    return _circuit_race_join(spark, source_dir, "right").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round",
        "race_circuit_id")


def circuits_races_full_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer pairing of low-id circuits and the season's races."""
    return _circuit_race_join(spark, source_dir, "full").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round",
        "race_circuit_id")


def circuits_with_races_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-id circuits that hosted a race of the season, each once."""
    return _circuit_race_join(spark, source_dir, "left_semi").select(
        "circuit_id", "circuit_name", "location")


def circuits_without_races_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-id circuits that hosted no race of the season."""
    return _circuit_race_join(spark, source_dir, "left_anti").select(
        "circuit_id", "circuit_name", "location")


_CIRCUIT_SIDES_SQL = PROCESSED_STATE_SQL + """,
l AS (SELECT circuit_id, name AS circuit_name, location, country FROM p_circuits WHERE circuit_id < 70),
r AS (SELECT race_id, name AS race_name, round, circuit_id AS race_circuit_id FROM p_races
      WHERE race_year = 2019)
"""
CIRCUITS_RACES_INNER_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location, country, race_id, race_name, round
FROM l JOIN r ON l.circuit_id = r.race_circuit_id"""
CIRCUITS_RACES_LEFT_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location, country, race_id, race_name, round
FROM l LEFT JOIN r ON l.circuit_id = r.race_circuit_id"""
CIRCUITS_RACES_RIGHT_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location, country, race_id, race_name, round, race_circuit_id
FROM l RIGHT JOIN r ON l.circuit_id = r.race_circuit_id"""
CIRCUITS_RACES_FULL_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location, country, race_id, race_name, round, race_circuit_id
FROM l FULL JOIN r ON l.circuit_id = r.race_circuit_id"""
CIRCUITS_WITH_RACES_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location FROM l
WHERE EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = l.circuit_id)"""
CIRCUITS_WITHOUT_RACES_SQL = _CIRCUIT_SIDES_SQL + """
SELECT circuit_id, circuit_name, location FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.race_circuit_id = l.circuit_id)"""


def nationality_driver_counts_query(spark: SparkSession, source_dir: str,
                                    min_drivers: int = 100) -> DataFrame:
    """Drivers per nationality, keeping nationalities with more than ``min_drivers``."""
    drivers = _state(spark, source_dir, "drivers")
    return (drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("driver_count"))
            .where(F.col("driver_count") > min_drivers).orderBy("nationality"))


NATIONALITY_DRIVER_COUNTS_SQL = PROCESSED_STATE_SQL + """
SELECT nationality, count(*) AS driver_count FROM p_drivers GROUP BY nationality
HAVING count(*) > 100 ORDER BY nationality"""


def age_rank_by_nationality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers ranked within their nationality from youngest to oldest.

    The rank of a birth date is one plus the number of drivers of the
    nationality born later, so the window runs over distinct (nationality,
    date of birth) counts - bounded by the calendar, not by the number of
    drivers - and the ranks are joined back. Null dates rank after all dates.
    """
    drivers = _state(spark, source_dir, "drivers")
    counts = drivers.groupBy("nationality", "dob").agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy("nationality").orderBy(F.col("dob").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = counts.withColumn("age_rank", (F.sum("__n").over(w) - F.col("__n") + 1).cast("int"))
    ranked = drivers.join(ranks.select(F.col("nationality").alias("__nat"), F.col("dob").alias("__dob"),
                                       "age_rank"),
                          F.col("nationality").eqNullSafe(F.col("__nat"))
                          & F.col("dob").eqNullSafe(F.col("__dob")))
    return (ranked.select("driver_id", "nationality", "name", "dob", "age_rank")
            .orderBy("nationality", "age_rank", "driver_id"))


AGE_RANK_BY_NATIONALITY_SQL = PROCESSED_STATE_SQL + """
SELECT driver_id, nationality, name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM p_drivers"""


def driver_name_parts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver name split into its first and second blank-separated pieces."""
    drivers = _state(spark, source_dir, "drivers")
    return drivers.select("driver_id", "name",
                          blank_piece(F.col("name"), 0).alias("forename"),
                          blank_piece(F.col("name"), 1).alias("surname"))


DRIVER_NAME_PARTS_SQL = PROCESSED_STATE_SQL + """
SELECT driver_id, name, string_split(name, ' ')[1] AS forename,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS surname
FROM p_drivers"""


def driver_display_fields_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display fields per driver: reference-code, birth date as dd-MM-yyyy, the day after birth."""
    drivers = _state(spark, source_dir, "drivers")
    return drivers.select(
        "driver_id",
        joined_ref(F.col("driver_ref"), F.col("code")).alias("new_driver_ref"),
        F.date_format("dob", "dd-MM-yyyy").alias("formatted_dob"),
        F.date_add("dob", 1).alias("dob_plus_1"))


DRIVER_DISPLAY_FIELDS_SQL = PROCESSED_STATE_SQL + """
SELECT driver_id, driver_ref || '-' || code AS new_driver_ref,
       strftime(dob, '%d-%m-%Y') AS formatted_dob, CAST(dob + INTERVAL 1 DAY AS DATE) AS dob_plus_1
FROM p_drivers"""


def dob_extremes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nationality: number of drivers and earliest and latest date of birth."""
    drivers = _state(spark, source_dir, "drivers")
    return drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"),
                                              F.min("dob").alias("earliest_dob"),
                                              F.max("dob").alias("latest_dob"))


DOB_EXTREMES_SQL = PROCESSED_STATE_SQL + """
SELECT nationality, count(*) AS drivers, min(dob) AS earliest_dob, max(dob) AS latest_dob
FROM p_drivers GROUP BY nationality"""
