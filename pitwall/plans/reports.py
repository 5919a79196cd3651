"""Reports over the race results mart and the scored top-ten finishes.

Each ``*_report`` function takes a session and the folder of delivered
feeds and returns a DataFrame. Jobs whose result is a table (the mart, the
standings, ``calculated_race_results``) write it under the shared working
folder and return it read back. The ``*_SQL`` constants state the same
results in SQL over the delivered feed tables and serve as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.rankings import dominance, points_rank, ranked_dominance, top_k_trend
from pitwall.plans.lake import MART_PARTITIONS, Lake
from pitwall.plans.marts import calculated_from_source, race_results_replayed, standings_of
from pitwall.plans.state_sql import RACE_RESULTS_MART_SQL, STANDINGS_SQL
from pitwall.session import fresh_dir
from pitwall.sinks import writers
from pitwall.sources.readers import DeliveryLog

ERA = (2001, 2010)


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, fresh_dir(spark, label))


def race_results_mart_report(spark: SparkSession, source_dir: str, upto: str | None = None) -> DataFrame:
    """The race results mart after every delivery, stored by season and race."""
    lake = _lake(spark, "mart")
    mart = race_results_replayed(DeliveryLog(spark, source_dir), upto)
    writers.overwrite(mart, lake.mart_path("race_results"), MART_PARTITIONS, ["race_id"])
    return lake.mart("race_results", mart.schema)


def _standings_table(spark: SparkSession, source_dir: str, which: str) -> DataFrame:
    lake = _lake(spark, f"{which}-standings")
    table = standings_of(race_results_replayed(DeliveryLog(spark, source_dir)), which)
    name = f"{which}_standings"
    writers.overwrite(table, lake.mart_path(name), ["race_year"])
    return lake.mart(name, table.schema).select(*table.columns)


def driver_standings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings per driver and team, stored by season."""
    return _standings_table(spark, source_dir, "driver")


def constructor_standings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings per team, stored by season."""
    return _standings_table(spark, source_dir, "constructor")


DRIVER_STANDINGS_SQL = STANDINGS_SQL + "SELECT * FROM driver_standings"
CONSTRUCTOR_STANDINGS_SQL = STANDINGS_SQL + "SELECT * FROM constructor_standings"


def calculated_race_results_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every top-ten finish scored ``11 - position``; the table is replaced on every run."""
    lake = _lake(spark, "calculated")
    table = calculated_from_source(DeliveryLog(spark, source_dir))
    writers.overwrite(table, lake.mart_path("calculated_race_results"))
    return lake.mart("calculated_race_results", table.schema)


CALCULATED_RACE_RESULTS_SQL = RACE_RESULTS_MART_SQL + "SELECT * FROM calculated_race_results"


def _calculated(spark, source_dir, years=None) -> DataFrame:
    calc = calculated_from_source(DeliveryLog(spark, source_dir))
    if years is not None:
        calc = calc.where(F.col("race_year").between(*years))
    return calc


def dominant_drivers_report(spark: SparkSession, source_dir: str, min_rows: int = 50) -> DataFrame:
    """Drivers with more than ``min_rows`` top-ten finishes, by mean score."""
    return dominance(_calculated(spark, source_dir), "driver_name", min_rows=min_rows)


def dominant_drivers_era_report(spark: SparkSession, source_dir: str, years=ERA,
                                min_rows: int = 50) -> DataFrame:
    """:func:`dominant_drivers_report` within a span of seasons."""
    return dominance(_calculated(spark, source_dir, years), "driver_name", min_rows=min_rows)


def dominant_teams_report(spark: SparkSession, source_dir: str, min_rows: int = 50) -> DataFrame:
    """Teams with more than ``min_rows`` top-ten finishes over all cars, by mean score."""
    return dominance(_calculated(spark, source_dir), "team_name", min_rows=min_rows)


def dominant_teams_era_report(spark: SparkSession, source_dir: str, years=ERA,
                              min_rows: int = 20) -> DataFrame:
    """:func:`dominant_teams_report` within a span of seasons."""
    return dominance(_calculated(spark, source_dir, years), "team_name", min_rows=min_rows)


def _dominance_sql(key: str, threshold: str, where: str = "") -> str:
    return RACE_RESULTS_MART_SQL + f"""
SELECT {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated_race_results {where}
GROUP BY {key} HAVING count(*) {threshold}
ORDER BY avg_points DESC"""


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name", "> 50")
DOMINANT_DRIVERS_ERA_SQL = _dominance_sql("driver_name", "> 50", "WHERE race_year BETWEEN 2001 AND 2010")
DOMINANT_TEAMS_SQL = _dominance_sql("team_name", "> 50")
DOMINANT_TEAMS_ERA_SQL = _dominance_sql("team_name", "> 20", "WHERE race_year BETWEEN 2001 AND 2010")


def register_views(df: DataFrame, name: str, permanent_path: str | None = None) -> None:
    """Name a ranking as a session view, a global view and, given a stored copy, a permanent view."""
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    if permanent_path is not None:
        writers.overwrite(df, permanent_path)
        spark.sql(f"CREATE OR REPLACE VIEW {name}_v AS SELECT * FROM parquet.`{permanent_path}`")


def ranked_drivers_report(spark: SparkSession, source_dir: str, min_rows: int = 50) -> DataFrame:
    """Drivers with at least ``min_rows`` top-ten finishes, ranked by mean score; registered as views."""
    ranked = ranked_dominance(_calculated(spark, source_dir), "driver_name", "driver_rank",
                              min_rows=min_rows)
    register_views(ranked, "ranked_drivers", f"{fresh_dir(spark, 'views')}/ranked_drivers")
    return ranked


def ranked_teams_report(spark: SparkSession, source_dir: str, min_rows: int = 100) -> DataFrame:
    """Teams with at least ``min_rows`` top-ten finishes, ranked by mean score; registered as views."""
    ranked = ranked_dominance(_calculated(spark, source_dir), "team_name", "team_rank",
                              min_rows=min_rows)
    register_views(ranked, "ranked_teams", f"{fresh_dir(spark, 'views')}/ranked_teams")
    return ranked


def _ranked_sql(key: str, rank_name: str, threshold: int) -> str:
    return f"""
SELECT {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_name}
FROM calculated_race_results GROUP BY {key} HAVING count(*) >= {threshold}"""


RANKED_DRIVERS_SQL = RACE_RESULTS_MART_SQL + _ranked_sql("driver_name", "driver_rank", 50)
RANKED_TEAMS_SQL = RACE_RESULTS_MART_SQL + _ranked_sql("team_name", "team_rank", 100)


def top_driver_trend_report(spark: SparkSession, source_dir: str, k: int = 10,
                            min_rows: int = 50) -> DataFrame:
    """Season-by-season measures of the drivers ranked in the all-time top ``k``."""
    calc = _calculated(spark, source_dir)
    ranking = ranked_dominance(calc, "driver_name", "driver_rank", min_rows=min_rows)
    return top_k_trend(calc, ranking, "driver_name", "driver_rank", k)


def top_team_trend_report(spark: SparkSession, source_dir: str, k: int = 5,
                          min_rows: int = 100) -> DataFrame:
    """Season-by-season measures of the teams ranked in the all-time top ``k``."""
    calc = _calculated(spark, source_dir)
    ranking = ranked_dominance(calc, "team_name", "team_rank", min_rows=min_rows)
    return top_k_trend(calc, ranking, "team_name", "team_rank", k)


def _trend_sql(key: str, rank_name: str, threshold: int, k: int) -> str:
    return RACE_RESULTS_MART_SQL + f""",
ranking AS ({_ranked_sql(key, rank_name, threshold)})
SELECT race_year, {key}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results
WHERE {key} IN (SELECT {key} FROM ranking WHERE {rank_name} <= {k} AND {key} IS NOT NULL)
GROUP BY race_year, {key}
ORDER BY race_year, avg_points DESC"""


TOP_DRIVER_TREND_SQL = _trend_sql("driver_name", "driver_rank", 50, 10)
TOP_TEAM_TREND_SQL = _trend_sql("team_name", "team_rank", 100, 5)


def season_summary_report(spark: SparkSession, source_dir: str, seasons=(2019, 2020)) -> DataFrame:
    """Per season and driver across teams: points, distinct race names, rank by points."""
    mart = race_results_replayed(DeliveryLog(spark, source_dir), seasons=seasons)
    ranked = points_rank(mart, "race_year", ["driver_name"], "points", "race_name")
    return ranked.select("race_year", "driver_name", "sum_points", "number_of_races", "rank")


SEASON_SUMMARY_SQL = RACE_RESULTS_MART_SQL + """
SELECT race_year, driver_name, sum(points) AS sum_points,
       count(DISTINCT race_name) AS number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC) AS INTEGER) AS rank
FROM race_results WHERE race_year IN (2019, 2020)
GROUP BY race_year, driver_name"""


def season_totals_report(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """Headline numbers of one season's race results."""
    mart = race_results_replayed(DeliveryLog(spark, source_dir), seasons=[season])
    return mart.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count("race_name").alias("named_rows"),
                    F.count_distinct("race_name").alias("distinct_race_names"),
                    F.sum("points").alias("total_points"))


SEASON_TOTALS_SQL = RACE_RESULTS_MART_SQL + """
SELECT count(*) AS row_count, count(race_name) AS named_rows,
       count(DISTINCT race_name) AS distinct_race_names, sum(points) AS total_points
FROM race_results WHERE race_year = 2020"""


def race_results_for_year_report(spark: SparkSession, source_dir: str, season=2020) -> DataFrame:
    """Race results of one season, the season bound as a query parameter.

    A season that is not an integer is rejected before any query runs.
    """
    if isinstance(season, bool) or not isinstance(season, int):
        raise TypeError(f"season must be an integer, not {season!r}")
    mart = race_results_replayed(DeliveryLog(spark, source_dir), seasons=[season])
    view = f"race_results_{fresh_dir(spark, 'v').rsplit('-', 1)[-1]}"
    mart.createOrReplaceTempView(view)
    out = spark.sql(f"SELECT race_id, race_year, race_name, driver_name, constructors_name, "
                    f"position, points, file_date FROM {view} WHERE race_year = :season",
                    args={"season": season})
    return out


RACE_RESULTS_FOR_YEAR_SQL = RACE_RESULTS_MART_SQL + """
SELECT race_id, race_year, race_name, driver_name, constructors_name, position, points, file_date
FROM race_results WHERE race_year = 2020"""


def compare_seasons_report(spark: SparkSession, source_dir: str, season_a: int = 2018,
                           season_b: int = 2020) -> DataFrame:
    """Who stayed, left or arrived between two seasons' driver standings, by name."""
    from pitwall.operators.compare import compare_by_key
    table = standings_of(race_results_replayed(DeliveryLog(spark, source_dir), seasons=[season_a, season_b]), "driver")
    return compare_by_key(table, "race_year", season_a, season_b, "driver_name")


COMPARE_SEASONS_SQL = STANDINGS_SQL + """,
a AS (SELECT driver_name, sum(total_points) AS pts, min(rank) AS best FROM driver_standings
      WHERE race_year = 2018 AND driver_name IS NOT NULL GROUP BY driver_name),
b AS (SELECT driver_name, sum(total_points) AS pts, min(rank) AS best FROM driver_standings
      WHERE race_year = 2020 AND driver_name IS NOT NULL GROUP BY driver_name)
SELECT coalesce(a.driver_name, b.driver_name) AS driver_name,
       CASE WHEN a.driver_name IS NOT NULL AND b.driver_name IS NOT NULL THEN 'stayed'
            WHEN a.driver_name IS NOT NULL THEN 'left' ELSE 'arrived' END AS status,
       a.pts AS points_a, b.pts AS points_b, a.best AS best_rank_a, b.best AS best_rank_b
FROM a FULL OUTER JOIN b ON a.driver_name = b.driver_name"""
