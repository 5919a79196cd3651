"""Race charts, strategies and season comparisons for analysts.

Every report reads the state after all deliveries (per race, the latest
delivery) and counts identical copies of a row once. Windows run within one
driver's race, or within one lap of one race, so a race that holds a large
share of the laps is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.compare import slice_pairings
from pitwall.operators.rankings import add_rank, top_ten_score
from pitwall.plans.lake import processed_state
from pitwall.plans.marts import race_results_replayed, standings_of
from pitwall.plans.state_sql import PROCESSED_STATE_SQL, STANDINGS_SQL
from pitwall.sources.readers import DeliveryLog

DRIVER_IN_RACE = ["race_id", "driver_id"]

# What tells the rows of each feed apart within a delivery.
ROW_KEYS = {"results": ["race_id", "result_id"], "lap_times": [*DRIVER_IN_RACE, "lap"],
            "pit_stops": [*DRIVER_IN_RACE, "stop"], "qualifying": ["race_id", "qualify_id"]}


def without_copies(rows: DataFrame, by: str) -> DataFrame:
    """One row for each value of ``by`` in a driver's race, null being a value of its own.

    Copies stand next to each other in that order. Windows that go through a driver's
    race in the same order need no other shuffle or sort.
    """
    value = F.struct(by)
    in_order = Window.partitionBy(*DRIVER_IN_RACE).orderBy(by)
    return rows.withColumn("__copy", value.eqNullSafe(F.lag(value).over(in_order))).where("not __copy").drop("__copy")


def _rows(spark: SparkSession, source_dir: str, feed: str, in_order: bool = False) -> DataFrame:
    """The state of a race feed, identical copies once.

    ``in_order`` is for laps and stops that are then gone through driver by driver (:func:`without_copies`).
    """
    rows = processed_state(DeliveryLog(spark, source_dir), feed)
    return without_copies(rows, ROW_KEYS[feed][-1]) if in_order else rows.dropDuplicates(ROW_KEYS[feed])


def lap_chart(laps: DataFrame) -> DataFrame:
    """Elapsed time, place on time and gap to the leader after every lap.

    All three are null from a driver's first missing lap on. Laps are numbered
    from 1; lower numbers are left out.
    """
    so_far = Window.partitionBy(*DRIVER_IN_RACE).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The fastest come first, so the minimum up to a row is that of its lap.
    on_lap = Window.partitionBy("race_id", "lap").orderBy(F.col("elapsed_ms").asc_nulls_last())
    complete = F.count("milliseconds").over(so_far) == F.col("lap")
    timed = laps.where("lap >= 1").withColumn("elapsed_ms", F.when(complete, F.sum("milliseconds").over(so_far)))
    return timed.select(*DRIVER_IN_RACE, "lap", "elapsed_ms",
                        F.when(F.col("elapsed_ms").isNotNull(), F.rank().over(on_lap)).alias("place"),
                        (F.col("elapsed_ms") - F.min("elapsed_ms").over(on_lap)).alias("gap_ms"))


def race_lap_chart_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`lap_chart` of every race."""
    return lap_chart(_rows(spark, source_dir, "lap_times", in_order=True))


RACE_LAP_CHART_SQL = PROCESSED_STATE_SQL + """,
laps AS (SELECT DISTINCT race_id, driver_id, lap, milliseconds FROM p_lap_times WHERE lap >= 1),
timed AS (
  SELECT a.race_id, a.driver_id, a.lap,
         CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
  FROM laps a JOIN laps b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap <= a.lap
  GROUP BY a.race_id, a.driver_id, a.lap)
SELECT race_id, driver_id, lap, elapsed_ms,
       CASE WHEN elapsed_ms IS NOT NULL
            THEN rank() OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms NULLS LAST) END AS place,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM timed"""


def stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Length and pace of every stint; a stop ends a stint with the lap it was made on.

    Several stops on one lap count as one. Races without any stop row are left out.
    """
    stopped = stops.where("lap is not null").select(*DRIVER_IN_RACE, "lap").distinct()
    events = (laps.join(stops.select("race_id").distinct(), "race_id", "left_semi")
              .select(*DRIVER_IN_RACE, "lap", "milliseconds", F.lit(0).alias("stop"))
              .unionAll(stopped.select("*", F.lit(None).cast("int"), F.lit(1))))
    earlier_laps = Window.partitionBy(*DRIVER_IN_RACE).orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    stint = (1 + F.coalesce(F.sum("stop").over(earlier_laps), F.lit(0))).cast("int")
    return events.withColumn("stint", stint).where("stop = 0").groupBy(*DRIVER_IN_RACE, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"), F.avg("milliseconds").alias("mean_lap_ms"))


def stint_pace_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`stints` of every race with pit-stop data."""
    return stints(_rows(spark, source_dir, "lap_times"), _rows(spark, source_dir, "pit_stops"))


STINT_PACE_SQL = PROCESSED_STATE_SQL + """,
laps AS (SELECT DISTINCT race_id, driver_id, lap, milliseconds FROM p_lap_times
         WHERE race_id IN (SELECT race_id FROM p_pit_stops)),
placed AS (SELECT *, 1 + (SELECT count(DISTINCT s.lap) FROM p_pit_stops s
                          WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint
           FROM laps l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(milliseconds) AS best_lap_ms, avg(milliseconds) AS mean_lap_ms
FROM placed GROUP BY race_id, driver_id, stint"""


def race_weekend_mart_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per result with the driver's qualifying, lap and pit-stop record.

    Counts are 0 for a driver without rows in a race that the feed covers, and
    null where it does not cover the race; other values are null without rows.
    """
    results = _rows(spark, source_dir, "results").select(
        "race_id", "result_id", "driver_id", "constructor_id", "grid", "position", "points")
    races = processed_state(DeliveryLog(spark, source_dir), "races").select("race_id", "race_year")
    records = {
        "qualifying": [F.min("position").alias("qualifying_position")],
        "lap_times": [F.count(F.lit(1)).alias("laps_timed"), F.count_if(F.col("position") == 1).alias("laps_led"),
                      F.min("milliseconds").alias("best_lap_ms")],
        "pit_stops": [F.count(F.lit(1)).alias("pit_stops"), F.sum("milliseconds").alias("pit_ms")],
    }
    wide = results.join(races, "race_id", "left")
    for feed, measures in records.items():
        per_driver = _rows(spark, source_dir, feed).groupBy(*DRIVER_IN_RACE).agg(*measures)
        covered = per_driver.select("race_id").distinct().withColumn(f"__{feed}", F.lit(0))
        wide = wide.join(per_driver, DRIVER_IN_RACE, "left").join(covered, "race_id", "left")
    counted = lambda name, feed: F.coalesce(name, f"__{feed}").alias(name)
    return wide.select("race_id", "result_id", "race_year", "driver_id", "constructor_id", "qualifying_position",
                       "grid", "position", "points", counted("laps_timed", "lap_times"),
                       counted("laps_led", "lap_times"), "best_lap_ms", counted("pit_stops", "pit_stops"), "pit_ms")


RACE_WEEKEND_MART_SQL = PROCESSED_STATE_SQL + """,
res AS (SELECT DISTINCT * FROM p_results),
laps AS (SELECT race_id, driver_id, count(*) AS n, count(*) FILTER (WHERE position = 1) AS led,
                min(milliseconds) AS best FROM (SELECT DISTINCT * FROM p_lap_times) GROUP BY ALL),
stops AS (SELECT race_id, driver_id, count(*) AS n, sum(milliseconds) AS ms
          FROM (SELECT DISTINCT * FROM p_pit_stops) GROUP BY ALL),
quali AS (SELECT race_id, driver_id, min(position) AS best FROM p_qualifying GROUP BY ALL)
SELECT r.race_id, r.result_id, ra.race_year, r.driver_id, r.constructor_id, q.best AS qualifying_position,
       r.grid, r.position, r.points,
       CASE WHEN r.race_id IN (SELECT race_id FROM laps) THEN coalesce(l.n, 0) END AS laps_timed,
       CASE WHEN r.race_id IN (SELECT race_id FROM laps) THEN coalesce(l.led, 0) END AS laps_led,
       l.best AS best_lap_ms,
       CASE WHEN r.race_id IN (SELECT race_id FROM stops) THEN coalesce(s.n, 0) END AS pit_stops, s.ms AS pit_ms
FROM res r LEFT JOIN p_races ra ON r.race_id = ra.race_id
LEFT JOIN quali q ON r.race_id = q.race_id AND r.driver_id = q.driver_id
LEFT JOIN laps l ON r.race_id = l.race_id AND r.driver_id = l.driver_id
LEFT JOIN stops s ON r.race_id = s.race_id AND r.driver_id = s.driver_id"""


def season_standings_joins_query(spark: SparkSession, source_dir: str, season_a: int = 2018,
                                 season_b: int = 2020) -> DataFrame:
    """Two seasons' driver standings side by side, once for each kind of join on the driver's name."""
    mart = race_results_replayed(DeliveryLog(spark, source_dir), seasons=[season_a, season_b])
    shown = ["driver_name", "constructors_name", "total_points", "rank"]
    table = standings_of(mart, "driver").select("race_year", *shown)
    types = dict(table.dtypes)

    def side(name: str, present: bool) -> list:
        return [(F.col(f"{name}.{c}") if present else F.lit(None).cast(types[c])).alias(f"{c}_{name}") for c in shown]

    joins = slice_pairings(table, "race_year", season_a, season_b, "driver_name")
    return reduce(DataFrame.unionAll, [
        joined.select(F.lit(kind).alias("join_type"), *side("a", True), *side("b", kind not in ("semi", "anti")))
        for kind, joined in joins.items()])


_SIDES = ", ".join(f"a.{c} AS {c}_a" for c in ("driver_name", "constructors_name", "total_points", "rank"))
_BOTH_SIDES = _SIDES + ", " + _SIDES.replace("a.", "b.").replace("_a", "_b")
SEASON_STANDINGS_JOINS_SQL = STANDINGS_SQL + """,
a AS (SELECT * FROM driver_standings WHERE race_year = 2018),
b AS (SELECT * FROM driver_standings WHERE race_year = 2020)
""" + "\nUNION ALL\n".join(
    [f"SELECT '{kind}' AS join_type, {_BOTH_SIDES} FROM a {kind} JOIN b ON a.driver_name = b.driver_name"
     for kind in ("inner", "left", "right", "full")]
    + [f"SELECT '{kind}', {_SIDES}, NULL, NULL, NULL, NULL FROM a {kind} JOIN b ON a.driver_name = b.driver_name"
       for kind in ("semi", "anti")])


def correction_impact_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every driver's season points and rank by each race's first delivery and by its latest.

    A driver without results on one side has nulls there and takes no rank.
    """
    source = DeliveryLog(spark, source_dir)
    rows = (source.feed("results").dropDuplicates(["raceId", "resultId", "file_date"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "position", "points", "file_date"))
    spans = rows.groupBy("race_id").agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    races = processed_state(source, "races").select("race_id", "race_year")
    rows = (rows.join(spans.join(races, "race_id"), "race_id")
            .withColumn("before", F.col("file_date") == F.col("first")).withColumn("after", F.col("file_date") == F.col("last"))
            .where("before or after"))
    measures = [F.count_distinct(F.when(F.col("first") < F.col("last"), F.col("race_id"))).alias("corrected_races")]
    for side in ("before", "after"):
        measures += [F.max(side).alias(f"in_{side}"), F.sum(F.when(F.col(side), F.col("points"))).alias(f"points_{side}"),
                     F.count_if(F.col(side) & (F.col("position") == 1)).alias(f"wins_{side}")]
    table = rows.groupBy("race_year", "driver_id").agg(*measures)
    for side in ("before", "after"):  # those without results come last, so they move nobody's rank
        table = add_rank(table, [f"in_{side}", f"points_{side}", f"wins_{side}"], f"rank_{side}", within="race_year")
    return table.select("race_year", "driver_id", "points_before", "points_after",
                        *(F.when(F.col(f"in_{side}"), F.col(f"rank_{side}")).alias(f"rank_{side}") for side in ("before", "after")),
                        "corrected_races")


def _side_sql(name: str, pick: str) -> str:
    return f"""
{name}_rows AS (SELECT DISTINCT ra.race_year, r.raceId, r.resultId, r.driverId AS driver_id, r.position, r.points
  FROM results r JOIN p_races ra ON r.raceId = ra.race_id
  WHERE r.file_date = (SELECT {pick}(x.file_date) FROM results x WHERE x.raceId = r.raceId)),
{name} AS (SELECT *, rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS place
  FROM (SELECT race_year, driver_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins
        FROM {name}_rows GROUP BY ALL))"""


CORRECTION_IMPACT_SQL = PROCESSED_STATE_SQL + "," + _side_sql("earlier", "min") + "," + _side_sql("latest", "max") + """,
corrected AS (SELECT race_year, driver_id, count(DISTINCT raceId) AS n
  FROM (SELECT * FROM earlier_rows UNION ALL SELECT * FROM latest_rows)
  WHERE raceId IN (SELECT raceId FROM results GROUP BY raceId HAVING count(DISTINCT file_date) > 1) GROUP BY ALL)
SELECT race_year, driver_id, e.points AS points_before, l.points AS points_after, e.place AS rank_before,
       l.place AS rank_after, coalesce(c.n, 0) AS corrected_races
FROM earlier e FULL JOIN latest l USING (race_year, driver_id) LEFT JOIN corrected c USING (race_year, driver_id)"""


def separate_effects(rows: DataFrame, driver: str, team: str, score: str, penalty: float = 10.0) -> DataFrame:
    """What each driver would score in an average team, by ridge regression on drivers and teams.

    The model is score = mean + driver + team, with ``penalty`` times the squared
    effects added to the squared errors. Each driver's effect follows from those
    of the teams, so only a system of the size of the number of teams is left;
    Spark sums it up, and it is solved directly.
    """
    pairs = rows.groupBy(driver, team).agg(F.count(F.lit(1)).alias("n"), F.sum(score).cast("double").alias("total"))
    drivers = pairs.groupBy(driver).agg(
        F.sum("n").alias("results"), F.count(team).alias("teams"), F.sum("total").alias("total"),
        # As long as the number of teams a driver had.
        F.collect_list(F.struct(F.col(team).alias("team"), F.col("n").cast("double").alias("n"), F.col("total").alias("total"))).alias("in_teams"))
    # The mean acts like a team without penalty that has every result.
    mean = F.struct(F.lit(None).cast(rows.schema[team].dataType).alias("team"), F.col("results").cast("double").alias("n"), "total")
    effects = (drivers.withColumn("effects", F.concat(
        F.transform("in_teams", lambda t: F.struct(F.lit(False).alias("mean"), *(t[c].alias(c) for c in ("team", "n", "total")))),
        F.array(F.struct(F.lit(True).alias("mean"), *(mean[c].alias(c) for c in ("team", "n", "total")))))))
    one = effects.select("effects", "results", F.col("total").alias("of_driver"), F.explode("effects").alias("x"))
    share = F.col("x.n") / (F.col("results") + penalty)
    right = one.groupBy("x.mean", "x.team").agg(F.sum(F.col("x.total") - share * F.col("of_driver")).alias("value")).collect()
    place = {(row["mean"], row["team"]): k for k, row in enumerate(right)}
    if not place:
        return drivers.select(driver, "results", "teams", F.lit(0.0).alias("mean_score"), F.lit(0.0).alias("expected_score"))
    matrix = np.diag([0.0 if mean else penalty for mean, _ in place])
    both = one.select("x", share.alias("share"), F.explode("effects").alias("y"))
    # Results of one driver count for two effects together only within the same team, or with the mean.
    together = F.when(F.col("x.mean"), F.col("y.n")).when(F.col("y.mean") | F.col("x.team").eqNullSafe(F.col("y.team")), F.col("x.n")).otherwise(0.0)
    sums = both.groupBy(F.col("x.mean").alias("a"), F.col("x.team").alias("b"), F.col("y.mean").alias("c"), F.col("y.team").alias("d")).agg(
        F.sum(together - F.col("share") * F.col("y.n")).alias("value"))
    for row in sums.collect():
        matrix[place[row["a"], row["b"]], place[row["c"], row["d"]]] += row["value"]
    solved = np.linalg.solve(matrix, np.array([row["value"] for row in right]))
    table = rows.sparkSession.createDataFrame(
        [(mean, team_id, float(solved[k])) for (mean, team_id), k in place.items()],
        f"mean boolean, team {rows.schema[team].dataType.simpleString()}, effect double")
    level = float(solved[place[True, None]])
    fitted = (drivers.select(driver, "results", "teams", "total", F.explode("in_teams").alias("t"))
              .join(table.where("not mean"), F.col("t.team").eqNullSafe(F.col("team")))
              .groupBy(driver, "results", "teams", "total").agg(F.sum(F.col("t.n") * F.col("effect")).alias("of_teams")))
    own = (F.col("total") - F.col("results") * level - F.col("of_teams")) / (F.col("results") + penalty)
    return fitted.select(driver, "results", "teams", (F.col("total") / F.col("results")).alias("mean_score"),
                         (level + own).alias("expected_score"))


def driver_without_car_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`separate_effects` on every result: 10 points for a win down to 1 for tenth place."""
    score = F.when(F.col("position").between(1, 10), top_ten_score(F.col("position"))).otherwise(0)
    rows = _rows(spark, source_dir, "results").withColumn("score", score)
    return separate_effects(rows, "driver_id", "constructor_id", "score")
