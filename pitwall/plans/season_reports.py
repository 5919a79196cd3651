"""When titles were decided, who would have won under other scales, and whether the feeds of a race agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.state import latest_rows
from pitwall.plans.lake import processed_state
from pitwall.plans.state_sql import PROCESSED_STATE_SQL
from pitwall.sources.readers import DeliveryLog


def _placed_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of known races, each once, with season and race day."""
    log = DeliveryLog(spark, source_dir)
    results = processed_state(log, "results").dropDuplicates(["race_id", "result_id"])
    races = latest_rows(log.feed("races"), "raceId").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date")
    return results.select("race_id", "driver_id", "position", "points").join(races, "race_id")


def title_decided(results: DataFrame) -> DataFrame:
    """The race day after which nobody could catch the leader of a season any more.

    ``results`` has race_year, date, race_id, driver_id and points, which are never
    negative. Whoever decides the title early also ends alone at the top, so only that
    driver is followed, against the best total that any other driver has so far.
    """
    season = Window.partitionBy("race_year")
    finals = results.groupBy("race_year", "driver_id").agg(F.sum("points").alias("final"))
    champions = (finals.withColumns({"best": F.max("final").over(season), "drivers": F.count("*").over(season)}).where("final = best")
                 .groupBy("race_year").agg(F.count("*").alias("level"), F.min("driver_id").alias("champion"), F.max("drivers").alias("drivers")))
    own = results.groupBy("race_year", "driver_id", "date").agg(F.sum("points").alias("points"))
    total = F.sum("points").over(Window.partitionBy("race_year", "driver_id").orderBy("date"))
    is_champion = F.col("driver_id") == F.col("champion")
    by_day = (own.withColumn("total", total).join(champions.where("level = 1"), "race_year")
              .groupBy("race_year", "champion", "drivers", "date")
              .agg(F.max(F.when(is_champion, F.col("total"))).alias("own"), F.max(F.when(~is_champion, F.col("total"))).alias("other")))
    offered = (results.groupBy("race_year", "date", "race_id").agg(F.max("points").alias("most"))
               .groupBy("race_year", "date").agg(F.sum("most").alias("most"), F.count("*").alias("races")))
    days = Window.partitionBy("race_year").orderBy("date")
    so_far, later = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1, Window.unboundedFollowing)
    nothing = F.lit(0.0)
    standing = by_day.join(offered, ["race_year", "date"]).select(
        "race_year", "date", "champion", F.coalesce(F.max("own").over(so_far), nothing).alias("own"),
        F.when(F.col("drivers") > 1, F.coalesce(F.max("other").over(so_far), nothing)).alias("other"),
        F.coalesce(F.sum("most").over(later), nothing).alias("points_left"), F.coalesce(F.sum("races").over(later), F.lit(0)).alias("races_left"))
    decided = (standing.where("other is null or own > other + points_left").groupBy("race_year")
               .agg(F.min_by(F.struct("date", "champion", (F.col("own") - F.col("other")).alias("lead"), "points_left", "races_left"), "date").alias("day")))
    return champions.select("race_year").join(decided, "race_year", "left").select(
        "race_year", F.col("day.date").alias("decided_on"), F.col("day.champion").alias("driver_id"), "day.lead", "day.points_left", "day.races_left")


def title_decided_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`title_decided` for every season."""
    return title_decided(_placed_results(spark, source_dir))


_PLACED_SQL = PROCESSED_STATE_SQL + """,
days AS (SELECT raceId, arg_max(date, file_date) AS date FROM races GROUP BY raceId),
placed AS (SELECT DISTINCT r.result_id, r.race_id, r.driver_id, r.position, r.points, ra.race_year, d.date
           FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id JOIN days d ON d.raceId = r.race_id)"""

TITLE_DECIDED_SQL = _PLACED_SQL + """,
won AS (SELECT race_year, driver_id, date, sum(points) AS points FROM placed GROUP BY ALL),
seasons AS (SELECT DISTINCT race_year, date FROM placed),
totals AS (SELECT s.race_year, s.date, d.driver_id, coalesce((SELECT sum(w.points) FROM won w
             WHERE w.race_year = s.race_year AND w.driver_id = d.driver_id AND w.date <= s.date), 0) AS total
           FROM seasons s JOIN (SELECT DISTINCT race_year, driver_id FROM placed) d ON d.race_year = s.race_year),
offered AS (SELECT race_year, date, race_id, max(points) AS most FROM placed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER w AS place, lead(total) OVER w AS other
           FROM totals WINDOW w AS (PARTITION BY race_year, date ORDER BY total DESC)),
leads AS (SELECT r.*, coalesce((SELECT sum(most) FROM offered o WHERE o.race_year = r.race_year AND o.date > r.date), 0) AS points_left,
                 (SELECT count(*) FROM offered o WHERE o.race_year = r.race_year AND o.date > r.date) AS races_left
          FROM ranked r WHERE place = 1),
decided AS (SELECT race_year, min(date) AS date FROM leads WHERE other IS NULL OR total > other + points_left GROUP BY race_year)
SELECT s.race_year, d.date AS decided_on, l.driver_id, l.total - l.other AS lead, CAST(l.points_left AS DOUBLE) AS points_left, l.races_left
FROM (SELECT DISTINCT race_year FROM placed) s LEFT JOIN decided d ON d.race_year = s.race_year
LEFT JOIN leads l ON l.race_year = d.race_year AND l.date = d.date"""


def champions_by_scale(results: DataFrame) -> DataFrame:
    """Who would have won each season under the points scale of every season.

    A season's scale gives a position the points that it got most often there. Results are
    counted by driver and position before they meet the scales, so what is joined is small.
    """
    times = results.where("position is not null").groupBy("race_year", "position", "points").agg(F.count("*").alias("times"))
    scales = times.groupBy(F.col("race_year").alias("scale_year"), "position").agg(F.max(F.struct("times", "points")).alias("usual")).select(
        "scale_year", "position", F.col("usual.points").alias("scored")).where("scored > 0")
    held = results.groupBy("race_year", "driver_id", "position").agg(F.count("*").alias("times"))
    totals = held.join(scales, "position").groupBy("race_year", "scale_year", "driver_id").agg(F.sum(F.col("times") * F.col("scored")).alias("total_points"))
    best = totals.groupBy("race_year", "scale_year").agg(F.max("total_points").alias("best"))
    real = results.groupBy("race_year", "driver_id").agg(F.sum("points").alias("real"))
    champions = (real.join(real.groupBy("race_year").agg(F.max("real").alias("most")), "race_year").where("real = most")
                 .select("race_year", "driver_id", F.lit(True).alias("was_champion")))
    return (totals.join(best, ["race_year", "scale_year"]).where("total_points = best").join(champions, ["race_year", "driver_id"], "left")
            .select("race_year", "scale_year", "driver_id", "total_points", F.coalesce("was_champion", F.lit(False)).alias("was_champion")))


def champions_by_scale_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`champions_by_scale` over all results."""
    return champions_by_scale(_placed_results(spark, source_dir))


CHAMPIONS_BY_SCALE_SQL = _PLACED_SQL + """,
scale AS (SELECT race_year AS scale_year, position, points FROM (
            SELECT race_year, position, points, row_number() OVER (PARTITION BY race_year, position ORDER BY count(*) DESC, points DESC) AS n
            FROM placed WHERE position IS NOT NULL GROUP BY race_year, position, points) WHERE n = 1),
totals AS (SELECT p.race_year, s.scale_year, p.driver_id, sum(s.points) AS total_points
           FROM placed p JOIN scale s ON s.position = p.position GROUP BY ALL),
own AS (SELECT race_year, driver_id, sum(points) AS points FROM placed GROUP BY ALL)
SELECT t.race_year, t.scale_year, t.driver_id, t.total_points,
       o.points = (SELECT max(x.points) FROM own x WHERE x.race_year = t.race_year) AS was_champion
FROM totals t JOIN own o ON o.race_year = t.race_year AND o.driver_id = t.driver_id
WHERE t.total_points > 0 AND t.total_points = (SELECT max(x.total_points) FROM totals x WHERE x.race_year = t.race_year AND x.scale_year = t.scale_year)"""

FEED_KEYS = {"results": ["result_id"], "qualifying": ["qualify_id"], "lap_times": ["driver_id", "lap"], "pit_stops": ["driver_id", "stop"]}


def race_feed_agreement(feeds: dict[str, DataFrame]) -> DataFrame:
    """Where results, qualifying, laps and pit stops of a race contradict each other.

    ``feeds`` holds the four processed tables. Their rows are first brought together by race
    and driver, so that a race with a large share of all laps is spread over many tasks.
    """
    rows = reduce(DataFrame.unionAll, (
        feeds[feed].dropDuplicates(["race_id", *keys]).select(
            "race_id", "driver_id", F.lit(feed).alias("feed"), *(F.col(name) if name in feeds[feed].columns else F.lit(None).cast("int").alias(name) for name in ("laps", "lap")))
        for feed, keys in FEED_KEYS.items()))
    of = lambda feed: F.col("feed") == feed
    drivers = (rows.groupBy("race_id", "driver_id").agg(
        *(F.count_if(of(feed)).alias(feed) for feed in FEED_KEYS), F.collect_list(F.when(of("results"), F.col("laps"))).alias("laps"),
        F.collect_list(F.when(of("pit_stops"), F.col("lap"))).alias("stops")))
    without = lambda feed: F.count_if((F.col(feed) > 0) & (F.col("results") == 0))
    if_any = lambda feed, value: F.when(F.sum(feed) > 0, value)
    counted = drivers.groupBy("race_id").agg(
        F.count_if(F.col("results") > 0).alias("result_drivers"), if_any("qualifying", without("qualifying")).alias("qualifying_without_result"),
        if_any("lap_times", without("lap_times")).alias("laps_without_result"), if_any("pit_stops", without("pit_stops")).alias("stops_without_result"),
        # A result whose number of laps is unknown differs from any count.
        if_any("lap_times", F.sum(F.col("results") - F.size(F.filter("laps", lambda laps: laps == F.col("lap_times"))))).alias("lap_mismatches"),
        if_any("pit_stops", F.sum(F.size(F.filter("stops", lambda lap: F.coalesce(lap > F.array_max("laps"), F.lit(False)))))).cast("long").alias("stops_after_end"))
    held = feeds["results"].dropDuplicates(["race_id", "result_id"]).where("position is not null").groupBy("race_id", "position").agg(F.count("*").alias("n"))
    places = held.groupBy("race_id").agg(F.count_if(F.col("n") > 1).alias("shared_positions"),
                                         (F.greatest(F.max("position"), F.lit(0)) - F.count_if(F.col("position") > 0)).alias("missing_positions"))
    return counted.join(places, "race_id", "left").fillna(0, ["shared_positions", "missing_positions"])


def race_feed_agreement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`race_feed_agreement` for the state after all deliveries."""
    log = DeliveryLog(spark, source_dir)
    return race_feed_agreement({feed: processed_state(log, feed) for feed in FEED_KEYS})


RACE_FEED_AGREEMENT_SQL = PROCESSED_STATE_SQL + """,
r AS (SELECT DISTINCT race_id, result_id, driver_id, position, laps FROM p_results),
q AS (SELECT DISTINCT race_id, driver_id FROM p_qualifying),
l AS (SELECT race_id, driver_id, count(DISTINCT lap) AS n FROM p_lap_times GROUP BY ALL),
s AS (SELECT DISTINCT race_id, driver_id, stop, lap FROM p_pit_stops),
ids AS (SELECT race_id FROM r UNION SELECT race_id FROM q UNION SELECT race_id FROM l UNION SELECT race_id FROM s)
SELECT i.race_id, (SELECT count(DISTINCT driver_id) FROM r WHERE r.race_id = i.race_id) AS result_drivers,
  CASE WHEN i.race_id IN (SELECT race_id FROM q) THEN (SELECT count(*) FROM q WHERE q.race_id = i.race_id AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.race_id = q.race_id AND r.driver_id = q.driver_id)) END AS qualifying_without_result,
  CASE WHEN i.race_id IN (SELECT race_id FROM l) THEN (SELECT count(*) FROM l WHERE l.race_id = i.race_id AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.race_id = l.race_id AND r.driver_id = l.driver_id)) END AS laps_without_result,
  CASE WHEN i.race_id IN (SELECT race_id FROM s) THEN (SELECT count(DISTINCT driver_id) FROM s WHERE s.race_id = i.race_id AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.race_id = s.race_id AND r.driver_id = s.driver_id)) END AS stops_without_result,
  CASE WHEN i.race_id IN (SELECT race_id FROM l) THEN (SELECT count(*) FROM r LEFT JOIN l ON l.race_id = r.race_id AND l.driver_id = r.driver_id
    WHERE r.race_id = i.race_id AND r.laps IS DISTINCT FROM coalesce(l.n, 0)) END AS lap_mismatches,
  CASE WHEN i.race_id IN (SELECT race_id FROM s) THEN (SELECT count(*) FROM s JOIN (SELECT race_id, driver_id, max(laps) AS last FROM r GROUP BY ALL) e
    ON e.race_id = s.race_id AND e.driver_id = s.driver_id WHERE s.race_id = i.race_id AND s.lap > e.last) END AS stops_after_end,
  (SELECT count(*) FROM (SELECT position FROM r WHERE r.race_id = i.race_id AND position IS NOT NULL GROUP BY position HAVING count(*) > 1)) AS shared_positions,
  coalesce((SELECT max(position) - count(DISTINCT position) FROM r WHERE r.race_id = i.race_id), 0) AS missing_positions
FROM ids i"""
