"""Race analytics over the processed fact tables.

Lap, pit-stop, result and qualifying analyses, each over the state after
every delivery (per race, the latest delivery's rows). Where a feed may
deliver identical copies of a row, those count once. The endurance race that
holds a large share of the lap rows is never gathered into one task: per-race
extremes use partial aggregates, and other groupings key on race *and*
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import duration_ms
from pitwall.operators.extremes import rows_at_group_min
from pitwall.plans.lake import processed_state
from pitwall.plans.state_sql import PROCESSED_STATE_SQL
from pitwall.sources.readers import DeliveryLog


def _state(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return processed_state(DeliveryLog(spark, source_dir), feed)


LAP_KEY = ["race_id", "driver_id", "lap"]


def _lap_rows(spark, source_dir) -> DataFrame:
    """Lap rows of the state; identical copies of a lap may repeat."""
    return _state(spark, source_dir, "lap_times")


def _laps(spark, source_dir) -> DataFrame:
    """Lap rows of the state, one per race, driver and lap."""
    return _lap_rows(spark, source_dir).dropDuplicates(LAP_KEY)


def _results(spark, source_dir) -> DataFrame:
    """Result rows of the state, one per result id."""
    return _state(spark, source_dir, "results").dropDuplicates(["result_id"])


def _races(spark, source_dir) -> DataFrame:
    return _state(spark, source_dir, "races")


# -- laps -------------------------------------------------------------------

def lap_time_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: laps timed, best, mean and total lap time."""
    laps = _laps(spark, source_dir)
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"))


_DISTINCT_LAPS_SQL = PROCESSED_STATE_SQL + """,
laps AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM p_lap_times)
"""

LAP_TIME_SUMMARY_SQL = _DISTINCT_LAPS_SQL + """
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_lap_ms,
       avg(milliseconds) AS mean_lap_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY race_id, driver_id"""


def fastest_laps_per_race_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest lap of every race, with every driver who shares that time.

    Copies of a lap do not change a minimum, so only the few rows at the
    minimum are de-duplicated, not the whole lap table.
    """
    laps = _lap_rows(spark, source_dir)
    return rows_at_group_min(laps, "race_id", "milliseconds").select(
        "race_id", "driver_id", "lap", "milliseconds", "time").dropDuplicates(LAP_KEY)


FASTEST_LAPS_PER_RACE_SQL = _DISTINCT_LAPS_SQL + """
SELECT race_id, driver_id, lap, milliseconds, time FROM laps l
WHERE milliseconds = (SELECT min(milliseconds) FROM laps m WHERE m.race_id = l.race_id)"""


def circuit_lap_records_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time lap record of each circuit, with every holder of the record time."""
    laps = _lap_rows(spark, source_dir)
    races = _races(spark, source_dir).select(F.col("race_id").alias("__race_id"), "race_year",
                                             "circuit_id")
    circuits = _state(spark, source_dir, "circuits").select(
        F.col("circuit_id").alias("__circuit_id"), F.col("name").alias("circuit_name"))
    placed = laps.join(races, F.col("race_id") == F.col("__race_id"))
    records = rows_at_group_min(placed, "circuit_id", "milliseconds", "record_ms")
    named = records.join(circuits, F.col("circuit_id") == F.col("__circuit_id"))
    return named.select("circuit_id", "circuit_name", "record_ms", "race_id", "race_year",
                        "driver_id", "lap").dropDuplicates(["circuit_id", *LAP_KEY])


CIRCUIT_LAP_RECORDS_SQL = _DISTINCT_LAPS_SQL + """,
placed AS (SELECT l.*, r.race_year, r.circuit_id FROM laps l JOIN p_races r ON l.race_id = r.race_id),
rec AS (SELECT circuit_id, min(milliseconds) AS record_ms FROM placed GROUP BY circuit_id)
SELECT p.circuit_id, c.name AS circuit_name, rec.record_ms, p.race_id, p.race_year, p.driver_id, p.lap
FROM placed p JOIN rec ON p.circuit_id = rec.circuit_id AND p.milliseconds = rec.record_ms
JOIN p_circuits c ON c.circuit_id = p.circuit_id"""


def laps_led_query(spark: SparkSession, source_dir: str, leader_position: int = 1) -> DataFrame:
    """Laps each driver spent leading each race (distinct laps, so copies count once)."""
    laps = _lap_rows(spark, source_dir).where(F.col("position") == leader_position)
    return laps.groupBy("race_id", "driver_id").agg(F.count_distinct("lap").alias("laps_led"))


LAPS_LED_SQL = _DISTINCT_LAPS_SQL + """
SELECT race_id, driver_id, count(DISTINCT lap) AS laps_led FROM laps WHERE position = 1
GROUP BY race_id, driver_id"""


def places_gained_on_track_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places each driver gained and lost lap over lap, from consecutive lap positions.

    Lap n meets lap n-1 of the same driver through an equi-join on
    (race, driver, lap): the key is unique per lap, so no race or driver is
    gathered into one task, and the per-driver sums are partial aggregates.
    """
    laps = _laps(spark, source_dir).select("race_id", "driver_id", "lap", "position")
    prev = laps.select(F.col("race_id").alias("__r"), F.col("driver_id").alias("__d"),
                       (F.col("lap") + 1).alias("__next_lap"), F.col("position").alias("__prev_pos"))
    paired = laps.join(prev, (F.col("race_id") == F.col("__r")) & (F.col("driver_id") == F.col("__d"))
                       & (F.col("lap") == F.col("__next_lap")), "left")
    diff = F.col("__prev_pos") - F.col("position")
    return paired.groupBy("race_id", "driver_id").agg(
        F.count(diff).alias("compared_laps"),
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0)).cast("bigint").alias("places_lost"))


PLACES_GAINED_ON_TRACK_SQL = _DISTINCT_LAPS_SQL + """,
pairs AS (SELECT l.race_id, l.driver_id, p.position - l.position AS diff
          FROM laps l LEFT JOIN laps p
            ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1)
SELECT race_id, driver_id, count(diff) AS compared_laps,
       CAST(coalesce(sum(CASE WHEN diff > 0 THEN diff END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN diff < 0 THEN -diff END), 0) AS BIGINT) AS places_lost
FROM pairs GROUP BY race_id, driver_id"""


def approx_lap_time_quantiles_query(spark: SparkSession, source_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit, with the exact lap count.

    ``percentile_approx`` returns actual lap values whose rank is within
    ``n / accuracy`` of the exact quantile rank; its sketches merge across
    partitions, so no circuit's laps are gathered in one place.
    """
    laps = _laps(spark, source_dir)
    races = _races(spark, source_dir).select(F.col("race_id").alias("__race_id"), "circuit_id")
    placed = laps.join(races, F.col("race_id") == F.col("__race_id"))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return placed.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("__q")).select(
        "circuit_id", "laps", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p90_ms"))


# -- pit stops ---------------------------------------------------------------

def pit_stop_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: stops, total and longest stop time, stops without a time."""
    stops = _state(spark, source_dir, "pit_stops").dropDuplicates(["race_id", "driver_id", "stop"])
    return stops.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_pit_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.count_if(F.col("milliseconds").isNull()).alias("untimed_stops"))


PIT_STOP_SUMMARY_SQL = PROCESSED_STATE_SQL + """,
stops AS (SELECT DISTINCT ON (race_id, driver_id, stop) * FROM p_pit_stops)
SELECT race_id, driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms, max(milliseconds) AS longest_ms,
       count(*) FILTER (WHERE milliseconds IS NULL) AS untimed_stops
FROM stops GROUP BY race_id, driver_id"""


def lap_text_consistency_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do lap and pit-stop time texts parse, and agree with their millisecond columns?"""
    log = DeliveryLog(spark, source_dir)

    def check(feed: str, text_col: str) -> DataFrame:
        rows = log.feed(feed)
        parsed = duration_ms(F.col(text_col))
        return rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(parsed.isNull()).alias("unparsable"),
            F.count_if(F.col("milliseconds").isNull()).alias("null_ms"),
            F.count_if(parsed.isNotNull() & F.col("milliseconds").isNotNull()
                       & (parsed != F.col("milliseconds"))).alias("mismatched"),
        ).select(F.lit(feed).alias("feed"), "*")

    return check("lap_times", "time").unionByName(check("pit_stops", "duration"))


_DURATION_SQL = ("CASE WHEN regexp_full_match({c}, '([0-9]+:)?[0-9]+\\.[0-9]{{3}}') "
                 "AND CAST(regexp_extract({c}, '([0-9]+)\\.[0-9]{{3}}$', 1) AS BIGINT) < 60 THEN "
                 "coalesce(CAST(nullif(regexp_extract({c}, '^([0-9]+):', 1), '') AS BIGINT), 0) * 60000 "
                 "+ CAST(regexp_extract({c}, '([0-9]+)\\.[0-9]{{3}}$', 1) AS BIGINT) * 1000 "
                 "+ CAST(regexp_extract({c}, '\\.([0-9]{{3}})$', 1) AS BIGINT) END")

LAP_TEXT_CONSISTENCY_SQL = f"""
WITH l AS (SELECT {_DURATION_SQL.format(c='time')} AS v, milliseconds FROM lap_times),
     p AS (SELECT {_DURATION_SQL.format(c='duration')} AS v, milliseconds FROM pit_stops)
SELECT 'lap_times' AS feed, count(*) AS row_count, count(*) FILTER (WHERE v IS NULL) AS unparsable,
       count(*) FILTER (WHERE milliseconds IS NULL) AS null_ms,
       count(*) FILTER (WHERE v IS NOT NULL AND milliseconds IS NOT NULL AND v <> milliseconds)
         AS mismatched FROM l
UNION ALL
SELECT 'pit_stops', count(*), count(*) FILTER (WHERE v IS NULL),
       count(*) FILTER (WHERE milliseconds IS NULL),
       count(*) FILTER (WHERE v IS NOT NULL AND milliseconds IS NOT NULL AND v <> milliseconds) FROM p"""


# -- results -----------------------------------------------------------------

def positions_gained_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places each classified driver gained or lost from the grid to the finish."""
    res = _results(spark, source_dir)
    gained = F.when(F.col("position").isNotNull() & (F.col("grid") != 0),
                    F.col("grid") - F.col("position"))
    return res.select("result_id", "race_id", "driver_id", "grid", "position", gained.alias("gained"))


POSITIONS_GAINED_SQL = PROCESSED_STATE_SQL + """
SELECT DISTINCT ON (result_id) result_id, race_id, driver_id, grid, position,
       CASE WHEN position IS NOT NULL AND grid <> 0 THEN grid - position END AS gained
FROM p_results"""


def driver_career_summary_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career totals per driver: starts, wins, podiums, points and seasons."""
    res = _results(spark, source_dir)
    races = _races(spark, source_dir).select(F.col("race_id").alias("__race_id"), "race_year")
    drivers = _state(spark, source_dir, "drivers").select(F.col("driver_id").alias("__d_id"), "name")
    placed = res.join(races, F.col("race_id") == F.col("__race_id"))
    career = placed.groupBy("driver_id").agg(
        F.count_distinct("race_id").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.count_distinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))
    named = career.join(drivers, F.col("driver_id") == F.col("__d_id"), "left")
    return named.select("driver_id", "name", "starts", "wins", "podiums", "total_points", "seasons",
                        "first_season", "last_season")


DRIVER_CAREER_SUMMARY_SQL = PROCESSED_STATE_SQL + """,
res AS (SELECT DISTINCT ON (result_id) * FROM p_results),
placed AS (SELECT res.*, r.race_year FROM res JOIN p_races r ON res.race_id = r.race_id),
career AS (
  SELECT driver_id, count(DISTINCT race_id) AS starts,
         count(*) FILTER (WHERE position = 1) AS wins,
         count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
         sum(points) AS total_points, count(DISTINCT race_year) AS seasons,
         min(race_year) AS first_season, max(race_year) AS last_season
  FROM placed GROUP BY driver_id)
SELECT c.driver_id, d.name, c.starts, c.wins, c.podiums, c.total_points, c.seasons,
       c.first_season, c.last_season
FROM career c LEFT JOIN p_drivers d ON c.driver_id = d.driver_id"""


def pole_conversion_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every race with a pole sitter: the pole driver, the winner, and whether pole won."""
    quali = _state(spark, source_dir, "qualifying").dropDuplicates(["qualify_id"])
    res = _results(spark, source_dir)
    poles = (quali.where(F.col("position") == 1)
             .select("race_id", F.col("driver_id").alias("pole_driver_id")).distinct())
    winners = res.where(F.col("position") == 1).select(
        F.col("race_id").alias("__w_race"), F.col("driver_id").alias("__w_driver"))
    first = winners.groupBy("__w_race").agg(F.min("__w_driver").alias("winner_driver_id"))
    out = poles.join(first, F.col("race_id") == F.col("__w_race"), "left")
    pole_won = winners.select(F.col("__w_race").alias("__c_race"),
                              F.col("__w_driver").alias("__c_driver"), F.lit(True).alias("__won")
                              ).distinct()
    out = out.join(pole_won, (F.col("race_id") == F.col("__c_race"))
                   & (F.col("pole_driver_id") == F.col("__c_driver")), "left")
    return out.select("race_id", "pole_driver_id", "winner_driver_id",
                      F.coalesce(F.col("__won"), F.lit(False)).alias("converted"))


POLE_CONVERSION_SQL = PROCESSED_STATE_SQL + """,
q AS (SELECT DISTINCT ON (qualify_id) * FROM p_qualifying),
res AS (SELECT DISTINCT ON (result_id) * FROM p_results),
poles AS (SELECT DISTINCT race_id, driver_id AS pole_driver_id FROM q WHERE position = 1),
winners AS (SELECT race_id, driver_id FROM res WHERE position = 1)
SELECT p.race_id, p.pole_driver_id,
       (SELECT min(w.driver_id) FROM winners w WHERE w.race_id = p.race_id) AS winner_driver_id,
       EXISTS (SELECT 1 FROM winners w WHERE w.race_id = p.race_id
                                         AND w.driver_id = p.pole_driver_id) AS converted
FROM poles p"""


def approx_drivers_per_season_query(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate number of distinct drivers per season, from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8%; sketches of
    up to a few hundred values keep their exact coupon lists, so small
    seasons come out exact.
    """
    res = _state(spark, source_dir, "results").where(F.col("driver_id").isNotNull())
    races = _races(spark, source_dir).select(F.col("race_id").alias("__race_id"), "race_year")
    placed = res.join(races, F.col("race_id") == F.col("__race_id"))
    return placed.groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("approx_drivers"))


def top_ten_finish_model_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted chance of a top-ten finish for every starting grid slot seen."""
    from pitwall.operators.model import fit_logistic_by_count

    res = _results(spark, source_dir).where(F.col("grid") >= 1)
    labelled = res.select("grid", F.when(F.col("position").between(1, 10), 1.0)
                          .otherwise(0.0).alias("label"))
    return fit_logistic_by_count(labelled, "grid", "label", "p_top_ten")


def _season_totals(spark: SparkSession, source_dir: str):
    """Results placed on race days, and every season driver's running total after each day.

    Returns ``(placed, filled)``: ``placed`` holds result rows with
    ``race_year`` and ``race_date``; ``filled`` holds, for each season, each
    driver and each race day from the driver's first one, ``__value`` = the
    driver's points over the season's races up to that day.
    """
    res = _results(spark, source_dir)
    race_days = _race_days(DeliveryLog(spark, source_dir).feed("races"))
    placed = res.join(race_days, F.col("race_id") == F.col("__race_id"))
    daily = placed.groupBy("race_year", "driver_id", "race_date").agg(F.sum("points").alias("__pts"))
    w_run = (Window.partitionBy("race_year", "driver_id").orderBy("race_date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.withColumn("cumulative_points", F.sum("__pts").over(w_run))
    days = daily.select("race_year", F.col("race_date").alias("__day")).distinct()
    firsts = daily.groupBy("race_year", "driver_id").agg(F.min("race_date").alias("__first"))
    grid = (firsts.join(days, "race_year").where(F.col("__day") >= F.col("__first"))
            .select("race_year", "driver_id", F.col("__day").alias("race_date")))
    filled = grid.join(running.select("race_year", "driver_id", "race_date", "cumulative_points"),
                       ["race_year", "driver_id", "race_date"], "left")
    w_fill = (Window.partitionBy("race_year", "driver_id").orderBy("race_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = filled.withColumn("__value", F.last("cumulative_points", ignorenulls=True).over(w_fill))
    return placed, filled


def standings_progression_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative points and standing of each driver after every race they entered.

    Standing after a race day ranks every driver of the season who has raced
    by then, each at their own running total; so the frame of one season is
    its drivers times its race days, which does not grow with the rows.
    """
    placed, filled = _season_totals(spark, source_dir)
    w_rank = Window.partitionBy("race_year", "race_date").orderBy(F.col("__value").desc())
    ranked = filled.withColumn("rank_after", F.rank().over(w_rank)).select(
        "race_year", "driver_id", "race_date", "__value", "rank_after")
    entered = placed.select("race_year", "driver_id", "race_id", "race_date").distinct()
    return (entered.join(ranked, ["race_year", "driver_id", "race_date"])
            .select("race_year", "driver_id", "race_id", "race_date",
                    F.col("__value").alias("cumulative_points"), "rank_after"))


def season_points_gap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """After every race: the leader's points, the runner-up's points and the gap.

    Totals are every season driver's running points after the race day (as
    in :func:`standings_progression_query`); the runner-up value is the
    second-highest total, equal to the leader's on a tie and null when only
    one driver has raced.
    """
    placed, filled = _season_totals(spark, source_dir)
    w = Window.partitionBy("race_year", "race_date").orderBy(F.col("__value").desc())
    top = (filled.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= 2)
           .groupBy("race_year", "race_date").agg(
               F.max(F.when(F.col("__pos") == 1, F.col("__value"))).alias("leader_points"),
               F.max(F.when(F.col("__pos") == 2, F.col("__value"))).alias("second_points")))
    races = placed.select("race_year", "race_id", "race_date").distinct()
    return (races.join(top, ["race_year", "race_date"])
            .select("race_year", "race_id", "race_date", "leader_points", "second_points",
                    (F.col("leader_points") - F.col("second_points")).alias("gap")))


def _race_days(raw_races: DataFrame) -> DataFrame:
    """Season and race day of each race, from its latest delivered row."""
    from pitwall.operators.state import latest_rows
    latest = latest_rows(raw_races, "raceId")
    return latest.select(F.col("raceId").alias("__race_id"), F.col("year").alias("race_year"),
                         F.col("date").alias("race_date"))


# Running season totals of every driver after every race day of the season.
_SEASON_TOTALS_SQL = PROCESSED_STATE_SQL + """,
res AS (SELECT DISTINCT ON (result_id) * FROM p_results),
rd AS (SELECT raceId, date FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) rn
                                FROM races) WHERE rn = 1),
placed AS (SELECT res.*, r.race_year, rd.date AS race_date FROM res
           JOIN p_races r ON res.race_id = r.race_id JOIN rd ON rd.raceId = res.race_id),
daily AS (SELECT race_year, driver_id, race_date, sum(points) AS pts FROM placed GROUP BY ALL),
cum AS (SELECT d.race_year, d.driver_id, days.race_date,
               (SELECT sum(x.pts) FROM daily x WHERE x.race_year = d.race_year
                  AND x.driver_id = d.driver_id AND x.race_date <= days.race_date) AS v
        FROM (SELECT race_year, driver_id, min(race_date) AS first FROM daily GROUP BY ALL) d
        JOIN (SELECT DISTINCT race_year, race_date FROM daily) days
          ON days.race_year = d.race_year AND days.race_date >= d.first)
"""

STANDINGS_PROGRESSION_SQL = _SEASON_TOTALS_SQL + """,
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year, race_date ORDER BY v DESC) AS INTEGER)
                     AS rank_after FROM cum)
SELECT DISTINCT p.race_year, p.driver_id, p.race_id, p.race_date, r.v AS cumulative_points, r.rank_after
FROM placed p JOIN ranked r ON r.race_year = p.race_year AND r.driver_id = p.driver_id
                           AND r.race_date = p.race_date"""


def constructor_reliability_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season: starts, starts not classified and their share.

    A start is a result row of the state (each result id once) in a known
    race, except for entries withdrawn before it (W) or not qualified (F). It is
    not classified when its position is null (retired, disqualified and the like).
    """
    started = ~F.coalesce("position_text", F.lit("")).isin("W", "F")
    res = _results(spark, source_dir).where(started)
    races = _races(spark, source_dir).select(F.col("race_id").alias("__race_id"), "race_year")
    teams = _state(spark, source_dir, "constructors").select(
        F.col("constructor_id").alias("__k_id"), F.col("name").alias("team_name"))
    placed = res.join(races, F.col("race_id") == F.col("__race_id"))
    per_team = placed.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNull()).alias("not_classified"))
    named = per_team.join(teams, F.col("constructor_id") == F.col("__k_id"), "left")
    return named.select("race_year", "constructor_id", "team_name", "starts", "not_classified",
                        (F.col("not_classified") / F.col("starts")).alias("not_classified_share"))


CONSTRUCTOR_RELIABILITY_SQL = PROCESSED_STATE_SQL + """,
res AS (SELECT DISTINCT ON (result_id) * FROM p_results),
per AS (SELECT r.race_year, res.constructor_id, count(*) AS starts,
               count(*) FILTER (WHERE res.position IS NULL) AS not_classified
        FROM res JOIN p_races r ON res.race_id = r.race_id
        WHERE coalesce(res.position_text, '') NOT IN ('W', 'F') GROUP BY ALL)
SELECT per.race_year, per.constructor_id, c.name AS team_name, per.starts, per.not_classified,
       per.not_classified / per.starts AS not_classified_share
FROM per LEFT JOIN p_constructors c ON per.constructor_id = c.constructor_id"""


SEASON_POINTS_GAP_SQL = _SEASON_TOTALS_SQL + """,
ordered AS (SELECT race_year, race_date, v,
                   row_number() OVER (PARTITION BY race_year, race_date ORDER BY v DESC) AS pos
            FROM cum),
top AS (SELECT race_year, race_date, max(CASE WHEN pos = 1 THEN v END) AS leader_points,
               max(CASE WHEN pos = 2 THEN v END) AS second_points
        FROM ordered GROUP BY race_year, race_date)
SELECT DISTINCT p.race_year, p.race_id, p.race_date, t.leader_points, t.second_points,
       t.leader_points - t.second_points AS gap
FROM placed p JOIN top t ON t.race_year = p.race_year AND t.race_date = p.race_date"""


def pit_stop_strategy_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and number of stops: classified drivers on that strategy and their mean stop time.

    Only races with pit-stop data count; a classified driver of such a race
    with no stop is on the zero-stop strategy. The mean is over the timed,
    distinct stops of the strategy's drivers (null when none is timed).
    """
    stops = pit_stop_summary_query(spark, source_dir)
    res = _results(spark, source_dir).where(F.col("position").isNotNull()) \
        .select("race_id", "driver_id").distinct()
    with_stops = res.join(stops.select(F.col("race_id").alias("__sr")).distinct(),
                          F.col("race_id") == F.col("__sr"), "left_semi")
    per_driver = with_stops.join(stops, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", F.coalesce(F.col("stops"), F.lit(0)).alias("stops"),
        F.col("total_pit_ms"), (F.coalesce(F.col("stops"), F.lit(0))
                                - F.coalesce(F.col("untimed_stops"), F.lit(0))).alias("__timed"))
    return per_driver.groupBy("race_id", "stops").agg(
        F.count(F.lit(1)).alias("drivers"),
        (F.sum("total_pit_ms") / F.sum(F.when(F.col("total_pit_ms").isNotNull(), F.col("__timed"))))
        .alias("mean_stop_ms"))


PIT_STOP_STRATEGY_SQL = PROCESSED_STATE_SQL + """,
stops AS (SELECT race_id, driver_id, count(DISTINCT stop) AS n, sum(milliseconds) AS total_ms,
                 count(DISTINCT CASE WHEN milliseconds IS NOT NULL THEN stop END) AS timed
          FROM (SELECT DISTINCT ON (race_id, driver_id, stop) * FROM p_pit_stops) GROUP BY ALL),
classified AS (SELECT DISTINCT race_id, driver_id
               FROM (SELECT DISTINCT ON (result_id) * FROM p_results) WHERE position IS NOT NULL),
per AS (SELECT c.race_id, c.driver_id, coalesce(s.n, 0) AS n, s.total_ms, s.timed
        FROM classified c LEFT JOIN stops s ON s.race_id = c.race_id AND s.driver_id = c.driver_id
        WHERE c.race_id IN (SELECT race_id FROM stops))
SELECT race_id, n AS stops, count(*) AS drivers,
       sum(total_ms) / sum(CASE WHEN total_ms IS NOT NULL THEN timed END) AS mean_stop_ms
FROM per GROUP BY race_id, n"""
