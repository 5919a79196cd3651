"""Reference SQL for the processed state, used to check the DataFrame jobs.

Plain SQL over the delivered feed tables (registered as views under their
feed names) that states what the processed layer holds after every
delivery: per race the latest delivery's rows, per id the latest row. The
query modules append their own clauses to :data:`PROCESSED_STATE_SQL` and
:data:`RACE_RESULTS_MART_SQL`. The SQL is written for DuckDB.
"""

# Race start instant: the date and an HH:mm:ss start read together, else null.
RACE_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END"
)

PROCESSED_STATE_SQL = f"""
WITH
results_latest AS (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId),
p_results AS (
  SELECT t.resultId AS result_id, t.driverId AS driver_id, t.constructorId AS constructor_id,
         t.number, t.grid, t.position, t.positionText AS position_text,
         t.positionOrder AS position_order, t.points, t.laps, t.time, t.milliseconds,
         t.fastestLap AS fastest_lap, t.rank, t.fastestLapTime AS fastest_lap_time,
         t.fastestLapSpeed AS fastest_lap_speed, t.file_date, t.raceId AS race_id
  FROM results t JOIN results_latest m
    ON t.raceId IS NOT DISTINCT FROM m.raceId AND t.file_date = m.fd),
laps_latest AS (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId),
p_lap_times AS (
  SELECT t.driverId AS driver_id, t.lap, t.position, t.time, t.milliseconds, t.file_date,
         t.raceId AS race_id
  FROM lap_times t JOIN laps_latest m
    ON t.raceId IS NOT DISTINCT FROM m.raceId AND t.file_date = m.fd),
stops_latest AS (SELECT raceId, max(file_date) AS fd FROM pit_stops GROUP BY raceId),
p_pit_stops AS (
  SELECT t.driverId AS driver_id, t.stop, t.lap, t.time, t.duration, t.milliseconds,
         t.file_date, t.raceId AS race_id
  FROM pit_stops t JOIN stops_latest m
    ON t.raceId IS NOT DISTINCT FROM m.raceId AND t.file_date = m.fd),
quali_latest AS (SELECT raceId, max(file_date) AS fd FROM qualifying GROUP BY raceId),
p_qualifying AS (
  SELECT t.qualifyId AS qualify_id, t.driverId AS driver_id, t.constructorId AS constructor_id,
         t.number, t.position, t.q1, t.q2, t.q3, t.file_date, t.raceId AS race_id
  FROM qualifying t JOIN quali_latest m
    ON t.raceId IS NOT DISTINCT FROM m.raceId AND t.file_date = m.fd),
p_races AS (
  SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
         {RACE_TIMESTAMP_SQL} AS race_timestamp, file_date, year AS race_year
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn
        FROM races) WHERE rn = 1),
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
        FROM drivers) WHERE rn = 1),
p_constructors AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
         file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) AS rn
        FROM constructors) WHERE rn = 1),
p_circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) AS rn
        FROM circuits) WHERE rn = 1)
"""

# The race results mart after the per-delivery job ran for every delivery:
# each results row joined to the dimension rows current at its delivery, and
# each race keeping the rows of its last delivery that joined.
RACE_RESULTS_MART_SQL = PROCESSED_STATE_SQL + f""",
races_v AS (SELECT DISTINCT raceId, year, name, {RACE_TIMESTAMP_SQL} AS race_timestamp, circuitId,
                   file_date FROM races),
circuits_v AS (SELECT DISTINCT circuitId, name, file_date FROM circuits),
drivers_v AS (SELECT DISTINCT driverId, name.forename || ' ' || name.surname AS name, number,
                     nationality, file_date FROM drivers),
constructors_v AS (SELECT DISTINCT constructorId, name, file_date FROM constructors),
mart_all AS (
  SELECT r.grid, r.fastestLapTime AS fastest_lap_time, r.time AS race_time, r.laps, r.points,
         r.position, r.file_date,
         (SELECT max(v.file_date) FROM races_v v
           WHERE v.raceId = r.raceId AND v.file_date <= r.file_date) AS race_fd,
         r.raceId AS race_id, r.driverId, r.constructorId
  FROM results r),
mart_joined AS (
  SELECT m.grid, m.fastest_lap_time, m.race_time, m.laps, m.points, m.position, m.file_date,
         ra.year AS race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
         ci.name AS circuit_location, dr.name AS driver_name, dr.number AS driver_number,
         dr.nationality AS driver_nationality, co.name AS constructors_name, m.race_id
  FROM mart_all m
  JOIN races_v ra ON ra.raceId = m.race_id AND ra.file_date = m.race_fd
  JOIN circuits_v ci ON ci.circuitId = ra.circuitId AND ci.file_date =
       (SELECT max(x.file_date) FROM circuits_v x
         WHERE x.circuitId = ra.circuitId AND x.file_date <= m.file_date)
  JOIN drivers_v dr ON dr.driverId = m.driverId AND dr.file_date =
       (SELECT max(x.file_date) FROM drivers_v x
         WHERE x.driverId = m.driverId AND x.file_date <= m.file_date)
  JOIN constructors_v co ON co.constructorId = m.constructorId AND co.file_date =
       (SELECT max(x.file_date) FROM constructors_v x
         WHERE x.constructorId = m.constructorId AND x.file_date <= m.file_date)),
mart_last AS (SELECT race_id, max(file_date) AS fd FROM mart_joined GROUP BY race_id),
race_results AS (
  SELECT j.* FROM mart_joined j JOIN mart_last l ON j.race_id = l.race_id AND j.file_date = l.fd),
calculated_race_results AS (
  SELECT ra.race_year, co.name AS team_name, dr.name AS driver_name, r.position, r.points,
         CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM p_results r
  JOIN p_drivers dr ON r.driver_id = dr.driver_id
  JOIN p_constructors co ON r.constructor_id = co.constructor_id
  JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.position BETWEEN 1 AND 10)
"""

# Standings from the mart, as written by the standings jobs.
STANDINGS_SQL = RACE_RESULTS_MART_SQL + """,
driver_standings AS (
  SELECT driver_name, driver_nationality, constructors_name, total_points, win_count,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, win_count DESC)
              AS INTEGER) AS rank, race_year
  FROM (SELECT race_year, driver_name, driver_nationality, constructors_name,
               sum(points) AS total_points, count(CASE WHEN position = 1 THEN 1 END) AS win_count
        FROM race_results GROUP BY ALL)),
constructor_standings AS (
  SELECT constructors_name, total_points, win_count,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, win_count DESC)
              AS INTEGER) AS rank, race_year
  FROM (SELECT race_year, constructors_name, sum(points) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS win_count
        FROM race_results GROUP BY ALL))
"""
