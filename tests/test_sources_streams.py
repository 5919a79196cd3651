"""Delivery folders in each feed format, streaming loads with restarts, models, plans."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, spark_rows
from pitwall.operators.model import fit_logistic_by_count
from pitwall.plans.lake import Lake, processed_state
from pitwall.plans.loads import backfill
from pitwall.session import fresh_dir, local_path
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryFolders, DeliveryLog
from pitwall.streaming import deliveries
from pitwall.streaming.deliveries import ingest_new_deliveries, stream_delivery_audit


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def folders(spark):
    """Two made-up deliveries in the feeds' own formats, with placeholders and odd values."""
    root = local_path(fresh_dir(spark, "folders"))
    d1, d2 = f"{root}/2021-03-21", f"{root}/2021-03-28"
    _write(f"{d1}/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           "1,ring,Ring Park,Nürburg,Germany,50.3,6.9,\\N,http://x\n"
           "2,bay,\"Bay, Long Name\",Bay,Spain,1.0,2.0,12,http://y\n")
    _write(f"{d1}/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2021,1,1,Opening GP,2021-03-21,14:00:00,u\n11,2021,2,2,Second GP,2021-03-28,\\N,u\n")
    _write(f"{d1}/lap_times/lap_times_split_1.csv", "10,5,1,1,1:30.000,90000\n10,5,2,1,1:29.500,89500\n")
    _write(f"{d1}/lap_times/lap_times_split_2.csv", "10,6,1,2,1:31.000,91000\n")
    _write(f"{d1}/drivers.json", json.dumps(
        {"driverId": 5, "driverRef": "ana", "number": "\\N", "code": "\\N",
         "name": {"forename": "Ana", "surname": "Lima "}, "dob": "1990-01-02",
         "nationality": "Brazilian", "url": "u"}) + "\n")
    _write(f"{d1}/constructors.json", json.dumps(
        {"constructorId": 3, "constructorRef": "red", "name": "Red", "nationality": "Austrian",
         "url": "u"}) + "\n")
    _write(f"{d1}/results.json", json.dumps(
        {"resultId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 4, "grid": 1,
         "position": 1, "positionText": "1", "positionOrder": 1, "points": 25.0, "laps": 2,
         "time": "1:00:00.000", "milliseconds": 3600000, "fastestLap": "2", "rank": 1,
         "fastestLapTime": "1:29.500", "fastestLapSpeed": "  201.1", "statusId": 1}) + "\n")
    _write(f"{d1}/pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 5, "stop": "1", "lap": 1, "time": "14:20:00",
         "duration": "21.5", "milliseconds": 21500},
        {"raceId": 10, "driverId": 6, "stop": "1", "lap": 1, "time": "14:21:00",
         "duration": "1:02.000", "milliseconds": None}], indent=2))
    _write(f"{d1}/qualifying/qualifying_split_1.json", json.dumps([
        {"qualifyId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 4,
         "position": 1, "q1": "", "q2": None, "q3": None}], indent=2))
    _write(f"{d2}/results.json", json.dumps(
        {"resultId": 1, "raceId": 10, "driverId": 5, "constructorId": 3, "number": 4, "grid": 1,
         "position": 2, "positionText": "2", "positionOrder": 2, "points": 18.0, "laps": 2,
         "time": "\\N", "milliseconds": None, "fastestLap": "\\N", "rank": None,
         "fastestLapTime": "\\N", "fastestLapSpeed": "\\N", "statusId": 1}) + "\n")
    return root


def test_delivery_folders_read_every_format(spark, folders):
    source = DeliveryFolders(spark, folders)
    circuits = {r.circuitId: r for r in source.feed("circuits").collect()}
    assert circuits[1].alt is None and circuits[1].location == "Nürburg"
    assert circuits[2].name == "Bay, Long Name"
    races = {r.raceId: r.time for r in source.feed("races").collect()}
    assert races == {10: "14:00:00", 11: "\\N"}
    laps = source.feed("lap_times")
    assert laps.count() == 3 and set(laps.columns) >= {"raceId", "milliseconds", "file_date"}
    driver = source.feed("drivers").first()
    assert driver.number is None and driver.code == "\\N" and driver.name.surname == "Lima "
    stops = source.feed("pit_stops")
    assert sorted(r.duration for r in stops.collect()) == ["1:02.000", "21.5"]
    assert source.feed("qualifying").first().q1 == ""
    results = source.feed("results")
    assert sorted(r.file_date for r in results.collect()) == ["2021-03-21", "2021-03-28"]
    state = processed_state(source, "results")
    assert [(r.race_id, r.position) for r in state.collect()] == [(10, 2)]
    processed = processed_state(source, "drivers").first()
    assert processed.name == "Ana Lima "


def _land(spark, sf_dir, landing, days):
    """Copy the given deliveries' rows into a landing folder per feed, one folder per delivery."""
    log = DeliveryLog(spark, sf_dir)
    for feed in ["circuits", "races", "constructors", "drivers", "results", "pit_stops",
                 "lap_times", "qualifying"]:
        rows = log.feed(feed, dates=days)
        rows.write.mode("append").partitionBy("file_date").parquet(f"{landing}/{feed}")


def test_streaming_load_resumes_and_equals_backfill(spark, sf001):
    days = DeliveryLog(spark, sf001).delivery_dates()
    work = fresh_dir(spark, "stream-test")
    landing, lake = f"{work}/landing", Lake(spark, f"{work}/lake")
    _land(spark, sf001, landing, days[:1])
    ingest_new_deliveries(spark, landing, lake, f"{work}/ck")
    first = lake.processed("results").count()
    _land(spark, sf001, landing, days[1:])
    ingest_new_deliveries(spark, landing, lake, f"{work}/ck")
    ingest_new_deliveries(spark, landing, lake, f"{work}/ck")
    expected = Lake(spark, f"{work}/expected")
    backfill(DeliveryLog(spark, sf001), expected)
    cols = ["result_id", "race_id", "points", "file_date"]
    assert first > 0
    assert spark_rows(lake.processed("results"), cols) == spark_rows(expected.processed("results"), cols)


def test_stream_audit_counts_late_drivers(spark, sf001):
    days = DeliveryLog(spark, sf001).delivery_dates()
    work = fresh_dir(spark, "audit-test")
    landing = f"{work}/landing"
    _land(spark, sf001, landing, days)
    out = f"{work}/audit"
    stream_delivery_audit(spark, landing, out, f"{work}/ck")
    audit = spark.read.parquet(out)
    results = DeliveryLog(spark, sf001).feed("results")
    total = audit.where("feed = 'results'").agg(F.sum("row_count")).first()[0]
    assert total == results.count()


@pytest.mark.parametrize("job,sql", [(deliveries.ingest_new_deliveries_job, deliveries.INGEST_NEW_DELIVERIES_SQL),
                                     (deliveries.stream_delivery_audit_job, deliveries.STREAM_DELIVERY_AUDIT_SQL),
                                     (deliveries.stream_driver_standings_job, deliveries.STREAM_DRIVER_STANDINGS_SQL)])
def test_streams_read_tables_of_several_files(spark, odd, tmp_path, job, sql):
    for feed in FEEDS:
        spark.read.parquet(f"{odd}/{feed}.parquet").repartition(2).write.parquet(f"{tmp_path}/{feed}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), duck(sql, odd))


def test_logistic_fit_matches_newton_iterations(spark):
    # Made-up grid slots and finishes with a clear downward trend.
    rng = np.random.default_rng(7)
    grid = rng.integers(1, 25, 3000)
    label = (rng.random(3000) < 1 / (1 + np.exp(-(2.0 - 0.25 * grid)))).astype(float)
    df = spark.createDataFrame([(int(g), float(y)) for g, y in zip(grid, label)], "grid INT, label DOUBLE")
    got = {r.grid: r.p for r in fit_logistic_by_count(df, "grid", "label", "p").collect()}
    x = np.column_stack([np.ones_like(grid, dtype=float), grid.astype(float)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (label - p))
    for g, p in got.items():
        assert abs(p - 1 / (1 + np.exp(-(beta[0] + beta[1] * g)))) < 1e-5


def test_approximate_answers_stay_within_bounds(spark, sf01):
    from pitwall.plans import analytics
    laps = processed_state(DeliveryLog(spark, sf01), "lap_times").dropDuplicates(
        ["race_id", "driver_id", "lap"])
    races = processed_state(DeliveryLog(spark, sf01), "races").select("race_id", "circuit_id")
    exact = {}
    for r in laps.join(races, "race_id").groupBy("circuit_id").agg(
            F.sort_array(F.collect_list("milliseconds")).alias("ms")).collect():
        exact[r.circuit_id] = r.ms
    for r in analytics.approx_lap_time_quantiles_query(spark, sf01).collect():
        values = exact[r.circuit_id]
        n = len(values)
        assert r.laps == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    results = processed_state(DeliveryLog(spark, sf01), "results")
    seasons = processed_state(DeliveryLog(spark, sf01), "races").select("race_id", "race_year")
    exact_drivers = {r.race_year: r.n for r in results.join(seasons, "race_id").groupBy("race_year")
                     .agg(F.count_distinct("driver_id").alias("n")).collect()}
    for r in analytics.approx_drivers_per_season_query(spark, sf01).collect():
        want = exact_drivers[r.race_year]
        assert r.approx_drivers == want if want <= 100 else abs(r.approx_drivers - want) <= 0.05 * want


def test_plans_push_filters_and_avoid_python(spark, sf01):
    from pitwall.plans import analytics, reports
    log = DeliveryLog(spark, sf01)
    plan = log.feed("results", upto="2021-04-04")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date,2021-04-04)]" in plan
    for df in (analytics.lap_time_summary_query(spark, sf01),
               reports.dominant_teams_report(spark, sf01)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    mart_plan = reports.race_results_mart_report(spark, sf01)
    assert mart_plan.count() > 0
