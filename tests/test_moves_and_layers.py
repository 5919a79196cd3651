"""Races that change season, rebuilt layers, row histories and merged versions. Changed deliveries are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, spark_rows
from pitwall.operators.history import HistoryTable
from pitwall.operators.snapshots import SnapshotTable
from pitwall.operators.state import as_of_versions
from pitwall.plans import season_reports
from pitwall.plans.lake import Lake
from pitwall.plans.layers import LayerDatabases
from pitwall.plans.loads import FULL_REFRESH_SQL, FrameSource, backfill, process_delivery
from pitwall.plans.marts import race_results_replayed, standings_of
from pitwall.plans.results_history import (KEYS, RESULTS_HISTORY_SQL, SCHEMA, VALUES, changes_between_deliveries,
                                           results_history_from_table_job)
from pitwall.session import fresh_dir
from pitwall.sources import fs
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog


def _columns(df):
    return [name for name in df.columns if name not in ("ingestion_date", "created_date")]


@pytest.mark.parametrize("load", [process_delivery, lambda source, lake, day: backfill(source, lake, dates=[day])])
def test_a_race_that_changes_season_leaves_its_old_one(spark, sf001, load):
    log = DeliveryLog(spark, sf001)
    frames = {feed: log.feed(feed) for feed in FEEDS}
    # If there is a season of one race, moving that race leaves the season empty.
    alone = frames["races"].groupBy("year").agg(F.count("*").alias("n"), F.max("raceId").alias("race")).where("n = 1").orderBy("year").first()
    race = alone["race"] if alone else frames["races"].where("year = 2020").agg(F.max("raceId")).first()[0]
    old = frames["races"].where(F.col("raceId") == race).first()["year"]
    lake = Lake(spark, fresh_dir(spark, "moves"))
    backfill(log, lake)
    assert [row[0] for row in lake.mart("race_results").where(F.col("race_id") == race).select("race_year").distinct().collect()] == [old]

    def again(feed):
        return frames[feed].where(F.col("raceId") == race).withColumn("file_date", F.lit("2022-01-02"))

    moved = FrameSource(frames | {"results": frames["results"].unionByName(again("results")),
                                  "races": frames["races"].unionByName(again("races").withColumn("year", F.lit(2019)))})
    load(moved, lake, "2022-01-02")
    mart = lake.mart("race_results")
    assert [row[0] for row in mart.where(F.col("race_id") == race).select("race_year").distinct().collect()] == [2019]
    assert spark_rows(mart, _columns(mart)) == spark_rows(race_results_replayed(moved), _columns(mart))
    for table, which in {"driver_standings": "driver", "constructor_standings": "constructor"}.items():
        expected = standings_of(mart, which)
        assert spark_rows(lake.mart(table), expected.columns) == spark_rows(expected), table


def test_rebuilt_layers_have_no_stray_tables(spark, sf001):
    layers = LayerDatabases(spark, "rebuilt")
    layers.rebuild(DeliveryLog(spark, sf001))
    before = dict(layers.in_use)
    spark.sql(f"CREATE TABLE {before['presentation']}.stray (a INT) USING parquet")
    spark.sql(f"CREATE VIEW rebuilt_presentation.stray AS SELECT * FROM {before['presentation']}.stray")
    assert layers.counts().count() == 13
    layers.rebuild(DeliveryLog(spark, sf001))
    databases = {database.name for database in spark.catalog.listDatabases()}
    assert not databases & set(before.values()) and databases >= set(layers.in_use.values())
    assert_same_rows(layers.counts(), duck(FULL_REFRESH_SQL, sf001))


def test_equal_versions_are_one(spark):
    rows = [(1, "a", None, f"2021-{month:02}-01") for month in range(1, 12)] + [(1, "b", None, "2021-05-02"), (2, None, None, "2021-01-01"), (2, None, 3, "2021-02-01")]
    found = as_of_versions(spark.createDataFrame(rows, "id INT, name STRING, number INT, file_date STRING"), "id")
    assert sorted((r["id"], r["name"] or "", r["__valid_from"], r["__valid_to"] or "") for r in found.collect()) == [
        (1, "a", "2021-01-01", "2021-05-02"), (1, "a", "2021-06-01", ""), (1, "b", "2021-05-02", "2021-06-01"),
        (2, "", "2021-01-01", "2021-02-01"), (2, "", "2021-02-01", "")]


def test_changes_of_each_delivery(spark):
    rows = [(7, 1, 10, 1, 1, 25.0, "d1"), (7, 2, 11, 1, None, 0.0, "d1"), (7, 3, 12, 2, 3, 15.0, "d1"), (8, 4, 10, 1, 1, 25.0, "d1"),
            (7, 1, 10, 1, 1, 25.0, "d2"), (7, 1, 10, 1, 1, 25.0, "d2"), (7, 2, 11, 1, 2, 18.0, "d2"), (7, 5, 13, 2, 3, 15.0, "d2"),
            (8, 4, 10, 1, 1, 25.0, "d3"), (7, 3, 12, 2, 3, 15.0, "d4")]
    found = changes_between_deliveries(spark.createDataFrame(rows, SCHEMA + ", file_date STRING"), "race_id", KEYS, VALUES)
    assert {(r.file_date, r.result_id, r.points, r._change) for r in found.where("file_date > 'd1'").collect()} == {
        ("d2", 2, 18.0, "update"), ("d2", 3, 15.0, "delete"), ("d2", 5, 15.0, "insert"),
        ("d4", 1, 25.0, "delete"), ("d4", 2, 18.0, "delete"), ("d4", 5, 15.0, "delete"), ("d4", 3, 15.0, "insert")}


@pytest.mark.parametrize("by_path", [False, True])
def test_history_of_an_existing_table(spark, odd, by_path):
    assert_same_rows(results_history_from_table_job(spark, odd, by_path), duck(RESULTS_HISTORY_SQL, odd))


def test_past_versions_read_from_snapshots(spark):
    day = lambda k: datetime.datetime(2021, 1, 1) + datetime.timedelta(days=k)
    table = HistoryTable.convert(spark.createDataFrame([(1, 0), (2, 0)], "id INT, v INT"), fresh_dir(spark, "snapshots"), ["id"], "id INT, v INT", day(0))
    steps = [(k % 3 + 1, k, f"{k:02}", "delete" if k % 4 == 3 else "update") for k in range(1, 24)]
    table.commit_all(spark.createDataFrame(steps, "id INT, v INT, step STRING, _change STRING"), "step", "MERGE", lambda step: F.lit(day(1)))
    table.commit(spark.createDataFrame([(9, 9, "insert")], "id INT, v INT, _change STRING"), "MERGE", day(2))
    assert [row[0] for row in table._snapshots().select("_version").distinct().orderBy("_version").collect()] == [10, 20]
    state = {1: 0, 2: 0}
    for version, (key, value, _, change) in enumerate(steps, 1):
        state.pop(key, None)
        if change != "delete":
            state[key] = value
        if version in (3, 9, 10, 11, 20, 23):
            assert {r.id: r.v for r in table.state(version).collect()} == state, version
    assert {r.id: r.v for r in table.state().collect()} == state | {9: 9}


def test_a_change_writes_only_the_parts_it_touches(spark):
    at = datetime.datetime(2021, 1, 1)
    rows = [(1, 10), (1, 10), (2, 20), (3, 30), (None, 40)]
    table = SnapshotTable.create(spark.createDataFrame(rows, "race INT, v INT"), fresh_dir(spark, "parts"), at, "race")
    assert table.update(F.col("v") == 20, {"v": F.lit(21)}, at) == 1
    assert table.delete(F.col("v").isin(10, 40), at) == 2
    assert table.update(F.col("v") == 99, {"v": F.lit(1)}, at) == 3
    written = table._data().groupBy("_version").agg(F.sort_array(F.collect_set("race")).alias("races"))
    assert {row[0]: row[1] for row in written.collect()} == {0: [1, 2, 3], 1: [2]}
    key = lambda row: (row[0] is None, row)
    for version, expected in {0: rows, 1: [(1, 10), (1, 10), (2, 21), (3, 30), (None, 40)], 2: [(2, 21), (3, 30)], 3: [(2, 21), (3, 30)]}.items():
        assert sorted(map(tuple, table.read(version).collect()), key=key) == expected, version
    assert [row.rows for row in table.log().orderBy("_version").collect()] == [5, 5, 2, 2]


def test_a_version_takes_one_folder_however_many_parts_it_has(spark):
    at = datetime.datetime(2021, 1, 1)
    table = SnapshotTable.create(spark.range(200).selectExpr("id AS race", "id % 20 AS position"), fresh_dir(spark, "many-parts"), at, "race")
    table.delete(F.col("position") > 10, at)
    assert fs.list_dirs(spark, table.data_path) == ["_version=0"]
    table.update(F.col("position") == 1, {"position": F.lit(0)}, at)
    assert fs.list_dirs(spark, table.data_path) == ["_version=0", "_version=2"]
    assert table.read().count() == 110 and table.read(0).count() == 200


@pytest.mark.parametrize("query,sql", [(season_reports.title_decided_query, season_reports.TITLE_DECIDED_SQL),
                                       (season_reports.champions_by_scale_query, season_reports.CHAMPIONS_BY_SCALE_SQL),
                                       (season_reports.race_feed_agreement_query, season_reports.RACE_FEED_AGREEMENT_SQL)])
def test_season_reports(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), duck(sql, odd))
