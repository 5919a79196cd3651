"""Golden cases with small invented inputs: standings ties, scoring, merges and history."""

from __future__ import annotations

import datetime

import pytest

from pitwall.operators.changes import MergeConflict, delete_where, merge_upsert, update_where
from pitwall.operators.history import HistoryTable, RetentionError
from pitwall.operators.rankings import ranked_dominance, standings
from pitwall.plans.marts import calculated_race_results
from pitwall.session import fresh_dir
from pyspark.sql import functions as F

# One invented season: two races, four drivers, a team change and a null position.
SEASON = [
    (1, "A", "Red", 1, 10.0), (1, "B", "Blue", 2, 5.0), (1, "C", "Red", 3, 2.5),
    (1, "D", "Green", 11, 0.0), (2, "A", "Red", None, 0.0), (2, "B", "Blue", 2, 5.0),
    (2, "C", "Blue", 3, 2.5), (2, "D", "Green", 10, 1.0),
]


@pytest.fixture
def season(spark):
    return spark.createDataFrame(
        [(2000, r, d, t, p, pts) for r, d, t, p, pts in SEASON],
        "race_year INT, race INT, driver_name STRING, constructors_name STRING, position INT, points DOUBLE")


def test_driver_standings_ties_team_changes_and_gaps(season):
    got = standings(season, "race_year", ["driver_name", "constructors_name"])
    rows = sorted((r.driver_name, r.constructors_name, r.total_points, r.win_count, r["rank"])
                  for r in got.collect())
    assert rows == [("A", "Red", 10.0, 1, 1), ("B", "Blue", 10.0, 0, 2), ("C", "Blue", 2.5, 0, 3),
                    ("C", "Red", 2.5, 0, 3), ("D", "Green", 1.0, 0, 5)]


def test_constructor_standings(season):
    got = standings(season, "race_year", ["constructors_name"])
    rows = sorted((r.constructors_name, r.total_points, r.win_count, r["rank"]) for r in got.collect())
    assert rows == [("Blue", 12.5, 0, 2), ("Green", 1.0, 0, 3), ("Red", 12.5, 1, 1)]


def test_top_ten_scoring_keeps_six_rows(spark):
    results = spark.createDataFrame(
        [(i, 1, d, 7, p, 0.0) for i, (_, d, _, p, _) in enumerate(SEASON)],
        "result_id BIGINT, race_id BIGINT, driver_id STRING, constructor_id BIGINT, position INT, points DOUBLE")
    results = results.withColumn("driver_id", F.ascii("driver_id").cast("bigint"))
    drivers = spark.createDataFrame([(65, "A"), (66, "B"), (67, "C"), (68, "D")],
                                    "driver_id BIGINT, name STRING")
    teams = spark.createDataFrame([(7, "Team")], "constructor_id BIGINT, name STRING")
    races = spark.createDataFrame([(1, 2000)], "race_id BIGINT, race_year INT")
    got = calculated_race_results(results, races, drivers, teams)
    assert sorted(r.calculated_points for r in got.collect()) == [1, 8, 8, 9, 9, 10]


def test_ranking_applies_threshold_before_rank(spark):
    rows = [("x", 10)] * 3 + [("y", 9)] * 5 + [("z", 10)] * 1
    df = spark.createDataFrame(rows, "driver_name STRING, calculated_points INT")
    got = {r.driver_name: r.driver_rank for r in
           ranked_dominance(df, "driver_name", "driver_rank", min_rows=3).collect()}
    assert got == {"x": 1, "y": 2}


def test_update_sees_old_row_and_delete_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (2, None, 2.0), (3, 12, 0.0)],
                               "id INT, position INT, points DOUBLE")
    upd = update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, 3, 8.0), (2, None, 2.0), (3, 12, 0.0)]
    kept = delete_where(df, F.col("position") > 10)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


TARGET = "driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, updatedDate DATE"


def _source(spark, ids, upper=False):
    rows = [(i, datetime.date(1990, 1, 1) + datetime.timedelta(days=i),
             (f"f{i}".upper() if upper else f"f{i}"), (f"s{i}".upper() if upper else f"s{i}"))
            for i in ids]
    return spark.createDataFrame(rows, "driverId BIGINT, dob DATE, forename STRING, surname STRING")


def test_merge_history_scenario(spark):
    day = lambda d: datetime.datetime(2021, 3, d)
    table = HistoryTable.create(spark, fresh_dir(spark, "golden-history"), ["driverId"], TARGET, day(1))
    assert table.merge(_source(spark, range(1, 11)), day(2)) == 1
    assert table.merge(_source(spark, range(6, 16), upper=True), day(3)) == 2
    assert table.merge(_source(spark, list(range(1, 6)) + list(range(16, 21)), upper=True), day(4)) == 3
    v3 = sorted(tuple(r) for r in table.state().collect())
    assert len(v3) == 20
    assert all(r[5] is None for r in v3 if r[0] >= 11)
    table.retain(day(4), allow_short=True)
    assert sorted(tuple(r) for r in table.state(version=3).collect()) == v3
    with pytest.raises(RetentionError):
        table.state(version=1)
    assert table.delete(F.col("driverId") == 1, datetime.datetime(2021, 3, 5)) == 4
    assert table.state().count() == 19
    assert table.restore(3, datetime.datetime(2021, 3, 6)) == 5
    assert sorted(tuple(r) for r in table.state().collect()) == v3
    summary = [(r._version, r.inserted, r.updated, r.deleted, r.rows_after)
               for r in table.summary().collect()]
    assert summary[-2:] == [(4, 0, 0, 1, 19), (5, 1, 0, 0, 20)]
    assert table.merge(_source(spark, []), datetime.datetime(2021, 3, 7)) is None


def test_merge_rejects_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([], TARGET)
    src = spark.createDataFrame([(1, None, "a", "b"), (1, None, "a", "c")],
                                "driverId BIGINT, dob DATE, forename STRING, surname STRING")
    with pytest.raises(MergeConflict):
        merge_upsert(target, src, ["driverId"], datetime.date(2021, 3, 1))


def test_merge_null_overwrites_and_identical_copies_count_once(spark):
    target = spark.createDataFrame([(1, datetime.date(1990, 1, 1), "a", "b",
                                     datetime.date(2021, 1, 1), None)], TARGET)
    src = spark.createDataFrame([(1, None, "a", None), (1, None, "a", None)],
                                "driverId BIGINT, dob DATE, forename STRING, surname STRING")
    row = merge_upsert(target, src, ["driverId"], datetime.date(2021, 2, 1)).first()
    assert (row.dob, row.surname, row.createdDate, row.updatedDate) == \
        (None, None, datetime.date(2021, 1, 1), datetime.date(2021, 2, 1))
