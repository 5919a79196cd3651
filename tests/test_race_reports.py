"""Race charts, stints, season joins and corrections against reference SQL and direct solutions."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from pitwall.operators.rankings import add_rank
from pitwall.plans import race_reports as reports

PAIRS = [
    (reports.race_lap_chart_query, reports.RACE_LAP_CHART_SQL),
    (reports.stint_pace_query, reports.STINT_PACE_SQL),
    (reports.race_weekend_mart_query, reports.RACE_WEEKEND_MART_SQL),
    (reports.season_standings_joins_query, reports.SEASON_STANDINGS_JOINS_SQL),
    (reports.correction_impact_query, reports.CORRECTION_IMPACT_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[query.__name__ for query, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(query(spark, folder), duck(sql, folder))


def test_lap_chart_by_hand(spark):
    # Made-up laps: driver 2 ties with 1 on lap 1 and misses lap 2; lap 0 is left out.
    laps = spark.createDataFrame([(1, 1, 0, 5), (1, 1, 1, 90), (1, 1, 2, 91), (1, 2, 1, 90), (1, 2, 3, 80), (1, 3, 1, 95), (1, 3, 2, 80)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT")
    assert sorted(map(tuple, reports.lap_chart(laps).collect()), key=lambda row: row[1:3]) == [
        (1, 1, 1, 90, 1, 0), (1, 1, 2, 181, 2, 6), (1, 2, 1, 90, 1, 0), (1, 2, 3, None, None, None),
        (1, 3, 1, 95, 3, 5), (1, 3, 2, 175, 1, 0)]


def test_lap_chart_moves_the_laps_twice(spark, sf001):
    plan = reports.race_lap_chart_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by driver and by lap


def test_copies_next_to_each_other(spark):
    # Made-up laps: a repeated lap, a repeated lap without a number, and rows without driver or race.
    laps = [(1, 1, 1), (1, 1, 1), (1, 1, None), (1, 1, None), (1, 2, 1), (1, None, 1), (1, None, 1), (None, 1, 1), (1, 1, 2)]
    rows = spark.createDataFrame(laps, "race_id BIGINT, driver_id BIGINT, lap INT").repartition(4)
    got = [tuple(row) for row in reports.without_copies(rows, "lap").collect()]
    assert len(got) == len(set(laps)) and set(got) == set(laps)


def test_stints_by_hand(spark):
    # Made-up race: driver 1 stops twice on lap 2, driver 2 never; race 2 has no stop rows.
    laps = spark.createDataFrame([(1, 1, n, 100 - n) for n in (1, 2, 3)] + [(1, 2, 1, 70), (2, 1, 1, 60)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT")
    stops = spark.createDataFrame([(1, 1, 2), (1, 1, 2)], "race_id BIGINT, driver_id BIGINT, lap INT")
    assert sorted(map(tuple, reports.stints(laps, stops).collect())) == [
        (1, 1, 1, 1, 2, 2, 98, 98.5), (1, 1, 2, 3, 3, 1, 97, 97.0), (1, 2, 1, 1, 1, 1, 70, 70.0)]


def test_ranks_over_many_ranges(spark):
    values = [(k % 3 if k % 7 else None, k * k % 50) for k in range(400)]
    ranked = add_rank(spark.createDataFrame(values, "season INT, points INT"), ["points"], "place", within="season").collect()
    assert len(ranked) == 400
    for season, points, place in ranked:
        assert place == 1 + sum(s == season and p > points for s, p in values)


def test_driver_effects_match_a_direct_solution(spark):
    draw = np.random.default_rng(5)
    rows = [(int(d), int(d + draw.integers(3)) % 6, int(draw.integers(11))) for d in draw.integers(0, 20, 300)]
    got = {row[0]: row for row in reports.separate_effects(
        spark.createDataFrame(rows, "driver BIGINT, team BIGINT, score INT"), "driver", "team", "score").collect()}
    design = np.zeros((300, 27))
    for k, (driver, team, _) in enumerate(rows):
        design[k, [0, 1 + driver, 21 + team]] = 1
    solved = np.linalg.solve(design.T @ design + np.diag([0.0] + [10.0] * 26), design.T @ np.array([row[2] for row in rows]))
    assert got.keys() == {row[0] for row in rows}
    for driver, row in got.items():
        own = [r for r in rows if r[0] == driver]
        assert (row["results"], row["teams"]) == (len(own), len({r[1] for r in own}))
        assert abs(row["mean_score"] - np.mean([r[2] for r in own])) < 1e-9
        assert abs(row["expected_score"] - solved[0] - solved[1 + driver]) < 1e-9
