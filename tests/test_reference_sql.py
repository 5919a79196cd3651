"""Every job with reference SQL returns exactly what the SQL states.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys). Columns whose value is the run time are left out.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from pitwall.plans import (analytics, catalog_jobs, driver_history, explore, layers, loads, quality,
                           reports, result_changes)
from pitwall.streaming import deliveries, windows

PAIRS = [
    (reports.driver_standings_report, reports.DRIVER_STANDINGS_SQL),
    (reports.constructor_standings_report, reports.CONSTRUCTOR_STANDINGS_SQL),
    (reports.calculated_race_results_report, reports.CALCULATED_RACE_RESULTS_SQL),
    (reports.dominant_drivers_report, reports.DOMINANT_DRIVERS_SQL),
    (reports.dominant_drivers_era_report, reports.DOMINANT_DRIVERS_ERA_SQL),
    (reports.dominant_teams_report, reports.DOMINANT_TEAMS_SQL),
    (reports.dominant_teams_era_report, reports.DOMINANT_TEAMS_ERA_SQL),
    (reports.ranked_drivers_report, reports.RANKED_DRIVERS_SQL),
    (reports.ranked_teams_report, reports.RANKED_TEAMS_SQL),
    (reports.top_driver_trend_report, reports.TOP_DRIVER_TREND_SQL),
    (reports.top_team_trend_report, reports.TOP_TEAM_TREND_SQL),
    (reports.season_summary_report, reports.SEASON_SUMMARY_SQL),
    (reports.season_totals_report, reports.SEASON_TOTALS_SQL),
    (reports.race_results_for_year_report, reports.RACE_RESULTS_FOR_YEAR_SQL),
    (reports.compare_seasons_report, reports.COMPARE_SEASONS_SQL),
    (explore.races_of_season_rounds_query, explore.RACES_OF_SEASON_ROUNDS_SQL),
    (explore.young_drivers_by_nationality_query, explore.YOUNG_DRIVERS_BY_NATIONALITY_SQL),
    (explore.circuits_races_inner_query, explore.CIRCUITS_RACES_INNER_SQL),
    (explore.circuits_races_left_query, explore.CIRCUITS_RACES_LEFT_SQL),
    (explore.circuits_races_right_query, explore.CIRCUITS_RACES_RIGHT_SQL),
    (explore.circuits_races_full_query, explore.CIRCUITS_RACES_FULL_SQL),
    (explore.circuits_with_races_query, explore.CIRCUITS_WITH_RACES_SQL),
    (explore.circuits_without_races_query, explore.CIRCUITS_WITHOUT_RACES_SQL),
    (explore.nationality_driver_counts_query, explore.NATIONALITY_DRIVER_COUNTS_SQL),
    (explore.age_rank_by_nationality_query, explore.AGE_RANK_BY_NATIONALITY_SQL),
    (explore.driver_name_parts_query, explore.DRIVER_NAME_PARTS_SQL),
    (explore.driver_display_fields_query, explore.DRIVER_DISPLAY_FIELDS_SQL),
    (explore.dob_extremes_query, explore.DOB_EXTREMES_SQL),
    (analytics.lap_time_summary_query, analytics.LAP_TIME_SUMMARY_SQL),
    (analytics.fastest_laps_per_race_query, analytics.FASTEST_LAPS_PER_RACE_SQL),
    (analytics.circuit_lap_records_query, analytics.CIRCUIT_LAP_RECORDS_SQL),
    (analytics.laps_led_query, analytics.LAPS_LED_SQL),
    (analytics.places_gained_on_track_query, analytics.PLACES_GAINED_ON_TRACK_SQL),
    (analytics.pit_stop_summary_query, analytics.PIT_STOP_SUMMARY_SQL),
    (analytics.lap_text_consistency_query, analytics.LAP_TEXT_CONSISTENCY_SQL),
    (analytics.positions_gained_query, analytics.POSITIONS_GAINED_SQL),
    (analytics.driver_career_summary_query, analytics.DRIVER_CAREER_SUMMARY_SQL),
    (analytics.pole_conversion_query, analytics.POLE_CONVERSION_SQL),
    (analytics.standings_progression_query, analytics.STANDINGS_PROGRESSION_SQL),
    (analytics.constructor_reliability_query, analytics.CONSTRUCTOR_RELIABILITY_SQL),
    (analytics.season_points_gap_query, analytics.SEASON_POINTS_GAP_SQL),
    (analytics.pit_stop_strategy_query, analytics.PIT_STOP_STRATEGY_SQL),
    (loads.results_rows_per_race_job, loads.RESULTS_ROWS_PER_RACE_SQL),
    (loads.backfill_deliveries_job, loads.BACKFILL_DELIVERIES_SQL),
    (loads.process_delivery_job, loads.PROCESS_DELIVERY_SQL),
    (loads.refresh_affected_seasons_job, loads.REFRESH_AFFECTED_SEASONS_SQL),
    (layers.full_refresh_job, loads.FULL_REFRESH_SQL),
    (loads.weekly_standings_leaders_job, loads.WEEKLY_STANDINGS_LEADERS_SQL),
    (driver_history.driver_merge_upsert_job, driver_history.DRIVER_MERGE_UPSERT_SQL),
    (driver_history.driver_history_job, driver_history.DRIVER_HISTORY_SQL),
    (driver_history.drivers_as_of_version_job, driver_history.DRIVERS_AS_OF_VERSION_SQL),
    (driver_history.drivers_as_of_time_job, driver_history.DRIVERS_AS_OF_TIME_SQL),
    (driver_history.driver_history_summary_job, driver_history.DRIVER_HISTORY_SUMMARY_SQL),
    (driver_history.driver_history_retain_job, driver_history.DRIVER_HISTORY_RETAIN_SQL),
    (driver_history.driver_merge_restore_job, driver_history.DRIVER_MERGE_RESTORE_SQL),
    (driver_history.driver_changes_between_job, driver_history.DRIVER_CHANGES_BETWEEN_SQL),
    (result_changes.rescore_top_ten_job, result_changes.RESCORE_TOP_TEN_SQL),
    (result_changes.delete_beyond_top_ten_job, result_changes.DELETE_BEYOND_TOP_TEN_SQL),
    (quality.validate_results_delivery_job, quality.VALIDATE_RESULTS_DELIVERY_SQL),
    (quality.referential_check_query, quality.REFERENTIAL_CHECK_SQL),
    (quality.delivery_changes_query, quality.DELIVERY_CHANGES_SQL),
    (windows.weekly_batches_query, windows.WEEKLY_BATCHES_SQL),
    (deliveries.ingest_new_deliveries_job, deliveries.INGEST_NEW_DELIVERIES_SQL),
    (deliveries.stream_driver_standings_job, deliveries.STREAM_DRIVER_STANDINGS_SQL),
    (deliveries.stream_delivery_audit_job, deliveries.STREAM_DELIVERY_AUDIT_SQL),
    (catalog_jobs.raw_results_table_job, catalog_jobs.RAW_RESULTS_TABLE_SQL),
    (catalog_jobs.race_results_season_copy_job, catalog_jobs.RACE_RESULTS_SEASON_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(sql, folder))


MART_NO_RUNTIME = ["grid", "fastest_lap_time", "race_time", "laps", "points", "position",
                   "file_date", "race_year", "race_name", "race_date", "circuit_location",
                   "driver_name", "driver_number", "driver_nationality", "constructors_name",
                   "race_id"]


def test_race_results_mart_matches_sql_apart_from_run_time(spark, sf01):
    from pitwall.plans.state_sql import RACE_RESULTS_MART_SQL
    got = reports.race_results_mart_report(spark, sf01)
    want = duck(RACE_RESULTS_MART_SQL + "SELECT * FROM race_results", sf01)
    assert_same_rows(got, want, MART_NO_RUNTIME)


INGEST_SQL = {
    "circuits": "SELECT circuit_id, circuit_ref, name, location, country, latitude, longitude, "
                "altitude, file_date FROM p_circuits",
    "races": "SELECT race_id, round, circuit_id, name, race_timestamp, file_date, race_year FROM p_races",
    "constructors": "SELECT constructor_id, constructor_ref, name, nationality, file_date "
                    "FROM p_constructors",
    "drivers": "SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date "
               "FROM p_drivers",
    "results": "SELECT * FROM p_results",
    "pit_stops": "SELECT * FROM p_pit_stops",
    "lap_times": "SELECT * FROM p_lap_times",
    "qualifying": "SELECT * FROM p_qualifying",
}


@pytest.mark.parametrize("feed", list(INGEST_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_jobs_match_processed_state(spark, data_root, scale, feed):
    from pitwall.plans.state_sql import PROCESSED_STATE_SQL
    folder = f"{data_root}/{scale}"
    job = getattr(loads, f"ingest_{feed}_job")
    got = job(spark, folder)
    lineage = [c for c in got.columns if c in ("data_source", "file_date", "ingestion_date")]
    assert lineage == ["data_source", "file_date", "ingestion_date"]
    assert got.where("data_source = 'racing-archive'").count() == got.count()
    want = duck(PROCESSED_STATE_SQL + INGEST_SQL[feed], folder)
    assert_same_rows(got, want, list(want.columns))
