"""Repaired and withdrawn deliveries leave the layers as loads without the fault would."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import spark_rows
from pitwall.plans import loads, repairs
from pitwall.plans.lake import Lake
from pitwall.plans.loads import FrameSource, backfill, full_refresh, processed_through
from pitwall.plans.repairs import Without, _last_correction, repair_late_dimensions, withdraw_delivery
from pitwall.session import fresh_dir
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog

MARTS = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]


def _tables(lake, feeds=FEEDS):
    tables = {name: lake.mart(name) for name in MARTS} | {feed: lake.processed(feed) for feed in feeds}
    return {name: spark_rows(df, [c for c in df.columns if c not in ("ingestion_date", "created_date")]) for name, df in tables.items()}


def test_late_dimensions(spark, odd):
    log = DeliveryLog(spark, odd)
    lake, fresh = processed_through(spark, odd), Lake(spark, fresh_dir(spark, "fresh"))
    held = {row[0]: row[1] for row in lake.mart("race_results").groupBy("race_id").count().collect()}
    report = {row.race_id: row for row in repair_late_dimensions(log, lake).collect()}
    full_refresh(log, fresh)
    assert _tables(lake) == _tables(fresh)
    after = {row[0]: row[1] for row in fresh.mart("race_results").groupBy("race_id").count().collect()}
    assert report and any(row.recovered_results for row in report.values()) and any(row.changed_results for row in report.values())
    assert all((row.rows_before, row.rows_after) == (held.get(race, 0), after.get(race, 0)) for race, row in report.items())
    assert {race for race in held.keys() | after.keys() if held.get(race) != after.get(race)} <= report.keys()
    assert repair_late_dimensions(log, fresh).count() == 0


def test_withdrawn_delivery(spark, odd, monkeypatch):
    log = DeliveryLog(spark, odd)
    date = _last_correction(log)
    lake, without = processed_through(spark, odd), Lake(spark, fresh_dir(spark, "without"))
    before = _tables(lake)
    assert withdraw_delivery(log, lake, "2030-01-06").count() and _tables(lake) == before
    rebuilt, rebuild = [], loads.rebuild_calculated
    for module in (loads, repairs):
        monkeypatch.setattr(module, "rebuild_calculated", lambda of: rebuilt.append(of) or rebuild(of))
    report = withdraw_delivery(log, lake, date)
    assert rebuilt == [lake]
    assert report.where(F.col("file_date_before") == date).where(~F.col("file_date_after").eqNullSafe(F.col("file_date_before"))).count()
    frames = FrameSource({feed: Without(log, date).feed(feed) for feed in FEEDS})
    backfill(frames, without)
    assert _tables(lake) == _tables(without) != before
