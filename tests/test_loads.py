"""Load invariants: partition replacement, reruns, backfill against date-by-date loads."""

from __future__ import annotations

import time
from threading import Barrier

from pyspark.sql import functions as F

from conftest import spark_rows
from pitwall.operators.state import bounded, latest_delivery_per
from pitwall.plans.lake import RACE_FOLDERS, Lake, load_deliveries, processed_state
from pitwall.plans.loads import FrameSource, backfill, load_all_feeds, process_delivery
from pitwall.plans.marts import race_results_replayed
from pitwall.session import fresh_dir
from pitwall.sinks.writers import overwrite, partition_column_last, replace_keys, replace_partitions
from pitwall.sources import fs
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog, conform

NO_RUNTIME = lambda df: [c for c in df.columns if c not in ("ingestion_date", "created_date")]


def test_replace_partitions_keeps_untouched_partitions(spark):
    path = fresh_dir(spark, "w4")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "race_id BIGINT, v STRING")
    replace_partitions(first, path, ["race_id"])
    replace_partitions(spark.createDataFrame([(2, "z")], "race_id BIGINT, v STRING"), path, ["race_id"])
    replace_partitions(spark.createDataFrame([], "race_id BIGINT, v STRING"), path, ["race_id"])
    got = sorted((r.race_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "z")]


def test_partition_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a INT, race_id INT, b INT")
    assert partition_column_last(df, "race_id") == ["a", "b", "race_id"]
    try:
        partition_column_last(df, "missing")
    except ValueError:
        pass
    else:
        raise AssertionError("missing partition column accepted")


def test_loading_a_delivery_twice_changes_only_ingestion_time(spark, odd):
    log = DeliveryLog(spark, odd)
    day = log.delivery_dates(["results"])[0]
    lake = Lake(spark, fresh_dir(spark, "twice"))
    load_deliveries(log, lake, "results", dates=[day])
    once = spark_rows(lake.processed("results"), NO_RUNTIME(lake.processed("results")))
    load_deliveries(log, lake, "results", dates=[day])
    assert spark_rows(lake.processed("results"), NO_RUNTIME(lake.processed("results"))) == once


def test_date_by_date_loads_equal_one_backfill(spark, odd):
    log = DeliveryLog(spark, odd)
    stepwise = Lake(spark, fresh_dir(spark, "stepwise"))
    for day in log.delivery_dates():
        process_delivery(log, stepwise, day)
    assert not process_delivery(log, stepwise, "2021-04-04x")
    oneshot = Lake(spark, fresh_dir(spark, "oneshot"))
    backfill(log, oneshot)
    for feed in FEEDS:
        a, b = stepwise.processed(feed), oneshot.processed(feed)
        assert spark_rows(a, NO_RUNTIME(a)) == spark_rows(b, NO_RUNTIME(b)), feed
    for mart in ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]:
        a, b = stepwise.mart(mart), oneshot.mart(mart)
        assert spark_rows(a, NO_RUNTIME(a)) == spark_rows(b, NO_RUNTIME(b)), mart


def test_backfill_order_of_dates_does_not_matter(spark, sf001):
    log = DeliveryLog(spark, sf001)
    days = log.delivery_dates()
    a = Lake(spark, fresh_dir(spark, "fwd"))
    b = Lake(spark, fresh_dir(spark, "rev"))
    backfill(log, a, dates=days)
    backfill(log, b, dates=list(reversed(days)))
    for feed in ["results", "lap_times", "drivers"]:
        x, y = a.processed(feed), b.processed(feed)
        assert spark_rows(x, NO_RUNTIME(x)) == spark_rows(y, NO_RUNTIME(y))


def test_older_delivery_never_replaces_newer(spark, sf001):
    log = DeliveryLog(spark, sf001)
    days = log.delivery_dates(["results"])
    lake = Lake(spark, fresh_dir(spark, "older"))
    load_deliveries(log, lake, "results", dates=days)
    before = spark_rows(lake.processed("results"), NO_RUNTIME(lake.processed("results")))
    load_deliveries(log, lake, "results", dates=[days[0]])
    assert spark_rows(lake.processed("results"), NO_RUNTIME(lake.processed("results"))) == before


def test_corrected_race_loses_rows_the_correction_lacks(spark):
    # Made-up deliveries: race 7 comes again a week later with one row fewer.
    rows = [(1, 7, 10, 1, "2021-03-21"), (2, 7, 11, 2, "2021-03-21"), (3, 8, 10, 1, "2021-03-21"),
            (1, 7, 10, 2, "2021-03-28")]
    cols = FEEDS["results"].raw_columns
    df = spark.createDataFrame([(r, race, d, 1, None, 1, p, str(p), p, 1.0, 50, "\\N", None, "\\N",
                                 None, "\\N", "\\N", 1, fd) for r, race, d, p, fd in rows],
                               ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                         for f in FEEDS["results"].struct.fields) + ", file_date STRING")
    source = FrameSource({"results": df.select(*cols, "file_date")})
    state = processed_state(source, "results")
    got = sorted((r.race_id, r.result_id, r.position) for r in state.collect())
    assert got == [(7, 1, 2), (8, 3, 1)]


def test_semi_and_anti_together_give_the_left_side(spark, sf001):
    from pitwall.plans import explore
    both = explore.circuits_with_races_query(spark, sf001).unionByName(
        explore.circuits_without_races_query(spark, sf001))
    left = processed_state(DeliveryLog(spark, sf001), "circuits").where(F.col("circuit_id") < 70)
    assert sorted(r.circuit_id for r in both.collect()) == sorted(r.circuit_id for r in left.collect())


MARTS = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]


def _marts(lake):
    return {name: spark_rows(lake.mart(name), NO_RUNTIME(lake.mart(name))) for name in MARTS}


def test_loading_old_deliveries_again_changes_no_mart(spark, odd):
    log = DeliveryLog(spark, odd)
    days = log.delivery_dates()
    lake = Lake(spark, fresh_dir(spark, "reruns"))
    backfill(log, lake)
    before = _marts(lake)
    assert before["race_results"]
    process_delivery(log, lake, days[0])
    assert _marts(lake) == before
    backfill(log, lake, dates=[days[-1]])
    assert _marts(lake) == before


def test_one_season_is_that_part_of_the_whole_mart(spark, sf001):
    log = DeliveryLog(spark, sf001)
    frames = {feed: log.feed(feed) for feed in FEEDS}
    race = frames["races"].where("year = 2020").agg(F.max("raceId")).first()[0]

    def again(feed):
        return frames[feed].where(F.col("raceId") == race).withColumn("file_date", F.lit(log.delivery_dates()[-1]))

    # Made up for the test: the last delivery moves a race from 2020 to 2019.
    moved = FrameSource(frames | {"results": frames["results"].unionByName(again("results")),
                                  "races": frames["races"].unionByName(again("races").withColumn("year", F.lit(2019)))})
    whole = race_results_replayed(moved)
    assert whole.where((F.col("race_id") == race) & (F.col("race_year") == 2019)).count()
    for season in (2019, 2020):
        part = race_results_replayed(moved, seasons=[season])
        assert spark_rows(part, NO_RUNTIME(part)) == spark_rows(whole.where(F.col("race_year") == season), NO_RUNTIME(whole))


def test_small_sides_are_measured_in_bytes(spark):
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert bounded(wide, 20_000)[1]
    assert not bounded(wide, 10_000)[1]
    assert bounded(wide.where("false"), 0)[1]


def _made_up_results(spark, races: int, first: int, day: str):
    """Two results for each race; made up for the tests."""
    rows = spark.range(2 * races).select((F.col("id") + 1).alias("resultId"), (F.floor(F.col("id") / 2) + first).alias("raceId"), F.lit(day).alias("file_date"))
    return conform(rows, FEEDS["results"])


def test_many_races_share_few_folders(spark):
    lake = Lake(spark, fresh_dir(spark, "folders"))
    source = FrameSource({"results": _made_up_results(spark, 300, 1, "2021-03-21").unionAll(_made_up_results(spark, 300, 1, "2021-03-28").where("resultId = 5"))})
    load_deliveries(source, lake, "results", dates=["2021-03-21"])
    assert 1 < len(fs.list_dirs(spark, lake.processed_path("results"))) <= RACE_FOLDERS
    load_deliveries(source, lake, "results", dates=["2021-03-28"])
    assert lake.processed("results").columns[-1] == "race_id"
    found = {(r.race_id, r.result_id): r.file_date for r in lake.processed("results").collect()}
    assert found == {((k + 1) // 2, k): "2021-03-28" if k == 5 else "2021-03-21" for k in range(1, 601) if k != 6}


def test_replaced_keys_leave_folders_and_others_stay(spark):
    path, schema = fresh_dir(spark, "keys"), "k INT, v STRING, f INT"
    held = lambda: spark.read.schema(schema).parquet(path)
    write = lambda rows, keys=None: replace_keys(spark.createDataFrame(rows, schema), held(), path, "k", "f", keys)
    replace_partitions(spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 1), (3, "c", 2), (None, "d", None), (4, "e", 3)], schema), path, ["f"])
    assert write([(1, "x", 2), (None, "y", 1)]) == {1, None}
    assert sorted((r.v, r.k, r.f) for r in held().collect()) == [("b", 2, 1), ("c", 3, 2), ("e", 4, 3), ("x", 1, 2), ("y", None, 1)]
    assert write([], spark.createDataFrame([(3,), (4,)], "k INT")) == {2, 3}
    assert sorted((r.v, r.k, r.f) for r in held().collect()) == [("b", 2, 1), ("x", 1, 2), ("y", None, 1)]


def test_new_keys_leave_the_files_of_others_alone(spark):
    path, schema = fresh_dir(spark, "new-keys"), "k INT, v STRING, f INT"
    files = lambda: {row[0] for row in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
    write = lambda rows: replace_keys(spark.createDataFrame(rows, schema), spark.read.schema(schema).parquet(path), path, "k", "f")
    replace_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), path, ["f"])
    first = files()
    assert write([(3, "c", 1), (None, "d", None)]) == set()
    assert first < files()
    # A key that the table has is replaced, and only the folder that it was in is written again.
    second = files()
    assert write([(3, "x", 1), (4, "y", 2)]) == {1}
    assert {file for file in second if "/f=1/" not in file} < files()
    assert sorted((r.v, r.k, r.f) for r in spark.read.schema(schema).parquet(path).collect()) == [
        ("a", 1, 1), ("b", 2, 2), ("d", None, None), ("x", 3, 1), ("y", 4, 2)]


def test_feeds_load_side_by_side(spark):
    all_begun = Barrier(len(FEEDS))

    class Waiting(FrameSource):
        """Gives out no feed before all of them are asked for."""

        def feed(self, feed, upto=None, dates=None):
            all_begun.wait(60)
            return super().feed(feed, upto, dates)

    source = Waiting({feed: spark.createDataFrame([], DeliveryLog(spark, "").schema(feed)) for feed in FEEDS})
    assert list(load_all_feeds(source, Lake(spark, fresh_dir(spark, "side-by-side")))) == list(FEEDS)


def test_marts_do_not_wait_for_the_lap_times(spark):
    lake = Lake(spark, fresh_dir(spark, "marts-first"))

    class LateLaps(FrameSource):
        """Gives out the lap times only once the last of the marts is there."""

        def feed(self, feed, upto=None, dates=None):
            end = time.monotonic() + 60
            while feed == "lap_times" and not lake.has(f"{lake.mart_path('calculated_race_results')}/_SUCCESS"):
                assert time.monotonic() < end
                time.sleep(0.1)
            return super().feed(feed, upto, dates)

    backfill(LateLaps({feed: spark.createDataFrame([], DeliveryLog(spark, "").schema(feed)) for feed in FEEDS}), lake)
    assert lake.has(lake.processed_path("lap_times"))


def test_latest_deliveries_are_found_without_sorting_all_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "a"), (None, None), (3, "a"), (3, None)],
                                 "race_id BIGINT, file_date STRING")
    latest = latest_delivery_per(rows, "race_id")
    assert {tuple(row) for row in latest.collect()} == {(1, "b"), (2, None), (None, "a"), (3, "a")}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate(keys=[__part" in plan.splitlines()[-3]  # right above the rows, before any sorted maximum


def test_constants_are_written_but_not_sorted(spark):
    path = fresh_dir(spark, "constants")
    rows = spark.createDataFrame([(2, "x"), (1, None), (1, "y")], "race_id BIGINT, v STRING").select(
        F.lit("archive").alias("origin"), "v", "race_id", (F.col("race_id") % 2).alias("folder"))
    overwrite(rows, path, ["folder"], ["race_id"], {"origin": F.lit("archive")})
    stored = spark.read.parquet(path)
    assert stored.columns == ["origin", "v", "race_id", "folder"]
    assert spark_rows(stored) == spark_rows(rows)
