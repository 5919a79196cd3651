"""In-place changes to the processed results, each recorded as a version."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.snapshots import SnapshotTable
from pitwall.plans.lake import processed_state
from pitwall.plans.state_sql import PROCESSED_STATE_SQL
from pitwall.session import fresh_dir
from pitwall.sources.readers import DeliveryLog

OUTPUT = ["result_id", "race_id", "driver_id", "position", "points"]


def _versioned_results(spark: SparkSession, source_dir: str, at) -> SnapshotTable:
    results = processed_state(DeliveryLog(spark, source_dir), "results")
    return SnapshotTable.create(results, fresh_dir(spark, "results-versions"), at, "race_id")


def rescore_top_ten_job(spark: SparkSession, source_dir: str,
                        at: datetime.datetime | None = None) -> DataFrame:
    """Top-ten results get ``11 - position`` points; every other row keeps its points."""
    at = at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    table = _versioned_results(spark, source_dir, at)
    version = table.update(F.col("position").between(1, 10),
                           {"points": (F.lit(11) - F.col("position")).cast("double")}, at)
    return table.read(version).select(*OUTPUT)


def delete_beyond_top_ten_job(spark: SparkSession, source_dir: str,
                              at: datetime.datetime | None = None) -> DataFrame:
    """Results placed below tenth are deleted; rows with a null position stay."""
    at = at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    table = _versioned_results(spark, source_dir, at)
    version = table.delete(F.col("position") > 10, at)
    return table.read(version).select(*OUTPUT)


RESCORE_TOP_TEN_SQL = PROCESSED_STATE_SQL + """
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position BETWEEN 1 AND 10 THEN CAST(11 - position AS DOUBLE) ELSE points END AS points
FROM p_results"""

DELETE_BEYOND_TOP_TEN_SQL = PROCESSED_STATE_SQL + """
SELECT result_id, race_id, driver_id, position, points FROM p_results
WHERE position IS NULL OR position <= 10"""
