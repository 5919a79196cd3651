"""Weekly delivery windows: 168-hour tumbling windows ending Sunday 22:00 UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.timing import midnight_utc, start_timestamp_utc
from pitwall.operators.state import latest_rows
from pitwall.sources.readers import DeliveryLog

WEEK = "168 hours"
# Epoch time 0 is a Thursday 00:00 UTC; Sunday 22:00 comes 94 hours later.
SUNDAY_22H_OFFSET = "94 hours"


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def weekly_window(df: DataFrame, ts: str | Column) -> DataFrame:
    """Label rows with their weekly window (start inclusive, end exclusive) and batch date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    win = F.window(col, WEEK, WEEK, SUNDAY_22H_OFFSET)
    return (df.withColumn("__w", win)
            .withColumn("window_start", F.col("__w.start"))
            .withColumn("window_end", F.col("__w.end"))
            .withColumn("batch_date", utc_date_text(F.col("__w.end")))
            .drop("__w"))


def weekly_batches_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each race's weekly delivery window, by start time (or race day at 00:00 UTC)."""
    races = latest_rows(DeliveryLog(spark, source_dir).feed("races"), "raceId")
    event = F.coalesce(start_timestamp_utc(F.col("date"), F.col("time")), midnight_utc(F.col("date")))
    return weekly_window(races.withColumn("__event", event), "__event").select(
        F.col("raceId").alias("race_id"), "window_start", "window_end", "batch_date")


WEEKLY_BATCHES_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) rn
                          FROM races) WHERE rn = 1),
e AS (SELECT raceId,
             coalesce(CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time,
                                             '%Y-%m-%d %H:%M:%S') END,
                      CAST(date AS TIMESTAMP)) AS ts FROM r),
w AS (SELECT raceId, epoch_us(ts) AS us,
             CAST(floor((epoch_us(ts) - 338400000000) / 604800000000) AS BIGINT) * 604800000000
               + 338400000000 AS start_us FROM e)
SELECT raceId AS race_id, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 604800000000) AS window_end,
       strftime(make_timestamp(start_us + 604800000000), '%Y-%m-%d') AS batch_date
FROM w"""
