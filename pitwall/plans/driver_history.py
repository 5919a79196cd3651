"""The driver merge target and its version history.

Each drivers delivery, in date order, is upserted into a target keyed by
driver id (dob, forename, surname, with ``createdDate`` / ``updatedDate``
audit dates) and becomes a version of a :class:`HistoryTable`. Replaying all
deliveries one merge at a time is equivalent to a single declarative job:
every (driver, delivery) source row is a change of the version of that
delivery - an insert on the driver's first delivery, else an update - so
:func:`merge_history_rows` builds the whole history at once, and the
per-merge :meth:`HistoryTable.merge` is used for writes after it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import delivery_instant
from pitwall.operators.changes import MergeConflict
from pitwall.operators.history import HistoryTable
from pitwall.operators.state import latest_rows
from pitwall.session import fresh_dir
from pitwall.sources.readers import DeliveryLog

TARGET_SCHEMA = ("driverId BIGINT, dob DATE, forename STRING, surname STRING, "
                 "createdDate DATE, updatedDate DATE")
TARGET_COLUMNS = ["driverId", "dob", "forename", "surname", "createdDate", "updatedDate"]
KEYS = ["driverId"]


def merge_source(drivers: DataFrame) -> DataFrame:
    """Source rows of each delivery: id, dob and the name parts, identical rows once.

    Fails when two different rows of one delivery share a driver id.
    """
    src = drivers.select("driverId", "dob", F.col("name.forename").alias("forename"),
                         F.col("name.surname").alias("surname"), "file_date").distinct()
    clash = src.groupBy("driverId", "file_date").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise MergeConflict(f"driver {clash[0][0]} has different rows in delivery {clash[0][1]}")
    return src


def merge_history_rows(drivers: DataFrame, dates: list[str]) -> tuple[DataFrame, DataFrame]:
    """History rows and version log of merging every delivery in date order.

    ``dates`` are the deliveries holding drivers rows, in order; delivery k is
    version k (1-based) and version 0 is the empty target, created at the
    first delivery.
    """
    spark = drivers.sparkSession
    src = merge_source(drivers)
    versions = spark.createDataFrame([(d, i + 1) for i, d in enumerate(dates)],
                                     "file_date STRING, _version BIGINT")
    w = Window.partitionBy("driverId")
    first = F.min("file_date").over(w)
    day = F.to_date("file_date")
    rows = (src.withColumn("__first", first)
            .join(versions, "file_date")
            .select("driverId", "dob", "forename", "surname",
                    F.to_date("__first").alias("createdDate"),
                    F.when(F.col("file_date") == F.col("__first"), F.lit(None).cast("date"))
                    .otherwise(day).alias("updatedDate"),
                    "_version",
                    delivery_instant(F.col("file_date")).alias("_changed_at"),
                    F.lit("MERGE").alias("_operation"),
                    F.when(F.col("file_date") == F.col("__first"), "insert").otherwise("update")
                    .alias("_change")))
    log_rows = [(0, dates[0], "CREATE")] + [(i + 1, d, "MERGE") for i, d in enumerate(dates)] \
        if dates else []
    log = (spark.createDataFrame(log_rows, "_version BIGINT, day STRING, _operation STRING")
           .select("_version", delivery_instant(F.col("day")).alias("_changed_at"), "_operation"))
    return rows, log


def build_driver_history(spark: SparkSession, source_dir: str) -> HistoryTable:
    """Write the merge history of every drivers delivery into a new history table."""
    log = DeliveryLog(spark, source_dir)
    drivers = log.feed("drivers")
    dates = log.delivery_dates(["drivers"])
    rows, versions = merge_history_rows(drivers, dates)
    return HistoryTable.from_rows(spark, fresh_dir(spark, "driver-history"), KEYS, TARGET_SCHEMA,
                                  rows, versions)


# -- jobs ---------------------------------------------------------------------

def driver_merge_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merge target after upserting every drivers delivery in date order."""
    log = DeliveryLog(spark, source_dir)
    rows, _ = merge_history_rows(log.feed("drivers"), log.delivery_dates(["drivers"]))
    return latest_rows(rows, "driverId", "_version").select(*TARGET_COLUMNS)


def driver_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history row of the merge target."""
    return build_driver_history(spark, source_dir).rows()


def drivers_as_of_version_job(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    """The merge target as it was right after ``version``."""
    return build_driver_history(spark, source_dir).state(version=version)


def drivers_as_of_time_job(spark: SparkSession, source_dir: str,
                           at: datetime.datetime = datetime.datetime(2021, 6, 1, tzinfo=datetime.timezone.utc)) -> DataFrame:
    """The merge target after the last version at or before ``at`` (UTC)."""
    return build_driver_history(spark, source_dir).state(at=at)


def driver_history_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per version: time, operation, rows inserted, updated, deleted and after."""
    return build_driver_history(spark, source_dir).summary()


def driver_history_retain_job(spark: SparkSession, source_dir: str, cutoff=None,
                              allow_short: bool = False) -> DataFrame:
    """History rows left after retention at ``cutoff`` (default: 7 days before the last change)."""
    return build_driver_history(spark, source_dir).retain(cutoff, allow_short=allow_short)


def driver_merge_restore_job(spark: SparkSession, source_dir: str,
                             nationality: str = "Monegasque") -> DataFrame:
    """Delete the drivers of one nationality, then restore them from the previous version."""
    log = DeliveryLog(spark, source_dir)
    table = build_driver_history(spark, source_dir)
    n = table.latest_version()
    last_at = table.log().agg(F.max("_changed_at")).first()[0]
    feed = latest_rows(log.feed("drivers"), "driverId").where(F.col("nationality") == nationality)
    doomed = feed.select("driverId").distinct()
    current = table.state()
    gone = current.join(doomed, "driverId", "left_semi").withColumn("_change", F.lit("delete"))
    table.commit(gone, "DELETE", last_at + datetime.timedelta(hours=1))
    table.restore(n, last_at + datetime.timedelta(hours=2))
    return table.state()


def driver_changes_between_job(spark: SparkSession, source_dir: str, a: int = 1,
                               b: int | None = None) -> DataFrame:
    """Each key's net change between versions ``a`` and ``b``, with its latest values."""
    table = build_driver_history(spark, source_dir)
    return changes_between(table, a, b)


def changes_between(table: HistoryTable, a: int, b: int | None = None) -> DataFrame:
    """Net change per key between two versions of a history table.

    One row per key with a history row in ``a < _version <= b``: its latest
    such row, and 'insert' (absent at ``a``, present at ``b``), 'delete'
    (present at ``a``, absent at ``b``) or 'update'. Keys absent at ``a``
    and deleted by ``b`` are left out.
    """
    b = table.latest_version() if b is None else b
    rows = table.rows().where((F.col("_version") > a) & (F.col("_version") <= b))
    latest = latest_rows(rows, table.keys[0], "_version")
    before = table.state(version=a).select(*table.keys).withColumn("__at_a", F.lit(True))
    after = table.state(version=b).select(*table.keys).withColumn("__at_b", F.lit(True))
    j = latest.join(before, table.keys, "left").join(after, table.keys, "left")
    at_a = F.col("__at_a").isNotNull()
    at_b = F.col("__at_b").isNotNull()
    change = (F.when(~at_a & at_b, "insert").when(at_a & ~at_b, "delete")
              .when(at_a & at_b, "update"))
    return j.select(*table.columns, change.alias("change")).where(F.col("change").isNotNull())


def merge_inferred_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Merge untyped JSON driver records, inferring their schema, into the target.

    The inferred columns (a long id, a text date, a nested name, a delivery
    date folder) are cast to the declared drivers types before the merge; the
    deliveries are then merged in date order as in :func:`driver_merge_upsert_job`.
    """
    from pitwall.operators.changes import cast_to_schema
    from pitwall.sources.feeds import DRIVERS
    from pitwall.sources.readers import scan_json_inferred

    raw = scan_json_inferred(spark, path)
    typed = cast_to_schema(raw.withColumn("file_date", F.col("file_date").cast("string")),
                           DRIVERS.struct.add("file_date", "string"))
    dates = sorted(r[0] for r in typed.select("file_date").distinct().collect() if r[0] is not None)
    rows, _ = merge_history_rows(typed, dates)
    return latest_rows(rows, "driverId", "_version").select(*TARGET_COLUMNS)


# -- reference SQL -----------------------------------------------------------

_HISTORY_SQL = """
WITH src AS (SELECT DISTINCT driverId, dob, name.forename AS forename, name.surname AS surname,
                             file_date FROM drivers),
v AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS _version
      FROM (SELECT DISTINCT file_date FROM drivers)),
f AS (SELECT driverId, min(file_date) AS first_fd FROM src GROUP BY driverId),
history AS (
  SELECT s.driverId, s.dob, s.forename, s.surname, CAST(f.first_fd AS DATE) AS createdDate,
         CASE WHEN s.file_date = f.first_fd THEN NULL ELSE CAST(s.file_date AS DATE) END AS updatedDate,
         v._version, CAST(s.file_date AS TIMESTAMP) AS _changed_at, 'MERGE' AS _operation,
         CASE WHEN s.file_date = f.first_fd THEN 'insert' ELSE 'update' END AS _change
  FROM src s JOIN f ON s.driverId = f.driverId JOIN v ON v.file_date = s.file_date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY _version DESC) AS rn
           FROM history)
"""

DRIVER_HISTORY_SQL = _HISTORY_SQL + "SELECT * EXCLUDE (rn) FROM ranked"

_TARGET = "driverId, dob, forename, surname, createdDate, updatedDate"

DRIVER_MERGE_UPSERT_SQL = _HISTORY_SQL + f"SELECT {_TARGET} FROM ranked WHERE rn = 1"

DRIVER_MERGE_RESTORE_SQL = DRIVER_MERGE_UPSERT_SQL

DRIVERS_AS_OF_VERSION_SQL = _HISTORY_SQL + f"""
SELECT {_TARGET} FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY _version DESC) AS r
                       FROM history WHERE _version <= 1) WHERE r = 1"""

DRIVERS_AS_OF_TIME_SQL = _HISTORY_SQL + f"""
SELECT {_TARGET} FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY _version DESC) AS r
                       FROM history WHERE _changed_at <= TIMESTAMP '2021-06-01 00:00:00') WHERE r = 1"""

DRIVER_HISTORY_SUMMARY_SQL = _HISTORY_SQL + """,
per AS (SELECT _version, any_value(_changed_at) AS _changed_at, 'MERGE' AS _operation,
               count(*) FILTER (WHERE _change = 'insert') AS inserted,
               count(*) FILTER (WHERE _change = 'update') AS updated, 0 AS deleted
        FROM history GROUP BY _version
        UNION ALL
        SELECT 0, (SELECT CAST(min(file_date) AS TIMESTAMP) FROM drivers), 'CREATE', 0, 0, 0)
SELECT _version, _changed_at, _operation, inserted, updated, CAST(deleted AS BIGINT) AS deleted,
       CAST(sum(inserted - deleted) OVER (ORDER BY _version) AS BIGINT) AS rows_after
FROM per"""

DRIVER_HISTORY_RETAIN_SQL = _HISTORY_SQL + """,
cut AS (SELECT max(_changed_at) - INTERVAL 7 DAY AS c FROM history)
SELECT h.* FROM history h
WHERE NOT EXISTS (SELECT 1 FROM history l, cut WHERE l.driverId = h.driverId
                    AND l._version > h._version AND l._changed_at <= cut.c)"""

DRIVER_CHANGES_BETWEEN_SQL = _HISTORY_SQL + f""",
win AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY _version DESC) AS r
        FROM history WHERE _version > 1),
at_a AS (SELECT DISTINCT driverId FROM history WHERE _version <= 1)
SELECT {_TARGET}, CASE WHEN driverId IN (SELECT driverId FROM at_a) THEN 'update' ELSE 'insert' END
       AS change
FROM win WHERE r = 1"""
