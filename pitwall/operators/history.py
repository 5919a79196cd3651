"""A history table: versioned row changes on plain Parquet.

Every write that changes rows becomes a numbered, timestamped version. The
``rows`` folder (partitioned by ``_version``) holds, per version, one row per
changed key: the row after the change, or the deleted row as a delete
marker, with ``_version``, ``_changed_at``, ``_operation`` and ``_change``
(``insert`` / ``update`` / ``delete``). The ``log`` folder holds one row per
version, including version 0, the creation.

Reads at a version or time pick, per key, the latest row at or before it and
drop delete markers. The ``snapshots`` folder holds the whole table after every
tenth version, so that a read starts from the one before it and not from version 0. Retention drops superseded rows up to a cutoff and
records the cutoff, so reads it made incomplete are refused.

Unlike a transactional table format this assumes one writer, a unique non-null
key and gives no isolation; a write that changes nothing adds no version.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.changes import merge_upsert
from pitwall.session import work_root
from pitwall.sinks import writers
from pitwall.sources import fs

META = ["_version", "_changed_at", "_operation", "_change"]
LOG_SCHEMA = ("_version BIGINT, _changed_at TIMESTAMP, _operation STRING, inserted BIGINT, "
              "updated BIGINT, deleted BIGINT")
COUNTS = ["inserted", "updated", "deleted"]
RETENTION_SCHEMA = "cutoff TIMESTAMP, earliest_version BIGINT"
SNAPSHOT_EVERY = 10


class RetentionError(ValueError):
    """A read or retention that the recorded retention does not allow."""


def _moment(at) -> Column:
    return (at if isinstance(at, Column) else F.lit(at)).cast("timestamp")


def current_rows(history: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, its latest history row (including delete markers)."""
    w = Window.partitionBy(*keys).orderBy(F.col("_version").desc())
    return history.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def state_from(history: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The table a set of history rows describes: latest row per key, deletes dropped."""
    latest = current_rows(history, keys)
    return latest.where(F.col("_change") != "delete").select(*columns)


def _change_counts(rows: DataFrame) -> DataFrame:
    """Inserted, updated and deleted rows per version."""
    return rows.groupBy("_version").agg(
        F.count_if(F.col("_change") == "insert").alias("inserted"),
        F.count_if(F.col("_change") == "update").alias("updated"),
        F.count_if(F.col("_change") == "delete").alias("deleted"))


class HistoryTable:
    """A keyed table kept as a history of versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema if isinstance(schema, T.StructType) else \
            T._parse_datatype_string(schema)
        self.columns = [f.name for f in self.schema.fields]

    # layout
    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def retention_path(self) -> str:
        return f"{self.root}/retention"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def rows_schema(self) -> T.StructType:
        full = T.StructType(list(self.schema.fields))
        return (full.add("_changed_at", T.TimestampType()).add("_operation", T.StringType())
                .add("_change", T.StringType()).add("_version", T.LongType()))

    # creation
    @classmethod
    def create(cls, spark: SparkSession, root: str, keys: list[str], schema, at) -> "HistoryTable":
        """A history whose version 0 is an empty table."""
        table = cls(spark, root, keys, schema)
        table._write_log(0, "CREATE", at)
        return table

    @classmethod
    def convert(cls, existing: DataFrame, root: str, keys: list[str], schema, at) -> "HistoryTable":
        """A history whose version 0 holds the rows of an existing table, each key once."""
        table = cls(existing.sparkSession, root, keys, schema)
        rows = existing.dropDuplicates(table.keys).withColumn("_change", F.lit("insert"))
        table._write_version(rows, 0, "CONVERT", at)
        return table

    @classmethod
    def from_rows(cls, spark: SparkSession, root: str, keys: list[str], schema,
                  rows: DataFrame, log: DataFrame) -> "HistoryTable":
        """A history written in one go from precomputed version rows and log."""
        table = cls(spark, root, keys, schema)
        writers.overwrite(rows.select(*table.columns, *META), table.rows_path, ["_version"])
        counted = log.select("_version", "_changed_at", "_operation").join(
            _change_counts(table.rows()), "_version", "left").fillna(0, COUNTS)
        writers.overwrite(counted.select("_version", "_changed_at", "_operation", *COUNTS),
                          table.log_path)
        table._add_snapshots(-1, table.latest_version())
        return table

    # reading
    def rows(self) -> DataFrame:
        if not fs.exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], self.rows_schema).select(*self.columns, *META)
        df = self.spark.read.schema(self.rows_schema).parquet(self.rows_path)
        return df.select(*self.columns, *META)

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def latest_version(self) -> int:
        return int(self.log().agg(F.max("_version")).first()[0])

    def earliest_readable(self) -> int:
        if not fs.exists(self.spark, self.retention_path):
            return 0
        row = self.spark.read.schema(RETENTION_SCHEMA).parquet(self.retention_path) \
            .agg(F.max("earliest_version")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def state(self, version: int | None = None, at=None) -> DataFrame:
        """The table at a version, or after the last change at or before ``at``."""
        rows = self.rows()
        if version is not None:
            if version < self.earliest_readable():
                raise RetentionError(f"version {version} is before the retention cutoff")
            rows = rows.where(F.col("_version") <= version)
        if at is not None:
            moment = F.lit(at).cast("timestamp")
            log = self.log().where(F.col("_changed_at") <= moment)
            last = log.agg(F.max("_version")).first()[0]
            if last is None:
                return self.spark.createDataFrame([], rows.select(*self.columns).schema)
            if int(last) < self.earliest_readable():
                raise RetentionError(f"time {at} is before the retention cutoff")
            version = int(last)
            rows = rows.where(F.col("_version") <= version)
        return state_from(self._since_snapshot(rows, version), self.keys, self.columns)

    def _snapshots(self) -> DataFrame:
        return self.spark.read.schema(self.rows_schema).parquet(self.snapshots_path).select(*self.columns, *META)

    def _since_snapshot(self, rows: DataFrame, version: int | None) -> DataFrame:
        """The last snapshot up to ``version`` and the later ones of ``rows``."""
        names = fs.list_dirs(self.spark, self.snapshots_path)
        held = [number for number in (int(name.split("=")[1]) for name in names if "=" in name) if version is None or number <= version]
        if not held:
            return rows
        return self._snapshots().where(F.col("_version") == max(held)).unionByName(rows.where(F.col("_version") > max(held)))

    def _add_snapshots(self, before: int, last: int) -> None:
        """Store the table after each tenth version later than ``before``, all in one job."""
        due = [version for version in range(before + 1, last + 1) if version and version % SNAPSHOT_EVERY == 0]
        if not due:
            return
        until = F.lead("_version").over(Window.partitionBy(*self.keys).orderBy("_version"))
        since = self._since_snapshot(self.rows().where(F.col("_version") <= due[-1]), due[0]).withColumn("__until", until)
        inside = F.filter(F.array(*map(F.lit, due)), lambda version: (version >= F.col("_version")) & (F.col("__until").isNull() | (version < F.col("__until"))))
        whole = since.where("_change <> 'delete'").withColumn("__at", F.explode(inside))
        writers.append(whole.select(*self.columns, F.col("__at").cast("bigint").alias("_version"), "_changed_at", "_operation", "_change"),
                       self.snapshots_path, ["_version"])

    def summary(self) -> DataFrame:
        """One row per version: time, operation, rows inserted/updated/deleted, rows after.

        The counts are recorded in the log when a version is written, so they
        survive retention. The window runs over the log: one row per version.
        """
        w = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self.log().withColumn("rows_after", F.sum(F.col("inserted") - F.col("deleted")).over(w)) \
            .select("_version", "_changed_at", "_operation", "inserted", "updated", "deleted",
                    "rows_after").orderBy("_version")

    # writing
    def _stamp(self, changes: DataFrame, version: int, operation: str, at) -> DataFrame:
        return changes.select(*self.columns, F.lit(version).cast("bigint").alias("_version"),
                              _moment(at).alias("_changed_at"),
                              F.lit(operation).alias("_operation"), "_change")

    def _append_rows(self, rows: DataFrame) -> None:
        writers.append(rows, self.rows_path, ["_version"])

    def _write_log(self, version: int, operation: str, at, counts=(0, 0, 0)) -> None:
        entry = self.spark.createDataFrame(
            [(version, operation, *[int(c) for c in counts])],
            "_version BIGINT, _operation STRING, inserted BIGINT, updated BIGINT, deleted BIGINT")
        writers.append(entry.select("_version", _moment(at).alias("_changed_at"),
                                    "_operation", *COUNTS), self.log_path)

    def _write_version(self, changes: DataFrame, version: int, operation: str, at) -> None:
        stamped = self._stamp(changes, version, operation, at)
        self._append_rows(stamped)
        row = _change_counts(stamped).first()
        self._write_log(version, operation, at, (row[c] for c in COUNTS) if row else (0, 0, 0))

    def commit(self, changes: DataFrame, operation: str, at) -> int | None:
        """Append changed rows as the next version; returns it, or None if nothing changed."""
        work_root(self.spark)
        changes = changes.checkpoint(eager=True)
        if changes.limit(1).count() == 0:
            return None
        version = self.latest_version() + 1
        self._write_version(changes, version, operation, at)
        self._add_snapshots(version - 1, version)
        return version

    def commit_all(self, changes: DataFrame, step: str, operation: str, time_of) -> list:
        """Append many versions at once: the changes of each value of ``step``, in its order, are the next one.

        ``time_of`` gives a version's time from that column. Returns the values, of which there should be few.
        """
        work_root(self.spark)
        changes = changes.checkpoint(eager=True)
        steps = sorted(row[0] for row in changes.select(step).distinct().collect())
        if not steps:
            return steps
        last = self.latest_version()
        numbers = self.spark.createDataFrame([(value, last + k) for k, value in enumerate(steps, 1)], f"__step {changes.schema[step].dataType.simpleString()}, _version BIGINT")
        rows = changes.join(F.broadcast(numbers), F.col(step) == F.col("__step")).select(
            *self.columns, "_version", time_of(F.col(step)).alias("_changed_at"), F.lit(operation).alias("_operation"), "_change")
        self._append_rows(rows)
        counted = rows.groupBy("_version", "_changed_at", "_operation").agg(*(
            F.count_if(F.col("_change") == kind).alias(name) for kind, name in zip(("insert", "update", "delete"), COUNTS)))
        writers.append(counted, self.log_path)
        self._add_snapshots(last, last + len(steps))
        return steps

    def merge(self, source: DataFrame, at, created: str = "createdDate",
              updated: str = "updatedDate") -> int | None:
        """Upsert ``source`` by key (see :func:`merge_upsert`) as a new version."""
        before = self.state()
        after = merge_upsert(before, source, self.keys, at, created, updated)
        touched = after.join(source.select(*self.keys).distinct(), self.keys, "left_semi")
        flagged = touched.join(before.select(*self.keys).withColumn("__old", F.lit(True)),
                               self.keys, "left")
        changes = flagged.withColumn(
            "_change", F.when(F.col("__old").isNull(), "insert").otherwise("update")).drop("__old")
        return self.commit(changes, "MERGE", at)

    def delete(self, pred: Column, at) -> int | None:
        """Delete rows where ``pred`` is true, recorded as delete markers."""
        current = self.state()
        gone = current.where(F.coalesce(pred, F.lit(False)))
        return self.commit(gone.withColumn("_change", F.lit("delete")), "DELETE", at)

    def restore(self, version: int, at) -> int | None:
        """Insert-only merge from an older version: bring back keys missing now."""
        snapshot = self.state(version=version)
        current = self.state()
        missing = snapshot.join(current.select(*self.keys), self.keys, "left_anti")
        return self.commit(missing.withColumn("_change", F.lit("insert")), "RESTORE", at)

    def retain(self, cutoff=None, min_retention: datetime.timedelta = datetime.timedelta(days=7),
               allow_short: bool = False) -> DataFrame:
        """Drop rows superseded at or before ``cutoff``; the current state never changes.

        The default cutoff is ``min_retention`` before the latest change; a
        shorter retention is refused unless ``allow_short``. Rewrites the rows
        and records the earliest version whose state is still complete.
        """
        latest_at = self.log().agg(F.max("_changed_at")).first()[0]
        default_cut = latest_at - min_retention
        cut = default_cut if cutoff is None else cutoff
        if isinstance(cut, str):
            cut = datetime.datetime.fromisoformat(cut)
        if cut > default_cut and not allow_short:
            raise RetentionError("retention shorter than the minimum; pass allow_short=True")
        moment = F.lit(cut).cast("timestamp")
        rows = self.rows()
        w = Window.partitionBy(*self.keys).orderBy(F.col("_version").desc())
        later = F.min(F.when(F.col("_changed_at") <= moment, F.col("_version"))).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
        kept = rows.withColumn("__later_in_cut", later).where(F.col("__later_in_cut").isNull()) \
            .drop("__later_in_cut")
        writers.overwrite_from_itself(kept, self.rows_path, ["_version"])
        earliest = self.log().where(F.col("_changed_at") <= moment).agg(F.max("_version")).first()[0]
        record = self.spark.createDataFrame([(cut, int(earliest or 0))], RETENTION_SCHEMA)
        writers.append(record, self.retention_path)
        return self.rows()
