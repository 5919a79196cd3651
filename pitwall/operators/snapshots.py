"""Versioned copies of a table without a unique key.

Some tables (results with repeated rows) have no key a history could track rows
by. A :class:`SnapshotTable` is split into parts by one column. A version writes
only the rows of parts that a change touches, as whole copies; the ``parts`` table says from
which version on each part has which copy, and reading a version opens those only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.operators.changes import delete_where, update_where
from pitwall.session import work_root
from pitwall.sinks import writers
from pitwall.sources import fs

LOG_SCHEMA = "_version BIGINT, _changed_at TIMESTAMP, _operation STRING, rows BIGINT"


class SnapshotTable:
    """A table under ``root`` whose rows lie in one folder for each version, sorted by ``part``."""

    def __init__(self, spark: SparkSession, root: str, schema, part: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def parts_path(self) -> str:
        return f"{self.root}/parts"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @classmethod
    def create(cls, df: DataFrame, root: str, at, part: str) -> "SnapshotTable":
        table = cls(df.sparkSession, root, df.schema, part)
        table._write(df, df.select(part).distinct(), 0, "CREATE", at)
        return table

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def latest_version(self) -> int:
        return int(self.log().agg(F.max("_version")).first()[0])

    def _data(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("_version", LongType())])
        return self.spark.read.schema(schema).parquet(self.data_path).select(*schema.fieldNames())

    def parts(self, version: int | None = None) -> DataFrame:
        """Each part's copy in a version: (part, _version that wrote it, rows)."""
        kind = self.schema[self.part].dataType.simpleString()
        held = self.spark.read.schema(f"{self.part} {kind}, _version BIGINT, rows BIGINT").parquet(self.parts_path)
        if version is not None:
            held = held.where(F.col("_version") <= version)
        return held.groupBy(self.part).agg(F.max(F.struct("_version", "rows")).alias("copy")).select(self.part, "copy.*")

    def read(self, version: int | None = None) -> DataFrame:
        copies = self.parts(version).where("rows > 0").select(F.col(self.part).alias("__part"), F.col("_version").alias("__copy"))
        return self._data().join(copies, F.col(self.part).eqNullSafe(F.col("__part")) & (F.col("_version") == F.col("__copy")), "left_semi").drop("_version")

    def _write(self, df: DataFrame, touched: DataFrame, version: int, operation: str, at) -> None:
        """Store new copies of the ``touched`` parts; one without rows in ``df`` is empty from now on."""
        writers.append(df.withColumn("_version", F.lit(version).cast("bigint")), self.data_path, ["_version"], [self.part])
        counts = self._data().where(F.col("_version") == version).groupBy(F.col(self.part).alias("__part")).agg(F.count("*").alias("rows"))
        writers.append(touched.join(counts, F.col(self.part).eqNullSafe(F.col("__part")), "left").select(
            self.part, F.lit(version).cast("bigint").alias("_version"), F.coalesce("rows", F.lit(0)).alias("rows")), self.parts_path)
        whole = self.parts().agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
        writers.append(whole.select(F.lit(version).cast("bigint").alias("_version"), F.lit(at).cast("timestamp").alias("_changed_at"),
                                    F.lit(operation).alias("_operation"), "rows"), self.log_path)

    def _change(self, pred: Column, change, operation: str, at) -> int:
        work_root(self.spark)
        version, before = self.latest_version() + 1, self.read()
        touched = before.where(pred).select(self.part).distinct().checkpoint(eager=True)
        rows = before.join(touched.withColumnRenamed(self.part, "__touched"), F.col(self.part).eqNullSafe(F.col("__touched")), "left_semi")
        self._write(change(rows), touched, version, operation, at)
        return version

    def update(self, pred: Column, assignments: dict[str, Column], at) -> int:
        """A new version with ``assignments`` applied where ``pred`` holds."""
        return self._change(pred, lambda rows: update_where(rows, pred, assignments), "UPDATE", at)

    def delete(self, pred: Column, at) -> int:
        """A new version without the rows where ``pred`` holds."""
        return self._change(pred, lambda rows: delete_where(rows, pred), "DELETE", at)

    def exists(self) -> bool:
        return fs.exists(self.spark, self.log_path)
