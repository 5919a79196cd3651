"""Writers for the lake's Parquet tables.

Partition replacement uses the per-write ``partitionOverwriteMode=dynamic``
option on a path write: it creates the table on first load and replaces only
the partitions present in the written frame. The session-wide setting is
never touched, and ``insertInto`` / ``saveAsTable`` are not used for this,
because those forms can replace the whole table.

Before a partitioned write the rows are rebalanced on the partition columns
(``REBALANCE`` hint): each partition is written by few tasks, and adaptive
execution splits a partition that holds a large share of the rows.

Tables whose rows are replaced by a key with many values, such as a race, have
folders that each hold many keys (:func:`replace_keys`): with a folder for
each key, creating and listing folders would take longer than writing the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.state import bounded
from pitwall.session import work_root


NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _laid_out(df: DataFrame, partition_by, sort_by=()) -> DataFrame:
    """Rows gathered by folder, within each file in the order of ``sort_by``."""
    df = df.hint("rebalance", *partition_by) if partition_by else df
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df


def overwrite(df: DataFrame, path: str, partition_by=(), sort_by=(), constants: dict[str, Column] | None = None) -> None:
    """Replace a whole table at ``path`` (one folder per partition value).

    ``constants`` are columns of ``df`` that have one value in all rows. They are left out
    of the shuffle and the sort, so that a task holds less, and filled in as rows are written.
    """
    constants = constants or {}
    rows = _laid_out(df.drop(*constants), partition_by, sort_by).withColumns(constants).select(*df.columns)
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_from_itself(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace a table with a frame computed from that same table.

    The frame is checkpointed first, so the write never reads files it is
    deleting.
    """
    work_root(df.sparkSession)
    overwrite(df.checkpoint(eager=True), path, partition_by)


def append(df: DataFrame, path: str, partition_by=(), sort_by=()) -> None:
    writer = _laid_out(df, partition_by, sort_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, sort_by=()) -> None:
    """Create the table if absent, else replace only the partitions in ``df``.

    Partitions absent from ``df`` are untouched; an empty ``df`` changes
    nothing. ``df`` must hold every row of each partition it replaces.
    """
    (_laid_out(df, partition_by, sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _one_of(column: str, values: set) -> Column:
    """Whether a column has one of the values, null included."""
    found = F.col(column).isin([value for value in values if value is not None])
    return F.coalesce(found, F.lit(None in values))


def replace_keys(rows: DataFrame, held: DataFrame, path: str, key: str, folder: str, keys: DataFrame | None = None) -> set:
    """Replace the rows of some keys in a table whose folders each hold many keys.

    ``held`` is the table as stored at ``path``, ``folder`` the column it is
    partitioned by. The keys are those of ``rows`` or, if given, of ``keys``; one without
    rows is gone afterwards. Only folders that held one of the keys are written again, with
    the other keys' rows as they were. To all others the new rows are added in files of their
    own, so keys that the table did not have cost no more than their own rows. While the keys
    are few enough to be broadcast, the table is not shuffled to find them. Returns the
    folders that a key was in before.
    """
    work_root(rows.sparkSession)
    places = rows.select(F.col(key).alias("__key"), folder).distinct().checkpoint(eager=True)
    keys, few = bounded((places if keys is None else keys.select(F.col(key).alias("__key"))).select("__key").distinct())
    keys = F.broadcast(keys) if few else keys
    replaced = F.col(key).eqNullSafe(F.col("__key"))
    before = {row[0] for row in held.join(keys, replaced, "left_semi").select(folder).distinct().collect()}
    after = {row[0] for row in places.select(folder).distinct().collect()}
    if before:
        others = held.where(_one_of(folder, before)).join(keys, replaced, "left_anti")
        gone = before - after
        if gone:
            gone -= {row[0] for row in others.where(_one_of(folder, gone)).select(folder).distinct().collect()}
        replace_partitions(others.select(*rows.columns).unionAll(rows.where(_one_of(folder, before))), path, [folder], [key])
        empty_partitions(rows.sparkSession, path, rows.schema, [{folder: value} for value in gone])
    if after - before:
        append(rows.where(~_one_of(folder, before)), path, [folder], [key])
    return before


def empty_partitions(spark: SparkSession, path: str, schema: StructType, partitions: list[dict]) -> None:
    """Replace some partitions of a table by ones without rows.

    A write of rows cannot do that, as it only replaces partitions that it has rows for.
    ``partitions`` holds the values of all partition columns, in their order.
    """
    for values in partitions:
        columns = StructType([field for field in schema.fields if field.name not in values])
        folder = "/".join(f"{name}={NULL_FOLDER if value is None else value}" for name, value in values.items())
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def partition_column_last(df: DataFrame, column: str) -> list[str]:
    """Column names with ``column`` moved to the end, for a ``select``.

    Raises ValueError when the column is missing.
    """
    if column not in df.columns:
        raise ValueError(f"partition column {column!r} is not in {df.columns}")
    return [c for c in df.columns if c != column] + [column]
