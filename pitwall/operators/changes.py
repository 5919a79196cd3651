"""Row changes as DataFrame operators: update, delete, upsert, insert-only merge, casts.

Plain Parquet has no ``UPDATE``/``DELETE``/``MERGE``; these compute the table
after the change, to be written as a new version (see
:mod:`pitwall.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def update_where(df: DataFrame, pred: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``pred`` is true; right-hand sides see the old row."""
    hit = F.coalesce(pred, F.lit(False))
    cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c in assignments else F.col(c) for c in df.columns]
    return df.select(*cols)


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(pred, F.lit(False)))


class MergeConflict(ValueError):
    """Two different source rows match one target row."""


def check_single_match(source: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse identical source rows; fail if a key still has several rows."""
    distinct = source.distinct()
    clash = distinct.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise MergeConflict(f"several different source rows match key {clash[0][:len(keys)]}")
    return distinct


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], at,
                 created: str = "createdDate", updated: str = "updatedDate") -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``.

    Matched rows take the source values (a null overwrites a value), keep
    ``created`` and set ``updated`` to ``at``; new keys are inserted with
    ``created = at`` and a null ``updated``; other target rows are unchanged.
    Matching uses presence flags, never ``coalesce`` of values.
    """
    source = check_single_match(source, keys)
    values = [c for c in source.columns if c not in keys]
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full")
    in_t = F.coalesce(F.col("t.__in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s.__in_s"), F.lit(False))
    stamp = F.lit(at).cast(target.schema[created].dataType)
    cols = [F.col(k) for k in keys]
    cols += [F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values]
    cols.append(F.when(in_t, F.col(f"t.{created}")).otherwise(stamp).alias(created))
    cols.append(F.when(in_t & in_s, stamp).when(in_t, F.col(f"t.{updated}"))
                .otherwise(F.lit(None).cast(target.schema[updated].dataType)).alias(updated))
    return joined.select(*cols).select(*target.columns)


def merge_insert_missing(target: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only merge: bring back keys of ``snapshot`` missing from ``target``."""
    return target.unionByName(snapshot.join(target.select(*keys), keys, "left_anti"))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns to a target schema by name; values that do not fit become null.

    Covers the casts merging inferred JSON into a typed table needs: long to
    int, text to date, timestamp to date.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
