"""Comparing two slices of one table by a key: who stayed, left or arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _slice(table: DataFrame, slice_col: str, value, key: str, points: str, rank: str,
           suffix: str) -> DataFrame:
    return (table.where(F.col(slice_col) == value).where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(points).alias(f"points_{suffix}"),
                              F.min(rank).alias(f"best_rank_{suffix}")))


def compare_by_key(table: DataFrame, slice_col: str, a, b, key: str,
                   points: str = "total_points", rank: str = "rank") -> DataFrame:
    """One row per key found in slice ``a`` or ``b``.

    ``status`` is 'stayed' (in both), 'left' (only in ``a``) or 'arrived'
    (only in ``b``); points are summed and the best rank kept per slice, so a
    key with several rows in a slice still gives one row. Null keys are ignored.
    """
    left = _slice(table, slice_col, a, key, points, rank, "a").withColumn("__in_a", F.lit(True))
    right = _slice(table, slice_col, b, key, points, rank, "b").withColumn("__in_b", F.lit(True))
    both = left.join(right, key, "full")
    status = (F.when(F.col("__in_a") & F.col("__in_b"), "stayed")
              .when(F.col("__in_a"), "left").otherwise("arrived"))
    return both.select(key, status.alias("status"), "points_a", "points_b",
                       "best_rank_a", "best_rank_b")


def slice_pairings(table: DataFrame, slice_col: str, a, b, key: str) -> dict[str, DataFrame]:
    """The equi-join family between two slices of a table on ``key``.

    Inner, left, right and full outer pairings, plus semi (keys of ``a`` also
    in ``b``) and anti (keys of ``a`` not in ``b``). Semi and anti together
    give every row of ``a`` exactly once.
    """
    sa = table.where(F.col(slice_col) == a).alias("a")
    sb = table.where(F.col(slice_col) == b).alias("b")
    cond = F.col(f"a.{key}") == F.col(f"b.{key}")
    return {
        "inner": sa.join(sb, cond, "inner"),
        "left": sa.join(sb, cond, "left"),
        "right": sa.join(sb, cond, "right"),
        "full": sa.join(sb, cond, "full"),
        "semi": sa.join(sb, cond, "left_semi"),
        "anti": sa.join(sb, cond, "left_anti"),
    }
