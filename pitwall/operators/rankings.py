"""Standings, dominance rankings and trends over any results-like frame.

Column names and thresholds are arguments; the racing defaults live in
``pitwall.plans``. Ranks follow SQL ``rank``: ties share a rank and leave a
gap (1, 1, 3). Every ranking runs after aggregation, on one row per
competitor, and no task ranks a whole season or table (:func:`add_rank`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import work_root


def add_rank(df: DataFrame, order: list[str], rank_name: str, within: str | None = None) -> DataFrame:
    """Add the rank by ``order``, each column descending, within each value of ``within`` or overall.

    Rows are dealt into ranges of that order, so equal rows share a range. A
    row's rank is its rank in the range plus the number of rows in earlier ranges
    of its group. Null values of ``within`` form a group of their own.
    """
    falling = [F.col(name).desc() for name in order]
    work_root(df.sparkSession)
    # Stored once: dealing the rows again could draw other ranges.
    dealt = (df.withColumn("__group", F.col(within) if within else F.lit(0))
             .repartitionByRange("__group", *falling)
             .withColumn("__range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("__group", "__range").agg(F.count(F.lit(1)).alias("__size"))
    before = sizes.select(F.col("__group").alias("__of"), F.col("__range").alias("__in"),
                          F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    here = F.rank().over(Window.partitionBy("__group", "__range").orderBy(*falling))
    ranked = dealt.withColumn("__here", here).join(
        before, F.col("__group").eqNullSafe(F.col("__of")) & (F.col("__range") == F.col("__in")))
    return ranked.select(*df.columns, (F.col("__before") + F.col("__here")).cast("int").alias(rank_name))


def standings(df: DataFrame, season: str, group: list[str], points: str = "points",
              position: str = "position", rank_name: str = "rank") -> DataFrame:
    """Per season and group: total points, wins and rank within the season.

    Rank orders by total points, then wins, both descending. A null position
    is never a win; repeated rows count each time; null group values form
    their own group.
    """
    agg = df.groupBy(season, *group).agg(
        F.sum(points).alias("total_points"),
        F.count_if(F.col(position) == 1).alias("win_count"))
    ranked = add_rank(agg, ["total_points", "win_count"], rank_name, within=season)
    return ranked.select(*group, "total_points", "win_count", rank_name, season)


def points_rank(df: DataFrame, season: str, group: list[str], points: str, distinct_of: str,
                sum_name: str = "sum_points", count_name: str = "number_of_races",
                rank_name: str = "rank") -> DataFrame:
    """Per season and group: summed points, distinct count and rank by points alone."""
    agg = df.groupBy(season, *group).agg(
        F.sum(points).alias(sum_name), F.count_distinct(distinct_of).alias(count_name))
    return add_rank(agg, [sum_name], rank_name, within=season)


def dominance(df: DataFrame, key: str, score: str = "calculated_points",
              min_rows: int = 50, inclusive: bool = False) -> DataFrame:
    """Per key: row count, summed and mean score; keep groups above a threshold.

    ``inclusive`` keeps ``count >= min_rows``, otherwise ``count > min_rows``.
    Ordered by mean score descending.
    """
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score).cast("bigint").alias("total_points"),
        F.avg(score).alias("avg_points"))
    keep = F.col("total_races") >= min_rows if inclusive else F.col("total_races") > min_rows
    return agg.where(keep).orderBy(F.col("avg_points").desc())


def ranked_dominance(df: DataFrame, key: str, rank_name: str, score: str = "calculated_points",
                     min_rows: int = 50, inclusive: bool = True) -> DataFrame:
    """:func:`dominance` plus a global rank by mean score among the kept groups.

    The threshold applies before ranking, so removed groups take no rank.
    """
    kept = dominance(df, key, score, min_rows, inclusive)
    return add_rank(kept, ["avg_points"], rank_name).orderBy(rank_name, key)


def top_k_trend(df: DataFrame, ranking: DataFrame, key: str, rank_name: str, k: int,
                season: str = "race_year", score: str = "calculated_points") -> DataFrame:
    """Per season, the measures of the keys ranked within the top ``k``.

    Ties at the cut may keep more than ``k`` keys; a null key never matches.
    Ordered by season, then mean score descending.
    """
    chosen = ranking.where(F.col(rank_name) <= k).where(F.col(key).isNotNull()).select(key)
    rows = df.join(chosen, key, "left_semi")
    agg = rows.groupBy(season, key).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score).cast("bigint").alias("total_points"),
        F.avg(score).alias("avg_points"))
    return agg.orderBy(F.col(season), F.col("avg_points").desc())


def top_ten_score(position: Column, best: int = 1, worst: int = 10) -> Column:
    """Points on one scale: ``worst + 1 - position`` for positions in range."""
    return (F.lit(worst + 1) - position).cast("int")
