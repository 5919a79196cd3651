"""Group extremes that keep every tied row, without shuffling rows by group.

The extreme per group is a partial aggregate (one row per group per input
partition before the shuffle), then the rows equal to it are picked with a
semi join against that small table. A group holding a large share of the
rows never lands in one task, which a window over the group would cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.state import join_small


def rows_at_group_min(df: DataFrame, group: str, value: str, label: str = "__min") -> DataFrame:
    """Rows whose ``value`` equals the smallest ``value`` of their group (ties kept).

    Adds the group minimum as column ``label``. Rows with a null value never
    qualify.
    """
    mins = df.groupBy(F.col(group).alias("__g")).agg(F.min(value).alias(label))
    cond = F.col(group).eqNullSafe(F.col("__g")) & (F.col(value) == F.col(label))
    return join_small(df, mins, cond, "inner").drop("__g")
