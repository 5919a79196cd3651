"""Table state from a log of deliveries.

Every feed arrives as dated deliveries. The state after a set of deliveries
is computed declaratively instead of replaying them one by one:

* facts (results, laps, ...) keep, per race, the rows of the latest delivery
  holding that race (:func:`latest_partitions`);
* dimensions keep, per id, the row of its latest delivery
  (:func:`latest_rows`);
* a row of a delivery sees the dimension version current at its delivery
  (:func:`as_of_versions` plus :func:`join_as_of`).

None of these shuffles the fact rows by race: the per-race latest delivery is
a small aggregate that is broadcast when its size is checked to be bounded
(:func:`join_small`), and adaptive skew splitting covers the other case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import broadcast_max_bytes, work_root


def up_to(df: DataFrame, upto: str | None, version_col: str = "file_date") -> DataFrame:
    """Rows delivered on or before ``upto`` (all rows when ``upto`` is None)."""
    return df if upto is None else df.where(F.col(version_col) <= F.lit(upto))


def bounded(df: DataFrame, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """Materialise a computed side once and report whether it is small.

    The side is checkpointed to the shared folder (cutting its lineage, so the
    check does not recompute it) and measured by the length of its rows as
    JSON text, which is above their size in memory for short values.
    """
    spark = df.sparkSession
    limit = max_bytes if max_bytes is not None else broadcast_max_bytes(spark)
    work_root(spark)
    df = df.checkpoint(eager=True)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return df, (size or 0) <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int | None = None) -> DataFrame:
    """Join ``big`` with an aggregate expected to be small, whose size the planner cannot know.

    It is broadcast only after its size in bytes has been checked against the
    bound; beyond it the join is left to the planner, which shuffles both sides
    and splits skewed keys adaptively.
    """
    small, fits = bounded(small, max_bytes)
    return big.join(F.broadcast(small) if fits else small, on, how)


def latest_delivery_per(df: DataFrame, part_col: str, version_col: str = "file_date") -> DataFrame:
    """One row per ``part_col`` value with its latest ``version_col``.

    The maximum of a text is taken over sorted rows. So the few pairs of partition
    and delivery are found first, with a hash table, and only they are sorted. Without
    the repartition, the planner would drop the ``distinct`` as needless for a maximum.
    """
    deliveries = df.select(F.col(part_col).alias("__part"), F.col(version_col).alias("__latest")).distinct().repartition("__part")
    return deliveries.groupBy("__part").agg(F.max("__latest").alias("__latest"))


def latest_partitions(df: DataFrame, part_col: str, version_col: str = "file_date",
                      max_bytes: int | None = None) -> DataFrame:
    """Keep, for each value of ``part_col``, exactly the rows of its latest delivery.

    Earlier deliveries of a partition disappear entirely, including rows the
    later delivery no longer has; repeated rows within the kept delivery stay.
    A null partition value is a partition of its own.
    """
    latest = latest_delivery_per(df, part_col, version_col)
    cond = F.col(part_col).eqNullSafe(F.col("__part")) & (F.col(version_col) == F.col("__latest"))
    return join_small(df, latest, cond, "left_semi", max_bytes)


def not_held_newer(rows: DataFrame, table: DataFrame, part_col: str, version_col: str = "file_date") -> DataFrame:
    """The rows without those of partitions that ``table`` holds from a later delivery."""
    incoming = rows.select(F.col(part_col).alias("__in_part")).distinct()
    held = latest_delivery_per(join_small(table, incoming, F.col(part_col) == F.col("__in_part"), "left_semi"), part_col, version_col)
    newer = F.col(part_col).eqNullSafe(F.col("__part")) & (F.col("__latest") > F.col(version_col))
    return join_small(rows, held, newer, "left_anti")


def latest_rows(df: DataFrame, key: str, version_col: str = "file_date") -> DataFrame:
    """One row per ``key``: the row of its latest delivery.

    Rows equal in key and delivery are copies, so any of them stands for the
    delivery. The row-number filter is planned with a partial group limit
    before the shuffle, so a hot key does not move all its rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def as_of_versions(df: DataFrame, key: str, version_col: str = "file_date") -> DataFrame:
    """Versions of each key with the delivery range in which each is current.

    Adds ``__valid_from`` (its delivery) and ``__valid_to`` (the delivery of the
    key's next version, null for the current one). A row that is delivered again
    with the same values in all other columns, nulls being equal, starts no version:
    the range of the one before goes on. Select only the columns that matter first.
    """
    values = F.struct(*(c for c in df.columns if c not in (key, version_col)))
    w = Window.partitionBy(key).orderBy(version_col)
    versions = (latest_rows_per_version(df, key, version_col)
                .withColumn("__same", values.eqNullSafe(F.lag(values).over(w))).where("not __same").drop("__same"))
    return (versions
            .withColumn("__valid_from", F.col(version_col))
            .withColumn("__valid_to", F.lead(version_col).over(w)))


def latest_rows_per_version(df: DataFrame, key: str, version_col: str = "file_date") -> DataFrame:
    """One row per key and delivery (copies within a delivery collapse)."""
    return df.dropDuplicates([key, version_col])


def current_at(version_col: Column, valid_from: Column, valid_to: Column) -> Column:
    """True when a version valid in [from, to) is current at ``version_col``."""
    return (valid_from <= version_col) & (valid_to.isNull() | (version_col < valid_to))


def join_as_of(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
               fact_version: str = "file_date", how: str = "inner") -> DataFrame:
    """Join each fact row to the dimension version current at its delivery.

    ``versions`` comes from :func:`as_of_versions`; its columns other than the
    key should already carry their output names. The equality on the id is
    the join key; the delivery range is a residual filter. The planner picks the
    kind of join from the dimension's size.
    """
    cond = (F.col(fact_key) == F.col(version_key)) & current_at(
        F.col(fact_version), F.col("__valid_from"), F.col("__valid_to"))
    joined = facts.join(versions, cond, how)
    return joined.drop("__valid_from", "__valid_to")
