"""A version history of race results, started from a table that exists already.

The processed results have no merge source: a delivery brings a race's whole rows
again. What it changed is found by comparing each result with the same result in the
race's delivery before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import delivery_instant
from pitwall.operators.history import HistoryTable
from pitwall.plans.lake import Lake, load_deliveries
from pitwall.session import fresh_dir
from pitwall.sinks import catalog
from pitwall.sources.readers import DeliveryLog

KEYS = ["race_id", "result_id"]
VALUES = ["driver_id", "constructor_id", "position", "points"]
SCHEMA = "race_id BIGINT, result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points DOUBLE"


def changes_between_deliveries(rows: DataFrame, part: str, keys: list[str], values: list[str], delivery: str = "file_date") -> DataFrame:
    """What each delivery of a part inserted, updated or deleted: keys, values, delivery and ``_change``.

    A delivery replaces a part (a race) as a whole, so a key that it lacks is
    deleted, with its last values. Rows that repeat a key in a delivery count once. Keys whose
    values stay the same, nulls being equal, give no row. Rows are only grouped by key,
    which spreads a large part over all tasks.
    """
    order = Window.partitionBy(part).orderBy(delivery)
    parts = rows.select(part, delivery).distinct().select(
        F.col(part).alias("__part"), F.col(delivery).alias("__at"), F.lag(delivery).over(order).alias("__before"), F.lead(delivery).over(order).alias("__after"))
    same_key = Window.partitionBy(*keys).orderBy(delivery)
    found = (rows.dropDuplicates([*keys, delivery])
             .join(parts, F.col(part).eqNullSafe(F.col("__part")) & (F.col(delivery) == F.col("__at")))
             .withColumns({"__last": F.lag(F.struct(delivery, *values)).over(same_key), "__next": F.lead(delivery).over(same_key)}))
    was_there = F.col("__last")[delivery].eqNullSafe(F.col("__before")) & F.col("__before").isNotNull()
    other = F.lit(False)
    for name in values:
        other = other | ~F.col(name).eqNullSafe(F.col("__last")[name])
    arrived = F.when(~was_there, "insert").when(other, "update")
    gone = F.when(F.col("__after").isNotNull() & ~F.col("__next").eqNullSafe(F.col("__after")), "delete")
    both = F.array(F.struct(F.col(delivery).alias("at"), arrived.alias("change")), F.struct(F.col("__after").alias("at"), gone.alias("change")))
    return (found.select(*keys, *values, F.explode(F.filter(both, lambda step: step["change"].isNotNull())).alias("__step"))
            .select(*keys, *values, F.col("__step.at").alias(delivery), F.col("__step.change").alias("_change")))


def results_history(source: DeliveryLog, table: DataFrame, root: str, first: str) -> HistoryTable:
    """A history that starts with ``table``, the results after delivery ``first``, and goes on to the last delivery."""
    history = HistoryTable.convert(table, root, KEYS, SCHEMA, delivery_instant(F.lit(first)))
    delivered = source.feed("results").where(F.col("file_date") >= first).select(
        F.col("raceId").alias("race_id"), F.col("resultId").alias("result_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "position", "points", "file_date")
    changes = changes_between_deliveries(delivered, "race_id", KEYS, VALUES).where(F.col("file_date") > first)
    history.commit_all(changes, "file_date", "MERGE", delivery_instant)
    return history


def results_history_from_table_job(spark: SparkSession, source_dir: str, by_path: bool = False) -> DataFrame:
    """All history rows of the results, started from the processed table after their first delivery.

    The table is read by its name in the catalog or, with ``by_path``, from its folder.
    """
    log = DeliveryLog(spark, source_dir)
    days = log.delivery_dates(["results"])
    if not days:
        return HistoryTable(spark, fresh_dir(spark, "results-history"), KEYS, SCHEMA).rows()
    lake = Lake(spark, fresh_dir(spark, "lake"))
    load_deliveries(log, lake, "results", dates=days[:1])
    if by_path:
        table = spark.read.parquet(lake.processed_path("results"))
    else:
        name = f"{catalog.new_database(spark, 'processed')}.results"
        catalog.external_table(spark, name, lake.processed_path("results"), schema=lake.processed("results").schema,
                               **lake.read_options("results"))
        table = spark.table(name)
    return results_history(log, table, fresh_dir(spark, "results-history"), days[0]).rows()


RESULTS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT raceId AS race_id, resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id,
                  position, points, file_date FROM results),
parts AS (SELECT race_id, file_date, lag(file_date) OVER (PARTITION BY race_id ORDER BY file_date) AS before
          FROM (SELECT DISTINCT race_id, file_date FROM r)),
changes AS (
  SELECT n.race_id, n.result_id, n.driver_id, n.constructor_id, n.position, n.points, p.file_date,
         CASE WHEN o.race_id IS NULL THEN 'insert' ELSE 'update' END AS change
  FROM parts p JOIN r n ON n.race_id = p.race_id AND n.file_date = p.file_date
  LEFT JOIN r o ON o.race_id = p.race_id AND o.file_date = p.before AND o.result_id = n.result_id
  WHERE o.race_id IS NULL OR (o.driver_id, o.constructor_id, o.position, o.points) IS DISTINCT FROM (n.driver_id, n.constructor_id, n.position, n.points)
  UNION ALL
  SELECT o.race_id, o.result_id, o.driver_id, o.constructor_id, o.position, o.points, p.file_date, 'delete'
  FROM parts p JOIN r o ON o.race_id = p.race_id AND o.file_date = p.before
  WHERE NOT EXISTS (SELECT 1 FROM r n WHERE n.race_id = p.race_id AND n.file_date = p.file_date AND n.result_id = o.result_id)),
versions AS (SELECT file_date, row_number() OVER (ORDER BY file_date) - 1 AS version FROM (SELECT DISTINCT file_date FROM changes))
SELECT race_id, result_id, driver_id, constructor_id, position, points, version AS _version,
       CAST(file_date AS TIMESTAMP) AS _changed_at, CASE version WHEN 0 THEN 'CONVERT' ELSE 'MERGE' END AS _operation, change AS _change
FROM changes JOIN versions USING (file_date)"""
