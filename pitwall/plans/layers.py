"""Both layers as databases that own their tables, and their rebuild from scratch.

Readers use two databases of views. A rebuild fills new databases beside the ones in
use and then points the views at them, so that nobody ever sees an empty layer, and
tables that no feed or mart fills are gone with the databases they were in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.lake import MART_PARTITIONS, MART_SCHEMAS, Lake, processed_schema
from pitwall.plans.loads import MART_TABLES, PROCESSED_TABLES, STANDINGS_GROUPS, full_refresh
from pitwall.session import fresh_dir
from pitwall.sinks import catalog
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DeliveryLog

LAYERS = {"processed": PROCESSED_TABLES, "presentation": MART_TABLES}


class LayerDatabases:
    """The databases ``<name>_processed`` and ``<name>_presentation``, made of views on the tables in use."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.in_use: dict[str, str] = {}
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.readers(layer)} LOCATION '{fresh_dir(spark, f'{name}-{layer}-views')}'")

    def readers(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def _create(self, lake: Lake) -> dict[str, str]:
        """New databases at the lake's folders, with all tables still empty."""
        made = {"processed": catalog.new_database(self.spark, f"{self.name}_processed", lake.processed_root),
                "presentation": catalog.new_database(self.spark, f"{self.name}_presentation", lake.presentation_root)}
        partitions = {feed: spec.partition_by for feed, spec in FEEDS.items()}
        partitions |= {"race_results": MART_PARTITIONS} | {table: ("race_year",) for table in STANDINGS_GROUPS}
        for layer, tables in LAYERS.items():
            for table in tables:
                schema = MART_SCHEMAS.get(table) or ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in processed_schema(self.spark, table))
                by = partitions.get(table, ())
                options = ", ".join(f"{name} '{value}'" for name, value in lake.read_options(table).items())
                self.spark.sql(f"CREATE TABLE {made[layer]}.{table} ({schema}) USING parquet" + (f" OPTIONS ({options})" if options else "")
                               + (f" PARTITIONED BY ({', '.join(by)})" if by else ""))
                if by:
                    partitions[table] = by
        self.partitioned = {table for table, by in partitions.items() if by}
        return made

    def rebuild(self, source, **options) -> None:
        """Load every delivery into new databases, build the marts, then switch readers over.

        The databases used before are dropped with their tables if this object made
        them; others are left where they are.
        """
        lake = Lake(self.spark, fresh_dir(self.spark, self.name))
        made = self._create(lake)
        full_refresh(source, lake, **options)
        for layer, tables in LAYERS.items():
            for table in tables:
                if table in self.partitioned:
                    self.spark.catalog.recoverPartitions(f"{made[layer]}.{table}")
                self.spark.catalog.refreshTable(f"{made[layer]}.{table}")
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.readers(layer)}.{table} AS SELECT * FROM {made[layer]}.{table}")
            for view in self.spark.catalog.listTables(self.readers(layer)):
                if not view.isTemporary and view.name not in tables:
                    self.spark.sql(f"DROP VIEW {self.readers(layer)}.{view.name}")
        for database in self.in_use.values():
            self.spark.sql(f"DROP DATABASE {database} CASCADE")
        self.in_use = made

    def counts(self) -> DataFrame:
        """Rows of every table that readers see, repeats counted."""
        tables = [(layer, view.name) for layer in LAYERS for view in self.spark.catalog.listTables(self.readers(layer)) if not view.isTemporary]
        return self.spark.sql("\nUNION ALL ".join(f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {self.readers(layer)}.{table}"
                                                  for layer, table in tables))


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of all twelve tables after a full rebuild from every delivery."""
    layers = LayerDatabases(spark, f"refresh_{fresh_dir(spark, 'layers').rsplit('-', 1)[1]}")
    layers.rebuild(DeliveryLog(spark, source_dir))
    return layers.counts()
