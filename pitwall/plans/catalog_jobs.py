"""Catalog-facing jobs: raw deliveries as tables, and season copies of the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.marts import race_results_replayed
from pitwall.plans.state_sql import RACE_RESULTS_MART_SQL
from pitwall.session import fresh_dir
from pitwall.sinks import catalog
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import DATE_IN_PATH, DeliveryLog


def register_raw_tables(spark: SparkSession, source: DeliveryLog, database: str) -> dict[str, str]:
    """Register every feed's delivered data as an external table typed by its declared schema."""
    names = {}
    for feed in FEEDS:
        name = f"{database}.{feed}"
        catalog.external_table(spark, name, source.path(feed), "parquet", source.schema(feed))
        names[feed] = name
    return names


def register_delivery_folder_tables(spark: SparkSession, root: str, delivery: str,
                                   database: str) -> dict[str, str]:
    """Register one dated delivery folder's files as external tables, feed by feed.

    The ``delivery`` ``*`` stands for all of them.
    CSV feeds bind by position with or without a header; JSON feeds read
    one object per line or whole multi-line documents. Dropping a table
    keeps the delivered files.
    """
    names = {}
    for feed, spec in FEEDS.items():
        path = f"{root.rstrip('/')}/{delivery}/{spec.file_glob}"
        options = {"header": str(spec.header).lower()} if spec.fmt == "csv" else \
            {"multiLine": str(spec.multiline).lower()}
        name = f"{database}.{feed}"
        catalog.external_table(spark, name, path, spec.fmt, spec.struct, **options)
        names[feed] = name
    return names


def profile_raw_folders(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of all delivered files, read in place through raw tables.

    One row per feed and column, with the rows, nulls, ``\\N`` placeholders and
    distinct values. The folder's date counts as column ``file_date``; structs are
    profiled field by field. A feed without rows has none here.
    """
    tables = register_delivery_folder_tables(spark, root, "*", catalog.new_database(spark, "raw"))
    profiles = []
    for feed, name in tables.items():
        rows = spark.table(name)
        fields = [(f.name, f.dataType) for f in rows.schema if f.dataType.typeName() != "struct"]
        fields += [(f"{f.name}.{g.name}", g.dataType) for f in rows.schema if f.dataType.typeName() == "struct" for g in f.dataType]
        cells = [F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
                          F.lit(kind.typeName() == "string").alias("text")) for column, kind in fields]
        date = F.regexp_extract("_metadata.file_path", DATE_IN_PATH, 1)
        cells.append(F.struct(F.lit("file_date").alias("column_name"), date.alias("value"), F.lit(True).alias("text")))
        # Equal values are counted before the shuffle, so a frequent one is no hot key.
        values = rows.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "text").agg(F.count(F.lit(1)).alias("n"))
        of = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
        profiles.append(values.groupBy(F.lit(feed).alias("feed"), "column_name").agg(
            F.sum("n").alias("row_count"), of(F.col("value").isNull()).alias("null_count"),
            of(F.col("text") & (F.col("value") == "\\N")).alias("placeholder_count"), F.count("value").alias("distinct_count")))
    return reduce(DataFrame.unionAll, profiles)


def raw_results_table_job(spark: SparkSession, source_dir: str, delivery: str | None = None) -> DataFrame:
    """One delivery of the results feed, read through its raw catalog table.

    ``delivery`` defaults to the last one delivered.
    """
    source = DeliveryLog(spark, source_dir)
    database = catalog.new_database(spark, "raw")
    tables = register_raw_tables(spark, source, database)
    day = delivery or source.delivery_dates(["results"])[-1]
    return spark.table(tables["results"]).where(F.col("file_date") == F.lit(day))


RAW_RESULTS_TABLE_SQL = """
SELECT * FROM results WHERE file_date = (SELECT max(file_date) FROM results)"""

SEASON_COPY_COLUMNS = ["race_year", "race_name", "race_date", "circuit_location", "driver_name",
                       "driver_number", "driver_nationality", "constructors_name", "grid",
                       "position", "points", "race_id"]


def race_results_season_copy_job(spark: SparkSession, source_dir: str, season: int = 2020,
                                 external_path: str | None = None) -> DataFrame:
    """One season of the mart as a managed table and as an external table.

    The managed copy is created from the query; the external copy is created
    at ``external_path`` and filled by an append aligned by column name.
    Returns the managed copy.
    """
    rows = race_results_replayed(DeliveryLog(spark, source_dir), seasons=[season]).select(*SEASON_COPY_COLUMNS)
    database = catalog.new_database(spark, "presentation")
    managed = f"{database}.race_results_{season}"
    external = f"{database}.race_results_{season}_ext"
    catalog.managed_table(rows, managed)
    path = external_path or fresh_dir(spark, "season-copy")
    catalog.external_table(spark, external, path, "parquet", rows.schema)
    catalog.append_by_name(spark.table(managed).select(*reversed(SEASON_COPY_COLUMNS)), external)
    return spark.table(managed)


RACE_RESULTS_SEASON_COPY_SQL = RACE_RESULTS_MART_SQL + """
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, constructors_name, grid, position, points, race_id
FROM race_results WHERE race_year = 2020"""
