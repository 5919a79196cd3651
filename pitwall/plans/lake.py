"""The processed layer: feeds mapped to typed, partitioned Parquet tables.

One routine serves all eight feeds, driven by their :class:`FeedSpec`:

* :func:`processed_rows` renames to snake case, drops ``url``, derives the
  race start instant and the driver's full name, stamps lineage and puts the
  partition column last;
* :func:`processed_state` is the processed table after a set of deliveries,
  computed without writing (used by every report);
* :func:`load_deliveries` writes it: dimensions keep the latest row per id,
  facts replace only the races a load holds and never with an older
  delivery. Loading many deliveries at once equals loading them one by one
  in date order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.text import full_name
from pitwall.functions.timing import start_timestamp_utc
from pitwall.operators.state import latest_partitions, latest_rows, not_held_newer
from pitwall.sinks import writers
from pitwall.sources import fs
from pitwall.sources.feeds import DIMENSION, FACTS, FEEDS, FeedSpec

DEFAULT_SOURCE = "racing-archive"

# Folder layout of the race results mart: by season, so that a season refresh reads only its seasons.
MART_PARTITIONS = ("race_year",)

# Facts are stored by race, with many races to a folder: their number grows with the
# data, and a folder for each would take a file for every few rows.
RACE_FOLDERS = 32
RACE_FOLDER = "race_folder"

# Reads a table without the column that its folders are named by.
WITHOUT_FOLDERS = {"recursiveFileLookup": "true"}

# Column types of the presentation tables, partition column last.
MART_SCHEMAS = {
    "race_results": (
        "grid INT, fastest_lap_time STRING, race_time STRING, laps INT, points DOUBLE, position INT, "
        "file_date STRING, race_year INT, race_name STRING, race_date TIMESTAMP, "
        "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, "
        "constructors_name STRING, created_date TIMESTAMP, race_id BIGINT"),
    "driver_standings": (
        "driver_name STRING, driver_nationality STRING, constructors_name STRING, "
        "total_points DOUBLE, win_count BIGINT, rank INT, race_year INT"),
    "constructor_standings": (
        "constructors_name STRING, total_points DOUBLE, win_count BIGINT, rank INT, race_year INT"),
    "calculated_race_results": (
        "race_year INT, team_name STRING, driver_name STRING, position INT, points DOUBLE, "
        "calculated_points INT"),
}


def _run_time(at) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def load_stamps(data_source: str, at=None) -> dict[str, Column]:
    """The lineage columns that are the same in every row of a load."""
    return {"data_source": F.lit(data_source).cast("string"), "ingestion_date": _run_time(at)}


def processed_rows(raw: DataFrame, spec: FeedSpec, data_source: str, at=None) -> DataFrame:
    """Map a feed's delivered rows to its processed columns, with lineage."""
    cols = []
    for raw_name, out_name in spec.renames.items():
        if spec.name == "drivers" and raw_name == "name":
            cols.append(full_name(F.col("name.forename"), F.col("name.surname")).alias("name"))
        else:
            cols.append(F.col(raw_name).alias(out_name))
    if spec.name == "races":
        cols.append(start_timestamp_utc(F.col("date"), F.col("time")).alias("race_timestamp"))
    stamps = load_stamps(data_source, at)
    cols += [stamps["data_source"].alias("data_source"), F.col("file_date"), stamps["ingestion_date"].alias("ingestion_date")]
    if spec.name == "races":
        cols.append(F.col("year").alias("race_year"))
    elif spec.kind != DIMENSION:
        cols.append(F.col(spec.race_key).alias("race_id"))
    return raw.select(*cols)


def processed_schema(spark: SparkSession, feed: str) -> T.StructType:
    spec = FEEDS[feed]
    empty = spark.createDataFrame([], spec.struct.add("file_date", T.StringType()))
    return processed_rows(empty, spec, DEFAULT_SOURCE).schema


def state_of_raw(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows reduced to the state after their deliveries."""
    if spec.kind == DIMENSION:
        return latest_rows(raw, spec.key)
    return latest_partitions(raw, spec.race_key)


def processed_state(source, feed: str, upto: str | None = None,
                    data_source: str = DEFAULT_SOURCE, at=None) -> DataFrame:
    """The processed table of ``feed`` after every delivery up to ``upto``."""
    spec = FEEDS[feed]
    return processed_rows(state_of_raw(source.feed(feed, upto=upto), spec), spec, data_source, at)


def in_race_folders(rows: DataFrame) -> DataFrame:
    """Add the folder that each row's race is stored in."""
    return rows.withColumn(RACE_FOLDER, F.pmod(F.xxhash64("race_id"), F.lit(RACE_FOLDERS)).cast("int"))


class Lake:
    """Folder layout of the processed and presentation layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def processed_root(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation_root(self) -> str:
        return f"{self.root}/presentation"

    def processed_path(self, feed: str) -> str:
        return f"{self.processed_root}/{feed}"

    def mart_path(self, name: str) -> str:
        return f"{self.presentation_root}/{name}"

    def has(self, path: str) -> bool:
        return fs.exists(self.spark, path)

    def processed(self, feed: str) -> DataFrame:
        """Read a processed table back with its declared column types."""
        return (self.spark.read.schema(processed_schema(self.spark, feed)).options(**self.read_options(feed))
                .parquet(self.processed_path(feed)))

    def read_options(self, table: str) -> dict[str, str]:
        """How a table is read so that it has exactly its declared columns."""
        return WITHOUT_FOLDERS if table in FACTS else {}

    def overwrite_processed(self, feed: str, rows: DataFrame, stamps: dict[str, Column] | None = None) -> None:
        """Replace a whole processed table; ``stamps`` are the :func:`load_stamps` of ``rows``, if all have the same."""
        if feed in FACTS:
            writers.overwrite(in_race_folders(rows), self.processed_path(feed), [RACE_FOLDER], ["race_id"], stamps)
        else:
            writers.overwrite(rows, self.processed_path(feed), FEEDS[feed].partition_by)

    def replace_races(self, feed: str, rows: DataFrame, races: DataFrame | None = None, stamps: dict[str, Column] | None = None) -> None:
        """Replace races of a processed fact table: those of ``rows`` or, if given, of ``races`` (race_id)."""
        path = self.processed_path(feed)
        if not self.has(path):
            self.overwrite_processed(feed, rows, stamps)
            return
        schema = processed_schema(self.spark, feed).add(RACE_FOLDER, T.IntegerType())
        writers.replace_keys(in_race_folders(rows), self.spark.read.schema(schema).parquet(path), path, "race_id", RACE_FOLDER, races)

    def mart(self, name: str, schema=None) -> DataFrame:
        """Read a presentation table back with its declared column types."""
        schema = schema if schema is not None else MART_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is None:
            return reader.parquet(self.mart_path(name))
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        return reader.schema(schema).parquet(self.mart_path(name)).select(*schema.fieldNames())


def load_deliveries(source, lake: Lake, feed: str, dates=None, upto: str | None = None,
                    data_source: str = DEFAULT_SOURCE, at=None) -> DataFrame:
    """Load some deliveries of one feed into the processed layer.

    Returns the processed rows that were written. A fact race already held
    from a newer delivery is left alone; an empty load writes nothing.
    """
    spec = FEEDS[feed]
    spark = lake.spark
    path = lake.processed_path(feed)
    raw = source.feed(feed, upto=upto, dates=dates)
    if spec.kind == DIMENSION:
        incoming = processed_rows(raw, spec, data_source, at).withColumn("__load", F.lit(1))
        key = spec.renames[spec.key]
        if lake.has(path):
            current = lake.processed(feed).withColumn("__load", F.lit(0))
            incoming = current.unionByName(incoming)
        w_order = [F.col("file_date").desc(), F.col("__load").desc()]
        from pyspark.sql import Window
        w = Window.partitionBy(key).orderBy(*w_order)
        state = (incoming.withColumn("__rn", F.row_number().over(w))
                 .where("__rn = 1").drop("__rn", "__load"))
        writers.overwrite_from_itself(state, path, spec.partition_by)
        return state
    incoming = processed_rows(latest_partitions(raw, spec.race_key), spec, data_source, at)
    if lake.has(path):
        incoming = not_held_newer(incoming, lake.processed(feed), "race_id")
    lake.replace_races(feed, incoming, stamps=load_stamps(data_source, at))
    return incoming
