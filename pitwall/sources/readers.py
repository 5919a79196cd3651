"""Readers for delivered data.

Two ways a feed reaches the lake:

* :class:`DeliveryLog` - one Parquet table per feed holding every delivery,
  with the delivery date in ``file_date``;
* :class:`DeliveryFolders` - one folder per delivery (``<root>/<yyyy-MM-dd>/``)
  holding each feed in its own format: headered CSV, headerless CSV parts,
  JSON lines (flat or nested) and multi-line JSON documents.

Both hand back the feed's rows under its declared schema plus ``file_date``,
so everything downstream is the same. Schemas are always given, never
inferred, except by :func:`scan_json_inferred`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources import fs
from pitwall.sources.feeds import FEEDS, FeedSpec

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/"


def scan_csv(spark: SparkSession, path: str, schema, header: bool) -> DataFrame:
    """CSV with a declared schema; with a header, columns still bind by position."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def scan_json(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """JSON lines, or whole multi-line documents, with a declared schema.

    Multi-line documents cannot be split, so their parallelism comes from the
    number of files.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def scan_json_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """JSON whose schema is inferred from the data (one extra pass over it)."""
    return spark.read.option("multiLine", multiline).json(path)


def scan_feed_files(spark: SparkSession, spec: FeedSpec, paths: list[str]) -> DataFrame:
    """Read feed files in the feed's own format and declared schema."""
    if spec.fmt == "csv":
        return scan_csv(spark, paths, spec.struct, spec.header)
    return scan_json(spark, paths, spec.struct, spec.multiline)


def conform(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Project delivered rows onto the declared schema, plus ``file_date``."""
    cols = []
    present = set(df.columns)
    for field in spec.struct.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType) if not isinstance(field.dataType, T.StructType) \
                    else col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.append(F.col("file_date").cast("string").alias("file_date"))
    return df.select(*cols)


LOG_PATTERN = "{root}/{feed}.parquet"


class DeliveryLog:
    """Every delivery of each feed in Parquet, the delivery date in ``file_date``.

    By default one table per feed, ``<root>/<feed>.parquet``; ``pattern``
    names another layout, such as a landing folder per feed
    (``{root}/{feed}``) that may be partitioned by ``file_date``.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str = LOG_PATTERN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pattern = pattern

    def path(self, feed: str) -> str:
        return self.pattern.format(root=self.root, feed=feed)

    def schema(self, feed: str) -> T.StructType:
        return FEEDS[feed].struct.add("file_date", T.StringType())

    def feed(self, feed: str, upto: str | None = None, dates=None) -> DataFrame:
        df = conform(self.spark.read.schema(self.schema(feed)).parquet(self.path(feed)), FEEDS[feed])
        if upto is not None:
            df = df.where(F.col("file_date") <= F.lit(upto))
        if dates is not None:
            df = df.where(F.col("file_date").isin(list(dates)))
        return df

    def table(self, name: str) -> DataFrame:
        """Any other table stored beside the feeds."""
        return self.spark.read.parquet(self.path(name))

    def delivery_dates(self, feeds=None) -> list[str]:
        """Sorted distinct delivery dates of the given feeds (all eight by default).

        Deliveries are weekly, so this list stays small whatever the data size.
        """
        names = list(feeds or FEEDS)
        frames = [self.spark.read.schema(self.schema(n)).parquet(self.path(n)).select("file_date")
                  .distinct() for n in names]
        dates = reduce(DataFrame.union, frames).distinct().where(F.col("file_date").isNotNull())
        return sorted(r[0] for r in dates.collect())

    def has_delivery(self, date: str, feeds=None) -> bool:
        names = list(feeds or FEEDS)
        for n in names:
            rows = (self.spark.read.schema(self.schema(n)).parquet(self.path(n))
                    .where(F.col("file_date") == date).select("file_date").limit(1).count())
            if rows:
                return True
        return False


class DeliveryFolders:
    """One folder per delivery, ``<root>/<yyyy-MM-dd>/``, each feed in its own format."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dates_on_disk(self) -> list[str]:
        return [d for d in fs.list_dirs(self.spark, self.root)
                if len(d) == 10 and d[4] == "-" and d[7] == "-"]

    def feed(self, feed: str, upto: str | None = None, dates=None) -> DataFrame:
        spec = FEEDS[feed]
        chosen = self._dates_on_disk()
        if dates is not None:
            chosen = [d for d in chosen if d in set(dates)]
        if upto is not None:
            chosen = [d for d in chosen if d <= upto]
        paths = [f"{self.root}/{d}/{spec.file_glob}" for d in chosen
                 if fs.glob_exists(self.spark, f"{self.root}/{d}/{spec.file_glob}")]
        if not paths:
            empty = self.spark.createDataFrame([], spec.struct.add("file_date", T.StringType()))
            return empty
        df = scan_feed_files(self.spark, spec, paths)
        df = df.withColumn("file_date", F.regexp_extract(F.col("_metadata.file_path"), DATE_IN_PATH, 1))
        return conform(df, spec)

    def delivery_dates(self, feeds=None) -> list[str]:
        return self._dates_on_disk()

    def has_delivery(self, date: str, feeds=None) -> bool:
        return fs.exists(self.spark, f"{self.root}/{date}")


def delivered_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and delivery, read from dated delivery folders in each feed's format."""
    source = DeliveryFolders(spark, root)
    frames = [source.feed(feed).groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(feed).alias("feed"), "file_date", "row_count") for feed in FEEDS]
    return reduce(DataFrame.unionByName, frames)


DELIVERED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_date, count(*) AS row_count FROM {feed} GROUP BY file_date"
    for feed in FEEDS)
