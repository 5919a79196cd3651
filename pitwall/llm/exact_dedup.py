"""Exact deduplication with keyed state that outlives every run.

A stream of text digests updates a state store on disk: for each digest the
smallest document id seen so far and how many documents had it. The state has
no expiry, so documents that arrive later are held against all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.llm.store import stored
from pitwall.session import fresh_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def seen_digests(arrivals: DataFrame, state_folder: str) -> DataFrame:
    """Add written ``arrivals`` to the state; return what it holds for every digest.

    ``arrivals`` is a table read from files, with columns ``id``, ``digest`` and
    ``locator``. Call it again with the same ``state_folder`` and a later table
    to go on from there. Returns (digest, keep_id, locator, group_size).
    """
    # The state store is a setting of a session, so the stream gets its own.
    spark = arrivals.sparkSession.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Each partition has a store of its own; these should not reserve disk ahead of need.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    incoming = f"{state_folder}/arrivals"
    arrivals.write.mode("append").parquet(incoming)
    updates = (spark.readStream.schema(arrivals.schema).parquet(incoming)
               .groupBy("digest")
               .agg(F.min("id").alias("keep_id"), F.min_by("locator", "id").alias("locator"), F.count("*").alias("group_size")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_folder}/updates/batch={number}")

    (updates.writeStream.outputMode("update").option("checkpointLocation", f"{state_folder}/checkpoint")
     .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    found = arrivals.sparkSession.read.schema(updates.schema).parquet(f"{state_folder}/updates/*")
    # An update replaces earlier ones of its digest; it has the larger count.
    return found.groupBy("digest").agg(F.max_by(F.struct("keep_id", "locator", "group_size"), "group_size").alias("last")).select(
        "digest", "last.*")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     state_folder: str | None = None, digest=text_digest) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Returns one row per row of ``docs``: the id column, ``keep_id`` (smallest id
    with this text), ``group_size``, ``kept`` (whether the row is the one that
    stays) and ``text_sha256``. A null text counts as an empty one. Rows without
    an id stay only if no row with that text has one; rows that repeat the id of
    the row that stays count as that row. Other columns are ignored.

    With a ``state_folder`` in shared storage, documents of earlier calls count
    too. Texts whose digest was seen before are compared byte by byte; should
    different texts ever share a digest, they are grouped by their full text.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"),
                        F.input_file_name().alias("locator"))
    prints = stored(texts.select("id", digest(F.col("text")).alias("digest"), text_digest(F.col("text")).alias("text_sha256"),
                                 "locator"), "digests")
    state = stored(seen_digests(prints.select("id", "digest", "locator"), state_folder or fresh_dir(spark, "seen")), "state")

    hits = state.where("group_size > 1").select("digest", "keep_id")
    copies = stored(texts.select("id", "text", digest(F.col("text")).alias("digest"))
                    .join(hits.hint("shuffle_hash"), "digest"), "copies")
    first = copies.where("id = keep_id").groupBy("digest").agg(F.min("text").alias("first_text"))
    clashes = stored(copies.join(first, "digest").where("text <> first_text").select("digest"), "clashes")

    result = prints.join(state.drop("locator"), "digest")
    if not clashes.isEmpty():
        apart = copies.join(clashes.distinct(), "digest").groupBy("text").agg(F.min("id").alias("own_id"), F.count("*").alias("own_size"))
        apart = apart.select(text_digest(F.col("text")).alias("text_sha256"), "own_id", "own_size")
        result = result.join(apart, "text_sha256", "left").withColumns({
            "keep_id": F.when(F.col("own_size").isNull(), F.col("keep_id")).otherwise(F.col("own_id")),
            "group_size": F.coalesce("own_size", "group_size")})
    return result.select(F.col("id").alias(id_column), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the ``documents`` table in ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
