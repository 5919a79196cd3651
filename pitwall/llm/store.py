"""Tables that cut a long job into steps, in the folder all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import fresh_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    Unlike a cached table, it survives the loss of any executor, and what
    follows is planned from its real size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``TEXTS_AT_ONCE`` rows, if they are larger.

    Each running task holds a batch outside Spark's heap, and whole texts make
    batches of Spark's own default size too large for small executors.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)
