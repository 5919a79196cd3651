"""Skip documents that a later join will not need, before their texts are worked on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

BITS = 1 << 26
_PART_BITS = 32768  # bits in each binary that Spark's bitmap functions return


def slot(column: str) -> Column:
    """The bit that stands for a value."""
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def wanted_bits(values: DataFrame, column: str, hashed: bool = False) -> Broadcast:
    """A bitmap of the values' slots, of fixed size, for every worker.

    With ``hashed``, the column has the slots themselves. Values may share a bit, so what passes still needs a join on exact values.
    """
    at = (F.col(column) if hashed else slot(column)) + 1
    rows = (values.groupBy(F.bitmap_bucket_number(at).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    bits = np.zeros((BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return values.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def has_bit(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def only_wanted(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows of ``batch`` whose ``slot`` is set."""
    return batch.filter(pa.array(has_bit(bits, batch["slot"].to_numpy())))
