"""Joins of a large table with a key set that is usually small.

The admin log names a few thousand rows out of tables of billions.  Shuffling
the whole table to meet them wastes the cluster, so the key set is measured
first and broadcast only when its bytes are within a fixed bound; beyond it the
join falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest key set shipped to every executor.
BROADCAST_BYTES = 64 << 20


def data_bytes(rows: DataFrame) -> int:
    """About how many bytes the rows take in memory: 16 for each row, 8 for each value, and what texts hold."""
    size = F.lit(16 + 8 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(rows[field.name]), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(rows[field.name]))), F.lit(0))
    return rows.agg(F.sum(size.cast("long"))).first()[0] or 0


def keyed_join(big: DataFrame, keys: DataFrame, on: list[str] | str, how: str = "left_semi",
               limit: int = BROADCAST_BYTES) -> DataFrame:
    """``big`` joined with ``keys``, broadcasting ``keys`` only behind a checked size."""
    if data_bytes(keys) <= limit:
        return big.join(F.broadcast(keys), on, how)
    return big.join(keys, on, how)
