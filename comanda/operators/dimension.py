"""Dimension lookups with a size-checked broadcast.

A dimension is broadcast only when its size is known to be small: its row
count, and that count times an estimated row width taken from its schema,
must both stay under the limits.  Larger ones fall back to a shuffled join,
which adaptive execution may still turn into a broadcast from runtime
statistics.  Dimensions are materialised by their key numbering, so counting
them is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
)

# Dimensions up to this many rows and bytes are shipped to every task instead of shuffling the fact.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Assumed width of a text value in bytes when estimating a row's size.
TEXT_WIDTH = 48


def _width(dtype: DataType) -> int:
    if isinstance(dtype, StringType):
        return TEXT_WIDTH
    if isinstance(dtype, DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, (IntegerType, DateType)):
        return 4
    if isinstance(dtype, BooleanType):
        return 1
    if isinstance(dtype, StructType):
        return sum(_width(f.dataType) for f in dtype.fields)
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Estimated in-memory width of one row of ``df``, from its schema."""
    return sum(_width(f.dataType) for f in df.schema.fields) + 8


def broadcast_if_small(
    dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``broadcast(dim)`` when its rows and estimated bytes are within limits, else ``dim`` unchanged."""
    rows = dim.count()
    if rows <= max_rows and rows * estimated_row_bytes(dim) <= max_bytes:
        return F.broadcast(dim)
    return dim
