"""Broadcast joins only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, ByteType, DateType, DecimalType, FloatType, IntegerType, MapType,
    ShortType, StringType, StructField, StructType,
)

# Rows and bytes up to which a dimension is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(field: StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(t, (ByteType, BooleanType)):
        return F.lit(1)
    if isinstance(t, ShortType):
        return F.lit(2)
    if isinstance(t, (IntegerType, FloatType, DateType)):
        return F.lit(4)
    if isinstance(t, DecimalType):
        return F.lit(8 if t.precision <= 18 else 16)
    if isinstance(t, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return F.lit(8)


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text, binary and nested values by their
    length, other types by their fixed width."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        total = total + _value_bytes(field)
    return total


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and
    its values take at most ``max_bytes``; otherwise unchanged, so Spark
    plans a shuffle join (and adaptive execution may still broadcast it if
    it turns out small at run time).  The check is one job that reads at
    most ``max_rows + 1`` rows of the dimension."""
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return F.broadcast(df) if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes else df
