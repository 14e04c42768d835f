"""One row per group: the first row of a group under an explicit order.

Spark's ``min`` over a struct compares field by field, so the first row
under any order is the minimum of a struct whose leading fields encode the
order.  Unlike ``row_number`` over a window, the aggregate is computed
partially on every map task, so a group holding a third of the table never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from waterledger.functions.numbers import col_of


@dataclass(frozen=True)
class By:
    """One sort key: a column, its direction and where its nulls go.

    Descending keys must be numeric or dates (they are negated)."""

    col: str
    descending: bool = False
    nulls_last: bool = True


def _order_fields(order: Sequence[By], dtypes: dict[str, str]) -> list[Column]:
    fields = []
    for i, key in enumerate(order):
        c = F.col(key.col)
        null_flag = c.isNull() if key.nulls_last else c.isNotNull()
        fields.append(null_flag.alias(f"_n{i}"))
        value = c
        if key.descending:
            dtype = dtypes[key.col]
            if dtype == "date":
                value = -F.unix_date(c)
            elif dtype.startswith(("int", "bigint", "smallint", "tinyint", "decimal", "double", "float")):
                value = -c
            else:
                raise TypeError(f"descending pick needs a numeric or date key, {key.col} is {dtype}")
        fields.append(value.alias(f"_v{i}"))
    return fields


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[By],
    values: Sequence[str],
) -> DataFrame:
    """For each distinct ``keys`` (null is a key value), the ``values`` of the
    first row under ``order``.  Put enough columns in ``order`` and
    ``values`` to make the pick unique; remaining ties go to the smallest
    values, so the result never depends on partitioning."""
    dtypes = dict(df.dtypes)
    packed = F.struct(*_order_fields(order, dtypes), *[F.col(v).alias(v) for v in values])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def unique_latest(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows holding the largest ``col`` of their ``keys`` group, kept only
    when that largest value is not tied: a tie drops the whole group.

    Meant for grouped data with few rows per key (one row per class and
    size of a service), where a window over the key is cheap."""
    w = Window.partitionBy(*keys)
    top = df.withColumn("_top", F.max(col_of(col)).over(w)).where(F.col(col) == F.col("_top"))
    return top.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_top", "_n")
