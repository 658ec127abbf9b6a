"""Gapless numbers within keys that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 50_000


def numbered(df: DataFrame, keys: list[str], spread: Column, out: str) -> DataFrame:
    """Add `out`: 0, 1, 2, ... within each combination of `keys`, in no promised order.

    Rows are cut into blocks by the hash `spread`, which should differ between rows. One task
    numbers one block, and a table of block counts gives where the block starts, so a key with a
    third of all rows is shared by many tasks. The number of blocks follows the number of rows.
    `df` is read three times: hand over a written table. `keys` must not hold nulls.
    """
    blocks = df.count() // ROWS_PER_BLOCK + 1
    rows = df.withColumn("_spread", spread).withColumn("_block", F.pmod("_spread", F.lit(blocks)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys, "_block").agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = Window.partitionBy(*keys, "_block").orderBy("_spread")
    return (
        rows.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [*keys, "_block"])
        .withColumn(out, F.col("_start") + F.col("_place"))
        .drop("_spread", "_block", "_place", "_start")
    )
