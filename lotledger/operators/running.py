"""Running totals per account that never put one account in one task.

A plain ``sum().over(Window.partitionBy(account).orderBy(...))`` sends every
row of an account to one task; one hot account holding a third of the data
would then be a single straggler. Here each account's rows are cut into
blocks of consecutive order values. A window inside each (account, block)
gives the local running total, a map-side-combined aggregate gives each
block's total, and the exclusive running total of block totals (a table with
one row per block, itself blocked the same way) is joined back on
(account, block). The joined-back side is small and the big side stays
hash-partitioned on (account, block), so later steps keyed the same way need
no new shuffle.

Orders must be unique within an account, or the totals would depend on how
ties happen to fall.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
_counter = itertools.count()


def order_block(order: Column, width: int) -> Column:
    """Block number of an integer order value: consecutive runs of ``width`` values.

    Orders are unique within an account, so one block holds at most ``width`` rows.
    """
    return F.floor(order.cast("double") / F.lit(float(width))).cast("long")


def running_sums(
    df: DataFrame,
    key: str,
    order: list[str],
    values: dict[str, Column],
    block: Column,
    upper_width: int = 4096,
    levels: int = 2,
    attach: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add inclusive running totals of ``values`` per ``key`` in ``order``.

    ``block`` must be non-decreasing in ``order`` within a key. ``attach`` is an
    optional per-key table whose columns are brought onto every row through the
    small block table instead of a join on the key alone. Returns the rows with
    the totals added (and the ``_block`` column) and the table of
    (key, block) pairs with their exclusive offsets.
    """
    tag = next(_counter)
    names = list(values)
    tmp = {n: f"_v{tag}_{i}" for i, n in enumerate(names)}
    tot = {n: f"_t{tag}_{i}" for i, n in enumerate(names)}
    off = {n: f"_o{tag}_{i}" for i, n in enumerate(names)}

    rows = df.withColumn(BLOCK, block)
    for n in names:
        rows = rows.withColumn(tmp[n], values[n])
    w = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", *[F.sum(F.col(tmp[n])).over(w).alias(n) for n in names])

    totals = rows.groupBy(key, BLOCK).agg(*[F.sum(F.col(tmp[n])).alias(tot[n]) for n in names])
    if levels > 1:
        upper, _ = running_sums(
            totals.withColumnRenamed(BLOCK, f"_b{tag}"),
            key,
            [f"_b{tag}"],
            {off[n]: F.col(tot[n]) for n in names},
            F.floor(F.col(f"_b{tag}") / F.lit(float(upper_width))).cast("long"),
            upper_width=upper_width,
            levels=levels - 1,
        )
        offsets = upper.select(
            key,
            F.col(f"_b{tag}").alias(BLOCK),
            *[(F.col(off[n]) - F.col(tot[n])).alias(off[n]) for n in names],
        )
    else:
        wb = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        offsets = totals.select(
            key, BLOCK, *[(F.sum(F.col(tot[n])).over(wb) - F.col(tot[n])).alias(off[n]) for n in names]
        )
    if attach is not None:
        offsets = offsets.join(attach, key, "left")
    out = local.join(offsets, [key, BLOCK], "left")
    for n in names:
        out = out.withColumn(n, F.col(n) + F.coalesce(F.col(off[n]), F.lit(0)))
    out = out.drop(*tmp.values(), *off.values())
    return out, offsets.select(key, BLOCK)


def running_min_before(
    df: DataFrame,
    key: str,
    order: list,
    value: Column,
    block: Column,
    name: str,
    upper_width: int = 4096,
    levels: int = 2,
) -> DataFrame:
    """Add ``name``: the minimum of ``value`` over the rows of the same key strictly before this one.

    Blocked like :func:`running_sums` (the minimum is associative, so block
    minima combine the same way); null when no row comes before.
    """
    tag = next(_counter)
    v, t, o = f"_mv{tag}", f"_mt{tag}", f"_mo{tag}"
    rows = df.withColumn(BLOCK, block).withColumn(v, value)
    w = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn(name, F.min(F.col(v)).over(w))
    totals = rows.groupBy(key, BLOCK).agg(F.min(F.col(v)).alias(t))
    if levels > 1:
        inner = totals.withColumnRenamed(BLOCK, f"_b{tag}")
        upper = running_min_before(
            inner, key, [f"_b{tag}"], F.col(t), F.floor(F.col(f"_b{tag}") / F.lit(float(upper_width))).cast("long"),
            o, upper_width=upper_width, levels=levels - 1,
        )
        offsets = upper.select(key, F.col(f"_b{tag}").alias(BLOCK), o)
    else:
        wb = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(key, BLOCK, F.min(F.col(t)).over(wb).alias(o))
    out = local.join(offsets, [key, BLOCK], "left")
    return out.withColumn(name, F.least(F.col(name), F.col(o))).drop(v, o, BLOCK)
