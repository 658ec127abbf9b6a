"""FIFO allocation of accepted requests over open lots, for regular accounts.

Place each open lot on its account's money line as ``(lo, hi]`` (running total
of open lots in balance_order) and each accepted request as ``(lo, hi]``
(running total of accepted requests in withdraw_order). A leg exists exactly
where a lot and a request overlap. Instead of joining lots x requests per
account (quadratic in a hot account), take the union of all interval ends:
each distinct end point ``p`` closes one segment, owned by lot number
``1 + #(lot ends < p)`` and request number ``1 + #(request ends < p)``. Those
counts are blocked running totals over the points, and the owners are found
by two equi-joins on (account, rank), so every step is keyed by more than the
account alone.

For a leg ending at ``p`` with ``start = max(lot.lo, request.lo)``:
drawn = p - start, before = lot.hi - start, after = lot.hi - p,
owed = request.hi - p; the leg is final when p is the request's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.running import order_block, running_sums

KEY = "account_id"


def lot_positions(open_lots: DataFrame, block_width: int = 1 << 14, levels: int = 2) -> DataFrame:
    """account_id, balance_order, cents, lot_rank, lo, hi for open lots of regular accounts."""
    ranked, _ = running_sums(
        open_lots.select(KEY, "balance_order", "cents"),
        KEY,
        ["balance_order"],
        {"hi": F.col("cents"), "lot_rank": F.lit(1).cast("long")},
        order_block(F.col("balance_order"), block_width),
        levels=levels,
    )
    return ranked.select(KEY, "balance_order", "cents", "lot_rank", (F.col("hi") - F.col("cents")).alias("lo"), "hi")


def request_positions(admission: DataFrame, block: Column, levels: int = 2) -> DataFrame:
    """Adds spent_before to every request and, for accepted ones, rank, lo and hi.

    ``admission``: account_id, withdraw_order, seq, cents, accepted, where seq
    is the processing order and ``block`` a block number non-decreasing in it.
    """
    paid = F.when(F.col("accepted"), F.col("cents")).otherwise(F.lit(0))
    ranked, _ = running_sums(
        admission.select(KEY, "withdraw_order", "seq", "cents", "accepted"),
        KEY,
        ["seq"],
        {"hi": paid, "req_rank": F.when(F.col("accepted"), F.lit(1)).otherwise(F.lit(0)).cast("long")},
        block,
        levels=levels,
    )
    return ranked.select(
        KEY,
        "withdraw_order",
        "seq",
        "cents",
        "accepted",
        (F.col("hi") - paid).alias("spent_before"),
        "req_rank",
        (F.col("hi") - F.col("cents")).alias("lo"),
        "hi",
    )


def allocate_legs(lots: DataFrame, requests: DataFrame, money_block: int = 1 << 24, levels: int = 2) -> DataFrame:
    """Legs from lot positions and accepted request positions.

    Returns account_id, withdraw_order, balance_order, before, drawn, after, owed,
    is_final, amount (all money in cents).
    """
    accepted = requests.where(F.col("accepted"))
    points = lots.select(KEY, F.col("hi").alias("p"), F.lit(1).alias("lot_end"), F.lit(0).alias("req_end")).unionByName(
        accepted.select(KEY, F.col("hi").alias("p"), F.lit(0).alias("lot_end"), F.lit(1).alias("req_end"))
    )
    distinct_points = points.groupBy(KEY, "p").agg(
        F.max("lot_end").cast("long").alias("lot_end"), F.max("req_end").cast("long").alias("req_end")
    )
    counted, _ = running_sums(
        distinct_points,
        KEY,
        ["p"],
        {"lot_cnt": F.col("lot_end"), "req_cnt": F.col("req_end")},
        F.floor(F.col("p").cast("double") / F.lit(float(money_block))).cast("long"),
        levels=levels,
    )
    segments = counted.select(
        KEY,
        "p",
        (F.col("lot_cnt") - F.col("lot_end") + 1).alias("lot_rank"),
        (F.col("req_cnt") - F.col("req_end") + 1).alias("req_rank"),
    )
    req_side = accepted.select(
        KEY, "req_rank", "withdraw_order", "seq", F.col("lo").alias("w_lo"), F.col("hi").alias("w_hi"), F.col("cents").alias("amount")
    )
    lot_side = lots.select(KEY, "lot_rank", "balance_order", F.col("lo").alias("l_lo"), F.col("hi").alias("l_hi"))
    legs = segments.join(req_side, [KEY, "req_rank"]).join(lot_side, [KEY, "lot_rank"])
    start = F.greatest(F.col("l_lo"), F.col("w_lo"))
    return legs.select(
        KEY,
        "withdraw_order",
        "balance_order",
        (F.col("l_hi") - start).alias("before"),
        (F.col("p") - start).alias("drawn"),
        (F.col("l_hi") - F.col("p")).alias("after"),
        (F.col("w_hi") - F.col("p")).alias("owed"),
        (F.col("p") == F.col("w_hi")).alias("is_final"),
        "amount",
        "seq",
    )
