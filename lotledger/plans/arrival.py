"""One allocation of all requests in arrival order, and what it says batch by batch.

Accounts never interact and every batch meets the balances that earlier ones left, so the batch job's
whole history is one allocation whose requests run in (batch_id, withdraw_order) order. Reports that
need all batches take that run; none passes over the lots once a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import cents_to_amount
from lotledger.operators.conform import select_lots
from lotledger.operators.validation import account_quarantine, clean_rows
from lotledger.plans import intake
from lotledger.plans.batch import Allocation, Tuning
from lotledger.session import materialize

KEY = "account_id"


def arrival_run(lots: DataFrame, requests: DataFrame, tuning: Tuning | None = None) -> Allocation:
    """The allocation of every request that the intake rules let pass, batch after batch."""
    raw_lots = select_lots(lots)
    bad_lots = materialize(account_quarantine(raw_lots, None))
    nobody = lots.sparkSession.createDataFrame([], f"{KEY} bigint")
    return Allocation(clean_rows(raw_lots, bad_lots), intake.processed_requests(requests, bad_lots), by_batch=True, quarantine=nobody, tuning=tuning)


def account_statement_by_batch(run: Allocation) -> DataFrame:
    """What each account asked for, was paid and was refused in each batch, and the open money it has afterwards.

    One row per account and batch with a processed request. Open money is what the account's open lots
    held at first, less all that legs have moved up to this batch: a running total over the account's
    batches, not over its requests.
    """
    paid = F.when(F.col("accepted"), F.col("amount")).otherwise(F.lit(0))
    none = F.lit(0).cast("long")

    def sums(rows: DataFrame, batch: Column, **amounts: Column) -> DataFrame:
        names = ("requests", "accepted", "paid", "refused", "put_in")
        return rows.select(KEY, batch.alias("batch"), *(amounts.get(n, none).cast("long").alias(n) for n in names))

    asked = sums(run.admission, F.col("batch"), requests=F.lit(1), accepted=F.col("accepted"), paid=paid, refused=F.col("amount") - paid)
    moved = sums(run.legs, F.col("batch"), put_in=F.col("after") - F.col("before"))
    opening = sums(run.lots.where(~F.col("closed")), F.lit(None).cast("long"), put_in=F.col("amount_c"))  # before any batch
    batches = asked.unionByName(moved).unionByName(opening).groupBy(KEY, "batch").agg(
        *(F.sum(name).alias(name) for name in ("requests", "accepted", "paid", "refused", "put_in"))
    )
    so_far = Window.partitionBy(KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A leg's batch always has its request, so the batches with requests cover all movements.
    return batches.withColumn("open_after", F.sum("put_in").over(so_far)).where("requests > 0").select(
        KEY,
        F.col("batch").alias("batch_id"),
        "requests",
        "accepted",
        (F.col("requests") - F.col("accepted")).alias("refused"),
        cents_to_amount(F.col("paid")).alias("paid"),
        cents_to_amount(F.col("refused")).alias("refused_amount"),
        cents_to_amount(F.col("open_after")).alias("open_after"),
    )
