"""Typed, clean inputs for the allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import to_cents
from lotledger.functions.status import is_closed_text
from lotledger.operators.validation import clean_rows


def select_lots(lots: DataFrame) -> DataFrame:
    """The four balance-lot columns, typed (keys as BIGINT, amount as DOUBLE)."""
    return lots.select(
        F.col("account_id").cast("long").alias("account_id"),
        F.col("balance_order").cast("long").alias("balance_order"),
        F.col("available_balance").cast("double").alias("available_balance"),
        F.col("status").cast("string").alias("status"),
    )


def select_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The three request columns, typed, plus any of ``keep`` (e.g. batch_id)."""
    return requests.select(
        F.col("account_id").cast("long").alias("account_id"),
        F.col("withdraw_order").cast("long").alias("withdraw_order"),
        F.col("withdraw_amount").cast("double").alias("withdraw_amount"),
        *keep,
    )


def conform_balances(lots: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Lots of clean accounts, with the opening amount snapshot and exact cents."""
    return clean_rows(select_lots(lots), quarantine).select(
        "account_id",
        "balance_order",
        "available_balance",
        "status",
        F.col("available_balance").alias("initial_balance"),
        to_cents(F.col("available_balance")).alias("balance_cents"),
    )


def conform_withdrawals(requests: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Requests of clean accounts with amounts as exact cents (credits negative)."""
    return clean_rows(select_requests(requests), quarantine).select(
        "account_id",
        "withdraw_order",
        "withdraw_amount",
        to_cents(F.col("withdraw_amount")).alias("amount_cents"),
    )


def open_lots(conformed_lots: DataFrame) -> DataFrame:
    """Lots the allocation may draw from: status not exactly 'BALANCE WITHDREW'."""
    return conformed_lots.where(~is_closed_text(F.col("status"))).select(
        "account_id", "balance_order", "available_balance", "status"
    )
