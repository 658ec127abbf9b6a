"""The ledger's validation_result texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.money import money_text

FINAL = "final"
PARTIAL = "partial"
REFUSAL = "refusal"
UNTOUCHED = "untouched"


def final_message(amount_cents: Column, drawn_cents: Column) -> Column:
    return F.concat(
        F.lit("Withdraw "), money_text(amount_cents), F.lit(" successful, "), money_text(drawn_cents), F.lit(" withdrawn")
    )


def partial_message(amount_cents: Column, drawn_cents: Column, owed_cents: Column) -> Column:
    return F.concat(
        F.lit("Withdraw "),
        money_text(amount_cents),
        F.lit(" partially successful, "),
        money_text(drawn_cents),
        F.lit(" withdrawn, "),
        money_text(owed_cents),
        F.lit(" remaining"),
    )


def refusal_message(amount_cents: Column) -> Column:
    return F.concat(F.lit("Withdraw "), money_text(amount_cents), F.lit(" failed, insufficient balance"))


def leg_message(is_final: Column, amount_cents: Column, drawn_cents: Column, owed_cents: Column) -> Column:
    return F.when(is_final, final_message(amount_cents, drawn_cents)).otherwise(
        partial_message(amount_cents, drawn_cents, owed_cents)
    )
