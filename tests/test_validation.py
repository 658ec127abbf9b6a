"""Input rules: problems per key, quarantined accounts and clean-account conforming."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotledger.operators import conform, validation
from tests.helpers import bag, lots_df, requests_df

# Made-up dirty rows: nulls, NaN, infinity, three decimals and repeated keys.
LOTS = [
    (1, 1, 10.0, "AVAILABLE"),
    (1, 1, 12.0, "AVAILABLE"),        # repeated key with another amount
    (2, 1, 1.005, "AVAILABLE"),       # three decimals
    (3, None, 5.0, None),             # null order
    (None, 4, 5.0, "AVAILABLE"),      # null account
    (4, 1, float("nan"), "FROZEN"),   # not finite
    (5, 1, 0.29, "available "),       # fine
    (5, 2, 46191914.0, "BALANCE WITHDREW"),
    (6, 1, None, "AVAILABLE"),        # null amount
    (7, 1, 3.0, "AVAILABLE"),
    (7, 1, 3.0, "AVAILABLE"),         # exact repeat
]
REQS = [
    (5, 1, 0.29),
    (7, 1, float("inf")),
    (8, 1, 1.0),
    (8, 1, 1.0),
    (9, 1, -5.5),
    (None, None, None),
]


def test_validate_balance_lots(spark):
    got = bag(validation.validate_balance_lots(lots_df(spark, LOTS)).collect())
    assert got == bag([
        (1, 1, "repeated_key", 2),
        (2, 1, "excess_decimals", 1),
        (3, None, "null_order", 1),
        (None, 4, "null_account", 1),
        (4, 1, "non_finite_amount", 1),
        (6, 1, "null_amount", 1),
        (7, 1, "repeated_key", 2),
    ])


def test_validate_withdrawal_requests(spark):
    got = bag(validation.validate_withdrawal_requests(requests_df(spark, REQS)).collect())
    assert got == bag([
        (7, 1, "non_finite_amount", 1),
        (8, 1, "repeated_key", 2),
        (None, None, "null_account", 1),
        (None, None, "null_order", 1),
        (None, None, "null_amount", 1),
    ])


def test_account_quarantine(spark):
    q = validation.account_quarantine(lots_df(spark, LOTS), requests_df(spark, REQS))
    assert bag(q.collect()) == bag([
        (1, 0, 0, 1, 0),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 1, 0, 0, 0),
        (6, 1, 0, 0, 0),
        (7, 0, 1, 1, 0),
        (8, 0, 0, 0, 1),
    ])


def test_quarantine_without_decimal_rule(spark):
    q = validation.account_quarantine(lots_df(spark, LOTS), requests_df(spark, REQS), check_decimals=False)
    assert 2 not in {r.account_id for r in q.collect()}


def test_conform_keeps_clean_accounts_only(spark):
    lots, reqs = lots_df(spark, LOTS), requests_df(spark, REQS)
    q = validation.account_quarantine(lots, reqs)
    got = conform.conform_balances(lots, q).collect()
    assert bag(got) == bag([
        (5, 1, 0.29, "available ", 0.29, 29),
        (5, 2, 46191914.0, "BALANCE WITHDREW", 46191914.0, 4619191400),
    ])
    assert bag(conform.open_lots(conform.conform_balances(lots, q)).collect()) == bag([(5, 1, 0.29, "available ")])
    w = conform.conform_withdrawals(reqs, q).where(F.col("account_id") == 9).collect()
    assert bag(w) == bag([(9, 1, -5.5, -550)])
