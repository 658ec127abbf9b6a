"""The engine against a brute-force walk: on the sf0.001 tables and on random small accounts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.plans.batch import Allocation, Tuning
from lotledger.sources.tables import read_lots, read_requests
from tests import model
from tests.helpers import bag, lots_df, requests_df


def _model_rows(lots, reqs, quarantined):
    L = [(r.account_id, r.balance_order, int(round(r.available_balance * 100)), r.status)
         for r in lots if r.account_id is not None and r.account_id not in quarantined]
    W = [(r.account_id, r.withdraw_order, int(round(r.withdraw_amount * 100)))
         for r in reqs if r.account_id is not None and r.account_id not in quarantined]
    return Counter(model.walk(L, W))


def _engine_rows(alloc):
    return bag(alloc.assembled.select(
        "row_kind", "account_id", "withdraw_order", "balance_order", "initial_balance", "available_balance",
        "status", "validation_result").collect())


def test_smallest_tables_match_the_walk(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    lots, reqs = read_lots(spark, sf), read_requests(spark, sf)
    alloc = Allocation(lots, reqs, tuning=Tuning(order_block=64, money_block=5000))
    quarantined = {r.account_id for r in alloc.quarantine.collect()}
    assert _engine_rows(alloc) == _model_rows(lots.collect(), reqs.collect(), quarantined)


def _random_accounts(seed, n_accounts, irregular):
    rng = random.Random(seed)
    lots, reqs = [], []
    for acct in range(1, n_accounts + 1):
        for b in rng.sample(range(1, 40), rng.randint(0, 6)):
            amount = rng.choice([rng.randint(1, 5000), rng.randint(1, 60)]) / 100 * rng.choice([1, 10, 100])
            if irregular and rng.random() < 0.15:
                amount = rng.choice([0.0, -rng.randint(1, 500) / 100])
            status = rng.choice(["AVAILABLE", "AVAILABLE", "BALANCE WITHDREW", "FROZEN", None, "available"])
            lots.append((acct, b, round(amount, 2), status))
        for o in rng.sample(range(1, 60), rng.randint(0, 12)):
            amount = rng.randint(1, 20000) / 100
            if irregular and rng.random() < 0.15:
                amount = rng.choice([0.0, -rng.randint(1, 500) / 100])
            reqs.append((acct, o, amount))
    return lots, reqs


@pytest.mark.parametrize("seed,irregular", [(1, False), (2, True), (3, True)])
def test_random_accounts_match_the_walk(spark, seed, irregular):
    lots, reqs = _random_accounts(seed, 120, irregular)
    alloc = Allocation(lots_df(spark, lots), requests_df(spark, reqs),
                       tuning=Tuning(order_block=4, money_block=900, fold_limit=2))
    L = [(a, b, int(round(x * 100)), s) for a, b, x, s in lots]
    W = [(a, o, int(round(x * 100))) for a, o, x in reqs]
    assert _engine_rows(alloc) == Counter(model.walk(L, W))


def test_double_mode_matches_the_float_walk(spark):
    lots, reqs = _random_accounts(4, 80, True)
    lots = [(a, b, x * 1.001, s) for a, b, x, s in lots]  # made-up amounts with more than two decimals
    alloc = Allocation(lots_df(spark, lots), requests_df(spark, reqs), exact=False)
    want = Counter(model.walk(lots, reqs, text=lambda x: repr(float(x)), to_out=float))
    assert _engine_rows(alloc) == want


def test_admission_does_not_depend_on_input_order_or_partitions(spark):
    lots, reqs = _random_accounts(5, 60, False)
    a = Allocation(lots_df(spark, lots), requests_df(spark, reqs))
    b = Allocation(lots_df(spark, lots[::-1]).repartition(7), requests_df(spark, reqs[::-1]).repartition(5))
    cols = ["account_id", "withdraw_order", "amount", "accepted", "spent_before"]
    assert bag(a.admission.select(*cols).collect()) == bag(b.admission.select(*cols).collect())


def test_money_is_conserved(spark):
    from lotledger.operators import reports

    lots, reqs = _random_accounts(6, 80, True)
    alloc = Allocation(lots_df(spark, lots), requests_df(spark, reqs))
    rec = reports.ledger_reconciliation(alloc)
    def cents(c):
        return F.round(F.col(c) * 100)

    assert rec.where(cents("opening_total") != cents("closing_total") + cents("drawn_total")).count() == 0
    assert rec.where(F.col("refused_legs") != 0).count() == 0
    # Accepted requests of zero or below on an account with no open lot leave no leg;
    # every other accepted amount is drawn in full.
    no_leg = (
        alloc.admission.where(F.col("accepted"))
        .join(alloc.legs.select("account_id", "withdraw_order").distinct(), ["account_id", "withdraw_order"], "left_anti")
        .groupBy("account_id").agg(F.sum("amount").alias("_vanished"))
    )
    check = rec.join(no_leg, "account_id", "left").where(
        cents("drawn_total") != cents("accepted_total") - F.coalesce(F.col("_vanished"), F.lit(0))
    )
    assert check.count() == 0
    assert no_leg.where(F.col("_vanished") > 0).count() == 0


def test_double_mode_pays_cents_beside_tens_of_millions(spark):
    rng = random.Random(7)
    lots, reqs = [(1, 1, 70982406.6, None), (1, 2, 0.07, None)], [(1, 1, 70982406.6), (1, 2, 0.07)]
    for acct in range(2, 400):
        sizes = [rng.choice([rng.randint(1, 9), rng.randint(10**9, 10**10)]) / 100 for _ in range(rng.randint(1, 5))]
        lots += [(acct, b, x, None) for b, x in enumerate(sizes)]
        reqs += [(acct, o, rng.choice([*sizes, 0.01, 0.05])) for o in range(8)]
    alloc = Allocation(lots_df(spark, lots), requests_df(spark, reqs), exact=False)
    assert _engine_rows(alloc) == Counter(model.walk(lots, reqs, text=lambda x: repr(float(x)), to_out=float))


def test_amounts_beyond_exact_cents_are_an_error(spark):
    alloc = Allocation(lots_df(spark, [(1, 1, 1e17, "AVAILABLE")]), requests_df(spark, [(1, 1, 5.0)]))
    with pytest.raises(Exception, match="too large for exact cents"):
        alloc.assembled.collect()


def test_the_allocation_leaves_out_the_quarantined_accounts(spark):
    lots, reqs = _random_accounts(6, 40, True)
    lots += [(4, None, 1.0, None), (41, 1, 50.0, None), (42, 1, 50.0, None)]
    reqs += [(3, 99, 0.001), (5, 99, 1.0), (5, 99, 2.0), (41, 5, 1.0)]
    reqs += [(account, order, 1.0) for account in (41, 42) for order in range(80)]  # two large accounts
    alloc = Allocation(lots_df(spark, lots), requests_df(spark, reqs), tuning=Tuning(order_block=64))
    assert {r.account_id for r in alloc.left_out.collect()} == {r.account_id for r in alloc.quarantine.collect()} == {3, 4, 5, 41}
    for allocated, clean in zip(alloc.allocated, (alloc.lots, alloc.requests), strict=True):
        columns = allocated.columns
        assert bag(allocated.collect()) == bag(clean.select(*columns).collect())
