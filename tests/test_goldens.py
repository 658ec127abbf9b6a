"""Worked cases of the allocation rules, each on its own account so that one run covers them all."""

from __future__ import annotations

import pytest

from lotledger.plans.batch import Allocation, Tuning, audit_ordered
from tests.helpers import lots_df, requests_df

A, X = "AVAILABLE", "BALANCE WITHDREW"

# Each case: lots (account, lot, amount, status), requests (account, order, amount), expected ordered ledger.
CASES = {
    "split request": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A)],
        [(1, 2, 30.0), (1, 1, 80.0)],
        [
            (1, 1, 100.0, 20.0, A, "Withdraw 80.0 successful, 80.0 withdrawn"),
            (1, 1, 20.0, 0.0, X, "Withdraw 30.0 partially successful, 20.0 withdrawn, 10.0 remaining"),
            (1, 2, 50.0, 40.0, A, "Withdraw 30.0 successful, 10.0 withdrawn"),
        ],
    ),
    "insufficient funds": (
        [(1, 1, 10.0, A), (1, 2, 20.0, A)],
        [(1, 1, 50.0)],
        [
            (1, None, None, None, None, "Withdraw 50.0 failed, insufficient balance"),
            (1, 1, 10.0, 10.0, A, ""),
            (1, 2, 20.0, 20.0, A, ""),
        ],
    ),
    "two accounts": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A), (2, 1, 200.0, A), (2, 2, 150.0, A)],
        [(1, 1, 30.0), (2, 1, 100.0)],
        [
            (1, 1, 100.0, 70.0, A, "Withdraw 30.0 successful, 30.0 withdrawn"),
            (2, 1, 200.0, 100.0, A, "Withdraw 100.0 successful, 100.0 withdrawn"),
            (1, 2, 50.0, 50.0, A, ""),
            (2, 2, 150.0, 150.0, A, ""),
        ],
    ),
    "no withdrawals": (
        [(1, 1, 100.0, A), (1, 2, 50.0, A)],
        [],
        [(1, 1, 100.0, 100.0, A, ""), (1, 2, 50.0, 50.0, A, "")],
    ),
    "no lots": (
        [],
        [(1, 2, 30.0), (1, 1, 80.0)],
        [
            (1, None, None, None, None, "Withdraw 80.0 failed, insufficient balance"),
            (1, None, None, None, None, "Withdraw 30.0 failed, insufficient balance"),
        ],
    ),
    "lots out of order": (
        [(1, 2, 100.0, A), (1, 1, 50.0, A), (2, 1, 150.0, A)],
        [(1, 1, 70.0), (1, 2, 40.0)],
        [
            (1, 1, 50.0, 0.0, X, "Withdraw 70.0 partially successful, 50.0 withdrawn, 20.0 remaining"),
            (1, 2, 100.0, 80.0, A, "Withdraw 70.0 successful, 20.0 withdrawn"),
            (1, 2, 80.0, 40.0, A, "Withdraw 40.0 successful, 40.0 withdrawn"),
            (2, 1, 150.0, 150.0, A, ""),
        ],
    ),
    "accept after a refusal": (
        [(1, 1, 100.0, A)],
        [(1, 1, 60.0), (1, 2, 50.0), (1, 3, 40.0)],
        [
            (1, 1, 100.0, 40.0, A, "Withdraw 60.0 successful, 60.0 withdrawn"),
            (1, None, None, None, None, "Withdraw 50.0 failed, insufficient balance"),
            (1, 1, 40.0, 0.0, X, "Withdraw 40.0 successful, 40.0 withdrawn"),
        ],
    ),
    "exact fit over three lots": (
        [(1, 1, 10.0, A), (1, 2, 20.0, A), (1, 3, 30.0, A)],
        [(1, 1, 60.0)],
        [
            (1, 1, 10.0, 0.0, X, "Withdraw 60.0 partially successful, 10.0 withdrawn, 50.0 remaining"),
            (1, 2, 20.0, 0.0, X, "Withdraw 60.0 partially successful, 20.0 withdrawn, 30.0 remaining"),
            (1, 3, 30.0, 0.0, X, "Withdraw 60.0 successful, 30.0 withdrawn"),
        ],
    ),
    "closed lot and unknown status": (
        [(1, 1, 50.0, X), (1, 2, 30.0, "FROZEN")],
        [(1, 1, 20.0)],
        [
            (1, 2, 30.0, 10.0, A, "Withdraw 20.0 successful, 20.0 withdrawn"),
            (1, 1, 50.0, 50.0, A, ""),
        ],
    ),
    "near-miss closing texts stay open": (
        [(1, 1, 5.0, "BALANCE WITHDREW "), (1, 2, 5.0, "balance withdrew"), (1, 3, 5.0, None)],
        [(1, 1, 15.0)],
        [
            (1, 1, 5.0, 0.0, X, "Withdraw 15.0 partially successful, 5.0 withdrawn, 10.0 remaining"),
            (1, 2, 5.0, 0.0, X, "Withdraw 15.0 partially successful, 5.0 withdrawn, 5.0 remaining"),
            (1, 3, 5.0, 0.0, X, "Withdraw 15.0 successful, 5.0 withdrawn"),
        ],
    ),
    "zero lot": (
        [(1, 1, 0.0, A), (1, 2, 10.0, A)],
        [(1, 1, 5.0)],
        [
            (1, 1, 0.0, 0.0, X, "Withdraw 5.0 partially successful, 0.0 withdrawn, 5.0 remaining"),
            (1, 2, 10.0, 5.0, A, "Withdraw 5.0 successful, 5.0 withdrawn"),
            (1, 1, 0.0, 0.0, X, ""),
        ],
    ),
    "zero withdrawal": (
        [(1, 1, 10.0, A)],
        [(1, 1, 0.0)],
        [(1, 1, 10.0, 10.0, A, "Withdraw 0.0 successful, 0.0 withdrawn"), (1, 1, 10.0, 10.0, A, "")],
    ),
    "credit": (
        [(1, 1, 10.0, A)],
        [(1, 1, -5.0)],
        [(1, 1, 10.0, 15.0, A, "Withdraw -5.0 successful, -5.0 withdrawn")],
    ),
    "credit restores the lot": (
        [(1, 1, 10.0, A)],
        [(1, 1, 4.0), (1, 2, -4.0)],
        [
            (1, 1, 10.0, 6.0, A, "Withdraw 4.0 successful, 4.0 withdrawn"),
            (1, 1, 6.0, 10.0, A, "Withdraw -4.0 successful, -4.0 withdrawn"),
            (1, 1, 10.0, 10.0, A, ""),
        ],
    ),
    "credit with no lot": ([], [(1, 1, -5.0)], []),
    "negative lot": (
        [(1, 1, -5.0, A), (1, 2, 20.0, A)],
        [(1, 1, 10.0)],
        [
            (1, 1, -5.0, 0.0, X, "Withdraw 10.0 partially successful, -5.0 withdrawn, 15.0 remaining"),
            (1, 2, 20.0, 5.0, A, "Withdraw 10.0 successful, 15.0 withdrawn"),
        ],
    ),
    "a prefix covers it, the total does not": (
        [(1, 1, 10.0, A), (1, 2, -8.0, A)],
        [(1, 1, 9.0)],
        [(1, 1, 10.0, 1.0, A, "Withdraw 9.0 successful, 9.0 withdrawn"), (1, 2, -8.0, -8.0, X, "")],
    ),
    "exact cents do not drift": (
        [(1, 1, 0.3, A)],
        [(1, 1, 0.1), (1, 2, 0.2)],
        [
            (1, 1, 0.3, 0.2, A, "Withdraw 0.1 successful, 0.1 withdrawn"),
            (1, 1, 0.2, 0.0, X, "Withdraw 0.2 successful, 0.2 withdrawn"),
        ],
    ),
    "large number text": (
        [(1, 1, 20000000.0, A)],
        [(1, 1, 10000000.0)],
        [(1, 1, 20000000.0, 10000000.0, A, "Withdraw 10000000.0 successful, 10000000.0 withdrawn")],
    ),
    "cents text": (
        [(1, 1, 100.0, A)],
        [(1, 1, 80.25), (1, 2, 0.05), (1, 3, 19.7)],
        [
            (1, 1, 100.0, 19.75, A, "Withdraw 80.25 successful, 80.25 withdrawn"),
            (1, 1, 19.75, 19.7, A, "Withdraw 0.05 successful, 0.05 withdrawn"),
            (1, 1, 19.7, 0.0, X, "Withdraw 19.7 successful, 19.7 withdrawn"),
        ],
    ),
}

STEP = 1000


def _combined(spark):
    lots, reqs = [], []
    for i, (case_lots, case_reqs, _) in enumerate(CASES.values()):
        lots += [(i * STEP + a, b, amt, st) for a, b, amt, st in case_lots]
        reqs += [(i * STEP + a, o, amt) for a, o, amt in case_reqs]
    return lots_df(spark, lots), requests_df(spark, reqs)


@pytest.fixture(scope="module", params=[Tuning(), Tuning(order_block=1, money_block=700, fold_limit=1)],
                ids=["default-blocks", "tiny-blocks"])
def ordered_rows(spark, request):
    lots, reqs = _combined(spark)
    ledger = audit_ordered(Allocation(lots, reqs, tuning=request.param).assembled)
    return [tuple(r)[1:] for r in ledger.orderBy("seq").collect()]


@pytest.mark.parametrize("name", list(CASES))
def test_case(ordered_rows, name):
    i = list(CASES).index(name)
    got = [(r[0] - i * STEP,) + r[1:] for r in ordered_rows if i * STEP <= r[0] < (i + 1) * STEP]
    assert got == CASES[name][2]


def test_sequence_is_gapless(spark):
    lots, reqs = _combined(spark)
    seqs = [r.seq for r in audit_ordered(Allocation(lots, reqs).assembled).collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_rows_are_put_in_order_before_they_get_texts(spark):
    run = Allocation(*_combined(spark))
    ledger = audit_ordered(run.movements, run.worded)
    assert "validation_result" not in spark.read.parquet(*ledger.inputFiles()).columns
    assert sorted(map(str, ledger.collect())) == sorted(map(str, audit_ordered(run.assembled).collect()))


def test_double_mode_drifts_like_sequential_doubles(spark):
    lots = lots_df(spark, [(1, 1, 0.3, A)])
    reqs = requests_df(spark, [(1, 1, 0.1), (1, 2, 0.2)])
    rows = audit_ordered(Allocation(lots, reqs, exact=False).assembled).orderBy("seq").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 1, 0.3, 0.19999999999999998, A, "Withdraw 0.1 successful, 0.1 withdrawn"),
        (1, None, None, None, None, "Withdraw 0.2 failed, insufficient balance"),
    ]


def test_double_mode_number_text(spark):
    lots = lots_df(spark, [(1, 1, 1e17, A)])
    reqs = requests_df(spark, [(1, 1, 1e16), (1, 2, 0.00001), (1, 3, 1.005)])
    texts = [r.validation_result for r in Allocation(lots, reqs, exact=False).legs.orderBy("withdraw_order").collect()]
    assert texts == [
        "Withdraw 1e+16 successful, 1e+16 withdrawn",
        "Withdraw 1e-05 successful, 1e-05 withdrawn",
        "Withdraw 1.005 successful, 1.005 withdrawn",
    ]
