"""Whole rows of the per-account reports against a literal walk over random accounts, irregular ones among them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotledger.operators import reports
from lotledger.plans.batch import Allocation
from tests.helpers import bag, lots_df, requests_df

CLOSED = "BALANCE WITHDREW"


def _accounts(seed: int = 11):
    rng = random.Random(seed)
    amount = lambda: rng.choice([0, -rng.randint(1, 500)]) if rng.random() < 0.06 else rng.randint(1, 9_000)
    lots = [(a, b, amount(), rng.choice(["AVAILABLE", "FROZEN", None, CLOSED])) for a in range(60) for b in rng.sample(range(1, 30), rng.randint(0, 6))]
    requests = [(a, o, amount()) for a in range(5, 70) for o in rng.sample(range(1, 50), rng.randint(0, 10))]
    return sorted(lots, key=lambda r: r[:2]), sorted(requests)


@pytest.fixture(scope="module")
def walked():
    """Lots, requests, admission, legs, lots after the run and refusals, found by walking every request through its account's lots."""
    lots, requests = _accounts()
    own = defaultdict(list)
    for a, b, amount, status in lots:
        own[a].append({"order": b, "opening": amount, "now": amount, "status": status, "legs": []})
    spent, admitted, legs, refused = Counter(), [], [], []
    for a, o, wanted in requests:
        owed, steps = wanted, []
        for lot in own[a]:
            if lot["status"] == CLOSED:
                continue
            drawn = owed if lot["now"] >= owed else lot["now"]
            final = lot["now"] >= owed
            owed -= drawn
            steps.append((lot, lot["now"], drawn, owed, final))
            if final:
                break
        accepted = owed <= 0
        admitted.append((a, o, wanted / 100, accepted, spent[a] / 100))
        if not accepted:
            refused.append((a, o, wanted / 100, (wanted - owed) / 100, owed / 100))
        else:
            spent[a] += wanted
            for lot, before, drawn, left, final in steps:
                lot["now"] = before - drawn if final else 0
                lot["status"] = "AVAILABLE" if lot["now"] > 0 else CLOSED
                lot["legs"].append(before - lot["now"])
                legs.append((a, o, lot["order"], before / 100, drawn / 100, lot["now"] / 100, left / 100, final))
    return lots, requests, admitted, legs, own, refused


@pytest.fixture(scope="module")
def run(spark):
    lots, requests = _accounts()
    arrived = requests_df(spark, [(a, o, x / 100) for a, o, x in requests]).withColumns(
        {"batch_id": F.col("withdraw_order") % 7, "received_at": F.timestamp_seconds("withdraw_order")})
    return Allocation(lots_df(spark, [(a, b, x / 100, s) for a, b, x, s in lots]), arrived, keep=("batch_id", "received_at"))


def test_admission(run, walked):
    assert bag(reports.admit_withdrawals(run).collect()) == bag(walked[2])


def test_shortfalls(run, walked):
    assert bag(reports.refusal_shortfalls(run).collect()) == bag(walked[5])


def test_legs(run, walked):
    assert bag(reports.allocate_fifo(run).collect()) == bag(walked[3])


def test_capacity_and_funding(run, walked):
    lots, requests = walked[:2]
    own = defaultdict(list)
    for a, _, amount, status in lots:
        own[a].append((amount, status != CLOSED))
    held = {a: (sum(x for x, o in v if o) / 100, sum(o for _, o in v)) for a, v in own.items()}
    assert bag(reports.account_capacity(run).collect()) == bag(
        (a, *held[a], len(v) - held[a][1], all(x > 0 for x, o in v if o)) for a, v in own.items())
    assert bag(reports.withdrawal_funding(run).collect()) == bag((a, o, x / 100, *held.get(a, (0.0, 0))) for a, o, x in requests)


def test_processing_order(run, walked):
    want = []
    for kind, rows in (("lot", walked[0]), ("request", walked[1])):
        seen = Counter()
        for a, position, *_ in rows:
            seen[a] += 1
            want.append((a, kind, position, seen[a]))
    assert bag(reports.processing_order(run).collect()) == bag(want)


def test_closing_balances_and_status(run, walked):
    lots = [(a, lot) for a, rows in walked[4].items() for lot in rows]
    found = {(r.account_id, r.balance_order): r for r in reports.closing_balances(run).collect()}
    assert len(found) == len(lots)
    for a, lot in lots:
        row = found[a, lot["order"]]
        assert (row.opening_balance, row.closing_balance, row.leg_count, row.status) == (lot["opening"] / 100, lot["now"] / 100, len(lot["legs"]), lot["status"])
    assert bag(reports.lot_status_report(run).collect()) == bag(
        (a, lot["order"], lot["now"] / 100, "AVAILABLE" if lot["now"] > 0 else CLOSED) for a, lot in lots)


def test_account_statement(run, walked):
    lots, requests, admitted, _, own = walked[:5]
    want = {a: [0] * 8 for a in {r[0] for r in [*lots, *requests]}}
    for a, _, amount, status in lots:
        want[a][0] += amount * (status != CLOSED)
    for a, rows in own.items():
        want[a][1] = sum(lot["now"] for lot in rows if lot["status"] != CLOSED)
    for (a, _, amount), (*_, accepted, _) in zip(requests, admitted, strict=True):
        for at, value in ((2, 1), (3 if accepted else 4, 1), (5, amount), (6 if accepted else 7, amount)):
            want[a][at] += value
    assert bag(reports.account_statement(run).collect()) == bag(
        (a, x[0] / 100, x[1] / 100, *x[2:5], *(y / 100 for y in x[5:])) for a, x in want.items())


def test_lot_exhaustion(run, walked):
    opening = {(a, b): amount / 100 for a, b, amount, _ in walked[0]}
    drawn = defaultdict(list)
    for a, o, b, _, _, after, *_ in walked[3]:
        drawn[a, b].append((o, after))
    want = [(*k, opening[k], v[0][0], v[-1][0], len(v)) for k, v in drawn.items() if v[-1][1] == 0]
    assert want and bag(reports.lot_exhaustion(run).collect()) == bag(want)


def test_request_outcomes(run, walked):
    legs = defaultdict(list)
    for a, o, b, _, drawn, *_ in walked[3]:
        legs[a, o].append((b, round(100 * drawn)))
    want = []
    for a, o, amount, accepted, _ in walked[2]:
        own = legs[a, o]
        ends = (min(own)[0], max(own)[0]) if own else (None, None)
        want.append((a, o, o % 7, datetime.fromtimestamp(o), amount, accepted, len(own), *ends, sum(x for _, x in own) / 100))
    assert bag(reports.request_outcomes(run).collect()) == bag(want)


def test_accepted_after_refusal(run, walked):
    want, refused = [], defaultdict(list)
    for a, o, amount, accepted, _ in walked[2]:
        if not accepted:
            refused[a].append(o)
        elif refused[a]:
            want.append((a, o, amount, len(refused[a]), refused[a][-1]))
    assert want and bag(reports.accepted_after_refusal(run).collect()) == bag(want)


def test_accounts_without_open_lots(run, walked):
    lots, requests = walked[:2]
    some, still_open = {a for a, *_ in lots}, {a for a, _, _, status in lots if status != CLOSED}
    want = [(a, o, x / 100, a in some, x > 0) for a, o, x in requests if a not in still_open]
    assert want and bag(reports.accounts_without_open_lots(run).collect()) == bag(want)


def test_running_positions(run, walked):
    lots, requests, admitted = walked[:3]
    irregular = {a for a, _, x, status in lots if status != CLOSED and x <= 0} | {a for a, _, x in requests if x <= 0}
    placed = [("lot", a, b, x) for a, b, x, status in lots if status != CLOSED]
    placed += [("request", a, o, x) for (a, o, x), (*_, accepted, _) in zip(requests, admitted, strict=True) if accepted]
    want, reached = [], Counter()
    for kind, a, position, amount in placed:
        if a not in irregular:
            want.append((a, kind, position, reached[kind, a] / 100, (reached[kind, a] + amount) / 100))
            reached[kind, a] += amount
    assert want and bag(reports.running_positions(run).collect()) == bag(want)
