"""Reports over arriving requests against literal walks, on invented accounts with late, repeated and faulty rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from lotledger import jobs
from lotledger.plans.batch import Allocation, Tuning
from tests import model
from tests.helpers import ARRIVAL_SCHEMA, lots_df

T0 = dt.datetime(2026, 3, 1)
CLOSED = "BALANCE WITHDREW"


def made_up_rows(seed: int = 11) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    money = lambda most: rng.randint(1, most) / 100
    lots, rows = [], []
    for account in range(1, 45):
        for order in range(1, rng.randint(1, 6)):
            lots.append((account, order, money(9_000), rng.choice(["AVAILABLE", None, CLOSED, "AVAILABLE"])))
        for order in range(1, rng.randint(1, 12)):
            batch = min(95, max(0, order * 8 + rng.randint(-30, 30)))  # some arrive after later orders
            rows.append((account, order, money(5_000), batch, T0 + dt.timedelta(hours=batch, seconds=order)))
    late = lambda account, order, amount, batch: (account, order, amount, batch, T0 + dt.timedelta(hours=batch, minutes=50))
    lots += [(50, 1, 10.0, None), (50, 1, 11.0, None), (51, 1, 0.0, None), (51, 2, 20.0, None), (52, 1, -5.0, None), (52, 2, 30.0, None), (None, 1, 4.0, None)]
    rows += [late(50, 1, 5.0, 3), late(51, 1, 20.0, 2), late(51, 2, -3.0, 30), late(51, 3, 3.0, 60), late(52, 1, 30.0, 1), late(52, 2, 20.0, 26)]
    # Account 1 turns bad on the third day, account 2 gets an exact copy, account 3 a conflicting resend.
    rows += [late(1, 90, 1.005, 49), rows[next(i for i, r in enumerate(rows) if r[0] == 2)], late(3, 1, 77.0, 80), late(None, 1, 2.0, 5), late(60, 1, 8.0, 50), late(60, 2, -8.0, 51)]
    return lots, rows


@pytest.fixture(scope="module")
def made():
    return made_up_rows()


@pytest.fixture(scope="module")
def tables(spark, made, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    lots_df(spark, made[0]).repartition(3).write.parquet(str(folder / "balance_lots.parquet"))
    spark.createDataFrame(made[1], ARRIVAL_SCHEMA).repartition(3).write.parquet(str(folder / "withdrawal_requests.parquet"))
    return str(folder)


def cents(amount: float) -> int:
    return round(amount * 100)


def clean_ledger(lots, rows) -> set[tuple]:
    """The ledger of the accounts without a bad row or a repeated key."""
    bad = {a for table in (lots, rows) for a, order, amount, *_ in table if order is None or round(amount, 2) != amount}
    for table in (lots, rows):
        bad |= {a for (a, _), n in Counter((r[0], r[1]) for r in table).items() if n > 1}
    good = lambda table: [r for r in table if r[0] is not None and r[0] not in bad]
    return set(model.walk([(a, o, cents(x), s) for a, o, x, s in good(lots)], [(a, o, cents(x)) for a, o, x, *_ in good(rows)]))


def arrivals(lots, rows) -> tuple[list, list]:
    """(lots, requests that the batch job takes): the first arrival of each key, without faulty ones."""
    bad = {a for a, n in Counter((r[0], r[1]) for r in lots).items() if n > 1}
    lots = [r for r in lots if r[0] is not None and (r[0], r[1]) not in bad and r[0] not in {a for a, _ in bad}]
    first = defaultdict(set)
    for r in rows:
        first[r[:2]].add(r)
    taken = []
    for same in first.values():
        start = min(r[4] for r in same)
        same = [r for r in same if r[4] == start]
        if len(same) == 1 and same[0][0] is not None and round(same[0][2], 2) == same[0][2] and same[0][0] not in {a for a, _ in bad}:
            taken += same
    return lots, taken


def test_statement_by_batch(spark, tables, made):
    lots, taken = arrivals(*made)
    want = set()
    held = {(a, o): [x, s != CLOSED] for a, o, x, s in ((a, o, cents(x), s) for a, o, x, s in lots)}
    refused_in = Counter()
    for batch in sorted({r[3] for r in taken}):
        for account in sorted({r[0] for r in taken if r[3] == batch}):
            own = sorted(k for k in held if k[0] == account)
            accepted = refused = paid = missed = 0
            for _, order, amount in sorted((r[0], r[1], cents(r[2])) for r in taken if r[0] == account and r[3] == batch):
                open_now = [(account, o, held[account, o][0], None if held[account, o][1] else CLOSED) for _, o in own]
                legs = [r for r in model.walk(open_now, [(account, order, amount)], to_out=lambda c: c) if r[0] != "untouched"]
                if legs and legs[0][0] == "refusal":
                    refused, missed = refused + 1, missed + amount
                    continue
                accepted, paid = accepted + 1, paid + amount
                for leg in legs:
                    held[account, leg[3]] = [leg[5], leg[5] != 0]
            left = sum(held[k][0] for k in own if held[k][1])
            refused_in[batch] += missed
            want.add((account, batch, accepted + refused, accepted, refused, paid / 100, missed / 100, left / 100))
    got = jobs.account_statement_by_batch(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    by_batch = {r.batch_id: r for r in jobs.refusals_by_batch(spark, tables).collect()}
    received, processed = Counter(r[3] for r in made[1]), Counter(r[3] for r in taken)
    rejected = Counter(r[3] for r in made[1] if r not in taken)  # an exact copy of a processed row is neither
    assert set(by_batch) == set(received)
    for batch, row in by_batch.items():
        mine = [r for r in want if r[1] == batch]
        assert tuple(row) == (batch, received[batch], rejected[batch], processed[batch], sum(r[4] for r in mine), refused_in[batch] / 100, pytest.approx(sum(r[5] for r in mine)))


def refused_requests(lots, requests) -> set[tuple]:
    return {(r[1], r[2]) for r in model.walk(lots, requests) if r[0] == "refusal"}


def test_late_request_impact(spark, tables, made):
    lots, rows = made
    clean = {r[1] for r in clean_ledger(lots, rows)}
    in_cents = [(a, o, cents(x), s) for a, o, x, s in lots if a in clean]
    mine = [r for r in rows if r[0] in clean]
    in_order = refused_requests(in_cents, [(a, o, cents(x)) for a, o, x, *_ in mine])
    by_arrival = {(a, o[1]) for a, o in refused_requests(in_cents, [(a, (b, o), cents(x)) for a, o, x, b, _ in mine])}
    want = set()
    for a, o, _, b, _ in mine:
        if ((a, o) in in_order) != ((a, o) in by_arrival):
            late = any(r[0] == a and r[1] > o and r[3] < b for r in mine)
            want.add((a, o, b, late, (a, o) not in in_order, (a, o) not in by_arrival))
    assert want and {tuple(r) for r in jobs.late_request_impact(spark, tables).collect()} == want


def test_admission_profile(spark, made):
    lots, rows = made
    lots = [(a, o, abs(x) + 1, s) for a, o, x, s in lots if a and a != 50]  # regular accounts only
    rows = [(a, o, abs(x) / 4, *rest) for a, o, x, *rest in dict.fromkeys(rows) if a and a not in (1, 3)]
    rows = [(a, o, round(x, 2), *rest) for a, o, x, *rest in rows if round(x, 2) > 0]
    lots = [(a, o, round(x, 2), s) for a, o, x, s in lots]
    run = Allocation(lots_df(spark, lots), spark.createDataFrame(rows, ARRIVAL_SCHEMA), tuning=Tuning(order_block=4))
    want = set()
    for account in {r[0] for r in rows}:
        open_lots = [cents(x) for a, _, x, s in lots if a == account and s != CLOSED]
        left, room, number = sorted((o, cents(x)) for a, o, x, *_ in rows if a == account), sum(open_lots), 0
        n, blocks = len(left), len({o // 4 for o, _ in left})
        while left or not number:
            total = used = fitting = 0
            for _, amount in left:
                total += amount
                if total <= room:
                    fitting, used = fitting + 1, total
            room -= used
            left = [(o, x) for o, x in left[fitting:] if x <= room]
            number += 1
            want.add((account, number, n, len(open_lots), blocks, len(left)))
    got = run.admission_profile().collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_drift_report_lists_rows_that_doubles_change(spark, tables, made):
    """A row is listed if exact cents and doubles give other outcomes or texts."""
    lots, rows = made
    got = jobs.arithmetic_drift_report(spark, tables)
    exact = {r[1:4]: r for r in clean_ledger(lots, rows)}
    clean = {r[1] for r in exact.values()}
    as_floats = model.walk([r for r in lots if r[0] in clean], [r[:3] for r in rows if r[0] in clean], text=lambda x: repr(float(x)), to_out=float)
    double = {r[1:4]: r for r in as_floats}
    differ = {k for k in exact.keys() | double.keys() if (exact.get(k) or [None] * 8)[7] != (double.get(k) or [None] * 8)[7]}
    listed = {(r.account_id, r.withdraw_order, r.balance_order) for r in got.select("account_id", "withdraw_order", "balance_order").collect()}
    assert differ and differ <= listed <= differ | {k for k in exact if k in double and exact[k] != double[k]}


def test_statement_by_batch_shuffles_its_rows_once_and_their_sums_once(spark, tables):
    plan = jobs.account_statement_by_batch(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_batch_job_reads_its_requests_once(spark, tables):
    job = jobs._incremental(spark, tables)
    for rows in (job.classified, job.processed, job.rejected):
        assert not any("withdrawal_requests" in file for file in rows.inputFiles())


def test_refusals_by_batch_take_the_decisions_of_the_batch_job(spark, tables):
    assert not any("withdrawal_requests" in file for file in jobs.refusals_by_batch(spark, tables).inputFiles())


def test_refusal_shortfalls_look_for_lost_credits_among_credits_only(spark, tables):
    plan = jobs.refusal_shortfalls(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"amount#\d+L < 0", plan)) == 2  # the credits and their legs
