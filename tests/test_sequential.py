"""The per-account walk as a stream: bounded memory, and the same rows however its input is cut."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from lotledger.operators import sequential


def walk_input(accounts: int, requests: int, exact: bool) -> pd.DataFrame:
    rng, rows = random.Random(3), []
    amount = (lambda x: x) if exact else (lambda x: x / 100)
    for account in range(accounts):
        rows += [(account, 0, 0, order, amount(rng.randint(-50, 4_000)), rng.random() < 0.2) for order in range(rng.randint(0, 8))]
        rows += [(account, 1, order // 5, order, amount(rng.randint(-300, 900)), False) for order in range(rng.randint(0, requests))]
    return pd.DataFrame(rows, columns=["account_id", "kind", "batch", "order", "amount", "closed"])


@pytest.mark.parametrize("exact", [True, False])
def test_batches_of_any_size_give_the_same_rows(monkeypatch, exact):
    rows = walk_input(12, 40, exact)
    whole = pd.concat(sequential._walk_stream(iter([rows]), exact), ignore_index=True)
    monkeypatch.setattr(sequential, "FRAME_ROWS", 10)
    cut = [rows.iloc[at : at + 7] for at in range(0, len(rows), 7)]
    parts = list(sequential._walk_stream(iter(cut), exact))
    assert len(parts) > 20
    pd.testing.assert_frame_equal(pd.concat([p for p in parts if len(p)], ignore_index=True), whole)


def test_one_long_account_is_walked_while_it_is_read():
    """Ledger rows leave the task long before the account's last request has come in."""
    read = 0

    def batches():
        nonlocal read
        yield pd.DataFrame({"account_id": [1], "kind": [0], "batch": [0], "order": [1], "amount": [10**12], "closed": [False]})
        for at in range(60):
            read += 1
            orders = range(at * 5_000, (at + 1) * 5_000)
            yield pd.DataFrame({"account_id": 1, "kind": 1, "batch": 0, "order": orders, "amount": 3, "closed": False})

    sizes, first_after = [], None
    for frame in sequential._walk_stream(batches(), exact=True):
        first_after = first_after or read
        sizes.append(len(frame))
    assert first_after <= 6 and max(sizes) <= sequential.FRAME_ROWS + 2
    assert sum(sizes) == 2 * 60 * 5_000  # a decision and a leg for each request; the lot was drawn from
