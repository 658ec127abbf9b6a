"""Many small accounts allocated at once: the same decisions, legs and untouched lots as the walk gives."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow as pa
import pytest

from lotledger.functions.messages import REFUSAL
from lotledger.operators import sequential, small_accounts

COLUMNS = ["row_kind", "account_id", "withdraw_order", "balance_order", "batch", "before", "drawn", "after", "owed", "amount", "spent_before", "accepted"]


def regular_accounts(largest: int) -> pd.DataFrame:
    rng, rows = random.Random(5), []
    for account in range(60):
        rows += [(account, 0, 0, order, rng.randint(1, largest), rng.random() < 0.2) for order in range(rng.randint(0, 8))]
        rows += [(account, 1, order // 5, order, rng.randint(1, largest), False) for order in range(rng.randint(0, 30))]
    return pd.DataFrame(rows, columns=["account_id", "kind", "batch", "order", "amount", "closed"])


def bag(frames: list[pd.DataFrame]) -> list[tuple]:
    rows = pd.concat(frames, ignore_index=True)[COLUMNS].astype(object)
    rows = rows[rows.row_kind != REFUSAL]
    rows.loc[rows.row_kind == "untouched", "batch"] = None  # untouched lots have no batch
    return sorted((tuple(None if pd.isna(x) else x for x in row) for row in rows.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("largest", [40, 4_000, 10**16])  # the last one has too much money for one line
@pytest.mark.parametrize("frame_rows", [1, 100, 50_000])
def test_same_rows_as_the_walk(monkeypatch, largest, frame_rows):
    rows = regular_accounts(largest)
    monkeypatch.setattr(small_accounts, "FRAME_ROWS", frame_rows)
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=7)
    got = [batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for batch in small_accounts._stream(iter(batches))]
    assert bag(got) == bag(list(sequential._walk_stream(iter([rows]), exact=True)))


def test_accounts_with_amounts_of_zero_or_below_are_walked():
    rows = regular_accounts(400)
    some = rows.account_id % 3 == 0
    rows.loc[some & (rows.order % 4 == 1), "amount"] *= -1
    rows.loc[some & (rows.order % 4 == 2), "amount"] = 0
    got = [batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for batch in small_accounts._stream(iter(pa.Table.from_pandas(rows, preserve_index=False).to_batches()))]
    assert bag(got) == bag(list(sequential._walk_stream(iter([rows]), exact=True)))


def test_accounts_that_break_an_input_rule_are_left_out_whole():
    rows = regular_accounts(400).astype({"order": "Int64", "amount": "Int64"})
    rows["batch"] = 0
    at = {account: own.index for account, own in rows.groupby("account_id") if (own.kind == 1).sum() > 2}
    no_amount, no_order, repeated = list(at)[:3]
    rows.loc[at[no_amount][-1], "amount"] = None
    rows.loc[at[no_order][-1], "order"] = None
    rows.loc[at[repeated][-1], "order"] -= 1
    rows = rows.sort_values("account_id", kind="stable")
    faulty = rows.account_id.isin([no_amount, no_order, repeated])
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=7)
    got = pd.concat(
        [batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for batch in small_accounts._stream(iter(batches), check=True)]
    )
    left_out = got.row_kind == small_accounts.QUARANTINED
    assert sorted(got.account_id[left_out]) == [no_amount, no_order, repeated]
    clean = rows[~faulty].astype({"order": "int64", "amount": "int64"})
    assert bag([got[~left_out]]) == bag(list(sequential._walk_stream(iter([clean]), exact=True)))
