"""Allocation of accounts that fit in one task, many accounts at a time.

Rows come hash-partitioned and sorted by account, so each account is read once. Spark sorts by a single
number far faster than by several columns; the order within accounts is made here. The accounts of a
frame are laid end to end on one money line: account after account, its open lots in order. An
accepted request covers a stretch of its account's part of that line, and has a leg on every lot that
the stretch touches. Admission runs in the rounds that :mod:`lotledger.operators.admission` describes,
for all accounts of the frame at once. Accounts with an open lot or a request of zero or below are walked
one by one instead. Rows that nothing has checked before are checked here, as all rows of an account are
at hand: it is left out whole if one of them breaks an input rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotledger.functions.messages import FINAL, PARTIAL, UNTOUCHED
from lotledger.operators.sequential import ADMIT, _walk_stream, by_account, walk_schema

FRAME_ROWS = 50_000  # rows gathered before their accounts are allocated
QUARANTINED = "quarantined"
LINE_END = 2.0**62  # more cents than this don't go on one line

_KINDS = pa.array([ADMIT, PARTIAL, FINAL, UNTOUCHED, QUARANTINED])
_SCHEMA = pa.schema([
    (f.name, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}[f.dataType.simpleString()])
    for f in walk_schema(True).fields
])


def _totals_within(values: np.ndarray, accounts: np.ndarray) -> np.ndarray:
    """Running totals of ``values`` that start anew with each account (``accounts`` is sorted)."""
    total = np.cumsum(values)
    first = np.searchsorted(accounts, accounts, "left")
    return total - (total - values)[first]


def admitted(accounts: np.ndarray, cents: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Which requests are paid. ``accounts`` are indices into ``room``, what each account has; all amounts are above zero."""
    paid = np.zeros(len(cents), bool)
    room = room.copy()
    left = np.arange(len(cents))
    while len(left):
        own, wanted = accounts[left], cents[left]
        totals = _totals_within(wanted, own)
        fits = totals <= room[own]
        paid[left[fits]] = True
        np.subtract.at(room, own[fits], wanted[fits])
        left = left[~fits & (wanted <= room[own])]
    return paid


def _rows(kind: int, n: int, **columns: np.ndarray) -> pa.RecordBatch:
    kinds = pa.DictionaryArray.from_arrays(np.full(n, kind, np.int8), _KINDS).cast(pa.string())
    arrays = [kinds if f.name == "row_kind" else pa.array(columns[f.name]) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=_SCHEMA)


def _walked(frame: pa.Table) -> Iterator[pa.RecordBatch]:
    for rows in _walk_stream(iter([frame.to_pandas()]), exact=True):
        yield pa.RecordBatch.from_pandas(rows, schema=_SCHEMA, preserve_index=False)


def _in_processing_order(frame: pa.Table) -> pa.Table:
    """Sorted by (account, kind, batch, order)."""
    keys = [frame[name].fill_null(0).to_numpy() for name in ("order", "batch", "kind", "account_id")]
    return frame.take(pa.array(np.lexsort(keys)))


def _faulty(frame: pa.Table) -> np.ndarray:
    """Accounts with a row that has no order or amount, or with two lots or two requests of the same order."""
    account, kind, order = (frame[name].fill_null(0).to_numpy() for name in ("account_id", "kind", "order"))
    faulty = pc.or_(pc.is_null(frame["order"]), pc.is_null(frame["amount"])).to_numpy().copy()
    faulty[1:] |= (np.diff(account) == 0) & (np.diff(kind) == 0) & (np.diff(order) == 0)
    return np.unique(account[faulty])


def _checked(frame: pa.Table) -> Iterator[pa.RecordBatch]:
    """As :func:`_allocated`, with a 'quarantined' row instead for each account that breaks an input rule."""
    faulty = _faulty(frame)
    if len(faulty):
        yield _rows(4, len(faulty), account_id=faulty)
        frame = frame.filter(pa.array(~np.isin(frame["account_id"].to_numpy(), faulty)))
    if len(frame):
        yield from _allocated(frame)


def _allocated(frame: pa.Table) -> Iterator[pa.RecordBatch]:
    """The decisions, legs and untouched lots of whole accounts, sorted by (account, kind, batch, order)."""
    irregular = np.isin(frame["account_id"].to_numpy(), _irregular(frame))
    if irregular.any():
        yield from _walked(frame.filter(pa.array(irregular)))
        frame = frame.filter(pa.array(~irregular))
    if len(frame):
        yield from _allocated_regular(frame)


def _irregular(frame: pa.Table) -> np.ndarray:
    """Accounts with an open lot or a request of zero or below."""
    below = (frame["amount"].to_numpy() <= 0) & ~frame["closed"].to_numpy()
    return np.unique(frame["account_id"].to_numpy()[below])


def _allocated_regular(frame: pa.Table) -> Iterator[pa.RecordBatch]:
    account, kind, batch, order, cents, closed = (c.to_numpy() for c in frame.columns)
    if cents.astype(float).sum() > LINE_END:
        yield from _walked(frame)
        return
    index = np.cumsum(np.diff(account, prepend=account[:1]) != 0)
    lot, request = np.flatnonzero((kind == 0) & ~closed), np.flatnonzero(kind == 1)
    room = np.zeros(index[-1] + 1, np.int64)
    np.add.at(room, index[lot], cents[lot])

    own, wanted = index[request], cents[request]
    paid = admitted(own, wanted, room)
    taken = np.where(paid, wanted, 0)
    spent = _totals_within(taken, own) - taken
    yield _rows(0, len(request), account_id=account[request], withdraw_order=order[request], batch=batch[request],
                amount=wanted, spent_before=spent, accepted=paid)

    lot_end = np.cumsum(cents[lot])
    start = (np.cumsum(room) - room)[own[paid]] + spent[paid]
    end = start + wanted[paid]
    first = np.searchsorted(lot_end, start, "right")
    n_legs = np.searchsorted(lot_end, end, "left") - first + 1
    of = np.repeat(np.arange(len(start)), n_legs)
    on = np.arange(len(of)) - np.repeat(np.cumsum(n_legs) - n_legs, n_legs) + first[of]
    leg_start = np.maximum(start[of], lot_end[on] - cents[lot[on]])
    leg_end = np.minimum(end[of], lot_end[on])
    by = request[paid][of]
    legs = {
        "account_id": account[by], "withdraw_order": order[by], "balance_order": order[lot[on]], "batch": batch[by],
        "before": lot_end[on] - leg_start, "drawn": leg_end - leg_start, "after": lot_end[on] - leg_end,
        "owed": end[of] - leg_end, "amount": cents[by],
    }
    for kind_of_leg, which in ((1, leg_end < end[of]), (2, leg_end == end[of])):
        yield _rows(kind_of_leg, int(which.sum()), **{name: values[which] for name, values in legs.items()})

    untouched = kind == 0
    untouched[lot[on]] = False
    yield _rows(3, int(untouched.sum()), account_id=account[untouched], balance_order=order[untouched],
                before=cents[untouched], after=cents[untouched], amount=cents[untouched])


def _stream(batches: Iterator[pa.RecordBatch], check: bool = False) -> Iterator[pa.RecordBatch]:
    def allocated(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        return (_checked if check else _allocated)(_in_processing_order(rows))

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < FRAME_ROWS:
            continue
        frame = pa.Table.from_batches(held)
        accounts = frame["account_id"].to_numpy()
        whole = int(np.searchsorted(accounts, accounts[-1], "left"))  # the last account may go on
        if whole:
            yield from allocated(frame.slice(0, whole))
        held = frame.slice(whole).to_batches()
        n -= whole
    if n:
        yield from allocated(pa.Table.from_batches(held))


def allocate_small(lots: DataFrame, requests: DataFrame, check: bool = False) -> DataFrame:
    """Allocate accounts, each of which a task can hold.

    Inputs and rows are those of :func:`lotledger.operators.sequential.sequential_walk` in exact mode; a
    refusal is only an 'admit' row that isn't accepted. With ``check``, an account with a repeated key or a
    row without order or amount only gets a 'quarantined' row; its requests must all be of one batch.
    """
    rows = by_account(lots, requests, "long").sortWithinPartitions("account_id")
    return rows.mapInArrow(lambda batches: _stream(batches, check), walk_schema(True))
