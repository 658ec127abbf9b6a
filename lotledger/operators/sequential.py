"""The exact sequential walk, one account at a time, for accounts the set-based path cannot take.

Used for irregular accounts (an open lot of zero or below, or a request of zero
or below) in exact cents, and for every account in double-precision mode,
where each subtraction must happen in walk order to reproduce its rounding.

The walk keeps the state of one account in O(1) besides its lots:
``front``, the first open lot not yet closed by the run (every open lot before
it is closed, every one after it still holds its input amount), and the lot
amounts. In exact mode a request ``w`` is decided without walking: with
``P`` the prefix sums of open lots and ``s`` the money drawn so far, it is
paid iff some lot ``j >= front`` has ``P[j] >= s + w`` (a suffix maximum of
``P``), which is exactly the condition for the walk to reach a final leg. In
double mode a refusal is decided from the running capacity when it is clear by
a wide margin and by the literal walk otherwise. Either way the work per
request is proportional to its legs, not to the account's lots.

Runs inside ``mapInPandas`` over rows hash-partitioned by account and sorted
within each partition: Spark shuffles and sorts, this module only folds each
account's rows as they stream past. A task holds the lots of one account and
the ledger rows of a few thousand requests, however many requests there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.functions.messages import FINAL, PARTIAL, REFUSAL, UNTOUCHED

ADMIT = "admit"
FRAME_ROWS = 50_000  # ledger rows that a task hands back at a time

_KEY_FIELDS = [
    T.StructField("row_kind", T.StringType(), False),
    T.StructField("account_id", T.LongType(), False),
    T.StructField("withdraw_order", T.LongType(), True),
    T.StructField("balance_order", T.LongType(), True),
    T.StructField("batch", T.LongType(), True),
]


def walk_schema(exact: bool) -> T.StructType:
    num = T.LongType() if exact else T.DoubleType()
    fields = list(_KEY_FIELDS)
    for name in ("before", "drawn", "after", "owed", "amount", "spent_before"):
        fields.append(T.StructField(name, num, True))
    fields.append(T.StructField("accepted", T.BooleanType(), True))
    if not exact:
        fields.append(T.StructField("validation_result", T.StringType(), True))
    return T.StructType(fields)


def _num_text(x: float) -> str:
    # Python's float text: shortest round-trip digits, '.0' on integral values.
    return repr(float(x))


class _Rows:
    def __init__(self, exact: bool):
        self.account = 0
        self.batch = 0
        self.fields = walk_schema(exact).fields
        self.rows: list[tuple] = []

    def __len__(self) -> int:
        return len(self.rows)

    def add(self, kind, order=None, lot=None, before=None, drawn=None, after=None, owed=None, amount=None,
            spent=None, accepted=None, text=None):
        self.rows.append((kind, self.account, order, lot, self.batch, before, drawn, after, owed, amount, spent, accepted, text))

    def taken(self) -> pd.DataFrame:
        """The rows added so far, which are then forgotten."""
        columns = list(zip(*self.rows, strict=True)) or [()] * len(self.fields)
        self.rows = []
        return pd.DataFrame({f.name: _column(values, f.dataType) for f, values in zip(self.fields, columns, strict=False)})


def _column(values: tuple, kind: T.DataType):
    if isinstance(kind, T.StringType):
        return pd.array(values, dtype="object")
    if isinstance(kind, T.DoubleType):
        return pa.array(values, pa.float64()).to_numpy(zero_copy_only=False)  # NaN for None
    whole = isinstance(kind, T.LongType)
    column = pa.array(values, pa.int64() if whole else pa.bool_())
    missing = column.is_null().to_numpy(zero_copy_only=False)
    filled = column.fill_null(0 if whole else False).to_numpy(zero_copy_only=False)
    return (pd.arrays.IntegerArray if whole else pd.arrays.BooleanArray)(filled.copy(), missing)


def _walk_account(rows: _Rows, own: Iterator[tuple], exact: bool) -> Iterator[pd.DataFrame]:
    """Add all ledger rows of one account to ``rows``, plus one 'admit' row per request.

    ``own`` has (account, kind, batch, order, amount, closed), lots first, both in processing order.
    Requests are taken from it one by one. Whenever many rows have gathered, they are handed back.
    """
    lot_orders, opening, closed_in, requests = [], [], [], iter(())
    for row in own:
        if row[1]:
            requests = chain([row], own)
            break
        lot_orders.append(row[3])
        opening.append(row[4])
        closed_in.append(row[5])
    current = list(opening)
    open_idx = [i for i, c in enumerate(closed_in) if not c]
    n_open = len(open_idx)
    front = 0
    spent = 0 if exact else 0.0

    if exact:
        prefix = []
        total = 0
        for i in open_idx:
            total += opening[i]
            prefix.append(total)
        suffix_max = [0] * n_open
        best = None
        for k in range(n_open - 1, -1, -1):
            best = prefix[k] if best is None or prefix[k] > best else best
            suffix_max[k] = best
        position = 0
    else:
        has_negative = any(opening[i] < 0 for i in open_idx)
        capacity = float(sum(opening[i] for i in open_idx))
        moved = capacity  # all money that entered the sums so far, which bounds their rounding errors
        steps = 2 * n_open

    for _, _, rows.batch, order, w, _ in requests:
        if len(rows) >= FRAME_ROWS:
            yield rows.taken()
        if front >= n_open:
            accepted = w <= 0
            rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=accepted)
            if accepted:
                spent += w
            else:
                rows.add(REFUSAL, order=order, amount=w,
                         text=None if exact else f"Withdraw {_num_text(w)} failed, insufficient balance")
            continue

        if exact:
            target = position + w
            if suffix_max[front] < target:
                rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=False)
                rows.add(REFUSAL, order=order, amount=w)
                continue
            owed = w
            k = front
            while prefix[k] < target:
                lot = open_idx[k]
                before = current[lot]
                owed -= before
                rows.add(PARTIAL, order=order, lot=lot_orders[lot], before=before, drawn=before, after=0,
                         owed=owed, amount=w)
                current[lot] = 0
                k += 1
            lot = open_idx[k]
            before = current[lot]
            after = before - owed
            rows.add(FINAL, order=order, lot=lot_orders[lot], before=before, drawn=owed, after=after, owed=0,
                     amount=w)
            current[lot] = after
            position = target
            front = k if after > 0 else k + 1
            rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=True)
            spent += w
            continue

        # Double mode: the literal walk, with a shortcut for refusals that no rounding could turn around.
        # Each addition or subtraction so far, and each one of this walk, errs by 2^-52 of the sums at most.
        if not has_negative and w > 0 and w - capacity > (steps + 2 * n_open + 2) * 2.0**-52 * (moved + w):
            rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=False)
            rows.add(REFUSAL, order=order, amount=w, text=f"Withdraw {_num_text(w)} failed, insufficient balance")
            continue
        owed = w
        legs = []
        k = front
        done = False
        while k < n_open:
            lot = open_idx[k]
            a = current[lot]
            if a >= owed:
                legs.append((FINAL, lot, a, owed, a - owed, 0.0))
                done = True
                break
            drawn = a
            owed = owed - a
            legs.append((PARTIAL, lot, a, drawn, 0.0, owed))
            k += 1
        if not done and owed > 0:
            rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=False)
            rows.add(REFUSAL, order=order, amount=w, text=f"Withdraw {_num_text(w)} failed, insufficient balance")
            continue
        for kind, lot, before, drawn, after, left in legs:
            if kind == FINAL:
                text = f"Withdraw {_num_text(w)} successful, {_num_text(drawn)} withdrawn"
            else:
                text = (f"Withdraw {_num_text(w)} partially successful, {_num_text(drawn)} withdrawn, "
                        f"{_num_text(left)} remaining")
            rows.add(kind, order=order, lot=lot_orders[lot], before=before, drawn=drawn, after=after, owed=left,
                     amount=w, text=text)
            capacity -= before - after
            steps += 2
            current[lot] = after
        moved += max(0.0, -w)
        if legs:
            # The walk stopped at a final leg on open lot k.
            front = k if legs[-1][4] > 0 else k + 1
        rows.add(ADMIT, order=order, amount=w, spent=spent, accepted=True)
        spent += w

    for i, lot_order in enumerate(lot_orders):
        if current[i] == opening[i]:
            rows.add(UNTOUCHED, lot=lot_order, before=opening[i], after=opening[i], amount=opening[i],
                     text=None if exact else "")


def _walk_stream(batches: Iterator[pd.DataFrame], exact: bool) -> Iterator[pd.DataFrame]:
    """Fold a partition's rows, sorted by (account, kind, batch, order), account by account.

    An account may continue over any number of batches; no more than one of them is held.
    """
    names = ["account_id", "kind", "batch", "order", "amount", "closed"]
    stream = (row for pdf in batches for row in zip(*(pdf[name].tolist() for name in names), strict=True))
    rows = _Rows(exact)
    for rows.account, own in groupby(stream, key=itemgetter(0)):
        yield from _walk_account(rows, own, exact)
    yield rows.taken()


def by_account(lots: DataFrame, requests: DataFrame, amount: str) -> DataFrame:
    """Lots (kind 0) and requests (kind 1) as one table, hash-partitioned by account."""
    rows = lots.select(
        "account_id",
        F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("batch"),
        F.col("balance_order").alias("order"),
        F.col("amount").cast(amount).alias("amount"),
        F.col("closed"),
    ).unionByName(
        requests.select(
            "account_id",
            F.lit(1).alias("kind"),
            F.col("batch").cast("long").alias("batch"),
            F.col("withdraw_order").alias("order"),
            F.col("amount").cast(amount).alias("amount"),
            F.lit(False).alias("closed"),
        )
    )
    return rows.repartition("account_id")


def sequential_walk(lots: DataFrame, requests: DataFrame, exact: bool = True) -> DataFrame:
    """Walk every account of the inputs, Spark-side.

    ``lots``: account_id, balance_order, amount, closed. ``requests``:
    account_id, withdraw_order, amount, batch (requests run in (batch,
    withdraw_order) order). Amounts are cents (bigint) when ``exact`` else
    doubles. Lots and requests are unioned, hash-partitioned by account and
    sorted inside each partition, then folded as one Arrow stream per task, so
    there is no per-account serialization cost. Returns ledger rows and 'admit'
    rows in :func:`walk_schema`.
    """
    rows = by_account(lots, requests, "long" if exact else "double")
    ordered = rows.sortWithinPartitions("account_id", "kind", "batch", "order")
    return ordered.mapInPandas(lambda it: _walk_stream(it, exact), walk_schema(exact))
