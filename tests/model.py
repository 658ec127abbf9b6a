"""A brute-force model of the allocation rules, for tests only.

It walks each account literally: requests in order, lots re-scanned from the
start every time, legs buffered and dropped on refusal. Slow on purpose and
written without the shortcuts the engine uses, so the two can be compared.
"""

from __future__ import annotations

from collections import defaultdict

CLOSED = "BALANCE WITHDREW"


def money_text_cents(c: int) -> str:
    sign = "-" if c < 0 else ""
    m = abs(c)
    frac = m % 100
    frac_text = str(frac // 10) if frac % 10 == 0 else f"{frac:02d}"
    return f"{sign}{m // 100}.{frac_text}"


def status_of(x) -> str:
    return "AVAILABLE" if x > 0 else CLOSED


def walk(lots, requests, text=money_text_cents, to_out=lambda c: c / 100.0):
    """lots: (account, balance_order, amount, status); requests: (account, withdraw_order, amount).

    Amounts are ints (cents) or floats. Returns assembled rows
    (row_kind, account, withdraw_order, balance_order, initial, available, status, text).
    """
    by_acct_lots = defaultdict(list)
    for a, b, amt, st in lots:
        by_acct_lots[a].append([b, amt, st, amt])  # order, current, status, opening
    by_acct_reqs = defaultdict(list)
    for a, w, amt in requests:
        by_acct_reqs[a].append((w, amt))
    out = []
    for acct in sorted(set(by_acct_lots) | set(by_acct_reqs)):
        lots_a = sorted(by_acct_lots.get(acct, []), key=lambda r: r[0])
        for order, w in sorted(by_acct_reqs.get(acct, [])):
            owed = w
            changes = []
            ok = False
            for lot in lots_a:
                if lot[2] == CLOSED:
                    continue
                a = lot[1]
                if a >= owed:
                    changes.append((lot, a, a - owed, "final", owed, 0))
                    ok = True
                    break
                owed = owed - a
                changes.append((lot, a, 0 * a, "partial", a, owed))
            if not ok and owed > 0:
                out.append(("refusal", acct, order, None, None, None, None,
                            f"Withdraw {text(w)} failed, insufficient balance"))
                continue
            for lot, before, after, kind, drawn, left in changes:
                lot[1] = after
                lot[2] = status_of(after)
                if kind == "final":
                    msg = f"Withdraw {text(w)} successful, {text(drawn)} withdrawn"
                else:
                    msg = f"Withdraw {text(w)} partially successful, {text(drawn)} withdrawn, {text(left)} remaining"
                out.append((kind, acct, order, lot[0], to_out(before), to_out(after), status_of(after), msg))
        for b, cur, st, opening in lots_a:
            if cur == opening:
                out.append(("untouched", acct, None, b, to_out(opening), to_out(opening), status_of(opening), ""))
    return out
