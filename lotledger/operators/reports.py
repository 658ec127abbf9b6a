"""Reports over one allocation run: per-request, per-lot, per-account and run-wide figures.

Each is a keyed aggregate or join over the run's admission, legs and closing
balances; none needs more than one row per key on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.messages import FINAL, PARTIAL, REFUSAL, UNTOUCHED
from lotledger.functions.money import cents_to_amount
from lotledger.functions.status import is_closed_text, lot_status, looks_closed
from lotledger.operators.running import order_block, running_sums
from lotledger.plans.batch import Allocation

KEY = "account_id"


def _amount(alloc: Allocation, c):
    return cents_to_amount(c) if alloc.exact else c


def account_capacity(alloc: Allocation) -> DataFrame:
    """Per clean account with a lot: open capacity, open and closed lot counts, regular flag."""
    lots = alloc.lots
    is_open = ~F.col("closed")
    return lots.groupBy(KEY).agg(
        _amount(alloc, F.coalesce(F.sum(F.when(is_open, F.col("amount_c"))), F.lit(0))).alias("capacity"),
        F.count(F.when(is_open, 1)).alias("open_lots"),
        F.count(F.when(~is_open, 1)).alias("closed_lots"),
        F.coalesce(F.min(F.when(is_open, F.col("amount_c") > 0)), F.lit(True)).alias("regular"),
    )


def withdrawal_funding(alloc: Allocation) -> DataFrame:
    """Each clean request with its account's open capacity (0.0 when none) and open lot count."""
    is_open = ~F.col("closed")
    per_account = alloc.lots.where(is_open).groupBy(KEY).agg(
        F.sum("amount_c").alias("_cap"), F.count(F.lit(1)).alias("open_lot_count")
    )
    return alloc.requests.join(per_account, KEY, "left").select(
        KEY,
        "withdraw_order",
        "withdraw_amount",
        _amount(alloc, F.coalesce(F.col("_cap"), F.lit(0))).alias("capacity"),
        F.coalesce(F.col("open_lot_count"), F.lit(0)).cast("long").alias("open_lot_count"),
    )


def admit_withdrawals(alloc: Allocation) -> DataFrame:
    adm = alloc.admission
    return adm.join(alloc.allocated[1].select(KEY, "withdraw_order", "withdraw_amount"), [KEY, "withdraw_order"]).select(
        KEY, "withdraw_order", "withdraw_amount", "accepted", _amount(alloc, F.col("spent_before")).alias("spent_before")
    )


def allocate_fifo(alloc: Allocation) -> DataFrame:
    return alloc.legs.select(
        KEY,
        "withdraw_order",
        "balance_order",
        _amount(alloc, F.col("before")).alias("before"),
        _amount(alloc, F.col("drawn")).alias("drawn"),
        _amount(alloc, F.col("after")).alias("after"),
        _amount(alloc, F.col("owed")).alias("owed"),
        "is_final",
    )


def running_positions(alloc: Allocation) -> DataFrame:
    """Intervals of open lots and accepted requests on each regular account's money line."""
    lots = alloc.lot_positions.select(
        KEY, F.lit("lot").alias("kind"), F.col("balance_order").alias("position"), "lo", "hi"
    )
    reqs = alloc.request_positions.where(F.col("accepted")).select(
        KEY, F.lit("request").alias("kind"), F.col("withdraw_order").alias("position"), "lo", "hi"
    )
    both = lots.unionByName(reqs)
    return both.select(KEY, "kind", "position", cents_to_amount(F.col("lo")).alias("lo"), cents_to_amount(F.col("hi")).alias("hi"))


def processing_order(alloc: Allocation) -> DataFrame:
    """1-based rank of each lot and request within its account, by ascending position."""
    width = alloc.tuning.order_block
    parts = []
    for kind, df, order in (("lot", alloc.lots, "balance_order"), ("request", alloc.requests, "withdraw_order")):
        ranked, _ = running_sums(
            df.select(KEY, F.col(order).alias("position")),
            KEY,
            ["position"],
            {"rank": F.lit(1).cast("long")},
            order_block(F.col("position"), width),
            levels=alloc.levels,
        )
        parts.append(ranked.select(KEY, F.lit(kind).alias("kind"), "position", "rank"))
    return parts[0].unionByName(parts[1])


def closing_balances(alloc: Allocation) -> DataFrame:
    return alloc.closing.select(
        KEY, "balance_order", "opening_balance", "closing_balance", "drawn_total", "leg_count", "status"
    )


def lot_status_report(alloc: Allocation) -> DataFrame:
    return alloc.closing.select(
        KEY, "balance_order", "closing_balance", lot_status(F.col("closing_raw")).alias("status")
    )


def account_statement(alloc: Allocation) -> DataFrame:
    closing = alloc.closing.join(alloc.allocated[0].select(KEY, "balance_order", "closed"), [KEY, "balance_order"])
    per_lot = closing.groupBy(KEY).agg(
        F.sum(F.when(~F.col("closed"), F.col("opening_raw"))).alias("_open_in"),
        F.sum(F.when(~is_closed_text(F.col("status")), F.col("closing_raw"))).alias("_open_out"),
    )
    adm = alloc.admission
    per_req = adm.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("refused"),
        F.sum("amount").alias("_requested"),
        F.sum(F.when(F.col("accepted"), F.col("amount"))).alias("_paid"),
        F.sum(F.when(~F.col("accepted"), F.col("amount"))).alias("_refused"),
    )
    zero = F.lit(0)
    return per_lot.join(per_req, KEY, "full").select(
        KEY,
        _amount(alloc, F.coalesce(F.col("_open_in"), zero)).alias("opening_open"),
        _amount(alloc, F.coalesce(F.col("_open_out"), zero)).alias("closing_open"),
        F.coalesce(F.col("requests"), zero).cast("long").alias("requests"),
        F.coalesce(F.col("accepted"), zero).cast("long").alias("accepted"),
        F.coalesce(F.col("refused"), zero).cast("long").alias("refused"),
        _amount(alloc, F.coalesce(F.col("_requested"), zero)).alias("requested"),
        _amount(alloc, F.coalesce(F.col("_paid"), zero)).alias("paid"),
        _amount(alloc, F.coalesce(F.col("_refused"), zero)).alias("refused_amount"),
    )


def accepted_after_refusal(alloc: Allocation) -> DataFrame:
    """Accepted requests with at least one refused request earlier in their account.

    A blocked running count of refusals (and running max of their orders) in
    withdraw_order, so a hot account is not one window task.
    """
    adm = alloc.admission.select(KEY, "withdraw_order", "accepted")
    refused = F.when(~F.col("accepted"), F.lit(1)).otherwise(F.lit(0)).cast("long")
    ranked, _ = running_sums(
        adm, KEY, ["withdraw_order"], {"_refusals": refused}, order_block(F.col("withdraw_order"), alloc.tuning.order_block),
        levels=alloc.levels,
    )
    hits = ranked.where(F.col("accepted") & (F.col("_refusals") > 0))
    # The last refused order before an accepted request: the nearest refusal below it.
    refusals = adm.where(~F.col("accepted")).select(KEY, F.col("withdraw_order").alias("_ro"))
    ranked_ref, _ = running_sums(
        refusals, KEY, ["_ro"], {"_n": F.lit(1).cast("long")}, order_block(F.col("_ro"), alloc.tuning.order_block),
        levels=alloc.levels,
    )
    nearest = hits.join(
        ranked_ref.select(KEY, F.col("_n").alias("_refusals"), F.col("_ro").alias("last_refused_order")),
        [KEY, "_refusals"],
    )
    return nearest.join(alloc.allocated[1].select(KEY, "withdraw_order", "withdraw_amount"), [KEY, "withdraw_order"]).select(
        KEY, "withdraw_order", "withdraw_amount", F.col("_refusals").alias("earlier_refusals"), "last_refused_order"
    )


def ledger_reconciliation(alloc: Allocation) -> DataFrame:
    lots = alloc.closing.groupBy(KEY).agg(
        F.sum("opening_raw").alias("_open"), F.sum("closing_raw").alias("_close")
    )
    legs = alloc.legs.groupBy(KEY).agg(F.sum("drawn").alias("_drawn"))
    adm = alloc.admission.groupBy(KEY).agg(F.sum(F.when(F.col("accepted"), F.col("amount"))).alias("_acc"))
    refused_legs = (
        alloc.legs.join(alloc.admission.where(~F.col("accepted")).select(KEY, "withdraw_order"), [KEY, "withdraw_order"])
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_rl"))
    )
    zero = F.lit(0)
    out = lots.join(legs, KEY, "full").join(adm, KEY, "full").join(refused_legs, KEY, "left")
    o, c, d, a = (F.coalesce(F.col(x), zero) for x in ("_open", "_close", "_drawn", "_acc"))
    if alloc.exact:
        balanced = (o == c + d) & (d == a)
    else:
        tol = F.lit(0.005)
        balanced = (F.abs(o - c - d) < tol) & (F.abs(d - a) < tol)
    return out.select(
        KEY,
        _amount(alloc, o).alias("opening_total"),
        _amount(alloc, c).alias("closing_total"),
        _amount(alloc, d).alias("drawn_total"),
        _amount(alloc, a).alias("accepted_total"),
        F.coalesce(F.col("_rl"), zero).cast("long").alias("refused_legs"),
        balanced.alias("balanced"),
    )


def lot_exhaustion(alloc: Allocation) -> DataFrame:
    per_lot = alloc.legs.groupBy(KEY, "balance_order").agg(
        F.max_by("after", "withdraw_order").alias("_last_after"),
        F.max("withdraw_order").alias("emptied_by"),
        F.min("withdraw_order").alias("first_drawn_by"),
        F.count(F.lit(1)).alias("leg_count"),
    )
    lots = alloc.allocated[0].where(~F.col("closed")).select(
        KEY, "balance_order", F.col("available_balance").alias("opening_balance")
    )
    return lots.join(per_lot.where(F.col("_last_after") == 0), [KEY, "balance_order"]).select(
        KEY, "balance_order", "opening_balance", "first_drawn_by", "emptied_by", "leg_count"
    )


def request_outcomes(alloc: Allocation) -> DataFrame:
    per_req = alloc.legs.groupBy(KEY, "withdraw_order").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.min("balance_order").alias("first_lot"),
        F.max("balance_order").alias("last_lot"),
        F.sum("drawn").alias("_drawn"),
    )
    reqs = alloc.allocated[1].select(KEY, "withdraw_order", "batch_id", "received_at", "withdraw_amount")
    return (
        reqs.join(alloc.admission.select(KEY, "withdraw_order", "accepted"), [KEY, "withdraw_order"])
        .join(per_req, [KEY, "withdraw_order"], "left")
        .select(
            KEY,
            "withdraw_order",
            "batch_id",
            "received_at",
            "withdraw_amount",
            "accepted",
            F.coalesce(F.col("_legs"), F.lit(0)).cast("long").alias("leg_count"),
            "first_lot",
            "last_lot",
            _amount(alloc, F.coalesce(F.col("_drawn"), F.lit(0))).alias("drawn_total"),
        )
    )


def refusal_shortfalls(alloc: Allocation) -> DataFrame:
    """Each refused request with the money its account had at that moment and what was missing.

    at_hand is the account's open capacity less what earlier accepted requests took. A credit that
    found no open lot reached none: every lot is closed from then on, so at_hand is 0 after it.
    """
    capacity = alloc.allocated[0].where(~F.col("closed")).groupBy(KEY).agg(F.sum("amount_c").alias("_capacity"))
    lost_credits = alloc.admission.where(F.col("accepted") & (F.col("amount") < 0)).join(
        alloc.legs.where(F.col("amount") < 0).select(KEY, "withdraw_order"), [KEY, "withdraw_order"], "left_anti"
    )
    emptied = lost_credits.groupBy(KEY).agg(F.min("withdraw_order").alias("_emptied"))
    left = F.coalesce(F.col("_capacity"), F.lit(0)) - F.col("spent_before")
    at_hand = F.when(F.col("withdraw_order") > F.col("_emptied"), F.lit(0)).otherwise(left)
    refused = alloc.admission.where(~F.col("accepted")).join(capacity, KEY, "left").join(emptied, KEY, "left")
    return refused.withColumn("_at_hand", at_hand.cast("long")).select(
        KEY,
        "withdraw_order",
        cents_to_amount(F.col("amount")).alias("withdraw_amount"),
        cents_to_amount(F.col("_at_hand")).alias("at_hand"),
        cents_to_amount(F.col("amount") - F.col("_at_hand")).alias("shortfall"),
    )


def accounts_without_open_lots(alloc: Allocation) -> DataFrame:
    per_account = alloc.lots.groupBy(KEY).agg(F.count(F.when(~F.col("closed"), 1)).alias("_open"))
    reqs = alloc.requests.join(per_account, KEY, "left")
    return reqs.where(F.coalesce(F.col("_open"), F.lit(0)) == 0).select(
        KEY,
        "withdraw_order",
        "withdraw_amount",
        F.col("_open").isNotNull().alias("has_lots"),
        (F.col("withdraw_amount") > 0).alias("refused"),
    )


def ledger_totals(alloc: Allocation) -> DataFrame:
    """One row of run-wide figures; every part is a global aggregate with map-side combine."""
    drawn_c = F.col("drawn") if alloc.exact else F.round(F.col("drawn") * 100)
    kinds = alloc.movements.groupBy().agg(
        F.count(F.when(F.col("row_kind") == FINAL, 1)).alias("final_legs"),
        F.count(F.when(F.col("row_kind") == PARTIAL, 1)).alias("partial_legs"),
        F.count(F.when(F.col("row_kind") == REFUSAL, 1)).alias("refusals"),
        F.count(F.when(F.col("row_kind") == UNTOUCHED, 1)).alias("untouched"),
        F.coalesce(F.sum(drawn_c), F.lit(0)).cast("long").alias("drawn_cents"),  # only legs draw money
    )
    accepted = alloc.admission.groupBy().agg(F.count(F.when(F.col("accepted"), 1)).alias("accepted"))
    closed = alloc.allocated[0].groupBy().agg(F.count(F.when(F.col("closed"), 1)).alias("lots_closed_on_input"))
    out = kinds.crossJoin(accepted).crossJoin(closed)
    return out.select(
        F.col("final_legs").cast("long"),
        F.col("partial_legs").cast("long"),
        F.col("refusals").cast("long"),
        F.col("untouched").cast("long"),
        (F.col("final_legs") + F.col("partial_legs") + F.col("refusals") + F.col("untouched")).cast("long").alias("ledger_rows"),
        F.col("accepted").cast("long"),
        F.col("lots_closed_on_input").cast("long"),
        "drawn_cents",
    )


def busiest_accounts_topk(requests: DataFrame, k: int = 20) -> DataFrame:
    """Accounts ranked by request rows (1 + number of accounts with strictly more), rank <= k, ties kept.

    The k-th largest count is found with a top-k (the only rows brought
    together); every account at or above it has rank <= k and every one below
    has rank > k. Ranks come from the few distinct counts among those.
    """
    counts = requests.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("request_rows"))
    top = counts.orderBy(F.col("request_rows").desc()).limit(k).agg(F.min("request_rows").alias("_cut"))
    candidates = counts.crossJoin(F.broadcast(top)).where(F.col("request_rows") >= F.col("_cut")).drop("_cut")
    levels = candidates.groupBy("request_rows").agg(F.count(F.lit(1)).alias("_n"))
    ranks = levels.select(
        "request_rows",
        (F.sum("_n").over(Window.orderBy(F.col("request_rows").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n") + 1).alias("rank"),
    )
    total = requests.where(F.col(KEY).isNotNull()).agg(F.count(F.lit(1)).alias("_total"))
    return (
        candidates.join(F.broadcast(ranks), "request_rows")
        .crossJoin(F.broadcast(total))
        .select(
            F.col(KEY).cast("long").alias(KEY),
            F.col("request_rows").cast("long"),
            F.col("rank").cast("long"),
            (F.col("request_rows") / F.col("_total")).alias("share"),
        )
    )


def status_text_profile(lots: DataFrame) -> DataFrame:
    """Every distinct status text (null included) with lot and account counts and closing flags."""
    return lots.groupBy("status").agg(
        F.count(F.lit(1)).alias("lots"),
        F.countDistinct(KEY).alias("accounts"),
    ).select(
        "status",
        F.col("lots").cast("long"),
        F.col("accounts").cast("long"),
        is_closed_text(F.col("status")).alias("closes"),
        looks_closed(F.col("status")).alias("looks_closed"),
    )


def closing_balances_upsert(raw_lots: DataFrame, alloc: Allocation) -> DataFrame:
    """balance_lots with each drawn lot's amount and status replaced by its closing values."""
    per_lot = alloc.legs.groupBy(KEY, "balance_order").agg(F.max_by("after", "withdraw_order").alias("_after"))
    lots = raw_lots.select(
        F.col(KEY).cast("long").alias(KEY),
        F.col("balance_order").cast("long").alias("balance_order"),
        F.col("available_balance").cast("double").alias("available_balance"),
        F.col("status").cast("string").alias("status"),
    )
    merged = lots.join(per_lot, [KEY, "balance_order"], "left")
    drawn = F.col("_after").isNotNull()
    return merged.select(
        KEY,
        "balance_order",
        F.when(drawn, _amount(alloc, F.col("_after"))).otherwise(F.col("available_balance")).alias("available_balance"),
        F.when(drawn, lot_status(F.col("_after"))).otherwise(F.col("status")).alias("status"),
    )


def arithmetic_drift_report(exact: Allocation, double: Allocation) -> DataFrame:
    """Rows whose outcome or text differs between exact cents and sequential doubles."""
    keys = ["row_kind", KEY, "withdraw_order", "balance_order"]
    a = exact.assembled.select(*keys, F.col("validation_result").alias("exact_result"), F.col("available_balance").alias("_ea"))
    b = double.assembled.select(
        *[F.col(k).alias(f"_d_{k}") for k in keys],
        F.col("validation_result").alias("double_result"),
        F.col("available_balance").alias("_da"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys]
    joined = a.join(b, cond[0] & cond[1] & cond[2] & cond[3], "full")
    differs = (
        F.col("row_kind").isNull()
        | F.col("_d_row_kind").isNull()
        | ~F.col("exact_result").eqNullSafe(F.col("double_result"))
        | ~F.col("_ea").eqNullSafe(F.col("_da"))
    )
    return joined.where(differs).select(
        *[F.coalesce(F.col(k), F.col(f"_d_{k}")).alias(k) for k in keys], "exact_result", "double_result"
    )


# SQL stating what these jobs return (DuckDB dialect, tables registered under their names); tests compare the jobs with it.
STATUS_TEXT_PROFILE_SQL = r"""
SELECT status, count(*) AS lots, count(DISTINCT account_id) AS accounts,
  coalesce(status = 'BALANCE WITHDREW', false) AS closes,
  coalesce(lower(trim(regexp_replace(status, '\s+', ' ', 'g'))) = 'balance withdrew'
           AND status <> 'BALANCE WITHDREW', false) AS looks_closed
FROM balance_lots GROUP BY status
"""

BUSIEST_ACCOUNTS_TOPK_SQL = """
WITH counts AS (
  SELECT account_id, count(*) AS request_rows FROM withdrawal_requests WHERE account_id IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT *, rank() OVER (ORDER BY request_rows DESC) AS rank FROM counts
)
SELECT account_id, request_rows, rank, request_rows / (SELECT sum(request_rows) FROM counts) AS share
FROM ranked WHERE rank <= 20
"""
