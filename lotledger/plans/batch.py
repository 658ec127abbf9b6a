"""One allocation run: balance lots and withdrawal requests in, the audit ledger out.

Accounts never interact, so every step is keyed by account. The run:

1. quarantines accounts that break an input rule (they are left out whole);
2. routes each clean account: those with few rows are checked and allocated in
   one pass, many at a time. Large ones go through the set-based admission and the
   money-line sweep, which spread one account over many tasks, unless they are
   *irregular* (an open lot or a request of zero or below): these and every
   account in double-precision mode go through the per-account walk;
3. unions legs, refusals and untouched lots into the ledger.

Intermediate results that several outputs read (admission, legs, the walk) are
written to the session's checkpoint folder, so the run survives lost
executors without recomputing from the start, and each is computed once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.messages import FINAL, PARTIAL, REFUSAL, UNTOUCHED, leg_message, refusal_message
from lotledger.functions.money import cents_to_amount, to_cents
from lotledger.functions.status import is_closed_text, lot_status
from lotledger.operators.admission import admission_profile, admit_regular
from lotledger.operators.allocation import allocate_legs, lot_positions, request_positions
from lotledger.operators.running import order_block
from lotledger.operators.conform import select_lots, select_requests
from lotledger.operators.sequential import ADMIT, sequential_walk
from lotledger.operators.small_accounts import QUARANTINED, allocate_small
from lotledger.operators.validation import account_summary, clean_rows, row_is_bad
from lotledger.session import materialize

KEY = "account_id"
REGULAR = "regular"
SPREAD = "NOT irregular"  # large accounts whose rows are spread over blocks
LEDGER_COLUMNS = ["account_id", "balance_order", "initial_balance", "available_balance", "status", "validation_result"]


def _below_lot() -> Column:
    return ~F.col("closed") & (F.col("available_balance") <= 0)


def _below_request() -> Column:
    return F.col("withdraw_amount") <= 0


@dataclass(frozen=True)
class Tuning:
    """Knobs for the set-based path; none changes a result.

    order_block: consecutive order values per block of a running total (bounds
      the rows one window task holds for one account). A regular account with no
      more lots and requests than that is allocated within one task.
    money_block: cents per block of the money-line sweep.
    upper_width: most blocks of one account that a single window over block
      totals may hold; past it the block totals are blocked again.
    fold_limit: most contested requests of one account left to the final fold;
      more admission rounds run until no account has more.
    """

    order_block: int = 1 << 14
    money_block: int = 1 << 24
    upper_width: int = 4096
    fold_limit: int = 4096


class Allocation:
    """Lazily built outputs of one run. All money columns named *_c are cents.

    ``exact=True`` (default) works in exact cents and quarantines amounts with
    more than two decimals. ``exact=False`` reproduces sequential IEEE double
    arithmetic and its number text, and accepts any finite amount.
    """

    def __init__(self, lots: DataFrame, requests: DataFrame, exact: bool = True, tuning: Tuning | None = None,
                 by_batch: bool = False, quarantine: DataFrame | None = None, keep: tuple[str, ...] = ()):
        """``by_batch`` runs requests in (batch_id, withdraw_order) order instead of
        withdraw_order; ``quarantine`` replaces the default account quarantine;
        ``keep`` names further request columns to carry (e.g. received_at)."""
        self.exact = exact
        self.tuning = tuning or Tuning()
        self.raw_lots = select_lots(lots)
        extra = tuple(dict.fromkeys((("batch_id",) if by_batch else ()) + tuple(keep)))
        self.raw_requests = select_requests(requests, keep=extra)
        self.by_batch = by_batch
        self._quarantine = quarantine

    def _seq_and_block(self):
        width = self.tuning.order_block
        if not self.by_batch:
            return F.col("withdraw_order"), order_block(F.col("withdraw_order"), width)
        span = 1 << 20
        inner = F.least(F.greatest(order_block(F.col("withdraw_order"), width), F.lit(0)), F.lit(span - 1))
        return F.struct("batch_id", "withdraw_order"), F.col("batch_id").cast("long") * F.lit(span) + inner

    # ---- inputs -------------------------------------------------------------------------------
    @cached_property
    def quarantine(self) -> DataFrame:
        if self._quarantine is not None:
            return self._quarantine
        return self._summary.where(F.col("quarantined")).select(
            KEY, "bad_lot_rows", "bad_request_rows", "repeated_lot_keys", "repeated_request_keys"
        )

    @cached_property
    def _summary(self) -> DataFrame:
        return account_summary(self.raw_lots, self.raw_requests, check_decimals=self.exact)

    @cached_property
    def lots(self) -> DataFrame:
        """Clean lots: account_id, balance_order, available_balance, status, amount_c, closed, large, irregular (for large accounts)."""
        return self._with_routes(self._inputs[0])

    @cached_property
    def requests(self) -> DataFrame:
        """Clean requests: account_id, withdraw_order, withdraw_amount, amount_c, large, irregular (for large accounts), plus extra columns."""
        return self._with_routes(self._inputs[1])

    @cached_property
    def _flagged(self) -> DataFrame:
        """The accounts to leave out and the large ones. All others need no row here, so that it stays small."""
        return materialize(
            self._summary.select(KEY, "quarantined", "irregular", "n_rows").where(F.col("quarantined") | (F.col("n_rows") > self.tuning.order_block))
        )

    @cached_property
    def _typed(self) -> tuple[DataFrame, DataFrame]:
        """Lots and requests of all non-null accounts, with amount_c and (lots) closed."""
        lots = self.raw_lots.where(F.col(KEY).isNotNull()).select(
            "*",
            (to_cents(F.col("available_balance")) if self.exact else F.lit(None).cast("long")).alias("amount_c"),
            is_closed_text(F.col("status")).alias("closed"),
        )
        reqs = self.raw_requests.withColumn(KEY, F.col(KEY).cast("long")).where(F.col(KEY).isNotNull())
        return lots, reqs.withColumn(
            "amount_c", to_cents(F.col("withdraw_amount")) if self.exact else F.lit(None).cast("long")
        )

    @cached_property
    def _inputs(self) -> tuple[DataFrame, DataFrame]:
        # Written once; every later step reads these two tables instead of re-deriving them from the sources.
        lots, reqs = self._typed
        left_out = self._flagged.where("quarantined") if self._quarantine is None else self._quarantine
        return materialize(clean_rows(lots, left_out)), materialize(clean_rows(reqs, left_out))

    @property
    def _one_pass(self) -> bool:
        """Whether small accounts are checked where they are allocated, so that no step before has to bring their rows together."""
        return self.exact and self._quarantine is None and not self.by_batch

    @cached_property
    def _large_checked(self) -> DataFrame:
        """account_id, quarantined and irregular of each account with more rows than one task should hold."""
        lots, reqs = self.raw_lots, self.raw_requests
        counted = lots.select(KEY).unionByName(reqs.select(KEY)).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        # At most one large account for each order_block rows of input.
        large = F.broadcast(materialize(counted.where(F.col("n_rows") > self.tuning.order_block).select(KEY)))
        summary = account_summary(lots.join(large, KEY, "left_semi"), reqs.join(large, KEY, "left_semi"))
        return materialize(summary.select(KEY, "quarantined", "irregular"))

    @cached_property
    def _large_rows(self) -> tuple[DataFrame, DataFrame]:
        """Clean lots and requests of large accounts, with irregular."""
        if not self._one_pass:
            return self.lots.where("large"), self.requests.where("large")
        clean = F.broadcast(self._large_checked.where("NOT quarantined").select(KEY, "irregular"))
        lots, reqs = self._typed
        return materialize(lots.join(clean, KEY)), materialize(reqs.join(clean, KEY))

    @cached_property
    def left_out(self) -> DataFrame:
        """account_id of the quarantined accounts, as the allocation has found them; :attr:`quarantine` counts their faults."""
        if not self._one_pass:
            return self.quarantine.select(KEY)
        small = self._walk.where(F.col("row_kind") == QUARANTINED).select(KEY)
        return materialize(small.unionByName(self._large_checked.where("quarantined").select(KEY)))

    @cached_property
    def allocated(self) -> tuple[DataFrame, DataFrame]:
        """Clean lots and requests, as :attr:`lots` and :attr:`requests` have them, for reports that also read the allocation.

        The allocation has found the accounts to leave out by then, so they are not looked for again.
        """
        if not self._one_pass:
            return self.lots, self.requests
        lots, reqs = self._typed
        return clean_rows(lots, self.left_out), clean_rows(reqs, self.left_out)

    @cached_property
    def _large(self) -> DataFrame:
        """Accounts with more rows than one task should hold, and whether they are irregular."""
        width = self.tuning.order_block
        if self._one_pass:
            return self._large_checked.where(~F.col("quarantined")).select(KEY, "irregular")
        if self._quarantine is None:
            return self._flagged.where(~F.col("quarantined")).select(KEY, "irregular")
        lots, reqs = self._inputs
        below = lots.select(KEY, _below_lot().alias("_below")).unionByName(reqs.select(KEY, _below_request().alias("_below")))
        counted = below.groupBy(KEY).agg(F.coalesce(F.max("_below"), F.lit(False)).alias("irregular"), F.count(F.lit(1)).alias("n_rows"))
        return materialize(counted.where(F.col("n_rows") > width).select(KEY, "irregular"))

    def _with_routes(self, rows: DataFrame) -> DataFrame:
        if not self.exact:  # every account takes the walk
            return rows.withColumn("large", F.lit(False)).withColumn("irregular", F.lit(True))
        # At most one large account for each order_block rows of input.
        large = F.broadcast(self._large.withColumn("large", F.lit(True)))
        return rows.join(large, KEY, "left").withColumn("large", F.coalesce("large", F.lit(False)))

    @cached_property
    def irregular_accounts(self) -> DataFrame:
        """account_id of each account with an open lot or a request of zero or below, quarantined or not; in double mode, of all."""
        lots, reqs = self._typed if self._one_pass else self._inputs
        if self.exact:
            lots, reqs = lots.where(_below_lot()), reqs.where(_below_request())
        return lots.select(KEY).unionByName(reqs.select(KEY)).distinct()

    def _of(self, which: str) -> tuple[DataFrame, DataFrame]:
        """Lots and requests of all regular accounts, or of the large ones among them."""
        if which == SPREAD:
            lots, reqs = self._large_rows
            return lots.where(SPREAD), reqs.where(SPREAD)
        return tuple(rows.join(self.irregular_accounts, KEY, "left_anti") for rows in (self.lots, self.requests))

    @cached_property
    def _any_spread(self) -> bool:
        """Whether some account is spread over blocks; without one, the set-based steps have nothing to do."""
        return self.exact and not self._large.where("NOT irregular").isEmpty()

    # ---- the two paths ------------------------------------------------------------------------
    @cached_property
    def _walk(self) -> DataFrame:
        if self.exact:
            amount_l, amount_r = F.col("amount_c"), F.col("amount_c")
        else:
            amount_l, amount_r = F.col("available_balance"), F.col("withdraw_amount")
        batch = F.col("batch_id").cast("long") if self.by_batch else F.lit(0).cast("long")

        def rows(lots: DataFrame, reqs: DataFrame) -> tuple[DataFrame, DataFrame]:
            return (
                lots.select(KEY, "balance_order", amount_l.alias("amount"), "closed"),
                reqs.select(KEY, "withdraw_order", amount_r.alias("amount"), batch.alias("batch")),
            )

        if not self.exact:
            return materialize(sequential_walk(*rows(self.lots, self.requests), exact=False))
        if self._one_pass:
            large = F.broadcast(self._large_checked.select(KEY))
            lots, reqs = (r.join(large, KEY, "left_anti") for r in self._typed)
            # Rows that break a rule lose their amount, which is how the allocation knows them.
            lots = lots.withColumn("amount_c", F.when(~row_is_bad("balance_order", "available_balance"), F.col("amount_c")))
            reqs = reqs.withColumn("amount_c", F.when(~row_is_bad("withdraw_order", "withdraw_amount"), F.col("amount_c")))
            walked = allocate_small(*rows(lots, reqs), check=True)
        else:
            walked = allocate_small(*rows(self.lots.where("NOT large"), self.requests.where("NOT large")))
        if not self._large.where("irregular").isEmpty():
            walked = walked.unionByName(sequential_walk(*rows(*(r.where("irregular") for r in self._large_rows))))
        return materialize(walked)

    def _undecided(self, which: str) -> tuple[DataFrame, DataFrame]:
        """Requests of some regular accounts in processing order, and the capacity of each account."""
        lots, reqs = self._of(which)
        reqs = reqs.select(
            KEY, "withdraw_order", self._seq_and_block()[0].alias("seq"), F.col("amount_c").alias("cents"),
            *(["batch_id"] if self.by_batch else []),
        )
        capacity = (
            lots.where(~F.col("closed"))
            .groupBy(KEY)
            .agg(F.sum("amount_c").alias("capacity"))
        )
        return reqs, capacity

    def admission_profile(self) -> DataFrame:
        """Per regular account with requests and admission round: requests, open lots, blocks of requests, and requests still contested."""
        reqs, capacity = self._undecided(REGULAR)
        per_account = reqs.groupBy(KEY).agg(F.count(F.lit(1)).alias("request_rows"))
        blocks = reqs.select(KEY, self._block_of_seq().alias("block")).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("blocks"))
        lots = self._of(REGULAR)[0].where(~F.col("closed")).groupBy(KEY).agg(F.count(F.lit(1)).alias("lot_rows"))
        rounds = admission_profile(reqs, capacity, self._block_of_seq(), self.levels)
        return rounds.join(per_account, KEY).join(blocks, KEY).join(lots, KEY, "left").select(
            KEY, "round", "request_rows", F.coalesce("lot_rows", F.lit(0)).cast("long").alias("lot_rows"), "blocks", "contested"
        )

    def _admitted(self, which: str) -> DataFrame:
        admitted = admit_regular(*self._undecided(which), block=self._block_of_seq(), levels=self.levels, fold_limit=self.tuning.fold_limit)
        return materialize(request_positions(admitted, self._block_of_seq(), self.levels))

    @cached_property
    def _spread_admission(self) -> DataFrame:
        return self._admitted(SPREAD)

    @cached_property
    def levels(self) -> int:
        """Levels of block totals the running totals need: 1 unless some account may have
        more than ``upper_width`` blocks in one of them (then 2, which covers any size).

        Blocks per account are at most its rows and at most its order span (or money)
        over the block width; one small aggregate over the written inputs bounds them. Accounts
        that are not large fit in one task anyway.
        """
        t = self.tuning
        lots, reqs = self._large_rows
        lots = lots.groupBy(KEY).agg(
            F.least(
                F.count(F.lit(1)),
                (F.max("balance_order") - F.min("balance_order")) / F.lit(t.order_block) + 1,
            ).alias("lot_blocks"),
            (F.coalesce(F.sum(F.when(~F.col("closed") & (F.col("amount_c") > 0), F.col("amount_c"))), F.lit(0))
             / F.lit(t.money_block) + 1).alias("money_blocks"),
        ).agg(F.max("lot_blocks").alias("lot_blocks"), F.max("money_blocks").alias("money_blocks"))
        span = (F.max("withdraw_order") - F.min("withdraw_order")) / F.lit(t.order_block) + 1
        reqs = reqs.groupBy(KEY).agg(
            (F.count(F.lit(1)) if self.by_batch else F.least(F.count(F.lit(1)), span)).alias("req_blocks")
        ).agg(F.max("req_blocks").alias("req_blocks"))
        row = lots.crossJoin(reqs).first()
        worst = max(float(v or 0) for v in row)
        return 1 if worst <= t.upper_width else 2

    def _block_of_seq(self):
        width = self.tuning.order_block
        if not self.by_batch:
            return order_block(F.col("seq"), width)
        span = 1 << 20
        inner = F.least(F.greatest(order_block(F.col("seq.withdraw_order"), width), F.lit(0)), F.lit(span - 1))
        return F.col("seq.batch_id").cast("long") * F.lit(span) + inner

    @cached_property
    def lot_positions(self) -> DataFrame:
        """Open lots of regular accounts on the money line: balance_order, cents, lot_rank, lo, hi."""
        return self._placed_lots(REGULAR)

    def _placed_lots(self, which: str) -> DataFrame:
        open_lots = self._of(which)[0].where(~F.col("closed")).select(KEY, "balance_order", F.col("amount_c").alias("cents"))
        return lot_positions(open_lots, self.tuning.order_block, self.levels)

    @cached_property
    def request_positions(self) -> DataFrame:
        """Requests of regular accounts: accepted, spent_before and, if accepted, req_rank, lo, hi."""
        return self._admitted(REGULAR)

    @cached_property
    def _spread_legs(self) -> DataFrame:
        return materialize(
            allocate_legs(self._placed_lots(SPREAD), self._spread_admission, self.tuning.money_block, self.levels)
        )

    # ---- outputs (cents in exact mode, doubles in double mode) ------------------------------
    @cached_property
    def admission(self) -> DataFrame:
        """account_id, withdraw_order, amount, accepted, spent_before, batch (as for legs)."""
        walk = self._walk.where(F.col("row_kind") == ADMIT).select(
            KEY, "withdraw_order", "amount", "accepted", "spent_before", "batch"
        )
        if not self._any_spread:
            return walk
        batch = F.col("seq.batch_id").cast("long") if self.by_batch else F.lit(0).cast("long")
        reg = self._spread_admission.select(
            KEY, "withdraw_order", F.col("cents").alias("amount"), "accepted", "spent_before", batch.alias("batch")
        )
        return reg.unionByName(walk)

    @cached_property
    def legs(self) -> DataFrame:
        """account_id, withdraw_order, balance_order, before, drawn, after, owed, is_final, amount, batch.

        ``batch`` is the request's batch_id when requests run in arrival batches, else 0;
        (batch, withdraw_order) is the processing order of the legs on a lot.
        """
        cols = [KEY, "withdraw_order", "balance_order", "before", "drawn", "after", "owed", "is_final", "amount", "batch"]
        walk = self._walk.where(F.col("row_kind").isin(FINAL, PARTIAL)).withColumn(
            "is_final", F.col("row_kind") == FINAL
        )
        if not self.exact:
            return walk.select(*cols, "validation_result")
        if not self._any_spread:
            return walk.select(*cols)
        batch = F.col("seq.batch_id").cast("long") if self.by_batch else F.lit(0).cast("long")
        regular = self._spread_legs.withColumn("batch", batch)
        return regular.select(*cols).unionByName(walk.select(*cols))

    @cached_property
    def refusals(self) -> DataFrame:
        """account_id, withdraw_order, amount, batch (as for legs)."""
        if not self.exact:
            return self._walk.where(F.col("row_kind") == REFUSAL).select(
                KEY, "withdraw_order", "amount", "batch", "validation_result"
            )
        return self.admission.where(~F.col("accepted")).select(KEY, "withdraw_order", "amount", "batch")

    @cached_property
    def untouched(self) -> DataFrame:
        """account_id, balance_order, amount: lots whose closing amount equals the opening one."""
        walk = self._walk.where(F.col("row_kind") == UNTOUCHED).select(KEY, "balance_order", "amount")
        if not self._any_spread:
            return walk
        # In a regular account every leg moves its lot, so untouched means no leg.
        reg = (
            self._of(SPREAD)[0].join(self._spread_legs.select(KEY, "balance_order").distinct(), [KEY, "balance_order"], "left_anti")
            .select(KEY, "balance_order", F.col("amount_c").alias("amount"))
        )
        return reg.unionByName(walk)

    # ---- ledger -------------------------------------------------------------------------------
    def _money(self, c):
        return cents_to_amount(c) if self.exact else c

    @cached_property
    def movements(self) -> DataFrame:
        """The ledger rows in plain numbers: row_kind, account_id, withdraw_order, balance_order, before, after, drawn, owed, amount, batch.

        Double mode adds validation_result, as its texts show each step's rounding. There is no batch for untouched lots.
        """
        number, none = "bigint" if self.exact else "double", F.lit(None)
        text = [] if self.exact else ["validation_result"]
        legs = self.legs.select(
            F.when(F.col("is_final"), F.lit(FINAL)).otherwise(F.lit(PARTIAL)).alias("row_kind"),
            KEY, "withdraw_order", "balance_order", "before", "after", "drawn", "owed", "amount", "batch", *text,
        )
        refusals = self.refusals.select(
            F.lit(REFUSAL).alias("row_kind"), KEY, "withdraw_order", none.cast("long").alias("balance_order"),
            *(none.cast(number).alias(c) for c in ("before", "after", "drawn", "owed")), "amount", "batch", *text,
        )
        untouched = self.untouched.select(
            F.lit(UNTOUCHED).alias("row_kind"), KEY, none.cast("long").alias("withdraw_order"), "balance_order",
            F.col("amount").alias("before"), F.col("amount").alias("after"),
            *(none.cast(number).alias(c) for c in ("drawn", "owed")), "amount", none.cast("long").alias("batch"),
            *(F.lit("").alias(c) for c in text),
        )
        return legs.unionByName(refusals).unionByName(untouched)

    def worded(self, movements: DataFrame, *more: str) -> DataFrame:
        """Ledger rows with row_kind, withdraw_order, drawn and owed kept, from :attr:`movements`, plus any of its ``more`` columns."""
        kind = F.col("row_kind")
        text = (
            F.when(kind == UNTOUCHED, F.lit("")).when(kind == REFUSAL, refusal_message(F.col("amount")))
            .otherwise(leg_message(kind == FINAL, F.col("amount"), F.col("drawn"), F.col("owed")))
            if self.exact
            else F.col("validation_result")
        )
        return movements.select(
            "row_kind",
            KEY,
            "withdraw_order",
            "balance_order",
            self._money(F.col("before")).alias("initial_balance"),
            self._money(F.col("after")).alias("available_balance"),
            self._money(F.col("drawn")).alias("drawn"),
            self._money(F.col("owed")).alias("owed"),
            F.when(kind != REFUSAL, lot_status(F.col("after"))).alias("status"),
            text.alias("validation_result"),
            *more,
        )

    @cached_property
    def assembled(self) -> DataFrame:
        """The ledger rows with row_kind, withdraw_order, drawn, owed and batch kept (no batch for untouched lots)."""
        return self.worded(self.movements, "batch")

    def ledger(self) -> DataFrame:
        """The six-column audit ledger (a bag: identical refusal rows all stay)."""
        return self.assembled.select(*LEDGER_COLUMNS)

    # ---- per-lot results ----------------------------------------------------------------------
    @cached_property
    def closing(self) -> DataFrame:
        """Per clean lot: opening, closing, drawn_total, leg_count, status (money in output units)."""
        per_lot = self.legs.groupBy(KEY, "balance_order").agg(
            F.max_by("after", F.struct("batch", "withdraw_order")).alias("closing_raw"),
            F.count(F.lit(1)).alias("leg_count"),
        )
        opening = F.col("amount_c") if self.exact else F.col("available_balance")
        lots = self.allocated[0].select(KEY, "balance_order", "status", opening.alias("opening_raw"))
        joined = lots.join(per_lot, [KEY, "balance_order"], "left")
        closing_raw = F.coalesce(F.col("closing_raw"), F.col("opening_raw"))
        return joined.select(
            KEY,
            "balance_order",
            self._money(F.col("opening_raw")).alias("opening_balance"),
            self._money(closing_raw).alias("closing_balance"),
            self._money(F.col("opening_raw") - closing_raw).alias("drawn_total"),
            F.coalesce(F.col("leg_count"), F.lit(0)).cast("long").alias("leg_count"),
            F.when(F.col("leg_count").isNotNull(), lot_status(closing_raw)).otherwise(F.col("status")).alias("status"),
            F.col("opening_raw"),
            closing_raw.alias("closing_raw"),
        )


def ordered(df: DataFrame, keys: list, seq: str = "seq") -> DataFrame:
    """Number rows 1.. in the order of ``keys`` (which must be unique) without a single-task window.

    A distributed sort (range partitioning) followed by per-partition counts:
    each row's position is its partition's offset plus its index inside the
    partition. Only one row per partition is combined on one task.
    """
    sorted_df = (
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_off"),
    )
    # One row per partition: a size bound that holds at any scale.
    out = sorted_df.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn(seq, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")


def audit_ordered(rows: DataFrame, worded: Callable[..., DataFrame] | None = None) -> DataFrame:
    """The ledger with ``seq``: legs and refusals by (account, request, lot), then untouched lots by (account, lot).

    ``rows`` are an allocation's assembled ledger, or its movements with its ``worded``: numbers take less
    room than texts while they are sorted and written.
    """
    keys = [
        (F.col("row_kind") == UNTOUCHED).asc(),
        F.col("account_id").asc(),
        F.col("withdraw_order").asc_nulls_first(),
        F.col("balance_order").asc_nulls_first(),
    ]
    sorted_rows = ordered(rows, keys)
    return (worded(sorted_rows, "seq") if worded else sorted_rows).select("seq", *LEDGER_COLUMNS)
