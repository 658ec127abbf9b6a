"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``balance_lots.parquet``, ``withdrawal_requests.parquet``
and ``upload_lines.parquet``. Each job builds its own allocation run, so jobs
are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import conform, reports, validation
from lotledger.plans import arrival, balance_table, csv_job, daily_changes, intake
from lotledger.plans.batch import LEDGER_COLUMNS, Allocation, audit_ordered
from lotledger.plans.incremental import IncrementalLedger
from lotledger.operators.running import running_min_before
from lotledger.session import materialize
from lotledger.sources import uploads
from lotledger.sources.tables import UPLOADS, read_lots, read_requests, read_table, scratch_folder, write_ledger


def _run(spark: SparkSession, tables_dir: str, exact: bool = True, keep: tuple[str, ...] = ()) -> Allocation:
    return Allocation(read_lots(spark, tables_dir), read_requests(spark, tables_dir), exact=exact, keep=keep)


# ---- input rules -----------------------------------------------------------------------------
def account_quarantine(spark, tables_dir) -> DataFrame:
    """Accounts left out of every ledger job, with their faults counted."""
    return _run(spark, tables_dir).quarantine


def validate_balance_lots(spark, tables_dir) -> DataFrame:
    return validation.validate_balance_lots(conform.select_lots(read_lots(spark, tables_dir)))


def validate_withdrawal_requests(spark, tables_dir) -> DataFrame:
    return validation.validate_withdrawal_requests(conform.select_requests(read_requests(spark, tables_dir)))


def conform_balances(spark, tables_dir) -> DataFrame:
    run = _run(spark, tables_dir)
    return conform.conform_balances(run.raw_lots, run.quarantine)


def conform_withdrawals(spark, tables_dir) -> DataFrame:
    run = _run(spark, tables_dir)
    return conform.conform_withdrawals(run.raw_requests, run.quarantine)


def open_lots(spark, tables_dir) -> DataFrame:
    run = _run(spark, tables_dir)
    return conform.open_lots(conform.conform_balances(run.raw_lots, run.quarantine))


# ---- the ledger --------------------------------------------------------------------------------
def withdrawal_ledger(spark, tables_dir) -> DataFrame:
    """The audit ledger, written as a Parquet table and returned from it."""
    ledger = _run(spark, tables_dir).ledger()
    return write_ledger(ledger, scratch_folder(spark, "withdrawal_ledger"))


def withdrawal_ledger_double(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir, exact=False).ledger()


def write_ledger_roundtrip(spark, tables_dir) -> DataFrame:
    return write_ledger(_run(spark, tables_dir).ledger(), scratch_folder(spark, "ledger"))


def assemble_ledger(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).assembled.select(
        "row_kind", "account_id", "withdraw_order", "balance_order", "initial_balance", "available_balance",
        "drawn", "owed", "status", "validation_result",
    )


def outcome_messages(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).assembled.select(
        "row_kind", "account_id", "withdraw_order", "balance_order", "status", "validation_result"
    )


def ordered_ledger(spark, tables_dir) -> DataFrame:
    run = _run(spark, tables_dir)
    return audit_ordered(run.movements.drop("batch"), run.worded)


def leg_rows(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).assembled.where(F.col("row_kind").isin("final", "partial")).select(
        "account_id", "withdraw_order", "balance_order", "initial_balance", "available_balance", "status",
        "validation_result",
    )


def refused_withdrawals(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).assembled.where(F.col("row_kind") == "refusal").select(
        "account_id", "withdraw_order", "balance_order", "initial_balance", "available_balance", "status",
        "validation_result",
    )


def untouched_lots(spark, tables_dir) -> DataFrame:
    return _run(spark, tables_dir).assembled.where(F.col("row_kind") == "untouched").select(*LEDGER_COLUMNS)


def allocate_sequential(spark, tables_dir) -> DataFrame:
    """Ledger rows of irregular accounts, all produced by the per-account walk."""
    run = _run(spark, tables_dir)
    return run.assembled.join(run.irregular_accounts, "account_id", "left_semi").select(*LEDGER_COLUMNS)


# ---- operator views ------------------------------------------------------------------------------
def account_capacity(spark, tables_dir) -> DataFrame:
    return reports.account_capacity(_run(spark, tables_dir))


def withdrawal_funding(spark, tables_dir) -> DataFrame:
    return reports.withdrawal_funding(_run(spark, tables_dir))


def admit_withdrawals(spark, tables_dir) -> DataFrame:
    return reports.admit_withdrawals(_run(spark, tables_dir))


def allocate_fifo(spark, tables_dir) -> DataFrame:
    return reports.allocate_fifo(_run(spark, tables_dir))


def running_positions(spark, tables_dir) -> DataFrame:
    return reports.running_positions(_run(spark, tables_dir))


def processing_order(spark, tables_dir) -> DataFrame:
    return reports.processing_order(_run(spark, tables_dir))


def closing_balances(spark, tables_dir) -> DataFrame:
    return reports.closing_balances(_run(spark, tables_dir))


def lot_status(spark, tables_dir) -> DataFrame:
    return reports.lot_status_report(_run(spark, tables_dir))


def closing_balances_upsert(spark, tables_dir) -> DataFrame:
    """The balance table after merging one run's closing balances (written as a new table version)."""
    folder = scratch_folder(spark, "balance_table")
    return balance_table.merge_run(read_lots(spark, tables_dir), read_requests(spark, tables_dir), folder, "run-1")


def hot_account_profile(spark, tables_dir) -> DataFrame:
    """How admission splits and settles each regular account's requests, round by round."""
    return _run(spark, tables_dir).admission_profile()


# ---- reports -------------------------------------------------------------------------------------
def account_statement(spark, tables_dir) -> DataFrame:
    return reports.account_statement(_run(spark, tables_dir))


def accepted_after_refusal(spark, tables_dir) -> DataFrame:
    return reports.accepted_after_refusal(_run(spark, tables_dir))


def ledger_reconciliation(spark, tables_dir) -> DataFrame:
    return reports.ledger_reconciliation(_run(spark, tables_dir))


def lot_exhaustion(spark, tables_dir) -> DataFrame:
    return reports.lot_exhaustion(_run(spark, tables_dir))


def refusal_shortfalls(spark, tables_dir) -> DataFrame:
    return reports.refusal_shortfalls(_run(spark, tables_dir))


def request_outcomes(spark, tables_dir) -> DataFrame:
    return reports.request_outcomes(_run(spark, tables_dir, keep=("batch_id", "received_at")))


def accounts_without_open_lots(spark, tables_dir) -> DataFrame:
    return reports.accounts_without_open_lots(_run(spark, tables_dir))


def ledger_totals(spark, tables_dir) -> DataFrame:
    return reports.ledger_totals(_run(spark, tables_dir))


def busiest_accounts_topk(spark, tables_dir) -> DataFrame:
    return reports.busiest_accounts_topk(read_requests(spark, tables_dir))


def status_text_profile(spark, tables_dir) -> DataFrame:
    return reports.status_text_profile(conform.select_lots(read_lots(spark, tables_dir)))


def arithmetic_drift_report(spark, tables_dir) -> DataFrame:
    exact = _run(spark, tables_dir)
    double = Allocation(
        read_lots(spark, tables_dir), read_requests(spark, tables_dir), exact=False, quarantine=exact.left_out
    )
    return reports.arithmetic_drift_report(exact, double)


# ---- arrival order: intake, batches, restart -----------------------------------------------------
# Results do not depend on how many batches one commit covers; a larger value
# means fewer commits (and fewer allocation passes) for a long history.
BATCHES_PER_COMMIT = 240


def _lot_quarantine(spark, tables_dir) -> DataFrame:
    return validation.account_quarantine(conform.select_lots(read_lots(spark, tables_dir)), None)


def rejected_requests(spark, tables_dir) -> DataFrame:
    return intake.rejected_requests(read_requests(spark, tables_dir), _lot_quarantine(spark, tables_dir))


def request_intake_merge(spark, tables_dir, groups: int = 4) -> DataFrame:
    """Upsert the request batches into the request table group by group, first arrival winning."""
    requests = intake.typed_requests(read_requests(spark, tables_dir))
    first, top = requests.agg(F.min("batch_id"), F.max("batch_id")).first()
    state = spark.createDataFrame([], requests.schema)
    if top is not None:
        step = (top - first) // groups + 1
        for lo in range(first, top + 1, step):
            batch = requests.where(F.col("batch_id").between(lo, lo + step - 1))
            state = materialize(intake.merge_batch(state, batch))
    return intake.accepted_from_state(state, _lot_quarantine(spark, tables_dir))


def _incremental(spark, tables_dir) -> IncrementalLedger:
    job = IncrementalLedger(
        spark, read_lots(spark, tables_dir), read_requests(spark, tables_dir),
        scratch_folder(spark, "incremental"), batches_per_commit=BATCHES_PER_COMMIT,
    )
    job.run()
    return job


def withdrawal_ledger_incremental(spark, tables_dir) -> DataFrame:
    return _incremental(spark, tables_dir).ledger()


def batch_rollback(spark, tables_dir, batch_id: int = 360) -> DataFrame:
    """The batch job's ledger after one batch, sent in error, has been backed out again."""
    job = _incremental(spark, tables_dir)
    job.leave_out(batch_id)
    return job.ledger()


def balance_history(spark, tables_dir) -> DataFrame:
    return _incremental(spark, tables_dir).history()


def refusals_by_batch(spark, tables_dir) -> DataFrame:
    """Per intake batch: rows received and rejected, requests processed and refused, money refused and paid."""
    job = _incremental(spark, tables_dir)
    intake_counts = job.classified.groupBy("batch_id").agg(
        F.sum("copies").alias("received"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("copies"))), F.lit(0)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("processed"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.round(F.col("withdraw_amount") * 100))), F.lit(0)).alias("_all_c"),
    )
    refusals = job.ledger().where(F.col("validation_result").endswith("failed, insufficient balance"))
    refused = refusals.join(job.processed.select("account_id", "withdraw_order", "withdraw_amount"), ["account_id", "withdraw_order"])
    refused_counts = refused.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("refused"), F.sum(F.round(F.col("withdraw_amount") * 100)).alias("_ref_c")
    )
    out = intake_counts.join(refused_counts, "batch_id", "left")
    ref_c = F.coalesce(F.col("_ref_c"), F.lit(0))
    return out.select(
        F.col("batch_id").cast("long"),
        F.col("received").cast("long"),
        F.col("rejected").cast("long"),
        F.col("processed").cast("long"),
        F.coalesce(F.col("refused"), F.lit(0)).cast("long").alias("refused"),
        (ref_c / F.lit(100.0)).alias("refused_amount"),
        ((F.col("_all_c") - ref_c) / F.lit(100.0)).alias("paid"),
    )


def account_statement_by_batch(spark, tables_dir) -> DataFrame:
    """Per account and intake batch: requests, money paid and refused, and the open money left."""
    return arrival.account_statement_by_batch(arrival.arrival_run(read_lots(spark, tables_dir), read_requests(spark, tables_dir)))


def ledger_daily_changes(spark, tables_dir) -> DataFrame:
    """The ledger rows added and removed each day, as more requests arrive."""
    return daily_changes.ledger_daily_changes(read_lots(spark, tables_dir), read_requests(spark, tables_dir))


def late_request_impact(spark, tables_dir) -> DataFrame:
    """Requests of clean accounts whose outcome differs between withdraw_order and arrival-batch processing."""
    in_order = _run(spark, tables_dir, keep=("batch_id",))
    job = _incremental(spark, tables_dir)
    # Both runs process every request of a clean account, so an outcome differs where just one of them refuses.
    key = ["account_id", "withdraw_order"]
    refused_in_order = in_order.refusals.select(*key, F.lit(True).alias("_in_order"))
    refused_by_arrival = job.ledger().where(F.col("validation_result").endswith("failed, insufficient balance")).select(
        *key, F.lit(True).alias("_by_arrival")
    )
    differ = refused_in_order.join(refused_by_arrival, key, "full").where(F.col("_in_order").isNull() | F.col("_by_arrival").isNull()).select(
        *key, F.col("_in_order").isNull().alias("accepted_in_order"), F.col("_by_arrival").isNull().alias("accepted_by_arrival")
    )
    # late: a request of the same account with a higher withdraw_order arrived in an earlier batch,
    # i.e. the least batch_id over higher orders is below this one (a blocked running minimum).
    width = in_order.tuning.order_block
    later = running_min_before(
        in_order.allocated[1].select("account_id", "withdraw_order", "batch_id"),
        "account_id",
        [F.col("withdraw_order").desc()],
        F.col("batch_id"),
        F.floor(-F.col("withdraw_order").cast("double") / F.lit(float(width))).cast("long"),
        "_later_min_batch",
        levels=in_order.levels,
    )
    flags = later.select(
        "account_id", "withdraw_order", F.col("batch_id").cast("long").alias("batch_id"),
        F.coalesce(F.col("_later_min_batch") < F.col("batch_id"), F.lit(False)).alias("late"),
    )
    return differ.join(flags, key).select(
        "account_id", "withdraw_order", "batch_id", "late", "accepted_in_order", "accepted_by_arrival",
    )


# ---- CSV uploads -------------------------------------------------------------------------------
def _uploads(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, UPLOADS)


def upload_outcomes(spark, tables_dir) -> DataFrame:
    return uploads.upload_outcomes(_uploads(spark, tables_dir))


def scan_balances_csv(spark, tables_dir) -> DataFrame:
    return uploads.scan_balances_csv(_uploads(spark, tables_dir))


def scan_withdrawals_csv(spark, tables_dir) -> DataFrame:
    return uploads.scan_withdrawals_csv(_uploads(spark, tables_dir))


def withdrawal_ledger_csv(spark, tables_dir) -> DataFrame:
    return csv_job.withdrawal_ledger_csv(_uploads(spark, tables_dir), scratch_folder(spark, "upload_ledger"))
