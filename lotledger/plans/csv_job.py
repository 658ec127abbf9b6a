"""Ledgers from CSV: two files named by path, or uploads stored as lines with a ledger for each.

For the uploads, headed balance and withdraw files come in and one ledger per upload goes out.
Account ids are local to an upload, so each (upload_id, account_id) pair gets a
dense run-wide account key (numbered by a distributed sort), the ordinary
allocation runs once over all uploads together, and the key is mapped back.
Uploads that fail a parsing rule yield no rows; :func:`upload_outcomes` says why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.plans.batch import LEDGER_COLUMNS, Allocation, ordered
from lotledger.sources import csv_files, uploads
from lotledger.sources.tables import write_ledger

CSV_LEDGER_COLUMNS = ["upload_id"] + LEDGER_COLUMNS


def upload_ledger(lines: DataFrame) -> DataFrame:
    """The ledger of every upload that parses, with upload_id; account ids as in the files."""
    outcomes = uploads.upload_outcomes(lines)
    lots = uploads.scan_balances_csv(lines, outcomes)
    reqs = uploads.scan_withdrawals_csv(lines, outcomes)
    pairs = lots.select("upload_id", "account_id").unionByName(reqs.select("upload_id", "account_id")).distinct()
    keyed = ordered(pairs, [F.col("upload_id"), F.col("account_id")], seq="_key")
    run_lots = lots.join(keyed, ["upload_id", "account_id"]).select(
        F.col("_key").alias("account_id"), "balance_order", "available_balance", "status"
    )
    run_reqs = reqs.join(keyed, ["upload_id", "account_id"]).select(
        F.col("_key").alias("account_id"), "withdraw_order", "withdraw_amount"
    )
    ledger = Allocation(run_lots, run_reqs).ledger().withColumnRenamed("account_id", "_key")
    return ledger.join(keyed, "_key").select(*CSV_LEDGER_COLUMNS)


def withdrawal_ledger_csv(lines: DataFrame, folder: str) -> DataFrame:
    """Run the upload ledgers, write them to ``folder`` as Parquet and return what was written."""
    return write_ledger(upload_ledger(lines), folder)


def ledger_from_csv_paths(spark: SparkSession, lots_path: str, requests_path: str, line_breaks: bool = True) -> DataFrame:
    """The withdrawal ledger of a CSV file (or folder) of balance lots and one of withdrawal requests.

    Values that are no numbers are null, and the input rules leave their accounts out whole.
    """
    lots = csv_files.read_balances_csv(spark, lots_path, line_breaks)
    return Allocation(lots, csv_files.read_withdrawals_csv(spark, requests_path, line_breaks)).ledger()
