"""Parquet table sources and the ledger sink."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotledger.session import checkpoint_dir

LOTS = "balance_lots"
REQUESTS = "withdrawal_requests"
UPLOADS = "upload_lines"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOTS)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the session's shared checkpoint folder, for outputs of one run."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set: the job needs a shared folder for its outputs")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_ledger(ledger: DataFrame, folder: str) -> DataFrame:
    """Write the ledger as Parquet and return it read back from the folder.

    Parquet keeps NULL apart from the empty message, stores doubles bit for bit
    and text as UTF-8, so the read-back equals the ledger as a bag. The write
    fails if the folder exists, so no earlier output is overwritten.
    """
    ledger.write.mode("errorifexists").parquet(folder)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(folder)
