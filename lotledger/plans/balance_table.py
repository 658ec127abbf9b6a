"""The balance table kept between runs: each allocation run merges its closing balances into it.

Versions live in ``<folder>/version=<run_id>/attempt=<id>``; a marker ``<folder>/commits/run=<run_id>`` names
the attempt and is written after the version is complete. Merging a run that already has a marker returns the
committed version unchanged, so rerunning after a stop never applies a request twice, and a
version without a marker (a stopped write) is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotledger.operators.reports import closing_balances_upsert
from lotledger.plans.batch import Allocation

_MARKER = T.StructType([T.StructField("attempt", T.StringType())])
LOT_SCHEMA = "account_id bigint, balance_order bigint, available_balance double, status string"


def _committed(spark: SparkSession, folder: str, run_id: str) -> str | None:
    """The attempt that wrote the run's version, if its marker is complete."""
    try:
        row = spark.read.schema(_MARKER).json(f"{folder}/commits/run={run_id}").first()
        return row.attempt if row else None
    except Exception as err:  # no marker yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def merge_run(lots: DataFrame, requests: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Merge one run's closing balances into the balance table by lot key; return the new version.

    Every input row stays, once: drawn lots of clean accounts take their closing amount and status,
    all other rows (quarantined accounts, null keys, repeated rows, untouched lots) are copied as
    they are.
    """
    spark = lots.sparkSession
    folder = folder.rstrip("/")
    attempt = _committed(spark, folder, run_id)
    if attempt is None:
        attempt = uuid.uuid4().hex
        merged = closing_balances_upsert(lots, Allocation(lots, requests))
        merged.write.parquet(f"{folder}/version={run_id}/attempt={attempt}")
        # Appending also works where a stop has left the folder of an unfinished marker.
        spark.createDataFrame([(attempt,)], _MARKER).coalesce(1).write.mode("append").json(f"{folder}/commits/run={run_id}")
    return spark.read.schema(LOT_SCHEMA).parquet(f"{folder}/version={run_id}/attempt={attempt}")
