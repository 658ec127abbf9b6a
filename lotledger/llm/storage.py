"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lotledger.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Write a result that later steps read more than once, and read it back.

    The table lies in the session's checkpoint folder, so it outlives executors and its
    lineage ends there.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
