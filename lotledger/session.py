"""Session-level helpers: where intermediate results are materialized."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, shared by all executors.

    It is the one that `spark.checkpoint.dir` names. A session without that setting gets a folder
    in its warehouse, which executors share as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several later steps read.

    Writes a Parquet table into the session's checkpoint folder, so the data
    survives the loss of an executor and later steps do not recompute it. They
    read only the columns and row kinds they need.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
