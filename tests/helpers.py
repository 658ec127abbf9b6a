"""Small builders shared by the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import types as T

LOT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("balance_order", T.LongType()),
    T.StructField("available_balance", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
REQUEST_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("withdraw_order", T.LongType()),
    T.StructField("withdraw_amount", T.DoubleType()),
])
ARRIVAL_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


def lots_df(spark, rows):
    return spark.createDataFrame(rows, LOT_SCHEMA)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
