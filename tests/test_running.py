"""Blocked running totals and minima against plain Python, with tiny blocks and both block levels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lotledger.operators.running import order_block, running_min_before, running_sums


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for acct in range(1, 6):
        orders = rng.sample(range(-50, 400), 80 if acct == 1 else rng.randint(0, 12))  # account 1 is the hot one
        out += [(acct, o, rng.randint(-20, 100)) for o in orders]
    return out


@pytest.mark.parametrize("levels", [1, 2])
def test_running_sums(spark, rows, levels):
    df = spark.createDataFrame(rows, "account_id bigint, k bigint, v bigint")
    got, _ = running_sums(df, "account_id", ["k"], {"s": F.col("v"), "n": F.lit(1).cast("long")},
                          order_block(F.col("k"), 7), upper_width=3, levels=levels)
    got = {(r.account_id, r.k): (r.s, r.n) for r in got.collect()}
    for a, k, _ in rows:
        before = [v for b, o, v in rows if b == a and o <= k]
        assert got[(a, k)] == (sum(before), len(before))


@pytest.mark.parametrize("levels", [1, 2])
def test_running_min_before_descending(spark, rows, levels):
    df = spark.createDataFrame(rows, "account_id bigint, k bigint, v bigint")
    got = running_min_before(df, "account_id", [F.col("k").desc()], F.col("v"),
                             F.floor(-F.col("k").cast("double") / F.lit(5.0)).cast("long"), "m",
                             upper_width=2, levels=levels)
    got = {(r.account_id, r.k): r.m for r in got.collect()}
    for a, k, _ in rows:
        higher = [v for b, o, v in rows if b == a and o > k]
        assert got[(a, k)] == (min(higher) if higher else None)
