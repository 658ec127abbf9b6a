from __future__ import annotations

from pyspark.sql import functions as F

from lotledger.functions.money import has_excess_decimals, money_text, to_cents


def test_money_text_is_exact_for_large_amounts(spark):
    want = {
        8000: "80.0", 8050: "80.5", 8025: "80.25", 5: "0.05", 0: "0.0", -500: "-5.0",
        9_199_999_999_999_999_999: "91999999999999999.99", 899_999_999_999_999_999: "8999999999999999.99", None: None,
    }
    rows = spark.createDataFrame([(c,) for c in want], "cents long").select("cents", money_text(F.col("cents")).alias("text"))
    assert {r.cents: r.text for r in rows.collect()} == want


def test_cents_and_excess_decimals_at_the_edges(spark):
    want = {
        0.29: (29, False), -0.29: (-29, False), 1.005: (100, True), -0.125: (-13, True), 0.005: (1, True), 0.0: (0, False),
        9_999_999_999_999.99: (999_999_999_999_999, False), 10_000_000_000_000.01: (1_000_000_000_000_001, False), 1e16: (10**18, False),
    }
    amount = F.col("amount")
    rows = spark.createDataFrame([(a,) for a in want], "amount double").select(amount, to_cents(amount).alias("c"), has_excess_decimals(amount).alias("d"))
    assert {r.amount: (r.c, r.d) for r in rows.collect()} == want
