"""Input rules for balance lots and withdrawal requests.

A row is bad when its account, order or amount is null, the amount is NaN or
infinite, or (in exact mode) the amount has more than two decimals. A key
repeats when two or more rows share a non-null (account, order). Any account
with a bad row or a repeated key in either table is quarantined whole, so that
no ledger job ever allocates from half an account.

Everything here is a filter plus a keyed aggregate with map-side combine; no
step gathers one account's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import has_excess_decimals, is_finite

LOT_COLUMNS = ("account_id", "balance_order", "available_balance", "status")
REQUEST_COLUMNS = ("account_id", "withdraw_order", "withdraw_amount")


def _problems(key: str, order: str, amount: str, check_decimals: bool) -> list[tuple[str, Column]]:
    a = F.col(amount)
    rules = [
        ("null_account", F.col(key).isNull()),
        ("null_order", F.col(order).isNull()),
        ("null_amount", a.isNull()),
        ("non_finite_amount", a.isNotNull() & ~is_finite(a)),
    ]
    if check_decimals:
        rules.append(("excess_decimals", a.isNotNull() & is_finite(a) & has_excess_decimals(a)))
    return rules


def row_is_bad(order: str, amount: str, check_decimals: bool = True, key: str = "account_id") -> Column:
    """True for a row that breaks a row rule (nulls, non-finite, excess decimals)."""
    cond = F.lit(False)
    for _, rule in _problems(key, order, amount, check_decimals):
        cond = cond | rule
    return cond


def _validate(df: DataFrame, order: str, amount: str, check_decimals: bool) -> DataFrame:
    key = "account_id"
    rules = _problems(key, order, amount, check_decimals)
    # One array of problem names per row, exploded: a row with several problems counts under each.
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    per_row = (
        df.select(key, order, F.explode(names).alias("problem"))
        .groupBy(key, order, "problem")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    repeated = (
        df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
        .groupBy(key, order)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(key, order, F.lit("repeated_key").alias("problem"), "n_rows")
    )
    return per_row.unionByName(repeated)


def validate_balance_lots(lots: DataFrame, check_decimals: bool = True) -> DataFrame:
    """One row per (account_id, balance_order, problem) found in balance lots, with its row count."""
    return _validate(lots, "balance_order", "available_balance", check_decimals)


def validate_withdrawal_requests(requests: DataFrame, check_decimals: bool = True) -> DataFrame:
    """One row per (account_id, withdraw_order, problem) found in withdrawal requests, with its row count."""
    return _validate(requests, "withdraw_order", "withdraw_amount", check_decimals)


def _account_faults(df: DataFrame, order: str, amount: str, check_decimals: bool, prefix: str,
                    irregular: Column | None = None) -> DataFrame:
    """Per account: bad rows, repeated keys and (optionally) whether any row is irregular.

    Two map-side-combined aggregates: per (account, order), then per account.
    """
    key = "account_id"
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, order)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(row_is_bad(order, amount, check_decimals).cast("long")).alias("_bad"),
            F.max((irregular if irregular is not None else F.lit(False)).cast("int")).alias("_irr"),
        )
    )
    return per_key.groupBy(key).agg(
        F.sum("_bad").alias(f"bad_{prefix}_rows"),
        F.count(F.when(F.col(order).isNotNull() & (F.col("_n") >= 2), 1)).alias(f"repeated_{prefix}_keys"),
        F.max("_irr").alias(f"_irregular_{prefix}"),
        F.sum("_n").alias(f"_{prefix}_rows"),
    )


def account_quarantine(
    lots: DataFrame,
    requests: DataFrame | None,
    check_decimals: bool = True,
) -> DataFrame:
    """Accounts whose lots or requests break an input rule, with counts per fault.

    With ``requests=None`` only the lot rules apply (the arrival-order jobs
    take request rows one by one instead of quarantining their account).
    """
    key = "account_id"
    faults = _account_faults(lots, "balance_order", "available_balance", check_decimals, "lot")
    if requests is not None:
        faults = faults.join(
            _account_faults(requests, "withdraw_order", "withdraw_amount", check_decimals, "request"), key, "full"
        )
    else:
        faults = faults.withColumn("bad_request_rows", F.lit(0).cast("long")).withColumn(
            "repeated_request_keys", F.lit(0).cast("long")
        )
    counts = ["bad_lot_rows", "bad_request_rows", "repeated_lot_keys", "repeated_request_keys"]
    faults = faults.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return faults.where(sum((F.col(c) for c in counts[1:]), F.col(counts[0])) > 0)


def account_summary(lots: DataFrame, requests: DataFrame, check_decimals: bool = True) -> DataFrame:
    """Every non-null account of either table with its fault counts, ``quarantined``, ``irregular`` and ``n_rows``.

    ``irregular``: an open lot or a request of zero or below (such accounts take
    the per-account walk). Built from one two-step aggregate per table.
    """
    from lotledger.functions.status import is_closed_text

    key = "account_id"
    lot_irregular = ~is_closed_text(F.col("status")) & (F.col("available_balance") <= 0)
    lots_f = _account_faults(lots, "balance_order", "available_balance", check_decimals, "lot", lot_irregular)
    reqs_f = _account_faults(requests, "withdraw_order", "withdraw_amount", check_decimals, "request",
                             F.col("withdraw_amount") <= 0)
    both = lots_f.join(reqs_f, key, "full")
    counts = ["bad_lot_rows", "bad_request_rows", "repeated_lot_keys", "repeated_request_keys"]
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    out = both.select(
        key,
        *cols,
        (F.coalesce(F.col("_irregular_lot"), F.lit(0)) + F.coalesce(F.col("_irregular_request"), F.lit(0)) > 0)
        .alias("irregular"),
        (F.coalesce(F.col("_lot_rows"), F.lit(0)) + F.coalesce(F.col("_request_rows"), F.lit(0))).alias("n_rows"),
    )
    return out.withColumn("quarantined", sum((F.col(c) for c in counts[1:]), F.col(counts[0])) > 0)


def clean_rows(df: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows of non-null accounts that are not quarantined.

    A keyed anti join: the optimizer broadcasts the quarantine list when it is
    small at run time, and adaptive execution splits a hot account's partition
    otherwise.
    """
    return df.where(F.col("account_id").isNotNull()).join(quarantine.select("account_id"), "account_id", "left_anti")


# SQL stating what these jobs return (DuckDB dialect, tables registered under their names); tests compare the jobs with it.
_BAD_AMOUNT_SQL = "({a} IS NOT NULL AND NOT isnan({a}) AND NOT isinf({a}) AND round({a}, 2) <> {a})"

VALIDATE_BALANCE_LOTS_SQL = """
WITH problems AS (
  SELECT account_id, balance_order, 'null_account' AS problem FROM balance_lots WHERE account_id IS NULL
  UNION ALL SELECT account_id, balance_order, 'null_order' FROM balance_lots WHERE balance_order IS NULL
  UNION ALL SELECT account_id, balance_order, 'null_amount' FROM balance_lots WHERE available_balance IS NULL
  UNION ALL SELECT account_id, balance_order, 'non_finite_amount' FROM balance_lots
    WHERE isnan(available_balance) OR isinf(available_balance)
  UNION ALL SELECT account_id, balance_order, 'excess_decimals' FROM balance_lots
    WHERE """ + _BAD_AMOUNT_SQL.format(a="available_balance") + """
)
SELECT account_id, balance_order, problem, count(*) AS n_rows FROM problems GROUP BY ALL
UNION ALL
SELECT account_id, balance_order, 'repeated_key', count(*) FROM balance_lots
WHERE account_id IS NOT NULL AND balance_order IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

VALIDATE_WITHDRAWAL_REQUESTS_SQL = """
WITH problems AS (
  SELECT account_id, withdraw_order, 'null_account' AS problem FROM withdrawal_requests WHERE account_id IS NULL
  UNION ALL SELECT account_id, withdraw_order, 'null_order' FROM withdrawal_requests WHERE withdraw_order IS NULL
  UNION ALL SELECT account_id, withdraw_order, 'null_amount' FROM withdrawal_requests WHERE withdraw_amount IS NULL
  UNION ALL SELECT account_id, withdraw_order, 'non_finite_amount' FROM withdrawal_requests
    WHERE isnan(withdraw_amount) OR isinf(withdraw_amount)
  UNION ALL SELECT account_id, withdraw_order, 'excess_decimals' FROM withdrawal_requests
    WHERE """ + _BAD_AMOUNT_SQL.format(a="withdraw_amount") + """
)
SELECT account_id, withdraw_order, problem, count(*) AS n_rows FROM problems GROUP BY ALL
UNION ALL
SELECT account_id, withdraw_order, 'repeated_key', count(*) FROM withdrawal_requests
WHERE account_id IS NOT NULL AND withdraw_order IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

ACCOUNT_QUARANTINE_SQL = """
WITH lot_bad AS (
  SELECT account_id, count(*) AS n FROM balance_lots WHERE account_id IS NOT NULL AND (
    balance_order IS NULL OR available_balance IS NULL OR isnan(available_balance) OR isinf(available_balance)
    OR """ + _BAD_AMOUNT_SQL.format(a="available_balance") + """) GROUP BY 1
), req_bad AS (
  SELECT account_id, count(*) AS n FROM withdrawal_requests WHERE account_id IS NOT NULL AND (
    withdraw_order IS NULL OR withdraw_amount IS NULL OR isnan(withdraw_amount) OR isinf(withdraw_amount)
    OR """ + _BAD_AMOUNT_SQL.format(a="withdraw_amount") + """) GROUP BY 1
), lot_rep AS (
  SELECT account_id, count(*) AS n FROM (
    SELECT account_id, balance_order FROM balance_lots WHERE account_id IS NOT NULL AND balance_order IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY 1
), req_rep AS (
  SELECT account_id, count(*) AS n FROM (
    SELECT account_id, withdraw_order FROM withdrawal_requests
    WHERE account_id IS NOT NULL AND withdraw_order IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) GROUP BY 1
), accounts AS (
  SELECT account_id FROM lot_bad UNION SELECT account_id FROM req_bad
  UNION SELECT account_id FROM lot_rep UNION SELECT account_id FROM req_rep
)
SELECT a.account_id,
  coalesce(lb.n, 0) AS bad_lot_rows, coalesce(rb.n, 0) AS bad_request_rows,
  coalesce(lr.n, 0) AS repeated_lot_keys, coalesce(rr.n, 0) AS repeated_request_keys
FROM accounts a
LEFT JOIN lot_bad lb USING (account_id) LEFT JOIN req_bad rb USING (account_id)
LEFT JOIN lot_rep lr USING (account_id) LEFT JOIN req_rep rr USING (account_id)
"""
