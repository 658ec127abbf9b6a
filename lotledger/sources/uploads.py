"""Headed CSV uploads stored as lines: parse, bind columns by header name, check, type.

An upload has a ``balance`` file and a ``withdraw`` file; each file is its
lines in line_no order, line 1 being the header. All files are parsed at once
as one table of lines: ``from_csv`` splits each line with RFC 4180 quoting
(nothing trimmed), the header row of each file is joined back to its data rows
on (upload_id, file_kind), and each wanted column is taken at the position the
header gives it. Extra columns are ignored, whatever the column order.

Keys are decimal numbers truncated toward zero ('2.9' is 2); amounts are exact
decimals ('100', '100.0' and '100.00' are equal). An upload fails whole when a
key or amount is empty or not a number, an amount has more than two decimals,
or a truncated key repeats within its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns each file must name in its header, in the typed output order.
BALANCE_COLUMNS = ["account_id", "balance_order", "available_balance", "status"]
WITHDRAW_COLUMNS = ["account_id", "withdraw_order", "withdraw_amount"]
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _header_width(lines: DataFrame) -> int:
    """Upper bound of the number of columns that any header names."""
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    return (lines.where(F.col("line_no") == 1).agg(F.max(commas)).first()[0] or 0) + 1


def _fields(line: Column, width: int) -> Column:
    parsed = F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def _truncated_key(text: Column) -> Column:
    """Integer part of a decimal text, i.e. the value truncated toward zero."""
    # try_cast: the optimizer may evaluate this before failed uploads are filtered out.
    return F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("long")


def _excess_decimals(text: Column) -> Column:
    frac = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    return F.length(F.regexp_replace(frac, "0+$", "")) > 2


def _cents(text: Column) -> Column:
    return (text.try_cast("decimal(38,10)") * F.lit(100)).try_cast("long")


def parsed_files(lines: DataFrame, kind: str) -> DataFrame:
    """Data rows of every ``kind`` file with the wanted columns as raw text (null when absent)."""
    wanted = BALANCE_COLUMNS if kind == "balance" else WITHDRAW_COLUMNS
    own = lines.where(F.col("file_kind") == kind)
    rows = own.select("upload_id", "line_no", _fields(F.col("line"), _header_width(own)).alias("fields"))
    header = rows.where(F.col("line_no") == 1).select(
        "upload_id",
        *[(F.array_position(F.col("fields"), name)).alias(f"_pos_{name}") for name in wanted],
    )
    data = rows.where(F.col("line_no") > 1).join(header, "upload_id", "left")
    return data.select(
        "upload_id",
        "line_no",
        *[
            F.when(F.col(f"_pos_{name}") > 0, F.element_at(F.col("fields"), F.col(f"_pos_{name}").cast("int"))).alias(name)
            for name in wanted
        ],
    )


def _file_checks(data: DataFrame, kind: str) -> DataFrame:
    """Per upload: rows of its parsed file and the flags of its failure reasons."""
    keys = ["account_id", "balance_order"] if kind == "balance" else ["account_id", "withdraw_order"]
    amount = "available_balance" if kind == "balance" else "withdraw_amount"
    unparseable = F.lit(False)
    for name in keys + [amount]:
        unparseable = unparseable | F.coalesce(~F.col(name).rlike(NUMBER), F.lit(True))
    per_row = data.select(
        "upload_id",
        *[_truncated_key(F.col(k)).alias(k) for k in keys],
        unparseable.alias("_unparseable"),
        (~unparseable & _excess_decimals(F.col(amount))).alias("_excess"),
    )
    repeated = (
        per_row.where(~F.col("_unparseable"))
        .groupBy("upload_id", *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("upload_id")
        .distinct()
        .withColumn("_repeated", F.lit(1))
    )
    stats = per_row.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("_unparseable").cast("int")).alias("_unparseable"),
        F.max(F.col("_excess").cast("int")).alias("_excess"),
    )
    return stats.join(repeated, "upload_id", "left")


def upload_outcomes(lines: DataFrame) -> DataFrame:
    """One row per upload: 'ok' or 'failed' with the first reason, and its data row counts."""
    uploads = lines.select("upload_id").distinct()
    bal = _file_checks(parsed_files(lines, "balance"), "balance")
    wd = _file_checks(parsed_files(lines, "withdraw"), "withdraw")
    joined = uploads.join(bal.alias("b"), "upload_id", "left").join(wd.alias("w"), "upload_id", "left")

    def flag(name: str) -> Column:
        return (F.coalesce(F.col(f"b.{name}"), F.lit(0)).cast("int") + F.coalesce(F.col(f"w.{name}"), F.lit(0)).cast("int")) > 0

    reason = (
        F.when(flag("_unparseable"), F.lit("unparseable_value"))
        .when(flag("_excess"), F.lit("excess_decimals"))
        .when(flag("_repeated"), F.lit("repeated_key"))
    )
    return joined.select(
        F.col("upload_id").cast("long"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        reason.alias("reason"),
        F.coalesce(F.col("b.rows"), F.lit(0)).cast("long").alias("lot_rows"),
        F.coalesce(F.col("w.rows"), F.lit(0)).cast("long").alias("request_rows"),
    )


def _typed(data: DataFrame, kind: str) -> DataFrame:
    """Parsed rows with keys as integers and amounts as exact numbers; an empty status becomes null."""
    keys = [F.col("upload_id").cast("long"), _truncated_key(F.col("account_id")).alias("account_id")]
    if kind == "balance":
        return data.select(
            *keys,
            _truncated_key(F.col("balance_order")).alias("balance_order"),
            (_cents(F.col("available_balance")) / F.lit(100.0)).alias("available_balance"),
            F.when(F.col("status") != "", F.col("status")).alias("status"),
        )
    return data.select(
        *keys,
        _truncated_key(F.col("withdraw_order")).alias("withdraw_order"),
        (_cents(F.col("withdraw_amount")) / F.lit(100.0)).alias("withdraw_amount"),
    )


def _scan(lines: DataFrame, outcomes: DataFrame | None, kind: str) -> DataFrame:
    outcomes = upload_outcomes(lines) if outcomes is None else outcomes
    ok = outcomes.where(F.col("outcome") == "ok").select("upload_id")
    return _typed(parsed_files(lines, kind).join(ok, "upload_id", "left_semi"), kind)


def scan_balances_csv(lines: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Typed balance rows of uploads that do not fail, with upload_id."""
    return _scan(lines, outcomes, "balance")


def scan_withdrawals_csv(lines: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Typed withdraw rows of uploads that do not fail, with upload_id."""
    return _scan(lines, outcomes, "withdraw")
