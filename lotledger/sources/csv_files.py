"""Lots and requests from headed CSV files named by path: a file, a folder or a pattern.

Every file is bound by its own header, so the files of a folder may order their columns differently
and hold further ones. Files with the same header are read together by Spark's CSV reader, with
RFC 4180 quoting: a quoted field may hold commas, doubled quotes and line breaks, and nothing is trimmed.

A key is a number truncated toward zero ('2.9' is 2), an amount a plain or exponent number ('80.5',
'1.0E7'). Anything else, an empty field included, is null; the input rules then leave its account out,
so that one bad value never stops the whole run.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.uploads import BALANCE_COLUMNS, CSV_OPTIONS, WITHDRAW_COLUMNS

_PLAIN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _key(text: Column) -> Column:
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("long")
    return F.when(text.rlike(_PLAIN), whole).when(text.rlike(_NUMBER), text.try_cast("decimal(38,10)").try_cast("long"))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under `path` by the column names in their first line; empty files are left out."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("id"))
    found = defaultdict(list)
    # One short row a file, which Spark's own list of files on the driver holds as well.
    for row in lines.groupBy("file").agg(F.min_by("value", "id").alias("header")).collect():
        found[tuple(next(csv.reader([row.header.removeprefix("﻿")]), []))].append(unquote(row.file))
    return found


def _columns(spark: SparkSession, path: str, wanted: list[str], line_breaks: bool) -> DataFrame:
    """The columns `wanted` of all files as text."""
    out = spark.createDataFrame([], ", ".join(f"{name} string" for name in wanted))
    for header, files in sorted(_files_by_header(spark, path).items()):
        missing = [name for name in wanted if name not in header]
        if missing:
            raise ValueError(f"{sorted(files)[0]}: no column {', '.join(missing)} in the header")
        schema = ", ".join(f"f{at} string" for at in range(len(header)))
        rows = spark.read.schema(schema).csv(sorted(files), header=True, multiLine=line_breaks, **CSV_OPTIONS)
        out = out.unionByName(rows.select(*(F.col(f"f{header.index(name)}").alias(name) for name in wanted)))
    return out


def read_balances_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Balance lots from headed CSV files; an empty status is null, which leaves the lot open.

    With `line_breaks` each file is read by one task, as a quoted field may span lines. Without, Spark
    cuts large files up; no field may then hold a line break.
    """
    rows = _columns(spark, path, BALANCE_COLUMNS, line_breaks)
    return rows.select(
        _key(F.col("account_id")).alias("account_id"), _key(F.col("balance_order")).alias("balance_order"),
        _amount(F.col("available_balance")).alias("available_balance"), F.when(F.col("status") != "", F.col("status")).alias("status"),
    )


def read_withdrawals_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Withdrawal requests from headed CSV files, read as read_balances_csv does."""
    rows = _columns(spark, path, WITHDRAW_COLUMNS, line_breaks)
    return rows.select(
        _key(F.col("account_id")).alias("account_id"), _key(F.col("withdraw_order")).alias("withdraw_order"),
        _amount(F.col("withdraw_amount")).alias("withdraw_amount"),
    )


def write_csv(table: DataFrame, folder: str) -> str:
    """Write a table as headed CSV files that the readers here give back unchanged, null as an empty field; returns `folder`."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    table.write.csv(folder, header=True, nullValue="", emptyValue='""', **options)
    return folder
