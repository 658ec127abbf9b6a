"""CSV uploads, the ledger sink and run-wide reports."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.operators import reports
from lotledger.plans import csv_job
from lotledger.plans.batch import Allocation
from lotledger.sources import uploads
from lotledger.sources.tables import write_ledger
from tests.helpers import bag, lots_df, requests_df

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_kind", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def _upload(uid, balance, withdraw):
    rows = [(uid, "balance", i + 1, line) for i, line in enumerate(balance)]
    return rows + [(uid, "withdraw", i + 1, line) for i, line in enumerate(withdraw)]


# Made-up uploads: the sample files, reordered headers with extra columns, quoted
# statuses with commas, fractional keys and several broken files.
LINES = (
    _upload(1, ["account_id,balance_order,available_balance,status", "1,2,100,AVAILABLE", "1,1,50,AVAILABLE",
                "2,1,150,AVAILABLE"], ["account_id,withdraw_order,withdraw_amount", "1,1,70", "1,2,40"])
    + _upload(2, ["note,status,available_balance,balance_order,account_id",
                  'x,"FROZEN, pending",80.5,2.9,1', 'y,,19.5,1.0,1', 'z," AVAILABLE",10.00,3,1'],
              ["withdraw_amount,channel,withdraw_order,account_id", "20.25,web,1,1", "-5,app,2.5,1"])
    + _upload(3, ["account_id,balance_order,available_balance,status", "1,1,n/a,AVAILABLE"],
              ["account_id,withdraw_order,withdraw_amount", "1,1,5"])
    + _upload(4, ["account_id,balance_order,available_balance,status", "1,1,1.005,AVAILABLE"],
              ["account_id,withdraw_order,withdraw_amount", "1,1,5"])
    + _upload(5, ["account_id,balance_order,available_balance,status", "1,1,5,AVAILABLE", "1,1.5,5,AVAILABLE"],
              ["account_id,withdraw_order,withdraw_amount"])
    + _upload(6, ["account_id,balance_order,available_balance,status", '1,1,"12,5",AVAILABLE'],
              ["account_id,withdraw_order,withdraw_amount"])
)


def test_upload_outcomes(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    assert bag(uploads.upload_outcomes(lines).collect()) == bag([
        (1, "ok", None, 3, 2),
        (2, "ok", None, 3, 2),
        (3, "failed", "unparseable_value", 1, 1),
        (4, "failed", "excess_decimals", 1, 1),
        (5, "failed", "repeated_key", 2, 0),
        (6, "failed", "unparseable_value", 1, 0),
    ])


def test_scans_bind_columns_by_header_name(spark):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    assert bag(uploads.scan_balances_csv(lines).where(F.col("upload_id") == 2).collect()) == bag([
        (2, 1, 2, 80.5, "FROZEN, pending"),
        (2, 1, 1, 19.5, None),
        (2, 1, 3, 10.0, " AVAILABLE"),
    ])
    assert bag(uploads.scan_withdrawals_csv(lines).collect()) == bag([
        (1, 1, 1, 70.0), (1, 1, 2, 40.0), (2, 1, 1, 20.25), (2, 1, 2, -5.0),
    ])


def test_upload_ledger(spark, tmp_path):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    got = csv_job.withdrawal_ledger_csv(lines, str(tmp_path / "ledger"))
    assert bag(got.where(F.col("upload_id") == 1).collect()) == bag([
        (1, 1, 1, 50.0, 0.0, "BALANCE WITHDREW", "Withdraw 70.0 partially successful, 50.0 withdrawn, 20.0 remaining"),
        (1, 1, 2, 100.0, 80.0, "AVAILABLE", "Withdraw 70.0 successful, 20.0 withdrawn"),
        (1, 1, 2, 80.0, 40.0, "AVAILABLE", "Withdraw 40.0 successful, 40.0 withdrawn"),
        (1, 2, 1, 150.0, 150.0, "AVAILABLE", ""),
    ])
    assert bag(got.where(F.col("upload_id") == 2).collect()) == bag([
        (2, 1, 1, 19.5, 0.0, "BALANCE WITHDREW", "Withdraw 20.25 partially successful, 19.5 withdrawn, 0.75 remaining"),
        (2, 1, 2, 80.5, 79.75, "AVAILABLE", "Withdraw 20.25 successful, 0.75 withdrawn"),
        (2, 1, 2, 79.75, 84.75, "AVAILABLE", "Withdraw -5.0 successful, -5.0 withdrawn"),
        (2, 1, 3, 10.0, 10.0, "AVAILABLE", ""),
    ])
    assert got.where(F.col("upload_id") > 2).count() == 0


def test_ledger_sink_keeps_nulls_and_empty_text(spark, tmp_path):
    lots = lots_df(spark, [(1, 1, 10.0, "AVAILABLE"), (2, 1, 0.1, "café " + "x" * 5000)])
    reqs = requests_df(spark, [(1, 1, 50.0), (1, 2, 50.0), (2, 1, 0.05)])
    ledger = Allocation(lots, reqs).ledger()
    back = write_ledger(ledger, str(tmp_path / "out"))
    assert bag(back.collect()) == bag(ledger.collect())
    assert back.where(F.col("validation_result") == "").count() == 1
    assert back.where(F.col("status").isNull()).count() == 2


def test_busiest_accounts_keep_ties(spark):
    rows = [(a, o, 1.0) for a, n in [(1, 5), (2, 5), (3, 3), (4, 2), (5, 2), (6, 1)] for o in range(n)]
    rows.append((None, 1, 1.0))
    top = reports.busiest_accounts_topk(requests_df(spark, rows), k=4)
    total = 18
    assert bag(top.collect()) == bag([
        (1, 5, 1, 5 / total), (2, 5, 1, 5 / total), (3, 3, 3, 3 / total), (4, 2, 4, 2 / total), (5, 2, 4, 2 / total),
    ])


def test_status_text_profile(spark):
    lots = lots_df(spark, [(1, 1, 1.0, "BALANCE WITHDREW"), (2, 1, 1.0, "Balance  Withdrew "), (2, 2, 1.0, None),
                           (None, 3, 1.0, None), (3, 1, 1.0, "AVAILABLE ")])
    assert bag(reports.status_text_profile(lots).collect()) == bag([
        ("BALANCE WITHDREW", 1, 1, True, False),
        ("Balance  Withdrew ", 1, 1, False, True),
        (None, 2, 1, False, False),
        ("AVAILABLE ", 1, 1, False, False),
    ])


def test_balance_table_merge_is_applied_once(spark, tmp_path):
    from lotledger.plans import balance_table

    lots = lots_df(spark, [(1, 1, 10.0, "available "), (1, 2, 5.0, "AVAILABLE"), (2, 1, 1.005, "AVAILABLE"),
                           (None, 1, 3.0, None), (3, 1, 4.0, "AVAILABLE"), (3, 1, 4.0, "AVAILABLE")])
    reqs = requests_df(spark, [(1, 1, 12.0), (2, 1, 1.0)])
    folder = str(tmp_path / "balances")
    first = bag(balance_table.merge_run(lots, reqs, folder, "r1").collect())
    again = bag(balance_table.merge_run(lots, reqs, folder, "r1").collect())
    assert first == again == bag([
        (1, 1, 0.0, "BALANCE WITHDREW"), (1, 2, 3.0, "AVAILABLE"), (2, 1, 1.005, "AVAILABLE"),
        (None, 1, 3.0, None), (3, 1, 4.0, "AVAILABLE"), (3, 1, 4.0, "AVAILABLE"),
    ])


def test_rfc_4180_quotes_and_many_columns(spark):
    wide = ",".join(f"extra{i}" for i in range(40))
    blank = "," * 39
    statuses = ['"say ""hi"", ok"', "ends in \\", '"a,b"']  # made up to try the quoting rules
    lines = _upload(1, [f"{wide},account_id,balance_order,available_balance,status", *(f"{blank},1,{i},5,{s}" for i, s in enumerate(statuses))],
                    ["account_id,withdraw_order,withdraw_amount"])
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    assert [r.outcome for r in uploads.upload_outcomes(df).collect()] == ["ok"]
    assert {r.balance_order: r.status for r in uploads.scan_balances_csv(df).collect()} == {0: 'say "hi", ok', 1: "ends in \\", 2: "a,b"}


def test_balance_table_recovers_from_a_stopped_write(spark, tmp_path):
    from lotledger.plans import balance_table

    (tmp_path / "version=r1" / "attempt=old" / "_temporary").mkdir(parents=True)
    (tmp_path / "commits" / "run=r1" / "_temporary").mkdir(parents=True)
    lots, reqs = lots_df(spark, [(1, 1, 10.0, "AVAILABLE")]), requests_df(spark, [(1, 1, 4.0)])
    for _ in range(2):
        assert bag(balance_table.merge_run(lots, reqs, str(tmp_path), "r1").collect()) == bag([(1, 1, 6.0, "AVAILABLE")])
