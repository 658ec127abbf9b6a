"""Headed CSV files named by path, and the ledger they give."""

from __future__ import annotations

import pytest

from lotledger.plans.batch import Allocation
from lotledger.plans.csv_job import ledger_from_csv_paths
from lotledger.sources import csv_files
from tests.helpers import bag, lots_df, requests_df


def write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name} part.csv").write_bytes(text.encode())
    return str(folder)


def test_ledger_of_two_files(spark, tmp_path):
    lots = write(tmp_path / "lots", a="account_id,balance_order,available_balance,status\n1,2,100,AVAILABLE\n1,1,50,AVAILABLE\n2,1,150,AVAILABLE\n")
    requests = write(tmp_path / "requests", a="account_id,withdraw_order,withdraw_amount\n1,2,50\n1,1,80\n")
    got = ledger_from_csv_paths(spark, f"{lots}/a part.csv", f"{requests}/a part.csv")
    assert bag(got.collect()) == bag([
        (1, 1, 50.0, 0.0, "BALANCE WITHDREW", "Withdraw 80.0 partially successful, 50.0 withdrawn, 30.0 remaining"),
        (1, 2, 100.0, 70.0, "AVAILABLE", "Withdraw 80.0 successful, 30.0 withdrawn"),
        (1, 2, 70.0, 20.0, "AVAILABLE", "Withdraw 50.0 successful, 50.0 withdrawn"),
        (2, 1, 150.0, 150.0, "AVAILABLE", ""),
    ])


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    # Made-up files: other column orders, extra columns, quotes, line breaks inside quotes, a byte order mark, an empty file.
    folder = write(
        tmp_path / "lots", a='note,status,available_balance,balance_order,account_id\r\nx,"FROZEN, ""so""",80.5,2.9,1\r\n"y\r\nz",,19,1,1\r\n',
        b='﻿account_id,balance_order,available_balance,status\n-3.7,+4,1.0E7," two\nlines "\n"5",6,.5,back\\slash',
        c="account_id,balance_order,available_balance,status\n", d="",
    )
    assert bag(csv_files.read_balances_csv(spark, folder).collect()) == bag([
        (1, 2, 80.5, 'FROZEN, "so"'), (1, 1, 19.0, None), (-3, 4, 1.0e7, " two\nlines "), (5, 6, 0.5, "back\\slash"),
    ])
    with pytest.raises(ValueError, match="no column withdraw_order, withdraw_amount"):
        csv_files.read_withdrawals_csv(spark, folder)


def test_faulty_values_quarantine_their_account_only(spark, tmp_path):
    # Deliberately broken values, one account each; account 9 is clean.
    lots = write(tmp_path / "lots", a="account_id,balance_order,available_balance,status\n1,1,n/a,\n2,x,5,\n3,1,5.005,\n9,1,30,\n,1,7,\n4,1,5,\n5,1,5,\n")
    requests = write(tmp_path / "requests", a='account_id,withdraw_order,withdraw_amount\n4,1,"12,5"\n5,1, 5\n9,1,10.50\n6,2,5d\n')
    got = ledger_from_csv_paths(spark, lots, requests)
    assert bag(got.collect()) == bag([(9, 1, 30.0, 19.5, "AVAILABLE", "Withdraw 10.5 successful, 10.5 withdrawn")])


def test_tables_written_as_csv_give_the_same_ledger(spark, tmp_path):
    lots = lots_df(spark, [(1, 1, 100.25, " AVAILABLE "), (1, 2, 1.0e8, 'x "y",\nz'), (2, 1, 7.0, None), (3, 1, float("nan"), ""), (4, None, 1.0, "\\"), (5, 1, 9.0, "BALANCE WITHDREW")])
    requests = requests_df(spark, [(1, 1, 20_000_000.5), (1, 2, 3.0), (2, 1, 8.0), (3, 1, 1.0), (5, 1, -2.0), (None, 1, 2.0)])
    paths = [csv_files.write_csv(t.repartition(3), str(tmp_path / name)) for name, t in (("lots", lots), ("requests", requests))]
    assert bag(csv_files.read_balances_csv(spark, paths[0]).where("account_id < 3").collect()) == bag(lots.where("account_id < 3").collect())
    assert bag(ledger_from_csv_paths(spark, *paths).collect()) == bag(Allocation(lots, requests).ledger().collect())
