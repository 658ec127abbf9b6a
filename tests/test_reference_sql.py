"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from lotledger import jobs
from lotledger.operators import reports, validation

CASES = {
    "validate_balance_lots": (jobs.validate_balance_lots, validation.VALIDATE_BALANCE_LOTS_SQL),
    "validate_withdrawal_requests": (jobs.validate_withdrawal_requests, validation.VALIDATE_WITHDRAWAL_REQUESTS_SQL),
    "account_quarantine": (jobs.account_quarantine, validation.ACCOUNT_QUARANTINE_SQL),
    "status_text_profile": (jobs.status_text_profile, reports.STATUS_TEXT_PROFILE_SQL),
    "busiest_accounts_topk": (jobs.busiest_accounts_topk, reports.BUSIEST_ACCOUNTS_TOPK_SQL),
}


def _norm(row):
    return tuple(round(v, 12) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_sql(spark, data_dir, name, sf):
    import os

    folder = f"{data_dir}/{sf}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables here")
    job, sql = CASES[name]
    con = duckdb.connect()
    for table in ("balance_lots", "withdrawal_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in job(spark, folder).collect()), key=repr)
    assert got == want
