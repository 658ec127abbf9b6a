"""Lot status rules.

Only the exact text 'BALANCE WITHDREW' marks a lot closed on input; every other
value, null included, leaves it open. After a draw the ledger recomputes the
status from the amount alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status texts the ledger writes: an open lot and an exhausted lot.
AVAILABLE = "AVAILABLE"
CLOSED = "BALANCE WITHDREW"


def is_closed_text(status: Column) -> Column:
    """True only for the exact closing text; null, case and space variants are open."""
    return F.coalesce(status == F.lit(CLOSED), F.lit(False))


def lot_status(amount: Column) -> Column:
    """'AVAILABLE' above zero, else 'BALANCE WITHDREW' (works on cents or currency units)."""
    return F.when(amount > 0, F.lit(AVAILABLE)).otherwise(F.lit(CLOSED))


def looks_closed(status: Column) -> Column:
    """True for near-miss spellings of the closing text that still leave a lot open."""
    normal = F.lower(F.trim(F.regexp_replace(status, r"\s+", " ")))
    return F.coalesce((normal == F.lit("balance withdrew")) & ~is_closed_text(status), F.lit(False))
