"""Money helpers: exact cents, amount checks and the ledger's number text.

Amounts arrive as DOUBLE currency units. The allocation works on exact
integer cents so that running totals never drift; amounts go back to DOUBLE
only at the edge (cents / 100 is correctly rounded, so 29 cents reads back
as the same double as the literal 0.29).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(amount: Column) -> Column:
    """True for a non-null amount that is neither NaN nor infinite."""
    return ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))


def _nearest_cents(amount: Column) -> Column:
    """The amount in whole cents, as a DOUBLE: halves go away from zero.

    Only an amount in the middle between two cents takes Spark's decimal rounding, which is many times slower.
    """
    cents = amount * F.lit(100)
    near = F.rint(cents)
    return F.when(F.abs(cents - near) < F.lit(0.5), near).otherwise(F.round(cents))


def has_excess_decimals(amount: Column) -> Column:
    """True when the shortest decimal text of a finite amount has more than two decimals.

    The amount rounded to two decimals and read back as a double equals the
    amount exactly when a text with at most two decimals reads back to it.
    Amounts too large for DECIMAL(38, 2) are whole numbers in practice and pass. Below 1e13, doubles tell
    cents apart well enough to round without decimals.
    """
    rounded = amount.try_cast("decimal(38,2)").cast("double")
    return (
        F.when(F.abs(amount) < F.lit(1e13), F.rint(amount * F.lit(100)) / F.lit(100.0) != amount)
        .when(F.abs(amount) >= F.lit(1e35), F.lit(False))
        .otherwise(F.coalesce(rounded != amount, F.lit(True)))
    )


def to_cents(amount: Column) -> Column:
    """Exact cents of an amount with at most two decimals (0.29 gives 29, not 28).

    Null for null, NaN and infinite amounts, which never pass the input rules. A finite amount whose
    cents don't fit a BIGINT (from about 9.2e16) ends the job with an error.
    """
    too_large = is_finite(amount) & (F.abs(amount) >= F.lit(9.2e16))
    error = F.raise_error(F.concat(F.lit("amount too large for exact cents: "), amount.cast("string"))).cast("long")
    return F.when(too_large, error).otherwise(_nearest_cents(amount).try_cast("long"))


def cents_to_amount(cents: Column) -> Column:
    """DOUBLE currency units from exact cents."""
    return (cents / F.lit(100.0)).cast("double")


def money_text(cents: Column) -> Column:
    """Ledger number text from exact cents.

    Optional '-', integer digits without grouping, '.', then two decimals with
    one trailing zero dropped: 80.0, 80.5, 80.25, 0.05, 10000000.0, -5.0.
    """
    magnitude = F.abs(cents)
    frac = magnitude % F.lit(100)
    frac_text = F.when(frac % F.lit(10) == 0, (frac / F.lit(10)).cast("long").cast("string")).otherwise(
        F.lpad(frac.cast("string"), 2, "0")
    )
    return F.concat(
        F.when(cents < 0, F.lit("-")).otherwise(F.lit("")),
        F.call_function("div", magnitude, F.lit(100)).cast("string"),
        F.lit("."),
        frac_text,
    )
