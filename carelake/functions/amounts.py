"""Column expressions for the billed amount. NaN represents a missing amount, although Spark treats it as non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount() -> Column:
    """Return the billed amount, converting NaN to null."""
    return F.expr("nanvl(valor_facturado, NULL)")


def billed() -> Column:
    """Sum the group's billed amounts, returning null if all are missing."""
    return F.sum(amount())


def total_billed_or_zero() -> Column:
    """Sum the group's billed amounts, returning 0 if all are missing."""
    return F.coalesce(billed(), F.lit(0.0))


def has_finite_amount() -> Column:
    """Check that the billed amount is finite."""
    return F.expr("abs(valor_facturado) < double('Infinity')")


def has_positive_amount() -> Column:
    """Check that the billed amount is finite and positive."""
    return F.expr("valor_facturado > 0 AND valor_facturado < double('Infinity')")
