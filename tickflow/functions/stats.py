"""Aggregates whose result doesn't depend on the order in which rows are added up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums up to 1e16 with 22 places: prices far below a cent keep ten digits.
EXACT_SUM = "decimal(38,22)"


def exact_mean(value: Column | str) -> Column:
    """The mean of a double column, added up in decimals, so that every partitioning gives the same digits.

    Nulls are ignored. Where a value is NaN or infinite or the sum outgrows the decimals, this is the plain average.
    """
    value = F.col(value) if isinstance(value, str) else value
    exact = value.try_cast(EXACT_SUM)
    total = F.when(F.count(exact) == F.count(value), F.try_sum(exact).cast("double"))
    return F.coalesce(total / F.nullif(F.count(value), F.lit(0)), F.avg(value))
