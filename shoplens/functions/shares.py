"""Percent shares for report charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """``floor(part / total * 1000 + 0.5) / 10`` as a double: one decimal, halves up.

    A zero or null total gives 0.0.  Inputs are summed decimals; the division is
    done in doubles, as the service's report does.
    """
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return F.coalesce(F.floor(ratio * 1000 + 0.5) / 10, F.lit(0.0)).cast("double")
