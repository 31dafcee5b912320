"""Exact money arithmetic: currency amounts become DECIMAL(12,2) before any sum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(12,2)"
TOTAL = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """A currency amount as DECIMAL(12,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT)


def money_sum(col: Column | str) -> Column:
    """Exact sum of amounts taken as DECIMAL(12,2), returned as DECIMAL(18,2)."""
    return F.sum(money(col)).cast(TOTAL)
