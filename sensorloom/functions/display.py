"""Rendering for reports and hand-off files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_2dp(value: Column | str) -> Column:
    """A double as text with exactly two decimals.

    ``format_string('%.2f')`` rounds the shortest decimal form of the double
    half away from zero (0.125 gives 0.13, 2.675 gives 2.68); NULL stays NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.format_string("%.2f", v))


def format_date(value: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.date_format(v, "yyyy-MM-dd")
