"""Row filters over a column's own distribution and over dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.quantiles import exact_quantiles, null_safe_join


def percentile_trim(df: DataFrame, value_col: str, low: float = 0.05, high: float = 0.95,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value_col`` lies inside the exact ``[low, high]`` quantile
    band of its own (group's) non-null values, both ends included; NULL values
    drop.  Without groups the band is one row, broadcast to every task; with
    groups it is one row per group."""
    band = exact_quantiles(df, value_col, [low, high], group_cols, names=["_lo", "_hi"],
                           count_col=None)
    if group_cols:
        joined = null_safe_join(df, band, list(group_cols))
    else:
        joined = df.crossJoin(F.broadcast(band))
    return joined.where(F.col(value_col).between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def filter_recent(df: DataFrame, date_col: str, days: int = 7,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Rows dated on or after ``as_of - days`` (``as_of`` defaults to today);
    no upper bound; NULL dates drop.  The bound folds to a literal, so Parquet
    row groups and date partitions are skipped."""
    run = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.where(F.col(date_col) >= F.date_sub(run, days))
