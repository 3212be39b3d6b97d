"""Exact quantiles with linear interpolation, per group, at any scale.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task.  That is fine for a few hundred distinct temperatures and fatal for a
hot group of near-unique values (landing delays in microseconds, say).  This
operator never gathers a group into one task:

1. Values are counted per ``(group, value)``; map-side combining collapses
   repeats before the shuffle.
2. Every group is cut into buckets on a logarithmic scale.  A value's bucket
   depends on the value alone, and there are at most some 90,000, so their row
   counts give each bucket's place in its group's sorted order.
3. Only buckets that hold a wanted rank are kept, and cut again, evenly between
   their own smallest and largest value.  Counting again leaves the small
   buckets that hold the wanted ranks, whatever the group's size.
4. A running sum inside those gives every value the range of ranks it covers,
   and the values at ``floor((n-1)p)`` and the next rank are picked.

The whole operator is one lazy plan in which all steps share the counts.

The quantile at ``p`` is ``v[k] + f * (v[k+1] - v[k])`` with ``k`` and ``f``
the integer and fractional parts of ``(n - 1) * p`` over the ascending values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of a group for every factor of e between values, and the even parts that a bucket is cut into.
SCALE_BUCKETS, EVEN_BUCKETS = 64, 4096


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on columns of the same name where NULL matches NULL."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def value_counts(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(group, value)`` over non-null values: ``_v`` and ``_c``.
    Partial aggregation collapses repeats before the shuffle."""
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("_v"))
    return vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))


def _scale_bucket(v: Column) -> Column:
    """Bucket of a value on a logarithmic scale; larger values never have a smaller one."""
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * SCALE_BUCKETS)


def quantiles_from_counts(pairs: DataFrame, probs: Sequence[float], group_cols: Sequence[str] = (),
                          names: Sequence[str] | None = None, count_col: str | None = "n_values",
                          buckets: int = EVEN_BUCKETS) -> DataFrame:
    """Exact quantiles from ``value_counts`` output (see the module notes)."""
    g = list(group_cols)
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    low = [F.floor((F.col("_n") - 1).cast("double") * F.lit(float(p))).cast("long") for p in probs]

    def covers(rank: Column) -> Column:
        return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))

    wanted = reduce(or_, [covers(k) | covers(k + 1) for k in low])

    def before(part: Sequence[str], order: str) -> Column:
        rows = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_c").over(rows), F.lit(0))

    pairs = pairs.select(*g, "_v", "_c", _scale_bucket(F.col("_v")).alias("_b"))
    coarse = (pairs.groupBy(*g, "_b")
              .agg(F.sum("_c").alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*g))).withColumn("_start", before(g, "_b"))
              .where(wanted).drop("_c"))
    share = (F.col("_v") - F.col("_least")) / (F.col("_most") - F.col("_least"))
    inside = null_safe_join(pairs, coarse, [*g, "_b"]).select(
        *g, "_b", "_v", "_c", "_n", "_start",
        F.when(F.col("_most") > F.col("_least"), F.floor(share * buckets)).otherwise(0).alias("_e"))
    fine = (inside.groupBy(*g, "_b", "_e", "_n", "_start").agg(F.sum("_c").alias("_c"))
            .withColumn("_start", F.col("_start") + before([*g, "_b"], "_e"))
            .where(wanted).drop("_c"))
    picked = (null_safe_join(inside.drop("_n", "_start"), fine, [*g, "_b", "_e"])
              .withColumn("_start", F.col("_start") + before([*g, "_b", "_e"], "_v")).where(wanted))

    aggs = [F.max("_n").alias("_n")]
    for i, k in enumerate(low):
        aggs.append(F.max(F.when(covers(k), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(k + 1), F.col("_v"))).alias(f"_hi{i}"))
    per_group = picked.groupBy(*g).agg(*aggs)

    out = [*g]
    if count_col:
        out.append(F.col("_n").alias(count_col))
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        frac = position - F.floor(position)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when((frac == 0) | hi.isNull(), lo)
                   .otherwise(lo + frac * (hi - lo)).alias(name))
    return per_group.select(*out)


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    count_col: str | None = "n_values", buckets: int = EVEN_BUCKETS) -> DataFrame:
    """One row per group with a non-null value: the group columns, the number
    of non-null values (``count_col``) and one column per probability.

    NULL group values form their own group.  NaN values must be nulled by the
    caller (they sort above every number).
    """
    return quantiles_from_counts(value_counts(df, value_col, group_cols), probs, group_cols,
                                 names, count_col, buckets)
