"""Ordering operators: consecutive ids, positions and per-group top-k.

``with_consecutive_ids`` numbers rows 0, 1, 2, ... in a total order without
moving all rows to one task: rows are range-partitioned on the order, sorted
within each partition, numbered locally, and shifted by the row counts of the
partitions before them.  The partition counts form a table with one row per
partition, so broadcasting it has a known bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.session import scratch_path


def with_consecutive_ids(df: DataFrame, order: Sequence[Column], id_col: str,
                         start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + zero-based position of the row in ``order``.

    ``order`` should be a total order (end it with a unique column); rows that
    tie completely are interchangeable.  The rows are written in their order to the shared
    checkpoint folder, each with its place in its partition.  Both the row
    counts and the ids come from these files, so ids stay unique and without gaps however
    often Spark reads them or runs a task again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "numbered")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (stored.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Plans as ``TakeOrderedAndProject``: each partition keeps its own best ``k``
    rows and only those reach the final task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k; ties never
    add rows.  Use on pre-aggregated inputs whose groups are bounded in size."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
