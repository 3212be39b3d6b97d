"""Scans of the stored tables.

Tables are Parquet folders or files named ``<name>.parquet`` under one base
folder.  Scans are lazy: Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def table_scan(spark: SparkSession, source: str, columns: list[str] | None = None,
               *, jdbc_url: str | None = None, jdbc_properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read chosen columns of a table from a catalog, a path or a JDBC database.

    ``source`` is a catalog table name, a Parquet path, or (with ``jdbc_url``)
    a database table.  A JDBC read is split into ``num_partitions`` ranges of
    ``partition_column`` so executors read in parallel.
    """
    if jdbc_url is not None:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", source)
        for k, v in (jdbc_properties or {}).items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                      .option("numPartitions", num_partitions))
        df = reader.load()
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df
