"""The daily job from addresses to tables: fetch JSON and XML documents and append their
pets and foods.

A run appends to four tables at once: ``pets``, ``foods``, ``rejects`` (failed and
rejected documents with their reason) and ``addresses`` (one row per address).  They are
committed together, so a run that stops on the way leaves no half of its rows behind and
can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.functions import wall_clock
from sensorloom.operators.loading import append_together, read_appended, run_timestamp, stage, unique_run_folder
from sensorloom.plans.foods import checked_food_documents, food_rows
from sensorloom.plans.jobs import FOODS_SCHEMA, PETS_SCHEMA
from sensorloom.plans.pets import checked_pet_documents, pet_rows
from sensorloom.sources.fetch import with_fetched_bodies

ADDRESSES_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType())])
TABLE_SCHEMAS = {"pets": PETS_SCHEMA, "foods": FOODS_SCHEMA, "rejects": ADDRESSES_SCHEMA, "addresses": ADDRESSES_SCHEMA}

#: Per feed: how documents are checked and turned into rows, and the array of their elements.
FEEDS = {"pets": (checked_pet_documents, pet_rows, "pets"), "foods": (checked_food_documents, food_rows, "foods")}


def load_group(warehouse: str) -> str:
    """The folder of the tables that a run appends to."""
    return f"{warehouse.rstrip('/')}/fetched"


def read_loaded(spark, warehouse: str, table: str) -> DataFrame:
    """All rows that committed runs have appended to ``pets``, ``foods``, ``rejects`` or ``addresses``."""
    return read_appended(spark, load_group(warehouse), table, TABLE_SCHEMAS[table])


def run_fetch_and_load(addresses: DataFrame, warehouse: str, timeout: float = 10.0,
                       loaded_at: dt.datetime | None = None, allow_files: bool = False) -> DataFrame:
    """Fetch every address (``feed``, ``doc_id``, ``url``) and append what its document holds.

    Returns ``feed``, ``doc_id``, ``outcome`` and ``rows_loaded`` per address: 'failed' when nothing
    could be fetched, 'rejected' when the document is bad and left out whole, else 'loaded'.  No
    address stops the others.  Each body is fetched once and stored before it is read, so a lost
    executor never makes the run mix two answers of an address.  Addresses of an unknown feed are an error.
    """
    spark = addresses.sparkSession
    at, run = loaded_at or run_timestamp(), unique_run_folder(warehouse, "fetch")
    known = F.when(F.col("feed").isin(*FEEDS), F.col("feed")).otherwise(F.raise_error(F.concat(F.lit("unknown feed: "), F.coalesce("feed", F.lit("null")))))
    asked = addresses.select(known.alias("feed"), F.col("doc_id").cast("long").alias("doc_id"), "url")
    fetched = stage(with_fetched_bodies(asked, "url", timeout, allow_files=allow_files), f"{run}/bodies")
    has_body = F.coalesce(F.col("http_status") == 200, F.lit(False))
    no_rows = F.lit(0).cast("long").alias("rows_loaded")
    report = fetched.where(~has_body).select(
        "feed", "doc_id", "url", F.lit("failed").alias("outcome"), F.coalesce("error", F.concat(F.lit("status "), "http_status")).alias("reason"), no_rows)
    frames = {}
    for feed, (check, rows_of, elements) in FEEDS.items():
        docs = fetched.where(has_body & (F.col("feed") == feed)).withColumn("fetched_at", wall_clock(at))
        checked = stage(check(docs), f"{run}/{feed}")
        columns = [name for name in TABLE_SCHEMAS[feed].fieldNames() if name != "loaded_at"]
        frames[feed] = rows_of(checked).select(*columns, wall_clock(at).alias("loaded_at"))
        report = report.unionByName(checked.select(
            F.lit(feed).alias("feed"), "doc_id", "url", F.when(F.col("outcome") == "rejected", "rejected").otherwise("loaded").alias("outcome"), "reason",
            F.when(F.col("outcome") == "accepted", F.size(elements)).otherwise(0).cast("long").alias("rows_loaded")))
    report = stage(report.withColumn("loaded_at", wall_clock(at)), f"{run}/report")
    append_together(spark, load_group(warehouse), frames | {"rejects": report.where("outcome <> 'loaded'"), "addresses": report})
    return report.select("feed", "doc_id", "outcome", "rows_loaded")
