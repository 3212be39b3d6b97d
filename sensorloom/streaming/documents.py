"""Structured Streaming ingestion of fetched documents.

Source: a folder receiving Parquet files of fetch records (``doc_id``,
``url``, ``fetched_at``, ``http_status``, ``body``), picked up oldest first.
Each micro-batch is validated and shredded exactly as the daily jobs do;
rows and rejected documents go to a new folder per batch attempt, and
readers take one completed attempt per batch (``read_batches``), so every
document is loaded once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorloom.plans.foods import checked_food_documents, food_rows
from sensorloom.plans.pets import checked_pet_documents, pet_rows
from sensorloom.streaming.readings import LONGEST_FILE_AGE, batch_folder, run_stream

FETCH_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType())])


def fetched_documents_stream(spark: SparkSession, landing_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(FETCH_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFileAge", LONGEST_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*FETCH_SCHEMA.fieldNames())


def run_pet_documents_ingest(spark: SparkSession, landing_dir: str, target: str, rejects: str,
                             checkpoint: str, **options) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = checked_pet_documents(batch).persist()
        pet_rows(checked).write.mode("errorifexists").parquet(batch_folder(target, batch_id))
        (checked.where(F.col("outcome") == "rejected").select("doc_id", "url", "fetched_at", "reason")
         .write.mode("errorifexists").parquet(batch_folder(rejects, batch_id)))
        checked.unpersist()
    stream = fetched_documents_stream(spark, landing_dir, options.pop("files_per_batch", None))
    run_stream(stream, sink, checkpoint, **options)


def run_food_documents_ingest(spark: SparkSession, landing_dir: str, target: str, rejects: str,
                              checkpoint: str, **options) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = checked_food_documents(batch).persist()
        food_rows(checked).drop("_food").write.mode("errorifexists").parquet(batch_folder(target, batch_id))
        (checked.where(F.col("outcome") == "rejected")
         .select("doc_id", "url", "fetched_at", "reason", "bad_field")
         .write.mode("errorifexists").parquet(batch_folder(rejects, batch_id)))
        checked.unpersist()
    stream = fetched_documents_stream(spark, landing_dir, options.pop("files_per_batch", None))
    run_stream(stream, sink, checkpoint, **options)
