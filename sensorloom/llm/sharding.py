"""Assignment of documents to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: no ring or table
of shards is kept, and going from n to n + 1 shards moves one row in n + 1, all of
them into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: Shards that the documents are dealt to.
SHARDS = 40

#: Bytes that each stored row takes besides its text.
ROW_OVERHEAD = 16

#: Parts that each shard is numbered in; at 10^10 rows a part of 40 shards has about 60,000.
NUMBERING_PARTS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of every unsigned 64-bit key.

    Each key jumps ahead through the shard counts at which it would have moved; the
    last jump within the count is its shard.  Multiplier: that of the published
    algorithm's linear congruential generator.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key of any type.  Keys are mixed first, so runs of ids spread evenly."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def shard_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for mixed in batches:
            yield pd.Series(jump_hash(mixed.to_numpy(np.int64).view(np.uint64), shards))

    return shard_of(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text", parts: int = NUMBERING_PARTS) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    ``shard`` is the document's shard and ``grown_shard`` the one it would have if a
    shard were added.  ``slot`` numbers the rows of a shard from 0 without gaps, in a
    fixed order: each shard is numbered in ``parts`` parts dealt by a hash of the id, so
    no task ever sorts a whole shard.  A null text has no bytes and the checksum of the
    empty text; a null id is a key like any other.  Rows that repeat an id share its
    shard and get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = (docs.select(F.col(id_col).alias("doc_id"),
                          (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
              .withColumn("shard", jump_shard(key, shards))
              .withColumn("grown_shard", jump_shard(key, shards + 1))
              .withColumn("part", F.pmod(F.hash(key), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(within))
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first") + F.col("nth") - 1).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, dealt to the shards by their id."""
    return shard_documents(read_table(spark, base_dir, "documents"))
