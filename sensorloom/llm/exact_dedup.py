"""Exact de-duplication by merging runs of text digests in a tree.

Every scan task turns its documents into a run: one row per distinct digest with
the best document seen so far and the number of copies.  Runs then meet in
rounds; each round merges ``FAN_IN`` neighbouring runs per digest, so after round
``r`` a run covers ``FAN_IN ** r`` scan tasks.  However many copies a text has, one
merge never sees more than ``FAN_IN`` rows per task for it, and only digests move,
never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: The white space that does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Runs merged into one per round.
FAN_IN = 16


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, digest and length of every text, as ``doc_id``, ``text_sha256``, ``n_points``.

    The digest covers the text without white space; a null text counts as empty.
    ``n_points`` counts the code points of the text as it was.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        F.char_length(text).alias("n_points"))


def merge_runs(digests: DataFrame, scan_tasks: int) -> DataFrame:
    """One row per digest: the document to keep and the size of its group.

    The longest original text wins, then the smallest id; the same order holds in
    every round, so the result does not depend on which runs meet first.
    """
    runs = digests.select(
        "text_sha256", F.spark_partition_id().alias("run"),
        F.struct((-F.col("n_points")).alias("shortfall"), "doc_id").alias("best"),
        F.lit(1).cast("long").alias("copies"))
    left = max(1, scan_tasks)
    while True:
        left = -(-left // FAN_IN)
        runs = (runs.groupBy("text_sha256", F.floor(F.col("run") / FAN_IN).cast("int").alias("run"))
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
        if left == 1:
            return runs.select("text_sha256", F.col("best.doc_id").alias("keep_id"),
                               F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For every document, the copy that stays and whether it is this one.

    Texts are equal when they agree after all white space is removed; null and
    empty texts form one group.  Rows that repeat an id and text are copies like any
    other: each is counted, and all rows with the kept id are marked ``kept``.  A null
    id sorts before all others.  Only the id and text columns are read, so further
    columns may have any name.  An empty table gives an empty result.
    """
    digests = text_digests(docs, id_col, text_col)
    kept = merge_runs(digests, digests.rdd.getNumPartitions())
    return digests.join(kept, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
