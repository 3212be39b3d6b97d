"""Removal of long passages that repeat across documents, by words.

The corpus is read as a De Bruijn graph: every string of ``PASSAGE_WORDS`` words is an
edge.  Edges that follow each other without a branch are compacted into one row, Spark
joins find which of these paths repeat and where they branch, and the places in the
texts that the paths came from decide which words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.repeats import Repeats, text_chunks, word_units
from sensorloom.sources.tables import read_table

#: Words of a passage, and words of the strings that join equal paths.
PASSAGE_WORDS, ANCHOR_WORDS = 13, 5

#: Stands for a null id while documents are compared: it is never the source.
NO_ID = 2 ** 63 - 1


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text without nulls, as the search for repeats takes them."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the passages that start in one with a smaller id.

    Words stand between ASCII white space.  A word goes if ``passage_words`` words in a
    row that cover it also stand in an earlier document; passages are compared as the
    texts were, not as they are left.  ``kept`` has the other words with single blanks.
    Null, empty and short texts lose nothing; rows that repeat an id are one document,
    so they lose the same words.  Other columns are not read.
    """
    search = Repeats(word_units, passage_words, min(ANCHOR_WORDS, passage_words))

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            rows = []
            for text, gone in zip(texts, search.removed(chunk, texts)):
                words = text.split()
                kept = b" ".join(compress(words, ~gone) if gone.any() else words)
                rows.append((len(words), int(np.count_nonzero(gone)), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([chunk["key"], *map(pa.array, zip(*rows))],
                                             names=["key", "n_words", "n_removed", "kept", "kept_sha256"])

    return (search.texts_with_sources(keyed(docs, id_col, text_col))
            .mapInArrow(cleaned, "key long, n_words long, n_removed long, kept string, kept_sha256 string")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept", "kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses as repeated passages, and the digest of what stays."""
    return repeated_passages(read_table(spark, base_dir, "documents")).drop("kept")
