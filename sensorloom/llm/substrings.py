"""Removal of long byte strings that repeat across documents, by bucket refinement.

As in suffix sorting by bucket pointers, places of the texts start in buckets of equal
short strings, and buckets are refined by the bucket identifiers at later offsets until
they tell strings of ``STRING_BYTES`` apart; each refinement is reused for all longer
strings.  Buckets are named by fingerprints instead of ranks, so no global order is
needed, and places whose bucket holds a single document drop out before they are moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.passages import NO_ID, keyed
from sensorloom.llm.repeats import Repeats, text_chunks, byte_units
from sensorloom.sources.tables import read_table

#: Bytes of a repeated string, and of the strings that make the first buckets.
STRING_BYTES, BUCKET_BYTES = 50, 16


def repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        string_bytes: int = STRING_BYTES) -> DataFrame:
    """Every document without the strings that start in one with a smaller id.

    Texts are compared as UTF-8 bytes, as they were and not as they are left.  ``kept``
    has the remaining bytes, which may cut a character; ``n_spans`` counts the gaps.  Null,
    empty and short texts lose nothing; rows that repeat an id are one document, so they
    lose the same bytes.  Other columns are not read.
    """
    search = Repeats(byte_units, string_bytes, min(BUCKET_BYTES, string_bytes))

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            rows = []
            for text, gone in zip(texts, search.removed(chunk, texts)):
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
                spans = np.count_nonzero(np.diff(gone, prepend=False) & gone) if len(gone) else 0
                rows.append((len(text), int(np.count_nonzero(gone)), int(spans), kept, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([chunk["key"], *map(pa.array, zip(*rows))],
                                             names=["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (search.texts_with_sources(keyed(docs, id_col, text_col))
            .mapInArrow(cleaned, "key long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept",
                    "kept_sha256"))


def documents_without_repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses as repeated byte strings, and the digest of what stays."""
    return repeated_substrings(read_table(spark, base_dir, "documents")).drop("kept")
