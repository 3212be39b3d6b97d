"""Exact Jaccard join of documents on word shingles, by prefixes of token combinations.

The shingles of a document are put in one order for all, common ones last.  Two sets
that are similar enough share at least ``SHARED`` shingles among the first ones of each,
so only these prefixes are indexed.  A shingle in few prefixes is an index key by itself;
of the frequent ones only combinations of ``SHARED`` are keys.  Candidates whose sizes or
coarse histograms already differ too much are dropped, all others are verified on the texts.

Large groups of near copies would give a pair for each two members.  Therefore every
document is first compared with the ``FIRSTS`` documents that come first under most of its
keys; after that only documents that are still in different components are paired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.llm.components import smallest_reachable
from sensorloom.llm.passages import NO_ID, keyed
from sensorloom.llm.repeats import joined, string_ids, text_chunks, word_units
from sensorloom.session import checkpoint_dir
from sensorloom.sources.tables import read_table

#: Words of a shingle, and the percentage of all shingles of a pair that it must share.
SHINGLE_WORDS, LEAST_PERCENT = 4, 85

#: Shingles that the prefixes of a similar pair share at least.
SHARED = 2

#: Prefixes that a shingle may be in and still be a key by itself.
RARE = 12

#: Documents that each one is compared with before others are paired.
FIRSTS = 2

#: Common shingles known to all tasks (8 bytes each).  They only set the order: with more
#: of them the index gets smaller, never the result different.
COMMON = 500_000

_BINS = 128


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every text, as text number and identifier in order.

    A text with fewer words than a shingle has one, of all its words.
    """
    units, text = word_units([t.lower() for t in texts])
    sizes = np.bincount(text, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    found_text, found = [], []
    for length in range(1, words + 1):
        if len(units) < length:
            break
        ids = joined(string_ids(units, length)[0], np.uint64(length))
        if length == words:
            at = np.flatnonzero(text[:len(ids)] == text[length - 1:])
        else:
            at = first[sizes == length]
        found_text.append(text[at])
        found.append(ids[at])
    text, ids = np.concatenate([*found_text, np.empty(0, np.int64)]), np.concatenate([*found, np.empty(0, np.uint64)])
    order = np.lexsort((ids, text))
    text, ids = text[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (text[1:] != text[:-1]) | (ids[1:] != ids[:-1])
    return text[new], ids[new]


def common_shingles(docs: DataFrame, words: int, most: int = COMMON) -> np.ndarray:
    """The shingles that most documents share, in order of their identifiers.

    Each batch of documents reports those it holds more than once, over all documents.
    """
    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = np.unique(np.concatenate([np.empty(0, np.uint64)] + [
                shingle_sets(texts, words)[1] for _, texts in text_chunks([batch])]), return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(ids[often].view(np.int64)), pa.array(counts[often])],
                                             names=["shingle", "n"])

    found = (docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def described_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, identifier, histogram and prefix of every document's set of shingles."""
    common = common_shingles(docs, words)
    # Two different sets must share so many shingles to be similar at all.
    least = -(-percent // (100 - percent)) if percent < 100 else NO_ID

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            text, ids = shingle_sets(texts, words)
            n = np.bincount(text, minlength=len(texts))
            total = np.zeros(len(texts), np.uint64)
            np.add.at(total, text, joined(ids, ids))
            bins = np.bincount(text * _BINS + (ids >> np.uint64(57)).astype(np.int64), minlength=len(texts) * _BINS)
            often = (common[np.minimum(np.searchsorted(common, ids), len(common) - 1)] == ids) if len(common) else (
                np.zeros(len(ids), bool))
            ids = ids[np.lexsort((ids, often, text))]
            wanted = np.where(n >= least, np.minimum(n, n - (percent * n + 99) // 100 + SHARED), 0)
            first = np.cumsum(n) - n
            prefix = [ids[a:a + p].view(np.int64) for a, p in zip(first.tolist(), wanted.tolist())]
            yield pa.RecordBatch.from_arrays([
                chunk["key"], pa.array(n), pa.array(total.view(np.int64)),
                pa.array([row.tobytes() for row in np.minimum(bins, 255).astype(np.uint8).reshape(-1, _BINS)], pa.binary()),
                pa.array(prefix, pa.list_(pa.int64()))], names=["key", "n", "set_id", "bins", "prefix"])

    return docs.mapInArrow(described, "key long, n long, set_id long, bins binary, prefix array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) that are similar, verified on their texts."""
    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, _BINS).astype(np.int16)
                    for c in ("bins_a", "bins_b")]
            apart = np.abs(bins[0] - bins[1]).sum(axis=1)
            total = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            # As many shingles at least are in one set only.
            yield batch.filter(pa.array((100 + percent) * apart <= (100 - percent) * total)).select(["a", "b"])

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                text, ids = shingle_sets([a.as_py().encode(), b.as_py().encode()], words)
                union = len(np.unique(ids))
                keep.append(100 * (len(ids) - union) >= percent * union)
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    side = lambda x: sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("bins").alias(f"bins_{x}"))
    text = lambda x: docs.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}"))
    close = (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
             .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
             .mapInArrow(near, "a long, b long"))
    return close.join(text("a"), "a").join(text("b"), "b").mapInArrow(verified, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The number of shingles of every document and the component of similar ones it is in.

    Two documents are linked when at least ``percent`` of the shingles of both together
    are in both.  ``component_id`` is the smallest id that a document reaches over links.
    Null texts and those without words have no shingles and no links.  Letters A to Z
    count as a to z.  Rows that repeat an id should repeat the text too; rows without an
    id count as one document.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    docs = keyed(docs, id_col, text_col)
    sets = described_sets(docs, words, percent).checkpoint()
    equal = sets.where("n > 0").groupBy("n", "set_id").agg(F.min("key").alias("same"))
    index = (sets.where("size(prefix) > 0").join(equal.select(F.col("same").alias("key")), "key", "left_semi")
             .select("key", "n", F.posexplode("prefix").alias("at", "shingle"))
             # Found by a set that is no smaller, a set needs only this part of its prefix.
             .select("key", "n", "shingle", F.expr(
                 f"at < n - ceil({2 * percent} * n / {100 + percent}BD) + {SHARED}").alias("findable")))
    spread = (index.groupBy("shingle").agg(F.count(F.lit(1)).alias("prefixes"), F.min("key").alias("first"))
              .where("prefixes > 1"))
    index = index.join(spread, "shingle").checkpoint()

    # This joins groups of copies: they have most of their keys from the same few documents.
    most = Window.partitionBy("key").orderBy(F.desc("keys"), "first")
    firsts = (index.where("key <> first").groupBy("key", "first").agg(F.count(F.lit(1)).alias("keys"))
              .withColumn("nth", F.row_number().over(most)).where(F.col("nth") <= FIRSTS)
              .select(F.col("first").alias("a"), F.col("key").alias("b")))
    links = similar_pairs(firsts, docs, sets, words, percent).checkpoint()
    groups = smallest_reachable(links)

    grouped = (index.join(groups.withColumnRenamed("node", "key"), "key", "left")
               .select("shingle", "key", "n", "findable", "prefixes", F.coalesce("component", "key").alias("component")))
    mixed = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    open_keys = grouped.join(mixed, "shingle")
    whose = ["key", "n", "component"]
    rare = open_keys.where(F.col("prefixes") <= RARE).select(F.array("shingle").alias("by"), *whose, "findable")
    often = (open_keys.where(F.col("prefixes") > RARE).groupBy(*whose)
             .agg(F.array_sort(F.collect_set(F.struct("shingle", "findable"))).alias("all"))
             .select(*whose, "all", F.posexplode("all").alias("at", "one"))
             .select(*whose, "one", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("other"))
             .select(F.array("one.shingle", "other.shingle").alias("by"), *whose,
                     (F.col("one.findable") & F.col("other.findable")).alias("findable")))
    keys = rare.unionByName(often)
    pairs = (keys.where("findable").alias("x").join(keys.alias("y"), "by")
             .where("struct(x.n, x.key) < struct(y.n, y.key) and x.component <> y.component")
             .where(f"100 * x.n >= {percent} * y.n")
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")))
    links = links.unionByName(similar_pairs(pairs, docs, sets, words, percent))
    groups = smallest_reachable(links)

    same = sets.select("key", "n", "set_id").join(equal, ["n", "set_id"], "left").withColumn("same", F.coalesce("same", "key"))
    return (same.join(groups.withColumnRenamed("node", "same"), "same", "left")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.nullif(F.coalesce("component", "same"), F.lit(NO_ID)).alias("component_id")))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the group of near copies that each is in."""
    return similar_documents(read_table(spark, base_dir, "documents"))
