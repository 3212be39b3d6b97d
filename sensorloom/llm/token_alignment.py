"""Alignment of the tokens that two tokenizers make of the same texts, with corpus-wide counts.

Tokens of both kinds that share a byte of the text are linked.  How many documents hold a
pair of token ids linked shows which tokens stand for each other, as needed to carry a
model from one vocabulary to another.

A first pass over the texts counts the documents of each pair, per task.  The distinct
pairs get a minimal perfect hash, so that counts fit in dense vectors without keys, which
are summed in a tree.  A second pass aligns the texts again and looks its pairs up; the
pair stored at each place is compared, so only true matches count.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.pair_index import PairIndex, build_part
from sensorloom.session import scratch_path
from sensorloom.sources.tables import read_table

#: Parts that the pairs are split into, by the first token, so that one task holds few of them.
PARTS = 64
#: Vectors that are summed by one task.
FAN_IN = 16
#: Pairs whose counts a task of the second pass holds at once (17 bytes each); more take another pass.
TABLE_PAIRS = 8_000_000
#: Pairs that a task of the first pass holds before it hands their counts on.
HELD_PAIRS = 1_000_000
#: Bytes of texts that are split into words at once, and new words that are encoded at once.
SPLIT_BYTES, NEW_WORDS = 8_000_000, 50_000
#: Words whose tokens a Python worker remembers.
KNOWN_WORDS = 300_000

#: A blank between a visible character and any other one.  Neither tokenizer joins what stands
#: on both sides of such a place, so the words between them can be encoded one by one.
WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Texts without white space before a blank or at an end can be split at every blank.
LOOSE_BLANK = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]) | $"
#: How byte-level vocabularies split a text before they join its bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


#: Byte-level tokens write visible bytes as they are and the others as U+0100 and up.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _byte_level_bytes(token: str) -> bytes:
    return bytes(map(_BYTE_OF.__getitem__, token))


def _piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each run one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordAligner:
    """Aligns the tokens of words and remembers them; every word is numbered."""

    def __init__(self, byte_level_json: str, piece_model: bytes, lookup: Lookup | None = None) -> None:
        described = json.loads(byte_level_json)
        special = {token["id"] for token in described["added_tokens"]}
        ids = {_byte_level_bytes(token): i for token, i in described["model"]["vocab"].items() if i not in special}
        merged = [ids[_byte_level_bytes("".join(pair.split(" ") if isinstance(pair, str) else pair))] for pair in described["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of a byte-level vocabulary must be in the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        token_of = {i: token for token, i in ids.items()}
        self.a_bytes = [token_of.get(i, b"") for i in range(max(token_of) + 1)]
        self.b_bytes = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.a_size, self.b_size = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        # Each id with the sign behind it: inside a group, at the end of the side, in order of use.
        self.signs = pa.array([f"{i}{sign}" for ids, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(ids)) for sign in (",", end)])
        self.lookup = lookup
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per word: tokens of both kinds, groups, links, links of highest count, sum of counts; whether bytes agree.
        self.numbers, self.sound = np.zeros((0, 6), np.int64), np.zeros(0, bool)
        self.link_starts, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The words of each text by number, which holds until the next text; texts must not be empty."""
        slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SPLIT_BYTES
        for _, own in groupby(range(len(texts)), slices.__getitem__):
            own = list(own)
            own = texts.slice(own[0], len(own))
            loose = pc.match_substring_regex(own, LOOSE_BLANK).to_numpy(zero_copy_only=False)
            split = pc.split_pattern(own, " ")
            if loose.any():
                again = pa.array([[word[1:] for word in WORD_START.split(" " + text)] for text in own.filter(pa.array(loose)).to_pylist()], split.type)
                split = pa.concat_arrays([split, again]).take(pa.array(np.where(loose, len(own) + np.cumsum(loose) - 1, np.arange(len(own)))))
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            words = split.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            new = [word for word in distinct if word not in self.known]
            for at in range(0, len(new), NEW_WORDS):
                self.add(new[at:at + NEW_WORDS])
            number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
            yield from np.split(number[words.indices.to_numpy()], np.cumsum(pc.list_value_length(split).to_numpy())[:-1])

    def add(self, words: list[str]) -> None:
        # Words that end in white space would run into the next one; they are the ends of texts.
        if open_ended := [word for word in words if word[-1:].isspace()]:
            words = [word for word in words if not word[-1:].isspace()] + open_ended
        whole = ["".join(map(" ".__add__, words[:len(words) - len(open_ended)])), *map(" ".__add__, open_ended)]
        a = np.concatenate([self.a.encode_to_numpy(text) for text in whole]).astype(np.int64)
        encoded_b = self.b.encode(words, num_threads=1)
        joined = lambda ids: b"".join(map(self.b_bytes.__getitem__, ids))
        size = pc.binary_length(pa.array(words)).to_numpy() + 1
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_size[a]), np.cumsum(size), "right"), prepend=0)
        sound = np.ones(len(words), bool)
        if joined(chain.from_iterable(encoded_b)) != "".join(whole).encode():
            sound[:] = [joined(ids) == (" " + word).encode() for ids, word in zip(encoded_b, words)]
            a, n_a = a[np.repeat(sound, n_a)], n_a * sound
            encoded_b = [ids if good else [] for ids, good in zip(encoded_b, sound)]
        b, n_b = np.fromiter(chain.from_iterable(encoded_b), np.int64), np.fromiter(map(len, encoded_b), np.int64, len(words))
        ends_a, ends_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        last_a, last_b = (own == np.append(other, -1)[np.searchsorted(other, own)] for own, other in ((ends_a, ends_b), (ends_b, ends_a)))
        # Links: from the first token that ends after the start to the last that starts before the end.
        first = np.searchsorted(ends_b, ends_a - self.a_size[a], "right")
        n_links = np.searchsorted(ends_b - self.b_size[b], ends_a, "left") - first
        links = np.repeat(a, n_links) << 32 | b[_runs(first, n_links)]
        until = lambda values, n: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(n)])])
        word_links = until(n_links, n_a)
        counts, best = self.lookup(links) if self.lookup else (np.zeros(len(links), np.int64),) * 2
        numbers = np.stack([n_a, n_b, until(last_a, n_a), word_links, until(best, word_links), until(counts, word_links)], 1)
        if self.lookup:
            # Tokens in the order of the text's groups, each with its sign.
            group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = 2 * a + last_a
            order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.a_bytes) + b) + last_b
            ends = np.concatenate([[0], np.cumsum(n_a + n_b)]).astype(np.int32)
            self.groups += pc.binary_join(pa.ListArray.from_arrays(ends, self.signs.take(pa.array(order))), "").to_pylist()
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.link_starts = np.concatenate([self.link_starts, len(self.links) + np.cumsum(word_links) - word_links])
        self.links = np.concatenate([self.links, links])
        self.numbers, self.sound = np.concatenate([self.numbers, numbers]), np.concatenate([self.sound, sound])

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """The distinct linked pairs of a text."""
        words = np.unique(words)
        return np.unique(self.links[_runs(self.link_starts[words], self.numbers[words, 3])])


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes, lookup: Lookup | None = None) -> WordAligner:
    """The aligner of this Python worker, whose words also serve the worker's next tasks."""
    return WordAligner(byte_level_json, piece_model, lookup)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(all_keys, kind="stable")
    found, starts = np.unique(all_keys[order], return_index=True)
    return found, np.add.reduceat(all_counts[order], starts) if len(found) else all_counts


def _count_pairs(byte_level_json: str, piece_model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (keys >> 32) % PARTS
        own = [part == p for p in np.unique(part)]
        return pa.RecordBatch.from_pydict({
            "part": pa.array(np.unique(part), pa.int64()), "run": pa.array([TaskContext.get().partitionId()] * len(own), pa.int64()),
            "pairs": pa.array([keys[x] for x in own], pa.list_(pa.int64())), "counts": pa.array([counts[x] for x in own], pa.list_(pa.int64()))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_json, piece_model)
        keys, counts, held = [], [], 0
        for batch in batches:
            for words in aligner.words(batch["text"].filter(pc.not_equal(batch["text"], ""))):
                if aligner.sound[words].all():
                    keys.append(aligner.pairs(words))
                    counts.append(np.ones(len(keys[-1]), np.int64))
                    held += len(keys[-1])
                if held > HELD_PAIRS:
                    merged = _merged(keys, counts)
                    if len(merged[0]) > HELD_PAIRS // 2:
                        yield rows(*merged)
                        merged = merged[0][:0], merged[1][:0]
                    keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
        if held:
            yield rows(*_merged(keys, counts))

    return count


def _index_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each part's pairs, and the pairs in the order of their places."""
    for batch in batches:
        for part, pairs in zip(batch["part"].to_pylist(), batch["pairs"]):
            keys = pairs.values.to_numpy()
            sizes, bits = build_part(keys)
            ordered = np.empty_like(keys)
            ordered[PairIndex([(sizes, bits)]).places(keys, np.zeros(len(keys), np.int64))] = keys
            yield pa.RecordBatch.from_pydict({"part": [part], "sizes": [sizes], "bits": [bits], "pairs": [ordered.tobytes()], "n_pairs": [len(keys)]})


INDEX_SCHEMA = "part long, sizes array<long>, bits binary, pairs binary, n_pairs long"


def pair_counts(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Documents of ``text`` per linked pair, one row per part of the pairs.

    ``pairs``, ``counts`` and ``best`` are arrays as bytes, by the pair's place in the hash that
    ``sizes`` and ``bits`` describe; ``best`` marks the highest count of a first token.
    """
    spark = docs.sparkSession
    found, stored = scratch_path(spark, "token-pairs"), scratch_path(spark, "pair-index")
    (docs.select("text").mapInArrow(_count_pairs(byte_level_json, piece_model), "part long, run long, pairs array<long>, counts array<long>")
     .write.parquet(found))
    runs = spark.read.parquet(found)
    (runs.select("part", F.explode("pairs").alias("pair")).distinct().groupBy("part").agg(F.collect_list("pair").alias("pairs"))
     .mapInArrow(_index_parts, INDEX_SCHEMA).write.parquet(stored))
    index = spark.read.parquet(stored)
    hashes = {row.part: ((row.sizes, bytes(row.bits)), row.n_pairs) for row in index.drop("pairs").toLocalIterator()}

    def dense(table: pa.Table) -> pa.Table:
        """Adds runs of pairs with counts to one vector."""
        part = table["part"][0].as_py()
        index, total = PairIndex([hashes[part][0]]), np.zeros(hashes[part][1], np.int64)
        for keys, counts in zip(table["pairs"], table["counts"]):
            keys = keys.values.to_numpy()
            total[index.places(keys, np.zeros(len(keys), np.int64))] += counts.values.to_numpy()
        return pa.table({"part": [part], "run": [table["run"][0].as_py() // FAN_IN], "counts": [total.tobytes()]})

    def added(table: pa.Table) -> pa.Table:
        """Adds vectors to one."""
        total = np.frombuffer(table["counts"][0].as_py(), np.int64).copy()
        for other in table["counts"][1:]:
            total += np.frombuffer(other.as_py(), np.int64)
        return pa.table({"part": [table["part"][0].as_py()], "run": [table["run"][0].as_py() // FAN_IN], "counts": [total.tobytes()]})

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for pairs, counts in zip(batch["pairs"].to_pylist(), batch["counts"].to_pylist()):
                first, counts = np.frombuffer(pairs, np.int64) >> 32, np.frombuffer(counts, np.int64)
                highest = np.zeros(first.max() + 1, np.int64)
                np.maximum.at(highest, first, counts)
                best.append((counts == highest[first]).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], [*batch.schema.names, "best"])

    left, total, step = runs.agg(F.max("run")).first()[0] or 0, runs, dense
    while step is dense or left:
        total = total.groupBy("part", F.floor(F.col("run") / FAN_IN)).applyInArrow(step, "part long, run long, counts binary")
        left, step = left // FAN_IN, added
    return index.join(total.drop("run"), "part").mapInArrow(marked, "part long, " + INDEX_SCHEMA.partition(", ")[2] + ", counts binary, best binary")


class PairTable:
    """Looks up the counts of linked pairs; those of parts that it doesn't hold count as 0."""

    def __init__(self, rows: list) -> None:
        self.index = PairIndex([(row.sizes, bytes(row.bits)) for row in rows])
        self.part = np.full(PARTS, -1)
        self.part[[row.part for row in rows]] = np.arange(len(rows))
        self.keys, self.counts = (np.frombuffer(b"".join(bytes(row[c]) for row in rows), np.int64) for c in ("pairs", "counts"))
        self.best = np.frombuffer(b"".join(bytes(row.best) for row in rows), bool)

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts, best, part = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), self.part[(keys >> 32) % PARTS]
        held = np.flatnonzero(part >= 0)
        place = self.index.places(keys[held], part[held])
        same = (place >= 0) & (self.keys[place] == keys[held])
        counts[held[same]], best[held[same]] = self.counts[place[same]], self.best[place[same]]
        return counts, best


NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def aligned_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's tokens under both tokenizers, aligned, with what the corpus says of their links.

    The first tokenizer is a byte-level one (its JSON text), the second a SentencePiece model
    that adds a blank to the front; the first gets that blank too.  Returns ``doc_id``; ``n_a`` and
    ``n_b``, the tokens; ``n_groups``, the smallest runs of tokens that cover the same bytes;
    ``n_links``, pairs of tokens that share a byte; ``n_best``, links whose pair is the first
    token's most widespread one; ``count_sum``, the sum over all links of the number of rows
    that hold the pair; and ``groups``, the ids (``a1,a2|b1;a3|b2``).

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have
    zeros and empty ``groups``, and do not count.  Repeated rows count each time, null ids are kept,
    and further columns are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    stored = scratch_path(spark, "pair-counts")
    pair_counts(texts, byte_level_json, piece_model).write.parquet(stored)
    counts = spark.read.parquet(stored)
    tables, held = [[]], 0
    for part, n_pairs in sorted(tuple(row) for row in counts.select("part", "n_pairs").collect()):
        if held + n_pairs > TABLE_PAIRS and tables[-1]:
            tables, held = [*tables, []], 0
        tables[-1].append(part)
        held += n_pairs

    def look_up(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(byte_level_json, piece_model, table.value)
            for batch in batches:
                numbers, groups = np.zeros((len(batch), len(NUMBERS)), np.int64), [""] * len(batch)
                filled = pc.fill_null(pc.not_equal(batch["text"], ""), False)
                for i, words in zip(np.flatnonzero(filled), aligner.words(batch["text"].filter(filled))):
                    if aligner.sound[words].all():
                        numbers[i] = aligner.numbers[words].sum(0)
                        groups[i] = "".join(map(aligner.groups.__getitem__, words.tolist()))[:-1]
                for column, name in enumerate(NUMBERS[-2:], len(NUMBERS) - 2):
                    numbers[:, column] += batch[name].to_numpy()
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *map(pa.array, numbers.T), pa.array(groups)],
                                                 ["doc_id", "text", *NUMBERS, "groups"])
        return aligned

    zero = F.lit(0).cast("long")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text string, {' long, '.join(NUMBERS)} long, groups string"
    found = texts.withColumns({"n_best": zero, "count_sum": zero})
    for i, parts in enumerate(tables):
        if i:  # rows wait here while the next pairs are loaded
            path = scratch_path(spark, "aligned-texts")
            found.write.parquet(path)
            found = spark.read.parquet(path)
        table = PairTable(counts.where(F.col("part").isin(parts)).collect())
        found = found.mapInArrow(look_up(spark.sparkContext.broadcast(table)), schema)
    return found.drop("text")


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level and a SentencePiece vocabulary, compared."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        found = aligned_tokens(read_table(spark, base_dir, "documents"), a.read(), b.read())
    return found.select("doc_id", *NUMBERS, F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
