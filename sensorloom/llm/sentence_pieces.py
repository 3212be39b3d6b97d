"""Encoding of texts into vocabulary pieces with the N best segmentations, and decoding.

All pieces that match somewhere in a text form a lattice.  A forward Viterbi pass finds
the best score from the start to every place.  These scores are then the exact rest cost
of an A* search that runs backwards from the end, so it yields whole segmentations from
the best downwards and opens no path that it does not need.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: The sign that stands for a blank in pieces.
BLANK = "▁"

#: Segmentations of each text that are returned.
N_BEST = 2

#: Scores are counted in millionths, so that equal paths have equal sums.
SCALE = 1_000_000

#: Characters of text that are encoded before their rows are handed on.
OUTPUT_CHARS = 2_000_000

_KNOWN_WORDS, _KNOWN_LENGTH = 500_000, 32

#: Words that this process has segmented, by vocabulary and number of segmentations; the
#: tasks that one Python worker runs in turn share them.
_known: dict[tuple[str, int], dict[str, tuple[bytes, int, tuple[int, ...], tuple[bytes, ...]]]] = {}


@dataclass
class Vocabulary:
    """Pieces with id and score, and the ids and score of the pieces for single bytes."""

    scores: dict[str, tuple[int, int]]
    byte_ids: list[int]
    byte_score: int

    def __post_init__(self) -> None:
        # Every beginning of a piece, with the piece's ids and score if it is one itself.
        self.begun = {piece[:n]: None for piece in self.scores for n in range(1, len(piece))}
        self.begun |= {piece: ((i,), score) for piece, (i, score) in self.scores.items()}
        self.bytes_of = {i: piece.replace(BLANK, " ").encode() for piece, (i, _) in self.scores.items()}
        self.bytes_of |= {i: bytes([value]) for value, i in enumerate(self.byte_ids)}
        self.name = hashlib.sha256(repr((sorted(self.scores.items()), self.byte_ids, self.byte_score)).encode()).hexdigest()
        # Words can be segmented on their own when blanks only begin pieces.
        inside = any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self.scores)
        self.parts = re.compile(f"[^{BLANK}]+|{BLANK}" if inside else rf" *[^ \n{BLANK}]+| +|\n|{BLANK}")

    def in_bytes(self, char: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in char.encode())

    def segmentations(self, part: str, n: int) -> list[tuple[int, list[int]]]:
        """The ``n`` best ways to write ``part``, as score and ids, best first.

        A character that is no piece of its own can be written in bytes.
        """
        if part == BLANK:  # the sign itself, not a blank
            return [(3 * self.byte_score, list(self.in_bytes(BLANK)))]
        text = part.replace(" ", BLANK)
        pieces, size = self.begun, len(text)
        best: list[float] = [0] + [-math.inf] * size
        ending: list[list[tuple[int, tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
        for at in range(size):
            before = best[at]
            for end in range(at + 1, size + 1):
                piece = pieces.get(text[at:end], False)
                if piece:
                    ending[end].append((at, piece[0], piece[1]))
                    if before + piece[1] > best[end]:
                        best[end] = before + piece[1]
                elif piece is False:
                    break
            if text[at] not in self.scores:
                ids = self.in_bytes(part[at])
                ending[at + 1].append((at, ids, self.byte_score * len(ids)))
                best[at + 1] = max(best[at + 1], before + self.byte_score * len(ids))
        found: list[tuple[int, list[int]]] = []
        # Of equal paths the one opened last goes on, so ties never pile up.
        queue, opened = [(-best[-1], 0, size, 0, None)], 0
        while queue and len(found) < n:
            whole, _, at, behind, path = heapq.heappop(queue)
            while at:
                # One way on keeps the score of the whole; only the others have to wait.
                onward = None
                for start, ids, score in ending[at]:
                    total = -(best[start] + score + behind)
                    if total == whole and onward is None:
                        onward = start, behind + score, (ids, path)
                    elif len(found) < n - 1:
                        opened -= 1
                        heapq.heappush(queue, (total, opened, start, behind + score, (ids, path)))
                at, behind, path = onward
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((-int(whole), ids))
        return found

    def part(self, part: str, n: int) -> tuple[bytes, int, tuple[int, ...], tuple[bytes, ...]]:
        """The best ids and their score, how much worse the next segmentations are, and their ids."""
        ways = self.segmentations(part, n)
        best, *others = (np.array(ids, np.int32).tobytes() for _, ids in ways)
        result = best, ways[0][0], tuple(ways[0][0] - s for s, _ in ways[1:]), tuple(others)
        if len(part) <= _KNOWN_LENGTH:
            known = _known.setdefault((self.name, n), {})
            if len(known) >= _KNOWN_WORDS:
                known.clear()
            known[part] = result
        return result

    def encode(self, text: str, n: int = N_BEST) -> tuple[np.ndarray, list[float], list[np.ndarray]]:
        """The ids of the best segmentation, the scores of the ``n`` best, and the ids of the others.

        The text is taken to begin with a blank, as words do.  An empty text has no pieces.
        """
        if not text:
            return np.empty(0, np.int32), [0.0], []
        known = _known.setdefault((self.name, n), {})
        parts = [known.get(p) or self.part(p, n) for p in self.parts.findall(" " + text)]
        # A way among the n best differs from the best only by the n - 1 cheapest changes.
        changes: dict[int, list[int]] = {}
        for loss, at in heapq.nsmallest(n - 1, ((loss, i) for i, p in enumerate(parts) for loss in p[2])):
            changes.setdefault(at, [0]).append(loss)
        # Each way: how much worse it is, and which part takes which of its other segmentations.
        ways: list[tuple[int, tuple[tuple[int, int], ...]]] = [(0, ())]
        for at, own in changes.items():
            ways = heapq.nsmallest(n, ((loss + more, (*changed, (at, k)) if k else changed)
                                       for loss, changed in ways for k, more in enumerate(own)))
        score, ids = sum(p[1] for p in parts), [p[0] for p in parts]
        found = []
        for _, changed in ways:
            whole = ids.copy() if changed else ids
            for at, k in changed:
                whole[at] = parts[at][3][k - 1]
            found.append(np.frombuffer(b"".join(whole), np.int32))
        return found[0], [(score - loss) / SCALE for loss, _ in ways], found[1:]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Unigram models carry log probabilities.  Models of merges carry ranks; by Zipf's law
    the logarithm of a rank stands in for them.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    of_ranks = all(model.get_score(i) == int(model.get_score(i)) for i in range(len(model)))
    score = lambda i: -math.log(2 - model.get_score(i)) if of_ranks else model.get_score(i)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): (i, round(SCALE * score(i))) for i in usual}
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return Vocabulary(scores, byte_ids, min(-SCALE * 12, min(s for _, s in scores.values())))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document.

    ``ids`` is the best segmentation, ``scores`` has the log probabilities of the
    ``n_best`` best ones (fewer if there are no more), ``other_ids`` the ids of those after
    the best, and ``restored`` tells whether decoding gives back the text.  A null text has null ids, an empty one none.  Every
    row is encoded by itself; columns other than id and text are not read.
    """
    def lists(values: pa.Array | list[np.ndarray], sizes: list[int], missing: list[bool] | None = None) -> pa.ListArray:
        if isinstance(values, list):
            values = pa.array(np.concatenate([np.empty(0, np.int32), *values]))
        starts = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
        return pa.ListArray.from_arrays(starts, values, mask=None if missing is None else pa.array(missing, pa.bool_()))

    def encode_part(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part["text"].to_pylist()
        found = [None if text is None else vocabulary.encode(text, n_best) for text in texts]
        missing = [own is None for own in found]
        ids = [() if own is None else own[0] for own in found]
        others = [[] if own is None else own[2] for own in found]
        each = [own for of_text in others for own in of_text]
        return pa.RecordBatch.from_arrays([
            part["doc_id"],
            lists([own for own in ids if len(own)], [len(own) for own in ids], missing),
            pa.array([None if own is None else own[1] for own in found], pa.list_(pa.float64())),
            lists(lists(each, [len(own) for own in each]), [len(of_text) for of_text in others], missing),
            pa.array([None if text is None else vocabulary.decode(own.tolist()) == text
                      for own, text in zip(ids, texts)], pa.bool_())],
            names=["doc_id", "ids", "scores", "other_ids", "restored"])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy().cumsum() // OUTPUT_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for start, stop in zip(cuts, cuts[1:]):
                yield encode_part(batch.slice(start, stop - start))

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encoded, f"doc_id {kind}, ids array<int>, scores array<double>,"
                                 " other_ids array<array<int>>, restored boolean")
            .select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "scores", "other_ids",
                    "restored"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts behind the ``ids`` of ``encode_documents``; null ids give a null text."""
    @F.pandas_udf("string")
    def text_of(ids):
        return ids.map(lambda own: None if own is None else vocabulary.decode(own.tolist()))

    return encoded.select("doc_id", text_of("ids").alias("text"))


def vocabulary_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in pieces."""
    return encode_documents(read_table(spark, base_dir, "documents"), load_vocabulary(vocabulary_path()))
