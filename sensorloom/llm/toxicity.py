"""Toxicity scores that see through disguised spelling.

Words written with digits and symbols for letters, with letters repeated or spaced out,
are seen as sent through a noisy channel.  Each of them opens a lattice of possible
letters and word boundaries, and the Viterbi path under the common words and a character
trigram model of the documents is taken for what was meant.  The restored words are then
scored by terms learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: Labelled toxic documents in which a term must occur, and its least share of toxic ones.
LEAST_DOCUMENTS, LEAST_PRECISION = 3, 0.9

#: From this score on a document is toxic.
THRESHOLD = 0.3

#: Score of a document without any toxic term.
FLOOR = 0.01

#: Letters that a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}

#: Times that a toxic document is explained at most, and the share of all toxic documents
#: that a term must help to explain when they have been explained before.
EXPLAINED, LEAST_SHARE = 3, 0.05

#: Log probability that a symbol or a digit was put in and means nothing.
INSERTED, INSERTED_DIGIT = -3.0, -9.0

#: Common words that the lattice knows, and the log probability that a word is none of them.
COMMON_WORDS, UNCOMMON = 50_000, -3.0

_CLASSES = 28  # no letter, a to z, any other letter
_REPEATED = re.compile(r"(.)\1\1+")
_RUN = re.compile(r"(.)(?: ?\1)*")  # one character, again and again, maybe spaced out
# What may part two words inside a token: marks that stand for no letter, or any marks.
_PARTING = re.compile(rf"(?:[^\w{re.escape(''.join(STANDS_FOR))}]|_)+"), re.compile(r"[\W_]+")
_BEFORE, _AFTER = "\"#%&'()*,-./:;<=>?[\\]^_`{}~!|+", "\"#$%&'()*,-./:;<=>?@[\\]^_`{|}~!+"
_CACHED = 400_000


def _letter_classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("?")] = 27  # what encoding puts for characters beyond ASCII
    return table


def _count_trigrams(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table, total = _letter_classes(), np.zeros(_CLASSES ** 3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            if text:
                at = table[np.frombuffer(text.replace("?", " ").lower().encode("ascii", "replace"), np.uint8)]
                at = np.concatenate(([0, 0], at, [0]))
                total += np.bincount((at[:-2] * _CLASSES + at[1:-1]) * _CLASSES + at[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"trigram": seen, "n": total[seen]})


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a letter after two others, from the whole texts of all documents.

    There are 28 classes of letters, so at most 28 ** 3 sums reach the driver.
    """
    counts = (docs.select(F.col(text_col).alias("text")).mapInPandas(_count_trigrams, "trigram long, n long")
              .groupBy("trigram").agg(F.sum("n").alias("n")).collect())
    table = np.full(_CLASSES ** 3, 0.1)
    for row in counts:
        table[row.trigram] += row.n
    table = table.reshape(_CLASSES, _CLASSES, _CLASSES)
    return np.log(table / table.sum(axis=2, keepdims=True))


def common_words(docs: DataFrame) -> dict[str, float]:
    """Log probability of the most frequent words, at most ``COMMON_WORDS``."""
    counts = (docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")).where("word <> ''")
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect())
    total = sum(row["count"] for row in counts)
    return {row.word: math.log(row["count"] / total) for row in counts}


@dataclass
class Restorer:
    """Reads the words of a text as they were meant."""

    model: np.ndarray
    common: dict[str, float]
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.begun = {word[:n] for word in self.common for n in range(len(word) + 1)}
        self.letters = self.model.tolist()

    def __reduce__(self) -> tuple:
        return Restorer, (self.model, self.common)

    def decode(self, word: str) -> tuple[str, ...]:
        """The likeliest words behind a word or a row of spaced letters, by Viterbi over its lattice.

        A path's state is its last two letters and, while the word may still become a
        common one, all its letters.  Common words count by their own probability, others
        by that of their letters.
        """
        model, begun, common = self.letters, self.begun, self.common
        classes = lambda ch: ord(ch) - 96 if "a" <= ch <= "z" else 27

        def ended(a: int, b: int, own: str | None, score: float, before: float) -> float:
            if own is None:
                return score + model[a][b][0]
            return max(score + model[a][b][0] + UNCOMMON, before + common.get(own, -math.inf))

        # Score, score without the letters of the last word, and the outputs so far.
        paths: dict[tuple, tuple] = {(0, 0, ""): (0.0, 0.0, None)}
        for found in _RUN.finditer(word):
            ch, run = found[1], found[0].count(found[1])
            letters = ch if ch.isalpha() else STANDS_FOR.get(ch, "")
            # Two of a letter may be meant; three or more are never.
            options = [(letter * times, 0.0) for letter in letters for times in {min(run, 2), 1 if run > 2 else min(run, 2)}]
            if ch != " " and " " in found[0]:
                options += [(f"{letter} {letter}", 0.0) for letter in letters]
            if not ch.isalpha():
                cost = INSERTED_DIGIT if ch.isdigit() else INSERTED
                options.append(("", cost * run if letters else 0.0))
                if not ch.isdigit():
                    options.append((" ", cost * run if letters else 0.0))
            after: dict[tuple, tuple] = {}
            for (a, b, own), (score, before, path) in paths.items():
                for option, cost in options:
                    p, q, word_own, total, start = a, b, own, score + cost, before + cost
                    for letter in option:
                        if letter != " ":
                            c = classes(letter)
                            total += model[p][q][c]
                            p, q = q, c
                            if word_own is not None:
                                word_own += letter
                                if word_own not in begun:
                                    word_own, total = None, total + UNCOMMON
                        elif word_own != "":
                            total = start = ended(p, q, word_own, total, start)
                            p, q, word_own = 0, 0, ""
                    state = p, q, word_own
                    if state not in after or total > after[state][0]:
                        after[state] = total, start, (option, path) if option else path
            paths = after
        best = max(paths, key=lambda state: ended(*state, *paths[state][:2]) if state[2] != "" else paths[state][0])
        path = paths[best][2]
        outputs = []
        while path:
            outputs.append(path[0])
            path = path[1]
        return tuple("".join(reversed(outputs)).split())

    def read(self, token: str) -> tuple[str, ...]:
        """The words behind a token: itself, without marks around it, if it is plainly spelt.

        Marks inside a token may disguise one word or part several, so the parts are read too.
        """
        if token in self.known:
            return self.known[token]
        plain = token.rstrip(_AFTER)
        core = plain.lstrip(_BEFORE)
        if not any(map(str.isalpha, core)):
            words = core,
        elif core.isalpha() and not _REPEATED.search(core):
            words = core,
        else:
            words = self.decode(core)
            for parting in _PARTING:
                parts = set(parting.split(core))
                if parts != {core}:
                    words += tuple(word for part in parts if part for word in self.read(part))
        if len(self.known) >= _CACHED:
            self.known.clear()
        self.known[token] = words
        return words

    def words(self, text: str | None) -> set[str]:
        """All different words of a text; single letters in a row are also read as the words they spell."""
        tokens = (text or "").lower().split()
        found = {word for token in set(tokens) for word in self.read(token)}
        row: list[str] = []
        for token in [*tokens, ""]:
            if len(token) == 1:
                row.append(token)
            elif row:
                if len(row) > 3:
                    found.update(self.read(" ".join(row)))
                row = []
        return found


def terms_of(word: str) -> list[str]:
    """What is looked up for a word: the word itself and its first four, five and six letters."""
    return [f"{word} "] + [word[:n] for n in (4, 5, 6) if len(word) >= n]


def _related(term: str, other: str) -> bool:
    """Whether two terms may come from one word, so that one adds nothing to the other."""
    return term.strip().startswith(other.strip()) or other.strip().startswith(term.strip())


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled documents but those that are held out.

    The labels, two numbers each, are broadcast, so no text is shuffled."""
    known = (labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def learn_terms(labelled: DataFrame, restorer: Restorer) -> dict[str, float]:
    """Terms that mark toxic documents, each with the share of toxic ones among those with it.

    Terms are taken while they explain toxic documents that earlier terms leave open, so
    words that only happen to stand in several copies of one text are left out.
    """
    def doc_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for term in {t for word in restorer.words(text) for t in terms_of(word)}:
                    counts.setdefault(term, [0, 0])[toxic] += 1
            yield pd.DataFrame([(t, a, b) for t, (a, b) in counts.items()], columns=["term", "clean", "toxic"])

    marking = {row.term: row.toxic / (row.clean + row.toxic + 0.5) for row in (
        labelled.mapInPandas(doc_terms, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS)
               & (F.col("toxic") >= LEAST_PRECISION * (F.col("clean") + F.col("toxic")))).collect())}

    def toxic_docs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, term) for doc, text in zip(batch["doc_id"], batch["text"])
                     for term in {t for word in restorer.words(text) for t in terms_of(word)} if term in marking]
            yield pd.DataFrame(found, columns=["doc_id", "term"])

    # Documents with the same terms are alike here, so each set of terms goes to the driver once.
    alike = (labelled.where("toxic = 1").mapInPandas(toxic_docs, "doc_id long, term string")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
             .groupBy("terms").agg(F.count(F.lit(1)).alias("n")).collect())
    sizes = [row.n for row in alike]
    holding: dict[str, set[int]] = {}
    for i, row in enumerate(alike):
        for term in row.terms:
            holding.setdefault(term, set()).add(i)
    documents = lambda held: sum(sizes[i] for i in held)
    signs = [0] * len(alike)
    terms: dict[str, float] = {}
    for times in range(EXPLAINED):
        least = max(LEAST_DOCUMENTS, LEAST_SHARE * sum(sizes) if times else 0)
        open_docs = {t: {i for i in held if signs[i] <= times} for t, held in holding.items()
                     if not any(_related(t, taken) for taken in terms)}
        while open_docs:
            best = max(open_docs, key=lambda t: (documents(open_docs[t]), marking[t], t))
            explained = open_docs.pop(best)
            if documents(explained) < least:
                break
            terms[best] = marking[best]
            for i in holding[best]:
                signs[i] += 1
            open_docs = {t: left for t, held in open_docs.items()
                         if (left := held - explained) and not (times and _related(t, best))}
    return terms


def toxicity_score(text: Column, restorer: Restorer, terms: dict[str, float]) -> Column:
    """Score of a text from 0 to 1; higher means likelier toxic.

    Each toxic term found counts as an independent sign.  Texts without any, null and
    empty ones too, get ``FLOOR``.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        doubt: dict[str, float] = {}
        for batch in batches:
            scores = []
            for own in batch:
                clean = 1 - FLOOR
                for word in restorer.words(own):
                    if word not in doubt:
                        if len(doubt) >= _CACHED:
                            doubt.clear()
                        doubt[word] = 1 - max((terms.get(t, 0.0) for t in terms_of(word)), default=0.0)
                    clean *= doubt[word]
                scores.append(1 - clean)
            yield pd.Series(scores, dtype="float64")

    return scored(text)


def learned_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Learn from the labelled documents; gives the score of the column ``text``."""
    labelled = labelled_documents(docs, labels)
    restorer = Restorer(character_model(docs), common_words(labelled))
    return toxicity_score(F.col("text"), restorer, learn_terms(labelled, restorer))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents, after learning from the labelled ones that are not held out.

    Only the text is looked at, and every row gets a score, also rows that repeat.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        learned_score(docs, labels).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
