"""Finds windows of a text that also start in an earlier document.

Shared by the removal of repeated passages by words and by bytes.  A window is ``size``
units (words or bytes) in a row.  Moving every window of a corpus is out of the question,
so windows travel in pieces:

* the *anchor* of a window is the least identifier among its ``gram``-unit strings, which
  equal windows have in common; neighbouring windows mostly share theirs and form a piece;
* pieces whose anchor stands in one document only hold no repeats and go no further;
* of equal pieces the one in the smallest document is the source, all others are repeats;
* where one anchor has several different pieces, their windows get a second, longer anchor,
  and only those whose second anchor stands in several documents are compared one by one.

Documents are never told which pieces they have in common with others, only which they
are the source of; so a passage that is in every third document costs one row per scan
task and one for its source.  Identifiers have 64 bits, those of anchors 40: they only
narrow the search, so anchors that are equal by chance cost a comparison and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text that are looked at together; a longer text is looked at by itself.
CHUNK_BYTES = 1 << 19

_ANCHOR_SHIFT = np.uint64(24)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_IDS = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifier of two strings put together, from their identifiers."""
    both = left * _ODD
    both += right
    both ^= both >> np.uint64(31)
    both *= np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(29)
    return both


def string_ids(units: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of all strings of each length, by doubling.

    The identifier of twice the length is made of those at the start and halfway, so each
    level is reused for all longer strings.
    """
    levels = {1: units}
    while 2 * max(levels) <= max(lengths):
        half = max(levels)
        levels[2 * half] = joined(levels[half][:-half], levels[half][half:])
    found = []
    for length in lengths:
        have = 1 << (length.bit_length() - 1)
        ids = levels[have]
        while have < length:
            more = 1 << ((length - have).bit_length() - 1)
            count = len(units) - have - more + 1
            ids = joined(ids[:count], levels[more][have:have + count])
            have += more
        found.append(ids)
    return found


def least_of(ids: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` identifiers in a row."""
    span = 1
    while 2 * span <= width:
        ids, span = np.minimum(ids[:-span], ids[span:]), 2 * span
    return ids if span == width else np.minimum(ids[:span - width], ids[width - span:])


def shortened(anchors: np.ndarray) -> np.ndarray:
    """The last 40 bits, which tell more than the first: the least identifiers begin with zeros."""
    return anchors << _ANCHOR_SHIFT >> _ANCHOR_SHIFT


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Identifier of every byte, and the text that it is in."""
    return _BYTE_IDS[np.frombuffer(b"".join(texts), np.uint8)], np.repeat(np.arange(len(texts)), list(map(len, texts)))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Identifier of every word between ASCII white space, and the text that it is in."""
    raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    while len(_powers[0]) <= len(raw):
        more = np.full(2 * len(raw), _ODD)
        more[0] = 1
        back = np.full(2 * len(raw), np.uint64(pow(int(_ODD), -1, 2 ** 64)))
        back[0] = 1
        _powers[:] = np.cumprod(more), np.cumprod(back)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(_BYTE_IDS[raw] * _powers[0][:len(raw)])
    words = (sums[ends - 1] - sums[starts - 1]) * _powers[1][starts]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    return joined(words, (ends - starts).astype(np.uint64)), np.searchsorted(begins, starts, "right") - 1


@dataclass
class Pieces:
    """The pieces of some texts: their text, windows from ``start`` to before ``stop``, anchor and identifier."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    own: np.ndarray
    window_ids: np.ndarray
    longer_ids: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray, text: np.ndarray, size: int, gram: int) -> Pieces:
        if len(units) < size:
            none = np.empty(0, np.int64)
            return cls(none, none, none, *[none.view(np.uint64)] * 4)
        longer = 1 << (size.bit_length() - 1)
        grams, longer_grams, windows = string_ids(units, gram, longer, size)
        anchors = least_of(grams, size - gram + 1)
        first, last = text[:len(windows)], text[size - 1:]
        new = np.ones(len(windows), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
        start = np.flatnonzero(new)
        run = np.arange(len(windows)) - np.repeat(start, np.diff(np.append(start, len(windows))))
        # The first and the last window of a piece must cover it, so long runs are cut.
        start = np.flatnonzero(run % (size - gram + 1) == 0)
        stop = np.append(start[1:], len(windows))
        inside = first[start] == last[start]
        start, stop = start[inside], stop[inside]
        own = joined(joined(windows[start], windows[stop - 1]), (stop - start).astype(np.uint64))
        return cls(first[start], start, stop, shortened(anchors[start]), own, windows, longer_grams)

    @cached_property
    def second(self) -> np.ndarray:
        """Of every window, the least identifier of its strings that are at least half as long."""
        return shortened(least_of(self.longer_ids, len(self.longer_ids) - len(self.window_ids) + 1))

    def among(self, ids: np.ndarray, lists: pa.ListArray, text: np.ndarray | None = None) -> np.ndarray:
        """Whether each identifier is in the list that its text got."""
        text = self.text if text is None else text
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        have = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        if not len(have):
            return np.zeros(len(ids), bool)
        have = np.sort(joined(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64), have))
        keys = joined(text.astype(np.uint64), ids)
        return have[np.minimum(np.searchsorted(have, keys), len(have) - 1)] == keys

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and texts of all windows of some pieces."""
        sizes = self.stop[which] - self.start[which]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[which] - ends + sizes, sizes)
        return places, np.repeat(self.text[which], sizes)

    def contested(self, which: np.ndarray, shared: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Places and texts of the windows of some pieces whose second anchor is in the list that their text got."""
        places, text = self.windows(which)
        found = self.among(self.second[places], shared, text)
        return places[found], text[found]


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and compressed texts with their ``size`` in bytes: texts that wait in a shuffle take less disk."""
    codec = pa.Codec("zstd", 1)
    for chunk, texts in text_chunks(batches):
        yield pa.RecordBatch.from_arrays([chunk["key"], pa.array(map(len, texts), pa.int64()), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                                         names=["key", "size", "text"])


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows some texts at a time, with these texts as bytes; those that come with a ``size`` are unpacked."""
    codec = pa.Codec("zstd")
    for batch in batches:
        column, unpack = batch["text"].cast(pa.large_binary()), "size" in batch.schema.names
        lengths = batch["size"] if unpack else pc.binary_length(column)
        sizes = lengths.to_numpy().cumsum() // CHUNK_BYTES if len(column) else np.empty(0)
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(column)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                texts = column.slice(start, stop - start).to_pylist()
                if unpack:
                    texts = [codec.decompress(t, n, asbytes=True) if n else b"" for t, n in zip(texts, lengths.slice(start, stop - start).to_pylist())]
                yield batch.slice(start, stop - start), texts


def _rows(chunk: pa.RecordBatch, text: np.ndarray, **ids: np.ndarray) -> pa.RecordBatch:
    """One row for each different tuple of document and identifiers."""
    order = np.lexsort([*ids.values(), text])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(x[order]) != 0 for x in (text, *ids.values())], axis=0)
    order = order[new]
    return pa.RecordBatch.from_arrays([chunk["key"].take(pa.array(text[order]))] + [
        pa.array(x[order].view(np.int64)) for x in ids.values()], names=["key", *ids])


def _first_rows(chunk: pa.RecordBatch, text: np.ndarray, **ids: np.ndarray) -> pa.RecordBatch:
    """One row for each different tuple of identifiers, with the smallest document that has it."""
    keys = chunk["key"].to_numpy()[text]
    order = np.lexsort([keys, *ids.values()])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(x[order]) != 0 for x in ids.values()], axis=0)
    order = np.sort(order[new])  # rows of a document together take less room
    return pa.RecordBatch.from_arrays([pa.array(keys[order])] + [pa.array(x[order].view(np.int64)) for x in ids.values()],
                                      names=["key", *ids])


@dataclass
class Repeats:
    """A search for repeated windows of ``size`` units; anchors are strings of ``gram`` units."""

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    size: int
    gram: int

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            units, text = self.units(texts)
            if len(units) >= self.size:
                anchors = least_of(string_ids(units, self.gram)[0], self.size - self.gram + 1)
                first, new = text[:len(anchors)], text[:len(anchors)] == text[self.size - 1:]
                new[1:] &= (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1])
                yield _rows(chunk, first[new], anchor=shortened(anchors[new]))

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            pieces = Pieces.of(*self.units(texts), self.size, self.gram)
            shared = pieces.among(pieces.anchor, chunk["anchors"])
            yield _first_rows(chunk, pieces.text[shared], anchor=pieces.anchor[shared], piece=pieces.own[shared])

    def second_anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            pieces = Pieces.of(*self.units(texts), self.size, self.gram)
            places, text = pieces.windows(pieces.among(pieces.own, chunk["branching"]))
            second = pieces.second[places]
            new = np.ones(len(places), bool)
            new[1:] = (np.diff(second) != 0) | (np.diff(text) != 0)
            yield _rows(chunk, text[new], anchor=second[new])

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            pieces = Pieces.of(*self.units(texts), self.size, self.gram)
            places, text = pieces.contested(pieces.among(pieces.own, chunk["branching"]), chunk["second"])
            yield _first_rows(chunk, text, window=pieces.window_ids[places])

    def removed(self, chunk: pa.RecordBatch, texts: list[bytes]) -> list[np.ndarray]:
        """For every text, whether each of its units is covered by a repeated window."""
        units, text = self.units(texts)
        pieces = Pieces.of(units, text, self.size, self.gram)
        shared = pieces.among(pieces.anchor, chunk["anchors"])
        branching = shared & pieces.among(pieces.own, chunk["branching"])
        copied = shared & ~branching & ~pieces.among(pieces.own, chunk["sources"])
        places, owner = pieces.contested(branching, chunk["second"])
        places = places[~pieces.among(pieces.window_ids[places], chunk["windows"], owner)]
        edges = np.zeros(len(units) + 1, np.int64)
        np.add.at(edges, pieces.start[copied], 1)
        np.add.at(edges, pieces.stop[copied] + self.size - 1, -1)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + self.size, -1)
        covered = np.cumsum(edges[:-1]) > 0
        return np.split(covered, np.searchsorted(text, np.arange(1, len(texts))))

    def texts_with_sources(self, docs: DataFrame) -> DataFrame:
        """``key`` and packed ``text`` of ``docs`` with the lists that ``removed`` needs."""
        lists = lambda rows, **of: rows.groupBy("key").agg(*[F.collect_list(c).alias(n) for n, c in of.items()])
        same = Window.partitionBy("anchor")
        differs = lambda name: F.min(name).over(same) < F.max(name).over(same)
        # Windows over the rows themselves move each row once; a join with counts would move it twice.
        shared = lambda rows: rows.withColumn("shared", differs("key")).where("shared")
        anchors = shared(docs.mapInArrow(self.anchors, "key long, anchor long"))
        given = docs.mapInArrow(packed, "key long not null, size long, text binary").join(lists(anchors, anchors="anchor"), "key", "left")
        pieces = (given.where("anchors is not null").select("key", "size", "text", "anchors")
                  .mapInArrow(self.pieces, "key long, anchor long, piece long").withColumn("forks", differs("piece"))
                  .groupBy("anchor", "piece").agg(F.min("key").alias("key"), F.first("forks").alias("forks")))
        given = given.join(lists(pieces, sources=F.when(~F.col("forks"), F.col("piece")),
                                 branching=F.when(F.col("forks"), F.col("piece"))), "key", "left")
        # Asking for the sources, too, leaves all uses of the lists the same columns, so Spark makes them once.
        second = shared(given.where("size(branching) > 0 and size(sources) >= 0").select("key", "size", "text", "branching")
                        .mapInArrow(self.second_anchors, "key long, anchor long"))
        given = given.join(lists(second, second="anchor"), "key", "left")
        windows = (given.where("second is not null and size(sources) >= 0").select("key", "size", "text", "branching", "second")
                   .mapInArrow(self.windows, "key long, window long")
                   .groupBy("window").agg(F.min("key").alias("key")))
        return given.join(lists(windows, windows="window"), "key", "left")
