"""Each text operator against a brute-force version or a round trip, on small invented
documents that include nulls, empty texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from sensorloom.llm import (decontamination, exact_dedup, licenses, page_extraction, passages, sentence_pieces,
                            sharding, similarity_join, substrings, toxicity)
from sensorloom.llm.labelled_pages import labelled_page
from sensorloom.llm.repeats import Repeats, byte_units

SCHEMA = "doc_id long, text string, key string, words int, run int"


def rows(seed: int = 3) -> list[tuple]:
    """Made-up texts that share passages, with odd ones in between."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 3)))
    shared = [[word() for _ in range(30)] for _ in range(3)]
    texts: list[str | None] = [None, "", " \n\t", "a", "A  b", "a b", "ab", "x" * 3000, "é" * 70, "a " * 400]
    for _ in range(50):
        words = [word() for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.6:
            passage = rng.choice(shared)
            words[3:3] = passage[rng.randint(0, 9):rng.randint(12, 30)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    for at in rng.choices(range(10, 60), k=25):
        words = texts[at].split()
        words[rng.randrange(len(words))] = word()
        texts += [texts[at], " ".join(words)]
    return [(i, text, "k", 1, 2) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def without_repeats(units: dict[int, list], size: int) -> dict[int, tuple[list, int, int]]:
    """Units kept, number removed and number of gaps, by comparing all windows."""
    first: dict = {}
    for doc, own in sorted(units.items()):
        for at in range(len(own) - size + 1):
            first.setdefault(tuple(own[at:at + size]), doc)
    result = {}
    for doc, own in units.items():
        gone = {place for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < doc
                for place in range(at, at + size)}
        result[doc] = ([u for i, u in enumerate(own) if i not in gone], len(gone), sum(i - 1 not in gone for i in gone))
    return result


def test_repeated_passages(docs):
    expected = without_repeats({r[0]: (r[1] or "").encode().split() for r in rows()}, 13)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert sum(gone for _, gone, _ in expected.values()) > 100
    for doc, (kept, gone, _) in expected.items():
        assert (found[doc].n_removed, found[doc].kept) == (gone, b" ".join(kept).decode())
        assert found[doc].kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()


def test_repeated_substrings(docs):
    expected = without_repeats({r[0]: list((r[1] or "").encode()) for r in rows()}, 50)
    found = {r.doc_id: r for r in substrings.repeated_substrings(docs).collect()}
    for doc, (kept, gone, spans) in expected.items():
        assert (found[doc].n_removed, found[doc].n_spans, bytes(found[doc].kept)) == (gone, spans, bytes(kept))


def test_short_strings_in_common_move_no_windows(spark):
    """Windows are compared one by one only where documents share more than a first anchor."""
    rng = random.Random(5)
    letters = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    texts = spark.createDataFrame([(i, f"{letters()} with several words in common {letters()}") for i in range(60)], "key long, text string")
    found = Repeats(byte_units, 50, 16).texts_with_sources(texts).collect()
    assert sum(len(r.branching or ()) for r in found) > 20
    assert not any(r.windows for r in found)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_similar_documents(docs, words, percent):
    sets = {}
    for doc, text, *_ in rows():
        own = (text or "").encode().lower().split()
        sets[doc] = {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    component = {doc: doc for doc in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in similarity_join.similar_documents(docs, words=words, percent=percent).collect()}
    assert found == {doc: (len(own), component[doc]) for doc, own in sets.items()}


def test_exact_duplicates(docs):
    groups: dict[str, list] = {}
    for doc, text, *_ in rows():
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc))
    expected = {doc: (min(group)[1], len(group)) for group in groups.values() for _, doc in group}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_runs_merge_to_the_same_result_in_any_number_of_rounds(docs):
    digests = exact_dedup.text_digests(docs)
    results = {frozenset(exact_dedup.merge_runs(digests, tasks).collect()) for tasks in (5, 300, 5000)}
    assert len(results) == 1


def test_sharding_moves_rows_only_into_a_new_shard(docs):
    found = sharding.shard_documents(docs, shards=4, parts=3).collect()
    assert len(found) == len(rows())
    for shard in range(4):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 40_000).astype(np.uint64)
    assert np.bincount(sharding.jump_hash(keys, 40)).min() > 800


def test_segmentations_are_the_best_of_all_and_decode_to_the_text():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "aba"]
    vocabulary = sentence_pieces.Vocabulary({p: (i, -(i + 3)) for i, p in enumerate(pieces)}, list(range(100, 356)), -50)

    def every(text: str) -> list[int]:
        if not text:
            return [0]
        return [vocabulary.scores[text[:n]][1] + rest for n in range(1, min(4, len(text)) + 1)
                if text[:n] in vocabulary.scores for rest in every(text[n:])]

    for text in (" ab", " abab", " ababaab"):
        best = sorted(every(text.replace(" ", "▁")), reverse=True)[:6]
        assert [score for score, _ in vocabulary.segmentations(text, 6)] == best
    for text in ("ab  aba\n", "▁ a", " ", "é中\x00", "ab" * 3000, ""):
        assert vocabulary.decode(vocabulary.encode(text)[0].tolist()) == text
    whole = " ab ba aba".replace(" ", "▁")
    scores = [s * sentence_pieces.SCALE for s in vocabulary.encode("ab ba aba", 4)[1]]
    assert [round(s) for s in scores] == sorted(every(whole), reverse=True)[:4]
    score_of = {i: score for i, score in vocabulary.scores.values()}
    best, scores, others = vocabulary.encode("ab ba aba", 4)
    assert len({tuple(ids.tolist()) for ids in (best, *others)}) == 4
    for ids, score in zip((best, *others), scores, strict=True):
        assert vocabulary.decode(ids.tolist()) == "ab ba aba"
        assert sum(score_of[i] for i in ids.tolist()) == round(score * sentence_pieces.SCALE)


def test_encoded_documents_decode_to_their_texts(docs):
    vocabulary = sentence_pieces.load_vocabulary(sentence_pieces.vocabulary_path())
    encoded = sentence_pieces.encode_documents(docs, vocabulary)
    assert encoded.where("not restored").isEmpty()
    for row in encoded.where("ids is not null").collect():
        assert len(row.other_ids) == len(row.scores) - 1 and row.ids not in row.other_ids
        assert all(vocabulary.decode(ids) == vocabulary.decode(row.ids) for ids in row.other_ids)
    assert dict(sentence_pieces.decode_documents(encoded, vocabulary).collect()) == {r[0]: r[1] for r in rows()}


def test_leaked_items_are_found_with_other_values(spark):
    # Invented questions; the second has other values, the third uses one value for two.
    items = [(1, "Yesterday in town Tom bought 12 apples and Ann bought 30 apples, so how many more did Ann buy?"),
             (2, "short one"), (3, None)]
    docs = [(1, "Intro words here. " + items[0][1] + " And more."),
            (2, "Yesterday in town Bob bought 7 apples and Eva bought 55 apples, so how many more did Eva buy?"),
            (3, "Yesterday in town Bob bought 7 apples and Bob bought 7 apples, so how many more did Bob buy?"),
            (4, "Something else that has nothing to do with fruit or with people who buy it."), (5, None), (6, "")]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 1, True), (2, 1, False)}


def test_leaked_items_with_names_that_open_sentences_or_one_value_changed(spark):
    # Invented questions.
    items = [(1, "Anna has 12 apples. Ben has 7 apples. Anna gives Ben 3 apples. How many apples does Ben have?"),
             (2, "The red box holds 12 pens and the blue box on the upper shelf next to the old wooden door holds"
                 " 12 pens as well, so what is the number of pens in both of them?")]
    docs = [(1, "Mia has 20 apples. Tom has 9 apples. Mia gives Tom 4 apples. How many apples does Tom have?"),
            (2, "so, " + items[0][1].replace("How", "how").replace("Ben has", "ben has")),
            (3, items[1][1].replace("12", "13", 1)), (4, items[1][1]),
            (5, "Mia has 20 pears. Tom eats 9 plums. Mia sees Tom at school. How old is Tom now?")]
    found = decontamination.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {
        (1, 1, False), (2, 1, True), (3, 2, False), (4, 2, True)}


def test_license_labels(spark):
    texts = ["Use the MIT-License or the mit license.", "GNU General, Public License", "gnu general license", None, "",
             "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and its"
             " associated documentation files", "cc by cc by"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(6, texts[6], 0)],
                                 "doc_id long, text string, pair int")
    found = sorted(tuple(r)[:7] for r in licenses.license_labels(docs).collect())
    assert [r[1:3] + r[5:] for r in found] == [
        (8, 2, "mit", "mit"), (4, 1, "gpl", "gpl"), (3, 0, "", ""), (0, 0, "", ""), (0, 0, "", ""),
        (20, 0, "", "mit"), (4, 2, "cc-by", "cc-by"), (4, 2, "cc-by", "cc-by")]
    assert found[0][3:5] == (2, 6)


def test_toxicity_is_learned_and_seen_through_disguise(spark):
    rng = random.Random(5)
    # Made-up insults and filler words.
    word = lambda: "".join(rng.choices(["la", "mo", "ti", "re", "su", "ne"], k=rng.randint(1, 4)))
    text = lambda toxic: " ".join([word() for _ in range(30)] + ["grobnik", "plonker"][:toxic * 2])
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    docs = [(i, text(toxic)) for i, toxic in labels] + [
        (1000, "la mo gr0bn1k ti"), (1001, "la p l o n k e r mo"), (1002, "la mo ti"), (1003, None), (1004, ""),
        (1005, "mo la a g r o b n i k"), (1006, "ti r a p l 0 n k e r mo"), (1007, "la t i r e s u n e mo"),
        (1008, "la mo-grobnik ti"), (1009, "la mo,pl0nker"), (1010, "re l'grobnik"), (1011, "su/plonker/mo"), (1012, "la-mo,ti/re"),
        (1013, f"la gr{'o' * 90}bnik"), (1014, f"mo pl{'.' * 90}onker"), (1015, "la" * 5000 + "1")]
    found = {r.doc_id: r for r in toxicity.toxicity(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held_out = [found[i].predicted == toxic for i, toxic in labels if found[i].held_out]
    assert len(held_out) > 50 and all(held_out)
    assert [found[i].predicted for i in range(1000, 1005)] == [1, 1, 0, 0, 0]
    assert [found[i].predicted for i in range(1005, 1016)] == [1, 1, 0, 1, 1, 1, 1, 0, 1, 1, 0]


def test_toxicity_learns_from_every_labelled_document(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'la mo' AS text")
    labels = docs.selectExpr("doc_id", "doc_id % 2 = 0 AS toxic")
    learned = toxicity.labelled_documents(docs, labels)
    assert learned.count() == docs.where(~toxicity.is_held_out(docs.doc_id)).count() > 20_000


def test_notices_need_their_distinguishing_words(spark):
    texts = {"Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa", "licensed under cc by-nc 4.0.": "cc-by,cc-by-nc",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
             "This work is licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_labels(docs).collect()}
    assert list(texts.values()) == [found[i] for i in range(len(texts))]


def test_self_closed_drawings_hide_nothing():
    page = "<article><p>One <svg/> two<math/></p><svg><path d='x'/><title>no</title></svg><p>Three</p></article>"
    assert " ".join(b.text for b in page_extraction.page_blocks(page)) == "One two Three"


def test_page_extraction_on_pages_that_were_not_learned():
    field = page_extraction.fit_field(labelled_page(seed) for seed in range(400))
    right = 0
    for seed in range(10_000, 10_200):
        page = labelled_page(seed)
        main = "\n\n".join(b.text for b in page_extraction.page_blocks(page) if b.main)
        right += field.main_text(page, {}) == main
    assert right >= 180
    page = "<nav>Home</nav><article><h1>A &amp; B</h1><p>One<br>two  <b>three<p>Four.</article><footer>&copy; x</footer>"
    assert field.main_text(page, {}) == "A & B\n\nOne two three\n\nFour."
    for rest in ("<body>" + page, page, "</head><body>" + page):
        head = "<html><head><meta charset=utf-8><title>Title</title><style>p {}</style><noscript><p>Hint</p></noscript>"
        assert field.main_text(head + rest, {}) == "A & B\n\nOne two three\n\nFour."
    assert [b.text for b in page_extraction.page_blocks("<head><title>Title</title>\nPlain text")] == ["Plain text"]
    assert field.main_text(None, {}) == field.main_text("", {}) == ""


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for operator in (passages.repeated_passages, substrings.repeated_substrings, similarity_join.similar_documents,
                     exact_dedup.exact_duplicates, sharding.shard_documents, licenses.license_labels):
        assert operator(docs).collect() == []
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(docs, labels).collect() == []
    assert decontamination.leaked_items(docs, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
