"""Aligned tokens against a plain comparison of whole texts, on made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorloom.llm import token_alignment
from sensorloom.llm.pair_index import PairIndex, build_part

SCHEMA = "doc_id long, text string, run int, part string, counts int"


def rows(seed: int = 11) -> list[tuple]:
    rng = random.Random(seed)
    pieces = ["the", "Über", "naïve", "😀", "don't", "12,345.67", "\n", " ", "  ", "\t", "日本語", "x" * 40, "<|endoftext|>", "<s>", "a\n", ".", "é", "internationalisation"]
    texts: list[str | None] = [None, "", " ", "  ", "a ", " a", "\n b", "a▁b", "▁", "<0x41>", "\x00 x", "a\x1c b", "word " * 5000, "　 q   r"]
    texts += [rng.choice(["", " "]).join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [" ".join(rng.choices(pieces, k=12)) for _ in range(50)]
    return [(i, text, 1, "p", None) for i, text in enumerate(texts)] + [(3, "the end", 1, None, 2)] * 2 + [(None, "the end", None, None, None)]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Numbers and groups of each text, by comparing every pair of whole-text tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    all_links, found = Counter(), []
    for text in texts:
        spans = []
        if text:
            for ids, bytes_of in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: token_alignment._byte_level_bytes(a.id_to_token(i))),
                                  (b.encode(text), lambda i: token_alignment._piece_bytes(b.id_to_piece(i)))):
                ends = np.cumsum([len(bytes_of(i)) for i in ids]).tolist()
                spans.append(list(zip(ids, [0, *ends], ends)))
                if b"".join(map(bytes_of, ids)) != (" " + text).encode():
                    spans = []
                    break
        if not spans:
            found.append(([], [], [], ""))
            continue
        links, first = [], 0
        for i, start, end in spans[0]:
            while spans[1][first][2] <= start:
                first += 1
            at = first
            while at < len(spans[1]) and spans[1][at][1] < end:
                links.append((i, spans[1][at][0]))
                at += 1
        all_links.update(set(links))
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [[[], []] for _ in cuts]
        for side in (0, 1):
            group = 0
            for i, _, end in spans[side]:
                groups[group][side].append(str(i))
                group += end == cuts[group]
        found.append((*spans, links, ";".join("|".join(map(",".join, g)) for g in groups)))
    highest = Counter()
    for (i, _), n in all_links.items():
        highest[i] = max(highest[i], n)
    return [(len(x), len(y), len(groups.split(";")) if groups else 0, len(links), sum(all_links[p] == highest[p[0]] for p in links),
             sum(all_links[p] for p in links), groups) for x, y, links, groups in found]


@pytest.mark.parametrize("table_pairs", [token_alignment.TABLE_PAIRS, 700])
def test_equals_a_plain_alignment(spark, tmp_path, monkeypatch, table_pairs):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table_pairs)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    spark.createDataFrame(rows(), SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted((str(row[0]), *own[:-1], hashlib.sha256(own[-1].encode()).hexdigest() if own[-1] else "")
                      for row, own in zip(rows(), plain_alignment([r[1] for r in rows()])))
    found = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted((str(row[0]), *row[1:]) for row in found) == expected


def test_empty_tables(spark, tmp_path):
    for name, own in (("none", []), ("nulls", [(1, None, 1, "x", 1)])):
        spark.createDataFrame(own, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert [tuple(r) for r in token_alignment.aligned_documents(spark, f"{tmp_path}/{name}").collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(own)


def test_pair_index_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    parts = [np.unique(rng.integers(0, 2**47, n)) for n in (5000, 0, 1, 300)]
    index = PairIndex([build_part(keys) for keys in parts])
    places = np.concatenate([index.places(keys, np.full(len(keys), part)) for part, keys in enumerate(parts)])
    assert sorted(places) == list(range(sum(map(len, parts))))
