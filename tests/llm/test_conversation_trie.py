"""The trie of conversations against plain prefix counting, on made-up chats."""

from __future__ import annotations

import hashlib
import random

from sensorloom.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, end string, path int"


def rows(seed: int) -> list[tuple]:
    """Made-up chats that branch, repeat, end inside each other, or share a very long opening."""
    rng = random.Random(seed)
    chats = [[("user", rng.choice("ab c")) for _ in range(rng.randint(1, 6))] for _ in range(60)]
    chats += [[("user", "same"), (None, None)]] * 30
    long = [("user", f"w{i} x") for i in range(70)]
    chats += [long[:n] + [("bot", rng.choice("yz"))] * rng.randint(0, 2) for n in rng.choices(range(71), k=40)]
    found = [(i * 7 - 50, turn, *said, "e", 1) for i, chat in enumerate(chats) for turn, said in enumerate(chat)]
    found += [(5000, None, "user", "first", "e", 1), (5000, 0, "user", "then", "e", 1), (5000, 0, "user", "then", "e", 1), (None, 0, "user", "a", "e", 1)]
    rng.shuffle(found)
    return found


def plain_trie(turns: list[tuple], others: list[int]) -> list[tuple]:
    chats: dict[int, list] = {i: [] for i in others}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            chats.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    chats = {conv: tuple(x[1:] for x in sorted(own)) for conv, own in chats.items()}
    members: dict[tuple, list[int]] = {}
    for conv, own in chats.items():
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv)
    found = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda top: sum(len(x) == len(top) + 1 and x[:-1] == top for x in members)
        ends = ",".join(map(str, sorted(c for c in own if len(chats[c]) == len(node))))
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node), sum(not children(x) for x in below),
                      sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def test_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 50)
    turns, others = rows(4), [-3, 5000, 9999]
    found = conversation_trie.conversation_trie(spark.createDataFrame(turns, SCHEMA).repartition(4), spark.createDataFrame([(i,) for i in others], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, others)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(none).collect() == []
    only = conversation_trie.conversation_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plain_trie([], [2, 4])
