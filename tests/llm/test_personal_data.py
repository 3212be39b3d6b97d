"""Personal data against a plain search of the same rules, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from sensorloom.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, found string, gaps int, email string"


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(part) < 256 for part in text.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end(), m[0]) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if is_valid(kind, m[0])]


def rows(seed: int = 5) -> list[tuple]:
    """Made-up texts from pieces that nearly are, or are, personal data."""
    rng = random.Random(seed)
    pieces = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", ".", "1.2.3.4", "1.2.3", "300.1.1.1", "00255.0.0.1", "4111 1111 1111 1111", "4111111111111112",
              "5500-0000-0000-0004", "+1 (212) 555-0100", "+12", "+49 30 1234567", "é", "😀", " ", " ", " ", "\n", "-", "7", "word", "+", "("]
    texts: list[str | None] = [None, "", " ", "a" * 6_000, "1" * 30_000, "1 " * 20_000, "a@b.cd " * 2_000, "." * 9_000 + "@", "+1" + "(" * 9_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    return [(i, text, "x", 1, "y") for i, text in enumerate(texts)] + [(1, "", "x", 1, "y"), (None, "mail a@b.cd", None, None, None)]


def test_base_kinds_equal_a_plain_search(spark):
    found = personal_data.personal_data(spark.createDataFrame(rows(), SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows())
    expected = {doc: plain_spans(text) for doc, text, *_ in rows()}
    assert sum(map(len, expected.values())) > 3000
    for row in found:
        base = [(s.kind, s.start, s.end, s.text) for s in row.findings if s.kind in PATTERNS]
        assert base == expected[row.doc_id]


def test_accounts_and_context(spark):
    texts = ["DE89370400440532013000", "my account: GB82 WEST 1234 5698 7654 32 THANKS", "DE88370400440532013000", "XDE89370400440532013000",
             "tel. 030 1234567 today", "030 1234567 today", "call +1 (212) 555-0100", "phone 10.11.12.13"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, body string")
    found = {r.doc_id: [(s.kind, s.text) for s in r.findings] for r in personal_data.personal_data(docs, "n", "body").collect()}
    assert found == {0: [("iban", texts[0])], 1: [("iban", "GB82 WEST 1234 5698 7654 32")], 2: [], 3: [], 4: [("local_phone", "030 1234567")], 5: [],
                     6: [("phone", "+1 (212) 555-0100")], 7: [("ip", "10.11.12.13")]}
    scores = personal_data.personal_data(spark.createDataFrame([(1, "pay with card 4111111111111111"), (2, "pi 4111111111111111")], "doc_id int, text string"))
    with_word, without = [r.findings[0].score for r in scores.orderBy("doc_id").collect()]
    assert with_word > without


def test_query_digests_and_empty_table(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.documents_with_personal_data(spark, str(tmp_path)).where("doc_id is not null").collect():
        spans = plain_spans(dict(r[:2] for r in rows())[row.doc_id])
        places = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        assert row.base_sha256 == hashlib.sha256(places.encode()).hexdigest() and row.spans.startswith(places)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
