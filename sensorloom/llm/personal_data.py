"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts.

A regular expression per kind proposes spans, a validator confirms them (number ranges, the
Luhn digit of cards, the remainder by 97 of bank accounts), and words around a span raise its
score.  Kinds that a pattern and a validator settle are always reported; the others need
enough score.  Everything runs as Spark expressions inside the row of the text, so there is no
shuffle.  The patterns try each run of characters from its start only, which keeps the time
in proportion to the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: Code points before and after a span that are searched for context words.
BEFORE, AFTER = 40, 20
#: What context words add to a score, and the least score of a reported span.
CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.5
#: Matches of a text whose positions are added up together; any number gives the same result.
BLOCK = 256

_MAIL = r"A-Za-z0-9._%+-"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(text: Column) -> Column:
    return text.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_iban(text: Column) -> Column:
    """Whether the account, its first four characters moved to the end and letters read as 10 to 35, leaves 1 by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    left = F.aggregate(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), F.lit(0),
                       lambda left, c: (left * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + value(c)) % 97)
    return F.length(plain).between(15, 34) & (left == 1)


def _is_local_phone(text: Column) -> Column:
    return ~text.startswith("+") & F.length(_digits(text)).between(7, 12) & ~_is_ip(text)


class Kind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column] | None
    score: float
    context: str


#: In the order of the results.  A look-behind for the character before the first one keeps
#: matches from starting inside a run of their characters, so no run is tried twice; an address
#: may also start where the one before ended.
KINDS = {
    "email": Kind(rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.7, "e-?mail|mail|contact|write|kontakt|correo|courriel"),
    "ip": Kind(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", _is_ip, 0.5, "ip|host|server|address|login|adresse"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.7, "card|visa|mastercard|credit|debit|karte|carte|tarjeta"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: F.length(_digits(text)).between(9, 15), 0.6,
                  "phone|tel|call|fax|mobile|telefon|téléphone|teléfono"),
    "iban": Kind(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}+|\x20[A-Z0-9]{4}(?:\x20[0-9]{4}){1,6}+(?:\x20[0-9]{1,3})?+)(?![A-Za-z0-9])",
                 _is_iban, 0.7, "iban|account|bank|konto|compte|cuenta"),
    "local_phone": Kind(r"[+(0-9](?<![\w+@.-].)(?:[\x20().-]{0,3}+[0-9])++", _is_local_phone, 0.3,
                        "phone|tel|call|fax|mobile|telefon|téléphone|teléfono"),
}
#: Kinds that are certain once their validator agrees.
BASE_KINDS = ("email", "ip", "card", "phone")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), 0)


def _running_sums(numbers: Column) -> Column:
    """Sums of an array's numbers up to each place, added up in blocks so that long arrays stay cheap."""
    def sums(values: Column, start: Column) -> Column:
        added = F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(added, F.lit(2), F.size(values))

    zero = F.lit(0).cast("long")
    blocks = _let(numbers, lambda all_: F.transform(
        F.sequence(F.lit(0), F.size(all_) - 1, F.lit(BLOCK)), lambda at: F.slice(all_, at + 1, F.lit(BLOCK))))
    total = lambda block: F.aggregate(block, zero, lambda a, x: a + x)
    return _let(blocks, lambda blocks: _let(F.concat(F.array(zero), sums(F.transform(blocks, total), zero)), lambda starts:
                F.flatten(F.transform(blocks, lambda block, i: sums(block, F.get(starts, i))))))


def _with_spans(docs: DataFrame, name: str, kind: Kind) -> DataFrame:
    """Adds a column named for the kind: its confirmed spans with place, text and score."""
    may_have = F.contains("text", F.lit("@")) if name == "email" else F.col("has_digit")
    docs = docs.withColumn("gaps", F.when(may_have, F.split("text", kind.pattern, -1)))
    docs = docs.withColumn("found", F.when(F.size("gaps") > 1, F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))))
    docs = docs.withColumn("ends", F.when(F.size("gaps") > 1, _running_sums(F.transform(
        "found", lambda text, i: (F.char_length(F.get("gaps", i)) + F.char_length(text)).cast("long")))))
    near = lambda i: F.lower(F.concat_ws(" ", F.right(F.get("gaps", i), F.lit(BEFORE)), F.left(F.get("gaps", i + 1), F.lit(AFTER))))
    spans = F.transform("found", lambda text, i: F.struct(
        F.lit(name).alias("kind"), (F.get("ends", i) - F.char_length(text)).alias("start"), F.get("ends", i).alias("end"), text.alias("text"),
        (kind.score + F.when(near(i).rlike(rf"(?<!\pL)(?:{kind.context})(?!\pL)"), CONTEXT_SCORE).otherwise(0.0)).alias("score")))
    if kind.is_valid is not None:
        spans = F.filter(spans, lambda span: kind.is_valid(span["text"]))
    if name not in BASE_KINDS:
        spans = F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)
    return docs.withColumn(name, F.coalesce(spans, F.array())).drop("gaps", "found", "ends")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, its personal data: ``doc_id`` and ``findings``, an array of spans.

    A span has its kind, start and end in code points (end exclusive), text and score from 0
    to 1.  Spans are in the order of ``KINDS``, then by place; those of one kind never
    overlap, those of different kinds may.  Bank accounts are found without spaces, or in
    groups of four with letters in the first group only.  Null and empty texts have no findings.
    Repeated rows each give a row, null ids are kept, and further columns are not read.  An
    empty table gives an empty result.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = found.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    for name, kind in KINDS.items():
        found = _with_spans(found, name, kind)
    return found.select("doc_id", F.concat(*KINDS).alias("findings"))


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with counts and places of its personal data and its highest score."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    of = lambda kinds: F.filter("findings", lambda span: span["kind"].isin(*kinds))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(places(of(BASE_KINDS)), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"),
        F.coalesce(F.array_max(F.transform("findings", lambda s: s["score"])), F.lit(0.0)).alias("score"))
