"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: every number, name and unit becomes a placeholder of
its type.  Windows of ``WINDOW`` template words of all documents are joined with those
of the benchmark by hash; a capitalised word that opens a sentence counts both as a name and
as a word.  Where they agree, the values behind the placeholders decide:
along one alignment each value of the question must stand for one value of the
document and the other way round.  Windows that contradict the most frequent pairs of
values do not count, unless they have the question's own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: Words in a template window.
WINDOW = 5

#: Share of a question's windows that a document must hold.
LEAST_SHARE = 0.5

#: Benchmark windows that are sent to every executor; more are shuffled.
BROADCAST_WINDOWS = 1_000_000

#: Units of measure and currency that are placeholders of type unit.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs",
         "ml", "cl", "l", "gal", "s", "sec", "min", "h", "hr", "hrs", "days", "weeks", "months",
         "years", "meters", "metres", "kilometers", "kilometres", "miles", "feet", "inches",
         "grams", "kilograms", "pounds", "ounces", "liters", "litres", "gallons", "seconds",
         "minutes", "hours", "percent", "dollars", "euros", "cents")

# Marks that precede a placeholder's value; they occur in no word.
_NUMBER, _UNIT, _NAME = "\x01", "\x02", "\x03"

# Precedes a capitalised word that is a name or just opens a sentence.
_OPENING = "\x04"

# For the places of such words in a window, as bits, every choice of those read as names.
_READINGS = [[names for names in range(2 ** WINDOW) if names & places == names] for places in range(2 ** WINDOW)]


def template_words(text: Column) -> Column:
    """The words of a text in lower case; numbers, units after numbers and names carry a mark.

    A name is a capitalised word inside a sentence: after a word or comma, not after a
    full stop.  Other capitalised words carry the mark of an opening.  Marks of these characters in the text itself separate words.
    """
    units = "|".join(UNITS)
    text = F.regexp_replace(text, r"[\x01-\x04]+", " ")
    text = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "")
    text = F.regexp_replace(text, rf"([0-9]+)(\s*)({units})\b", f"$1 {_UNIT}$3")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=[0-9])", _NUMBER)
    text = F.regexp_replace(text, r"(?<=[\p{Ll},] )(?=\p{Lu}\p{Ll})", _NAME)
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}\x03])(?=\p{Lu}\p{Ll})", _OPENING)
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}\x01-\x04]+"), lambda w: w != "")


def template_windows(texts: DataFrame, id_col: str, text_col: str, new_id: str) -> DataFrame:
    """One row per window and reading: id, place, hash of the template, and the words as they are.

    Words read as placeholders carry their marks.  Texts shorter than a window, empty and
    null ones have none.
    """
    typed = F.transform("words", lambda w: F.xxhash64(
        F.when(w < _OPENING, F.substring(w, 1, 1)).otherwise(F.ltrim(w, F.lit(_OPENING)))))
    opening = F.transform("words", lambda w: w.startswith(_OPENING).cast("int"))
    placed = (texts.select(F.col(id_col).alias(new_id), template_words(F.col(text_col)).alias("words"))
              .where(F.size("words") >= WINDOW)
              .select(new_id, "words", typed.alias("typed"), opening.alias("opening"))
              .select(new_id, "words", "typed", "opening",
                      F.explode(F.sequence(F.lit(0), F.size("words") - WINDOW)).alias("place")))
    at = lambda column, i: F.get(column, F.col("place") + i)
    openings = sum((F.shiftleft(at("opening", i), i) for i in range(1, WINDOW)), at("opening", 0))
    read = placed.select("*", F.explode(F.get(F.lit(_READINGS), openings)).alias("names"))
    is_name = lambda i: F.col("names").bitwiseAND(1 << i) != 0
    return read.select(
        new_id, "place",
        F.xxhash64(*[F.when(is_name(i), F.xxhash64(F.lit(_NAME))).otherwise(at("typed", i))
                     for i in range(WINDOW)]).alias("window"),
        F.array(*[F.when(is_name(i), F.translate(at("words", i), _OPENING, _NAME)).otherwise(at("words", i))
                  for i in range(WINDOW)]).alias("values"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                 item_id: str = "item_id", text_col: str = "text",
                 least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    ``share`` is the part of the item's windows found in the document; ``verbatim``
    tells whether all placeholders have the item's own values.  Items or documents of
    fewer than ``WINDOW`` words match nothing.  Rows that repeat an id count as one
    text; a null id is kept as an id of its own.  Other columns are not read.
    """
    items = template_windows(benchmark, item_id, text_col, "item_id").select(
        "item_id", F.col("place").alias("item_place"), "window",
        F.col("values").alias("item_values"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("item_windows"))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    hits = template_windows(docs, doc_id, text_col, "doc_id").join(items, "window")
    slots = F.filter(F.array(*[F.struct((F.col("item_place") + i).alias("at"), F.get("item_values", F.lit(i)).alias("of_item"),
                                        F.get("values", F.lit(i)).alias("of_doc")) for i in range(WINDOW)]),
                     lambda slot: slot["of_item"] < _OPENING)
    aligned = (hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("diagonal"))
               .agg(F.collect_set(F.struct("item_place", slots.alias("slots"))).alias("windows"))
               .withColumn("slots", F.array_distinct(F.flatten("windows.slots"))))
    same = lambda a, b, side: a[side] == b[side]
    counted = aligned.withColumn("pairs", F.transform(
        F.array_distinct(F.transform("slots", lambda s: F.struct(s["of_item"], s["of_doc"]))),
        lambda p: F.struct(p["of_item"].alias("of_item"), p["of_doc"].alias("of_doc"), F.size(F.filter(
            "slots", lambda s: same(s, p, "of_item") & same(s, p, "of_doc"))).alias("n"))))
    # A pair holds if it is the item's own value, or more frequent than all that contradict it.
    held = counted.withColumn("held", F.filter("pairs", lambda p: (p["of_item"] == p["of_doc"]) | ~F.exists(
        "pairs", lambda q: (same(p, q, "of_item") != same(p, q, "of_doc")) & (q["n"] >= p["n"]))))
    agreeing = held.withColumn("places", F.transform(
        F.filter("windows", lambda w: F.forall(w["slots"], lambda s: F.exists(
            "held", lambda p: same(s, p, "of_item") & same(s, p, "of_doc")))), lambda w: w["item_place"]))
    found = agreeing.where(F.size("places") > 0).groupBy("doc_id", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("matched_windows"),
        F.max(F.forall("slots", lambda slot: slot["of_item"] == slot["of_doc"])).alias("verbatim"))
    share = F.col("matched_windows") / F.col("item_windows")
    return (found.join(sizes, found.item_id.eqNullSafe(sizes.item_id)).where(share >= least_share)
            .select("doc_id", found.item_id, "matched_windows", "item_windows",
                    share.alias("share"), "verbatim"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaked_items(read_table(spark, base_dir, "documents"),
                        read_table(spark, base_dir, "benchmark"))
