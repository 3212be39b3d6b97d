"""The prefix trie of conversations: which openings they share, and how many tokens sharing saves.

The trie is compacted: a node stands for a run of turns without a branch.  As in a z-fast
trie, each node is found by a hash at its handle, the depth within its run that divides by
the largest power of two, so a conversation of n turns finds the place where it leaves the
trie in log n look-ups.  Conversations are inserted in batches.  In each batch all waiting ones
look for their exit; of those that go on with the same new turn there, one is inserted with
all its further turns, and the others look again in the next batch.  The one inserted is picked by
its digest, which keeps the number of batches near the logarithm of the conversations.

Each inserted conversation thus owns a path that hangs from another's.  At the end the paths pass
their totals on to what they hang from, and the runs are expanded into one node per depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.session import checkpoint_dir, scratch_path

#: Ids of ended conversations are joined to text in groups of neighbouring ids of this range.
ID_RANGE = 8192
#: Stands for the root, from which the first paths hang.
ROOT = b""


def _prefix_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, and the words up to each turn."""
    for batch in batches:
        paths, sums = [], []
        for turns in batch["turns"].to_pylist():
            path, words = [ROOT], [0]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                words.append(words[-1] + turn["words"])
            paths.append(path[1:])
            sums.append(words)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))],
                                         ["conv_id", "path", "sums"])


def _handle(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that divides by the largest power of two."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _nodes(paths: DataFrame) -> DataFrame:
    """The compacted nodes of the inserted paths: each path cut where others hang from it."""
    cuts = paths.groupBy(F.col("parent").alias("end")).agg(F.collect_set("start").alias("cuts"))
    cut = F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<int>")), F.array("start", F.size("path"))))
    runs = F.transform(F.slice(cut, 2, F.size(cut)), lambda extent, i: F.struct(F.get(cut, i).alias("top"), extent.alias("extent")))
    return (paths.where(F.col("start") < F.size("path")).join(cuts, "end", "left")
            .select("end", "path", F.explode(runs).alias("run")).select("end", "path", "run.*")
            .select(F.col("end").alias("owner"), "extent", F.element_at("path", _handle(F.col("top"), F.col("extent"))).alias("handle"),
                    F.element_at("path", F.col("top") + 1).alias("head"), "top", F.slice("path", F.col("top") + 1, F.col("extent") - F.col("top")).alias("edge")))


def _exits(waiting: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where each waiting conversation leaves the trie: the path that it leaves and the depth."""
    handles = nodes.select(F.col("handle").alias("probe"), F.col("extent").alias("hit"))
    found = waiting.select("end", "path", F.lit(0).alias("low"), F.size("path").alias("high"), F.lit(ROOT).alias("last"))
    searching, at = F.col("low") < F.col("high"), _handle(F.col("low"), F.col("high"))
    for _ in range(longest.bit_length()):
        # What has ended its search gets a key of its own that matches nothing.
        found = (found.withColumn("probe", F.when(searching, F.element_at("path", at)).otherwise(F.concat("end", F.lit(b"-"))))
                 .join(handles, "probe", "left")
                 .select("end", "path", F.coalesce("hit", "low").alias("low"),
                         F.when(F.col("hit").isNull() & searching, at - 1).otherwise(F.col("high")).alias("high"),
                         F.when(F.col("hit").isNotNull(), F.col("probe")).otherwise(F.col("last")).alias("last")))
    shared = lambda edge: F.coalesce(F.size(F.array_intersect("path", edge)), F.lit(0))
    ends_in = nodes.select(F.col("handle").alias("last"), F.col("owner").alias("parent"), "top", "extent", F.col("edge").alias("edge"))
    # The last node found may be left inside its run; else the run below it may be left before its handle.
    found = found.join(ends_in, "last", "left").select(
        "end", "path", "parent", F.coalesce(F.col("top") + shared(F.col("edge")), F.lit(0)).alias("start"), F.coalesce("extent", F.lit(0)).alias("extent"))
    below = nodes.select(F.col("head"), F.col("owner").alias("child"), F.col("edge").alias("below"))
    head = F.when((F.col("start") == F.col("extent")) & (F.col("start") < F.size("path")), F.element_at("path", F.col("start") + 1))
    return (found.withColumn("head", F.coalesce(head, F.concat("end", F.lit(b"-")))).join(below, "head", "left")
            .select("end", "path", F.coalesce("child", "parent", F.lit(ROOT)).alias("parent"),
                    (F.col("start") + F.when(F.col("child").isNull(), 0).otherwise(shared(F.col("below")))).alias("start")))


def _inserted(sequences: DataFrame, longest: int) -> DataFrame:
    """The path of each distinct conversation: ``start`` turns are shared with ``parent``."""
    waiting = sequences.select("end", "path")
    placed = waiting.withColumns({"parent": F.lit(ROOT), "start": F.lit(0)})
    paths = None
    while True:
        # Those that end inside the trie add no turn, so all of them can enter at once.
        onward = F.when(F.col("start") < F.size("path"), F.element_at("path", F.col("start") + 1)).otherwise(F.col("end"))
        new = placed.groupBy(onward.alias("next")).agg(F.min(F.struct("end", "parent", "start", "path")).alias("path")).select("path.*").checkpoint()
        paths = new if paths is None else paths.unionByName(new)
        waiting = waiting.join(new.select("end"), "end", "left_anti").checkpoint()
        if waiting.isEmpty():
            return paths
        placed = _exits(waiting, _nodes(paths), longest)


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and comma-joined.

    Ids are joined in parallel; the task that digests a node only passes over the joined texts.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if own != end:
                    if state:
                        done.append((end, state.hexdigest()))
                    end, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["end", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([end], pa.binary()), pa.array([state.hexdigest()])], ["end", "ends_sha256"])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (members.groupBy("end", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))
            .repartition("end").sortWithinPartitions("end", "range").mapInArrow(digests, "end binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow ``turn``, null first, then their contents; a null role or text counts as empty.
    ``conversations`` may list further ids (``conv_id``) that have no turns.  Rows without an id are left
    out.  Repeated turns are turns of their own, and further columns are not read.  A task holds 16
    bytes and a number for each turn of a conversation, never its texts.

    Columns: ``conv_id``, the smallest conversation that runs through the node; ``depth``, its turns from the
    root, which has none; ``parent_conv_id``, the same of the node above (null at the root);
    ``n_convs``; ``n_children``; ``n_leaves``, nodes without children at or below it; ``saved_tokens``, words
    that need no second reading at or below it; ``ends_sha256``, the digest of the comma-joined ids that end
    there.  Without conversations the result is empty.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                  allowMissingColumns=True)
    stored = scratch_path(spark, "conversation-paths")
    (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))  # collect_list leaves out the nulls of listed ids
     .mapInArrow(_prefix_digests, "conv_id long, path array<binary>, sums array<long>")
     .withColumn("end", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT))).write.parquet(stored))
    members = spark.read.parquet(stored)
    all_sequences = members.groupBy("end").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("path").alias("path"),
                                               F.any_value("sums").alias("sums")).checkpoint()
    sequences = all_sequences.where(F.size("path") > 0)
    longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
    paths = (_inserted(sequences, longest).drop("path").join(sequences, "end")
             .withColumn("length", F.size("path")).checkpoint())

    # What hangs from each path, by depth; only paths with turns of their own make children.
    edges = paths.where("start < length")
    hanging = edges.groupBy(F.col("parent").alias("end"), F.col("start").alias("depth")).agg(F.count(F.lit(1)).alias("children")).checkpoint()
    at_end = hanging.select("end", F.col("depth").alias("length"), F.lit(0).alias("leaf"))
    words = lambda depth: F.get("sums", depth)
    own = (paths.join(at_end, ["end", "length"], "left").select(
        F.when(F.col("start") < F.col("length"), F.col("end")).otherwise(F.col("parent")).alias("end"), F.col("length").alias("depth"), "n", "first",
        F.when(F.col("start") < F.col("length"), F.coalesce("leaf", F.lit(1))).otherwise(0).cast("long").alias("leaves"),
        # Words read by each conversation, less those of the path's own turns, which one has to read.
        (F.col("n") * words(F.col("length")) - words(F.col("length")) + words(F.col("start"))).alias("saved")))
    added = [F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    step = own.groupBy("end", "depth").agg(*added).checkpoint()
    totals, above = step, edges.select("end", "parent", "start")
    while not (step := step.drop("depth").join(above, "end").groupBy(F.col("parent").alias("end"), F.col("start").alias("depth")).agg(*added).checkpoint()).isEmpty():
        totals = totals.unionByName(step)
    totals = totals.groupBy("end", "depth").agg(*added).checkpoint()

    # Expand each path into its depths and add up from its end.
    deeper = Window.partitionBy("end").orderBy(F.desc("depth"))
    summed = {name: F.coalesce(F.sum(name).over(deeper), F.lit(0)) for name in ("n", "leaves", "saved")} | {"first": F.min("first").over(deeper)}
    nodes = (edges.select("end", "start", "length", "path", "sums", F.explode(F.sequence(F.col("start") + 1, F.col("length"))).alias("depth"))
             .select("end", "start", "length", "depth", F.element_at("path", F.col("depth")).alias("digest"), words(F.col("depth") - 1).alias("before"),
                     words(F.col("start")).alias("shared"))
             .join(totals, ["end", "depth"], "left").withColumns(summed).join(hanging, ["end", "depth"], "left")
             .withColumn("above", F.lead("first").over(deeper))
             .withColumn("saved", F.col("saved") - F.col("before") * (F.col("n") - 1) - F.col("shared"))
             .withColumn("children", F.coalesce("children", F.lit(0)) + (F.col("depth") < F.col("length")).cast("int")).checkpoint())
    turnless = all_sequences.where(F.size("path") == 0).select("n", "first", F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    top = (totals.where(F.col("end") == F.lit(ROOT)).select("n", "first", "leaves", "saved").unionByName(turnless).agg(*added).where("n > 0")
           .withColumn("leaves", F.greatest("leaves", F.lit(1)))
           .join(hanging.where(F.col("end") == F.lit(ROOT)).select("children"), F.lit(True), "left")
           .select(F.lit(ROOT).alias("end"), F.lit(0).alias("depth"), F.lit(ROOT).alias("digest"), "first", "n", "leaves", "saved",
                   F.coalesce("children", F.lit(0)).alias("children")))
    heads = nodes.select(F.col("end").alias("parent"), F.col("depth").alias("start"), F.col("first").alias("above")).unionByName(
        top.select(F.col("end").alias("parent"), F.col("depth").alias("start"), F.col("first").alias("above")))
    hung = edges.select("end", "parent", "start").join(heads, ["parent", "start"]).select("end", (F.col("start") + 1).alias("depth"), F.col("above").alias("hung"))
    nodes = nodes.join(hung, ["end", "depth"], "left").withColumn("above", F.coalesce("above", "hung"))
    found = nodes.select("depth", "digest", "first", "n", "leaves", "saved", "children", "above").unionByName(top.drop("end"), allowMissingColumns=True)
    numbers = {"conv_id": "first", "depth": "depth", "parent_conv_id": "above", "n_convs": "n", "n_children": "children", "n_leaves": "leaves", "saved_tokens": "saved"}
    return found.join(_end_digests(members.select("end", "conv_id")).withColumnRenamed("end", "digest"), "digest", "left").select(
        *(F.col(old).cast("long").alias(name) for name, old in numbers.items()),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
