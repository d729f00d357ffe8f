"""Conversations from messages that quote one another.

The leading ``>`` signs of a line say how deep it is quoted. Text of equal
depth is cut into sentences, whose spelling is normalised and hashed, so line
breaks that a mail program moved do not matter. The strongest of the outermost
quoted passages, long and written by few, leads to the messages that may be
replied to; the other passages beside it choose among them. Replies are followed
to the start of their conversation, and every message keeps only what it says
itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import ALPHANUMERIC, ordered_sums, small_batches, words
from feedloom.session import run_dir
from feedloom.sources.order import ranked_within, running_max_before, sorted_positions

DEPTH = re.compile(r"[ \t]*((?:>[ \t]?)+)")
SENTENCE = re.compile(r"(?<=[.!?])\s+")
INTRODUCTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|écrit|escribió)\s?:$", re.IGNORECASE)

PASSAGES = T.ArrayType(T.StructType([T.StructField("depth", T.IntegerType()), T.StructField("passage", T.LongType()), T.StructField("chars", T.IntegerType())]))


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its passages (depth, text) of equal depth in order.

    A line that only introduces a quote belongs to neither.
    """
    blocks: list[tuple[int, list[str]]] = []
    for line in text.splitlines():
        found = DEPTH.match(line)
        depth, line = (found[1].count(">"), line[found.end() :]) if found else (0, line)
        if blocks and depth > blocks[-1][0]:
            before = [i for i, x in enumerate(blocks[-1][1]) if x.strip()]
            if before and INTRODUCTION.match(blocks[-1][1][before[-1]].strip()):
                del blocks[-1][1][before[-1] :]
        if not blocks or blocks[-1][0] != depth:
            blocks.append((depth, []))
        blocks[-1][1].append(line)
    own = "\n".join("\n".join(lines).strip("\n") for depth, lines in blocks if not depth and any(map(str.strip, lines)))
    return own.strip(), [(depth, " ".join(lines)) for depth, lines in blocks]


def _joined(a: int, b: int) -> int:
    return (a * 0x9E3779B97F4A7C15 + b * 0xC2B2AE3D27D4EB4F + 1) % (1 << 64)


def _level_passages(levels: dict[int, dict[int, int]]):
    """``(depth, passage, chars)`` of one message, given its sentences by depth.

    Each sentence comes once more together with the text quoted one level
    deeper, and each level of several sentences once more as a whole: these tell
    apart messages that share their sentences.
    """
    for depth, level in levels.items():
        below = min(levels[depth + 1]) if depth + 1 in levels else None
        for passage, chars in level.items():
            yield depth, passage, chars
            if below is not None:
                yield depth, _joined(passage, below), chars
        if len(level) > 1:
            yield depth, _joined(sum(level), len(level)), sum(level.values())


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Each message with its own text alone and the passages that it writes and quotes."""
    schema = T.StructType([*messages.schema.fields, T.StructField("passages", PASSAGES)])
    place = messages.columns.index("text")

    def parse(batches):
        for batch in small_batches(batches, place):
            own, at, depths, texts = [], [], [], []
            for row, text in enumerate(batch.column(place)):
                said, blocks = parse_quotes(text.as_py())
                own.append(said)
                for depth, block in blocks:
                    sentences = SENTENCE.split(block)
                    at += [row] * len(sentences)
                    depths += [depth] * len(sentences)
                    texts += sentences
            found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
            levels: list[dict[int, dict[int, int]]] = [{} for _ in own]
            for i, passage in zip(np.flatnonzero(found.counts()).tolist(), ordered_sums(found).tolist(), strict=True):
                levels[at[i]].setdefault(depths[i], {})[passage] = len(texts[i])
            rows = [list(_level_passages(x)) for x in levels]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            depth, passage, chars = zip(*(x for row in rows for x in row), strict=True) if ends[-1] else ([],) * 3
            fields = [pa.array(depth, pa.int32()), pa.array(np.array(passage, np.uint64).view(np.int64)), pa.array(chars, pa.int32())]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["depth", "passage", "chars"]))
            yield batch.set_column(place, "text", pa.array(own, pa.string())).append_column("passages", lists)

    return messages.mapInArrow(parse, schema)


def reply_links(found: DataFrame, folder: str) -> DataFrame:
    """``n, reply_to`` of every message that quotes an earlier one.

    Takes ``n, depth, passage, chars``; messages are numbered in order of sending.
    Only passages that an earlier message wrote count, and of these only those
    quoted at the least depth. The strongest has the most characters per writer.
    Of its earlier writers, the one that wrote most of the other passages is
    replied to, and the latest of equals.
    """
    spark = found.sparkSession
    own = found.where("depth = 0").select("passage", F.col("n").alias("writer"))
    own.groupBy("passage").agg(F.count(F.lit(1)).alias("writers"), F.min("writer").alias("first")).write.parquet(f"{folder}/written")
    known = found.where("depth > 0").join(spark.read.parquet(f"{folder}/written"), "passage").where("first < n")
    quoted = known.groupBy("n").agg(F.min("depth").alias("least"), F.collect_list(F.struct("passage", "chars", "writers", "first", "depth")).alias("all"))
    level = quoted.select("n", F.array_sort(F.filter("all", lambda x: x["depth"] == F.col("least"))).alias("level"))
    strength = F.transform("level", lambda x: F.struct((x["chars"] / x["writers"]).alias("strength"), x["passage"].alias("passage"), x["writers"].alias("writers"), x["first"].alias("first")))
    best = level.select("n", "level", F.array_max(strength).alias("best")).select(
        "n", "best.passage", "best.writers", "best.first", F.when(F.col("best.writers") > 1, F.transform("level", lambda x: F.struct(x["passage"].alias("passage"), x["chars"].alias("chars")))).alias("level"))
    best.withColumn("quote", F.xxhash64("level")).write.parquet(f"{folder}/quoted")
    best = spark.read.parquet(f"{folder}/quoted")
    return best.where("writers = 1").select("n", F.col("first").alias("reply_to")).union(_among_writers(best.where("writers > 1"), own))


def _among_writers(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """The message replied to where several wrote the strongest passage.

    Messages that quote the same passages share one list of writers, so copies
    of a message and the replies to them are never paired with each other.
    """
    writers = quoted.dropDuplicates(["quote"]).select("quote", "level", "passage").join(own, "passage")
    wrote = writers.select("quote", "writer", F.inline("level")).join(own, ["passage", "writer"], "left_semi")
    weights = wrote.groupBy("quote", "writer").agg(F.sum("chars").alias("weight"))
    events = weights.select("quote", F.col("writer").alias("n"), "weight").union(quoted.select("quote", "n", F.lit(None).cast("long")))
    # A quote comes before what its own message wrote.
    placed = sorted_positions(events, ["quote", "n", F.asc_nulls_first("weight")], "_row").withColumn("_file", F.lit(0))
    placed = placed.withColumn("_writer", F.when(F.col("weight").isNotNull(), F.struct("quote", "weight", "n")))
    return running_max_before(placed, "_writer", "_best").where("weight is null").select("n", F.col("_best.n").alias("reply_to"))


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """``n, root, depth`` of ``n, reply_to``.

    Each step doubles how far replies are followed, and goes on only with those
    that have not reached a start.
    """
    spark, step = links.sparkSession, 0
    links.where("reply_to is not null").select("n", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("done")).write.parquet(f"{folder}/0")
    while not (going := spark.read.parquet(f"{folder}/{step}").where("not done")).isEmpty():
        reached = spark.read.parquet(*(f"{folder}/{i}" for i in range(step + 1))).where("done").union(going)
        up = reached.select(F.col("n").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"), F.col("done").alias("end"))
        going.drop("done").join(up, "root", "left").select(
            "n", F.coalesce("above", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("end", F.lit(True)).alias("done")).write.parquet(f"{folder}/{step + 1}")
        step += 1
    starts = links.where("reply_to is null").select("n", F.col("n").alias("root"), F.lit(0).alias("depth"), F.lit(True).alias("done"))
    replies = spark.read.parquet(*(f"{folder}/{i}" for i in range(step + 1))).where("done")
    return starts.union(replies).drop("done")


def build_conversations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent_at", text: str = "text") -> DataFrame:
    """Link messages by what they quote and order them into conversations.

    Returns one row per message: ``message_id``, ``conversation_id`` (the
    message that started it), ``reply_to``, ``depth`` (replies before it),
    ``position`` (from 1, in order of sending, so replies follow what they reply
    to) and ``text`` without quotes. Messages that quote nothing known start a
    conversation. Null texts are empty. Rows without an id are left out, and of
    rows that repeat one the earliest counts. Other columns are not carried.
    """
    spark, folder = messages.sparkSession, run_dir(messages.sparkSession, "conversations")
    rows = messages.select(F.col(message_id).alias("id"), F.col(sent).alias("sent"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    parsed_messages(rows.withColumn("version", F.xxhash64("text"))).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    earliest = parsed.groupBy("id").agg(F.min(F.struct("sent", "version", "row")).alias("m")).select("id", "m.sent", "m.row")
    sorted_positions(earliest, ["sent", "id"], "n").select("n", "id", "row").write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    parsed.select("row", "passages").join(numbered.select("row", "n"), "row").select("n", F.inline("passages")).write.parquet(f"{folder}/passages")
    links = reply_links(spark.read.parquet(f"{folder}/passages"), folder)
    numbered.select("n").join(links, "n", "left").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    placed = ranked_within(links.join(_roots(links, f"{folder}/roots"), "n"), ["root"], ["n"], "position")
    first = numbered.select(F.col("n").alias("root"), F.col("id").alias("conversation_id"))
    above = numbered.select(F.col("n").alias("reply_to"), F.col("id").alias("above"))
    return placed.join(first, "root").join(above, "reply_to", "left").join(numbered, "n").join(parsed.select("row", "text"), "row").select(
        F.col("id").alias("message_id"), "conversation_id", F.col("above").alias("reply_to"), "depth", "position", "text")
