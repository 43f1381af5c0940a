"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` at its start.  Neighbouring lines of
one level form a passage, and blank lines cut a passage into paragraphs.  Both
are compared by a hash of their words in lower case, so re-wrapped and re-spaced
quotes still match, also when a reply quotes its original in pieces.  A message
answers the message that holds most of what it quotes at the first level; when
nothing quoted there is known, the next level decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numisma.operators.components import components
from numisma.operators.ordering import number_rows, running_total
from numisma.sources.tables import saved

QUOTE = re.compile(r"^((?:[ \t]*>)*)[ \t]?(.*)$", re.DOTALL)


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, text) of every passage with a word, in order."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks, rest = QUOTE.match(line).groups()
        level = marks.count(">")
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(rest if level else line)
    return [(level, "\n".join(lines)) for level, lines in found if "".join(lines).strip()]


def passage_key(text: str) -> int:
    """A hash of the words of a passage that spacing, line breaks and case do not change."""
    words = " ".join(text.lower().split()).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(words, digest_size=8).digest(), "little", signed=True)


def passage_keys(text: str) -> set[int]:
    """The keys of a passage as a whole and of each of its paragraphs."""
    paragraphs = [[]]
    for line in text.split("\n"):
        if line.strip():
            paragraphs[-1].append(line)
        elif paragraphs[-1]:
            paragraphs.append([])
    return {passage_key(text)} | {passage_key("\n".join(lines)) for lines in paragraphs if lines}


def _holding_most(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """Rows (id, parent_id): of the earlier messages in ``own``, the first of those that hold most of the keys of a quote.

    ``quotes`` has the keys of each id with the number of their holders, and the
    first and the last of the messages that are the first to hold one of them.
    No message before that last one holds all keys.  So where it does, it is the
    parent, and other holders are compared only for the quotes that this leaves.
    """
    split = quotes.where("first < last")
    shared = (
        split.select("id", F.col("last").alias("parent_id"), F.explode("keys.key").alias("key"))
        .join(own.withColumnRenamed("id", "parent_id"), ["parent_id", "key"])
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    split = saved(split.join(shared, "id"), "split-quotes")
    whole = F.col("shared") == F.size("keys")
    found = quotes.where("first = last").union(split.where(whole).drop("shared")).select("id", F.col("last").alias("parent_id"))
    left = split.where(~whole)
    if left.isEmpty():
        return found

    # messages with the same keys hold equally much of any quote, so the first of them stands for all
    alike = own.groupBy("id").agg(F.bit_xor(F.xxhash64("key")).alias("all"), F.count("*").alias("n"))
    holders = own.join(alike.groupBy("all", "n").agg(F.min("id").alias("id")), "id").select(F.col("id").alias("parent_id"), "key")
    # a message that holds more than ``shared`` keys has one of the rarest size - shared, one that holds as many has
    # one of the next as well; with a single key, ``first`` is the earliest
    rarest = F.slice(F.sort_array("keys"), F.lit(1), (F.size("keys") - F.col("shared") + F.least(F.col("shared") - 1, F.lit(1))).cast("int"))
    candidates = (
        left.select("id", F.explode(rarest).alias("rare"))
        .select("id", F.col("rare.key").alias("key"))
        .join(holders, "key")
        .where("parent_id < id")
        .select("id", "parent_id")
        .union(left.select("id", "first"))
        .distinct()
    )
    most = (
        candidates.join(left.select("id", F.explode("keys.key").alias("key")), "id")
        .join(own.withColumnRenamed("id", "parent_id"), ["parent_id", "key"])
        .groupBy("id", "parent_id")
        .agg(F.count("*").alias("shared"))
        .groupBy("id")
        .agg(F.max(F.struct("shared", (-F.col("parent_id")).alias("before"))).alias("most"))
    )
    return found.union(most.select("id", -F.col("most.before")))


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, parent_id, thread_id, position, text): every message without its quotes, in its conversation.

    ``parent_id`` is the message, of those with an id below the message's own,
    that holds most of the passages and paragraphs quoted at the lowest level of
    which any is known, and of several such messages the smallest id; ids must grow
    with time.  A quote of a part of a paragraph is not known.  ``thread_id`` is
    the first message of the conversation and ``position`` counts its messages in
    the order of their ids.  A message that quotes nothing known starts a
    conversation.  A NULL text is empty; rows with a NULL id are left out, and rows
    that repeat an id follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_text, own_keys, quoted = [], [], []
            for text in batch.column(1):
                parts = passages(text.as_py() or "")
                own = [t for level, t in parts if level == 0]
                own_text.append("\n".join(own))
                runs = [*own, own_text[-1]] if own else []
                own_keys.append(sorted(set().union(*map(passage_keys, runs))))
                keys = {(level, key) for level, t in parts if level for key in passage_keys(t)}
                quoted.append([{"level": level, "key": key} for level, key in sorted(keys)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(own_text, pa.string()),
                    pa.array(own_keys, pa.list_(pa.int64())),
                    pa.array(quoted, pa.list_(pa.struct([("level", pa.int32()), ("key", pa.int64())]))),
                ],
                names=["id", "text", "own", "quoted"],
            )

    named = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), text_col)
    schema = "id bigint, text string, own array<bigint>, quoted array<struct<level: int, key: bigint>>"
    parsed = named.mapInArrow(run, schema).withColumns({"row": F.monotonically_increasing_id(), "hash": F.xxhash64("text")})
    parsed = saved(parsed, "passages")
    own = parsed.select("id", F.explode("own").alias("key")).distinct()
    origins = own.groupBy("key").agg(F.min("id").alias("origin"), F.count("*").alias("holders"))
    known = parsed.select("id", F.explode("quoted").alias("quote")).select("id", "quote.*").distinct().join(origins, "key")
    levels = known.where("origin < id").groupBy("id", "level").agg(
        F.min("origin").alias("first"), F.max("origin").alias("last"), F.collect_list(F.struct("holders", "key")).alias("keys")
    )
    nearest = levels.groupBy("id").agg(F.min_by(F.struct("first", "last", "keys"), "level").alias("nearest"))
    linked = saved(_holding_most(saved(nearest.select("id", "nearest.*"), "quotes"), own), "replies")
    threads = components(linked.select(F.col("id").alias("a"), F.col("parent_id").alias("b")))
    placed = (
        parsed.select("row", "id", "hash")
        .join(linked, "id", "left")
        .join(threads.select(F.col("node").alias("id"), F.col("root").alias("thread_id")), "id", "left")
        .withColumn("thread_id", F.coalesce("thread_id", "id"))
    )
    # positions are counted without the texts, and a long conversation in many tasks
    numbered = number_rows(placed, ["thread_id", "id", "hash", "row"], "place").withColumn("one", F.lit(1))
    counted = running_total(numbered, ["thread_id"], "place", "one", "position")
    return (
        parsed.select("row", "text")
        .join(counted, "row")
        .select(F.col("id").alias(id_col), "parent_id", "thread_id", F.col("position").cast("int").alias("position"), "text")
    )
