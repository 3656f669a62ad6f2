"""Rebuild conversations from messages that quote each other.

Lines that begin with ``>`` are quotes; the number of marks is their level. The lines of the first level
come from the message that is answered, those of further levels from the ones before it. Their normalised
text is hashed and joined to the messages' own lines. Links from message to message then give threads, in
reply order and without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import saved

_MARKS = r"^(?:[ \t]{0,3}>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _normalised(line: Column) -> Column:
    """A line's letters and digits in lower case, so that wrapping marks and spacing do not matter."""
    return F.lower(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"[^\p{L}\p{N}]+", " "))


def parse_quotes(messages: DataFrame, group_col: str, id_col: str, text_col: str) -> DataFrame:
    """``group, id, text_hash, text, lines``: each text without its quotes, and all its lines with level and hash.

    A line directly above a quote that ends in a colon ("On Monday Ann wrote:") introduces it and is
    left out of the text.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\r?\n")
    parsed = F.transform(lines, lambda x: F.struct(
        x.alias("line"), _level(x).alias("level"), F.trim(_normalised(x)).alias("plain")))
    split = messages.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), parsed.alias("lines"))
    own = F.filter("lines", lambda x, i: (x["level"] == 0) & ~(
        x["line"].rlike(r":\s*$") & F.coalesce(F.get(F.col("lines"), i + 1)["level"] > 0, F.lit(False))))
    return split.select("group", "id", "text_hash", F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit("\n ")).alias("text"), F.transform(
        F.filter("lines", lambda x: x["plain"] != ""), lambda x: F.struct(x["level"].alias("level"), F.xxhash64(x["plain"]).alias("hash"))).alias("lines"))


def reply_threads(messages: DataFrame, group_col: str = "conv_id", id_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Order messages by who answers whom.

    Returns for each message ``group, id, reply_to, thread, depth, position, text``: the message that
    most of its first-level quotes come from (null if none is known), the first message of the thread,
    the number of replies between them, the place in the thread (answers after what they answer), and
    the text without quotes. Where no first-level quote has a known source, as after an empty message, the
    lowest level that has one counts. Only messages of the same group are linked, and only to smaller ids, so
    there are no circles. A line found in several messages belongs to the first. Rows with a null group or id
    come back on their own, with no thread. Repeated rows of a message count once. A null text is empty.

    Messages with the same id and different texts are all kept. ``text_hash``, ``reply_to_hash`` and
    ``thread_hash`` tell them apart.
    """
    parsed = saved(parse_quotes(messages, group_col, id_col, text_col), "parsed")
    known = parsed.dropna(subset=["group", "id"]).dropDuplicates(["group", "id", "text_hash"]).withColumn(
        "key", F.struct("id", "text_hash"))
    lines = known.select("group", "key", F.explode("lines").alias("line")).select("group", "key", "line.*")
    source = lines.where("level = 0").groupBy("group", "hash").agg(F.min("key").alias("source"))
    quoted = lines.where("level > 0").join(source, ["group", "hash"]).where("source.id < key.id")
    votes = quoted.groupBy("group", "key", "level", "source").agg(F.count("*").alias("n"))
    parents = votes.groupBy("group", "key").agg(F.max_by("source", F.struct(-F.col("level"), "n", "source")).alias("reply_to"))
    # Follow the links: each round doubles the distance between a message and the ancestor it knows.
    links = saved(known.select("group", "key").join(parents, ["group", "key"], "left").withColumns(
        {"thread": F.coalesce("reply_to", "key"), "depth": F.col("reply_to").isNotNull().cast("int")}), "links")
    while True:
        above = links.select("group", F.col("key").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        further = saved(links.join(above, ["group", "thread"]).select(
            "group", "key", "reply_to", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth")), "links")
        moved = further.agg(F.sum("depth")).first() != links.agg(F.sum("depth")).first()
        links = further
        if not moved:
            break
    order = Window.partitionBy("group", "thread").orderBy("depth", "key")
    placed = links.withColumn("position", F.row_number().over(order))
    threads = placed.join(known.select("group", "key", "text"), ["group", "key"]).select(
        "group", "key.*", F.col("reply_to.id").alias("reply_to"), F.col("thread.id").alias("thread"), "depth", "position", "text",
        F.col("reply_to.text_hash").alias("reply_to_hash"), F.col("thread.text_hash").alias("thread_hash"))
    alone = parsed.where(F.col("group").isNull() | F.col("id").isNull())
    return threads.unionByName(alone.select("group", "id", "text_hash", "text"), allowMissingColumns=True).select(
        "group", "id", "reply_to", "thread", "depth", "position", "text", "text_hash", "reply_to_hash", "thread_hash")
