"""Conversations rebuilt from messages that quote each other.

Mail and forum messages repeat what they answer, with one ``>`` for each level.
A message's levels are parted, levelled in case and punctuation, and hashed;
a reply's quoted passages are then looked up among what earlier messages said
themselves.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasekit.session import cut_lineage

# Ways to match a quotation, best first: text and the quotation in it, text, single lines.
BOTH, TEXT, LINE = 3, 2, 1
BUCKET = 1 << 16


def _levelled(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def quote_levels(messages: DataFrame) -> DataFrame:
    """Add ``lines``: for each line of ``text``, its ``level`` of quotation and its ``said`` words without marks."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^(?:\s*>)*", 0)
        said = F.substring(line, F.length(marks) + 1, F.length(line))
        return F.struct(F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
                        F.regexp_replace(said, r"^ |\s+$", "").alias("said"))

    return messages.withColumn("lines", F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), parse))


def _at_level(level: int) -> Column:
    chosen = F.filter("lines", lambda line: line["level"] == level)
    return F.array_join(F.transform(chosen, lambda line: line["said"]), "\n")


def _key(way: int, *parts: Column) -> Column:
    return F.struct(F.lit(way).alias("way"), F.xxhash64(F.lit(way), *parts).alias("key"))


def said_and_quoted(messages: DataFrame) -> DataFrame:
    """``message_id``, the ``text`` of its own, and hashes of what it says and quotes.

    ``said``, ``quoted`` and ``deeper`` stand for the levelled text of the
    first three levels, null if it is empty, and ``own`` and ``cited`` for the
    lines of the first two.
    """
    levels = quote_levels(messages)

    def lines(level: int) -> Column:
        own = F.transform(F.filter("lines", lambda line: line["level"] == level), lambda line: _levelled(line["said"]))
        return F.transform(F.filter(own, lambda line: line != ""), lambda line: F.xxhash64(line))

    whole = [_levelled(_at_level(level)) for level in range(3)]
    return levels.select("message_id", F.trim(F.regexp_replace(_at_level(0), r"^\n+|\n+$", "")).alias("text"),
                         *[F.when(text != "", F.xxhash64(text)).alias(name) for text, name in zip(whole, ("said", "quoted", "deeper"))],
                         lines(0).alias("own"), lines(1).alias("cited"))


def _latest_before(events: DataFrame) -> DataFrame:
    """For rows without ``source``, the latest one before them with the same key.

    A key's messages are cut into buckets of ids, so a sentence that everyone
    writes doesn't gather in one task; one row for each bucket carries over.
    """
    events = events.withColumn("bucket", F.floor(F.col("message_id") / BUCKET))
    before = Window.partitionBy("way", "key", "bucket").orderBy("message_id", F.asc_nulls_first("source")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("way", "key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("way", "key", "bucket").agg(F.max("source").alias("last"))
               .withColumn("carried", F.max("last").over(earlier)).drop("last"))
    return (events.withColumn("near", F.last("source", ignorenulls=True).over(before)).filter("source IS NULL")
            .join(carried, ["way", "key", "bucket"])
            .select("message_id", "way", F.coalesce("near", "carried").alias("reply_to")).filter("reply_to IS NOT NULL"))


def reply_links(parts: DataFrame) -> DataFrame:
    """``message_id, reply_to``: the message that each reply quotes, from the hashes of ``said_and_quoted``.

    A quotation belongs to the latest earlier message that said the same and
    quoted the same; failing that, that said the same; failing that, that has
    the most of the quoted lines.  For the last, the latest messages with each
    line and with each two successive lines are compared by all lines they hold.
    """
    def runs(name: str) -> Column:
        """Keys of the single lines and of each two successive ones."""
        pairs = F.transform(F.slice(name, 2, F.greatest(F.size(name), F.lit(1))), lambda line, i: _key(LINE, F.get(F.col(name), i), line))
        return F.array_distinct(F.concat(F.transform(name, lambda line: _key(LINE, line)), pairs))

    def both(first: str, second: str) -> Column:
        return _key(BOTH, F.col(first), F.coalesce(second, F.lit(0)))

    told = parts.filter("said IS NOT NULL").select("message_id", F.col("message_id").alias("source"), F.explode(F.concat(
        F.array(both("said", "quoted"), _key(TEXT, F.col("said"))), runs("own"))).alias("k"))
    asked = parts.filter("quoted IS NOT NULL").select("message_id", F.lit(None).cast("long").alias("source"), F.explode(
        F.concat(F.array(both("quoted", "deeper"), _key(TEXT, F.col("quoted"))), runs("cited"))).alias("k"))
    # Written once, since windows and carried rows both read them.
    events = cut_lineage(told.union(asked).select("message_id", "source", "k.*"))
    found = _latest_before(events.join(events.filter("source IS NULL").select("way", "key").distinct(), ["way", "key"], "left_semi"))
    best = found.groupBy("message_id").agg(F.max("way").alias("way"), F.max_by("reply_to", "way").alias("whole"),
                                           F.collect_set("reply_to").alias("latest"))
    tried = best.select("message_id", F.explode(
        F.when(F.col("way") > LINE, F.array("whole")).otherwise(F.col("latest"))).alias("reply_to"))
    held = (tried.join(parts.select("message_id", "cited"), "message_id")
            .join(parts.select(F.col("message_id").alias("reply_to"), "own"), "reply_to")
            .select("message_id", "reply_to", F.size(F.array_intersect("cited", "own")).alias("count")))
    return held.groupBy("message_id").agg(F.max_by("reply_to", F.struct("count", "reply_to")).alias("reply_to"))


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, reply_to, text`` of all messages, in reply order.

    ``messages`` holds ``message_id, text``, with ids that rise with time.  A
    conversation is named by its first message, ``depth`` counts the replies
    from there, and ``text`` has no quotations.  A message that quotes nothing
    known begins a conversation.  Rows without an id are left out, a repeated id
    counts once with its first text by order, and a null text is empty.
    """
    messages = messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text"))
    parts = cut_lineage(said_and_quoted(messages))
    links = cut_lineage(parts.select("message_id").join(reply_links(parts), "message_id", "left"))
    ways = links.select("message_id", F.coalesce("reply_to", "message_id").alias("top"),
                        F.col("reply_to").isNotNull().cast("long").alias("depth"))
    while True:  # each step doubles how far up a message sees
        above = ways.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        further = cut_lineage(ways.join(above, "top").select(
            "message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        ways = further.drop("more")
        if further.filter("more > 0").isEmpty():
            break
    return (ways.withColumnRenamed("top", "conversation_id").join(links, "message_id").join(parts.select("message_id", "text"), "message_id")
            .select("conversation_id", "depth", "message_id", "reply_to", "text")
            .orderBy("conversation_id", "depth", "message_id"))
