"""Conversations from messages that quote each other.

Replies in mail and forums repeat what they answer, marked with ``>`` and
nested with ``>>``. Here a message is split into passages (lines in a row with
the same quote level). Every passage is normalised and hashed, as are its lines
and sentences, since replies often quote only those. Each quoted one is linked
to the latest earlier message that wrote it. The links give the order of
replies, and the quotes are left out of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import let, stored, with_position

MARKS = r"^(?:[ \t]*>)*"
# Control characters that separate passages and their lines while they are one string.
NEXT, LEVEL, LINE = "\x01", "\x02", "\x03"
SENTENCE_END = r"(?<=[.!?]) |(?<=[。！？])"
TURNS_AT_ONCE = 1024  # of a conversation that one task compares


def _level(line: Column) -> Column:
    return F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">"))


def _lines(text: Column) -> Column:
    return F.split(F.translate(text, f"\r{NEXT}{LEVEL}{LINE}", ""), "\n")


def passages(text: Column) -> Column:
    """Array of (level, hash, parts) of a text's passages, level 0 being its own words.

    A passage ends where the quote level changes or an empty line follows. It
    is hashed in lower case with its line breaks and runs of blanks as one
    blank, so rewrapped quotes still match. ``parts`` are the distinct hashes
    of the passage, its lines and its sentences.
    """

    def joined(parts: Column) -> Column:
        # parts: (level, words) of each line.
        def mark(line: Column, i: Column) -> Column:
            before = F.get(parts, i - 1)
            goes_on = (i > 0) & (before["level"] == line["level"]) & (before["words"] != "") & (line["words"] != "")
            start = F.concat(F.lit(NEXT), line["level"].cast("string"), F.lit(LEVEL))
            return F.concat(F.when(goes_on, LINE).otherwise(start), line["words"])

        return F.split(F.array_join(F.transform(parts, mark), ""), NEXT)

    def part(line: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
        return F.struct(_level(line).alias("level"), words.alias("words"))

    def hashed(passage: Column) -> Column:
        level, lines = F.substring_index(passage, LEVEL, 1), F.substring_index(passage, LEVEL, -1)
        words = F.translate(lines, LINE, " ")
        parts = F.filter(F.concat(F.array(words), F.split(lines, LINE), F.split(words, SENTENCE_END)), lambda part: part != "")
        return F.struct(
            level.cast("int").alias("level"),
            F.xxhash64(words).alias("hash"),
            F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part))).alias("parts"),
        )

    found = let(F.transform(_lines(text), part), joined)
    return F.transform(F.filter(found, lambda p: (p != "") & ~F.endswith(p, F.lit(LEVEL))), hashed)


def without_quotes(text: Column) -> Column:
    """The text's own lines."""
    return F.trim(F.array_join(F.filter(_lines(text), lambda line: _level(line) == 0), "\n"))


def _roots(replies: DataFrame) -> DataFrame:
    """Add ``root_turn`` and ``depth`` to (conv_id, turn, reply_to).

    Every message looks up how far its present ancestor has come, so the
    distance covered doubles in each round. Messages that have reached their
    root are only looked up from then on.
    """
    up = replies.select("conv_id", "turn", F.col("reply_to").alias("root_turn"), F.lit(1).alias("depth"), F.lit(True).alias("climbs"))
    up = stored(up)
    while not up.where("climbs").isEmpty():
        further = up.select(
            "conv_id",
            F.col("turn").alias("root_turn"),
            F.col("root_turn").alias("_next"),
            F.col("depth").alias("_more"),
            F.col("climbs").alias("_climbs"),
        )
        higher = up.where("climbs").join(further, ["conv_id", "root_turn"], "left").select(
            "conv_id",
            "turn",
            F.coalesce("_next", "root_turn").alias("root_turn"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
            F.coalesce("_climbs", F.lit(False)).alias("climbs"),
        )
        up = stored(up.where("not climbs").unionByName(higher))
    return up.drop("climbs")


def _linked(parsed: DataFrame) -> DataFrame:
    """The quoted passages (conv_id, turn, level, hash) with ``original``, the
    latest earlier turn that has the passage, or else a part of it, among its own words.

    Turns are compared within ranges, and ranges by their last turn with the
    part, so a part that most messages of a conversation hold fills no task.
    """
    parts = parsed.select("conv_id", "turn", "level", "hash", F.explode("parts").alias("part")).distinct()
    parts = parts.withColumn("range", F.floor(F.col("turn") / TURNS_AT_ONCE))
    written = F.max(F.when(F.col("level") == 0, F.col("turn")))
    ranges = parts.groupBy("conv_id", "part", "range").agg(written.alias("last"))
    before = Window.partitionBy("conv_id", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("conv_id", "part", "range", F.max("last").over(before).alias("earlier_range"))
    within = Window.partitionBy("conv_id", "part", "range").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = parts.withColumn("original", written.over(within)).where("level > 0").join(ranges, ["conv_id", "part", "range"], "left")
    original = F.coalesce("original", "earlier_range")
    whole = F.max(F.when(F.col("part") == F.col("hash"), original))
    return quoted.groupBy("conv_id", "turn", "level", "hash").agg(F.coalesce(whole, F.max(original)).alias("original"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Conversations in the order of replies, without quotes.

    ``messages`` needs conv_id (the archive or group in which to look for
    originals), turn (its order there), role and text. Returns a row per input
    row: conv_id, turn, role, ``text`` without quotes, ``reply_to`` (the turn
    it answers, or NULL), ``root_turn`` (the turn that began its conversation),
    ``depth``, ``position`` (from 0, in the conversation, after the message it
    answers), and how many passages it quotes and how many of them are linked.

    A quote is linked to the latest earlier message with that passage among its
    own words, or, if none has it whole, with one of its lines or sentences. A
    message answers the one it quotes at the lowest level, and of those the
    latest. NULL text is as an empty one; texts of any length are read whole.
    Repeated rows are one message and get the same values; a message without
    conv_id or turn has neither links nor a position.
    """
    parsed = messages.select("conv_id", "turn", F.explode(passages(F.coalesce("text", F.lit("")))).alias("p"))
    quotes = _linked(parsed.select("conv_id", "turn", "p.*"))
    nearest = F.min(F.when(F.col("original").isNotNull(), F.struct("level", -F.col("original"))))
    replies = stored(
        quotes.groupBy("conv_id", "turn").agg(
            (-nearest["col2"]).alias("reply_to"), F.count("*").alias("n_quotes"), F.count("original").alias("n_linked")
        )
    )
    roots = _roots(replies.where("reply_to is not null"))
    keys = messages.select("conv_id", "turn").where("conv_id is not null and turn is not null").distinct()
    placed = keys.join(replies, ["conv_id", "turn"], "left").join(roots, ["conv_id", "turn"], "left")
    placed = placed.withColumns({"root_turn": F.coalesce("root_turn", "turn"), "depth": F.coalesce("depth", F.lit(0))})
    placed = with_position(placed, ["conv_id", "root_turn", "depth", "turn"])
    first = placed.groupBy("conv_id", "root_turn").agg(F.min("position").alias("first"))
    placed = placed.join(first, ["conv_id", "root_turn"]).withColumn("position", F.col("position") - F.col("first"))
    own = messages.select("conv_id", "turn", "role", without_quotes(F.coalesce("text", F.lit(""))).alias("text"))
    return own.join(placed.drop("first"), ["conv_id", "turn"], "left").withColumns(
        {"n_quotes": F.coalesce("n_quotes", F.lit(0)), "n_linked": F.coalesce("n_linked", F.lit(0))}
    )
