"""Conversations rebuilt from the passages that replies quote.

A line that starts with quote marks (``>``) is quoted, at the level of their
number. Quoted lines are normalised and hashed, and joined to the latest earlier
message that wrote that line itself. The message that most of a reply's outermost
quotes come from is what it replies to. Where many messages wrote the same line,
the whole quoted text, and what that text quoted in turn, tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .expressions import bind
from .storage import stored

_MARKS = r"^(?:[\x20\x09]*>)+"
#: Ranges of ``message_id`` in which the writers of a line are put in order.
RANGES = 256


def quote_level(line: Column) -> Column:
    """Number of quote marks before a line; 0 for a line of the writer's own."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def own_text(text: Column) -> Column:
    """A text without its quoted lines; NULL stays NULL."""
    own = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(_MARKS))
    return F.when(text.isNotNull(), F.trim(F.array_join(own, "\n")))


def passages(text: Column) -> Column:
    """Structs of level, kind, passage and size: what a text says at each level, as hashes of normalised words.

    Kind 0 is a line, 1 all lines of a level, and 2 those together with the lines
    of the next level, which they answer.
    """
    entry = lambda level, kind, passage, size: F.struct(
        level.alias("level"), F.lit(kind).alias("kind"), passage.alias("passage"), size.alias("size")
    )
    plain = lambda line: F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))
    split = F.transform(F.split(text, "\n"), lambda line: F.struct(quote_level(line).alias("level"), plain(line).alias("plain")))
    lines = F.transform(
        F.filter(split, lambda line: line.plain != ""),
        lambda line: entry(line.level, 0, F.xxhash64(line.plain), F.length(line.plain)),
    )

    def with_wholes(lines: Column) -> Column:
        at = lambda level: F.transform(F.filter(lines, lambda line: line.level == level), lambda line: line.passage)
        levels = F.array_distinct(F.transform(lines, lambda line: line.level))
        answering = F.filter(levels, lambda level: F.array_contains(levels, level + 1))
        return F.concat(
            lines,
            F.transform(levels, lambda level: entry(level, 1, F.xxhash64(F.lit(1), at(level)), F.lit(0))),
            F.transform(
                answering,
                lambda level: entry(level, 2, F.xxhash64(F.lit(2), F.size(at(level)), at(level), at(level + 1)), F.lit(0)),
            ),
        )

    return bind(lines, with_wholes)


def id_range(messages: DataFrame, ranges: int) -> Column:
    """Number of the range that a ``message_id`` falls in; ranges hold about equally many messages."""
    shares = [k / ranges for k in range(1, ranges)]
    marks = messages.select(F.percentile_approx("message_id", shares)).first()[0] if shares else None
    starts = F.array(*map(F.lit, sorted(set(marks or [])))).cast("array<long>")
    return F.size(F.filter(starts, lambda start: start <= F.col("message_id")))


def reply_links(messages: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``message_id, reply_to`` for messages that quote an earlier one.

    Only the outermost quotes that can be found count, so a reply to a lost
    message hangs on the message quoted within. A passage that several messages
    wrote belongs to the latest of them before the reply. A whole text found
    together with what it answers counts before a whole text, and that before
    lines; ties between messages go to the later one.

    Writers of a passage are put in order within each range of ``message_id``
    only. The last writer before a range is carried into it, so a line that
    everybody writes is spread over as many tasks as there are ranges.
    """
    placed = messages.withColumn("range", id_range(messages, ranges))
    found = placed.select("message_id", "range", F.inline(passages(F.col("text"))))
    writer = F.when(F.col("level") == 0, F.col("message_id"))

    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = found.groupBy("passage", "range").agg(F.max(writer).alias("last"))
    carried = last.select("passage", "range", F.max("last").over(before).alias("carried")).where("carried is not null")

    within = Window.partitionBy("passage", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    quoted = found.withColumn("near", F.max(writer).over(within)).where("level > 0").join(carried, ["passage", "range"], "left")
    sourced = quoted.withColumn("source", F.coalesce("near", "carried")).where("source is not null")
    weighed = sourced.groupBy("message_id", "level", "kind", "source").agg(F.sum("size").alias("size"))
    best = F.max(F.struct((-F.col("level")).alias("level"), "kind", "size", "source"))
    return weighed.groupBy("message_id").agg(best["source"].alias("reply_to"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """``message_id, reply_to, conversation_id, depth, own_text`` for every message.

    ``messages`` has ``message_id`` (whole numbers in the order of writing) and
    ``text``; other columns are ignored. ``conversation_id`` is the first message
    of the reply chain and ``depth`` the number of replies up to it; ordered by
    both, and by ``message_id``, a conversation reads in reply order. A message
    that quotes nothing known begins a conversation. Rows that repeat a message
    stay; a row without ``message_id`` has no conversation.
    """
    links = reply_links(messages.where("message_id is not null"))
    # Each round doubles how far up the chain a message looks.
    chain = stored(links.select("message_id", "reply_to", F.col("reply_to").alias("top"), F.lit(1).alias("depth")))
    while True:
        above = chain.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        longer = chain.join(above, "top", "left")
        if longer.where("higher is not null").isEmpty():
            break
        chain = stored(
            longer.select(
                "message_id", "reply_to", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
    return messages.select("message_id", own_text(F.col("text")).alias("own_text")).join(chain, "message_id", "left").select(
        "message_id",
        "reply_to",
        F.coalesce("top", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "own_text",
    )
