"""Conversations in reply order, from messages that quote each other.

Lines of a message that begin with ``>`` are quotes, one level for each mark.  Neighbouring lines
of one level are a passage, however they are wrapped.  A quoted passage belongs to the latest
earlier message of the conversation that wrote it, found by a hash of its normalised text; if no
message wrote it as a whole, its longest sentence or line that one did write decides.  A message
replies to the latest message that it quotes directly.  Quotes are then left out of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchmart.llm.storage import stored

MARKS = r"^(?: {0,3}>)+"
#: Turns per slice of a conversation, so that no task looks through all writers of a frequent line.
SLICE = 1024

# Characters that no text needs: they hold passages apart, and levels from texts.
_PASSAGE, _LEVEL = "\x01", "\x02"


def _lines() -> Column:
    """The lines of ``text`` as structs of level and content."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS + " ?", "").alias("content"))

    plain = F.translate(F.coalesce("text", F.lit("")), f"{_PASSAGE}{_LEVEL}", "  ")
    return F.transform(F.split(plain, "\r?\n", -1), parsed)


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _pieces(passage: Column) -> Column:
    """The passage, then its lines and its sentences, as length and hash, without repeats."""
    sentences = F.split(F.regexp_replace(passage, r"\s+", " "), r"(?<=[.!?]) ", -1)
    texts = F.array_distinct(F.transform(F.concat(F.array(passage), F.split(passage, "\n", -1), sentences), _normalised))
    return F.transform(F.filter(texts, lambda t: t != ""), lambda t: F.struct(F.length(t).alias("size"), F.xxhash64(t).alias("hash")))


def _passages() -> Column:
    """Runs of neighbouring ``lines`` of one level, without blank lines: level, hash of the whole, and pieces."""

    def marked(line: Column, k: Column) -> Column:
        before = F.get("lines", k - 1)
        goes_on = (before.level == line.level) & (F.trim(before.content) != "")
        return F.concat(F.when(goes_on, "\n").otherwise(F.concat(F.lit(_PASSAGE), line.level, F.lit(_LEVEL))), line.content)

    runs = F.split(F.array_join(F.transform("lines", marked), ""), _PASSAGE, -1)
    found = F.transform(
        F.filter(runs, lambda run: run.rlike(rf"{_LEVEL}\s*\S")),
        lambda run: F.struct(F.substring_index(run, _LEVEL, 1).cast("int").alias("level"), _pieces(F.substring_index(run, _LEVEL, -1)).alias("pieces")),
    )
    return F.transform(found, lambda p: F.struct(p.level, p.pieces[0].hash.alias("passage"), p.pieces))


def _with_writers(quotes: DataFrame, writes: DataFrame) -> DataFrame:
    """Pieces of quotes with ``written``, the latest earlier turn that wrote the piece.

    Conversations are cut into slices of turns.  A slice finds its own latest writers, and the
    latest of all earlier slices is added.
    """
    known = writes.join(quotes.select("conv_id", "hash").distinct(), ["conv_id", "hash"], "left_semi")
    events = quotes.unionByName(known.withColumn("writer", F.col("turn")), allowMissingColumns=True)
    events = events.withColumn("slice", F.floor(F.col("turn") / SLICE))
    piece = ["conv_id", "hash"]
    within = Window.partitionBy(*piece, "slice").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*piece).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = events.groupBy(*piece, "slice").agg(F.max("writer").alias("last")).withColumn("earlier", F.max("last").over(before))
    found = events.withColumn("here", F.max("writer").over(within)).where("writer is null")
    return found.join(last.drop("last"), [*piece, "slice"]).withColumn("written", F.coalesce("here", "earlier")).where("written is not null")


def linked(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, with its place among the replies.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  ``reply_to`` is the turn that a
    message answers, null if it quotes no earlier message; ``root`` the turn in which that
    thread of replies began, and ``depth`` the number of replies since.  Sorting by
    ``conv_id``, ``root``, ``depth`` and ``turn`` puts each reply after what it answers.
    ``n_quoted`` counts different quoted passages, at any level, and ``n_linked`` those
    whose message was found.

    Null texts are empty.  Messages without a conversation or turn answer nothing.  Repeated
    messages share their place, and each is returned.  A message never answers one of its own turn.
    """
    lines = messages.select("conv_id", "turn", "role", _lines().alias("lines"))
    own = F.filter("lines", lambda line: line.level == 0)
    text = F.regexp_replace(F.array_join(F.transform(own, lambda line: line.content), "\n"), r"^\s+|\s+$", "")
    # Written once: parsing texts costs more than reading what came of them.
    parsed = stored(lines.select("conv_id", "turn", "role", text.alias("text"), _passages().alias("passages")), "quotations")
    passages = parsed.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.inline("passages"))
    writes = passages.where("level = 0").select("conv_id", "turn", F.explode("pieces.hash").alias("hash")).distinct()
    quotes = passages.where("level > 0").select("conv_id", "turn", "level", "passage", F.inline("pieces")).distinct()
    sources = _with_writers(quotes, writes).groupBy("conv_id", "turn", "level", "passage").agg(F.max(F.struct("size", "written"))["written"].alias("source"))
    answers = stored(
        sources.groupBy("conv_id", "turn").agg(F.max(F.when(F.col("level") == 1, F.col("source"))).alias("reply_to"), F.count("source").alias("n_linked")),
        "answers",
    )
    place = _threads(answers.where("reply_to is not null").select("conv_id", "turn", "reply_to"))
    quoted = F.transform(F.filter("passages", lambda p: p.level > 0), lambda p: F.struct(p.level, p.passage))
    return (
        parsed.select(
            "conv_id", "turn", "role",
            "text",
            F.size(F.array_distinct(quoted)).cast("bigint").alias("n_quoted"),
        )
        .join(answers, ["conv_id", "turn"], "left")
        .join(place, ["conv_id", "turn"], "left")
        .select(
            "conv_id", "turn", "role", "text", "reply_to",
            F.coalesce("root", "turn").alias("root"),
            F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"),
            "n_quoted",
            F.coalesce("n_linked", F.lit(0)).cast("bigint").alias("n_linked"),
        )
    )


def _threads(replies: DataFrame) -> DataFrame:
    """First turn and number of replies since, for each reply.

    Each round doubles the distance that a message has looked back, so long threads take few
    rounds, and only messages that have not reached their first turn take part.
    """
    start = replies.select("conv_id", "turn", F.col("reply_to").alias("root"), F.lit(1).cast("bigint").alias("depth"))
    place = stored(start.withColumn("open", F.lit(True)), "threads")
    while not place.where("open").isEmpty():
        above = place.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        moved = place.where("open").join(above, ["conv_id", "root"], "left").select(
            "conv_id",
            "turn",
            F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("open"),
        )
        place = stored(moved.unionByName(place.where("not open")), "threads")
    return place.drop("open")
