"""Conversations as training texts of limited size, by built-in functions only.

Running sums of the turns' tokens choose where a window ends, always between
two turns. Every window begins with the conversation's system turn and repeats
a little of what came before. Loss is taken on what the assistant says, once:
repeated turns are masked.

A conversation is never held in one piece: its turns meet only in windows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.rolling import First, RollingAgg, _Component, rolling
from eddy.session import stored

#: A turn is written as its role between the first two marks, its text, and the third.
OPEN, MIDDLE, CLOSE = "<|", "|>", "</s>"
#: Strings that steer a model. None is left in what people wrote: a backslash after the first character breaks it.
CONTROLS = [OPEN, MIDDLE, "<s>", CLOSE, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
BREAKABLE = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
BROKEN = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
#: Tokens of the marks around a turn.
MARKS = 3


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, BREAKABLE, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, BROKEN, "")


def words_and_marks(text: Column) -> Column:
    """A count of tokens that needs no tokenizer: runs of letters or digits, and every other visible character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]")).cast("long")


@dataclass
class Total(RollingAgg):
    """Running sum of whole numbers."""

    value: str

    def components(self, order):
        return [_Component("t", F.col(self.value), "sum")]

    def result(self, state):
        return state("t")


def measured(turns: DataFrame, tokens) -> DataFrame:
    """The turns with their place in tokens, ``start`` to ``end``, and the size of the system turn that opens the conversation."""
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    sized = clean.withColumn("size", tokens(F.col("text")) + MARKS).withColumn("tie", F.xxhash64("role", "text"))
    opening = First({"size": F.when(F.col("role") == "system", F.col("size")).otherwise(0)})
    placed = rolling(sized, "conv_id", ["turn", "tie"], {"end": Total("size"), "opening": opening})
    start = F.col("end") - F.col("size")
    return placed.select(
        "conv_id", "role", "text", start.alias("start"), "end", F.col("opening.size").alias("system"), (start < F.col("opening.size")).alias("opens")
    )


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 128, tokens=words_and_marks) -> DataFrame:
    """Write conversations as texts of at most ``budget`` tokens each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have
    other columns. Returns ``conv_id``, ``window`` (rising through the
    conversation), ``text``, ``loss`` (the places in it to learn from, in
    characters, end exclusive), ``repeated`` (how many of its first turns
    earlier windows hold too) and ``tokens``.

    A window repeats the system turn, if the conversation opens with one, and
    the turns that lie wholly within the ``history`` tokens before it. Turns are
    never cut, so only a turn that does not fit by itself, or a system turn of
    that size, makes a window larger than ``budget``. ``tokens`` counts those of
    a text column.

    Nulls in ``role`` and ``text`` count as empty, rows without ``conv_id`` as
    one conversation, and a null ``turn`` comes last. Equal rows are turns of
    their own; turns with one number have a fixed order.
    """
    # Stored, because the turns are read as new ones, as history and as system turns.
    turns = stored(measured(turns, tokens), "turns")
    # A stretch of half the room ends in a turn that may reach over its start by the other half. Larger turns stand alone.
    room = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system")) / 2))
    stretch = F.floor((F.col("end") - F.col("system") - 1) / room)
    window = 2 * stretch + F.when(F.col("end") - F.col("start") > room, 0).otherwise(1)
    parts = ["conv_id", "window", "start", "role", "text", "size", "new"]
    size = F.col("end") - F.col("start")
    new = turns.where("not opens").select("conv_id", window.alias("window"), "start", "end", "role", "text", size.alias("size"), F.lit(True).alias("new"))
    begins = new.groupBy("conv_id", "window").agg(F.min("start").alias("begin"))

    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    opening = turns.where("opens").select(F.col("conv_id").alias("of"), "start", "role", "text", size.alias("size"))
    led = begins.join(opening, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("new", F.col("begin") == F.col("size"))
    conversations = begins.groupBy("conv_id").agg(F.lit(True).alias("found"))
    alone = opening.withColumnRenamed("of", "conv_id")
    alone = alone.join(conversations, same(alone, conversations), "left_anti").withColumns({"window": F.lit(0).cast("long"), "new": F.lit(True)})
    rows = [new.select(parts), led.select(parts), alone.select(parts)]
    if history > 0:
        # A turn lies before a window by less than the history, so in the same or the previous step of that size.
        steps = begins.withColumn("step", F.floor(F.col("begin") / history))
        near = new.where(F.col("size") <= history).select(F.col("conv_id").alias("of"), "start", "end", "role", "text", "size")
        near = near.withColumn("at", F.explode(F.array(*[F.floor(F.col("end") / history) + k for k in (0, 1)])))
        before = (F.col("end") <= F.col("begin")) & (F.col("start") >= F.col("begin") - history)
        repeated = steps.join(near, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("step") == F.col("at")) & before)
        rows.append(repeated.withColumn("new", F.lit(False)).select(parts))

    everything = rows[0]
    for more in rows[1:]:
        everything = everything.unionByName(more)
    written = everything.select(
        "conv_id",
        "window",
        F.struct(
            "start",
            F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(MIDDLE)).alias("head"),
            escaped(F.col("text")).alias("body"),
            "new",
            (F.col("new") & (F.col("role") == "assistant")).alias("learn"),
            "size",
        ).alias("turn"),
    )
    together = written.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return together.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
        loss_places(F.col("turns")).alias("loss"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["size"]).alias("tokens"),
    )


def loss_places(turns: Column) -> Column:
    """Where in the window the texts to learn from stand."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        place = F.when(turn["learn"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast(kind))
        return F.struct((end + len(CLOSE)).alias("at"), F.concat(done["places"], place).alias("places"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("places")), add, lambda done: done["places"])


def turns_in(text: Column) -> Column:
    """The turns of a window's text as an array of ``role`` and ``text``, as they were before it was written."""
    texts = F.filter(F.split(text, re.escape(CLOSE)), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        said = F.substr(part, F.length(role) + 1 + len(MIDDLE))
        return F.struct(unescaped(F.substr(role, F.lit(1 + len(OPEN)))).alias("role"), unescaped(said).alias("text"))

    return F.transform(texts, turn)


def conversation_digests(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Write conversations as training texts, read these back, and return digests of what they hold.

    Per conversation: its turns' number and digest, length and digest of all
    text under the loss mask, and the length of what was written. Digests need a
    conversation's text in one string.
    """
    windows = training_windows(turns, budget, history)
    new = F.expr("slice(turns, repeated + 1, size(turns))")
    read = windows.withColumn("turns", turns_in(F.col("text"))).select(
        "conv_id",
        F.struct(
            "window",
            F.size(new).alias("turns"),
            F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join(F.transform("loss", lambda p: unescaped(F.substr(F.col("text"), p["start"] + 1, p["end"] - p["start"]))), "").alias("learned"),
            F.length("text").cast("long").alias("written"),
        ).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    total = lambda name: F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w[name])
    joined = lambda name: F.array_join(F.col("w")[name], "")
    return whole.select(
        "conv_id",
        total("turns").alias("n_turns"),
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"),
        total("written").alias("formatted_chars"),
    )
