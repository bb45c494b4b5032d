"""Positional parsing of comma-separated records, with reasons for rejects.

A line is split at every ``,`` (quotes and spaces are not special) and
trailing empty fields are dropped. Each parser returns the typed columns and a
``reason`` naming the first check that failed, so a job can route bad lines to
a rejects output instead of failing. Validation uses anchored patterns before
casting, so only the accepted grammar is cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_fields

# Optional sign and ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number with optional exponent, or NaN / Infinity, with an optional sign.
DECIMAL_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
# Characters up to U+0020, removed at either end before a number is read.
EDGE_CHARACTERS = "".join(map(chr, range(0x21)))


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def parse_long(text: Column) -> Column:
    """BIGINT from an optional sign and ASCII digits within 64-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """INT from an optional sign and ASCII digits within 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def trim_edges(text: Column) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.trim(text, F.lit(EDGE_CHARACTERS))


def parse_trimmed_double(trimmed: Column) -> Column:
    """DOUBLE from a decimal number, ``NaN`` or ``Infinity`` (optionally signed), else NULL."""
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_double(text: Column) -> Column:
    """DOUBLE from a number after trimming characters up to U+0020 from both ends, else NULL."""
    return parse_trimmed_double(trim_edges(text))


# Parsing runs as a chain of projections that refer to earlier results by
# name. Spark keeps such projections apart when merging them would evaluate
# an expensive expression (a split or a pattern match) more than once per row.


def parse_readings(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``ok, id, timestamp, temperature, reason`` for each sensor line.

    Fields: 1 is the id verbatim (may be empty), 2 an integer timestamp, 3 a
    number; further fields are ignored. ``reason`` is NULL for a good line,
    else ``fields`` (fewer than three), ``timestamp`` or ``temperature``; the
    typed columns are NULL for a bad line.
    """
    split = df.select(*keep, split_fields(line, ",").alias("__f"))
    fields = split.select(
        *keep,
        F.size("__f").alias("__n"),
        _field(F.col("__f"), 1).alias("__id"),
        _field(F.col("__f"), 2).alias("__ts_text"),
        trim_edges(_field(F.col("__f"), 3)).alias("__t_text"),
    )
    typed = fields.select(
        *keep,
        "__n",
        "__id",
        parse_long(F.col("__ts_text")).alias("__ts"),
        parse_trimmed_double(F.col("__t_text")).alias("__t"),
    )
    reasoned = typed.select(
        *keep,
        "__id",
        "__ts",
        "__t",
        F.when(F.col("__n").isNull() | (F.col("__n") < 3), F.lit("fields"))
        .when(F.col("__ts").isNull(), F.lit("timestamp"))
        .when(F.col("__t").isNull(), F.lit("temperature"))
        .alias("reason"),
    )
    ok = F.col("reason").isNull()
    return reasoned.select(
        *keep,
        ok.alias("ok"),
        F.when(ok, F.col("__id")).alias("id"),
        F.when(ok, F.col("__ts")).alias("timestamp"),
        F.when(ok, F.col("__t")).alias("temperature"),
        "reason",
    )


def parse_students(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``ok, id, name, age, phone, address, reason`` for each student line.

    Needs five fields with an integer age in field 3; strings are verbatim.
    ``reason`` is ``fields`` or ``age`` for a bad line, whose record columns
    are NULL.
    """
    split = df.select(*keep, split_fields(line, ",").alias("__f"))
    f = F.col("__f")
    fields = split.select(
        *keep,
        F.size(f).alias("__n"),
        *[_field(f, i).alias(f"__{i}") for i in (1, 2, 4, 5)],
        parse_int(_field(f, 3)).alias("__age"),
    )
    reasoned = fields.select(
        *keep,
        "__1",
        "__2",
        "__4",
        "__5",
        "__age",
        F.when(F.col("__n").isNull() | (F.col("__n") < 5), F.lit("fields"))
        .when(F.col("__age").isNull(), F.lit("age"))
        .alias("reason"),
    )
    ok = F.col("reason").isNull()
    return reasoned.select(
        *keep,
        ok.alias("ok"),
        F.when(ok, F.col("__1")).alias("id"),
        F.when(ok, F.col("__2")).alias("name"),
        F.when(ok, F.col("__age")).alias("age"),
        F.when(ok, F.col("__4")).alias("phone"),
        F.when(ok, F.col("__5")).alias("address"),
        "reason",
    )


def keep_where(df: DataFrame, cond: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, with ``columns``, computed after the parse.

    A plain ``where`` on a parsed flag is pushed below the parsing
    projections with the parse expressions substituted into it, so every line
    would be parsed twice. Inlining a zero- or one-element array keeps the
    parse in one projection that is evaluated once per line.
    """
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))
