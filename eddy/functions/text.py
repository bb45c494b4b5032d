"""String functions for lines, fields and words, as Spark column expressions.

Splitting follows the rules of a literal single-character ``split`` that
drops trailing empty fields: an empty string gives one empty field;
otherwise trailing delimiters are removed first, so a string made only of
delimiters gives no fields; leading and inner empty fields are kept.
Everything runs inside the JVM (no Python UDF).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWLINE = "\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text, delim: str) -> Column:
    """Split ``text`` at every ``delim`` (one literal character) and drop trailing empty fields.

    ``""`` gives ``[""]``; ``",,"`` gives ``[]``; ``",a,,b,,"`` gives
    ``["", "a", "", "b"]``. NULL gives NULL.
    """
    t = _col(text)
    q = re.escape(delim)
    stripped = F.rtrim(t, F.lit(delim))
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def split_lines(text) -> Column:
    """Split at every ``\\n``, keeping every piece, empty ones at the end included."""
    return F.split(_col(text), NEWLINE, -1)


def words(line) -> Column:
    """Words of a line split at U+0020 only (see :func:`split_fields`)."""
    return split_fields(line, " ")


def contains_literal(text, needle: str) -> Column:
    """True when ``needle`` occurs in ``text`` as a literal, case-sensitive run.

    No pattern syntax is involved; an empty needle matches every non-NULL text.
    """
    return _col(text).contains(F.lit(needle))


def replace_literal(text, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``, literally."""
    return F.replace(_col(text), F.lit(old), F.lit(new))


def explode_positions(df: DataFrame, array: Column, pos: str, value: str, keep: list[str]) -> DataFrame:
    """One row per array element: the ``keep`` columns, its 0-based position and the element.

    Positions are BIGINT. A NULL or empty array gives no rows.
    """
    return df.select(*keep, F.posexplode(array).alias("__pos", value)).select(
        *keep, F.col("__pos").cast("long").alias(pos), value
    )


def document_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, line_no, line)`` for every ``\\n``-separated line of each text; NULL text gives none."""
    return explode_positions(documents, split_lines(text_col), "line_no", "line", [id_col])


def tokenize(df: DataFrame, line_col: str, keep: list[str], pos: str = "pos", word: str = "word") -> DataFrame:
    """One row per word of ``line_col`` with its 0-based position (see :func:`words`)."""
    return explode_positions(df, words(line_col), pos, word, keep)


def labelled(line, label: str) -> Column:
    """``label> line``, or the line alone when the label is empty."""
    c = _col(line)
    return F.concat(F.lit(f"{label}> "), c) if label else c
