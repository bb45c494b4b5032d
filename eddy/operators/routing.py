"""Splitting rows into tagged branches and merging branches again.

A side output is a tag column: one projection tags every row, and each
branch is a filter on the tag. Writing all branches at once is a single
``partitionBy(tag)`` write (see :mod:`eddy.sinks`), so the input is scanned
once however many branches there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(value, threshold: float) -> Column:
    """True when ``value`` is a number strictly greater than ``threshold``.

    NULL and NaN are never above (Spark orders NaN above every number, so
    ``NaN > 30`` alone would be true).
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((v > F.lit(threshold)) & ~F.isnan(v), F.lit(False))


def tag_by_threshold(
    df: DataFrame,
    value: str,
    threshold: float = 30.0,
    high: str = "high",
    low: str = "low",
    tag_col: str = "tag",
) -> DataFrame:
    """Add ``tag_col``: ``high`` when ``value`` is above ``threshold``, else ``low``.

    ``low`` takes everything else, including the threshold itself, NaN and
    NULL, so every row lands in exactly one branch.
    """
    return df.withColumn(tag_col, F.when(above(value, threshold), F.lit(high)).otherwise(F.lit(low)))


def branch(df: DataFrame, tag: str, tag_col: str = "tag", keep_tag: bool = False) -> DataFrame:
    """The rows of one branch of a tagged frame."""
    out = df.where(F.col(tag_col) == F.lit(tag))
    return out if keep_tag else out.drop(tag_col)


def split_by_filter(df: DataFrame, branches: dict[str, Column], branch_col: str = "branch") -> DataFrame:
    """One row per input row and branch whose predicate holds, in one pass.

    Predicates are independent, so a row may be in several branches or none;
    a NULL predicate counts as false. The branch name goes first in
    ``branch_col``.
    """
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in branches.items()])
    hits = F.filter(names, lambda x: x.isNotNull())
    return df.select(F.explode(hits).alias(branch_col), *df.columns)


def connect_map(df: DataFrame, tag_col: str, mappers: dict[str, dict[str, Column]]) -> DataFrame:
    """Co-map the branches of a tagged frame into one output, in one pass.

    ``mappers`` gives, per tag, the output columns for that branch's rows as
    ``{name: column}``; every branch must produce the same names (use a NULL
    literal where a branch has no value). Every tag must have a mapper: a row
    with another tag maps to NULLs. Branches are neither matched nor joined:
    each row maps on its own, so this is one projection rather than a union
    of two scans.
    """
    tags = list(mappers)
    names = list(mappers[tags[0]])
    if any(list(m) != names for m in mappers.values()):
        raise ValueError("every branch must map to the same output columns")
    exprs = []
    for name in names:
        e = None
        for t in tags:
            hit = F.col(tag_col) == F.lit(t)
            e = F.when(hit, mappers[t][name]) if e is None else e.when(hit, mappers[t][name])
        exprs.append(e.alias(name))
    return df.select(*exprs)


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of two or more frames with identical column names and types.

    Duplicates are kept. Frames whose names or types differ are refused with
    a ``ValueError`` rather than coerced.
    """
    if len(frames) < 2:
        raise ValueError("union_all needs at least two inputs")
    first = [(f.name, f.dataType) for f in frames[0].schema.fields]
    for i, other in enumerate(frames[1:], start=1):
        fields = [(f.name, f.dataType) for f in other.schema.fields]
        if fields != first:
            raise ValueError(f"input {i} has columns {fields}, expected {first}")
    return reduce(lambda x, y: x.union(y), frames)
