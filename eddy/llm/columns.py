"""Column expressions shared by operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits in a text; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def grams(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` neighbouring words, in order; none if there are fewer words."""
    each = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[w[i + k] for k in range(size)]))
    return let(words, lambda w: F.when(F.size(w) >= size, each(w)).otherwise(F.lit([]).cast("array<bigint>")))


#: Elements that :func:`before_each` takes one by one; longer arrays are taken in parts of this size.
PART = 256


def before_each(values: Column, first: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, ``first`` merged with all elements before it.

    ``merge`` must be associative, and ``first`` neutral. An array that grows by
    one element at a time is copied each time, so long ones are built in parts.
    """
    kind = "array<bigint>"

    def steps(part: Column, start: Column) -> Column:
        add = lambda done, v: F.struct(merge(done["at"], v).alias("at"), F.concat(done["out"], F.array(done["at"])).alias("out"))
        return F.aggregate(part, F.struct(start.alias("at"), F.array().cast(kind).alias("out")), add, lambda done: done["out"])

    def by_parts(values: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART))
        parts = F.transform(places, lambda i: F.slice(values, i.cast("int") * PART + 1, F.lit(PART)))
        whole = lambda parts: steps(F.transform(parts, lambda p: F.aggregate(p, first, merge)), first)
        return let(parts, lambda parts: let(whole(parts), lambda starts: F.flatten(F.zip_with(parts, starts, steps))))

    return let(values, lambda v: F.when(F.size(v) <= PART, steps(v, first)).otherwise(by_parts(v)))
