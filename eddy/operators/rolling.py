"""Keyed rolling aggregates: one output row per input row, covering its key's rows so far.

A rolling aggregate is not a GROUP BY: every input row gets the aggregate of
the rows of its key whose order is at or before its own. In Spark this is a
running window frame (``rowsBetween(unboundedPreceding, currentRow)``) over
``partitionBy(key).orderBy(order)``.

A plain window puts every row of a key into one task. When one key holds a
large share of the data (a hot sensor, a very common word) that task becomes
the whole job. :func:`rolling` therefore evaluates the frame as a two-level
prefix scan:

1. A small random sample of the rows finds the keys with more than about
   ``max_rows_per_task`` rows, and values of the order that cut these keys into
   blocks of that many rows, however the order is spread. The window runs per
   ``(key, block)``; all other keys form a single block.
2. Totals per block of the hot keys are aggregated (partial aggregation, so
   only one row per block crosses the network), turned into exclusive prefix
   totals with a window over blocks, and joined back.

All this is part of the query, so nothing runs while it is built. Without hot
keys Spark finds the sample's table of blocks empty and drops the other steps.
The sample has a greatest size, so the tables of blocks can be broadcast; on
very large inputs blocks grow instead, to a fixed share of all rows.

Every aggregate here is associative (sums, minima and maxima of plain values
or of structs), so the prefix plus the in-block running value is the value a
single sequential pass would give. The first six decimals of finite values are
added as decimals, so a sum of such values does not depend on how rows are
split into blocks or partitions.

NULL keys form one key of their own (null-safe equality everywhere). Order
columns sort ascending with NULLs last, and NaN sorts above every number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A window holds a whole block in memory, with the states of all its rows.
DEFAULT_MAX_ROWS_PER_TASK = 1 << 18

#: Sampled rows per block: blocks end at every 64th, so hardly any is twice as large as asked for.
SAMPLED_PER_BLOCK = 64
#: The most rows that are sampled. This bounds the number of blocks.
MAX_SAMPLED = 1 << 20


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def order_struct(order: list[str]) -> Column:
    """A struct that sorts like ``ORDER BY order ASC NULLS LAST``.

    Struct comparison puts NULL fields first, so each order column is preceded
    by its null flag (false before true).
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"o{i}_null"))
        fields.append(F.col(c).alias(f"o{i}"))
    return F.struct(*fields)


def sort_columns(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


@dataclass
class _Component:
    """One column of an aggregate's state.

    ``lift`` turns a row into a state value; ``kind`` says how states combine:
    ``sum`` adds (NULL is the identity), ``min`` and ``max`` take the least or
    greatest non-NULL value.
    """

    suffix: str
    lift: Column
    kind: str


def _window_fn(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](c)


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind == "min":
        return F.least(a, b)
    if kind == "max":
        return F.greatest(a, b)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


class RollingAgg:
    """Base class: an associative aggregate described by its state components."""

    def components(self, order: list[str]) -> list[_Component]:
        raise NotImplementedError

    def result(self, state) -> Column:
        """Build the output from ``state(suffix)``, the merged component columns."""
        raise NotImplementedError


class Count(RollingAgg):
    """Number of rows so far, the current one included."""

    def components(self, order):
        return [_Component("n", F.lit(1).cast("long"), "sum")]

    def result(self, state):
        return state("n")


@dataclass
class Sum(RollingAgg):
    """Running sum of the non-NULL values.

    The first six decimals of finite values are added as decimals, so readings
    with a few decimals have an exact sum in any order; what is left of a value
    is added as a double. With ``scale``, values are rounded to so many decimals
    first and nothing is left. The total is rounded to the nearest double at
    the end. A NaN, or both infinities, make the sum NaN; a single infinity
    makes it that infinity. The sum is NULL while no non-NULL value has been
    seen. Finite magnitudes of 1e21 and above, which do not fit the decimal,
    are added as doubles.
    """

    value: str
    scale: int | None = None

    def components(self, order):
        v = F.col(self.value)
        nan = F.isnan(v)
        inf = F.abs(v) == F.lit(float("inf"))
        finite = v.isNotNull() & ~nan & ~inf
        small = finite & (F.abs(v) < F.lit(1e21))
        one = F.lit(1).cast("long")
        zero = F.lit(0).cast("long")
        dec = v.cast(T.DecimalType(28, 6 if self.scale is None else self.scale))
        rest = v - dec.cast("double") if self.scale is None else F.lit(0.0)
        return [
            _Component("dec", F.when(small, dec), "sum"),
            _Component("big", F.when(finite, F.when(small, rest).otherwise(v)), "sum"),
            _Component("nval", F.when(v.isNotNull(), one).otherwise(zero), "sum"),
            _Component("nnan", F.when(nan, one).otherwise(zero), "sum"),
            _Component("pinf", F.when(inf & (v > 0), one).otherwise(zero), "sum"),
            _Component("ninf", F.when(inf & (v < 0), one).otherwise(zero), "sum"),
        ]

    def result(self, state):
        dec = state("dec").cast("double")
        big = state("big")
        total = F.when(dec.isNull(), big).when(big.isNull(), dec).otherwise(dec + big)
        return (
            F.when(F.coalesce(state("nval"), F.lit(0)) == 0, F.lit(None).cast("double"))
            .when((state("nnan") > 0) | ((state("pinf") > 0) & (state("ninf") > 0)), F.lit(float("nan")))
            .when(state("pinf") > 0, F.lit(float("inf")))
            .when(state("ninf") > 0, F.lit(float("-inf")))
            .otherwise(total)
        )


@dataclass
class Max(RollingAgg):
    """Greatest non-NULL value so far; NaN is greater than every number."""

    value: str

    def components(self, order):
        return [_Component("m", F.col(self.value), "max")]

    def result(self, state):
        return state("m")


@dataclass
class Min(RollingAgg):
    """Least non-NULL value so far; NaN counts as greater than every number."""

    value: str

    def components(self, order):
        return [_Component("m", F.col(self.value), "min")]

    def result(self, state):
        return state("m")


@dataclass
class ArgBest(RollingAgg):
    """The record holding the greatest (``largest=True``) or least value so far.

    The earliest record in order wins a tie. ``payload`` maps output names to
    columns of the chosen record; :meth:`result` returns a struct with them,
    NULL while no non-NULL value has been seen.
    """

    value: str
    payload: dict[str, Column] = field(default_factory=dict)
    largest: bool = True

    def components(self, order):
        v = F.col(self.value)
        if self.largest:
            # min over (nan_rank, -v): NaN first, then larger values first.
            rank = F.when(F.isnan(v), F.lit(0)).otherwise(F.lit(1))
            key = [rank.alias("r"), F.when(F.isnan(v), F.lit(0.0)).otherwise(-v).alias("v")]
        else:
            key = [v.alias("v")]
        body = F.struct(
            *key,
            order_struct(order).alias("o"),
            F.struct(*[c.alias(n) for n, c in self.payload.items()]).alias("p"),
        )
        return [_Component("b", F.when(v.isNotNull(), body), "min")]

    def result(self, state):
        return state("b").getField("p")


@dataclass
class First(RollingAgg):
    """Columns of the key's first row in order (NULLs in it are kept)."""

    payload: dict[str, Column] = field(default_factory=dict)

    def components(self, order):
        body = F.struct(
            order_struct(order).alias("o"),
            F.struct(*[c.alias(n) for n, c in self.payload.items()]).alias("p"),
        )
        return [_Component("f", body, "min")]

    def result(self, state):
        return state("f").getField("p")


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def in_blocks(df: DataFrame, keys: list[str], order: list[str], max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Add ``__b``, the number of a row's block within its key, and ``__hot``, whether the key has several.

    Blocks have about ``max_rows_per_task`` rows and rise with the order. Rows
    equal in all order columns share a block.
    """
    per_block = min(SAMPLED_PER_BLOCK, max_rows_per_task)
    draw = F.xxhash64(*keys, *order)
    range_ = 1 << 40
    names = [f"__hk{i}" for i in range(len(keys))]
    sampled = (
        df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], order_struct(order).alias("__at"), draw.alias("__draw"))
        .where(F.pmod("__draw", F.lit(range_)) < F.lit(range_ * per_block // max_rows_per_task))
        .orderBy("__draw")
        .limit(MAX_SAMPLED)
    )
    place = F.row_number().over(Window.partitionBy(*names).orderBy("__at"))
    ends = sampled.withColumn("__n", place).where(F.col("__n") % per_block == 0).groupBy(*names).agg(F.sort_array(F.collect_list("__at")).alias("__ends"))
    # Powers of two, the greatest first, with which a binary search finds a row's place among the ends.
    powers = F.transform(F.sequence(F.floor(F.log2(F.size("__ends"))).cast("int"), F.lit(0), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))
    ends = ends.withColumn("__powers", powers)
    joined = df.join(F.broadcast(ends), _null_safe_on(df, ends, list(zip(keys, names))), "left")
    at = order_struct(order)
    passed = lambda done, power: F.when(F.get("__ends", done + power - 1) <= at, done + power).otherwise(done)
    block = F.when(F.col("__ends").isNull(), 0).otherwise(F.aggregate("__powers", F.lit(0), passed))
    return joined.select(*df.columns, block.alias("__b"), F.col("__ends").isNotNull().alias("__hot"))


def _state_columns(aggs: dict[str, RollingAgg], order: list[str]) -> list[tuple[str, _Component]]:
    return [(f"__s_{name}_{comp.suffix}", comp) for name, agg in aggs.items() for comp in agg.components(order)]


def _with_results(df: DataFrame, aggs: dict[str, RollingAgg], state: Callable[[str], Column]) -> DataFrame:
    """Add the aggregates' results from their state columns, and drop all helper columns."""
    for name, agg in aggs.items():
        df = df.withColumn(name, agg.result(lambda suffix, n=name: state(f"__s_{n}_{suffix}")))
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def rolling(
    df: DataFrame,
    key,
    order,
    aggs: dict[str, RollingAgg],
    *,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its running value.

    ``key`` names the key column(s) and ``order`` the order column(s), which
    should be unique within a key (rows equal in all of them are treated as
    interchangeable). ``before`` has the keys' states after earlier rows, as
    :func:`keyed_states` gives them; running values then continue from there.

    The result keeps every input column and row. See the module docstring for
    how hot keys are handled.
    """
    if df.isStreaming:
        raise ValueError("rolling() is a batch operator; use eddy.streaming for streams")
    keys = _as_list(key)
    order = _as_list(order)
    comps = _state_columns(aggs, order)
    blocked = in_blocks(df, keys, order, max_rows_per_task)
    block_keys = keys + ["__b"]
    # States are several times as wide as rows, so they are added after the shuffle and the sort, block by block.
    placed = blocked.repartition(*[F.col(k) for k in block_keys]).sortWithinPartitions(*[F.col(k).asc() for k in block_keys], *sort_columns(order))
    lifted = placed.select("*", *[c.lift.alias(col) for col, c in comps])

    w = Window.partitionBy(*block_keys).orderBy(*sort_columns(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = lifted.select(
        *df.columns, "__b", *[_window_fn(c.kind, F.col(col)).over(w).alias(f"__r{col}") for col, c in comps]
    )

    # Exclusive prefix totals per block: of the hot keys, or of all keys if they have states from before.
    totals = (blocked.where("__hot") if before is None else blocked).groupBy(*block_keys).agg(
        *[_window_fn(c.kind, c.lift).alias(col) for col, c in comps]
    )
    if before is not None:
        totals = totals.unionByName(before.withColumn("__b", F.lit(-1)))
    wp = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix_keys = [f"__pk{i}" for i in range(len(block_keys))]
    prefix = totals.select(
        *[F.col(k).alias(p) for k, p in zip(block_keys, prefix_keys)],
        *[_window_fn(c.kind, F.col(col)).over(wp).alias(f"__p{col}") for col, c in comps],
    )
    if before is None:
        prefix = F.broadcast(prefix)
    merged = windowed.join(prefix, _null_safe_on(windowed, prefix, list(zip(block_keys, prefix_keys))), "left")
    kinds = {col: c.kind for col, c in comps}
    return _with_results(merged, aggs, lambda col: _merge(kinds[col], F.col(f"__p{col}"), F.col(f"__r{col}")))


def _carry_rolling(df, key, order, value, agg: RollingAgg, carry: str, **kw) -> DataFrame:
    if carry not in ("first", "last"):
        raise ValueError("carry must be 'first' or 'last'")
    keys, order = _as_list(key), _as_list(order)
    others = [c for c in df.columns if c not in keys and c not in order and c != value]
    aggs: dict[str, RollingAgg] = {"_rolling_value": agg}
    if carry == "first" and others:
        aggs["_rolling_first"] = First({c: F.col(c) for c in others})
    out = rolling(df, keys, order, aggs, **kw)
    cols = []
    for c in df.columns:
        if c == value:
            cols.append(F.col("_rolling_value").alias(c))
        elif carry == "first" and c in others:
            cols.append(F.col("_rolling_first").getField(c).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def rolling_sum(df: DataFrame, key, order, value: str, carry: str = "first", scale: int | None = None, **kw) -> DataFrame:
    """Replace ``value`` by its running sum per key (see :class:`Sum` for ``scale``).

    Key and order columns are the current row's. The other columns come from
    the key's first row (``carry="first"``) or from the current row
    (``carry="last"``).
    """
    return _carry_rolling(df, key, order, value, Sum(value, scale), carry, **kw)


def rolling_max(df: DataFrame, key, order, value: str, carry: str = "first", **kw) -> DataFrame:
    """Replace ``value`` by its running maximum per key (see :func:`rolling_sum` for ``carry``)."""
    return _carry_rolling(df, key, order, value, Max(value), carry, **kw)


def rolling_min(df: DataFrame, key, order, value: str, carry: str = "first", **kw) -> DataFrame:
    """Replace ``value`` by its running minimum per key (see :func:`rolling_sum` for ``carry``)."""
    return _carry_rolling(df, key, order, value, Min(value), carry, **kw)


def rolling_latest_max(df: DataFrame, key, order, value: str, **kw) -> DataFrame:
    """Each row with ``value`` replaced by the key's greatest value so far.

    All other columns are the current row's own, so a late timestamp stays
    late while the maximum never falls.
    """
    return rolling_max(df, key, order, value, carry="last", **kw)


def _rolling_best(df, key, order, value, largest: bool, best_prefix: str, **kw) -> DataFrame:
    keys, order = _as_list(key), _as_list(order)
    record = [c for c in df.columns if c not in keys and c not in order]
    payload = {f"{best_prefix}{c}": F.col(c) for c in order}
    payload.update({c: F.col(c) for c in record})
    out = rolling(df, keys, order, {"_rolling_best": ArgBest(value, payload, largest)}, **kw)
    return out.select(
        *[F.col(c) for c in df.columns if c in keys or c in order],
        *[F.col("_rolling_best").getField(n).alias(n) for n in payload],
    )


def rolling_max_by(df: DataFrame, key, order, value: str, best_prefix: str = "best_", **kw) -> DataFrame:
    """Per row, the whole record with the greatest ``value`` so far in its key.

    The earliest record wins a tie. The result holds the key and order
    columns of the current row, the order columns of the chosen record
    prefixed with ``best_prefix``, and the chosen record's other columns.
    Everything from the chosen record is NULL while the key has only NULL
    values.
    """
    return _rolling_best(df, key, order, value, True, best_prefix, **kw)


def rolling_min_by(df: DataFrame, key, order, value: str, best_prefix: str = "best_", **kw) -> DataFrame:
    """Per row, the whole record with the least ``value`` so far (see :func:`rolling_max_by`)."""
    return _rolling_best(df, key, order, value, False, best_prefix, **kw)


def keyed_states(df: DataFrame, key, order, aggs: dict[str, RollingAgg], before: DataFrame | None = None) -> DataFrame:
    """One row per key with the states of ``aggs`` after all of the key's rows, those counted in ``before`` included.

    A plain GROUP BY: rows are combined map-side first, so a hot key costs one
    partial state per input partition rather than one task holding all its rows.
    Spark may sort the rows to combine them, so they are sorted as they are and
    their wider states made afterwards.
    """
    keys, order = _as_list(key), _as_list(order)
    comps = _state_columns(aggs, order)
    states = df.groupBy(*keys).agg(*[_window_fn(c.kind, c.lift).alias(col) for col, c in comps])
    if before is None:
        return states
    return states.unionByName(before).groupBy(*keys).agg(*[_window_fn(c.kind, F.col(col)).alias(col) for col, c in comps])


def keyed_totals(df: DataFrame, key, order, aggs: dict[str, RollingAgg]) -> DataFrame:
    """One row per key with each aggregate over all of the key's rows: the last row of :func:`rolling` for each key."""
    return _with_results(keyed_states(df, key, order, aggs), aggs, F.col)
