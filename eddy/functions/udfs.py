"""User-supplied Python functions applied with Arrow-batched execution.

Built-in column expressions are preferred everywhere; these wrappers exist for
logic that has to be Python. Values reach the functions one at a time, but
rows travel between the JVM and Python in Arrow batches, never one by one.
NULL and NaN stay distinct (pandas would merge them).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from eddy.operators.keyed import key_by
from eddy.operators.rolling import DEFAULT_MAX_ROWS_PER_TASK, _as_list, _null_safe_on, in_blocks


def map_values(fn: Callable, return_type: T.DataType) -> Callable[[Column], Column]:
    """A column function applying ``fn`` to every value; NULL inputs reach ``fn`` as ``None``.

    Exactly one output per input row.
    """

    arrow = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([fn(v) for v in values.to_pylist()], arrow)

    return apply


def filter_values(fn: Callable[[object], bool | None]) -> Callable[[Column], Column]:
    """A predicate column from ``fn``; rows where it returns False or None are dropped by ``where``."""

    @F.arrow_udf(T.BooleanType())
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if r is None else bool(r) for r in map(fn, values.to_pylist())], pa.bool_())

    return apply


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return to_arrow_schema(schema)


def flat_map(
    df: DataFrame,
    fn: Callable[[object], Iterable],
    value: str,
    keep: list[str],
    out_fields: list[T.StructField],
    pos: str = "pos",
) -> DataFrame:
    """Zero or more rows per input row from ``fn(row[value])``.

    Each yielded item is a tuple matching ``out_fields`` (or a single value
    when there is one field). Output rows are ``keep`` columns, the 0-based
    position of the item among those of its input row, then the fields.
    """
    keep_fields = [df.schema[c] for c in keep]
    schema = T.StructType(keep_fields + [T.StructField(pos, T.LongType(), False)] + list(out_fields))
    arrow = _arrow_schema(schema)
    names = [f.name for f in out_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            out = {f.name: [] for f in schema.fields}
            for i in range(batch.num_rows):
                for j, item in enumerate(fn(cols[value][i]) or ()):
                    for c in keep:
                        out[c].append(cols[c][i])
                    out[pos].append(j)
                    vals = item if len(names) > 1 else (item,)
                    for n, v in zip(names, vals):
                        out[n].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.select(*set(keep + [value])).mapInArrow(run, schema)


def process(
    df: DataFrame, fn: Callable[[dict], Iterable[tuple[str, dict]]], tag_col: str = "tag"
) -> DataFrame:
    """Run ``fn`` on every row; it yields ``(tag, record)`` pairs for the main or side outputs.

    A record has the input's columns. The result holds every emitted record
    with its tag; :func:`eddy.operators.routing.branch` selects one output.
    """
    schema = T.StructType(list(df.schema.fields) + [T.StructField(tag_col, T.StringType(), False)])
    arrow = _arrow_schema(schema)
    columns = df.columns

    def run(batches):
        for batch in batches:
            out = {f.name: [] for f in schema.fields}
            for row in batch.to_pylist():
                for tag, record in fn(row):
                    for c in columns:
                        out[c].append(record.get(c))
                    out[tag_col].append(tag)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.mapInArrow(run, schema)


def _folded(batches: Iterator[pa.RecordBatch], group: list[str], fields: list[str], fn) -> Iterator[tuple[tuple, dict, dict]]:
    """The columns of each batch, and for each row its group and the fold of the group's rows so far.

    A group begins with the record in its first row's ``__prefix``, if there is one.
    """
    current, acc = object(), None
    for batch in batches:
        columns = batch.to_pydict()
        prefixes = columns.get("__prefix") or [None] * batch.num_rows
        groups, accs = list(zip(*(columns[c] for c in group))), []
        for k, prefix, *values in zip(groups, prefixes, *(columns[f] for f in fields)):
            rec = dict(zip(fields, values))
            if k == current:
                acc = fn(acc, rec)
            else:
                current, acc = k, rec if prefix is None else fn(prefix, rec)
            accs.append(acc)
        yield columns, groups, accs


def reduce_by_key(
    df: DataFrame,
    key,
    order,
    fn: Callable[[dict, dict], dict],
    *,
    associative: bool = False,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fold each key's rows in order with ``fn(acc, next) -> acc``, emitting every step.

    ``fn`` receives and returns records as dicts of the non-order columns. A
    key's first row passes through unchanged. The result has the order
    columns of each row and the accumulated record after that row, in the
    input's column order. ``fn`` need not be commutative.

    Rows are placed by key and folded per partition in Arrow batches, so memory
    stays bounded whatever a key's size. When ``fn`` is associative
    (``fn(fn(a, b), c) == fn(a, fn(b, c))``) pass ``associative=True``: hot keys
    are then cut into blocks (see :mod:`eddy.operators.rolling`). A first pass
    folds each of their blocks to one record, and every block goes on from the
    fold of those before it.
    """
    keys, order = _as_list(key), _as_list(order)
    fields = [c for c in df.columns if c not in order]
    rows, group = df, keys
    if associative:
        group = keys + ["__b"]
        rows = in_blocks(df, keys, order, max_rows_per_task)
        rows = _with_prefixes(rows, keys, fields, order, fn)
    names = df.columns
    schema = T.StructType([T.StructField(c, df.schema[c].dataType, True) for c in names])
    arrow = _arrow_schema(schema)

    def fold(batches):
        for columns, _, accs in _folded(batches, group, fields, fn):
            out = [columns[c] if c in order else [a.get(c) for a in accs] for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(out, arrow)], schema=arrow)

    return key_by(rows, group, order).mapInArrow(fold, schema)


def _with_prefixes(rows: DataFrame, keys: list[str], fields: list[str], order: list[str], fn) -> DataFrame:
    """Give the rows of each block the fold of all earlier blocks of its key, as ``__prefix``."""
    group = keys + ["__b"]
    record = T.StructType([rows.schema[f] for f in fields])
    schema = T.StructType([T.StructField(f"__g{i}", rows.schema[c].dataType) for i, c in enumerate(group)] + [T.StructField("__total", record)])
    arrow = _arrow_schema(schema)

    def rows_of(groups, records):
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*g, r))) for g, r in zip(groups, records)], schema=arrow)

    def totals(batches):
        last, total = None, None
        for _, groups, accs in _folded(batches, group, fields, fn):
            ends = [i for i, g in enumerate(groups) if i and g != groups[i - 1]]
            done = [(groups[i - 1], accs[i - 1]) for i in ends]
            if groups and last is not None and groups[0] != last:
                done.insert(0, (last, total))
            if done:
                yield rows_of(*zip(*done))
            if groups:
                last, total = groups[-1], accs[-1]
        if last is not None:
            yield rows_of([last], [total])

    def before(batches):
        current, acc = object(), None
        for batch in batches:
            columns = batch.to_pydict()
            groups, prefixes = list(zip(*(columns[c] for c in schema.names[:-1]))), []
            for (*k, _), total in zip(groups, columns["__total"]):
                if k != current:
                    current, acc = k, None
                prefixes.append(acc)
                acc = total if acc is None else fn(acc, total)
            yield rows_of(groups, prefixes)

    folded = key_by(rows.where("__hot"), group, order).mapInArrow(totals, schema)
    names = schema.names[:-1]
    # Blocks are few, as their number is bounded.
    prefix = F.broadcast(key_by(folded, names[:-1], names[-1:]).mapInArrow(before, schema).withColumnRenamed("__total", "__prefix"))
    return rows.join(prefix, _null_safe_on(rows, prefix, list(zip(group, names))), "left").drop(*names, "__hot")
