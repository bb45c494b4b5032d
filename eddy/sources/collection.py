"""In-memory collections and records passed one by one."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_collection(
    spark: SparkSession, records: Sequence, schema: T.StructType, position: str = "pos", name: str | None = None
) -> DataFrame:
    """A table of ``records`` keeping each record's list index in ``position``.

    The index is the collection's order; Spark does not keep row order, so
    later order-sensitive steps sort by it. ``name``, when given, is added as a
    ``collection`` column so that several collections can share one table.
    """
    fields = list(schema.fields) + [T.StructField(position, T.IntegerType(), False)]
    rows = [tuple(r) + (i,) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, T.StructType(fields))
    return df.withColumn("collection", F.lit(name)) if name is not None else df


def from_elements(spark: SparkSession, *elements, schema: T.DataType) -> DataFrame:
    """One row per argument, in a ``value`` column of type ``schema``.

    A list passed as a single argument is one element: it becomes one row
    holding the whole list (use an ``ArrayType`` schema for that).
    """
    out = T.StructType([T.StructField("value", schema, True), T.StructField("pos", T.IntegerType(), False)])
    return spark.createDataFrame([(e, i) for i, e in enumerate(elements)], out)


def grouped_as_lists(df: DataFrame, group: str, position: str, fields: Iterable[str], name: str) -> DataFrame:
    """One row per ``group`` with its records as an array of structs in ``position`` order.

    This is the table form of collections passed as single list arguments.
    The array is built with a map-side combined ``collect_list``; it is meant
    for collections that fit in a row, like in-memory lists.
    """
    fields = list(fields)
    packed = F.struct(F.col(position).alias("__pos"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(packed))
    return df.groupBy(group).agg(
        F.transform(ordered, lambda s: F.struct(*[s.getField(f).alias(f) for f in fields])).alias(name)
    )
