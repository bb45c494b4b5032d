"""Stored tables that hold the newest row of each key while a stream brings more.

Batch ``n`` writes the newest of its own rows to ``batch_id=n``; every 32nd
batch also takes in the tables since the last such one. The newest row does not
depend on how rows are grouped or in what order they come, so late, repeated
and replayed rows need no care, and most batches read nothing stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every so many batches, the newest rows of all keys are written anew.
FULL_EVERY = 32


def newest_of(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest in ``order``, which tells any two different rows of a key apart."""
    others = [c for c in rows.columns if c not in keys and c not in order]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*order, *others), F.struct(*order)).alias("__newest"))
    return newest.select(*keys, "__newest.*")


def keep_newest(store: str, keys: list[str], order: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings the table in the folder ``store`` up to date."""

    def update(rows: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FULL_EVERY == 0:
            folders = [f"{store}/batch_id={i}" for i in range(batch_id - FULL_EVERY, batch_id)]
            rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*folders))
        newest_of(rows, keys, order).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    return update


def stored_rows(spark: SparkSession, store: str, keys: list[str], order: list[str]) -> DataFrame:
    """The table as it stands: one row for each key."""
    tables = spark.read.parquet(store)
    last = tables.agg(F.max("batch_id")).first()[0] or 0
    return newest_of(tables.where(F.col("batch_id") >= last // FULL_EVERY * FULL_EVERY).drop("batch_id"), keys, order)
