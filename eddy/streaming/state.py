"""Rolling aggregates on streams: one output row per input row, continuing across micro-batches.

Structured Streaming rejects row-frame windows on streams, and a streaming
``groupBy().count()`` emits once per key per micro-batch rather than once per
row. A micro-batch, however, is an ordinary table. It is rolled up by
:func:`eddy.operators.rolling.rolling`, which splits a key that holds most of it
across tasks, and goes on from the keys' states after the batch before.

States are Parquet tables in a folder of the job. Batch ``n`` writes the states
of the keys it has seen to ``batch_id=n``, and every 32nd batch those of all
keys, so a batch reads one full table and some small ones. It reads those of
earlier batches only, and replaces its own: a batch that is run again after a
failure gives the same rows and states. Folders older than the last full table
are not read again and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.rolling import (
    DEFAULT_MAX_ROWS_PER_TASK,
    RollingAgg,
    _as_list,
    _null_safe_on,
    keyed_states,
    rolling,
)

#: Every so many batches, the states of all keys are written anew.
FULL_EVERY = 32


def states_before(spark: SparkSession, folder: str, batch_id: int, keys: list[str]) -> DataFrame | None:
    """Each key's state after the batch before ``batch_id``, or ``None`` for the first batch."""
    if batch_id == 0:
        return None
    last_full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    tables = [spark.read.parquet(f"{folder}/batch_id={i}").withColumn("__batch", F.lit(i)) for i in range(last_full, batch_id)]
    known = tables[0]
    for table in tables[1:]:
        known = known.unionByName(table)
    states = [c for c in known.columns if c not in keys and c != "__batch"]
    latest = known.groupBy(*keys).agg(F.max_by(F.struct(*states), "__batch").alias("__latest"))
    return latest.select(*keys, *[F.col("__latest").getField(c).alias(c) for c in states])


def rolling_batches(
    key,
    order,
    aggs: dict[str, RollingAgg],
    states: str,
    write: Callable[[DataFrame, int], None],
    rows: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds running values of ``aggs`` to the rows of each micro-batch.

    ``rows`` makes the rows out of a micro-batch and ``write`` stores them with
    their running values; it must replace what it wrote for the same batch id.
    The keys' states go to the folder ``states``. The result equals that of
    :func:`eddy.operators.rolling.rolling` over all rows whenever micro-batches
    arrive in order.
    """
    keys = _as_list(key)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = rows(batch).persist()
        known = before = states_before(batch.sparkSession, states, batch_id, keys)
        if known is not None:
            seen = new.select(*[F.col(k).alias(f"__seen{i}") for i, k in enumerate(keys)]).distinct()
            before = known.join(seen, _null_safe_on(known, seen, [(k, f"__seen{i}") for i, k in enumerate(keys)]), "left_semi")
        write(rolling(new, keys, order, aggs, max_rows_per_task=max_rows_per_task, before=before), batch_id)
        after = keyed_states(new, keys, order, aggs, before if batch_id % FULL_EVERY else known)
        after.write.mode("overwrite").parquet(f"{states}/batch_id={batch_id}")
        new.unpersist()

    return update
