"""Keying: place each key's rows together, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.rolling import _as_list, sort_columns


def key_by(df: DataFrame, key, order, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by ``key`` and sort each partition by key, then order.

    Afterwards every row of a key sits in one partition, in order, which is
    what per-partition code (``mapInPandas``/``mapInArrow``) needs to fold a
    key sequentially. NULL keys hash together and form one key. The rows
    themselves are unchanged. Rolling aggregates in :mod:`eddy.operators.rolling`
    do not need this step: they split hot keys across tasks on their own.
    """
    keys = _as_list(key)
    parts = [F.col(k) for k in keys]
    placed = df.repartition(num_partitions, *parts) if num_partitions else df.repartition(*parts)
    return placed.sortWithinPartitions(*[F.col(k).asc_nulls_last() for k in keys], *sort_columns(_as_list(order)))
