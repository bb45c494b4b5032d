"""A reproducible global shuffle of a table into shards.

Rows are numbered in a fixed order, a keyed permutation of the numbers shuffles
them, and a row's shard and slot follow from its new number alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import read_table, stored

ROUNDS = 6
#: Bytes that a stored row takes beside its text.
ROW_BYTES = 16


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Shuffle row numbers 0 to ``count`` - 1 one to one by a Feistel network.

    The network permutes a square just above ``count``; numbers that leave the
    range walk on along their cycle until they are back in it.
    """
    return _walk(numbers, count, seed, range(ROUNDS), _forward)


def unpermute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """The row numbers that :func:`permute` sends to ``numbers``."""
    return _walk(numbers, count, seed, range(ROUNDS - 1, -1, -1), _backward)


def _walk(numbers, count, seed, rounds, step) -> np.ndarray:
    side = math.isqrt(max(count - 1, 0)) + 1
    out = np.asarray(numbers, dtype=np.uint64)
    outside = np.ones(len(out), dtype=bool)
    while outside.any():
        left, right = np.divmod(out[outside], np.uint64(side))
        for r in rounds:
            left, right = step(left, right, side, seed, r)
        out[outside] = left * np.uint64(side) + right
        outside = out >= np.uint64(count)
    return out.astype(np.int64)


def _forward(left, right, side, seed, r):
    return right, (left + _mix(right, seed, r) % np.uint64(side)) % np.uint64(side)


def _backward(left, right, side, seed, r):
    side = np.uint64(side)
    return (right + side - _mix(left, seed, r) % side) % side, left


def _mix(x: np.ndarray, seed: int, r: int) -> np.ndarray:
    """Scramble 64-bit words; the multipliers are those of the splitmix64 generator."""
    x = x + np.uint64(((seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 per shard).

    Shards differ by one row at most. Rows are numbered by the columns in
    ``order``; among rows equal in these (nulls count as equal) the numbering is
    arbitrary but one to one, so any number of repeats spreads over all shards.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    tie = F.monotonically_increasing_id().alias("_tie")
    sorted_rows = rows.select("*", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    place = F.monotonically_increasing_id()
    numbered = stored(
        sorted_rows.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(2**33 - 1).alias("_row")), "numbered"
    )
    sizes = {r["_part"]: r["count"] for r in numbered.groupBy("_part").count().collect()}
    parts = np.array(sorted(sizes), dtype=np.int64)
    counts = np.array([sizes[p] for p in parts], dtype=np.int64)
    total, before = int(counts.sum()), np.cumsum(counts) - counts

    @F.pandas_udf("long")
    def shuffled(part: pd.Series, row: pd.Series) -> pd.Series:
        number = before[np.searchsorted(parts, part.to_numpy())] + row.to_numpy()
        return pd.Series(permute(number, total, seed))

    placed = numbered.withColumn("_new", shuffled("_part", "_row"))
    return placed.select(
        *rows.columns, (F.col("_new") % shards).cast("int").alias("shard"), F.expr(f"_new div {int(shards)}").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its stored size and a checksum of its text."""
    octets = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(octets) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(octets).alias("text_crc32")
    )
    return shuffled_shards(docs, ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
