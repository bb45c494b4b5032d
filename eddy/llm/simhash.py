"""Near-duplicate documents by 64-bit SimHash fingerprints.

Documents whose fingerprints differ in few bits are linked, and every document
gets the smallest id that its links reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.session import read_table, stored

BITS = 64
#: Fingerprints that agree in half of their bits are compared in one group up to this size; larger groups are divided by further bits first.
GROUP = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text: each bit is 1 if set in over half of its shingles' hashes.

    A-Z are lower-cased and ASCII white space parts words. A text with fewer
    words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        octets = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """Return ``(id, fingerprint)`` for every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def near_components(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``prints`` with ``component_id``, the smallest id reachable by links.

    ``prints`` has the columns ``id`` and ``fingerprint``. Two rows are linked
    if their fingerprints differ in ``max_distance`` bits or fewer; equal ones
    are compared once. A null id never names a component unless all ids in it
    are null.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    root = F.coalesce("root", "fingerprint")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return links ``(a, b)`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints. Of ``max_distance + 2`` blocks of
    bits, two near fingerprints agree in two at least, so each pair of blocks
    gives a table of groups to compare. Groups above ``GROUP`` are divided again
    by blocks of their remaining bits in the same way, which loses no link and
    bounds every group by the bits that are left.
    """
    masks = _masks((1 << BITS) - 1, 0, max_distance)
    finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), _array(_masks(((1 << BITS) - 1) ^ m, m, max_distance)))])
    keyed = prints.select("fingerprint", F.explode(_array(masks)).alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "fingerprint-groups")
    large = shared.where(F.col("count") > GROUP).select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
    members = shared.where(F.col("count") <= GROUP).select("fingerprint", "mask", "key").union(
        large.select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    groups = members.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [forest(np.asarray(m, dtype=np.int64), max_distance) for m in batch.column(0).to_pylist()]
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.select("members").mapInArrow(compare, "a long, b long")


def forest(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Links, as two rows of fingerprints, that join what lies within ``max_distance`` bits.

    Breadth-first search: each fingerprint found is compared once with all
    others of the group, and linked to the one its search began from.
    """
    planes = bit_planes(prints)
    spread = int(np.bitwise_or.reduce(prints ^ prints[0]).astype(np.uint64))
    varying = [p for p in range(BITS) if spread >> (BITS - 1 - p) & 1]
    left, found = np.ones(len(prints), dtype=bool), []
    while left.any():
        start = int(left.argmax())
        left[start] = False
        frontier = np.array([start])
        while len(frontier) and left.any():
            reached = np.zeros(len(prints), dtype=bool)
            for at in range(0, len(frontier), 256):
                reached |= within(planes, prints[frontier[at : at + 256]], left, varying, max_distance)
            frontier = np.flatnonzero(reached & left)
            left[frontier] = False
            found.append((prints[frontier], np.full(len(frontier), prints[start])))
    return np.concatenate([np.stack(x) for x in found], axis=1) if found else np.zeros((2, 0), dtype=np.int64)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Bit ``p`` of all fingerprints, 64 to a word, as row ``p``; padded with zeros."""
    octets = np.zeros((-(-len(prints) // 64) * 64, 8), dtype=np.uint8)
    octets[: len(prints)] = prints.astype(">i8").view(np.uint8).reshape(-1, 8)
    return np.packbits(np.unpackbits(octets, axis=1).T.copy(), axis=1).view(np.uint64)


def within(planes: np.ndarray, queries: np.ndarray, left: np.ndarray, varying: Iterable[int], max_distance: int) -> np.ndarray:
    """Whether each fingerprint in ``planes`` that is still ``left`` lies within ``max_distance`` of any query.

    Distances of 64 fingerprints grow at once in carry-save counters of a few
    bits. They start so high that they overflow just beyond ``max_distance``. A
    block of 64 is dropped once all of its counters have overflowed, and no more
    planes are read when no block is left.
    """
    size = (max_distance + 1).bit_length()
    first = (1 << size) - 1 - max_distance
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    blocks, near = np.arange(planes.shape[1]), np.zeros(planes.shape[1], dtype=np.uint64)
    # Those found before, such as the queries themselves, need no distance.
    wanted = np.zeros(64 * len(blocks), dtype=bool)
    wanted[: len(left)] = left
    over = np.tile(~np.packbits(wanted).view(np.uint64), (len(queries), 1))
    counters = [np.full(over.shape, full if first >> j & 1 else 0, dtype=np.uint64) for j in range(size)]
    unsigned = queries.astype(np.uint64)
    for step, p in enumerate(varying):
        if step % 8 == 0:
            live = (over != full).any(axis=0)
            blocks, over, counters = blocks[live], over[:, live], [c[:, live] for c in counters]
            if not len(blocks):
                break
        ones = (unsigned >> np.uint64(BITS - 1 - p)) & np.uint64(1)
        carry = planes[p, blocks][None, :] ^ (ones * full)[:, None]
        for j, counter in enumerate(counters):
            counters[j], carry = counter ^ carry, counter & carry
        over |= carry
    near[blocks] = np.bitwise_or.reduce(~over, axis=0)
    return np.unpackbits(near.view(np.uint8))[: len(left)].astype(bool)


def _masks(free: int, fixed: int, max_distance: int) -> list[int]:
    """``fixed`` with each pair of the ``max_distance + 2`` blocks into which the ``free`` bits fall."""
    bits = [b for b in range(BITS) if free >> b & 1]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max_distance + 2)]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _array(masks: list[int]):
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    prints = stored(with_fingerprints(read_table(spark, folder, "documents"), "doc_id", "text"), "documents-simhash")
    return near_components(prints).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so those that share an id or have
    none are kept or dropped by their texts alone. A row without an id stays only
    where no row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("key"))
    # Keys would differ if they were worked out twice, so they are stored with the rows.
    rows = stored(docs.select(F.struct("*").alias("doc"), key.alias("id")), "documents-keyed")
    prints = stored(with_fingerprints(rows.select("id", "doc.text"), "id", "text", shingle), "documents-simhash")
    kept = near_components(prints, max_distance).where("id.key = component_id.key").select(F.col("id.key").alias("kept_key"))
    return rows.join(kept, F.col("id.key") == F.col("kept_key"), "left_semi").select("doc.*")
