"""Near-duplicate vectors by cosine similarity within each label.

Learned rotations turn vectors into balanced binary codes. Vectors that agree in
a stretch of their codes meet in a table, to which only the codes are sent. Those
that have a partner there with few differing bits are then compared by their
original values.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.session import read_table, stored

SIMILARITY = 0.93
#: Vectors to learn the rotations from: the bound of the training sample.
SAMPLE = 10_000
#: Share of the pairs just at the similarity limit that the tables should bring together; nearer pairs are found more surely.
RECALL = 0.995
#: Vectors that share a table's key, on average, at which keys get another bit.
LOAD = 64
#: Vectors compared at once; larger groups are compared block by block.
BLOCK = 1024
#: Two hashes, together 128 bits, that stand for a label and vector.
KEY = ["one", "two"]


@dataclass
class Rotations:
    """Several rotations of the leading principal directions; each gives one code."""

    mean: np.ndarray
    axes: np.ndarray  # codes x size x bits

    @classmethod
    def fit(cls, rows: np.ndarray, codes: int, steps: int = 30) -> Rotations:
        """Iterative quantization: turn the data so that its signs lie nearest to it, again and again."""
        size = rows.shape[1]
        mean = rows.mean(axis=0) if len(rows) else np.zeros(size)
        _, _, directions = np.linalg.svd(np.atleast_2d(np.cov((rows - mean).T)) if len(rows) > 1 else np.eye(size))
        projected = (rows - mean) @ directions.T
        rng = np.random.default_rng(0)
        axes = []
        for _ in range(codes):
            turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
            for _ in range(steps if len(rows) else 0):
                left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
                turn = (left @ right).T
            axes.append(directions.T @ turn)
        return cls(mean, np.array(axes))

    def signs(self, rows: np.ndarray) -> np.ndarray:
        """All code bits of each row."""
        return np.concatenate([(rows - self.mean) @ a >= 0 for a in self.axes], axis=1)

    def keys(self, rows: np.ndarray, bits: int, tables: int) -> np.ndarray:
        """One key of ``bits`` code bits for each row and table."""
        return keys_of(self.signs(rows), self.axes.shape[2], bits, tables)


def keys_of(signs: np.ndarray, size: int, bits: int, tables: int) -> np.ndarray:
    """The keys that stretches of ``bits`` code bits make; each code has ``size`` bits."""
    starts = [c + k * bits for c in range(0, signs.shape[1], size) for k in range(size // max(1, bits))][:tables]
    return np.stack([signs[:, s : s + bits] @ (1 << np.arange(bits)) for s in starts], axis=1)


def agreement(rows: np.ndarray, similarity: float) -> np.ndarray:
    """Share of code bits in which each of ``rows`` agrees with a vector just at the similarity limit.

    Signs are taken around the mean. There the two are as far apart as before but
    nearer to the centre, so their angle is wider. It is taken as a right angle
    for rows so near to the mean that any two of them would be similar.
    """
    if not len(rows):
        return np.array([1 - math.acos(similarity) / math.pi])
    around = ((rows - rows.mean(axis=0)) ** 2).sum(axis=1)
    return 1 - np.arccos(np.maximum(0.0, 1 - (1 - similarity) / np.maximum(around, 1e-12))) / math.pi


def table_plan(size: int, count: int, labels: int, similarity: float, rows: np.ndarray = np.empty((0, 0))) -> tuple[int, int, int]:
    """Bits of a key, number of tables and number of codes, by one rule for every input.

    Keys grow with the logarithm of the vectors per label. Tables are as many as
    ``RECALL`` takes for two vectors at the similarity limit, by the agreement of
    their codes in the sample ``rows``. Where long keys take so many tables that
    shorter ones cost fewer comparisons, keys are shorter. Up to ``BLOCK`` vectors
    share one empty key, as all of them can be compared at once.
    """
    if count <= BLOCK:
        return 0, 1, 1
    each = count / max(1, labels)
    most = min(size, 24, max(4, math.ceil(math.log2(max(1.0, each / LOAD)))))
    equal = agreement(rows, similarity)

    def tables(bits: int) -> int:
        missed = lambda n: np.mean((1 - equal**bits) ** n) > 1 - RECALL
        high = 1
        while missed(high):
            high *= 2
        return bisect.bisect_left(range(high), True, lo=high // 2, key=lambda n: not missed(n))

    bits = min(range(1, most + 1), key=lambda b: tables(b) * (each / 2**b + LOAD))
    return bits, tables(bits), math.ceil(tables(bits) / (size // bits))


def most_differing(size: int, similarity: float, rows: np.ndarray) -> float:
    """Code bits, of ``size``, in which similar vectors hardly ever differ more: four deviations above the mean."""
    differ = 1 - agreement(rows, similarity)
    return float(np.quantile(size * differ + 4 * np.sqrt(size * differ * (1 - differ)), 1 - (1 - RECALL) / 10))


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is
    ``similarity`` or more, which takes equal lengths. A vector that is null,
    empty, zero or not finite, and one without a label or an id, links with
    nothing. Equal vectors are compared as one but counted each. Rows that
    repeat an id with the same vector count as links of each other.
    """
    plain = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    usable = plain & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").where(usable)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_distinct("label").alias("labels"))
    sizes = sizes.where("n > 1").orderBy("size").collect()
    alone = vectors.where(~usable | ~F.size("embedding").isin([s["size"] for s in sizes]))
    out = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for s in sizes:
        out = out.union(similar_in_length(rows.where(F.size("embedding") == s["size"]), s["size"], s["n"], s["labels"], similarity))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_in_length(rows: DataFrame, size: int, count: int, labels: int, similarity: float) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for ``count`` usable vectors that all have ``size`` numbers."""
    kind = rows.schema["embedding"].dataType.elementType
    plain = F.transform("embedding", lambda x: F.when(x == 0, F.lit(0).cast(kind)).otherwise(x))  # -0.0 equals 0.0
    rows = rows.withColumn("embedding", plain)
    rows = rows.withColumns({"one": F.xxhash64("label", "embedding"), "two": F.xxhash64(F.lit(1), "label", "embedding")})
    first = [F.first(c).alias(c) for c in ("label", "embedding")]
    distinct = stored(rows.groupBy(*KEY).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *first).withColumn("row", F.monotonically_increasing_id()), "vectors")
    parts = 1 << 40
    share = int(SAMPLE * parts / count) + 1
    sample = distinct.where(F.pmod("one", F.lit(parts)) < share).select("embedding").toArrow()
    learned = np.array(sample.column(0).to_pylist(), dtype=np.float64).reshape(-1, size)
    learned = learned[np.lexsort(learned.T[:1])] if len(learned) else learned
    learned = unit_rows(learned) if len(learned) else learned
    bits, tables, codes = table_plan(size, count, labels, similarity, learned)
    rotations = Rotations.fit(learned, codes)
    meeting = Meeting(size, bits, tables, codes * size, similarity, most_differing(codes * size, similarity, learned))

    @F.pandas_udf("code binary, keys array<int>")
    def coded(batch: pd.Series) -> pd.DataFrame:
        signs = rotations.signs(unit_rows(batch.tolist()))
        keys = keys_of(signs, size, bits, tables).astype(np.int32)
        return pd.DataFrame({"code": [c.tobytes() for c in np.packbits(signs, axis=1)], "keys": list(keys)})

    keyed = stored(distinct.select("row", "label", coded("embedding").alias("coded")).select("row", "label", "coded.*"), "vector-codes")
    pairs = keyed.select("row", "label", "code", F.posexplode("keys").alias("place", "key"))
    # Each large group falls into parts, and every two parts meet in a group of their own.
    sizes = pairs.groupBy("label", "place", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    met = pairs.join(sizes, ["label", "place", "key"], "left").withColumn("part", part)
    met = met.select("label", "place", "key", "row", "part", "code", F.inline(meets))
    groups = met.groupBy("label", "place", "key", "low", "high").agg(F.collect_list(F.struct("row", "part", "code")).alias("members"))
    groups = groups.where(F.size("members") > 1).select(F.monotonically_increasing_id().alias("meeting"), "place", (F.col("low") == F.col("high")).alias("same"), "members")
    near = stored(groups.mapInArrow(meeting.candidates, "meeting long, place int, same boolean, row long, part int, code binary"), "vector-meetings")

    member = F.struct("row", "part", "code", "first_id", "copies", "embedding")
    groups = near.join(distinct, "row").groupBy("meeting", "place", "same").agg(F.collect_list(member).alias("members"))
    found = stored(groups.mapInArrow(meeting.links, "row long, id long, links long, root long"), "vector-links")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.select(*KEY, "row", "first_id", "copies").join(links, "row", "left").join(roots, F.col("first_id") == F.col("node"), "left")
    groups = groups.select(*KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first_id").alias("component_id"))
    return rows.select("vec_id", *KEY).join(groups, KEY).select("vec_id", "n_links", "component_id")


@dataclass
class Meeting:
    """Compares vectors that share a table's key: first by their codes, then by their values."""

    size: int
    bits: int
    tables: int
    code_bits: int
    similarity: float
    most_differing: float

    def signs(self, members: pa.StructArray) -> np.ndarray:
        codes = np.frombuffer(b"".join(members.field("code").to_pylist()), np.uint8).reshape(len(members), -1)
        return np.unpackbits(codes, axis=1, count=self.code_bits)

    def counted_here(self, near: np.ndarray, members: pa.StructArray, signs: np.ndarray, place: int, same: bool) -> np.ndarray:
        """Of the pairs ``near``, those that no earlier table brings together.

        Where two parts of a larger group meet, a pair has one vector in each.
        """
        np.fill_diagonal(near, False)
        if not same:
            part = members.field("part").to_numpy()
            near &= part[:, None] != part[None, :]
        if place and near.any():
            keys = keys_of(signs, self.size, self.bits, self.tables)
            a, b = np.nonzero(near)
            near[a, b] = (keys[a, :place] != keys[b, :place]).all(axis=1)
        return near

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The members of each group that have a partner in it with few differing bits."""
        for batch in batches:
            for i in range(batch.num_rows):
                number, place, same = (batch.column(k)[i].as_py() for k in range(3))
                members = batch.column(3)[i].values
                signs = self.signs(members)
                turned = signs.astype(np.float32) * 2 - 1
                near = turned @ turned.T >= self.code_bits - 2 * self.most_differing
                some = np.flatnonzero(self.counted_here(near, members, signs, place, same).any(axis=1))
                if len(some):
                    columns = [members.field(c).take(pa.array(some)) for c in ("row", "part", "code")]
                    heads = [pa.array([v] * len(some), t) for v, t in ((number, pa.int64()), (place, pa.int32()), (same, pa.bool_()))]
                    yield pa.RecordBatch.from_arrays([*heads, *columns], ["meeting", "place", "same", "row", "part", "code"])

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of links that each member of a group has in it, and a root that joins what is linked."""
        for batch in batches:
            for i in range(batch.num_rows):
                place, same = batch.column(1)[i].as_py(), batch.column(2)[i].as_py()
                members = batch.column(3)[i].values
                ids, copies = (members.field(c).to_numpy() for c in ("first_id", "copies"))
                rows = unit_rows(members.field("embedding").flatten().to_numpy().reshape(len(ids), -1))
                near = self.counted_here(rows @ rows.T >= self.similarity, members, self.signs(members), place, same)
                some = np.flatnonzero(near.any(axis=1))
                if len(some):
                    columns = [members.field(c).take(pa.array(some)) for c in ("row", "first_id")]
                    numbers = [pa.array((near @ copies)[some].astype(np.int64)), pa.array(lowest_linked(ids, near)[some])]
                    yield pa.RecordBatch.from_arrays([*columns, *numbers], ["row", "id", "links", "root"])


def lowest_linked(ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the lowest one that it reaches by the links ``near``."""
    root, left = ids.copy(), near.any(axis=1)
    while left.any():
        reached = np.zeros(len(ids), dtype=bool)
        frontier = np.array([int(left.argmax())])
        while len(frontier):
            reached[frontier] = True
            frontier = np.flatnonzero(near[frontier].any(axis=0) & ~reached)
        root[reached] = ids[reached].min()
        left &= ~reached
    return root


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
