"""Find documents that hold benchmark texts, by built-in functions only.

A benchmark item is compared with windows of its own length in words. Windows
are found by SimHash fingerprints and confirmed by the share of five-word
shingles in common, each counted as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.columns import grams, let, words_of
from eddy.session import read_table, stored

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and its item may differ. Texts of 0.8 similarity differ in 10 of 64 on average, in over 23 about once in a million.
RADIUS = 23
#: Rows of benchmark shingles up to which they are sent to every task; beyond, documents are shuffled to them.
BROADCAST_ROWS = 1_000_000


def simhash(hashes: Column) -> Column:
    """Bits set in over half of ``hashes``."""
    ones = lambda h, bit: F.aggregate(h, F.lit(0), lambda n, x: n + F.getbit(x, bit).cast("int"))
    bit = lambda h, b: F.when(ones(h, b) * 2 > F.size(h), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return let(hashes, lambda h: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(h, b))))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's bits in ``RADIUS + 1`` blocks, of which near fingerprints share one at least."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("block"), fingerprint.bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)])


def shared_weight(a: Column, b: Column) -> Column:
    """How many shingles two lists have in common, each counted as often as it occurs in both."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc_key, item_id, similarity, start)``, the best window for each document and item.

    ``docs`` has doc_id and text, ``items`` item_id and text. A window has as
    many words as the item, or all words of a shorter document, and ``start``
    counts its words from 0. Its similarity, 0.8 or more, is the weight of the
    shingles in common over that of all. Texts with fewer than five words, and
    null ones, match nothing. Rows that repeat a document or an item give one
    row. ``doc_key`` is :func:`document_key`.

    Windows that share no shingle with any item have a similarity of 0 and are
    passed over. A window that matches can be moved on to the next shingle in
    common, or to the end of the text, without loss, so only these are tried.
    """
    items = items.select("item_id", grams(words_of(F.col("text")), SHINGLE).alias("wanted")).distinct().where(F.size("wanted") > 0)
    items = stored(
        items.select("item_id", "wanted", F.size("wanted").alias("length"), F.xxhash64("item_id", "wanted").alias("item"), simhash(F.col("wanted")).alias("print")),
        "benchmark-items",
    )
    index = stored(items.select("item", "length", F.explode("wanted").alias("shingle")).distinct(), "benchmark-shingles")
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)

    shingles = grams(words_of(F.col("text")), SHINGLE)
    texts = docs.select(document_key(docs).alias("doc_key"), "text")
    each = texts.select("doc_key", shingles.alias("shingles")).select("doc_key", F.size("shingles").alias("available"), F.posexplode("shingles").alias("at", "shingle"))
    hits = each.join(index, "shingle").groupBy("doc_key", "item", "length", "available").agg(F.sort_array(F.collect_set("at")).alias("hits"))

    # Similar enough windows hold this many shingles of the item at least.
    window = F.least("length", "available")
    needed = F.ceil((window + F.col("length")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9).cast("int")
    first = lambda at: F.least(at, F.col("available") - F.col("window"))
    full = lambda at, i: F.coalesce(F.get("hits", i + F.col("needed") - 1) < first(at) + F.col("window"), F.lit(False))
    tried = F.transform(F.col("hits"), lambda at, i: F.when(full(at, i), first(at)))
    windows = hits.withColumns({"window": window, "needed": needed}).where(F.size("hits") >= F.col("needed"))
    windows = windows.select("doc_key", "length", "window", F.explode(F.array_distinct(F.array_compact(tried))).alias("start")).distinct()
    per_doc = stored(windows.groupBy("doc_key").agg(F.collect_list(F.struct("length", "window", "start")).alias("windows")), "benchmark-windows")

    # Few documents have windows, so repeated rows are left out after the join.
    cut = docs.select("doc_id", "text", document_key(docs).alias("doc_key")).join(per_doc, "doc_key").dropDuplicates(["doc_key", "doc_id"])
    cut = cut.select("doc_id", "doc_key", shingles.alias("shingles"), "windows")
    sliced = F.transform("windows", lambda w: F.struct(w["length"].alias("length"), w["start"].alias("start"), F.slice("shingles", w["start"] + 1, w["window"]).alias("found")))
    cut = cut.select("doc_id", "doc_key", F.inline(sliced))
    printed = stored(cut.withColumn("print", simhash(F.col("found"))), "benchmark-prints")

    ours = printed.select("length", "print").distinct().select("length", "print", F.inline(blocks(F.col("print"))))
    # Stored, so that Spark knows their size and sends them to all tasks only if they are few.
    theirs = stored(items.select("item", "length", F.col("print").alias("item_print"), F.inline(blocks(F.col("print")))), "benchmark-blocks")
    close = ours.join(theirs, ["length", "block", "bits"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    close = close.select("length", "print", "item").distinct().join(items.select("item", "item_id", "wanted"), "item")
    both = printed.join(close, ["length", "print"]).withColumn("shared", shared_weight(F.col("found"), F.col("wanted")))
    similarity = F.col("shared") / (F.size("found") + F.size("wanted") - F.col("shared"))
    return (
        both.select("doc_id", "doc_key", "item_id", similarity.alias("similarity"), "start")
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "doc_key", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), F.col("start"))).alias("start"))
    )


def document_key(docs: DataFrame) -> Column:
    """A hash of a row's id and text, which tells rows apart that share an id."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark text, with the item, its similarity and its place."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("doc_key")


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark text; all others stay as they are."""
    found = benchmark_matches(docs, items).select(F.col("doc_key").alias("found_key"), F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, (document_key(docs) == F.col("found_key")) & docs["doc_id"].eqNullSafe(F.col("found_id")), "left_anti")
