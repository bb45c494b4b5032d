"""Phrases whose words stand together more often than each of them would suggest.

Two passes over the texts. The first keeps Misra-Gries summaries of all runs of
up to three words, spread over parts by hash. A summary has room for more
counters than its part's occurrences divided by the least frequency asked for,
so every run of that frequency is left in it. The second pass counts exactly
what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import read_table, stored

#: Counters that a summary has room for. The number of parts follows from it.
COUNTERS = 1 << 19
#: Bits that say which runs are left, sent to every task. Where more runs are left than these can tell apart, more are counted.
FILTER_BITS = 1 << 28
#: Bits of a word's number within a task; three numbers make up a run.
WORD_BITS = 21
#: Characters that are split into words at once.
SLICE = 1 << 20
#: Texts that are taken together.
TEXTS = 250
#: Runs that wait to be counted, and different runs and words that a task holds before it hands them on.
WAITING, HELD, NAMED = 1 << 18, 1 << 19, 1 << 19

#: The marks that part a text into pieces, all written as a comma; a tab is a space.
PIECES = bytes.maketrans(b".;:!?\n\x0b\x0c\r\t", b",,,,,,,,, ")

TOP_PHRASES_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') lang, doc_id,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?' || chr(10) || '-' || chr(13) || ']')) piece
  FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ ' || chr(9) || ']+'), lambda w: w <> '') w FROM pieces),
runs AS (
  SELECT lang, k, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' '))) phrase
  FROM words, (VALUES (1), (2), (3)) sizes(k) WHERE len(w) >= k),
f AS (SELECT lang, k, phrase, count(*) a FROM runs GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT n FROM f WHERE k = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') w FROM f WHERE k > 1 AND a >= 10),
cuts AS (SELECT *, unnest(range(1, k)) cut FROM candidates),
scored AS (
  SELECT c.lang, c.phrase, c.k, c.a, x.a l, y.a r, c.cut,
         ((1000000::HUGEINT * c.a * c.a) // (x.a::HUGEINT * y.a))::BIGINT score
  FROM cuts c
  JOIN f x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[1:c.cut], ' ')
  JOIN f y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[c.cut + 1:], ' ')),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
inner_runs AS (
  SELECT lang, array_to_string(w[i:i + 1], ' ') phrase, max(a) longer
  FROM candidates, (VALUES (1), (2)) places(i) WHERE k = 3 GROUP BY ALL),
kept AS (
  SELECT s.* FROM lowest s LEFT JOIN inner_runs i USING (lang, phrase)
  WHERE longer IS NULL OR s.k = 3 OR 100 * longer < 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank, phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def slices(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The words and marks of a text, some at a time, and how many of them the list before ended with."""
    start, last = 0, []
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        words = last + text[start:end].split()
        yield words, len(last)
        start, last = end, words[-2:]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


class Words(dict):
    """Numbers words from 1 as they are met; the mark between pieces is 0."""

    def __init__(self):
        self[b","] = 0
        self.list = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.list)
        self.list.append(word)
        return number


class Runs:
    """Counts of one language's runs within a task. A run's key is made of its words' numbers, the last one lowest."""

    def __init__(self):
        self.waiting: list[np.ndarray] = []
        self.size = 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: np.ndarray, seen: int, longest: int) -> int:
        """Add all runs that end after the first ``seen`` words."""
        key, added = words, 0
        for size in range(1, longest + 1):
            if size > 1:
                before = words[: len(words) - size + 1]
                key = np.where((before > 0) & (key[1:] > 0), before << WORD_BITS * (size - 1) | key[1:], 0)
            new = key[max(0, seen - size + 1) :]
            self.waiting.append(new[new > 0])
            added += len(self.waiting[-1])
        self.size += added
        if self.size > WAITING:
            self.count()
        return added

    def count(self) -> None:
        keys, counts = np.unique(np.concatenate([*self.waiting, np.zeros(0, np.int64)]), return_counts=True)
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.waiting, self.size = [], 0


def counted_runs(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[list[bytes], dict[str, Runs]]]:
    """The words of a task and the runs that they form in each language, whenever memory is full and at the end."""
    words, runs = Words(), {}
    for batch in (b.slice(start, TEXTS) for b in batches for start in range(0, b.num_rows, TEXTS)):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            texts.setdefault(lang, []).append(text.encode())
        for lang, parts in texts.items():
            for some, seen in slices(b",".join(parts).lower().translate(PIECES).replace(b",", b" , ")):
                if len(words) + len(some) > NAMED or sum(len(r.keys) for r in runs.values()) > HELD:
                    yield words.list, runs
                    words, runs = Words(), {}
                numbers = np.fromiter(map(words.__getitem__, some), np.int64, len(some))
                runs.setdefault(lang, Runs()).add(numbers, seen, longest)
    yield words.list, runs


def run_hashes(lang: str, keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of runs from the hashes of their words."""
    mask = (1 << WORD_BITS) - 1
    out = np.full(len(keys), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for place in (2, 1, 0):
        number = keys >> WORD_BITS * place & mask
        mixed = (out ^ words[number]) * np.uint64(0x9E3779B97F4A7C15)
        out = np.where(number > 0, mixed ^ mixed >> np.uint64(32), out)
    return out


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Summary:
    """A Misra-Gries summary: counters of the most frequent keys, each too low by ``lost`` at most.

    Summaries are merged by adding their counters. Where there are then too
    many, the greatest one without room is taken off all. With room for more
    counters than occurrences divided by ``least``, no more than ``least`` is
    ever taken off; should it come to that, the summary grows instead.
    """

    def __init__(self, least: int, room: int):
        self.least, self.room, self.lost = least, room, 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * self.room:
            self.shrink()

    def shrink(self) -> None:
        if self.waiting:
            keys, counts = summed(*(np.concatenate(c) for c in zip(*self.waiting, strict=True)))
            if len(keys) > self.room:
                off = int(np.partition(counts, len(counts) - self.room - 1)[len(counts) - self.room - 1])
                if self.lost + off < self.least:
                    self.lost += off
                    keys, counts = keys[counts > off], counts[counts > off] - off
            self.waiting, self.size = [(keys, counts)], len(keys)

    def frequent(self) -> np.ndarray:
        """All keys that can have occurred ``least`` times."""
        self.shrink()
        return np.concatenate([k[c + self.lost >= self.least] for k, c in self.waiting])


def frequent_runs(texts: DataFrame, least: int, longest: int, counters: int) -> tuple[int, np.ndarray]:
    """First pass: the number of parts, and one row of bits for each, in which every run with ``least`` occurrences has its bit."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A text has at most a word for every two bytes.
    parts = min(1 + longest * size // 2 // (least * counters), FILTER_BITS // 8)
    width = FILTER_BITS // parts // 8 * 8

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, runs in counted_runs(batches, longest):
            hashes = word_hashes(words)
            for lang, r in runs.items():
                r.count()
                keys = run_hashes(lang, r.keys, hashes)
                part = (keys % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, keys, counts = part[order], keys[order], r.counts[order]
                first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
                blobs = [[a.tobytes() for a in np.split(c, first[1:])] for c in (keys, counts)]
                if len(first):
                    yield pa.RecordBatch.from_pydict({"part": part[first], "keys": blobs[0], "counts": blobs[1]})

    def bits(part: int, summary: Summary) -> pa.RecordBatch:
        places = np.zeros(width, np.uint8)
        places[summary.frequent() // np.uint64(parts) % np.uint64(width)] = 1
        return pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(places).tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            for part, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current:
                    if summary:
                        yield bits(current, summary)
                    current, summary = part, Summary(least, counters)
                summary.merge(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))
        if summary:
            yield bits(current, summary)

    summaries = texts.mapInArrow(summarize, "part long, keys binary, counts binary").repartition("part").sortWithinPartitions("part")
    out = np.zeros((parts, width // 8), np.uint8)
    for row in summaries.mapInArrow(merge, "part long, bits binary").collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return parts, out


def run_counts(docs: DataFrame, least: int = 10, longest: int = 3, counters: int = COUNTERS) -> DataFrame:
    """Exact counts of all runs of 1 to ``longest`` (at most 3) words with at least ``least`` occurrences in a language.

    ``docs`` has ``lang`` and ``text``. Returns ``lang``, ``phrase``, ``size``
    and ``n``; a row of size 0 holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    parts, found = frequent_runs(texts, least, longest, counters)
    sent = docs.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, width = sent.value, sent.value.shape[1] * 8
        for words, runs in counted_runs(batches, longest):
            hashes = word_hashes(words)
            for lang, r in runs.items():
                r.count()
                total = int(r.counts[r.keys < 1 << WORD_BITS].sum())
                yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [b""], "size": pa.array([0], pa.int32()), "n": [total]}).cast(schema)
                keys = run_hashes(lang, r.keys, hashes)
                bit = (keys // np.uint64(parts) % np.uint64(width)).astype(np.int64)
                left = np.flatnonzero(rows[(keys % np.uint64(parts)).astype(np.int64), bit >> 3] >> (7 - (bit & 7)) & 1)
                for start in range(0, len(left), 100_000):
                    chosen = left[start : start + 100_000]
                    numbers = np.stack([r.keys[chosen] >> WORD_BITS * place & (1 << WORD_BITS) - 1 for place in (2, 1, 0)])
                    phrases = [b" ".join(filter(None, map(words.__getitem__, run))) for run in numbers.T.tolist()]
                    sizes = (numbers > 0).sum(axis=0).astype(np.int32)
                    columns = {"lang": [lang] * len(chosen), "phrase": phrases, "size": sizes, "n": r.counts[chosen]}
                    yield pa.RecordBatch.from_pydict(columns).cast(schema)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])
    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, inside: int = 50, top: int = 2000, counters: int = COUNTERS) -> DataFrame:
    """The phrases of 2 to ``longest`` words with the strongest ties, for each language of ``docs``.

    A phrase needs ``least`` occurrences. It can be cut in two in several
    places; its score is the lowest of ``1000000 * a * a / (l * r)`` over these,
    rounded down, where ``a``, ``l`` and ``r`` count the phrase and its two
    parts. Phrases that stand within one longer phrase in ``inside`` per cent of
    their occurrences, or more, are left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, for the first ``top`` phrases of each language.

    Only A to Z are lower-cased. Null texts have no words, a null ``lang`` is
    ``und``, and repeated rows count as often as they occur.
    """
    counts = stored(run_counts(docs, least, longest, counters), "runs")
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    known = counts.where("size > 0")
    # A frequent word begins many phrases. Spark splits such keys of a join as it meets them.
    for name, of in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(of), F.col("n").alias(name)), ["lang", of])
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (wide("a") * wide("a")), "below": wide("l") * wide("r")})
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "a", "l", "r")).alias("best"))

    inner = candidates.where("size = 3").select("lang", F.col("n").alias("longer"), F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * best.a")

    # Ranked in parts first, so that no task sorts a whole language.
    order = [F.desc("best.score"), F.desc("best.a"), F.asc("phrase")]
    ranked = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    first = ranked(ranked(kept.withColumn("some", F.pmod(F.hash("phrase"), F.lit(16))), "lang", "some"), "lang")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "best.a", "best.l", "best.r", F.col("words").alias("n"), "best.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
