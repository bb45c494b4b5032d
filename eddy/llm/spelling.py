"""Groups words with their more frequent spellings, one letter apart.

Words one edit apart have letter counts that differ by two at most. A k-d tree
over letter counts, learned from a bounded sample, deals all words to cells of
like size. Each word visits the cells whose box lies within reach, where further
trees find the words with close enough counts; letter by letter comparison then
decides. Words are compared per pair of lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored

#: Counts are kept for so many groups of letters. Letters that share one only bring counts nearer.
LETTERS = 64
#: Words to learn the cells from, and words that a cell should hold.
SAMPLE, CELL = 100_000, 8_192
#: Words at the end of a branch within a cell, which are compared at once.
LEAF = 256
#: Letters that are looked at together.
BLOCK = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How many letters a word of the given length less one, the same, or one more has in addition and has not.
REACH = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row for each."""
    return np.array(words, dtype=f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often words of one length have each group of letters."""
    out, step = [], max(1, BLOCK // len(words[0]))
    for start in range(0, len(words), step):
        codes = letters(words[start : start + step]) % LETTERS
        places = codes + np.arange(len(codes), dtype=np.int64)[:, None] * LETTERS
        out.append(np.bincount(places.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS))
    return np.concatenate(out).astype(np.int32)


@dataclass
class Tree:
    """A k-d tree: up to ``limit`` of the letter goes left, more goes right. The ends hold the numbers of their rows."""

    letter: int = 0
    limit: int = 0
    sides: tuple[Tree, Tree] | None = None
    rows: np.ndarray | None = None
    number: int = 0

    @classmethod
    def over(cls, counts: np.ndarray, leaf: int) -> Tree:
        ends = iter(range(len(counts) + 1))

        def grow(rows: np.ndarray) -> Tree:
            here = counts[rows]
            letter = int(here.var(axis=0).argmax()) if len(rows) > leaf else 0
            column = here[:, letter]
            if len(rows) <= leaf or column.min() == column.max():
                return cls(rows=rows, number=next(ends))
            limit = min(int(np.median(column)), int(column.max()) - 1)
            return cls(letter, limit, (grow(rows[column <= limit]), grow(rows[column > limit])))

        return grow(np.arange(len(counts)))

    def visits(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[Tree, np.ndarray]]:
        """Every end whose box can hold counts within reach of some rows, with the numbers of these rows.

        ``more`` and ``fewer`` letters may be added to and taken from a row.
        """
        size = len(counts)
        waiting = [(self, np.arange(size), counts, np.full(size, more), np.full(size, fewer))]
        while waiting:
            tree, rows, at, up, down = waiting.pop()
            if not len(rows):
                continue
            if tree.sides is None:
                yield tree, rows
                continue
            here = at[:, tree.letter]
            left = here <= tree.limit
            for side, stay, need, budget in ((0, left, here - tree.limit, down), (1, ~left, tree.limit + 1 - here, up)):
                waiting.append((tree.sides[side], rows[stay], at[stay], up[stay], down[stay]))
                cross = ~stay & (need <= budget)
                if cross.any():
                    moved = at[cross]
                    moved[:, tree.letter] = tree.limit + side
                    spent = need[cross]
                    waiting.append((tree.sides[side], rows[cross], moved, up[cross] - side * spent, down[cross] - (1 - side) * spent))


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words, row by row, differ by one replaced letter or, where ``long`` has one more, by that letter."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= size


def by_length(words: list[str]) -> dict[int, np.ndarray]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return {int(size): np.flatnonzero(sizes == size) for size in np.unique(sizes)}


def cells_of(words: DataFrame, sample: int, cell: int) -> dict[int, Tree]:
    """Learn for each length of word how to deal such words to cells."""
    total = words.count()
    share = min(1.0, sample / max(total, 1))
    chosen = [r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < int(share * (1 << 40))).select("word").collect()]
    return {size: Tree.over(letter_counts([chosen[i] for i in rows]), max(8, int(cell * share))) for size, rows in by_length(chosen).items()}


def near_words(words: DataFrame, sample: int = SAMPLE, cell: int = CELL) -> DataFrame:
    """For every word with some word one edit away: how many there are, and the most frequent one.

    ``words`` has different ``word``s with their number ``n``. Returns ``word``,
    ``n_near``, ``near`` and ``near_n``; the first in code-point order wins a tie.
    """
    trees = words.sparkSession.sparkContext.broadcast(cells_of(words, sample, cell))
    whole = Tree(rows=np.zeros(0, np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with its own cell and all others that it has to visit."""
        for batch in batches:
            names = batch.column("word").to_pylist()
            for size, rows in by_length(names).items():
                counts = letter_counts([names[i] for i in rows])
                home = np.zeros(len(rows), np.int64)
                for end, found in trees.value.get(size, whole).visits(counts, 0, 0):
                    home[found] = end.number
                for step, (more, fewer) in REACH.items():
                    for end, found in trees.value.get(size + step, whole).visits(counts, more, fewer):
                        visits = batch.take(pa.array(rows[found]))
                        place = [pa.array(np.full(len(found), v)) for v in (size + step, end.number)]
                        at_home = pa.array((home[found] == end.number) & (step == 0))
                        yield pa.RecordBatch.from_arrays([*place, *visits.columns, at_home], ["size", "cell", "word", "n", "home"])

    def search(cell: pa.Table) -> pa.Table:
        names, n = cell.column("word").to_pylist(), cell.column("n").to_numpy()
        home = np.flatnonzero(cell.column("home").to_numpy())
        # From the best to the worst, so that the lowest place is the best word near.
        home = np.array(sorted(home, key=lambda i: (-n[i], names[i])), dtype=np.int64)
        found, best = np.zeros(len(names), np.int64), np.full(len(names), len(home))
        if len(home):
            known = [names[i] for i in home]
            counts = letter_counts(known)
            tree = Tree.over(counts, LEAF)
            size = len(known[0])
            for other, rows in by_length(names).items():
                asking = letter_counts([names[i] for i in rows])
                for end, some in tree.visits(asking, *REACH[size - other]):
                    for i, j in close_pairs(asking, some, counts, end.rows, 2 - abs(size - other)):
                        step = max(1, BLOCK // size)
                        for start in range(0, len(i), step):
                            a, b = i[start : start + step], j[start : start + step]
                            pair = letters([names[k] for k in rows[a]]), letters([known[k] for k in b])
                            near = one_edit_apart(*sorted(pair, key=lambda p: p.shape[1]))
                            np.add.at(found, rows[a[near]], 1)
                            np.minimum.at(best, rows[a[near]], b[near])
        some = np.flatnonzero(found)
        first = home[best[some]]
        columns = {"word": [names[i] for i in some], "found": found[some], "near": [names[i] for i in first], "near_n": n[first]}
        return pa.Table.from_pydict(columns, schema=pa.schema([("word", pa.string()), ("found", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]))

    dealt = words.select("word", "n").mapInArrow(deal, "size long, cell long, word string, n long, home boolean")
    near = dealt.groupBy("size", "cell").applyInArrow(search, "word string, found long, near string, near_n long")
    best = F.min(F.struct(-F.col("near_n"), "near", "near_n"))
    return near.groupBy("word").agg(F.sum("found").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", "best.near_n")


def close_pairs(asking: np.ndarray, rows: np.ndarray, counts: np.ndarray, others: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the given rows whose letter counts differ by ``limit`` at most; no count can then differ by more than one."""
    right = counts[others].astype(np.float32)
    for start in range(0, len(rows), BLOCK // LEAF):
        some = rows[start : start + BLOCK // LEAF]
        for first in range(0, len(others), LEAF):
            part = right[first : first + LEAF]
            left = asking[some].astype(np.float32)
            apart = (left**2).sum(axis=1)[:, None] + (part**2).sum(axis=1) - 2 * left @ part.T
            i, j = np.nonzero(apart <= limit)
            yield some[i], others[first + j]


def roots(forms: DataFrame) -> DataFrame:
    """Follow each word to its form, from there to that one's, and so on. Words that have arrived leave the search."""
    forms = stored(forms.select("word", "form"), "forms")
    done, moving = [], forms.withColumnRenamed("form", "at")
    onward = forms.select(F.col("word").alias("at"), "form")
    while True:
        # A word's form is at least twice as frequent, so that the paths are short and have no loops.
        stepped = stored(moving.join(onward, "at", "left").select("word", "at", "form"), "spellings")
        done.append(stepped.where("form is null").select("word", F.col("at").alias("root")))
        moving = stepped.where("form is not null").select("word", F.col("form").alias("at"))
        if moving.isEmpty():
            break
    whole = done[0]
    for more in done[1:]:
        whole = whole.union(more)
    return whole


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Different words of at least ``shortest`` letters and ``least`` occurrences in all texts of ``docs``, with their number ``n``."""
    runs = F.split(F.translate("text", UPPER, LOWER), "[^a-zÀ-ÿ]+")
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Give every word of the texts its more frequent spelling, if it has one.

    Words are runs of Latin letters, of which A to Z are lower-cased, with at
    least ``shortest`` letters and ``least`` occurrences. The ``form`` of a word
    is the most frequent word that one inserted, deleted or replaced letter
    away, provided that it occurs at least ``times`` (2 or more) as often; the first in
    code-point order wins a tie. ``root`` is where forms lead in the end.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (the number of words
    one letter away) and ``form_n``. Null and empty texts have no words, and
    repeated rows count as often as they occur.
    """
    words = stored(word_counts(docs, shortest, least), "words")
    near = stored(near_words(words), "near-words")
    joined = words.join(near, "word", "left")
    named = joined.withColumn("form", F.when(F.col("near_n") >= times * F.col("n"), F.col("near")))
    found = roots(named.where("form is not null"))
    return named.join(found, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"),
    )
