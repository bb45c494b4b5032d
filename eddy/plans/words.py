"""Word jobs: tokenizing lines and running word counts.

Lines split only at U+0020 (see :func:`eddy.functions.text.words`); words are
compared by exact code points, so case, punctuation, tabs and ``\\r`` matter.
A running count gives every word occurrence the number of occurrences of the
identical word at or before it. Counting uses the rolling engine, which
splits very common words across tasks instead of sending all their
occurrences to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import contains_literal, document_lines, tokenize
from eddy.operators.rolling import Count, rolling
from eddy.session import read_table

DOCUMENT_NEEDLE = "the"


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "word_lines").select("line_id", "value")
    return tokenize(lines, "value", ["line_id"])


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, pos, word, one)`` for every word of every line; ``one`` is always 1."""
    return word_tokens(spark, folder).withColumn("one", F.lit(1))


def running_count(tokens: DataFrame, order: list[str], **kw) -> DataFrame:
    """Add ``cnt``: occurrences of the same word at or before each row, in ``order``."""
    out = rolling(tokens, "word", order, {"cnt": Count()}, **kw)
    return out


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word occurrence of the text lines with its running count."""
    return running_count(word_tokens(spark, folder), ["line_id", "pos"]).select("line_id", "pos", "word", "cnt")


def word_count_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct word with its total count (the last running count it reaches)."""
    return word_tokens(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def trending_words_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every UTC hour in which lines arrived; equal counts rank by the words' code points."""
    lines = read_table(spark, folder, "word_lines")
    micros = F.unix_micros("received_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    counts = tokenize(lines.select(hour.alias("hour"), "value"), "value", ["hour"]).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("cnt"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("cnt"), "word"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("hour", "rank", "word", "cnt")


def documents_lines(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return document_lines(docs)


def documents_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count over the lines of documents, ordered by doc_id, line_no, pos."""
    tokens = tokenize(documents_lines(spark, folder), "line", ["doc_id", "line_no"])
    out = running_count(tokens, ["doc_id", "line_no", "pos"])
    return out.select("doc_id", "line_no", "pos", "word", "cnt")


def documents_filter_contains(spark: SparkSession, folder: str, needle: str = DOCUMENT_NEEDLE) -> DataFrame:
    """The lines of documents containing ``needle`` literally (case-sensitive)."""
    return documents_lines(spark, folder).where(contains_literal("line", needle))


# -- Result SQL (DuckDB) ----------------------------------------------------------

_WORD_TOKENS = """
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS a
  FROM word_lines),
tokens AS (SELECT line_id, (generate_subscripts(a, 1) - 1)::BIGINT AS pos, unnest(a) AS word FROM t)"""

TOKENIZE_WORDS_SQL = f"""{_WORD_TOKENS}
SELECT line_id, pos, word, 1::INTEGER AS one FROM tokens"""

RUNNING_WORD_COUNT_SQL = f"""{_WORD_TOKENS}
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT AS cnt FROM tokens"""

WORD_COUNT_LATEST_SQL = f"""{_WORD_TOKENS}
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""

TRENDING_WORDS_JOB_SQL = """
WITH t AS (
  SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS a
  FROM word_lines),
c AS (SELECT hour, word, count(*)::BIGINT AS cnt FROM (SELECT hour, unnest(a) AS word FROM t) GROUP BY hour, word),
r AS (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY cnt DESC, word)::INTEGER AS rank, word, cnt FROM c)
SELECT * FROM r WHERE rank <= 10"""

_DOC_LINES = """
WITH l0 AS (SELECT doc_id, string_split(text, chr(10)) AS a FROM documents WHERE text IS NOT NULL),
lines AS (SELECT doc_id, (generate_subscripts(a, 1) - 1)::BIGINT AS line_no, unnest(a) AS line FROM l0)"""

DOCUMENTS_FILTER_CONTAINS_SQL = f"""{_DOC_LINES}
SELECT doc_id, line_no, line FROM lines WHERE contains(line, 'the')"""

DOCUMENTS_RUNNING_WORD_COUNT_SQL = f"""{_DOC_LINES},
t AS (SELECT doc_id, line_no, CASE WHEN line = '' THEN ['']
                                   WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                                   ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS a FROM lines),
tokens AS (SELECT doc_id, line_no, (generate_subscripts(a, 1) - 1)::BIGINT AS pos, unnest(a) AS word FROM t)
SELECT doc_id, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, pos)::BIGINT AS cnt
FROM tokens"""
