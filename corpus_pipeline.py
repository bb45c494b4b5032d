"""Turn raw documents into tokenized training data, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``docs``; the last one adds tokens. ``folder`` holds the
table ``benchmark``. Nulls, empty texts, repeated rows and further columns are
allowed everywhere, as the operators' own notes describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import bpe, decontam, langid, pii, simhash
from eddy.session import read_table, stored


def in_some_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter, and name the language where it is not known."""
    return langid.identified_only(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: SimHash of three-word shingles, two bits apart at most."""
    return simhash.one_of_each_group(docs, shingle=3, max_distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a text of the table ``benchmark``."""
    return decontam.without_benchmarks(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by its kind."""
    return pii.without_personal_data(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return bpe.with_tokens(docs, bpe.default_tokenizer())


STAGES = [
    ("language identification", in_some_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
