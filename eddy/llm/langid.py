"""Language identification in two steps: the language's family, then the language within it.

Both steps weigh hashed letter groups with linear support vector machines: one
for each family against the rest, and one for each pair of languages in a family.
They are trained on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import read_table

#: Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "uralic": "et fi hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
BUCKETS = 4096
#: Labelled rows to learn from, for each language and in all: the bounds of the training sample. Many languages share the latter.
SAMPLE_PER_LANGUAGE = 600
SAMPLE = 20_000
BATCH = 500

LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters become spaces; bytes of other characters stay.
BLANKS = bytes(b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256))


def letters_only(text: str) -> bytes:
    """Lower-cased UTF-8 text with single spaces for all ASCII characters but letters."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(BLANKS).split())


def profile(text: str) -> np.ndarray:
    """Shares of all groups of one to three bytes, hashed into ``BUCKETS``, as a vector of length one; then a constant."""
    octets = np.frombuffer(b" " + letters_only(text) + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(octets), 1 << 20):
        part = octets[start : start + (1 << 20) + 2].astype(np.uint32)
        code = part
        for size in (1, 2, 3):
            if size > 1:
                code = code[:-1] << np.uint32(8) | part[size - 1 :]
            mixed = (code + np.uint32(size << 24)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    weights = np.sqrt(counts)
    return np.append(weights / np.sqrt(max(1.0, counts.sum())), 1).astype(np.float32)


def machine(rows: np.ndarray, here: np.ndarray, there: np.ndarray, steps: int = 1500, keep: float = 1e-4) -> np.ndarray:
    """Weights that part the rows ``here`` from those ``there``: the hinge loss, minimized by averaged stochastic subgradient steps."""
    rng = np.random.default_rng(0)
    w = np.zeros(rows.shape[1])
    mean = np.zeros_like(w)
    sign = np.repeat([1.0, -1.0], 16)
    for step in range(1, steps + 1):
        x = rows[np.concatenate([rng.choice(side, 16) for side in (here, there)])]
        wrong = (x @ w) * sign < 1
        rate = 1 / (keep * (step + 1000))
        w += rate * ((sign * wrong) @ x / len(x) - keep * w)
        mean += (w - mean) * (2 / (step + 1))
    return mean.astype(np.float32)


def chances(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How surely each machine (column) puts each row on its first side, from 0 to 1."""
    return 1 / (1 + np.exp(-np.clip(2 * rows @ weights.T, -30, 30)))


@dataclass
class FamilyMachines:
    """Linear support vector machines, one for each of ``classes`` against all others."""

    classes: list[str]
    weights: np.ndarray  # classes x features

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> FamilyMachines:
        classes = sorted(set(labels))
        if len(classes) == 1:
            return cls(classes, np.zeros((1, rows.shape[1]), dtype=np.float32))
        return cls(classes, np.array([machine(rows, np.flatnonzero(labels == c), np.flatnonzero(labels != c)) for c in classes]))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the surest class, and a confidence from 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(rows), dtype=np.int64), np.ones(len(rows))
        sure = chances(rows, self.weights)
        return sure.argmax(axis=1), sure.max(axis=1)


@dataclass
class PairwiseMachines:
    """Linear support vector machines, one for each pair of ``classes``."""

    classes: list[str]
    weights: np.ndarray  # pairs x features

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes = sorted(set(labels))
        weights = [machine(rows, np.flatnonzero(labels == a), np.flatnonzero(labels == b)) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(weights, dtype=np.float32).reshape(len(weights), rows.shape[1]))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most wins (then margin), and a confidence from 0 to 1."""
        won = np.zeros((len(rows), len(self.classes)))
        sure = np.ones((len(rows), len(self.classes)))
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), chances(rows, self.weights).T, strict=True):
            won[:, a] += (p >= 0.5) + p * 1e-3
            won[:, b] += (p < 0.5) + (1 - p) * 1e-3
            sure[:, a] = np.minimum(sure[:, a], p)
            sure[:, b] = np.minimum(sure[:, b], 1 - p)
        best = won.argmax(axis=1)
        return best, sure[np.arange(len(rows)), best]


@dataclass
class LanguageModel:
    """Machines that tell families apart, and for each family those for its languages."""

    families: FamilyMachines | None
    languages: dict[str, PairwiseMachines]

    @classmethod
    def fit(cls, rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
        if not len(rows):
            return cls(None, {})
        family = np.array([FAMILY_OF.get(x, x) for x in languages], dtype=object)
        within = {f: PairwiseMachines.fit(rows[family == f], languages[family == f]) for f in set(family)}
        return cls(FamilyMachines.fit(rows, family), within)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 without a letter or without training rows."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.families else []
        if known:
            rows = np.stack([profile(texts[i]) for i in known])
            family, sure = self.families.predict(rows)
            for f, name in enumerate(self.families.classes):
                at = np.flatnonzero(family == f)
                language, within = self.languages[name].predict(rows[at])
                for i, k, score in zip(at, language, within * sure[at], strict=True):
                    names[known[i]] = self.languages[name].classes[k]
                    scores[known[i]] = score
        return names, scores


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves the remainder ``part``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (text, lang): about ``per_language`` rows of each language, but ``SAMPLE`` in all at most.

    Rows are picked by a hash of their text. Languages are learned while each can have four rows, the most frequent first. Rows without a language, a text or a letter teach nothing.
    """
    usable = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(SAMPLE // 4).collect()
    if not counts:
        return LanguageModel(None, {})
    parts, per_language = 1 << 40, min(per_language, SAMPLE // len(counts))
    share = F.create_map(*[x for r in counts for x in (F.lit(r["lang"]), F.lit(min(parts, int(per_language * parts / r["count"]) + 1)))])
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share[F.col("lang")])

    @F.pandas_udf("binary")
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([profile(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    sample = picked.select("lang", profiles("text").alias("profile")).toPandas()
    if sample.empty:
        return LanguageModel(None, {})
    sample = sample.assign(profile=sample["profile"].map(bytes)).sort_values(["lang", "profile"])
    rows = np.frombuffer(b"".join(sample["profile"]), dtype=np.float16).reshape(len(sample), BUCKETS + 1)
    return LanguageModel.fit(rows.astype(np.float32), sample["lang"].to_numpy())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` for the whole ``text`` of each row; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(texts[i : i + BATCH].tolist()) for i in range(0, len(texts), BATCH)]
            yield pd.DataFrame({"lang": [n for names, _ in parts for n in names], "score": np.concatenate([np.zeros(0), *(s for _, s in parts)])})

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), 5, 0)
    model = fit_languages(docs.where(~apart))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def identified_only(docs: DataFrame) -> DataFrame:
    """Keep the documents written in some language, and name it where ``lang`` is null.

    Rejected are texts that are null, empty or without a letter. The model
    learns from the same documents' labels, all but the fifth held out.
    """
    model = fit_languages(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    named = with_language(docs, model).where(F.col("text").rlike(r"\p{L}"))
    known = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return named.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)
