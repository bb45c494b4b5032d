"""Byte-level BPE encoding and decoding of whole texts.

A word's tokens are guessed by greedy longest match. A guess is right exactly
if every two neighbouring tokens would also stay apart on their own, so all
neighbours are checked at once and only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.session import read_table

#: How a byte-level tokenizer parts a text into words; white space as in the Unicode property.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose tokens a worker process remembers before it begins anew.
REMEMBERED = 400_000
#: Bytes up to which a word is merged one pair of neighbours at a time.
SHORT = 256
#: Documents in one batch that a task gives back.
BATCH = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file's JSON text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(self.ids[to_bytes(a)], self.ids[to_bytes(b)]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [self.ids[to_bytes(a + b)] for a, b in merges]
        self.longest = {t[:2]: len(t) for t in sorted(self.ids, key=len)}  # by the first two bytes
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[int]:
        """Exact encoding: join the neighbours with the lowest rank, leftmost first, until none can be joined."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        if len(word) > SHORT:
            return self.merged_by_heap(tokens)
        rank_of, last = self.ranks.get, len(self.made)
        ranks = [rank_of(pair, last) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (best := min(ranks)) < last:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), last)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), last)
        return tokens

    def merged_by_heap(self, tokens: list[int]) -> list[int]:
        """The same for long words: neighbours are linked and wait in a heap, by rank and then place."""
        size, rank_of = len(tokens), self.ranks.get
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        waiting = [r * size + i for i, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if (r := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = divmod(heapq.heappop(waiting), size)
            j = after[i]
            if j == size or rank_of((tokens[i], tokens[j])) != rank:
                continue  # one of the two has been joined since
            tokens[i], tokens[j] = self.made[rank], -1
            after[i] = following = after[j]
            after[j] = size
            if following < size:
                before[following] = i
            for left, right in ((before[i], i), (i, following)):
                if left >= 0 and right < size and (r := rank_of((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(waiting, r * size + left)
        return [t for t in tokens if t >= 0]

    def guessed(self, word: bytes) -> list[int]:
        """The longest token at each position."""
        out, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest.get(word[at : at + 2], 1))
            while (token := self.ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def learn(self, words: list[str]) -> None:
        """Encode new words: guess all, check all neighbours, and merge where a check fails."""
        raw = [w.encode() for w in words]
        guesses = [self.guessed(w) for w in raw]
        sizes = np.array([len(g) for g in guesses], dtype=np.int64)
        flat = np.fromiter((t for g in guesses for t in g), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique((flat[:-1] << 32 | flat[1:])[inside], return_inverse=True)
        apart = np.array([self.stay_apart(int(p >> 32), int(p & 0xFFFFFFFF)) for p in pairs], dtype=bool)
        wrong = np.zeros(len(words), dtype=bool)
        if len(pairs):
            wrong[owner[1:][inside][~apart[which]]] = True
        for word, octets, guess, failed in zip(words, raw, guesses, wrong, strict=True):
            self.known[word] = np.array(self.merged(octets) if failed else guess, dtype=np.int32).tobytes()

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the text of two tokens is encoded as these two tokens."""
        if (a, b) not in self.apart:
            if len(self.apart) > 4 * REMEMBERED:
                self.apart.clear()
            self.apart[a, b] = self.merged(self.bytes_of[a] + self.bytes_of[b]) == [a, b]
        return self.apart[a, b]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens written out in a text count as such."""
        parts = [self.special_at.split(text) if self.special else [text] for text in texts]
        words = [[WORDS.findall(p) if k % 2 == 0 else p for k, p in enumerate(text)] for text in parts]
        found = set().union(*(p for text in words for p in text[::2]))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(list(found - self.known.keys()))
        out = []
        for text in words:
            ids = [b"".join(map(self.known.__getitem__, p)) if k % 2 == 0 else np.int32(self.special[p]).tobytes() for k, p in enumerate(text)]
            out.append(np.frombuffer(b"".join(ids), dtype=np.int32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker process, which so share what it has learned."""
    return Encoder(tokenizer)


def with_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded``, the text that these ids give.

    A null text counts as empty and has no tokens. Columns of ``docs`` with
    these names are replaced. The file is read once, by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("token_ids", "decoded")
    text_at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec.value)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                ids = encoder.encode([t or "" for t in batch.column(text_at).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, tokens, decoded], [*batch.schema.names, "token_ids", "decoded"])

    schema = T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_tokens(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
