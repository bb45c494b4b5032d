import hashlib
import random

import pytest
from tokenizers import Tokenizer

from eddy.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        return bpe.Encoder(f.read())


def assert_same(encoder, library, texts):
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, want in zip(texts, encoder.encode(texts), expected, strict=True):
        assert ids.tolist() == want.ids, text
        assert encoder.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_every_character_parts_words_alike(encoder, library):
    points = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    wrong = []
    for start in range(0, len(points), 64):
        texts = [f"a{chr(c)} b {chr(c)}{chr(c)}1{chr(c)}" for c in points[start : start + 64]]
        got = encoder.encode(texts)
        want = library.encode_batch(texts, add_special_tokens=False)
        wrong += [hex(points[start + i]) for i in range(len(texts)) if got[i].tolist() != want[i].ids]
    assert not wrong, (len(wrong), wrong[:20])


def test_random_words(encoder, library):
    rng = random.Random(2)
    texts = ["", " ", "\n\n  x ", "<|endoftext|>", "a<|endoftext|> b<|endoftext", "it's We'LL 'd", "a" * 5000, "  " * 400, "  x"]
    for letters in ("ab", "aeinrst", "theinoéß ", " \n\t.,!a1", "0123456789abcdef", "日本語한국ñ"):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
    assert_same(encoder, library, texts)


def test_batches_without_new_words(library):
    encoder = bpe.Encoder(open(bpe.default_tokenizer(), encoding="utf-8").read())
    for texts in ([""], ["", ""], ["a b"], ["a b"], ["a b", ""], []):
        assert_same(encoder, library, texts)


def test_very_long_words(encoder, library):
    rng = random.Random(5)
    assert_same(encoder, library, ["".join(rng.choices("theinorsa", k=300_000)), "ab" * 100_000, "a" * 300_001])


def test_memory_is_bounded(library, encoder, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    assert_same(encoder, library, ["one two three four", "five six one two", "seven three one nine ten"])


def test_table(spark, library):
    rows = [(1, "the cat", "x"), (2, None, "y"), (2, None, "y"), (3, "", None), (None, "über <|endoftext|>", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = bpe.with_tokens(df, bpe.default_tokenizer()).collect()
    assert len(got) == 5
    for r in got:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    empty = bpe.with_tokens(df.where("text is null or text = ''"), bpe.default_tokenizer()).collect()
    assert [(r.token_ids, r.decoded) for r in empty] == [([], "")] * 3
    assert bpe.with_tokens(df.where("false"), bpe.default_tokenizer()).count() == 0


def test_digests(spark, library, tmp_path):
    df = spark.createDataFrame([(1, "some text, twice some text"), (2, None)], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in bpe.document_tokens(spark, str(tmp_path)).collect()}
    ids = library.encode("some text, twice some text").ids
    assert got[1].n_tokens == len(ids)
    assert got[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"some text, twice some text").hexdigest()
    assert (got[2].n_tokens, got[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
