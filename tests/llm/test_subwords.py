"""Byte-pair encoding against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.subwords import BytePairCodec, document_tokens, merged, token_digests
from tests.conftest import data_root

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(VOCABULARY)


def odd_texts():
    rng = random.Random(1)
    pieces = ["a", "the ", "  ", "\n", "'s", "é", "ß", "日本", "1", "٣", "\u0085", " ", "\x1c", "😀", "<|endoftext|>", "<|end",
              ".", "　", "\U000323b0", "՘", "Ⅷ", "²"]  # two of these are letters of recent Unicode versions
    texts = ["", " ", "ab" * 20_000, "<|endoftext|><|endoftext|>"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(2_000)]
    return texts + ["".join(chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x110000)])) for _ in range(20)) for _ in range(1_000)]


def test_same_ids_and_texts_as_the_library(codec):
    library = Tokenizer.from_file(VOCABULARY)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


def test_half_characters_decode_like_the_library(codec):
    library, ids = Tokenizer.from_file(VOCABULARY), codec.encode("日本😀é").tolist()
    for cut in range(len(ids)):
        assert codec.decode(ids[cut:]) == library.decode(ids[cut:], skip_special_tokens=False)


def test_lowest_rank_merges_first_and_leftmost_on_ties():
    merges = {(1, 2): (1, 12), (2, 3): (0, 23), (1, 1): (2, 11), (11, 1): (3, 111)}
    assert merged([1, 2, 3], merges) == [1, 23]
    assert merged([1, 1, 1, 1, 1], merges) == [11, 111]
    assert merged([], merges) == []


def test_digests(spark, codec):
    texts = [None, "", "Hello, world", "Hello, world", "x" * 300_000]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("ids", F.lit("x"))
    library = Tokenizer.from_file(VOCABULARY)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i // 2, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert sorted(map(tuple, token_digests(docs, codec).collect())) == sorted(want)
    assert token_digests(docs.limit(0), codec).collect() == []


def test_all_documents_decode_to_themselves(spark):
    folder = os.path.join(data_root(), "sf0.01")
    own = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    assert set(document_tokens(spark, folder).select("doc_id", "decoded_sha256").collect()) == set(own.collect())


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        BytePairCodec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
