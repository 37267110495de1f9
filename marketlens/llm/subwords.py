"""Byte-pair encoding of whole texts, and decoding back to the same text.

A text is split into words, and a word into bytes. A priority queue of merge ranks
then joins neighbouring symbols, which hang together in a doubly linked list; a queue
entry whose symbols have changed since is stale and gets skipped. Decoding concatenates
the vocabulary's strings.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: Words as byte-level vocabularies expect them, with a letter and a digit class to fill in.
WORDS = r" ?{letter}+| ?{digit}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{{L}}\p{{N}}{newer}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters alone, which the simpler pattern module splits faster.
ASCII_WORDS = r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
#: Encoded words that a task remembers, and the length of the longest; they only save time.
REMEMBERED_WORDS = 1_500_000
REMEMBERED_LENGTH = 64


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def newer_characters() -> str:
    """Letters and digits of a newer Unicode version than the vocabulary library's, which takes them for signs.

    Given as ranges for a pattern's character class.
    """
    unassigned = "".join(
        c for c in map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))) if unicodedata.category(c) == "Cn"
    )
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges: list[list[int]] = []
    for c in regex.findall(r"[\p{L}\p{N}]", unassigned):
        if len(split("." + c)) == 1:
            if ranges and ranges[-1][1] == ord(c) - 1:
                ranges[-1][1] += 1
            else:
                ranges.append([ord(c), ord(c)])
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges)


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Join neighbouring symbols, always the pair of lowest rank and of those the leftmost, until no pair has a rank.

    ``merges`` gives the rank of a pair and the symbol that it becomes.
    """
    symbols, end = [*symbols], len(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    # An entry is a rank with the place of its left symbol in the low 32 bits.
    queue = [merges[pair][0] << 32 | at for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        left = entry & 0xFFFFFFFF
        right = after[left]
        found = merges.get((symbols[left], symbols[right])) if right < end else None
        if found is None or found[0] != entry >> 32:
            continue  # stale
        symbols[left], symbols[right] = found[1], -1
        after[left] = right = after[right]
        if right < end:
            before[right] = left
            if (found := merges.get((symbols[left], symbols[right]))) is not None:
                heappush(queue, found[0] << 32 | left)
        right, left = left, before[left]
        if left >= 0 and (found := merges.get((symbols[left], symbols[right]))) is not None:
            heappush(queue, found[0] << 32 | left)
    return [s for s in symbols if s >= 0]


class WordMemory(dict):
    """Token ids of words as packed integers, worked out when a word is first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        found = array("i", self._encode(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class BytePairCodec:
    """Encodes and decodes with one byte-level vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        alphabet = byte_alphabet()
        self.strings = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.strings |= {i: token.encode() for token, i in special.items()}
        self.bytes = [0] * 256
        for character, byte in alphabet.items():
            self.bytes[byte] = vocabulary[character]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }
        self.special = special
        self.newer = newer_characters()
        self._compile()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a vocabulary file of the tokenizers library; its model must be byte-level BPE on the text as it is."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, splitter = config["model"], config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
            or config["normalizer"] or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
            or model.get("ignore_merges") or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], pairs, {t["content"]: t["id"] for t in added})

    def _compile(self) -> None:
        self._known = WordMemory(lambda word: merged([self.bytes[b] for b in word.encode()], self.merges))
        self._words = regex.compile(WORDS.format(letter=r"\p{L}", digit=r"\p{N}", newer=""))
        self._ascii = re.compile(ASCII_WORDS)
        # Most texts end at the first test, of a single range.
        self._late = re.compile(f"[{self.newer[:1]}-{chr(sys.maxunicode)}]") if self.newer else None
        self._newer = re.compile(f"[{self.newer}]") if self.newer else None
        self._marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._compile()

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii.findall(text)
        if not self.newer or not self._late.search(text) or not self._newer.search(text):
            return self._words.findall(text)
        older = {"letter": rf"(?:(?![{self.newer}])\p{{L}})", "digit": rf"(?:(?![{self.newer}])\p{{N}})"}
        signs = WORDS.replace(r"[^\s\p{{L}}\p{{N}}{newer}]", r"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])")
        return regex.findall(signs.format(newer=self.newer, **older), text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string in it becomes that token."""
        parts = self._marks.split(text) if self.special else [text]
        packed = [
            array("i", [self.special[part]]).tobytes() if i % 2 else b"".join(map(self._known.__getitem__, self._split(part)))
            for i, part in enumerate(parts)
        ]
        return np.frombuffer(b"".join(packed), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def token_functions(spark: SparkSession, codec: BytePairCodec):
    """Two column functions: texts to arrays of token ids, and such arrays back to texts. Nulls stay null."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = [None if t is None else shared.value.encode(t) for t in (x.as_py() for x in texts)]
        return pa.array(found, pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        # One row's ids at a time: as Python numbers they take many times their room.
        rows = (x.values.to_numpy().tolist() if x.is_valid else None for x in ids)
        return pa.array([None if row is None else shared.value.decode(row) for row in rows], pa.string())

    return encoded, decoded


def token_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts as
    empty and has no tokens. Repeated rows give repeated results. The ids are hashed as
    decimal numbers joined by commas.
    """
    encoded, decoded = token_functions(docs.sparkSession, codec)

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    tokens = docs.select("doc_id", encoded(F.coalesce("text", F.lit(""))).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", ",")).alias("ids_sha256"),
        digest(decoded("ids")).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents, encoded and decoded with a vocabulary file, by default the 50k one of TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), BytePairCodec.from_file(path))
