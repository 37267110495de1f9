"""Language identification in two steps: the family first, then the language within it.

Texts are unit vectors of hashed byte trigrams. Linear support vector machines
tell the families apart; within the family predicted, one-versus-one machines
vote for the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import maybe_among
from marketlens.llm.toxicity import held_out

#: Labelled documents that the machines are fitted on in all; each language gets an equal share, MINIMUM at least.
TRAINING_ROWS = 2_000
MINIMUM = 20
FEATURES = 2_048
UNKNOWN = "und"

#: Families by language code; a code that isn't listed is its own family.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb".split(),
    "romance": "fr es it pt ca ro gl oc".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz ky".split(),
    "indic": "hi bn mr ne pa gu ur".split(),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def features(text: str) -> np.ndarray:
    """Unit vector of a text's byte trigrams, lower-cased, with all but letters as blanks."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    raw = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for start in range(0, len(raw) - 2, 1 << 18):
        part = _FOLD[raw[start : start + (1 << 18) + 2]]
        grams = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1]) * np.uint32(0x85EBCA6B) + part[2:]
        counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(21), minlength=FEATURES)
    # Square roots keep a few frequent trigrams from hiding the rest.
    vector = np.sqrt(counts, dtype=np.float32)
    return vector / max(float(np.sqrt((vector * vector).sum())), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss, by accelerated descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights = ahead = np.zeros(rows.shape[1])
    rate = 1 / (4 + penalty)  # rows have a squared length of 2
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        moved = ahead + rate * (2 * rows.T @ (share * sign * short) - penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class LanguageModel:
    """Family machines, and pairwise machines within each family."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        named = np.array(languages)
        family = np.array([_FAMILY.get(x, x) for x in languages])
        self.families = sorted(set(family))
        self.members = {f: sorted(set(named[family == f])) for f in self.families}
        self.first = np.array([fit_machine(rows, family == f) for f in self.families])
        self.pairs = {
            pair: fit_machine(rows[np.isin(named, pair)], named[np.isin(named, pair)] == pair[0])
            for f in self.families
            for pair in combinations(self.members[f], 2)
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not _LETTER.search(text) or not self.families:
            return UNKNOWN, 0.0
        row = np.append(features(text), 1)
        margins = self.first @ row
        chance = np.exp(3 * (margins - margins.max()))
        family, sure = self.families[int(margins.argmax())], float(chance.max() / chance.sum())
        votes = dict.fromkeys(self.members[family], 0.0)
        for (a, b), weights in self.pairs.items():
            if a in votes:
                for_a = 1 / (1 + np.exp(-3 * float(weights @ row)))
                votes[a] += for_a
                votes[b] += 1 - for_a
        best = max(votes, key=lambda x: (votes[x], x))
        return best, sure * (votes[best] / (len(votes) - 1) if len(votes) > 1 else 1.0)


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on documents with a language, at most ``rows`` in all, chosen per language by a hash of doc_id."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    many = max(1, known.agg(F.count_distinct("lang")).first()[0])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    chosen = known.select("doc_id", "lang", F.row_number().over(order).alias("rank"))
    chosen = chosen.where(F.col("rank") <= max(MINIMUM, rows // many)).select("doc_id", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "features"])

    texts = maybe_among(known.select("doc_id", "text"), "doc_id", chosen, "doc_id").join(chosen, "doc_id")
    sample = texts.select("lang", "text").mapInArrow(run, "lang string, features binary").collect()
    sample.sort()
    vectors = np.frombuffer(b"".join(bytes(r.features) for r in sample), np.float32).reshape(-1, FEATURES)
    return LanguageModel(vectors, [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    Texts that are null or hold no letter get ``und`` and 0. Repeated rows give
    repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
