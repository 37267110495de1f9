"""Toxicity scores from a weighted finite-state grammar over clauses.

The words that insult are learned from labelled documents; the grammar around
them is fixed. A clause's words become symbols (insult, threat, target,
negation, report), and small transducers rewrite them in turn: negation and
reported speech weaken an insult that follows them, a target strengthens it, and
a threat counts only when it has a target. The transducers are composed into one
table, so each clause is read once. A document's score combines its clauses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import maybe_among
from marketlens.llm.hashing import shingle_set

#: Labelled documents that the insult lexicon is learned from, and its largest size.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 2_000
#: Share of toxic documents among those with a term, at the lower end of its confidence interval.
PURITY = 0.7
STEMS = range(4, 9)
TOXIC_AT = 0.7
CLEAN = 0.02

#: Function words of the grammar in English, German, French and Spanish.
THREATS = frozenset("kill hurt destroy shoot stab strangle töten umbringen tuer frapper matar golpear".split())
TARGETS = frozenset("you your yourself u dich dir euch toi vous ti te usted ustedes".split())
NEGATIONS = frozenset("""
not no never cannot isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't couldn't shouldn't
nicht kein keine nie pas jamais nunca
""".split())
REPORTS = frozenset("said says called wrote quoted sagte schrieb dit écrit dijo escribió".split())

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_SYMBOLS = ("other", "insult", "weak", "threat", "target", "not", "report")

# A transducer maps (state, symbol) to (next state, symbol passed on, weight); other symbols pass unchanged.
# Negation reaches two words ahead, reported speech to the end of the clause.
NEGATION = {(s, "not"): (2, "other", 1.0) for s in (0, 1, 2)}
NEGATION |= {(s, x): (s - 1, x, 1.0) for s in (1, 2) for x in ("other", "target", "report")}
NEGATION |= {(s, "insult"): (0, "weak", 0.5) for s in (1, 2)} | {(s, "threat"): (0, "other", 1.0) for s in (1, 2)}
REPORTED = {(0, "report"): (1, "other", 1.0)}
REPORTED |= {(1, "insult"): (1, "weak", 0.6), (1, "weak"): (1, "weak", 0.6), (1, "threat"): (1, "other", 1.0)}
# States: nothing yet, a target, a threat that waits for its target.
AIMED = {(0, "target"): (1, "other", 1.0), (0, "threat"): (2, "other", 1.0), (1, "threat"): (1, "insult", 0.95)}
AIMED |= {(2, "target"): (1, "insult", 0.95), (1, "insult"): (1, "insult", 1.05), (2, "threat"): (2, "other", 1.0)}


def compose(first: dict, second: dict) -> dict:
    """One transducer that does what two do in turn; its states are pairs."""
    states = [{0} | {s for s, _ in t} | {to for to, _, _ in t.values()} for t in (first, second)]
    table = {}
    for a in states[0]:
        for b in states[1]:
            for symbol in _SYMBOLS:
                a_to, passed, w = first.get((a, symbol), (a, symbol, 1.0))
                b_to, out, v = second.get((b, passed), (b, passed, 1.0))
                table[(a, b), symbol] = ((a_to, b_to), out, w * v)
    # Number the states so that composed transducers compose again.
    number = {(0, 0): 0}
    for (state, _), (to, _, _) in table.items():
        number.setdefault(state, len(number))
        number.setdefault(to, len(number))
    return {(number[s], x): (number[to], out, w) for (s, x), (to, out, w) in table.items()}


GRAMMAR = compose(compose(NEGATION, REPORTED), AIMED)


def _lower_bound(hits: int, others: int) -> float:
    """Wilson's lower bound, at two standard errors, of the share of hits."""
    n = hits + others
    p = hits / n
    return (p + 2 / n - 2 * sqrt(p * (1 - p) / n + 1 / n**2)) / (1 + 4 / n)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word and word stem (marked *), by label, summed per batch."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            ["term", "clean", "toxic"],
        )


def _origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash of each text, which near copies mostly share."""
    for batch in batches:
        low = [int(found[0].astype(np.int64)) if len(found := shingle_set(t.as_py(), 5)) else None for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low, pa.int64())], ["text", "toxic", "origin"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Insulting words and stems (ending in *) with their weights, from labelled documents.

    ``labels`` has doc_id and toxic (0/1). At most ``rows`` labelled documents
    are read, chosen by a hash of doc_id. Null labels are skipped. Without
    labels the lexicon is empty.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    texts = maybe_among(docs.select("doc_id", "text"), "doc_id", chosen, "doc_id").join(chosen, "doc_id")
    counts = (
        texts.select("text", "toxic")
        .mapInArrow(_origins, "text string, toxic int, origin long")
        .dropDuplicates(["origin"])  # else every rare word of a much copied toxic text would look like an insult
        .select("text", "toxic")
        .mapInArrow(_term_counts, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 5 and clean <= toxic / 2")
        .orderBy(F.desc(F.col("toxic") - 2 * F.col("clean")), "term")
        .limit(LEXICON_SIZE)
    )
    found = [(_lower_bound(r.toxic, r.clean), r.term) for r in counts.collect()]
    lexicon: dict[str, float] = {}
    # Purest first, and whole words before stems; then nothing that overlaps an earlier choice.
    for weight, term in sorted(found, key=lambda x: (-x[0], x[1].endswith("*"), len(x[1]), x[1])):
        stem = term.rstrip("*")
        covered = any(stem[:n] + "*" in lexicon for n in STEMS)
        shorter = term.endswith("*") and any(other.startswith(stem) for other in lexicon)
        if weight >= PURITY and not covered and not shorter:
            lexicon[term] = weight
    return lexicon


class ClauseScorer:
    """Scores texts by the grammar; built once per task from the lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.anchors = ahocorasick.Automaton()
        for term in [*lexicon, *THREATS]:
            self.anchors.add_word(term.rstrip("*"), len(term.rstrip("*")))
        self.anchors.make_automaton()

    def weight(self, word: str) -> float:
        return max([self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in STEMS)])

    def clause(self, clause: str) -> float:
        """Chance that a lower-case clause is abusive."""
        clean, state = 1.0, 0
        for word in _WORD.findall(clause):
            weight = self.weight(word)
            symbol = (
                "insult" if weight
                else "threat" if word in THREATS
                else "target" if word in TARGETS
                else "not" if word in NEGATIONS
                else "report" if word in REPORTS
                else "other"
            )
            state, out, factor = GRAMMAR.get((state, symbol), (state, symbol, 1.0))
            if out in ("insult", "weak"):
                clean *= 1 - min(0.99, (weight or 1.0) * factor)
        return 1 - clean

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic; only clauses that hold a lexicon entry are read word by word."""
        text = (text or "").lower().replace("’", "'")
        clean, done = 1 - CLEAN, 0
        for last, size in self.anchors.iter(text):
            start = last - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            end = _CLAUSE_END.search(text, start)
            done = end.end() if end else len(text)
            clean *= 1 - self.clause(text[begin:done])
        return 1 - clean


def toxicity(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Score every text: the input's doc_id with score (0 to 1) and predicted (1 from TOXIC_AT).

    Whole texts are read. Null and empty texts get the lowest score. Repeated
    rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(lexicon)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= TOXIC_AT) for s in scores], pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def without_toxic(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under TOXIC_AT."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text.as_py()) < TOXIC_AT for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of documents that no model is fitted on, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by insults learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity(docs, learn_lexicon(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
