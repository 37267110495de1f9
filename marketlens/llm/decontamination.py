"""Benchmark passages in training documents, also with other numbers, names or units.

Texts become templates: a number, a unit after a number, and a capitalised word
inside a sentence give a typed placeholder; every other word stays, in lower
case. Documents and benchmark items that share template windows are joined by
the windows' hashes. The values in their slots are then compared: a question
with new values replaces each old value by the same new one throughout. A
document may hold an item several times, each time with other values, so values
are compared within each occurrence. Windows of the plain words find exact copies
of any item, however short or full of numbers and names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import BITMAP_BITS, key_bitmap, stored
from marketlens.llm.hashing import span_hashes, spans, window_hashes

#: Words of a window; shorter items are one window, those under LEAST words are found as exact copies only.
WINDOW = 8
LEAST = 5
#: Shares of an item's windows that a document must hold, and of its slot values with one replacement.
COVERAGE = 0.5
CONSISTENCY = 0.8

UNITS = """
mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal ms s sec min h hr hrs day days week weeks month months year years
meter meters metre metres kilometer kilometers mile miles inch inches foot feet gram grams kilogram kilograms pound
pounds liter liters litre litres hour hours minute minutes second seconds percent dollar dollars euro euros usd eur
cent cents degree degrees
""".split()

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LETTER = _DIGIT.copy()
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_POINT = np.isin(np.arange(256), [44, 46])
_STOP = np.isin(np.arange(256), list(b".!?:;\n"))
#: Tells the windows of plain words from those of templates.
_PLAIN = np.uint64(0x5851F42D4C957F2D)
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _hash_words(words: list[str]) -> np.ndarray:
    return np.concatenate([span_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w.encode())])) for w in words])


_UNIT_HASHES = np.sort(_hash_words(UNITS))


def _inside(raw: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    inside = _LETTER[raw]
    if len(raw) > 2:  # 3.5 and 1,000 are one number
        inside[1:-1] |= _POINT[raw[1:-1]] & _DIGIT[raw[:-2]] & _DIGIT[raw[2:]]
    return inside


def plain_words(text: str | None, values: np.ndarray) -> np.ndarray:
    """Hashes of a text's words; characters of scripts without spaces, and typographic marks, stand alone.

    ``values`` are the hashes of the words between ASCII marks, which are right where there are no such characters.
    """
    if not text or text.isascii():
        return values
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    lead, pair = raw[:-1], raw[:-1].astype(np.int64) << 8 | raw[1:]
    alone = (lead >= 0xE3) & (lead <= 0xE9) | (lead >= 0xF0)  # Chinese, Japanese, pictographs
    # Latin-1 signs, Thai and Lao, Burmese, Khmer, punctuation, full-width forms
    for low, high in ((0xC2A0, 0xC2BF), (0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE280, 0xE281), (0xEFBC, 0xEFBE)):
        alone |= (pair >= low) & (pair <= high)
    at = np.flatnonzero(alone)
    if not len(at):
        return values
    after = at + np.where(raw[at] >= 0xF0, 4, np.where(raw[at] >= 0xE0, 3, 2))
    inside = _inside(raw)
    runs, stops = spans(inside)
    after = after[after < len(raw)]
    starts = np.unique(np.concatenate([runs, at, after[inside[after]]]))
    ends = np.minimum(np.append(starts[1:], len(raw)), stops[np.searchsorted(runs, starts, "right") - 1])
    return span_hashes(raw, starts, ends)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words, of their template form, and which of them are slots."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = spans(_inside(raw))
    values = span_hashes(raw, starts, ends)
    if not len(values):
        return values, values, np.empty(0, dtype=bool)
    first, second = raw[starts], raw[np.minimum(starts + 1, len(raw) - 1)]
    number = _DIGIT[first]
    upper = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    name = upper & ~opens
    unit = np.zeros(len(starts), dtype=bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(values[after], _UNIT_HASHES)
    return values, np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values))), number | name | unit


def _windows(sizes: dict[bool, list[int]] | None, bitmap: np.ndarray | None):
    """Arrow function from (id, text) to the text's windows, at most those that the bitmap lets through.

    ``sizes`` has those of template windows (False) and of windows of plain words (True). Without it, a text has
    windows of WINDOW words, or itself as one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values, forms, slot = template(text)
                words = plain_words(text, values)
                for plain, row in ((False, forms), (True, words)):
                    if len(row) < (1 if plain else LEAST):
                        continue
                    literal = None if plain else np.concatenate([[0], np.cumsum(~slot)])
                    for size in [min(WINDOW, len(row))] if sizes is None else sizes[plain]:
                        if size > len(row):
                            continue
                        found = window_hashes(row, size)
                        if plain:
                            found = found ^ _PLAIN
                            keep = np.ones(len(found), dtype=bool)
                        else:
                            keep = 2 * (literal[size:] - literal[:-size]) >= size  # mostly placeholders: says nothing
                        if bitmap is not None:
                            at = found >> np.uint64(64 - BITMAP_BITS)
                            keep &= (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
                        for k in np.flatnonzero(keep):
                            old = [] if plain else values[k : k + size][slot[k : k + size]].astype(np.int64).tolist()
                            rest = (id_, int(found[k].astype(np.int64)), old, int(k), len(row), plain, size)
                            for column, value in zip(columns, rest, strict=True):
                                column.append(value)
            kinds = [batch.schema.types[0], pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "hash", "slots", "place", "words", "plain", "size"],
            )

    return run


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items whose passage they hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Null and empty texts match nothing; repeated rows count once.
    Returns doc_id, item_id, coverage (share of the item's distinct template
    windows found) and consistency (1 when each slot value has one replacement),
    both of the occurrence that covers most. An exact copy of an item always
    counts, also of one of a single word.
    """

    def windows(df: DataFrame, key: str, sizes=None, bitmap=None) -> DataFrame:
        schema = f"id {df.schema[key].dataType.simpleString()}, hash long, slots array<long>, place long, words long, plain boolean, size long"
        return df.where(f"{key} is not null").select(key, "text").mapInArrow(_windows(sizes, bitmap), schema)

    first = F.min(F.struct("place", "slots", "words")).alias("first")
    items = stored(
        windows(benchmark, "item_id").groupBy(F.col("id").alias("item_id"), "plain", "size", "hash").agg(first)
    )
    sizes: dict[bool, list[int]] = {False: [], True: []}
    for row in items.select("plain", "size").distinct().collect():  # at most WINDOW rows of each kind
        sizes[row.plain].append(row.size)
    items = items.select("item_id", "plain", "hash", F.col("first.slots").alias("old"), F.col("first.place").alias("at"), "first.words")
    totals = items.groupBy("item_id", "plain").agg(F.count("*").alias("windows"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    for row in key_bitmap(items, F.col("hash")).collect():  # at most 2 ** 18 rows, whatever the benchmark's size
        bitmap[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF
    found = windows(docs, "doc_id", sizes, bitmap)
    found = found.select(F.col("id").alias("doc_id"), "hash", F.col("slots").alias("new"), "place")
    start = F.col("place") - F.col("at")
    # The whole document, the exact start, and stretches of an item's length in two overlapping rows: one of these
    # holds an occurrence with words added or left out, and none of the last three holds two occurrences.
    occurrences = F.array(
        F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("start")),
        F.struct(F.lit(1).alias("kind"), start.alias("start")),
        F.struct(F.lit(2).alias("kind"), F.floor(start / F.col("words")).alias("start")),
        F.struct(F.lit(3).alias("kind"), F.floor(start / F.col("words") + 0.5).alias("start")),
    )
    shared = stored(found.join(items, "hash").withColumn("occurrence", F.explode(occurrences)))
    key = ["doc_id", "item_id", "plain", "occurrence"]
    covered = shared.groupBy(*key).agg(F.count_distinct("hash").alias("found"))
    swaps = shared.select(*key, F.explode(F.arrays_zip("old", "new")).alias("swap"))
    kept = swaps.groupBy(*key).agg(
        (F.count_distinct("swap.old") / F.count_distinct("swap.old", "swap.new")).alias("consistency")
    )
    return (
        covered.join(totals, ["item_id", "plain"])
        .withColumn("coverage", F.col("found") / F.col("windows"))
        .where(F.col("coverage") >= F.when(F.col("plain"), 1.0).otherwise(COVERAGE))
        .join(kept, key, "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= CONSISTENCY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("coverage", "consistency")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document."""
    return leaks(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
