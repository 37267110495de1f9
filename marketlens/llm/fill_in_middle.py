"""Fill-in-the-middle training texts: a document is cut twice at line ends, and its middle moves to the end.

Where the cuts fall depends on how many lines a text has. A rolling hash splits texts into
chunks whose borders follow from the content alone, so passages that documents share give
equal chunks. Each task remembers a summary of every chunk it has seen (its line ends and
its length in code points), found by the chunk's full content. Adding up the summaries'
counts locates both cuts without reading shared passages again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the rolling hash of the last 32 bytes is below this: on average after 1,024 bytes.
BORDER = np.uint32(2**32 // 1024)
#: Bytes of chunks that a task remembers at once; they only save time.
REMEMBERED_BYTES = 64 << 20

_SPREAD = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the content-defined chunks of a text end; the last one ends with the text."""
    rolling = _SPREAD[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    ends = (np.flatnonzero(rolling < BORDER) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def summary(chunk: bytes) -> tuple[int, list[int], list[int]]:
    """Code points of a chunk, and behind each of its line breaks the bytes and code points so far."""
    raw = np.frombuffer(chunk, dtype=np.uint8)
    points = np.cumsum((raw & 0xC0) != 0x80)
    breaks = np.flatnonzero(raw == 10)
    return int(points[-1]), (breaks + 1).tolist(), points[breaks].tolist()


class LineIndex:
    """Finds lines in texts, with a memory of chunk summaries."""

    def __init__(self, remembered: int = REMEMBERED_BYTES):
        self.summaries: dict[bytes, tuple[int, list[int], list[int]]] = {}
        self.room = self.remembered = remembered

    def _summary(self, chunk: bytes) -> tuple[int, list[int], list[int]]:
        found = self.summaries.get(chunk)
        if found is None:
            found = summary(chunk)
            if len(chunk) > self.room:
                self.summaries.clear()
                self.room = self.remembered
            if len(chunk) <= self.room:
                self.summaries[chunk] = found
                self.room -= len(chunk)
        return found

    def cuts(self, data: bytes, choose) -> tuple[int, list[tuple[int, int]]]:
        """The number of lines, and for each line count in ``choose(lines)`` the bytes and code points up to there."""
        ends = chunk_ends(data) if data else []
        starts = [0, *ends[:-1]]
        parts = [self._summary(data[a:b]) for a, b in zip(starts, ends)]
        points = list(accumulate((p[0] for p in parts), initial=0))
        breaks = list(accumulate((len(p[1]) for p in parts), initial=0))
        lines = breaks[-1] + (not data.endswith(b"\n") if data else 0)

        def located(count: int) -> tuple[int, int]:
            if count == 0:
                return 0, 0
            if count > breaks[-1]:
                return len(data), points[-1]
            part = bisect_left(breaks, count) - 1
            at = count - breaks[part] - 1
            return starts[part] + parts[part][1][at], points[part] + parts[part][2][at]

        return lines, [located(count) for count in choose(lines)]


def rearranged(seed: int, rate: int, suffix_first: int):
    """A task that rearranges texts; the document's key and the seed decide on each."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def one(index: LineIndex, key: str, text: str) -> tuple:
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        first, second, use, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        data = text.encode("utf-8", "surrogatepass")
        lines, ((a, prefix), (b, both)) = index.cuts(data, lambda n: sorted((first % (n + 1), second % (n + 1))))
        if not data or use % 100 >= rate or any(m in data for m in marks):
            return lines, "plain", None, None, data
        parts = [marks[0], data[:a], marks[1], data[b:]]
        form = "spm" if order % 100 < suffix_first else "psm"
        if form == "spm":
            parts = parts[2:] + parts[:2]
        return lines, form, prefix, both - prefix, b"".join([*parts, marks[2], data[a:b]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex()
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = [one(index, key.as_py(), text.as_py()) for key, text in zip(batch.column(1), batch.column(2))]
            columns = [pa.array(values, t) for values, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            )

    return run


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange whole texts into prefix, suffix and middle, with a mark before each.

    ``docs`` has doc_id and text; other columns are ignored. ``rate`` percent of the
    texts are rearranged, ``suffix_first`` percent of those with the suffix in front. The
    seed and doc_id alone decide, so repeated rows give repeated results. A null text counts
    as empty, and a null doc_id as one without digits. Empty texts and those that hold one
    of the marks stay as they are.

    Returns doc_id, n (lines, a last one without line break included), form (plain, psm or
    spm), prefix_chars and middle_chars (code points, null if plain) and output.
    """
    keyed = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return keyed.mapInArrow(rearranged(seed, rate, suffix_first), schema)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text as it was, from a rearranged text and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the result and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
