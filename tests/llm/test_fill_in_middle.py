"""Rearranged texts against a plain version that reads every text anew. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from marketlens.llm.fill_in_middle import LineIndex, chunk_ends, fill_in_middle, restored


def plainly(key, text, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def varied_texts():
    rng = random.Random(3)
    lines = ["\n", "a\n", "é" * 700 + "\n", "x <P\n", "S> y\n", "日本語\r\n", "😀" * 40, "word " * 300 + "\n", " ", "<", "M>"]
    texts = [None, "", "\n", "\n\n", "one line", "<P>", "ends with <", "<M\n>", "z" * 3_000_000, "line\n" * 400_000]
    return texts + ["".join(rng.choices(lines, k=rng.randrange(1, 60))) for _ in range(300)]


def test_same_as_reading_every_text_anew(spark):
    texts = [*enumerate(varied_texts()), (None, "a\nb\nc"), (12, "repeated\nid"), (12, "repeated\nid")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"n": F.lit("x"), "key": F.lit(1)})
    for rate, suffix_first in ((100, 50), (40, 10)):
        found = fill_in_middle(docs, rate=rate, suffix_first=suffix_first).withColumn("back", restored("output", "form"))
        got = sorted((tuple(r) for r in found.collect()), key=repr)
        assert got == sorted(((k, *plainly(k, t, rate, suffix_first), t or "") for k, t in texts), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shared_passages_give_shared_chunks():
    rng = random.Random(4)
    passage = bytes(rng.choices(b"abcdefgh \n", k=50_000))
    index = LineIndex()
    for start in (b"", b"another start ", b"a third one\n"):
        data = start + passage
        lines, _ = index.cuts(data, lambda n: [])
        assert lines == data.count(b"\n") + (not data.endswith(b"\n"))
    assert len(index.summaries) < len(chunk_ends(passage)) + 6


def test_results_do_not_depend_on_memory():
    texts = [(t or "").encode() for t in varied_texts()[10:]]
    small, large = LineIndex(remembered=3_000), LineIndex()
    for data in texts:
        assert small.cuts(data, range) == large.cuts(data, range)
        assert sum(map(len, small.summaries)) <= 3_000
