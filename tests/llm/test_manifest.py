"""The Merkle manifest against plain trees over sorted rows. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.manifest import manifest, row_digest

ROWS = "tree string, id long, leaf string, presented string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, i):
    for row in levels[:-1]:
        start = i - i % 8
        yield "".join(row[start:i]), "".join(row[i + 1 : start + 8])
        i //= 8


def plainly(rows):
    trees = {}
    for tree, i, leaf, presented in sorted(rows, key=lambda r: r[1]):
        trees.setdefault(tree, []).append((i, leaf, presented))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    levels = {n: grown([leaf for _, leaf, _ in trees[n]]) for n in names}
    crown = grown([levels[n][-1][0] for n in names])
    root = crown[-1][0]
    for k, name in enumerate(names):
        for at, (i, leaf, presented) in enumerate(trees[name]):
            steps = [*path(levels[name], at), *path(crown, k)]
            node = presented
            for before, after in steps:
                node = digest(before, node, after)
            yield name, i, leaf, levels[name][-1][0], root, digest(*(b + a for b, a in steps)), node, node == root


def rows_of(sizes):
    rng = random.Random(6)
    ids = {
        "dense": range(10_000),
        "sparse": [rng.randrange(-(2**62), 2**62) for _ in range(5_000)] + [-(2**63), 2**63 - 1, -1, 0, 63, 64],
    }
    out = []
    for number, (name, size, kind) in enumerate(sizes):
        for i in rng.sample(list(ids[kind]), size):
            leaf = digest(f"{number}:{i}")
            out.append((name, i, leaf, digest("altered") if rng.random() < 0.2 else leaf))
    return out


@pytest.mark.parametrize(
    "sizes",
    [
        [("a", 1, "dense")],
        [(None, 8, "dense"), ("", 9, "sparse"), ("Z", 64, "dense"), ("é", 65, "dense"), ("😀", 1, "sparse")],
        # More leaves than one slot array holds, beside a full array and small trees.
        [("a", 4_097, "dense"), ("b", 5_006, "sparse"), ("c", 4_096, "dense"), *((f"t{i}", 2, "sparse") for i in range(9))],
    ],
)
def test_same_as_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    found = manifest(spark.createDataFrame(rows, ROWS)).drop("copies").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plainly(rows), key=repr)


def test_repeated_and_missing_ids(spark):
    rows = [("a", 1, "x", "x"), ("a", 1, "x", "x"), ("a", 2, "z", "z"), ("a", 2, "y", "y"), ("b", 1, "x", "x"), ("b", None, "n", "n")]
    found = {(r.tree, r.id): r for r in manifest(spark.createDataFrame(rows, ROWS)).collect()}
    assert {k: (r.leaf, r.copies) for k, r in found.items()} == {("a", 1): ("x", 2), ("a", 2): ("y", 2), ("b", 1): ("x", 1)}
    assert all(r.verified for r in found.values())


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], ROWS)).collect() == []


def test_row_digest_marks_nulls_and_lengths(spark):
    rows = spark.createDataFrame([(12, None, "é:"), (1, "2", "")], "a long, b string, c string")
    found = [r[0] for r in rows.select(row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert found == [digest("2:12", "-", "3:é:"), digest("1:1", "1:2", "0:")]
