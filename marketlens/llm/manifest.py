"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, in ascending order of their ids. Bitmaps of
the ids give every leaf its place: per group, one 64-bit word for each 64 ids that hold a
row, with directories of popcounts above the words. A leaf's rank is what the directories count
before its word and the bits before its own, so leaves are never sorted. Ranks are
the keys of slot arrays, which hold the leaves below one node four levels up. Each array
is reduced on its own, upwards to its node and later downwards to its leaves' proofs.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored

#: Children of a node, levels that a slot array covers, and with them the slots of an array.
FAN_OUT = 8
LEVELS = 4
SLOTS = FAN_OUT**LEVELS
#: Bits of an id below a bitmap word, and below each directory above it; what is left has at most 1,024 values.
WORD_BITS = 6
DIRECTORY_BITS = (22, 38, 54)


def digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of texts joined together."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value with its UTF-8 byte count before it, `-` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256
    )


def levels_above(leaves: int) -> int:
    """Levels between the leaves of a tree and its top; a lone leaf is its own top."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def reduce_slots(slots: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level above an array's slots, the slots themselves first."""
    rows = [slots]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest(*below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return rows


def siblings(rows: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """For each level up from a slot, the digests before and after it in its run."""
    found = []
    for row in rows[:-1]:
        start = slot - slot % FAN_OUT
        found.append(("".join(row[start:slot]), "".join(row[slot + 1 : start + FAN_OUT])))
        slot //= FAN_OUT
    return found


def id_ranks(ids: DataFrame) -> DataFrame:
    """Bitmaps over distinct (tree, id): tree, word, bits, before (ids in earlier words) and leaves (ids in the tree)."""
    bits = F.expr(f"bit_or(shiftleft(1L, cast(id & {2**WORD_BITS - 1} as int)))")
    words = stored(ids.groupBy("tree", F.shiftright("id", WORD_BITS).alias("word")).agg(bits.alias("bits")))
    counts = words.select("tree", "word", F.bit_count("bits").cast("long").alias("n"))
    names, below = ["word"], WORD_BITS
    for shift in DIRECTORY_BITS:
        counts = counts.withColumn(f"d{shift}", F.shiftright(names[-1], shift - below))
        names, below = [*names, f"d{shift}"], shift
    # Each directory counts within its parent alone, so no task sees more than 65,536 entries.
    before, offsets = F.lit(0), counts
    for i, name in enumerate(names):
        parents = ["tree", *names[i + 1 : i + 2]]
        sums = counts.groupBy(*dict.fromkeys([*parents, name])).agg(F.sum("n").alias("n"))
        earlier = Window.partitionBy(*parents).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select("tree", name, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"before_{name}"))
        offsets, before = offsets.join(sums, ["tree", name]), before + F.col(f"before_{name}")
    totals = counts.groupBy("tree").agg(F.sum("n").alias("leaves"))
    placed = offsets.select("tree", "word", before.alias("before")).join(totals, "tree")
    return words.join(placed, ["tree", "word"])


def _arrays(nodes: DataFrame, *payload: str) -> DataFrame:
    """Nodes (tree, leaves, rank, digest) as slot arrays: tree, leaves, block and up to SLOTS slots in any order."""
    slot = F.struct(F.pmod("rank", F.lit(SLOTS)).cast("int").alias("slot"), "digest", *payload)
    return nodes.groupBy("tree", "leaves", F.floor(F.col("rank") / SLOTS).alias("block")).agg(F.collect_list(slot).alias("slots"))


def _levels(leaves: int) -> int:
    return min(LEVELS, levels_above(leaves))


def _ordered(slots: list[dict]) -> list[dict]:
    out = [None] * len(slots)
    for s in slots:
        out[s["slot"]] = s
    return out


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node above each slot array."""
    for batch in batches:
        rows = zip(batch.column(1).to_pylist(), batch.column(3))
        tops = [reduce_slots([s["digest"] for s in _ordered(slots.as_py())], _levels(leaves))[-1][0] for leaves, slots in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], ["tree", "leaves", "rank", "digest"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot of an upper array, its siblings on every level up to the root."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for i in range(batch.num_rows):
            tree, leaves, block, slots, path = (c[i].as_py() for c in batch.columns)
            slots = _ordered(slots)
            rows = reduce_slots([s["digest"] for s in slots], _levels(leaves))
            paths = [[{"before": b, "after": a} for b, a in siblings(rows, k)] + path for k in range(len(slots))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tree] * len(slots), pa.int64()),
                    pa.array([block * SLOTS + k for k in range(len(slots))], pa.int64()),
                    pa.array(paths, kind),
                ],
                ["tree", "block", "path"],
            )


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf, the digest of its siblings and the root that a presented leaf leads to."""
    for batch in batches:
        for i in range(batch.num_rows):
            leaves, slots, path = (batch.column(c)[i].as_py() for c in (1, 3, 4))
            slots = _ordered(slots)
            rows = reduce_slots([s["digest"] for s in slots], _levels(leaves))
            upper = [(p["before"], p["after"]) for p in path]
            upper_text = "".join(b + a for b, a in upper)
            proofs, folded = [], []
            for k, s in enumerate(slots):
                own = siblings(rows, k)
                proofs.append(digest(*(b + a for b, a in own), upper_text))
                node = s["presented"]
                for b, a in own + upper:
                    node = digest(b, node, a)
                folded.append(node)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tree for tree in [batch.column(0)[i].as_py()] for _ in slots], pa.int64()),
                    pa.array([s["id"] for s in slots], pa.int64()),
                    pa.array([s["digest"] for s in slots], pa.string()),
                    pa.array([s["copies"] for s in slots], pa.int64()),
                    pa.array(proofs, pa.string()),
                    pa.array(folded, pa.string()),
                ],
                ["tree", "id", "leaf", "copies", "proof_sha256", "folded_root"],
            )


def _climb(arrays: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Slot arrays of every height, and the top node of each tree: tree, digest."""
    heights = [arrays]
    while True:
        tops = stored(heights[-1].mapInArrow(_tops, "tree long, leaves long, rank long, digest string"))
        if tops.where("rank > 0").isEmpty():
            return heights, tops.select("tree", "digest")
        above = tops.withColumn("leaves", F.ceil(F.col("leaves") / SLOTS))
        # A tree that has its top already waits as an array of one slot, on which no level is counted.
        heights.append(stored(_arrays(above)))


def manifest(rows: DataFrame) -> DataFrame:
    """Root, subroots and proofs of a dataset.

    ``rows`` has tree (the group's name, may be null), id (an integer), leaf (the row's digest)
    and presented (the digest of the copy to verify). Trees are ordered by name, null first,
    and their tops are the leaves of the tree that ends in the root.

    Rows that share tree and id are one leaf, of which the smallest digest stands in the
    manifest; ``copies`` counts them. A row without an id has no place in the tree and is
    left out; the caller can tell by the ids. Returns tree, id, leaf, copies, subroot, root,
    proof_sha256 (of the siblings from the leaf to the root), folded_root (where the presented
    digest leads with those siblings) and verified (whether that is the root).
    """
    leaves = stored(
        rows.where("id is not null")
        .groupBy("tree", F.col("id").cast("long").alias("id"))
        .agg(F.min(F.struct("leaf", "presented")).alias("first"), F.count("*").alias("copies"))
        .select(F.col("tree").alias("name"), "id", "first.*", "copies")
    )
    # One row for each group; a single task numbers them.
    trees = stored(
        leaves.select("name").distinct().select("name", (F.row_number().over(Window.orderBy("name")) - 1).cast("long").alias("tree"))
    )
    leaves = leaves.join(trees, leaves["name"].eqNullSafe(trees["name"])).drop("name")
    word = F.shiftright("id", WORD_BITS).alias("word")
    earlier = F.expr(f"bit_count(bits & ~shiftleft(-1L, cast(id & {2**WORD_BITS - 1} as int)))")
    ranked = leaves.select("*", word).join(id_ranks(leaves.select("tree", "id")), ["tree", "word"])
    ranked = ranked.withColumns({"rank": F.col("before") + earlier, "digest": F.col("leaf")})
    heights, subroots = _climb(stored(_arrays(ranked, "id", "presented", "copies")))

    # The tops of the groups' trees are the leaves of one more tree.
    many = subroots.count()
    crown = subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(many).cast("long").alias("leaves"), F.col("tree").alias("rank"), "digest")
    crown_heights, root = _climb(stored(_arrays(crown)))
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    schema = "tree long, block long, path array<struct<before: string, after: string>>"

    def descend(arrays: Sequence[DataFrame], paths: DataFrame) -> DataFrame:
        for upper in reversed(arrays):
            paths = stored(upper.join(paths, ["tree", "block"]).select(*upper.columns, "path").mapInArrow(_paths, schema))
        return paths

    start = root.select("tree", F.lit(0).cast("long").alias("block"), none.alias("path"))
    tops = descend(crown_heights, start).select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "path")
    paths = descend(heights[1:], tops)
    proofs = (
        heights[0].join(paths, ["tree", "block"]).select(*heights[0].columns, "path")
        .mapInArrow(_proofs, "tree long, id long, leaf string, copies long, proof_sha256 string, folded_root string")
    )
    top = F.lit(next((r["digest"] for r in root.collect()), None)).cast("string")
    ends = stored(trees.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"))
    return proofs.join(ends, "tree").select(
        F.col("name").alias("tree"), "id", "leaf", "copies", "subroot", top.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == top).alias("verified"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, one tree per language, and which altered copies it finds out.

    Where 3 divides the CRC-32 of a doc_id, the copy to verify has its text's A-Z lowered.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def row(text: Column) -> Column:
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), row(F.col("text")).alias("leaf"), F.when(altered, row(lowered)).alias("presented"))
    rows = rows.withColumn("presented", F.coalesce("presented", "leaf"))
    return manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "copies"
    )
