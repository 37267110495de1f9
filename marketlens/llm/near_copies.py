"""Near copies of documents by a similarity join along chosen paths of minwise tokens.

Each document is a set of distinct word shingles. Texts with equal sets form a
class, and one representative per class goes on. In several independent trees a
representative walks down a path: at each node, the node itself picks one
coordinate of the minwise signature (now and then two, which keeps the expected
number of common paths of a just-similar pair from shrinking), and the value
there picks the child. Small nodes are compared exhaustively. In a large node
each member is first compared with the most central one, which joins most groups
at once. Members still outside the node's largest group are then compared with
all others, block by block; a node with very many of them branches further before
that. Such a comparison returns only links that join groups, never all pairs.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import components, maybe_among, stored, without
from marketlens.llm.hashing import mix, shingle_set

SIGNATURE = 128
#: Independent trees. At similarity 0.8 one tree joins a pair with probability 0.58, ten miss 2 pairs in 10,000.
TREES = 10
#: Coordinates that a path takes before its nodes are counted.
DEPTH = 4
#: Steps between later counts, and the depth from which on branching no longer parts what is left in a node.
STEPS = 4
DEEPEST = 16
#: Members that a node may have to be compared exhaustively at once, and members of a block of a larger node.
SMALL = 8
BLOCK = 1024
#: Signature values by which the most central member is chosen.
SKETCH = 32
#: Shingles on each side of a full comparison in one task (32 MB of hashes).
MOST_SHINGLES = 1 << 22
#: Standard errors below the threshold at which an estimated similarity still gets confirmed.
SLACK = 4

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """Upper halves of the minima of the shingles under SIGNATURE multiplicative orders."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[start : start + 2048, None] * _FACTORS).min(0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).tobytes()


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, signatures = [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), size)
                counts.append(len(found))
                first.append(int(found.sum(dtype=np.uint64).astype(np.int64)) if len(found) else None)
                second.append(int(np.bitwise_xor.reduce(mix(found)).astype(np.int64)) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "k1", "k2", "signature"],
            )

    return run


def _descend(nodes: np.ndarray, rows: np.ndarray, values: np.ndarray, steps: int):
    """Take some steps down from each node; rows index the signature values."""
    for _ in range(steps):
        pick = mix(nodes)
        again = (pick >> np.uint64(40)) % np.uint64(4) == 0
        nodes, rows = np.concatenate([nodes, nodes[again]]), np.concatenate([rows, rows[again]])
        pick = np.concatenate([pick, mix(pick[again])])
        nodes = mix(pick + values[rows, pick % np.uint64(SIGNATURE)])
    return nodes, rows


def _paths(steps: int, trees: int | None):
    """Arrow function from (id, signature[, node]) to (node, id), from the roots or from a given node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32)
                values = values.reshape(-1, SIGNATURE).astype(np.uint64)
                rows = np.arange(len(values))
                if trees is None:
                    at = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                else:
                    at = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), len(rows))
                    rows = np.tile(rows, trees)
                nodes, rows = _descend(at, rows, values, steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), batch.column(0).take(pa.array(rows))], ["node", "id"]
                )

    return run


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, SIGNATURE) for k in (3, 4)
        )
        share = (left == right).mean(1)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(share)], ["a", "b", "small", "share"])


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, left = [], None, None
            for a, one, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, left = a, shingle_set(one.as_py(), size)
                right = shingle_set(other.as_py(), size)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return run


def _central(table: pa.Table) -> pa.Table:
    """The member of a block whose sketch agrees most with the others'."""
    values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
    score = np.zeros(len(values), dtype=np.int64)
    for column in values.T:
        _, kind, counts = np.unique(column, return_inverse=True, return_counts=True)
        score += counts[kind]
    best = int(score.argmax())
    return table.slice(best, 1).select(["node", "id"]).append_column("score", pa.array([score[best] / len(values)]))


def _lots(least: float):
    """Arrow function from a block's members to those with a likely link to another group: (lot, id, component, asks).

    A lot is what one task later compares in full. It holds at most about 2 * MOST_SHINGLES, or two texts.
    """

    def run(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        ids, groups, weights, asks = (table[c].to_numpy() for c in ("id", "component", "n_shingles", "asks"))
        rows, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        left, right = np.zeros(len(rows), dtype=bool), np.zeros(len(others), dtype=bool)
        for start in range(0, len(rows), 32):
            part = rows[start : start + 32]
            hit = ((values[part, None] == values[others]).mean(2) >= least) & (groups[part, None] != groups[others])
            left[start : start + 32] = hit.any(1)
            right |= hit.any(0)
        rows, others = rows[left], others[right]
        row_lots, other_lots = (np.cumsum(weights[side]) // MOST_SHINGLES for side in (rows, others))
        lots, found = [np.empty(0, dtype=np.int64)], [rows[:0]]
        for i in np.unique(row_lots):
            for j in np.unique(other_lots):
                asking, asked = rows[row_lots == i], others[other_lots == j]
                # The same members meet in several trees; an equal name lets them be compared once.
                names = (mix(ids[side].astype(np.int64).view(np.uint64)).sum() for side in (asking, asked))
                name = mix(np.array([next(names)])) + next(names)
                members = np.concatenate([asking, asked[~np.isin(ids[asked], ids[asking])]])
                lots.append(np.repeat(name.view(np.int64), len(members)))
                found.append(members)
        chosen = table.select(["id", "component", "asks"]).take(pa.array(np.concatenate(found)))
        return chosen.add_column(0, "lot", pa.array(np.concatenate(lots)))

    return run


def _joins(size: int, percent: int):
    """Arrow function from a lot with its texts to links (a, b) that join all its groups with a link between them."""

    def run(table: pa.Table) -> pa.Table:
        sets = [shingle_set(text.as_py(), size) for text in table["text"]]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy().copy()
        inside = np.zeros(codes.max() + 1, dtype=np.int32)
        a, b = [ids[:0]], [ids[:0]]
        for row in np.flatnonzero(table["asks"].to_numpy()):
            own = codes[ends[row] - sizes[row] : ends[row]]
            inside[own] = 1
            both = np.add.reduceat(inside[codes], ends - sizes)
            inside[own] = 0
            linked = np.flatnonzero((100 * both >= percent * (sizes[row] + sizes - both)) & (groups != groups[row]))
            names, first = np.unique(groups[linked], return_index=True)
            a.append(np.repeat(ids[row], len(first)))
            b.append(ids[linked[first]])
            groups[np.isin(groups, names)] = groups[row]
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _groups(
    signatures: DataFrame,
    least: float,
    confirmed: Callable[[DataFrame], DataFrame],
    compared: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Groups of linked representatives: (id, component). ``signatures`` has id, n_shingles and signature.

    ``confirmed`` keeps the true ones of likely links (a, b); ``compared`` finds links between the groups of each lot.
    No step returns more than a few rows per member of a node, whatever the node's size.
    """
    kind = signatures.schema["id"].dataType.simpleString()
    paths = signatures.select("id", "signature")
    members, group, depth = paths.mapInArrow(_paths(DEPTH, TREES), f"node long, id {kind}"), None, DEPTH

    def between(links: DataFrame, group: DataFrame) -> DataFrame:
        """The links whose ends are still in different groups."""
        ends = links.join(group.toDF("a", "_a"), "a", "left").join(group.toDF("b", "_b"), "b", "left")
        return ends.where("coalesce(_a, a) <> coalesce(_b, b)").select(*links.columns)

    def joined(*links: DataFrame) -> DataFrame:
        """The groups after further links."""
        known = [] if group is None else [group.toDF("a", "b")]
        return components(reduce(DataFrame.union, [*known, *links]))

    while True:
        members = stored(members.distinct() if depth > DEPTH else members).repartition("node")
        sizes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(members.join(sizes, "node"))
        small, large = shared.where(F.col("n") <= SMALL), shared.where(F.col("n") > SMALL)
        other = small.select("node", F.col("id").alias("b"))
        pairs = small.select("node", F.col("id").alias("a")).join(other, "node").where("a < b").select("a", "b", F.lit(True).alias("small"))
        sketches = signatures.select("id", F.substring("signature", 1, 4 * SKETCH).alias("sketch"))
        central = (
            large.join(sketches, "id")
            .select("node", "id", "sketch", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).alias("block"))
            .groupBy("node", "block")
            .applyInArrow(_central, f"node long, id {kind}, score double")
            .groupBy("node")
            .agg(F.max_by("id", "score").alias("hub"))
        )
        star = large.join(central, "node").where("id <> hub").select("hub", "id", F.lit(False))
        likely = pairs.union(star).groupBy("a", "b").agg(F.max("small").alias("small"))
        likely = stored(
            (likely if group is None else between(likely, group))
            .join(paths.toDF("a", "left"), "a")
            .join(paths.toDF("b", "right"), "b")
            .select("a", "b", "small", "left", "right")
            .mapInArrow(_estimate, f"a {kind}, b {kind}, small boolean, share double")
            .where(F.col("share") >= least)
        )
        # The likeliest link of each document first; of the others, only those that still join two groups matter.
        group = joined(confirmed(likely.groupBy("b").agg(F.max_by("a", "share").alias("a"))))
        rest = stored(between(likely.where("small").select("a", "b"), group))
        further = [] if rest.isEmpty() else [confirmed(rest)]

        # A node whose members are all in one group has nothing left to join. Links
        # between groups have an end outside the largest one: those members ask, all answer.
        placed = large.join(group, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
        main = (
            placed.groupBy("node", "component").count().groupBy("node")
            .agg(F.max_by("component", "count").alias("main"), F.sum("count").alias("n"), F.max("count").alias("most"))
            .where("n > most")
            .select("node", "main", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("parts"))
        )
        mixed = stored(placed.join(main, "node"))
        ready = mixed if depth >= DEEPEST else mixed.where("parts = 1")
        number = F.xxhash64("id")
        asking = ready.where("component <> main").select(
            "node", "id", "component", F.lit(True).alias("asks"),
            F.pmod(number, "parts").alias("part"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        )
        answering = ready.select(
            "node", "id", "component", F.lit(False),
            F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.pmod(number, "blocks"),
        )
        lots = stored(
            asking.union(answering).join(signatures, "id").groupBy("node", "part", "block")
            .applyInArrow(_lots(least), f"lot long, id {kind}, component {kind}, asks boolean")
            .dropDuplicates(["lot", "id"])
        )
        if not lots.isEmpty():
            further.append(compared(lots))
        if further:
            group = joined(*further)
        left = mixed.where("parts > 1")
        if depth >= DEEPEST or left.isEmpty():
            return group
        members = (
            left.select("id", "node")
            .join(paths, "id")
            .select("id", "signature", "node")
            .mapInArrow(_paths(STEPS, None), f"node long, id {kind}")
        )
        depth += STEPS


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap: one row per input row.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Two documents are linked when 100 * |intersection| >= percent *
    |union| of their sets of distinct ``size``-word shingles, words being runs
    without white space with A-Z lowered. A text with fewer words has its whole
    word sequence as its one shingle. Null, empty and blank texts have an empty
    set and link with nothing. Repeated rows give repeated result rows.

    Returns doc_id, n_shingles (set size), component_id (smallest doc_id
    reachable by links, itself included) and kept (doc_id = component_id).
    """
    docs = docs.select("doc_id", "text")
    sets = stored(
        docs.mapInArrow(
            _sets(size),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, k1 long, k2 long, "
            "signature binary",
        )
    )
    key = ["n_shingles", "k1", "k2"]
    grouped = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
    classes = stored(grouped.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")))

    threshold = percent / 100
    least = threshold - SLACK * (threshold * (1 - threshold) / SIGNATURE) ** 0.5

    kind = docs.schema["doc_id"].dataType.simpleString()

    def texts_of(ids: DataFrame) -> DataFrame:
        return maybe_among(docs, "doc_id", ids, "id").dropDuplicates(["doc_id"])

    def confirmed(links: DataFrame) -> DataFrame:
        links = stored(links.select("a", "b"))
        texts = texts_of(links.select(F.explode(F.array("a", "b")).alias("id")))
        return stored(
            links.join(texts.toDF("a", "left"), "a")
            .join(texts.toDF("b", "right"), "b")
            .select("a", "b", "left", "right")
            .mapInArrow(_confirm(size, percent), f"a {kind}, b {kind}")
        )

    def compared(lots: DataFrame) -> DataFrame:
        whole = lots.join(texts_of(lots.select("id")).toDF("id", "text"), "id")
        return stored(whole.groupBy("lot").applyInArrow(_joins(size, percent), f"a {kind}, b {kind}"))

    group = _groups(classes.select("id", "n_shingles", "signature"), least, confirmed, compared)
    return (
        sets.drop("signature")
        .join(classes.drop("signature"), key, "left")
        .join(group, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies: the rows of ``docs`` with the group's smallest doc_id.

    Of repeated rows of one doc_id one stays. Documents without words are copies of nothing.
    """
    found = stored(near_copies(docs, size, percent))
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped = found.where("not kept").select("doc_id")
    whole = without(docs, "doc_id", dropped.union(repeated))
    again = maybe_among(docs, "doc_id", repeated, "doc_id").join(repeated, "doc_id", "left_semi")
    return whole.union(without(again, "doc_id", dropped).dropDuplicates(["doc_id"]).select(*docs.columns))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by four-word shingles."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
