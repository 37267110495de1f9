"""Near copies among embeddings by product quantisation.

Unit vectors go into coarse inverted lists by their nearest centre, with a code
of their residual per subspace. A query reads every list that may hold a
partner. Table lookups give its distance to each code; what the code's own error
can't explain away is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import components, stored

#: Vectors that centres and codes are fitted on; every vector is indexed.
TRAINING_ROWS = 10_000
SUBSPACES = 8
CODES = 64
MOST_LISTS = 1_024
#: Rows of a list that one task compares with as many queries.
BLOCK = 2_000
#: A partner's pull toward another list, in standard deviations of a random direction, that probes allow for.
SAFETY = 5.0


def centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means from evenly spread rows."""
    found = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (rows @ found.T - 0.5 * (found * found).sum(1)).argmax(1)
        sizes = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


class Quantiser:
    """Coarse centres and a codebook for each subspace of the residuals."""

    def __init__(self, rows: np.ndarray, lists: int):
        self.width = rows.shape[1]
        self.centres = centres(rows, lists)
        rest = rows - self.centres[self.nearest(rows)]
        self.parts = np.array_split(np.arange(self.width), min(SUBSPACES, self.width))
        self.books = [centres(rest[:, part], CODES) for part in self.parts]

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.centres.T - 0.5 * (self.centres**2).sum(1)).argmax(1)

    def encode(self, rows: np.ndarray, home: np.ndarray) -> np.ndarray:
        rest = rows - self.centres[home]
        codes = [
            (rest[:, part] @ book.T - 0.5 * (book * book).sum(1)).argmax(1)
            for part, book in zip(self.parts, self.books, strict=True)
        ]
        return np.stack(codes, 1).astype(np.uint8)

    def decode(self, codes: np.ndarray, home) -> np.ndarray:
        return self.centres[home] + np.hstack([book[codes[:, k]] for k, book in enumerate(self.books)])

    def probes(self, rows: np.ndarray, home: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for each list that may be home to a vector within reach."""
        score = rows @ self.centres.T - 0.5 * (self.centres**2).sum(1)
        apart = np.sqrt(np.maximum(0, ((self.centres**2).sum(1)[:, None] + (self.centres**2).sum(1) - 2 * self.centres @ self.centres.T)))
        slack = reach * min(1.0, SAFETY / sqrt(self.width)) * apart[home]
        return np.nonzero(score >= score[np.arange(len(rows)), home][:, None] - slack - 1e-5)

    def distances(self, queries: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Squared distances of queries to coded vectors of one list, by table lookup."""
        rest = queries - self.centres[home]
        total = np.zeros((len(queries), len(codes)), dtype=np.float32)
        for k, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = ((rest[:, part, None] - book.T[None]) ** 2).sum(1)
            total += table[:, codes[:, k]]
        return total


def _unit(vectors: list, width: int) -> np.ndarray:
    """Unit rows in double precision, shorter vectors padded with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


_PLACED = "label {label}, list int, query boolean, id long, copies long, vector binary"


def _place(model: Quantiser, reach: float):
    """Arrow function from (label, id, copies, embedding) to the row in its list and its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                rows = _unit(batch.column(3).to_pylist(), model.width)
                home = model.nearest(rows)
                at, lists = model.probes(rows, home, reach)
                take = pa.array(np.concatenate([np.arange(len(rows)), at]))
                vectors = pa.array([row.tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(take),
                        pa.array(np.concatenate([home, lists]).astype(np.int32)),
                        pa.array(np.arange(len(take)) >= len(rows)),
                        batch.column(1).take(take),
                        batch.column(2).take(take),
                        vectors.take(take),
                    ],
                    ["label", "list", "query", "id", "copies", "vector"],
                )

    return run


def _compare(model: Quantiser, least: float, reach: float):
    """Arrow function of one block of a list and of its queries: (id, n, root) for each vector with a link."""

    def run(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        rows = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(-1, model.width)
        index, queries = np.flatnonzero(~query), np.flatnonzero(query)
        left, right = [], []
        if len(index) and len(queries):
            home = table["list"][0].as_py()
            codes = model.encode(rows[index], np.full(len(index), home))
            error = np.sqrt(((rows[index] - model.decode(codes, home)) ** 2).sum(1))
            for start in range(0, len(queries), 128):
                part = queries[start : start + 128]
                near = np.sqrt(model.distances(rows[part], codes, home)) <= reach + error + 1e-3
                for a, b in [np.nonzero(near)]:
                    a, b = part[a], index[b]
                    for at in range(0, len(a), 50_000):
                        x, y = a[at : at + 50_000], b[at : at + 50_000]
                        linked = (np.einsum("ij,ij->i", rows[x], rows[y]) >= least) & (ids[x] != ids[y])
                        left.append(x[linked])
                        right.append(y[linked])
        left, right = (np.concatenate(x) if x else np.empty(0, dtype=int) for x in (left, right))
        links = np.bincount(left, weights=copies[right], minlength=len(ids)).astype(np.int64)
        root = ids.copy()
        while len(left):  # the smallest id reachable inside the block
            before = root.copy()
            np.minimum.at(root, left, before[right])
            np.minimum.at(root, right, root[left])
            if (root == before).all():
                break
        met = np.unique(np.concatenate([left, right]))
        return pa.table({"id": ids[met], "n": links[met], "root": root[met]})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more; one row per input row.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. A row
    links with nothing if its label or vector is null, or its vector is zero or
    has null or non-finite components. Shorter vectors count as padded with
    zeros. Equal vectors are compared once.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable, itself included) and kept.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(
        vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
    )
    alone = F.col("vec_id")
    size = classes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    if not size.n:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.select("id", "embedding").orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).collect()
    model = Quantiser(_unit([r.embedding for r in sample], size.width), min(MOST_LISTS, ceil(sqrt(size.n))))
    reach = sqrt(max(0.0, 2 - 2 * least))

    kind = vectors.schema["label"].dataType.simpleString()
    rows = classes.select("label", "id", "copies", "embedding").mapInArrow(_place(model, reach), _PLACED.format(label=kind))
    rows = stored(rows)
    place = ["label", "list"]
    blocks = rows.groupBy(*place).agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK).cast("int").alias("indexed"), F.ceil(F.count_if("query") / BLOCK).cast("int").alias("asked")
    )
    # A row of a large list belongs to one block of its own side and meets every block of the other.
    own = F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("asked")).otherwise(F.col("indexed"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("indexed")).otherwise(F.col("asked")) - 1)
    dealt = (
        rows.join(blocks.where("indexed > 0 and asked > 0"), place)
        .select(*rows.columns, own.alias("own"), F.explode(others).alias("other"))
        .withColumn("i", F.when(F.col("query"), F.col("other")).otherwise(F.col("own")))
        .withColumn("q", F.when(F.col("query"), F.col("own")).otherwise(F.col("other")))
        .select(*rows.columns, "i", "q")
    )
    found = stored(dealt.groupBy(*place, "i", "q").applyInArrow(_compare(model, least, reach), "id long, n long, root long"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    group = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = classes.join(links, "id", "left").join(group, "id", "left").select(
        "label", "embedding", "copies", "n", F.coalesce("component", "id").alias("root")
    )
    return (
        vectors.join(known, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce(F.coalesce("n", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
