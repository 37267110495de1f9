"""Length-bucketed packing: bucket boundaries that minimise padding, then token-budget batches.

Texts longer than the model's window are cut into windows, so every length is at
most the window and the global histogram is small. Dynamic programming over the
histogram finds the boundaries with the least padding in total. Within a bucket
all sequences are padded to its boundary, and as many as the token budget takes
form a batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored

#: Tokens of the longest sequence, tokens of a batch with its padding, and number of buckets.
WINDOW = 2048
BUDGET = 65_536
BUCKETS = 16
#: Sequences that are numbered together; a bucket has as many such shares as its size asks for.
SHARE = 50_000


def bucket_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(n for n, count in histogram.items() if count), dtype=np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    seen = np.concatenate([[0], np.cumsum(counts)])
    # Padded tokens of the first j lengths with k buckets; the real tokens are the same for any choice.
    cost = np.full(len(lengths) + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        after, cut = cost.copy(), np.full(len(cost), -1)
        for j in range(1, len(cost)):
            total = cost[:j] + lengths[j - 1] * (seen[j] - seen[:j])
            best = int(total.argmin())
            if total[best] < after[j]:
                after[j], cut[j] = total[best], best
        cost = after
        cuts.append(cut)
    boundaries, j = [], len(lengths)
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            boundaries.append(int(lengths[j - 1]))
            j = int(cut[j])
    return boundaries[::-1]


def pack(
    sequences: DataFrame, window: int = WINDOW, budget: int = BUDGET, buckets: int = BUCKETS, share: int = SHARE
) -> DataFrame:
    """Assign every part of every document to a padded batch.

    ``sequences`` has doc_id and n_tokens; other columns are ignored. A document
    of more than ``window`` tokens gives several parts; one without tokens
    (null or 0) gives none, as there is nothing to train on. Repeated rows are
    packed as often as they occur.

    Returns doc_id, part (from 0), start and length in tokens, bucket (its
    padded length) and batch, a text that names the bucket, share and number of
    the batch. In a batch, rows times bucket never exceeds ``budget``, which
    must be at least ``window``.
    """
    if budget < window:
        raise ValueError(f"a batch of {budget} tokens can't hold a sequence of {window}")
    parts = (
        stored(sequences.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / window).cast("int"))))
        .withColumn("start", F.col("part").cast("long") * window)
        .withColumn("length", F.least(F.lit(window), F.col("n_tokens") - F.col("start")).cast("int"))
        .drop("n_tokens")
    )
    histogram = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    boundaries = bucket_boundaries(histogram, buckets)
    if not boundaries:
        boundaries = [window]
    bucket_of, shares = {}, dict.fromkeys(boundaries, 0)
    for length, count in histogram.items():
        bucket_of[length] = next(b for b in boundaries if b >= length)
        shares[bucket_of[length]] += count
    bucket, many = F.lit(boundaries[-1]), F.lit(1)
    for b in reversed(boundaries):
        bucket = F.when(F.col("length") <= b, b).otherwise(bucket)
        many = F.when(F.col("bucket") == b, -(-shares[b] // share) or 1).otherwise(many)
    place = Window.partitionBy("bucket", "share").orderBy("doc_id", "part")
    return (
        parts.withColumn("bucket", bucket)
        .withColumn("share", F.pmod(F.xxhash64("doc_id", "part"), many))
        .withColumn("number", F.floor((F.row_number().over(place) - 1) / F.floor(F.lit(budget) / F.col("bucket"))))
        .withColumn("batch", F.concat_ws("-", "bucket", "share", "number"))
        .select("doc_id", "part", "start", "length", "bucket", "batch")
    )


def with_word_counts(docs: DataFrame) -> DataFrame:
    """doc_id and n_tokens of texts, counted as runs without white space."""
    return docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).alias("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into padded batches."""
    return pack(with_word_counts(spark.read.parquet(f"{folder}/documents.parquet")))
