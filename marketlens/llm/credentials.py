"""Credentials in texts, told apart by how many owners share them.

Candidates are found by pattern. Their hashes are then counted over the whole
corpus by distinct repositories and owners: a value that several owners or many
repositories have is a copied example, one that stays where it is looks live. Everything is
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import stored

#: Kind, pattern, group that must be long enough, and its least length. Kinds are in reporting order.
PATTERNS = (
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Further kinds: private keys, tokens of known providers, JSON web tokens, and passwords in URLs.
MORE_PATTERNS = (
    (
        "private_key",
        r"-----BEGIN [A-Z0-9\x20]*PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9\x20]*PRIVATE KEY(?: BLOCK)?-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
        0,
        1,
    ),
    (
        "provider",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
        r"|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-[A-Za-z0-9_-]{32,}|AIza[A-Za-z0-9_-]{35}|ASIA[A-Z0-9]{16}|npm_[A-Za-z0-9]{36}"
        r"|pypi-[A-Za-z0-9_-]{50,}|hf_[A-Za-z0-9]{30,}|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,})",
        0,
        1,
    ),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 0, 1),
    ("url", r"://[^\s/:@]*:([^\s/@]+)@", 1, 1),
)
_SPANS = "array<struct<start:int,order:int,end:int,kind:string,hash:string>>"
#: Rough test that a text may hold a candidate; every text with one passes.
SUSPECT = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
SUSPECT = "|".join((SUSPECT, "-----BEGIN [A-Z0-9 ]*PRIVATE KEY", *(pattern for _, pattern, *_ in MORE_PATTERNS[1:])))
#: Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3
#: Repositories from which on it counts as one even if they are all of one owner.
EXAMPLE_REPOSITORIES = 20


def _found(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern as structs (start, order, end, kind, hash of the value), from 0, in code points.

    Splitting by the pattern gives the text between matches, so lengths give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(whole))
    rows = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    begin = F.struct(
        F.lit(0).cast("int").alias("at"),
        F.array().cast(_SPANS).alias("spans"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["whole"])
        place = start.alias("start"), F.lit(order).alias("order"), end.alias("end")
        span = F.struct(*place, F.lit(kind).alias("kind"), F.sha2(x["value"], 256).alias("hash"))
        more = F.when(F.char_length(x["value"]) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], more).alias("spans"))

    return F.aggregate(rows, begin, step, lambda s: s["spans"])


def with_candidates(docs: DataFrame) -> DataFrame:
    """The rows with _spans, the candidates of their whole texts, and _row, a number of their own.

    Once the result is stored, later steps refer to rows by number: ids may be null, or repeated with other texts.
    """
    text = F.col("text")
    spans = F.concat(*(_found(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate((*PATTERNS, *MORE_PATTERNS))))
    return docs.withColumns({"_spans": F.when(text.rlike(SUSPECT), spans), "_row": F.monotonically_increasing_id()})


def classified(found: DataFrame) -> DataFrame:
    """The spans of each row by start, told apart by ownership: _row and spans (start, order, end, kind, live).

    ``found`` has _row, _spans, owner and repository. ``live`` is true where
    fewer than EXAMPLE_OWNERS owners and EXAMPLE_REPOSITORIES repositories have the value. Null owners count as one.
    Owners are counted over distinct (value, owner, repository), summed where
    the rows are, so that a much copied example meets in no single task.
    """
    spans = found.select("_row", "owner", "repository", F.explode("_spans").alias("s")).select(
        "_row", "owner", "repository", "s.*"
    )
    held = spans.select("hash", F.coalesce("owner", F.lit("")).alias("owner"), "repository").distinct()
    spread = (
        held.groupBy("hash", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)
    span = F.struct("start", "order", "end", "kind", live.alias("live"), "repositories")
    return spans.join(spread, "hash").groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def report(docs: DataFrame) -> DataFrame:
    """Spans of every document, one row per input row, with their counts, digest and ownership classes.

    ``docs`` has doc_id, text, owner and repository, any of which may be null;
    other columns are ignored. Null and empty texts have no spans. Returns
    doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of these
    three kinds), spans of all kinds (kind:start:end, by start), n_live, n_example, and most_repositories that hold one of the values.
    """
    rows = stored(with_candidates(docs.select("doc_id", "text", "owner", "repository")).drop("text"))
    spans = F.coalesce("spans", F.array())

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter(spans, lambda x: x["order"] < len(PATTERNS))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(spans, lambda x: test(x))).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda x: x["kind"] == kind).alias(f"n_{kind}")

    return rows.select("doc_id", "_row").join(classified(rows), "_row", "left").select(
        "doc_id",
        *(of_kind(kind) for kind, *_ in PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"),
        count(lambda x: ~x["live"]).alias("n_example"),
        F.coalesce(F.array_max(F.col("spans.repositories")), F.lit(0)).alias("most_repositories"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """The same rows with live-looking values replaced by <secret> and copied examples by <example>.

    Overlapping spans give one mark. Texts without a candidate stay as they are.
    The columns owner and repository, which only serve the counts, go.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, x: Column) -> Column:
        gap = F.substr(F.col("text"), state["at"] + 1, x["start"] - state["at"])
        mark = F.when(x["live"], "<secret>").otherwise("<example>")
        out = F.when(x["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, mark))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate("_found", begin, step, lambda s: F.concat(s["out"], F.substr(F.col("text"), s["at"] + 1)))
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))
    columns = [c for c in docs.columns if c not in ("owner", "repository")]
    rows = stored(with_candidates(docs.where(suspect)))
    marked = rows.join(classified(rows).toDF("_row", "_found"), "_row", "left")
    marked = marked.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(clean))
    return docs.where(~suspect).select(*columns).union(marked.select(*columns))


def with_ownership(docs: DataFrame) -> DataFrame:
    """Documents of a crawl: a source owns its documents, each of which stands for a repository."""
    return docs.withColumns({"owner": F.col("source"), "repository": F.col("doc_id")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return report(with_ownership(spark.read.parquet(f"{folder}/documents.parquet")))
