"""Conversations from reply trees: every root-to-leaf path, ranked and formatted for training.

Ancestors are found by iterative self-joins that double their reach, so a thread
of a thousand replies takes ten joins. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up control strings inside a text: a backslash goes before each | that follows <."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that escape() was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Each leaf's path: rows (tree, leaf, id, up), up being the steps from the leaf.

    ``messages`` has tree, id (unique in its tree) and parent. A message whose
    parent is null or missing is a root. Replies in a circle raise ValueError.
    """
    nodes = stored(messages.select("tree", "id", "parent"))
    known = nodes.select(F.col("tree").alias("t"), F.col("id").alias("p"))
    up = stored(
        nodes.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("p"))).select(
            "tree", "id", F.col("p").alias("to")
        )
    )
    parents = up.select(F.col("tree").alias("t"), F.col("to").alias("p")).distinct()
    leaves = nodes.join(parents, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("p")), "left_anti")
    jumps, most = [], nodes.count()
    while not up.isEmpty():
        if 2 ** len(jumps) > most:
            raise ValueError("some messages reply to each other in a circle")
        jumps.append(up)
        further = up.select(F.col("tree").alias("t"), F.col("id").alias("via"), F.col("to").alias("end"))
        up = stored(
            up.join(further, F.col("tree").eqNullSafe(F.col("t")) & (F.col("to") == F.col("via"))).select(
                "tree", "id", F.col("end").alias("to")
            )
        )
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    for k in range(len(jumps) - 1, -1, -1):
        jump = jumps[k].select(F.col("tree").alias("t"), F.col("id").alias("via"), "to")
        more = paths.join(jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("via")))
        paths = stored(paths.union(more.select("tree", "leaf", F.col("to").alias("id"), F.col("up") + 2**k)))
    return paths


def format_replies(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best branches of each reply tree, one row per branch.

    ``messages`` has tree, id, parent, role, text and score; other columns are
    ignored. Branches rank by their mean score (nulls as 0), then by leaf id;
    ``branches`` keeps so many per tree, None all. Null texts and roles are
    empty.

    Returns tree, leaf, rank, formatted (turns marked by control strings, with
    those inside texts escaped) and loss, the spans (start from 1, length, in
    code points) of the assistant's texts in it, without the marks.
    """
    body = messages.select(
        F.col("tree").alias("t"), F.col("id").alias("i"), "role", escape(F.col("text")).alias("body"), "score"
    )
    turns = root_to_leaf_paths(messages).join(
        body, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i"))
    )
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    piece = F.concat("head", "body", F.lit(END + "\n"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        turns.withColumn("head", head)
        .withColumn("piece", piece)
        .withColumn("at", F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head") + 1)
    )
    turn = F.struct(
        (-F.col("up")).alias("order"),
        "piece",
        (F.col("role") == "assistant").alias("learn"),
        F.struct(F.col("at").alias("start"), F.char_length("body").cast("long").alias("length")).alias("span"),
    )
    whole = turns.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0))).alias("score")
    )
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranked = whole.withColumn("rank", F.row_number().over(best))
    return (ranked if branches is None else ranked.where(F.col("rank") <= branches)).select(
        "tree",
        "leaf",
        "rank",
        F.array_join(F.transform("turns", lambda x: x["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["learn"]), lambda x: x["span"]).alias("loss"),
    )


def as_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees of one branch.

    Rows follow each other by turn, then role and text; repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text"
    ).select("tree", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted branches sees, as counts and digests of the unescaped texts."""
    turns = F.slice(F.split("formatted", r"<\|im_end\|>\n"), 1, F.col("n_turns").cast("int"))
    said = F.transform(turns, lambda x: F.concat(unescape(F.substr(x, F.lit(len(START) + 1))), F.lit("\n")))
    learnt = F.array_join(
        F.transform("loss", lambda x: unescape(F.substr(F.col("formatted"), x["start"].cast("int"), x["length"].cast("int")))), ""
    )
    return (
        formatted.withColumn("n_turns", F.size(F.split("formatted", r"<\|im_end\|>\n")).cast("long") - 1)
        .withColumn("learnt", learnt)
        .select(
            F.col("tree").alias("conv_id"),
            "n_turns",
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.char_length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
