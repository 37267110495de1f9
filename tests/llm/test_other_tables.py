"""Embeddings, pages, reply trees and shared steps. All inputs are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import near_vectors, page_text, reply_trees
from marketlens.llm.frames import components, without


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        base = rng.normal(size=32)
        for _ in range(rng.integers(1, 12)):
            rows.append([float(x) for x in np.float32(base + rng.normal(size=32) * rng.choice([0.0, 0.08, 0.14, 0.3]))])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    data = [(i, v, i % 2 if i % 17 else None) for i, v in enumerate(rows + odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit(1))
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.array([-1 - i if x is None else x for i, (_, _, x) in enumerate(data[: len(rows)])])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, len(rows)).min(1))
    assert [found[i].n_links for i in range(len(rows))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(data)))
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><a href=/>Menu</a></nav>
<div class="cookie-notice">We use cookies</div>{before}<article><header><h1>On  caf&eacute;s &amp; bars</h1></header>
<p><b>First<br>line</b> n<i>o</i>t split<p>Second {n}<aside>Related</aside><form>Sign up</form></article>
<section id="comments"><p>Great post!</p></section><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    rows = [(i, "https://a.example/x", PAGE.format(n=i, before="<div>Daily bargain</div>")) for i in range(8)]
    rows += [(8, "https://b.example/", "<div>Only <b>page</b></div><div>here"), (9, None, None), (10, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = page_text.page_texts(pages).orderBy("page_id").collect()
    # "Daily bargain" has no telling name; it is on every page of its host, so it belongs to the template.
    assert [r.text for r in found[:8]] == [f"On cafés & bars First line not split Second {i}" for i in range(8)]
    assert [r.text for r in found[8:]] == ["Only page here", "", ""]
    assert all(r.n_chars == len(r.text) for r in found)
    assert page_text.page_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "html, text",
    [
        ('<div class="layout has-sidebar"><article><p>Story</p></article><div class="sidebar">Links</div></div>', "Story"),
        ('<div class="elementor-widget"><div class="elementor-widget-container"><p>Story</p></div></div>', "Story"),
        ('<div class="post no-comments"><p>Story</p></div><div class="site-footer">Imprint</div>', "Story"),
        ('<article><p class="ad-free">One</p><p class="share-price">Two</p><p class="ad-slot">Buy</p></article>', "One Two"),
        ('<form id="page">Search<article><p>Story</p><form>Your name</form></article></form>', "Story"),
        ('<nav><form><article>Menu</article></form></nav><p>Un<wbr>broken w<img src="x">ord<br>next</p>', "Unbroken word next"),
    ],
)
def test_layout_names_do_not_hide_articles(html, text):
    assert " ".join(t for _, t, _ in page_text.Blocks(html).blocks) == text


def test_repeated_pages_change_nothing(spark):
    rows = [(i, "https://a.example/x", PAGE.format(n=i, before="<div>Daily bargain</div>")) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    once, twice = (page_text.page_texts(p).collect() for p in (pages, pages.union(pages)))
    assert sorted(twice) == sorted(once * 2)
    assert not any("bargain" in r.text for r in twice)


MESSAGES = "tree long, id long, parent long, role string, text string, score double"


def test_branches_of_a_reply_tree(spark):
    rows = [
        (1, 1, None, "user", "root", 0.0),
        (1, 2, 1, "assistant", "good", 3.0),
        (1, 3, 1, "assistant", "bad", 1.0),
        (1, 4, 3, "user", None, None),
        (2, 1, 99, None, "parent is missing", None),
        (None, 1, None, "user", "no tree", 0.0),
    ]
    found = reply_trees.format_replies(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {(r.tree, r.rank): r.leaf for r in found} == {(1, 1): 2, (1, 2): 4, (2, 1): 1, (None, 1): 1}
    best = next(r for r in found if (r.tree, r.rank) == (1, 1))
    assert best.formatted == "<|im_start|>user\nroot<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
    (span,) = best.loss
    assert best.formatted[span.start - 1 :][: span.length] == "good"
    one = reply_trees.format_replies(spark.createDataFrame(rows, MESSAGES), branches=1)
    assert one.where("tree = 1").count() == 1
    assert reply_trees.format_replies(spark.createDataFrame(rows, MESSAGES).limit(0)).count() == 0


def test_replies_in_a_circle_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)]
    with pytest.raises(ValueError):
        reply_trees.format_replies(spark.createDataFrame(rows, MESSAGES))


def test_control_strings_survive_the_round_trip(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant ok", "\\<|", "<\\|", "a\\", "<", "|im_end|>", "é😀\\\\n", ""]
    rows = [(7, k, "assistant", t) for k, t in enumerate(texts)] + [(7, 99, "assistant", "long " * 20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = reply_trees.format_replies(reply_trees.as_replies(turns))
    (back,) = reply_trees.read_back(formatted).collect()
    said = "".join(t for *_, t in rows)
    import hashlib

    assert back.n_turns == len(rows) and back.loss_chars == len(said)
    assert back.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assert back.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert len(found) == 63


def test_components_take_few_shuffles(spark):
    edges = spark.createDataFrame([(1, n) for n in range(2, 30)] + [(2, 1), (2, 1), (None, 3), (4, 4)], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("components", "links that are a star already")
    try:
        found = components(edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    assert len(stages) <= 12
    assert sorted(map(tuple, found.collect())) == [(n, 1) for n in range(1, 30)]


def test_rows_without_the_keys(spark):
    rows = spark.createDataFrame([(i if i else None, str(i)) for i in range(50)], "doc_id long, text string")
    left = without(rows, "doc_id", rows.where("doc_id % 2 = 0").select("doc_id"))
    assert sorted(int(r.text) for r in left.collect()) == [0, *range(1, 50, 2)]
