"""Main text of web pages by deducing each host's template.

The tokens of a page are its elements' places in the tree and its blocks of
text. Tokens on the same pages of a host form an equivalence class. Classes on
most pages that have slots, elements whose text differs from page to page, make
up the host's template with the texts in them; what stands in the slots is the
pages' own content, also where many pages are copies of one story. Slots
that menus, adverts and the like fill are told by their elements' names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import stored

#: A class is part of the template if it is on so many pages and on this share of the host's.
LEAST_PAGES = 5
SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd label mark q s small span strong sub sup time u var".split())
DROPPED = frozenset("""
head title script style noscript template nav footer aside form button select textarea iframe svg object canvas dialog menu
""".split())
#: Words of a class, id or role that name such parts.
BOILERPLATE = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr
header menu modal nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social
sponsor sponsored subscribe widget
""".split())
#: First and last words that turn such a name into one of something else: has-sidebar, no-comments, ad-free, share-price.
QUALIFIERS = frozenset("has no with without".split())
OTHER_THINGS = frozenset("free price prices".split())
ARTICLE = frozenset(("article", "main"))
#: Why an element's text is dropped. A form may enclose a whole page, so an article inside it is kept.
IN_FORM, IN_BOILERPLATE = 1, 2
#: Pages of one host are spread over so many keys to meet their template.
SPREAD = 32
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def boilerplate_names(names: str) -> set[str]:
    """The telling words of class names, ids and roles: each name's first or last word, unless it qualifies something else."""
    found = set()
    for words in map(_WORD.findall, names.split()):
        if words and words[0] not in QUALIFIERS and words[-1] not in OTHER_THINGS:
            # Page builders wrap every piece of content in an element called some-widget.
            found |= {words[0], *({words[-1]} - {"widget"})} & BOILERPLATE
    return found


class Blocks(HTMLParser):
    """Blocks of a page's text, each with its place in the tree, in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, int, bool]] = []  # tag, place, dropped, inside an article
        self.blocks: list[tuple[str, str, bool]] = []
        self.places: Counter = Counter()
        self.parts: list[str] = []
        self.feed(html or "")
        self.close()
        self.flush()

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text:
            _, place, _, article = self.stack[-1] if self.stack else ("", "", False, False)
            self.blocks.append((place, text, article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.flush()
            elif tag == "br":
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            self.close_implied(tag)
        _, above, dropped, article = self.stack[-1] if self.stack else ("", "", 0, False)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        article = article or tag in ARTICLE
        named = boilerplate_names(names) - ({"header"} if article else set())
        named = bool(named) and tag not in ("html", "body", *ARTICLE)
        if named or (tag in DROPPED and tag != "form") or (tag == "header" and not article):
            dropped = IN_BOILERPLATE
        elif tag == "form":
            dropped = dropped or IN_FORM
        elif tag in ARTICLE and dropped == IN_FORM:
            dropped = 0
        place = above if tag in INLINE else f"{above}/{tag}" + "".join(f".{x}" for x in sorted(set(_WORD.findall(names))))
        if tag not in INLINE and not dropped:
            self.places[place] += 1
        self.stack.append((tag, place, dropped, article))

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new item the item before it."""
        ends = {"p"} | ({tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else set())
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] in ends:
                del self.stack[k:]
                return
            if self.stack[k][0] not in INLINE:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                return
            if tag in INLINE and self.stack[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.parts.append(data)


def _token(place: str, text: str = "") -> int:
    """A token's 64-bit name."""
    return int.from_bytes(blake2b(f"{place}\0{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in each page, and the token of its place if it is a text."""
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = Blocks(html)
            rows = [(_token(place), None, n) for place, n in found.places.items()]
            texts = Counter((place, text) for place, text, article in found.blocks if not article)
            # Articles only show which elements are slots: one token for all text of an element.
            articles: dict[str, list[str]] = {}
            for place, text, article in found.blocks:
                if article:
                    articles.setdefault(place, []).append(text)
            texts.update((place, "\0".join(("", *parts))) for place, parts in articles.items())
            rows += [(_token(*key), _token(key[0]), n) for key, n in texts.items()]
            for token, place, n in rows:
                for column, value in zip(columns, (host, page, token, place, n), strict=True):
                    column.append(value)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "token", "place", "n"]
        )


def templates(pages: DataFrame) -> DataFrame:
    """The repeated texts of each host's template: (host, fixed), fixed being their tokens.

    ``pages`` has host, page_id and html. Occurrence vectors are compared by an
    order-free hash that partial aggregation builds, so no task holds a host.
    """
    tokens = pages.select("host", F.col("page_id").cast("long"), "html").mapInArrow(
        _tokens, "host string, page long, token long, place long, n long"
    )
    vectors = stored(
        tokens.groupBy("host", "token", "place").agg(
            F.count("*").alias("pages"), F.sum(F.xxhash64("page").cast("decimal(20,0)")).alias("vector")
        )
    )
    sizes = pages.groupBy("host").agg(F.count("*").alias("all"))
    large = vectors.join(sizes, "host").where((F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= SHARE * F.col("all")))
    elements = large.where("place is null").select("host", F.col("token").alias("place"), F.col("vector").alias("class"))
    # A class is a layout if one of its elements holds texts that are not on all of its pages. Copies of one page have none.
    held = vectors.where("place is not null").join(elements, ["host", "place"])
    layouts = held.where("vector <> class").select("host", F.col("class").alias("vector")).distinct()
    # A text belongs to a layout if it is on the same pages, and the element that it stands in is in the template too.
    texts = large.where("place is not null").join(elements.drop("class"), ["host", "place"])
    fixed = texts.join(layouts, ["host", "vector"], "left_semi")
    return fixed.groupBy("host").agg(F.collect_set("token").alias("fixed"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, fixed in zip(batch.column(2), batch.column(3), strict=True):
            known = set(fixed.as_py() or ())
            blocks = Blocks(html.as_py()).blocks
            texts.append(" ".join(t for place, t, article in blocks if article or not known or _token(place, t) not in known))
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"]
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, one row per input row.

    ``pages`` has page_id, url and html; other columns are ignored. White space
    inside a block becomes one space, and one space joins blocks. Null and empty
    pages have an empty text. Pages without a host share one template. Texts
    inside an article element are never taken for template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    kind = pages.schema["page_id"].dataType.simpleString()
    keys = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    return (
        pages.withColumn("_key", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
        .join(templates(pages).withColumn("_key", keys), ["host", "_key"], "left")
        .select("page_id", "url", "html", "fixed")
        .mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
    )


def crawled_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
