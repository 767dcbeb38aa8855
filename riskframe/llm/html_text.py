"""Main text of web pages.

The markup decides where it can: an article or main element is kept without
the menus, forms, adverts and comments inside it. Pages without such an element
leave blocks that may be content or boilerplate. For those, the token streams of
all pages of a host are read as one suffix array, in the order of the first
``REPEATED_WORDS`` words of each suffix: suffixes of different pages that meet in
this order share a long passage. Words covered by such a passage are
boilerplate and go, the runs between them stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.tables import read_table, written

REPEATED_WORDS = 8

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_DROPPED = frozenset("head title script style noscript template iframe object svg canvas nav aside footer form button "
                     "select textarea dialog menu".split())
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu "
                           "menubar toolbar".split())
#: Words in a class or id that mark what isn't part of an article.
_DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                           "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
                           "subscription signup sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs "
                           "footer comment comments disqus replies related recommended share sharing social widget "
                           "widgets pagination pager toolbar".split())
#: Classes such as ``no-sidebar`` or ``content-with-sidebar`` describe a layout, not a sidebar.
_LAYOUT = re.compile(r"\S*\b(?:no|has|with|without)[-_]\S*")
_MAIN = frozenset(["article", "main"])
_CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                              "header hr main nav ol p pre section table ul".split())


class _Blocks(HTMLParser):
    """Collects text blocks, each marked as inside or outside the main element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, dropped, main
        self.blocks: list[tuple[bool, str]] = []
        self.parts: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][2], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
        if tag in _VOID:
            return
        if tag in _CLOSES_PARAGRAPH:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == "p":
                    del self.open[place:]
                    break
                if self.open[place][0] not in _INLINE:
                    break
        _, dropped, main = self.open[-1]
        values = {name: value or "" for name, value in attrs}
        names = set(re.split("[^a-z]+", _LAYOUT.sub("", f"{values.get('class', '')} {values.get('id', '')}".lower())))
        if (tag in _DROPPED or (tag == "header" and not main) or values.get("role", "").lower() in _DROPPED_ROLES
                or "hidden" in values or (tag not in ("html", "body", *_MAIN) and names & _DROPPED_NAMES)
                or (tag == "article" and main and names & _DROPPED_NAMES)):
            dropped = True
        self.open.append((tag, dropped, main or (tag in _MAIN and not dropped)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "svg":  # only such foreign elements can close themselves
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def parse(html: str | None) -> dict:
    """``text`` of the main element or, where there is none, the ``open`` blocks left to judge."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    main = [text for inside, text in parser.blocks if inside]
    return {"text": " ".join(main), "open": [] if main else [text for _, text in parser.blocks]}


def _parsed(html: F.Column) -> F.Column:
    kind = pa.struct([("text", pa.string()), ("open", pa.list_(pa.string()))])

    @F.arrow_udf("text string, open array<string>")
    def parse_all(pages: pa.Array) -> pa.Array:
        return pa.array([parse(page.as_py()) for page in pages], kind)

    return parse_all(html)


def _passages(blocks: F.Column) -> F.Column:
    """Hash of the first words of each suffix of a page."""
    @F.arrow_udf("array<long>")
    def suffixes(pages: pa.Array) -> pa.Array:
        found = []
        for page in pages:
            text = " ".join(page.as_py()).encode()
            words = hashing.hash_words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))[0]
            rolling = np.zeros(max(0, len(words) - REPEATED_WORDS + 1), dtype=np.uint64)
            for place in range(REPEATED_WORDS):
                rolling = hashing.scramble(rolling + words[place:place + len(rolling)])
            found.append(rolling)
        return hashing.list_column(found)

    return suffixes(blocks)


def _unique_runs(blocks: F.Column, repeated: F.Column) -> F.Column:
    """The words of a page that no repeated passage covers."""
    @F.arrow_udf("string")
    def keep(pages: pa.Array, starts: pa.Array) -> pa.Array:
        texts = []
        for page, own in zip(pages, starts):
            words = [w for w in re.split("[\x20\x09-\x0d]+", " ".join(page.as_py())) if w]
            covered = np.zeros(len(words) + 1, dtype=int)
            for start in own.as_py() or []:
                covered[start] += 1
                covered[min(len(words), start + REPEATED_WORDS)] -= 1
            texts.append(" ".join(word for word, times in zip(words, np.cumsum(covered)) if not times))
        return pa.array(texts, pa.string())

    return keep(blocks, repeated)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``, one row per row.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. A null or empty
    page gives an empty text. Pages with the same content count as one page when
    repeated passages are sought. Other columns are ignored.
    """
    parsed = written(pages.select("page_id", "url", _parsed(F.col("html")).alias("page"),
                                  F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")).alias("host"))
                     .select("page_id", "url", "host", "page.*"), "parsed-pages")
    closed = parsed.where(F.size("open") == 0).select("page_id", "url", "text")
    left = parsed.where(F.size("open") > 0).withColumn("content", F.xxhash64("open"))
    contents = left.groupBy("host", "content").agg(F.first("open").alias("open"))
    around = Window.partitionBy("host", "passage")
    repeated = (contents.select("host", "content", F.posexplode(_passages(F.col("open"))).alias("start", "passage"))
                .withColumns({"low": F.min("content").over(around), "high": F.max("content").over(around)})
                .where("low <> high").groupBy("host", "content").agg(F.collect_list("start").alias("repeated")))
    judged = (contents.join(repeated, ["host", "content"], "left")
              .select("host", "content", _unique_runs(F.col("open"), F.col("repeated")).alias("text")))
    opened = left.drop("text").join(judged, ["host", "content"]).select("page_id", "url", "text")
    return closed.unionByName(opened).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_table(spark, data_dir, "pages"))
