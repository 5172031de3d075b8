"""Main text of web pages by a site style tree.

Pages of one site share templates.  Merging the element trees of all pages of a
host, style by style, shows which branches repeat: a menu or notice has the
same look and the same words on page after page, an article has not.  For each
style (the path of tags and classes from the root) the entropy of what pages
show there, both of its look and of its words, measures its importance; pages
lose their unimportant branches.  A story under several addresses repeats too, so
its copies count as one page.

Names are evidence beside the tree.  Branches named as comments, adverts or notices
are left out, however long, unless nothing else on the page can be its article.  So
are small branches named as forms, sidebars and the like.  But a wrapper can have
such a name too, so one that holds most of the page, or a marked article, is left to
the tree.  Where a page marks its article, that
only raises the importance of what is in it: a story may stand beside a marked
teaser, and a notice inside the marked part.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.joins import join_measured
from starloom.llm.url_filters import url_host_path

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is not part of the page's own, or labels a control.
NEVER_CONTENT = set("audio button canvas datalist head iframe input map noframes noscript object script "
                    "select style svg template textarea title video".split())
#: Elements that HTML defines as standing beside the content.
BESIDE = set("aside dialog footer menu nav".split())
CONTENT = {"article", "main"}
#: How much more important a style is inside these.
CONTENT_WEIGHT = 2.0
#: A style must show on so many different pages before it can be unimportant.
LEAST_PAGES = 3
#: Blocks below this length may differ between copies of a page: dates, authors, counters.
SHORT = 60
#: Tags, and words in a class, id or role, that suggest a branch without content.
NOISE_WORDS = set("banner breadcrumb breadcrumbs footer form masthead menu modal nav navbar navigation "
                  "newsletter pagination pager popup recommended related share sharing sidebar skip "
                  "social subscribe toolbar widget".split())
#: Words that name what a branch says, not where it stands: comments, adverts and notices.
ASIDE_WORDS = set("ad ads advert advertisement advertising adverts alert comment comments consent cookie "
                  "cookies disclaimer disqus notice promo promoted promotion replies respond sponsor "
                  "sponsored".split())
#: Beside a marked article, a branch with a name of noise is large from so many characters on.
LARGE = 200
#: A start tag ends an open element of these kinds, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
        "option": ({"option"}, {"select"})}


class _Named:
    """A branch whose name suggests that it has no content."""

    def __init__(self, beside: bool, named_aside: bool):
        self.beside = beside
        self.named_aside = named_aside
        self.holds_content = False
        self.size = 0


class _Open(NamedTuple):
    tag: str
    style: str
    hidden: bool
    marked: bool                        # in an article or main element
    named: tuple[_Named, ...]           # the branches with a name of noise that hold it


class Block(NamedTuple):
    styles: tuple[str, ...]             # of the elements that hold it, from the root
    noise: bool                         # by the names of these
    text: str


class _Page(HTMLParser):
    """Collects the blocks of text, each with the innermost element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[tuple[tuple[str, ...], _Open, str]] = []
        self.words: list[str] = []
        self.article_seen = False

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        top = self.open[-1] if self.open else _Open("", "", False, False, ())
        if text and not top.hidden:
            self.blocks.append((tuple(x.style for x in self.open if x.tag not in INLINE), top, text))

    def close_to(self, kinds: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in within:
                return
            if self.open[k].tag in kinds:
                del self.open[k:]
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.words.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, {"td", "th", "button", "object", "article", "section", "div"})
            if tag in ENDS:
                self.close_to(*ENDS[tag])
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        _, _, hidden, marked, named = self.open[-1] if self.open else _Open("", "", False, False, ())
        # "has-sidebar" names what an element holds, not what it is.
        names = re.sub(r"\b(has|no|with|without)-\w+", "", re.sub(r"([a-z])([A-Z])", r"\1 \2", names))
        words = {tag, *re.split(r"[^a-z]+", names.lower())}
        # An article in another one, or beside the content, is a comment or a teaser; and so may be
        # those after the first.
        if tag == "main" or tag == "article" and not any(x.tag == "article" or x.tag in BESIDE
                                                         for x in self.open):
            for branch in named:
                branch.holds_content |= tag == "main" or not self.article_seen
            self.article_seen = True
        elif tag not in ("html", "body") and (tag in BESIDE or words & (NOISE_WORDS | ASIDE_WORDS)
                                              or "header" in words and not marked):
            named = (*named, _Named(tag in BESIDE, bool(words & ASIDE_WORDS)))
        style = tag + "".join(f".{v}" for k, v in attrs if k == "class" and v)
        self.open.append(_Open(tag, style, hidden or tag in NEVER_CONTENT, marked or tag in CONTENT, named))

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def handle_data(self, data):
        self.words.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, without menus, footers and the like that mark no article.

    A branch with a name of noise is none if it holds a marked article, or over
    half of the text that is not beside the content.  If the page marks an
    article elsewhere, the branch also needs ``LARGE`` characters for that.
    Comments, adverts and notices need more than size: nothing outside such
    branches may be marked as an article or be as long as a sentence.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    total, least = 0, 0
    is_beside = lambda top: any(branch.beside and not branch.holds_content for branch in top.named)
    for _, top, text in page.blocks:
        if not is_beside(top):
            total += len(text)
            least = LARGE if top.marked else least
        for branch in top.named:
            branch.size += len(text)
    has_article = any((top.marked or len(text) >= SHORT) and all(branch.holds_content for branch in top.named)
                      for _, top, text in page.blocks)

    def is_noise(branch: _Named) -> bool:
        return not branch.holds_content and (branch.beside or branch.named_aside and has_article
                                             or branch.size < least or 2 * branch.size <= total)

    return [Block(styles, any(map(is_noise, top.named)), text) for styles, top, text in page.blocks
            if top.marked or not is_beside(top)]


def style_key(styles: tuple[str, ...]) -> int:
    return int(np.array(xxhash.xxh64_intdigest("/".join(styles)), np.uint64).view(np.int64))


def telling_texts(texts: list[str]) -> list[str]:
    """The blocks by which a page is known: copies of it agree in these.

    Blocks that are short, also beside the longest one, are left out, unless
    they make up over a third of the page.
    """
    short = min(SHORT, max(map(len, texts), default=0) / 2)
    long = [t for t in texts if len(t) >= short]
    return long if 3 * sum(map(len, long)) >= 2 * sum(map(len, texts)) else texts


def page_styles(html: str | None) -> list[tuple[int, bool, int, int, int]]:
    """What a page adds to its site's tree: for each style its key, whether an article or main
    element holds it, its look and words as hashes, and the hash by which the page is known."""
    looks: dict[tuple[str, ...], list[str]] = {}
    words: dict[tuple[str, ...], list[str]] = {}
    blocks = [b for b in page_blocks(html) if not b.noise]
    page = style_key(tuple(telling_texts([b.text for b in blocks])))
    for styles, _, text in blocks:
        text = xxhash.xxh64_hexdigest(text)
        for depth in range(1, len(styles) + 1):
            at = styles[:depth]
            looks.setdefault(at, []).append(styles[depth] if depth < len(styles) else "#text")
            words.setdefault(at, []).append(text)
    return [(style_key(at), any(style.split(".", 1)[0] in CONTENT for style in at),
             style_key(tuple(looks[at])), style_key(tuple(words[at])), page) for at in looks]


def unimportant_styles(pages: DataFrame, least: float) -> DataFrame:
    """(host, styles): the styles of each host whose importance is below ``least``.

    The importance of a style seen on m pages is the entropy of its looks or of
    its words over these pages, whichever is larger, divided by log m: 0 if all
    are alike, 1 if no two are.  Copies of a page that show the same there count
    once, and a style on fewer than ``LEAST_PAGES`` pages is never unimportant.
    Inside an article or main element, importance counts ``CONTENT_WEIGHT`` times.
    Equal values are counted before anything is gathered for a host, so a host
    with a third of all pages is no burden to one task.
    """
    def styles(batches):
        for batch in batches:
            found = [(host, *style) for host, html in zip(*(c.to_pylist() for c in batch.columns))
                     for style in page_styles(html)]
            columns = list(zip(*found)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)],
                                             schema=schema)

    schema = pa.schema([("host", pa.string()), ("style", pa.int64()), ("marked", pa.bool_()),
                        ("look", pa.int64()), ("words", pa.int64()), ("page", pa.int64())])
    seen = pages.select("host", "html").mapInArrow(
        styles, "host string, style long, marked boolean, look long, words long, page long")
    style, n = ["host", "style", "marked"], F.col("n")
    # Looks and words are measured in one pass, told apart by ``of``.
    values = F.explode(F.array(F.struct(F.lit(0).alias("of"), F.col("look").alias("value")),
                               F.struct(F.lit(1).alias("of"), F.col("words").alias("value"))))
    entropy = 1 - F.col("s") / (F.col("m") * F.log("m"))
    return (seen.distinct().select(*style, values.alias("v")).groupBy(*style, "v.of", "v.value")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*style, "of").agg(F.sum("n").alias("m"), F.sum(n * F.log(n)).alias("s"))
            .filter(F.col("m") >= LEAST_PAGES)
            .groupBy(*style).agg(F.max(entropy).alias("importance"))
            .filter(F.col("importance") * F.when(F.col("marked"), CONTENT_WEIGHT).otherwise(1.0) < least)
            .groupBy("host").agg(F.collect_set("style").alias("styles")))


def main_text(html: str | None, dropped: set[int]) -> str:
    """All blocks of the page but those that names or ``dropped`` styles rule out.

    If that leaves nothing, the names alone decide, and if they leave nothing
    either, the page keeps all its blocks.
    """
    blocks = page_blocks(html)
    named_well = [b for b in blocks if not b.noise]
    chosen = [b for b in named_well if not dropped or not any(style_key(b.styles[:d]) in dropped
                                                              for d in range(1, len(b.styles) + 1))]
    return "\n".join(b.text for b in chosen or named_well or blocks)


def extract_main_text(pages: DataFrame, least: float = 0.2, url: str = "url",
                      html: str = "html") -> DataFrame:
    """Add ``text``, the main text, to every row of ``pages``; an input column ``text`` is replaced.

    Null and empty pages have an empty text.  White space in a block becomes
    one space, and blocks are joined by line feeds.  Pages without a host form
    one site.
    """
    host, _ = url_host_path(F.col(f"`{url}`"))
    rest = [F.col(f"`{c}`") for c in pages.columns if c != "text"]
    rows = pages.select(F.struct(*rest).alias("page"), host.alias("host"),
                        F.col(f"`{html}`").alias("html"))

    @F.pandas_udf("string")
    def text(html: pd.Series, styles: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if s is None else set(s)) for h, s in zip(html, styles)],
                         dtype=object)

    return (join_measured(rows, unimportant_styles(rows, least), ["host"], values=F.size("styles"))
            .select("page.*", text("html", "styles").alias("text")))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return (extract_main_text(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
