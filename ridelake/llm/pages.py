"""Main text of web pages: what a site repeats on its pages is taken out."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch
from ridelake.llm.texts import map_texts

#: A part of a page is a template if this many different articles of its host stand beside it, and this share of them.
LEAST_ARTICLES = 5
LEAST_SHARE = 0.05
#: Words of a run whose hash tells articles apart. Near copies mostly have the same least hash.
RUN = 8
#: Elements that never hold an article's text.
NEVER = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button", "select",
         "textarea", "svg", "iframe", "object", "dialog", "menu", "canvas", "audio", "video"}
#: Words of an id, class or role that mark a part as no article text, as a form
#: is marked by its element. Names of wrappers hold them too, such as has-sidebar.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "cookie", "cookies", "consent", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "popup", "promo", "related", "respond", "search", "share", "sharing", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary", "contentinfo"}
MAIN = {"article", "main"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
          "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Headings are text even if they are named like a menu, and so are words inside a line.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Parts that can be a template: elements which hold blocks.
BOXES = {"aside", "div", "dl", "footer", "form", "header", "nav", "ol", "section", "table", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: An opening tag ends these open elements, unless one of SCOPES stands between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "div", "section"}
WORD = re.compile(r"[a-z]+")


@dataclass
class _Element:
    tag: str
    removed: bool
    main: bool
    level: int = 0  # 2 inside an article, 1 inside the main part
    mark: int = -1  # number of the innermost marked part, itself included
    box: int | None = None
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


class PageParser(HTMLParser):
    """Blocks of a page in order, and its boxes: the hash of the whole subtree of
    each, and the blocks it holds, which stand in a row."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False)]
        self.blocks: list[str] = []
        self.boxes: list[list[int]] = []  # hash, first block, block after the last
        self._found: list[tuple[list[tuple[str, _Element]], bool]] = []  # blocks with all marked parts, and whether in the main part
        self._text: list[tuple[str, _Element]] = []
        self._marked: list[int] = []  # for each marked part the one around it

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._end(lambda e: e.tag == "p", {"p"})
        if tag == "body":
            self._end(lambda e: e.tag == "head", set())
        if tag in ENDED_BY:
            self._end(lambda e: e.tag in ENDED_BY[tag], ENDED_BY[tag])
        if tag == "br":
            self._text.append((" ", self.open[-1]))
        if tag in VOID:
            return
        parent = self.open[-1]
        names = {w for k, v in attrs if k in ("id", "class", "role") and v for w in WORD.findall(v.lower())}
        removed = parent.removed or tag in NEVER \
            or tag == "article" and bool(names & {"comment", "comments"}) or tag == "header" and not parent.main
        level = max(parent.level, {"article": 2, "main": 1}.get(tag, 0))
        element = _Element(tag, removed, parent.main or tag in MAIN, level, parent.mark)
        # The header of an article is its title.
        marks = MARKS - {"header"} if parent.main else MARKS
        if tag == "form" or tag in BLOCKS - HEADINGS - {"html", "body", *MAIN} and names & marks:
            element.mark = len(self._marked)
            self._marked.append(parent.mark)
        if tag in BOXES:
            element.box = len(self.boxes)
            self.boxes.append([0, len(self._found), len(self._found)])
        element.digest.update(f"<{tag} {sorted(names)}>")
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag not in VOID:
            self._end(lambda e: e.tag == tag, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].digest.update(data.encode("utf-8", "replace"))
        if not self.open[-1].removed:
            self._text.append((data, self.open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take sections of unknown kinds as comments."""
        known = self.rawdata.startswith("<![CDATA[", i)
        return super().parse_marked_section(i, report) if known else self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        self._finish()

    def _finish(self) -> None:
        """Fill ``blocks``. A marked part goes unless it holds most of the text
        of the articles, or else of the main part, or else of the page: then
        it is what stands around the text. If the main part has text, only its blocks count."""
        every = [(len(text.strip()), e) for pieces, _ in self._found for text, e in pieces]
        level = max((e.level for n, e in every if n), default=0)
        total, held = 0, [0] * len(self._marked)
        for n, element in every:
            if element.level >= level:
                total += n
                if element.mark >= 0:
                    held[element.mark] += n
        for m in reversed(range(len(held))):  # a part comes after the one around it
            if self._marked[m] >= 0:
                held[self._marked[m]] += held[m]
        kept = [True]  # of each marked part, whether it and all around it stay; the last is that of text without any
        for m, around in enumerate(self._marked):
            kept.insert(m, 2 * held[m] > total and kept[around])
        texts = [" ".join("".join(t for t, e in pieces if kept[e.mark]).split()) for pieces, _ in self._found]
        inside = any(text and main for text, (_, main) in zip(texts, self._found))
        places = [0]
        for text, (_, main) in zip(texts, self._found):
            if text and (main or not inside):
                self.blocks.append(text)
            places.append(len(self.blocks))
        for box in self.boxes:
            box[1:] = places[box[1]], places[box[2]]

    def _end(self, wanted, scoped: set[str]) -> None:
        """Close the innermost wanted element with all inside it. ``scoped``:
        not empty if an element of SCOPES in between keeps it open."""
        for i in range(len(self.open) - 1, 0, -1):
            if wanted(self.open[i]):
                while len(self.open) > i:
                    self._pop()
                return
            if scoped and self.open[i].tag in SCOPES:
                return

    def _pop(self) -> None:
        if self.open[-1].box is not None:
            self._end_block()
        element = self.open.pop()
        digest = element.digest.intdigest()
        self.open[-1].digest.update(digest.to_bytes(8, "big"))
        if element.box is not None:
            box = self.boxes[element.box]
            box[0], box[2] = digest - (1 << 64) if digest >> 63 else digest, len(self._found)

    def _end_block(self) -> None:
        if self._text:
            self._found.append((self._text, self.open[-1].main))
        self._text = []


def read_page(html: str | None) -> tuple[list[str], list[list[int]]]:
    """(blocks, boxes) of a page, as PageParser has them."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks, parser.boxes


def sketch(blocks: list[str]) -> int:
    """A number that near copies of an article mostly share: the least hash of its runs of words."""
    words = " ".join(blocks).split()
    return min(xxhash.xxh64_intdigest(" ".join(words[i:i + RUN])) for i in range(max(1, len(words) - RUN + 1))) >> 1


def main_text(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """(page_id, url, text, n_templates) of each row of ``pages`` (page_id, url,
    html): the article's blocks in page order, with an empty line between.

    Menus, footers, forms and the like go by their element or name, but not a
    form or a part of such a name that holds most of the text, nor headings and words inside a line. What else
    belongs to the site shows by recurrence: each box of a page is hashed with
    all that it holds, and boxes found beside many different articles of the
    host, and a good share of them, are removed with their blocks. Near copies of one article mostly count as one, so
    that an article isn't taken for a template. ``n_templates`` is the number
    of such boxes. NULL html, and pages without text, give an empty text;
    repeated rows stay, other columns are left out; no pages give no rows.
    """
    scratch = Scratch(pages.sparkSession)
    key = F.xxhash64("page_id", "url")
    rows = pages.select("page_id", "url", "html", key.alias("key"))

    def boxes(texts):
        found = [read_page(t) for t in texts]
        return [[*{b[0] for b in f[1]}] for f in found], [sketch(f[0]) for f in found]

    def blocks(texts):
        found = [read_page(t) for t in texts]
        return [f[0] for f in found], [[dict(zip(("box", "first", "after"), b)) for b in f[1] if b[1] < b[2]] for f in found]

    host = F.lower(F.coalesce(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    seen = map_texts(rows.withColumn("host", host), boxes, "boxes array<bigint>, article bigint", keep=["key", "host"], text="html")
    seen = scratch.store(seen)
    of_host = seen.select("host", "article").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    found = seen.select("key", "host", "article", F.explode("boxes").alias("box"))
    templates = scratch.store(found.select("host", "box", "article").distinct().groupBy("host", "box")
                              .agg(F.count(F.lit(1)).alias("articles")).filter(F.col("articles") >= least_articles)
                              .join(of_host, "host").filter(F.col("articles") >= LEAST_SHARE * F.col("all")).select("host", "box"))
    removed = scratch.store(found.join(templates, ["host", "box"]).groupBy("key").agg(F.collect_set("box").alias("removed")))
    parsed = map_texts(rows, blocks, "blocks array<string>, boxes array<struct<box:bigint,first:int,after:int>>", keep=["page_id", "url", "key"], text="html")
    none = F.array().cast("array<bigint>")
    joined = parsed.join(removed, "key", "left").withColumn("removed", F.coalesce("removed", none)) \
        .withColumn("gone", F.filter("boxes", lambda b: F.array_contains("removed", b.box)))
    kept = F.filter("blocks", lambda _, i: ~F.exists("gone", lambda b: (b.first <= i) & (i < b.after)))
    return joined.select("page_id", "url", F.array_join(kept, "\n\n").alias("text"), F.size("removed").alias("n_templates"))
