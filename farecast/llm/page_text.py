"""Find the main text of web pages by how text is distributed over their lines.

Markup is stripped until a page is a list of lines, one for each block of text. What is no
part of an article by its own markup (menus, forms, scripts, adverts, reader comments and
so on) goes with it. Then the lengths of text outside links are added up over a sliding
window of lines: where the sum surges the article starts, where it dives the article ends,
and the text between them stays.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farecast.llm.words import slices

WINDOW = 3  # lines whose lengths are added up
LEVEL = 80  # characters in a window above which text counts as running text
TEXTS = "page_id long, url string, text string, n_chars long"

# Comments, elements whose content isn't page text, declarations, then tags. A quoted value may hold ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|iframe|textarea|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*)(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|\Z)|display\s*:\s*none", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br",
}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dd", "dt", "td", "figcaption"}
_ARTICLE = {"article", "main"}
_ASIDE = {"nav", "aside", "footer", "menu", "dialog", "button", "select", "noscript", "template", "svg", "object", "audio", "video", "canvas"}
# Words in an element's class, id or role that say it is no part of the article ...
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "sidebar", "widget", "menu", "navbar", "nav",
    "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "share", "sharing", "social", "related", "recommended",
    "comment", "comments", "disqus", "respond", "replies", "footer", "masthead", "toolbar", "copyright", "complementary", "contentinfo",
}
# ... unless another word says that it only has such a part, as in "with-sidebar".
_LAYOUT_WORDS = {"with", "has", "no", "without", "layout", "enabled"}


@dataclass
class Line:
    """One block of text: its characters outside links, and whether a paragraph or the like holds it."""

    text: str
    plain: int
    prose: bool
    in_article: bool


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body"):
        return False
    for value in _NAMES.findall(attributes):
        for label in value.strip("\"'").split():
            words = {w.lower() for w in _PARTS.findall(label)}
            if (words & _ASIDE_WORDS and not words & _LAYOUT_WORDS) or (label.lower() in ("header", "site-header") and not in_article):
                return True
    return _HIDDEN.search(attributes) is not None


def lines(page: str) -> Iterator[Line]:
    """The page's lines in order, without what stands aside from any article.

    Elements left open end with the element around them, and a paragraph ends where the
    next block starts. A form is aside, unless it wraps an article that the page marks.
    """
    stack: list[tuple[str, str, bool]] = []  # open elements: name, what makes it stand aside, whether in an article
    opened: Counter[str] = Counter()
    aside, in_article, prose = "", False, False
    pieces: list[str] = []
    plain = 0

    def close(name: str) -> tuple[str, bool]:
        while True:
            last, *_ = stack.pop()
            opened[last] -= 1
            if last == name:
                return stack[-1][1:] if stack else ("", False)

    def line() -> Iterator[Line]:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            yield Line(text, plain, prose, in_article)

    end = 0
    for tag in _MARKUP.finditer(page):
        text, end = page[end : tag.start()], tag.end()
        if text and not aside:
            pieces.append(text)
            plain += 0 if opened["a"] else len(text.strip())
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if name == "br":
            pieces.append(" ")
        elif name not in _INLINE:
            yield from line()
            pieces, plain = [], 0
        if closing and opened[name]:
            aside, in_article = close(name)
        elif not closing and name not in _VOID:
            if name not in _INLINE and opened["p"]:
                aside, in_article = close("p")
            if name in ("li", "a") and stack and stack[-1][0] == name:
                aside, in_article = close(name)
            if _is_aside(name, tag[4], in_article):
                aside = "part"
            elif name == "form":
                aside = aside or "form"
            elif name in _ARTICLE and aside != "part":
                aside, in_article = "", True
            stack.append((name, aside, in_article))
            opened[name] += 1
        if name not in _INLINE:
            prose = name in _PROSE and not closing
    if not aside:
        pieces.append(page[end:])
        plain += len(page[end:].strip())
    yield from line()


def stretches(lengths: list[int], level: float) -> list[tuple[int, int]]:
    """Where the text lengths, added up over a sliding window, surge above the level, and where they dive again."""
    reach = WINDOW // 2
    above = [sum(lengths[max(0, i - reach) : i + reach + 1]) > level for i in range(len(lengths))]
    edges = [i for i, (before, now) in enumerate(zip([False, *above], [*above, False])) if before != now]
    return list(zip(edges[::2], edges[1::2]))


def main_text(page: str | None) -> str:
    """The page's article: its blocks in order, with an empty line between them; empty if there is none.

    On a page that marks its article, only lines in it have a length, and all stretches count.
    On others links have none, the level is lower if all lines are short, and the longest
    stretch counts. Its ends are trimmed of short lines outside paragraphs, headings and lists.
    """
    found = list(lines(page or ""))
    if any(line.in_article for line in found):
        lengths = [len(line.text) if line.in_article else 0 for line in found]
        kept = [i for start, stop in stretches(lengths, 0) for i in range(start, stop) if lengths[i]]
        return "\n\n".join(found[i].text for i in kept)
    lengths = [line.plain for line in found]
    level = min(LEVEL, max(lengths, default=0) / 2)
    start, stop = max(stretches(lengths, level), key=lambda s: sum(lengths[slice(*s)]), default=(0, 0))
    belongs = [i for i in range(start, stop) if lengths[i] > level or (lengths[i] and found[i].prose)]
    return "\n\n".join(line.text for line in found[belongs[0] : belongs[-1] + 1]) if belongs else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) of every page; other columns are ignored.

    Null, empty and textless pages give an empty text. Repeated pages all stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                texts = [main_text(page) for page in rows["html"].to_pylist()]
                yield from pa.table({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]}).to_batches()

    return pages.select("page_id", "url", "html").mapInArrow(extract, TEXTS)


def document_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
