"""Main text of web pages, from the density of text and tags.

The standard library's parser streams events into lines, one per block element. Each line's
text-to-tag ratio is smoothed with a Gaussian window, and lines above one standard deviation
are content. The article element that holds the content gives the text; a page without one gives all its
text but lines of mere links outside of the content's container. Blocks that a page marks as menus,
adverts, comments and the like are left out, unless they hold the content themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from memberlens.llm.rows import add_columns

LETTER = re.compile(r"[^\W_]")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
IN_HEAD = set("base link meta noscript script style template title".split())
LEFT_OUT = set(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg"
    " template textarea title video".split()
)
ARTICLES = {"article", "main"}
#: What never stands in a menu: one that is still open there was not closed.
BEHIND_MENUS = ARTICLES | {"h1"}
CONTAINERS = ARTICLES | {"body", "div", "section", "td"}
COMMENTS = set("comment comments disqus replies".split())
#: Words in class, id or role that mark a block as something other than the article.
MARKS = COMMENTS | set(
    "ad ads adsense advert adverts advertisement advertisements advertising advertorial banner breadcrumb breadcrumbs"
    " complementary contentinfo consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice popup promo promoted related search share sharing sidebar signup social sponsor sponsored sponsors subscribe"
    " toolbar widget".split()
)
#: Words that only say where or what part a block is; with any other word, a name such as has-sidebar marks nothing.
PLACES = {""} | set(
    "area article articles author bar block body bottom box button buttons container content count entry form global"
    " google header icons inner item items left link links list main mobile outer page policy post posts primary right"
    " secondary section site sticky text title top wrap wrapper".split()
)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def says(names: str, marks: set[str]) -> bool:
    """Whether one of the names is made of ``marks``, alone or with words for places."""
    for name in names.lower().split():
        words = set(re.split(r"[\d_-]+", name))
        if name == "site-header" or not words.isdisjoint(marks) and words <= MARKS | PLACES:
            return True
    return False


class PageLines(HTMLParser):
    """Collects lines of text with their tag counts and containers, whether they are only links or left out, and marked elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, tuple[int, ...]]] = []  # tag, element number, left out, marked elements
        self.elements = 0
        self.kinds: dict[int, str] = {}
        self.titled: set[int] = set()  # marked elements with a main heading
        self.lines: list[tuple[str, int, tuple[int, ...], bool, bool, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.tags = 0
        self.in_link = False
        self.only_links = True  # no words of the line stand outside of links

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            inside = tuple(number for tag, number, *_ in self.open if tag in CONTAINERS)
            self.lines.append((text, self.tags, inside, self.only_links, *(self.open[-1][2:] if self.open else (False, ()))))
        self.text, self.tags, self.only_links = [], 0, True

    def leave(self, at: int) -> None:
        self.end_line()
        self.in_link = False  # also after a link that was never closed
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)
        if tag in BEHIND_MENUS and (menu := next((at for at, (t, *_) in enumerate(self.open) if t in ("menu", "nav")), None)) is not None:
            self.leave(menu)
        if tag in INLINE or tag in VOID:
            self.tags += 1
            self.in_link = self.in_link or tag == "a"
            if tag in ("br", "hr"):
                self.text.append(" ")
            if tag in VOID or not (self.hidden(tag, attrs) or self.marked(tag, attrs)):
                return
        else:
            self.end_line()
            self.tags = 1
        self.elements += 1
        self.kinds[self.elements] = tag
        left_out, marks = self.open[-1][2:] if self.open else (False, ())
        left_out = left_out or tag in LEFT_OUT or self.hidden(tag, attrs)
        if self.marked(tag, attrs):
            marks = (*marks, self.elements)
        if tag == "h1":
            self.titled.update(marks)
        if tag == "header" and not any(t in ARTICLES for t, *_ in self.open):
            left_out = True
        if tag in INLINE:
            self.end_line()
        self.open.append((tag, self.elements, left_out, marks))

    def hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether attributes say that an element isn't shown."""
        if not attrs or tag in ("html", "body", "main"):
            return False
        has = dict(attrs)
        return "hidden" in has or has.get("aria-hidden") == "true" or bool(HIDDEN.search(has.get("style") or ""))

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element is a form or its names say that it isn't part of the article; an article element can only be a comment."""
        if tag == "form":
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
        return bool(names) and says(names, COMMENTS if tag == "article" else MARKS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.tags += 1
                self.leave(at)
                return
            if self.open[at][0] in CONTAINERS and tag not in CONTAINERS and tag not in LEFT_OUT:
                break
        self.tags += 1

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2] and self.open[-1][0] in ("script", "style")):
            self.text.append(data)
            if self.only_links and (not self.in_link or self.open and self.open[-1][0] == "h1") and LETTER.search(data):
                self.only_links = False


def content_lines(lengths: np.ndarray, tags: np.ndarray, width: int = 2) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio is at least one standard deviation; all lines if none is."""
    ratio = lengths / np.maximum(tags, 1)
    window = np.exp(-np.arange(-width, width + 1) ** 2 / (2 * (width / 2) ** 2))
    padded = np.pad(ratio, width, mode="edge")
    smooth = np.convolve(padded, window / window.sum(), mode="valid")
    chosen = (smooth >= smooth.std()) & (lengths > 0)
    return chosen if chosen.any() else lengths > 0


def set_aside(page: PageLines, dense: np.ndarray) -> set[int]:
    """The marked elements that aren't the article.

    One with at least half of the dense text is the article or its wrapper if it has the main
    heading, or if under a tenth of that text stands outside of marked elements.
    """
    shown = [(len(text), marks) for (text, *_, left_out, marks), is_content in zip(page.lines, dense) if is_content and not left_out]
    total, unmarked = sum(n for n, _ in shown), sum(n for n, marks in shown if not marks)
    held: Counter[int] = Counter()
    for n, marks in shown:
        for number in marks:
            held[number] += n
    wrappers = {number for number, n in held.items() if 2 * n >= total and (number in page.titled or 10 * unmarked < total)}
    return {number for *_, marks in page.lines for number in marks} - wrappers


def main_text(html: str) -> str:
    """The article's blocks in page order, white space collapsed, joined by one space."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lengths = np.array([len(text) for text, *_ in page.lines], dtype=float)
    if not lengths.any():
        return ""
    dense = content_lines(lengths, np.array([tags for _, tags, *_ in page.lines]))
    aside = set_aside(page, dense)
    kept = [
        (text, inside, only_links, is_content) for (text, _, inside, only_links, left_out, marks), is_content in zip(page.lines, dense)
        if text and not left_out and aside.isdisjoint(marks)
    ]
    weight: Counter[int] = Counter()
    total = 0
    for text, inside, *_ in [line for line in kept if line[3]] or kept:
        total += len(text)
        for number in inside:
            weight[number] += len(text)
    # Of the elements with most of the content, the outermost article.
    articles = [number for number, w in weight.items() if 2 * w >= total and page.kinds[number] in ARTICLES]
    region = min((n for n in articles if page.kinds[n] == "article"), default=min(articles, default=None))
    if region is not None:
        return " ".join(text for text, inside, *_ in kept if region in inside)
    # Without one, titles, leads and short sections can stand outside of the body's container, but so can menus.
    body = max((number for number, w in weight.items() if w >= 0.9 * total), default=None)
    return " ".join(text for text, inside, only_links, _ in kept if body is None or body in inside or not only_links)


def extract_text(df: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``df`` with the main text of each page and its length in code points (``n_chars``).

    Null, empty and text-less pages give an empty text. Broken markup is read as far as it goes;
    repeated pages give equal texts; columns of the same names are replaced.
    """
    fields = [T.StructField(text_col, T.StringType()), T.StructField("n_chars", T.LongType())]

    def start():
        def compute(pages: list[str]) -> list[list]:
            texts = [main_text(html) for html in pages]
            return [texts, [len(text) for text in texts]]

        return compute

    return add_columns(df, html_col, fields, start)
