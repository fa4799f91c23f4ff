"""Main text of web pages, found by scoring the page's element tree.

Parsing builds a tree of elements. What is never article text is left out with all that it holds: scripts,
styles, menus, asides and footers. So are forms, page headers and elements whose class or id says notice, advert,
comments and the like, unless they hold most of the article: such names also stand on wrappers of a whole page
(``has-sidebar``) or of each of its parts (``page-widget``). Every paragraph then earns points for its length and its commas. It passes them on
to its parent in full, to the grandparent by half, and less further up; an element's points are cut by the share of
its text that is links. If the best element lies in an article or main element, all of that is kept, save for
blocks of links beside the article; otherwise the best element and all beside it that is not mostly links.

Text is returned by blocks: white space inside a block becomes one space, and blocks are joined by line feeds.

Defined results: null, empty and text-free pages give an empty text. Unclosed and stray tags are handled as
browsers do in common cases: a new block ends an open paragraph, an end tag closes all that is open inside
its element, and one without a start is ignored. Pages of only short scraps fall back to all text that is
not left out. Nothing is cut for length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from arenaflow.llm.common import text_of

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
# Elements that a new one of the same group closes, and those that the search for an open one does not leave.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table td th div article section main body html button blockquote".split())
LEFT_OUT = set("head script style noscript template nav aside footer button input select textarea iframe object svg "
               "canvas audio video dialog menu".split())
# Names that mark what surrounds an article, as whole words of a class or id.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|recommended|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsored|sponsor|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
# Those of them that mark text by others, or by the site about itself, which can be longer than the article.
OTHER_VOICES = re.compile(r"comment|disqus|respond|replies|related|recommended|sponsor|ad|cookie|consent|notice|newsletter|subscribe",
                          re.IGNORECASE)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
ARTICLES = {"article", "main"}
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd", "h1", "h2", "h3", "h4", "h5", "h6"}
START_SCORES = {"article": 25.0, "main": 20.0, "section": 5.0, "div": 5.0, "blockquote": 3.0, "pre": 3.0, "ul": -3.0, "ol": -3.0}
LINK_SHARE = 0.25
# Outside articles, so many characters show that a name stands on the main text, if that is most of the page's text.
PROOF_CHARS = 250


class Element:
    __slots__ = ("tag", "parent", "parts", "score", "chars", "link_chars", "commas", "left_out", "mark")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False, mark: str = "") -> None:
        self.tag, self.parent, self.left_out, self.mark = tag, parent, left_out, mark
        self.parts: list[Element | str] = []
        self.score, self.chars, self.link_chars, self.commas = 0.0, 0, 0, 0


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.open_tags: Counter[str] = Counter()

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        element = self.open
        while element.parent is not None:
            if element.tag in tags:
                while self.open is not element.parent:
                    self.open_tags[self.open.tag] -= 1
                    self.open = self.open.parent
                return
            if element.tag in scopes:
                return
            element = element.parent

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """The word that says that an element surrounds the article, or nothing."""
        if tag in {"html", "body"} | ARTICLES:
            return ""
        if tag == "form":
            return tag
        if tag == "header" and not any(self.open_tags[article] for article in ARTICLES):  # that of an article holds its title
            return tag
        for name, value in attrs:
            if name in ("class", "id") and value and (found := SURROUNDINGS.search(value)):
                return found[0].strip(" \t\r\n\f_-").lower()
            if name == "role" and value in ROLES:
                return value
        return ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], SCOPES - CLOSED_BY[tag])
        hidden = tag not in {"html", "body"} | ARTICLES and any(
            name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        element = Element(tag, self.open, tag in LEFT_OUT or hidden, self._mark(tag, attrs))
        self.open.parts.append(element)
        if tag not in VOID:
            self.open = element
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _kept(element: Element) -> Iterator[Element]:
    """The element and all below it in page order, without what is left out."""
    waiting = [element]
    while waiting:
        element = waiting.pop()
        if not element.left_out:
            yield element
            waiting.extend(part for part in reversed(element.parts) if isinstance(part, Element))


def leave_out_surroundings(root: Element) -> None:
    """Leave out the marked elements, except where the elements of one mark together hold most of the article.

    The article is the text in article and main elements or else all text, links and text by others aside.
    """
    elements = list(_kept(root))
    if not any(element.mark for element in elements):
        return
    inside: dict[int, tuple[bool, bool, bool]] = {}  # within a link, an article, text by others
    sizes = {}
    for element in elements:
        link, article, other = inside.get(id(element.parent), (False, False, False))
        link, article = link or element.tag == "a", article or element.tag in ARTICLES
        other = other or bool(OTHER_VOICES.match(element.mark))
        inside[id(element)] = link, article, other
        own = 0 if link else sum(len(part.strip()) for part in element.parts if isinstance(part, str))
        sizes[id(element)] = [own * (article and not other), own * (not other), own]
    for element in reversed(elements[1:]):
        above = sizes[id(element.parent)]
        above[:] = map(sum, zip(above, sizes[id(element)]))
    kind = next((i for i, size in enumerate(sizes[id(root)]) if size), 2)
    total = sizes[id(root)][kind]
    least = 0 if kind == 0 else min(PROOF_CHARS, total)

    tops, refused = [root], []
    while tops:
        marked: dict[str, list[Element]] = {}
        while tops:
            for part in tops.pop().parts:
                if isinstance(part, Element) and not part.left_out:
                    if part.mark:
                        marked.setdefault(part.mark, []).append(part)
                    else:
                        tops.append(part)
        for group in marked.values():
            size = sum(sizes[id(element)][kind] for element in group)
            if size * 2 > total and size >= least:
                tops += group
            else:
                refused += group
    if total and sum(sizes[id(element)][kind] for element in refused) == total:
        return  # they would surround nothing
    for element in refused:
        element.left_out = True


def _measure(elements: list[Element]) -> None:
    """Count each element's characters of text and of links, and its commas."""
    for element in reversed(elements):
        own = [part.strip() for part in element.parts if isinstance(part, str)]
        element.chars += sum(map(len, own))
        element.commas += sum(part.count(",") for part in own)
        if element.tag == "a":
            element.link_chars = element.chars
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.commas += element.commas


def _speaks(element: Element) -> bool:
    """Whether an element says something beside its links: a sentence with a link does, a row of links does not."""
    waiting = [element]
    while waiting:
        for part in waiting.pop().parts:
            if isinstance(part, str):
                if any(map(str.isalnum, part)):
                    return True
            elif not part.left_out and part.tag != "a":
                waiting.append(part)
    return False


def _density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _containers(element: Element | None) -> tuple[Element | None, Element | None]:
    """The outermost main element around an element, and the outermost article inside that or else on the page."""
    article = main = inside = None
    while element is not None:
        if element.tag == "article":
            article = element
        elif element.tag == "main":
            main, inside = element, article
        element = element.parent
    return main, inside if main is not None else article


def _beside(element: Element) -> list[Element | str]:
    """The element and all beside it that is not left out and not mostly links, in page order.

    Paragraphs stay unless they are nothing but links.
    """
    return [part for part in element.parent.parts if part is element or isinstance(part, str)
            or not part.left_out and (_density(part) < LINK_SHARE or part.tag in PARAGRAPHS and _speaks(part))]


def best_elements(root: Element) -> list[Element | str]:
    """The element that holds the main text, with what belongs to it, in page order."""
    leave_out_surroundings(root)
    elements = list(_kept(root))
    _measure(elements)
    scored: dict[int, Element] = {}
    for element in elements:
        if element.tag not in PARAGRAPHS or not element.chars:
            continue
        points = 1 + element.commas + min(element.chars / 100, 3)
        ancestor, divisor = element.parent, 1
        while ancestor is not None and divisor <= 6:
            if id(ancestor) not in scored:
                scored[id(ancestor)] = ancestor
                ancestor.score = START_SCORES.get(ancestor.tag, 0.0)
            ancestor.score += points / divisor
            ancestor, divisor = ancestor.parent, 2 if divisor == 1 else divisor + 2
    for element in scored.values():
        element.score *= 1 - _density(element)
    best = max(scored.values(), key=lambda element: element.score, default=root)
    if best.score <= 0:
        return [root]
    main, article = _containers(best)
    if main is not None and article is not None:
        while article is not main:
            article.parent.parts = _beside(article)
            article = article.parent
    if main is not None:
        return [main]
    if article is not None:  # a page can hold several
        return [one for one in elements if one.tag == "article" and (one is article or _speaks(one)) and _containers(one.parent)[1] is None]
    while best.parent is not None and best.tag in PARAGRAPHS | {"ul", "ol", "dl", "table", "tbody", "tr"}:
        best = best.parent  # a list or table is part of an article, not the whole
    if best.parent is None:
        return [best]
    return _beside(best)


def blocks(elements: list[Element | str]) -> Iterator[str]:
    """Text of the elements, block by block."""
    run: list[str] = []
    for top in elements:
        waiting: list[Element | str | None] = [top]
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                run.append(part)
                continue
            is_block = part is None or part.tag in BLOCKS
            if is_block:  # None marks the end of one
                yield "".join(run)
                run = []
            if part is None or part.left_out:
                continue
            if part.tag == "br":
                run.append(" ")
            if is_block:
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    yield "".join(run)


def main_text(html: str) -> str:
    """The main text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    lines = (" ".join(block.split()) for block in blocks(best_elements(builder.root)))
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array((main_text(page.as_py()) for page in pages), pa.string())


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page."""
    return pages.withColumn(text, arrow_udf(_extract, "string")(text_of(html)))
