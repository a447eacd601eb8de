"""Parse a page's HTML, even if malformed, into blocks of visible text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

# Elements grouped by their role in the HTML standard.
CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "td",
}
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1"
    " h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist noscript object select svg template video".split()
)
CHROME_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# An open element is implicitly closed when one of these tags opens directly inside it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that indicate page chrome, and modifiers that cancel the match.
CHROME_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " search share sidebar social sponsor sponsored subscribe widget".split()
)
MODIFIER_NAMES = {"category", "has", "no", "tag", "with", "without"}
ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|content|entry|post|story)[-_]*header", re.IGNORECASE
)

MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# Python can't parse integers with thousands of digits, which aren't valid code points anyway.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
MAX_DEPTH = 512


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``look`` is its tag and classes, and the flags are inherited.

    ``article`` and ``chrome`` are the nearest enclosing article and page chrome elements, which
    may be the element itself.
    """

    tag: str
    look: str
    parent: Element | None = None
    article: Element | None = None
    chrome: Element | None = None
    unseen: bool = False
    link: bool = False

    def lineage(self) -> Iterator[Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent

    def block(self) -> Element:
        element = self
        while element.tag not in BLOCK_TAGS:
            element = element.parent
        return element


@dataclass(slots=True, eq=False)
class Block:
    """A block of visible text.

    ``lead`` lists the block tags since the previous block. ``linked`` is true if most of the text
    is inside links.
    """

    lead: list[str]
    words: list[str]
    element: Element
    linked: bool


def parse_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in document order, with character references decoded.

    A single ``<br>`` counts as whitespace, and two in a row end a block. Unmatched end tags are
    ignored, and elements nested beyond ``MAX_DEPTH`` are merged into their parent.
    """
    parser = _BlockParser()
    parts = MARKUP_PATTERN.split(page)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("html", "html")]
        self._open: Counter[str] = Counter()
        self._lead: list[str] = []
        self._texts: list[str] = []
        self._linked = 0
        self._after_break = False

    def text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            if "&" in text:
                text = html.unescape(
                    OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._texts.append(text)
            self._linked += element.link and len(text.strip())
            self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self._stack[-1].block().tag, ()
            ):
                self.close(enclosing_tag)
            self._lead.append(f"<{tag}>")
        if len(self._stack) < MAX_DEPTH:
            self._stack.append(self._child(tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._stack[-1].tag
            if closed_tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag != "a" and not self._stack[-1].unseen:
                    return
                self.end_block()
                self._lead.append(f"</{closed_tag}>")
            self._open[closed_tag] -= 1
            self._stack.pop()

    def end_block(self) -> None:
        if self._texts:
            text = "".join(self._texts).strip()
            if text:
                is_mostly_links = 2 * self._linked > len(text)
                self.blocks.append(
                    Block(
                        self._lead,
                        text.split(),
                        self._stack[-1].block(),
                        is_mostly_links,
                    )
                )
                self._lead = []
            self._texts, self._linked, self._after_break = [], 0, False

    def _child(self, tag: str, attributes: str) -> Element:
        parent = self._stack[-1]
        relevant_attributes = (
            attributes if RELEVANT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        selector, chrome_roles, is_hidden = _classify_element(tag, relevant_attributes)
        flags = parent.unseen or is_hidden, parent.link or tag == "a"
        element = Element(tag, selector, parent, parent.article, parent.chrome, *flags)
        if tag == "main":
            element.chrome = None
        elif chrome_roles - {"header"} or (
            chrome_roles and not parent.article and not self._open["main"]
        ):
            element.chrome = element
        if tag == "article":
            element.article = element
        return element


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's ``tag.class`` selector, chrome roles, and whether its text is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    chrome_roles = CHROME_TAGS & {tag}
    for name in names if tag in BLOCK_TAGS - {"html", "body"} else ():
        words = {part.lower() for part in NAME_PART_PATTERN.findall(name)}
        chrome_roles |= set() if words & MODIFIER_NAMES else words & CHROME_NAMES
    if ARTICLE_HEADER_PATTERN.search(attributes):
        chrome_roles.discard("header")
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden = "hidden" in values or "display:none" in style
    return (
        ".".join([tag, *values.get("class", "").split()]),
        chrome_roles,
        tag in NON_TEXT_TAGS or is_hidden,
    )
