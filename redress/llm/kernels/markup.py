"""Parse raw, possibly malformed HTML into block elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

CONTAINER_TAGS = frozenset(
    "html body main article section div center td header footer nav aside form dialog".split()
)
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
BLOCK_TAGS = (CONTAINER_TAGS | PROSE_TAGS).union(
    "ul ol menu li dl dt dd table caption thead tbody tfoot tr th".split(),
    "figure figcaption address details summary fieldset hgroup".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "header footer nav aside form dialog menu button select label svg template".split()
)
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    header masthead banner footer contentinfo sidebar complementary widget related
    notice cookie cookies consent popup modal dialog alert newsletter subscribe signup login
    ad ads advert adverts advertisement advertising promo sponsor sponsored share social
    comment comments reply replies
    """.split())
STATE_WORDS = frozenset("has with no is tag category".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$|\d{3,}$")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``role`` is a hash of the path of element names from the root."""

    tag: str
    role: int
    parent: "Element | None" = None
    is_chrome: bool = False
    is_declared_main: bool = False
    is_anonymous: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block tags. ``unlinked`` counts its characters outside links."""

    element: Element
    text: str
    unlinked: int


def child_role(parent_role: int, name: str) -> int:
    """Return the path hash of a child element or text, which is stable across pages."""
    return xxh3_64_intdigest(name.encode(), parent_role) >> 1


def parse_page(source: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements (synthetic root first) and text blocks in document order."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            parser.text(source[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._elements = [Element("html", 0)]
        self._blocks = []
        # One entry per open tag: (tag name, innermost block element, whether its text is hidden).
        self._stack = [("", self._elements[0], False)]
        self._open = Counter()
        self._parts, self._linked = [], 0

    def text(self, raw: str) -> None:
        if not self._stack[-1][2]:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self._parts.append(decoded)
            self._linked += len(decoded) if self._open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            is_second_break = (
                tag == "br" and "".join(self._parts[-2:]).rstrip(" \n")[-1:] == "\v"
            )
            if tag == "hr" or is_second_break:
                self._end_block()
            elif tag == "br":
                self._parts.append("\v")
            return
        name, is_boilerplate, is_main = _describe_element(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1][1].tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(open_tag)
            _, parent, is_hidden = self._stack[-1]
            role = child_role(parent.role, name)
            is_anonymous = name in ("div", "td", "article")
            element = Element(tag, role, parent, is_boilerplate, is_main, is_anonymous)
            self._elements.append(element)
            self._stack.append((tag, element, is_hidden))
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            _, element, is_hidden = self._stack[-1]
            self._stack.append((tag, element, is_hidden or is_boilerplate))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            if self._stack[-1][0] in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def finish(self) -> tuple[list[Element], list[Block]]:
        self._end_block()
        headlines = [element for element in self._elements if element.tag == "h1"]
        # Wrappers of <main> or of an article with a headline are not boilerplate, whatever their
        # labels. Nor is a form containing a headline, since some sites wrap the whole page in one.
        wrappers = {element for element in self._elements if element.tag == "main"}
        wrappers.update(
            filter(_is_article_top, (headline.parent for headline in headlines))
        )
        headline_containers = set(headlines)
        for element in reversed(self._elements[1:]):
            if element in wrappers or (
                element.tag == "form" and element in headline_containers
            ):
                element.is_chrome = False
            for containers in (wrappers, headline_containers):
                if element in containers:
                    containers.add(element.parent)

        for element in self._elements[1:]:
            element.is_chrome |= element.parent.is_chrome
        for headline in headlines:
            headline.parent.is_declared_main |= not headline.is_chrome
        for element in self._elements[1:]:
            element.is_declared_main |= element.parent.is_declared_main
        return self._elements, self._blocks

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                self._blocks.append(Block(self._stack[-1][1], text, non_link_chars))
            self._parts, self._linked = [], 0


def _is_article_top(parent: Element) -> bool:
    return parent.tag == "article" or (
        parent.tag == "header" and parent.parent.tag == "article"
    )


def _describe_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path segment and whether it is marked as boilerplate or main content."""
    is_main = tag in ("main", "article")
    if not attributes or tag in ("html", "body"):
        return tag, tag in BOILERPLATE_TAGS, is_main
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or is_hidden or any(map(_is_boilerplate_label, labels))
    )
    name = f"{tag}.{_NUMERIC_SUFFIX.sub('', labels[0])}" if labels else tag
    return name, is_boilerplate, is_main or values.get("role") == "main"


def _is_boilerplate_label(label: str) -> bool:
    words = [word.lower() for word in _WORD.findall(_NUMERIC_SUFFIX.sub("", label))]
    if not words or not STATE_WORDS.isdisjoint(words):
        return False
    if words[0] in ARTICLE_WORDS and words[-1] == "header":
        return False
    return words[0] in BOILERPLATE_WORDS or words[-1] in BOILERPLATE_WORDS
