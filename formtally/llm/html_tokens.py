"""Tokenize an HTML page into a flat sequence of tags and text runs, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they affect the surrounding text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE = frozenset(
    "a abbr b br cite code del em font i img ins kbd mark q s small span strong sub sup time u "
    "wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?![^<>]*/>)
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?
    | <[!?/][^>]*>?
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)

# Matches overlong numeric character references for truncation. Eight digits already exceed every
# code point, and Python's int() rejects strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or text run at ``offset`` in the page; ``words`` is its word count.

    ``element`` is the index of the enclosing element. An element does not enclose its own tags.
    """

    offset: int
    name: str
    element: int
    text: str = ""
    words: int = 0


class Element(NamedTuple):
    """An HTML element, with the index of its ``parent`` and the name of the nearest ``block``."""

    name: str = ""
    attributes: str = ""
    parent: int = 0
    block: str = ""


class Page(NamedTuple):
    """A page's ``tokens`` and ``elements`` in document order; element 0 is the document root."""

    tokens: list[Token]
    elements: list[Element]


class _OpenElementStack:
    """The stack of open elements, following HTML's rules for implied end tags."""

    def __init__(self) -> None:
        self.elements, self.top = [Element()], 0
        self._counts: Counter[str] = Counter()

    def has(self, name: str) -> bool:
        return self._counts.get(name, 0) > 0

    def close(self, name: str) -> None:
        if self.has(name):
            closed_name = None
            while closed_name != name:
                closed_name, _, self.top, _ = self.elements[self.top]
                self._counts[closed_name] -= 1

    def make_room_for(self, name: str) -> None:
        if name in BLOCKS:
            self.close("p")
        if name in CLOSED_BY_SIBLING and self.elements[self.top].block == name:
            self.close(name)

    def open(self, name: str, attributes: str) -> None:
        if name in VOID or (
            name not in BLOCKS and name != "a" and attributes.endswith("/")
        ):
            return
        block = name if name in BLOCKS else self.elements[self.top].block
        self.elements.append(Element(name, attributes, self.top, block))
        self.top = len(self.elements) - 1
        self._counts[name] += 1


def parse_page(html: str) -> Page:
    """Parse HTML into tokens and elements.

    Text tokens are named ``word`` or ``link word``, and unrecognized tags ``other``. Comments and
    raw elements such as scripts and styles are dropped. All other text is kept wherever it appears.
    """
    tokens: list[Token] = []
    stack = _OpenElementStack()

    def add_text(start: int, end: int) -> None:
        if start < end:
            text = _unescape_html(html[start:end])
            name = "link word" if stack.has("a") else "word"
            tokens.append(Token(start, name, stack.top, text, len(text.split())))

    pos = 0
    for markup in _MARKUP.finditer(html):
        add_text(pos, markup.start())
        pos = markup.end()
        if not (name := (markup["name"] or "").lower()):
            continue
        if markup["closing"]:
            stack.close(name)
        else:
            stack.make_room_for(name)
        token_name = name if name in BLOCKS or name in INLINE else "other"
        tokens.append(
            Token(markup.start(), token_name, stack.top, " " if name == "br" else "")
        )
        if not markup["closing"]:
            stack.open(name, markup["attributes"])
    add_text(pos, len(html))
    return Page(tokens, stack.elements)


def _unescape_html(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
