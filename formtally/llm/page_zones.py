"""Markup context features for main text scoring. They do not decide on their own what is kept.

Every element is assigned to one of the ``ZONES``:

* ``story``: in the container with the most paragraph words, expanded to include its headline.
* ``furniture``: in boilerplate such as a menu, form or footer, detected by its tag, its name or
  link-only content.
* ``inset``: boilerplate within the story or the landmark, such as an ad between paragraphs.
* ``hinted``: in possible boilerplate, such as a form that wraps the whole page.
* ``plain``: anywhere else.

Each element also has a ``side`` relative to the page's *landmark*, its primary ``article`` or
``main`` element: 1 inside, -1 outside, and 0 if the page has no landmark.
"""

import re
import string
from enum import IntEnum
from typing import NamedTuple

from formtally.llm.html_tokens import BLOCKS, Page

ZONES = ("story", "furniture", "inset", "hinted", "plain")

# Tags, and words in a class, id or role, that mark an element as boilerplate.
# Topical words are ambiguous because they can also describe the subject of a passage.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
TOPICAL_WORDS = frozenset(
    "advertising alert complementary consent menu modal navigation related share sharing social "
    "sponsor".split()
)
BOILERPLATE_WORDS = TOPICAL_WORDS | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "contentinfo cookie cookies footer masthead nav navbar newsletter notice pagination popup "
    "promo replies sidebar sponsored subscribe toolbar widget".split()
)

# Words used in the names of layout containers, articles, and generic components of either.
LAYOUT_WORDS = frozenset("content layout main page".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
PART_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global inline left links list "
    "posts primary reader right section secondary signup site slot stories thread top unit user "
    "wrap wrapper".split()
)

_KNOWN_WORDS = (
    BOILERPLATE_WORDS | LAYOUT_WORDS | ARTICLE_WORDS | PART_WORDS | {"", "header"}
)
_COMMENT_WORDS = {"comment", "comments", "replies"}
_CONTEXT_MODIFIERS = ("has", "with", "no", "tag", "category")
_LINK_HOLDERS = ("div", "ol", "section", "table", "ul")
_MENU_LINKS = 3

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_BOUNDARY = re.compile(r"[^A-Za-z0-9]+|(?<=[A-Za-z][a-z])(?=[A-Z][a-z]{2})")


class ElementHint(IntEnum):
    """The role suggested by an element's markup. ``WRAPPER`` and above count as boilerplate."""

    NONE = 0
    MAIN = 1
    HINT = 2
    WRAPPER = 3
    HEADER = 4
    FURNITURE = 5


_HINTS_BY_TAG = {
    **dict.fromkeys(BOILERPLATE_ELEMENTS, ElementHint.FURNITURE),
    **{
        "main": ElementHint.MAIN,
        "form": ElementHint.WRAPPER,
        "header": ElementHint.HEADER,
    },
}


class ElementContext(NamedTuple):
    """An element's ``zone`` and its ``side`` relative to the landmark."""

    zone: str
    side: int


def get_element_contexts(page: Page) -> list[ElementContext]:
    """Return the context of each element in the page."""
    outline = _PageOutline(page)
    landmark = outline.landmark()
    story = outline.story()
    is_hinted = outline.inherited([hint == ElementHint.HINT for hint in outline.cues])
    contexts = []
    for element, is_boilerplate in enumerate(outline.furniture):
        if is_boilerplate:
            zone = "inset" if element in story or element in landmark else "furniture"
        else:
            zone = (
                "story"
                if element in story
                else "hinted" if is_hinted[element] else "plain"
            )
        contexts.append(
            ElementContext(zone, 1 if element in landmark else -1 if landmark else 0)
        )
    return contexts


class _PageOutline:
    """A page's elements by index, with hints (``cues``) and boilerplate flags (``furniture``)."""

    def __init__(self, page: Page):
        self.names = [element.name for element in page.elements]
        self.parents = [element.parent for element in page.elements]
        self.cues = [
            _classify_element(element.name, element.attributes)
            for element in page.elements
        ]
        self.own_words = [0] * len(self.names)
        for token in page.tokens:
            if token.name == "word":
                self.own_words[token.element] += token.words
        self.sizes = self._totals([1] * len(self.names))
        self._judge_menus_and_headers()
        self._find_furniture()
        self._acquit_wrappers()

    def landmark(self) -> range:
        """Return the longest article with a headline or a third of the words, else ``main``."""
        main_elements = [
            i
            for i, hint in enumerate(self.cues)
            if hint == ElementHint.MAIN and self.words[i]
        ]
        scope = self._within(main_elements[0] if main_elements else 0)
        articles = [i for i in self._clean("article") if i in scope and self.words[i]]
        headlines = [i for i in self._headlines() if i in scope]
        if headlines and any(
            headlines[0] in self._within(article) for article in articles
        ):
            h1_counts = self._totals([name == "h1" for name in self.names])
            return self._within(
                max(articles, key=lambda i: (h1_counts[i] > 0, self.words[i]))
            )
        longest = max(articles, key=self.words.__getitem__, default=None)
        if longest and 3 * self.words[longest] >= self.words[scope.start]:
            return self._within(longest)
        return scope if main_elements else range(0)

    def story(self) -> range:
        """Return the container with the most words in child paragraphs, never the whole page."""
        word_counts = [0] * len(self.names)
        for paragraph in self._clean("p"):
            word_counts[self.parents[paragraph]] += self.words[paragraph]
        container = max(range(len(word_counts)), key=word_counts.__getitem__)
        ancestors = [
            i for i in self._around(container) if self.names[i] not in ("body", "html")
        ]
        headline = max(
            (i for i in self._headlines() if i < container), default=container
        )
        with_headline = [i for i in ancestors if headline in self._within(i)]
        return self._within((with_headline or ancestors)[0]) if ancestors else range(0)

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate ``flags`` from ancestors to descendants in place and return the list."""
        for element in range(1, len(flags)):
            flags[element] = flags[element] or flags[self.parents[element]]
        return flags

    def _judge_menus_and_headers(self) -> None:
        """Flag link-only blocks as boilerplate and unflag headers in ``article`` or ``main``."""
        in_content = [
            hint == ElementHint.MAIN or name == "article"
            for hint, name in zip(self.cues, self.names)
        ]
        in_content = self.inherited(in_content)
        word_counts = self._totals(self.own_words)
        for element, n_links in enumerate(
            self._totals([name == "a" for name in self.names])
        ):
            if (
                n_links >= _MENU_LINKS
                and not word_counts[element]
                and self.names[element] in _LINK_HOLDERS
            ):
                self.cues[element] = ElementHint.FURNITURE
            elif in_content[element] and self.cues[element] == ElementHint.HEADER:
                self.cues[element] = ElementHint.NONE

    def _acquit_wrappers(self) -> None:
        """Downgrade wrappers around the main element or the page's only story to ``HINT``."""
        if ElementHint.MAIN in self.cues:
            self._acquit(self._around(self.cues.index(ElementHint.MAIN)))
        if not (self._clean("h1") or self._clean("article")):
            in_article = self.inherited([name == "article" for name in self.names])
            headlines = (i for i, name in enumerate(self.names) if name == "h1")
            self._acquit(self._around(next((i for i in headlines if in_article[i]), 0)))
        has_story = (self._clean("h1") or self._clean("article")) and self._clean("p")
        if ElementHint.WRAPPER in self.cues and not has_story:
            word_counts = self._words_outside(
                self.inherited([hint > ElementHint.WRAPPER for hint in self.cues])
            )
            self._acquit(
                [i for i, count in enumerate(word_counts) if 2 * count > word_counts[0]]
            )

    def _acquit(self, elements: list[int]) -> None:
        for element in elements:
            self.cues[element] = min(self.cues[element], ElementHint.HINT)
        self._find_furniture()

    def _find_furniture(self) -> None:
        self.furniture = self.inherited(
            [hint >= ElementHint.WRAPPER for hint in self.cues]
        )
        self.words = self._words_outside(self.furniture)

    def _words_outside(self, excluded: list[bool]) -> list[int]:
        return self._totals(
            [0 if skip else count for count, skip in zip(self.own_words, excluded)]
        )

    def _totals(self, values: list[int]) -> list[int]:
        totals = list(values)
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def _clean(self, tag: str) -> list[int]:
        return [
            i
            for i, name in enumerate(self.names)
            if name == tag and not self.furniture[i]
        ]

    def _headlines(self) -> list[int]:
        """Return content ``h1`` elements. Link-only ones name a site or page and are skipped."""
        return [i for i in self._clean("h1") if self.words[i]]

    def _within(self, element: int) -> range:
        return range(element, element + self.sizes[element])

    def _around(self, element: int) -> list[int]:
        """Return the element and its ancestors, innermost first, excluding the root."""
        ancestors = []
        while element:
            ancestors.append(element)
            element = self.parents[element]
        return ancestors


def _classify_element(tag: str, attributes: str) -> ElementHint:
    hint = _HINTS_BY_TAG.get(tag, ElementHint.NONE)
    if not attributes or tag in ("html", "body", "main"):
        return hint
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), value.strip("\"'")
        if (attribute, value.lower()) == ("role", "main"):
            return ElementHint.MAIN
        if attribute == "hidden" or (attribute, value.lower()) == (
            "aria-hidden",
            "true",
        ):
            return ElementHint.FURNITURE
        if attribute == "style" and _HIDDEN_STYLE.search(value.lower()):
            return ElementHint.FURNITURE
        if attribute in ("class", "id", "role"):
            may_be_topic = attribute == "id" or tag not in BLOCKS
            hint = max(
                [hint, *(_classify_name(name, may_be_topic) for name in value.split())]
            )
    return hint


def _classify_name(name: str, may_be_topic: bool) -> ElementHint:
    """Classify a class, id or role such as ``top-ad2`` or ``cookieBanner`` by its words.

    An id or an inline element's class often names a topic, as in ``related-work`` or
    ``share-price``. In that case a topical word only yields ``HINT``, unless all the other words
    are known page structure terms.
    """
    first, *rest = (
        word.lower().rstrip(string.digits) for word in _NAME_WORD_BOUNDARY.split(name)
    )
    words = set() if first in _CONTEXT_MODIFIERS else {first, *rest}
    if not words & BOILERPLATE_WORDS and (
        "header" not in words or words & ARTICLE_WORDS
    ):
        return ElementHint.NONE
    if (
        may_be_topic
        and words & BOILERPLATE_WORDS <= TOPICAL_WORDS
        and not words <= _KNOWN_WORDS
    ):
        return ElementHint.HINT
    if not words & BOILERPLATE_WORDS:
        return ElementHint.HEADER
    return (
        ElementHint.WRAPPER
        if words & LAYOUT_WORDS and not words & _COMMENT_WORDS
        else ElementHint.FURNITURE
    )
