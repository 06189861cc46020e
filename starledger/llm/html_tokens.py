"""Tokenize an HTML page into block tags and text blocks, identified by their DOM path.

A token is a hash of the tags, classes and ids on its path from the root. The same ``div`` therefore
gets different tokens in a menu and in an article, while a given position in a site's layout gets
the same token on every page. Missing end tags are inferred, so start and end tokens always pair up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories. Any other tag is inline: it neither ends a block nor emits a token.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS.union(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
LISTS = frozenset("dl figure hgroup ol ul".split())
CONTAINERS = frozenset(
    "article body center details div header html main section table tbody td tfoot thead tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
BLOCKS = PARAGRAPHS | LISTS | CONTAINERS | BOILERPLATE_TAGS
# Layout grids repeat these tags with the same name, so the sibling index disambiguates them.
NUMBERED_TAGS = frozenset("div table td tr".split())

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\s(?:class|hidden|id|role|style)\b", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and thousands exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


def _hash_token(text: str, seed: int) -> int:
    """Return an even hash that fits in a long. An element's end token is its start token plus 1."""
    return xxh3_64_intdigest(text.encode(), seed) >> 2 << 1


class Element:
    """A block-level HTML element.

    ``furniture`` marks it as boilerplate. ``prose`` and ``linked`` count the non-link and link
    characters in its subtree, excluding boilerplate.
    """

    def __init__(
        self, tag: str, name: str, parent: Element | None, furniture: bool
    ) -> None:
        self.tag = tag
        self.label = f"{tag} {name}"
        self.parent = parent
        self.furniture = furniture
        self.token = parent.adopt(self) if parent else _hash_token("", 0)
        self.children: list[Element] = []
        self.n_labelled: dict[str, int] = defaultdict(int)
        self.prose = self.linked = self.all_chars = 0
        self.titled = tag in ("h1", "main")

    def adopt(self, child: Element) -> int:
        """Append a child element and return the token for its DOM path."""
        self.children.append(child)
        self.n_labelled[child.label] += 1
        sibling_index = (
            self.n_labelled[child.label] if child.tag in NUMBERED_TAGS else 0
        )
        return _hash_token(f"<{child.label} {sibling_index}", self.token)


class Block(NamedTuple):
    """The text between two block tags, with HTML entities decoded and whitespace collapsed."""

    token: int
    element: Element
    text: str
    prose: int


class Page:
    """A leniently parsed page, with ``tokens``, ``elements`` and text ``blocks`` in page order."""

    def __init__(self, html: str) -> None:
        self.root = Element("", "", None, furniture=False)
        self.elements, self.tokens = [self.root], [self.root.token]
        self.blocks: list[Block] = []
        self._element, self._unseen = self.root, False
        self._open: list[tuple[str, bool]] = []
        self._n_open: dict[str, int] = defaultdict(int)
        self._texts: list[str] = []
        self._linked = 0

        leading_text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(parts)] * 5, strict=True):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._end_innermost()
        self._end_block()
        self.tokens.append(self.root.token + 1)
        self._measure()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "hr":
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        needs_parsing = attributes and _RELEVANT_ATTRIBUTE.search(attributes)
        names, hidden = (
            _parse_names_and_hidden_flag(attributes) if needs_parsing else ([], False)
        )
        has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(names)
        if tag in BLOCKS:
            self._start_element(tag, names, has_boilerplate_name)
        else:
            hidden = hidden or has_boilerplate_name or tag in NON_TEXT_TAGS
            is_link = tag == "a" and "href" in attributes.lower()
            if not (hidden or is_link or self._n_open[tag]):
                # Skip formatting-only tags so that their end tags cannot split a text block.
                return
        self._open.append((tag, self._unseen))
        self._n_open[tag] += 1
        self._unseen |= hidden

    def _end_tag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._end_innermost() != tag:
                pass

    def _add_text(self, raw: str) -> None:
        if not self._unseen:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._texts.append(text)
            if self._n_open["a"] and self._element.tag not in HEADINGS:
                self._linked += len(text.strip())

    def _start_element(
        self, tag: str, names: list[str], has_boilerplate_name: bool
    ) -> None:
        self._end_block()
        tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            (open_tag := self._element.tag) == "p"
            or open_tag in HEADINGS
            or open_tag in tags_to_close
        ):
            self._end_innermost()
        is_site_header = (tag == "header" or "header" in names) and not self._n_open[
            "article"
        ]
        has_boilerplate_hint = (
            has_boilerplate_name or is_site_header or tag in BOILERPLATE_TAGS
        )
        is_boilerplate = has_boilerplate_hint and tag not in ("html", "body")
        self._element = Element(
            tag, names[0] if names else "", self._element, is_boilerplate
        )
        self.elements.append(self._element)
        self.tokens.append(self._element.token)

    def _end_innermost(self) -> str:
        tag, self._unseen = self._open.pop()
        if tag in BLOCKS:
            self._end_block()
            self.tokens.append(self._element.token + 1)
            self._element = self._element.parent
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._element
            token = _hash_token(f">{text}", element.token)
            self.blocks.append(
                Block(token, element, text, max(0, len(text) - self._linked))
            )
            self.tokens.append(token)
        self._texts, self._linked = [], 0

    def _measure(self) -> None:
        """Resolve boilerplate flags and aggregate character counts up the tree.

        An element's own flag is ignored if it wraps an ``h1`` or ``main`` and most of the text.
        """
        descendants = self.elements[1:]
        for block in self.blocks:
            block.element.all_chars += len(block.text)
        for element in reversed(descendants):
            element.parent.all_chars += element.all_chars
            element.parent.titled |= element.titled
        for element in descendants:
            wraps_page = element.titled and 2 * element.all_chars > self.root.all_chars
            element.furniture = element.parent.furniture or (
                element.furniture and not wraps_page
            )
        for _, element, text, prose_chars in self.blocks:
            if not element.furniture:
                element.prose += prose_chars
                element.linked += len(text) - prose_chars
        for element in reversed(descendants):
            element.parent.prose += element.prose
            element.parent.linked += element.linked


def _parse_names_and_hidden_flag(attributes: str) -> tuple[list[str], bool]:
    """Return the words in a tag's class, id and role, and whether the tag is hidden.

    Auto-generated names are excluded.
    """
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = [name.lower() for name in _NAME.findall(_GENERATED_NAME.sub("", raw_names))]
    return names, "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
