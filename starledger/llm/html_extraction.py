"""Extract the main content of web pages, using per-host templates to remove boilerplate.

Static template text is dropped. The article is the template slot containing most of the prose
that varies between pages. Slots are scored across the whole host, so one long ad or comment thread
does not outweigh a short article. Slots with high link density are treated as menus.

Semantic markup is also used: ``article`` elements, and boilerplate markers such as ``nav`` or
``class="comments"``. Elements not covered by a template are scored on their own content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import flat_map
from starledger.llm.html_templates import MIN_PAGES, MIN_SHARE, infer_templates
from starledger.llm.html_tokens import (
    CONTAINERS,
    NUMBERED_TAGS,
    PARAGRAPHS,
    Block,
    Element,
    Page,
)
from starledger.llm.urls import extract_host
from starledger.operators.skew import salted_join

# The article search descends into a slot that exceeds this share of its parent's variable prose.
MAIN_SHARE = 0.6
# Score multiplier for prose in elements that contain the page's headline.
HEADLINE_WEIGHT = 3


class _TemplateToken(NamedTuple):
    token_class: int
    prose: int
    linked: int


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extract ``page_id, url, text, n_chars`` from each ``page_id, url, html`` row.

    Article blocks are joined with blank lines in document order, and ``br`` becomes a space. Null
    HTML and pages without an article produce empty text. Ties between article candidates resolve
    to the first. Pages without a host have no template, and duplicate pages count once in template
    inference. Every row is processed, even with a null or duplicate id. Extra columns are ignored.
    Empty input produces empty output.
    """
    host = extract_host("url").alias("host")
    pages_with_host = pages.select(host, F.col("page_id").cast("long"), "url", "html")
    templates = infer_templates(pages_with_host, min_pages, min_share)
    pages_with_template = salted_join(
        pages_with_host, templates, "host", ["page_id", "url"], "left"
    ).drop("host")
    return flat_map(
        pages_with_template,
        _extract_page_text,
        "page_id long, url string, text string, n_chars long",
    )


def _extract_page_text(
    page_id: int | None,
    url: str | None,
    html: str | None,
    tokens: list[int] | None,
    *facts: list,
) -> Iterator[tuple]:
    page = Page(html or "")
    template = (
        dict(zip(tokens, map(_TemplateToken, *facts), strict=True)) if tokens else {}
    )
    text = "\n\n".join(block.text for block in _TemplateSlots(page, template).article())
    yield page_id, url, text, len(text)


class _TemplateSlots:
    """Matches a page against its host's template to separate content from boilerplate."""

    def __init__(self, page: Page, template: Mapping[int, _TemplateToken]) -> None:
        self._page, self._template = page, template
        self._data: list[Block] = []
        self._printed: Counter[Element] = Counter()
        for block in page.blocks:
            text_token = template.get(block.token)
            tag_token = template.get(block.element.token)
            if not (
                text_token
                and tag_token
                and text_token.token_class == tag_token.token_class
            ):
                self._data.append(block)
            elif not block.element.furniture:
                self._printed[block.element] += block.prose
        # In the site header, a template is needed to distinguish a headline from the site name.
        self._headlines = [
            block
            for block in self._data
            if block.element.tag == "h1"
            if not block.element.furniture or block.element.token in template
        ]
        self._headlined = {block.element for block in self._headlines}
        for element in reversed(page.elements[1:]):
            if element in self._printed:
                self._printed[element.parent] += self._printed[element]
            if element in self._headlined:
                self._headlined.add(element.parent)

    def article(self) -> list[Block]:
        main_slot = self._main_slot()
        if not self._changing_prose(main_slot) and self._printed[main_slot]:
            # An article shared by all of a host's pages looks static, so retry without the template.
            return _TemplateSlots(self._page, {}).article()
        content_elements = {main_slot}
        for element in self._page.elements:
            if (
                element.parent in content_elements
                and not element.furniture
                and not self._is_menu(element)
            ):
                content_elements.add(element)
        if (
            self._headlines
            and main_slot not in self._headlined
            and main_slot.tag != "article"
        ):
            content_elements.add(self._headlines[0].element)
        return [block for block in self._data if block.element in content_elements]

    def _main_slot(self) -> Element:
        """Return the best ``article`` element, falling back to the innermost dominant slot."""
        if article := self._declared("article"):
            return article
        slot = self._declared("main") or self._page.root
        while not {"h1", "p"} <= {
            child.tag for child in slot.children if self._changing_prose(child)
        }:
            best_child = max(
                filter(self._may_hold_all, slot.children),
                key=self._weight,
                default=None,
            )
            if best_child is None:
                break
            remaining_prose = max(
                0, self._changing_prose(slot) - self._changing_prose(best_child)
            )
            if self._weight(best_child) <= MAIN_SHARE * (
                self._weight(best_child) + remaining_prose
            ):
                break
            slot = best_child
        return slot

    def _may_hold_all(self, element: Element) -> bool:
        """Check whether ``element`` could contain the entire article.

        An element that shares its label with siblings may be just one section, so it qualifies
        only if it is part of the template layout.
        """
        has_unique_label = element.parent.n_labelled[element.label] == 1
        in_layout = element.tag in NUMBERED_TAGS and element.token in self._template
        return element.tag in CONTAINERS and (has_unique_label or in_layout)

    def _declared(self, tag: str) -> Element | None:
        candidates = (
            element
            for element in self._page.elements
            if element.tag == tag and element.prose
        )
        return max(
            candidates,
            key=lambda e: (e in self._headlined, self._weight(e)),
            default=None,
        )

    def _changing_prose(self, element: Element) -> int:
        typical_prose = (
            self._template.get(element.token, element).prose if element.prose else 0
        )
        return max(0, typical_prose - self._printed[element])

    def _weight(self, element: Element) -> int:
        factor = HEADLINE_WEIGHT if element in self._headlined else 1
        return factor * self._changing_prose(element)

    def _is_menu(self, element: Element) -> bool:
        stats = self._template.get(element.token, element)
        return element.tag not in PARAGRAPHS and stats.linked > 2 * stats.prose
