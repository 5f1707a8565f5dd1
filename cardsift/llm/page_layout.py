"""Markup heuristics that separate a single page's main content from its boilerplate.

Cross-page repetition cannot detect boilerplate that differs on every page, such as reader comments,
and detects nothing on a single-page host. These rules select among the text blocks that remain
after repeated blocks are removed.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable

from cardsift.llm.html_blocks import Block, Element, parse_blocks

# HTML tags, and keywords in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer header "
    "hidden masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that make up prose, as opposed to the containers around it.
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_CONTAINER_TAGS = frozenset(["article", "div", "section"])
# Below this share of the text, an element is treated as a title box or teaser, regardless of tags.
_MIN_CONTENT_SHARE = 0.15
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Page:
    """A page's text blocks, with its elements classified as boilerplate or marked-up content."""

    def __init__(self, html: str) -> None:
        self._lay_out(*parse_blocks(html))

    def outline(self) -> str:
        """Serialize the page structure to JSON, excluding the block texts."""
        index_of = {element: index for index, element in enumerate(self.elements)}
        elements = [
            (e.tag, e.names, index_of.get(e.parent), e.slot) for e in self.elements
        ]
        return json.dumps(
            [elements, [(index_of[b.element], b.n_linked) for b in self.blocks]]
        )

    @classmethod
    def restored(cls, outline: str, texts: list[str]) -> Page:
        """Rebuild a page from its ``outline`` and block texts without reparsing the HTML."""
        (element_rows, block_rows), elements = json.loads(outline), []
        for tag, names, parent, slot in element_rows:
            elements.append(
                Element(tag, names, None if parent is None else elements[parent], slot)
            )
        blocks = [
            Block(text, elements[i], n_linked)
            for text, (i, n_linked) in zip(texts, block_rows)
        ]
        page = cls.__new__(cls)
        page._lay_out(elements, blocks)
        return page

    def _lay_out(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements, self.blocks = elements, blocks
        self._furniture: set[Element] = set()
        self._in_main: set[Element] = set()
        # Maps each element inside an article to its outermost enclosing article.
        self._article_of: dict[Element, Element] = {}

        wrappers = self._wrappers()
        headers = set()
        for element in self.elements[1:]:
            words = {word.lower() for word in _NAME_WORD_RE.findall(element.names)}
            markers = (words & _BOILERPLATE_KEYWORDS) | (
                {element.tag} & _BOILERPLATE_TAGS
            )
            parent = element.parent
            is_content_header = markers == {"header"} and self._is_declared(parent)
            if is_content_header or (parent in headers and not markers):
                headers.add(element)
            elif parent in self._furniture or (markers and element not in wrappers):
                self._furniture.add(element)
                continue
            names = element.names.split()
            if (
                element.tag == "article"
                or "articleBody" in names
                or parent in self._article_of
            ):
                self._article_of[element] = self._article_of.get(parent, element)
            if element.tag == "main" or "main" in names or parent in self._in_main:
                self._in_main.add(element)
        # Within an article's own header, only the headings count as content.
        self._furniture |= {
            element for element in headers if element.tag not in _HEADING_TAGS
        }
        #: Blocks outside boilerplate elements, excluding link lists.
        self.unmarked = [
            block
            for block in self.blocks
            if block.element not in self._furniture
            and (2 * block.n_linked <= len(block.text) or self._is_linked_prose(block))
        ]

    def _is_declared(self, element: Element) -> bool:
        """Return whether the markup places the element inside an article or the main region."""
        return element in self._article_of or element in self._in_main

    def is_prose(self, block: Block) -> bool:
        """Return whether the block is plain prose directly inside a marked-up article."""
        element = block.element
        article = self._article_of.get(element)
        if article is None or element.tag == "h1":
            return article is not None
        container = (
            element.parent.parent
            if element.parent.tag in _PROSE_TAGS
            else element.parent
        )
        is_plain = element.tag in _PROSE_TAGS and not element.names
        return element is article or (container is article and is_plain)

    def main_blocks(
        self, blocks: list[Block], votes: Counter | None = None
    ) -> list[Block]:
        """Return the ``blocks`` in the largest marked-up article, or else in the best container.

        Containers are ranked by the ``votes`` their paragraphs' slot received from the host's
        pages, then by whether they contain the headline, then by text length.
        """
        if not blocks:
            return []
        if article := self._main_article(blocks):
            body = [
                block
                for block in blocks
                if self._article_of.get(block.element) is article
            ]
        else:
            best = self._best_container(blocks, votes or Counter())
            # An article may be split across several containers with the same slot.
            sections = {
                block.element.parent
                for block in blocks
                if block.element.tag in _PROSE_TAGS
            }
            selected = self._with_descendants(
                {best} | {s for s in sections if s.slot == best.slot}
            )
            body = [block for block in blocks if block.element in selected]
        return _prepend_headline(blocks, body)

    def without_boxes(
        self, body: list[Block], boilerplate: Container[Block]
    ) -> list[Block]:
        """Return ``body`` without the containers under a boilerplate heading, such as comments."""
        headings = (
            block for block in self.blocks if block.element.tag in _HEADING_TAGS
        )
        sections = {block.element.parent for block in headings if block in boilerplate}
        node = next(
            (block.element for block in body if block.element.tag not in _HEADING_TAGS),
            None,
        )
        while node:
            sections.discard(node)
            node = node.parent
        containers = {
            e
            for e in self.elements
            if e.parent in sections and e.tag in _CONTAINER_TAGS
        }
        excluded = self._with_descendants(containers)
        return [
            block
            for block in body
            if block.element not in excluded or block.element.tag == "h1"
        ]

    def _main_article(self, blocks: list[Block]) -> Element | None:
        """Return the largest article with a headline, falling back to those without one.

        To rule out teasers, a fallback must be large enough and the only article in its slot.
        """
        sizes = _sum_text_lengths(
            blocks, (self._article_of.get(block.element) for block in blocks)
        )
        min_size = _MIN_CONTENT_SHARE * sizes.total()
        sizes.pop(None, None)
        slot_counts = Counter(article.slot for article in sizes)
        has_headline = {
            self._article_of.get(b.element) for b in blocks if b.element.tag == "h1"
        }
        titled = [article for article in sizes if article in has_headline]
        fallbacks = [
            a for a in sizes if slot_counts[a.slot] == 1 and sizes[a] >= min_size
        ]
        return max(titled or fallbacks, key=sizes.get, default=None)

    def _best_container(self, blocks: list[Block], votes: Counter) -> Element:
        blocks = [block for block in blocks if block.element in self._in_main] or blocks
        containers = self._holders(blocks)
        elements_by_container = defaultdict(list)
        for block, container in zip(blocks, containers):
            elements_by_container[container].append(block.element)
        sizes = _sum_text_lengths(blocks, containers)
        min_size = _MIN_CONTENT_SHARE * max(sizes.values())

        def rank_key(container: Element) -> tuple:
            elements = elements_by_container[container]
            is_titled = (
                0 < sum(element.tag == "h1" for element in elements) < len(elements)
            )
            n_votes = max(votes[element.slot] for element in elements)
            return n_votes, is_titled and sizes[container] >= min_size, sizes[container]

        return max(elements_by_container, key=rank_key)

    def _is_linked_prose(self, block: Block) -> bool:
        return block.element.tag == "h1" or (
            self.is_prose(block) and block.element.tag != "li"
        )

    def _wrappers(self) -> set[Element]:
        """Return the content's wrappers, whose names describe the page layout, not their role."""
        sizes = _sum_text_lengths(self.blocks, (block.element for block in self.blocks))
        has_main = set()
        has_headline = set()
        has_paragraph = set()
        for element in reversed(self.elements):
            sizes[element.parent] += sizes[element]
            for has_tag, tag in (
                (has_main, "main"),
                (has_headline, "h1"),
                (has_paragraph, "p"),
            ):
                if element.tag == tag or element in has_tag:
                    has_tag.update((element, element.parent))
        large = {e for e in has_headline & has_paragraph if 2 * sizes[e] > sizes[None]}
        titled = {e for e in has_headline if e and e.tag == "article"}
        return has_main | large | titled | {e for e in self.elements if e.tag == "body"}

    def _holders(self, blocks: list[Block]) -> list[Element]:
        """Return each block's container.

        Siblings that share a slot and contain bare text are treated as paragraphs of their parent.
        """
        container_of = {}
        for element in self.elements:
            container_of[element] = (
                container_of[element.parent] if element.tag in _PROSE_TAGS else element
            )
        sibling_counts = Counter(
            (e.parent, e.slot) for e in {block.element for block in blocks}
        )
        return [
            container_of[
                (
                    element.parent
                    if sibling_counts[element.parent, element.slot] > 1
                    else element
                )
            ]
            for element in (block.element for block in blocks)
        ]

    def _with_descendants(self, roots: set[Element]) -> set[Element]:
        result = set(roots)
        for element in self.elements:
            if element.parent in result:
                result.add(element)
        return result


def _sum_text_lengths(
    blocks: list[Block], containers: Iterable[Element | None]
) -> Counter:
    sizes = Counter()
    for block, container in zip(blocks, containers):
        sizes[container] += len(block.text)
    return sizes


def _prepend_headline(blocks: list[Block], body: list[Block]) -> list[Block]:
    """Prepend the nearest preceding headline to ``body`` unless it already contains one."""
    if any(block.element.tag == "h1" for block in body):
        return body
    preceding = blocks[: blocks.index(body[0])]
    return [block for block in preceding if block.element.tag == "h1"][-1:] + body
