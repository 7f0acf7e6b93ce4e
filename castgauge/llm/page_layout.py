"""Classify a page's text blocks by region: boilerplate (furniture), main body, fringe of the body, or elsewhere."""

import re
from collections import Counter
from collections.abc import Collection
from enum import Enum, auto
from itertools import compress

from castgauge.llm.html_blocks import HEADINGS, Block, Element, parse_text_blocks

# Elements that group blocks within a text rather than delimit a separate text.
_GROUPING_TAGS = frozenset("blockquote dd dl figure li ol section ul".split())
# Elements that may wrap a whole page even though their tag or name suggests boilerplate.
_FRAME_TAGS = frozenset("article div form main section".split())
# Headings that commonly start a post-article section.
_POST_ARTICLE_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|responses?|replies)( \(\d+\))?|related( (articles|posts|stories))?|leave a \w+",
    re.IGNORECASE,
)
# Body detection score multipliers for text in marked content, in an `article` element, and in the title's container.
_CONTENT_BONUS = 3
_ARTICLE_BONUS = 10
_TITLE_BONUS = 10


class Region(Enum):
    """A block's page region. FRINGE is ambiguous: a matching sibling of the body, or its leading or trailing blocks."""

    FURNITURE = auto()
    BODY = auto()
    TITLE_BEFORE_BODY = auto()
    FRINGE = auto()
    ELSEWHERE = auto()


def _non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


class PageLayout:
    """A page's text `blocks`, with the region of each in `places`.

    The body is the container that directly holds the most prose, expanded to its enclosing marked content element.
    `is_marked` indicates whether there is such an element.
    """

    def __init__(self, html: str):
        self.blocks = parse_text_blocks(html)
        self._sizes = self._block_counts()
        self._titles = [
            block.element for block in self.blocks if block.element.tag == "h1"
        ]
        boilerplate_mask = self._furniture()
        body = self._body(boilerplate_mask)
        self.is_marked = body is not None and body.content is not None
        regions = self._around(body) if body else [Region.ELSEWHERE] * len(self.blocks)
        self.places = [
            Region.FURNITURE if excluded else region
            for region, excluded in zip(regions, boilerplate_mask)
        ]

    def _block_counts(self) -> dict[Element, int]:
        """Count the blocks under each non-empty element, with parents ordered before their children."""
        counts = {}
        for block in self.blocks:
            unvisited = []
            element = block.element
            while element is not None and element not in counts:
                unvisited.append(element)
                element = element.parent
            counts |= dict.fromkeys(reversed(unvisited), 0)
            counts[block.element] += 1
        for element in reversed(counts):
            if element.parent is not None:
                counts[element.parent] += counts[element]
        return counts

    def _within(self, ancestors: Collection[Element]) -> list[bool]:
        descendants = set(ancestors)
        for element in self._sizes if descendants else ():
            if element.parent in descendants:
                descendants.add(element)
        return [block.element in descendants for block in self.blocks]

    def _frame(self) -> Element | None:
        """Find the page wrapper, if any: a boilerplate element with most text and the title or all marked content."""
        char_counts = Counter()
        with_content = set()
        for block in self.blocks:
            wrapper, content = block.element.furniture, block.element.content
            char_counts[wrapper] += _non_link_chars(block)
            if content is not None and (
                wrapper is None or wrapper.may_frame and content.depth > wrapper.depth
            ):
                with_content.add(wrapper)
        with_title = [title.furniture for title in self._titles]
        if None in with_content or with_title[-1:] == [None]:
            return None
        candidates = {
            *with_title[-1:],
            *(wrapper for wrapper in with_title if wrapper and wrapper.may_frame),
        }
        candidates |= set() if None in with_title else with_content
        wrappers = (
            wrapper
            for wrapper in char_counts
            if wrapper in candidates and wrapper.tag in _FRAME_TAGS
        )
        return max([None, *wrappers], key=lambda wrapper: char_counts[wrapper])

    def _furniture(self) -> list[bool]:
        """Flag the blocks in boilerplate elements (other than the page wrapper) or in post-article sections."""
        wrapper = self._frame()
        first_children = {element.parent: element for element in reversed(self._sizes)}
        post_article_sections = {
            block.element.parent
            for block in self.blocks[1:]
            if block.element.tag in HEADINGS - {"h1"}
            and first_children[block.element.parent] is block.element
            and _POST_ARTICLE_HEADING.fullmatch(block.text)
        }
        marked = (
            block.element.furniture not in (None, wrapper) for block in self.blocks
        )
        return [
            is_marked or in_section
            for is_marked, in_section in zip(
                marked, self._within(post_article_sections)
            )
        ]

    def _body(self, boilerplate_mask: list[bool]) -> Element | None:
        title_parents = {title.parent for title in self._titles}
        containers = {}
        for element, size in self._sizes.items():
            is_grouping = element.tag in _GROUPING_TAGS and element not in title_parents
            use_parent = (
                size == 1 or is_grouping or element.block is not element
            ) and element.content is not element
            containers[element] = (
                containers[element.parent] if use_parent and element.parent else element
            )
        in_title_container = self._within({containers[title] for title in self._titles})
        scores = Counter()
        for block, excluded, has_title in zip(
            self.blocks, boilerplate_mask, in_title_container
        ):
            content = block.element.content
            bonus = (
                1
                if content is None
                else _ARTICLE_BONUS if content.tag == "article" else _CONTENT_BONUS
            )
            if not excluded:
                scores[containers[block.element]] += (
                    _non_link_chars(block) * bonus * (_TITLE_BONUS if has_title else 1)
                )
        best_container = max(+scores, key=scores.get, default=None)
        if best_container is None or best_container.content is None:
            return best_container
        # Marked content nested in an article is only part of the body, so expand to the enclosing article.
        ancestor = best_container.content
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent.content
        return ancestor or best_container.content

    def _around(self, body: Element) -> list[Region]:
        key = body.parent, body.tag, body.classes
        siblings = [
            other
            for other in self._sizes
            if body.classes and (other.parent, other.tag, other.classes) == key
        ]
        # Matching siblings marked as content form one text; whole articles and unmarked containers may be unrelated.
        in_body = self._within(
            [body, *siblings] if self.is_marked and body.tag != "article" else [body]
        )
        tags = [block.element.tag for block in self.blocks]
        regions = [
            (
                Region.BODY
                if is_body
                else Region.FRINGE if in_sibling else Region.ELSEWHERE
            )
            for is_body, in_sibling in zip(in_body, self._within(siblings))
        ]
        preceding_titles = [
            index for index in range(in_body.index(True)) if tags[index] == "h1"
        ]
        if preceding_titles and "h1" not in compress(tags, in_body):
            regions[preceding_titles[-1]] = Region.TITLE_BEFORE_BODY
        # An unmarked body may span the whole page, so blocks before or after its paragraphs are ambiguous.
        prose_indices = [
            index
            for index, tag in enumerate(tags)
            if in_body[index] and tag in ("h1", "p")
        ]
        if not self.is_marked and len(prose_indices) > 1:
            for index in (
                *range(prose_indices[0]),
                *range(prose_indices[-1] + 1, len(tags)),
            ):
                regions[index] = (
                    Region.FRINGE
                    if in_body[index] and tags[index] == "div"
                    else regions[index]
                )
        return regions
