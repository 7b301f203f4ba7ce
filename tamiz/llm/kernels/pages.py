"""Page model (text blocks within elements) and main content extraction.

The site template is removed first. Markup heuristics then filter the remaining page-specific text, which
handles comments, rotating adverts, and all boilerplate on sites with too few pages to detect a template.
Boilerplate markers are only hints: those also used on layout wrappers never remove the element that contains
most of the page-specific text.
"""

import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in the text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset("li dt dd td th tr caption".split())
_LIST_TAGS = frozenset("ul ol dl table tr".split())
PROSE_TAGS = (
    HEADING_TAGS | _ITEM_TAGS | frozenset("p pre blockquote figcaption".split())
)
CONTENT_TAGS = frozenset({"article", "main"})

# Added to an element's boilerplate markers when its class, id or role also suggests main content.
MAIN_CONTENT_MARKER = "story"
_LAYOUT_NAMES = frozenset(
    "banner form header menu modal notice sidebar social widget".split()
)
# Text length differences below this many characters are too small to identify the main content.
_MIN_LEAD_MARGIN = 20


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning blocks `start` to `end`. `digest` hashes all tags and text in its subtree."""

    tag: str
    parent: "Element | None" = None
    start: int = 0
    furniture_names: frozenset[str] = frozenset()
    in_content: bool = False
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def may_hold_story(self) -> bool:
        """Whether the element's boilerplate markers, if any, are also used on main content wrappers."""
        return (
            self.furniture_names <= _LAYOUT_NAMES
            or MAIN_CONTENT_MARKER in self.furniture_names
        )

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all blocks of `other`."""
        return self.start <= other.start and other.end <= self.end


class Block(NamedTuple):
    """Text directly inside an element, with its number of non-link characters."""

    element: Element
    text: str
    n_plain: int


class _BlockSelection:
    """A mutable mask of the currently selected blocks of a page."""

    def __init__(self, blocks: list[Block]) -> None:
        self.blocks = blocks
        self.is_kept = bytearray([1]) * len(blocks)

    def drop(self, elements: Iterable[Element]) -> None:
        for element in elements:
            self.is_kept[element.start : element.end] = bytes(
                element.end - element.start
            )

    def narrow(self, elements: Iterable[Element]) -> None:
        previous_mask, self.is_kept = self.is_kept, bytearray(len(self.blocks))
        for element in elements:
            self.is_kept[element.start : element.end] = previous_mask[
                element.start : element.end
            ]

    def has_any(self, start: int, end: int) -> bool:
        return self.is_kept.find(1, start, end) >= 0

    def _total(self, values: Iterable[int]) -> Callable[[Element], int]:
        prefix_sums = list(
            itertools.accumulate(map(int.__mul__, self.is_kept, values), initial=0)
        )
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]

    def sizes(self) -> Callable[[Element], int]:
        """Return a function that counts an element's non-link characters in a snapshot of the selection."""
        return self._total(block.n_plain for block in self.blocks)

    def headlines(self) -> Callable[[Element], int]:
        """Return a function that counts an element's `h1` blocks in a snapshot of the selection."""
        return self._total(block.element.tag == "h1" for block in self.blocks)


def _find_outermost_elements(elements: Iterable[Element]) -> list[Element]:
    outermost: list[Element] = []
    for element in elements:
        if not outermost or not outermost[-1].holds(element):
            outermost.append(element)
    return outermost


@dataclass
class Page:
    """A parsed page: its elements in document order, starting with the root, and its text blocks."""

    elements: list[Element]
    blocks: list[Block]

    def subtrees(self) -> dict[Element, int]:
        """Return a key for each element with text, which is odd if it looks like content, even with layout markers."""
        (root, *elements), content_and_ancestors = self.elements, set()
        for element in reversed(elements):
            if element.in_content or element in content_and_ancestors:
                content_and_ancestors.update((element, element.parent))

        def looks_like_content(element: Element) -> bool:
            is_dominant = 2 * element.n_chars > root.n_chars and element.may_hold_story
            return (
                element.tag in PROSE_TAGS
                or element in content_and_ancestors
                or is_dominant
            )

        return {
            element: element.digest & ~1 | looks_like_content(element)
            for element in elements
            if element.n_chars
        }

    def main_blocks(
        self, template: frozenset[int] = frozenset()
    ) -> tuple[list[str], int]:
        """Return the main text blocks and the number of blocks removed for being in a `template` subtree."""
        template_elements = (
            _find_outermost_elements(
                e for e, key in self.subtrees().items() if key in template
            )
            if template
            else []
        )
        flagged = [element for element in self.elements if element.furniture_names]
        selection = _BlockSelection(self.blocks)
        selection.drop(template_elements)
        selection.drop(element for element in flagged if not element.may_hold_story)
        content_roots = self._narrow_to_marked(selection)
        if ambiguous := [
            element
            for element in flagged
            if selection.has_any(element.start, element.end)
        ]:
            self._drop_beside_story(
                selection, ambiguous, content_roots, knows_site=bool(template)
            )
        n_restored = self._restore_own_parts(selection, template_elements)
        texts = [
            block.text for block in itertools.compress(self.blocks, selection.is_kept)
        ]
        return (
            texts,
            sum(element.end - element.start for element in template_elements)
            - n_restored,
        )

    def _narrow_to_marked(self, selection: _BlockSelection) -> list[Element]:
        """Restrict the selection to the `main` or `article` elements with the main content, if any, and return them.

        Articles qualify if they contain all `h1` headings or most of the text; otherwise they are treated as
        teasers. An article nested in the main content is treated as a reader comment.
        """
        root = self.elements[0]
        text_length = selection.sizes()
        count_h1 = selection.headlines()
        scope = max(
            (e for e in self.elements if e.tag == "main" and text_length(e)),
            key=text_length,
            default=root,
        )
        all_articles = [
            element
            for element in self.elements
            if element.tag == "article" and scope.holds(element)
        ]
        articles = _find_outermost_elements(
            element
            for element in all_articles
            if selection.has_any(element.start, element.end)
        )
        n_article_chars = sum(map(text_length, articles))
        main_articles = [
            article for article in articles if count_h1(article) == count_h1(scope) > 0
        ]
        main_articles = main_articles or (
            articles if 2 * n_article_chars >= text_length(scope) else []
        )
        if not main_articles and (
            count_h1(scope)
            or 3 * n_article_chars < text_length(scope) - _MIN_LEAD_MARGIN
        ):
            selection.drop(articles)
        for article in main_articles:
            nested = _find_outermost_elements(
                other
                for other in all_articles
                if other is not article and article.holds(other)
            )
            if sum(map(text_length, nested)) < text_length(article):
                selection.drop(
                    other
                    for other in nested
                    if not count_h1(other) == count_h1(article) > 0
                )
        selection.narrow(main_articles or [scope])
        return main_articles or [scope] * (scope is not root)

    def _drop_beside_story(
        self,
        selection: _BlockSelection,
        ambiguous: list[Element],
        content_roots: list[Element],
        knows_site: bool,
    ) -> None:
        """Drop `ambiguous` elements unless they contain a content root, most of the text, or the content's heading."""
        root = self.elements[0]
        text_length = selection.sizes()
        count_h1 = selection.headlines()

        def contains_most_text(element: Element) -> bool:
            n_other_chars = text_length(root) - text_length(element)
            return text_length(element) > n_other_chars + min(
                n_other_chars, _MIN_LEAD_MARGIN
            )

        def is_content_header(element: Element) -> bool:
            if "header" not in element.furniture_names or count_h1(element) < count_h1(
                element.parent
            ):
                return False
            blocks = self.blocks[element.start : element.end]
            is_top_level = element.parent.tag in ("", "body")
            has_heading = any(
                block.element.tag in HEADING_TAGS and block.n_plain for block in blocks
            )
            return has_heading and (
                knows_site if is_top_level else contains_most_text(element.parent)
            )

        selection.drop(
            e
            for e in ambiguous
            if not (
                any(map(e.holds, content_roots))
                or contains_most_text(e)
                or is_content_header(e)
            )
        )

    def _restore_own_parts(
        self, selection: _BlockSelection, template_elements: list[Element]
    ) -> int:
        """Restore recurring list items and headings that belong to page-specific content; return the block count.

        For example, "Ingredients" and "salt" recur across recipes but are not part of the site template.
        Links and standalone notices are, so they stay removed.
        """

        def is_content_item(element: Element) -> bool:
            parent = element.parent
            return (
                element.tag in _ITEM_TAGS
                and parent.tag in _LIST_TAGS
                and selection.has_any(parent.start, parent.end)
            )

        def is_content_heading(element: Element) -> bool:
            next_index = element.end
            if (
                element.tag not in HEADING_TAGS
                or next_index == element.parent.end
                or not selection.is_kept[next_index]
            ):
                return False
            next_tag = self.blocks[next_index].element.tag
            is_within_content = element.in_content or selection.has_any(
                0, element.start
            )
            return is_within_content and (
                next_tag not in HEADING_TAGS or next_tag > element.tag
            )

        n_restored = 0
        for element in reversed(template_elements):
            blocks = self.blocks[element.start : element.end]
            if not element.furniture_names and (
                is_content_item(element) or is_content_heading(element)
            ):
                if any(block.n_plain for block in blocks):
                    selection.is_kept[element.start : element.end] = [1] * len(blocks)
                    n_restored += len(blocks)
        return n_restored

    def digest_of_main_text(self) -> int:
        """Hash the main text, so that copies of an article get the same digest regardless of their adverts."""
        return xxhash.xxh3_64_intdigest("\n".join(self.main_blocks()[0]).encode()) >> 1
