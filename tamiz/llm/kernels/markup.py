"""Parse HTML into text blocks, each linked to the subtree hashes of its enclosing elements."""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

from tamiz.llm.kernels.pages import (
    CONTENT_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    MAIN_CONTENT_MARKER,
    Block,
    Element,
    Page,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Splits a page on markup. Comments, declarations and elements without visible text leave the tag groups empty.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
# Python rejects very long integer strings. It is safe to strip leading zeros and truncate to eight digits,
# which is already beyond the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DISPLAY_NONE = re.compile(r"(?<![\w-])display\s*:\s*none")

# HTML tags grouped by their role in the page.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | CONTENT_TAGS
    | frozenset(
        "body div section ul ol dl table figure address details summary fieldset center hgroup".split()
    )
)
_INLINE_BOILERPLATE_TAGS = frozenset({"button", "select", "svg"})
_INLINE_WRAPPER_TAGS = frozenset("span ins a b i em strong small font label".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_ADVERT_NAMES = frozenset("ad ads advert advertisement sponsored promo".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer contentinfo sidebar complementary widget related share social newsletter"
    " cookie cookies consent notice popup modal comment comments".split()
)
# Shape, position and collection words, ignored because the preceding word carries the meaning: "sidebar-right".
_QUALIFIER_WORDS = frozenset(
    "area bar block body bottom box button buttons container content form icons inner item items left links list"
    " main media page panel posts articles stories primary right secondary section signup site slot top unit"
    " wrap wrapper".split()
)
# Prefixes that describe an element's contents or topic rather than its role: "has-sidebar".
_MODIFIER_WORDS = frozenset("has no with without tag category".split())
_MAIN_CONTENT_NAMES = frozenset(
    "article content entry layout main page post story wrapper".split()
)


def _extract_boilerplate_keywords(attribute: str, name: str) -> frozenset[str]:
    """Return the boilerplate keywords in a class, id or role, provided its last non-qualifier word is a keyword.

    For example, "related-work" yields none. An id is often generated from a heading, so it only counts if all
    of its non-qualifier words are keywords.
    """
    words = [
        word for word in re.findall("[a-z]{2,}", name) if word not in _QUALIFIER_WORDS
    ]
    if not words or words[0] in _MODIFIER_WORDS:
        return frozenset()
    is_boilerplate = _BOILERPLATE_NAMES.issuperset(
        words if attribute == "id" else words[-1:]
    )
    return _BOILERPLATE_NAMES.intersection(words) if is_boilerplate else frozenset()


@functools.lru_cache(maxsize=1024)
def _get_boilerplate_markers(tag: str, attributes: str) -> frozenset[str]:
    """Return an element's boilerplate markers, plus `MAIN_CONTENT_MARKER` if another name suggests main content."""
    markers = _BOILERPLATE_TAGS & {tag}
    has_content_name = False
    for attribute, value in _ATTRIBUTE.findall(
        attributes.lower() if tag != "body" else ""
    ):
        if attribute in ("class", "role") or (
            attribute == "id" and tag not in HEADING_TAGS
        ):
            names = value.strip("\"'").split()
            markers = markers.union(
                *(_extract_boilerplate_keywords(attribute, name) for name in names)
            )
            has_content_name |= (
                tag not in _BOILERPLATE_TAGS
                and not _MAIN_CONTENT_NAMES.isdisjoint(names)
            )
        elif attribute == "hidden" or (
            attribute == "style" and _DISPLAY_NONE.search(value)
        ):
            return frozenset({"hidden"})
    return markers | {MAIN_CONTENT_MARKER} if markers and has_content_name else markers


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    """Return whether an inline element is a form control, an SVG, an advert or hidden text.

    Other markers are ignored, since a class such as "comment" can appear in a code listing.
    """
    if attributes and tag in _INLINE_WRAPPER_TAGS:
        markers = _get_boilerplate_markers(tag, attributes)
        return "hidden" in markers or not markers.isdisjoint(_ADVERT_NAMES)
    return tag in _INLINE_BOILERPLATE_TAGS


@dataclass
class _SkippedElement:
    """An inline element being skipped, with counts of the tags open inside it, including its own."""

    tag: str
    n_open: Counter[str] = field(default_factory=Counter)

    def swallows(self, tag: str, is_closing: bool, reader: "_Reader") -> bool:
        """Update the open-tag counts and return whether the skipped element continues past this tag.

        An unclosed element ends with its enclosing block or at the start of an `article` or `main` element.
        """
        if tag != self.tag and tag not in _BLOCK_TAGS:
            return True
        if is_closing and not self.n_open[tag]:
            return not reader.n_open[tag]
        if (
            not is_closing
            and tag != self.tag
            and (tag in CONTENT_TAGS or reader.is_ended_by(tag))
        ):
            return False
        self.n_open[tag] += -1 if is_closing else 1
        return self.n_open[self.tag] > 0


class _Reader:
    """Builds a `Page` from tags and text, implicitly closing elements like a browser and ignoring stray end tags."""

    def __init__(self, seed: int) -> None:
        self.seed = seed
        self.current = Element("")
        self.page = Page([self.current], [])
        self.pending: list[str] = []
        self.n_plain, self.in_link = 0, False
        self.n_open = dict.fromkeys(_BLOCK_TAGS, 0)

    def add_text(self, text: str) -> None:
        self.pending.append(
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if not self.in_link:
            self.n_plain += len(text.strip())

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.current.parts.append(text)
                self.current.n_chars += len(text)
                self.page.blocks.append(
                    Block(self.current, text, min(self.n_plain, len(text)))
                )
            self.pending, self.n_plain = [], 0

    def is_ended_by(self, tag: str) -> bool:
        """Return whether opening a block with this tag implicitly closes the current element."""
        return self.current.tag == "p" or (
            self.current.tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
        )

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.is_ended_by(tag):
            self.close(self.current.tag)
        parent = self.current
        markers = _get_boilerplate_markers(tag, attributes)
        if parent.in_content and "header" in markers:
            markers = frozenset()
        self.current = Element(
            tag,
            parent,
            len(self.page.blocks),
            markers,
            parent.in_content or tag in CONTENT_TAGS,
        )
        self.page.elements.append(self.current)
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        self.in_link, self.page.elements[0].end = False, len(self.page.blocks)
        while (closed := self.current).parent:
            closed.end = len(self.page.blocks)
            content = "\0".join([closed.tag, *closed.parts]).encode()
            closed.digest = xxhash.xxh3_64_intdigest(content, self.seed) >> 1
            self.current = closed.parent
            self.current.parts.append(str(closed.digest))
            self.current.n_chars += closed.n_chars
            self.n_open[closed.tag] -= 1
            if closed.tag == tag:
                break


def parse_page(source: str, seed: int = 0) -> Page:
    """Parse any string as HTML. Subtree hashes exclude attributes, and `seed` salts them per site."""
    reader = _Reader(seed)
    parts = _MARKUP.split(source)
    skipped = None
    for text, closing, tag, attributes in zip(
        parts[::5], [*parts[2::5], "/"], [*parts[3::5], ""], [*parts[4::5], ""]
    ):
        if text and not skipped:
            reader.add_text(text)
        if not tag:
            continue
        tag = tag.lower()
        if skipped and skipped.swallows(tag, bool(closing), reader):
            continue
        skipped = None
        if tag in _BLOCK_TAGS:
            if not closing:
                reader.open(tag, attributes)
            elif reader.n_open[tag]:
                reader.close(tag)
        elif tag == "br":
            reader.pending.append(" ")
        elif tag == "hr":
            reader.end_block()
        elif (
            not closing
            and not attributes.endswith("/")
            and _is_inline_boilerplate(tag, attributes)
        ):
            skipped = _SkippedElement(tag, Counter([tag]))
        elif tag == "a":
            reader.in_link = not closing
    reader.close("")
    return reader.page
