"""Parse a web page into a stream of tags and words, and into text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from hotcells.llm.markup import (
    ARTICLE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    NON_TOKEN_TAGS,
    PROSE_TAGS,
    VOID_TAGS,
    ElementInfo,
    classify_start_tag,
    split_name,
    tokenize_html,
)

# Matches the title of a comment thread in English, German, Spanish or French.
THREAD_TITLE = re.compile(
    r"(?:\d+ |no |reader |leave a )?(?:comments?|responses?|repl(?:y|ies)|kommentare?|antworten"
    r"|comentarios?|respuestas?|commentaires?|réponses?)(?: \(\d+\))? ?:?".encode(),
    re.IGNORECASE,
)

# Matches the first line of a comment: a short name followed by a verb like "says" or a date.
BYLINE = re.compile(
    r"(?:\S{1,40} ){1,4}(?:(?:wrote|says|schrieb|sagt|escribió|dice|écrit|dit) ?:"
    r"|\d{1,4}[-./]\d\d?[-./]\d{2,4}(?: \d\d?:\d\d)?|\d+ [a-z]+ ago)".encode()
)

# Elements whose end tag may be omitted before a sibling with the same tag.
OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` to ``last`` (exclusive).

    ``path`` is a hash of the tags and classes from the root to this element, and ``said`` is the
    classification of its own markup. ``zone`` is the enclosing boilerplate (``"furniture"``) or
    header region. ``home`` is the enclosing article element, or else the nearest layout container.
    """

    tag: str
    parent: Element | None
    path: int
    said: ElementInfo
    first: int
    last: int = 0
    zone: str | None = None
    home: Element | None = None

    @property
    def is_article(self) -> bool:
        return self.said.role in ARTICLE_TAGS and self.zone != "furniture"

    @property
    def is_own_text(self) -> bool:
        """Whether the element is outside both boilerplate and non-article headers."""
        return not self.zone or (self.zone == "header" and self.home.is_article)

    @property
    def is_anonymous(self) -> bool:
        """Whether the element lacks a tag or class that would group it with its siblings."""
        return not self.said.classes and self.tag not in ("section", "body")

    def holds(self, other: Element) -> bool:
        return self.first <= other.first and other.last <= self.last


class Block(NamedTuple):
    """Text between two block tags: ``words`` single-spaced words, beginning at token ``start``."""

    text: bytes
    start: int
    words: int
    is_links: bool
    element: Element


def token_stream(source: str) -> bytes:
    """Return a page's block tags and words, separated by whitespace."""
    pieces = [
        text if tag in NON_TOKEN_TAGS else f" <{closing}{tag}> {text}"
        for closing, tag, _, text in tokenize_html(source)
    ]
    return "".join(pieces).encode()


class Page:
    """A page parsed into ``blocks``, each located in the element tree and :func:`token_stream`.

    Any text is accepted. As in a browser, missing end tags are implied and unmatched ones ignored.
    """

    def __init__(self, source: str) -> None:
        self.blocks: list[Block] = []
        self._elements = [Element("body", None, 0, ElementInfo(), 0)]
        self._open = self._elements[:]
        self._open_tags = {}
        self._texts = []
        self._tokens = 0
        self._linked = 0
        self._link_depth = 0
        for closing, tag, attributes, text in tokenize_html(source):
            if tag not in NON_TOKEN_TAGS:
                self._add_block_tag(closing, tag, attributes)
            elif tag == "a":
                self._link_depth = len(self._open) * (
                    not closing and "href" in attributes.lower()
                )
            if text:
                self._texts.append(text)
                self._linked += len(text.split()) if self._link_depth else 0
        self._end_block()
        for element in self._open:
            element.last = len(self.blocks)
        self._words = [0, *accumulate(block.words for block in self.blocks)]
        self._headlines = [
            0,
            *accumulate(block.element.tag == "h1" for block in self.blocks),
        ]
        self._find_furniture()

    def _add_block_tag(self, closing: str, tag: str, attributes: str) -> None:
        if self._texts:
            self._end_block()
        self._tokens += 1
        if closing:
            self._close(tag)
        elif tag not in VOID_TAGS:
            self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p":
            self._close("p")
        if self._open[-1].tag == tag and tag in OPTIONAL_END_TAGS:
            self._close(tag)
        info = classify_start_tag(tag, attributes)
        parent = self._open[-1]
        if tag == "footer" and parent.tag in ("blockquote", "figure"):
            info = info._replace(role=None)
        path = hash((parent.path, tag, info.classes))
        element = Element(tag, parent, path, info, len(self.blocks))
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        target_depth = max(self._open_tags.get(tag, 0) - 1, 0)
        while self._open_tags.get(tag, 0) > target_depth:
            element = self._open.pop()
            element.last = len(self.blocks)
            self._open_tags[element.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def _end_block(self) -> None:
        if words := "".join(self._texts).encode().split():
            text = b" ".join(words)
            is_mostly_links = 2 * self._linked > len(words)
            self.blocks.append(
                Block(text, self._tokens, len(words), is_mostly_links, self._open[-1])
            )
            self._tokens += len(words)
        self._texts, self._linked = [], 0

    def _find_furniture(self) -> None:
        """Mark boilerplate, ignoring names on wrappers of ``main`` or the only titled article."""
        h1_counts = self._headlines
        elements = self._elements
        self._mark_comments(
            [e for e in elements if 0 < h1_counts[e.first] == h1_counts[e.last]]
        )
        main_elements = [element for element in elements if element.said.role == "main"]
        wrappers = self._large_wrappers() | self._around_largest(main_elements)
        self._assign_zones(wrappers)
        if h1_counts[-1] and not any(e.is_own_text for e in elements if e.tag == "h1"):
            titled_articles = [
                e for e in elements if e.said.role == "article" and self._is_titled(e)
            ]
            self._assign_zones(wrappers | self._around_largest(titled_articles))

    def _large_wrappers(self) -> set[Element]:
        """Return elements with most of the words that have an ``h1`` or are a page-level form."""
        large_elements = [
            e for e in self._elements if 2 * self._size(e) > self._words[-1]
        ]
        wrappers = set(filter(self._is_titled, large_elements))
        if form := next(
            (e for e in large_elements if e.tag == "form" and e.first == 0), None
        ):
            content_elements = (
                e
                for e in self._elements
                if e.tag in HEADING_TAGS or e.said.role in ARTICLE_TAGS
            )
            if any(
                self._size(element) and form.holds(element)
                for element in content_elements
            ):
                wrappers.add(form)
        return wrappers

    def _around_largest(self, elements: list[Element]) -> set[Element]:
        """Return the largest element and its ancestors.

        The result is empty if any of them, other than a form, has the boilerplate role. A suspect
        name alone does not count.
        """
        ancestors = set()
        element = max(reversed(elements), key=self._size, default=None)
        while element:
            if element.said.role == "furniture" and element.tag != "form":
                return set()
            ancestors.add(element)
            element = element.parent
        return ancestors

    def _assign_zones(self, wrappers: set[Element]) -> None:
        root, *descendants = self._elements
        root.home, parents = root, {element.parent for element in descendants}
        for element in descendants:
            parent = element.parent
            if self._looks_like_furniture(element) and element not in wrappers:
                element.zone = "furniture"
            else:
                element.zone = parent.zone or (
                    "header" if element.said.role == "header" else None
                )
            # Inside a layout container, treat a classless, text-only div as a paragraph.
            is_bare_div = (
                element.tag == "div" and element.is_anonymous and element not in parents
            )
            is_prose = element.tag in PROSE_TAGS or (is_bare_div and parent is not root)
            inherits_container = is_prose or element.zone or parent.home.is_article
            element.home = (
                parent.home
                if inherits_container and not element.is_article
                else element
            )

    def _looks_like_furniture(self, element: Element) -> bool:
        """Return whether an element looks like boilerplate. Nested articles count as comments."""
        info = element.said
        if (
            info.role == "furniture"
            or info.role == "article" == element.parent.home.said.role
        ):
            return True
        return info.is_suspect and not self._is_chapter(element)

    def _is_chapter(self, element: Element) -> bool:
        """Return whether an id like "related-work" is just an article section's heading slug."""
        anchor = element.said.anchor
        if (
            not anchor
            or anchor[-1] in BOILERPLATE_WORDS
            or element.last - element.first < 2
        ):
            return False
        heading, next_block = self.blocks[element.first : element.first + 2]
        return (
            element.parent.home.is_article
            and heading.element.tag in HEADING_TAGS
            and split_name(heading.text.decode()) == anchor
            and next_block.element.tag == "p"
            and not next_block.is_links
        )

    def _size(self, element: Element) -> int:
        return self._words[element.last] - self._words[element.first]

    def _is_titled(self, element: Element) -> bool:
        return self._headlines[element.last] > self._headlines[element.first]

    def _mark_comments(self, below_headline: list[Element]) -> None:
        """Mark user comments as boilerplate when no class or tag identifies them.

        This covers siblings that each start with a byline, and elements with at least two signals
        of a thread: a child with a byline, a form, or a title like "3 comments". One signal is not
        enough, since an article may have it too.
        """
        containers = (
            e for e in below_headline if e.tag == "li" or e.tag not in PROSE_TAGS
        )
        first_texts = {
            e: self.blocks[e.first].text for e in containers if e.last - e.first > 1
        }
        comments = [
            element for element, text in first_texts.items() if BYLINE.fullmatch(text)
        ]
        comment_counts = Counter(comment.parent for comment in comments)
        form_parents = {
            element.parent for element in below_headline if element.tag == "form"
        }
        for comment in comments:
            if comment_counts[comment.parent] > 1:
                comment.said = comment.said._replace(role="furniture")
        for container, first_text in first_texts.items():
            has_title = THREAD_TITLE.fullmatch(first_text) is not None
            # Text with a byline right under the headline is the article, even if a form follows it.
            has_comment = (
                container in comment_counts
                and self.blocks[container.first - 1].element.tag not in HEADING_TAGS
            )
            starts_like_thread = has_title or BYLINE.fullmatch(first_text)
            if (
                starts_like_thread
                and has_title + has_comment + (container in form_parents) > 1
            ):
                container.said = container.said._replace(role="furniture")
