"""Separate a page's main content from boilerplate, using text repeated across its host."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from hotcells.llm.markup import HEADING_TAGS
from hotcells.llm.page_blocks import Block, Element

# Word count multiplier that favours a layout container if it is marked as an article or contains
# the headline.
HEADSTART = 4

# Minimum word count for a paragraph in an article's header to be a summary rather than a byline.
SUMMARY_WORDS = 10


@dataclass(frozen=True)
class Boilerplate:
    """Thresholds for classifying repeated text as boilerplate.

    A sequence of ``min_tokens`` tags and words is *repeated* if it appears on at least ``min_share``
    of its host's distinct pages, with a minimum of two. A block is *covered* if repeats span at
    least ``min_covered`` of its words. It is part of the host's *template* if they appear on at
    least ``template_share`` of the pages; a marked article also requires ``article_pages`` pages.
    """

    min_tokens: int = 8
    min_share: float = 0.01
    min_covered: float = 0.8
    template_share: float = 0.8
    article_pages: int = 5

    def __post_init__(self) -> None:
        shares = (self.min_share, self.min_covered, self.template_share)
        if self.min_tokens < 1 or not all(0 < share <= 1 for share in shares):
            raise ValueError(
                "min_tokens must be positive, and shares above 0 and at most 1"
            )

    def min_pages(self, host_pages: int) -> int:
        return max(2, math.ceil(self.min_share * host_pages))

    def unique_runs(
        self, blocks: list[Block], coverage: np.ndarray, host_pages: int
    ) -> list[Block]:
        """Remove boilerplate from a page, given the number of pages that repeat each token.

        Covered blocks are dropped, except for passages quoted or copied between articles. These
        are non-template blocks in a marked article, or among the page's unique text in the same
        kind of element. A marked article that is mostly template is treated as a duplicate and kept.
        """
        template_threshold = max(2, self.template_share * host_pages)
        page_counts = [
            (block, self._spread(_slice_for_block(block, coverage).tolist()))
            for block in blocks
        ]
        non_template = [
            (block, pages) for block, pages in page_counts if pages < template_threshold
        ]
        headline_counts = [
            pages for block, pages in non_template if block.element.tag == "h1"
        ]
        num_copies = min(
            headline_counts or [pages for _, pages in non_template], default=0
        )
        content_keys = {
            _sibling_key(block) for block, pages in non_template if pages <= num_copies
        }

        article_counts = [
            (block.words, pages)
            for block, pages in page_counts
            if _is_marked_as_article(block)
        ]
        is_duplicate = (
            sum(
                words if pages >= template_threshold else -words
                for words, pages in article_counts
            )
            > 0
        )
        content_blocks = []
        for block, pages in page_counts:
            if _is_marked_as_article(block):
                if is_duplicate or pages < max(template_threshold, self.article_pages):
                    content_blocks.append(block)
            elif pages < template_threshold and _sibling_key(block) in content_keys:
                content_blocks.append(
                    self._without_runs(
                        block, _slice_for_block(block, coverage) >= template_threshold
                    )
                )
        return [block for block in content_blocks if block.words]

    def _spread(self, coverage: list[int]) -> int:
        """Return the number of pages a block appears on, or 0 if it is not covered."""
        covered = list(filter(None, coverage))
        return min(covered) if len(covered) >= self.min_covered * len(coverage) else 0

    def _without_runs(self, block: Block, is_template: np.ndarray) -> Block:
        """Remove long runs of template words from a block that also has unique content."""
        if np.count_nonzero(is_template) < self.min_tokens:
            return block
        flagged_words = zip(is_template, block.text.split(), strict=True)
        words = []
        for is_template_run, run in groupby(flagged_words, key=lambda pair: pair[0]):
            run = [word for _, word in run]
            words += [] if is_template_run and len(run) >= self.min_tokens else run
        return block._replace(text=b" ".join(words), words=len(words))


def extract_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select the article's blocks from a page's non-boilerplate blocks.

    Comments, teasers and rotating ads are also unique, and a single-page host has no repeats, so
    this step relies on markup. It drops page chrome and link blocks outside a marked article.
    The article is the layout container with the most words, plus containers with the same path
    and any content between them and the headline. Headers contribute only headings and a summary.
    Anonymous containers are indistinguishable, so they are included only from the headline onward
    and while the text continues.
    """
    candidates = [block for block in blocks if _is_article_candidate(block)]
    word_counts = Counter()
    for block in candidates:
        if block.element.is_own_text:
            word_counts[block.element.home] += block.words
    headlines = [block.element for block in candidates if block.element.tag == "h1"]
    headline_containers = {headline.home for headline in headlines}

    def score_container(container: Element) -> tuple[bool, int]:
        num_signals = container.is_article + (container in headline_containers)
        return num_signals == 2, word_counts[container] * (
            HEADSTART if num_signals else 1
        )

    if not word_counts:
        return []
    best = max(word_counts, key=score_container)
    if best.said.role == "main":
        best = max(
            (container for container in word_counts if best.holds(container)),
            key=word_counts.get,
        )
    same_path = {container for container in word_counts if container.path == best.path}
    if best.is_article:
        containers = (
            same_path & headline_containers
            if best in headline_containers
            else same_path
        )
        body = [block for block in candidates if block.element.home in containers]
        return (
            body
            if best in headline_containers
            else _find_lead_blocks(body[0], candidates) + body
        )
    if best.is_anonymous:
        start = max((e.first for e in headlines if e.first < best.last), default=0)
        preceding = {
            container for container in same_path if start < container.last <= best.last
        }
        same_path = preceding | _find_continuations(
            best, same_path, candidates, word_counts
        )
    first, last = min(container.first for container in same_path), max(
        container.last for container in same_path
    )
    if headline_containers.isdisjoint(same_path):
        headline_starts = (
            e.first
            for e in headlines
            if e.first < first and (not e.zone or e.home.parent)
        )
        first = max(headline_starts, default=first)
    return [
        b for b in candidates if first <= b.element.first and b.element.last <= last
    ]


def _find_lead_blocks(first_block: Block, candidates: list[Block]) -> list[Block]:
    """Return the blocks from the preceding headline up to ``first_block`` of an untitled article.

    They must be in the same ``main``, or be contiguous with no page chrome or other heading.
    """
    preceding = [block for block in candidates if block.start < first_block.start]
    headline_index = max(
        (i for i, block in enumerate(preceding) if block.element.tag == "h1"),
        default=None,
    )
    if headline_index is None:
        return []
    headline = preceding[headline_index].element
    article = first_block.element.home
    lead = [
        block
        for block in preceding[headline_index:]
        if block.element.home is headline.home
    ]
    if headline.home.is_article:
        return lead if headline.home.holds(article) else []
    is_adjacent = (
        len(lead) == article.first - headline.first
        and first_block.element.tag not in HEADING_TAGS
    )
    return lead if is_adjacent and headline.is_own_text else []


def _find_continuations(
    best: Element,
    same_path: set[Element],
    candidates: list[Block],
    word_counts: Counter[Element],
) -> set[Element]:
    """Return the containers after ``best`` that continue its text.

    A container qualifies if its paragraphs are at least half of all blocks since the preceding
    text, which excludes link-heavy sidebars and the footers after them. It also qualifies if it
    has multiple paragraphs and more words than ``best``.
    """
    paragraph_counts = Counter(
        b.element.home for b in candidates if b.element.tag not in HEADING_TAGS
    )
    text_ends = {block.element.home: block.element.last for block in candidates}
    continuations, prev_end = set(), text_ends[best]
    for container in sorted(
        (e for e in same_path if e.first >= best.last), key=lambda e: e.first
    ):
        is_close = 2 * paragraph_counts[container] >= container.last - prev_end
        if is_close or (
            paragraph_counts[container] > 1
            and word_counts[container] > word_counts[best]
        ):
            continuations.add(container)
            prev_end = text_ends[container]
    return continuations


def _is_article_candidate(block: Block) -> bool:
    element = block.element
    if element.zone == "header" and element.home.parent is not None:
        is_summary = (
            element.home.is_article
            and element.tag == "p"
            and block.words >= SUMMARY_WORDS
        )
        return element.tag in HEADING_TAGS or (
            is_summary and block.text.endswith((b".", b"!", b"?"))
        )
    return not element.zone and (element.home.is_article or not block.is_links)


def _is_marked_as_article(block: Block) -> bool:
    return block.element.home.is_article and block.element.zone != "furniture"


def _sibling_key(block: Block) -> tuple[Element | None, int]:
    return block.element.parent, block.element.path


def _slice_for_block(block: Block, token_values: np.ndarray) -> np.ndarray:
    return token_values[block.start : block.start + block.words]
