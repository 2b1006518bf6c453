"""Synthetic websites in several markup styles, with the expected article text for each page."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_text

MARKUP_STYLES = ("semantic", "named", "meaningless", "tables", "bare", "only divs")

# Maps each page section to its semantic HTML tag and a descriptive CSS class.
PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "story": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "thread": ("section", "comments"),
    "remark": ("div", "comment"),
    "footer": ("footer", "footer"),
}


class SyntheticSite:
    """Generate pages that share a template but have unique articles, teasers and comments."""

    def __init__(self, style: str, seed: int) -> None:
        self._style = style
        self._draw = random.Random(seed)
        rng = self._draw
        self._classes = dict(
            zip(
                PAGE_SECTIONS,
                (f"c{n}" for n in rng.sample(range(999), len(PAGE_SECTIONS))),
            )
        )
        self._top = self._part("header", self._sentence(4, 8)) + self._part(
            "menu", self._links(1)
        )
        self._top += self._part("notice", self._paragraph(self._sentence(12, 30)))
        self._bottom = self._part("footer", self._paragraph(self._sentence(10, 40)))
        self._thread_title = rng.choice(
            ["<h3>Comments</h3>", "<h2>{} Antworten</h2>", ""]
        )
        self._byline = rng.choice(["<div>{} wrote:</div>", "<b>{}</b>, 2015-03-07<br>"])
        self._sidebar_first = rng.random() < 0.5
        self._thread_in_story = rng.random() < 0.3

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        rng = self._draw
        title = self._sentence(3, 9)
        paragraphs = [self._sentence(12, 70) for _ in range(rng.randint(1, 6))]
        nested_thread, trailing_thread = (self._thread(), "")[
            :: 1 if self._thread_in_story else -1
        ]
        content = f"<h1>{title}</h1>{''.join(map(self._paragraph, paragraphs))}"
        article = self._part("story", content + nested_thread) + trailing_thread
        teaser = self._paragraph(self._sentence(10, 25))
        sidebar = self._part("sidebar", f"<h3>More</h3>{self._links(6)}{teaser}")
        sections = [article, sidebar][:: -1 if self._sidebar_first else 1]
        body = self._top + "".join(sections) + self._bottom
        body = f"<table>{body}</table>" if self._style == "tables" else body
        return f"<html><title>{title}</title><body>{body}</body>", " ".join(
            [title, *paragraphs]
        )

    def _thread(self) -> str:
        comments = [
            self._byline.format(self._words(1))
            + self._paragraph(self._sentence(5, 120))
            for _ in range(self._draw.randint(0, 6))
        ]
        comments_html = "".join(self._part("remark", comment) for comment in comments)
        form = "<form><label>Name</label><input><button>Send</button></form>"
        return self._part(
            "thread", self._thread_title.format(len(comments)) + comments_html + form
        )

    def _part(self, section: str, content: str) -> str:
        tag, css_class = PAGE_SECTIONS[section]
        return {
            "semantic": f"<{tag}>{content}</{tag}>",
            "named": f'<div class="{css_class}">{content}</div>',
            "meaningless": f'<div class="{self._classes[section]}">{content}</div>',
            "tables": (
                f"<div>{content}</div>"
                if section == "remark"
                else f"<tr><td>{content}</tr>"
            ),
        }.get(self._style, f"<div>{content}</div>")

    def _paragraph(self, text: str) -> str:
        return f"<div>{text}</div>" if self._style == "only divs" else f"<p>{text}</p>"

    def _links(self, words_per_link: int) -> str:
        links = (
            f'<li><a href="/{index}">{self._words(words_per_link)}</a>'
            for index in range(5)
        )
        return f"<ul>{''.join(links)}</ul>"

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(self._draw.randint(min_words, max_words)) + "."

    def _words(self, count: int) -> str:
        return generate_text(self._draw.getrandbits(60), count)
