"""Tokenize HTML and classify elements by their tags and attributes."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Inline elements, elements with no content, and elements whose content is not page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html input link meta source track".split()
)
NON_RENDERED_TAGS = frozenset(
    "datalist iframe noembed noframes noscript script select style svg template textarea"
    " title".split()
)
NON_TOKEN_TAGS = INLINE_TAGS | NON_RENDERED_TAGS | {""}

# Text content elements, as opposed to layout containers.
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Tags, and keywords in classes, ids and roles, that indicate an article or boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = (
    "aside audio button canvas dialog footer form label menu nav object video".split()
)
TAG_ROLES = dict.fromkeys(BOILERPLATE_TAGS, "furniture") | {
    tag: tag for tag in (*ARTICLE_TAGS, "header")
}
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply respond share sharing sidebar social sponsor"
    " sponsored subscribe".split()
)

# Common classes for screen-reader-only text, and styles that hide an element.
HIDDEN_CLASSES = frozenset({"screen-reader-text", "sr-only", "visually-hidden"})
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, a declaration, a non-rendered element up to its end tag, or a tag.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP = re.compile(
    r"<(?:!(?=--).*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(?i:({'|'.join(sorted(NON_RENDERED_TAGS))})(?![^\s/>]){_ATTRIBUTES}(?<!/)>(?:[^<]++|<(?!/\1\b))*+)"
    rf"|(/?)([A-Za-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|itemprop|role|style)\b", re.IGNORECASE
)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Modifier classes like "has-sidebar" or "comments-open" describe an element's state, not its role.
MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]\S*|(?<!\S)\S*[-_](?:open|closed|enabled|disabled)(?!\S)"
)
OVERLONG_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class ElementInfo(NamedTuple):
    """The classification of an element, based only on its own markup.

    ``role`` is derived from its tag, ARIA role or visibility; ``"furniture"`` means boilerplate.
    Class, id and itemprop names are less reliable, so one that suggests boilerplate only sets
    ``is_suspect``. If only the id does so, ``anchor`` holds its words, since the id may just be the
    slug of a heading.
    """

    role: str | None = None
    classes: str = ""
    is_suspect: bool = False
    anchor: tuple[str, ...] = ()


def tokenize_html(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Iterate over each tag's closing slash, name and attributes, and the decoded text after it."""
    parts = MARKUP.split(f"<!>{source}")
    closing_slashes = parts[2::5]
    attributes = parts[4::5]
    tags = [tag.lower() if tag else "" for tag in parts[3::5]]
    inline_attributes = [
        attrs for tag, attrs in zip(tags, attributes) if attrs and tag in INLINE_TAGS
    ]
    if RELEVANT_ATTRIBUTE.search("".join(inline_attributes)):
        _retag_inline_boilerplate(closing_slashes, tags, attributes)
    texts = [
        html.unescape(OVERLONG_CHAR_REF.sub(r"&#\1", t)) if "&" in t else t
        for t in parts[5::5]
    ]
    return zip(closing_slashes, tags, attributes, texts, strict=True)


def classify_start_tag(tag: str, attributes: str) -> ElementInfo:
    """Classify a start tag. A heading's class and id keywords describe its topic and are ignored."""
    if not attributes:
        return ElementInfo(TAG_ROLES.get(tag))
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    aria_role = attrs.get("role", "").lower()
    if _is_hidden(attrs) or aria_role in BOILERPLATE_WORDS:
        return ElementInfo("furniture", classes)
    if tag in HEADING_TAGS:
        return ElementInfo()
    class_words = split_name(
        MODIFIER_CLASS.sub("", f"{classes} {attrs.get('itemprop', '')}")
    )
    id_words = split_name(MODIFIER_CLASS.sub("", attrs.get("id", "")))
    role = TAG_ROLES.get(tag, "header" if "header" in class_words + id_words else None)
    has_suspect_class, has_suspect_id = (
        not BOILERPLATE_WORDS.isdisjoint(words) for words in (class_words, id_words)
    )
    return ElementInfo(
        aria_role if aria_role in ARTICLE_TAGS else role,
        classes,
        has_suspect_class or has_suspect_id,
        id_words if has_suspect_id and not has_suspect_class else (),
    )


def split_name(name: str) -> tuple[str, ...]:
    """Split a name, such as a kebab-case or camelCase one, into lowercase words."""
    return tuple(word.lower() for word in NAME_WORD.findall(name))


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attrs.get("style", "")) is not None
        or not HIDDEN_CLASSES.isdisjoint(attrs.get("class", "").split())
    )


def _retag_inline_boilerplate(
    closing_slashes: list[str], tags: list[str], attributes: list[str]
) -> None:
    """Retag inline boilerplate elements as ``aside`` in place, provided they have an end tag.

    Elements inside ``pre`` or ``code`` are skipped, as they are only syntax highlighting.
    """
    open_indices = defaultdict(list)
    for index, tag in enumerate(tags):
        if tag not in INLINE_TAGS and tag != "pre":
            continue
        if not closing_slashes[index]:
            open_indices[tag].append(index)
        elif open_indices[tag]:
            in_code = bool(open_indices["pre"] or open_indices["code"])
            start = open_indices[tag].pop()
            info = classify_start_tag(tag, attributes[start])
            if not in_code and (info.is_suspect or info.role == "furniture"):
                tags[start] = tags[index] = "aside"
