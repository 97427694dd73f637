"""Parse a web page into a sequence of text blocks, tolerating malformed HTML."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in the page layout.
_CONTAINER_TAGS = {
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "td",
    "nav",
    "aside",
    "header",
    "footer",
    "form",
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = _CONTAINER_TAGS | {
    *(*_HEADING_LEVELS, "p", "pre", "blockquote", "address", "center", "br", "hr"),
    *("ul", "ol", "li", "dl", "dt", "dd", "menu", "table", "caption", "tr", "th"),
    *("figure", "figcaption", "details", "summary", "dialog", "fieldset"),
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CLOSED_BY_SIBLING = {"li", "dt", "dd", "td", "th", "tr"}
_NON_TEXT_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "select",
    "button",
}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "menu", "dialog"}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = {
    *(
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "masthead",
        "header",
    ),
    *(
        "footer",
        "contentinfo",
        "copyright",
        "sidebar",
        "aside",
        "complementary",
        "widget",
        "related",
    ),
    *(
        "notice",
        "cookie",
        "cookies",
        "consent",
        "banner",
        "alert",
        "popup",
        "modal",
        "dialog",
    ),
    *(
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
    ),
    *(
        "share",
        "sharing",
        "social",
        "newsletter",
        "subscribe",
        "signup",
        "login",
        "search",
    ),
    *("comment", "comments", "reply", "replies", "respond", "responses", "discussion"),
}
# Class prefixes that describe the page's state or topic rather than the element.
_STATE_WORDS = {"has", "with", "without", "no", "is", "tag", "category"}
# Class prefixes that mark a header as part of the article.
_ARTICLE_WORDS = {"article", "entry", "post", "story", "content"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+>?
    | (.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python won't parse integers with thousands of digits, and eight digits are enough to detect an invalid code point.
_NUMERIC_CHAR_REF_RE = re.compile("(&#)0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Markup-based classification of a block, ordered from least to most likely to be article content."""

    HIDDEN = 0
    FURNITURE = 1
    #: An article nested in boilerplate. Treated as a comment or teaser unless the page has no better candidate.
    WRAPPED = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    zone: Zone
    #: Heading level, from 1 (title) to 6, or 0 if the block is not a heading.
    heading: int
    link_chars: int
    #: ID of the enclosing article element within the page, or 0 if there is none.
    article: int
    #: ID of the nearest enclosing container within the page.
    container: int
    #: Hash of the tags and classes of the block's ancestor containers, shared across the pages of a site.
    layout: int
    #: Number of enclosing containers, and how many of those also enclose the previous block.
    depth: int
    shared_depth: int
    #: Number of the host's pages that contain the block. Populated after the pages are compared.
    support: int = 1
    #: Support within a family of similar pages if it meets that family's template threshold, otherwise 0.
    family_support: int = 0


class _Element(NamedTuple):
    tag: str
    block: str
    zone: Zone
    article: int
    container: int
    layout: int
    depth: int


def read_blocks(html: str | None) -> list[Block]:
    """Return the page's visible blocks in document order. Runs in time linear in the page length."""
    blocks, text_parts, link_chars, n_containers = [], [], 0, 0
    stack, open_tags = [_Element("", "", Zone.UNMARKED, 0, 0, 0, 0)], Counter()
    text_parent, shared_depth = stack[0], 0

    def flush_block() -> None:
        nonlocal link_chars, shared_depth
        if text := " ".join("".join(text_parts).split()):
            _, block_tag, zone, *position_fields = text_parent
            blocks.append(
                Block(
                    text,
                    zone,
                    _HEADING_LEVELS.get(block_tag, 0),
                    min(link_chars, len(text)),
                    *position_fields,
                    shared_depth,
                )
            )
            shared_depth = text_parent.depth
        text_parts.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        nonlocal shared_depth
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[stack.pop().tag] -= 1
        shared_depth = min(shared_depth, stack[-1].depth)

    for _, closing_slash, tag, attributes, text in _TOKEN_RE.findall(html or ""):
        if text and stack[-1].zone:
            text_parent = stack[-1]
            text_parts.append(
                unescape(_NUMERIC_CHAR_REF_RE.sub(r"\1\2", text))
                if "&" in text
                else text
            )
            link_chars += len(text.strip()) if open_tags["a"] else 0
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and text_parts:
            flush_block()
        if closing_slash:
            close_element(tag)
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            if is_block and (
                stack[-1].block == "p"
                or stack[-1].block == tag
                and tag in _CLOSED_BY_SIBLING
            ):
                close_element(stack[-1].block)
            _, block_tag, outer, article, container, layout, depth = stack[-1]
            zone, signature = _classify_element(tag, attributes, outer)
            if tag in _CONTAINER_TAGS:
                container = n_containers = n_containers + 1
                layout, depth = zlib.crc32(signature, layout), depth + 1
            if zone != outer:
                article = container + 1 if zone in (Zone.WRAPPED, Zone.ARTICLE) else 0
            stack.append(
                _Element(
                    tag,
                    tag if is_block else block_tag,
                    zone,
                    article,
                    container,
                    layout,
                    depth,
                )
            )
            open_tags[tag] += 1
    flush_block()
    return blocks


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, outer: Zone) -> tuple[Zone, bytes]:
    """Return the element's zone and its signature: the tag and classes with numeric IDs stripped."""
    attr_values = {
        name.lower(): "".join(value).lower()
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    if tag in ("html", "body"):
        return outer, tag.encode()
    signature = re.sub(
        "[-_][0-9]+|[0-9]{3,}", "", f"{tag} {attr_values.get('class', '')}"
    ).encode()
    labels = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    label_words = [
        words
        for label in labels
        if (words := re.findall("[a-z]+", label)) and words[0] not in _STATE_WORDS
    ]
    boilerplate_hints = (
        _BOILERPLATE_WORDS.intersection(
            word for words in label_words for word in (words[0], words[-1])
        )
        | {tag} & _BOILERPLATE_TAGS
    )
    if outer in (Zone.WRAPPED, Zone.MAIN, Zone.ARTICLE) or any(
        words[0] in _ARTICLE_WORDS for words in label_words
    ):
        boilerplate_hints -= {"header"}

    style = attr_values.get("style", "").replace(" ", "")
    if (
        outer == Zone.HIDDEN
        or tag in _NON_TEXT_TAGS
        or "hidden" in attr_values
        or "display:none" in style
    ):
        return Zone.HIDDEN, signature
    if tag not in _BLOCK_TAGS:
        return outer, signature
    if boilerplate_hints or tag == "article" and outer in (Zone.ARTICLE, Zone.WRAPPED):
        return Zone.FURNITURE, signature
    if tag == "article" or attr_values.get("itemprop") == "articlebody":
        return (Zone.WRAPPED if outer <= Zone.WRAPPED else Zone.ARTICLE), signature
    if tag == "main" or attr_values.get("role") == "main":
        return max(outer, Zone.MAIN), signature
    return outer, signature
