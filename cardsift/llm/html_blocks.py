"""Parse a page's visible text into blocks, each associated with its enclosing element.

The parser tolerates unclosed and stray tags as a browser does, and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

# Tags whose content is not rendered as text, and tags that start a new block.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|noframes"
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu "
    "nav ol p pre section select summary svg table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{9,})")
_DIGITS_RE = re.compile(r"[0-9]+")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element.

    Attributes:
        names: The class, id, role and itemprop values, plus ``hidden`` if it is not displayed.
        slot: A hash of the tags and digit-stripped names on the path from the root. It identifies
            the same template position across pages.
    """

    tag: str
    names: str
    parent: Element | None
    slot: int


@dataclass(eq=False, slots=True)
class Block:
    """Decoded, whitespace-normalized text with an approximate count of characters inside links."""

    text: str
    element: Element
    n_linked: int


def _extract_element_names(attributes: str) -> str:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = [
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    ]
    style = values.get("style", "").lower().replace(" ", "")
    if (
        "hidden" in values
        or "display:none" in style
        or values.get("aria-hidden") == "true"
    ):
        names.append("hidden")
    return _DIGITS_RE.sub("", " ".join(names))


def _decode_entities(text: str) -> str:
    # Truncate long references: eight digits is already out of range, and int() rejects thousands.
    truncated = _LONG_CHAR_REF_RE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
    )
    return unescape(truncated)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and text blocks, both in document order."""
    current = Element("html", "", None, 0)
    elements, blocks, open_counts = [current], [], Counter()
    fragments, n_linked, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal n_linked
        if text := " ".join("".join(fragments).split()):
            blocks.append(Block(text, current, n_linked))
        fragments.clear()
        n_linked = 0

    def close_element() -> str:
        nonlocal current
        tag, current = current.tag, current.parent
        open_counts[tag] -= 1
        return tag

    parts = iter(
        [*_MARKUP_RE.split(html.removeprefix("\ufeff")), None, None, None, None]
    )
    for text, _, is_end_tag, tag, attributes in zip(*[parts] * 5):
        if text:
            fragments.append(_decode_entities(text) if "&" in text else text)
            n_linked += len(fragments[-1].strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in _BLOCK_TAGS:
            if fragments:
                flush_block()
                in_link = False
            if is_end_tag:
                while open_counts[tag] and close_element() != tag:
                    pass
                continue
            while current.tag == "p" or current.tag in _IMPLICIT_CLOSE_RULES.get(
                tag, ()
            ):
                close_element()
            if tag != "hr" and not attributes.endswith("/"):
                names = _extract_element_names(attributes) if attributes else ""
                slot = crc32(f"<{tag} {names}".encode(), current.slot)
                current = Element(tag, names, current, slot)
                elements.append(current)
                open_counts[tag] += 1
    flush_block()
    return elements, blocks
