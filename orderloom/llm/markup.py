"""Split an HTML page into blocks of visible text and classify each block by its markup."""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class Zone(IntEnum):
    """A block's page region, from least to most likely to be main content. `TAGS` is the markup between blocks."""

    TAGS = 0
    HIDDEN = 1
    FURNITURE = 2
    PLAIN = 3
    MAIN = 4
    TITLED = 5
    ARTICLE = 6


# HTML elements grouped by display type and closing behaviour.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# A page's layout signature is built from these elements, down to this depth within the body.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer header html main nav section table".split()
)
_LAYOUT_DEPTH = 2

# Zone classification by element name, ARIA role, and class or id keyword.
_ZONE_BY_ELEMENT = {
    **dict.fromkeys(
        "audio button canvas datalist object select svg template video".split(),
        Zone.HIDDEN,
    ),
    **dict.fromkeys(
        "aside dialog footer form header menu nav search".split(), Zone.FURNITURE
    ),
    "main": Zone.MAIN,
    "article": Zone.ARTICLE,
}
_ZONE_BY_ROLE = {
    **dict.fromkeys(
        "alert banner complementary contentinfo dialog form navigation search".split(),
        Zone.FURNITURE,
    ),
    "main": Zone.MAIN,
    "article": Zone.ARTICLE,
}
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as `has-sidebar` or `tag-cookies` describe the page's layout or topic, not the element itself.
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

# Unterminated markup extends to the end of the page, as in a browser. This also keeps matching time linear.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    rf"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_ARTICLE_START = re.compile(r"<article[\s>]", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
# In a class such as `post-4711`, the number identifies the page rather than its layout.
_SERIAL_NUMBER = re.compile(r"\d{2,}")


class _OpenElement(NamedTuple):
    """An element on the parser stack. `path` is the id of its sequence of tag names and classes from the root."""

    name: str
    zone: Zone
    block: str
    in_link: bool
    path: int


class _Block(NamedTuple):
    tags_before: str
    text: str
    zone: Zone
    element: _OpenElement


def split_page(page: str) -> tuple[list[str], list[Zone]]:
    """Return the page's blocks in order and their zones, with entities decoded and whitespace normalised.

    A `TAGS` block listing the intervening tags precedes each text block and follows the last one.
    """
    return parse_page(page)[:2]


def parse_page(page: str) -> tuple[list[str], list[Zone], str]:
    """Return the `split_page` result plus a layout signature: the outer containers' tags, classes and languages."""
    parser = _PageParser(page)
    layout = "\n".join(sorted(parser.containers))
    if parser.best_zone() < Zone.PLAIN and (
        article_match := _ARTICLE_START.search(page)
    ):
        # The article is nested in a page-wide form or an unclosed menu, so reparse from its start tag.
        parser = _PageParser(page[article_match.start() :])
    titled_paths = parser.titled_paths() if parser.best_zone() < Zone.ARTICLE else set()
    texts, zones = [], []
    for block in parser.blocks:
        texts += [block.tags_before, block.text]
        zones += [
            Zone.TAGS,
            (
                Zone.TITLED
                if block.element.path in titled_paths and block.zone >= Zone.PLAIN
                else block.zone
            ),
        ]
    return [*texts, " ".join(parser.tags)], [*zones, Zone.TAGS], layout


class _PageParser:
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, page: str):
        self.blocks: list[_Block] = []
        self.containers: set[str] = set()
        self.paths: dict[tuple[int, str, str | None], int] = {}
        self.stack = [_OpenElement("", Zone.PLAIN, "", False, 0)]
        self.open_counts = Counter()
        self.tags, self.texts, self.element, self.link_chars = [], [], self.stack[0], 0
        parts = _MARKUP.split(page)
        self._text(parts[0])
        for closing_slash, name, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if name:
                self._tag(closing_slash, name.lower(), raw_attrs)
            if text:
                self._text(text)
        self._end_block()

    def best_zone(self) -> Zone:
        return max((block.zone for block in self.blocks), default=Zone.TAGS)

    def titled_paths(self) -> set[int]:
        """Return the path ids of the smallest subtree containing the headline and at least 25% of the other text."""
        parents = [0, *(parent for parent, _, _ in self.paths)]
        headlines = []
        char_counts = [0] * len(parents)
        for block in (block for block in self.blocks if block.zone >= Zone.PLAIN):
            if block.element.block == "h1":
                headlines.append((len(block.text), block.element.path))
            else:
                char_counts[block.element.path] += len(block.text)
        if not headlines:
            return set()
        for path in range(len(parents) - 1, 0, -1):
            char_counts[parents[path]] += char_counts[path]
        _, subtree_root = max(headlines)
        while 4 * char_counts[subtree_root] < char_counts[0]:
            subtree_root = parents[subtree_root]
        subtree_paths = {subtree_root}
        for path, parent in enumerate(parents):
            if parent in subtree_paths:
                subtree_paths.add(path)
        return subtree_paths

    def _text(self, text: str) -> None:
        if self.stack[-1].zone != Zone.HIDDEN:
            self.element = self.stack[-1]
            self.texts.append(
                html.unescape(_OVERLONG_REFERENCE.sub("&#0;", text))
                if "&" in text
                else text
            )
            if self.element.in_link:
                self.link_chars += len(self.texts[-1].strip())

    def _tag(self, closing_slash: str, name: str, raw_attrs: str) -> None:
        is_block = name not in _INLINE_TAGS and self.stack[-1].zone != Zone.HIDDEN
        if is_block:
            self._end_block()
            self.tags.append(f"<{closing_slash}{name}>")
        if closing_slash:
            self._close(name)
        elif name not in _VOID_TAGS and not (name == "svg" and raw_attrs.endswith("/")):
            enclosing_block = self.stack[-1].block
            if (is_block and enclosing_block == "p") or (
                name == enclosing_block and name in _SIBLING_CLOSED_TAGS
            ):
                self._close(enclosing_block)
            self._open(
                name,
                is_block,
                {
                    key: value.strip("\"'")
                    for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
                },
            )

    def _open(self, name: str, is_block: bool, attrs: dict[str, str]) -> None:
        parent = self.stack[-1]
        zone = (
            _classify_zone(name, attrs, parent.zone)
            if attrs or name in _ZONE_BY_ELEMENT
            else parent.zone
        )
        path = self.paths.setdefault(
            (parent.path, name, attrs.get("class")), len(self.paths) + 1
        )
        if name in _CONTAINER_TAGS and parent.zone == Zone.PLAIN:
            depth = (
                len(self.stack) - self.open_counts["html"] - self.open_counts["body"]
            )
            if depth <= _LAYOUT_DEPTH:
                classes = _SERIAL_NUMBER.sub("", attrs.get("class", ""))
                self.containers.add(f"{depth} {name} {classes} {attrs.get('lang', '')}")
        self.stack.append(
            _OpenElement(
                name,
                zone,
                name if is_block else parent.block,
                parent.in_link or "href" in attrs,
                path,
            )
        )
        self.open_counts[name] += 1

    def _close(self, name: str) -> None:
        while self.open_counts[name]:
            closed_tag = self.stack.pop().name
            self.open_counts[closed_tag] -= 1
            if closed_tag == name:
                break

    def _end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            is_content = self.element.zone == Zone.ARTICLE or self.element.block == "h1"
            zone = (
                self.element.zone
                if is_content or 3 * self.link_chars <= 2 * len(text)
                else Zone.FURNITURE
            )
            self.blocks.append(_Block(" ".join(self.tags), text, zone, self.element))
            self.tags = []
        self.texts, self.link_chars = [], 0


def _classify_zone(name: str, attrs: dict[str, str], parent_zone: Zone) -> Zone:
    zone = _ZONE_BY_ROLE.get(attrs.get("role")) or _ZONE_BY_ELEMENT.get(
        name, parent_zone
    )
    if (
        Zone.HIDDEN in (zone, parent_zone)
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return Zone.HIDDEN
    if name in _INLINE_TAGS:
        return parent_zone
    if name in ("html", "body", "main") or attrs.get("role") == "main":
        return max(zone, parent_zone)
    for class_or_id in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        words = re.split(r"[^a-z0-9]+", class_or_id)
        if _LAYOUT_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(words):
            return Zone.FURNITURE
        if words in (["header"], ["site", "header"]) and parent_zone == Zone.PLAIN:
            return Zone.FURNITURE
    # A header inside the main content contains the title rather than the site banner.
    if name == "header" and parent_zone >= Zone.MAIN:
        return parent_zone
    return (
        Zone.FURNITURE
        if Zone.FURNITURE in (zone, parent_zone)
        else max(zone, parent_zone)
    )
