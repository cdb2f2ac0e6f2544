"""Single-pass parsing of an HTML page into text blocks and hashed element subtrees."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Block-level elements, void elements, and the open elements that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, and keywords in a class, id or role, that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Generic layout words that can accompany a boilerplate keyword in a name without changing its meaning.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form icons inline item left links list posts "
    "reader right section site slot stories thread tools top unit user".split()
)
# Elements used for page layout rather than prose.
CONTAINER_TAGS = frozenset(
    "aside center dialog div footer form header menu nav section td".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    rf"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python refuses to convert numbers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LAYOUT_FLAG = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
# Scope bit flags: whether an element is inside <main> and/or <article>.
ANYWHERE, MAIN, ARTICLE = 0, 1, 2
# Element classifications: unmarked, ambiguous (may wrap the main content), boilerplate, or hidden.
UNMARKED, DOUBTFUL, FURNITURE, HIDDEN = range(4)


class Zone(NamedTuple):
    """A text's nearest marked ancestor: its classification (``mark``) and element index in the page (``number``)."""

    mark: int = UNMARKED
    number: int = 0


class Block(NamedTuple):
    """The text between two block-level tags. ``number`` is its index in the page."""

    number: int
    text: str
    scope: int
    zone: Zone
    is_link: bool
    is_headline: bool


class Subtree(NamedTuple):
    """An element spanning blocks ``start`` to ``stop`` (exclusive). Its ``hash`` covers its tags and text.

    A container outside <main> and <article> also has a ``slot``: a hash of only the tags and names on its DOM path.
    """

    hash: int
    slot: int | None
    start: int
    stop: int
    scope: int


@dataclass(slots=True)
class _Element:
    tag: str
    start: int
    scope: int
    zone: Zone
    path: int
    parts: list[str] = field(default_factory=list)


class Page:
    """An HTML page parsed into ``blocks`` and ``subtrees``. Accepts any string, even with unclosed or stray tags."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, ANYWHERE, Zone(), 0)]
        self._n_open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._n_elements = 0
        self._link_chars = 0
        self._in_link = False

        tokens = _MARKUP.split(html)
        self._add_text(tokens[0])
        for is_closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if is_closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS or element.zone.mark < FURNITURE:
            self._pieces.append(unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif tag in VOID_TAGS or tag == "a" or attributes.endswith("/"):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if tag in ("br", "hr"):
                self._end_block()
            return
        parent = self._open[-1]
        scope = parent.scope | {"article": ARTICLE, "main": MAIN}.get(tag, ANYWHERE)
        mark, names = _classify_element(tag, attributes, parent.scope)
        # Track other inline elements only so that their end tag isn't mistaken for that of a hidden ancestor.
        if tag in BLOCK_TAGS or mark or self._n_open.get(tag):
            self._n_elements += 1
            zone = (
                Zone(max(mark, parent.zone.mark), self._n_elements)
                if mark
                else parent.zone
            )
            path = xxhash.xxh3_64_intdigest(" ".join([tag, *names]), parent.path) >> 1
            zone = Zone() if tag == "main" and zone.mark != HIDDEN else zone
            self._open.append(_Element(tag, len(self.blocks), scope, zone, path))
            self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_link = 5 * self._link_chars >= 3 * len(text)
            self.blocks.append(
                Block(
                    len(self.blocks),
                    text,
                    element.scope,
                    element.zone,
                    is_link,
                    element.tag == "h1",
                )
            )
            element.parts.append(text)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS or len(self._open) == 1:
            self._end_block()
        element = self._open.pop()
        if self._open:
            self._n_open[element.tag] -= 1
        if element.parts and self._open:
            digest = (
                xxhash.xxh3_64_intdigest("\0".join([element.tag, *element.parts])) >> 1
            )
            slot = (
                element.path
                if element.tag in CONTAINER_TAGS and element.scope == ANYWHERE
                else None
            )
            self.subtrees.append(
                Subtree(digest, slot, element.start, len(self.blocks), element.scope)
            )
            self._open[-1].parts.append(str(digest))
        return element.tag


def select_main_content(blocks: Iterable[Block]) -> list[Block]:
    """Return the main content blocks, preferring <article> or <main> and falling back to the whole page.

    Boilerplate is dropped, as are link-heavy blocks outside articles. An ambiguous zone is kept only if it holds the
    main content: some sites wrap the whole page in a form, or in an element that is named after its sidebar.
    """
    zones: dict[Zone, list[Block]] = defaultdict(list, {Zone(): []})
    for block in blocks:
        if block.zone.mark < FURNITURE and (block.scope & ARTICLE or not block.is_link):
            zones[block.zone].append(block)

    def score_zone(zone: Zone) -> tuple[bool, bool, int]:
        in_articles = [block for block in zones[zone] if block.scope & ARTICLE]
        return (
            _has_headline(in_articles),
            bool(in_articles) and zone.mark == UNMARKED,
            _total_text_length(zones[zone]),
        )

    candidates = sorted(
        block for zone in {Zone(), max(zones, key=score_zone)} for block in zones[zone]
    )
    in_main = [block for block in candidates if block.scope & MAIN]
    articles = [block for block in in_main if block.scope & ARTICLE]
    non_article = [block for block in in_main if not block.scope & ARTICLE]
    if articles and not (
        _has_headline(non_article)
        and _total_text_length(non_article) > _total_text_length(articles)
    ):
        in_main = articles
    outside_main = [block for block in candidates if block.scope == ARTICLE]
    return (
        max(
            in_main,
            outside_main,
            key=lambda group: (_has_headline(group), _total_text_length(group)),
        )
        or candidates
    )


def _has_headline(blocks: list[Block]) -> bool:
    return any(block.is_headline for block in blocks)


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _classify_element(
    tag: str, attributes: str, parent_scope: int
) -> tuple[int, list[str]]:
    """Return an element's classification and the words in its class, id and role.

    A name such as "cookie-notice" identifies boilerplate. A name such as "comments-open" or "social-policy" merely
    contains a boilerplate keyword, and is ignored inside an article or on an inline element.
    """
    values = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
    if "hidden" in values or ("style" in values and _INVISIBLE.search(values["style"])):
        return HIDDEN, []
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    names = [re.findall("[a-z]+", name) for name in _LAYOUT_FLAG.sub("", names).split()]
    hints = [
        set(name) - FURNITURE_WORDS
        for name in names
        if not FURNITURE_WORDS.isdisjoint(name)
    ]
    # Inside <main> or <article>, a header holds the headline; anywhere else it is the site header.
    if (
        tag in BOILERPLATE_TAGS
        or (tag == "header" and not parent_scope)
        or any(rest <= LAYOUT_WORDS for rest in hints)
    ):
        mark = (
            DOUBTFUL if tag == "article" and not parent_scope & ARTICLE else FURNITURE
        )
    elif parent_scope & ARTICLE:
        mark = FURNITURE if tag == "form" else UNMARKED
    else:
        is_hinted = hints and tag in (CONTAINER_TAGS if parent_scope else BLOCK_TAGS)
        mark = DOUBTFUL if is_hinted or tag == "form" else UNMARKED
    return mark, [word for name in names for word in name]
