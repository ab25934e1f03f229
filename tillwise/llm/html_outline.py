"""Single-pass HTML parser that extracts text blocks and their enclosing elements, hashing each subtree.

Elements whose tag, role or class marks them as boilerplate are dropped during parsing.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt li ol p pre table tbody td th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Maps a start tag to the open tags it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": "p li",
    "dd": "p dd dt",
    "dt": "p dd dt",
    "td": "p td th",
    "th": "p td th",
    "tr": "p td th tr",
}

# ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe an element's state or context, not its role in the page.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")

# Once started, every alternative matches, up to the end of input if necessary, so nothing is rescanned.
_TAG_BODY = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)[^>]*>?|\Z))"
    rf"|(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_TAG_BODY})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``key`` is a hash of its tag path and its entire subtree. ``is_prose`` is true for a plain
    paragraph, heading, list or table without a class or id.
    """

    tag: str
    parent: Element | None
    first: int
    place: int
    is_dropped: bool = False
    is_article: bool = False
    in_article: bool = False
    is_prose: bool = False
    end: int = 0
    key: int = 0
    content: list[bytes] = field(default_factory=list)


class Outline:
    """A parsed page: its text ``blocks``, their link text lengths (``linked``), and the ``elements`` containing text.

    Elements are listed in post-order. Malformed HTML is tolerated: unmatched end tags are ignored,
    and unclosed elements are closed by an ancestor's end tag or the end of input.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements: list[Element] = []
        self._open: Element | None = Element("", None, 0, 0)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

        html, pos = _LONG_CHAR_REFERENCE.sub(r"&#\1", html), 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[pos:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._open.is_dropped:
            self._pieces.append(unescape(text))
            self._linked += self._in_link and len(self._pieces[-1].strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = True
        if tag not in _INLINE_TAGS:
            self._end_block()
            while (
                tag != "br"
                and self._open.tag in _IMPLIED_END_TAGS.get(tag, "p").split()
            ):
                self._close()
        # Inline elements matter only if they may be dropped, or their end tag could be mistaken for a dropped ancestor's.
        is_plain_inline = (
            tag in _INLINE_TAGS and not raw_attrs and not self._open_tags[tag]
        )
        if (
            is_plain_inline
            or tag in _VOID_TAGS
            or raw_attrs[-2:] in ('"/', "'/", " /", "/")
        ):
            return
        parent = self._open
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_article = bool(
            {tag, attrs.get("role"), attrs.get("itemprop")}
            & {"article", "main", "articleBody"}
        )
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        is_main = "main" in (tag, attrs.get("role"))
        is_dropped = (
            parent.is_dropped
            and not is_main
            or _is_boilerplate(tag, attrs, parent.in_article)
        )
        if tag in _INLINE_TAGS and not is_dropped:
            return
        self._open = Element(
            tag,
            parent,
            first=len(self.blocks),
            place=xxhash.xxh64_intdigest(tag.encode(), parent.place),
            is_dropped=is_dropped,
            is_article=is_article,
            in_article=is_article or parent.in_article,
            is_prose=tag in _PROSE_TAGS and "class" not in attrs and "id" not in attrs,
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._close()
        elif tag == "p":
            self._end_block()

    def _close(self) -> None:
        element = self._open
        if element.tag not in _INLINE_TAGS:
            self._end_block()
        self._open = element.parent
        self._open_tags[element.tag] -= 1
        if element.content:
            digest = xxhash.xxh64_digest(b"".join(element.content), element.place)
            element.end, element.key = len(self.blocks), int.from_bytes(
                digest, "big", signed=True
            )
            self.elements.append(element)
            if element.parent:
                element.parent.content.append(digest)

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.blocks.append(block)
                self.linked.append(self._linked)
                self._open.content.append(xxhash.xxh64_digest(block.encode()))
            self._pieces, self._linked = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is hidden or marked as boilerplate. Article headers are kept for their titles."""
    if not attributes or tag in ("html", "body", "main"):
        return tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    id_words, class_words = (
        _tokenize_names(attributes.get(name, "")) for name in ("id", "class")
    )
    # Heading and section ids are usually derived from their titles, so they can contain any word.
    if tag in _HEADING_TAGS or tag == "section" and not id_words <= _BOILERPLATE_WORDS:
        id_words = set()
    markers = (id_words | class_words) & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    return bool(
        markers - ({"header"} if in_article else set())
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or re.search(
            r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style", "")
        )
    )


def _tokenize_names(names: str) -> set[str]:
    return {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS.sub("", names))
    }
