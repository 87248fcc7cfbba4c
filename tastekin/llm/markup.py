"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64, xxh64_intdigest

# Tag categories based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe input noscript object select svg template video".split()
)
_NON_BLOCK_TAGS = _INLINE_TAGS | _HIDDEN_TAGS
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in the class or id attribute.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class names containing these words describe a layout or a topic, not the element itself.
_QUALIFIERS = set("category has no tag with without".split())

# Matches a comment, a raw text element, a tag, or a declaration, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A span of text between two block-level boundaries."""

    text: str
    in_article: bool
    surrounds_article: bool
    link_share: float


class Subtree(NamedTuple):
    """An element containing text. Equal digests imply the same tags, text and ancestor tags.

    ``path`` is the hash of the tag path. For a single block, ``tag`` is that of the outermost
    element containing only that block, or empty if there is none.
    """

    digest: int
    in_article: bool
    blocks: range
    path: int
    tag: str


@dataclass
class _Element:
    tag: str
    path: int
    first_block: int
    content: xxh64
    hidden: bool = False
    in_article: bool = False
    in_header: bool = False
    around: bool = False

    def heed(self, raw_attrs: str) -> None:
        """Update the hidden, article, header and boilerplate flags from the raw attributes."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        role, keywords = attrs.get("role"), set()
        if self.tag not in ("html", "body", "main"):
            for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
                tokens = {word.lower() for word in _NAME_WORD.findall(name)}
                keywords |= tokens if _QUALIFIERS.isdisjoint(tokens) else set()
        is_boilerplate = (
            role in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        style = attrs.get("style", "").replace(" ", "").lower()
        self.hidden |= "hidden" in attrs or "display:none" in style
        self.hidden |= is_boilerplate and self.tag in _INLINE_TAGS
        self.in_article |= role in ("article", "main")
        self.in_header |= "header" in keywords
        self.around = role != "main" and (self.around or is_boilerplate)


class Page:
    """A page parsed into ``blocks`` and ``subtrees``. Parsing of malformed HTML is best effort."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", 0, 0, xxh64())]
        self._n_open = defaultdict(int)
        self._pieces: list[str] = []
        self._linked = 0
        parts = _MARKUP.split(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        self._text(parts[0])
        for is_end, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if tag and not is_end:
                self._start(tag.lower(), attributes)
            if tag and (is_end or attributes.endswith("/")):
                self._end(tag.lower())
            if text:
                self._text(text)
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _NON_BLOCK_TAGS and not self._open[-1].hidden:
            self._end_block()
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while tag not in _VOID_TAGS and (
                self._n_open["p"] or self._open[-1].tag in to_close
            ):
                self._pop()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = _Element(
            tag,
            xxh64_intdigest(tag.encode(), parent.path),
            len(self.blocks),
            xxh64(),
            parent.hidden or tag in _HIDDEN_TAGS,
            parent.in_article or tag in ("article", "main"),
            parent.in_header or tag == "header",
            tag in _BOILERPLATE_TAGS or (parent.around and tag != "main"),
        )
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
            element.heed(attributes)
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _NON_BLOCK_TAGS and not self._open[-1].hidden:
            self._end_block()
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def _text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(unescape(text))
            if self._n_open["a"]:
                self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            is_title = element.in_header and element.in_article
            is_title = is_title and any(
                self._n_open[heading] for heading in _HEADING_TAGS
            )
            is_boilerplate = element.around or (element.in_header and not is_title)
            self.blocks.append(
                Block(
                    text, element.in_article, is_boilerplate, self._linked / len(text)
                )
            )
            self._add_subtree(
                xxh64(text.encode(), element.path), element, len(self.blocks) - 1
            )
        self._pieces, self._linked = [], 0

    def _pop(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        n_blocks = len(self.blocks) - element.first_block
        if n_blocks > 1:
            self._add_subtree(element.content, element, element.first_block)
        elif n_blocks:
            # A single-block wrapper is a duplicate exactly when its block is, so reuse the subtree.
            self._open[-1].content.update(element.content.digest())
            self.subtrees[-1] = Subtree(*self.subtrees[-1][:-1], element.tag)
        return element.tag

    def _add_subtree(self, hasher: xxh64, element: _Element, first_block: int) -> None:
        """Record a completed subtree and update its parent's hash with its digest."""
        digest = hasher.digest()
        blocks = range(first_block, len(self.blocks))
        int_digest = int.from_bytes(digest, signed=True)
        tag = element.tag if len(blocks) > 1 else ""
        self.subtrees.append(
            Subtree(int_digest, element.in_article, blocks, element.path, tag)
        )
        self._open[-1].content.update(digest)
