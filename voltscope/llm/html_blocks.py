"""Parse HTML into blocks of visible text annotated with metadata from the markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Content levels: how strongly the markup identifies an element as the main content.
UNMARKED, MAIN, ARTICLE = range(3)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify an element's role.
MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches IDs like the one in "post-1234", which vary by page for the same template element.
SERIAL_NUMBER = re.compile(r"\d{3,}")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
LINK_DENSITY_THRESHOLD = 0.8
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Matches incomplete markup at the end of a truncated download, but not text ending in "x<y".
TRUNCATED_MARKUP_PATTERN = re.compile(r"<(?:[!?/]|[A-Za-z][^=]*=)")
# Fast path for common tags without attributes, which need no handling of malformed markup.
PLAIN_TAG = re.compile(r"</?(a|b|br|div|em|h[1-6]|i|li|p|span|strong|td|tr|ul)>")
# Elements are cached because pages that share a template repeat the same ones.
ELEMENT_CACHE_SIZE = 1024


class Block(NamedTuple):
    """A block of visible text and its position in the DOM.

    ``path`` hashes the enclosing block tags, and ``slot`` also includes their class, id and role.
    ``depth`` is the number of ancestors shared with the previous block.
    """

    text: str
    tag: str
    path: int
    slot: int
    level: int
    furniture: bool
    depth: int


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    path: int = 0
    slot: int = 0
    level: int = UNMARKED
    furniture: frozenset[str] = frozenset()
    unread: bool = False
    link: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    An unclosed comment or attribute ends at the next ``>`` or at the end of the input.
    """
    cleaned_html = LONG_CHARREF_PATTERN.sub(
        r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser rejects most such sections.
    parser.feed(cleaned_html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.open = [_Element()]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked_chars = 0
        self.shared_depth = 0

    def parse_starttag(self, i: int) -> int:
        if match := PLAIN_TAG.match(self.rawdata, i):
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        if not self.cdata_elem and (match := PLAIN_TAG.match(self.rawdata, i)):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Advance without tracking line numbers, which are never used."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].block_tag, ()):
                self.handle_endtag(self.open[-1].block_tag)
        if tag not in VOID_TAGS:
            attributes = {} if tag in ("html", "body") else dict(attrs)
            self.open.append(_build_child_element(self.open[-1], tag, attributes))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while 0 <= remaining < self.open_tags[tag]:
            if self.open[-1].tag in BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1
        self.shared_depth = min(self.shared_depth, len(self.open))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.pieces.append(data)
            if self.open[-1].link:
                self.linked_chars += len(data.strip()) + 1

    def close(self) -> None:
        """Skip unclosed markup, which HTMLParser would emit as text in quadratic time."""
        while (
            self.rawdata.startswith("<") and ">" in self.rawdata and not self.cdata_elem
        ):
            unclosed, _, rest = self.rawdata.partition(">")
            self.rawdata = ""
            # If this comment is unterminated, so are all later ones. Avoid rescanning for each.
            self.feed(
                rest.replace("<!--", "<!-[") if unclosed.startswith("<!--") else rest
            )
        if not TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.handle_data(unescape(self.rawdata))
        self.end_block()

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.open[-1]
            tag = element.block_tag
            is_content = element.level != UNMARKED
            is_title = (
                is_content and tag in HEADINGS and element.furniture == {"header"}
            )
            is_prose = is_content and (tag == "p" or tag in HEADINGS)
            is_menu = (
                self.linked_chars > LINK_DENSITY_THRESHOLD * len(text) and not is_prose
            )
            is_boilerplate = is_menu or (bool(element.furniture) and not is_title)
            self.blocks.append(
                Block(
                    text,
                    tag,
                    element.path,
                    element.slot,
                    element.level,
                    is_boilerplate,
                    self.shared_depth,
                )
            )
            self.shared_depth = len(self.open)
        self.pieces, self.linked_chars = [], 0


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    if not attributes:
        return _build_element(parent, tag)
    return _build_element(
        parent,
        tag,
        attributes.get("class") or "",
        attributes.get("id") or "",
        attributes.get("role") or "",
        attributes.get("itemprop") == "articleBody",
        _is_hidden(attributes),
        "href" in attributes,
    )


@lru_cache(ELEMENT_CACHE_SIZE)
def _build_element(
    parent: _Element,
    tag: str,
    classes: str = "",
    element_id: str = "",
    role: str = "",
    is_article: bool = False,
    is_hidden: bool = False,
    has_target: bool = False,
) -> _Element:
    names = _tokenize_names(f"{classes} {element_id} {role}")
    matched_keywords = BOILERPLATE_WORDS.intersection(
        word for name in names for word in name
    )
    is_skipped = parent.unread or tag in SKIPPED_TAGS or is_hidden
    in_link = parent.link or (tag == "a" and has_target)
    if tag not in BLOCK_TAGS:
        return _Element(
            tag, *parent[1:-2], is_skipped or bool(matched_keywords), in_link
        )

    level = parent.level
    boilerplate_markers = parent.furniture | matched_keywords
    if tag in BOILERPLATE_TAGS:
        boilerplate_markers |= {tag}
    elif tag == "main" or role == "main":
        level = max(level, MAIN)
        boilerplate_markers = frozenset()
    elif tag == "article" or is_article:
        # Some sites wrap the entire page in a form.
        level = ARTICLE
        boilerplate_markers = boilerplate_markers - {"form"}
    elif any(CONTENT_WORDS.issuperset(name) for name in names):
        level = max(level, MAIN)
    path = zlib.crc32(tag.encode(), parent.path)
    slot = zlib.crc32(
        f"{tag}{names}{SERIAL_NUMBER.sub('', classes)}".encode(), parent.slot
    )
    return _Element(
        tag, tag, path, slot, level, boilerplate_markers, is_skipped, in_link
    )


def _tokenize_names(names: str) -> list[list[str]]:
    """Split each class, id and role into lowercase words, skipping modifier names."""
    tokenized = (
        [word.lower() for word in NAME_WORD.findall(name)] for name in names.split()
    )
    return [words for words in tokenized if words and MODIFIER_WORDS.isdisjoint(words)]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE_PATTERN.search(style))
