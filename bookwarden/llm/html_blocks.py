"""Parse HTML pages into blocks of visible text, annotated with features derived from the markup."""

from __future__ import annotations

import json
import re
import string
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones, as declared by the markup.
UNDECLARED, CONTENT, ARTICLE = 0, 1, 2

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address body br center details div dl fieldset figure hr main ol section summary table tr ul".split()
    )
)
# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords matched against class names, ids and roles.
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_HEADER_WORDS = frozenset("head header masthead".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts alertdialog aside banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright crumbs disclaimer foot footer gdpr login menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget widgets""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = frozenset("content main".split())
_QUALIFIERS = frozenset("category has no tag with without".split())

_LINK_DENSITY_THRESHOLD = 0.7
_WORD_BREAK = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")
# Matches comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |no |reader |user |leave a )?(comments?|commentaires?|kommentare?|comentarios?)( \(\d+\))?:?"
    r"|(\d+|leave a) (reply|replies|responses?)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block of visible text and its markup features.

    ``kind`` is a hash of the element's tag and class, ``joint_depth`` is the number of ancestors shared with the
    previous block, and ``is_furniture`` is set if the markup identifies the block as boilerplate.
    """

    text: str
    kind: int
    parent: int
    joint_depth: int
    zone: int
    is_furniture: bool
    is_prose: bool
    is_heading: bool
    is_link: bool


class _Element(NamedTuple):
    tag: str
    number: int
    name: str
    zone: int
    is_furniture: bool
    is_hidden: bool
    box_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into non-empty text blocks in page order.

    Character references are decoded, whitespace is collapsed and malformed markup is tolerated.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def serialize_blocks(blocks: list[Block]) -> bytes:
    """Serialize and compress a page's blocks for the shuffle. Identical blocks produce identical bytes."""
    return zlib.compress(
        json.dumps(blocks, ensure_ascii=False, separators=(",", ":")).encode(), level=4
    )


def deserialize_blocks(payload: bytes) -> list[Block]:
    return list(map(Block._make, json.loads(zlib.decompress(payload))))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, "", UNDECLARED, False, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._elements = self._link_chars = self._joint_depth = 0
        self._has_title = False
        self._last_prose = -1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
            self._end_implied(tag)
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if (
            not current.is_hidden
            and current.is_furniture == self._open[current.box_depth].is_furniture
        ):
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            depth = self._open[-1].box_depth
            if self._opens_comments(depth, text):
                self._open[depth - 1 :] = [
                    element._replace(is_furniture=True)
                    for element in self._open[depth - 1 :]
                ]
            container = self._open[depth]
            kind = (
                zlib.crc32(f"{container.tag} {container.name}".encode(errors="replace"))
                >> 1
            )
            context = (
                kind,
                self._open[max(depth - 1, 0)].number,
                self._joint_depth,
                container.zone,
                container.is_furniture,
            )
            is_link = self._link_chars > _LINK_DENSITY_THRESHOLD * len(text)
            self.blocks.append(
                Block(
                    text,
                    *context,
                    container.tag in _PROSE_TAGS,
                    container.tag in _HEADING_TAGS,
                    is_link,
                )
            )
            self._joint_depth = depth + 1
            self._has_title |= (
                container.tag in _HEADING_TAGS and not container.is_furniture
            )
            if not (
                container.is_furniture or is_link or container.tag in _HEADING_TAGS
            ):
                self._last_prose = container.number
        self._parts, self._link_chars = [], 0

    def _opens_comments(self, depth: int, text: str) -> bool:
        """Return whether the block is a heading after the title that marks the rest of its parent as comments."""
        return (
            self._has_title
            and self._open[depth].tag in _HEADING_TAGS
            and bool(_COMMENTS_HEADING.fullmatch(text))
        )

    def _follows_article_text(self) -> bool:
        """Return whether the open ``article`` already has text, in which case a nested one is a comment or teaser."""
        if not self._open_tags["article"]:
            return False
        return self._last_prose >= next(
            element.number
            for element in reversed(self._open)
            if element.tag == "article"
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and all of its descendants."""
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._joint_depth = min(self._joint_depth, len(self._open))
            if closed_tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in end_tags):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in end_tags | scope_tags
            )
            if nearest_tag in end_tags:
                self._close(nearest_tag)

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        keywords = set()
        if tag not in ("html", "body"):
            # Heading ids are generated from the heading text, so they do not indicate the element's role.
            attr_names = (
                ("class", "role")
                if tag in _HEADING_TAGS
                else ("class", "id", "role", "itemprop")
            )
            for value in " ".join(
                attrs.get(attr_name, "") for attr_name in attr_names
            ).split():
                tokens = {
                    token.lower().rstrip(string.digits)
                    for token in _WORD_BREAK.split(value)
                }
                keywords |= tokens if tokens.isdisjoint(_QUALIFIERS) else set()
        if tag in ("article", "main"):
            is_boilerplate = bool(keywords & _COMMENT_WORDS) or (
                tag == "article" and self._follows_article_text()
            )
        elif keywords & _BOILERPLATE_WORDS:
            is_boilerplate = True
        elif tag == "header" or keywords & _HEADER_WORDS:
            is_boilerplate = parent.zone != ARTICLE and not keywords & _ARTICLE_WORDS
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS
        keywords.add(tag)
        zone = (
            ARTICLE
            if keywords & _ARTICLE_WORDS
            else CONTENT if keywords & _CONTENT_WORDS else UNDECLARED
        )
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        self._elements += 1
        return _Element(
            tag,
            self._elements,
            attrs.get("class", ""),
            max(zone, parent.zone),
            is_boilerplate or (parent.is_furniture and tag != "main"),
            bool(is_hidden) or parent.is_hidden,
            len(self._open) if tag in _BLOCK_TAGS else parent.box_depth,
        )
