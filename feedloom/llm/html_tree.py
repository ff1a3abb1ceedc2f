"""A forgiving reader of HTML that gives a page's blocks of text and a hash of every subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Elements by how they are read: without content, with content that is neither markup nor prose, as blocks.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead ul".split()
)
# The open elements that a start tag ends, besides a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements, and words of a class, id or role, that announce something other than the article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id|role|hidden|style|itemprop", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*")


class Block(NamedTuple):
    """A stretch of text between block tags.

    `marked` says that the page marks it as main content, `furniture` how many elements around it
    announce something else, and `linked` that nearly all of it is link text.
    """

    text: str
    marked: bool
    furniture: int
    linked: bool


class Subtree(NamedTuple):
    """A block element with text: the hash of its tags and texts, its blocks, and whether it looks like content."""

    digest: int
    blocks: range
    like_content: bool


@dataclass(slots=True)
class _Element:
    tag: str
    marked: bool = False
    furniture: int = 0
    in_link: bool = False
    muted: bool = False
    first_block: int = 0
    parts: list[str] = field(default_factory=list)


def signed_hash(text: str) -> int:
    """A 64-bit hash that fits a bigint."""
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


class Page:
    """The `blocks` and `subtrees` of a page. Unclosed and stray tags are taken roughly as a browser takes them."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("")]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0

        at = 0
        while markup := _MARKUP_PATTERN.search(html, at):
            if markup.start() > at:
                self._add_text(html[at : markup.start()])
            at = markup.end()
            closing, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                end = _RAW_TEXT_END_PATTERNS[tag].search(html, at)
                at = end.start() if end else len(html)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[at:])
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.muted:
            # A reference with thousands of digits is no character, and more than Python converts.
            self._text.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(self._text[-1].strip()) if element.in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._open_blocks[-1].tag == "p" or self._open_blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and not is_block
            and tag != "a"
        ):
            return
        parent = self._open[-1]
        marks, announces = _classify_element(tag, attributes, parent.marked)
        muted = parent.muted or announces and not is_block
        state = (
            parent.marked or marks,
            parent.furniture + announces,
            parent.in_link or tag == "a",
            muted,
        )
        self._open.append(_Element(tag, *state, len(self.blocks)))
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        while self._open_tags[tag] and (
            is_block or self._open[-1] is not self._open_blocks[-1]
        ):
            if self._close() == tag:
                break

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            if element.parts:
                digest = signed_hash("\n".join([element.tag, *element.parts]))
                like_content = (
                    element.marked or element.tag in _PROSE_TAGS
                ) and not element.furniture
                self.subtrees.append(
                    Subtree(
                        digest,
                        range(element.first_block, len(self.blocks)),
                        like_content,
                    )
                )
                self._open_blocks[-1].parts.append(f"\t{digest}")
        return element.tag

    def _end_block(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        element = self._open_blocks[-1]
        if text:
            self.blocks.append(
                Block(
                    text,
                    element.marked,
                    element.furniture,
                    self._link_chars > 0.7 * len(text),
                )
            )
            element.parts.append(text)
        self._text, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str, in_marked: bool) -> tuple[bool, bool]:
    """Whether an element marks the main content, and whether it announces something else or is hidden."""
    marks = tag in ("article", "main")
    names = {tag} & _BOILERPLATE_TAGS
    if (
        attributes
        and tag not in ("html", "body", "main")
        and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        marks = (
            marks
            or values.get("role") in ("main", "article")
            or values.get("itemprop") == "articleBody"
        )
        for label in " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).split():
            words = [
                word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|\d\w*", label)
            ]
            if words and words[0] not in ("has", "with", "no", "tag", "category"):
                names |= _BOILERPLATE_KEYWORDS.intersection(words)
        if (
            "hidden" in values
            or "display:none" in values.get("style", "").replace(" ", "").lower()
        ):
            names.add("hidden")
    # The header of an article holds its headline.
    return marks, bool(names - {"header"} if in_marked else names)
