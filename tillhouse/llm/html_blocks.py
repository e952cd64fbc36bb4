"""Parse an HTML page into text blocks annotated with markup metadata.

Like a browser, the parser never fails on malformed input: tags may be unclosed, misnested or
truncated.
"""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Elements grouped by their role in the HTML standard.
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noscript|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    """address blockquote br caption dd details dl dt figcaption figure hgroup hr li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside body center dialog div fieldset footer form head header html main menu nav
    section td""".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form menu nav object select svg template
    video""".split()
)
_CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_CLOSED_BY_SIBLING |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Words in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?
    |(?P<raw>{_RAW_TEXT_TAGS})(?![^\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = '"/', "'/", " /"
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Zone(IntEnum):
    """How strongly the markup indicates article content. `FURNITURE` marks boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    `box` is the path of its ancestor containers by element number. `layout` is the same path by tag
    and class, so containers of the same kind share a layout. `repeats` is the number of the host's
    pages that contain the block, once that is known.
    """

    text: str
    tag: str
    zone: int
    box: str
    layout: str
    link_share: float
    repeats: int = 1


class _Element(NamedTuple):
    tag: str
    block_tag: str = "body"
    zone: Zone = Zone.UNMARKED
    in_header: bool = False
    in_link: bool = False
    box: str = ""
    layout: str = ""
    # Numbers of enclosing elements flagged as boilerplate only by class, id, role or being a form.
    suspects: tuple[int, ...] = ()


def parse_text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, excluding those marked up as boilerplate.

    Character references are decoded, and each run of whitespace is collapsed to one space.
    """
    page = _read(html, wrappers=())
    return (_read(html, wrappers) if (wrappers := page.wrappers()) else page).blocks


def _read(html: str, wrappers: tuple[int, ...]) -> "_Page":
    page, position = _Page(wrappers), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            page.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            page.close(markup["tag"].lower())
        elif markup["tag"]:
            page.open(markup["tag"].lower(), markup["attributes"])
    page.add_text(html[position:])
    page.end_block()
    return page


class _Page:
    """Parser state: the stack of open elements and the blocks parsed so far."""

    # Containers nested deeper than this are treated as part of their parent.
    _LAYOUT_DEPTH = 64

    def __init__(self, wrappers: tuple[int, ...]):
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._n_within: Counter[tuple[str, tuple[int, ...]]] = Counter()
        self._open = [_Element("")]
        self._n_open: Counter[str] = Counter()
        self._n_elements = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def wrappers(self) -> tuple[int, ...]:
        """Return elements misclassified as boilerplate: those with an h1 and most paragraphs."""
        paragraph_counts = {
            ancestors: n for (tag, ancestors), n in self._n_within.items() if tag == "p"
        }
        ancestors = max(paragraph_counts, key=paragraph_counts.get, default=())
        has_majority = paragraph_counts.get(ancestors, 0) > max(
            1, sum(paragraph_counts.values()) / 2
        )
        return ancestors if has_majority and self._n_within["h1", ancestors] else ()

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.zone and (
            not element.in_header or element.block_tag in HEADING_TAGS
        ):
            self._parts.append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            if element.in_link:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(
                    text,
                    element.block_tag,
                    element.zone,
                    element.box,
                    element.layout,
                    link_density,
                )
            )
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS or (
            not is_block and f" {attributes}".endswith(_SELF_CLOSING)
        ):
            return
        if is_block:
            tags_to_close = _CLOSED_BY_SIBLING.get(tag, ())
            while (
                current_tag := self._open[-1].block_tag
            ) == "p" or current_tag in tags_to_close:
                self.close(current_tag)
        self._open.append(self._child(tag, attributes, is_block))
        self._n_open[tag] += 1
        self._n_within[tag, self._open[-1].suspects] += 1

    def close(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
        if not self._n_open[tag]:
            return
        while True:
            if self._open[-1].tag == self._open[-1].block_tag:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _child(self, tag: str, attributes: str, is_block: bool) -> _Element:
        parent = self._open[-1]
        tag_zone, first_label = _classify_tag(tag, attributes)
        self._n_elements += 1
        container_path = parent.box
        layout = parent.layout
        suspects = parent.suspects
        if len(self._open) < self._LAYOUT_DEPTH:
            if tag in _CONTAINER_TAGS:
                container_path = f"{container_path}{self._n_elements}/"
                layout = f"{layout}{tag}.{first_label}/"
            if self._n_elements in self._wrappers:
                tag_zone = Zone.UNMARKED
            elif tag_zone == Zone.FURNITURE and (tag == "form" or first_label):
                suspects += (self._n_elements,)
        if tag_zone == Zone.MAIN:
            zone = max(parent.zone, tag_zone)
        elif tag_zone == Zone.FURNITURE or (
            tag == "header" and parent.zone < Zone.MAIN
        ):
            zone = Zone.FURNITURE
        else:
            zone = parent.zone and max(parent.zone, tag_zone)
        return _Element(
            tag,
            tag if is_block else parent.block_tag,
            zone,
            parent.in_header or tag == "header",
            parent.in_link or (tag == "a" and "href" in attributes.lower()),
            container_path,
            layout,
            suspects,
        )


def _classify_tag(tag: str, attributes: str) -> tuple[Zone, str]:
    """Return the zone implied by a start tag, and its first class, id or role label."""
    if tag in _BOILERPLATE_TAGS:
        return Zone.FURNITURE, ""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "").lower()):
        return Zone.FURNITURE, ""
    if tag == "main" or values.get("role") == "main":
        return Zone.MAIN, ""

    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    label_words = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)]
        for label in labels
    ]
    first_label = "".join(labels[:1])[:32].replace("/", "")
    if tag not in ("html", "body") and tag not in HEADING_TAGS:
        semantic_labels = (
            words for words in label_words if _LAYOUT_WORDS.isdisjoint(words)
        )
        if any(not _BOILERPLATE_WORDS.isdisjoint(words) for words in semantic_labels):
            return Zone.FURNITURE, first_label
    is_article = tag == "article" or values.get("itemprop") == "articleBody"
    return Zone.ARTICLE if is_article else Zone.UNMARKED, first_label
