"""Parse an HTML page into visible text blocks, each linked to its element in the DOM tree."""

from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start and end a block of text. All others are inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain code, controls or fallback content rather than page text.
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# These elements exist even when their tags are omitted, so the tags carry no information.
_IMPLIED_TAGS = frozenset("html head body".split())

# Maps a start tag to the open tags it implicitly closes and the tags that bound that scope.
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is kept.
_MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element; ``blocks`` is the number of text blocks in its subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: Self | None
    is_unseen: bool = False
    is_link: bool = False
    blocks: int = 0

    def lineage(self) -> list[Self]:
        """Return this element and its ancestors, innermost first."""
        return [self, *self.parent.lineage()] if self.parent else [self]


class Block(NamedTuple):
    """Whitespace-normalised ``text`` and the block-level ``element`` that contains it."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return non-empty blocks and all elements in document order. The first element is the root."""
    parser = _BlockParser()
    # HTML has no marked sections, and the standard library parser rejects unrecognised ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.blocks += element.blocks
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_block()
        if tag in _BLOCK_TAGS and tag != "br":
            self._close({"p"}, _IGNORED_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return

        del self._open[_MAX_DEPTH:]
        parent, attributes = self._open[-1], dict(attrs)
        is_invisible = (
            parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open.append(Element(tag, attributes, parent, is_invisible, is_link))
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        is_inline = tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS
        self._close(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            _BLOCK_TAGS if is_inline else (),
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            containers = (
                element
                for element in reversed(self._open)
                if element.tag in _BLOCK_TAGS
            )
            block = Block(
                text, min(self._link_chars, len(text)), next(containers, self._open[0])
            )
            block.element.blocks += 1
            self.blocks.append(block)
        self._pieces, self._link_chars = [], 0

    def _close(self, tags, boundary_tags) -> None:
        """Close the innermost open element in ``tags``, without searching past a boundary tag."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                if tag in _BLOCK_TAGS and not self._open[depth].is_unseen:
                    self.end_block()
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
