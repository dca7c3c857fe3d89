"""Main text extraction from web pages using tag path ratios.

Blocks with the same path from the root have the same role in a page, and article paths contain
long, punctuated text (Wu et al., "Web News Extraction via Path Ratios", 2013). Each path's length
and punctuation ratios are fused into one score. Smoothing propagates scores to nearby paths, which
preserves an article's headings, lists and tables. A threshold then selects the paths whose blocks
are returned. Markup hints along a path, such as ``nav`` or ``comments``, weight its score. Pages
are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import Column

from roadtick.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from roadtick.llm.tasks import map_texts

# A path is selected if its smoothed score reaches this fraction of the highest fused score.
THRESHOLD = 0.5

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments commentlist complementary consent contentinfo cookie cookies copyright
    discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)

# Tags and keywords that indicate article content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Keywords in layout modifier classes, which say what an element has or lacks, not what it is.
_LAYOUT_WORDS = frozenset("has layout no with".split())

# Tags that divide a page into containers. Others, such as lists, only structure the text in one.
_CONTAINER_TAGS = frozenset("article div main section td".split())

# Score weights for boilerplate and content paths, and the extra boost for the headline's container.
_FURNITURE_WEIGHT = 0.0
_CONTENT_WEIGHT = 4.0
_HEADLINE_FACTOR = 5.0

# Minimum length at which a block counts as prose even without punctuation.
_PROSE_CHARS = 80

# Fraction of a propagated score retained at each container boundary; higher within an article.
_CROSSING_SHARE = 0.3
_CROSSING_SHARE_IN_ARTICLE = 0.75


@dataclass(eq=False, slots=True)
class _TagPath:
    """A tag path, its markup-based weight, and aggregate statistics for its blocks.

    ``areas`` holds the paths of the containers it passes through, and ``article`` is the path of
    the innermost ``article`` element among them.
    """

    areas: tuple[Self, ...] = ()
    article: Self | None = None
    weight: float = 1.0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    boxes: set[Element] = field(default_factory=set)

    def fused_score(self) -> float:
        """Score the path by the geometric mean of length and punctuation, per block and per box."""
        prose = self.chars - self.link_chars
        punct = self.punctuation + 0.5
        ratios = [
            total / n
            for total in (prose, punct)
            for n in (self.blocks, len(self.boxes))
        ]
        return self.weight * math.prod(ratios) ** 0.25 * prose / self.chars


def extract_main_text(
    html_col: Column | str = "html", threshold: float = THRESHOLD
) -> Column:
    """Extract the article's blocks in page order, one per line, with character references decoded.

    The whole page is parsed, even if it is very long or malformed. Null, empty and boilerplate-only
    pages yield an empty string. Paths with equal scores are kept or dropped together.
    """

    def extract_batch(pages: list[bytes]) -> pa.Array:
        texts = [
            _extract_page_text(page.decode(errors="replace"), threshold)
            for page in pages
        ]
        return pa.array(texts, pa.string())

    return map_texts(html_col, lambda: extract_batch, "string")


def _extract_page_text(html: str, threshold: float) -> str:
    blocks, elements = parse_blocks(html)
    paths = _build_tag_paths(blocks, elements)
    fused_scores = {path: path.fused_score() for path in dict.fromkeys(paths)}
    propagated_scores = _propagate_scores(fused_scores)
    cutoff = threshold * max(fused_scores.values(), default=0)

    def compute_smoothed_score(path: _TagPath) -> float:
        return fused_scores[path] + propagated_scores[path] * (
            1 - path.link_chars / path.chars
        )

    selected = {
        path
        for path in fused_scores
        if cutoff and compute_smoothed_score(path) >= cutoff
    }
    lines, keep_block = [], False
    for block, path in zip(reversed(blocks), reversed(paths)):
        # A heading often has its own container, but belongs to the text that follows it.
        is_heading = block.element.tag in HEADING_TAGS and path.weight > 0
        keep_block = path in selected or (keep_block and is_heading)
        if keep_block:
            lines.append(block.text)
    return "\n".join(reversed(lines))


def _propagate_scores(fused_scores: dict[_TagPath, float]) -> dict[_TagPath, float]:
    """Return the highest score each path receives from another, ignoring boilerplate paths."""
    scores = {path: score for path, score in fused_scores.items() if path.weight}
    parents = {
        child: parent
        for path in scores
        for parent, child in pairwise((None, *path.areas))
    }
    page_scores = _propagate_across_containers(parents, scores, _CROSSING_SHARE)
    article_scores = _propagate_across_containers(
        {
            child: parent
            for child, parent in parents.items()
            if child.article not in (None, child)
        },
        {path: score for path, score in scores.items() if path.article},
        _CROSSING_SHARE_IN_ARTICLE,
    )
    return {
        path: max(page_scores.get(path, 0.0), article_scores.get(path, 0.0))
        for path in fused_scores
    }


def _propagate_across_containers(
    parents: dict[_TagPath, _TagPath | None],
    scores: dict[_TagPath, float],
    decay: float,
) -> dict[_TagPath, float]:
    """Return each path's highest score from another path, multiplied by ``decay`` per boundary.

    ``parents`` maps each container to its parent, outermost first; ``None`` is the page root.
    Scores propagate up this tree and then down, in linear time. Each container tracks its top two
    scores, so the source of the highest receives the second highest instead of its own.
    """
    containers = {path: path.areas[-1] if path.areas else None for path in scores}
    top_scores = defaultdict(lambda: (0.0, 0.0))

    def record_score(container: _TagPath | None, score: float) -> None:
        best, second = top_scores[container]
        top_scores[container] = (
            (score, best) if score > best else (best, max(second, score))
        )

    def get_best_excluding(container: _TagPath | None, own_score: float) -> float:
        best, second = top_scores[container]
        return second if own_score == best else best

    for path, container in containers.items():
        record_score(container, scores[path])
    for child, parent in reversed(parents.items()):
        record_score(parent, decay * top_scores[child][0])
    for child, parent in parents.items():
        record_score(
            child, decay * get_best_excluding(parent, decay * top_scores[child][0])
        )
    return {
        path: get_best_excluding(container, scores[path])
        for path, container in containers.items()
    }


def _build_tag_paths(blocks: list[Block], elements: list[Element]) -> list[_TagPath]:
    """Return the tag path of each block.

    Path segments are keyed by tag and class, or by the element itself for a box with no class. A
    box is a container with multiple blocks; a container with one block is just a wrapper.
    """
    root = elements[0]
    lead_ancestors = _find_lead_ancestors(blocks)
    paths = {root: _TagPath()}
    boxes = {root: root}
    paths_by_key = {}
    for element in (element for element in elements[1:] if element.blocks):
        is_plain_section = (
            element.tag == "section" and "class" not in element.attributes
        )
        is_box = (
            element.tag in _CONTAINER_TAGS
            and element.blocks > 1
            and not is_plain_section
        )
        boxes[element] = element if is_box else boxes[element.parent]
        parent = paths[element.parent]
        weight = _compute_element_weight(element, parent, lead_ancestors)
        qualifier = element.attributes.get("class") or (is_box and element)
        path_key = (parent, element.tag, qualifier, weight)
        if path_key not in paths_by_key:
            path = paths_by_key[path_key] = _TagPath(
                parent.areas, parent.article, weight
            )
            if is_box or element.tag in ("article", "div", "main"):
                path.areas += (path,)
            if element.tag == "article":
                path.article = path
        paths[element] = paths_by_key[path_key]

    for text, link_chars, element in blocks:
        path = paths[element]
        path.blocks += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.punctuation += len(_PUNCTUATION.findall(text))
        path.boxes.add(boxes[element])
    return [paths[block.element] for block in blocks]


def _compute_element_weight(
    element: Element, parent: _TagPath, lead_ancestors: list[Element]
) -> float:
    """Compute an element's score weight from its own markup hints and those of its ancestors.

    On ``lead_ancestors``, a form tag or a class such as ``with-sidebar`` is treated as layout
    rather than boilerplate.
    """
    attr_text = " ".join(
        element.attributes.get(key) or "" for key in ("class", "id", "role")
    )
    words = {part.lower() for part in _NAME_PARTS.findall(attr_text)}
    boilerplate_hints = words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
    is_content = element.tag in _CONTENT_WORDS or not words.isdisjoint(_CONTENT_WORDS)
    if parent.article or (is_content and "main" not in words):
        boilerplate_hints.discard("header")
    is_layout = (
        is_content or element.tag == "form" or not words.isdisjoint(_LAYOUT_WORDS)
    )
    if boilerplate_hints and element in (
        lead_ancestors if is_layout else lead_ancestors[1:]
    ):
        boilerplate_hints &= {"header", element.tag} - {"form"}
    if boilerplate_hints or not parent.weight:
        return _FURNITURE_WEIGHT
    weight = max(parent.weight, _CONTENT_WEIGHT) if is_content else parent.weight
    return weight * _HEADLINE_FACTOR if element in lead_ancestors[:1] else weight


def _find_lead_ancestors(blocks: list[Block]) -> list[Element]:
    """Return the common ancestors of the headline and the next prose block, innermost first.

    The longest ``h1`` is used as the headline, since the site name may also be an ``h1``.
    """
    h1_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    if not h1_indices:
        return []
    headline, *following_blocks = blocks[
        max(h1_indices, key=lambda i: len(blocks[i].text)) :
    ]
    for text, link_chars, element in following_blocks:
        if len(text) - link_chars >= _PROSE_CHARS or (
            not link_chars and text[-1] in ".!?。"
        ):
            headline_ancestors = set(headline.element.lineage())
            return [
                ancestor
                for ancestor in element.lineage()
                if ancestor in headline_ancestors
            ]
    return []
