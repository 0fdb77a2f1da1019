"""Wrapper induction: learn a site's template by aligning the DOM trees of its pages."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Self

from lakeprep.llm.dom import HEADING_TAGS, LIST_TAGS, Node

# Text is boilerplate if it fills a slot on this share of the distinct pages with that slot, and on
# at least two. Unstyled text in an article element needs more pages, as articles share sentences.
_TEMPLATE_SHARE = 0.8
_MIN_PAGES = 2
_MIN_PAGES_IN_ARTICLE = 4
# Long child lists are aligned in windows of this size to keep the running time linear.
_ALIGNMENT_WINDOW = 64
# Content score multiplier for a container that holds the page's own title.
_TITLE_BONUS = 4
# A container holds the whole article if its content score exceeds its parent's own by this factor.
_DOMINANCE_RATIO = 4


@dataclass(eq=False)
class Slot:
    """A position in the template tree, filled by at most one run of nodes per page."""

    label: str
    children: list[Self] = field(default_factory=list)


def match_trees(slot: Slot, node: Node, memo: dict) -> tuple[int, dict[int, int]]:
    """Simple tree matching: match as many nodes as possible, preserving ancestry and sibling order.

    Returns the match count and a mapping from run indices in ``node`` to child indices in ``slot``.
    """
    if slot.label != node.label:
        return 0, {}
    if (slot, node.shape) not in memo:
        n_matches, matches, window_start = 1, {}, 0
        for runs in batched(enumerate(node.runs()), _ALIGNMENT_WINDOW):
            slots = slot.children[window_start : window_start + 2 * _ALIGNMENT_WINDOW]
            scores = [[0] * (len(slots) + 1)]
            for _, run in runs:
                prev_row, row = scores[-1], [0]
                for j, child in enumerate(slots):
                    match_score = prev_row[j] + match_trees(child, run[0], memo)[0]
                    row.append(max(match_score, prev_row[j + 1], row[j]))
                scores.append(row)
            new_matches = {runs[i][0]: window_start + j for i, j in _trace_back(scores)}
            n_matches, window_start = (
                n_matches + scores[-1][-1],
                max(new_matches.values(), default=window_start - 1) + 1,
            )
            matches |= new_matches
        memo[slot, node.shape] = n_matches, matches
    return memo[slot, node.shape]


def _trace_back(scores: list[list[int]]) -> Iterator[tuple[int, int]]:
    i, j = len(scores) - 1, len(scores[0]) - 1
    while scores[i][j]:
        if scores[i][j] == scores[i][j - 1]:
            j -= 1
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            yield i, j


class SiteTemplate:
    """A template learned from a set of pages from one site.

    Text that is constant in its slot is boilerplate. Among the variable slots, the article is the
    one with the highest content score (prose length across all pages); the rest are ads, comments
    and the like. With a single page all slots are variable, so only its markup and text are used.
    """

    def __init__(self, pages: Sequence[Node]):
        self._slots: dict[Node, Slot] = {}
        root = Slot("body")
        for page in pages:
            self._align(root, [page], {})
        distinct_pages = {frozenset(self._fillings(page)) for page in pages}
        self._support = Counter(
            slot_text for page in distinct_pages for slot_text in page
        )
        self._n_pages = Counter(
            slot for page in distinct_pages for slot in {slot for slot, _ in page}
        )
        self._prose = Counter()
        for page in pages:
            max_chars = Counter()
            for container in page.boxes():
                max_chars[self._slots[container]] = max(
                    max_chars[self._slots[container]], self._own_prose(container)
                )
            self._prose.update(max_chars)

    def extract(self, page: Node) -> str:
        """Return the article text of one of the template's pages, one line per block."""
        region, lead = self._declared_region(page), []
        while region.tag != "article" and (
            dominant_child := self._dominant_box(region)
        ):
            lead += self._lead(region, dominant_child)
            region = dominant_child
        in_article = region.tag == "article"
        blocks = lead + list(self._content(region, in_article))
        if in_article and not blocks:
            blocks = [
                child for child in region.children if child.text and not child.label
            ]
        return "\n".join(block.text for block in blocks if not block.furniture)

    def _align(self, slot: Slot, nodes: list[Node], memo: dict) -> None:
        """Assign nodes of the same shape to a slot, adding slots for unmatched children."""
        self._slots.update(dict.fromkeys(nodes, slot))
        if not nodes[0].children:
            return
        _, matches = match_trees(slot, nodes[0], memo)
        merged, n_consumed = [], 0
        for i, runs in enumerate(zip(*(node.runs() for node in nodes), strict=True)):
            if i in matches:
                merged += slot.children[n_consumed : matches[i] + 1]
                n_consumed = matches[i] + 1
            else:
                merged.append(Slot(runs[0][0].label))
            self._align(merged[-1], [child for run in runs for child in run], memo)
        slot.children = merged + slot.children[n_consumed:]

    def _fillings(self, page: Node) -> Iterator[tuple[Slot, str]]:
        for container in page.boxes():
            yield from (
                (self._slots[container], c.text)
                for c in container.children
                if not c.furniture
            )

    def _varies(self, container: Node, block: Node, in_article: bool = False) -> bool:
        slot = self._slots[container]
        is_unstyled = not block.label and (
            container.tag == "article" or container.label == container.tag
        )
        min_pages = _MIN_PAGES_IN_ARTICLE if in_article and is_unstyled else _MIN_PAGES
        min_support = max(min_pages, _TEMPLATE_SHARE * self._n_pages[slot])
        return not block.furniture and self._support[slot, block.text] < min_support

    def _content(self, container: Node, in_article: bool = False) -> Iterator[Node]:
        for child in container.children:
            if child.children and not child.furniture:
                yield from self._content(child, in_article)
            elif child.text and self._varies(container, child, in_article):
                yield child

    def _own_prose(self, container: Node) -> int:
        """Count the non-boilerplate, non-link characters in a container's paragraphs and lists."""
        blocks = (c for c in container.children if c.text and c.tag not in HEADING_TAGS)
        lists = (
            c for c in container.children if c.tag in LIST_TAGS and not c.furniture
        )
        n_chars = sum(
            max(b.n_chars - b.link_chars, 0)
            for b in blocks
            if self._varies(container, b)
        )
        return n_chars + sum(map(self._own_prose, lists))

    def _has_title(self, container: Node) -> bool:
        return any(
            child.tag == "h1" and self._varies(container, child)
            for child in container.children
        )

    def _peak(self, container: Node) -> int:
        return max(self._prose[self._slots[node]] for node in container.boxes())

    def _richest(self, containers: list[Node]) -> Node:
        """Return the container with the top-scoring slot, breaking ties by its own prose length."""

        def score_container(container: Node) -> tuple[int, int]:
            bonus = _TITLE_BONUS if any(map(self._has_title, container.boxes())) else 1
            return bonus * self._peak(container), sum(
                map(self._own_prose, container.boxes())
            )

        return (
            max(containers, key=score_container)
            if len(containers) > 1
            else containers[0]
        )

    def _declared_region(self, page: Node) -> Node:
        """Descend into main and article elements, unless a container with the title scores higher."""
        region = page
        for tag in ("main", "article"):
            if candidates := [node for node in region.boxes() if node.tag == tag]:
                best = self._richest(candidates)
                title_slots = (
                    self._slots[node]
                    for node in region.boxes()
                    if self._has_title(node)
                )
                if self._peak(best) >= max(
                    (self._prose[slot] for slot in title_slots), default=0
                ):
                    region = best
        return region

    def _dominant_box(self, region: Node) -> Node | None:
        """Return the child that contains the article, or None if no single child does."""
        containers = [
            child for child in region.children if child.children and not child.furniture
        ]
        if not (
            containers := [node for node in containers if any(self._content(node))]
        ):
            return None
        best = self._richest(containers)
        has_specific_label = best.label not in ("div", "table", "td", "tr")
        n_sections = sum(
            (
                node.label == best.label
                if has_specific_label
                else self._slots[node] is self._slots[best]
            )
            for node in containers
        )
        is_dominant = (
            self._peak(best) > _DOMINANCE_RATIO * self._prose[self._slots[region]]
        )
        return best if is_dominant and n_sections == 1 else None

    def _lead(self, region: Node, body: Node) -> list[Node]:
        """Return any title that precedes the article body, and the blocks between the two."""
        if any(map(self._has_title, body.boxes())):
            return []
        lead = []
        for child in region.children[: region.children.index(body)]:
            if child.children and not child.furniture:
                lead += [block for block in self._content(child) if block.tag == "h1"]
            elif (
                child.text
                and (lead or child.tag in HEADING_TAGS)
                and self._varies(region, child)
            ):
                lead.append(child)
        return lead
