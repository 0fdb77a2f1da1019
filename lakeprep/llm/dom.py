"""Parse HTML into a simplified DOM tree of containers with text blocks as leaves."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dl ol ul".split())

# Tag categories: text blocks, containers of blocks, void elements, raw text elements whose content
# is not displayed, and boilerplate elements that are never part of an article.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
_CONTAINER_TAGS = LIST_TAGS | set(
    """article aside center details dialog div fieldset figure footer form header hgroup main menu
    nav section table td th tr""".split()
)
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS | _CONTAINER_TAGS,
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
    "tr": {"tr"},
}
# Deeper containers are merged into their parent, as in browsers. Their text is preserved.
_MAX_DEPTH = 100
# A container with an h1 and more text than this is not a site banner, regardless of its name.
_MAX_BANNER_CHARS = 200

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A container node, or a text block if ``text`` is set.

    Only nodes with the same ``label`` can be aligned. ``shape`` is a structural hash that ignores
    text and how often a child repeats. ``furniture`` flags boilerplate: nodes whose markup
    identifies them as non-article content, and containers with high link density.
    """

    tag: str
    label: str
    furniture: bool = False
    text: str = ""
    n_chars: int = 0
    link_chars: int = 0
    shape: int = 0
    children: list[Self] = field(default_factory=list)

    def runs(self) -> list[list[Self]]:
        """Group consecutive children with the same ``shape``, such as paragraphs or list items."""
        return [list(run) for _, run in groupby(self.children, attrgetter("shape"))]

    def boxes(self) -> Iterator[Self]:
        """Yield this container and its non-boilerplate descendant containers in document order."""
        yield self
        for child in self.children:
            if child.children and not child.furniture:
                yield from child.boxes()


class _OpenElement(NamedTuple):
    """An open element and the parser state for text directly inside it."""

    tag: str
    box: Node
    depth: int
    block: Node
    block_index: int
    muted: bool


def parse_html(markup: str) -> Node:
    """Parse any input in linear time. Missing end tags are inferred and unmatched ones ignored."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(markup, position)
            position = end.start() if end else len(markup)
        elif tag:
            builder.open(tag, match[3])
    builder.add_text(markup[position:])
    builder.end_block()
    return _prune_and_annotate(builder.root)


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body", "body")
        self._stack = [_OpenElement("", self.root, 0, Node("", ""), 0, False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].muted:
            self._pieces.append(_decode_entities(raw))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._n_open["a"] else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._stack[-1].box
            block = self._stack[-1].block
            stats = len(text), self._link_chars, hash((block.label, block.tag == "h1"))
            container.children.append(
                Node(block.tag, block.label, block.furniture, text, *stats)
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        name, is_boilerplate = _classify_element(
            tag, attributes, in_article=self._n_open["article"] > 0
        )
        if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._open_block(tag, name, is_boilerplate)
        elif not attributes.endswith(("'/", '"/', " /")) and attributes != "/":
            parent = self._stack[-1]
            self._push(_OpenElement(tag, *parent[1:-1], parent.muted or is_boilerplate))

    def close(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        is_open = self._n_open[tag] > 0
        while is_open:
            top_tag = self._stack[-1].tag
            if top_tag in _BLOCK_TAGS or top_tag in _CONTAINER_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1
            is_open = top_tag != tag

    def _open_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self.end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(
            open_tag := self._stack[self._stack[-1].block_index].tag, ()
        ):
            self.close(open_tag)
        _, container, depth, block, _, skip_text = self._stack[-1]
        if tag in _CONTAINER_TAGS and depth < _MAX_DEPTH:
            container.children.append(
                Node(tag, tag + name, is_boilerplate or block.furniture)
            )
            container = container.children[-1]
            depth = depth + 1
            block = Node("", "")
        else:
            block = Node(tag, name or block.label, is_boilerplate or block.furniture)
        self._push(
            _OpenElement(tag, container, depth, block, len(self._stack), skip_text)
        )

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._n_open[element.tag] += 1


def _decode_entities(raw: str) -> str:
    """Decode character references, truncating long numeric ones that would overflow the decoder."""
    if "&#" in raw:
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)
    return html.unescape(raw)


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's name, normalized to be stable across pages, and its boilerplate flag."""
    is_comment = in_article and tag == "article"
    signals, name = {tag} & _BOILERPLATE_TAGS, ""
    if attributes:
        values = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        # Ignore a heading's id, which is an anchor generated from the heading text.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        names = " ".join(values.get(key, "") for key in keys).split()
        semantic_names = " ".join(
            token for token in names if not token.startswith(_STATE_PREFIXES)
        )
        words = set(re.findall("[a-z]+", semantic_names))
        signals |= words & _BOILERPLATE_KEYWORDS
        in_article = in_article or bool(words & _ARTICLE_KEYWORDS)
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            signals.add("hidden")
        name = "." + re.sub("[0-9]+", "", names[0]) if names else ""
    return name, is_comment or bool(signals - {"header"} if in_article else signals)


def _prune_and_annotate(node: Node) -> Node:
    """Drop empty containers, and compute sizes, structural hashes and boilerplate flags bottom-up."""
    children = (
        child if child.text else _prune_and_annotate(child) for child in node.children
    )
    node.children = [child for child in children if child.text or child.children]
    content_nodes = [child for child in node.children if not child.furniture]
    node.n_chars = sum(child.n_chars for child in content_nodes)
    node.link_chars = sum(
        child.link_chars for child in content_nodes if child.tag != "h1"
    )
    node.shape = hash((node.label, *(run[0].shape for run in node.runs())))
    if node.furniture:
        node.furniture = not _wraps_article(node)
    elif node.tag not in ("body", "main", "article", "td", "th", "tr"):
        node.furniture = 4 * node.link_chars > 3 * node.n_chars
    return node


def _wraps_article(node: Node) -> bool:
    """Check whether a node flagged as boilerplate, e.g. a page-wide form, contains the article."""
    h1_parents = {
        container
        for container in node.boxes()
        if any(c.tag == "h1" for c in container.children)
    }
    if h1_parents and (node.tag == "form" or node.n_chars > _MAX_BANNER_CHARS):
        return True
    return any(
        container.tag == "main"
        or container.tag == "article"
        and not h1_parents.isdisjoint(container.boxes())
        for container in node.boxes()
    )
