"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Element categories from the HTML standard.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent this if nearer).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element, or a text block if its tag is ``TEXT``.

    ``names`` holds the class, id, role and itemprop attribute values.
    """

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    n_controls: int = 0


class Dom(NamedTuple):
    """A parsed page with nodes in document order: root first, parents before their children."""

    nodes: list[Node]
    title: str


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    is_hidden: bool
    inline_names: str


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.title = [Node("body", -1)], ""
        self._stack = [_OpenElement("body", 0, False, False, "")]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._runs: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._stack[-1].block].n_controls += 1
        if tag in ("br", "hr") and not self._stack[-1].is_hidden:
            self.end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._close_implied(tag)
        parent, attributes = self._stack[-1], dict(attrs)
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        is_hidden = (
            parent.is_hidden
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        block = parent.block
        inline_names = names or parent.inline_names
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_text()
            block, inline_names = len(self.nodes), ""
            self.nodes.append(Node(tag, parent.block, names or parent.inline_names))
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, in_link, is_hidden, inline_names))

    def handle_endtag(self, tag: str) -> None:
        depth = self._nearest(HEADINGS if tag in HEADINGS else (tag,))
        element = self._stack[depth]
        crosses_block = element.block != self._stack[-1].block
        if depth and not (tag in _FORMATTING_TAGS and crosses_block):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._runs.append((data, current))
        elif current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def end_text(self) -> None:
        """Flush the buffered text into a leaf node, taking ``names`` from its longest text run."""
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            dominant = max(runs, key=lambda run: len(run[0].strip()))[1]
            link_chars = min(
                sum(len(data) for data, element in runs if element.in_link), len(text)
            )
            self.nodes.append(
                Node(TEXT, dominant.block, dominant.inline_names, text, link_chars)
            )

    def _nearest(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max((self._depths[tag][-1] for tag in tags), default=0)

    def _close_implied(self, tag: str) -> None:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if (depth := self._nearest(tags_to_close)) > self._nearest(scope_tags):
            self._close_from(depth)
        if tag in _BLOCK_TAGS and (depth := self._depths["p"][-1]):
            if self._stack[depth].is_hidden == self._stack[-1].is_hidden:
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].block != self._stack[-1].block:
            self.end_text()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def parse_html(html: str) -> Dom:
    """Parse HTML, decoding character references, collapsing whitespace and dropping hidden text."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment; the standard library parser may reject it.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    builder.end_text()
    return Dom(builder.nodes, builder.title)
