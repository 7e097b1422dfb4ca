"""Extract categorical DOM node features from a batch of pages for the tree model.

Features are computed relative to two reference nodes. The *headline* is the heading that matches
the page title, falling back to the highest-ranked heading. The *core* is the element near the
headline whose own paragraphs contain the most non-link text. Both are heuristics rather than hard
rules: the model learns how much weight to give them.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from reelgauge.llm.dom import HEADINGS, TEXT, Dom
from reelgauge.llm.hashing import lengths_to_offsets
from reelgauge.llm.tree_model import Forest

# Tags grouped by structural role; unlisted tags are treated as generic containers.
_TAG_GROUPS = (
    "div section center",
    TEXT,
    "p pre blockquote figcaption caption summary address",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "ul ol dl",
    "table tbody thead tfoot tr",
    "td th",
    "figure details hgroup",
    "article",
    "main body",
    "header",
    "form fieldset legend",
    "nav menu aside footer dialog",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_TEXT, _LISTS, _HEADER, _FORM = (
    _GROUP_BY_TAG[tag] for tag in (TEXT, "ul", "header", "form")
)

# Keywords commonly used in class names, ids and roles.
_CONTENT_NAMES = re.compile(
    r"\b(article|body|content|entry|headline|main|post|prose|story|text)\b"
)
_BOILERPLATE_NAMES = re.compile(
    r"\b(ads?|adsense|adslot|advert\w*|alert|banner|bottom|breadcrumbs?|byline|comments?|"
    r"complementary|consent|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot|footer|"
    r"gdpr|legal|login|masthead|menu\w*|meta|modal|nav\w*|newsletter|notice|pager|pagination|popup|"
    r"promo\w*|recommend\w*|related|replies|reply|respon(d|ses?)|search|shar(e|ing)|side|sidebar|"
    r"signup|social|sponsor\w*|subscribe|tags|toolbar|topbar|trending|widgets?)\b"
    r"|^(site |page )?(header|top|logo)\b"
)
# A name such as "has-sidebar" describes nested or adjacent content, not the element itself.
_LAYOUT_FLAG = re.compile(r"\b(has|with|without|no) \w+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Common prefixes and keywords of short notices and labels.
_NOTICE_TEXT = re.compile(
    r"^\W*(advertisement|sponsored|\d*\s*(comments?|replies|responses)\b|leave a|related|share\b)"
    r"|©|\bcookies\b|\bnewsletter\b|\b(says|wrote):$"
)
_MAX_NOTICE_CHARS = 250
_MIN_TITLE_SHARE = 0.25
_SHARE_BIN_EDGES = (0.02, 0.1, 0.3, 0.6, 0.9)

# Upper bound on the cardinality of each feature and on the number of edge types.
N_FEATURE_VALUES = 512


@lru_cache(2**16)
def _classify_names(names: str) -> int:
    """Return 1 if the names suggest content, 2 for boilerplate, 3 for both and 0 for neither."""
    words = _LAYOUT_FLAG.sub("", " ".join(_NAME_WORDS.findall(names)).lower())
    return bool(_CONTENT_NAMES.search(words)) + 2 * bool(
        _BOILERPLATE_NAMES.search(words)
    )


def _classify_text(text: str) -> int:
    """Return 2 for a notice, 1 for a sentence and 0 otherwise."""
    if 0 < len(text) <= _MAX_NOTICE_CHARS and _NOTICE_TEXT.search(text.lower()):
        return 2
    return int(text.endswith((".", "!", "?", "。")))


def _find_headline_index(page: Dom) -> int:
    """Return the index of the headline's text node, or of the root if there is no heading."""
    best, title = (0, 0), page.title.lower()
    for index, node in enumerate(page.nodes):
        if node.text and (tag := page.nodes[node.parent].tag) in HEADINGS:
            text = node.text.lower()
            coverage = len(text) / len(title) if text in title else 0
            title_score = (
                coverage + title.startswith(text) if coverage > _MIN_TITLE_SHARE else 0
            )
            score = 2 * title_score + (tag == "h1") * (0.5 if node.link_chars else 1)
            best = max(best, (score, -index))
    return -best[1]


class PageBatch:
    """The DOM nodes of multiple pages, stored in flat arrays."""

    def __init__(self, pages: Sequence[Dom]):
        sizes = [len(page.nodes) for page in pages]
        self.nodes = [node for page in pages for node in page.nodes]
        self.starts = lengths_to_offsets(sizes)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = self.starts[self.page]
        self.parent = np.array([node.parent for node in self.nodes]).clip(0) + self.root
        self.headline = (
            np.array([_find_headline_index(page) for page in pages])[self.page]
            + self.root
        )

        depths = [0] * len(self.nodes)
        for index, parent in enumerate(self.parent.tolist()):
            depths[index] = depths[parent] + (parent != index)
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(by_depth, lengths_to_offsets(np.bincount(depths))[1:-1])

    def total_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def inherit(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Propagate values from parents to children; nodes where ``mask`` is set keep their own."""
        values = values.copy()
        for level in self.levels[1:]:
            values[level] = np.where(
                mask[level], values[level], values[self.parent[level]]
            )
        return values

    def forest(self) -> Forest:
        indices = np.arange(len(self.nodes))
        parent = self.parent
        tag_group, name_hint, text_type, own_chars, own_link_chars, own_controls = (
            np.array(
                [
                    (
                        _GROUP_BY_TAG.get(n.tag, 0),
                        _classify_names(n.names),
                        _classify_text(n.text),
                    )
                    + (len(n.text), n.link_chars, n.n_controls)
                    for n in self.nodes
                ]
            ).T
        )
        own_counts = [
            own_chars,
            own_link_chars,
            own_controls,
            tag_group == _TEXT,
            text_type == 2,
        ]
        chars, link_chars, controls, blocks, notices, has_headline = self.total_below(
            np.stack([*own_counts, indices == self.headline], axis=1)
        ).T
        non_link_chars = chars - link_chars
        page_share = non_link_chars / non_link_chars[self.root].clip(1)

        wraps_page = (page_share > 0.3) & (has_headline > 0)
        wraps_page |= (page_share > 0.8) & (tag_group == _FORM)
        is_boilerplate = ((tag_group >= _HEADER) | (name_hint >= 2)) & ~wraps_page
        in_boilerplate = self.inherit(
            is_boilerplate & (indices != self.root), is_boilerplate
        )
        sibling_share_bin, n_similar = self._alike_siblings(chars)
        # Comments and teasers appear as repeated cards, each with a short label and some text.
        is_card = (n_similar > 0) & (blocks > 1) & (blocks < 5) & (has_headline == 0)
        is_named = np.array([bool(node.names) for node in self.nodes])
        is_card &= is_named | (tag_group > 0)
        weight = np.select(
            [in_boilerplate, self.inherit(is_card, is_card)], [0.005, 0.1], 1
        )
        core = self._core(
            tag_group, name_hint, blocks, (own_chars - own_link_chars) * weight
        )
        text_score = self.total_below((own_chars - own_link_chars) * weight)
        score_bin = np.digitize(
            text_score / text_score[self.root].clip(1e-9), _SHARE_BIN_EDGES
        )
        has_core = self.total_below(indices == core) > 0
        in_core = self.inherit(indices == core, indices == core)
        core_relation = np.select(
            [indices == core, has_core, in_core, indices < core], range(4), 4
        )
        headline_relation = np.select(
            [self.headline == self.root, has_headline > 0, indices < self.headline],
            range(3),
            3,
        )
        # Nodes under the lowest common ancestor of the headline and the core are close to both.
        has_both = has_core & (has_headline > 0)
        scope = np.maximum.reduceat(np.where(has_both, indices, 0), self.starts[:-1])[
            self.page
        ]
        in_scope = self.inherit(indices, has_both) == scope

        size_bin = np.log2(chars + 1).astype(int).clip(0, 11)
        link_density_bin = np.digitize(link_chars / chars.clip(1), _SHARE_BIN_EDGES)
        n_blocks = blocks.astype(int).clip(0, 3)
        role = np.where(
            tag_group == _TEXT, len(_TAG_GROUPS) + tag_group[parent], tag_group
        )
        features = [
            (is_boilerplate * 2 + in_boilerplate) * 2 + in_core,
            ((is_boilerplate * 2 + has_core) * 2 + (has_headline > 0)) * 4 + name_hint,
            role * 4 + name_hint,
            role * 12 + size_bin,
            role * 6 + link_density_bin,
            role * 5 + core_relation,
            role * 4 + headline_relation,
            (tag_group * 4 + n_blocks) * 6 + link_density_bin,
            (tag_group * 4 + n_blocks) * 5 + core_relation,
            ((tag_group * 2 + is_named) * 6 + sibling_share_bin) * 2 + in_core,
            ((tag_group * 3 + n_similar) * 4 + n_blocks) * 2 + in_scope,
            ((core_relation * 4 + headline_relation) * 2 + in_scope) * 4 + name_hint,
            ((core_relation * 6 + score_bin) * 2 + in_boilerplate) * 4
            + headline_relation,
            (((core_relation * 2 + is_card) * 2 + is_named) * 2 + (parent == core)) * 4
            + n_blocks,
            (core_relation * 4 + n_blocks) * 4 + 2 * (controls > 0) + (notices > 0),
            (tag_group * len(_TAG_GROUPS) + tag_group[parent]) * 2 + in_scope,
            (text_type * 12 + size_bin) * 2 + in_core,
        ]
        edge_types = tag_group * 4 + name_hint
        return Forest(parent, self.levels, np.stack(features), edge_types)

    def _core(
        self,
        tag_group: np.ndarray,
        name_hint: np.ndarray,
        blocks: np.ndarray,
        chars: np.ndarray,
    ) -> np.ndarray:
        """Return the page's core index for each node, given weighted non-link character counts."""
        indices = np.arange(len(tag_group))
        has_content_hint = (name_hint == 1) | (tag_group == _GROUP_BY_TAG["article"])
        is_container = ((tag_group == 0) | (tag_group > _LISTS)) & (
            (blocks > 1) | has_content_hint
        )
        totals = np.bincount(self.inherit(indices, is_container), chars, len(indices))
        # Penalise containers by their distance from the headline, in paragraphs.
        paragraphs = np.cumsum(chars > 20)
        gap = np.abs(paragraphs - paragraphs[self.headline])
        has_headline = self.total_below(indices == self.headline) > 0
        score = (
            np.sqrt(totals)
            * (1 + has_content_hint)
            / (1 + np.where(has_headline, 0, gap).clip(0, 3))
        )
        return np.lexsort((-score, self.page))[self.starts[:-1]][self.page]

    def _alike_siblings(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group siblings by tag and first ``names`` token, ignoring any numeric suffix.

        For each node, return its group's binned share of the parent's text and the number of other
        nodes in the group, capped at 2.
        """
        groups: dict[tuple, int] = {}
        keys = (
            (parent, node.tag, node.names.partition(" ")[0].rstrip("0123456789"))
            for parent, node in zip(self.parent.tolist(), self.nodes)
        )
        group = np.array([groups.setdefault(key, len(groups)) for key in keys])
        share = np.bincount(group, chars)[group] / chars[self.parent].clip(1)
        return np.digitize(share, _SHARE_BIN_EDGES), (
            np.bincount(group)[group] - 1
        ).clip(0, 2)
