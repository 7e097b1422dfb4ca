"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node is labelled ``CONTENT``, ``CHROME`` (boilerplate such as menus, ads and comments) or
``FRAME`` (a wrapper around the article). Parent-child potentials encourage consistent labels within
a subtree: a short paragraph inside the article is kept, while a long comment is dropped with its
thread. A text block is kept if its marginal probability of being content exceeds 0.5.
"""

from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from functools import cache
from itertools import batched as in_groups
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from reelgauge.llm.corpus import or_empty
from reelgauge.llm.dom import parse_html
from reelgauge.llm.dom_features import N_FEATURE_VALUES, PageBatch
from reelgauge.llm.sample_pages import sample_pages
from reelgauge.llm.tree_model import Forest, TreeModel
from reelgauge.llm.workers import apply_batch_udf

CHROME, CONTENT, FRAME = STATES = range(3)
_PAGES_PER_BATCH = 60


def _build_labelled_forest(
    pages: Sequence[tuple[str, str]],
) -> tuple[Forest, np.ndarray]:
    """Derive node labels by aligning each page's text blocks with its ground-truth main text."""
    batch = PageBatch([parse_html(html) for html, _ in pages])
    is_main = np.zeros(len(batch.nodes), bool)
    for (_, text), (start, end) in zip(pages, pairwise(batch.starts)):
        leaves = [index for index in range(start, end) if batch.nodes[index].text]
        blocks = [batch.nodes[index].text for index in leaves]
        for match in SequenceMatcher(
            None, blocks, text.split("\n"), False
        ).get_matching_blocks():
            is_main[leaves[match.a : match.a + match.size]] = True
    n_main = batch.total_below(is_main)
    labels = np.where(n_main > 0, CONTENT, CHROME)
    is_element = np.array([not node.text for node in batch.nodes])
    contains_article = is_element & (n_main > 0) & (n_main == n_main[batch.root])
    contains_article[batch.levels[0]] = False
    labels[batch.parent[contains_article]] = FRAME
    return batch.forest(), labels


def _fit(pages: Iterable[tuple[str, str]]) -> TreeModel:
    batches = [
        _build_labelled_forest(batch) for batch in in_groups(pages, _PAGES_PER_BATCH)
    ]
    return TreeModel.fit(batches, N_FEATURE_VALUES, len(STATES))


@cache
def general_extractor(n_pages: int = 3000) -> TreeModel:
    """Return the default model, trained on synthetic pages with varied layouts."""
    return _fit(sample_pages(n_pages))


def fit_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_page_bytes: int = 2**18
) -> TreeModel:
    """Train an extractor on rows of ``html`` and their main ``text`` (one block per line).

    Training uses the first ``max_pages`` rows, in hash order, of at most ``max_page_bytes`` each.
    Rows with null ``html`` or ``text`` are skipped. If no rows remain, return the general extractor.
    """
    usable = labelled.filter(
        octet_length("html") + octet_length("text") <= max_page_bytes
    )
    sample = (
        usable.select("html", "text")
        .orderBy(xxhash64("html"))
        .limit(max_pages)
        .collect()
    )
    return _fit(sample) if sample else general_extractor()


def predict_main_texts(model: TreeModel, pages: Sequence[str]) -> list[str]:
    if not pages:
        return []
    batch = PageBatch([parse_html(html) for html in pages])
    marginals, _ = model.marginals(batch.forest())
    blocks_by_page = [[] for _ in pages]
    for index in np.flatnonzero(marginals[:, CONTENT] > 0.5).tolist():
        if text := batch.nodes[index].text:
            blocks_by_page[batch.page[index]].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each full ``html`` page.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed; ``<br>`` also ends a block. A null or empty page, or one with no article,
    yields an empty string. Blocks with a content probability of exactly 0.5 are dropped. Pages may
    have any length and depth. Rows are processed independently, so duplicates are preserved.
    """
    model = model or general_extractor()

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(model, htmls.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_batch_udf(pages, extract_batch, "string", or_empty("html"))
    )
