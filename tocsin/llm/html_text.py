"""Extract main text from HTML with a decision tree over text blocks (Kohlschütter et al., 2010).

Python only splits pages into blocks. Neighbour features, tree evaluation and text concatenation
are Spark expressions on each page's array of blocks, so there is no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import double, unique_column_name
from tocsin.llm.html_blocks import split_blocks
from tocsin.llm.html_layout import BLOCK_FIELDS
from tocsin.llm.tasks import with_text_annotations

# SQL feature expressions for the ``block`` at index ``at`` of a ``page``. Neighbour features
# default to 0 at the start and end of a page.
FEATURES = (
    "block.region",
    "block.with_title",
    "block.link_density",
    "block.n_words",
    "int(block.heading)",
    "int(block.paragraph)",
    "nvl(get(page, at - 1).link_density, 0)",
    "nvl(get(page, at + 1).link_density, 0)",
    "nvl(get(page, at - 1).n_words, 0)",
    "nvl(get(page, at + 1).n_words, 0)",
)
# A branch is pruned unless it avoids more than this many misclassifications per added leaf.
_LEAF_COST = 3


@dataclass(frozen=True)
class BlockTree:
    """A decision tree compiled to a SQL predicate on :data:`FEATURES`, true for main text."""

    condition: str


def fit_block_tree(
    pages: DataFrame, *, max_depth: int = 6, max_blocks: int = 100_000
) -> BlockTree:
    """Fit a decision tree on pages with ``html`` and expected ``main_text`` (one block per line).

    At most ``max_blocks`` labelled blocks are sampled by hash. The tree splits on page region
    first and then grows up to ``max_depth`` levels per region, so that heuristics learned for
    unmarked pages are never applied where the markup is explicit.
    """
    label = r"array_contains(split(nvl(main_text, ''), '\n'), block.text)"
    features = f"array({', '.join(f'double({feature})' for feature in FEATURES)})"
    labelled = (
        f"struct(xxhash64(html, at) AS lot, {label} AS label, {features} AS features)"
    )
    parsed = _with_page_blocks(pages.select("html", "main_text"), "page")
    blocks = parsed.selectExpr(f"inline(transform(page, (block, at) -> {labelled}))")
    table = blocks.orderBy(*blocks.columns).limit(max_blocks).toArrow()
    if not len(table):
        raise ValueError("The labelled pages have no text to learn from")
    _, condition = _grow_tree(
        np.stack(table["features"].to_numpy()), table["label"].to_numpy(), max_depth
    )
    return BlockTree(condition)


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` that are classified as main text.

    Blocks appear in page order, one per line. Character references are decoded, whitespace within
    a block is collapsed, and ``<br>`` ends a block. Scripts, styles, controls and hidden elements
    are always excluded. Null pages, empty pages and pages without main text yield an empty
    string. Malformed markup is parsed on a best-effort basis.
    """
    page_col = unique_column_name("_page", pages.columns)
    filter_expr = f"page -> filter(page, (block, at) -> {tree.condition}).text"
    text = F.expr(rf"array_join(transform(array({page_col}), {filter_expr})[0], '\n')")
    return _with_page_blocks(pages, page_col).withColumn("text", text).drop(page_col)


def _with_page_blocks(pages: DataFrame, output_col: str) -> DataFrame:
    """Parse ``html`` into an array of blocks and add it as ``output_col``."""
    return with_text_annotations(
        pages,
        lambda texts: [[split_blocks(html) for html in texts.to_pylist()]],
        f"{output_col} array<struct<{BLOCK_FIELDS}>>",
        "html",
    )


def _grow_tree(features: np.ndarray, labels: np.ndarray, depth: int) -> tuple[int, str]:
    """Recursively grow and prune a subtree, returning its cost and SQL predicate."""
    n_main = int(labels.sum())
    leaf = min(n_main, len(labels) - n_main) + _LEAF_COST, str(
        2 * n_main >= len(labels)
    )
    single_region = int(np.ptp(features[:, 0]) == 0)
    candidates = np.flatnonzero(np.ptp(features, axis=0)) if single_region else [0]
    if depth < single_region or n_main in (0, len(labels)) or not len(candidates):
        return leaf
    _, feature_idx, threshold = min(
        _find_best_split(features, labels, feature_idx) for feature_idx in candidates
    )
    left_mask = features[:, feature_idx] <= threshold
    (left_cost, left), (right_cost, right) = (
        _grow_tree(features[mask], labels[mask], depth - single_region)
        for mask in (left_mask, ~left_mask)
    )
    branch = (
        left_cost + right_cost,
        f"IF({FEATURES[feature_idx]} <= {double(threshold)}, {left}, {right})",
    )
    return branch if branch[0] < leaf[0] else leaf


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, feature_idx: int
) -> tuple[float, int, float]:
    """Return the Gini impurity, feature index and threshold of the best split on one feature."""
    values, inverse = np.unique(features[:, feature_idx], return_inverse=True)
    n, n_main = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    child_counts = (n, n_main), (len(labels) - n, labels.sum() - n_main)
    impurities = sum(
        positives * (size - positives) / size for size, positives in child_counts
    )
    split_idx = impurities.argmin()
    return impurities[split_idx], feature_idx, values[split_idx : split_idx + 2].mean()
