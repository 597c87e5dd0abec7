"""Extract the main text of web pages by classifying text blocks with a decision tree on shallow features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions.sql import literal
from seatrack.llm.batches import map_texts
from seatrack.llm.html_blocks import BLOCKS_TYPE, Block, extract_text_blocks
from seatrack.llm.html_examples import build_labelled_pages
from seatrack.operators.rows import with_columns_no_pushdown

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(Block._fields, (pa.string(), pa.int32(), pa.float64(), *[pa.int32()] * 3))
    )
)

# SQL feature expressions for the block at index i. Neighbour features default to 0 at the page boundaries. If a
# page marks its article, unmarked blocks other than headlines are assigned to the boilerplate region.
_FEATURES = {
    "region": "IF(block.region = 0 AND block.heading != 1 AND marks_article, -1, block.region)",
    "link_density": "block.link_density",
    "core": "block.core",
    "words": "block.words",
    "heading": "block.heading",
    "previous_link_density": "coalesce(get(blocks, i - 1).link_density, 0)",
    "previous_words": "coalesce(get(blocks, i - 1).words, 0)",
    "next_link_density": "coalesce(get(blocks, i + 1).link_density, 0)",
    "next_words": "coalesce(get(blocks, i + 1).words, 0)",
}
# Split on these first, because a short block is a different signal inside an article than on a flat page.
_PRIORITY_SPLIT_FEATURES = ("region", "core")


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each branch is another node or a boolean leaf predicting whether a block is main text."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def extract_page_blocks(
    pages_df: DataFrame, keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Parse each row's full ``html`` and return the ``keep`` columns plus its text ``blocks`` in document order."""
    return map_texts(
        pages_df,
        lambda html: [
            pa.array(
                [
                    extract_text_blocks(page.decode(errors="replace"))
                    for page in html.to_pylist()
                ],
                _BLOCKS_ARROW_TYPE,
            )
        ],
        f"blocks {BLOCKS_TYPE}",
        keep,
        column="html",
    )


def train_block_classifier(
    labelled_df: DataFrame, max_training_blocks: int = 100_000, max_depth: int = 5
) -> Split | bool:
    """Train a decision tree using Gini impurity on rows with ``blocks`` and a matching ``is_main`` label array.

    At most ``max_training_blocks`` blocks are sampled by hash; unlabelled blocks are skipped.
    The tree splits on ``region`` and ``core`` first, then grows subtrees of at most ``max_depth`` levels.
    """
    examples = (
        _add_page_features(labelled_df.select("blocks", "is_main"))
        .selectExpr("*", "xxhash64(blocks) AS page", "posexplode(blocks) AS (i, block)")
        .filter("get(is_main, i) IS NOT NULL")
        .selectExpr(
            "xxhash64(page, i) AS draw",
            f"array({', '.join(_FEATURES.values())})",
            "is_main[i]",
        )
        .orderBy("draw")
        .take(max_training_blocks)
    )
    return _grow_tree(
        np.array([row[1] for row in examples], float),
        np.array([row[2] for row in examples], bool),
        max_depth,
    )


def extract_main_text(
    pages_df: DataFrame,
    classifier: Split | bool | None = None,
    keep: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns plus the main ``text`` of each row's full ``html``, without a shuffle.

    The text consists of the blocks the ``classifier`` accepts, in document order, one per line. The default
    classifier is trained on the built-in labelled layouts. Line breaks within a block become spaces. Null or
    empty HTML and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and duplicate rows are processed independently.

    Python workers only split pages into blocks; the tree is evaluated as a single SQL expression.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    if classifier is None:
        classifier = train_block_classifier(build_labelled_pages(pages_df.sparkSession))
    packed_df = pages_df.selectExpr(
        f"struct({', '.join(f'`{name}`' for name in keep if name != 'text')}) AS kept",
        "html",
    )
    return _add_page_features(extract_page_blocks(packed_df, ("kept",))).selectExpr(
        "kept.*",
        f"array_join(filter(blocks, (block, i) -> {_tree_to_sql(classifier)}).text, '\\n') AS text",
    )


def _add_page_features(pages_df: DataFrame) -> DataFrame:
    """Add ``marks_article``: whether the marked article has over 20% of unlinked words outside marked boilerplate."""
    vote_expr = "block.words * (1 - block.link_density) * CASE block.region WHEN 1 THEN 4 WHEN 0 THEN -1 ELSE 0 END"
    return with_columns_no_pushdown(
        pages_df,
        marks_article=f"aggregate(blocks, 0D, (total, block) -> total + {vote_expr}) > 0",
    )


def _tree_to_sql(node: Split | bool) -> str:
    if isinstance(node, bool):
        return str(node)
    return f"IF({_FEATURES[node.feature]} <= {literal(node.threshold)}, {_tree_to_sql(node.at_most)}, {_tree_to_sql(node.above)})"


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    candidate_splits = []
    for feature_idx, (name, column) in enumerate(zip(_FEATURES, features.T)):
        values, inverse = np.unique(column, return_inverse=True)
        if len(values) > 1:
            n_left = np.cumsum(np.bincount(inverse))[:-1]
            n_main_left = np.cumsum(np.bincount(inverse, labels))[:-1]
            n_right = len(labels) - n_left
            n_main_right = labels.sum() - n_main_left
            impurity = n_main_left * (1 - n_main_left / n_left) + n_main_right * (
                1 - n_main_right / n_right
            )
            best_idx = impurity.argmin()
            threshold = float(values[best_idx] + values[best_idx + 1]) / 2
            candidate_splits.append(
                (
                    [name != feature for feature in _PRIORITY_SPLIT_FEATURES],
                    impurity[best_idx],
                    feature_idx,
                    threshold,
                )
            )
    if not candidate_splits:
        return majority_label
    *_, feature_idx, threshold = min(candidate_splits)
    name, left_mask = (
        list(_FEATURES)[feature_idx],
        features[:, feature_idx] <= threshold,
    )
    remaining_depth = max_depth if name in _PRIORITY_SPLIT_FEATURES else max_depth - 1
    left, right = (
        _grow_tree(features[mask], labels[mask], remaining_depth)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(name, threshold, left, right)
