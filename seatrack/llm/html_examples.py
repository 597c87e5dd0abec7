"""A small labelled training set for the default block classifier."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.llm.html_blocks import BLOCKS_TYPE

# Hand-written examples of common page layouts. Each is an ordered list of (word count, link density, heading level,
# label) blocks. The labels are "main" for main text, "side" for boilerplate marked as such in the HTML, "stray" for
# unmarked boilerplate, and "links" for a row of links inside the article.
_LAYOUTS = {
    "news story": [
        (2, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (9, 0.0, 1, "main"),
        (38, 0.0, 0, "main"),
        (61, 0.05, 0, "main"),
        (4, 0.0, 2, "main"),
        (47, 0.0, 0, "main"),
        (12, 0.0, 0, "main"),
        (55, 0.1, 0, "main"),
        (4, 0.9, 0, "links"),
        (2, 0.0, 3, "side"),
        (8, 1.0, 0, "side"),
        (11, 1.0, 0, "side"),
        (9, 0.0, 0, "side"),
    ],
    "blog post with comments": [
        (3, 1.0, 1, "side"),
        (6, 0.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (6, 0.0, 1, "main"),
        (84, 0.0, 0, "main"),
        (3, 0.0, 0, "main"),
        (120, 0.03, 0, "main"),
        (1, 0.0, 0, "main"),
        (29, 0.3, 0, "main"),
        (5, 0.8, 0, "links"),
        (2, 0.0, 2, "side"),
        (3, 0.6, 0, "side"),
        (17, 0.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (3, 0.6, 0, "side"),
        (42, 0.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (7, 0.3, 0, "stray"),
    ],
    "recipe with short lines": [
        (21, 0.1, 0, "side"),
        (1, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (3, 0.0, 1, "main"),
        (24, 0.0, 0, "main"),
        (1, 0.0, 2, "main"),
        (3, 0.0, 0, "main"),
        (2, 0.0, 0, "main"),
        (4, 0.0, 0, "main"),
        (1, 0.0, 0, "main"),
        (1, 0.0, 2, "main"),
        (18, 0.0, 0, "main"),
        (9, 0.0, 0, "main"),
        (2, 0.0, 0, "main"),
        (6, 1.0, 0, "stray"),
        (5, 0.0, 0, "stray"),
    ],
    "encyclopaedia entry": [
        (3, 1.0, 0, "stray"),
        (2, 0.0, 1, "main"),
        (70, 0.25, 0, "main"),
        (1, 0.0, 2, "main"),
        (95, 0.35, 0, "main"),
        (14, 0.45, 0, "main"),
        (2, 0.0, 3, "main"),
        (160, 0.2, 0, "main"),
        (6, 0.95, 0, "links"),
        (1, 0.0, 3, "side"),
        (2, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (26, 0.3, 0, "side"),
        (2, 1.0, 0, "side"),
    ],
    "brief": [
        (1, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (13, 0.0, 0, "side"),
        (1, 0.0, 1, "main"),
        (7, 0.0, 0, "main"),
        (3, 1.0, 0, "side"),
        (12, 0.0, 0, "side"),
    ],
    "essay between sidebars": [
        (4, 0.0, 0, "stray"),
        (7, 0.85, 0, "stray"),
        (1, 0.0, 3, "side"),
        (33, 0.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (3, 1.0, 0, "side"),
        (5, 0.0, 2, "main"),
        (210, 0.0, 0, "main"),
        (145, 0.0, 0, "main"),
        (8, 0.0, 0, "main"),
        (330, 0.01, 0, "main"),
        (16, 0.0, 0, "main"),
        (4, 1.0, 0, "stray"),
        (19, 0.0, 0, "stray"),
        (5, 0.7, 0, "stray"),
    ],
    "story with adverts": [
        (28, 0.07, 0, "side"),
        (5, 0.9, 0, "side"),
        (10, 0.0, 0, "stray"),
        (11, 0.0, 1, "main"),
        (44, 0.0, 0, "main"),
        (52, 0.0, 0, "main"),
        (9, 1.0, 0, "side"),
        (67, 0.0, 0, "main"),
        (5, 0.0, 0, "main"),
        (7, 0.75, 0, "links"),
        (23, 0.0, 0, "main"),
        (31, 0.0, 0, "main"),
        (14, 0.55, 0, "side"),
        (15, 0.15, 0, "side"),
    ],
    "index of links": [
        (1, 1.0, 0, "side"),
        (2, 0.0, 0, "stray"),
        (7, 1.0, 2, "links"),
        (9, 1.0, 2, "links"),
        (12, 0.8, 0, "links"),
        (25, 0.9, 0, "links"),
        (4, 0.65, 0, "links"),
        (6, 0.0, 0, "side"),
    ],
    "post with a linked headline": [
        (1, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (7, 1.0, 1, "main"),
        (49, 0.0, 0, "main"),
        (36, 0.0, 0, "main"),
        (2, 1.0, 0, "links"),
        (8, 0.2, 0, "side"),
    ],
    "feature broken up by teasers": [
        (1, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (4, 0.0, 1, "main"),
        (16, 0.0, 0, "main"),
        (6, 1.0, 0, "links"),
        (88, 0.0, 0, "main"),
        (3, 1.0, 0, "links"),
        (49, 0.0, 0, "main"),
        (8, 1.0, 0, "links"),
        (3, 0.0, 2, "main"),
        (5, 0.0, 0, "main"),
        (7, 1.0, 0, "links"),
        (52, 0.1, 0, "main"),
        (4, 1.0, 0, "links"),
        (1, 0.0, 0, "main"),
        (6, 0.0, 0, "main"),
        (9, 1.0, 0, "links"),
        (21, 0.0, 0, "main"),
        (5, 1.0, 0, "links"),
        (4, 0.0, 0, "main"),
        (2, 0.0, 3, "side"),
        (4, 0.55, 0, "side"),
        (58, 0.0, 0, "side"),
        (3, 0.7, 0, "side"),
        (47, 0.0, 0, "side"),
    ],
    "list with a linked headline": [
        (2, 1.0, 0, "side"),
        (5, 1.0, 1, "main"),
        (12, 0.0, 0, "main"),
        (4, 0.0, 0, "main"),
        (6, 1.0, 0, "links"),
        (7, 0.0, 0, "main"),
        (2, 0.0, 0, "main"),
        (4, 1.0, 0, "links"),
        (2, 0.0, 0, "main"),
        (9, 0.0, 0, "main"),
        (3, 1.0, 0, "links"),
        (33, 0.0, 0, "main"),
        (1, 1.0, 0, "side"),
    ],
    "note under a linked site name": [
        (5, 1.0, 1, "side"),
        (1, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (2, 1.0, 1, "main"),
        (27, 0.0, 0, "main"),
        (11, 0.0, 0, "main"),
        (2, 1.0, 0, "side"),
        (10, 0.0, 0, "side"),
    ],
    "guide with many headings": [
        (1, 1.0, 0, "side"),
        (10, 0.0, 1, "main"),
        (19, 0.0, 0, "main"),
        (5, 1.0, 0, "links"),
        (6, 0.0, 2, "main"),
        (73, 0.0, 0, "main"),
        (4, 1.0, 0, "links"),
        (4, 0.0, 2, "main"),
        (2, 0.0, 3, "main"),
        (41, 0.0, 0, "main"),
        (8, 1.0, 0, "links"),
        (1, 0.0, 3, "main"),
        (3, 1.0, 0, "links"),
        (7, 0.0, 4, "main"),
        (15, 0.0, 0, "main"),
        (2, 1.0, 0, "side"),
    ],
    "print view": [(8, 0.0, 1, "main"), (66, 0.0, 0, "main"), (25, 0.0, 0, "main")],
    "paragraphs alone": [(43, 0.0, 0, "main"), (17, 0.0, 0, "main")],
    "lines alone": [(12, 0.0, 0, "main"), (6, 0.0, 0, "main"), (4, 0.0, 0, "main")],
    "paragraph under a menu": [
        (1, 1.0, 0, "side"),
        (2, 1.0, 0, "side"),
        (36, 0.0, 0, "main"),
    ],
    "long paragraph under a menu": [
        (2, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
        (78, 0.0, 0, "main"),
    ],
    "paragraph between menus": [
        (1, 1.0, 0, "side"),
        (57, 0.0, 0, "main"),
        (1, 1.0, 0, "side"),
    ],
    "paragraph above links": [
        (51, 0.0, 0, "main"),
        (2, 1.0, 0, "side"),
        (1, 1.0, 0, "side"),
    ],
    "plain letter": [
        (3, 0.0, 0, "main"),
        (58, 0.0, 0, "main"),
        (20, 0.0, 0, "main"),
        (2, 0.0, 0, "main"),
    ],
    "one line": [(5, 0.0, 0, "main")],
    "one paragraph": [(90, 0.0, 0, "main")],
}
_REGIONS = {"main": 1, "links": 1, "stray": 0, "side": -1}
# Each layout is generated with all regions marked, only the article, only the boilerplate, and none.
# Each of those has two variants: one with the article nested in its own element, and one flat.
_MARKINGS = ({1, -1}, {1}, {-1}, set())


def build_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return one row per example page, with its ``blocks`` (text left empty) and an ``is_main`` label per block."""
    rows = [
        (
            [_block(*block, marked_regions, is_nested) for block in layout],
            [label == "main" for *_, label in layout],
        )
        for layout in _LAYOUTS.values()
        for marked_regions in _MARKINGS
        for is_nested in (True, False)
    ]
    return spark.createDataFrame(rows, f"blocks {BLOCKS_TYPE}, is_main ARRAY<BOOLEAN>")


def _block(
    n_words: int,
    link_density: float,
    heading: int,
    label: str,
    marked_regions: set[int],
    is_nested: bool,
) -> tuple:
    region = _REGIONS[label]
    core = (1 if region == 1 else -1) if is_nested else 0
    return (
        "",
        n_words,
        link_density,
        heading,
        region if region in marked_regions else 0,
        core,
    )
