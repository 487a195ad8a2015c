"""Extract the article from a web page using shallow text features (Kohlschütter et al., 2010).

Pages are flattened into text blocks. A block's features are its own and its neighbours' word counts and link
densities, plus its position in the markup. A decision tree, trained on a few labelled pages and compiled
to a single column expression, filters the blocks within each row, so no shuffle is needed.

Markup is often missing or misleading, so each labelled page is augmented with two variants: one without semantic
attributes and sectioning elements, where only the counts are informative, and one with misleading class names.
"""

from __future__ import annotations

import re
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwise.functions.arrays import bind
from shelfwise.llm import ragged
from shelfwise.llm.html_blocks import STRONG_HINT, flatten
from shelfwise.llm.rows import struct_of, text_or_empty
from shelfwise.session import create_small_dataframe

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "hint",
    "inside",
    "outside",
    "heading",
    "central",
)
# In labelled pages, every article block starts with this marker.
ARTICLE_MARK = "¶"
# Article markup is trusted only if it covers more than this fraction of the page's non-boilerplate words.
_MIN_MARKED_SHARE = 0.1
_BLOCK_SCHEMA = "struct<text string, words int, link_density double, marking int, heading int, hint int, central int>"


class Split(NamedTuple):
    """An internal decision tree node. Leaves are bools indicating whether the block belongs to the article."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load a small DataFrame (html) of synthetic pages in common layouts, labelled with `ARTICLE_MARK`."""
    source = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    return create_small_dataframe(
        spark,
        [(page,) for page in re.split("<!-- page: .*-->", source)[1:]],
        "html string",
    )


def train_block_tree(
    labelled_pages: DataFrame, max_depth: int = 8, leaf_cost: float = 0.003
) -> Split | bool:
    """Fit a decision tree to the blocks of labelled pages. With no training examples, the tree keeps every block.

    Each additional leaf must reduce the training error rate by more than `leaf_cost`, or it is pruned. A page whose
    article is outside its main text region, such as a short note above long comments, is used only if its markup
    identifies the article.
    """
    variants = labelled_pages.select(
        explode(array(*_augment_page(col("html")))).alias("html")
    )

    def is_article_block(block: Column) -> Column:
        return block["text"].startswith(ARTICLE_MARK)

    def null_if_misleading(blocks: Column) -> Column:
        return when(
            ~exists(
                blocks, lambda block: is_article_block(block) & (block["central"] < 0)
            ),
            blocks,
        )

    blocks = variants.select(
        explode(bind(_described(_extract_blocks("html")), null_if_misleading)).alias(
            "block"
        )
    )
    examples = blocks.select(
        "block.*", is_article_block(col("block")).cast("double").alias("label")
    )
    examples = (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(examples)
        .persist()
    )
    try:
        if not (n_examples := examples.count()):
            return True
        model = DecisionTreeClassifier(maxDepth=max_depth, maxBins=128, seed=0).fit(
            examples
        )
        return _prune_tree(model._java_obj.rootNode(), leaf_cost * n_examples)[0]
    finally:
        examples.unpersist()


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a `text` column with the article blocks of each full `html` page, in page order, one per line.

    Null pages, empty pages and pages without an article produce an empty string. Duplicate rows are preserved, and an
    existing `text` column is overwritten. Parsing a page takes tens of times its size in memory.
    """
    article_blocks = F.filter(
        _described(_extract_blocks("html")), lambda block: _predict(tree, block)
    )
    return pages.withColumn("text", array_join(article_blocks["text"], "\n"))


def _augment_page(html: Column) -> list[Column]:
    """Return three variants of a page: unchanged, without semantic markup, and wrapped in a boilerplate-like div."""
    without_attrs = regexp_replace(
        html, r"""\s(?:class|id|role|itemprop)=(?:"[^"]*"|'[^']*')""", ""
    )
    stripped = regexp_replace(
        without_attrs,
        r"<(/?)(?:article|aside|footer|form|header|main|nav|section)\b",
        "<$1div",
    )
    return [html, stripped, concat(lit('<div class="layout sidebar-closed">'), html)]


def _extract_blocks(column: str) -> Column:
    spark_type = DataType.fromDDL(f"array<{_BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def parse_blocks(pages: pa.Array) -> pa.Array:
        chunks = (
            batch["html"].to_pylist()
            for batch in ragged.slice_batches(
                [pa.record_batch({"html": pages})], "html"
            )
        )
        return pa.concat_arrays(
            [
                pa.array([flatten(page) for page in chunk], arrow_type)
                for chunk in chunks
            ]
        )

    return parse_blocks(make_valid_utf8(text_or_empty(column)))


def _described(page_blocks: Column) -> Column:
    """Return the blocks of a page, each with its text and its `FEATURES`."""

    def get_trusted_level(blocks: Column) -> Column:
        def count_words(level: int) -> Column:
            marked_blocks = F.filter(
                blocks,
                lambda block: (block["hint"] < STRONG_HINT)
                & (block["marking"] >= level),
            )
            return aggregate(marked_blocks["words"], lit(0), lambda total, n: total + n)

        candidates = (
            when(count_words(level) > _MIN_MARKED_SHARE * count_words(0), level)
            for level in (3, 2, 1)
        )
        return coalesce(*candidates, lit(0))

    def add_features(blocks: Column, trusted_level: Column) -> Column:
        return transform(
            blocks,
            lambda block, i: struct_of(
                _block_features(block, blocks, i, trusted_level)
            ),
        )

    return bind(
        page_blocks,
        lambda blocks: bind(
            get_trusted_level(blocks), lambda level: add_features(blocks, level)
        ),
    )


def _block_features(
    block: Column, blocks: Column, position: Column, trusted_level: Column
) -> dict[str, Column]:
    features = {
        name: block[name]
        for name in ("text", "words", "link_density", "hint", "heading")
    }
    features["central"] = when(trusted_level == 0, block["central"]).otherwise(0)
    neighbour_features = {
        f"{side}_{name}": coalesce(get(blocks, position + offset)[name], lit(0))
        for side, offset in (("previous", -1), ("next", 1))
        for name in ("words", "link_density")
    }
    flags = {
        "inside": (trusted_level > 0) & (block["marking"] >= trusted_level),
        "outside": block["marking"] < trusted_level,
    }
    return (
        features
        | neighbour_features
        | {name: flag.cast("int") for name, flag in flags.items()}
    )


def _prune_tree(node, leaf_cost: float) -> tuple[Split | bool, float]:
    """Apply cost-complexity pruning (Breiman et al., 1984) to an MLlib node; return the subtree and its total cost."""
    class_counts = list(node.impurityStats().stats())
    leaf = node.prediction() == 1.0, sum(class_counts) - max(class_counts) + leaf_cost
    if node.numDescendants() == 0:
        return leaf
    children, costs = zip(
        *(
            _prune_tree(child, leaf_cost)
            for child in (node.leftChild(), node.rightChild())
        )
    )
    split = Split(
        FEATURES[node.split().featureIndex()], node.split().threshold(), *children
    )
    return leaf if leaf[1] <= sum(costs) else (split, sum(costs))


def _predict(node: Split | bool, block: Column) -> Column:
    if isinstance(node, bool):
        return lit(node)
    left = _predict(node.at_most, block)
    right = _predict(node.above, block)
    return when(block[node.feature] <= node.threshold, left).otherwise(right)
