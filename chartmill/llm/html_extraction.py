"""Extract the main text of web pages with a decision tree over flat text blocks.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow
text features" (2010): the word count and link density of a block and its two neighbours. Additional
features are whether the block is in the run of siblings with the most words or in a container at
the end of that run, its element type, and any semantic hints in the surrounding markup.
"""

import csv
import math
import re
from dataclasses import dataclass, replace
from importlib.resources import files
from itertools import groupby, product

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from chartmill.llm.columns import sanitize_text
from chartmill.llm.html_blocks import (
    TextBlock,
    ElementContext,
    parse_blocks,
    extract_block_features,
)
from chartmill.llm.workers import with_computed

MAX_DEPTH, MIN_LEAF_BLOCKS = 10, 8
# Augment each labelled layout by scaling its block word counts by these factors.
_WORD_SCALES = (0.5, 0.7, 1.0, 1.4, 2.0)
LABELLED_BLOCKS_SCHEMA = "features array<double>, is_article double, weight double"


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node. Each branch is a child node or a boolean leaf (True for article text)."""

    feature: int
    threshold: float
    at_most: "BlockTree | bool"
    above: "BlockTree | bool"

    @classmethod
    def train(cls, labelled_df: DataFrame, max_depth: int = MAX_DEPTH) -> "BlockTree":
        """Fit a tree to a DataFrame with `LABELLED_BLOCKS_SCHEMA`, e.g. from `load_labelled_blocks`."""
        classifier = DecisionTreeClassifier(
            labelCol="is_article",
            weightCol="weight",
            maxDepth=max_depth,
            minInstancesPerNode=MIN_LEAF_BLOCKS,
            seed=0,
        )
        model = classifier.fit(
            labelled_df.withColumn("features", array_to_vector("features"))
        )
        # The debug string lists nodes depth first. Parse them into plain objects usable on executors.
        nodes = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
        )

        def parse_node() -> BlockTree | bool:
            feature, threshold, prediction = next(nodes).groups()
            if prediction:
                return prediction == "1.0"
            return cls(int(feature), float(threshold), parse_node(), parse_node())

        root = parse_node()
        return root if isinstance(root, cls) else cls(0, 0.0, root, root)

    def is_article(self, features: tuple[float, ...]) -> bool:
        """Predict whether a block with these features is article text."""
        branch = (
            self.at_most if features[self.feature] <= self.threshold else self.above
        )
        return branch if isinstance(branch, bool) else branch.is_article(features)

    def main_text(self, html: str) -> str:
        """Return the text of a page's article blocks, one block per line."""
        blocks = parse_blocks(html)
        predictions = map(self.is_article, extract_block_features(blocks))
        return "\n".join(
            block.text for block, is_article in zip(blocks, predictions) if is_article
        )


def extract_main_text(
    pages_df: DataFrame, html_column: str = "html", tree: BlockTree | None = None
) -> DataFrame:
    """Add `text`: each page's article without menus, adverts, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines. The text is empty for a null or empty page, or one without an article.
    Malformed markup is parsed on a best-effort basis, and duplicate rows are each processed. No
    shuffle is needed. If `tree` is omitted, one is trained on the data from `load_labelled_blocks`.

    Texts are never truncated, and an empty input returns no rows. Other columns are preserved, but
    an existing column with the same name as an output column is overwritten.
    """
    tree = tree or BlockTree.train(load_labelled_blocks(pages_df.sparkSession))

    def extract_batch(html_batch: pa.Array) -> tuple:
        return (list(map(tree.main_text, html_batch.to_pylist())),)

    return with_computed(
        pages_df, sanitize_text(html_column), extract_batch, "text string"
    )


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: hand-labelled blocks from common page layouts.

    Each layout has five variants: with markup hints on all parts, on the boilerplate only, on the
    article only, with no hints, and as a flat list. The tree therefore learns to use hints and
    nesting when a page has them, and to fall back on word counts and link density otherwise.
    """
    reader = csv.DictReader(
        (files(__package__) / "labelled_blocks.csv").read_text().splitlines()
    )
    layouts = [list(rows) for _, rows in groupby(reader, lambda row: row["layout"])]
    examples = []
    for rows, scale in product(layouts, _WORD_SCALES):
        fully_hinted = [_block_from_row(row, scale) for row in rows]
        boilerplate_hinted = [
            replace(b, place=b.place._replace(article_mark=0)) for b in fully_hinted
        ]
        article_hinted = [
            replace(b, place=b.place._replace(furniture=frozenset()))
            for b in fully_hinted
        ]
        unhinted = [
            replace(b, place=b.place._replace(article_mark=0)) for b in article_hinted
        ]
        flat = [
            replace(block, in_densest=True, in_closing_box=False) for block in unhinted
        ]
        # Most pages have markup hints, so the fully hinted variant gets the highest weight.
        variants = (
            (fully_hinted, 20.0),
            (boilerplate_hinted, 2.0),
            (article_hinted, 2.0),
            (unhinted, 1.0),
            (flat, 1.0),
        )
        for blocks, weight in variants:
            examples += [
                (list(map(float, features)), float(row["is_article"]), weight)
                for features, block, row in zip(
                    extract_block_features(blocks), blocks, rows
                )
                # Without a markup hint, an inset looks like article text and would only add label noise.
                if row["part"] != "inset"
                or block.place.furniture
                or block.link_density > 0.5
            ]
    training_table = pa.table(
        list(map(list, zip(*examples))), names=["features", "is_article", "weight"]
    )
    return spark.createDataFrame(training_table, LABELLED_BLOCKS_SCHEMA).coalesce(1)


def _block_from_row(row: dict[str, str], scale: float) -> TextBlock:
    """Build a `TextBlock` from a training CSV row, deriving its context from `part`.

    An "inset" is boilerplate between article paragraphs, and a "lead" is article text outside them.
    In a container after those paragraphs, a "thread" holds comments and an "annex" more article text.
    """
    in_trailing_container = row["part"] in ("thread", "annex")
    in_densest = in_trailing_container or row["part"] in ("article", "inset")
    context = ElementContext(
        block_tag=row["tag"],
        furniture=frozenset({row["part"]} & {"furniture", "inset", "thread"}),
        article_mark=int(in_densest or row["part"] == "lead"),
    )
    n_words = math.ceil(int(row["words"]) * scale)
    return TextBlock(
        "",
        n_words,
        float(row["link_density"]),
        context,
        in_densest,
        in_trailing_container,
    )
