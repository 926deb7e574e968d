"""The main text of web pages, found by gradient-boosted trees over page elements.

The trees give every block element the probability of being article text.
Decoding then labels the whole page tree at once so that no choice contradicts
one above it: what lies in a dropped element is dropped, an article may hold
dropped parts, and only an undecided container can hold an article.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.page_layouts import LayoutWriter
from tarmac.llm.page_tree import Node, features, parse_page
from tarmac.llm.tables import saved
from tarmac.session import new_run_dir

# The trees are fitted on so many built pages.
TRAINING_PAGES = 600
TREES = 20
DEPTH = 5
# An undecided container counts like an element of this probability.
CONTAINER = 0.35
# How likely an element inside an article is to be dropped, before its own features count.
DROPPED_INSIDE = 0.02


def training_elements(spark: SparkSession, pages: int = TRAINING_PAGES) -> DataFrame:
    """``features`` and ``label`` of the labelled elements of built pages."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for seed in batch["id"].tolist():
                nodes, numbers = features(parse_page(LayoutWriter(seed).page()))
                rows += [(x, float('data-label="1"' in node.attributes)) for node, x in zip(nodes, numbers)
                         if "data-label=" in node.attributes]
            yield pd.DataFrame(rows, columns=["features", "label"])

    return spark.range(0, pages, 1, 4).mapInPandas(build, "features array<double>, label double")


class Trees:
    """Fitted trees as arrays: feature, threshold and children per node, evaluated for many rows at once."""

    def __init__(self, nodes: list, weights: list[float]):
        self.weights = weights
        self.trees = []
        for tree in range(len(weights)):
            own = sorted((n for n in nodes if n.treeID == tree), key=lambda n: n.nodeData.id)
            data = [n.nodeData for n in own]
            self.trees.append((
                np.array([d.split.featureIndex for d in data]),
                np.array([(d.split.leftCategoriesOrThreshold or [0.0])[0] for d in data]),
                np.array([d.leftChild for d in data]), np.array([d.rightChild for d in data]),
                np.array([d.prediction for d in data])))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(rows))
        every = np.arange(len(rows))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                down = np.where(rows[every, feature[at]] <= threshold[at], left[at], right[at])
                at = np.where(left[at] < 0, at, down)
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def fit_trees(elements: DataFrame) -> Trees:
    """Fit gradient-boosted trees on ``features`` and ``label``."""
    spark = elements.sparkSession
    ready = saved(elements, "page-elements").select(array_to_vector("features").alias("features"), "label").coalesce(4)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(ready)
    path = new_run_dir(spark, "page-trees")
    model.write().save(path)
    return Trees(spark.read.parquet(f"{path}/data").collect(), model.treeWeights)


def article_blocks(nodes: list[Node], probability: np.ndarray) -> list[str]:
    """Texts of the elements that the best consistent labelling keeps, in page order."""
    # Best score of each subtree if its root is dropped, kept, or an undecided container.
    scores: dict[int, tuple[float, float, float]] = {}
    for node, p in zip(reversed(nodes), probability[::-1].tolist()):
        p = min(max(p, 1e-4), 1 - 1e-4)
        below = [scores[id(child)] for child in node.children]
        scores[id(node)] = (log(1 - p) + sum(s[0] for s in below), log(p) + sum(max(s[0] + log(DROPPED_INSIDE), s[1]) for s in below),
                            log(CONTAINER) + sum(max(s) for s in below) if below else -1e9)
    kept, chosen = [], {}
    for node, p in zip(nodes, probability.tolist()):
        above = chosen[id(node.parent)] if node.parent else 2
        options = list(scores[id(node)][:above + 1])
        if above == 1:
            options[0] += log(DROPPED_INSIDE)
        chosen[id(node)] = options.index(max(options))
        if chosen[id(node)] == 1 or chosen[id(node)] == 2 and p > 0.5:
            kept += node.blocks
    return [text for _, text in sorted(kept)]


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its article's blocks, one per line.

    A null or empty page has an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                parsed = [features(parse_page(source or "")) for source in part["html"]]
                chance = trees.probability(np.array([row for _, rows in parsed for row in rows]))
                ends = np.cumsum([len(nodes) for nodes, _ in parsed])
                texts = ["\n".join(article_blocks(nodes, chance[end - len(nodes):end]))
                         for (nodes, _), end in zip(parsed, ends)]
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"], "text": texts})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        run, "page_id long, url string, text string")
