"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A logistic classifier scores each block with the log-odds of being content, which become the capacity of its edge to the
source or sink. Adjacent and sibling blocks are connected by edges weighted by their proximity in the DOM tree. The
minimum cut can then keep a short line inside an article and drop an isolated sentence between menus, which classifying
each block independently cannot do.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, length

from castgauge.llm.batches import map_texts
from castgauge.llm.html_blocks import HEADINGS, Block, Element
from castgauge.llm.min_cut import min_cut_labels
from castgauge.llm.page_layout import PageLayout, Region
from castgauge.llm.training import hash_uniform, minimise, sigmoid

# Log-odds weights for the block features: intercept, log length, link density, sentence-ending punctuation, and
# paragraph, heading and title indicators. Training starts from these weights and regularises towards them.
_DEFAULT_WEIGHTS = (-1.0, 0.6, -4.0, 0.7, 1.0, 1.0, 1.5)
# Log-odds by page region. Feature scores are clipped to `_MAX_FEATURE_SCORE`, so they never override clear markup.
_REGION_LOG_ODDS = {
    Region.FURNITURE: -12.0,
    Region.BODY: 4.0,
    Region.TITLE_BEFORE_BODY: 2.5,
    Region.FRINGE: 0.0,
    Region.ELSEWHERE: -3.5,
}
_BARE_LINK_LOG_ODDS = -3.0
_MAX_FEATURE_SCORE = 3.0
# The cost of cutting between adjacent siblings, and the scale factor for converting scores to integer capacities.
_EDGE_WEIGHT = 1.5
_CAPACITY_SCALE = 100


def _block_features(block: Block) -> tuple[float, ...]:
    tag = block.element.tag
    log_length = math.log(len(block.text) / 80)
    ends_sentence = block.text[-1] in '.!?。"”'
    return (
        1.0,
        log_length,
        block.link_chars / len(block.text),
        ends_sentence,
        tag == "p",
        tag in HEADINGS,
        tag == "h1",
    )


def _region_log_odds(page: PageLayout) -> np.ndarray:
    is_link = [
        block.link_chars > 0.8 * len(block.text)
        and block.element.tag not in ("p", *HEADINGS)
        for block in page.blocks
    ]
    return np.array(
        [_REGION_LOG_ODDS[region] for region in page.places]
    ) + _BARE_LINK_LOG_ODDS * np.array(is_link)


def _iter_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the previous block and to its previous sibling."""
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, round(
                _CAPACITY_SCALE * _EDGE_WEIGHT / max(distance - 1, 1)
            )
        sibling = last_child.get(block.element.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, round(_CAPACITY_SCALE * _EDGE_WEIGHT / 2)
        last_child[block.element.parent] = index


def _tree_distance(a: Element, b: Element, max_distance: int = 12) -> int:
    """Return the path length between two elements, capped at `max_distance`."""
    for distance in range(max_distance):
        if a is b:
            return distance
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
    return max_distance


@dataclass(frozen=True)
class Extractor:
    """Extracts main text using the block classifier's weights. The defaults suit most sites without training."""

    weights: tuple[float, ...] = _DEFAULT_WEIGHTS

    def main_text(self, html: str) -> str:
        """Return the page's content blocks in order, joined by newlines, or an empty string if there are none."""
        page = PageLayout(html)
        if not page.blocks:
            return ""
        feature_scores = (
            np.array([_block_features(block) for block in page.blocks]) @ self.weights
        ).clip(-_MAX_FEATURE_SCORE, _MAX_FEATURE_SCORE)
        scores = (
            np.rint(_CAPACITY_SCALE * (feature_scores + _region_log_odds(page)))
            .astype(int)
            .tolist()
        )
        return "\n".join(
            block.text
            for block in compress(
                page.blocks, min_cut_labels(scores, _iter_edges(page.blocks))
            )
        )

    def extract(self, html: Column | str) -> Column:
        """Apply `main_text` to an HTML column. Null pages are treated as empty."""
        return map_texts(
            html,
            lambda pages: pa.array(map(self.main_text, pages.to_pylist()), pa.string()),
            "string",
        )


def fit_extractor(
    pages: DataFrame, max_training_pages: int = 2000, max_training_blocks: int = 50_000
) -> Extractor:
    """Fit the block classifier on pages whose markup identifies both the article and the boilerplate.

    Samples about `max_training_pages` pages by a hash of `page_id` and uses at most `max_training_blocks` of their
    blocks. Falls back to the default weights if no sampled page qualifies.
    """

    def build_examples(html: str) -> list[list[float]]:
        page = PageLayout(html)
        features = np.array([_block_features(block) for block in page.blocks])
        is_boilerplate = np.array(
            [region is Region.FURNITURE for region in page.places]
        )
        is_article = np.array(
            [region is Region.BODY and page.is_marked for region in page.places]
        )
        if not (is_article.any() and is_boilerplate.any()):
            return []
        return np.column_stack([is_article, features])[
            is_article | is_boilerplate
        ].tolist()

    def label_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(build_examples, html_batch.to_pylist()),
            pa.list_(pa.list_(pa.float64())),
        )

    sample = pages.filter(
        hash_uniform("page_id") < max_training_pages / max(pages.count(), 1)
    )
    examples = sample.select(
        explode_outer(map_texts("html", label_pages, "array<array<double>>")).alias(
            "example"
        )
    )
    examples = (
        examples.dropna()
        .orderBy(hash_uniform("example"))
        .limit(max_training_blocks)
        .toArrow()["example"]
    )
    training_data = (
        examples.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(_DEFAULT_WEIGHTS))
    )
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    prior = np.array(_DEFAULT_WEIGHTS)
    # Pages from one site share a template, so cap the total weight at that of a few dozen independent examples.
    sample_weight = 50 / max(len(labels), 50)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            sample_weight * (np.logaddexp(0, logits) - labels * logits).sum()
            + ((weights - prior) ** 2).sum() / 2
        )
        return (
            loss,
            sample_weight * features.T @ (sigmoid(logits) - labels) + weights - prior,
        )

    return Extractor(tuple(minimise(objective, prior).tolist()))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for every row, including duplicates."""
    texts = pages.select("page_id", "url", extractor.extract("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))
