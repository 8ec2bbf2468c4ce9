"""Main-content extraction from HTML using boosted trees and structured decoding of the DOM.

The model scores each element and text node with the log odds that it contains main content.
Decoding then finds the most likely selection in which every selected node has a selected parent
and every selected element has at least one selected child.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.llm.batches import map_texts, lengths_to_offsets, iter_text_chunks
from shelfcast.llm.boosted_trees import BoostedTrees, TreeSettings, fit_boosted_trees
from shelfcast.llm.corpus import sanitize_text
from shelfcast.llm.dom import CUES, DomNodes, parse_pages
from shelfcast.llm.page_layouts import composed_pages
from shelfcast.operators.sampling import hash_sample
from shelfcast.sources.scratch import materialize

CONTENT_MASK = sum(CUES[name] for name in ("article", "main", "content_word"))
HEADER_MASK = CUES["header"] | CUES["header_word"]
BOILERPLATE_MASK = sum(
    CUES[name]
    for name in "margin form control hidden menu_word margin_word notice_word advert_word "
    "comment_word".split()
)


@dataclass(frozen=True)
class ExtractionSettings:
    """Training settings, including the synthetic page count and the maximum node sample size."""

    composed_pages: int = 1000
    sample_nodes: int = 40_000
    trees: TreeSettings = TreeSettings()
    seed: int = 0


class _TreeAggregator:
    """Vectorised aggregations over each node's subtree, ancestors and siblings."""

    def __init__(self, nodes: DomNodes):
        self.number = np.arange(len(nodes.end))
        self.end = np.array(nodes.end)
        self.cues = np.array(nodes.cues)
        is_root = np.array(nodes.parent) < 0
        self.parent = np.where(is_root, self.number, nodes.parent)
        self.root = np.maximum.accumulate(self.number * is_root)
        self.is_child = ~is_root

    def has(self, mask: int) -> np.ndarray:
        return self.cues & mask > 0

    def below(self, values: np.ndarray | list[int]) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent, values * self.is_child, len(values))

    def nearest(self, mask: int) -> np.ndarray:
        """Return each node's nearest ancestor-or-self with a cue in ``mask``, or else its root."""
        ancestor = np.where(self.has(mask), self.number, self.parent)
        while (ancestor[ancestor] != ancestor).any():
            ancestor = ancestor[ancestor]
        return ancestor

    def neighbours(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the values of each node's previous and next siblings, or -1 where missing."""
        next_sibling = np.minimum(self.end, len(values) - 1)
        has_next = self.is_child & (self.end < self.end[self.parent])
        prev_values = np.full(len(values), -1.0)
        prev_values[next_sibling[has_next]] = values[has_next]
        return [prev_values, np.where(has_next, values[next_sibling], -1)]


def extract_node_features(nodes: DomNodes) -> np.ndarray:
    """Return a ``[feature, node]`` matrix. The first feature is log1p of the subtree text length."""
    tree = _TreeAggregator(nodes)
    own_chars = list(map(len, nodes.text))
    chars = tree.below(own_chars)
    link_chars = tree.below(nodes.link_chars)
    log_chars = np.log1p(chars)
    prose_chars = chars - link_chars
    page_chars = np.maximum(chars[tree.root], 1)
    link_density = link_chars / np.maximum(chars, 1)
    prose_share = prose_chars / np.maximum(prose_chars[tree.root], 1)
    text_count = tree.below(tree.has(CUES["text"]))
    title_count = tree.below(tree.has(CUES["title"]))
    depth = tree.above(tree.is_child)
    child_count = tree.children(chars > 0)
    content_count = tree.below(
        tree.has(CONTENT_MASK) & ~tree.has(BOILERPLATE_MASK | HEADER_MASK)
    )
    phrase_count = tree.below(tree.has(CUES["stock_phrase"]))
    child_title_count = tree.children(tree.has(CUES["title"]))
    char_offset = lengths_to_offsets(own_chars)[:-1]
    subtree_features = [
        log_chars,
        link_density,
        prose_share,
        np.log1p(chars / (tree.end - tree.number)),
        np.log1p(chars / np.maximum(text_count, 1)),
        tree.below(tree.has(CUES["paragraph"])) / np.maximum(text_count, 1),
        tree.below(tree.has(BOILERPLATE_MASK)),
        phrase_count,
        title_count,
        content_count,
        child_count,
    ]
    position_features = [
        depth,
        (char_offset - char_offset[tree.root]) / page_chars,
        log_chars[tree.root],
        content_count[tree.root],
    ]
    sibling_features = [
        chars / np.maximum(chars[tree.parent], 1),
        (tree.children(log_chars) / np.maximum(child_count, 1))[tree.parent],
        *tree.neighbours(log_chars),
        *tree.neighbours(link_density),
    ]
    # Context features: the parent, grandparent, and nearest content and boilerplate ancestors.
    content_ancestor = tree.nearest(CONTENT_MASK)
    boilerplate_ancestor = tree.nearest(BOILERPLATE_MASK)
    context_features = [depth[content_ancestor] - depth[boilerplate_ancestor]]
    for values in (
        link_density,
        prose_share,
        title_count,
        child_title_count,
        content_count,
        child_count,
        phrase_count,
    ):
        context_features += [
            values[idx]
            for idx in (
                tree.parent,
                tree.parent[tree.parent],
                content_ancestor,
                boilerplate_ancestor,
            )
        ]
    own_cues = [
        tree.has(mask) for mask in (CONTENT_MASK, BOILERPLATE_MASK, CUES["paragraph"])
    ]
    inherited_cues = [
        tree.above(tree.has(mask))
        for mask in (*CUES.values(), CONTENT_MASK, HEADER_MASK, BOILERPLATE_MASK)
    ]
    return np.array(
        [
            *subtree_features,
            *position_features,
            *sibling_features,
            *context_features,
            *own_cues,
            *inherited_cues,
        ],
        np.float32,
    )


def select_content_nodes(nodes: DomNodes, log_odds: np.ndarray) -> list[bool]:
    """Select the nodes that maximise the total log odds, subject to tree constraints.

    A selected node needs a selected parent, and a selected element needs a selected child. A
    bottom-up pass scores each subtree assuming its root is selected, then a top-down pass selects.
    """
    scores = log_odds.tolist()
    num_nodes = len(log_odds)
    child_gain = [0.0] * num_nodes
    best_child_score = [-np.inf] * num_nodes
    best_child = [-1] * num_nodes
    for node in reversed(range(num_nodes)):
        if not nodes.text[node]:
            scores[node] += child_gain[node] or best_child_score[node]
        if (parent := nodes.parent[node]) >= 0:
            child_gain[parent] += max(scores[node], 0.0)
            if scores[node] > best_child_score[parent]:
                best_child_score[parent], best_child[parent] = scores[node], node
    selected = []
    for node, parent in enumerate(nodes.parent):
        is_positive = scores[node] > 0
        selected.append(
            is_positive
            if parent < 0
            else selected[parent] and (is_positive or best_child[parent] == node)
        )
    return selected


@dataclass(frozen=True)
class ContentExtractor:
    """A fitted model that classifies DOM nodes as main content or boilerplate."""

    trees: BoostedTrees

    def _extract(self, pages: pa.Array) -> pa.Array:
        nodes = parse_pages(pages.to_pylist())
        page_blocks = []
        selected = select_content_nodes(
            nodes, self.trees.log_odds(extract_node_features(nodes))
        )
        for parent, text, is_selected in zip(nodes.parent, nodes.text, selected):
            if parent < 0:
                page_blocks.append([])
            elif is_selected and text:
                page_blocks[-1].append(text)
        return pa.array(map("\n".join, page_blocks), pa.string())

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text of a full page, one block per line, with whitespace collapsed.

        Returns an empty string if the page is null, empty or has no main content. Truncated,
        malformed and arbitrarily deep HTML is supported. Pages are processed independently, so
        duplicate rows produce identical output.
        """
        return map_texts(html, self._extract, "string")


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield features for each node containing text, labelled by whether any is main content."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["html"]):
            nodes = parse_pages(chunk.to_pylist())
            feature_matrix = extract_node_features(nodes)
            has_text = feature_matrix[0] > 0
            features = pa.array(
                list(feature_matrix.T[has_text]), pa.list_(pa.float32())
            )
            has_main_text = _TreeAggregator(nodes).below(nodes.labelled_main) > 0
            yield pa.record_batch(
                {"features": features, "main": has_main_text[has_text]}
            )


def fit_extractor(
    spark: SparkSession,
    labelled_pages: DataFrame | None = None,
    settings: ExtractionSettings = ExtractionSettings(),
) -> ContentExtractor:
    """Fit an extractor on a bounded node sample from synthetic pages and any ``labelled_pages``.

    ``labelled_pages`` holds markup in its ``html`` column. ``data-main-text="1"`` labels an element
    as main content and ``"0"`` as boilerplate; unlabelled elements inherit their parent's label.
    """
    pages = composed_pages(spark, settings.composed_pages, settings.seed)
    if labelled_pages is not None:
        pages = pages.union(labelled_pages.select(sanitize_text("html")))
    nodes = pages.mapInArrow(
        _extract_labelled_nodes, "features array<float>, main boolean"
    )
    sample = hash_sample(
        materialize(nodes), settings.sample_nodes, settings.seed
    ).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1).T
    )
    return ContentExtractor(
        fit_boosted_trees(feature_matrix, sample["main"].to_numpy(), settings.trees)
    )
