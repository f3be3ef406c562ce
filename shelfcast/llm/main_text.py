"""Main text extraction from web pages, using a minimum cut to label blocks as content or boilerplate.

A logistic classifier scores each block's log-odds of being content, which set its capacity to the source or sink.
Adjacent blocks and blocks that share a parent element are connected by edges whose capacity decays with DOM tree
distance. The minimum cut gives the globally optimal labelling: it keeps a one-word paragraph in the middle of an
article, and drops an isolated sentence between two menus.

The classifier is weakly supervised and needs no hand-labelled pages. It derives training labels from semantic markup
(``article``, ``nav``, a ``sidebar`` class) and generalizes to pages without such markup.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_udf
from shelfcast.llm.min_cut import find_source_side
from shelfcast.llm.page_blocks import HEADINGS, Block, Element, parse_page_blocks


class Features(NamedTuple):
    """Block features or their weights. Features have low cardinality, so blocks can be grouped and counted by them."""

    bias: float
    length: float
    links: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    in_densest_element: float


PRIOR_WEIGHTS = Features(-4.5, 2.5, -7.0, 0.5, 0.5, 7.0, 5.0)
# Log-odds offsets for blocks inside an ``article``, inside marked boilerplate, and outside the marked content.
INSIDE_ARTICLE = 5.0
INSIDE_BOILERPLATE = -30.0
BESIDE_CONTENT = -1.5
# Penalty for assigning different labels to two blocks of the same element.
SMOOTHNESS = 2.0

# Effective sample size, in blocks, relative to the prior. Fixed so that one site's template can't override the prior.
_EVIDENCE = 10.0
_NEAR, _FAR = 3, 6
_TITLE_BONUS = 5
_CAPACITY_UNITS = 100
_TEXT_LEVEL_TAGS = HEADINGS | set("blockquote dd dl dt li ol p pre ul".split())
_ROOT_TAGS = ("", "html", "body")


def fit_block_weights(pages: DataFrame, sample_size: int = 5_000) -> Features:
    """Fit weights on markup-labelled blocks from about ``sample_size`` pages, regularized towards ``PRIOR_WEIGHTS``."""
    in_sample = (
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample_size
    )
    partial_counts = (
        pages.filter(in_sample)
        .select("html")
        .mapInArrow(_count_labelled_blocks, "example array<double>, count bigint")
    )
    totals = sorted(partial_counts.groupBy("example").sum("count").collect())
    if not totals:
        return PRIOR_WEIGHTS
    examples, counts = (np.array(column) for column in zip(*totals, strict=True))
    features = examples[:, :-1]
    is_content = examples[:, -1]
    sample_weights = _EVIDENCE * counts / counts.sum()
    weights = prior = np.array(PRIOR_WEIGHTS)
    # Newton steps use an upper bound on the Hessian of the logistic loss, which guarantees convergence.
    hessian_bound = features.T @ (features * sample_weights[:, None]) / 4 + np.eye(
        len(prior)
    )
    for _ in range(100):
        errors = 1 / (1 + np.exp(-features @ weights)) - is_content
        weights = weights - np.linalg.solve(
            hessian_bound, features.T @ (sample_weights * errors) + weights - prior
        )
    return Features(*weights.round(3).tolist())


def extract_main_text(pages: DataFrame, weights: Features = PRIOR_WEIGHTS) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, space-separated in document order.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages produce an
    empty string. Rows are processed independently, without a shuffle, so ids may be null or duplicated.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page or "", weights) for page in html_batch.to_pylist()],
            html_batch.type,
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")("html"))


def main_text(html: str, weights: Features = PRIOR_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page_blocks(html)
    zones, has_article = _assign_zones(elements, blocks)
    zone_offsets = {
        1: INSIDE_ARTICLE * has_article,
        -1: INSIDE_BOILERPLATE,
        0: BESIDE_CONTENT * (1 in zones),
    }
    terminal_capacities = [
        round(_CAPACITY_UNITS * (sum(map(mul, weights, features)) + zone_offsets[zone]))
        for features, zone in zip(
            _extract_features(elements, blocks, zones), zones, strict=True
        )
    ]
    is_content = find_source_side(terminal_capacities, _smoothness_edges(blocks, zones))
    return " ".join(
        block.text for block, keep in zip(blocks, is_content, strict=True) if keep
    )


def _count_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for page in batch[0].drop_null():
            elements, blocks = parse_page_blocks(page.as_py())
            zones, _ = _assign_zones(elements, blocks)
            examples = zip(
                _extract_features(elements, blocks, zones), zones, strict=True
            )
            counts.update((*features, zone > 0) for features, zone in examples if zone)
    if counts:
        yield pa.record_batch(
            {
                "example": np.array(list(counts), float).tolist(),
                "count": list(counts.values()),
            }
        )


def _assign_zones(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[int], bool]:
    """Return each block's markup zone (1 content, -1 boilerplate, 0 unmarked) and whether the page has an article.

    Descendants of boilerplate are also boilerplate, such as a comment marked up as an article. However, an element
    containing the title and nearly all the text is treated as a page wrapper despite its boilerplate hint. If the
    page has an ``article``, less specific content hints around it, such as ``main``, are ignored.
    """
    lengths = Counter()
    title_ancestors = set()
    paragraph_ancestors = set()
    for block in blocks:
        lengths[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.add(element.parent)
        if element.tag in ("article", "main", "p") or element in paragraph_ancestors:
            paragraph_ancestors.add(element.parent)

    boilerplate = set()
    for element in elements[1:]:
        is_wrapper = (
            element in title_ancestors
            and element in paragraph_ancestors
            and lengths[element] > 0.8 * lengths[elements[0]]
        )
        if (
            element.parent in boilerplate
            or element.hint < 0
            and (element.tag == "header" or not is_wrapper)
        ):
            boilerplate.add(element)
    articles = {
        element for element in elements if element.tag == "article" and lengths[element]
    } - boilerplate
    content = set()
    for element in elements[1:]:
        if element.parent in content or (
            element in articles if articles else element.hint > 0
        ):
            content.add(element)
    return [
        -1 if block.element in boilerplate else int(block.element in content)
        for block in blocks
    ], bool(articles)


def _extract_features(
    elements: Sequence[Element], blocks: Sequence[Block], zones: Sequence[int]
) -> Iterator[tuple]:
    preferred_zone = int(1 in zones)
    preferred_blocks = [
        block
        for block, zone in zip(blocks, zones, strict=True)
        if zone == preferred_zone
    ]
    candidate_blocks = [
        block for block, zone in zip(blocks, zones, strict=True) if zone >= 0
    ]
    preceding = (
        candidate_blocks[: candidate_blocks.index(preferred_blocks[0])][-1:]
        if preferred_blocks
        else []
    )
    title = _find_title(preferred_blocks) or _find_title(preceding)
    densest = _find_densest_subtrees(elements, preferred_blocks, title)
    for block in blocks:
        text, element = block.text, block.element
        length = min(max(len(text).bit_length() - 4, 0), 5) / 5
        link_density = round(4 * block.link_share) / 4
        yield 1, length, link_density, text[
            -1
        ] in '.!?"”。', element.tag == "p", element is title, element in densest


def _find_title(blocks: Sequence[Block]) -> Element | None:
    """Return the ``h1`` with the most non-link text, which is unlikely to be the site name."""
    headings = (block for block in blocks if block.element.tag == "h1")
    title = max(
        headings,
        key=lambda block: len(block.text) * (1 - block.link_share),
        default=None,
    )
    return title and title.element


def _find_densest_subtrees(
    elements: Sequence[Element], blocks: Sequence[Block], title: Element | None
) -> set[Element]:
    """Return the container with the most non-link text, its sibling sections, and all their descendants.

    Text near the title is upweighted so that a long comment doesn't outweigh a short article.
    """
    text_scores = Counter()
    for block in blocks:
        near_title = (
            title
            and block.element is not title
            and _tree_distance(block.element, title) <= _NEAR
        )
        text_scores[_find_container(block)] += (
            len(block.text)
            * (1 - block.link_share)
            * (_TITLE_BONUS if near_title else 1)
        )
    if not text_scores:
        return set()
    [(best, _)] = text_scores.most_common(1)
    has_sections = (
        best.classes or best.tag == "section" or title and title.parent is best.parent
    )
    subtrees = {best}
    for element in elements:
        is_matching_sibling = (element.parent, element.tag, element.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        if has_sections and is_matching_sibling or element.parent in subtrees:
            subtrees.add(element)
    return subtrees


def _find_container(block: Block) -> Element:
    """Return the block's enclosing container. For bare text in a table cell or top-level element, use that element."""
    element = block.element
    if element.tag not in _TEXT_LEVEL_TAGS:
        return (
            element
            if element.tag == "td"
            or not element.parent
            or element.parent.tag in _ROOT_TAGS
            else element.parent
        )
    while element.tag in _TEXT_LEVEL_TAGS:
        element = element.parent
    return element


def _smoothness_edges(
    blocks: Sequence[Block], zones: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks and between DOM siblings, with lower capacity where link densities differ.

    Marked boilerplate gets no edges, so an ad inside an article can't affect the labels of surrounding paragraphs.
    """
    indices = [index for index, zone in enumerate(zones) if zone >= 0]
    containers = {index: _find_container(blocks[index]) for index in indices}
    pairs, last_sibling = set(pairwise(indices)), {}
    for index, container in containers.items():
        if container in last_sibling:
            pairs.add((last_sibling[container], index))
        last_sibling[container] = index
    for a, b in pairs:
        distance = (
            _tree_distance(containers[a], containers[b])
            if zones[a] == zones[b]
            else _FAR
        )
        link_density_diff = abs(blocks[a].link_share - blocks[b].link_share)
        yield a, b, round(
            _CAPACITY_UNITS * SMOOTHNESS / 2**distance / (1 + 3 * link_density_diff)
        )


def _tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b and steps < _FAR:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        steps += 1
    return steps
