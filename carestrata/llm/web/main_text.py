"""Separate a page's article from its boilerplate using tag-path ratios.

Blocks with the same tag path serve the same role in a page, and prose is longer and has more
punctuation than menus or notices (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013).

1. *Aggregate* the text length and punctuation count of each path, in total and per block.
2. *Fuse* these four features into one score, penalizing links and boilerplate tags.
3. *Smooth* the scores over neighbouring paths, so that an article's headings, lists and quotations
   share the score of its paragraphs. Paths far from the headline are down-weighted.
4. Keep the blocks whose path meets a *threshold*, set as a fraction of the page's best score.
"""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.common.batches import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from carestrata.llm.web.blocks import HEADING_TAGS, PROSE_TAGS, Block, Page, TagPath

PathScores = dict[TagPath, float]

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer discussion foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Classes with these prefixes describe an element's state or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。，、！？؟।"

# Score multipliers for paths inside likely boilerplate, outside an explicit article element, and
# outside the headline's container.
_BOILERPLATE_WEIGHT = 0.001
_OUTSIDE_ARTICLE_WEIGHT = 0.05
_OUTSIDE_HEADLINE_WEIGHT = 0.25
# Prose under a headline must reach this fraction of the page's best score, which excludes taglines.
_MIN_PROSE_SHARE = 0.25
# Below this score a page has no article, so only a long text can outweigh the boilerplate penalty.
_MIN_SCORE = 0.05


def extract_main_text(
    pages_df: DataFrame, threshold: float = 0.5, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, space-joined in document order.

    A path is kept if it scores at least ``threshold`` times the page's best score. A page that is
    null, empty or has no article gets an empty string. Pages are processed independently, without
    a shuffle. Duplicate rows are preserved, pages are not truncated, and empty input gives empty
    output. An existing ``text`` column is replaced and all other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [
            [
                " ".join(extract_main_blocks(page_html.as_py(), threshold))
                for page_html in html_batch
            ]
        ]

    return with_struct_fields(
        pages_df, apply_arrow_udf(extract_batch, "text string", text_or_empty(html))
    )


def extract_main_blocks(html: str, threshold: float = 0.5) -> list[str]:
    """Return the text of each block in a page's article."""
    page = Page(html)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    ratios = {path: _PathRatios.of(blocks) for path, blocks in blocks_by_path.items()}
    weights = _compute_path_weights(page)
    raw_scores = {
        path: fused * unlinked * weights[path]
        for path, (fused, unlinked) in ratios.items()
    }
    scores = _smooth_scores(page, raw_scores, weights)
    cutoff = max(_MIN_SCORE, threshold * max(scores.values(), default=0))

    def score_block(block: Block) -> float:
        """Score a block, penalized by the lower of its own link density and that of its path."""
        unlinked_ratio = max(
            ratios[block.path].unlinked, len(block.unlinked) / len(block.text)
        )
        return scores[block.path] * unlinked_ratio

    return [block.text for block in page.blocks if score_block(block) >= cutoff]


class _PathRatios(NamedTuple):
    """A path's fused ratios, and the fraction of its text that is outside links."""

    fused: float
    unlinked: float

    @classmethod
    def of(cls, blocks: list[Block]) -> Self:
        text = "".join(block.unlinked for block in blocks)
        length = len(text)
        n_punctuation = sum(map(text.count, _PUNCTUATION))
        product = (
            length
            * (length / len(blocks))
            * (1 + n_punctuation)
            * (1 + n_punctuation / len(blocks))
        )
        is_headline = blocks[0].path.tag == "h1"
        return cls(
            product**0.25,
            1 if is_headline else length / sum(len(block.text) for block in blocks),
        )


def _compute_path_weights(page: Page) -> dict[TagPath, float]:
    """Weight each path from 0 (boilerplate) to 1, based on the tags and attributes along it."""
    root, *descendants = page.paths
    weights, article_depth = {root: 1.0}, {root: 0}
    for path in descendants:
        name_words = _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", path.names)
        )
        words = {path.tag, *map(str.lower, name_words)}
        parent = path.parent
        article_depth[path] = article_depth[parent] + (path.tag == "article")
        # Treat a nested article element as a user comment.
        is_comment = path.tag == "article" and article_depth[path] > 1
        is_page_header = (
            "header" in words and not article_depth[path] and not words & _ARTICLE_WORDS
        )
        if path.tag == "main":
            weights[path] = 1.0
        elif path.tag in _BOILERPLATE_TAGS:
            weights[path] = 0.0
        elif (
            path.tag == "form"
            or words & _BOILERPLATE_WORDS
            or is_comment
            or is_page_header
        ):
            weights[path] = weights[parent] * _BOILERPLATE_WEIGHT
        else:
            weights[path] = weights[parent]
    return weights


def _find_article_containers(
    page: Page, raw_scores: PathScores, weights: PathScores
) -> tuple[set[TagPath], float]:
    """Return the likely article containers and the weight to apply to paths outside them.

    Without an ``article`` tag, use the smallest container with both the headline and some prose.
    """
    if article_paths := {
        path for path in page.paths if path.tag == "article" and weights[path] == 1
    }:
        return article_paths, _OUTSIDE_ARTICLE_WEIGHT
    headline_container = _find_headline_container(page, raw_scores, weights)
    containers = (
        {headline_container}
        if headline_container.parent
        else {path for path in page.paths if path.tag == "main"}
    )
    return containers, _OUTSIDE_HEADLINE_WEIGHT if containers else 1.0


def _find_headline_container(
    page: Page, raw_scores: PathScores, weights: PathScores
) -> TagPath:
    """Return the smallest container with both the headline and enough prose, or else the root.

    The headline is the longest heading contained in the page title, falling back to the last
    ``h1``. A single paragraph under it is treated as a lead if the parent container has
    higher-scoring prose, and the search then continues upward.
    """
    root = page.paths[0]
    content_blocks = [block for block in page.blocks if weights[block.path] == 1]
    paragraph_counts = Counter(
        block.path for block in content_blocks if block.path.tag not in HEADING_TAGS
    )
    prose_scores = defaultdict(
        float, {path: raw_scores[path] for path in paragraph_counts}
    )
    for path in reversed(page.paths):
        prose_scores[path.parent] = max(prose_scores[path.parent], prose_scores[path])
        paragraph_counts[path.parent] += paragraph_counts[path]

    def score_heading(heading: Block) -> int:
        return (
            1 + len(heading.text)
            if heading.text in page.title
            else heading.path.tag == "h1"
        )

    headings = [
        block
        for block in reversed(content_blocks)
        if block.path.tag in HEADING_TAGS and score_heading(block)
    ]
    container = max(headings, key=score_heading).path if headings else root
    while container is not root:
        is_lead = (
            paragraph_counts[container] == 1
            and prose_scores[container.parent] > prose_scores[container]
        )
        if (
            prose_scores[container] >= _MIN_PROSE_SHARE * prose_scores[root]
            and not is_lead
        ):
            break
        container = container.parent
    return container


def _smooth_scores(
    page: Page, raw_scores: PathScores, weights: PathScores
) -> PathScores:
    """Raise each path to the best score of its container, matching siblings and ancestors.

    A whole article counts as one container, and the root's score does not propagate to nested
    containers. A heading may sit just outside its container, so it also inherits the score of the
    following block.
    """
    article_paths, outside_weight = _find_article_containers(page, raw_scores, weights)
    root, *descendants = page.paths
    containers, canonical_paths = {root: root}, {}
    for path in descendants:
        parent = containers[path.parent]
        if path in article_paths:
            containers[path] = path
        elif parent in article_paths or path.tag in PROSE_TAGS:
            containers[path] = parent
        else:
            containers[path] = canonical_paths.setdefault(
                (parent, path.tag, path.names), path
            )

    container_scores: PathScores = defaultdict(float)
    for path, score in raw_scores.items():
        weight = 1 if containers[path] in article_paths else outside_weight
        container_scores[containers[path]] = max(
            container_scores[containers[path]], weight * score
        )
    scores = {root: container_scores[root]}
    for path in descendants:
        parent = path.parent
        inherited_score = scores[parent] * min(
            1, weights[path] / (weights[parent] or 1)
        )
        if containers[path] is containers[parent]:
            scores[path] = inherited_score
        else:
            scores[path] = max(
                container_scores[containers[path]],
                inherited_score * (containers[parent] is not root),
            )

    content_paths = [block.path for block in page.blocks if weights[block.path] == 1]
    for next_path, path in pairwise(reversed(content_paths)):
        if path.tag in HEADING_TAGS:
            scores[path] = max(scores[path], scores[next_path])
    return scores
