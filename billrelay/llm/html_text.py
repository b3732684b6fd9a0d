"""Extract the main content of web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path that is rich in text and punctuation; menus and
footers have little of either. Extraction has four steps:

1. *Aggregate.* Compute a text ratio and a punctuation ratio for each path from all its blocks, excluding link text.
   The ratios are weighted by markup hints (``html_hints``) and by the distance from the headline.
2. *Smooth.* Propagate each path's ratios to nearby paths, decaying with each layout container in between. This
   preserves the article's headings, lists and short paragraphs.
3. *Combine* the two ratios into one score, relative to the page's highest-scoring path.
4. *Threshold.* Keep the blocks of the paths that score high enough. This is the only step that removes
   visible text.

Based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). Pages are processed independently, so
there is no shuffle and no host becomes a hot key.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column

from billrelay.llm.batches import map_texts
from billrelay.llm.html_blocks import HEADING_TAGS, TagPath, parse_blocks
from billrelay.llm.html_hints import OUTSIDE_ARTICLE_WEIGHT, Hints

#: Decay factors for a ratio crossing a layout container and an anonymous single-block wrapper, respectively.
#: No decay applies inside an article element.
FADING, WRAPPER_FADING = 0.6, 0.8
#: The weight of a punctuation mark in the combined score, in characters.
MARK_WEIGHT = 10
#: The fraction of its score that a path loses if all its text is link text.
LINK_PENALTY = 0.8

_DISTANT_PATH_WEIGHT = 0.2
# A container with one bare block, far from a headline that already has body text, gets half weight at this length.
_FRAGMENT_CHARS = 2000

_Steps = Sequence[tuple[TagPath, float, float]]


def extract_content_blocks(html: Column | str, threshold: float = 0.5) -> Column:
    """Extract the main-content text blocks from a whole page, in document order.

    Character references are decoded, and whitespace within a block is collapsed. A path is kept if its score is
    at least ``threshold`` times the highest score, so tied paths are all kept. Null, empty and boilerplate-only
    pages yield no blocks. This is a column expression: duplicate rows get identical results, an empty DataFrame
    stays empty, and other columns are ignored.
    """

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [_extract_main_blocks(page, threshold) for page in pages.to_pylist()]

    return map_texts(html, lambda: extract_batch, "array<string>")


def _extract_main_blocks(html: str, threshold: float) -> list[str]:
    paths, blocks = parse_blocks(html)
    hints = Hints(paths)
    leaves = [path for path in paths if path.blocks]
    steps = _steps(paths, hints)
    position_weights = _compute_position_weights(paths, steps, hints)
    # Use the geometric mean of the total and per-block average, so neither many fragments nor one long notice dominates.
    text_ratios = {
        path: path.prose
        / sqrt(path.blocks)
        * hints.weight[path]
        * position_weights[path]
        for path in leaves
    }
    punctuation_ratios = {
        path: path.punctuation * text_ratios[path] / path.characters for path in leaves
    }
    text_ratios, punctuation_ratios = _smooth_ratios(
        steps, text_ratios
    ), _smooth_ratios(steps, punctuation_ratios)
    scores = {
        path: text_ratios[path] + MARK_WEIGHT * punctuation_ratios[path]
        for path in leaves
    }
    # Boilerplate must not pass just by ranking first, so compare it against at least one character of unpenalized text.
    has_content = any(
        score and path not in hints.in_furniture for path, score in scores.items()
    )
    min_score = threshold * max([0 if has_content else 1, *scores.values()])
    content_paths = {
        path
        for path, score in scores.items()
        if score * _headline_distance_tolerance(path, hints) >= min_score
    }
    return [block for path, block in blocks if path in content_paths]


def _steps(paths: Sequence[TagPath], hints: Hints) -> _Steps:
    """Return each non-root path, children first, with its child-to-parent and parent-to-child decay factors."""
    steps = []
    for path in reversed(paths[1:]):
        decay = (
            WRAPPER_FADING if path.is_anonymous and hints.blocks[path] == 1 else FADING
        )
        decay = (
            decay if path.is_container and path.parent not in hints.in_article else 1
        )
        steps.append(
            (
                path,
                OUTSIDE_ARTICLE_WEIGHT if path in hints.declared else decay,
                decay * hints.step[path],
            )
        )
    return steps


def _smooth_ratios(
    steps: _Steps, ratios: Mapping[TagPath, float]
) -> Mapping[TagPath, float]:
    """Return, for each path, the maximum of its own ratio and the decayed ratios of all other paths."""
    smoothed = defaultdict(float, ratios)
    for path, upward_decay, _ in steps:
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * upward_decay
        )
    for path, _, downward_decay in reversed(steps):
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * downward_decay)
    return smoothed


def _compute_position_weights(
    paths: Sequence[TagPath], steps: _Steps, hints: Hints
) -> Mapping[TagPath, float]:
    """Weight paths by headline proximity: 1 next to a headline or if the page has none, and lower further away."""
    if not hints.headlines:
        return dict.fromkeys(paths, 1.0)
    proximity = _smooth_ratios(steps, dict.fromkeys(hints.headlines, 1.0))
    has_nearby_text = any(
        path.prose and path.tag not in HEADING_TAGS and proximity[path] >= FADING
        for path in paths
    )

    def compute_weight(path: TagPath) -> float:
        is_isolated = (
            path.is_container
            and hints.blocks[path] == 1
            and path.parent in hints.wrappers
        )
        is_fragment = is_isolated and has_nearby_text and proximity[path] < FADING
        return max(proximity[path], _DISTANT_PATH_WEIGHT) * (
            path.prose / (path.prose + _FRAGMENT_CHARS) if is_fragment else 1
        )

    return {path: compute_weight(path) for path in paths}


def _headline_distance_tolerance(path: TagPath, hints: Hints) -> float:
    """Return the multiplier applied to a path's score before thresholding.

    Headlines are boosted to offset one container's decay. Other paths are penalized for link density, except in
    article prose.
    """
    if path.tag == "h1":
        return 1 / FADING
    link_density = path.link_characters / path.characters
    if path in hints.in_article:
        link_density = link_density**3 if path.tag == "li" or path.is_container else 0
    return (1 - LINK_PENALTY * link_density) * hints.own_text_weight(path)
