"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high ratio of text to markup. Each line's ratio is smoothed with a Gaussian kernel, which raises the score
of short lines next to long ones, and a per-page threshold classifies the lines as dense or sparse. The region with the
most dense text is treated as the article. Extraction follows that element's boundaries, which keeps its short lines
and excludes adjacent content.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cupel.llm.frames import column
from cupel.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line, read_lines

# Score multipliers for dense text in an <article> or the title's region, so a long comment doesn't outrank the article.
_ARTICLE_WEIGHT, _TITLE_WEIGHT = 4, 5


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, separated by blank lines. Requires no shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis. All rows are
    preserved, including duplicates, and an existing ``text`` column is replaced.

    Args:
        smoothing: The standard deviation of the Gaussian kernel, in lines.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (main_text(page.as_py() or "", smoothing) for page in batch),
                pa.string(),
            )

    return pages.withColumn("text", extract(column(html_column)))


def main_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines = read_lines(html)
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    ratios = np.log1p([line.own_chars / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return ""
    smoothed = smooth(ratios, smoothing)
    is_dense = (ratios > 0) & (
        smoothed >= compute_density_threshold(smoothed[ratios > 0])
    )
    selected = sorted(
        {
            index
            for region in _find_content_regions(lines, is_dense)
            for index in _find_content_range(region, lines, is_dense)
        }
    )
    return "\n\n".join(
        lines[index].text for index in selected if _is_content(lines, index)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def compute_density_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary, with one centroid fixed at zero so that all lines can qualify as dense."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _find_content_regions(lines: list[Line], is_dense: np.ndarray) -> list[Element]:
    """Return the region with the highest dense-text score and structurally similar ones, such as sibling sections."""
    scores: Counter[Element] = Counter()
    block_kinds: dict[Element, set[int]] = {}
    for line in (lines[index] for index in np.flatnonzero(is_dense)):
        region = line.block.article or line.region
        scores[region] += line.own_chars
        block_kinds.setdefault(region, set()).add(line.block.kind)
    for line in lines:
        if (
            line.block.tag == "h1"
            and line.own_chars
            and (region := line.block.article or line.region) in scores
        ):
            scores[region] *= (
                _TITLE_WEIGHT if block_kinds[region] - {line.block.kind} else 1
            )
            break
    main_region = max(
        scores,
        key=lambda region: scores[region] * (_ARTICLE_WEIGHT if region.article else 1),
    )
    return [
        region
        for region in scores
        if region.kind == main_region.kind
        and block_kinds[region] & block_kinds[main_region]
    ]


def _find_content_range(
    region: Element, lines: list[Line], is_dense: np.ndarray
) -> range:
    """Return the range of line indices to extract from a region.

    An ``<article>`` is kept whole. Other regions drop sparse non-prose lines at each end and include preceding headings.
    """
    if region.article:
        return range(region.first, region.end)
    blocks = {index: lines[index].block for index in range(region.first, region.end)}
    dense_kinds = {block.kind for index, block in blocks.items() if is_dense[index]}
    content_indices = [
        index
        for index, block in blocks.items()
        if block.kind in dense_kinds or block.tag in PROSE_TAGS
    ]
    start = content_indices[0]
    while (
        start
        and lines[start - 1].block.tag in HEADING_TAGS
        and lines[start - 1].own_chars
    ):
        start -= 1
    return range(start, content_indices[-1] + 1)


def _is_content(lines: list[Line], index: int) -> bool:
    """Return whether a line in the article is neither boilerplate nor part of a row or list of links."""
    line = lines[index]
    if line.block.furniture:
        return False
    if line.link_chars < 4 * line.own_chars:
        return True
    window = lines[max(index - 1, 0) : index + 2]
    return (
        line.tags <= 2
        and sum(
            other.block.kind == line.block.kind and not other.own_chars
            for other in window
        )
        <= 1
    )
