"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010): articles have more text
per tag than the surrounding boilerplate. Each line's ratio is smoothed over its neighbours, and the
lines are split into a dense and a sparse cluster. The dense lines identify the content regions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from millspark.llm.arrays import rebatch_by_size
from millspark.llm.corpus import read_table, sanitize_text
from millspark.llm.html_lines import Line, parse_lines
from millspark.llm.workspace import Batches, map_batches

_LINK_DENSITY_THRESHOLD = 0.8
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return the characters per tag for each line, excluding link text and boilerplate."""
    return np.array(
        [
            (
                0.0
                if line.element.furniture
                else len(line.text) * (1 - line.linked_share) / max(line.n_tags, 1)
            )
            for line in lines
        ]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, radius, "edge"), kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Split the values into two k-means clusters and return the minimum of the upper cluster.

    The lower centroid is fixed at zero so that a page with only article content is not split.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[np.argmax(explained_sum_squares)]


def _is_navigation(line: Line) -> bool:
    """Return whether the line has high link density and is not a heading or paragraph."""
    tag = line.element.block.tag
    return (
        line.linked_share >= _LINK_DENSITY_THRESHOLD
        and tag not in _HEADING_TAGS
        and tag != "p"
    )


def _find_content_regions(lines: list[Line], dense_mask: np.ndarray) -> np.ndarray:
    """Expand dense lines to their containers to include headings and short paragraphs.

    If elements marked as articles contain at least 25% of the dense text, only those are used.
    """
    seeds = [line for line, is_dense in zip(lines, dense_mask) if is_dense]
    article_seeds = [line for line in seeds if line.element.article]
    if 4 * sum(len(line.text) for line in article_seeds) >= sum(
        len(line.text) for line in seeds
    ):
        seeds = article_seeds
    depth_deltas = np.zeros(len(lines) + 1, int)
    for region in {line.element.article or line.element.container for line in seeds}:
        depth_deltas[region.first_line] += 1
        depth_deltas[region.end_line] -= 1
    is_content = np.cumsum(depth_deltas[:-1]) > 0
    for i in range(len(lines) - 2, -1, -1):
        is_content[i] |= (
            is_content[i + 1] and lines[i].element.block.tag in _HEADING_TAGS
        )
    return is_content


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Return the article's blocks in page order, one per line; empty if the page has no prose."""
    lines = parse_lines(html)
    ratios = tag_ratios(lines)
    if not ratios.any():
        return ""
    # Take the square root so one very long paragraph does not make all the others look sparse.
    smoothed = gaussian_smooth(np.sqrt(ratios), sigma) * (ratios > 0)
    is_content = _find_content_regions(lines, smoothed >= cluster_threshold(smoothed))
    return "\n".join(
        line.text
        for line, selected in zip(lines, is_content)
        if selected and not line.element.furniture and not _is_navigation(line)
    )


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html`, without a shuffle.

    `sigma` is the smoothing width, in lines. Null pages, empty pages and pages without prose
    produce empty text. Malformed HTML is parsed best-effort, and a line break ends a block.
    Null ids, null URLs and duplicate rows pass through unchanged; other columns are dropped.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "html"):
            texts = [
                extract_article_text(html, sigma) for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    columns = col("page_id").cast("long"), col("url").cast("string")
    pages = pages.select(*columns, sanitize_text("html").alias("html"))
    return map_batches(pages, extract_batches, "page_id long, url string, text string")


def run_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's article text, removing menus, adverts, comments and markup."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
