"""Main text extraction from web pages, based on line-block text density.

Stripping the markup turns a page into a list of lines, with blank lines at layout boundaries. Text
density over a sliding window of lines rises where the article starts and drops where it ends.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.html_lines import Line, strip_markup

# Lines above this link density are treated as menu entries.
_MAX_LINK_SHARE = 0.7
# Density threshold as a fraction of the page's peak. The threshold is capped at ``surge_chars``.
_DENSITY_THRESHOLD_RATIO = 0.5
# Weight of text inside article markup relative to text outside it.
_ARTICLE_MARKUP_WEIGHT = 2


class _TextRegion(NamedTuple):
    """The lines between two empty windows, with their total length and peak window density."""

    texts: list[str]
    length: int
    peak: int
    is_declared: bool


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, surge_chars: int = 200
) -> DataFrame:
    """Replace ``html`` with a ``text`` column of the article's blocks, one per line in page order.

    Each row is processed independently and without truncation, including duplicates. Null, empty
    and boilerplate-only pages produce an empty string. An existing ``text`` column is overwritten;
    other columns pass through unchanged, including nulls.
    """

    def extract_batch(batch: pa.StringArray) -> pa.StringArray:
        texts = [
            extract_page_text(page, window_lines, surge_chars)
            for page in batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", map_blocks(extract_batch, "string", "html")).drop(
        "html"
    )


def extract_page_text(page: str, window_lines: int = 3, surge_chars: int = 200) -> str:
    """Extract the text of a single page's high-density regions.

    Regions are separated by empty windows. A region is kept if one of its windows has at least
    ``surge_chars`` characters, or half the page's peak density so that very short articles are also
    found. Lines leading up to the dense window, such as a title, are included.

    Article markup gives a region priority but does not set the extraction boundaries. When it is
    present, a region outside it remains a candidate if it totals at least ``surge_chars``
    characters and is at least half as long as the longest region inside it.
    """
    regions = list(_split_into_regions(strip_markup(page), window_lines))
    if article_length := max(
        (region.length for region in regions if region.is_declared), default=0
    ):
        min_length = max(surge_chars, article_length / _ARTICLE_MARKUP_WEIGHT)
        regions = [
            region
            for region in regions
            if region.is_declared or region.length >= min_length
        ]
    threshold = min(
        surge_chars,
        _DENSITY_THRESHOLD_RATIO * max((region.peak for region in regions), default=0),
    )
    content_lines = [
        text for region in regions if region.peak >= threshold for text in region.texts
    ]
    return "\n".join(filter(None, content_lines))


def _split_into_regions(lines: list[Line], window_lines: int) -> Iterator[_TextRegion]:
    """Split a page's text into regions at each empty window."""
    texts, lengths, in_article = _build_line_layout(lines, window_lines)
    prefix_sums = [0, *accumulate(lengths + [0] * window_lines)]
    densities = [
        prefix_sums[i + window_lines] - prefix_sums[i] for i in range(len(lengths) + 1)
    ]
    start = None
    for i, density in enumerate(densities):
        if start is None and density and lengths[i]:
            start = i
        elif start is not None and not density:
            length = prefix_sums[i] - prefix_sums[start]
            yield _TextRegion(
                texts[start:i], length, max(densities[start:i]), in_article[start]
            )
            start = None


def _build_line_layout(
    lines: list[Line], window_lines: int
) -> tuple[list[str], list[int], list[bool]]:
    """Return line texts, effective lengths and article flags, with blank lines inserted at breaks.

    An article markup boundary inserts a full blank window, and breaks inside the article are
    ignored. Elsewhere, a change of container inserts a full blank window, except after a title or
    on pages that wrap each paragraph in its own container.
    """
    longest_idx = max(range(len(lines)), key=lambda i: len(lines[i].text), default=0)
    shares_containers = any(
        not line.breaks_before for line in lines[longest_idx : longest_idx + 2]
    )
    texts, lengths, in_article = [], [], []
    for previous, line in zip([None, *lines], lines, strict=False):
        blanks = min(line.breaks_before, window_lines)
        boundary_blanks = (
            window_lines if previous and previous.in_article != line.in_article else 0
        )
        if line.in_article or (previous and previous.is_title):
            blanks = 0
        elif shares_containers and blanks > 1:
            blanks = window_lines
        is_menu_entry = line.link_chars > _MAX_LINK_SHARE * len(line.text)
        texts += [""] * (boundary_blanks + blanks) + [
            "" if is_menu_entry and blanks else line.text
        ]
        lengths += [0] * (boundary_blanks + blanks) + [
            0 if is_menu_entry else len(line.text)
        ]
        in_article += [False] * (boundary_blanks + blanks) + [line.in_article]
    return texts, lengths, in_article
