"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup produces one line per text block, with blank lines between layout containers.
Text density is the sum of line lengths over a sliding window. Main content appears as a peak in
density and ends where the density drops to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import chunks
from tallymart.llm.markup import strip_markup

WINDOW_LINES = 3


def find_dense_regions(lengths: Sequence[float], min_density: float) -> list[slice]:
    """Return the contiguous line ranges of non-zero density whose peak reaches `min_density`.

    If no window reaches `min_density`, the page's maximum density is used as the threshold.
    """
    densities = [sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lengths))]
    min_density = min(min_density, max(densities, default=0))
    regions, start = [], 0
    for has_text, run in groupby(densities, key=bool):
        run_densities = list(run)
        if has_text and max(run_densities) >= min_density:
            regions.append(slice(start, start + len(run_densities)))
        start += len(run_densities)
    return regions


def _main_text(html: str, min_density: float, min_length_ratio: float) -> str:
    lines = strip_markup(html, gap=WINDOW_LINES)
    lengths = [line.length for line in lines]
    regions = find_dense_regions(lengths, min_density)
    region_lengths = [sum(lengths[region]) for region in regions]
    min_length = min_length_ratio * max(region_lengths, default=0)
    selected = (
        region
        for region, length in zip(regions, region_lengths)
        if length >= min_length
    )
    return "\n\n".join(
        line.text for region in selected for line in lines[region] if line.length
    )


def extract_main_text(
    pages: DataFrame,
    *,
    html_column: str = "html",
    min_density: int = 120,
    min_length_ratio: float = 0.5,
) -> DataFrame:
    """Add a `text` column with each page's main content blocks, in order, separated by blank lines.

    A region is kept if one of its windows has at least `min_density` characters and its text length
    is at least `min_length_ratio` times that of the page's largest such region. Character
    references are decoded and whitespace within a block is collapsed. Requires no shuffle.

    Null, empty and textless pages produce the empty string. Pages are parsed in full regardless of
    length or malformed or truncated markup. Tied regions and duplicate rows are all kept. An
    existing `text` column is replaced; all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches):
            sources = (
                (html or b"").decode(errors="replace") for html in chunk.to_pylist()
            )
            yield pa.array(
                [_main_text(html, min_density, min_length_ratio) for html in sources],
                pa.string(),
            )

    return pages.withColumn("text", extract_text_udf(F.col(html_column).cast("binary")))
