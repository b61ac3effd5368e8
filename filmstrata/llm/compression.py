"""Text quality rules based on Zstandard compression ratio, which for prose depends on length.

An unusually low ratio indicates repetition, and an unusually high one encoded data or noise.
Fixed-size chunks catch texts whose low-quality sections average out in the overall ratio.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.arrays import to_struct_array
from filmstrata.llm.frames import with_computed_fields
from filmstrata.llm.text_counts import COUNTS_SCHEMA, compute_text_counts


class CompressionBand(NamedTuple):
    """Allowed range of compressed-to-original size ratios for texts of at least ``from_bytes``."""

    from_bytes: int
    lowest: float
    highest: float


# Loose bounds for prose at level 3. Short texts expand, as frame overhead is about ten bytes.
PROSE_BANDS = (
    CompressionBand(0, 0.50, float("inf")),
    CompressionBand(128, 0.42, 1.05),
    CompressionBand(256, 0.36, 0.90),
    CompressionBand(512, 0.32, 0.76),
    CompressionBand(1024, 0.28, 0.72),
    CompressionBand(4096, 0.22, 0.66),
    CompressionBand(16384, 0.18, 0.62),
    CompressionBand(65536, 0.14, 0.60),
)

_METRICS_SCHEMA = (
    f"{COUNTS_SCHEMA}, n_bytes long, ratio double, chunk_ratios array<double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, repetition, compression ratio and fraction of outlier chunks."""

    min_words: int = 50
    max_repeated_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3


def evaluate_compression_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add text counts, compression ratios and quality flags in one pass, without a shuffle.

    Adds the counts from :func:`~filmstrata.llm.text_counts.compute_text_counts`, ``n_bytes``,
    ``ratio`` and ``chunk_ratios``; ``base_failed``, true if there are too few words or too many in
    repeated phrases; ``compression_fault``, the failure reason or null; and ``kept``, true if both
    checks pass.

    A null or empty text has zero counts and a null ratio, and is not kept. Texts shorter than one
    chunk skip the chunk check. Rows are evaluated independently, so duplicates get the same result.
    """
    compute_metrics = partial(
        _compute_compression_metrics, chunk_bytes=rules.chunk_bytes, level=rules.level
    )
    metrics_df = with_computed_fields(
        docs, compute_metrics, _METRICS_SCHEMA, [named(text_col)]
    )

    doc_band = _get_band_for_size(F.col("n_bytes"), rules.bands)
    chunk_band = _get_band_for_size(F.lit(rules.chunk_bytes), rules.bands)
    n_low_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ratio < chunk_band["lowest"])
    )
    n_high_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ratio > chunk_band["highest"])
    )
    too_many_outliers = (
        n_low_chunks + n_high_chunks
        > rules.max_odd_chunk_share * F.size("chunk_ratios")
    )
    failure_reason = (
        F.when(F.col("n_bytes") == 0, "empty")
        .when(F.col("ratio") < doc_band["lowest"], "repetitive")
        .when(F.col("ratio") > doc_band["highest"], "incompressible")
        .when(too_many_outliers & (n_low_chunks >= n_high_chunks), "repetitive chunks")
        .when(too_many_outliers, "incompressible chunks")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "compression_fault": failure_reason}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("compression_fault").isNull()
    )


def _get_band_for_size(size: Column, bands: Sequence[CompressionBand]) -> Column:
    """Return the ratio bounds for a text size, falling back to the band for the shortest texts."""

    def to_bounds(band: CompressionBand) -> Column:
        return F.struct(
            F.lit(band.lowest).alias("lowest"), F.lit(band.highest).alias("highest")
        )

    *larger_bands, smallest_band = sorted(bands, reverse=True)
    candidates = [
        F.when(size >= band.from_bytes, to_bounds(band)) for band in larger_bands
    ]
    return F.coalesce(*candidates, to_bounds(smallest_band))


def _compute_compression_metrics(
    texts: pa.Array, chunk_bytes: int, level: int
) -> pa.StructArray:
    compress = zstandard.ZstdCompressor(level=level).compress

    def compute_chunk_ratios(text: bytes) -> list[float]:
        # Align the last chunk to the end of the text, allowing overlap, to keep chunk sizes equal.
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]

    encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ratios = [
        len(compress(text)) / len(text) if text else None for text in encoded_texts
    ]
    counts = compute_text_counts(texts)
    return to_struct_array(
        **dict(zip(counts.type.names, counts.flatten())),
        n_bytes=pa.array(map(len, encoded_texts), pa.int64()),
        ratio=pa.array(ratios, pa.float64()),
        chunk_ratios=pa.array(
            map(compute_chunk_ratios, encoded_texts), pa.list_(pa.float64())
        ),
    )
