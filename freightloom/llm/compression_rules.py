"""Text quality rules based on compression ratio, which falls within a typical range for prose.

Repetitive text compresses far better than prose, and encoded or random data far worse. Longer texts compress
better, so the thresholds depend on length. Fixed-size chunks are checked as well as the whole text, because a
repetitive section and a random section could otherwise average out to a normal ratio.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile
from zstandard import ZstdCompressor

from freightloom.llm.batches import map_chunks, text_or_empty, with_text_columns
from freightloom.llm.words import Words, byte_lookup_table

REPETITIVE = "repetitive"
INCOMPRESSIBLE = "incompressible"
REPEAT_WINDOW = 3
_IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")


class RatioBand(NamedTuple):
    """The accepted range of compressed-to-raw size ratios for texts from ``from_bytes`` up to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Calibrated for Zstandard level 3. Prose falls near the middle of each band, and Base64 just above the longer bands.
# Below the first band, frame overhead dominates and the ratio is not meaningful.
PROSE_BANDS = (
    RatioBand(128, 0.35, 1.10),
    RatioBand(256, 0.30, 0.93),
    RatioBand(512, 0.26, 0.83),
    RatioBand(1024, 0.23, 0.76),
    RatioBand(2048, 0.20, 0.72),
    RatioBand(4096, 0.18, 0.70),
    RatioBand(16384, 0.14, 0.66),
)


@dataclass(frozen=True)
class CompressionRules:
    bands: tuple[RatioBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_share: float = 0.3
    """Maximum fraction of a text's bytes allowed in chunks whose ratio is out of range."""
    min_words: int = 50
    max_repeat_percent: int = 50

    def compressor(self) -> ZstdCompressor:
        return ZstdCompressor(level=self.level, write_content_size=False)

    def chunks(self, content: bytes) -> Iterator[bytes]:
        return (
            content[start : start + self.chunk_bytes]
            for start in range(0, len(content), self.chunk_bytes)
        )

    def fault(self, size: int, ratio: float) -> str | None:
        next_band_idx = bisect_right(self.bands, size, key=lambda band: band.from_bytes)
        if not next_band_idx:
            return None
        band = self.bands[next_band_idx - 1]
        return (
            REPETITIVE
            if ratio < band.lowest
            else INCOMPRESSIBLE if ratio > band.highest else None
        )


def apply_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add text statistics, compression ratios and pass/fail flags to every row, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines that repeat an earlier line) and ``n_repeat_words`` (words in trigrams that occur at least twice).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``compression_ratio``, ``bad_chunk_share`` and ``compression_fault`` (the failure reason, or null).
    - ``kept``: both checks passed. A value exactly at a threshold passes.

    Null or empty text has counts of 0 and a ratio of 1, and is not kept. Rows are evaluated independently, so ids may
    be null or duplicated. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    count_columns = dict.fromkeys(
        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long"
    )
    return with_text_columns(
        docs,
        partial(_evaluate_texts, rules=rules),
        **count_columns,
        base_failed="boolean",
        kept="boolean",
        compression_ratio="double",
        bad_chunk_share="double",
        compression_fault="string",
    )


def fit_bands(
    reference_docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    tail: float = 0.005,
    margin: float = 0.05,
) -> CompressionRules:
    """Return ``rules`` with thresholds fitted to ``reference_docs``, good documents from another script or domain.

    Each band uses the ratios of all whole texts and chunks in its length range, rounded to two decimals. Its
    thresholds are the ``tail`` and ``1 - tail`` quantiles, widened by ``margin``. A band with no samples keeps its
    thresholds, so null texts, empty texts and empty input have no effect. Only the ``text`` column is read.
    """

    def measure_ratios(batch: pa.RecordBatch) -> dict:
        compressor = rules.compressor()
        contents = batch["text"].cast(pa.binary()).to_pylist()
        chunks = [
            chunk
            for content in contents
            if len(content) > rules.chunk_bytes
            for chunk in rules.chunks(content)
        ]
        sizes, compressed_sizes = np.array(
            [(len(data), len(compressor.compress(data))) for data in contents + chunks]
        ).T
        band_idx = (
            np.searchsorted([band.from_bytes for band in rules.bands], sizes, "right")
            - 1
        )
        return {
            "band": band_idx,
            "ratio": np.round(compressed_sizes / np.maximum(sizes, 1), 2),
        }

    ratios = map_chunks(
        reference_docs.select(text_or_empty().alias("text")),
        measure_ratios,
        "band long, ratio double",
    )
    # An exact percentile keeps a count per distinct value, and rounding leaves only about a hundred of those.
    quantiles = (
        ratios.filter("band >= 0")
        .groupBy("band")
        .agg(percentile("ratio", [tail, 1 - tail]))
    )
    bands = list(rules.bands)
    for idx, (lower, upper) in quantiles.collect():
        bands[idx] = RatioBand(bands[idx].from_bytes, lower - margin, upper + margin)
    return replace(rules, bands=tuple(bands))


def _evaluate_texts(texts: pa.Array, rules: CompressionRules) -> dict:
    words = Words.of(texts)
    contents = texts.cast(pa.binary()).to_pylist()
    n_words = words.codes.sizes
    n_repeat_words = words.in_repeated_windows(REPEAT_WINDOW)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    compressor = rules.compressor()
    ratios, bad_shares, faults = zip(
        *(_check_compression(content, compressor, rules) for content in contents)
    )
    return {
        "n_words": n_words,
        "word_chars": words.characters(),
        "n_symbols": words.texts.sums(_IS_SYMBOL[words.texts.values]),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(content) for content in contents]
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & np.array([fault is None for fault in faults]),
        "compression_ratio": np.array(ratios),
        "bad_chunk_share": np.array(bad_shares),
        "compression_fault": pa.array(faults, pa.string()),
    }


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _check_compression(
    content: bytes, compressor: ZstdCompressor, rules: CompressionRules
) -> tuple[float, float, str | None]:
    """Return the compression ratio, the fraction of bytes in out-of-range chunks, and the failure reason, if any."""
    if not content:
        return 1.0, 0.0, None
    ratio = len(compressor.compress(content)) / len(content)
    bad_bytes = {REPETITIVE: 0, INCOMPRESSIBLE: 0}
    for chunk in rules.chunks(content):
        chunk_ratio = (
            ratio
            if len(chunk) == len(content)
            else len(compressor.compress(chunk)) / len(chunk)
        )
        if fault := rules.fault(len(chunk), chunk_ratio):
            bad_bytes[fault] += len(chunk)
    bad_share = sum(bad_bytes.values()) / len(content)
    chunk_fault = (
        max(bad_bytes, key=bad_bytes.get) if bad_share > rules.max_bad_share else None
    )
    return ratio, bad_share, rules.fault(len(content), ratio) or chunk_fault
