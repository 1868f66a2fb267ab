"""Deduplicate passages using MinHash LSH over paragraphs.

Each paragraph's MinHash signature is split into bands tuned for a target recall. Paragraphs that collide in a band
are verified by exact Jaccard similarity and grouped into connected components, and the first paragraph of each
component is kept. A paragraph (flagged by ``is_written``) is a line of at least ``min_words`` words, or adjacent
shorter lines that together reach that length.

Duplicate passages often start and end mid-line, where they match no paragraph, so every sliding window of
``min_words`` words is also indexed. Windows must match word for word, so a single MinHash value gives full recall.
That value rarely changes between consecutive windows, so each run of windows with the same value shares one posting.

Only spans with a hash collision are extracted from their documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, struct, xxhash64

from freightloom.llm.batches import map_chunks, numbers
from freightloom.llm.collisions import find_collisions, build_postings
from freightloom.llm.corpus import (
    TYPICAL_WORD_BYTES,
    estimate_word_count,
    ensure_unique_ids,
    select_texts,
)
from freightloom.llm.linking import linked_components
from freightloom.llm.ragged import (
    Ragged,
    run_start_mask,
    mix64,
    frequent_values,
    find_indices,
    span_hashes,
)
from freightloom.llm.similarity import Similarity
from freightloom.llm.spans import remove_spans, broadcast_if_small, collect_spans
from freightloom.llm.tables import store, with_group_totals
from freightloom.llm.words import Words, shingles
from freightloom.operators.joins import prefilter_by_batch_keys
from freightloom.sources.scratch import short_lived

# A tag packs a span's end and start offsets into 31 bits each. The next higher bit is set for paragraph spans.
_OFFSET_BITS = 31
_PARAGRAPH_FLAG = 1 << 2 * _OFFSET_BITS


@dataclass(frozen=True)
class PassageRules:
    min_words: int = 50
    """Paragraphs and passages with fewer words are not deduplicated."""
    similarity: Similarity = Similarity()
    recall: float = 0.99
    """Collision probability for two paragraphs exactly at the threshold. It is higher for more similar pairs."""
    max_hashes: int = 64

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)``, maximizing rows to minimize false positives while meeting the recall."""
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = (self.similarity.percent / 100) ** rows
            bands = (
                1
                if band_match_prob == 1
                else ceil(log(1 - self.recall) / log1p(-band_match_prob))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"A recall of {self.recall} needs more than {self.max_hashes} hashes."
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules(), report_as: str | None = None
) -> DataFrame:
    """Remove duplicate passages from ``docs``, keeping the first occurrence by ``doc_id`` and then by offset.

    Two kinds of span are removed. The first is any paragraph, of one or more lines, that is transitively similar to
    an earlier one. The second is any window of ``min_words`` words that also occurs in an earlier document, or
    earlier in the same document without overlap, ignoring whitespace and ASCII case. ``report_as`` names an optional
    output column listing the removed byte spans.

    Documents are kept even if all their text is removed. Null and empty texts are unchanged. Null and duplicate IDs
    are handled by ``ensure_unique_ids``, other columns pass through, and empty input produces empty output.
    """
    docs = ensure_unique_ids(docs)
    with short_lived(
        docs.sparkSession, lambda: _repeated_spans(select_texts(docs), rules)
    ) as spans:
        return remove_spans(docs, spans, report_as)


def _repeated_spans(texts: DataFrame, rules: PassageRules) -> DataFrame:
    position = struct("doc_id", "start")
    span_cols = ["doc_id", "start", "end"]
    excerpts = store(
        _colliding_excerpts(texts, rules).withColumn(
            "item", xxhash64("is_written", "text")
        )
    )

    # Exact duplicates need no further comparison, so only the first occurrence is passed downstream.
    is_duplicate = expr("doc_id > first.doc_id OR (is_written AND start > first.start)")
    flagged = (
        with_group_totals(excerpts, "item", first=F.min(position))
        .withColumn("is_copy", is_duplicate)
        .drop("first")
    )
    flagged = store(
        flagged.withColumn("text", expr("if(is_copy, NULL, text)")),
        summing=octet_length("text"),
    )
    originals = flagged.rows.filter("NOT is_copy")
    n_words = flagged.total // TYPICAL_WORD_BYTES

    paragraphs = originals.filter("is_written")
    items = paragraphs.select("item", "text")
    band_collisions = find_collisions(
        items, partial(_item_postings, rules=rules), _expected_bands(n_words, rules)
    )
    members = band_collisions.selectExpr(
        "bucket", "owner AS item", "true AS probes"
    ).distinct()
    clusters = store(
        paragraphs.drop("text").join(
            linked_components(members, items, rules.similarity), "item"
        )
    )
    near_duplicates = with_group_totals(
        clusters, "component", first=F.min(position)
    ).filter(position != col("first"))

    window_excerpts = originals.filter("NOT is_written").select(
        "doc_id", "start", "text"
    )
    repeats = find_collisions(
        window_excerpts, partial(_run_postings, width=rules.min_words), n_words
    ).filter("NOT is_first")
    intra_doc_repeats = map_chunks(
        texts,
        partial(_intra_document_repeats, width=rules.min_words),
        "owner long, tag long",
    )
    repeats = repeats.select(intra_doc_repeats.columns).union(intra_doc_repeats)
    return (
        flagged.rows.filter("is_copy")
        .select(span_cols)
        .union(near_duplicates.select(span_cols))
        .union(_decode_span_tags(repeats).select(span_cols))
    )


def _expected_bands(n_words: int, rules: PassageRules) -> int:
    return n_words * (rules.banding()[0] + 4) // rules.min_words


def _colliding_excerpts(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Extract duplicate candidates: paragraphs with a hash collision and maximal runs of colliding sliding windows."""
    expected_postings = _expected_bands(estimate_word_count(texts), rules)
    spans = _decode_span_tags(
        find_collisions(
            texts, partial(_document_postings, rules=rules), expected_postings
        )
    )
    # Key each paragraph by its start offset so that adjacent paragraphs are not merged.
    spans = spans.withColumn("paragraph", expr("if(is_written, start, NULL)"))
    doc_spans = collect_spans(spans, apart_by=["paragraph"])
    sources = prefilter_by_batch_keys(
        texts, doc_spans.rows, ["doc_id"], doc_spans.count
    ).join(broadcast_if_small(doc_spans), "doc_id")
    return map_chunks(
        sources,
        _extract_excerpts,
        "doc_id long, start long, end long, is_written boolean, text string",
    )


def _extract_excerpts(sources: pa.RecordBatch) -> dict:
    spans = sources["spans"].flatten()
    rows = numbers(pc.list_parent_indices(sources["spans"]))
    starts = numbers(spans.field("start"))
    ends = numbers(spans.field("end"))
    contents = sources["text"].cast(pa.binary()).to_pylist()
    excerpts = [
        contents[row][start:end]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
    ]
    return {
        "doc_id": numbers(sources["doc_id"])[rows],
        "start": starts,
        "end": ends,
        "is_written": spans.field("paragraph").is_valid(),
        "text": pa.array(excerpts, pa.binary()).view(pa.string()),
    }


def _encode_span_tags(
    words: Words, start_indices: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Pack word ranges into tags of byte offsets within their text. A span extends to the next word or end of text."""
    rows = words.codes.rows[start_indices]
    text_starts = words.texts.offsets[rows]
    text_ends = words.texts.offsets[rows + 1]
    ends = np.minimum(
        np.append(words.starts, len(words.texts.values))[start_indices + widths],
        text_ends,
    )
    return (
        (words.starts[start_indices] - text_starts << _OFFSET_BITS) + ends - text_starts
    )


def _decode_span_tags(matches: DataFrame) -> DataFrame:
    modulus = 1 << _OFFSET_BITS
    span_exprs = f"tag div {modulus} % {modulus} AS start", f"tag % {modulus} AS end"
    return matches.selectExpr(
        "owner AS doc_id", *span_exprs, f"tag >= {_PARAGRAPH_FLAG} AS is_written"
    )


def _band_keys(paragraphs: Ragged, rules: PassageRules) -> Iterator[np.ndarray]:
    """For each LSH band, yield a hash of each paragraph's MinHash values. ``paragraphs`` holds rows of word hashes."""
    shingle_sets = shingles(paragraphs, rules.similarity.shingle_words)
    shingle_hashes = shingle_sets.values.astype(np.uint32)
    bands, rows = rules.banding()
    for band, multipliers in enumerate(
        mix64(np.arange(bands * rows)).astype(np.uint32).reshape(bands, rows) | 1
    ):
        keys = mix64(np.full(len(shingle_sets), band))
        for multiplier in multipliers:
            keys = mix64(
                keys + shingle_sets.reduce(np.minimum, shingle_hashes * multiplier)
            )
        yield keys


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _paragraph_offsets(words: Words, min_words: int) -> np.ndarray:
    """Return the starting word index of each paragraph, followed by the end index of the last one.

    A long line is its own paragraph, so removing it as a duplicate does not remove a heading too. Adjacent short
    lines are merged until they reach ``min_words`` words, and any shorter remainder joins that block's last paragraph.
    """
    lines = words.lines()
    is_long = lines.sizes >= min_words
    is_block_start = (
        is_long
        | run_start_mask(is_long)
        | run_start_mask(words.codes.rows[lines.starts])
    )
    offsets = [lines.offsets[np.append(is_block_start, True)]]
    starts = offsets[0][:-1]
    block_ends = offsets[0][1:]
    while len(starts):
        ends = lines.offsets[
            np.searchsorted(lines.offsets, np.minimum(starts + min_words, block_ends))
        ]
        has_next = block_ends - ends >= min_words
        starts = ends[has_next]
        block_ends = block_ends[has_next]
        offsets.append(starts)
    return np.sort(np.concatenate(offsets))


def _document_postings(
    docs: pa.RecordBatch, rules: PassageRules
) -> Iterator[np.ndarray]:
    words = Words.of(pc.ascii_lower(docs["text"]))
    hashes = words.hashes
    doc_ids = words.codes.spread(numbers(docs["doc_id"]))

    paragraphs = Ragged(hashes.values, _paragraph_offsets(words, rules.min_words))
    is_long = paragraphs.sizes >= rules.min_words
    start_indices = paragraphs.starts[is_long]
    tags = _PARAGRAPH_FLAG + _encode_span_tags(
        words, start_indices, paragraphs.sizes[is_long]
    )
    for keys in _band_keys(paragraphs.take(is_long), rules):
        yield build_postings(keys, doc_ids[start_indices], tags)

    # Use shingles half the length of the sliding window so that common phrases do not cause collisions.
    shingle_width = (rules.min_words + 1) // 2
    shingle_hashes = span_hashes(
        hashes.values, np.arange(len(hashes.values) - shingle_width + 1), shingle_width
    )
    windows = hashes.windows(rules.min_words)
    minhashes = _sliding_minima(shingle_hashes, rules.min_words - shingle_width + 1)[
        windows.values
    ]
    window_runs = Ragged.split_at(
        windows.values, run_start_mask(minhashes) | run_start_mask(windows.rows)
    )
    start_indices = windows.values[window_runs.starts]
    tags = _encode_span_tags(
        words, start_indices, window_runs.sizes + rules.min_words - 1
    )
    yield build_postings(
        mix64(minhashes[window_runs.starts]), doc_ids[start_indices], tags
    )


def _item_postings(
    paragraphs: pa.RecordBatch, rules: PassageRules
) -> Iterator[np.ndarray]:
    items = numbers(paragraphs["item"])
    for keys in _band_keys(Words.of(pc.ascii_lower(paragraphs["text"])).hashes, rules):
        yield build_postings(keys, items, np.zeros_like(items))


def _run_postings(stretches: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield postings with a 64-bit fingerprint of each ``width``-word window, tagged with its span in the document."""
    words = Words.of(pc.ascii_lower(stretches["text"]))
    windows = words.hashes.windows(width)
    excerpt_offsets = windows.spread(numbers(stretches["start"]))
    tags = (
        _encode_span_tags(words, windows.values, width)
        + (excerpt_offsets << _OFFSET_BITS)
        + excerpt_offsets
    )
    fingerprints = span_hashes(words.hashes.values, windows.values, width)
    yield build_postings(
        fingerprints, windows.spread(numbers(stretches["doc_id"])), tags
    )


def _intra_document_repeats(docs: pa.RecordBatch, width: int) -> dict:
    """Find runs of ``width``-word windows that repeat within a document without overlapping their first occurrence."""
    words = Words.of(pc.ascii_lower(docs["text"]))
    windows = words.hashes.windows(width)
    keys = span_hashes(words.hashes.values, windows.values, width) + windows.spread(
        mix64(np.arange(len(windows)))
    )
    repeated_indices = find_indices(frequent_values(keys, 1), keys)
    starts = windows.values[repeated_indices]
    _, first_indices, group_ids = np.unique(
        keys[repeated_indices], return_index=True, return_inverse=True
    )
    dup_starts = starts[starts >= starts[first_indices][group_ids] + width]
    rows = words.codes.rows[dup_starts]
    window_runs = Ragged.split_at(
        dup_starts,
        run_start_mask(dup_starts - np.arange(len(dup_starts))) | run_start_mask(rows),
    )
    tags = _encode_span_tags(
        words, dup_starts[window_runs.starts], window_runs.sizes + width - 1
    )
    return {"owner": numbers(docs["doc_id"])[rows[window_runs.starts]], "tag": tags}
