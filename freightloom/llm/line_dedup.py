"""Line-level deduplication of repeated runs of lines, such as headers, menus and licence blocks.

Each document is encoded as a sequence of line hashes. A suffix array over these gives, for every line, the longest run
starting there that also occurs earlier. By default every such run is removed, however short. A minimum size applies to
the run as a whole, so a line like ``}`` is removed within a repeated block but kept on its own. A line that is unique
in the corpus cannot be part of a repeat and only terminates a sequence, so most lines never enter the suffix array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from xxhash import xxh3_64_intdigest

from freightloom.llm.batches import map_chunks, numbers
from freightloom.llm.corpus import ensure_unique_ids, select_texts
from freightloom.llm.ragged import Ragged
from freightloom.llm.spans import remove_spans
from freightloom.llm.suffix_array import earlier_matches
from freightloom.llm.tables import store, with_group_totals
from freightloom.sources.scratch import short_lived


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_bytes: int = 0,
    report_as: str | None = None,
) -> DataFrame:
    """Remove the runs found by ``repeated_runs``. ``report_as`` names an output column for the removed byte spans.

    Documents are kept even if all of their text is removed. Null and empty texts are unchanged. Null and duplicate
    ids are handled by ``ensure_unique_ids``, other columns pass through, and empty input gives empty output.
    """
    docs = ensure_unique_ids(docs)
    with short_lived(
        docs.sparkSession,
        lambda: _repeated_runs(select_texts(docs), min_lines, min_bytes),
    ) as runs:
        return remove_spans(docs, runs, report_as)


def repeated_runs(docs: DataFrame, min_lines: int = 1, min_bytes: int = 0) -> DataFrame:
    """Find the maximal runs of lines that also start earlier in the same document or in one with a smaller id.

    Returns ``doc_id``, ``n_lines`` and the byte offsets ``start`` and ``end``. Lines are split on line feeds, stripped
    of surrounding whitespace and compared by 64-bit hash. Blank lines neither count nor interrupt a run. A run must
    have at least ``min_lines`` lines totalling at least ``min_bytes`` bytes; the defaults accept every run.
    """
    return _repeated_runs(select_texts(ensure_unique_ids(docs)), min_lines, min_bytes)


def _repeated_runs(texts: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    schema = "doc_id long, place int, symbol long, start int, end int, bytes_before int, bytes_through int"
    counted_lines = with_group_totals(
        store(map_chunks(texts, _split_lines, schema)), "symbol", copies=count("*")
    )
    duplicate_lines = store(counted_lines.filter("copies > 1").drop("copies")).rows

    matches = earlier_matches(
        duplicate_lines.select("doc_id", "place", "symbol")
    ).filter("matched > 0")
    run_starts = matches.join(duplicate_lines, ["doc_id", "place"]).withColumn(
        "last", expr("place + matched - 1")
    )
    # Among runs that end on the same line, only the longest is maximal.
    max_run_length = F.max("matched").over(Window.partitionBy("doc_id", "last"))
    run_starts = run_starts.withColumn("longest", max_run_length).filter(
        "matched = longest"
    )
    run_ends = duplicate_lines.selectExpr(
        "doc_id", "place AS last", "end", "bytes_through"
    )
    runs = run_starts.select("doc_id", "last", "matched", "start", "bytes_before").join(
        run_ends, ["doc_id", "last"]
    )
    long_runs = runs.filter(
        (col("matched") >= min_lines)
        & (col("bytes_through") - col("bytes_before") >= min_bytes)
    )
    return long_runs.select("doc_id", col("matched").alias("n_lines"), "start", "end")


def _split_lines(docs: pa.RecordBatch) -> dict:
    """Return one row per non-blank line. Spans include the line feed; byte counts exclude surrounding whitespace."""
    doc_lines = [
        content.split(b"\n") for content in docs["text"].cast(pa.binary()).to_pylist()
    ]
    raw = [line for lines in doc_lines for line in lines]
    stripped = [line.strip() for line in raw]
    raw_sizes = Ragged.of_sizes(
        np.fromiter(map(len, raw), np.int64) + 1,
        np.fromiter(map(len, doc_lines), np.int64),
    )
    raw_sizes.values[raw_sizes.offsets[1:] - 1] -= 1
    stripped_sizes = np.fromiter(map(len, stripped), np.int64)
    non_blank = stripped_sizes > 0
    line_hashes = np.fromiter(
        map(xxh3_64_intdigest, filter(None, stripped)), np.uint64
    ).view(np.int64)
    lines = Ragged.of_sizes(line_hashes, raw_sizes.sums(non_blank))

    def compute_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum(sizes) - sizes
        starts -= raw_sizes.spread(starts[raw_sizes.starts])
        return starts[non_blank].astype(np.int32), (starts + sizes)[non_blank].astype(
            np.int32
        )

    return {
        "doc_id": lines.spread(numbers(docs["doc_id"])),
        "place": lines.positions.astype(np.int32),
        "symbol": line_hashes,
        **dict(zip(("start", "end"), compute_offsets(raw_sizes.values))),
        **dict(zip(("bytes_before", "bytes_through"), compute_offsets(stripped_sizes))),
    }
