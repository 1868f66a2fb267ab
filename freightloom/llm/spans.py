"""Remove spans from documents. A span is a half-open range ``[start, end)`` of UTF-8 byte offsets into a text."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    size,
    sort_array,
    struct,
    when,
)

from freightloom.llm.batches import map_column_chunks
from freightloom.llm.tables import MaterializedTable, select_join_keys, store
from freightloom.operators.joins import MAX_BROADCAST_KEYS

# A span uses about as much memory as two join keys, and its row adds at most the same amount of overhead.
_KEYS_PER_SPAN = 4


def collect_spans(spans: DataFrame, apart_by: Sequence[str] = ()) -> MaterializedTable:
    """Aggregate ``(doc_id, start, end)`` rows into a sorted ``spans`` array per document, with a total span count.

    Overlapping or adjacent spans are merged unless they differ in an ``apart_by`` column.
    """
    window = Window.partitionBy("doc_id", *apart_by).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.repartition("doc_id").withColumn(
        "after_gap", col("start") > prev_max_end
    )
    numbered = flagged.withColumn("gaps", count_if("after_gap").over(window))
    merged = numbered.groupBy("doc_id", *apart_by, "gaps").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    span = struct("start", "end", *apart_by)
    doc_spans = merged.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return store(doc_spans, summing=size("spans"))


def broadcast_if_small(doc_spans: MaterializedTable) -> DataFrame:
    """Broadcast the spans if they are small enough, so the join does not shuffle document text."""
    return (
        broadcast(doc_spans.rows)
        if doc_spans.total * _KEYS_PER_SPAN <= MAX_BROADCAST_KEYS
        else doc_spans.rows
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, report_as: str | None = None
) -> DataFrame:
    """Remove ``spans`` from the text of ``docs``, which must have unique IDs. Documents without spans are unchanged.

    Removal never merges two lines. Removing a span at the end of a text also strips the whitespace before it.
    ``report_as`` names an optional output column listing the spans removed from the original text.
    ``spans`` is materialized during this call and is not read again.
    """
    doc_spans = collect_spans(spans.select("doc_id", "start", "end"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    empty_spans = array().cast(doc_spans.rows.schema["spans"].dataType)

    def apply_removals(candidates: DataFrame) -> DataFrame:
        joined = candidates.join(broadcast_if_small(doc_spans), "doc_id", "left")
        edit = when(
            col("spans").isNotNull(),
            struct(col("row.text").cast("binary").alias("text"), "spans"),
        )
        text = coalesce(
            map_column_chunks(joined, edit, _cut_texts, "binary").cast("string"),
            "row.text",
        )
        row = col("row").withField("text", text)
        return joined.select(
            row.alias("row"), coalesce("spans", empty_spans).alias("spans")
        )

    if doc_spans.count <= MAX_BROADCAST_KEYS:
        matched, unmatched = (
            rows.join(select_join_keys(doc_spans, "doc_id"), "doc_id", how)
            for how in ("left_semi", "left_anti")
        )
        result = apply_removals(matched).union(unmatched.select("row", empty_spans))
    else:
        result = apply_removals(rows)
    if report_as:
        result = result.select(
            col("row").withField(report_as, col("spans")).alias("row")
        )
    return result.select("row.*")


def _cut_texts(edits: pa.StructArray) -> pa.Array:
    return pa.array(
        [
            edit and _remove_byte_spans(edit["text"], edit["spans"])
            for edit in edits.to_pylist()
        ],
        pa.binary(),
    )


def _remove_byte_spans(text: bytes, spans: Iterable[dict]) -> bytes:
    segments, position = [], 0
    for span in spans:
        segment = text[position : span["start"]]
        position = span["end"]
        if position >= len(text):
            segment = segment.rstrip()
        elif text.find(b"\n", span["start"], position) >= 0:
            segment = segment.rstrip(b" \t")
            segment += b"\n" if segment and not segment.endswith(b"\n") else b""
        segments.append(segment)
    return b"".join([*segments, text[position:]])
