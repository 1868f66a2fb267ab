import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from freightloom.llm import queries
from freightloom.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.comparing import assert_same_rows
from tests.llm.building import (
    VERY_LONG_TEXT,
    index_by_doc_id,
    get_surrogate_id_values,
    read_texts,
)


def group_and_validate_shards(rows):
    """Group rows by shard, asserting that slots are contiguous and rows are in Hilbert curve order."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.curve_index, row.doc_id)):
        assert row.slot == len(shards[row.shard]) and row.shard == max(shards)
        shards[row.shard].append(row)
    return shards


def test_manifest_covers_all_documents_with_balanced_row_counts(spark, sample_dir):
    rows = queries.shard_manifest(spark, sample_dir).collect()
    contents = {
        doc_id: text.encode() for doc_id, text in read_texts(sample_dir).items()
    }
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shards = group_and_validate_shards(rows)
    assert list(shards) == list(range(24)) and {
        len(shard) for shard in shards.values()
    } == {41, 42}


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    side_length = 1 << bits
    axes = [f"x{axis}" for axis in range(dimensions)]
    grid = spark.range(side_length**dimensions).selectExpr(
        *[
            f"int(id div {side_length**n} % {side_length}) AS {x}"
            for n, x in enumerate(axes)
        ]
    )
    path = sorted(grid.select(hilbert_index(axes, bits), *axes).collect())
    assert [cell[0] for cell in path] == list(range(side_length**dimensions))
    assert {
        sum(abs(a - b) for a, b in zip(cell[1:], next_cell[1:]))
        for cell, next_cell in pairwise(path)
    } == {1}


def test_shard_layout_enables_file_skipping_on_either_dimension(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "exp(id % 64) AS x",
        "string(100 + id div 64) AS y",
    )
    write_shards(
        docs, assign_shards(docs, ["x", "y"], 16, bits=6), str(tmp_path / "shards")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns), docs
    )
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    for column, filter_value in (("x", 1000.0), ("y", "140")):
        assert (
            sum(
                min(shard[column]) <= filter_value <= max(shard[column])
                for shard in shards
            )
            == 4
        )


def test_skewed_cell_is_split_to_balance_bytes_regardless_of_partitioning(
    spark, request
):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('é', int(id % 50)) AS text",
        "if(id % 2 = 0, 'hot', string(id)) AS source",
        "'en' AS lang",
    )
    rows = assign_shards(docs, ["source", "lang"], 7, "bytes").collect()
    sizes = [
        sum(row.size for row in shard)
        for shard in group_and_validate_shards(rows).values()
    ]
    assert len(sizes) == 7 and max(abs(size - sum(sizes) / 7) for size in sizes) <= 106
    request.getfixturevalue("always_probe")
    assert_same_rows(
        assign_shards(docs.repartition(3), ["source", "lang"], 7, "bytes"), rows
    )


def test_assign_shards_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = index_by_doc_id(assign_shards(odd_docs, queries.SHARD_DIMENSIONS, 24))
    assert (
        len(group_and_validate_shards(rows.values())) == len(rows) == 8
        and len(get_surrogate_id_values(rows)) == 1
    )
    assert (rows[3].size, rows[4].size, rows[6].size, rows[2].curve_index) == (
        8,
        8,
        len(VERY_LONG_TEXT) + 8,
        0,
    )
    assert assign_shards(no_docs, queries.SHARD_DIMENSIONS, 24).collect() == []
