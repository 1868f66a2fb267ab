import pytest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return documents with nulls in every column, blank and very long texts, duplicates and column name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    create_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
